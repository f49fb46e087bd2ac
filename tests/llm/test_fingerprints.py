"""Tests for Order MinHash against a pure-Python reference implementation."""

import collections
import functools
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from paysieve.llm.fingerprints import WORD_PATTERN, OrderMinHash, fingerprint_documents
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, random_text


def spark_hash(*parts: bytes) -> int:
    return functools.reduce(
        lambda seed, part: xxhash.xxh64_intdigest(part, seed), parts, 42
    )


def short_hash(*parts: bytes) -> int:
    return spark_hash(*parts) >> 32 & (2**31 - 1)


def reference_fingerprint(text: str | None, sketch: OrderMinHash) -> str:
    words = [word.encode() for word in re.findall(WORD_PATTERN, text or "")]
    occurrences = collections.Counter()
    indexed_hashes = []
    for position in range(max(len(words) - sketch.k + 1, 1)):
        kmer_hash = short_hash(*words[position : position + sketch.k])
        occurrence_hash = short_hash(
            kmer_hash.to_bytes(8, "little"),
            occurrences[kmer_hash].to_bytes(4, "little"),
        )
        indexed_hashes.append(
            (position, occurrence_hash if occurrences[kmer_hash] else kmer_hash)
        )
        occurrences[kmer_hash] += 1
    tuple_hashes = []
    for permutation in range(sketch.size):
        origin = -(-permutation * 2**31 // sketch.size)
        ranked = sorted(
            ((value - origin) % 2**31, position, value)
            for position, value in indexed_hashes
        )
        in_text_order = sorted(
            item[1:] for item in (ranked * sketch.tuple_length)[: sketch.tuple_length]
        )
        tuple_hashes.append(
            spark_hash(*(value.to_bytes(8, "little") for _, value in in_text_order))
            >> 32
        )
    return "".join(f"{value:08x}" for value in tuple_hashes)


def similarity_to_first(spark, texts: list[str], sketch: OrderMinHash) -> list[float]:
    pairs_df = spark.createDataFrame(
        [(texts[0], text) for text in texts], "first string, text string"
    )
    similarity = sketch.likeness(
        sketch.fingerprint(F.col("first")), sketch.fingerprint(F.col("text"))
    )
    return [row[0] for row in pairs_df.select(similarity).collect()]


@pytest.mark.parametrize(
    "sketch", [OrderMinHash(), OrderMinHash(k=3, tuple_length=3, size=7)]
)
def test_fingerprints_match_reference_for_edge_cases(odd_docs, no_docs, sketch):
    expected = [
        (doc_id, reference_fingerprint(text, sketch)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(fingerprint_documents(odd_docs, sketch)) == to_multiset(expected)
    assert fingerprint_documents(no_docs, sketch).collect() == []


def test_similarity_decreases_with_edit_count(spark):
    words = random_text(0, 2000).split()
    edit_ranks = random.Random(0).sample(range(2000), 2000)
    edited_texts = [
        " ".join(
            "edit" if edit_ranks[position] < num_edits else word
            for position, word in enumerate(words)
        )
        for num_edits in (0, 40, 200, 600, 2000)
    ]
    scores = similarity_to_first(spark, edited_texts, OrderMinHash(size=256))
    assert scores == sorted(set(scores), reverse=True) and (scores[0], scores[-1]) == (
        1,
        0,
    )


def test_order_and_repetition_affect_similarity_for_identical_kmer_sets(spark):
    words = [f"w{i}" for i in range(500)]
    texts = [
        " ".join(variant)
        for variant in (words, words[250:] + words[:250], words[::-1], words * 4)
    ]
    same, halves_swapped, reverse, repeated = similarity_to_first(
        spark, texts, OrderMinHash(k=1, size=256)
    )
    assert (same, reverse) == (1, 0) and 0.6 < halves_swapped < 0.8 and repeated < 0.5


def test_plan_has_no_python_udf_or_shuffle(spark, tiny_data, capsys):
    fingerprint_documents(
        spark.read.parquet(f"{tiny_data}/documents.parquet")
    ).explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)
