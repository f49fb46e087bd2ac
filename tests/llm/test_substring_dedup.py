"""Tests for substring deduplication against a brute-force reference implementation."""

import hashlib
import random

import pytest

from paysieve.llm import queries, substring_dedup, word_grams
from paysieve.llm.substring_dedup import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    random_text,
    split_words,
)


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_positions),
            deduplicated_text,
        )
    return [results[row] for row in rows]


def test_windows_are_matched_on_original_text_and_never_span_documents(spark):
    rows = [
        (3, "x a b c y"),
        (1, "a b c a b c"),
        (2, "A b c a a a a"),
        (4, "q r"),
        (5, "s q r s"),
    ]
    assert to_multiset(
        remove_repeats(make_documents_df(spark, rows), 3)
    ) == to_multiset(
        [
            (1, 6, 3, "a b c"),
            (2, 7, 6, "A"),
            (3, 5, 3, "x y"),
            (4, 2, 0, "q r"),
            (5, 4, 0, "s q r s"),
        ]
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert to_multiset(remove_repeats(odd_docs)) == to_multiset(
        brute_force_substring_dedup(EDGE_CASE_ROWS, 20)
    )
    assert remove_repeats(no_docs).collect() == []


@pytest.mark.parametrize(
    ("window", "vocabulary", "crowded"),
    [(1, 5000, 2000), (6, 4, 2000), (12, 2, 5), (20, 50, 3)],
)
def test_removes_overlapping_repeats_across_blocks_and_shards(
    spark, monkeypatch, window, vocabulary, crowded
):
    monkeypatch.setattr(word_grams, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 3000)
    monkeypatch.setattr(substring_dedup, "CROWDED_ANCHOR", crowded)
    rng = random.Random(window)
    source_words = random_text(0, 600, vocabulary).replace("w1", "😀é").split()

    def sample_excerpt() -> str:
        start = rng.randrange(len(source_words))
        return (
            " ".join(source_words[start : start + rng.randrange(45)])
            + " "
            + random_text(rng.random(), 9, vocabulary)
        )

    rows = [
        (doc_id, "\n".join(sample_excerpt() for _ in range(3)))
        for doc_id in rng.sample(range(1000), 150)
    ]
    assert to_multiset(
        remove_repeats(make_documents_df(spark, rows), window)
    ) == to_multiset(brute_force_substring_dedup(rows, window))


def test_periodic_texts_produce_few_short_distinct_segments(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, "ha ho " * (1000 + doc_id)) for doc_id in range(100)]
    )
    distinct_segments = (
        substring_dedup._extract_segments(docs_df, 20)
        .select("text")
        .distinct()
        .collect()
    )
    assert (
        len(distinct_segments) <= 20
        and max(len(split_words(row.text)) for row in distinct_segments) < 40
    )


def test_repeated_passages_query_hashes_deduplicated_text(
    spark, tiny_data, tiny_documents
):
    expected = brute_force_substring_dedup(
        [(document["doc_id"], document["text"]) for document in tiny_documents], 20
    )
    expected_hashed = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    ]
    assert to_multiset(queries.repeated_passages(spark, tiny_data)) == to_multiset(
        expected_hashed
    )
