"""Tests for exact deduplication and its extendible hash index."""

import collections
import hashlib
import re

import pytest

from paysieve.llm import exact_dedup, queries
from paysieve.llm.exact_dedup import (
    BucketDirectory,
    HashIndex,
    drop_duplicates,
    find_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    random_text,
)


def brute_force_exact_dedup(rows) -> collections.Counter:
    groups = collections.defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return to_multiset(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


def test_directory_doubles_only_when_split_exceeds_global_depth():
    directory = BucketDirectory([1])
    steps = [
        (1, [2, 3]),
        (3, [2, 2, 6, 7]),
        (2, [4, 5, 6, 7]),
        (5, [4, 4, 10, 11, 6, 6, 7, 7]),
    ]
    for bucket, slots in steps:
        directory.split(bucket)
        assert (
            directory.slots.tolist() == BucketDirectory(slots).slots.tolist() == slots
        )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    expected = brute_force_exact_dedup(EDGE_CASE_ROWS)
    assert to_multiset(find_duplicates(odd_docs)) == expected
    deduplicated = to_multiset(drop_duplicates(odd_docs))
    assert deduplicated <= to_multiset(odd_docs)
    assert to_multiset(row[:1] for row in deduplicated.elements()) == to_multiset(
        row[:1] for row in expected if row[3]
    )
    assert find_duplicates(no_docs).collect() == []


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path):
    rows = [(doc_id, random_text(doc_id % 40, 5)) for doc_id in reversed(range(100))]
    index = HashIndex(spark, str(tmp_path), bucket_bytes=500, key_bits=2)
    assert to_multiset(
        row[:5] for row in index.insert(make_documents_df(spark, rows)).collect()
    ) == brute_force_exact_dedup(rows)
    assert sorted(index.buckets()) == [4, 5, 6, 7]
    with pytest.raises(ValueError, match="keys of 2 bits"):
        HashIndex(spark, str(tmp_path)).buckets()


def test_incremental_insert_matches_indexed_texts_and_splits_only_overflowing_buckets(
    spark, tmp_path
):
    index = HashIndex(spark, str(tmp_path), bucket_bytes=8000)
    index.insert(
        make_documents_df(
            spark, [(100 + seed, random_text(seed, 20)) for seed in range(60)]
        )
    )
    before = index.buckets()
    result_df = index.insert(
        make_documents_df(spark, [(1, random_text(7, 20)), (2, random_text(99, 1100))])
    )
    assert to_multiset(row[:4] for row in result_df.collect()) == to_multiset(
        [(1, 107, 2, False), (2, 2, 1, True)]
    )
    after = index.buckets()
    assert len(after) > len(before) >= 4 and len(before.items() - after.items()) <= 2

    bucket_dfs = (
        spark.read.parquet(f"{tmp_path}/{bucket_dir}")
        for bucket_dir in after.values()
        if bucket_dir
    )
    entries = [bucket_df.dropna(subset="text").collect() for bucket_df in bucket_dfs]
    assert sum(map(len, entries)) == 61
    assert all(
        sum(len(entry.text) + exact_dedup.ENTRY_BYTES for entry in bucket) <= 8000
        for bucket in entries
    )


def test_duplicate_texts_are_combined_before_shuffle(spark):
    duplicates_df = spark.range(0, 30_000, 1, 4).selectExpr(
        "id AS doc_id", "'the same' AS text"
    )
    assert (
        exact_dedup._prepare_index_inserts(duplicates_df, 64)
        .filter("text IS NOT NULL")
        .count()
        == 4
    )


def test_duplicate_texts_query_matches_brute_force(spark, tiny_data, tiny_documents):
    rows = [(document["doc_id"], document["text"]) for document in tiny_documents]
    assert to_multiset(
        queries.duplicate_texts(spark, tiny_data)
    ) == brute_force_exact_dedup(rows)
