"""Tests for best-fit sequence packing and its lower bounds on the number of sequences."""

import collections
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paysieve.llm import packing, queries
from paysieve.llm.tokens import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, pack_token_ids


def min_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    length, *rest = lengths
    candidates = {
        tuple(sorted((*loads[:bin_index], load + length, *loads[bin_index + 1 :])))
        for bin_index, load in enumerate((*loads, 0))
        if load + length <= capacity
    }
    return min(min_bin_count(rest, capacity, candidate) for candidate in candidates)


def count_contiguous_sequences(placements, capacity: int) -> int:
    sequence_lengths = collections.Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def expected_chunks(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            start // capacity,
            start,
            len(ids[start : start + capacity]),
            pack_token_ids(ids[start : start + capacity]),
        )
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 21).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=8)
        )
    )
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(case):
    capacity, lengths = case
    bins, offsets = packing.best_fit_decreasing(np.array(lengths, int), capacity)
    num_bins = count_contiguous_sequences(
        zip(bins, offsets, lengths, strict=True), capacity
    )
    bound = packing.lower_bound(np.array(lengths, int), capacity)
    assert (
        sum(lengths) / capacity <= bound <= min_bin_count(lengths, capacity) <= num_bins
    )


@pytest.mark.parametrize(
    ("lengths", "bound"),
    [([51] * 10, 10), ([34] * 10, 5), ([80, 80, 80, 30, 30, 30, 30], 5)],
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert packing.lower_bound(np.array(lengths), 100) == bound


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bins, offsets = packing.best_fit_decreasing(np.array([1, 4, 7, 4]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 1, 0, 1], [8, 0, 0, 4])


def test_exchanging_chunks_between_partitions_reduces_sequence_count(
    spark, monkeypatch
):
    rng = random.Random(0)
    chunks_df = spark.createDataFrame(
        [(rng.randint(20, 50),) for _ in range(600)], "length long"
    ).coalesce(1)
    packed_pdf = packing.pack_pieces(chunks_df, 100, pieces_per_partition=30).toPandas()
    num_sequences = count_contiguous_sequences(
        packed_pdf[["sequence_id", "offset", "length"]].to_numpy().tolist(), 100
    )
    for _, partition_pdf in packed_pdf.groupby("partition"):
        assert set(partition_pdf["partition_sequences"]) == {
            partition_pdf["sequence_id"].nunique()
        }
        assert set(partition_pdf["partition_lower_bound"]) == {
            packing.lower_bound(partition_pdf["length"].to_numpy(), 100)
        }

    monkeypatch.setattr(
        packing, "_exchange", lambda layout, capacity, iteration: layout
    )
    baseline_pdf = packing.pack_pieces(
        chunks_df, 100, pieces_per_partition=30
    ).toPandas()
    assert (
        len(packed_pdf) == 600 and num_sequences < baseline_pdf["sequence_id"].nunique()
    )


def test_edge_case_rows_round_trip_through_packed_sequences(odd_docs):
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(
            odd_docs, resolve_tokenizer_path(queries.WORD_TOKENIZER), 512, 1
        ),
        512,
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    unpacked_chunks = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    ]
    assert to_multiset(unpacked_chunks) == to_multiset(
        expected_chunks(EDGE_CASE_ROWS, 512)
    )


def test_handles_empty_input_and_column_collisions_and_rejects_invalid_lengths(spark):
    chunks_df = spark.createDataFrame(
        [(3, "a", "b", "c")], "length int, piece_id string, offset string, `x.y` string"
    )
    row = packing.pack_pieces(chunks_df, 3).first()
    assert (row["piece_id"], row["offset"], row["x.y"]) == ("a", 0, "c")
    assert packing.pack_pieces(chunks_df.limit(0), 3).collect() == []
    with pytest.raises(ValueError, match="from 1 to 2"):
        packing.pack_pieces(chunks_df, 2)


def test_query_packs_all_chunks_with_near_optimal_sequence_count(
    spark, tiny_data, tiny_documents
):
    rows = queries.packed_pieces(spark, tiny_data).collect()
    expected = expected_chunks(
        [(document["doc_id"], document["text"]) for document in tiny_documents], 4096
    )
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    num_sequences = count_contiguous_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 4096
    )
    assert num_sequences <= sum(row.length for row in rows) // 4096 + 2
