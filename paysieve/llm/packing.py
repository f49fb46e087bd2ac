"""Pack documents into training sequences using best-fit decreasing, with a lower bound that certifies packing quality.

Pieces are hashed into partitions of bounded size, and each partition is packed independently. Dual feasible
functions give a lower bound on the number of sequences a partition needs; a partition that meets its bound is provably
optimal and is left unchanged. Partitions with an optimality gap are paired. Each pair pools the pieces of its partially
filled sequences, repacks them, and redistributes the sequences. This repeats with new pairs until the sequence count
stops decreasing.
"""

import bisect
import collections
import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import aliased_columns
from paysieve.llm.arrays import lengths_to_offsets, pack, offsets_to_row_indices
from paysieve.llm.tasks import select_id_and_text, map_slices, ship_library
from paysieve.llm.tokens import broadcast_encoder, append_end_id
from paysieve.sources.scratch import Checkpoint

PIECES_PER_PARTITION = 50_000

# Maximum number of steps to try for the Fekete-Schepers staircase functions.
MAX_STEPS = 50

LAYOUT_SCHEMA = "piece_id long, length long, partition long, bin long, offset long, bins long, lower_bound long"


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset. Items are placed longest first, each in the fullest bin that can hold it."""
    bins = np.zeros_like(lengths)
    offsets = np.zeros_like(lengths)
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = collections.defaultdict(list)
    new_bin_ids = itertools.count()
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        best_fit_index = bisect.bisect_left(free_spaces, length)
        if best_fit_index == len(free_spaces):
            free_space, bin_id = capacity, next(new_bin_ids)
        else:
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_spaces[best_fit_index]].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        bins[item], offsets[item] = bin_id, capacity - free_space
        if not bins_by_free_space[free_space - length]:
            bisect.insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual feasible function transforms item sizes so that any items that fit in a bin still do, so the total
    transformed size also gives a bound. Two families are evaluated (Fekete and Schepers, 2001): one drops items below a
    threshold and counts a full bin for each item that leaves less free space than the threshold; the other rounds
    sizes down with a staircase function.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    volume_below = lengths_to_offsets(sizes * counts)
    count_below = lengths_to_offsets(counts)
    thresholds = np.append(sizes[2 * sizes <= capacity], [0, (capacity + 1) // 2])
    small_end = np.searchsorted(sizes, thresholds)
    large_start = np.searchsorted(sizes, capacity - thresholds, "right")
    bounds = (
        len(lengths)
        - count_below[large_start]
        - (volume_below[small_end] - volume_below[large_start]) // capacity
    )

    steps = np.arange(1, MAX_STEPS + 1)[:, None]
    quotients, remainders = np.divmod(sizes * (steps + 1), capacity)
    totals = np.where(remainders == 0, sizes * steps, quotients * capacity) @ counts
    return int(
        max(
            bounds.max(),
            (-(-totals // (steps[:, 0] * capacity))).max(),
            min(len(lengths), 1),
        )
    )


def _assign_bins(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    pieces = pieces.sort_values("piece_id")
    bins, offsets = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
    return pieces.assign(bin=bins, offset=offsets)


def _with_packing_bounds(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    bin_ids, unique_bins = pd.factorize(pieces["bin"], sort=True)
    return pieces.assign(
        bin=bin_ids,
        bins=len(unique_bins),
        lower_bound=lower_bound(pieces["length"].to_numpy(), capacity),
    )


def _repack_partition_pair(pair: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack the partially filled bins of two partitions together. Return the input unchanged if no bin is saved."""
    partition_indices, partitions = pd.factorize(pair["partition"], sort=True)
    pooled = pair.assign(bin=2 * pair["bin"] + partition_indices)
    is_underfilled = pooled.groupby("bin")["length"].transform("sum") < capacity
    repacked = _assign_bins(pooled[is_underfilled], capacity)
    if repacked["bin"].nunique() >= pooled["bin"][is_underfilled].nunique():
        return pair
    redistributed = repacked.assign(
        partition=partitions[repacked["bin"] % len(partitions)],
        bin=-1 - repacked["bin"],
    )
    by_partition = pd.concat([pooled[~is_underfilled], redistributed]).groupby(
        "partition"
    )
    return pd.concat(_with_packing_bounds(group, capacity) for _, group in by_partition)


def _exchange(layout: DataFrame, capacity: int, turn: int) -> DataFrame:
    suboptimal = layout.where("bins > lower_bound")
    # The global window only processes one row per partition.
    pair_expr = (
        f"(row_number() OVER (ORDER BY xxhash64({turn}, partition)) - 1) DIV 2 AS pair"
    )
    pairs = suboptimal.select("partition").distinct().selectExpr("partition", pair_expr)
    by_pair = suboptimal.join(pairs, "partition").groupBy("pair")
    repacked = by_pair.applyInPandas(
        lambda pieces: _repack_partition_pair(pieces.drop(columns="pair"), capacity),
        LAYOUT_SCHEMA,
    )
    return layout.where("bins = lower_bound").unionByName(repacked)


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_partition: int = PIECES_PER_PARTITION
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on its ``length`` (1 to ``capacity``).

    Offsets are contiguous from 0. Each row also carries the optimality certificate: its ``partition``, the sequence
    count ``partition_sequences`` and the ``partition_lower_bound``. Input columns are preserved unless their names
    collide with these. Packing uses only the lengths. A null or out-of-range length raises ``ValueError``.
    """
    ship_library(pieces.sparkSession)
    pieces_with_ids = pieces.selectExpr(
        "monotonically_increasing_id() AS piece_id",
        "CAST(length AS BIGINT) AS length",
        "struct(*) AS given",
    )
    input_checkpoint = Checkpoint(
        pieces_with_ids, fitting=f"count_if(length BETWEEN 1 AND {capacity})"
    )
    if input_checkpoint.figures["fitting"] < input_checkpoint.rows:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")

    num_partitions = max(1, math.ceil(input_checkpoint.rows / pieces_per_partition))
    partitioned = input_checkpoint.frame.selectExpr(
        "piece_id", "length", f"pmod(xxhash64(piece_id), {num_partitions}) AS partition"
    )
    by_partition = partitioned.groupBy("partition")
    packed = by_partition.applyInPandas(
        lambda group: _with_packing_bounds(_assign_bins(group, capacity), capacity),
        LAYOUT_SCHEMA,
    )
    metrics = {
        "sequences": "count_if(offset = 0)",
        "gaps": "count_if(offset = 0 AND bin = 0 AND bins > lower_bound)",
    }
    layout = Checkpoint(packed, **metrics)
    prev_sequence_count = math.inf
    while (
        layout.figures["gaps"] > 1 and layout.figures["sequences"] < prev_sequence_count
    ):
        prev_sequence_count = layout.figures["sequences"]
        layout = layout.advance(
            _exchange(layout.frame, capacity, turn=prev_sequence_count), **metrics
        )

    placement_exprs = {
        "sequence_id": f"bin * {num_partitions} + partition",
        "offset": "offset",
        "partition": "partition",
        "partition_sequences": "bins",
        "partition_lower_bound": "lower_bound",
    }
    input_columns = (
        F.col("given")[name].alias(name)
        for name in pieces.columns
        if name.lower() not in placement_exprs
    )
    return input_checkpoint.frame.join(layout.frame, "piece_id").select(
        *input_columns, *aliased_columns(**placement_exprs)
    )


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split any that exceed ``capacity`` into pieces of that size.

    Each piece has a ``doc_id``, a zero-based ``piece`` index, its ``start`` token offset in the document, its ``length``
    and the binary token ``ids``. Each input row is a separate document. A null or empty text yields only ``end_id``.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batch: pa.RecordBatch) -> dict:
        token_ids, offsets = append_end_id(*get_encoder().encode(batch["text"]), end_id)
        piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
        doc_indices = offsets_to_row_indices(piece_offsets)
        piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        boundaries = np.append(
            offsets[doc_indices] + piece_indices * capacity, len(token_ids)
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(boundaries),
            "ids": pack(token_ids, boundaries),
        }

    return map_slices(
        select_id_and_text(docs),
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated binary ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    members = packed_pieces.groupBy("sequence_id").agg(
        *aliased_columns(
            members="sort_array(collect_list(struct(offset, doc_id, ids)))"
        )
    )
    return members.selectExpr(
        "sequence_id",
        "aggregate(members.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
        "members.doc_id AS doc_ids",
        "members.offset AS offsets",
    )
