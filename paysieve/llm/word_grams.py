"""Hash word n-grams to 64 bits and count their frequencies across a corpus.

A corpus has about as many n-grams as words, and most occur only once, so they are not exploded into rows. Instead,
documents are hash-partitioned into blocks. Each block sends each shard one packed list of that shard's n-grams, at
four bytes per n-gram, and receives the total counts of those that occur more than once.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from paysieve.llm.arrays import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    unpack,
)
from paysieve.llm.identity import IDENTITY_COLUMNS, with_identity_columns
from paysieve.llm.tasks import (
    group_round_robin,
    balanced_partition_count,
    slice_batches,
    ship_library,
)

# Target text size per block. There are as many shards as blocks, so the size of neither grows with the corpus.
BLOCK_BYTES = 8 * 2**20

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MESSAGE_SCHEMA = "block int, shard int, tags binary, counts binary"

FrequencyLookup = Callable[[np.ndarray], np.ndarray]


class Words(NamedTuple):
    """A flat array of the words of several texts, with per-text offsets."""

    spellings: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        parts = pc.ascii_split_whitespace(texts)
        flat = parts.flatten()
        is_word = pc.binary_length(flat).to_numpy() > 0
        return cls(
            flat.filter(is_word),
            lengths_to_offsets(is_word)[
                lengths_to_offsets(parts.value_lengths().to_numpy())
            ],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = pc.dictionary_encode(self.spellings.cast(pa.binary()))
        distinct_hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(distinct_hashes, np.uint64, len(encoded.dictionary))[
            encoded.indices.to_numpy()
        ]

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words of each given span with single spaces."""
        return Words(
            self.spellings.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths),
        ).texts()

    def texts(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        return pc.binary_join(
            pa.ListArray.from_arrays(
                pa.array(self.offsets, pa.int32()), self.spellings
            ),
            " ",
        )


def ngram_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the start positions of all n-grams of ``length`` words that fit within a single text."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))


def ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words starting at each position, ignoring text boundaries."""
    hashes = np.zeros(max(len(word_hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes *= HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes


def _pack_shard_and_tag(ngrams: np.ndarray, num_shards: int) -> np.ndarray:
    """Pack each n-gram's shard into the high 32 bits of an integer and its *tag* (truncated hash) into the low 32."""
    return (
        (ngrams >> 32) * np.uint64(num_shards) >> 32 << 32 | ngrams & 0xFFFFFFFF
    ).view(np.int64)


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tags, offsets = unpack(messages["tags"].combine_chunks(), np.uint32)
    return tags, unpack(messages["counts"].combine_chunks(), np.uint32)[0], offsets


def _aggregate_shard_counts(messages: pa.Table) -> pa.Table:
    tags, counts, offsets = _unpack_messages(messages)
    codes, _ = pd.factorize(tags)
    totals = np.minimum(np.bincount(codes, counts), 2**32 - 1).astype(np.uint32)[codes]
    is_repeated = totals > 1
    reply_offsets = lengths_to_offsets(is_repeated)[offsets]
    replies = {
        "tags": pack(tags[is_repeated], reply_offsets),
        "counts": pack(totals[is_repeated], reply_offsets),
    }
    return pa.table(
        {"block": messages["block"], "shard": messages["shard"], **replies}
    ).filter(np.diff(reply_offsets) > 0)


def map_with_frequencies(
    docs: DataFrame,
    extract_ngrams: Callable[[pa.Array], np.ndarray],
    map_batch: Callable[[pa.RecordBatch, FrequencyLookup], dict],
    schema: str,
) -> DataFrame:
    """Count n-grams across all texts, then apply ``map_batch`` to batches of documents with their identity columns.

    ``map_batch`` also receives a frequency lookup for the n-grams that ``extract_ngrams`` finds in its documents. About
    one n-gram in a few thousand has a tag collision, in which case the counts are summed. Frequencies are therefore
    consistent across blocks and never underestimated, and a frequency of 1 guarantees that an n-gram is unique.
    """
    spark = docs.sparkSession
    ship_library(spark)
    keyed_docs = with_identity_columns(docs)
    total_bytes = keyed_docs.selectExpr("sum(octet_length(text) + 64L)").first()[0] or 0
    num_partitions = balanced_partition_count(
        spark,
        max(
            math.ceil(total_bytes / BLOCK_BYTES), spark.sparkContext.defaultParallelism
        ),
    )

    def count_ngrams(block: pa.Table) -> pa.Table:
        ngrams = np.concatenate(
            [
                extract_ngrams(batch["text"])
                for batch in slice_batches(block.to_batches())
            ]
        )
        keys, counts = np.unique(
            _pack_shard_and_tag(ngrams, num_partitions), return_counts=True
        )
        offsets = run_offsets(keys >> 32)
        return pa.table(
            {
                "block": np.full(len(offsets) - 1, block["block"][0].as_py(), np.int32),
                "shard": (keys[offsets[:-1]] >> 32).astype(np.int32),
                "tags": pack(keys.astype(np.uint32), offsets),
                "counts": pack(counts.astype(np.uint32), offsets),
            }
        )

    def map_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        tags, totals, offsets = _unpack_messages(replies)
        repeated_keys = pd.Index(
            replies["shard"]
            .to_numpy()
            .astype(np.int64)[offsets_to_row_indices(offsets)]
            << 32
            | tags
        )
        totals_with_default = np.append(totals, 1).astype(np.int64)

        def lookup_frequencies(ngrams: np.ndarray) -> np.ndarray:
            return totals_with_default[
                repeated_keys.get_indexer(_pack_shard_and_tag(ngrams, num_partitions))
            ]

        return pa.concat_tables(
            pa.table(map_batch(batch, lookup_frequencies))
            for batch in slice_batches(block.to_batches())
        )

    # Both passes over the blocks reuse the same shuffle.
    docs_with_block = keyed_docs.selectExpr(
        "*",
        f"int(pmod(xxhash64({', '.join(IDENTITY_COLUMNS)}), {num_partitions})) AS block",
    )
    blocks = group_round_robin(docs_with_block, "block", num_partitions)
    replies = group_round_robin(
        blocks.applyInArrow(count_ngrams, MESSAGE_SCHEMA), "shard", num_partitions
    ).applyInArrow(_aggregate_shard_counts, MESSAGE_SCHEMA)
    return blocks.cogroup(
        group_round_robin(replies, "block", num_partitions)
    ).applyInArrow(map_block, schema)
