"""A compact binary format for the token ids of a corpus.

Ids are replaced by their frequency rank, so the most frequent tokens get the smallest values. Each rank takes one to
four bytes. Lengths are stored separately from the data, four per *control byte*, so a reader finds all boundaries with
one lookup in a 256-row table (Lemire, Kurz and Rupp, "Stream VByte", 2018).

A corpus is stored as a directory. All numbers are little-endian.

- ``ranking.bin``: the 32-bit token id for each rank.
- ``shards/*.tok``: frames of whole documents. Reading shards in filename order gives ascending ``doc_id``.
- ``manifest/``: Parquet with ``shard``, ``start``, ``n_docs`` and ``n_tokens``. It is written last, and shards that it
  does not list are ignored.

A frame consists of a ``HEADER``, one ``DOCUMENT_DTYPE`` record per document, the control bytes and the data bytes.
"""

import itertools
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.arrays import lengths_to_offsets, pack, run_offsets, unpack
from paysieve.llm.identity import IDENTITY_COLUMNS, with_identity_columns
from paysieve.llm.tasks import Batches, map_batches, slice_batches
from paysieve.llm.tokens import ID_TYPE, tokenize
from paysieve.scaling.ordering import with_running_aggregates, assign_sorted_blocks
from paysieve.session import get_shuffle_partitions
from paysieve.sources import files
from paysieve.sources.scratch import checkpoint, scratch_scope

MAGIC = b"TOK1"
# Magic bytes, document count, body size in bytes, and CRC-32 of the body.
HEADER = struct.Struct("<4sIQI")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
MANIFEST_SCHEMA = "shard string, start long, n_docs long, n_tokens long"

SHARD_BYTES = 16 * 2**20

# Lookup tables from each control byte to the byte lengths and bit masks of its four values.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(np.uint8)
MASKS = (2 ** (8 * LENGTHS.astype(np.int64)) - 1).astype(ID_TYPE)


def encode_values(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit integers as Stream VByte: control bytes followed by data bytes."""
    byte_mask = np.ones((len(values), 4), bool)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    for byte_index in (1, 2, 3):
        byte_mask[:, byte_index] = needs_byte = values >= 2 ** (8 * byte_index)
        codes[: len(values)] += needs_byte
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return (
        control.tobytes()
        + values.astype(ID_TYPE).view(np.uint8).compress(byte_mask.ravel()).tobytes()
    )


def decode_values(encoded: bytes, count: int) -> np.ndarray:
    """Decode ``count`` integers from the output of :func:`encode_values`."""
    control = np.frombuffer(encoded, np.uint8, -(-count // 4))
    lengths = LENGTHS.take(control, axis=0).ravel()[:count]
    data = encoded[len(control) :] + bytes(3)
    uint32_view = np.ndarray(len(data) - 3, ID_TYPE, data, strides=(1,))
    return (
        uint32_view.take(lengths_to_offsets(lengths)[:-1])
        & MASKS.take(control, axis=0).ravel()[:count]
    )


def _encode_frame(batch: pa.RecordBatch, id_to_rank: np.ndarray) -> bytes:
    ids, offsets = unpack(batch["ids"], ID_TYPE)
    documents = np.zeros(len(batch), DOCUMENT_DTYPE)
    documents["doc_id"] = batch["doc_id"].fill_null(0)
    documents["has_id"] = batch["doc_id"].is_valid()
    documents["n_tokens"] = np.diff(offsets)
    body = documents.tobytes() + encode_values(id_to_rank.take(ids))
    return HEADER.pack(MAGIC, len(batch), len(body), zlib.crc32(body)) + body


def read_frames(
    shard: bytes, rank_to_id: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each frame's ``DOCUMENT_DTYPE`` records and token ids. Raise ``ValueError`` on a corrupt frame."""
    offset = 0
    while offset < len(shard):
        magic, n_docs, size, checksum = HEADER.unpack(
            shard[offset : offset + HEADER.size].ljust(HEADER.size, b"\xff")
        )
        body = shard[offset + HEADER.size : offset + HEADER.size + size]
        if (magic, size, checksum) != (MAGIC, len(body), zlib.crc32(body)):
            raise ValueError(f"The frame at byte {offset} is damaged")
        documents = np.frombuffer(body, DOCUMENT_DTYPE, n_docs)
        yield documents, rank_to_id.take(
            decode_values(body[documents.nbytes :], int(documents["n_tokens"].sum()))
        )
        offset += HEADER.size + size


def _count_ids(batches: Batches) -> Batches:
    totals = np.zeros(0, np.int64)
    for batch in slice_batches(batches, "ids"):
        counts = np.bincount(unpack(batch["ids"], ID_TYPE)[0], minlength=len(totals))
        counts[: len(totals)] += totals
        totals = counts
    yield pa.record_batch({"id": np.flatnonzero(totals), "uses": totals[totals > 0]})


def _rank_ids_by_frequency(tokens: DataFrame) -> np.ndarray:
    """Return observed token ids by descending frequency, then ascending id. Vocabulary size bounds the collect."""
    counts = (
        map_batches(tokens.select("ids"), _count_ids, "id long, uses long")
        .groupBy("id")
        .sum("uses")
        .collect()
    )
    return np.array(
        [token_id for token_id, _ in sorted(counts, key=lambda row: (-row[1], row[0]))],
        ID_TYPE,
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://"))


class _ShardBuffer:
    """Buffers the frames of documents with consecutive positions until they are saved as one shard file."""

    def __init__(self, start_position: int):
        self.name = f"{start_position:020d}.tok"
        self.next_place = start_position
        self.content = bytearray()
        self.n_docs = self.n_tokens = 0

    def add(self, batch: pa.RecordBatch, id_to_rank: np.ndarray) -> None:
        self.content += _encode_frame(batch, id_to_rank)
        self.next_place += len(batch)
        self.n_docs += len(batch)
        self.n_tokens += len(unpack(batch["ids"], ID_TYPE)[0])

    def save(self, shards_uri: str) -> pa.RecordBatch:
        """Write the shard atomically and return its manifest entry. A retried task rewrites the same bytes."""
        fs, shards_dir = _resolve_filesystem(shards_uri)
        temp_path = f"{shards_dir}/_{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(self.content)
        fs.move(temp_path, f"{shards_dir}/{self.name}")
        return pa.record_batch(
            {"shard": [self.name], "n_docs": [self.n_docs], "n_tokens": [self.n_tokens]}
        )


def _write_shards(
    tokens: DataFrame, shards_uri: str, rank_to_id: np.ndarray, shard_bytes: int
) -> DataFrame:
    id_to_rank = np.zeros(int(rank_to_id.max(initial=0)) + 1, ID_TYPE)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    def write_partition(batches: Batches) -> Batches:
        shard = None
        for batch in slice_batches(batches, "ids", min(shard_bytes, 2**20)):
            positions = batch["place"].to_numpy()
            for start, end in itertools.pairwise(
                run_offsets(positions - np.arange(len(positions)))
            ):
                if shard and (
                    shard.next_place != positions[start]
                    or len(shard.content) >= shard_bytes
                ):
                    yield shard.save(shards_uri)
                    shard = None
                shard = shard or _ShardBuffer(int(positions[start]))
                shard.add(batch[start:end], id_to_rank)
        if shard:
            yield shard.save(shards_uri)

    return map_batches(
        tokens, write_partition, "shard string, n_docs long, n_tokens long"
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids to ``path``, a new directory on shared storage.

    Each input row is one document. Null or empty text produces only ``end_id``. Rows with a null ``doc_id`` sort last,
    and ties on ``doc_id`` are broken by a hash. Empty input produces a corpus with no shards.
    """
    spark = docs.sparkSession
    if files.list_names(spark, path):
        raise FileExistsError(path)
    sorted_docs = (
        with_identity_columns(docs)
        .repartitionByRange(*IDENTITY_COLUMNS)
        .sortWithinPartitions(*IDENTITY_COLUMNS)
    )
    with scratch_scope():
        # Persist row positions so the order is stable however the checkpoint is partitioned on read.
        tokenized = tokenize(sorted_docs, tokenizer_path, end_id).withColumn(
            "place", F.monotonically_increasing_id()
        )
        tokens = checkpoint(tokenized)
        rank_to_id = _rank_ids_by_frequency(tokens)
        files.create_file(spark, f"{path}/ranking.bin", rank_to_id.tobytes())
        files.make_folder(spark, f"{path}/shards")
        shards = _write_shards(
            tokens, files.qualify_uri(spark, f"{path}/shards"), rank_to_id, shard_bytes
        )
        running_totals = with_running_aggregates(
            assign_sorted_blocks(checkpoint(shards), ["shard"]),
            [],
            ["shard"],
            n_tokens="sum",
        )
        manifest = running_totals.selectExpr(
            "shard", "running_n_tokens - n_tokens AS start", "n_docs", "n_tokens"
        )
        manifest.write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and binary ``ids``.

    Only the manifest is shuffled; each task opens its own shards. A missing or corrupt shard fails the job.
    """
    rank_to_id = np.frombuffer(files.read_file(spark, f"{path}/ranking.bin"), ID_TYPE)
    shards_uri = files.qualify_uri(spark, f"{path}/shards")

    def read_shard(shard: str, start: int, n_docs: int) -> Batches:
        fs, shards_dir = _resolve_filesystem(shards_uri)
        with fs.open_input_stream(f"{shards_dir}/{shard}") as stream:
            content = stream.read()
        for documents, ids in read_frames(content, rank_to_id):
            offsets = lengths_to_offsets(documents["n_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pack(ids, offsets),
                }
            )
            start = start + len(ids)
            n_docs = n_docs - len(documents)
        if n_docs:
            raise ValueError(
                f"Shard {shard} does not hold the documents that the manifest lists"
            )

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_shard(**entry)

    manifest = (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(f"{path}/manifest")
        .select("shard", "start", "n_docs")
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        manifest.repartition(get_shuffle_partitions(spark)), read_partition, schema
    )
