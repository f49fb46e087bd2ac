"""Exact deduplication using an extendible hash index on shared storage.

The index stores each distinct text once. A directory maps the leading bits of its key to a *bucket*. A bucket that
would exceed a task's capacity is split on the next bit, and the directory doubles when the split exceeds its depth
(Fagin, Nievergelt, Pippenger and Strong, 1979).

A single task processes each bucket's stored and incoming texts. It chains entries with the same key and compares their
bytes, so hash collisions never merge different texts. Duplicates within a batch are pre-aggregated before the shuffle
to limit skew: if one text makes up a third of the corpus, its task receives only one copy in thousands.
"""

import collections
import dataclasses
import hashlib
import itertools
import json
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paysieve.functions.columns import aliased_columns
from paysieve.llm.arrays import offsets_to_row_indices, run_offsets
from paysieve.llm.identity import (
    IDENTITY_COLUMNS,
    with_identity_columns,
    filter_by_identity,
)
from paysieve.llm.tasks import group_round_robin, map_slices
from paysieve.session import changed_setting
from paysieve.sources import files
from paysieve.sources.scratch import (
    SHUFFLE_CLEANUP_KEY,
    checkpoint,
    scratch_folder,
    scratch_scope,
)

# Matches runs of whitespace, except single spaces, which are already normalised.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

BUCKET_BYTES = 32 * 2**20
ENTRY_BYTES = 400
MERGED_BYTES = 16 * 2**20

# Caps the size of the broadcast directory. At the default bucket size, this supports 140 TB of distinct text.
MAX_DEPTH = 22

# Bucket files hold one row with text per index entry, and one row with null text per ``arrival`` in the latest insert.
BUCKET_SCHEMA = pa.schema(
    [
        ("key", pa.int64()),
        ("text", pa.binary()),
        ("keep_id", pa.int64()),
        ("copies", pa.int64()),
        ("arrival", pa.int64()),
        ("stays", pa.bool_()),
        ("bucket", pa.int32()),
    ]
)


class BucketDirectory:
    """Maps the leading ``depth`` bits of a key to its bucket.

    A bucket id is a 1 bit followed by its keys' common bit prefix, so ``b`` splits into ``2b`` and ``2b + 1``.
    """

    def __init__(self, buckets: list[int]):
        self.depth = max(buckets).bit_length() - 1
        self.slots = np.zeros(2**self.depth, np.int32)
        for bucket in buckets:
            self._point_to(bucket)

    def _point_to(self, bucket: int) -> None:
        unused_bits = self.depth + 1 - bucket.bit_length()
        first_slot = (bucket << unused_bits) - len(self.slots)
        self.slots[first_slot : first_slot + 2**unused_bits] = bucket

    def split(self, bucket: int, levels: int = 1) -> None:
        """Recursively split a bucket up to ``levels`` deep, doubling the directory whenever it needs another bit."""
        if levels and bucket.bit_length() <= MAX_DEPTH:
            if bucket.bit_length() > self.depth:
                self.slots, self.depth = self.slots.repeat(2), self.depth + 1
            for child in (2 * bucket, 2 * bucket + 1):
                self._point_to(child)
                self.split(child, levels - 1)

    def locate(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column by looking up each row's ``key``."""
        slots = df.sparkSession.createDataFrame(
            pa.table({"slot": np.arange(len(self.slots)), "bucket": self.slots})
        )
        slot = F.shiftright(F.shiftrightunsigned("key", 32), 32 - self.depth)
        return df.withColumn("slot", slot).join(F.broadcast(slots), "slot").drop("slot")


@dataclasses.dataclass(slots=True)
class _IndexEntry:
    """A distinct text. ``precedence`` is the sort key of the retained copy; a stored copy always sorts first."""

    text: bytes
    precedence: tuple
    keep_id: int | None
    copies: int = 0
    arrivals: list[int] = dataclasses.field(default_factory=list)

    def rows(self, key: int, bucket: int) -> Iterator[tuple]:
        yield key, self.text, self.keep_id, self.copies, None, None, bucket
        for arrival in self.arrivals:
            yield key, None, self.keep_id, self.copies, arrival, self.precedence[
                -1:
            ] == (arrival,), bucket


def _process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chains: dict[int, list[_IndexEntry]] = collections.defaultdict(list)
    for batch in batches:
        columns = batch.select(
            ["bucket", "key", "text", "keep_id", "copies", "arrival", *IDENTITY_COLUMNS]
        ).to_pydict()
        for bucket, key, text, doc_id, copies, arrival, *identity in zip(
            *columns.values(), strict=True
        ):
            precedence = () if arrival is None else (*identity, arrival)
            entry = next((entry for entry in chains[key] if entry.text == text), None)
            if entry is None:
                chains[key].append(entry := _IndexEntry(text, precedence, doc_id))
            elif precedence < entry.precedence:
                entry.precedence, entry.keep_id = precedence, doc_id
            entry.copies += copies
            entry.arrivals += precedence[-1:]
    rows = (
        row
        for key, chain in chains.items()
        for entry in chain
        for row in entry.rows(key, bucket)
    )
    for chunk in itertools.batched(rows, 2000):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=BUCKET_SCHEMA)


def _prepare_index_inserts(docs: DataFrame, key_bits: int) -> DataFrame:
    """Return one row per document. Duplicates in a batch share an ``arrival`` id, and only the first has the text."""

    def combine_duplicates(batch: pa.RecordBatch) -> dict:
        texts = pc.dictionary_encode(
            pc.replace_substring_regex(
                batch["text"].cast(pa.binary()), WHITESPACE_PATTERN, " "
            )
        )
        digests = [
            hashlib.sha256(text.as_buffer()).digest() for text in texts.dictionary
        ]
        keys = np.array(
            [int.from_bytes(digest[:8], signed=True) for digest in digests]
        ) & -(2 ** (64 - key_bits))
        order = np.lexsort((batch["variant"], batch["id_order"], texts.indices))
        text_indices = texts.indices.to_numpy()[order]
        group_offsets = run_offsets(text_indices)
        index_in_group = (
            np.arange(len(batch)) - group_offsets[offsets_to_row_indices(group_offsets)]
        )
        return {
            name: batch[name].take(order) for name in ("doc_id", *IDENTITY_COLUMNS)
        } | {
            "behind": index_in_group,
            "copies": np.diff(group_offsets)[text_indices],
            "key": keys[text_indices],
            "digest": pa.array(digests).take(text_indices),
            "text": texts.dictionary.take(
                pa.array(text_indices, mask=index_in_group > 0)
            ),
        }

    schema = "doc_id long, id_order long, variant long, behind long, copies long, key long, digest binary, text binary"
    combined = map_slices(
        with_identity_columns(docs), combine_duplicates, schema, size=MERGED_BYTES
    )
    return combined.selectExpr(
        "*",
        "monotonically_increasing_id() - behind AS arrival",
        "length(text) AS bytes",
    )


class HashIndex:
    """A single-writer extendible hash index stored in the shared folder ``path``.

    An insert writes the affected buckets to a new folder, then commits by creating a bucket manifest under
    ``directory``. Nothing is overwritten, so a job can safely be interrupted at any point. Keys have ``key_bits``
    bits; fewer bits lengthen the collision chains but do not change the results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = 64,
    ):
        self.spark = spark
        self.path = path
        self.bucket_bytes = bucket_bytes
        self.key_bits = key_bits

    def _version(self) -> int:
        return int(
            files.find_max_name(self.spark, f"{self.path}/directory", ".json") or 0
        )

    def _listing_path(self, version: int) -> str:
        return f"{self.path}/directory/{version:010d}.json"

    def buckets(self) -> dict[int, str | None]:
        """Map each bucket to its folder relative to ``path``, or to ``None`` if the bucket is empty."""
        if not (version := self._version()):
            return {1: None}
        manifest = json.loads(files.read_text(self.spark, self._listing_path(version)))
        if manifest["key_bits"] != self.key_bits:
            raise ValueError(
                f"The index at {self.path} has keys of {manifest['key_bits']} bits"
            )
        return dict(manifest["buckets"])

    def _read(self, *folders: str) -> DataFrame:
        paths = (f"{self.path}/{folder}" for folder in folders)
        return self.spark.read.schema(from_arrow_schema(BUCKET_SCHEMA)).parquet(*paths)

    def _make_room(self, directory: BucketDirectory, texts: DataFrame) -> None:
        """Split buckets until each fits in ``bucket_bytes``, has only one key, or reaches ``MAX_DEPTH``."""
        keys = checkpoint(
            texts.groupBy("key").agg(
                *aliased_columns(bytes=f"max(bytes) + {ENTRY_BYTES}")
            )
        )
        needs_split = (
            f"bytes > {self.bucket_bytes} AND n_keys > 1 AND bucket < {2**MAX_DEPTH}"
        )
        while True:
            sizes = (
                directory.locate(keys)
                .groupBy("bucket")
                .agg(*aliased_columns(bytes="sum(bytes)", n_keys="count(*)"))
            )
            if not (oversized := sizes.where(needs_split).collect()):
                return
            for bucket, size, n_keys in oversized:
                directory.split(
                    bucket, math.ceil(math.log2(min(size / self.bucket_bytes, n_keys)))
                )

    def insert(self, docs: DataFrame) -> DataFrame:
        """Insert documents and return their :func:`find_duplicates` columns plus ``IDENTITY_COLUMNS``.

        A text that is already indexed retains its ``keep_id``, and ``group_size`` is cumulative across inserts.
        """
        folders = self.buckets()
        directory = BucketDirectory(list(folders))
        target = f"buckets/{uuid.uuid4().hex}"
        with scratch_scope(keep_last=True):
            inserts = checkpoint(_prepare_index_inserts(docs, self.key_bits))
            incoming = (
                inserts.where("behind = 0")
                .withColumnRenamed("doc_id", "keep_id")
                .drop("behind", "digest")
            )
            affected_buckets = directory.locate(incoming).select("bucket").distinct()
            affected_folders = [
                folders.pop(row.bucket) for row in affected_buckets.collect()
            ]
            stored = self._read(*filter(None, affected_folders)).where(
                "text IS NOT NULL"
            )
            stored = stored.selectExpr(
                "key", "text", "keep_id", "copies", "length(text) AS bytes"
            )
            texts = incoming.unionByName(stored, allowMissingColumns=True)

            self._make_room(directory, texts)
            grouped = group_round_robin(
                directory.locate(texts), "bucket", len(directory.slots)
            )
            updated = grouped.applyInArrow(
                _process_bucket, from_arrow_schema(BUCKET_SCHEMA)
            )
            with changed_setting(self.spark, SHUFFLE_CLEANUP_KEY, "true"):
                updated.write.parquet(
                    f"{self.path}/{target}", partitionBy="bucket", compression="zstd"
                )
            dedup_results = self._read(target).selectExpr(
                "arrival", "keep_id", "copies AS group_size", "stays"
            )
            result = checkpoint(
                inserts.join(dedup_results, "arrival").selectExpr(
                    "doc_id",
                    "keep_id",
                    "group_size",
                    "stays AND behind = 0 AS kept",
                    "lower(hex(digest)) AS text_sha256",
                    *IDENTITY_COLUMNS,
                )
            )
        self._commit(directory, folders, target)
        return result

    def _commit(
        self, directory: BucketDirectory, unchanged: dict[int, str | None], target: str
    ) -> None:
        written = set(files.list_names(self.spark, f"{self.path}/{target}"))
        buckets = [
            (
                bucket,
                (
                    f"{target}/bucket={bucket}"
                    if f"bucket={bucket}" in written
                    else unchanged.get(bucket)
                ),
            )
            for bucket in np.unique(directory.slots).tolist()
        ]
        manifest = json.dumps({"key_bits": self.key_bits, "buckets": buckets})
        files.create_text(self.spark, self._listing_path(self._version() + 1), manifest)


def _deduplicate_with_temp_index(docs: DataFrame) -> DataFrame:
    with scratch_folder(docs.sparkSession, "index") as path:
        return HashIndex(docs.sparkSession, path).insert(docs)


def find_duplicates(docs: DataFrame) -> DataFrame:
    """Group rows whose texts are identical after collapsing each run of ASCII whitespace to a single space.

    For each input row, returns ``doc_id``, the retained row's id as ``keep_id``, ``group_size``, a ``kept`` flag and
    the ``text_sha256`` of the normalised text. Exactly one row per group is kept, even among fully identical rows:
    the one with the smallest ``doc_id``, with nulls last. Null text is treated as empty.
    """
    return _deduplicate_with_temp_index(docs).drop(*IDENTITY_COLUMNS)


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_duplicates` keeps, with all their original columns unchanged."""
    return filter_by_identity(docs, _deduplicate_with_temp_index(docs).where("kept"))
