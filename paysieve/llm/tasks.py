"""Helpers for running this package's Python code in Spark tasks, on batches of bounded size."""

import io
import math
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession

from paysieve.session import get_shuffle_partitions
from paysieve.sources import files
from paysieve.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

# Vectorized code needs tens of bytes of memory per byte of text, so tasks process this much text at a time.
SLICE_BYTES = 2 * 2**20

# Spark strings can contain invalid UTF-8, which Python rejects.
VALID_TEXT = "make_valid_utf8(CAST(text AS STRING))"

_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def _iter_module_sources(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Ship the package source to the executors, once per application, so they do not need it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_name = __name__.partition(".")[0]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_module_sources(
            resources.files(package_name), package_name
        ):
            archive.writestr(name, source)
    path = f"{new_scratch_path(spark, package_name)}.zip"
    files.create_file(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_uri(spark, path))
    _contexts_with_library.add(spark.sparkContext)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the ``doc_id`` and ``text`` columns used by the operators, replacing null text with an empty string."""
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", f"coalesce({VALID_TEXT}, '') AS text"
    )


def balanced_partition_count(spark: SparkSession, min_partitions: int) -> int:
    """Round ``min_partitions`` up so that :func:`group_round_robin` gives every task the same number of partitions."""
    n_tasks = min(min_partitions, get_shuffle_partitions(spark))
    return n_tasks * math.ceil(min_partitions / n_tasks)


def group_round_robin(
    df: DataFrame, partition_col: str, n_partitions: int
) -> GroupedData:
    """Group by an integer partition id, assigned to tasks round-robin. Hashing would give some tasks 3x their share."""
    return df.repartitionById(
        min(n_partitions, get_shuffle_partitions(df.sparkSession)), partition_col
    ).groupBy(partition_col)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices with about ``size`` bytes of a text or binary column. Rows are never split."""
    for batch in batches:
        # Add a fixed per-row overhead so that the number of empty rows in a slice is also bounded.
        row_sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + 16
        )
        starts = np.unique(
            (np.cumsum(row_sizes) - row_sizes) // size, return_index=True
        )[1].tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=False):
            yield batch.slice(start, end - start)


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    column: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a function that returns ``{name: array}`` to each slice of ``df`` from :func:`slice_batches`."""

    def apply(batches: Batches) -> Batches:
        for batch in slice_batches(batches, column, size):
            yield pa.record_batch(func(batch))

    return map_batches(df, apply, schema)
