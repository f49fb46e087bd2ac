"""Partition sizing that bounds the data per task regardless of input size.

By default Spark gives a task up to 128 MB of Parquet. Payments compress so well that this is about seven million
rows, which take gigabytes to group or sort.
"""

import contextlib
import math
import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from paysieve.session import changed_setting, get_shuffle_partitions
from paysieve.sources import files

# Target bytes per task for file scans and shuffle reads.
SPLIT_BYTES = 16 * 2**20
SHUFFLE_BYTES = 32 * 2**20

# Upper estimate of the ratio of shuffle size to Parquet size for the same rows.
SHUFFLE_EXPANSION = 8

FILE_SAMPLE_SIZE = 32

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def _get_conf_bytes(spark: SparkSession, name: str) -> int:
    number, unit = re.fullmatch(
        "([0-9]+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _estimate_input_bytes(frame: DataFrame) -> float:
    """Estimate the total size of a DataFrame's input files from a sample of them."""
    paths = sorted(frame.inputFiles())
    sampled_paths = paths[:: len(paths) // FILE_SAMPLE_SIZE + 1]
    return (
        sum(files.size(frame.sparkSession, path) for path in sampled_paths)
        * len(paths)
        / max(len(sampled_paths), 1)
    )


def _estimate_partitions(*sources: DataFrame) -> int:
    return math.ceil(
        SHUFFLE_EXPANSION * sum(map(_estimate_input_bytes, sources)) / SHUFFLE_BYTES
    )


def get_partition_override(*sources: DataFrame) -> int | None:
    """Return the partition count needed to shuffle ``sources``, or None if the session's setting is sufficient."""
    num_partitions = _estimate_partitions(*sources)
    return (
        num_partitions
        if num_partitions > get_shuffle_partitions(sources[0].sparkSession)
        else None
    )


def get_pinned_partitions(*sources: DataFrame) -> int | None:
    """Return the partition count to pin in a plan that shuffles ``sources`` later, or None if they fit in one task.

    Even the session's own count must be pinned, or AQE coalesces the partitions into tasks of millions of narrow rows.
    """
    num_partitions = _estimate_partitions(*sources)
    return (
        max(num_partitions, get_shuffle_partitions(sources[0].sparkSession))
        if num_partitions > 1
        else None
    )


def read_with_bounded_splits(
    spark: SparkSession, read: Callable[[SparkSession, str], DataFrame], path: str
) -> DataFrame:
    """Load ``path`` using ``read``, with a split size limit that applies whenever the result is evaluated.

    Spark splits files using the config of the session that opened them, so they are read through a cloned session.
    """
    reader_session = spark.newSession()
    settings = spark.conf.getAll | {
        MAX_PARTITION_BYTES_KEY: str(
            min(_get_conf_bytes(spark, MAX_PARTITION_BYTES_KEY), SPLIT_BYTES)
        )
    }
    for name, value in settings.items() - reader_session.conf.getAll.items():
        reader_session.conf.set(name, value)
    df = read(reader_session, path)
    # A union inherits the session of its left side, so downstream operations run in the caller's session.
    return spark.createDataFrame([], df.schema).limit(0).union(df)


@contextlib.contextmanager
def bounded_tasks(*sources: DataFrame) -> Iterator[None]:
    """Bound task size for jobs run inside the context by scaling the task count with the size of ``sources``.

    Session settings that already give smaller tasks are preserved. DataFrames evaluated after the context exits are
    not affected, so expensive steps must end in a checkpoint.
    """
    spark = sources[0].sparkSession
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    settings = {
        MAX_PARTITION_BYTES_KEY: min(
            _get_conf_bytes(spark, MAX_PARTITION_BYTES_KEY), SPLIT_BYTES
        ),
        advisory_size_key: min(
            _get_conf_bytes(spark, advisory_size_key), SHUFFLE_BYTES
        ),
        # Parquet files can only be split at row group boundaries.
        "parquet.block.size": SPLIT_BYTES // 2,
    }
    if num_partitions := get_partition_override(*sources):
        # Set both, because initialPartitionNum only applies when AQE partition coalescing is enabled.
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = (
            num_partitions
        )
        settings["spark.sql.shuffle.partitions"] = num_partitions
    with contextlib.ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(changed_setting(spark, name, str(value)))
        yield
