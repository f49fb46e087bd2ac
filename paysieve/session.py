"""Spark session setup for the CLI and tests. The library itself works with any session."""

import contextlib
import threading
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets AQE use a shuffled hash join when build-side partitions are small, which avoids sorting the payments.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Iterative jobs and micro-batches reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONF_LOCK = threading.Lock()
_conf_overrides: dict[tuple[SparkSession, str], tuple[str | None, int]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("paysieve").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextlib.contextmanager
def changed_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. If contexts overlap, the last to exit restores the original value."""
    with _CONF_LOCK:
        original_value, ref_count = _conf_overrides.get((spark, name)) or (
            spark.conf.get(name, None),
            0,
        )
        _conf_overrides[spark, name] = original_value, ref_count + 1
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _CONF_LOCK:
            original_value, ref_count = _conf_overrides.pop((spark, name))
            if ref_count > 1:
                _conf_overrides[spark, name] = original_value, ref_count - 1
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)
