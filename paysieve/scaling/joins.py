"""Salted equi-joins that distribute the rows of a hot key across many tasks.

Each hot key gets a number of *salts* proportional to its share of the rows, and the matching rows on the other side
are replicated once per salt. The plan is the same regardless of data size; Spark decides whether to broadcast the
other side.
"""

import contextlib
import functools
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import aliased_columns
from paysieve.session import get_shuffle_partitions

Keys = Sequence[str]

# Number of hash buckets per shuffle partition used to detect hot keys.
BUCKETS_PER_PARTITION = 32

# Bloom filter size in 64-bit words. The false positive rate is about 5% at five million keys.
BLOOM_FILTER_WORDS = 2**19


def _compute_salt_counts(
    key_counts: DataFrame, key_sets: Sequence[Keys]
) -> list[Column | None]:
    """Return a per-row salt count expression for each key set, or None if it has no hot keys, in a single pass.

    Keys are counted by hash bucket, so memory use is independent of key cardinality. A hot bucket gets enough salts
    to keep the rows per salt below half an average shuffle partition. Only buckets above that threshold are collected
    to the driver, so there are at most twice as many per key set as there are shuffle partitions.
    """
    types = dict(key_counts.dtypes)
    partitions = get_shuffle_partitions(key_counts.sparkSession)
    hashes = [
        "xxhash64(" + ", ".join(f"CAST({key} AS {types[key]})" for key in keys) + ")"
        for keys in key_sets
    ]
    buckets = [
        f"int(pmod({key_hash}, {BUCKETS_PER_PARTITION * partitions}))"
        for key_hash in hashes
    ]
    bucketed = key_counts.selectExpr(
        f"posexplode(array({', '.join(buckets)})) AS (key_set, value)", "row_count"
    )
    bucket_counts = bucketed.groupBy("key_set", "value").agg(
        *aliased_columns(row_count="sum(row_count)")
    )
    num_splits = 2 * partitions * len(key_sets)
    rows_per_salt = bucket_counts.selectExpr(
        f"greatest(sum(row_count) / {num_splits}, 1)"
    ).scalar()
    bucket_salts = bucket_counts.select(
        "key_set", "value", F.ceil(F.col("row_count") / rows_per_salt).alias("salts")
    )
    hot_buckets = sorted(bucket_salts.filter("salts > 1").collect())

    # Use Column literals: SQL text would grow with the partition count and be expensive for the driver to parse.
    salt_counts = []
    for index, bucket in enumerate(map(F.expr, buckets)):
        salts_by_bucket = {
            bucket_id: salts
            for key_set, bucket_id, salts in hot_buckets
            if key_set == index
        }
        salt_count = F.create_map(
            *(F.lit(part) for entry in salts_by_bucket.items() for part in entry)
        )[bucket]
        salt_counts.append(
            F.when(bucket.isin(*salts_by_bucket), salt_count).otherwise(1)
            if salts_by_bucket
            else None
        )
    return salt_counts


def _select_keys_with_unit_count(
    rows: DataFrame, key_sets: Sequence[Keys]
) -> DataFrame:
    return rows.selectExpr(
        *dict.fromkeys(key for keys in key_sets for key in keys), "1 AS row_count"
    )


def _with_join_salt(rows: DataFrame, salt_count: Column | None) -> DataFrame:
    # Salting by input partition ID spreads out duplicate rows and is deterministic across task retries.
    salt = (
        F.lit(0) if salt_count is None else F.pmod(F.spark_partition_id(), salt_count)
    )
    return rows.withColumn("join_salt", salt)


def _salted_join(
    salted_rows: DataFrame,
    table: DataFrame,
    keys: Keys,
    salt_count: Column | None,
    how: str,
    partitions: int | None = None,
) -> DataFrame:
    salts = (
        F.lit(0)
        if salt_count is None
        else F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    salted_table = table.withColumn("join_salt", salts)
    if partitions:
        # Spark co-partitions the rows with the table unless it is broadcast. It ignores a constant salt as a join key.
        salted_table = salted_table.repartition(
            partitions, *(keys if salt_count is None else [*keys, "join_salt"])
        )
    return salted_rows.join(salted_table, [*keys, "join_salt"], how).drop("join_salt")


def lookup_many(
    rows: DataFrame,
    tables: Sequence[tuple[DataFrame, Keys]],
    how: str = "left",
    key_counts: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join several tables to ``rows``, each on its own join keys from ``rows``. ``how`` is inner, left, semi or anti.

    Detecting hot keys requires a scan of the key columns of ``rows``. To skip that scan, pass precomputed
    ``key_counts`` containing the key columns and a ``row_count``.

    ``partitions`` sets the task count of any join that shuffles ``rows``, regardless of when the result is evaluated.
    It must be at least the session's number of shuffle partitions.
    """
    key_sets = [keys for _, keys in tables]
    salt_counts = _compute_salt_counts(
        (
            _select_keys_with_unit_count(rows, key_sets)
            if key_counts is None
            else key_counts
        ),
        key_sets,
    )
    for (table, keys), salt_count in zip(tables, salt_counts, strict=True):
        rows = _salted_join(
            _with_join_salt(rows, salt_count), table, keys, salt_count, how, partitions
        )
    return rows


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Keys,
    how: str = "left",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``table`` to ``rows``, salting any hot keys in ``rows``. Null keys never match."""
    return lookup_many(rows, [(table, keys)], how, key_counts)


def lookup_null_safe(
    rows: DataFrame, table: DataFrame, keys: Keys, how: str = "left"
) -> DataFrame:
    """Perform a :func:`lookup` with null-safe equality on the join keys."""
    key_struct = f"struct({', '.join(keys)}) AS join_key"
    joined = lookup(
        rows.selectExpr("*", key_struct),
        table.selectExpr("*", key_struct).drop(*keys),
        ["join_key"],
        how,
    )
    return joined.drop("join_key")


def bloom_prefilter(rows: DataFrame, table: DataFrame, keys: Keys) -> DataFrame:
    """Keep all ``rows`` whose keys are in ``table``, plus some false positives, without shuffling ``rows``.

    Use this to reduce the input to an exact join or aggregation. Matching is null-safe. Only a Bloom filter of
    bounded size is broadcast, so the false positive rate grows with the number of keys in ``table``.
    """
    types = dict(rows.dtypes)
    key_hash = F.xxhash64(*(F.col(key).cast(types[key]) for key in keys))
    word_index = F.pmod(key_hash, F.lit(BLOOM_FILTER_WORDS))
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright(key_hash, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    hash_columns = {"key_hash": key_hash, "filter_word": word_index}
    bloom_filter = (
        table.withColumns(hash_columns)
        .groupBy("filter_word")
        .agg(*aliased_columns(filter_bits=f"bit_or({bit_mask})"))
    )
    probed = rows.withColumns(hash_columns).join(
        F.broadcast(bloom_filter), "filter_word"
    )
    return probed.filter(f"(({bit_mask}) & ~filter_bits) = 0").select(*rows.columns)


@contextlib.contextmanager
def repeated_lookups(
    rows: DataFrame, keys: Keys
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function for repeated inner joins against ``rows``, which are shuffled once and cached.

    If an executor is lost, its partitions are recomputed from lineage.
    """
    [salt_count] = _compute_salt_counts(
        _select_keys_with_unit_count(rows, [keys]), [keys]
    )
    partitioned = _with_join_salt(rows, salt_count).repartition(
        get_shuffle_partitions(rows.sparkSession), *keys, "join_salt"
    )
    cached = partitioned.sortWithinPartitions(*keys, "join_salt").persist()
    try:
        yield lambda table: _salted_join(cached, table, keys, salt_count, "inner")
    finally:
        cached.unpersist()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_all(single_row_dfs)
    return unioned.selectExpr(
        *(f"max({column}) AS {column}" for column in unioned.columns)
    )
