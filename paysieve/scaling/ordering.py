"""Running totals, ranks and exact quantiles over groups of any size.

A standard window processes a whole group in one task. This module splits each group into ordered *blocks* instead.
The group-level window sees only one summary row per block, producing offsets that let blocks run in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paysieve.functions.columns import aliased_columns
from paysieve.sources.scratch import checkpoint

# Amounts are binned on a log scale into blocks about 0.1% wide. All possible amounts fit in 140,000 blocks.
BLOCKS_PER_LOG_UNIT = 1000


def assign_sorted_blocks(distinct_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows into similarly sized blocks, adding a ``block`` ID non-decreasing in ``order_by``."""
    tie_breakers = [column for column in distinct_df.columns if column not in order_by]
    partitioned = distinct_df.repartitionByRange(*order_by, *tie_breakers)
    return checkpoint(partitioned.selectExpr("*", "spark_partition_id() AS block"))


def assign_sorted_blocks_with_duplicates(
    df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Apply :func:`assign_sorted_blocks` with a temporary row ID so that duplicate rows can span blocks."""
    indexed = checkpoint(df.selectExpr("*", "monotonically_increasing_id() AS row_id"))
    return assign_sorted_blocks(indexed, order_by).drop("row_id")


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **functions: str
) -> DataFrame:
    """Add running aggregates, partitioned by ``keys``, to a DataFrame that has a ``block`` column.

    Each keyword argument maps a column to ``sum``, ``min`` or ``max``. The result has ``running_<column>``,
    up to and including the current row, and ``overall_<column>``, over the whole group.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    preceding_window = f"{partition_clause} ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    group_window = f"{partition_clause} ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    running_window = (
        f"PARTITION BY {', '.join([*keys, 'block'])} ORDER BY is_opening DESC, {', '.join(order_by)} "
        "ROWS UNBOUNDED PRECEDING"
    )
    aggregates = {
        column: f"{function}({column})" for column, function in functions.items()
    }

    block_totals = df.groupBy(*keys, "block").agg(*aliased_columns(**aggregates))
    block_offsets = block_totals.selectExpr(
        *keys,
        "block",
        "true AS is_opening",
        *(
            f"{sql} OVER ({preceding_window}) AS {column}"
            for column, sql in aggregates.items()
        ),
        *(
            f"{sql} OVER ({group_window}) AS overall_{column}"
            for column, sql in aggregates.items()
        ),
    )
    with_offsets = df.selectExpr("*", "false AS is_opening").unionByName(
        block_offsets, allowMissingColumns=True
    )
    windowed = with_offsets.selectExpr(
        *df.columns,
        "is_opening",
        *(
            f"{sql} OVER ({running_window}) AS running_{column}"
            for column, sql in aggregates.items()
        ),
        *(
            f"first(overall_{column}) OVER ({running_window}) AS overall_{column}"
            for column in aggregates
        ),
    )
    return windowed.filter("NOT is_opening").drop("is_opening", "block")


def compute_amount_distribution(
    df: DataFrame, amount_column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact distribution of ``amount_column`` within ``keys``, with one row per distinct non-null value.

    ``copies`` is the value's frequency, and its ascending ranks run from ``first_rank`` to ``last_rank`` out of
    ``group_size``. ``group_mean`` is the mean of the whole group.
    """
    value_counts = (
        df.groupBy(*keys, amount_column)
        .agg(*aliased_columns(copies=f"count({amount_column})"))
        .filter("copies > 0")
    )
    amount_expr = f"CAST({amount_column} AS DOUBLE)"
    binned = value_counts.selectExpr(
        "*",
        f"copies * {amount_expr} AS volume",
        f"floor({BLOCKS_PER_LOG_UNIT} * signum({amount_expr}) * log1p(abs({amount_expr}))) AS block",
    )
    return with_running_aggregates(
        binned, keys, [amount_column], copies="sum", volume="sum"
    ).selectExpr(
        *value_counts.columns,
        "running_copies - copies + 1 AS first_rank",
        "running_copies AS last_rank",
        "overall_copies AS group_size",
        "overall_volume / overall_copies AS group_mean",
    )
