"""Exact data quality profiling of the payments table, to run before relying on alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import (
    prevent_filter_pushdown,
    sql_literal,
    aliased_columns,
    explode_rows,
)
from paysieve.functions.exact import percentage
from paysieve.scaling.joins import bloom_prefilter, combine_single_rows
from paysieve.scaling.ordering import compute_amount_distribution
from paysieve.scaling.sizing import bounded_tasks
from paysieve.schema import PAIR_KEY
from paysieve.sources.scratch import checkpoint

# Distinct counts in the dataset profile: output column -> categorical source column.
CATEGORY_COUNTS = {
    "distinct_payment_currencies": "payment_currency",
    "distinct_received_currencies": "received_currency",
    "distinct_sender_locations": "sender_bank_location",
    "distinct_receiver_locations": "receiver_bank_location",
    "distinct_payment_types": "payment_type",
    "distinct_transaction_patterns": "transaction_pattern",
}


def raw_row_count(raw_df: DataFrame) -> DataFrame:
    """Return the raw table's row count as a single-row DataFrame."""
    return raw_df.selectExpr("count(*) AS total_rows")


def preview(df: DataFrame, order_by: Sequence[str], limit: int = 5) -> DataFrame:
    """Return the first rows by ``order_by``, nulls last. The remaining columns break ties deterministically."""
    sort_columns = [
        *order_by,
        *(column for column in df.columns if column not in order_by),
    ]
    return df.orderBy(*(F.asc_nulls_last(column) for column in sort_columns)).limit(
        limit
    )


def _count_column_values(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each value, cast to string, in each of the given columns."""
    unpivot_expr = explode_rows(
        {"column_name": sql_literal(column), "value": f"CAST({column} AS STRING)"}
        for column in columns
    )
    return (
        df.selectExpr(*group_by, unpivot_expr)
        .groupBy(*group_by, "column_name", "value")
        .agg(*aliased_columns(copies="count(*)"))
    )


def _describe_columns(df: DataFrame) -> list[dict[str, str]]:
    return [
        {
            "column_position": str(position),
            "column_name": sql_literal(name),
            "data_type": sql_literal(data_type),
        }
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]


def schema_overview(df: DataFrame) -> DataFrame:
    """Return the position, name, data type and non-null count of each column."""
    counts = df.selectExpr(*(f"count({column}) AS {column}" for column in df.columns))
    column_metadata = zip(_describe_columns(df), df.columns, strict=True)
    return counts.selectExpr(
        explode_rows(
            {**fields, "non_null_count": column} for fields, column in column_metadata
        )
    )


def compute_value_statistics(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count non-null, null and distinct values per group and column. Null counts as one distinct value."""
    aggregates = aliased_columns(
        non_null_count="sum(IF(value IS NULL, 0, copies))",
        null_count="sum(IF(value IS NULL, copies, 0))",
        distinct_values="count(*)",
    )
    return (
        _count_column_values(df, columns, group_by)
        .groupBy(*group_by, "column_name")
        .agg(*aggregates)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type and :func:`compute_value_statistics` (zeros for an empty table)."""
    column_metadata = df.sparkSession.sql(
        f"SELECT {explode_rows(_describe_columns(df))}"
    )
    statistics = compute_value_statistics(df, df.columns)
    count_exprs = (
        f"coalesce({column}, 0) AS {column}"
        for column in statistics.columns
        if column != "column_name"
    )
    return column_metadata.join(statistics, "column_name", "left").selectExpr(
        *column_metadata.columns, *count_exprs
    )


def category_counts(payments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count payments per non-null value of each given column, most frequent first."""
    counts = _count_column_values(payments, columns).filter("value IS NOT NULL")
    renamed = counts.toDF("column_name", "category", "transaction_count")
    return renamed.orderBy("column_name", F.desc("transaction_count"), "category")


def value_counts(payments: DataFrame, column: str) -> DataFrame:
    """Count payments per non-null value of one column, most frequent first."""
    counts = payments.groupBy(column).agg(
        *aliased_columns(transaction_count=f"count({column})")
    )
    return counts.filter("transaction_count > 0").orderBy(
        F.desc("transaction_count"), column
    )


def top_patterns(payments: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most frequent payment patterns with their rank."""
    top_counts = value_counts(payments, "transaction_pattern").limit(limit)
    entry_expr = (
        "struct(-transaction_count AS place, transaction_pattern, transaction_count)"
    )
    ranked = top_counts.selectExpr(
        f"sort_array(collect_list({entry_expr})) AS entries"
    ).selectExpr("posexplode(entries)")
    return ranked.selectExpr(
        "pos + 1 AS pattern_rank", "col.transaction_pattern", "col.transaction_count"
    )


def account_length_counts(raw_df: DataFrame) -> DataFrame:
    """Count untrimmed account IDs by length to detect dropped leading zeros, padding and mixed formats."""
    unpivot_expr = explode_rows(
        {
            "account_role": sql_literal(role),
            "account_length": f"length({role}_account_raw)",
        }
        for role in ("sender", "receiver")
    )
    lengths = raw_df.selectExpr(unpivot_expr).filter("account_length IS NOT NULL")
    return lengths.groupBy("account_role", "account_length").agg(
        *aliased_columns(transaction_count="count(*)")
    )


def _interpolated_quantile(quantile: float) -> str:
    """Build SQL for a quantile of an amount distribution, linearly interpolated between the two nearest ranks."""
    rank = f"(1 + {quantile}D * (group_size - 1))"
    lower, upper = (
        f"max(IF({round_func}({rank}) BETWEEN first_rank AND last_rank, CAST(amount AS DOUBLE), NULL))"
        for round_func in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * max({rank} % 1)"


def describe_amounts(payments: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of amounts across currencies."""
    sum_squared_deviations = "sum(copies * pow(CAST(amount AS DOUBLE) - group_mean, 2))"
    return compute_amount_distribution(payments, "amount").select(
        *aliased_columns(
            amount_count="coalesce(sum(copies), 0)",
            amount_mean="max(group_mean)",
            amount_stddev=f"sqrt(try_divide(IF(count(*) = 1, 0, {sum_squared_deviations}), sum(copies) - 1))",
            amount_min="min(amount)",
            amount_p25=_interpolated_quantile(0.25),
            amount_p50=_interpolated_quantile(0.5),
            amount_p75=_interpolated_quantile(0.75),
            amount_max="max(amount)",
        )
    )


def exact_duplicates(payments: DataFrame) -> DataFrame:
    """Return each duplicated row once, with its occurrence count in ``copies``.

    Row hashes are counted first, so only candidate duplicates are shuffled and compared on all columns.
    """
    hashed = payments.selectExpr(
        "*", f"{prevent_filter_pushdown('xxhash64(*)')} AS row_hash"
    )
    duplicate_hashes = (
        hashed.groupBy("row_hash")
        .agg(*aliased_columns(copies="count(*)"))
        .filter("copies > 1")
    )
    with bounded_tasks(payments):
        candidates = bloom_prefilter(hashed, checkpoint(duplicate_hashes), ["row_hash"])
        return checkpoint(
            candidates.groupBy(*payments.columns)
            .agg(*aliased_columns(copies="count(*)"))
            .filter("copies > 1")
        )


def count_duplicates(payments: DataFrame) -> DataFrame:
    """Return one row with the number of duplicate rows, excluding first occurrences."""
    return exact_duplicates(payments).selectExpr(
        "coalesce(sum(copies - 1), 0) AS exact_duplicates"
    )


def count_distinct_accounts(payments: DataFrame) -> DataFrame:
    """Return one row with distinct counts of senders, receivers, accounts and directed pairs, using a single scan.

    Null is excluded from the sender and receiver counts but included in the account and pair counts.
    """
    unpivot_expr = explode_rows(
        [
            {"account": "sender_account", "is_sender": "true"},
            {"account": "receiver_account", "is_sender": "false"},
        ]
    )
    pairs = payments.select(*PAIR_KEY).distinct()
    role_aggregates = aliased_columns(
        pays="count_if(is_sender)", is_paid="bool_or(NOT is_sender)"
    )
    accounts = pairs.selectExpr(unpivot_expr).groupBy("account").agg(*role_aggregates)
    return accounts.select(
        *aliased_columns(
            distinct_sender_accounts="count_if(account IS NOT NULL AND pays > 0)",
            distinct_receiver_accounts="count_if(account IS NOT NULL AND is_paid)",
            total_distinct_accounts="count(*)",
            distinct_sender_receiver_pairs="coalesce(sum(pays), 0)",
        )
    )


def compute_volume_and_period(payments: DataFrame) -> DataFrame:
    """Return one row with the payment count, laundering rate and date range."""
    return payments.select(
        *aliased_columns(
            total_transactions="count(*)",
            laundering_transactions="count_if(is_laundering = 1)",
            laundering_percentage=percentage(
                "count_if(is_laundering = 1)", "count(*)", 6
            ),
            first_transaction_date="min(transaction_date)",
            last_transaction_date="max(transaction_date)",
            dataset_period_days="1L + datediff(max(transaction_date), min(transaction_date))",
        )
    )


def profile_dataset(payments: DataFrame) -> DataFrame:
    """Return a single-row table profile. Its three aggregations scan disjoint columns, so none is read twice."""
    count_exprs = {
        name: f"count_if(column_name = '{column}' AND value IS NOT NULL)"
        for name, column in CATEGORY_COUNTS.items()
    }
    columns = list(CATEGORY_COUNTS.values())
    distinct_counts = _count_column_values(
        payments.select(*columns).distinct(), columns
    ).select(*aliased_columns(**count_exprs))
    return combine_single_rows(
        compute_volume_and_period(payments),
        count_distinct_accounts(payments),
        distinct_counts,
    )
