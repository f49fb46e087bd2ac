"""Queries that compute exact and approximate profiles of the payment table."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.operators import estimates, profiling
from paysieve.plans import inputs


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with volume, illicit share, date range and exact counts of accounts, pairs and categories."""
    return profiling.profile_dataset(inputs.payments(spark, data_dir))


def profile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset profile's basic counts and dates, excluding metrics derived from multiple columns."""
    return dataset_profile(spark, data_dir).drop(
        "laundering_percentage",
        "dataset_period_days",
        "total_distinct_accounts",
        "distinct_sender_receiver_pairs",
    )


def distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct accounts across senders and receivers, treating null as one account."""
    return profiling.count_distinct_accounts(inputs.payments(spark, data_dir)).select(
        "total_distinct_accounts"
    )


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct directed sender-receiver pairs, including pairs with a null account."""
    return profiling.count_distinct_accounts(inputs.payments(spark, data_dir)).select(
        "distinct_sender_receiver_pairs"
    )


def raw_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw table."""
    return profiling.raw_row_count(inputs.raw(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest payments."""
    return profiling.preview(inputs.payments(spark, data_dir), ["transaction_datetime"])


def schema_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position, data type and non-null count of each staged column."""
    return profiling.schema_overview(inputs.payments(spark, data_dir))


def column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position, data type, null count and exact distinct count of each staged column."""
    return profiling.profile_columns(inputs.payments(spark, data_dir))


def account_length_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw sender and receiver account identifiers by length."""
    return profiling.account_length_counts(inputs.raw(spark, data_dir))


def amount_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the amounts."""
    return profiling.describe_amounts(inputs.payments(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by label and by payment type."""
    return profiling.category_counts(
        inputs.payments(spark, data_dir), ["is_laundering", "payment_type"]
    )


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by label, most frequent first."""
    return profiling.value_counts(inputs.payments(spark, data_dir), "is_laundering")


def payment_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by payment type, most frequent first."""
    return profiling.value_counts(inputs.payments(spark, data_dir), "payment_type")


def top_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most frequent payment patterns."""
    return profiling.top_patterns(inputs.payments(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments that match on every staged column."""
    return profiling.exact_duplicates(inputs.payments(spark, data_dir))


def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts and pairs per currency."""
    return estimates.approx_dataset_profile(inputs.payments(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of payment amounts and weekly totals per currency."""
    return estimates.approx_amount_quantiles(inputs.payments(spark, data_dir))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts that send or receive at least 0.5% of all payments."""
    return estimates.approx_heavy_accounts(inputs.payments(spark, data_dir))


def approx_rolling_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active and alerted accounts over a trailing 28-day window for each date."""
    return estimates.approx_rolling_active_accounts(
        inputs.load_flagged_payments(spark, data_dir)
    )


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of accounts that pay each receiver directly or through one intermediary."""
    return estimates.approx_two_hop_reach(inputs.payments(spark, data_dir))
