"""Queries on account behaviour and declared customer profiles."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.jobs.profile_history import ProfileHistory
from paysieve.operators import behaviour, customers
from paysieve.plans import inputs
from paysieve.sources.feed import iter_calendar_batches
from paysieve.sources.tables import read_table


def _read_account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_profiles")


def account_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each account's typical incoming and outgoing activity over the full history."""
    return behaviour.account_activity_profile(inputs.payments(spark, data_dir))


def account_weekly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's weekly inflow with its baseline from the previous eight weeks."""
    return behaviour.account_weekly_baseline(inputs.payments(spark, data_dir))


def baseline_filtered_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rules after suppressing alerts that are consistent with the account's baseline."""
    return behaviour.baseline_filtered_evaluation(inputs.payments(spark, data_dir))


def dormant_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that become active again after at least 90 days of dormancy."""
    return behaviour.dormant_reactivations(inputs.payments(spark, data_dir))


def alerts_with_account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with the customer profiles as of the end of its week."""
    return customers.alerts_with_account_profile(
        inputs.alerts(spark, data_dir), _read_account_profiles(spark, data_dir)
    )


def declared_inflow_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which an account received more than twice its declared inflow."""
    return customers.declared_inflow_breaches(
        inputs.payments(spark, data_dir), _read_account_profiles(spark, data_dir)
    )


def account_profile_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge customer records in yearly batches into a history table with validity ranges."""
    history = ProfileHistory(spark, inputs.resolve_output_folder(spark, output))
    for batch in iter_calendar_batches(
        _read_account_profiles(spark, data_dir), "recorded_at", "year"
    ):
        history.merge(batch)
    return history.read()
