"""Queries that ingest raw payments and cast them to typed columns."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.dates import week_start
from paysieve.jobs.landing import quarantine_invalid_payments
from paysieve.jobs.publishing import publish, publish_metrics
from paysieve.operators import staging
from paysieve.plans import inputs
from paysieve.sources import csv_exports
from paysieve.sources.tables import read_table, replace_table


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every line of the archived CSV exports so that a row count mismatch can be traced to its file."""
    lines = csv_exports.read_archived_lines(read_table(spark, data_dir, "export_lines"))
    return csv_exports.audit_files(
        csv_exports.count_line_outcomes(csv_exports.classify_lines(lines))
    )


def raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the recorded payment feed and conform it to the raw schema."""
    return staging.conform_to_raw_schema(
        read_table(spark, data_dir, "payment_feed").distinct()
    )


def raw_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that the raw table has the twelve expected string columns and return it unchanged."""
    return staging.validate_raw_schema(inputs.raw(spark, data_dir))


def staged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw payments to typed columns and publish them along with counts of failed casts."""
    payments = publish(
        staging.stage_transactions(inputs.raw(spark, data_dir)), "stg_transactions"
    )
    publish_metrics(staging.staging_null_audit(payments), "staging_null_audit")
    return payments


def stored_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the staged payments table, partitioned by week, so that downstream jobs can skip parsing."""
    path = f"{inputs.resolve_output_folder(spark, output)}/stg_transactions"
    return replace_table(
        inputs.payments(spark, data_dir),
        path,
        partition_by=week_start("transaction_date"),
    )


def strict_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw date and time with a strictly parsed timestamp, which is null if the format does not match."""
    parsed = staging.with_strict_timestamp(
        inputs.raw(spark, data_dir).select("date_raw", "time_raw")
    )
    publish_metrics(staging.timestamp_failures(parsed), "timestamp_failures")
    return parsed


def timestamp_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that do not match the strict date and time format."""
    return staging.timestamp_failures(
        staging.with_strict_timestamp(inputs.raw(spark, data_dir))
    )


def staging_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments with a null date, time, datetime, amount or label after casting."""
    return staging.staging_null_audit(inputs.payments(spark, data_dir))


def staging_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid raw rows with all their failure reasons so that the source can be corrected."""
    return quarantine_invalid_payments(
        inputs.raw(spark, data_dir), inputs.resolve_output_folder(spark, output)
    )


def positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged payments with a positive amount."""
    return staging.positive_amounts(inputs.payments(spark, data_dir))


def without_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the ground-truth labels from the staged payments to prevent label leakage into rule development."""
    return staging.drop_labels(inputs.payments(spark, data_dir))


def week_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the week start (Monday) and week end (Sunday) to the staged payments."""
    return staging.week_bucket(inputs.payments(spark, data_dir))


def rule_input_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the rule input table: positive-amount payments with week columns and without labels."""
    rule_input = staging.rule_input(inputs.payments(spark, data_dir))
    return replace_table(
        rule_input, f"{inputs.resolve_output_folder(spark, output)}/rule_input"
    )
