"""Queries that support alert investigation."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.jobs.publishing import publish
from paysieve.operators import investigation, verdicts
from paysieve.plans import inputs
from paysieve.sources.tables import read_table


def queue_gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative gain curve: laundering found versus the fraction of the queue reviewed."""
    return investigation.queue_gain_curve(inputs.payments(spark, data_dir))


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each alert's payments in chronological order, with a running total."""
    return investigation.alert_evidence(
        *inputs.load_payments_and_alerts(spark, data_dir)
    )


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each account's alerts from consecutive weeks into cases."""
    return investigation.alert_cases(inputs.alerts(spark, data_dir))


def case_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a short text summary of each case."""
    return investigation.build_case_narratives(
        *inputs.load_payments_and_alerts(spark, data_dir)
    )


def unalerted_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted random sample of unalerted payments to estimate the rules' false negatives."""
    return investigation.sample_unalerted_payments(
        inputs.load_flagged_payments(spark, data_dir)
    )


def alert_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert with its current verdict, and publish the open queue and any unmatched verdicts."""
    alerts = inputs.alerts(spark, data_dir)
    verdict_records = read_table(spark, data_dir, "alert_verdicts")
    dispositions = verdicts.alert_dispositions(alerts, verdict_records)
    publish(
        dispositions.filter("disposition = 'open'").orderBy("queue_position"),
        "open_queue",
    )
    publish(verdicts.stray_verdicts(alerts, verdict_records), "stray_verdicts")
    return dispositions


def investigation_backlog(
    spark: SparkSession, data_dir: str, overdue_days: int = 28
) -> DataFrame:
    """Report weekly counts of new and resolved alerts, and the age of those still open."""
    verdict_records = read_table(spark, data_dir, "alert_verdicts")
    return verdicts.investigation_backlog(
        inputs.alerts(spark, data_dir), verdict_records, overdue_days
    )


def verdict_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each investigator's verdicts with the labels to find wrongly cleared and wrongly escalated alerts."""
    return verdicts.compute_verdict_accuracy(
        inputs.payments(spark, data_dir), read_table(spark, data_dir, "alert_verdicts")
    )
