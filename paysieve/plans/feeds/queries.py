"""Queries that run the recorded ``payment_feed`` through the incremental and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paysieve.jobs.alert_store import AlertStore, diff_alerts
from paysieve.operators import replays
from paysieve.operators.alerts import detect_alerts
from paysieve.operators.rules import SMURFING, STRUCTURING, Rule
from paysieve.plans import inputs
from paysieve.schema import PAYMENT_COLUMNS
from paysieve.sources.feed import iter_calendar_batches, stage_messages
from paysieve.sources.tables import read_table
from paysieve.streaming.closing import AlertNotifications, WeekCloseAlerts
from paysieve.streaming.intake import AlertedAccountHits, FeedLanding, FeedQuality
from paysieve.streaming.job import FeedJob
from paysieve.streaming.live import LiveAlerts, LiveSummary
from paysieve.streaming.patterns import PaymentBursts, QuickReturns

# Default target for a stream migration: a stricter structuring rule and a looser smurfing rule.
REVISED_RULES = (
    STRUCTURING.with_thresholds(min_total=15000),
    SMURFING.with_thresholds(min_total=4000, max_count=12),
)


def _read_payment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_feed")


def _run_backfill(
    job_class: type[FeedJob],
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    *job_args,
) -> DataFrame:
    job_dir = f"{inputs.resolve_output_folder(spark, output)}/{job_class.__name__}"
    # Every state store partition writes files in every micro-batch, so use only one partition per core.
    num_cores = spark.sparkContext.defaultParallelism
    return job_class(spark, job_dir, *job_args).backfill(
        _read_payment_feed(spark, data_dir), partitions=num_cores
    )


def incremental_alert_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed into the stored historical alerts, one posting week per batch, and return the alert diff."""
    store = AlertStore(
        spark, f"{inputs.resolve_output_folder(spark, output)}/alert_store"
    )
    store.load_history(inputs.payments(spark, data_dir))
    messages = stage_messages(_read_payment_feed(spark, data_dir)).select(
        "message_id", "posted_at", *PAYMENT_COLUMNS
    )
    for batch in iter_calendar_batches(messages, "posted_at", "week"):
        store.apply(batch)
    return diff_alerts(store.history_alerts(), store.alerts.read())


def feed_history_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live and replayed messages that duplicate a historical payment and would be double-counted."""
    feeds = {
        name: stage_messages(read_table(spark, data_dir, name))
        for name in ("payment_feed", "feed_replay")
    }
    return replays.feed_history_overlap(inputs.payments(spark, data_dir), feeds)


def stream_feed_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast incoming messages to typed columns and store each message exactly once."""
    return _run_backfill(FeedLanding, spark, data_dir, output)


def stream_feed_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report duplicate deliveries, cast failures and late messages per day."""
    return _run_backfill(FeedQuality, spark, data_dir, output)


def stream_live_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the alerts for both rules as payments arrive."""
    return _run_backfill(LiveAlerts, spark, data_dir, output)


def stream_rule_migration(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Sequence[Rule] = REVISED_RULES,
) -> DataFrame:
    """Migrate the live alert stream to new thresholds, and return the added and withdrawn alerts."""
    output = inputs.resolve_output_folder(spark, output)
    stream_live_alerts(spark, data_dir, output)
    migrated_job = LiveAlerts(spark, f"{output}/Migrated{LiveAlerts.__name__}", rules)
    return migrated_job.store.take_over(f"{output}/{LiveAlerts.__name__}").filter(
        "change_type != 'unchanged'"
    )


def stream_dashboard_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the dashboard summary as labelled payments arrive."""
    return _run_backfill(LiveSummary, spark, data_dir, output)


def stream_week_close_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit the final alerts for each closed week."""
    return _run_backfill(WeekCloseAlerts, spark, data_dir, output)


def stream_alert_notifications(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit the alerts raised and withdrawn each day."""
    return _run_backfill(AlertNotifications, spark, data_dir, output)


def stream_alerted_account_hits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find new payments sent from accounts with historical alerts."""
    historical_alerts = detect_alerts(inputs.payments(spark, data_dir))
    return _run_backfill(AlertedAccountHits, spark, data_dir, output, historical_alerts)


def stream_quick_returns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect funds returned to their sender within two days."""
    return _run_backfill(QuickReturns, spark, data_dir, output)


def stream_payment_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect bursts of at least five payments between the same pair of accounts."""
    return _run_backfill(PaymentBursts, spark, data_dir, output)
