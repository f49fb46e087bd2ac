"""Queries that aggregate weekly activity, raise alerts and flag payments."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.jobs.publishing import publish, publish_rule_alerts, publish_metrics
from paysieve.operators import activity, reporting, views
from paysieve.operators.alerts import rule_alerts
from paysieve.operators.rolling import compute_rolling_alerts
from paysieve.operators.rules import SMURFING, STRUCTURING, Rule
from paysieve.plans import inputs
from paysieve.sources.scratch import checkpoint
from paysieve.sources.tables import publish_table


def receiver_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by receiver, week and currency, whether or not they trigger an alert."""
    return activity.receiver_weekly_activity(inputs.payments(spark, data_dir))


def pair_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by sender-receiver pair, week and currency, including active days and hour span."""
    return activity.pair_weekly_activity(inputs.payments(spark, data_dir))


def _build_and_publish_alerts(payments: DataFrame, rule: Rule) -> DataFrame:
    alerts = checkpoint(rule_alerts(payments, rule))
    publish_metrics(reporting.count_alerts(alerts), f"{rule.name.lower()}_total")
    return publish_rule_alerts(alerts, rule)


def structuring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts receiving a large weekly total split across senders; publish as ``latest_rule_structuring``."""
    return _build_and_publish_alerts(inputs.payments(spark, data_dir), STRUCTURING)


def smurfing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect account pairs with small payments on several days of a week; publish as ``latest_rule_smurfing``."""
    return _build_and_publish_alerts(inputs.payments(spark, data_dir), SMURFING)


def unified_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the alerts from both rules into one table and publish it as ``latest_alerts``."""
    alerts = publish(inputs.alerts(spark, data_dir), "alerts")
    publish_metrics(reporting.alerts_per_rule(alerts), "alerts_per_rule")
    return alerts


def rolling_structuring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring over a rolling seven-day window and flag whether the weekly rule also detected it."""
    return compute_rolling_alerts(inputs.payments(spark, data_dir))


def flag_structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments, flagging those covered by a structuring alert."""
    return inputs.load_flagged_payments(spark, data_dir, [STRUCTURING]).drop(
        "is_alerted"
    )


def flag_smurfing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments, flagging those covered by a smurfing alert."""
    return inputs.load_flagged_payments(spark, data_dir, [SMURFING]).drop("is_alerted")


def transaction_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments with an alert flag for each rule."""
    return inputs.load_flagged_payments(spark, data_dir)


def published_views(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish the eight SQL views over ``raw_transactions`` and report the columns and row count of each."""
    raw_table = publish_table(spark, data_dir, "raw_transactions", database)
    return views.get_view_sizes(
        spark, views.register_views(spark, raw_table, database=database)
    )
