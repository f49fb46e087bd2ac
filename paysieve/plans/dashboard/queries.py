"""Queries behind the dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paysieve.jobs.dashboard import refresh_dashboard
from paysieve.jobs.publishing import publish
from paysieve.operators import reporting
from paysieve.operators.alerts import detect_alerts, rule_alerts
from paysieve.operators.rules import SMURFING, STRUCTURING, Rule
from paysieve.plans import inputs
from paysieve.schema import ALL_RULES
from paysieve.sources.scratch import checkpoint


def _build_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.summarise(inputs.payments(spark, data_dir))


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary of alert counts, metrics, prevalence and lift, plus its combined and per-rule subsets."""
    summary = publish(checkpoint(_build_summary(spark, data_dir)), "dashboard_summary")
    publish(reporting.summary_totals(summary), "dashboard_summary_totals")
    publish(reporting.summary_by_rule(summary), "dashboard_summary_by_rule")
    return summary


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    selector: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite the stored KPI cards, charts and queue using the given rule selector, and return the cards."""
    datasets = refresh_dashboard(
        inputs.payments(spark, data_dir),
        inputs.resolve_output_folder(spark, output),
        selector,
    )
    return datasets["kpi_cards"]


def summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary row for both rules combined."""
    return reporting.summary_totals(_build_summary(spark, data_dir))


def summary_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary rows for the individual rules."""
    return reporting.summary_by_rule(_build_summary(spark, data_dir))


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary with rounded percentages, in a fixed order."""
    return reporting.format_summary_report(_build_summary(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine headline KPIs without persisting them."""
    return reporting.kpi_cards(_build_summary(spark, data_dir))


def filter_alerts(
    spark: SparkSession,
    data_dir: str,
    selector: Sequence[str] | None = (SMURFING.name,),
) -> DataFrame:
    """Filter alerts to the selected rules (smurfing by default)."""
    return reporting.filter_alerts(
        detect_alerts(inputs.payments(spark, data_dir)), selector
    )


def rule_alert_total(
    spark: SparkSession, data_dir: str, rule: Rule = STRUCTURING
) -> DataFrame:
    """Count the alerts for one rule (structuring by default)."""
    return reporting.count_alerts(rule_alerts(inputs.payments(spark, data_dir), rule))


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts for each rule and for both combined."""
    return reporting.alert_counts(inputs.alerts(spark, data_dir))


def alerts_per_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alert rows and distinct alert IDs per rule."""
    return reporting.alerts_per_rule(detect_alerts(inputs.payments(spark, data_dir)))


def distinct_alerts_per_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct alert IDs per rule for the dashboard's bar chart."""
    return alerts_per_rule(spark, data_dir).drop("total_alerts")


def top_alerted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by distinct alert count for each rule selection."""
    return reporting.top_accounts(detect_alerts(inputs.payments(spark, data_dir)))


def top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by distinct alert count across both rules, ordered by rank."""
    overall = top_alerted_accounts(spark, data_dir).filter(
        f"rule_selection = '{ALL_RULES}'"
    )
    return overall.drop("rule_selection").orderBy("account_rank")


def alert_queue(
    spark: SparkSession, data_dir: str, selector: Sequence[str] | None = None
) -> DataFrame:
    """Return the investigators' alert queue for the selected rules, ordered by total amount descending."""
    return reporting.alert_queue(
        reporting.filter_alerts(inputs.alerts(spark, data_dir), selector)
    )
