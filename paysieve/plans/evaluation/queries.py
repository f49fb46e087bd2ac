"""Queries that evaluate the rules and candidate thresholds against the labels."""

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from paysieve.jobs import reconciliation
from paysieve.jobs.publishing import publish
from paysieve.operators import evaluation, reporting, tuning
from paysieve.operators.alerts import detect_alerts
from paysieve.operators.rules import FAN_OUT, STANDARD_RULES
from paysieve.plans import inputs
from paysieve.sources.scratch import checkpoint
from paysieve.sources.tables import read_table


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's label and flag for each rule and for both combined, in long format."""
    return evaluation.rule_flags(
        inputs.load_flagged_payments(spark, data_dir), ["is_laundering"]
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payment-level confusion matrix for each rule and for both combined."""
    return evaluation.confusion_matrix(inputs.load_flag_counts(spark, data_dir))


def rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the confusion matrix with precision, recall, F1 and alert rate as ``latest_rule_evaluation``."""
    return publish(
        checkpoint(
            evaluation.evaluate_flag_counts(inputs.load_flag_counts(spark, data_dir))
        ),
        "rule_evaluation",
    )


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evaluation with rounded percentages, in a fixed order."""
    return reporting.evaluation_report(
        evaluation.evaluate_flag_counts(inputs.load_flag_counts(spark, data_dir))
    )


def run_reconciliation(
    spark: SparkSession, data_dir: str, expected: Mapping[str, float] | None = None
) -> DataFrame:
    """Reconcile every stage's metrics against their expected values, and report pass or fail for each check."""
    return reconciliation.run_reconciliation(inputs.raw(spark, data_dir), expected)


def reproduction_checklist(
    spark: SparkSession,
    data_dir: str,
    expected: Mapping[str, Mapping[str, float]] | None = None,
) -> DataFrame:
    """Run pass/fail checks that the raw columns are strings and each rule's metrics match the reference results."""
    return reconciliation.reproduction_checklist(inputs.raw(spark, data_dir), expected)


def typology_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's recall per laundering pattern."""
    return evaluation.typology_recall(
        inputs.load_flagged_payments(spark, data_dir, wanted="is_laundering = 1")
    )


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments flagged by neither rule, one rule or both."""
    return evaluation.rule_overlap(inputs.load_flag_counts(spark, data_dir))


def weekly_rule_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume and detection metrics per week."""
    return reporting.weekly_rule_performance(inputs.payments(spark, data_dir))


def segment_rule_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rules by currency, payment type and bank location."""
    return evaluation.segment_rule_performance(
        inputs.load_flagged_payments(spark, data_dir)
    )


def fan_out_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary with the fan-out rule added, and publish all alerts as ``latest_alerts_with_fan_out``."""
    rules = (*STANDARD_RULES, FAN_OUT)
    payments = inputs.payments(spark, data_dir)
    publish(detect_alerts(payments, rules), "alerts_with_fan_out")
    return reporting.summarise(payments, rules)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every candidate in ``rule_settings``."""
    return tuning.threshold_sweep(
        inputs.payments(spark, data_dir), read_table(spark, data_dir, "rule_settings")
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that each candidate in ``rule_settings`` would add or withdraw."""
    return tuning.compute_rule_change_impact(
        inputs.payments(spark, data_dir), read_table(spark, data_dir, "rule_settings")
    )


def tuned_thresholds_holdout(
    spark: SparkSession,
    data_dir: str,
    holdout_start: datetime.date = inputs.HOLDOUT_START,
) -> DataFrame:
    """Select each rule's best candidate on the training weeks, and compare it to the standard rule on the holdout."""
    settings = read_table(spark, data_dir, "rule_settings")
    return tuning.tune_thresholds_with_holdout(
        inputs.payments(spark, data_dir), settings, holdout_start
    )


def threshold_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weekly groups that fail exactly one condition of a rule."""
    return tuning.find_threshold_near_misses(inputs.payments(spark, data_dir))


def missed_illicit_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's false negatives by transaction pattern and miss reason."""
    return tuning.explain_false_negatives(inputs.payments(spark, data_dir))
