"""Queries that train models on earlier weeks and score the holdout period."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from paysieve.jobs.publishing import publish_metrics
from paysieve.models import anomalies, peer_groups, supervised
from paysieve.models.readable_rules import learn_readable_rules
from paysieve.operators.alerts import detect_alerts
from paysieve.operators.behaviour import account_activity_profile
from paysieve.plans import inputs
from paysieve.plans.inputs import HOLDOUT_START
from paysieve.sources.scratch import checkpoint


def payment_risk_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout_start: datetime.date = HOLDOUT_START,
) -> DataFrame:
    """Score holdout payments for laundering risk and publish a comparison of the model with the rules."""
    model_dir = f"{inputs.resolve_output_folder(spark, output)}/payment_risk_model"
    scored = checkpoint(
        supervised.score_payment_risk(
            inputs.payments(spark, data_dir), holdout_start, model_dir
        )
    )
    publish_metrics(
        supervised.compare_with_rules(scored, checkpoint(detect_alerts(scored))),
        "risk_model_comparison",
    )
    return scored


def alert_triage_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout_start: datetime.date = HOLDOUT_START,
) -> DataFrame:
    """Score holdout alerts by their likelihood of laundering and publish the feature importances."""
    model_dir = f"{inputs.resolve_output_folder(spark, output)}/alert_triage_model"
    ranked, importances = supervised.triage_alerts(
        *inputs.load_payments_and_alerts(spark, data_dir), holdout_start, model_dir
    )
    publish_metrics(
        spark.createDataFrame(
            list(importances.items()), "feature string, importance double"
        ),
        "triage_features",
    )
    return ranked


def typology_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout_start: datetime.date = HOLDOUT_START,
) -> DataFrame:
    """Classify illicit holdout payments by laundering pattern and publish the recall per pattern."""
    model_dir = f"{inputs.resolve_output_folder(spark, output)}/typology_classifier"
    classified = checkpoint(
        supervised.classify_typologies(
            inputs.payments(spark, data_dir), holdout_start, model_dir
        )
    )
    publish_metrics(supervised.recall_per_pattern(classified), "recall_per_pattern")
    return classified


def account_peer_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the accounts into eight groups of similar behaviour."""
    profiles = account_activity_profile(inputs.payments(spark, data_dir))
    return peer_groups.account_peer_groups(
        profiles, f"{inputs.resolve_output_folder(spark, output)}/account_peer_groups"
    )


def receiver_week_anomalies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout_start: datetime.date = HOLDOUT_START,
) -> DataFrame:
    """Compute unsupervised anomaly scores for weekly inflows in the holdout period."""
    model_dir = f"{inputs.resolve_output_folder(spark, output)}/usual_weekly_inflows"
    return anomalies.receiver_week_anomalies(
        inputs.payments(spark, data_dir), holdout_start, model_dir
    )


def learned_readable_rules(
    spark: SparkSession, data_dir: str, holdout_start: datetime.date = HOLDOUT_START
) -> DataFrame:
    """Learn a few short threshold rules that detect laundering missed by the standard rules."""
    return learn_readable_rules(
        inputs.load_flagged_payments(spark, data_dir), holdout_start
    )
