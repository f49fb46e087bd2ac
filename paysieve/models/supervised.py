"""Supervised models for payment risk scoring, alert triage and laundering typology classification.

With ``refit=False``, each function skips training and scores with the model already saved in ``model_dir``.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import aliased_columns
from paysieve.models import forest
from paysieve.models.features import FEATURES, payment_features
from paysieve.models.store import load_model, save_model
from paysieve.operators.alerts import covered_payments, transaction_flags
from paysieve.operators.evaluation import (
    CONFUSION_MATRIX_AGGS,
    LABEL_COUNTS,
    confusion_matrix,
    count_by_flags,
    with_metrics,
)
from paysieve.operators.reporting import SUMMARY_COLUMNS
from paysieve.operators.rules import STANDARD_RULES, Rule
from paysieve.scaling.sizing import bounded_tasks
from paysieve.schema import ALERT_KEY, PAYMENT_COLUMNS
from paysieve.sources.scratch import checkpoint

# Alert features are the mean of each payment feature, plus alert-level statistics.
ALERT_FEATURES = {
    **{feature: f"avg({feature})" for feature in FEATURES},
    "is_on_a_pair": "int(related_account IS NOT NULL)",
    "payments": "count(*)",
    "smallest_log_amount": "min(log_amount)",
    "largest_log_amount": "max(log_amount)",
    "log_amount_range": "max(log_amount) - min(log_amount)",
    "from_new_partners": "avg(int(pair_earlier_weeks = 0))",
    "days_spanned": "max(day_of_week) - min(day_of_week)",
    "smallest_gap_to_sender_inflow": "min(gap_to_sender_inflow)",
    "smallest_gap_to_receiver_outflow": "min(gap_to_receiver_outflow)",
}


def score_payment_risk(
    payments: DataFrame,
    scoring_start_date: datetime.date,
    model_dir: str,
    refit: bool = True,
) -> DataFrame:
    """Train on labelled payments before ``scoring_start_date`` and predict a ``risk_score`` from that date on."""
    spark = payments.sparkSession
    in_scoring_period = f"transaction_date >= DATE'{scoring_start_date}'"
    payment_filter = "amount > 0" if refit else f"amount > 0 AND {in_scoring_period}"
    # Null out payment details on training rows so that only their date, label and features are checkpointed.
    masked_columns = {
        name: F.when(F.expr(in_scoring_period), F.col(name))
        for name in PAYMENT_COLUMNS
        if name != "transaction_date"
    }
    with bounded_tasks(payments):
        features = checkpoint(
            payment_features(payments, payment_filter)
            .drop("transaction_pattern")
            .withColumns(masked_columns)
        )
        if refit:
            labelled = features.filter(
                f"NOT {in_scoring_period} AND is_laundering IN (0, 1)"
            )
            training_data = labelled.selectExpr("*", "is_laundering AS target")
            save_model(spark, forest.fit_scorer(training_data, FEATURES), model_dir)
    scored = forest.predict(
        load_model(spark, model_dir), features.filter(in_scoring_period), FEATURES
    )
    return scored.selectExpr(
        *PAYMENT_COLUMNS, "is_laundering", "prediction AS risk_score"
    )


def compare_with_rules(
    scored: DataFrame,
    alerts: DataFrame,
    min_score: float = 0.2,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> DataFrame:
    """Compare precision, recall and lift on the scored payments for the rules and for the model at ``min_score``."""
    flags = transaction_flags(scored, alerts, rules).selectExpr(
        "*", f"bigint(risk_score >= {min_score}) AS is_risky"
    )
    flag_counts = checkpoint(count_by_flags(flags, rules, ["is_risky"]))
    model_counts = flag_counts.selectExpr(
        "'MODEL' AS rule_name", "is_risky AS is_alerted", *LABEL_COUNTS
    )
    confusion_counts = confusion_matrix(flag_counts, rules).unionByName(
        model_counts.groupBy("rule_name").agg(*aliased_columns(**CONFUSION_MATRIX_AGGS))
    )
    output_columns = (
        "rule_name",
        "alerted_transactions",
        "precision",
        "recall",
        "precision_lift",
    )
    return with_metrics(confusion_counts).select(
        *aliased_columns(
            **{column: SUMMARY_COLUMNS[column] for column in output_columns}
        )
    )


def triage_alerts(
    payments: DataFrame,
    alerts: DataFrame,
    scoring_start_date: datetime.date,
    model_dir: str,
    rules: Sequence[Rule] = STANDARD_RULES,
    refit: bool = True,
) -> tuple[DataFrame, dict[str, float]]:
    """Train on alerts before ``scoring_start_date`` and predict a ``triage_score`` from that date on.

    The target is whether an alert covers laundering. Also returns the feature importances. Alerts with a null key
    match no payments and are excluded.
    """
    spark = payments.sparkSession
    in_scoring_period = f"period_start >= DATE'{scoring_start_date}'"
    with bounded_tasks(payments):
        alerted_payments = checkpoint(
            payment_features(
                transaction_flags(payments, alerts, rules), wanted="is_alerted = 1"
            )
        )
        by_alert = covered_payments(alerted_payments, alerts, rules).groupBy(*ALERT_KEY)
        features = checkpoint(
            by_alert.agg(
                *aliased_columns(
                    target="max(IF(is_laundering = 1, 1L, 0L))", **ALERT_FEATURES
                )
            )
        )
        if refit:
            save_model(
                spark,
                forest.fit_scorer(
                    features.filter(f"NOT {in_scoring_period}"), list(ALERT_FEATURES)
                ),
                model_dir,
            )
    model = load_model(spark, model_dir)
    scored = forest.predict(
        model, features.filter(in_scoring_period), list(ALERT_FEATURES)
    )
    triage_scores = scored.selectExpr(
        *ALERT_KEY, "target AS is_productive", "prediction AS triage_score"
    )
    return triage_scores, forest.feature_importances(model)


def classify_typologies(
    payments: DataFrame,
    scoring_start_date: datetime.date,
    model_dir: str,
    refit: bool = True,
) -> DataFrame:
    """Train on illicit payments before ``scoring_start_date`` and assign the later ones a ``predicted_pattern``."""
    spark = payments.sparkSession
    in_scoring_period = f"transaction_date >= DATE'{scoring_start_date}'"
    features = checkpoint(payment_features(payments, wanted="is_laundering = 1"))
    if refit:
        training_data = features.selectExpr(
            "*", "transaction_pattern AS target"
        ).filter(f"NOT {in_scoring_period} AND target != ''")
        save_model(spark, forest.fit_classifier(training_data, FEATURES), model_dir)
    predictions = forest.predict(
        load_model(spark, model_dir), features.filter(in_scoring_period), FEATURES
    )
    return predictions.selectExpr(
        *PAYMENT_COLUMNS, "transaction_pattern", "prediction AS predicted_pattern"
    )


def recall_per_pattern(predictions: DataFrame) -> DataFrame:
    """Compute the recall of :func:`classify_typologies` for each known pattern."""
    metric_aggs = aliased_columns(
        payments="count(*)",
        recall="count_if(predicted_pattern = transaction_pattern) / count(*)",
    )
    return (
        predictions.filter("transaction_pattern != ''")
        .groupBy("transaction_pattern")
        .agg(*metric_aggs)
    )
