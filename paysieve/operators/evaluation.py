"""Evaluate rules against labels. All metrics count payments, not alerts.

A payment whose label is neither 0 nor 1 is included in the totals but excluded from the confusion matrix cells.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paysieve.functions.columns import sql_literal, aliased_columns, explode_rows
from paysieve.operators.rules import STANDARD_RULES, Rule
from paysieve.schema import ALL_RULES

# Aggregations that count payments in total and by label.
LABEL_COUNTS = {
    "payments": "count(*)",
    "illicit": "count_if(is_laundering = 1)",
    "normal": "count_if(is_laundering = 0)",
}

# Aggregations that build a confusion matrix from label counts with an is_alerted flag.
CONFUSION_MATRIX_AGGS = {
    "total_transactions": "sum(payments)",
    "alerted_transactions": "sum(is_alerted * payments)",
    "true_positives": "sum(is_alerted * illicit)",
    "false_positives": "sum(is_alerted * normal)",
    "false_negatives": "sum((1 - is_alerted) * illicit)",
    "true_negatives": "sum((1 - is_alerted) * normal)",
}

# Each metric as an exact (numerator, denominator) pair.
METRIC_FRACTIONS = {
    "precision": ("true_positives", "true_positives + false_positives"),
    "recall": ("true_positives", "true_positives + false_negatives"),
    "f1_score": (
        "2 * true_positives",
        "2 * true_positives + false_positives + false_negatives",
    ),
    "alert_rate": ("alerted_transactions", "total_transactions"),
}
METRICS = {
    name: f"try_divide({numerator}, {denominator})"
    for name, (numerator, denominator) in METRIC_FRACTIONS.items()
}

SEGMENT_COLUMNS = (
    "payment_currency",
    "payment_type",
    "sender_bank_location",
    "receiver_bank_location",
)


def count_by_flags(
    flags: DataFrame, rules: Sequence[Rule] = STANDARD_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Count total, illicit and normal payments, grouped by the rule flags and the ``by`` columns."""
    return flags.groupBy(*by, *(rule.flag for rule in rules)).agg(
        *aliased_columns(**LABEL_COUNTS)
    )


def unpivot_flags_sql(rules: Sequence[Rule]) -> str:
    """Return SQL that generates one ``(rule_name, is_alerted)`` row per rule, plus one for all rules combined."""
    flag_exprs = {rule.name: rule.flag for rule in rules}
    flag_exprs[ALL_RULES] = f"greatest(0L, {', '.join(flag_exprs.values())})"
    return explode_rows(
        {"rule_name": sql_literal(name), "is_alerted": flag}
        for name, flag in flag_exprs.items()
    )


def rule_flags(
    flags: DataFrame, columns: Sequence[str], rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Unpivot flagged payments or flag counts to ``rule_name``, the given ``columns`` and ``is_alerted``."""
    return flags.selectExpr(*columns, unpivot_flags_sql(rules)).select(
        "rule_name", *columns, "is_alerted"
    )


def confusion_matrix(
    flag_counts: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute per-rule and combined confusion matrices from the output of :func:`count_by_flags`."""
    return (
        rule_flags(flag_counts, [*by, *LABEL_COUNTS], rules)
        .groupBy("rule_name", *by)
        .agg(*aliased_columns(**CONFUSION_MATRIX_AGGS))
    )


def with_metrics(confusion_counts: DataFrame) -> DataFrame:
    """Add precision, recall, F1 and alert rate as unrounded fractions; null where the denominator is 0."""
    return confusion_counts.select("*", *aliased_columns(**METRICS))


def evaluate_flag_counts(
    flag_counts: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute per-rule and combined confusion matrices and metrics from flag counts."""
    return with_metrics(confusion_matrix(flag_counts, rules, by))


def rule_evaluation(
    flags: DataFrame, rules: Sequence[Rule] = STANDARD_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate flagged payments in one pass and apply :func:`evaluate_flag_counts`."""
    return evaluate_flag_counts(count_by_flags(flags, rules, by), rules, by)


def rule_overlap(
    flag_counts: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Count payments per flag combination, showing why per-rule counts do not sum to the combined counts."""
    count_aggs = aliased_columns(
        transaction_count="sum(payments)", illicit_transactions="sum(illicit)"
    )
    return (
        flag_counts.filter("payments > 0")
        .groupBy(*(rule.flag for rule in rules))
        .agg(*count_aggs)
    )


def typology_recall(
    flags: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Compute each rule's recall for each laundering pattern."""
    metrics = rule_evaluation(
        flags.filter("is_laundering = 1"), rules, ["transaction_pattern"]
    )
    renamed = metrics.withColumnRenamed("total_transactions", "illicit_transactions")
    return renamed.select(
        "rule_name",
        "transaction_pattern",
        "illicit_transactions",
        "alerted_transactions",
        "recall",
    )


def segment_rule_performance(
    flags: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    segments: Sequence[str] = SEGMENT_COLUMNS,
) -> DataFrame:
    """Evaluate rules per value of each string column in ``segments``, to show where shared thresholds fit poorly."""
    unpivot_segments_sql = explode_rows(
        {"segment_column": sql_literal(column), "segment_value": column}
        for column in segments
    )
    flag_counts = count_by_flags(flags, rules, segments).selectExpr(
        "*", unpivot_segments_sql
    )
    return evaluate_flag_counts(flag_counts, rules, ["segment_column", "segment_value"])
