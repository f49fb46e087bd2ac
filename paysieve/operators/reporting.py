"""Build the dashboard summary, report and chart datasets, and the investigation queue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import sql_literal, aliased_columns
from paysieve.functions.dates import date_range_frame
from paysieve.functions.exact import percentage, rounded_ratio, wide
from paysieve.operators.evaluation import (
    CONFUSION_MATRIX_AGGS,
    METRIC_FRACTIONS,
    LABEL_COUNTS,
    METRICS,
    rule_flags,
    with_metrics,
)
from paysieve.operators.rules import STANDARD_RULES, Rule, case_by_rule
from paysieve.operators.tallies import alerts_column, screen_and_count
from paysieve.scaling.joins import lookup
from paysieve.scaling.ordering import compute_amount_distribution
from paysieve.schema import ALL_RULES

ILLICIT_COUNT = "(true_positives + false_negatives)"
PREVALENCE = f"try_divide({ILLICIT_COUNT}, total_transactions)"

# Summary columns, as SQL expressions over an evaluation row and its alert count.
SUMMARY_COLUMNS = {
    "rule_name": "rule_name",
    "total_alerts": "total_alerts",
    "total_transactions": "total_transactions",
    "total_illicit_transactions": ILLICIT_COUNT,
    "total_normal_transactions": f"total_transactions - {ILLICIT_COUNT}",
    **{column: column for column in (*CONFUSION_MATRIX_AGGS, *METRICS)},
    "dataset_laundering_rate": PREVALENCE,
    "precision_lift": f"try_divide(precision, {PREVALENCE})",
}

PERCENTAGES = {
    f"{name}_pct": percentage(*fraction, decimals=4)
    for name, fraction in METRIC_FRACTIONS.items()
}
ROUNDED_LIFT = rounded_ratio(
    f"{wide('true_positives')} * total_transactions",
    f"{wide('true_positives + false_positives')} * {ILLICIT_COUNT}",
    2,
)

# Dashboard KPIs, in display order.
KPI_COLUMNS = (
    "total_transactions",
    "total_illicit_transactions",
    "total_alerts",
    "alerted_transactions",
    "alert_rate",
    "precision_lift",
    "precision",
    "recall",
    "f1_score",
)

# Alert columns shown in the investigation queue.
QUEUE_COLUMNS = (
    "rule_name",
    "alerted_account",
    "related_account",
    "period_start",
    "period_end",
    "payment_currency",
    "alert_reason",
    "transaction_count",
    "total_amount",
    "average_amount",
    "max_individual_amount",
)


def filter_alerts(
    alerts: DataFrame, rule_names: Sequence[str] | None = None
) -> DataFrame:
    """Filter alerts by rule name for the dashboard's rule selector. All alerts are returned by default."""
    return (
        alerts
        if rule_names is None
        else alerts.filter(F.col("rule_name").isin(list(rule_names)))
    )


def count_alerts(alerts: DataFrame) -> DataFrame:
    """Return the alert count as a single-row DataFrame."""
    return alerts.selectExpr("count(*) AS total_alerts")


def alerts_per_rule(alerts: DataFrame) -> DataFrame:
    """Count alert rows and distinct alert IDs per rule. The counts differ when IDs are null or duplicated."""
    aggregates = aliased_columns(
        total_alerts="count(*)", distinct_alerts="count(DISTINCT alert_id)"
    )
    return alerts.groupBy("rule_name").agg(*aggregates).orderBy("rule_name")


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Count alerts for each rule that has any, plus an ``ALL_RULES`` total that is included even when zero."""
    overall_count = count_alerts(alerts).selectExpr(
        f"'{ALL_RULES}' AS rule_name", "total_alerts"
    )
    return (
        alerts.groupBy("rule_name")
        .agg(*aliased_columns(total_alerts="count(*)"))
        .unionByName(overall_count)
    )


def dashboard_summary(evaluation: DataFrame, counts: DataFrame) -> DataFrame:
    """Add :func:`alert_counts`, prevalence and lift to an evaluation. Rows are not additive and must not be summed."""
    return evaluation.join(counts, "rule_name", "left").select(
        *aliased_columns(**SUMMARY_COLUMNS)
    )


def total_alerts(rules: Sequence[Rule]) -> str:
    """Build SQL that sums alerts over flag counts grouped by ``rule_name``; null for a single rule with no alerts."""
    rule_total_expr = case_by_rule(
        rules, lambda rule: f"nullif(sum({alerts_column(rule)}), 0)"
    )
    return f"IF(rule_name = '{ALL_RULES}', sum({' + '.join(map(alerts_column, rules))}), {rule_total_expr})"


def compute_summary_counts(
    flag_counts: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate flag counts into an alert count and confusion matrix for each rule and for all rules combined."""
    per_rule = rule_flags(
        flag_counts, [*group_by, *LABEL_COUNTS, *map(alerts_column, rules)], rules
    )
    return per_rule.groupBy("rule_name", *group_by).agg(
        *aliased_columns(total_alerts=total_alerts(rules), **CONFUSION_MATRIX_AGGS)
    )


def summarise(payments: DataFrame, rules: Sequence[Rule] = STANDARD_RULES) -> DataFrame:
    """Apply the rules to typed payments and return their :func:`dashboard_summary`, all in a single scan."""
    return with_metrics(
        compute_summary_counts(screen_and_count(payments, rules), rules)
    ).select(*aliased_columns(**SUMMARY_COLUMNS))


def weekly_rule_performance(
    payments: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Compute weekly alert volume, detection metrics and rolling four-week precision in a single scan."""
    group_keys = ["period_start"]
    counts = compute_summary_counts(
        screen_and_count(payments, rules, group_keys), rules, group_keys
    )
    four_week_window = (
        f"PARTITION BY rule_name {date_range_frame('period_start', 21, 0)}"
    )
    true_positives, predicted_positives = (
        f"sum({count}) OVER ({four_week_window})"
        for count in METRIC_FRACTIONS["precision"]
    )
    metrics = with_metrics(
        counts.filter("period_start IS NOT NULL").fillna(0, ["total_alerts"])
    )
    return metrics.selectExpr(
        "*", f"try_divide({true_positives}, {predicted_positives}) AS precision_4_weeks"
    )


def summary_totals(summary: DataFrame) -> DataFrame:
    """Return the summary's ``ALL_RULES`` row without the rule name."""
    return summary.filter(f"rule_name = '{ALL_RULES}'").drop("rule_name")


def summary_by_rule(summary: DataFrame) -> DataFrame:
    """Return the summary rows for individual rules."""
    return summary.filter(f"rule_name != '{ALL_RULES}'")


def kpi_cards(summary: DataFrame) -> DataFrame:
    """Return exactly one row of KPIs, which are null if there are no payments."""
    return summary_totals(summary).selectExpr(
        *(f"max({column}) AS {column}" for column in KPI_COLUMNS)
    )


def _sort_by_rule_order(report: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    names = ", ".join(
        sql_literal(name) for name in (*(rule.name for rule in rules), ALL_RULES)
    )
    return report.orderBy(F.expr(f"array_position(array({names}), rule_name)"))


def evaluation_report(
    evaluation: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Format an evaluation with rounded percentages, listing individual rules first."""
    return _sort_by_rule_order(
        evaluation.select(
            "rule_name", *CONFUSION_MATRIX_AGGS, *aliased_columns(**PERCENTAGES)
        ),
        rules,
    )


def format_summary_report(
    summary: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Format a summary with rounded percentages, listing individual rules first."""
    report = summary.select(
        "rule_name",
        "total_alerts",
        "total_transactions",
        "total_illicit_transactions",
        "alerted_transactions",
        "true_positives",
        "false_positives",
        "false_negatives",
        *aliased_columns(
            **PERCENTAGES,
            dataset_laundering_rate_pct=percentage(
                ILLICIT_COUNT, "total_transactions", 4
            ),
            precision_lift=ROUNDED_LIFT,
        ),
    )
    return _sort_by_rule_order(report, rules)


def top_accounts(alerts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the accounts with the most distinct alerts, for each rule and for all rules combined."""
    exploded_alerts = alerts.filter("alert_id IS NOT NULL").selectExpr(
        f"explode(array(rule_name, '{ALL_RULES}')) AS rule_selection",
        "alerted_account",
        "alert_id",
    )
    grouped = exploded_alerts.groupBy("rule_selection", "alerted_account")
    counts = grouped.agg(*aliased_columns(distinct_alerts="count(DISTINCT alert_id)"))
    # Spark applies the row_number limit within each task, before shuffling by rule_selection.
    rank = "row_number() OVER (PARTITION BY rule_selection ORDER BY distinct_alerts DESC, alerted_account)"
    ranked = counts.selectExpr(
        "rule_selection",
        f"{rank} AS account_rank",
        "alerted_account",
        "distinct_alerts",
    )
    return ranked.filter(f"account_rank <= {limit:d}")


def with_queue_position(alerts: DataFrame) -> DataFrame:
    """Add each alert's rank by descending total amount, and the ``queue_length``. Ties share a rank."""
    positions = compute_amount_distribution(alerts, "total_amount").selectExpr(
        "total_amount",
        "group_size - last_rank + 1 AS queue_position",
        "group_size AS queue_length",
    )
    return lookup(alerts, positions, ["total_amount"])


def alert_queue(alerts: DataFrame) -> DataFrame:
    """Return all alerts by descending total amount. Totals are compared without currency conversion."""
    return (
        with_queue_position(alerts)
        .select("queue_position", *QUEUE_COLUMNS)
        .orderBy("queue_position")
    )
