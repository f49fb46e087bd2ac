"""Reconciliation checks that compare each stage's metrics with other stages and with expected values."""

from collections.abc import Mapping, Sequence
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import sql_literal, aliased_columns, explode_rows
from paysieve.jobs.publishing import publish, publish_metrics
from paysieve.operators import reporting
from paysieve.operators.alerts import detect_alerts, rule_alerts
from paysieve.operators.evaluation import CONFUSION_MATRIX_AGGS, evaluate_flag_counts
from paysieve.operators.profiling import count_duplicates
from paysieve.operators.rules import STANDARD_RULES, Rule
from paysieve.operators.staging import (
    NULL_COUNTS,
    stage_transactions,
    staging_null_audit,
)
from paysieve.operators.tallies import screen_and_count, build_labelled_summaries
from paysieve.scaling.joins import combine_single_rows
from paysieve.scaling.sizing import bounded_tasks
from paysieve.schema import ALL_RULES, RAW_COLUMNS
from paysieve.sources.scratch import checkpoint, scratch_scope

# Floating-point metrics are compared in millionths, equivalent to a percentage with four decimal places.
MILLION = 10**6
METRIC_TYPE = "DECIMAL(38,4)"

# Reference results for the standard rules on the full dataset of 9.5 million payments used to tune their
# thresholds. Each tuple holds the values for STRUCTURING, SMURFING and ALL_RULES.
REFERENCE_RESULTS = {
    "total_transactions": (9504852, 9504852, 9504852),
    "total_alerts": (8754, 13701, 22455),
    "alerted_transactions": (87030, 47344, 128463),
    "true_positives": (1141, 536, 1677),
    "false_positives": (85889, 46808, 126786),
    "false_negatives": (8732, 9337, 8196),
    "true_negatives": (9409090, 9448171, 9368193),
    "precision_pct": (1.3110, 1.1321, 1.3054),
    "recall_pct": (11.5568, 5.4289, 16.9857),
    "f1_score_pct": (2.3549, 1.8736, 2.4245),
    "alert_rate_pct": (0.9156, 0.4981, 1.3516),
    "precision_lift": (12.62, 10.90, 12.57),
}


def _count_label_dependent_alerts(
    raw: DataFrame, alerts: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    null_str = F.lit(None).cast("string")
    masked = stage_transactions(
        raw.withColumns(
            {"is_laundering_raw": null_str, "laundering_type_raw": null_str}
        )
    )
    signed = alerts.selectExpr("*", "1 AS side").unionByName(
        detect_alerts(masked, rules).selectExpr("*", "-1 AS side")
    )
    count_diffs = signed.groupBy(*alerts.columns).agg(
        *aliased_columns(surplus="abs(sum(side))")
    )
    return count_diffs.selectExpr("sum(surplus) AS label_dependent_alerts")


def _get_rule_metrics(summary: DataFrame, rule: Rule) -> DataFrame:
    metrics = summary.filter(f"rule_name = '{rule.name}'").drop("rule_name")
    return metrics.toDF(
        *(f"{rule.name.lower()}_{column}" for column in metrics.columns)
    )


def compute_run_metrics(
    raw: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return one row of metrics, each computed from its own stage's output. Null counts are filled with 0.

    Summary metrics for all rules combined are unprefixed. Per-rule metrics are prefixed, e.g. ``smurfing_recall``.
    """
    payments = checkpoint(stage_transactions(raw))
    pairs = checkpoint(build_labelled_summaries(payments))
    alerts = checkpoint(detect_alerts(payments, rules, pairs))
    evaluation = checkpoint(
        evaluate_flag_counts(screen_and_count(payments, rules, summaries=pairs), rules)
    )
    summary = checkpoint(
        reporting.dashboard_summary(evaluation, reporting.alert_counts(alerts))
    )
    total_sql = f"IF(rule_name = '{ALL_RULES}', true_positives + false_positives + false_negatives + true_negatives, 0)"
    metrics = combine_single_rows(
        raw.selectExpr("count(*) AS raw_rows"),
        staging_null_audit(payments).withColumnRenamed(
            "total_transactions", "staged_rows"
        ),
        count_duplicates(payments),
        *(
            rule_alerts(payments, rule, pairs).selectExpr(
                f"count(*) AS {rule.name.lower()}_alerts"
            )
            for rule in rules
        ),
        alerts.selectExpr(
            "count(*) AS alert_rows", "count(DISTINCT alert_id) AS distinct_alert_ids"
        ),
        _count_label_dependent_alerts(raw, alerts, rules),
        evaluation.selectExpr(
            "count(*) AS evaluation_rows", f"sum({total_sql}) AS evaluated_payments"
        ),
        summary.selectExpr("count(*) AS summary_rows"),
        reporting.summary_totals(summary),
        *(_get_rule_metrics(summary, rule) for rule in rules),
    )
    return metrics.fillna(
        0, [name for name, data_type in metrics.dtypes if data_type == "bigint"]
    )


def reconcile(metrics: DataFrame, checks: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Validate one row of metrics. Each check is an (actual, expected) pair of integer SQL expressions."""
    rows = explode_rows(
        {
            "check_name": sql_literal(name),
            "actual": f"bigint({actual})",
            "expected": f"bigint({expected})",
        }
        for name, (actual, expected) in checks.items()
    )
    return metrics.selectExpr(rows).selectExpr("*", "actual <=> expected AS passed")


def _build_extra_checks(
    metrics: DataFrame, expected: Mapping[str, int | float]
) -> dict[str, tuple[str, str]]:
    types, checks = dict(metrics.dtypes), {}
    for name, value in expected.items():
        if types.get(name) == "double":
            millionths = (Decimal(str(value)) * MILLION).to_integral_value(
                ROUND_HALF_UP
            )
            checks[f"expected_{name}_millionths"] = (
                f"round({name} * {MILLION})",
                f"{millionths:f}",
            )
        elif name in types and value == int(value):
            checks[f"expected_{name}"] = name, str(int(value))
        else:
            raise ValueError(f"{name} is not a figure that could be {value}")
    return checks


def _publish_check_results(checks: DataFrame, name: str) -> DataFrame:
    summary_aggs = aliased_columns(
        passed="bool_and(passed)",
        checks="count(*)",
        failed_checks="count_if(NOT passed)",
    )
    publish_metrics(checks.select(*summary_aggs), f"{name}_verdict")
    return publish(checks, name)


def run_reconciliation(
    raw: DataFrame,
    expected: Mapping[str, int | float] | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> DataFrame:
    """Run the 13 standard checks, plus one for each :func:`compute_run_metrics` metric in ``expected``.

    Extra checks are named ``expected_<name>`` for counts and ``expected_<name>_millionths`` for floating-point
    metrics. Results are published as ``reconciliation`` and the overall status as ``reconciliation_verdict``.
    """
    per_rule_total = " + ".join(f"{rule.name.lower()}_alerts" for rule in rules)
    standard = {
        "staged_rows": "raw_rows",
        **dict.fromkeys(
            [*NULL_COUNTS, "exact_duplicates", "label_dependent_alerts"], "0"
        ),
        "alert_rows": per_rule_total,
        "distinct_alert_ids": per_rule_total,
        "evaluated_payments": "raw_rows",
        "evaluation_rows": str(len(rules) + 1),
        "summary_rows": str(len(rules) + 1),
    }
    with bounded_tasks(raw), scratch_scope(keep_last=True):
        metrics = compute_run_metrics(raw, rules)
        specs = {
            name: (name, value) for name, value in standard.items()
        } | _build_extra_checks(metrics, expected or {})
        checks = checkpoint(reconcile(metrics, specs))
    return _publish_check_results(checks, "reconciliation")


def _unpivot_metrics_sql(
    metrics: Mapping[tuple[str, str], int | float], column: str
) -> str:
    rows = (
        {
            "subject": sql_literal(subject),
            "check_name": sql_literal(name),
            column: f"CAST('{value}' AS {METRIC_TYPE})",
        }
        for (subject, name), value in metrics.items()
    )
    return f"SELECT {explode_rows(rows)}"


def reproduction_checklist(
    raw: DataFrame, expected: Mapping[str, Mapping[str, float]] | None = None
) -> DataFrame:
    """Check that all raw columns are strings and that the standard rules' metrics match ``REFERENCE_RESULTS``.

    ``expected`` overrides reference values, e.g. ``{"SMURFING": {"recall_pct": 12.5}}``. An invalid raw table fails
    checks without raising. Results are published as ``checklist`` and the overall status as ``checklist_verdict``.
    """
    subjects = (*(rule.name for rule in STANDARD_RULES), ALL_RULES)
    defaults = {
        (subject, name): value
        for name, values in REFERENCE_RESULTS.items()
        for subject, value in zip(subjects, values, strict=True)
    }
    overrides = {
        (subject, name): v
        for subject, metrics in (expected or {}).items()
        for name, v in metrics.items()
    }
    if unknown := overrides.keys() - defaults.keys():
        raise ValueError(f"No such checks: {sorted(unknown)}")

    is_text = {
        (column, "is_text"): int(dict(raw.dtypes).get(column) == "string")
        for column in RAW_COLUMNS
    }
    actual_df = raw.sparkSession.sql(_unpivot_metrics_sql(is_text, "actual"))
    if all(is_text.values()):
        exprs = {
            name: name for name in ("total_alerts", *CONFUSION_MATRIX_AGGS)
        } | reporting.PERCENTAGES
        exprs["precision_lift"] = reporting.ROUNDED_LIFT
        rows = explode_rows(
            {"check_name": sql_literal(name), "actual": f"CAST({sql} AS {METRIC_TYPE})"}
            for name, sql in exprs.items()
        )
        actual_df = actual_df.union(
            reporting.summarise(stage_transactions(raw)).selectExpr("rule_name", rows)
        )
    expected_df = raw.sparkSession.sql(
        _unpivot_metrics_sql(
            dict.fromkeys(is_text, 1) | defaults | overrides, "expected"
        )
    )
    checks = expected_df.join(actual_df, ["subject", "check_name"], "left").selectExpr(
        "subject", "check_name", "actual", "expected", "actual <=> expected AS passed"
    )
    return _publish_check_results(checkpoint(checks), "checklist")
