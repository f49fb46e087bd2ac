"""Tests for rule evaluation, metric reporting and threshold tuning."""

from decimal import Decimal

import pytest

from paysieve.operators import evaluation, reporting, tuning, views
from paysieve.operators.alerts import detect_alerts, transaction_flags
from paysieve.operators.rules import BOUND_NAMES, FAN_OUT, SMURFING, STRUCTURING
from paysieve.plans import catalog, inputs
from paysieve.sources.scratch import checkpoint
from tests.building import (
    SCREENED_WEEK,
    day,
    frame,
    payment,
    make_staged_payments,
    values,
)
from tests.comparing import STATEMENTS, assert_matches_sql, assert_same_rows

SETTINGS_SCHEMA = "setting_id BIGINT, rule_name STRING, " + ", ".join(
    f"{name} INT" for name in BOUND_NAMES
)


def summarise_rows(spark, rows):
    return reporting.summarise(make_staged_payments(spark, rows))


def test_summary_counts_each_payment_once_and_treats_invalid_labels_as_negative(spark):
    assert_same_rows(
        summarise_rows(spark, SCREENED_WEEK).collect(),
        [
            (
                "STRUCTURING",
                1,
                8,
                4,
                4,
                5,
                3,
                2,
                1,
                1,
                3 / 5,
                3 / 4,
                2 / 3,
                5 / 8,
                1 / 2,
                6 / 5,
            ),
            (
                "SMURFING",
                1,
                8,
                4,
                4,
                3,
                2,
                1,
                2,
                2,
                2 / 3,
                1 / 2,
                4 / 7,
                3 / 8,
                1 / 2,
                4 / 3,
            ),
            (
                "ALL_RULES",
                2,
                8,
                4,
                4,
                5,
                3,
                2,
                1,
                1,
                3 / 5,
                3 / 4,
                2 / 3,
                5 / 8,
                1 / 2,
                6 / 5,
            ),
        ],
    )


@pytest.mark.parametrize(
    "rules",
    [(STRUCTURING, SMURFING), (SMURFING,), (FAN_OUT, SMURFING, STRUCTURING)],
    ids=len,
)
def test_single_scan_summary_and_views_match_per_payment_evaluation(
    spark, crowded_data, rules
):
    payments, alerts = inputs.load_payments_and_alerts(spark, crowded_data, rules)
    metrics = evaluation.rule_evaluation(
        transaction_flags(payments, alerts, rules), rules
    )
    expected = reporting.dashboard_summary(
        metrics, reporting.alert_counts(alerts)
    ).collect()
    assert_same_rows(reporting.summarise(payments, rules).collect(), expected)
    inputs.raw(spark, crowded_data).createOrReplaceTempView("crowded")
    views.register_views(spark, "crowded", rules)
    assert_same_rows(spark.table("dashboard_summary").collect(), expected)


def test_summary_without_alerts(spark):
    report = reporting.format_summary_report(summarise_rows(spark, SCREENED_WEEK[-3:]))
    assert values(
        report,
        "rule_name",
        "total_alerts",
        "precision_pct",
        "recall_pct",
        "precision_lift",
    ) == [
        ("STRUCTURING", None, None, 0, None),
        ("SMURFING", None, None, 0, None),
        ("ALL_RULES", 0, None, 0, None),
    ]


def test_empty_input_returns_empty_summary_and_one_null_kpi_row(spark):
    summary = summarise_rows(spark, [])
    assert summary.isEmpty()
    assert reporting.kpi_cards(summary).collect() == [(None,) * 9]


def test_report_matches_known_metrics_of_full_scale_run(spark):
    # Alert and confusion matrix counts from a full-scale run with known percentages and lift.
    counts = [
        ("ALL_RULES", 22455, 9504852, 128463, 1677, 126786, 8196, 9368193),
        ("SMURFING", 13701, 9504852, 47344, 536, 46808, 9337, 9448171),
        ("STRUCTURING", 8754, 9504852, 87030, 1141, 85889, 8732, 9409090),
    ]
    schema = "rule_name STRING, " + ", ".join(
        f"{name} BIGINT" for name in ("total_alerts", *evaluation.CONFUSION_MATRIX_AGGS)
    )
    counts_df = frame(spark, counts, schema)
    summary = reporting.dashboard_summary(
        evaluation.with_metrics(counts_df.drop("total_alerts")),
        counts_df.select("rule_name", "total_alerts"),
    )
    assert [row[-6:] for row in reporting.format_summary_report(summary).collect()] == [
        (1.3110, 11.5568, 2.3549, 0.9156, 0.1039, 12.62),
        (1.1321, 5.4289, 1.8736, 0.4981, 0.1039, 10.90),
        (1.3054, 16.9857, 2.4245, 1.3516, 0.1039, 12.57),
    ]


def test_alert_queue_is_sorted_and_ties_share_a_rank(spark):
    amounts = {"small": 4000, "tied": 5000, "also tied": 5000, "large": 9000}
    rows = [
        payment(sender, receiver, amount)
        for receiver, amount in amounts.items()
        for sender in "ABC"
    ]
    queue = reporting.alert_queue(
        checkpoint(detect_alerts(make_staged_payments(spark, rows)))
    )
    assert values(queue, "queue_position", "total_amount") == [
        (1, 27000),
        (2, 15000),
        (2, 15000),
        (4, 12000),
    ]


def test_sweep_keeps_every_setting_of_a_known_rule(spark):
    rows = [
        *SCREENED_WEEK,
        payment("A", None, 1, label="1"),
        payment("A", "R", -1, label="1"),
        payment("Y", "Z", 0),
    ]
    settings = [
        {"setting_id": 1, "rule_name": "STRUCTURING"},
        {"setting_id": 2, "rule_name": "SMURFING", "min_span_hours": 48},
        {"setting_id": 3, "rule_name": "SMURFING", "min_span_hours": 48},
        {"setting_id": 4, "rule_name": "SMURFING", "min_total": 2, "max_total": 1},
        {"setting_id": 5, "rule_name": "smurfing"},
    ]
    sweep = tuning.threshold_sweep(
        make_staged_payments(spark, rows), frame(spark, settings, SETTINGS_SCHEMA)
    )
    actual = values(
        sweep,
        "setting_id",
        "total_alerts",
        "alerted_transactions",
        "true_positives",
        "false_negatives",
    )
    assert sorted(actual) == [
        (1, 5, 9, 5, 1),
        (2, 1, 4, 3, 3),
        (3, 1, 4, 3, 3),
        (4, 0, 0, 0, 6),
    ]


def test_rule_change_impact_lists_added_and_withdrawn_alerts(spark):
    rows = [
        *SCREENED_WEEK,
        payment("A", "R", 0, label="1"),
        payment("A", None, 10000, label="1"),
    ]
    settings = [
        {"setting_id": 1, "rule_name": "STRUCTURING", "min_total": 10000},
        {"setting_id": 2, "rule_name": "SMURFING", "min_count": 4},
        {"setting_id": 3, "rule_name": "SMURFING", "min_count": 3},
        {"setting_id": 4, "rule_name": "other"},
    ]
    assert_same_rows(
        tuning.compute_rule_change_impact(
            make_staged_payments(spark, rows), frame(spark, settings, SETTINGS_SCHEMA)
        ).collect(),
        [
            (
                1,
                "STRUCTURING",
                None,
                None,
                day(0),
                "Old crown",
                "added",
                1,
                Decimal(10000),
                0,
            ),
            (
                2,
                "SMURFING",
                "R",
                "A",
                day(0),
                "Old crown",
                "withdrawn",
                3,
                Decimal(6000),
                3,
            ),
        ],
    )


def test_tuning_selects_thresholds_on_training_weeks_only(spark):
    rows = [
        payment("A", "R", 900, on=0, label="1"),
        payment("A", "S", 100, on=0, label="0"),
        payment("A", "R", 900, on=7, label="0"),
        payment("A", "S", 100, on=7, label="1"),
    ]
    bounds = [{"max_total": 500}, {"min_total": 500}, {"min_total": 500}]
    settings = [
        {"setting_id": setting_id, "rule_name": "SMURFING", **bound}
        for setting_id, bound in enumerate(bounds, start=1)
    ]
    args = (make_staged_payments(spark, rows), frame(spark, settings, SETTINGS_SCHEMA))
    assert tuning.tune_thresholds_with_holdout(*args, day(7)).collect() == [
        ("SMURFING", 2, 1, 1, 0, 0, 0, 0)
    ]
    with pytest.raises(ValueError, match="Monday"):
        tuning.tune_thresholds_with_holdout(*args, day(8))


def test_near_miss_reports_its_single_failed_condition(spark):
    rows = [payment(sender, amount="3333.33") for sender in "ABC"]
    near_misses = values(
        tuning.find_threshold_near_misses(make_staged_payments(spark, rows)),
        "failed_condition",
        "observed_value",
        "threshold_value",
    )
    assert near_misses == [("min_total", Decimal("9999.99"), 10000)]


def test_false_negative_reports_first_applicable_reason(spark):
    rows = [payment(None, "R", label="1"), payment("A", "S", 0, label="1")]
    assert set(
        values(
            tuning.explain_false_negatives(make_staged_payments(spark, rows)),
            "rule_name",
            "miss_reason",
        )
    ) == {
        ("STRUCTURING", "min_count"),
        ("STRUCTURING", "no_positive_amount"),
        ("SMURFING", "null_key"),
        ("SMURFING", "no_positive_amount"),
    }


def test_views_expose_screening_results_and_reflect_replaced_raw_table(
    spark, tiny_data
):
    frame(spark, SCREENED_WEEK[-3:]).createOrReplaceTempView("landed")
    assert len(views.register_views(spark, "landed")) == 8
    assert set(
        values(spark.table("dashboard_summary"), "rule_name", "total_alerts")
    ) == {
        ("STRUCTURING", None),
        ("SMURFING", None),
        ("ALL_RULES", 0),
    }
    inputs.raw(spark, tiny_data).createOrReplaceTempView("landed")
    statement_by_view = {
        "stg_transactions": "staged_transactions",
        "rule_structuring": "structuring_alerts",
        "rule_smurfing": "smurfing_alerts",
        "alerts": "unified_alerts",
        "rule_evaluation": "rule_evaluation",
        "dashboard_summary_totals": "summary_totals",
        "dashboard_summary_by_rule": "summary_by_rule",
    }
    for view, statement in statement_by_view.items():
        assert_matches_sql(
            spark.table(view),
            tiny_data,
            catalog.build_standalone_sql(statement, STATEMENTS),
        )
