"""Tests for the detection rules, with boundary cases on both sides of each threshold."""

import dataclasses
import itertools

import pytest
from pyspark.sql import functions as F

from paysieve.operators.alerts import detect_alerts, rule_alerts, transaction_flags
from paysieve.operators.rolling import compute_rolling_alerts
from paysieve.operators.rules import FAN_OUT, SMURFING, STRUCTURING, Rule, Thresholds
from paysieve.plans import inputs
from tests.building import day, payment, make_staged_payments, values
from tests.comparing import assert_same_rows


def split(*amounts, senders="ABCDEF", **fields) -> list[dict]:
    return [
        payment(sender, amount=amount, **fields)
        for sender, amount in zip(senders, amounts, strict=False)
    ]


def make_recurring_payments(
    *amounts, days=(0, 1, 2), times=("12:00:00",)
) -> list[dict]:
    schedule = zip(amounts, itertools.cycle(days), itertools.cycle(times))
    return [
        payment(amount=amount, on=day_offset, at=time_of_day)
        for amount, day_offset, time_of_day in schedule
    ]


def get_alerted_cases(spark, rule: Rule, cases: dict[str, list[dict]]) -> set[str]:
    """Return the cases that trigger the rule, evaluated in one pass with each case name as the receiver."""
    rows = [
        {**row, "receiver_account_raw": name}
        for name, payments in cases.items()
        for row in payments
    ]
    return set(
        values(rule_alerts(make_staged_payments(spark, rows), rule), "alerted_account")
    )


def test_structuring_threshold_boundaries(spark):
    positive_cases = {
        "exact total": split(3000, 3000, 4000),
        "at the cap": split(10000, 1, 1),
        "over a year end": [
            *split(4000, 4000, on="2022-12-26"),
            payment("C", amount=4000, on="2023-01-01"),
        ],
        "empty sender": split(4000, 4000, 4000, senders=["A", "a", ""]),
        "without dates": split(4000, 4000, 4000, on=None),
    }
    negative_cases = {
        "a billionth short": split(3000, 3000, "3999.999999999"),
        "one above the cap": split(4000, 4000, 4000, "10000.000000001"),
        "two senders": split(4000, 4000, 4000, senders="AAB"),
        "null sender": split(4000, 4000, 4000, senders=["A", "B", None]),
        "third sender pays nothing": split(5000, 5000, 0),
        "two currencies": [
            *split(4000, 4000),
            payment("C", amount=4000, currency="Other"),
        ],
        "two weeks": [
            *split(4000, 4000, on=6, at="23:59:59"),
            payment("C", amount=4000, on=7, at="00:00:00"),
        ],
    }
    assert get_alerted_cases(
        spark, STRUCTURING, positive_cases | negative_cases
    ) == set(positive_cases)


def test_smurfing_threshold_boundaries(spark):
    positive_cases = {
        "all lower bounds": make_recurring_payments(2000, 2000, 2000),
        "count and total at the limit": make_recurring_payments(*[3125] * 8),
        "average and cap at the limit": make_recurring_payments(5000, 4000, 3000),
        "average rounded down to the limit": make_recurring_payments(
            4000, 4000, "4000.000000001"
        ),
    }
    hour_boundary_cases = {
        "47 full hours": make_recurring_payments(
            2000, 2000, 2000, times=("10:59:00", "12:00:00", "10:01:00")
        )
    }
    negative_cases = {
        "a cent short": make_recurring_payments(2000, 2000, "1999.99"),
        "total over": make_recurring_payments(*[3125] * 7, "3125.01"),
        "count over": make_recurring_payments(*[1000] * 9),
        "average rounded up over the limit": make_recurring_payments(
            4000, 4000, "4000.000000002"
        ),
        "cap over": make_recurring_payments("5000.01", 1000, 1000),
        "two active days": make_recurring_payments(2000, 2000, 2000, days=(0, 0, 3)),
        "span of 47": make_recurring_payments(
            2000, 2000, 2000, times=("12:00:00", "12:00:00", "11:59:59")
        ),
        "unknown span": make_recurring_payments(2000, 2000, 2000, times=(None,)),
    }
    cases = positive_cases | hour_boundary_cases | negative_cases
    assert get_alerted_cases(spark, SMURFING, cases) == {
        *positive_cases,
        *hour_boundary_cases,
    }
    assert get_alerted_cases(
        spark, dataclasses.replace(SMURFING, span_mode="elapsed"), cases
    ) == set(positive_cases)


def test_account_pairs_are_directed(spark):
    rows = [
        payment("A", "R", 3000, on=0),
        payment("R", "A", 3000, on=1),
        payment("A", "R", 3000, on=2),
    ]
    assert detect_alerts(make_staged_payments(spark, rows)).isEmpty()


def test_alert_id_format_for_each_rule(spark):
    rows = [
        *make_recurring_payments(2000, 2000, 2000),
        *split(2000, 2000, senders="BC"),
        payment("A", "X", 2000),
        payment("A", "Y", 2000),
    ]
    alerts_df = detect_alerts(
        make_staged_payments(spark, rows), [STRUCTURING, SMURFING, FAN_OUT]
    )
    assert set(
        values(
            alerts_df,
            "alert_id",
            "distinct_senders",
            "active_days",
            "activity_span_hours",
        )
    ) == {
        ("STRUCTURING_R_2024-01-01_Old_crown", 3, None, None),
        ("SMURFING_A_R_2024-01-01_Old_crown", None, 3, 48),
        ("FAN_OUT_A_2024-01-01_Old_crown", None, None, None),
    }


@pytest.mark.parametrize(
    ("rows", "ids", "flagged"),
    [
        (
            split(3000, 3000, 4000, 0, -5, None, currency="X"),
            ["STRUCTURING_R_2024-01-01_X"],
            6,
        ),
        (split(3000, 3000, 4000, currency=None), [None], 0),
        (
            split(3000, 3000, 4000, currency="A B")
            + split(3000, 3000, 4000, currency="A_B"),
            ["STRUCTURING_R_2024-01-01_A_B"] * 2,
            6,
        ),
    ],
    ids=[
        "any amount is covered",
        "a null key covers nothing",
        "a shared id multiplies nothing",
    ],
)
def test_transactions_matching_alert_key_are_flagged(spark, rows, ids, flagged):
    payments_df = make_staged_payments(spark, rows)
    alerts_df = detect_alerts(payments_df)
    assert values(alerts_df, "alert_id", "transaction_count") == [
        (alert_id, 3) for alert_id in ids
    ]
    flags = values(transaction_flags(payments_df, alerts_df), "is_alerted")
    assert (len(flags), sum(flags)) == (len(rows), flagged)


def test_thresholds_can_be_changed_and_removed(spark):
    rule = STRUCTURING.with_thresholds(min_spread=2, max_single=None)
    assert get_alerted_cases(
        spark, rule, {"large": split(50000, 1, 1, senders="AAB")}
    ) == {"large"}


def test_rule_rejects_invalid_names():
    for name in ("ALL_RULES", "it's", ""):
        with pytest.raises(ValueError, match="name"):
            Rule(name, "reason", Thresholds())


def test_alerts_are_independent_of_labels_and_row_order(spark, tiny_data):
    payments_df = inputs.payments(spark, tiny_data)
    perturbed_df = payments_df.withColumns(
        {"is_laundering": 1 - F.col("is_laundering"), "transaction_pattern": F.lit("x")}
    )
    assert_same_rows(
        detect_alerts(perturbed_df.repartition(5)).collect(),
        detect_alerts(payments_df).collect(),
    )


def test_rolling_windows_detect_structuring_across_week_boundary(spark):
    days_by_receiver = {
        "straddles": (5, 6, 7),
        "in one week": (0, 1, 6),
        "eight days": (0, 3, 7),
    }
    rows = [
        payment(sender, receiver, 4000, day_offset)
        for receiver, days in days_by_receiver.items()
        for sender, day_offset in zip("ABC", days, strict=True)
    ]
    actual = values(
        compute_rolling_alerts(make_staged_payments(spark, rows)),
        "alerted_account",
        "window_end",
        "seen_by_weekly_rule",
    )
    assert sorted(actual) == [
        ("in one week", day(6), True),
        ("straddles", day(7), False),
    ]


def test_all_rules_share_one_column_pruned_scan_and_two_shuffles(
    spark, tiny_data, capsys
):
    detect_alerts(
        inputs.payments(spark, tiny_data), [STRUCTURING, SMURFING, FAN_OUT]
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (plan.count("ReadSchema"), plan.count("hashpartitioning")) == (1, 2)
    assert not [word for word in ("laundering", "location", "Python") if word in plan]
