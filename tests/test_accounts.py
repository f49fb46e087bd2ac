"""Tests for account behaviour, customer profiles and exchange rates, using handwritten cases."""

import datetime
import statistics
from decimal import Decimal

import pytest

from paysieve.operators import behaviour, customers
from tests.building import day, frame, payment, make_staged_payments, values
from tests.crowded_tables import PROFILE_SCHEMA

EARLY = datetime.datetime(2024, 1, 1)
LATE = datetime.datetime(2030, 1, 1)


@pytest.mark.parametrize(
    "earlier",
    [
        ["0"] * 8,
        ["0.1"] * 8,
        ["0"] * 6 + ["10", "30"],
        ["1000000000000"] * 7 + ["1000000000000.000000001"],
    ],
    ids=["no history", "equal totals", "empty weeks", "nearly equal totals"],
)
def test_baseline_uses_preceding_eight_weeks(spark, earlier):
    rows = [
        payment(amount=amount, on=7 * week)
        for week, amount in enumerate(["999", *earlier, "50", "999"])
    ]
    week = (
        behaviour.account_weekly_baseline(make_staged_payments(spark, rows))
        .filter("total_amount = 50")
        .first()
    )
    totals = [Decimal(amount) for amount in earlier]
    mean = float(statistics.mean(totals))
    stddev = float(statistics.stdev(totals))
    assert week.baseline_weeks == sum(total > 0 for total in totals)
    assert (week.baseline_mean, week.baseline_stddev) == pytest.approx(
        (mean, stddev), rel=1e-12, abs=0
    )
    assert week.z_score == (pytest.approx((50 - mean) / stddev) if stddev else None)


def test_account_is_dormant_after_at_least_ninety_days(spark):
    days_by_account = {"ninety": (0, 90, 96, 97), "eighty-nine": (0, 89)}
    rows = [
        payment(account, account, on=day_offset)
        for account, days in days_by_account.items()
        for day_offset in days
    ]
    assert behaviour.dormant_reactivations(
        make_staged_payments(spark, rows)
    ).collect() == [("ninety", day(90), day(0), 90, 2, 2)]


def test_inflow_breaches_use_latest_profile_version_effective_at_month_end(spark):
    versions = [
        (1, 0, EARLY, 500),
        (2, 30, LATE, 50),
        (3, 30, EARLY, 500),
        (4, 31, EARLY, None),
    ]
    profiles = [
        (
            record_id,
            " R",
            day(effective_day),
            recorded_at,
            None,
            None,
            "Old crown ",
            declared_inflow and Decimal(declared_inflow),
        )
        for record_id, effective_day, recorded_at, declared_inflow in versions
    ]
    rows = [
        payment(amount=9999, on=-1),
        payment(amount="100.01"),
        payment(currency="Other"),
        payment(amount=9999, on=31),
    ]
    breaches = customers.declared_inflow_breaches(
        make_staged_payments(spark, rows), frame(spark, profiles, PROFILE_SCHEMA)
    )
    assert values(breaches, "month_start", "total_amount", "record_id") == [
        (day(0), Decimal("100.01"), 2)
    ]
