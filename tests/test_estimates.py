"""Tests comparing approximate aggregations with exact results."""

import math
from decimal import Decimal

from paysieve.operators import estimates
from paysieve.plans.profiling import queries
from tests.building import payment, make_staged_payments, values
from tests.comparing import run_reference_sql


def is_near(estimate: int, exact: int, share: float = 0.05, margin: int = 2) -> bool:
    return abs(estimate - exact) <= (max(share * exact, margin) if exact else 0)


def assert_exact_count_and_close_estimates(result, expected) -> None:
    actual = {row[0]: row[1:] for row in result.collect()}
    assert len(actual) == len(expected) > 0
    for key, count, *exact in expected:
        assert actual[key][0] == count
        assert all(map(is_near, actual[key][1:], exact)), (key, actual[key], exact)


def test_distinct_counts_per_currency(spark, small_data):
    sql = """
        SELECT payment_currency, count(*), count(DISTINCT sender_account), count(DISTINCT receiver_account),
          len(list_distinct(list(sender_account) || list(receiver_account))),
          count(DISTINCT sender_account || '>' || receiver_account)
        FROM staged_transactions GROUP BY ALL"""
    expected = run_reference_sql(small_data, sql, "staged_transactions")
    assert_exact_count_and_close_estimates(
        queries.approx_dataset_profile(spark, small_data), expected
    )


def test_rolling_active_accounts(spark, small_data):
    sql = """
        SELECT last_day, count(*), len(list_distinct(list(sender_account) || list(receiver_account))),
          count(DISTINCT receiver_account) FILTER (is_alerted = 1)
        FROM (SELECT DISTINCT transaction_date AS last_day FROM transaction_flags)
        JOIN transaction_flags ON transaction_date BETWEEN last_day - 27 AND last_day GROUP BY ALL"""
    expected = run_reference_sql(small_data, sql, "transaction_flags")
    assert_exact_count_and_close_estimates(
        queries.approx_rolling_active_accounts(spark, small_data), expected
    )


def test_two_hop_reach(spark, small_data):
    sql = """
        WITH pays AS (SELECT DISTINCT sender_account AS a, receiver_account AS b FROM positive_amounts WHERE a <> b)
        SELECT near.b, count(DISTINCT near.a), len(list_distinct([near.b] || list(near.a) || list(far.a)))
        FROM pays near LEFT JOIN pays far ON far.b = near.a GROUP BY near.b"""
    expected = {
        account: counts
        for account, *counts in run_reference_sql(small_data, sql, "positive_amounts")
    }
    rows = queries.approx_two_hop_reach(spark, small_data).collect()
    assert {row.account: row.direct_senders for row in rows} == {
        account: direct_senders for account, (direct_senders, _) in expected.items()
    }
    assert all(
        is_near(row.approx_reach, expected[row.account][1], share=0.1) for row in rows
    )


def test_quantiles_are_input_values_within_rank_tolerance(spark, small_data):
    sql = """
        SELECT name, payment_currency, list(amount ORDER BY amount) FROM (
          SELECT 'amount' AS name, payment_currency, amount FROM positive_amounts
          UNION ALL SELECT 'receiver_week_total', payment_currency, total_amount FROM receiver_weekly_activity
          UNION ALL SELECT 'pair_week_total', payment_currency, total_amount FROM pair_weekly_activity
        ) WHERE payment_currency IS NOT NULL GROUP BY ALL"""
    dependencies = "positive_amounts, receiver_weekly_activity, pair_weekly_activity"
    sorted_amounts = {
        (name, currency): amounts
        for name, currency, amounts in run_reference_sql(small_data, sql, dependencies)
    }
    rows = queries.approx_amount_quantiles(spark, small_data).collect()
    assert len(rows) == len(sorted_amounts) * len(estimates.PERCENTILES)
    for name, currency, percentile, count, value in rows:
        amounts, rank, tolerance = (
            sorted_amounts[name, currency],
            count * percentile / 100,
            count / 1000 + 1,
        )
        assert count == len(amounts)
        assert (
            value
            in amounts[
                max(math.ceil(rank - tolerance), 1) - 1 : math.floor(rank + tolerance)
            ]
        )


def test_quantiles_stay_within_rank_tolerance_on_skewed_partitions(spark):
    large_df = spark.range(1, 200_001, numPartitions=7)
    small_df = spark.range(200_001, 200_011, numPartitions=5)
    payments = large_df.union(small_df).selectExpr(
        "'A' AS sender_account",
        "'R' AS receiver_account",
        "'Old crown' AS payment_currency",
        "DATE'2024-01-01' AS transaction_date",
        "TIMESTAMP_NTZ'2024-01-01 12:00:00' AS transaction_datetime",
        "CAST(id AS DECIMAL(38,9)) AS amount",
    )
    rows = (
        estimates.approx_amount_quantiles(payments)
        .filter("measure_name = 'amount'")
        .collect()
    )
    assert [row.value_count for row in rows] == [200_010] * len(estimates.PERCENTILES)
    assert all(abs(row.approx_value - 2000 * row.percentile_no) <= 200 for row in rows)


def test_heavy_hitter_accounts(spark, small_data):
    sql = """
        SELECT role, account, count(*), sum(count(*)) OVER (PARTITION BY role) FROM (
          SELECT unnest(['sender', 'receiver']) AS role, unnest([sender_account, receiver_account]) AS account
          FROM staged_transactions
        ) WHERE account IS NOT NULL GROUP BY role, account"""
    exact = {
        (role, account): counts
        for role, account, *counts in run_reference_sql(
            small_data, sql, "staged_transactions"
        )
    }
    actual = {
        (role, account): counts
        for role, account, *counts in queries.approx_heavy_accounts(
            spark, small_data
        ).collect()
    }
    assert (
        set(actual)
        >= {key for key, (count, total) in exact.items() if count >= 0.005 * total}
        != set()
    )
    for key, (role_rows, estimate) in actual.items():
        count, total = exact[key]
        assert (
            role_rows == total
            and count >= 0.004 * total
            and abs(estimate - count) <= 0.001 * total
        )


def test_detects_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    sender_expr = "CASE WHEN id % 1000 < 5 THEN 'heavy' WHEN id % 1000 < 8 THEN 'light' ELSE string(id) END"
    payments = spark.range(0, 10**6, numPartitions=8).selectExpr(
        f"{sender_expr} AS sender_account", "string(NULL) AS receiver_account"
    )
    [(role, account, role_rows, estimate)] = estimates.approx_heavy_accounts(
        payments
    ).collect()
    assert (role, account, role_rows) == ("sender", "heavy", 10**6) and abs(
        estimate - 5000
    ) <= 300


def test_sketches_count_empty_strings_ignore_nulls_and_preserve_decimal_precision(
    spark,
):
    amount = Decimal("123456789012.123456789")
    payments = make_staged_payments(spark, [payment("", None, amount)])
    assert estimates.approx_dataset_profile(payments).collect() == [
        ("Old crown", 1, 1, 0, 1, 0)
    ]
    assert estimates.approx_heavy_accounts(payments).collect() == [("sender", "", 1, 1)]
    assert set(values(estimates.approx_amount_quantiles(payments), "approx_value")) == {
        amount
    }
