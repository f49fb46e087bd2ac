"""Behavioural baselines for accounts, and deviations from them.

Payments are aggregated to one row per account and day or week before any window function, so window partition size is
bounded by the date range regardless of the account's payment volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paysieve.functions.columns import all_not_null, aliased_columns, explode_rows
from paysieve.functions.dates import date_range_frame
from paysieve.functions.exact import at_least, difference
from paysieve.operators.evaluation import (
    CONFUSION_MATRIX_AGGS,
    METRICS,
    evaluate_flag_counts,
)
from paysieve.operators.rules import STANDARD_RULES, Rule
from paysieve.operators.staging import positive_amounts, rule_input
from paysieve.operators.tallies import flag_summaries, materialize_summaries_and_alerts
from paysieve.scaling.joins import lookup
from paysieve.scaling.sizing import bounded_tasks
from paysieve.schema import ALL_RULES, MONEY_TYPE, PAIR_KEY, WEEK_AND_CURRENCY
from paysieve.sources.scratch import checkpoint

RECEIVER_WEEK = ("receiver_account", *WEEK_AND_CURRENCY)
BASELINE_WEEKS = 8
BASELINE = f"PARTITION BY receiver_account, payment_currency {date_range_frame('period_start', 7 * BASELINE_WEEKS, -1)}"


def explode_by_account(payments: DataFrame) -> DataFrame:
    """Explode each payment into one row per non-null ``account``, with its ``counterparty`` and an ``is_sent`` flag."""
    sides = [
        {
            "account": "sender_account",
            "counterparty": "receiver_account",
            "is_sent": "true",
        },
        {
            "account": "receiver_account",
            "counterparty": "sender_account",
            "is_sent": "false",
        },
    ]
    return payments.selectExpr("*", explode_rows(sides)).filter("account IS NOT NULL")


def _account_totals(positive_payments: DataFrame) -> DataFrame:
    """Compute each account's payment counts, active days and totals in its most used (``main``) currency."""
    # Each span is a 64-day bitmask, so an account's row count is bounded by the date range and its currencies.
    epoch_day = "unix_date(transaction_date)"
    by_span = explode_by_account(positive_payments).groupBy(
        "account",
        "payment_currency",
        *aliased_columns(span=f"shiftright({epoch_day}, 6)"),
    )
    span_totals = by_span.agg(
        *aliased_columns(
            sent_count="count_if(is_sent)",
            received_count="count_if(NOT is_sent)",
            sent_amount="sum(IF(is_sent, amount, NULL))",
            received_amount="sum(IF(is_sent, NULL, amount))",
            days=f"bit_or(shiftleft(1L, {epoch_day} & 63))",
            first_date="min(transaction_date)",
            last_date="max(transaction_date)",
        )
    )
    prior_currencies_window = "PARTITION BY account, span ORDER BY payment_currency ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    new_days_expr = f"coalesce(bit_count(days & ~coalesce(bit_or(days) OVER ({prior_currencies_window}), 0L)), 0) AS active_days"
    rollup_aggs = {
        **{
            column: f"sum({column})"
            for column in ("sent_count", "received_count", "active_days")
        },
        "first_date": "min(first_date)",
        "last_date": "max(last_date)",
    }
    by_currency = (
        span_totals.repartition("account")
        .selectExpr("*", new_days_expr)
        .groupBy("account", "payment_currency")
    )
    currency_totals = by_currency.agg(
        *aliased_columns(
            **rollup_aggs,
            sent_amount="sum(sent_amount)",
            received_amount="sum(received_amount)",
        )
    )
    usage_sort_key = "struct(-(sent_count + received_count) AS use, payment_currency, sent_amount, received_amount)"
    main_currency_expr = f"min(IF(payment_currency IS NULL, NULL, {usage_sort_key}))"
    return currency_totals.groupBy("account").agg(
        *aliased_columns(main=main_currency_expr, **rollup_aggs)
    )


def account_activity_profile(payments: DataFrame) -> DataFrame:
    """Profile each account's sent and received volume, distinct counterparties and active days."""
    positive_payments = positive_amounts(payments)
    zero_amount = f"CAST(0 AS {MONEY_TYPE})"
    counterparty_aggs = {
        "distinct_receivers": "count_if(counterparty IS NOT NULL AND is_sent)",
        "distinct_senders": "count_if(counterparty IS NOT NULL AND NOT is_sent)",
    }
    counterparty_counts = (
        explode_by_account(positive_payments.select(*PAIR_KEY).distinct())
        .groupBy("account")
        .agg(*aliased_columns(**counterparty_aggs))
    )
    accounts = _account_totals(positive_payments).join(counterparty_counts, "account")
    profiles = accounts.selectExpr(
        "account",
        "sent_count",
        "received_count",
        *counterparty_aggs,
        "active_days",
        "first_date",
        "last_date",
        "main.payment_currency AS main_currency",
        f"coalesce(main.sent_amount, {zero_amount}) AS sent_amount",
        f"coalesce(main.received_amount, {zero_amount}) AS received_amount",
    )
    with bounded_tasks(payments):
        return checkpoint(profiles)


def _weekly_inflows(amounts: DataFrame) -> DataFrame:
    """Sum inflows by account, week and currency, and add the rolling ``baseline_total`` of the preceding weeks."""
    valid_amounts = amounts.filter(all_not_null(*RECEIVER_WEEK, "amount"))
    weekly_totals = valid_amounts.groupBy(*RECEIVER_WEEK).agg(
        *aliased_columns(total_amount="sum(amount)")
    )
    return weekly_totals.selectExpr(
        "*", f"coalesce(sum(total_amount) OVER ({BASELINE}), 0) AS baseline_total"
    )


def account_weekly_baseline(payments: DataFrame) -> DataFrame:
    """Compare each weekly inflow with the account's previous eight weeks, counting weeks without payments as 0."""

    def build_deviation_expr(total_column: str) -> str:
        # Use exact subtraction so that eight equal totals give a deviation of exactly 0.
        return f"{difference(total_column, 'baseline_total', BASELINE_WEEKS)} / {BASELINE_WEEKS}"

    inflows = _weekly_inflows(rule_input(payments))
    history = inflows.selectExpr(
        "*", f"collect_list(total_amount) OVER ({BASELINE}) AS earlier"
    )
    empty_weeks_term = f"({BASELINE_WEEKS} - baseline_weeks) * pow(baseline_mean, 2)"
    sum_of_squares = f"aggregate(earlier, {empty_weeks_term}, (so_far, total) -> so_far + pow({build_deviation_expr('total')}, 2))"
    return history.select(
        *RECEIVER_WEEK,
        "total_amount",
        *aliased_columns(
            baseline_weeks="CAST(size(earlier) AS BIGINT)",
            baseline_mean=f"double(baseline_total) / {BASELINE_WEEKS}",
            baseline_stddev=f"sqrt({sum_of_squares} / {BASELINE_WEEKS - 1})",
            z_score=f"try_divide({build_deviation_expr('total_amount')}, baseline_stddev)",
        ),
    )


def mark_usual_alerts(
    summaries: DataFrame, alerts: DataFrame, factor: int = 2
) -> DataFrame:
    """Add ``is_usual``, true when the alerted account's weekly inflow is at most ``factor`` times its baseline mean."""
    inflows = _weekly_inflows(summaries.withColumnRenamed("total_amount", "amount"))
    within_baseline = inflows.filter(
        at_least("baseline_total", "total_amount", factor, BASELINE_WEEKS)
    ).selectExpr(
        "receiver_account AS alerted_account", *WEEK_AND_CURRENCY, "true AS usual"
    )
    marked_alerts = lookup(
        alerts, within_baseline, ["alerted_account", *WEEK_AND_CURRENCY]
    )
    return marked_alerts.selectExpr(*alerts.columns, "usual IS NOT NULL AS is_usual")


def baseline_filtered_evaluation(
    payments: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Evaluate the rules after suppressing alerts consistent with the account's baseline, using a single scan."""
    summaries, alerts = materialize_summaries_and_alerts(payments, rules)
    with bounded_tasks(payments):
        marked_alerts = checkpoint(mark_usual_alerts(summaries, alerts))
        evaluation = checkpoint(
            evaluate_flag_counts(
                flag_summaries(summaries, marked_alerts.filter("NOT is_usual"), rules),
                rules,
            )
        )
    alert_rows = marked_alerts.selectExpr(
        f"explode(array(rule_name, '{ALL_RULES}')) AS rule_name", "is_usual"
    )
    alert_counts = alert_rows.groupBy("rule_name").agg(
        *aliased_columns(kept="count_if(NOT is_usual)", usual="count_if(is_usual)")
    )
    return evaluation.join(alert_counts, "rule_name", "left").selectExpr(
        "rule_name",
        "coalesce(kept, 0) AS kept_alerts",
        "coalesce(usual, 0) AS suppressed_alerts",
        *CONFUSION_MATRIX_AGGS,
        *METRICS,
    )


def dormant_reactivations(payments: DataFrame, min_gap_days: int = 90) -> DataFrame:
    """Find the dates on which dormant accounts become active again, with payment counts for the first seven days."""
    account_payments = explode_by_account(
        positive_amounts(payments).filter("transaction_date IS NOT NULL")
    )
    daily_counts = account_payments.groupBy("account", "transaction_date").agg(
        *aliased_columns(sent="count_if(is_sent)", received="count_if(NOT is_sent)")
    )
    first_week_window = (
        f"PARTITION BY account {date_range_frame('transaction_date', 0, 6)}"
    )
    previous_date_expr = "lag(transaction_date) OVER (PARTITION BY account ORDER BY unix_date(transaction_date))"
    gaps = daily_counts.select(
        "account",
        *aliased_columns(
            reactivation_date="transaction_date",
            previous_date=previous_date_expr,
            gap_days=f"CAST(datediff(transaction_date, {previous_date_expr}) AS BIGINT)",
            sent_count_7_days=f"sum(sent) OVER ({first_week_window})",
            received_count_7_days=f"sum(received) OVER ({first_week_window})",
        ),
    )
    return gaps.filter(f"gap_days >= {min_gap_days:d}")
