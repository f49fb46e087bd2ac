"""Apply the structuring rule over rolling seven-day windows to detect activity that crosses a week boundary."""

from pyspark.sql import DataFrame

from paysieve.functions.columns import all_not_null, aliased_columns, explode_rows
from paysieve.functions.dates import date_range_frame, week_end, week_start
from paysieve.operators.activity import SUMMARY_MERGE_AGGREGATES, pair_summaries
from paysieve.operators.rules import STRUCTURING, Rule
from paysieve.operators.staging import rule_input


def compute_rolling_alerts(payments: DataFrame, rule: Rule = STRUCTURING) -> DataFrame:
    """Apply an account-level rule to the seven-day window ending on each of the account's payment dates.

    Distinct counterparties are counted with a running sum of deltas, which avoids collecting sets. Each adds 1 on a
    payment date and subtracts 1 on its next payment date or after seven days, whichever is earlier. Windows ending on
    a Sunday are calendar weeks, so the same pass determines whether the weekly rule also detected the activity.
    """
    if rule.per_pair:
        raise ValueError("Rolling windows are for rules on accounts, not on pairs")
    partition_keys = (rule.alerted, "payment_currency")
    partition_clause = f"PARTITION BY {', '.join(partition_keys)}"
    valid_payments = (
        rule_input(payments)
        .filter(all_not_null(*partition_keys, "transaction_date"))
        .selectExpr("*", "transaction_date AS day")
    )
    next_payment_date = (
        f"lead(day) OVER ({partition_clause}, {rule.counterparty} ORDER BY day)"
    )
    pair_intervals = pair_summaries(
        valid_payments, ["payment_currency", "day"]
    ).selectExpr("*", f"least({next_payment_date}, date_add(day, 7)) AS leaves_on")
    aggregates = aliased_columns(
        visitors=f"count({rule.counterparty})", **SUMMARY_MERGE_AGGREGATES
    )
    account_intervals = pair_intervals.groupBy(*partition_keys, "day", "leaves_on").agg(
        *aggregates
    )

    deltas = [
        {"window_end": "day", "change": "visitors", "is_payment": "true"},
        {"window_end": "leaves_on", "change": "-visitors", "is_payment": "false"},
        {
            "window_end": week_end(week_start("day")),
            "change": "0L",
            "is_payment": "false",
        },
    ]
    events = account_intervals.selectExpr("*", explode_rows(deltas)).selectExpr(
        *partition_keys,
        "window_end",
        "change",
        *(
            f"IF(is_payment, {column}, NULL) AS {column}"
            for column in SUMMARY_MERGE_AGGREGATES
        ),
    )
    # Each key has at most 21 events per day here, so the aggregation and window functions can safely share one shuffle.
    daily_summaries = (
        events.repartition(*partition_keys)
        .groupBy(*partition_keys, "window_end")
        .agg(*aliased_columns(change="sum(change)", **SUMMARY_MERGE_AGGREGATES))
    )

    seven_day_window = f"{partition_clause} {date_range_frame('window_end', 6, 0)}"
    rolling_summaries = daily_summaries.select(
        *partition_keys,
        "window_end",
        *aliased_columns(
            ends_on_payment="transaction_count > 0",
            counterparties=f"sum(change) OVER ({partition_clause} ORDER BY unix_date(window_end))",
            **{
                column: f"{aggregate} OVER ({seven_day_window})"
                for column, aggregate in SUMMARY_MERGE_AGGREGATES.items()
            },
        ),
    )
    has_weekly_alert = f"bool_or(weekday(window_end) = 6) OVER ({partition_clause} {date_range_frame('window_end', 6, 6)})"
    alert_windows = rolling_summaries.filter(rule.alerts()).selectExpr(
        "*", f"{has_weekly_alert} AS seen_by_weekly_rule"
    )
    return alert_windows.filter("ends_on_payment").selectExpr(
        f"{rule.alerted} AS alerted_account",
        "payment_currency",
        "date_sub(window_end, 6) AS window_start",
        "window_end",
        "transaction_count",
        f"counterparties AS distinct_{rule.counterparty.removesuffix('_account')}s",
        "total_amount",
        "max_individual_amount",
        "seen_by_weekly_rule",
    )
