"""Weekly activity metrics for accounts and account pairs.

Payments are first aggregated to one *summary* per account pair, week and currency. Summaries are mergeable, so both
steps use partial aggregation before the shuffle, hot accounts cause no task skew, and counting distinct senders or
days needs no extra pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paysieve.functions.columns import aliased_columns
from paysieve.functions.dates import elapsed_hours, hour_boundaries_crossed
from paysieve.operators.staging import rule_input
from paysieve.schema import MONEY_TYPE, PAIR_KEY, WEEK_AND_CURRENCY

# Aggregates that summarise payments within one week. weekdays is a bitmask of the days with a payment.
SUMMARY_AGGREGATES = {
    "transaction_count": "count(amount)",
    "weekdays": "bit_or(shiftleft(1, weekday(transaction_date)))",
    "total_amount": "sum(amount)",
    "min_individual_amount": "min(amount)",
    "max_individual_amount": "max(amount)",
    "first_transaction_datetime": "min(transaction_datetime)",
    "last_transaction_datetime": "max(transaction_datetime)",
}

# Aggregates that merge several summaries into one.
SUMMARY_MERGE_AGGREGATES = {
    "transaction_count": "sum(transaction_count)",
    "weekdays": "bit_or(weekdays)",
    "total_amount": "sum(total_amount)",
    "min_individual_amount": "min(min_individual_amount)",
    "max_individual_amount": "max(max_individual_amount)",
    "first_transaction_datetime": "min(first_transaction_datetime)",
    "last_transaction_datetime": "max(last_transaction_datetime)",
}

ACTIVE_DAYS = "CAST(bit_count(coalesce(weekdays, 0)) AS BIGINT)"

HOUR_SPANS = {
    "boundaries": hour_boundaries_crossed(
        "first_transaction_datetime", "last_transaction_datetime"
    ),
    "elapsed": elapsed_hours("first_transaction_datetime", "last_transaction_datetime"),
}

# Trailing columns shared by all activity tables and alerts.
AMOUNT_AND_TIME_COLUMNS = {
    "total_amount": "total_amount",
    "average_amount": f"CAST(try_divide(total_amount, transaction_count) AS {MONEY_TYPE})",
    "min_individual_amount": "min_individual_amount",
    "max_individual_amount": "max_individual_amount",
    "first_transaction_datetime": "first_transaction_datetime",
    "last_transaction_datetime": "last_transaction_datetime",
}


def pair_summaries(
    rows: DataFrame, group_by: Sequence[str] = WEEK_AND_CURRENCY, **counts: str
) -> DataFrame:
    """Aggregate rule input by directed account pair and ``group_by``, with any extra aggregates in ``counts``."""
    return rows.groupBy(*PAIR_KEY, *group_by).agg(
        *aliased_columns(**SUMMARY_AGGREGATES, **counts)
    )


def pair_weekly_activity(payments: DataFrame) -> DataFrame:
    """Aggregate payments by sender, receiver, week and currency."""
    return pair_summaries(rule_input(payments)).select(
        *PAIR_KEY,
        *WEEK_AND_CURRENCY,
        "transaction_count",
        *aliased_columns(
            active_days=ACTIVE_DAYS,
            activity_span_hours=HOUR_SPANS["boundaries"],
            **AMOUNT_AND_TIME_COLUMNS,
        ),
    )


def receiver_weekly_activity(payments: DataFrame) -> DataFrame:
    """Aggregate payments by receiver, week and currency."""
    group_keys = ("receiver_account", *WEEK_AND_CURRENCY)
    by_receiver = pair_summaries(rule_input(payments)).groupBy(*group_keys)
    receiver_summaries = by_receiver.agg(
        *aliased_columns(
            distinct_senders="count(sender_account)", **SUMMARY_MERGE_AGGREGATES
        )
    )
    return receiver_summaries.select(
        *group_keys,
        "transaction_count",
        "distinct_senders",
        *aliased_columns(**AMOUNT_AND_TIME_COLUMNS),
    )
