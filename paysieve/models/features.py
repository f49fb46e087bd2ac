"""Build payment features from each payment's own fields and its accounts' activity up to the end of its week.

Features never use labels or data from later weeks. All sums are over integers, so the features, and therefore the
models, do not depend on the order in which Spark aggregates rows.
"""

from pyspark.sql import DataFrame

from paysieve.functions.columns import aliased_columns
from paysieve.operators.behaviour import explode_by_account
from paysieve.operators.staging import week_bucket
from paysieve.scaling.joins import lookup, lookup_many
from paysieve.schema import LABEL_COLUMNS, PAIR_KEY, PAYMENT_COLUMNS, WEEK_AND_CURRENCY
from paysieve.sources.scratch import checkpoint

# Logarithms and proportions are stored as fixed-point integers, in thousandths.
FIXED_POINT_SCALE = 1000

TRANSACTION_FEATURES = {
    "log_amount": f"IF(amount > 0, CAST({FIXED_POINT_SCALE} * ln(double(amount)) AS BIGINT), NULL)",
    "is_whole_amount": "int(double(amount) % 10 = 0)",
    "hour_of_day": "hour(transaction_datetime)",
    "is_on_the_hour": "int(endswith(transaction_time, ':00:00'))",
    "day_of_week": "weekday(transaction_date)",
    "crosses_border": "int(sender_bank_location != receiver_bank_location)",
    "changes_currency": "int(payment_currency != received_currency)",
}
# These can be recomputed from the retained payment columns, so they need not be carried through the joins.
REPEATABLE_FEATURES = ("log_amount", "is_whole_amount", "hour_of_day", "day_of_week")
TYPE_FEATURES = ("type_log_amount", "type_border_share", "type_on_the_hour_share")

# "size" is the log amount minus the cumulative mean log amount of its currency.
PAIR_FEATURES = {
    "pair_payments": "payments",
    "pair_days": "bit_count(weekdays)",
    "pair_size_range": "largest - smallest",
    "pair_earlier_weeks": "earlier_weeks",
}


def _directional_features(prefix: str, condition: str) -> dict[str, str]:
    def sum_if(expr: str) -> str:
        return f"sum(IF({condition}, {expr}, 0))"

    return {
        f"{prefix}_payments": sum_if("payments"),
        f"{prefix}_partners": sum_if("1"),
        f"{prefix}_new_partners": sum_if("int(earlier_weeks = 0)"),
        f"{prefix}_new_large_partners": sum_if(
            f"int(earlier_weeks = 0 AND largest > {2 * FIXED_POINT_SCALE})"
        ),
        f"{prefix}_mean_size": f"{sum_if('sizes')} DIV nullif({sum_if('payments')}, 0)",
        f"{prefix}_largest": f"max(IF({condition}, largest, NULL))",
    }


WEEK_FEATURES = {
    **_directional_features("out", "is_sent"),
    **_directional_features("in", "NOT is_sent"),
}

HISTORY_FEATURES = {
    "idle_days": "datediff(period_start, lag(period_start) OVER (PARTITION BY account ORDER BY period_start))",
}

# Compare the payment with its sender's inflows and its receiver's outflows.
FLOW_FEATURES = {
    "size": "log_amount - typical",
    "gap_to_sender_inflow": "abs(log_amount - typical - sender_in_largest)",
    "gap_to_receiver_outflow": "abs(log_amount - typical - receiver_out_largest)",
}

ACCOUNT_FEATURES = (*WEEK_FEATURES, *HISTORY_FEATURES)
FEATURES = (
    *TRANSACTION_FEATURES,
    *TYPE_FEATURES,
    *PAIR_FEATURES,
    *(f"{role}_{name}" for role in ("sender", "receiver") for name in ACCOUNT_FEATURES),
    *FLOW_FEATURES,
)


def _cumulative_means(rows: DataFrame, key: str, **exprs: str) -> DataFrame:
    """Compute cumulative means of integer expressions per ``key``, up to and including each week."""
    window_spec = f"PARTITION BY {key} ORDER BY period_start"
    sums = {name: f"sum({expr})" for name, expr in exprs.items()}
    weekly_totals = rows.groupBy(key, "period_start").agg(
        *aliased_columns(payments="count(*)", **sums)
    )
    means = {
        name: f"sum({name}) OVER ({window_spec}) DIV sum(payments) OVER ({window_spec})"
        for name in exprs
    }
    return checkpoint(
        weekly_totals.select(key, "period_start", *aliased_columns(**means))
    )


def _aggregate_pair_weeks(payments: DataFrame) -> DataFrame:
    pair_weeks = payments.groupBy(*PAIR_KEY, "period_start").agg(
        *aliased_columns(
            payments="count(*)",
            weekdays="bit_or(shiftleft(1, day_of_week))",
            sizes="sum(log_amount - typical)",
            smallest="min(log_amount - typical)",
            largest="max(log_amount - typical)",
        )
    )
    window_spec = f"PARTITION BY {', '.join(PAIR_KEY)} ORDER BY period_start"
    return checkpoint(
        pair_weeks.selectExpr(
            "*", f"row_number() OVER ({window_spec}) - 1 AS earlier_weeks"
        )
    )


def payment_features(payments: DataFrame, wanted: str = "true") -> DataFrame:
    """Return the dated payments that match the SQL predicate ``wanted``, with their week, labels and ``FEATURES``.

    Aggregate features use all dated payments with a positive amount, whether or not they match the predicate.
    """
    dated_payments = week_bucket(payments.filter("transaction_date IS NOT NULL"))
    derived_columns = aliased_columns(
        is_wanted=f"({wanted})",
        type_key="xxhash64(lower(payment_type))",
        **TRANSACTION_FEATURES,
    )
    base_features = checkpoint(
        dated_payments.select(
            *PAYMENT_COLUMNS, *LABEL_COLUMNS, "period_start", *derived_columns
        )
    )
    positive_payments = base_features.drop(*LABEL_COLUMNS).filter(
        "log_amount IS NOT NULL"
    )

    currency_means = _cumulative_means(
        positive_payments, "payment_currency", typical="log_amount"
    )
    type_exprs = (
        "log_amount",
        f"{FIXED_POINT_SCALE} * crosses_border",
        f"{FIXED_POINT_SCALE} * is_on_the_hour",
    )
    type_means = _cumulative_means(
        positive_payments,
        "type_key",
        **dict(zip(TYPE_FEATURES, type_exprs, strict=True)),
    )
    pair_weeks = _aggregate_pair_weeks(
        lookup(positive_payments, currency_means, WEEK_AND_CURRENCY)
    )
    account_weeks = (
        explode_by_account(pair_weeks)
        .groupBy("account", "period_start")
        .agg(*aliased_columns(**WEEK_FEATURES))
    )
    account_features = checkpoint(
        account_weeks.select("*", *aliased_columns(**HISTORY_FEATURES))
    )

    lookup_tables = [
        (currency_means, WEEK_AND_CURRENCY),
        (type_means, ["type_key", "period_start"]),
        (
            pair_weeks.select(
                *PAIR_KEY, "period_start", *aliased_columns(**PAIR_FEATURES)
            ),
            [*PAIR_KEY, "period_start"],
        ),
    ]
    for role in ("sender", "receiver"):
        columns = {f"{role}_{name}": name for name in ("account", *ACCOUNT_FEATURES)}
        lookup_tables.append(
            (
                account_features.select("period_start", *aliased_columns(**columns)),
                [f"{role}_account", "period_start"],
            )
        )
    joined = lookup_many(
        base_features.filter("is_wanted").drop(*REPEATABLE_FEATURES), lookup_tables
    )
    recomputed_columns = aliased_columns(
        **{name: TRANSACTION_FEATURES[name] for name in REPEATABLE_FEATURES}
    )
    with_flow_features = joined.select("*", *recomputed_columns).select(
        "*", *aliased_columns(**FLOW_FEATURES)
    )
    return with_flow_features.select(
        *PAYMENT_COLUMNS, *LABEL_COLUMNS, "period_start", *FEATURES
    )
