"""Apply the rules and count flagged payments in a single scan.

All payments with the same account pair, week and currency share the same flags. Each pair summary therefore includes
its label counts, and flags are set on the summaries, so individual payments are never joined or shuffled. Rule
conditions reference only a summary's measures, never its label counts.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame

from paysieve.functions.columns import (
    all_not_null,
    aliased_columns,
    explode_rows,
    select_list,
)
from paysieve.functions.dates import week_start
from paysieve.operators.activity import SUMMARY_MERGE_AGGREGATES, pair_summaries
from paysieve.operators.alerts import (
    COUNTERPARTY_COUNT,
    alert_tables,
    rule_groups,
    transaction_flags,
)
from paysieve.operators.evaluation import LABEL_COUNTS
from paysieve.operators.rules import STANDARD_RULES, Rule
from paysieve.scaling.joins import lookup_many, union_all
from paysieve.scaling.sizing import bounded_tasks
from paysieve.schema import ALERT_KEY, PAIR_KEY, WEEK_AND_CURRENCY
from paysieve.sources.scratch import checkpoint

# Inputs to the labelled summaries, as SQL expressions over typed payments. Measures include positive amounts only.
SUMMARY_INPUT_COLUMNS = {
    **{column: column for column in (*PAIR_KEY, "payment_currency", "is_laundering")},
    "period_start": week_start("transaction_date"),
    **{
        column: f"IF(amount > 0, {column}, NULL)"
        for column in ("amount", "transaction_date", "transaction_datetime")
    },
}


def build_labelled_summaries(payments: DataFrame) -> DataFrame:
    """Build pair summaries with label counts of all payments. ``transaction_count`` is 0 if no amount is positive."""
    return pair_summaries(
        payments.select(*aliased_columns(**SUMMARY_INPUT_COLUMNS)), **LABEL_COUNTS
    )


def alerts_column(rule: Rule) -> str:
    """Return the name of a rule's alert count column."""
    return f"{rule.name.lower()}_alerts"


def get_rules_requiring_join(rules: Sequence[Rule]) -> list[Rule]:
    """Return the rules whose flags need a join, since one aggregation can group by sender or receiver but not both."""
    account_rules = [rule for rule in rules if not rule.per_pair]
    return [rule for rule in account_rules if rule.alerted != account_rules[0].alerted]


def _alert_flags_sql(source: str, rules: Sequence[Rule]) -> str:
    """Build a subquery that flags whether each group raises an alert and whether that alert covers its payments."""
    alert_exprs = [
        f"bigint({rule.alerts()}) AS {alerts_column(rule)}" for rule in rules
    ]
    flag_exprs = [
        f"IF({all_not_null(*rule.group_key)}, {alerts_column(rule)}, 0L) AS {rule.flag}"
        for rule in rules
    ]
    return f"(SELECT {', '.join(['*', *alert_exprs, *flag_exprs])} FROM {source})"


def flag_counts_sql(
    summaries: str, rules: Sequence[Rule], group_by: Sequence[str] = ()
) -> str:
    """Build a query that aggregates label and alert counts by ``group_by`` and flag combination.

    ``summaries`` must already have flags for the rules from :func:`get_rules_requiring_join`. When summaries are rolled
    up to account level, their label counts are pivoted on the flags already computed.
    """
    join_rules = get_rules_requiring_join(rules)
    pair_rules = [rule for rule in rules if rule.per_pair]
    account_rules = [
        rule for rule in rules if not rule.per_pair and rule not in join_rules
    ]
    known_flags = [rule.flag for rule in pair_rules + join_rules]
    flag_combinations = [
        dict(zip(known_flags, values, strict=True))
        for values in itertools.product(("0L", "1L"), repeat=len(known_flags))
    ]

    aggregates = {"counterparties": COUNTERPARTY_COUNT, **SUMMARY_MERGE_AGGREGATES}
    aggregates |= {
        alerts_column(rule): f"sum({alerts_column(rule)})" for rule in pair_rules
    }
    for index, combination in enumerate(flag_combinations):
        condition = " AND ".join(
            ["true", *(f"{flag} = {value}" for flag, value in combination.items())]
        )
        aggregates |= {
            f"{column}_{index}": f"sum(IF({condition}, {column}, 0))"
            for column in LABEL_COUNTS
        }
    grouping_rule = (account_rules or rules)[0]
    account_keys = ", ".join((grouping_rule.alerted, *WEEK_AND_CURRENCY))
    pairs_sql = f"(SELECT *, {grouping_rule.counterparty} AS counterparty FROM {_alert_flags_sql(summaries, pair_rules)})"
    accounts_sql = _alert_flags_sql(
        f"(SELECT {account_keys}, {select_list(aggregates)} FROM {pairs_sql} GROUP BY {account_keys})",
        account_rules,
    )

    unpivot_expr = explode_rows(
        {
            "case_no": str(index),
            **combination,
            **{column: f"{column}_{index}" for column in LABEL_COUNTS},
        }
        for index, combination in enumerate(flag_combinations)
    )
    sums = {column: f"sum({column})" for column in LABEL_COUNTS}
    sums |= {
        alerts_column(rule): f"sum(IF(case_no = 0, {alerts_column(rule)}, 0))"
        for rule in pair_rules + account_rules
    }
    group_keys = ", ".join([*group_by, *(rule.flag for rule in rules)])
    return f"SELECT {group_keys}, {select_list(sums)} FROM (SELECT *, {unpivot_expr} FROM {accounts_sql}) GROUP BY {group_keys}"


def materialize_summaries_and_alerts(
    payments: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, DataFrame]:
    """Checkpoint and return the labelled summaries and each alert's key and ``total_amount``, using a single scan."""
    with bounded_tasks(payments):
        summaries = checkpoint(build_labelled_summaries(payments))
        return summaries, checkpoint(
            rule_groups(summaries, rules, Rule.alerts).select(
                *ALERT_KEY, "total_amount"
            )
        )


def flag_summaries(
    summaries: DataFrame, alerts: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Add a 0/1 flag per rule to each summary, producing flag counts that can be evaluated."""
    return lookup_many(summaries, alert_tables(alerts, rules, "1L")).fillna(
        0, [rule.flag for rule in rules]
    )


def screen_and_count(
    payments: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    group_by: Sequence[str] = (),
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Apply the rules and count payments per flag combination, optionally grouped by week or currency.

    Each :func:`alerts_column` is also additive and can be summed per week, per currency or overall. Pass ``summaries``
    to reuse the materialized output of :func:`build_labelled_summaries` for these payments.
    """
    summaries = build_labelled_summaries(payments) if summaries is None else summaries
    join_alert_counts = []
    if join_rules := get_rules_requiring_join(rules):
        summaries, alerts = materialize_summaries_and_alerts(payments, join_rules)
        summaries = flag_summaries(summaries, alerts, join_rules)
        count_exprs = {
            alerts_column(rule): f"count_if(rule_name = '{rule.name}')"
            for rule in join_rules
        }
        join_alert_counts = [
            alerts.groupBy("rule_name", *group_by)
            .agg(*aliased_columns(**count_exprs))
            .drop("rule_name")
        ]
    flag_counts = payments.sparkSession.sql(
        flag_counts_sql("{summaries}", rules, group_by), summaries=summaries
    )
    return union_all([flag_counts, *join_alert_counts]).fillna(0)


def screen_and_flag(
    payments: DataFrame, rules: Sequence[Rule] = STANDARD_RULES, condition: str = "true"
) -> DataFrame:
    """Screen all payments, then flag those matching ``condition``. The first scan finds hot keys for the second."""
    summaries, alerts = materialize_summaries_and_alerts(payments, rules)
    key_counts = summaries.withColumnRenamed("payments", "row_count")
    return transaction_flags(payments.filter(condition), alerts, rules, key_counts)
