"""Generate alerts and join them back to the payments they cover."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from paysieve.functions.columns import sql_literal, aliased_columns, explode_rows
from paysieve.functions.dates import week_end
from paysieve.operators.activity import (
    ACTIVE_DAYS,
    AMOUNT_AND_TIME_COLUMNS,
    SUMMARY_MERGE_AGGREGATES,
    pair_summaries,
)
from paysieve.operators.rules import STANDARD_RULES, Rule, case_by_rule
from paysieve.operators.staging import rule_input, week_bucket
from paysieve.scaling.joins import lookup_many
from paysieve.scaling.sizing import bounded_tasks, get_pinned_partitions
from paysieve.schema import WEEK_AND_CURRENCY

ALERT_COLUMNS = (
    "alert_id",
    "rule_name",
    "alerted_account",
    "related_account",
    "period_start",
    "period_end",
    "payment_currency",
    "transaction_count",
    "distinct_senders",
    "active_days",
    "activity_span_hours",
    *AMOUNT_AND_TIME_COLUMNS,
    "alert_reason",
)

# Alert columns that only some rules populate, mapped to their SQL types.
OPTIONAL_COLUMNS = {
    "related_account": "STRING",
    "distinct_senders": "BIGINT",
    "active_days": "BIGINT",
    "activity_span_hours": "BIGINT",
}

# Counts the counterparties in a group of merged pair summaries.
COUNTERPARTY_COUNT = "count_if(counterparty IS NOT NULL AND transaction_count > 0)"


def rule_alert_columns(rule: Rule) -> dict[str, str]:
    """Return the alert columns a rule populates, in schema order, as SQL over the output of :func:`rule_groups`."""
    account_columns = (
        ["related_account", "alerted_account"] if rule.per_pair else ["alerted_account"]
    )
    id_parts = [
        sql_literal(rule.name),
        *account_columns,
        "CAST(period_start AS STRING)",
        "replace(payment_currency, ' ', '_')",
    ]
    derived_exprs = {
        "alert_id": " || '_' || ".join(id_parts),
        "period_end": week_end("period_start"),
        "alert_reason": sql_literal(rule.reason),
        **AMOUNT_AND_TIME_COLUMNS,
    }
    if rule.per_pair:
        derived_exprs["related_account"] = "related_account"
        derived_exprs["active_days"] = ACTIVE_DAYS
        derived_exprs["activity_span_hours"] = rule.measure("min_span_hours")
    elif rule.counterparty == "sender_account":
        derived_exprs["distinct_senders"] = "counterparties"
    populated_columns = (
        column
        for column in ALERT_COLUMNS
        if column in derived_exprs or column not in OPTIONAL_COLUMNS
    )
    return {column: derived_exprs.get(column, column) for column in populated_columns}


def pad_to_alert_schema(columns: dict[str, str]) -> dict[str, str]:
    """Align a rule's alert columns to the common schema, filling missing columns with typed nulls."""
    return {
        name: columns.get(name) or f"CAST(NULL AS {OPTIONAL_COLUMNS[name]})"
        for name in ALERT_COLUMNS
    }


def rule_groups(
    summaries: DataFrame,
    rules: Sequence[Rule],
    build_predicate: Callable[[Rule], str],
    group_by: Sequence[str] = WEEK_AND_CURRENCY,
    counts: Sequence[str] = (),
) -> DataFrame:
    """Merge pair summaries into groups for all rules at once, filtering each by ``build_predicate(rule)``.

    Groups of per-pair rules are complete before the merge, so they are filtered before the shuffle. ``counts`` lists
    additional summary columns to sum.
    """
    rule_rows_expr = explode_rows(
        {
            **rule.alert_accounts,
            "counterparty": rule.counterparty,
            "needed": build_predicate(rule) if rule.per_pair else "true",
        }
        for rule in rules
    )
    rule_summaries = summaries.selectExpr("*", rule_rows_expr).filter("needed")
    groups = rule_summaries.groupBy(
        "rule_name", "alerted_account", "related_account", *group_by
    ).agg(
        *aliased_columns(
            counterparties=COUNTERPARTY_COUNT,
            **SUMMARY_MERGE_AGGREGATES,
            **{column: f"sum({column})" for column in counts},
        )
    )
    return groups.filter(
        case_by_rule(
            rules, lambda rule: "true" if rule.per_pair else build_predicate(rule)
        )
    )


def detect_alerts(
    payments: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Generate alerts for all rules in a common schema, scanning the payments once.

    Groups with a null account, week or currency can also alert, with a null ``alert_id``. To skip the scan, pass the
    materialised pair ``summaries`` of these payments, with or without label counts.
    """
    summaries = pair_summaries(rule_input(payments)) if summaries is None else summaries
    alerting_groups = rule_groups(summaries, rules, Rule.alerts)
    columns_by_rule = {
        rule: pad_to_alert_schema(rule_alert_columns(rule)) for rule in rules
    }

    def build_case_expr(column: str) -> str:
        return case_by_rule(rules, lambda rule: columns_by_rule[rule][column])

    return alerting_groups.select(
        *aliased_columns(
            **{column: build_case_expr(column) for column in ALERT_COLUMNS}
        )
    )


def rule_alerts(
    payments: DataFrame, rule: Rule, summaries: DataFrame | None = None
) -> DataFrame:
    """Generate alerts for a single rule, returning only the columns it populates."""
    return detect_alerts(payments, [rule], summaries).select(*rule_alert_columns(rule))


def alert_tables(
    alerts: DataFrame, rules: Sequence[Rule], value_expr: str
) -> list[tuple[DataFrame, list[str]]]:
    """Return a lookup table and its join keys for each rule, with each alert's ``value_expr`` in the flag column.

    An alert covers all payments with its accounts, week and currency, regardless of amount. Null keys never match.
    """
    lookup_tables = []
    for rule in rules:
        alert_values = alerts.filter(f"rule_name = '{rule.name}'").select(
            *aliased_columns(**rule.group_key, **{rule.flag: value_expr})
        )
        lookup_tables.append((alert_values, list(rule.group_key)))
    return lookup_tables


def attach_alert_values(
    payments: DataFrame,
    alerts: DataFrame,
    rules: Sequence[Rule],
    value_expr: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Add each payment's week and one flag column per rule, holding ``value_expr`` from the matching alert.

    The joins are evaluated lazily, so the partition count they need is pinned in the query plan.
    """
    lookup_tables = alert_tables(alerts, rules, value_expr)
    num_partitions = get_pinned_partitions(payments)
    with bounded_tasks(payments):
        return lookup_many(
            week_bucket(payments),
            lookup_tables,
            key_counts=key_counts,
            partitions=num_partitions,
        )


def covered_payments(
    payments: DataFrame, alerts: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return one row per payment and matching alert, including the alert key."""
    rule_rows_expr = explode_rows(
        {**rule.alert_accounts, "is_covered": rule.flag} for rule in rules
    )
    exploded = attach_alert_values(payments, alerts, rules, "true").selectExpr(
        "*", rule_rows_expr
    )
    return exploded.filter("is_covered").drop(
        "is_covered", *(rule.flag for rule in rules)
    )


def transaction_flags(
    payments: DataFrame,
    alerts: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Add a 0/1 flag per rule to each payment, plus ``is_alerted``, which is 1 if any flag is set.

    See :func:`paysieve.scaling.joins.lookup_many` for ``key_counts``.
    """
    flag_exprs = {rule.flag: f"coalesce({rule.flag}, 0L)" for rule in rules}
    joined = attach_alert_values(payments, alerts, rules, "1L", key_counts)
    return joined.select(
        *payments.columns,
        *aliased_columns(
            **flag_exprs, is_alerted=f"coalesce({', '.join(flag_exprs)}, 0L)"
        ),
    )
