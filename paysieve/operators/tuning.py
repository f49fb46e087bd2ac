"""Threshold backtesting and tuning, and analysis of what the current thresholds miss."""

import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import (
    all_not_null,
    sql_literal,
    aliased_columns,
    explode_rows,
)
from paysieve.functions.exact import wide
from paysieve.operators.activity import pair_summaries
from paysieve.operators.alerts import rule_groups
from paysieve.operators.evaluation import (
    CONFUSION_MATRIX_AGGS,
    METRIC_FRACTIONS,
    LABEL_COUNTS,
    with_metrics,
)
from paysieve.operators.rules import (
    BOUND_NAMES,
    STANDARD_RULES,
    Rule,
    case_by_rule,
    meets_bound,
    tightest_bound_met,
)
from paysieve.operators.staging import rule_input, week_bucket
from paysieve.operators.tallies import build_labelled_summaries
from paysieve.scaling.joins import lookup, lookup_null_safe
from paysieve.schema import ALERT_KEY, MONEY_TYPE, WEEK_AND_CURRENCY
from paysieve.session import get_shuffle_partitions
from paysieve.sources.scratch import checkpoint

SETTING_KEY = ("rule_name", "kind", "setting_id")

# A cell is a bucket of one rule's groups that meet the same thresholds, so every setting treats them identically.
CELL_KEY = ("rule_name", *(f"measured_{name}" for name in BOUND_NAMES))
CELL_MEETS_SETTING = " AND ".join(
    f"({name} IS NULL OR {meets_bound(name, f'measured_{name}', name)})"
    for name in BOUND_NAMES
)


def build_labelled_groups(
    payments: DataFrame, rules: Sequence[Rule], keep: str = "true"
) -> DataFrame:
    """Build each rule's weekly groups with label counts, so scoring needs no join back to the payments.

    The measures include only positive amounts while the label counts include all payments, so a group may have a
    ``transaction_count`` of 0. ``is_coverable`` is false for a group with a null key, whose alert covers no payments.
    """
    groups = rule_groups(
        build_labelled_summaries(payments),
        rules,
        lambda rule: keep,
        counts=list(LABEL_COUNTS),
    )
    return groups.select("*", *aliased_columns(is_coverable=_has_complete_key(rules)))


def _has_complete_key(rules: Sequence[Rule]) -> str:
    return case_by_rule(rules, lambda rule: all_not_null(*rule.group_key.values()))


def _first_failed_bound(rule: Rule) -> str:
    """Return a SQL expression for the name of the first bound a group fails, or null if it meets them all."""
    branches = " ".join(
        f"WHEN NOT {condition} THEN '{name}'"
        for name, condition in rule.conditions().items()
    )
    return f"CASE {branches} END" if branches else "CAST(NULL AS STRING)"


def find_threshold_near_misses(
    payments: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return the weekly groups that fail exactly one rule condition, with its observed value and threshold."""

    def fails_one_condition(rule: Rule) -> str:
        return (
            " + ".join(
                [
                    "0",
                    *(
                        f"IF({condition}, 0, 1)"
                        for condition in rule.conditions().values()
                    ),
                ]
            )
            + " = 1"
        )

    def build_account_expr(column: str) -> str:
        return case_by_rule(
            rules, lambda rule: rule.group_key.get(column, "CAST(NULL AS STRING)")
        )

    def build_failed_condition_expr(get_value_sql: Callable[[Rule, str], str]) -> str:
        values = {
            name: case_by_rule(rules, lambda rule, name=name: get_value_sql(rule, name))
            for name in BOUND_NAMES
        }
        branches = " ".join(
            f"WHEN '{name}' THEN CAST({sql} AS {MONEY_TYPE})"
            for name, sql in values.items()
        )
        return f"CASE failed_condition {branches} END"

    return rule_groups(
        pair_summaries(rule_input(payments)), rules, fails_one_condition
    ).select(
        "rule_name",
        *aliased_columns(
            receiver_account=build_account_expr("receiver_account"),
            sender_account=build_account_expr("sender_account"),
        ),
        *WEEK_AND_CURRENCY,
        *aliased_columns(
            failed_condition=case_by_rule(rules, _first_failed_bound),
            observed_value=build_failed_condition_expr(Rule.measure),
            threshold_value=build_failed_condition_expr(Rule.bound),
        ),
    )


def explain_false_negatives(
    payments: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Count the illicit payments each rule misses, by transaction pattern and first applicable miss reason."""
    reason_expr = case_by_rule(
        rules,
        lambda rule: f"IF(transaction_count = 0, 'no_positive_amount', {_first_failed_bound(rule)})",
    )
    groups = build_labelled_groups(payments, rules, keep="illicit > 0")
    miss_reasons = checkpoint(
        groups.select(
            *ALERT_KEY,
            *aliased_columns(
                miss_reason=f"IF(is_coverable, {reason_expr}, 'null_key')"
            ),
        )
    )
    illicit_payments = week_bucket(payments.filter("is_laundering = 1")).selectExpr(
        "transaction_pattern",
        *WEEK_AND_CURRENCY,
        explode_rows(rule.alert_accounts for rule in rules),
    )
    with_reasons = lookup_null_safe(illicit_payments, miss_reasons, ALERT_KEY)
    by_reason = with_reasons.filter("miss_reason IS NOT NULL").groupBy(
        "rule_name", "transaction_pattern", "miss_reason"
    )
    return by_reason.agg(*aliased_columns(missed_transactions="count(*)"))


def _build_settings_to_test(candidates: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Build the threshold settings to evaluate, each tagged with a ``kind``.

    Besides its ``candidate`` rows, each rule gets a ``standard`` row (its own thresholds) and a ``total`` row (all groups).
    """
    baseline_expr = explode_rows(
        {
            "rule_name": sql_literal(rule.name),
            "kind": sql_literal(kind),
            **{name: rule.bound(name) for name in BOUND_NAMES},
        }
        for rule in rules
        for kind in ("standard", "total")
    )
    rule_candidates = candidates.filter(
        F.col("rule_name").isin([rule.name for rule in rules])
    )
    candidate_settings = rule_candidates.selectExpr(
        "rule_name", "setting_id", "'candidate' AS kind", *BOUND_NAMES
    )
    return candidate_settings.unionByName(
        candidates.sparkSession.sql(f"SELECT 0 AS setting_id, {baseline_expr}")
    )


def _join_on_rule_name(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join on ``rule_name``. Every rule is a known hot key, so skew is handled without counting rows first."""
    assumed_row_count = 2 * get_shuffle_partitions(df.sparkSession)
    return lookup(
        df,
        lookup_df,
        ["rule_name"],
        "inner",
        lookup_df.selectExpr("rule_name", f"{assumed_row_count} AS row_count"),
    )


def _with_cell_key(
    groups: DataFrame, settings: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Add each group's ``CELL_KEY``: for every measure, the tightest bound in ``settings`` that the group meets."""
    bound_aggs = {f"all_{name}": f"collect_set({name})" for name in BOUND_NAMES}
    bounds = checkpoint(
        settings.groupBy("rule_name").agg(*aliased_columns(**bound_aggs))
    )
    measures = {
        name: case_by_rule(rules, lambda rule, name=name: rule.measure(name))
        for name in BOUND_NAMES
    }
    tightest_bounds = {
        f"measured_{name}": tightest_bound_met(name, name, f"all_{name}")
        for name in BOUND_NAMES
    }
    with_bounds = _join_on_rule_name(
        groups.select("*", *aliased_columns(**measures)), bounds
    )
    return with_bounds.select(*groups.columns, *aliased_columns(**tightest_bounds))


def _count_alerted_by_setting(
    groups: DataFrame, settings: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Count the groups that meet each setting's bounds, and the payments they cover, per ``period``.

    Groups are pre-aggregated by cell, so settings are evaluated against a few cells instead of every group.
    """
    key = [
        *CELL_KEY,
        "period",
        "is_coverable",
        *aliased_columns(has_payments="transaction_count > 0"),
    ]
    cell_aggs = aliased_columns(
        groups="count(*)", **{column: f"sum({column})" for column in LABEL_COUNTS}
    )
    cell_settings = _join_on_rule_name(
        _with_cell_key(groups, settings, rules).groupBy(*key).agg(*cell_aggs), settings
    )
    matches = cell_settings.filter(
        f"kind = 'total' OR (has_payments AND {CELL_MEETS_SETTING})"
    )
    label_aggs = {
        column: f"sum(IF(is_coverable OR kind = 'total', {column}, 0))"
        for column in LABEL_COUNTS
    }
    return matches.groupBy(*SETTING_KEY, "period").agg(
        *aliased_columns(total_alerts="sum(groups)", **label_aggs)
    )


def compute_rule_change_impact(
    payments: DataFrame, candidates: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return the alerts each candidate setting would have ``added`` or ``withdrawn`` versus the current thresholds.

    Settings are evaluated per cell, and only groups in cells whose alert status changes are joined to the setting.
    """
    settings = checkpoint(
        _build_settings_to_test(candidates, rules).filter("kind = 'candidate'")
    )
    groups = _with_cell_key(
        build_labelled_groups(payments, rules).filter("transaction_count > 0"),
        settings,
        rules,
    )
    output_columns = ["transaction_count", "total_amount", "illicit_transactions"]
    with_status = groups.select(
        "*",
        *aliased_columns(
            alerts_now=case_by_rule(rules, Rule.alerts),
            illicit_transactions="IF(is_coverable, illicit, 0)",
        ),
    )
    join_key = [*CELL_KEY, "alerts_now"]
    checkpointed = checkpoint(
        with_status.select(*join_key, *ALERT_KEY[1:], *output_columns)
    )
    cell_settings = _join_on_rule_name(
        checkpointed.select(*join_key).distinct(), settings
    )
    changes = checkpoint(
        cell_settings.filter(f"alerts_now != ({CELL_MEETS_SETTING})").select(
            *join_key, "setting_id"
        )
    )
    return lookup_null_safe(checkpointed, changes, join_key, "inner").selectExpr(
        "setting_id",
        *ALERT_KEY,
        "IF(alerts_now, 'withdrawn', 'added') AS change_type",
        *output_columns,
    )


def _backtest(
    payments: DataFrame,
    candidates: DataFrame,
    rules: Sequence[Rule],
    periods: dict[str, str],
) -> DataFrame:
    """Evaluate every setting in each named period, in one pass over the payments."""
    key = [*SETTING_KEY, "period"]
    settings = checkpoint(_build_settings_to_test(candidates, rules))
    period_expr = (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{name}'" for name, condition in periods.items()
        )
        + " END AS period"
    )
    alerted_counts = checkpoint(
        _count_alerted_by_setting(
            build_labelled_groups(payments, rules).selectExpr("*", period_expr),
            settings,
            rules,
        )
    )
    totals = alerted_counts.filter("kind = 'total'").selectExpr(
        "rule_name", "period", *(f"{column} AS all_{column}" for column in LABEL_COUNTS)
    )
    setting_periods = settings.selectExpr(
        *SETTING_KEY, explode_rows({"period": sql_literal(name)} for name in periods)
    )
    counts = (
        setting_periods.join(alerted_counts, key, "left")
        .join(totals, ["rule_name", "period"], "left")
        .fillna(0)
    )
    confusion_columns = aliased_columns(
        total_transactions="all_payments",
        alerted_transactions="payments",
        true_positives="illicit",
        false_positives="normal",
        false_negatives="all_illicit - illicit",
        true_negatives="all_normal - normal",
    )
    return with_metrics(counts.select(*key, "total_alerts", *confusion_columns))


def threshold_sweep(
    payments: DataFrame, settings: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Backtest candidate thresholds, given as rows with a ``setting_id``, a ``rule_name`` and one column per bound."""
    scores = _backtest(payments, settings, rules, {"all": "true"}).filter(
        "kind = 'candidate'"
    )
    return scores.select(
        "setting_id",
        "rule_name",
        "total_alerts",
        *CONFUSION_MATRIX_AGGS,
        *METRIC_FRACTIONS,
    ).drop("total_transactions")


def tune_thresholds_with_holdout(
    payments: DataFrame,
    settings: DataFrame,
    holdout_start: datetime.date,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> DataFrame:
    """Select each rule's best setting by F1 before ``holdout_start`` (a Monday), and score it on the remaining weeks."""
    if holdout_start.weekday() != 0:
        raise ValueError(
            "The test period must start on a Monday, or a weekly group would lie on both sides"
        )
    periods = {
        "train": f"period_start < DATE'{holdout_start}'",
        "test": f"period_start >= DATE'{holdout_start}'",
    }
    scores = _backtest(payments, settings, rules, periods)

    # Unequal ratios of counts below 10^14 differ within 30 decimal places, which is enough to rank F1 exactly.
    numerator, denominator = (wide(expr) for expr in METRIC_FRACTIONS["f1_score"])
    scale = 10**15
    divisor = f"nullif({denominator}, 0)"
    exact_f1 = f"array({scale} * {numerator} DIV {divisor}, {scale} * ({scale} * {numerator} % {divisor}) DIV {divisor})"
    metrics_struct = f"struct({exact_f1} AS exact_f1, alerted_transactions, total_alerts, precision, recall, f1_score)"
    pivoted_scores = scores.groupBy(*SETTING_KEY).agg(
        *aliased_columns(
            **{
                name: f"max(IF(period = '{name}', {metrics_struct}, NULL))"
                for name in periods
            }
        )
    )
    rank_order = "kind != 'candidate', train.exact_f1 DESC, train.alerted_transactions, setting_id"
    ranked = pivoted_scores.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY rule_name ORDER BY {rank_order}) AS place",
        "max(IF(kind = 'standard', test.f1_score, NULL)) OVER (PARTITION BY rule_name) AS standard_test_f1_score",
    )
    return ranked.filter("place = 1 AND kind = 'candidate'").selectExpr(
        "rule_name",
        "setting_id",
        "train.f1_score AS train_f1_score",
        "test.total_alerts AS test_alerts",
        "test.precision AS test_precision",
        "test.recall AS test_recall",
        "test.f1_score AS test_f1_score",
        "standard_test_f1_score",
    )
