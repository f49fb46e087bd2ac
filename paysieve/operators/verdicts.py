"""Investigator verdicts on alerts and their effect on the alert queue.

Verdicts are matched to alerts on ``ALERT_KEY`` using null-safe equality.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import all_not_null, aliased_columns
from paysieve.functions.dates import week_start
from paysieve.functions.parsing import strip
from paysieve.operators.alerts import rule_groups
from paysieve.operators.rules import STANDARD_RULES, Rule, case_by_rule
from paysieve.operators.tallies import build_labelled_summaries
from paysieve.scaling.joins import lookup, lookup_null_safe, union_all
from paysieve.scaling.ordering import with_running_aggregates, assign_sorted_blocks
from paysieve.schema import ALERT_KEY
from paysieve.sources.scratch import checkpoint

IS_VALID_VERDICT = "coalesce(verdict IN ('cleared', 'escalated', 'reopened'), false)"
DECISIONS = ("cleared", "escalated")

# Select the latest verdict by decided_at, breaking ties by verdict_id.
LATEST_VERDICT = (
    "max(IF(verdict_id IS NULL, NULL, struct(decided_at, verdict_id, verdict)))"
)


def _latest_verdict_equals(decision: str) -> str:
    return f"int(latest.verdict <=> '{decision}')"


def _clean_verdicts(verdicts: DataFrame) -> DataFrame:
    cleaning_exprs = {
        column: strip(column) for column in ALERT_KEY if column != "period_start"
    }
    cleaning_exprs["verdict"] = f"lower({strip('verdict')})"
    return verdicts.withColumns(
        {column: F.expr(sql) for column, sql in cleaning_exprs.items()}
    )


def _union_alerts_and_verdicts(alerts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Union alerts and valid verdicts for grouping by key. Only alert rows have a ``total_amount``."""
    valid_verdicts = (
        _clean_verdicts(verdicts)
        .filter(IS_VALID_VERDICT)
        .select(*ALERT_KEY, "verdict_id", "decided_at", "verdict")
    )
    return union_all([alerts.select(*ALERT_KEY, "total_amount"), valid_verdicts])


def alert_dispositions(alerts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Classify each alert as ``cleared``, ``escalated`` or ``open``, and assign queue positions to open alerts.

    An alert's ``priority`` is the escalation rate for the same rule, accounts and currency in other weeks, with
    Laplace (add-one) smoothing. Open alerts are ranked by priority and then by amount, both descending.
    """
    by_alert_key = _union_alerts_and_verdicts(alerts, verdicts).groupBy(*ALERT_KEY)
    latest_verdicts = by_alert_key.agg(
        *aliased_columns(total_amount="max(total_amount)", latest=LATEST_VERDICT)
    )
    # Each window partition has only one row per period.
    peer_window = "PARTITION BY " + ", ".join(
        column for column in ALERT_KEY if column != "period_start"
    )
    peer_counts = {
        f"{decision}_alike": f"sum({_latest_verdict_equals(decision)}) OVER ({peer_window}) - {_latest_verdict_equals(decision)}"
        for decision in DECISIONS
    }
    disposition = "coalesce(nullif(latest.verdict, 'reopened'), 'open')"
    with_peer_counts = latest_verdicts.select(
        *ALERT_KEY,
        "total_amount",
        "latest.verdict_id",
        *aliased_columns(disposition=disposition, **peer_counts),
    )
    scored_alerts = with_peer_counts.filter("total_amount IS NOT NULL").select(
        "*",
        *aliased_columns(
            priority="(escalated_alike + 1) / (cleared_alike + escalated_alike + 2)"
        ),
    )
    return _with_open_queue_positions(checkpoint(scored_alerts))


def _with_open_queue_positions(scored_alerts: DataFrame) -> DataFrame:
    rank_key = ["disposition", "priority", "total_amount"]
    open_counts = (
        scored_alerts.filter("disposition = 'open'")
        .groupBy(*rank_key)
        .agg(*aliased_columns(alerts="count(*)"))
    )
    sort_keys = {"by_priority": "-priority", "by_amount": "-total_amount"}
    blocks = assign_sorted_blocks(
        open_counts.select("*", *aliased_columns(**sort_keys)), list(sort_keys)
    )
    positions = with_running_aggregates(
        blocks, [], list(sort_keys), alerts="sum"
    ).selectExpr(*rank_key, "running_alerts - alerts + 1 AS queue_position")
    return lookup(scored_alerts, positions, rank_key).select(
        *scored_alerts.columns, "queue_position"
    )


def stray_verdicts(alerts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the raw verdict records that are invalid or match no alert, with the reason in ``problem``."""
    records = _clean_verdicts(verdicts.selectExpr("*", "struct(*) AS record"))
    invalid = records.filter(f"NOT {IS_VALID_VERDICT}").selectExpr(
        "record.*", "'unusable' AS problem"
    )
    unmatched = lookup_null_safe(
        records.filter(IS_VALID_VERDICT), alerts.select(*ALERT_KEY), ALERT_KEY, "anti"
    )
    return invalid.unionByName(
        unmatched.selectExpr("record.*", "'no_alert' AS problem")
    )


def compute_verdict_accuracy(
    payments: DataFrame, verdicts: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Compare the latest verdicts with the labels for each investigator and rule, in a single scan.

    An alert is illicit if it covers a payment labelled illicit, and is attributed to the investigator who gave its
    latest verdict. Open alerts are excluded, as are alerts with a null in their key, which cover no payments.
    """
    alerts = rule_groups(
        build_labelled_summaries(payments), rules, Rule.alerts, counts=["illicit"]
    )
    complete_key_alerts = alerts.filter(
        case_by_rule(rules, lambda rule: all_not_null(*rule.group_key.values()))
    )
    verdict_struct = f"struct(decided_at, verdict_id, verdict, {strip('investigator')} AS investigator)"
    valid_verdicts = (
        _clean_verdicts(verdicts)
        .filter(IS_VALID_VERDICT)
        .select(*ALERT_KEY, *aliased_columns(record=verdict_struct))
    )
    by_alert_key = union_all(
        [complete_key_alerts.select(*ALERT_KEY, "illicit"), valid_verdicts]
    ).groupBy(*ALERT_KEY)
    latest_verdicts = by_alert_key.agg(
        *aliased_columns(is_illicit="max(illicit) > 0", latest="max(record)")
    ).filter("is_illicit IS NOT NULL")
    decided_alerts = latest_verdicts.select(
        "rule_name", "is_illicit", "latest.*"
    ).filter(f"verdict IN {DECISIONS}")
    counts = decided_alerts.groupBy("investigator", "rule_name").agg(
        *aliased_columns(
            **{
                f"{decision}_alerts": f"count_if(verdict = '{decision}')"
                for decision in DECISIONS
            },
            **{
                f"{decision}_illicit": f"count_if(verdict = '{decision}' AND is_illicit)"
                for decision in DECISIONS
            },
        )
    )
    return counts.select(
        "*",
        *aliased_columns(
            escalation_precision="try_divide(escalated_illicit, escalated_alerts)",
            escalation_recall="try_divide(escalated_illicit, escalated_illicit + cleared_illicit)",
        ),
    )


def _compute_weekly_deltas(alerts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute each week's new alerts and net change in each decision count, per rule and ``entry`` week."""
    events = (
        _union_alerts_and_verdicts(alerts, verdicts)
        .filter("period_start IS NOT NULL")
        .select(
            "*",
            *aliased_columns(
                entry="date_add(period_start, 7)",
                week_start=f"greatest(entry, {week_start('date(decided_at)')})",
            ),
        )
    )
    weekly_states = events.groupBy(*ALERT_KEY, "entry", "week_start").agg(
        *aliased_columns(new="count(total_amount)", latest=LATEST_VERDICT)
    )
    history_window = f"PARTITION BY {', '.join(ALERT_KEY)} ORDER BY week_start"
    delta_exprs = {
        decision: f"{_latest_verdict_equals(decision)} - lag({_latest_verdict_equals(decision)}, 1, 0) OVER ({history_window})"
        for decision in DECISIONS
    }
    deltas = weekly_states.select(
        "*",
        *aliased_columns(
            is_alert=f"sum(new) OVER ({history_window}) > 0", **delta_exprs
        ),
    ).filter("is_alert")
    delta_aggs = {column: f"sum({column})" for column in ("new", *DECISIONS)}
    return deltas.groupBy("rule_name", "entry", "week_start").agg(
        *aliased_columns(**delta_aggs)
    )


def investigation_backlog(
    alerts: DataFrame, verdicts: DataFrame, overdue_days: int = 28
) -> DataFrame:
    """Return the new alert count and an end-of-week backlog snapshot for each rule and week with activity.

    An alert enters the queue on the Monday after its week. Any earlier verdict takes effect on entry.
    """
    deltas = checkpoint(_compute_weekly_deltas(alerts, verdicts))
    # From here on, table sizes depend on the number of weeks rather than on the alert volume.
    weeks = deltas.groupBy("rule_name", "week_start").agg(
        *aliased_columns(new_alerts="sum(new)")
    )
    deltas_to_date = weeks.join(
        deltas.withColumnRenamed("week_start", "moved"), "rule_name"
    ).filter("moved <= week_start")
    cohorts = deltas_to_date.groupBy(
        *weeks.columns, *aliased_columns(age="datediff(week_start, entry) + 7L")
    ).agg(
        *aliased_columns(
            waiting="sum(new - cleared - escalated)",
            **{decision: f"sum({decision})" for decision in DECISIONS},
        )
    )
    return cohorts.groupBy(*weeks.columns).agg(
        *aliased_columns(
            open_alerts="sum(waiting)",
            **{f"{decision}_alerts": f"sum({decision})" for decision in DECISIONS},
            overdue_alerts=f"sum(IF(age > {overdue_days:d}, waiting, 0))",
            oldest_open_days="max(IF(waiting > 0, age, NULL))",
        )
    )
