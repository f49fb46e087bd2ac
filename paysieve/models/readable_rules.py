"""Learn interpretable threshold rules for laundering that the existing rules miss.

Uses sequential covering: each rule is trained on the weekly groups that earlier rules did not match.
Thresholds come from a grid of round numbers, so one aggregation scores every candidate change to a rule.
"""

import dataclasses
import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import sql_literal, aliased_columns, explode_rows
from paysieve.operators.rules import (
    BOUND_NAMES,
    STRUCTURING,
    Rule,
    Thresholds,
    meets_bound,
)
from paysieve.operators.tuning import build_labelled_groups
from paysieve.sources.scratch import Checkpoint

# Each grid threshold is an integer equal to one of these steps times a power of ten.
THRESHOLD_GRID_STEPS = (1, 1.5, 2, 3, 4, 5, 7, 10)
MAX_EXPONENT = 12

CONDITION_TEMPLATES = {
    "min_count": "a payment count of at least {:,}",
    "max_count": "a payment count of at most {:,}",
    "min_spread": "a sender count of at least {:,}",
    "min_total": "a total of at least {:,}",
    "max_total": "a total of at most {:,}",
    "max_average": "an average of at most {:,}",
    "max_single": "no payment above {:,}",
    "min_span_hours": "a span of at least {:,} hours",
}

# Number of top-scoring rules retained at each step of the beam search.
BEAM_WIDTH = 8

# Complexity penalty that keeps rules readable: each condition must improve the score by this factor.
CONDITION_PENALTY = 1.02

# Beta of the F-measure used to score rules. Values below 1 favour precision, since later rules can add recall.
BETA = 0.5


def _tightest_grid_threshold(bound: str) -> str:
    """Return SQL for the tightest grid threshold that a group satisfies for ``bound`` (null if there is none)."""
    is_lower_bound = bound.startswith("min_")
    magnitude = f"pow(10, least(floor(log10(greatest({bound}, 1))), {MAX_EXPONENT}))"
    steps = ", ".join(
        f"{step}D" for step in sorted(THRESHOLD_GRID_STEPS, reverse=is_lower_bound)
    )
    tightest_step = f"get(filter(array({steps}), step -> {meets_bound(bound, bound, f'step * {magnitude}')}), 0)"
    return f"{'floor' if is_lower_bound else 'ceil'}({tightest_step} * {magnitude})"


def _matches(rule: Thresholds, ignoring: str | None = None) -> str:
    predicates = (
        meets_bound(name, name, str(value))
        for name, value in rule.bounds().items()
        if name != ignoring
    )
    return " AND ".join(["true", *predicates])


def _neighbours(
    bins: DataFrame, beam: list[Thresholds], missed_count: int, max_conditions: int
) -> dict[Thresholds, float]:
    """Optimise each bound of each rule in the beam separately, and return the resulting rules with their scores."""
    candidates_expr = explode_rows(
        {
            "rule_no": str(rule_index),
            "bound": sql_literal(name),
            "rung": name,
            "meets_others": _matches(rule, ignoring=name),
        }
        for rule_index, rule in enumerate(beam)
        for name in (
            BOUND_NAMES if len(rule.bounds()) < max_conditions else rule.bounds()
        )
    )
    candidates = bins.selectExpr("illicit", "normal", candidates_expr).filter(
        "meets_others AND rung IS NOT NULL"
    )
    threshold_counts = candidates.groupBy("rule_no", "bound", "rung").agg(
        *aliased_columns(illicit="sum(illicit)", normal="sum(normal)")
    )
    tightest_first_window = "PARTITION BY rule_no, bound ORDER BY IF(startswith(bound, 'min_'), -rung, rung)"
    true_positives, false_positives = (
        f"sum({column}) OVER ({tightest_first_window})"
        for column in ("illicit", "normal")
    )
    scored = threshold_counts.selectExpr(
        "*",
        f"try_divide({true_positives}, {true_positives} + {false_positives} + {BETA**2 * missed_count}D) AS score",
    )
    best_thresholds = (
        scored.filter("score > 0")
        .groupBy("rule_no", "bound")
        .agg(*aliased_columns(best="max(struct(score, rung))"))
    )
    scores = {}
    for rule_index, bound, (score, threshold) in best_thresholds.collect():
        rule = dataclasses.replace(beam[rule_index], **{bound: threshold})
        scores[rule] = score / CONDITION_PENALTY ** len(rule.bounds())
    return scores


def _learn_rule(
    bins: DataFrame, missed_count: int, max_conditions: int
) -> Thresholds | None:
    """Run a beam search until the best rule stops improving."""
    beam, scores = [Thresholds()], {}
    while True:
        best_rule = beam[0]
        scores |= _neighbours(bins, beam, missed_count, max_conditions)
        beam = sorted(scores, key=lambda rule: (-scores[rule], repr(rule)))[:BEAM_WIDTH]
        if not beam or beam[0] == best_rule:
            return best_rule if beam else None


def _build_rule(rule_number: int, thresholds: Thresholds) -> Rule:
    conditions = " and ".join(
        CONDITION_TEMPLATES[name].format(value)
        for name, value in thresholds.bounds().items()
    )
    reason = f"Weekly inflow in one currency with {conditions}"
    return dataclasses.replace(
        STRUCTURING, name=f"LEARNED_{rule_number}", reason=reason, thresholds=thresholds
    )


def learn_readable_rules(
    flags: DataFrame,
    test_start_date: datetime.date,
    max_rules: int = 3,
    max_conditions: int = 3,
) -> DataFrame:
    """Learn weekly receiver rules from flagged payments before ``test_start_date`` (a Monday) and test on the rest.

    Returns one row per rule with its description and bounds, ready for a threshold sweep. Its metrics exclude groups
    matched by an earlier learned rule and payments that are already alerted.
    """
    split_filters = {"train": "NOT is_test", "test": "is_test"}
    unalerted = flags.withColumn(
        "is_laundering", F.expr("IF(is_alerted = 0, is_laundering, NULL)")
    )
    groups = build_labelled_groups(
        unalerted, [STRUCTURING], keep="transaction_count > 0"
    )
    group_measures = groups.filter("is_coverable").select(
        "*",
        *aliased_columns(
            **{bound: f"double({STRUCTURING.measure(bound)})" for bound in BOUND_NAMES}
        ),
    )
    grid_thresholds = {bound: _tightest_grid_threshold(bound) for bound in BOUND_NAMES}
    by_bin = group_measures.groupBy(
        *aliased_columns(
            is_test=f"period_start >= DATE'{test_start_date}'", **grid_thresholds
        )
    )
    bins = Checkpoint(
        by_bin.agg(
            *aliased_columns(
                alerts="count(*)", illicit="sum(illicit)", normal="sum(normal)"
            )
        ),
        **{
            split: f"coalesce(sum(IF({predicate}, illicit, 0)), 0)"
            for split, predicate in split_filters.items()
        },
    )

    rules: list[Rule] = []
    unmatched_bins = bins.frame.filter(split_filters["train"])
    while len(rules) < max_rules and (
        thresholds := _learn_rule(unmatched_bins, bins.figures["train"], max_conditions)
    ):
        rules.append(_build_rule(len(rules) + 1, thresholds))
        unmatched_bins = unmatched_bins.filter(f"NOT ({_matches(thresholds)})")
    return _evaluate_rules(bins, rules, split_filters)


def _evaluate_rules(
    bins: Checkpoint, rules: list[Rule], split_filters: dict[str, str]
) -> DataFrame:
    rule_rows, matches_earlier_rule = [], "false"
    # If no rule was learned, use a placeholder that matches nothing so the empty report keeps its schema.
    for rule in rules or [_build_rule(0, Thresholds(max_count=0))]:
        matches_rule = _matches(rule.thresholds)
        rule_rows.append(
            {
                "rule_name": sql_literal(rule.name),
                "rule_text": sql_literal(rule.reason),
                **{bound: f"bigint({rule.bound(bound)})" for bound in BOUND_NAMES},
                "takes": f"{matches_rule} AND NOT ({matches_earlier_rule})",
            }
        )
        matches_earlier_rule += f" OR {matches_rule}"
    metric_aggs = {}
    for split, predicate in split_filters.items():
        alert_count, true_positives, false_positives = (
            f"sum(IF({predicate}, {column}, 0))"
            for column in ("alerts", "illicit", "normal")
        )
        metric_aggs[f"{split}_alerts"] = alert_count
        metric_aggs[f"{split}_newly_caught"] = true_positives
        metric_aggs[f"{split}_precision"] = (
            f"try_divide({true_positives}, {true_positives} + {false_positives})"
        )
        metric_aggs[f"{split}_share_of_missed"] = (
            f"try_divide({true_positives}, {bins.figures[split]})"
        )
    matched_bins = bins.frame.selectExpr(
        "is_test", "alerts", "illicit", "normal", explode_rows(rule_rows)
    ).filter("takes")
    return (
        matched_bins.groupBy("rule_name", "rule_text", *BOUND_NAMES)
        .agg(*aliased_columns(**metric_aggs))
        .orderBy("rule_name")
    )
