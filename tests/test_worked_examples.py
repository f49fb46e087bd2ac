"""Tests for named queries on small synthetic datasets, with hand-calculated expected results."""

import datetime
import math

import pytest
from pyspark.sql import DataFrame

from paysieve.plans import catalog
from paysieve.schema import FEED_SCHEMA
from tests.building import (
    RAW_SCHEMA,
    SCREENED_WEEK,
    day,
    make_message,
    payment,
    values,
    write_parquet,
)
from tests.comparing import assert_same_rows
from tests.crowded_tables import PROFILE_SCHEMA

TABLE_SCHEMAS = {
    "raw_transactions": RAW_SCHEMA,
    "payment_feed": FEED_SCHEMA,
    "feed_replay": FEED_SCHEMA,
    "account_profiles": PROFILE_SCHEMA,
    "alert_verdicts": (
        "verdict_id BIGINT, rule_name STRING, alerted_account STRING, related_account STRING, period_start DATE, "
        "payment_currency STRING, verdict STRING, decided_at TIMESTAMP_NTZ"
    ),
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes the given tables and runs a query. Tables persist across calls within a test."""

    def run_query(name: str, raw_transactions=None, **tables) -> DataFrame:
        for table, rows in (tables | {"raw_transactions": raw_transactions}).items():
            if rows is not None:
                write_parquet(tmp_path / f"{table}.parquet", rows, TABLE_SCHEMAS[table])
        return catalog.discover_queries()[name](spark, str(tmp_path))

    return run_query


def midnight(day_offset: int) -> datetime.datetime:
    return datetime.datetime.combine(day(day_offset), datetime.time())


def make_structuring_payments(
    receiver: str | None, amount=4000, on=0, **fields
) -> list[dict]:
    """Build three equal payments that trigger a structuring alert."""
    return [payment(sender, receiver, amount, on, **fields) for sender in "ABC"]


def verdict(
    verdict_id: int, receiver: str | None, on: int, decision: str, decided_on: int
) -> tuple:
    return (
        verdict_id,
        "STRUCTURING",
        receiver,
        None,
        day(on),
        "Old crown\t",
        decision,
        midnight(decided_on),
    )


def test_rule_report_metrics_and_row_order(run):
    rows = [*SCREENED_WEEK, payment("A", "R", 0, label="1", laundering_type_raw=None)]
    assert run("evaluation_report", rows).collect() == [
        ("STRUCTURING", 9, 6, 4, 2, 1, 1, 66.6667, 80, 72.7273, 66.6667),
        ("SMURFING", 9, 4, 3, 1, 2, 2, 75, 60, 66.6667, 44.4444),
        ("ALL_RULES", 9, 6, 4, 2, 1, 1, 66.6667, 80, 72.7273, 66.6667),
    ]
    assert sorted(run("rule_overlap").collect()) == [
        (0, 0, 3, 1),
        (1, 0, 2, 1),
        (1, 1, 4, 3),
    ]
    smurfing_df = (
        run("typology_recall").filter("rule_name = 'SMURFING'").drop("rule_name")
    )
    assert_same_rows(smurfing_df.collect(), [("Scheme", 4, 2, 0.5), (None, 1, 1, 1.0)])


def test_null_alert_ids_count_in_total_but_not_distinct_and_ties_break_by_account(run):
    rows = [
        *SCREENED_WEEK,
        *make_structuring_payments(None),
        *(
            row
            for account in "lkjihgfedcba"
            for row in make_structuring_payments(account)
        ),
    ]
    assert run("alerts_per_rule", rows).collect() == [
        ("SMURFING", 1, 1),
        ("STRUCTURING", 14, 13),
    ]
    tied_accounts = [
        (rank, account, 1) for rank, account in enumerate("abcdefghi", start=2)
    ]
    assert run("top_accounts").collect() == [(1, "R", 2), *tied_accounts]


def test_value_counts_exclude_nulls_and_are_sorted(run):
    rows = [
        payment(
            "007", " 😀", label="01", payment_type_raw="cash", laundering_type_raw="b"
        ),
        payment(
            "007",
            "",
            label="1",
            payment_type_raw="Cash",
            laundering_type_raw="B",
            on="2023-12-31",
        ),
        payment(
            None,
            "",
            label="-2",
            payment_type_raw=" cash",
            laundering_type_raw="",
            on="never",
        ),
        payment(
            "7",
            "",
            label="yes",
            payment_type_raw=None,
            laundering_type_raw="b",
            amount="1,5",
            at="11:00:00",
        ),
    ]
    assert run("label_counts", rows).collect() == [(1, 2), (-2, 1)]
    assert run("payment_type_counts").collect() == [("cash", 2), ("Cash", 1)]
    assert run("category_counts").collect() == [
        ("is_laundering", "1", 2),
        ("is_laundering", "-2", 1),
        ("payment_type", "cash", 2),
        ("payment_type", "Cash", 1),
    ]
    assert run("top_patterns").collect() == [(1, "b", 2), (2, "", 1), (3, "B", 1)]
    assert sorted(run("account_length_counts").collect()) == [
        ("receiver", 0, 3),
        ("receiver", 2, 1),
        ("sender", 1, 1),
        ("sender", 3, 2),
    ]
    assert values(run("schema_overview"), "non_null_count") == [
        3,
        4,
        3,
        3,
        4,
        3,
        4,
        4,
        4,
        4,
        3,
        3,
        4,
    ]
    assert values(run("preview"), "transaction_pattern", "sender_account") == [
        ("B", "007"),
        ("b", "7"),
        ("b", "007"),
        ("", None),
    ]


def test_top_patterns_is_limited_to_twenty_rows(run):
    top_patterns_df = run(
        "top_patterns", [payment(laundering_type_raw=f"{i:02d}") for i in range(21)]
    )
    assert top_patterns_df.collect()[-1] == (20, "19", 1)


def test_rolling_four_week_precision_uses_21_day_lookback(run):
    rows = [
        *make_structuring_payments("R", label="1"),
        *make_structuring_payments("R", on=21),
        *make_structuring_payments("R", on=28),
        payment(on="never"),
    ]
    weekly_df = run("weekly_rule_performance", rows).filter("rule_name = 'STRUCTURING'")
    assert sorted(
        values(
            weekly_df, "period_start", "total_alerts", "precision", "precision_4_weeks"
        )
    ) == [(day(0), 1, 1, 1), (day(21), 1, 0, 0.5), (day(28), 1, 0, 0)]


def test_segment_performance_groups_existing_flags_without_rerunning_rules(run):
    rows = [
        *make_structuring_payments("R")[:2],
        payment("C", "R", 4000, label="1", payment_type_raw=None),
        payment("X", "Y"),
    ]
    all_rules_df = run("segment_rule_performance", rows).filter(
        "rule_name = 'ALL_RULES'"
    )
    segments_df = all_rules_df.filter("segment_column = 'payment_type'")
    actual = values(
        segments_df,
        "segment_value",
        "total_transactions",
        "alerted_transactions",
        "recall",
    )
    assert_same_rows(actual, [("Transfer", 3, 2, None), (None, 1, 1, 1.0)])


def test_tied_alerts_enter_the_gain_curve_together(run):
    tied_payments = [
        *make_structuring_payments("Q", 5000),
        *make_structuring_payments("R", 5000),
    ]
    rows = [
        *make_structuring_payments("P", 9000, label="1"),
        *tied_payments,
        *make_structuring_payments("S", label="1"),
    ]
    curve = {row[0]: row[1:] for row in run("queue_gain_curve", rows).collect()}
    assert curve[1] == curve[25] == (1, 1, 3, 3, 1, 0.5)
    assert curve[26] == curve[75] == (3, 1, 9, 3, 1 / 3, 0.5)
    assert curve[76] == curve[100] == (4, 2, 12, 6, 0.5, 1)


def test_evidence_lists_all_covered_payments_but_sums_only_positive_amounts(run):
    rows = [
        *make_structuring_payments("R"),
        payment("D", "R", -5),
        payment("E", "R", 1, at="noon"),
        payment("F", "R", None),
    ]
    assert sorted(
        values(
            run("alert_evidence", rows),
            "sequence_no",
            "sender_account",
            "running_total",
        )
    ) == [
        (1, "D", 0),
        (2, "A", 4000),
        (3, "B", 8000),
        (4, "C", 12000),
        (5, "F", 12000),
        (6, "E", 12001),
    ]


def test_alert_at_exactly_twice_baseline_is_suppressed(run):
    prior_payments = [
        payment("X", "R", 48000, on=-56),
        payment("X", "S", "47999.99", on=-7),
        payment("X", "T", 99999, on=-63),
    ]
    rows = [
        *prior_payments,
        *make_structuring_payments("R"),
        *make_structuring_payments("S"),
        *make_structuring_payments("T"),
    ]
    all_rules_df = run("baseline_filtered_evaluation", rows).filter(
        "rule_name = 'ALL_RULES'"
    )
    assert values(
        all_rules_df, "kept_alerts", "suppressed_alerts", "alerted_transactions"
    ) == [(2, 1, 6)]


def test_alert_joins_account_profile_as_of_period_end(run):
    profile_rows = [
        (1, "R", day(6), midnight(9), "old", "low", None, None),
        (2, " R", day(6), midnight(9), None, "high", None, None),
        (3, "R", day(7), midnight(9), "later", "low", None, None),
        (4, "A", day(-9), midnight(0), "retail", "medium", None, None),
    ]
    enriched_df = run(
        "alerts_with_account_profile", SCREENED_WEEK, account_profiles=profile_rows
    )
    assert sorted(
        values(
            enriched_df,
            "rule_name",
            "record_id",
            "segment",
            "risk_rating",
            "related_risk_rating",
        )
    ) == [
        ("SMURFING", 2, None, "high", "medium"),
        ("STRUCTURING", 2, None, "high", None),
    ]


def test_quick_returns_include_boundary_values(run):
    noon, after_noon = "12:00:00", "12:00:01"
    returns = [
        (90, 2, noon),
        (100, 0, after_noon),
        ("89.99", 1, noon),
        (95, 2, after_noon),
        (95, 0, noon),
    ]
    payments = [
        payment("A", "B", 100),
        *(payment("B", "A", *fields) for fields in returns),
    ]
    pairs_df = run(
        "stream_quick_returns",
        payment_feed=[
            make_message(*indexed_payment) for indexed_payment in enumerate(payments)
        ]
        * 2,
    )
    assert sorted(values(pairs_df, "first_message_id", "return_message_id")) == [
        (0, 1),
        (0, 2),
    ]


def test_notification_is_emitted_only_when_alert_is_raised_or_withdrawn(run):
    payments = [
        *make_structuring_payments(None),
        payment("D", None, 1, on=1),
        payment("D", None, "10000.01", on=2),
    ]
    notifications_df = run(
        "stream_alert_notifications",
        payment_feed=[
            make_message(*indexed_payment) for indexed_payment in enumerate(payments)
        ],
    )
    assert sorted(
        values(
            notifications_df,
            "notice_date",
            "notice_type",
            "alerted_account",
            "transaction_count",
        )
    ) == [(day(0), "RAISED", None, 3), (day(2), "WITHDRAWN", None, 5)]


def test_alerted_account_hits_start_the_day_after_alert_week(run):
    payments = [
        payment("R", "X", on=6),
        payment("R", "X", on=7),
        payment("R", "X", 0, on=7),
        payment("A", "X", on=7),
    ]
    feed = [make_message(*indexed_payment) for indexed_payment in enumerate(payments)]
    hits_df = run("stream_alerted_account_hits", SCREENED_WEEK, payment_feed=feed * 2)
    assert values(hits_df, "message_id", "prior_alerts", "last_alert_week") == [
        (1, 2, day(0))
    ]


def test_verdicts_set_dispositions_and_reprioritise_similar_alerts(spark, run):
    rows = [
        *make_structuring_payments("P"),
        *make_structuring_payments("P", 9000, on=7),
        *make_structuring_payments("Q"),
        *make_structuring_payments("R"),
        *make_structuring_payments(None),
    ]
    verdicts = [
        verdict(1, "P", 0, "escalated", 9),
        verdict(2, " P", 0, " Cleared", 9),
        verdict(3, None, -7, "escalated", 1),
        verdict(4, None, 0, "reopened", 9),
        verdict(5, "Q", 0, "pending", 9),
    ]
    dispositions_df = run("alert_dispositions", rows, alert_verdicts=verdicts)
    assert_same_rows(
        values(
            dispositions_df,
            "alerted_account",
            "verdict_id",
            "disposition",
            "priority",
            "queue_position",
        ),
        [
            (None, 4, "open", 2 / 3, 1),
            ("Q", None, "open", 1 / 2, 2),
            ("R", None, "open", 1 / 2, 2),
            ("P", None, "open", 1 / 3, 4),
            ("P", 2, "cleared", 1 / 2, None),
        ],
    )
    assert values(spark.table("latest_open_queue"), "queue_position") == [1, 2, 2, 4]
    unapplied_verdicts_df = spark.table("latest_stray_verdicts")
    assert sorted(values(unapplied_verdicts_df, "verdict_id", "problem")) == [
        (3, "no_alert"),
        (5, "unusable"),
    ]


def test_backlog_counts_early_verdicts_on_entry_and_preserves_age_on_reopen(run):
    verdicts = [
        verdict(1, "P", 0, "cleared", 3),
        verdict(2, "Q", 0, "escalated", 34),
        verdict(3, "P", 0, "reopened", 35),
    ]
    rows = [
        *make_structuring_payments("P"),
        *make_structuring_payments("Q"),
        *make_structuring_payments("R"),
    ]
    backlog_df = run("investigation_backlog", rows, alert_verdicts=verdicts)
    assert sorted(backlog_df.drop("rule_name").collect()) == [
        (day(7), 3, 2, 1, 0, 0, 7),
        (day(28), 0, 1, 1, 1, 0, 28),
        (day(35), 0, 2, 0, 1, 2, 35),
    ]


def test_feed_history_overlap_matches_on_typed_values(run):
    reformatted_message = {
        **make_message(1, payment(" A", None, "1e2", label="1")),
        "date_raw": "2024-1-1",
    }
    replayed_payments = [
        payment("A", None),
        payment("A", None, "100.01"),
        payment("a", None),
    ]
    replayed_messages = [
        make_message(*indexed_payment)
        for indexed_payment in enumerate(replayed_payments, start=1)
    ]
    overlap_df = run(
        "feed_history_overlap",
        [payment("A", None)] * 3,
        payment_feed=[reformatted_message] * 2,
        feed_replay=replayed_messages,
    )
    assert sorted(
        values(
            overlap_df, "source_table", "message_id", "history_copies", "message_copies"
        )
    ) == [("feed_replay", 1, 3, 2), ("payment_feed", 1, 3, 2)]
