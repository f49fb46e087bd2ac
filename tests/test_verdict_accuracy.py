"""Tests for verdict accuracy against the labels, using synthetic investigators and verdicts."""

import datetime

from paysieve.operators.verdicts import compute_verdict_accuracy
from tests.building import MONDAY, frame, payment, make_staged_payments
from tests.comparing import assert_same_rows

VERDICT_SCHEMA = (
    "verdict_id BIGINT, rule_name STRING, alerted_account STRING, related_account STRING, period_start DATE, "
    "payment_currency STRING, verdict STRING, decided_at TIMESTAMP_NTZ, investigator STRING"
)


def test_alert_counts_once_for_investigator_with_latest_valid_verdict(spark):
    receivers = [
        "missed",
        "caught",
        "harmless",
        "reopened",
        "undecided",
        "unsigned",
        None,
    ]
    rows = [
        payment(sender, receiver, 4000) for receiver in receivers for sender in "ABC"
    ]
    rows += [
        payment("A", receiver, 0, label="1")
        for receiver in ("missed", "caught", "reopened", None)
    ]
    decisions = [
        ("missed", "escalated", "north"),
        ("missed", " Cleared", "south "),
        ("caught", "escalated", "south"),
        ("caught", "pending", "north"),
        ("harmless", "escalated", "south"),
        ("reopened", "cleared", "north"),
        ("reopened", "reopened", "north"),
        ("unsigned", "cleared", None),
        ("unalerted", "cleared", "north"),
        (None, "cleared", "north"),
    ]
    # All verdicts share the same decided_at, so the highest verdict_id breaks the tie.
    verdict_rows = [
        (
            verdict_id,
            "STRUCTURING",
            account,
            None,
            MONDAY,
            "Old crown",
            verdict,
            datetime.datetime(2024, 2, 1),
            investigator,
        )
        for verdict_id, (account, verdict, investigator) in enumerate(decisions)
    ]
    assert_same_rows(
        compute_verdict_accuracy(
            make_staged_payments(spark, rows),
            frame(spark, verdict_rows, VERDICT_SCHEMA),
        ).collect(),
        [
            ("south", "STRUCTURING", 1, 2, 1, 1, 0.5, 0.5),
            (None, "STRUCTURING", 1, 0, 0, 0, None, None),
        ],
    )
