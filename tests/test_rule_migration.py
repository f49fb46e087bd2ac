"""Tests for migrating stored alerts to a new rule set."""

import pytest

from paysieve import cli
from paysieve.jobs.alert_store import AlertStore
from paysieve.operators.alerts import detect_alerts
from paysieve.operators.rules import SMURFING, STANDARD_RULES, STRUCTURING
from paysieve.plans.feeds.queries import REVISED_RULES, stream_rule_migration
from paysieve.schema import ALERT_KEY, FEED_SCHEMA
from paysieve.sources.feed import stage_messages
from paysieve.sources.tables import read_table
from tests.building import SCREENED_WEEK, frame, make_message, payment, values
from tests.comparing import assert_same_rows


def make_staged_messages(spark, raw_payments):
    return stage_messages(
        frame(
            spark,
            [
                make_message(message_id, row)
                for message_id, row in enumerate(raw_payments)
            ],
            FEED_SCHEMA,
        )
    )


def test_migrated_store_applies_new_rules_and_deduplicates_messages(spark, tmp_path):
    source_dir = str(tmp_path / "old")
    target_dir = str(tmp_path / "new")
    source_store = AlertStore(spark, source_dir)
    source_store.apply(make_staged_messages(spark, SCREENED_WEEK))
    assert (
        cli.main(
            [
                "migrate",
                source_dir,
                "--output",
                target_dir,
                "--threshold",
                "STRUCTURING.min_total=12000",
            ]
        )
        == 0
    )

    target_store = AlertStore(
        spark, target_dir, [STRUCTURING.with_thresholds(min_total=12000), SMURFING]
    )
    changes = values(target_store.take_over(source_dir), "rule_name", "change_type")
    assert sorted(changes) == [("SMURFING", "unchanged"), ("STRUCTURING", "withdrawn")]

    target_store.apply(
        make_staged_messages(spark, [*SCREENED_WEEK, payment("D", "R", 2000)])
    )
    totals = values(target_store.alerts.read(), "rule_name", "total_amount")
    assert sorted(totals) == [("SMURFING", 6000), ("STRUCTURING", 12000)]
    assert source_store.payments.version == source_store.alerts.version == 1
    with pytest.raises(ValueError, match="other payments"):
        target_store.take_over(source_dir)


def test_migration_changes_match_diff_of_two_batch_runs(spark, tiny_data):
    payments_df = stage_messages(
        read_table(spark, tiny_data, "payment_feed").distinct()
    )
    old_keys, new_keys = (
        set(values(detect_alerts(payments_df, rules), *ALERT_KEY))
        for rules in (STANDARD_RULES, REVISED_RULES)
    )
    expected = [(*key, "added") for key in new_keys - old_keys] + [
        (*key, "withdrawn") for key in old_keys - new_keys
    ]
    assert expected
    assert_same_rows(
        values(stream_rule_migration(spark, tiny_data), *ALERT_KEY, "change_type"),
        expected,
    )
