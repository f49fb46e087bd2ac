"""Tests for per-task input size and shuffle volume, using synthetic payments."""

import pyarrow.parquet
import pytest

from paysieve.jobs.payment_log import PaymentLog
from paysieve.operators.alerts import transaction_flags
from paysieve.operators.behaviour import account_activity_profile
from paysieve.operators.flows import (
    circular_flow_groups,
    layering_chains,
    pass_through_payments,
)
from paysieve.operators.rules import STANDARD_RULES
from paysieve.plans import catalog, inputs
from paysieve.scaling import sizing
from paysieve.schema import FEED_SCHEMA
from paysieve.session import get_shuffle_partitions
from tests.building import (
    RAW_SCHEMA,
    make_arrow_table,
    make_message,
    payment,
    make_staged_payments,
    values,
    write_parquet,
)
from tests.event_log import EventLogRecorder

PAYMENT_COUNT = 6000

SPLIT_QUERIES = [
    "payment_risk_model",
    "alert_triage_model",
    "circular_flow_groups",
    "exact_duplicates",
    "pass_through_payments",
    "approx_rolling_active_accounts",
    "baseline_filtered_evaluation",
    "flag_smurfing",
    "flag_structuring",
    "rule_flags",
    "transaction_flags",
    "feed_history_overlap",
    "layering_chains",
]

# Query name -> (flag column, unflagged row count, flagged row count) for the ``alerting_file`` payments.
FLAG_COUNTS = {
    "flag_smurfing": ("smurfing_alerted", PAYMENT_COUNT + 200, 3),
    "flag_structuring": ("structuring_alerted", PAYMENT_COUNT + 3, 200),
    "rule_flags": ("is_alerted", 3 * PAYMENT_COUNT + 203, 2 * 203),
    "transaction_flags": ("is_alerted", PAYMENT_COUNT, 203),
}


@pytest.fixture(scope="module")
def one_file(tmp_path_factory) -> str:
    """Create a data directory with unlabelled payments between distinct accounts, in one file of several row groups."""
    data_dir = tmp_path_factory.mktemp("one file")
    rows = (payment(f"S{i}", f"R{i}", i + 1, label=None) for i in range(PAYMENT_COUNT))
    pyarrow.parquet.write_table(
        make_arrow_table(rows, RAW_SCHEMA),
        data_dir / "raw_transactions.parquet",
        row_group_size=500,
    )
    for feed in ("payment_feed", "feed_replay"):
        write_parquet(
            data_dir / f"{feed}.parquet",
            [make_message(1, payment("S0", "R0", 1))],
            FEED_SCHEMA,
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def alerting_file(tmp_path_factory) -> str:
    """Create a data directory with normal payments, plus a high-volume receiver and an account pair that trigger alerts."""
    data_dir = tmp_path_factory.mktemp("alerting file")
    rows = [payment(f"S{i}", f"R{i}", i + 1) for i in range(PAYMENT_COUNT)]
    rows += [payment(f"S{i}", "busy", 100) for i in range(200)]
    rows += [payment("A", "B", 3000, day_offset) for day_offset in range(3)]
    write_parquet(data_dir / "raw_transactions.parquet", rows, RAW_SCHEMA)
    return str(data_dir)


@pytest.mark.parametrize("name", SPLIT_QUERIES)
def test_table_larger_than_split_size_is_scanned_by_multiple_tasks(
    spark, one_file, monkeypatch, name
):
    monkeypatch.setattr(sizing, "SPLIT_BYTES", 48 * 1024)
    recorder = EventLogRecorder(spark)
    catalog.discover_queries()[name](spark, one_file).collect()
    rows_per_task = recorder.first_scan("raw_transactions")
    assert (
        sum(rows_per_task) == PAYMENT_COUNT and max(rows_per_task) < 0.7 * PAYMENT_COUNT
    )


def test_bounded_tasks_scales_shuffle_partitions_and_restores_config(
    spark, one_file, monkeypatch, setting
):
    monkeypatch.setattr(sizing, "SHUFFLE_BYTES", 1024)
    setting("spark.sql.files.maxPartitionBytes", "1m")
    original_conf = spark.conf.getAll
    with sizing.bounded_tasks(
        spark.read.parquet(f"{one_file}/raw_transactions.parquet")
    ):
        assert get_shuffle_partitions(spark) > 100
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(2**20)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("name", FLAG_COUNTS)
def test_alert_join_parallelism_scales_with_input(
    spark, alerting_file, monkeypatch, as_if_large, name
):
    monkeypatch.setattr(sizing, "SHUFFLE_BYTES", 24 * 1024)
    flag_column, unflagged_count, flagged_count = FLAG_COUNTS[name]
    flagged_df = catalog.discover_queries()[name](spark, alerting_file)
    recorder = EventLogRecorder(spark)
    assert (
        sorted(values(flagged_df, flag_column))
        == [0] * unflagged_count + [1] * flagged_count
    )
    assert (
        0
        < recorder.largest_shuffle_read()
        < PAYMENT_COUNT / get_shuffle_partitions(spark)
    )


@pytest.mark.parametrize("name", FLAG_COUNTS)
def test_join_partitions_are_not_coalesced_when_no_override_is_needed(
    spark, alerting_file, monkeypatch, as_if_large, name
):
    monkeypatch.setattr(sizing, "SHUFFLE_BYTES", 256 * 1024)
    assert sizing.get_partition_override(inputs.raw(spark, alerting_file)) is None
    flag_column, unflagged_count, flagged_count = FLAG_COUNTS[name]
    flagged_df = catalog.discover_queries()[name](spark, alerting_file)
    recorder = EventLogRecorder(spark)
    assert (
        sorted(values(flagged_df, flag_column))
        == [0] * unflagged_count + [1] * flagged_count
    )
    assert 0 < recorder.largest_shuffle_read() < PAYMENT_COUNT / 4


@pytest.mark.parametrize("name", FLAG_COUNTS)
def test_alert_join_scans_payments_in_multiple_splits(
    spark, one_file, monkeypatch, as_if_large, name
):
    monkeypatch.setattr(sizing, "SPLIT_BYTES", 48 * 1024)
    flagged_df = catalog.discover_queries()[name](spark, one_file)
    recorder = EventLogRecorder(spark)
    flagged_df.collect()
    rows_per_task = recorder.first_scan("raw_transactions")
    assert (
        sum(rows_per_task) == PAYMENT_COUNT and max(rows_per_task) < 0.7 * PAYMENT_COUNT
    )


def test_stored_alert_join_scans_payments_in_multiple_splits(
    spark, one_file, monkeypatch, as_if_large
):
    monkeypatch.setattr(sizing, "SPLIT_BYTES", 48 * 1024)
    flagged_df = transaction_flags(*inputs.load_payments_and_alerts(spark, one_file))
    recorder = EventLogRecorder(spark)
    assert values(flagged_df, "is_alerted") == [0] * PAYMENT_COUNT
    rows_per_task = recorder.first_scan("raw_transactions")
    assert (
        sum(rows_per_task) == PAYMENT_COUNT and max(rows_per_task) < 0.7 * PAYMENT_COUNT
    )


def test_bounded_read_respects_and_preserves_session_config(spark, one_file, setting):
    setting("spark.sql.files.maxPartitionBytes", "16k")
    original_conf = spark.conf.getAll
    baseline_df = inputs.raw(spark, one_file)
    bounded_df = sizing.read_with_bounded_splits(spark, inputs.raw, one_file)
    assert bounded_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert (
        bounded_df.schema == baseline_df.schema
        and bounded_df.inputFiles() == baseline_df.inputFiles()
    )
    assert bounded_df.rdd.getNumPartitions() == baseline_df.rdd.getNumPartitions() > 1
    assert bounded_df.collect() == baseline_df.collect()


def test_join_with_small_alert_table_does_not_shuffle_payments(
    spark, alerting_file, monkeypatch
):
    monkeypatch.setattr(sizing, "SHUFFLE_BYTES", 24 * 1024)
    flagged_df = inputs.load_flagged_payments(spark, alerting_file)
    recorder = EventLogRecorder(spark)
    assert sum(values(flagged_df, "is_alerted")) == 203
    assert recorder.shuffled_records() < 100


def test_layering_chain_parallelism_scales_with_input(
    spark, monkeypatch, setting, as_if_large
):
    chain_count = 1000
    hops = [(chain_id, hop) for chain_id in range(chain_count) for hop in range(3)]
    rows = [
        payment(f"{chain_id}-{hop}", f"{chain_id}-{hop + 1}", chain_id + 1, hop)
        for chain_id, hop in hops
    ]
    pass_through_df = pass_through_payments(make_staged_payments(spark, rows))
    monkeypatch.setattr(sizing, "SHUFFLE_BYTES", 4 * 1024)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    recorder = EventLogRecorder(spark)
    actual = values(
        layering_chains(pass_through_df), "origin_account", "final_account", "hops"
    )
    assert sorted(actual) == sorted(
        (f"{chain_id}-0", f"{chain_id}-3", 3) for chain_id in range(chain_count)
    )
    assert (
        0
        < recorder.largest_shuffle_read()
        < 2 * chain_count / get_shuffle_partitions(spark)
    )


def test_activity_profile_counts_distinct_days_across_currencies_without_shuffling_daily_rows(
    spark,
):
    dates = [*range(500), "1969-12-31", "1970-01-01", None]
    payments_df = make_staged_payments(
        spark,
        [
            payment(on=date, currency=currency)
            for date in dates
            for currency in ("X", "Y", None)
        ],
    )
    recorder = EventLogRecorder(spark)
    profiles_df = account_activity_profile(payments_df.coalesce(1))
    assert values(profiles_df, "active_days", "main_currency") == [(502, "X")] * 2
    assert recorder.shuffled_records() < 250


def test_reconciliation_aggregates_pairs_once_for_all_labelled_stages(spark, one_file):
    recorder = EventLogRecorder(spark)
    checks_df = catalog.discover_queries()["run_reconciliation"](spark, one_file)
    assert (
        dict(values(checks_df, "check_name", "actual"))["staged_rows"] == PAYMENT_COUNT
    )
    assert recorder.shuffled_records() < 8 * PAYMENT_COUNT


def test_late_payment_does_not_shuffle_entire_week(
    spark, one_file, tmp_path, as_if_large
):
    log = PaymentLog(spark, str(tmp_path))
    log.append(inputs.payments(spark, one_file))
    log.append(make_staged_payments(spark, [payment("late", "R7")]))
    recorder = EventLogRecorder(spark)
    assert sorted(
        values(log.change_since(1, STANDARD_RULES).payments, "sender_account")
    ) == ["S7", "late"]
    assert recorder.shuffled_records() < 100


def test_colons_in_accounts_and_currencies_do_not_merge_circular_flow_groups(spark):
    # 19723 is the week's Monday in days since the Unix epoch.
    cycles = [("A:19723:B", "P", "C"), ("A", "Q", "B:19723:C")]
    rows = [
        payment(*pair, currency=currency)
        for *accounts, currency in cycles
        for pair in (accounts, accounts[::-1])
    ]
    assert (
        values(
            circular_flow_groups(make_staged_payments(spark, rows)), "group_accounts"
        )
        == [2] * 4
    )
