"""Tests for the number of rows each job reads, with broadcast joins disabled to force large-table plans."""

import pytest

from paysieve.jobs.landing import land_exports
from paysieve.jobs.profile_history import ProfileHistory
from paysieve.operators.views import register_views
from paysieve.plans import catalog
from paysieve.schema import FEED_SCHEMA
from paysieve.sources.csv_exports import preview_csv_exports
from paysieve.sources.feed import stage_messages
from paysieve.sources.tables import publish_table, read_table
from paysieve.streaming.closing import AlertNotifications
from tests.building import frame, make_message, payment, values, write_csv
from tests.crowded_tables import PROFILE_SCHEMA, generate_customer_records
from tests.event_log import EventLogRecorder

pytestmark = pytest.mark.usefixtures("as_if_large")

EXPECTED_SCAN_COUNTS = {
    "staged_transactions": 1,
    "confusion_matrix": 1,
    "rule_evaluation": 1,
    "dashboard_summary": 1,
    "weekly_rule_performance": 1,
    "queue_gain_curve": 1,
    "baseline_filtered_evaluation": 1,
    "transaction_flags": 2,
}


@pytest.mark.parametrize("name", EXPECTED_SCAN_COUNTS)
def test_raw_table_has_no_redundant_scans(spark, crowded_data, name):
    row_count = read_table(spark, crowded_data, "raw_transactions").count()
    recorder = EventLogRecorder(spark)
    catalog.discover_queries()[name](spark, crowded_data).collect()
    assert (
        recorder.rows_read("raw_transactions") == EXPECTED_SCAN_COUNTS[name] * row_count
    )


def test_summary_view_scans_once_and_account_filter_is_pushed_below_parsing(
    spark, crowded_data, capsys
):
    register_views(spark, publish_table(spark, crowded_data, "raw_transactions"))
    row_count = spark.table("raw_transactions").count()
    recorder = EventLogRecorder(spark)
    spark.table("dashboard_summary").collect()
    assert recorder.rows_read("raw_transactions") == row_count

    spark.sql("SELECT * FROM stg_transactions WHERE receiver_account = 'hub'").explain()
    _, filter_node, plan_below_filter = capsys.readouterr().out.partition(" Filter ")
    assert filter_node and "Project" not in plan_below_filter


def test_preview_reads_only_leading_rows_and_landing_scans_files_once(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "2m")
    write_csv(
        tmp_path / "exports" / "large.csv",
        (payment(amount=amount) for amount in range(400_000)),
    )
    # Most lines in this file have an extra field, so the preview must read further to find enough valid rows.
    write_csv(
        tmp_path / "exports" / "poor 1%.csv",
        [*[payment("too,many")] * 9, payment()] * 200,
    )

    recorder = EventLogRecorder(spark)
    preview_df = preview_csv_exports(spark, str(tmp_path / "exports"), 100)
    assert values(preview_df.groupBy("file_name").count(), "count") == [100, 100]
    assert 0 < recorder.input_records() < 100_000

    recorder = EventLogRecorder(spark)
    land_exports(
        spark,
        str(tmp_path / "exports"),
        str(tmp_path / "output"),
        expected_rows=400_200,
    )
    assert (
        402_002 <= recorder.rows_read("/exports") < 500_000
        and recorder.rows_read("/checkpoint-") < 100
    )


def test_profile_merge_does_not_read_or_rewrite_history(spark, tmp_path):
    history = ProfileHistory(spark, str(tmp_path))
    records = generate_customer_records(seed=0)
    history.merge(frame(spark, records, PROFILE_SCHEMA))
    recorder = EventLogRecorder(spark)
    history.merge(frame(spark, records[:20], PROFILE_SCHEMA))
    assert recorder.rows_read() == 0 and history.versions.rows_written <= 20


def test_micro_batch_does_not_scan_closed_weeks(spark, tmp_path, setting):
    setting("spark.sql.parquet.filterPushdown", "false")
    job = AlertNotifications(spark, str(tmp_path))
    history = [make_message(message_id, payment()) for message_id in range(500)]
    batches = [
        history,
        [make_message(-1, payment(on=7))],
        [make_message(-2, payment(on=8))],
    ]
    for batch_id, batch in enumerate(batches):
        recorder = EventLogRecorder(spark)
        job.process(stage_messages(frame(spark, batch, FEED_SCHEMA)), batch_id)
    assert 0 < recorder.rows_read("/payments/") < 50
