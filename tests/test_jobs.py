"""Tests for batch jobs that persist their results, including idempotency and failure recovery."""

import logging
import random

import pytest

from paysieve import cli
from paysieve.jobs.alert_store import AlertStore, diff_alerts
from paysieve.jobs.dashboard import refresh_dashboard
from paysieve.jobs.database import inspect_tables, load_database
from paysieve.jobs.landing import land_exports, precheck_exports
from paysieve.jobs.monitoring import run_monitoring
from paysieve.jobs.profile_history import ProfileHistory
from paysieve.jobs.publishing import publish_metrics
from paysieve.jobs.reconciliation import reproduction_checklist, run_reconciliation
from paysieve.models.supervised import recall_per_pattern
from paysieve.operators.rules import SMURFING, STRUCTURING
from paysieve.plans import catalog
from paysieve.plans.screening import queries as screening
from paysieve.schema import FEED_SCHEMA
from paysieve.sources.feed import stage_messages
from paysieve.sources.tables import RowCountError, StoredTable, read_table
from tests.building import (
    SCREENED_WEEK,
    frame,
    make_message,
    payment,
    make_staged_payments,
    values,
    write_csv,
    write_parquet,
)
from tests.comparing import STATEMENTS, assert_matches_sql
from tests.crowded_tables import PROFILE_SCHEMA, generate_customer_records
from tests.stopping import Stopped, stop_before_commit


@pytest.fixture
def exports(tmp_path) -> str:
    """Write one week of payments to two CSV files, with a weekly group that spans both."""
    write_csv(tmp_path / "exports" / "first.csv", SCREENED_WEEK[:2])
    write_csv(tmp_path / "exports" / "second.csv", SCREENED_WEEK[2:])
    return str(tmp_path / "exports")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def test_landing_overwrites_raw_table_unless_row_count_check_fails(
    spark, tmp_path, exports, output
):
    assert land_exports(spark, exports, output, expected_rows=8).count() == 8
    write_csv(tmp_path / "exports" / "third.csv", [payment()])
    with pytest.raises(RowCountError):
        land_exports(spark, exports, output, expected_rows=8)
    assert read_table(spark, output, "raw_transactions").count() == 8
    assert read_table(spark, output, "export_audit").count() == 3
    assert land_exports(spark, exports, output).count() == 9


def test_precheck_profiles_first_rows_of_each_file(spark, exports, output):
    quality_df = precheck_exports(spark, exports, output, rows_per_file=3).filter(
        "column_name = 'sender_account_raw'"
    )
    assert sorted(
        values(quality_df, "file_name", "checked_rows", "distinct_values")
    ) == [("first.csv", 2, 1), ("second.csv", 3, 3)]
    assert read_table(spark, output, "precheck_amounts").first().amount_count == 5


def test_monitoring_resumes_after_failure_and_reruns_only_changed_stages(
    spark, exports, output
):
    def get_table_versions() -> list[int]:
        return [
            StoredTable(spark, f"{output}/{name}").version
            for name in ("raw_transactions", "alerts", "dashboard_summary")
        ]

    for table in ("raw_transactions", "alerts", "rule_evaluation", "dashboard_summary"):
        with stop_before_commit(table), pytest.raises(Stopped):
            run_monitoring(spark, exports, output)
    for _ in range(2):
        summary_df = run_monitoring(spark, exports, output, expected_rows=8)
        assert values(summary_df, "total_alerts", "precision_pct") == [
            (1, 60),
            (1, 66.6667),
            (2, 60),
        ]
        assert get_table_versions() == [1, 1, 1]
    with pytest.raises(RowCountError):
        run_monitoring(spark, exports, output, expected_rows=9)

    strict_summary_df = run_monitoring(
        spark, exports, output, [STRUCTURING.with_thresholds(min_spread=4), SMURFING]
    )
    assert values(strict_summary_df, "total_alerts") == [None, 1, 1]
    assert get_table_versions() == [1, 2, 2]


def test_rule_selector_filters_charts_and_queue_but_not_kpi_cards(spark, output):
    payments_df = make_staged_payments(spark, SCREENED_WEEK)
    datasets = refresh_dashboard(payments_df, output, selector=["SMURFING"])
    assert values(datasets["kpi_cards"], "total_alerts") == [2]
    assert values(datasets["alerts_per_rule"], "rule_name") == ["SMURFING"]
    assert values(datasets["alert_queue"], "rule_name") == ["SMURFING"]
    assert set(values(datasets["top_alerted_accounts"], "distinct_alerts")) == {1}
    with pytest.raises(ValueError, match="smurfing"):
        refresh_dashboard(payments_df, output, selector=["smurfing"])


def test_extra_expectations_append_integer_valued_checks(spark):
    expected = {
        "f1_score": 0.666667,
        "smurfing_recall": 0.5,
        "smurfing_alerts": 1,
        "total_alerts": 3,
    }
    checks_df = run_reconciliation(
        frame(spark, SCREENED_WEEK), {**expected, "null_is_laundering": 1}
    )
    assert checks_df.count() == 13 + 5 and checks_df.dtypes[1:3] == [
        ("actual", "bigint"),
        ("expected", "bigint"),
    ]
    assert set(values(checks_df.filter("NOT passed"), "check_name")) == {
        "null_is_laundering",
        "evaluated_payments",
        "expected_total_alerts",
    }
    assert (
        "expected_smurfing_recall_millionths",
        500_000,
        500_000,
        True,
    ) in checks_df.collect()
    assert spark.table("latest_reconciliation_verdict").collect() == [(False, 18, 3)]


def test_checklist_accepts_per_rule_metrics_and_fails_non_string_columns(spark):
    raw_df = frame(spark, SCREENED_WEEK)
    checks_df = reproduction_checklist(
        raw_df, {"SMURFING": {"precision_pct": 66.6667, "precision_lift": 1.33}}
    )
    passed = set(
        values(
            checks_df.filter("passed AND check_name != 'is_text'"),
            "subject",
            "check_name",
        )
    )
    assert passed == {("SMURFING", "precision_pct"), ("SMURFING", "precision_lift")}
    assert spark.table("latest_checklist_verdict").collect() == [(False, 48, 34)]

    bad_schema_checks_df = reproduction_checklist(
        raw_df.drop("date_raw").withColumn("amount_raw", raw_df.amount_raw.cast("int"))
    )
    assert set(values(bad_schema_checks_df.filter("actual = 0"), "subject")) == {
        "date_raw",
        "amount_raw",
    }
    assert bad_schema_checks_df.filter("actual IS NULL AND NOT passed").count() == 36


def test_long_report_is_published_and_logged_without_truncation(spark, caplog):
    classified_df = spark.range(200).selectExpr(
        "string(id) AS transaction_pattern", "'0' AS predicted_pattern"
    )
    with caplog.at_level(logging.INFO, "paysieve"):
        publish_metrics(recall_per_pattern(classified_df), "recall_per_pattern")
    assert (
        spark.table("latest_recall_per_pattern").count() == len(caplog.records) == 200
    )


@pytest.mark.parametrize("database", [None, "screening_views"])
def test_published_views_reflect_latest_landing(
    spark, tmp_path, exports, output, database
):
    land_exports(spark, f"{exports}/first.csv", output)
    view_names = values(screening.published_views(spark, output, database), "view_name")
    screening.unified_alerts(spark, output)
    land_exports(spark, exports, output)
    reader_session = spark.newSession() if database else spark
    assert [reader_session.table(name).count() for name in view_names] == [
        8,
        1,
        1,
        2,
        3,
        3,
        1,
        2,
    ]


def test_load_database_overwrites_existing_tables(spark, output):
    table_names = load_database(frame(spark, SCREENED_WEEK), "screening_tables", output)
    spark.sql(
        "CREATE VIEW screening_tables.alerted AS SELECT alerted_account FROM screening_tables.alerts"
    )
    assert values(spark.table("screening_tables.alerted"), "alerted_account") == [
        "R",
        "R",
    ]

    load_database(frame(spark, SCREENED_WEEK[-1:]), "screening_tables", output)
    assert spark.table("screening_tables.alerted").isEmpty()
    assert inspect_tables(spark.newSession(), table_names).collect() == [
        ("raw_transactions", 12, 1, 1, 1),
        ("stg_transactions", 13, 1, 1, 1),
        ("alerts", 18, 0, 0, 0),
        ("rule_evaluation", 11, 3, 9, 3),
        ("dashboard_summary", 16, 3, 14, 3),
    ]


def test_alert_store_applies_late_payments_idempotently_after_failure(spark, output):
    day_offsets = {"grows": 0, "too large": 0, "same week": 0, "other week": 7}
    history = [
        payment(sender, receiver, 4000, offset)
        for receiver, offset in day_offsets.items()
        for sender in "ABC"
    ]
    history += [payment(sender, "completed", 4000, currency=None) for sender in "AB"]
    late_rows = [
        payment("A", "grows"),
        payment("A", "too large", 10001),
        payment("C", "completed", 4000, currency=None),
    ]
    batch_df = stage_messages(
        frame(
            spark,
            [
                make_message(message_id, row, 900)
                for message_id, row in enumerate(late_rows)
            ]
            * 2,
            FEED_SCHEMA,
        )
    )

    store = AlertStore(spark, output)
    store.load_history(make_staged_payments(spark, history))
    untouched_files = store.alerts.read({"2024-01-08"}).inputFiles()
    with stop_before_commit("alerts"), pytest.raises(Stopped):
        store.apply(batch_df)
    for _ in range(2):
        AlertStore(spark, output).apply(batch_df)

    changes_df = diff_alerts(store.history_alerts(), store.alerts.read())
    assert set(
        values(changes_df, "alerted_account", "change_type", "new_transaction_count")
    ) == {
        ("grows", "changed", 4),
        ("too large", "withdrawn", None),
        ("completed", "added", 3),
        ("same week", "unchanged", 3),
        ("other week", "unchanged", 3),
    }
    assert store.alerts.read({"2024-01-08"}).inputFiles() == untouched_files != []
    assert store.payments.read().count() == len(history) + len(late_rows)


def test_profile_history_merge_is_idempotent_and_order_independent(
    spark, tmp_path, output
):
    records = generate_customer_records(seed=1)
    write_parquet(tmp_path / "account_profiles.parquet", records, PROFILE_SCHEMA)
    random.Random(1).shuffle(records)
    history = ProfileHistory(spark, output)
    for batch in (records[2:90], records[60:], records[:2]):
        history.merge(frame(spark, batch, PROFILE_SCHEMA))
    quarantined_ids = sorted(row[0] for row in records if None in row[1:3])
    for _ in range(2):
        assert_matches_sql(
            history.read(),
            str(tmp_path),
            catalog.build_standalone_sql("account_profile_merge", STATEMENTS),
        )
        assert sorted(values(history.set_aside(), "record_id")) == quarantined_ids
        history.compact()


def test_cli_runs_monitoring_and_queries_output(
    spark, tmp_path, exports, output, capsys
):
    path_args = ["--input", exports, "--output", output]
    rule_args = [
        "--rules",
        "SMURFING",
        "FAN_OUT",
        "--threshold",
        "SMURFING.min_total=none",
    ]
    assert cli.main(["monitor", *path_args, *rule_args]) == 0
    assert "66.6667" in capsys.readouterr().out
    assert cli.main(["monitor", *path_args, "--expected-rows", "9"]) == 1
    assert (
        cli.main(
            [
                "query",
                "raw_row_count",
                "--data",
                output,
                "--save",
                str(tmp_path / "count"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "count")).collect() == [(8,)]
    assert cli.main(["show", f"{output}/alerts"]) == 0
    assert "SMURFING_A_R_2024-01-01_Old_crown" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["monitor", *path_args, "--threshold", "SMURFING.min_total=much"])


def test_cli_runs_each_stage_separately(spark, tmp_path, exports, output, capsys):
    assert cli.main(["land", "--input", exports, "--output", output]) == 0
    assert (
        cli.main(["sql", "SELECT alert_id FROM rule_smurfing", "--data", output]) == 0
    )
    assert "SMURFING_A_R_2024-01-01_Old_crown" in capsys.readouterr().out
    assert (
        cli.main(["checklist", "--data", output, "--expect", "SMURFING.total_alerts=1"])
        == 1
    )
    assert (
        cli.main(
            [
                "dashboard",
                "--data",
                output,
                "--output",
                output,
                "--select",
                "STRUCTURING",
            ]
        )
        == 0
    )
    assert values(read_table(spark, output, "alert_queue"), "rule_name") == [
        "STRUCTURING"
    ]
    write_parquet(
        tmp_path / "inbox" / "first.parquet", [make_message(1, payment())], FEED_SCHEMA
    )
    assert (
        cli.main(
            [
                "stream",
                "landing",
                "--input",
                str(tmp_path / "inbox"),
                "--output",
                output,
            ]
        )
        == 0
    )
    assert values(read_table(spark, output, "payments"), "message_id") == [1]
