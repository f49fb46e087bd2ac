"""Tests for streaming jobs across micro-batches, including late duplicates and mid-batch failures."""

import datetime
import random
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from paysieve.jobs.rule_binding import OtherRulesError
from paysieve.operators.rules import SMURFING, STRUCTURING
from paysieve.plans import catalog, inputs
from paysieve.schema import FEED_SCHEMA
from paysieve.sources.feed import read_feed
from paysieve.streaming.closing import AlertNotifications, WeekCloseAlerts
from paysieve.streaming.intake import AlertedAccountHits, FeedLanding, FeedQuality
from paysieve.streaming.live import LiveAlerts, LiveSummary
from paysieve.streaming.patterns import PaymentBursts, QuickReturns
from tests import crowded_tables
from tests.building import day, frame, make_message, payment, values, write_parquet
from tests.comparing import STATEMENTS, assert_matches_sql
from tests.stopping import stop_before_commit

# (job class, SQL statement, last table written, whether input must be in posting order)
STREAMING_JOBS = [
    (FeedLanding, "stream_feed_landing", "payments", False),
    (FeedQuality, "stream_feed_quality", "feed_quality", False),
    (AlertedAccountHits, "stream_alerted_account_hits", "hits", False),
    (LiveAlerts, "stream_live_alerts", "alerts", False),
    (LiveSummary, "stream_dashboard_summary", "dashboard_summary", False),
    (WeekCloseAlerts, "stream_week_close_alerts", "alerts", True),
    (AlertNotifications, "stream_alert_notifications", "notices", True),
    (PaymentBursts, "stream_payment_bursts", "bursts", True),
    (QuickReturns, "stream_quick_returns", None, True),
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes any deliveries to a new inbox file and runs a job on all available input."""
    inbox = tmp_path / "inbox"

    def run_job(job, deliveries=None) -> None:
        if deliveries is not None:
            write_parquet(
                inbox / f"{len(list(inbox.glob('*')))}.parquet", deliveries, FEED_SCHEMA
            )
        job.start(read_feed(spark, str(inbox))).awaitTermination()

    return run_job


def remove_last_checkpoint_commit(checkpoint_dir) -> None:
    """Simulate a failure between the job's last write and Spark's checkpoint commit."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job_class", "statement", "last_table", "needs_order"),
    STREAMING_JOBS,
    ids=[job[1] for job in STREAMING_JOBS],
)
def test_batching_duplicates_and_restarts_do_not_change_result(
    spark, tmp_path, deliver, job_class, statement, last_table, needs_order
):
    deliveries = crowded_tables.deliveries(seed=1)
    if not needs_order:
        random.Random(1).shuffle(deliveries)
    first_batch = deliveries[:550]
    second_batch = deliveries[550:] + deliveries[:550:20]
    data_dir = tmp_path / "data"
    crowded_tables.write_tables(data_dir, seed=1)
    write_parquet(
        data_dir / "payment_feed.parquet", first_batch + second_batch, FEED_SCHEMA
    )
    known_alerts = (
        [inputs.alerts(spark, str(data_dir))] if job_class is AlertedAccountHits else []
    )
    job = job_class(spark, str(tmp_path / "job"), *known_alerts)

    deliver(job, first_batch)
    if last_table:
        with stop_before_commit(last_table), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            deliver(job, second_batch)
    deliver(job, None if last_table else second_batch)
    remove_last_checkpoint_commit(tmp_path / "job" / "checkpoint")
    deliver(job)

    if job_class is AlertNotifications:
        job.close_days(including_latest=True)
    assert (
        assert_matches_sql(
            job.result(),
            str(data_dir),
            catalog.build_standalone_sql(statement, STATEMENTS),
        )
        > 0
    )


@pytest.mark.parametrize(
    ("job_class", "statement"),
    [job[:2] for job in STREAMING_JOBS[3:7]],
    ids=[job[1] for job in STREAMING_JOBS[3:7]],
)
def test_restart_with_changed_thresholds_is_rejected_and_preserves_state(
    spark, tmp_path, deliver, job_class, statement
):
    deliveries = crowded_tables.deliveries(seed=2)
    job_dir = str(tmp_path / "job")
    write_parquet(tmp_path / "payment_feed.parquet", deliveries, FEED_SCHEMA)
    batches = deliveries[:400], deliveries[400:420], deliveries[420:]
    for batch, min_total in zip(
        batches, [10000, Decimal("10000.00"), 10000], strict=True
    ):
        job = job_class(
            spark, job_dir, [STRUCTURING.with_thresholds(min_total=min_total), SMURFING]
        )
        deliver(job, batch)
        with pytest.raises(OtherRulesError, match="min_total=10000"):
            job_class(
                spark, job_dir, [STRUCTURING.with_thresholds(min_total=5000), SMURFING]
            )
    if job_class is AlertNotifications:
        job.close_days(including_latest=True)
    assert (
        assert_matches_sql(
            job.result(),
            str(tmp_path),
            catalog.build_standalone_sql(statement, STATEMENTS),
        )
        > 0
    )


def test_week_closes_at_start_of_thursday_and_is_never_revised(
    spark, tmp_path, deliver
):
    job = WeekCloseAlerts(spark, str(tmp_path / "job"))
    on_time_messages = [
        make_message(message_id, payment(sender, amount=4000, on=6), 83.99)
        for message_id, sender in enumerate("ABC")
    ]
    deliver(job, on_time_messages)
    assert job.result().isEmpty()
    deliver(
        job,
        [
            make_message(3, payment(amount=99999, on=6), 84),
            {**make_message(4, payment(on=10)), "date_raw": None},
        ],
    )
    deliver(job, [*on_time_messages, make_message(5, payment(amount=99999, on=6))])
    assert values(job.result(), "period_start", "total_amount") == [(day(0), 12000)]
    assert sorted(values(job.set_aside.read(), "message_id")) == [3, 4, 5]


def test_late_payment_merges_two_sessions_into_one_burst(spark, tmp_path, deliver):
    job = PaymentBursts(spark, str(tmp_path / "job"))
    times = ["10:00:00", "10:30:00", "11:30:00", "11:30:00", "12:00:00.000001"]
    deliver(
        job,
        [
            make_message(message_id, payment(at=event_time))
            for message_id, event_time in enumerate(times)
        ],
    )
    assert job.result().isEmpty()
    deliver(job, [make_message(9, payment(at="11:00:00"), 72)])
    assert values(job.result(), "burst_end", "transaction_count") == [
        (datetime.datetime(2024, 1, 1, 11, 30), 5)
    ]


def test_backfill_is_idempotent_and_handles_empty_input(spark, tmp_path):
    feed_df = frame(
        spark,
        [
            make_message(1, payment(on=0)),
            make_message(1, payment(on=0)),
            make_message(2, payment(on=1)),
        ],
        FEED_SCHEMA,
    )
    for _ in range(2):
        daily_quality_df = FeedQuality(spark, str(tmp_path / "quality")).backfill(
            feed_df, period="day"
        )
        assert sorted(
            values(daily_quality_df, "posting_date", "deliveries", "messages")
        ) == [(day(0), 2, 1), (day(1), 1, 1)]
    assert (
        LiveSummary(spark, str(tmp_path / "summary"))
        .backfill(feed_df.limit(0))
        .isEmpty()
    )


def test_running_job_raises_and_withdraws_alert(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = LiveAlerts(spark, str(tmp_path / "job"))
    query = job.start(read_feed(spark, str(inbox)), every="1 second")
    structuring_messages = [
        make_message(message_id, payment(sender, amount=4000))
        for message_id, sender in enumerate("ABC")
    ]
    try:
        for name, deliveries, expected_alert_count in [
            ("a", structuring_messages, 1),
            ("b", [make_message(3, payment(amount=10001))], 0),
        ]:
            write_parquet(tmp_path / name, deliveries, FEED_SCHEMA)
            (tmp_path / name).rename(inbox / f"{name}.parquet")
            # The first call can return early if the directory was listed just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert job.result().count() == expected_alert_count
    finally:
        query.stop()
