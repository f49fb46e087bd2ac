"""Per-message streaming jobs: ingestion, data quality metrics and matching against known alerts."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.columns import aliased_columns
from paysieve.jobs.payment_log import PaymentLog
from paysieve.operators.staging import NULL_COUNTS, positive_amounts
from paysieve.scaling.joins import lookup, union_all
from paysieve.schema import PAYMENT_COLUMNS, TYPED_COLUMNS
from paysieve.sources.tables import StoredTable
from paysieve.streaming.job import MicroBatchJob

LATE_AFTER_HOURS = 72

# Daily metrics computed over deduplicated messages.
MESSAGE_COUNTS = {
    "messages": "count(*)",
    **NULL_COUNTS,
    "late_messages": f"count_if(posted_at > transaction_datetime + INTERVAL {LATE_AFTER_HOURS} HOURS)",
    "early_messages": "count_if(posted_at < transaction_datetime)",
}


class FeedLanding(MicroBatchJob):
    """Parse incoming messages into typed columns and store each message exactly once."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.payments = PaymentLog(spark, f"{folder}/payments")

    def process(self, messages: DataFrame, batch_id: int) -> None:
        self.payments.add(messages)

    def result(self) -> DataFrame:
        return self.payments.read()


class FeedQuality(MicroBatchJob):
    """Count duplicate deliveries, failed casts, and late and early messages per posting date."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = PaymentLog(spark, f"{folder}/seen")
        self.days = StoredTable(spark, f"{folder}/feed_quality")

    def process(self, messages: DataFrame, batch_id: int) -> None:
        # Deliveries have no unique key, so version the writes by batch ID to make retries idempotent.
        version = batch_id + 1
        self.seen.add(
            messages.select("message_id", "posted_at", *TYPED_COLUMNS), version
        )
        group_key = aliased_columns(posting_date="CAST(posted_at AS DATE)")
        counts = [
            self.seen.read(after=version - 1)
            .groupBy(*group_key)
            .agg(*aliased_columns(**MESSAGE_COUNTS)),
            messages.groupBy(*group_key).agg(*aliased_columns(deliveries="count(*)")),
        ]
        if self.days.version:
            counts.append(self.days.read())
        sums = {
            column: f"coalesce(sum({column}), 0)"
            for column in ("deliveries", *MESSAGE_COUNTS)
        }
        self.days.replace(
            union_all(counts).groupBy("posting_date").agg(*aliased_columns(**sums)),
            version=version,
        )

    def result(self) -> DataFrame:
        return self.days.read()


class AlertedAccountHits(MicroBatchJob):
    """Report payments sent from accounts that were alerted in an earlier week.

    ``known_alerts`` is stored as a watchlist when the job is first created and is not updated afterwards.
    """

    def __init__(self, spark: SparkSession, folder: str, known_alerts: DataFrame):
        super().__init__(spark, folder)
        self.hits = PaymentLog(spark, f"{folder}/hits")
        self.watchlist = StoredTable(spark, f"{folder}/watchlist")
        weekly_counts = known_alerts.groupBy(
            "alerted_account", "period_start", "period_end"
        ).agg(*aliased_columns(alerts="count(*)"))
        by_account = weekly_counts.groupBy(
            *aliased_columns(sender_account="alerted_account")
        )
        # Each array is bounded to one element per week, regardless of the account's alert count.
        history_agg = aliased_columns(
            alert_weeks="collect_list(struct(period_start, period_end, alerts))"
        )
        self.watchlist.replace(by_account.agg(*history_agg), version=1)

    def process(self, messages: DataFrame, batch_id: int) -> None:
        matched = lookup(
            positive_amounts(messages),
            self.watchlist.read(),
            ["sender_account"],
            "inner",
        )
        enriched = matched.selectExpr(
            "*",
            "filter(alert_weeks, week -> week.period_end < transaction_date) AS earlier",
        )
        hits = enriched.filter("size(earlier) > 0").selectExpr(
            "message_id",
            *PAYMENT_COLUMNS,
            "aggregate(earlier.alerts, 0L, (total, alerts) -> total + alerts) AS prior_alerts",
            "array_max(earlier.period_start) AS last_alert_week",
        )
        self.hits.add(hits)

    def result(self) -> DataFrame:
        return self.hits.read()
