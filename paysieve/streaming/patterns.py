"""Event-time detection of short-lived patterns between two accounts, with state bounded by a watermark.

These jobs expect messages in posting order and only use payments posted close to their transaction time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from paysieve.functions.columns import all_not_null, aliased_columns
from paysieve.functions.dates import epoch_hours, epoch_micros
from paysieve.functions.exact import is_most_of
from paysieve.operators.staging import positive_amounts
from paysieve.schema import PAIR_KEY
from paysieve.sources.scratch import Checkpoint
from paysieve.sources.tables import StoredTable
from paysieve.streaming.job import FeedJob, MicroBatchJob

MAX_POSTING_DELAY_HOURS = 72
PAIR_CURRENCY_KEY = (*PAIR_KEY, "payment_currency")

# Aggregations that merge several runs of payments into one.
RUN_MERGE_AGGS = {
    "burst_start": "min(burst_start)",
    "burst_end": "max(burst_end)",
    "transaction_count": "sum(transaction_count)",
    "total_amount": "sum(total_amount)",
}


def filter_on_time_payments(messages: DataFrame) -> DataFrame:
    """Return deduplicated positive payments posted within ``MAX_POSTING_DELAY_HOURS`` of their transaction time.

    Adds a watermarked ``event_time`` column.
    """
    tolerance = f"INTERVAL {MAX_POSTING_DELAY_HOURS} HOURS"
    on_time = positive_amounts(messages).filter(
        f"{all_not_null(*PAIR_CURRENCY_KEY)} AND transaction_datetime BETWEEN posted_at - {tolerance} AND posted_at + {tolerance}"
    )
    event_time = (
        f"timestamp_micros({epoch_micros('transaction_datetime')}) AS event_time"
    )
    events = on_time.selectExpr(
        "message_id", *PAIR_CURRENCY_KEY, "transaction_datetime", "amount", event_time
    )
    # Allow twice the tolerance: one payment can be posted maximally early and the next maximally late.
    watermarked = events.withWatermark(
        "event_time", f"{2 * MAX_POSTING_DELAY_HOURS + 1} hours"
    )
    return watermarked.dropDuplicates(["message_id", "event_time"])


class QuickReturns(FeedJob):
    """Detect payments that are quickly returned to the sender nearly in full, using a stream-stream self-join."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_hours: int = 48,
        min_percent: int = 90,
    ):
        super().__init__(spark, folder)
        self.max_hours = max_hours
        self.min_percent = min_percent
        self.path = f"{folder}/quick_returns"

    def pairs(self, messages: DataFrame) -> DataFrame:
        """Join each payment to its returns, bucketing by time and amount to reduce skew from hot account pairs."""

        def time_bucket(offset_hours: int = 0) -> str:
            return f"({epoch_hours('transaction_datetime')} + {offset_hours}) DIV {2 * self.max_hours:d}"

        def amount_bucket(percent: float = 100) -> str:
            return f"floor(4 * ln(double(amount) * {percent}D))"

        def prefixed_columns(prefix: str) -> list[str]:
            columns = {
                "message_id": "message_id",
                "datetime": "transaction_datetime",
                "amount": "amount",
            }
            return [
                f"{column} AS {prefix}_{name}"
                for name, column in {**columns, "time": "event_time"}.items()
            ]

        payments = filter_on_time_payments(
            messages.filter("sender_account != receiver_account")
        )
        outbound = (
            payments.selectExpr(
                "*",
                f"explode(sequence({time_bucket()}, {time_bucket(self.max_hours)})) AS slot",
            )
            .selectExpr(
                "*",
                f"explode(sequence({amount_bucket(self.min_percent * 0.999)}, {amount_bucket()})) AS band",
            )
            .selectExpr(*PAIR_CURRENCY_KEY, "slot", "band", *prefixed_columns("first"))
        )
        reversed_key = {
            "sender_account": "receiver_account",
            "receiver_account": "sender_account",
            "payment_currency": "payment_currency",
            "slot": time_bucket(),
            "band": amount_bucket(),
        }
        return_key = (f"{sql} AS return_{key}" for key, sql in reversed_key.items())
        returns = payments.selectExpr(*return_key, *prefixed_columns("return"))
        conditions = [
            *(f"{key} = return_{key}" for key in reversed_key),
            "return_time > first_time",
            f"return_datetime <= first_datetime + INTERVAL {self.max_hours:d} HOURS",
            # This bound enables state eviction. It has a day of slack, as Spark adds intervals in the session time zone.
            f"return_time <= first_time + INTERVAL {self.max_hours + 24:d} HOURS",
            is_most_of("return_amount", "first_amount", self.min_percent),
        ]
        return outbound.join(returns, F.expr(" AND ".join(conditions))).select(
            "first_message_id",
            "return_message_id",
            *PAIR_CURRENCY_KEY,
            "first_datetime",
            "return_datetime",
            "first_amount",
            "return_amount",
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            self.pairs(messages).writeStream.format("parquet").option("path", self.path)
        )

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.path)


def merge_runs(runs: DataFrame, max_gap_minutes: int) -> DataFrame:
    """Merge runs for the same account pair and currency that overlap or are at most ``max_gap_minutes`` apart.

    Runs that start in the same gap-sized time bucket always merge, so they are pre-aggregated. The window then
    processes one row per bucket, even for hot pairs.
    """
    time_bucket = (
        f"floor({epoch_micros('burst_start')} / {60_000_000 * max_gap_minutes}BD)"
    )
    buckets = runs.groupBy(*PAIR_CURRENCY_KEY, *aliased_columns(slot=time_bucket)).agg(
        *aliased_columns(**RUN_MERGE_AGGS)
    )
    pair_window = f"PARTITION BY {', '.join(PAIR_CURRENCY_KEY)} ORDER BY slot"
    prev_end = f"max(burst_end) OVER ({pair_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = buckets.selectExpr(
        "*",
        f"burst_start <= {prev_end} + INTERVAL {max_gap_minutes:d} MINUTES AS continues",
    )
    numbered = flagged.selectExpr(
        "*", f"sum(IF(continues, 0, 1)) OVER ({pair_window}) AS run_no"
    )
    return (
        numbered.groupBy(*PAIR_CURRENCY_KEY, "run_no")
        .agg(*aliased_columns(**RUN_MERGE_AGGS))
        .drop("run_no")
    )


class PaymentBursts(MicroBatchJob):
    """Detect bursts of payments between a pair of accounts.

    Open runs are also stored and overwritten by each batch, so a burst is visible as soon as it reaches
    ``min_payments``. A session window would not emit it until the watermark passed, six days later.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_payments: int = 5,
        max_gap_minutes: int = 30,
    ):
        super().__init__(spark, folder)
        self.is_burst = f"transaction_count >= {min_payments:d}"
        self.max_gap_minutes = max_gap_minutes
        self.runs = StoredTable(spark, f"{folder}/bursts", partition_by="is_open")

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return super().writer(filter_on_time_payments(messages))

    def process(self, messages: DataFrame, batch_id: int) -> None:
        single_payment_runs = messages.select(
            *PAIR_CURRENCY_KEY,
            *aliased_columns(
                burst_start="transaction_datetime",
                burst_end="transaction_datetime",
                transaction_count="1L",
                total_amount="amount",
            ),
        )
        batch = Checkpoint(
            single_payment_runs, newest=f"coalesce(max({epoch_hours('burst_end')}), 0)"
        )
        runs = batch.frame
        if self.runs.version:
            if not batch.rows:
                return
            runs = self.runs.read({"true"}).drop("is_open").unionByName(runs)
        watermark_hour = batch.figures["newest"] - 2 * MAX_POSTING_DELAY_HOURS
        expiry_hour = epoch_hours(
            f"burst_end + INTERVAL {self.max_gap_minutes:d} MINUTES"
        )
        is_open = f"{expiry_hour} >= {watermark_hour} AS is_open"
        merged = merge_runs(runs, self.max_gap_minutes).selectExpr("*", is_open)
        self.runs.replace(
            merged.filter(f"is_open OR {self.is_burst}"), {"true"}, version=batch_id + 1
        )

    def result(self) -> DataFrame:
        return self.runs.read().filter(self.is_burst).drop("is_open")
