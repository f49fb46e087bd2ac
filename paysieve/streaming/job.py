"""Base classes for the streaming jobs."""

import abc
import functools
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paysieve.session import changed_setting, get_shuffle_partitions
from paysieve.sources.feed import replay_feed, stage_messages
from paysieve.sources.scratch import scratch_scope

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Start jobs one at a time, because startup temporarily overrides a session config.
_START_LOCK = threading.Lock()


class FeedJob(abc.ABC):
    """Base class for streaming jobs that store their checkpoint and all other recovery state under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abc.abstractmethod
    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to a stream of staged messages and configure the sink."""

    @abc.abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self,
        deliveries: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query on a stream of raw deliveries.

        ``every`` is a trigger interval such as ``"1 minute"``; without it, the query processes all available data and
        stops. The number of state ``partitions`` is fixed on first start and defaults to the session's shuffle
        partitions.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stage_messages(deliveries))
        spark = deliveries.sparkSession
        with _START_LOCK, changed_setting(
            spark,
            SHUFFLE_PARTITIONS_KEY,
            str(partitions or get_shuffle_partitions(spark)),
        ):
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def backfill(
        self,
        deliveries: DataFrame,
        period: str = "month",
        partitions: int | None = None,
    ) -> DataFrame:
        """Replay recorded deliveries through the job, batched by posting day, week or month."""
        replay_feed(
            deliveries,
            f"{self.folder}/inbox",
            functools.partial(self.start, partitions=partitions),
            period,
        )
        return self.result()


class MicroBatchJob(FeedJob):
    """A job that merges each micro-batch into stored tables.

    Use this for results that must accept arbitrarily late data. Their state never expires, so it is kept in
    partitioned tables rather than the executors' state stores.
    """

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.process(batch_df, batch_id)

        return messages.writeStream.foreachBatch(process_batch)

    @abc.abstractmethod
    def process(self, messages: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, as Spark replays an interrupted batch on restart."""
