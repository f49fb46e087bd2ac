"""Read the payment message feed as a file stream, or replay it from recorded deliveries."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paysieve.operators.staging import prevent_reparsing, stage_transactions
from paysieve.schema import FEED_SCHEMA
from paysieve.sources import files
from paysieve.sources.scratch import new_scratch_path


def read_feed(
    spark: SparkSession, input_folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream message deliveries from the Parquet files that arrive in a folder or its subfolders."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    ).parquet(input_folder)


def stage_messages(deliveries: DataFrame) -> DataFrame:
    """Parse each delivery's payment into typed columns, keeping its ``message_id`` and ``posted_at``."""
    return prevent_reparsing(stage_transactions(deliveries, "message_id", "posted_at"))


def _write_period_partitions(
    df: DataFrame, timestamp_col: str, period: str
) -> list[str]:
    """Write ``df`` partitioned by day, week, month or year in one pass. Return the partition paths, oldest first."""
    spark = df.sparkSession
    date_expr = f"CAST({timestamp_col} AS DATE)"
    period_start = date_expr if period == "day" else f"trunc({date_expr}, '{period}')"
    folder = new_scratch_path(spark, "periods")
    df.selectExpr("*", f"{period_start} AS period").write.partitionBy("period").parquet(
        folder
    )
    partition_paths = [
        f"{folder}/{name}"
        for name in files.list_names(spark, folder)
        if name.startswith("period=")
    ]
    if not partition_paths:
        # Write one empty batch so that the job can still create its tables.
        partition_paths = [f"{folder}/period=none"]
        df.write.parquet(partition_paths[0])
    return partition_paths


def iter_calendar_batches(
    df: DataFrame, timestamp_col: str, period: str
) -> Iterator[DataFrame]:
    """Yield one batch per day, week, month or year of ``timestamp_col``, in chronological order."""
    for partition_path in _write_period_partitions(df, timestamp_col, period):
        yield df.sparkSession.read.schema(df.schema).parquet(partition_path)


def replay_feed(
    deliveries: DataFrame,
    input_folder: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    period: str,
) -> None:
    """Backfill a streaming job from recorded deliveries, in posting order and one period at a time.

    ``start_query`` must start a query that stops once all available files are processed. Periods already in
    ``input_folder`` are not added again, so an interrupted replay can be rerun with the same deliveries and period.
    """
    spark = deliveries.sparkSession
    files.make_folder(spark, input_folder)
    for partition_path in _write_period_partitions(deliveries, "posted_at", period):
        target = f"{input_folder}/{partition_path.rsplit('/', 1)[1]}"
        if not files.exists(spark, target):
            files.move(spark, partition_path, target)
        start_query(read_feed(spark, input_folder)).awaitTermination()
