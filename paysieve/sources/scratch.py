"""Intermediate results, kept in the folder that the cluster names in ``spark.checkpoint.dir``.

They are written as Parquet tables. That cuts the lineage, survives the loss of any executor, lets later steps read
only the columns they need, and tells the optimizer their true size.
"""

import contextlib
import contextvars
import tempfile
import uuid
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession

from paysieve.functions.columns import aliased_columns
from paysieve.session import changed_setting
from paysieve.sources import files

# Shuffle files are not read again once a checkpoint is written, so they can be deleted without waiting for GC.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_APP_SCRATCH_FOLDER = f"paysieve-{uuid.uuid4().hex}"
_scoped_checkpoints: contextvars.ContextVar[list["Checkpoint"]] = (
    contextvars.ContextVar("made_in_scope")
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch folder, which is created on demand and deleted on exit."""
    app_folder = f"{get_checkpoint_folder(spark).rstrip('/')}/{_APP_SCRATCH_FOLDER}"
    fs, hadoop_path = files.locate(spark, app_folder)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return f"{app_folder}/{label}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path for a new scratch folder and delete the folder when the context exits."""
    path = new_scratch_path(spark, label)
    try:
        yield path
    finally:
        fs, hadoop_path = files.locate(spark, path)
        fs.delete(hadoop_path, True)


class Checkpoint:
    """A DataFrame that is materialized once and read back from scratch space.

    Keyword arguments define aggregate metrics that are observed during the write and exposed as ``figures``, so an
    iterative algorithm can check for convergence without a second job.
    """

    def __init__(self, df: DataFrame, **metrics: str):
        spark = df.sparkSession
        self._spark = spark
        self._path = new_scratch_path(spark, "checkpoint")
        _scoped_checkpoints.get([]).append(self)
        observation = Observation()
        observed_df = df.observe(
            observation, *aliased_columns(row_count="count(*)", **metrics)
        )
        with changed_setting(spark, SHUFFLE_CLEANUP_KEY, "true"):
            observed_df.write.parquet(self._path, compression="zstd")
        self.figures = observation.get
        self.rows: int = self.figures["row_count"]
        self.frame = spark.read.schema(df.schema).parquet(self._path)

    def release(self) -> None:
        """Delete this checkpoint's files. ``frame`` must not be read afterwards."""
        fs, hadoop_path = files.locate(self._spark, self._path)
        fs.delete(hadoop_path, True)

    def advance(self, df: DataFrame, **metrics: str) -> "Checkpoint":
        """Checkpoint the next iteration's state, then release this checkpoint."""
        next_checkpoint = Checkpoint(df, **metrics)
        self.release()
        return next_checkpoint


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so that it can be reused without recomputation."""
    return Checkpoint(df).frame


@contextlib.contextmanager
def scratch_scope(keep_last: bool = False) -> Iterator[None]:
    """Release checkpoints created inside the context on exit, so that long-running jobs do not leak them.

    With ``keep_last``, the final checkpoint is retained as the result and transferred to the enclosing scope.
    """
    checkpoints: list[Checkpoint] = []
    parent_checkpoints = _scoped_checkpoints.get([])
    token = _scoped_checkpoints.set(checkpoints)
    try:
        yield
        if keep_last and checkpoints:
            parent_checkpoints.append(checkpoints.pop())
    finally:
        _scoped_checkpoints.reset(token)
        for scoped_checkpoint in checkpoints:
            scoped_checkpoint.release()
