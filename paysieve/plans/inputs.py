"""Loaders for the tables in a data directory and for intermediate results shared by many queries."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paysieve.operators.alerts import detect_alerts
from paysieve.operators.rules import STANDARD_RULES, Rule
from paysieve.operators.staging import prevent_reparsing, stage_transactions
from paysieve.operators.tallies import screen_and_flag, screen_and_count
from paysieve.scaling.sizing import read_with_bounded_splits, bounded_tasks
from paysieve.sources.scratch import checkpoint, new_scratch_path
from paysieve.sources.tables import read_table

# Default train/test split: models and thresholds are fitted on data before this Monday and evaluated on the rest.
HOLDOUT_START = datetime.date(2025, 2, 24)


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw payments, in which every column is a string."""
    return read_table(spark, data_dir, "raw_transactions")


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged payments: the raw payments cast to typed columns."""
    return prevent_reparsing(stage_transactions(raw(spark, data_dir)))


def read_payments_in_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged payments in small input splits to bound the task size of a lazily evaluated join."""
    return prevent_reparsing(
        stage_transactions(read_with_bounded_splits(spark, raw, data_dir))
    )


def load_payments_and_alerts(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = STANDARD_RULES
) -> tuple[DataFrame, DataFrame]:
    """Return the staged payments and their alerts. Alerts are checkpointed, which also makes their size known."""
    staged = read_payments_in_splits(spark, data_dir)
    with bounded_tasks(staged):
        return staged, checkpoint(detect_alerts(staged, rules))


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checkpointed alerts for the standard rules."""
    return load_payments_and_alerts(spark, data_dir)[1]


def load_flagged_payments(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[Rule] = STANDARD_RULES,
    wanted: str = "true",
) -> DataFrame:
    """Return the staged payments matching the SQL predicate ``wanted``, with an alert flag for each rule."""
    return screen_and_flag(read_payments_in_splits(spark, data_dir), rules, wanted)


def load_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by label and standard rule flags in a single scan."""
    return screen_and_count(payments(spark, data_dir))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a scratch folder that exists for the lifetime of the application."""
    return output or new_scratch_path(spark, "output")
