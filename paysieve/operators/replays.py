"""Detect feed messages that duplicate a payment already in the history table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import aliased_columns
from paysieve.scaling.joins import lookup_null_safe, union_all
from paysieve.scaling.sizing import bounded_tasks
from paysieve.schema import LABEL_COLUMNS, PAIR_KEY
from paysieve.sources.scratch import checkpoint, scratch_scope

OUTPUT_COLUMNS = (
    "posted_at",
    "transaction_date",
    "transaction_time",
    *PAIR_KEY,
    "amount",
    "payment_currency",
)


def feed_history_overlap(
    history: DataFrame, feeds: Mapping[str, DataFrame]
) -> DataFrame:
    """Return typed feed messages that match a payment in the typed history on all non-label columns.

    Redelivered messages are deduplicated. ``history_copies`` counts matching history rows and ``message_copies``
    counts matching messages across all feeds. Only history rows for dates present in the messages are shuffled.
    """
    join_keys = [column for column in history.columns if column not in LABEL_COLUMNS]
    deliveries = union_all(
        feed.select(
            F.lit(name).alias("source_table"), "message_id", "posted_at", *join_keys
        )
        for name, feed in feeds.items()
    )
    with bounded_tasks(history, deliveries), scratch_scope(keep_last=True):
        messages = checkpoint(deliveries.distinct())
        message_dates = checkpoint(
            messages.selectExpr("transaction_date AS day").distinct()
        )
        filtered_history = history.join(
            message_dates, F.expr("transaction_date <=> day"), "semi"
        )
        match_counts = (
            union_all([filtered_history.select(*join_keys), messages])
            .groupBy(*join_keys)
            .agg(
                *aliased_columns(
                    history_copies="count_if(source_table IS NULL)",
                    message_copies="count(source_table)",
                )
            )
        )
        matched = lookup_null_safe(
            messages,
            match_counts.filter("history_copies > 0 AND message_copies > 0"),
            join_keys,
            "inner",
        )
        result = matched.select(
            "source_table",
            "message_id",
            *OUTPUT_COLUMNS,
            "history_copies",
            "message_copies"
        )
        return checkpoint(result)
