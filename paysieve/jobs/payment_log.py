"""The persistent payment log used by incremental jobs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.columns import aliased_columns
from paysieve.functions.dates import week_start
from paysieve.operators.rules import Rule
from paysieve.operators.staging import week_bucket
from paysieve.scaling.joins import lookup_null_safe, bloom_prefilter
from paysieve.sources.tables import StoredTable


class ChangeScope(NamedTuple):
    """Newly added payments, with the week partitions, groups and existing payments that they can affect."""

    weeks: set[str]
    groups: DataFrame
    earlier: DataFrame
    added: DataFrame

    @property
    def payments(self) -> DataFrame:
        """All payments in the affected groups."""
        return self.earlier.unionByName(self.added)


def common_group_key(rules: Sequence[Rule]) -> dict[str, str]:
    """Return the part of the group key shared by all rules. A payment only affects alerts that match it on this key."""
    first_key = rules[0].group_key
    return {
        column: alias
        for column, alias in first_key.items()
        if all(rule.group_key.get(column) == alias for rule in rules)
    }


class PaymentLog(StoredTable):
    """A table of typed payments, partitioned by week, that deduplicates redelivered messages."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, partition_by=week_start("transaction_date"))

    def unknown(self, messages: DataFrame) -> DataFrame:
        """Return the distinct messages that are not stored yet.

        A duplicate has the same week and id as its original, so only the batch's weeks and id range are scanned. No
        state is kept in memory, and duplicates are detected however late they arrive.
        """
        if not self.version:
            return messages.distinct()
        by_week = messages.groupBy(*aliased_columns(week=self.partition_name))
        id_ranges = by_week.agg(
            *aliased_columns(low="min(message_id)", high="max(message_id)")
        ).collect()
        min_id = min((row.low for row in id_ranges), default=0)
        max_id = max((row.high for row in id_ranges), default=0)
        existing_df = self.read({row.week for row in id_ranges}).filter(
            f"message_id BETWEEN {min_id}L AND {max_id}L"
        )
        return (
            messages.distinct()
            .join(existing_df.select("message_id"), "message_id", "anti")
            .select(*messages.columns)
        )

    def add(self, messages: DataFrame, version: int | None = None) -> None:
        """Append the messages that are not stored yet."""
        self.append(self.unknown(messages), version=version)

    def change_since(self, version: int, rules: Sequence[Rule]) -> ChangeScope:
        """Return the payments added after ``version``, with the weeks, groups and existing payments they affect."""
        group_keys = list(common_group_key(rules))
        weeks = self.partitions(after=version)
        added_df = week_bucket(self.read(after=version))
        groups = added_df.select(*group_keys).distinct()
        if not version:
            return ChangeScope(weeks, groups, added_df.limit(0), added_df)
        # A few late payments can touch many weeks. Apply a Bloom filter so only a small share of rows is shuffled.
        existing_df = bloom_prefilter(
            week_bucket(self.read(weeks, as_of=version)), added_df, group_keys
        )
        return ChangeScope(
            weeks,
            groups,
            lookup_null_safe(existing_df, groups, group_keys, "semi"),
            added_df,
        )
