"""A stored history of customer profiles with validity ranges (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.operators import customers
from paysieve.sources.tables import StoredTable


class ProfileHistory:
    """Stores the ``versions`` of each account's profile, and a ``quarantine`` of records with invalid keys.

    A batch only appends its own versions, so its cost does not grow with the history. The effective record for each
    day and its validity range are resolved at read time (merge-on-read).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.versions = StoredTable(spark, f"{folder}/profile_history")
        self.quarantine = StoredTable(spark, f"{folder}/profile_quarantine")

    def merge(self, records: DataFrame) -> None:
        """Upsert a batch of customer records. Batches may arrive out of order and can safely be replayed."""
        self.quarantine.append(customers.invalid_key_records(records))
        self.versions.append(
            customers.profile_versions(customers.clean_records(records))
        )

    def compact(self) -> None:
        """Rewrite both tables without superseded or duplicate records. Read results are unchanged."""
        self.quarantine.replace(self.set_aside())
        self.versions.replace(customers.profile_versions(self.versions.read()))

    def set_aside(self) -> DataFrame:
        """Return the distinct quarantined records."""
        return self.quarantine.read().distinct()

    def read(self) -> DataFrame:
        """Return the profile history, with one row per account and validity range."""
        history = customers.with_validity_ranges(
            customers.profile_versions(self.versions.read())
        )
        return history.select(
            *customers.VERSION_KEY, "valid_to", *customers.PROFILE_FIELDS
        )
