"""Incrementally maintained alerts that match a full recomputation as new and late payments arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.columns import aliased_columns
from paysieve.jobs.payment_log import PaymentLog, common_group_key
from paysieve.jobs.rule_binding import bind_to_rules
from paysieve.operators.alerts import detect_alerts
from paysieve.operators.rules import STANDARD_RULES, Rule
from paysieve.scaling.joins import lookup_null_safe, union_all
from paysieve.scaling.sizing import bounded_tasks
from paysieve.schema import ALERT_KEY, PAYMENT_COLUMNS
from paysieve.sources import files
from paysieve.sources.tables import StoredTable


class AlertStore:
    """Stores unlabelled ``payments`` and their ``alerts`` under one folder, both partitioned by week.

    The alerts table carries the version of the payments it was computed from. If a job is interrupted between the two
    writes, the next call detects the version mismatch and brings the alerts up to date.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[Rule] = STANDARD_RULES
    ):
        self.rules = bind_to_rules(spark, folder, rules)
        self.payments = PaymentLog(spark, f"{folder}/payments")
        self.alerts = StoredTable(
            spark, f"{folder}/alerts", partition_by="period_start"
        )

    def load_history(self, payments: DataFrame) -> None:
        """Initialize the store from staged payments without message ids. An initialized store is not reloaded."""
        history = payments.selectExpr(
            "CAST(NULL AS BIGINT) AS message_id", *PAYMENT_COLUMNS
        )
        with bounded_tasks(history):
            self.payments.append(history, version=1)
        self._merge_alerts()

    def take_over(self, source_folder: str) -> DataFrame:
        """Import the payments of the stopped store in ``source_folder``, and return :func:`diff_alerts` against it.

        Use this to migrate a store to different rules. The source is only read, so rollback remains possible. Message
        ids are preserved, so a stream can safely redeliver them. An interrupted migration can be retried. Raises
        ``ValueError`` if this store was initialized in any other way, or from an older version of the source.
        """
        spark = self.payments.spark
        source_log = PaymentLog(spark, f"{source_folder}/payments")
        source_tag = f"{files.qualify_path(spark, source_folder)} at version {source_log.version}"
        if self.payments.version and self.payments.tag != source_tag:
            raise ValueError(
                f"{self.payments.path} already holds other payments than those of {source_tag}"
            )
        self.payments.append(source_log.read(), version=1, tag=source_tag)
        self._merge_alerts()
        return diff_alerts(
            StoredTable(spark, f"{source_folder}/alerts").read(), self.alerts.read()
        )

    def history_alerts(self) -> DataFrame:
        """Return the alerts as of the initial load."""
        return self.alerts.read(as_of=1)

    def apply(self, messages: DataFrame) -> None:
        """Ingest a batch of staged messages. Alerts are added, updated and withdrawn in the affected weeks only."""
        self.payments.add(messages.select("message_id", *PAYMENT_COLUMNS))
        self._merge_alerts()

    def _merge_alerts(self) -> None:
        alerts_version = self.alerts.version
        payments_version = self.payments.version
        if alerts_version == payments_version:
            return
        change = self.payments.change_since(alerts_version, self.rules)
        merged_alerts = detect_alerts(change.payments, self.rules)
        if alerts_version:
            join_keys = list(common_group_key(self.rules).values())
            unaffected_alerts = lookup_null_safe(
                self.alerts.read(change.weeks),
                change.groups.toDF(*join_keys),
                join_keys,
                "anti",
            )
            merged_alerts = merged_alerts.unionByName(unaffected_alerts)
        with bounded_tasks(change.added):
            self.alerts.replace(merged_alerts, change.weeks, version=payments_version)


def diff_alerts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two alert tables, marking each alert added, withdrawn, changed or unchanged. Matching is null-safe."""
    combined_alerts = union_all(
        alerts.selectExpr(*ALERT_KEY, f"struct(*) AS {side}")
        for side, alerts in {"old": old, "new": new}.items()
    )
    change_type = (
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'withdrawn' "
        "WHEN old = new THEN 'unchanged' ELSE 'changed' END"
    )
    metric_exprs = {
        f"{side}_{column}": f"{side}.{column}"
        for column in ("transaction_count", "total_amount")
        for side in ("old", "new")
    }
    alert_pairs = combined_alerts.groupBy(*ALERT_KEY).agg(
        *aliased_columns(old="max(old)", new="max(new)")
    )
    return alert_pairs.select(
        *ALERT_KEY, *aliased_columns(change_type=change_type, **metric_exprs)
    )
