"""Incrementally maintained alerts and dashboard summary that match a batch run over all messages received."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.columns import aliased_columns
from paysieve.jobs.alert_store import AlertStore
from paysieve.jobs.payment_log import PaymentLog
from paysieve.jobs.rule_binding import bind_to_rules
from paysieve.operators.evaluation import CONFUSION_MATRIX_AGGS, with_metrics
from paysieve.operators.reporting import SUMMARY_COLUMNS, compute_summary_counts
from paysieve.operators.rules import STANDARD_RULES, Rule
from paysieve.operators.tallies import screen_and_count
from paysieve.scaling.joins import union_all
from paysieve.schema import ALL_RULES, PAYMENT_COLUMNS
from paysieve.sources.tables import StoredTable
from paysieve.streaming.job import MicroBatchJob


class LiveAlerts(MicroBatchJob):
    """Incrementally update the alert table. An alert is withdrawn if a later payment breaches a rule's upper bound."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[Rule] = STANDARD_RULES
    ):
        super().__init__(spark, folder)
        self.store = AlertStore(spark, folder, rules)

    def process(self, messages: DataFrame, batch_id: int) -> None:
        self.store.apply(messages)

    def result(self) -> DataFrame:
        return self.store.alerts.read()


class LiveSummary(MicroBatchJob):
    """Incrementally update the dashboard summary.

    Counts are additive across weekly groups, so each batch subtracts the previous counts of the affected groups and
    adds their new counts. Other groups are not recomputed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[Rule] = STANDARD_RULES
    ):
        super().__init__(spark, folder)
        self.rules = bind_to_rules(spark, folder, rules)
        self.payments = PaymentLog(spark, f"{folder}/payments")
        self.summary = StoredTable(spark, f"{folder}/dashboard_summary")

    def process(self, messages: DataFrame, batch_id: int) -> None:
        self.payments.add(
            messages.select("message_id", *PAYMENT_COLUMNS, "is_laundering")
        )
        processed_version = self.summary.version
        change = self.payments.change_since(processed_version, self.rules)
        signed_counts = [self._counts(change.payments, sign=1)]
        if processed_version:
            signed_counts += [
                self._counts(change.earlier, sign=-1),
                self.summary.read().selectExpr("*", "1 AS sign"),
            ]
        sums = {
            column: f"sum(sign * {column})"
            for column in ("total_alerts", *CONFUSION_MATRIX_AGGS)
        }
        counts = (
            union_all(signed_counts)
            .groupBy("rule_name")
            .agg(*aliased_columns(**sums))
            .filter("total_transactions > 0")
        )
        total_alerts = (
            f"IF(rule_name = '{ALL_RULES}', total_alerts, nullif(total_alerts, 0))"
        )
        summary = with_metrics(counts).select(
            *aliased_columns(**{**SUMMARY_COLUMNS, "total_alerts": total_alerts})
        )
        self.summary.replace(summary, version=self.payments.version)

    def _counts(self, payments: DataFrame, sign: int) -> DataFrame:
        return compute_summary_counts(
            screen_and_count(payments, self.rules), self.rules
        ).selectExpr("*", f"{sign} AS sign")

    def result(self) -> DataFrame:
        return self.summary.read()
