"""Streaming jobs that emit final results for a week or day once the feed has advanced past it.

These jobs expect messages in posting order. Each commits its progress as a table tag atomically with the closed
period's rows, so every period is emitted exactly once.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.columns import aliased_columns, explode_rows
from paysieve.functions.dates import week_start
from paysieve.jobs.payment_log import PaymentLog, common_group_key
from paysieve.jobs.rule_binding import bind_to_rules
from paysieve.operators.activity import SUMMARY_MERGE_AGGREGATES, pair_summaries
from paysieve.operators.alerts import detect_alerts
from paysieve.operators.rules import STANDARD_RULES, Rule, case_by_rule
from paysieve.operators.staging import rule_input
from paysieve.scaling.joins import lookup_null_safe
from paysieve.schema import ALERT_KEY, PAIR_KEY, PAYMENT_COLUMNS, WEEK_AND_CURRENCY
from paysieve.sources.scratch import checkpoint
from paysieve.sources.tables import StoredTable
from paysieve.streaming.job import MicroBatchJob

# A Monday-to-Sunday week closes at the start of the following Thursday.
DAYS_FROM_MONDAY_TO_CLOSE = 10


def _get_first_open_day(table: StoredTable) -> datetime.date:
    """Return the first day that has not been closed yet, according to the table's tag."""
    return (
        datetime.date.fromisoformat(table.tag.split()[0])
        if table.version
        else datetime.date.min
    )


class WeekCloseAlerts(MicroBatchJob):
    """Emit each week's alerts once, when the week closes. Undated and late messages go to ``set_aside``."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[Rule] = STANDARD_RULES
    ):
        super().__init__(spark, folder)
        self.rules = bind_to_rules(spark, folder, rules)
        self.in_time = PaymentLog(spark, f"{folder}/payments")
        self.set_aside = PaymentLog(spark, f"{folder}/set_aside")
        self.alerts = StoredTable(
            spark, f"{folder}/alerts", partition_by="period_start"
        )

    def process(self, messages: DataFrame, batch_id: int) -> None:
        cutoff = _get_first_open_day(self.alerts)
        # Weeks starting on or after this date are still open at the message's posting time.
        posting_cutoff = (
            f"date_sub(CAST(posted_at AS DATE), {DAYS_FROM_MONDAY_TO_CLOSE - 1})"
        )
        is_on_time = f"coalesce({week_start('transaction_date')} >= greatest({posting_cutoff}, DATE'{cutoff}'), false)"
        self.in_time.add(
            messages.filter(is_on_time).select("message_id", *PAYMENT_COLUMNS)
        )
        # A late duplicate of an on-time message does not count as late.
        self.set_aside.add(
            self.in_time.unknown(checkpoint(messages.filter(f"NOT {is_on_time}")))
        )

        new_cutoff = max(
            cutoff, messages.selectExpr(f"max({posting_cutoff})").first()[0] or cutoff
        )
        weeks_to_close = {
            week
            for week in self.in_time.partitions()
            if str(cutoff) <= week < str(new_cutoff)
        }
        if weeks_to_close or new_cutoff > cutoff or not self.alerts.version:
            self.alerts.append(
                detect_alerts(self.in_time.read(weeks_to_close), self.rules),
                tag=str(new_cutoff),
            )

    def result(self) -> DataFrame:
        return self.alerts.read()


def compute_alert_notices(
    payments: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return a notice for each day an alert is raised or withdrawn. Payments take effect on their ``notice_date``."""
    daily_summaries = pair_summaries(
        rule_input(payments, "notice_date"), [*WEEK_AND_CURRENCY, "notice_date"]
    )
    pair_window = f"PARTITION BY {', '.join((*PAIR_KEY, *WEEK_AND_CURRENCY))} ORDER BY notice_date"
    pairs_by_rule = daily_summaries.selectExpr(
        "*", f"row_number() OVER ({pair_window}) = 1 AS is_first"
    ).selectExpr(
        "*",
        explode_rows(
            {**rule.alert_accounts, "counterparty": rule.counterparty} for rule in rules
        ),
    )
    increments = pairs_by_rule.groupBy(*ALERT_KEY, "notice_date").agg(
        *aliased_columns(
            newcomers="count_if(is_first AND counterparty IS NOT NULL)",
            **SUMMARY_MERGE_AGGREGATES,
        )
    )
    alert_window = f"PARTITION BY {', '.join(ALERT_KEY)} ORDER BY notice_date"
    merge_aggs = {"counterparties": "sum(newcomers)", **SUMMARY_MERGE_AGGREGATES}
    running_aggs = {
        column: f"{agg} OVER ({alert_window})" for column, agg in merge_aggs.items()
    }
    running_totals = increments.select(
        *ALERT_KEY, "notice_date", *aliased_columns(**running_aggs)
    )
    evaluated = running_totals.selectExpr(
        "*", f"{case_by_rule(rules, Rule.alerts)} AS stands"
    )
    lagged = evaluated.selectExpr(
        "*", f"lag(stands, 1, false) OVER ({alert_window}) AS stood"
    )
    changes = lagged.filter("stands != stood").selectExpr(
        "*", "IF(stands, 'RAISED', 'WITHDRAWN') AS notice_type"
    )
    return changes.select(
        "notice_date", "notice_type", *ALERT_KEY, "transaction_count", "total_amount"
    )


class AlertNotifications(MicroBatchJob):
    """Log the alerts raised and withdrawn each day, closing a day as soon as a message from a later day arrives.

    A message first delivered after its day has closed is assigned to the earliest open day. The output's tag also
    records the payments version up to which all rows belong to closed days, so a batch scans only later versions for
    pending payments.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[Rule] = STANDARD_RULES
    ):
        super().__init__(spark, folder)
        self.rules = bind_to_rules(spark, folder, rules)
        self.payments = PaymentLog(spark, f"{folder}/payments")
        self.notices = StoredTable(spark, f"{folder}/notices")

    def process(self, messages: DataFrame, batch_id: int) -> None:
        notice_date = f"greatest(CAST(posted_at AS DATE), DATE'{_get_first_open_day(self.notices)}') AS notice_date"
        self.payments.add(
            messages.selectExpr("message_id", notice_date, *PAYMENT_COLUMNS)
        )
        self.close_days(including_latest=False)

    def close_days(self, including_latest: bool) -> None:
        """Write notices for the open days. Set ``including_latest`` only when the latest day's data is complete."""
        cutoff = _get_first_open_day(self.notices)
        processed_version = (
            int(self.notices.tag.partition(" ")[2] or 0) if self.notices.version else 0
        )
        pending = self.payments.read(after=processed_version).filter(
            f"notice_date >= DATE'{cutoff}'"
        )
        new_cutoff = (
            pending.selectExpr(
                f"date_add(max(notice_date), {including_latest:d})"
            ).first()[0]
            or cutoff
        )
        if new_cutoff == cutoff and self.notices.version:
            return
        join_key = list(common_group_key(self.rules))
        week_payments = rule_input(
            self.payments.read(self.payments.partitions_of(pending)), "notice_date"
        )
        affected = lookup_null_safe(
            week_payments,
            rule_input(pending).select(*join_key).distinct(),
            join_key,
            "semi",
        )
        notices = compute_alert_notices(
            affected.filter(f"notice_date < DATE'{new_cutoff}'"), self.rules
        )
        # Only the latest batch can contain a day that stays open; otherwise these days would already be closed.
        tag = f"{new_cutoff} {self.payments.version - 1}"
        self.notices.append(notices.filter(f"notice_date >= DATE'{cutoff}'"), tag=tag)

    def backfill(
        self,
        deliveries: DataFrame,
        period: str = "month",
        partitions: int | None = None,
    ) -> DataFrame:
        """Replay recorded deliveries through the job and close the last day, which is assumed to be complete."""
        super().backfill(deliveries, period, partitions)
        self.close_days(including_latest=True)
        return self.result()

    def result(self) -> DataFrame:
        return self.notices.read()
