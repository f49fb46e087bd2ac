"""End-to-end screening pipeline that reads CSV exports and writes alert, evaluation and summary tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from paysieve.jobs.landing import land_exports
from paysieve.jobs.publishing import (
    logger,
    publish,
    publish_rule_alerts,
    publish_metrics,
)
from paysieve.operators import reporting
from paysieve.operators.alerts import detect_alerts
from paysieve.operators.evaluation import evaluate_flag_counts
from paysieve.operators.profiling import count_duplicates
from paysieve.operators.rules import STANDARD_RULES, Rule
from paysieve.operators.staging import stage_transactions, staging_null_audit
from paysieve.operators.tallies import screen_and_count
from paysieve.scaling.joins import combine_single_rows
from paysieve.sources.csv_exports import folder_fingerprint
from paysieve.sources.scratch import scratch_scope
from paysieve.sources.tables import StoredTable, check_row_count


@scratch_scope()
def run_monitoring(
    spark: SparkSession,
    input_folder: str,
    output: str,
    rules: Sequence[Rule] = STANDARD_RULES,
    expected_rows: int | None = None,
) -> DataFrame:
    """Land, stage, screen and evaluate the exports in ``input_folder``, and return the summary report.

    Each stage writes one table under ``output``, tagged with a fingerprint of its input files and rules, and publishes
    it as ``latest_<name>``. A stage is skipped if its table already has a matching tag, so a restart resumes where
    the last run stopped, and changing thresholds does not reload the files.

    Raises ``RowCountError`` if the landed count differs from ``expected_rows``, or if a later stage drops or duplicates
    payments. Nulls and duplicates in the input are recorded in ``staging_audit`` and do not fail the run.
    """
    input_tag = folder_fingerprint(spark, input_folder)
    rules_tag = f"{input_tag} {tuple(rules)!r}"

    def run_stage(
        name: str,
        tag: str,
        build: Callable[[], DataFrame],
        expected_count: int | None = None,
    ) -> DataFrame:
        table = StoredTable(spark, f"{output}/{name}")
        if table.tag == tag:
            logger.info("%s is up to date", name)
        else:
            table.replace(build(), tag=tag, expected_rows=expected_count)
        return publish(table.read(), name)

    raw_table = StoredTable(spark, f"{output}/raw_transactions")
    if raw_table.tag != input_tag:
        land_exports(spark, input_folder, output, expected_rows, input_tag)
    landed_count = raw_table.rows_written
    check_row_count("raw_transactions", landed_count, expected_rows)

    payments = run_stage(
        "stg_transactions",
        input_tag,
        lambda: stage_transactions(raw_table.read()),
        landed_count,
    )
    publish_metrics(
        run_stage("staging_audit", input_tag, lambda: _audit_payments(payments)),
        "staging_audit",
    )

    alerts = run_stage("alerts", rules_tag, lambda: detect_alerts(payments, rules))
    alert_counts = run_stage(
        "alert_counts", rules_tag, lambda: reporting.alert_counts(alerts)
    )
    for rule in rules:
        publish_rule_alerts(alerts, rule)

    evaluation = run_stage(
        "rule_evaluation",
        rules_tag,
        lambda: evaluate_flag_counts(screen_and_count(payments, rules), rules),
    )
    check_row_count(
        "rule_evaluation",
        evaluation.selectExpr("max(total_transactions)").first()[0] or 0,
        landed_count,
    )

    summary = run_stage(
        "dashboard_summary",
        rules_tag,
        lambda: reporting.dashboard_summary(evaluation, alert_counts),
    )
    return reporting.format_summary_report(summary, rules)


def _audit_payments(payments: DataFrame) -> DataFrame:
    return combine_single_rows(staging_null_audit(payments), count_duplicates(payments))
