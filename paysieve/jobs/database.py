"""Publish screening results as Parquet tables in a catalog database, for SQL and external tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.columns import sql_literal, aliased_columns
from paysieve.operators import reporting
from paysieve.operators.alerts import detect_alerts
from paysieve.operators.evaluation import evaluate_flag_counts
from paysieve.operators.rules import STANDARD_RULES, Rule
from paysieve.operators.staging import stage_transactions
from paysieve.operators.tallies import screen_and_count
from paysieve.scaling.joins import combine_single_rows, union_all
from paysieve.sources import files
from paysieve.sources.names import get_catalog_location, create_database
from paysieve.sources.scratch import scratch_scope
from paysieve.sources.tables import StoredTable


@scratch_scope()
def load_database(
    raw: DataFrame, database: str, location: str, rules: Sequence[Rule] = STANDARD_RULES
) -> list[str]:
    """Write raw payments and screening results under ``location`` as tables in ``database``, and return their names.

    All five tables are written before any is committed, so a failure during computation leaves the previous load
    intact. Views over the tables pick up the new data without being recreated.
    """
    spark = raw.sparkSession
    pending_tables = {}

    def write_table(name: str, df: DataFrame) -> DataFrame:
        table = StoredTable(spark, f"{location}/{name}")
        folder = table.new_folder()
        df.write.parquet(folder)
        written_df = spark.read.schema(df.schema).parquet(folder)
        pending_tables[f"{database}.{name}"] = (
            table,
            folder,
            written_df,
            written_df.count(),
        )
        return written_df

    payments = write_table(
        "stg_transactions", stage_transactions(write_table("raw_transactions", raw))
    )
    alerts = write_table("alerts", detect_alerts(payments, rules))
    evaluation = write_table(
        "rule_evaluation",
        evaluate_flag_counts(screen_and_count(payments, rules), rules),
    )
    write_table(
        "dashboard_summary",
        reporting.dashboard_summary(evaluation, reporting.alert_counts(alerts)),
    )

    create_database(spark, database, files.qualify_path(spark, location))
    for name, (table, folder, written_df, row_count) in pending_tables.items():
        table.replace_with_folder(folder, written_df.schema, row_count)
        table.publish(name)
    return list(pending_tables)


def inspect_tables(spark: SparkSession, table_names: Sequence[str]) -> DataFrame:
    """Return each catalog table's column, row and null counts, plus ``file_rows`` counted directly from its files."""

    def inspect_table(name: str) -> DataFrame:
        table_df = spark.table(name)
        null_count_expr = " + ".join(
            f"count_if(`{column}` IS NULL)" for column in table_df.columns
        )
        stats_columns = aliased_columns(
            table_name=sql_literal(name.rpartition(".")[2]),
            column_count=str(len(table_df.columns)),
            row_count="count(*)",
            null_values=null_count_expr,
        )
        parquet_df = spark.read.parquet(
            get_catalog_location(spark, name), recursiveFileLookup=True
        )
        return combine_single_rows(
            table_df.select(*stats_columns),
            parquet_df.selectExpr("count(*) AS file_rows"),
        )

    return union_all(map(inspect_table, table_names))
