"""Ingest CSV exports into the raw table: precheck the files, load them, and quarantine invalid rows."""

from pyspark.sql import DataFrame, Observation, SparkSession

from paysieve.functions.columns import aliased_columns
from paysieve.jobs.publishing import publish_metrics
from paysieve.operators import profiling, staging
from paysieve.schema import RAW_COLUMNS
from paysieve.session import changed_setting
from paysieve.sources import csv_exports
from paysieve.sources.scratch import checkpoint, scratch_scope
from paysieve.sources.tables import StoredTable, check_row_count, replace_table


@scratch_scope()
def precheck_exports(
    spark: SparkSession, input_folder: str, output: str, rows_per_file: int = 10_000
) -> DataFrame:
    """Profile the first rows of each export, and return null and distinct counts per file and column.

    Column types, a preview, account lengths, amount statistics and category counts are written under ``output``.
    """
    sample_df = checkpoint(
        staging.with_strict_timestamp(
            csv_exports.preview_csv_exports(spark, input_folder, rows_per_file)
        )
    )
    columns = [*RAW_COLUMNS, "transaction_timestamp"]
    payments = staging.stage_transactions(sample_df)
    reports = {
        "types": profiling.schema_overview(sample_df.select(*columns)),
        "preview": profiling.preview(sample_df, ["file_name", "row_no"]),
        "account_lengths": profiling.account_length_counts(sample_df),
        "amounts": profiling.describe_amounts(payments),
        "categories": profiling.category_counts(
            payments, ["is_laundering", "payment_type", "transaction_pattern"]
        ),
    }
    for name, report in reports.items():
        replace_table(report, f"{output}/precheck_{name}")
    column_stats = profiling.compute_value_statistics(
        sample_df, columns, ["file_name"]
    ).selectExpr(
        "file_name",
        "column_name",
        "non_null_count + null_count AS checked_rows",
        "null_count",
        "distinct_values",
    )
    return replace_table(column_stats, f"{output}/precheck_columns")


def _parse_and_partition_lines(
    spark: SparkSession, input_folder: str, output_path: str
) -> tuple[DataFrame, int]:
    """Parse each line once and write the result partitioned by ``kind``. Return the lines and the payment count."""
    lines = csv_exports.classify_lines(
        csv_exports.read_export_lines(spark, input_folder)
    ).selectExpr(
        *RAW_COLUMNS,
        f"struct(file_name, accepted, like_header, outcome, {csv_exports.MALFORMED_LINE_TEXT} AS line_text) AS origin",
        "IF(outcome = 'landed' AND NOT like_header, 'payments', 'other') AS kind",
    )
    observation = Observation()
    # A concurrent writer for each of the two partitions avoids sorting by the partition column.
    with changed_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "4"):
        lines.observe(
            observation, *aliased_columns(payments="count_if(kind = 'payments')")
        ).write.partitionBy("kind").parquet(output_path)
    written_df = spark.read.schema(lines.schema).parquet(output_path)
    return (
        written_df.select(*RAW_COLUMNS, "origin.*", "kind"),
        observation.get["payments"],
    )


def _write_file_audit(lines: DataFrame, path: str) -> int:
    """Write and publish the per-file audit, and return the total number of landed rows."""
    observation = Observation()
    audit = csv_exports.audit_files(csv_exports.count_line_outcomes(lines))
    publish_metrics(
        replace_table(
            audit.observe(
                observation, *aliased_columns(landed="coalesce(sum(landed_rows), 0)")
            ),
            path,
        ),
        "export_audit",
    )
    return observation.get["landed"]


@scratch_scope()
def land_exports(
    spark: SparkSession,
    input_folder: str,
    output: str,
    expected_rows: int | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Overwrite ``raw_transactions`` under ``output`` with the rows from the exports, and return the stored table.

    The exports are read in a single pass whose output becomes the table. ``export_audit`` and ``rejected_lines`` are
    derived from that output and written first, to help diagnose a row count mismatch. A mismatch raises
    ``RowCountError`` and leaves the existing raw table in place.
    """
    raw_table = StoredTable(spark, f"{output}/raw_transactions")
    folder = raw_table.new_folder()
    lines, payment_count = _parse_and_partition_lines(spark, input_folder, folder)
    other_lines = lines.filter("kind = 'other'")
    replace_table(
        csv_exports.get_malformed_lines(csv_exports.count_line_outcomes(other_lines)),
        f"{output}/rejected_lines",
    )
    landed_count = _write_file_audit(lines, f"{output}/export_audit")
    check_row_count(raw_table.path, landed_count, expected_rows)

    repeated_headers = csv_exports.find_repeated_headers(other_lines).select(
        *RAW_COLUMNS
    )
    # Any rows still missing are repeated headers. An empty table also needs a file so readers can infer its schema.
    if payment_count < landed_count or not landed_count:
        repeated_headers.write.parquet(f"{folder}/kind=payments", mode="append")
    raw_table.replace_with_folder(
        f"{folder}/kind=payments", repeated_headers.schema, landed_count, tag
    )
    return raw_table.read()


def quarantine_invalid_payments(raw: DataFrame, output: str) -> DataFrame:
    """Overwrite ``staging_quarantine`` under ``output`` with copies of invalid raw rows; publish counts by reason."""
    quarantine = replace_table(
        staging.find_invalid_payments(raw), f"{output}/staging_quarantine"
    )
    publish_metrics(staging.count_invalid_by_reason(quarantine), "quarantine_reasons")
    return quarantine
