"""Read CSV payment exports, mapping fields to the raw columns using each file's header.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting. Headers vary between exports
and every line must be accounted for, so the files are read as text and parsed with built-in functions.

A *lines* DataFrame has ``line_text`` plus the columns from :func:`_parse_headers`. Tasks do not know a line's number
within its file, so ``like_header`` flags header candidates: lines that match the header text and are located where the
header could be. Exactly one candidate per export is the header; any others are data.
"""

import contextlib
import string
import urllib.parse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import prevent_filter_pushdown, aliased_columns
from paysieve.functions.parsing import matches_pattern
from paysieve.scaling.joins import lookup
from paysieve.schema import RAW_COLUMNS
from paysieve.session import changed_setting
from paysieve.sources import files
from paysieve.sources.scratch import checkpoint

# A field is either double-quoted, with embedded quotes escaped by doubling, or contains no quotes or commas.
FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Retain the original text only for malformed lines.
MALFORMED_LINE_TEXT = "IF(outcome = 'malformed', line_text, NULL)"

# These settings force a scan to use exactly one task per file.
ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": str(2**41),
    "spark.sql.files.openCostInBytes": str(2**41),
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


def _export_name_sql(spark: SparkSession, folder: str) -> str:
    """Build SQL for a line's export name: its path relative to ``folder``, or its ``file_name`` partition value."""

    def url_decode(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    fs, hadoop_path = files.locate(spark, folder)
    prefix_pattern = (
        f"^[^:]+:(//[^/]*)?(/[^/]+){{0,{fs.makeQualified(hadoop_path).depth()}}}/"
    )
    relative_path = url_decode(f"regexp_replace(file_path, '{prefix_pattern}', '')")
    partition_value = url_decode(
        f"regexp_extract({relative_path}, '^file_name=([^/]*)/')"
    )
    return f"coalesce(nullif({partition_value}, ''), {relative_path})"


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )


def _strip_carriage_return(line: str) -> str:
    """Build SQL that strips the trailing carriage return left by a CRLF line ending."""
    return rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def _scan_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True).select(
        "_metadata.file_path",
        "_metadata.file_size",
        *aliased_columns(
            in_first_block="_metadata.file_block_start = 0",
            line_text=_strip_carriage_return("value"),
        ),
    )


def _local_limit(df: DataFrame, max_rows: int) -> DataFrame:
    """Apply only the per-partition ``LocalLimit`` step of ``limit``, which the DataFrame API does not expose."""
    spark = df.sparkSession
    local_limit_plan = df.limit(max_rows)._jdf.logicalPlan().child()
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, local_limit_plan), spark
    )


def _read_leading_lines(
    spark: SparkSession, folder: str, max_lines: int, paths: Sequence[str] = ()
) -> DataFrame:
    """Read the first ``max_lines`` lines of each file under ``folder``, or only of ``paths`` if given.

    Lines are numbered from 0. The result must be evaluated with :func:`_materialize_per_file`.
    """
    return _local_limit(_scan_lines(spark, paths or [folder]), max_lines).select(
        "*",
        *aliased_columns(
            line_no=f"monotonically_increasing_id() % {2**33}",
            file_name=_export_name_sql(spark, folder),
        ),
    )


def _materialize_per_file(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` using one scan task per input file."""
    with contextlib.ExitStack() as stack:
        for name, value in ONE_TASK_PER_FILE.items():
            stack.enter_context(changed_setting(df.sparkSession, name, value))
        return checkpoint(df)


def folder_fingerprint(spark: SparkSession, folder: str) -> str:
    """Return a fingerprint that changes when a file is added, removed or rewritten. Only file metadata is read."""
    listing = _list_files(spark, folder)
    file_count, digest = listing.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"{file_count}-{digest}"


def _split_fields(line: str) -> str:
    """Build SQL that splits a line into fields, preserving quotes. It returns null if the quoting is malformed."""
    is_well_formed = matches_pattern(line, f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+")
    quote_aware_split = f"IF({is_well_formed}, regexp_extract_all(concat({line}, ','), r'({FIELD_PATTERN}),', 1), NULL)"
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ',', -1))"""


def _unquote(field: str) -> str:
    return f"""IF(startswith({field}, '"'), replace(substring({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def _ascii_lower(expr: str) -> str:
    """Build SQL that lowercases ASCII letters only.

    Raw column names are ASCII, and ``lower`` would spend seconds loading Unicode tables on each executor.
    """
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _parse_headers(lines: DataFrame, order_col: str, **extra_aggs: str) -> DataFrame:
    """Parse each export's header, check that it has every raw column exactly once, and record their ``positions``.

    The header is the line with the lowest ``order_col``. Keyword arguments add aggregates over each export's lines.
    """
    first_lines = lines.groupBy("file_name").agg(
        *aliased_columns(
            header=f"min(struct({order_col} AS place, line_text))", **extra_aggs
        )
    )
    header_text = f"regexp_replace(header.line_text, '^{BYTE_ORDER_MARK}', '')"
    field_names = f"transform({_split_fields(header_text)}, field -> {_ascii_lower(_unquote('field'))})"
    headers = first_lines.selectExpr(
        "*",
        f"transform({field_names}, name -> IF(endswith(name, '_raw'), name, concat(name, '_raw'))) AS names",
    )
    required_cols = "array(" + ", ".join(f"'{column}'" for column in RAW_COLUMNS) + ")"
    return headers.select(
        *first_lines.columns,
        *aliased_columns(
            accepted=f"coalesce(forall({required_cols}, raw -> array_size(filter(names, name -> name = raw)) = 1), false)",
            field_count="array_size(names)",
            positions=f"transform({required_cols}, raw -> CAST(array_position(names, raw) - 1 AS INT))",
        ),
    )


def _matches_header(order_col: str) -> str:
    return f"{order_col} = header.place AND line_text = header.line_text"


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of one export, or of all exports under a folder. Only the headers are read eagerly.

    Large files are split across tasks. A ``file_name=<name>`` subfolder is a single export made up of part files
    in name order. As usual in Spark, names that start with ``_`` or ``.`` are ignored.
    """
    part_files_expr = "collect_list(struct(file_path, file_size AS row_count))"
    headers = _parse_headers(
        _read_leading_lines(spark, folder, 1), "file_path", pieces=part_files_expr
    )
    headers_by_path = _materialize_per_file(
        headers.selectExpr("* EXCEPT (pieces)", "inline(pieces)")
    )
    lines = lookup(
        _scan_lines(spark, [folder]),
        headers_by_path,
        ["file_path"],
        "inner",
        key_counts=headers_by_path,
    )
    return lines.select(
        "*",
        *aliased_columns(
            like_header=f"in_first_block AND {_matches_header('file_path')}"
        ),
    )


def read_archived_lines(archive: DataFrame) -> DataFrame:
    """Read export lines from an archive table with ``file_name``, ``line_no`` and ``line_text`` columns."""
    lines = archive.withColumn("line_text", F.expr(_strip_carriage_return("line_text")))
    headers = checkpoint(_parse_headers(lines, "line_no", row_count="count(*)"))
    lines_with_headers = lookup(
        lines, headers, ["file_name"], "inner", key_counts=headers
    )
    return lines_with_headers.select(
        "*", *aliased_columns(like_header=_matches_header("line_no"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each line as data and add its ``outcome``: empty, refused (whole file rejected), malformed or landed.

    For landed lines, the raw columns hold the field values verbatim, with empty fields as nulls.
    """
    outcome_expr = (
        "CASE WHEN line_text = '' THEN 'empty' WHEN NOT accepted THEN 'refused' "
        "WHEN array_size(fields) = field_count THEN 'landed' ELSE 'malformed' END"
    )
    raw_column_exprs = {
        column: f"IF(outcome = 'landed', get(fields, positions[{index}]), NULL)"
        for index, column in enumerate(RAW_COLUMNS)
    }
    parsed_lines = lines.select(
        "*",
        *aliased_columns(
            fields=prevent_filter_pushdown(_split_fields("line_text")),
            outcome=outcome_expr,
            **raw_column_exprs,
        ),
    )
    return parsed_lines.withColumns(
        {column: F.expr(f"nullif({_unquote(column)}, '')") for column in RAW_COLUMNS}
    )


def find_repeated_headers(classified_lines: DataFrame) -> DataFrame:
    """Return ``file_name`` and the raw columns for duplicate header lines, which are ingested as data."""
    header_counts = (
        classified_lines.filter("like_header AND outcome = 'landed'")
        .groupBy("file_name", *RAW_COLUMNS)
        .count()
    )
    return header_counts.selectExpr(
        "*", "explode(array_repeat(0, int(count) - 1))"
    ).select("file_name", *RAW_COLUMNS)


def count_line_outcomes(classified_lines: DataFrame) -> DataFrame:
    """Count ``lines`` per file and outcome, excluding the header. Malformed lines are also grouped by their text."""
    text_cols = aliased_columns(line_text=MALFORMED_LINE_TEXT)
    count_cols = aliased_columns(lines="count(*) - max(int(like_header))")
    return classified_lines.groupBy("file_name", "accepted", "outcome", *text_cols).agg(
        *count_cols
    )


def get_malformed_lines(outcome_counts: DataFrame) -> DataFrame:
    """Return the lines rejected from accepted files, with their occurrence counts."""
    return outcome_counts.filter("outcome = 'malformed' AND lines > 0").select(
        "file_name", "line_text", "lines"
    )


def audit_files(outcome_counts: DataFrame) -> DataFrame:
    """Return total, empty, rejected and landed line counts for each file, excluding the header."""
    conditions = {
        "data_lines": "true",
        "empty_lines": "outcome = 'empty'",
        "rejected_lines": "outcome IN ('refused', 'malformed')",
        "landed_rows": "outcome = 'landed'",
    }
    count_exprs = {
        name: f"sum(IF({condition}, lines, 0))"
        for name, condition in conditions.items()
    }
    return outcome_counts.groupBy("file_name", "accepted").agg(
        *aliased_columns(**count_exprs)
    )


def read_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read payments from all exports in a folder into the twelve raw columns. Each line is parsed only once."""
    lines = read_export_lines(spark, folder)
    data_rows = (
        classify_lines(lines.filter("NOT like_header"))
        .filter("outcome = 'landed'")
        .select(*RAW_COLUMNS)
    )
    return data_rows.union(
        find_repeated_headers(classify_lines(lines.filter("like_header"))).select(
            *RAW_COLUMNS
        )
    )


def preview_csv_exports(
    spark: SparkSession, folder: str, max_rows: int = 10_000
) -> DataFrame:
    """Return the first ``max_rows`` rows that would be ingested from each export, with ``file_name`` and ``row_no``.

    The preview shows an export's structure and is not a random sample. Only the start of each file is read, and a
    file is reread with a higher line limit only if it yields too few valid rows.
    """
    max_lines = max_rows + max_rows // 10 + 2
    lines = _materialize_per_file(_read_leading_lines(spark, folder, max_lines))
    headers = checkpoint(
        _parse_headers(lines.filter("line_no = 0"), "file_path").filter("accepted")
    )
    row_offset_expr = "sum(landed) OVER (PARTITION BY file_name ORDER BY file_path) - landed AS rows_before"
    is_valid_row = "outcome = 'landed' AND (line_no > 0 OR file_path != header.place)"
    while True:
        classified_lines = classify_lines(lines.join(headers, "file_name"))
        part_counts = classified_lines.groupBy("file_name", "file_path").agg(
            *aliased_columns(landed=f"count_if({is_valid_row})", lines="count(*)")
        )
        required_parts = checkpoint(
            part_counts.selectExpr("*", row_offset_expr).filter(
                f"rows_before < {max_rows:d}"
            )
        )
        truncated_parts = required_parts.filter(
            f"lines = {max_lines} AND rows_before + landed < {max_rows:d}"
        )
        paths_to_reread = [row.file_path for row in truncated_parts.collect()]
        if not paths_to_reread:
            break
        max_lines *= 4
        reread_lines = _materialize_per_file(
            _read_leading_lines(
                spark,
                folder,
                max_lines,
                [urllib.parse.unquote(path) for path in paths_to_reread],
            )
        )
        lines = lines.filter(~F.col("file_path").isin(paths_to_reread)).union(
            reread_lines
        )
    numbered_rows = (
        classified_lines.filter(is_valid_row)
        .join(required_parts, ["file_name", "file_path"])
        .selectExpr(
            "file_name",
            "rows_before + row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS row_no",
            *RAW_COLUMNS,
        )
    )
    return numbered_rows.filter(f"row_no <= {max_rows:d}")
