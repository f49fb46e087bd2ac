"""Helpers for comparing Spark results with DuckDB reference queries."""

import math
import os

import duckdb
from pyspark.sql import DataFrame

from paysieve.plans import catalog

TABLES = (
    "raw_transactions",
    "export_lines",
    "payment_feed",
    "feed_replay",
    "account_profiles",
    "fx_rates",
    "rule_settings",
    "alert_verdicts",
    "documents",
)
STATEMENTS = catalog.load_sql_files()

# DuckDB-to-Spark type name mapping. Types not listed here are simply lowercased.
SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        path = f"{data_dir}/{table}.parquet"
        if os.path.exists(path):
            pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{pattern}')")
    return connection


def run_reference_sql(data_dir: str, sql: str, dependencies: str) -> list[tuple]:
    """Run a DuckDB query that depends on the named library SQL statements and return its rows."""
    standalone_sql = catalog.build_standalone_sql(
        "wanted", {**STATEMENTS, "wanted": f"-- uses: {dependencies}\n{sql}"}
    )
    return database(data_dir).sql(standalone_sql).fetchall()


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    # Normalize decimals so that equal values get the same sort key.
    return sorted(
        (tuple(row) for row in rows),
        key=lambda row: sort_key(tuple(map(_normalize_value, row))),
    )


def _normalize_value(value):
    return f"{value:.9f}" if hasattr(value, "as_tuple") else value


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that ``result`` matches the DuckDB query's schema and rows, and return the row count."""
    expected = database(data_dir).sql(sql)
    types = [
        SPARK_TYPES.get(str(data_type), str(data_type).lower())
        for data_type in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types, strict=True)), (
        result.dtypes,
        expected.description,
    )
    rows = result.collect()
    assert_same_rows(rows, expected.fetchall())
    return len(rows)
