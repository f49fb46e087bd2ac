"""Helpers for building columns from SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, e.g. ``groups.agg(*aliased_columns(total="sum(amount)"))``."""
    return [F.expr(f"{expr} AS {name}") for name, expr in expressions.items()]


def select_list(expressions: Mapping[str, str]) -> str:
    """Build a SELECT list of aliased expressions, the SQL equivalent of :func:`aliased_columns`."""
    return ", ".join(f"{expr} AS {name}" for name, expr in expressions.items())


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def all_not_null(*columns: str) -> str:
    """Return a predicate that is true if none of the columns is null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def prevent_filter_pushdown(expr: str) -> str:
    """Wrap an expensive expression so the optimizer does not inline it into every filter on its column.

    Filters are only pushed through deterministic projections. The added condition is always true, but Spark treats it
    as nondeterministic.
    """
    return f"IF(spark_partition_id() >= 0, {expr}, NULL)"


def explode_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build a SQL generator that explodes every input row into several, each given as ``{column: expression}``."""
    structs = (
        ", ".join(f"'{name}', {expr}" for name, expr in row.items()) for row in rows
    )
    return (
        "inline(array("
        + ", ".join(f"named_struct({fields})" for fields in structs)
        + "))"
    )
