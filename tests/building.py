"""Test data builders. All accounts, payments and customer records are synthetic."""

import datetime
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysieve.operators.staging import stage_transactions
from paysieve.schema import RAW_COLUMNS

RAW_SCHEMA = ", ".join(f"{column} STRING" for column in RAW_COLUMNS)
MONDAY = datetime.date(2024, 1, 1)


def day(offset: int) -> datetime.date:
    """Return the date ``offset`` days after ``MONDAY``."""
    return MONDAY + datetime.timedelta(days=offset)


def payment(
    sender="A",
    receiver="R",
    amount="100",
    on=0,
    at="12:00:00",
    currency="Old crown",
    label="0",
    **fields,
) -> dict:
    """Build a raw payment record. ``on`` is a day offset from ``MONDAY`` or a raw date string."""
    return {
        "date_raw": str(day(on)) if isinstance(on, int) else on,
        "time_raw": at,
        "sender_account_raw": sender,
        "receiver_account_raw": receiver,
        "amount_raw": amount if amount is None else str(amount),
        "payment_currency_raw": currency,
        "received_currency_raw": currency,
        "sender_bank_location_raw": "Here",
        "receiver_bank_location_raw": "Here",
        "payment_type_raw": "Transfer",
        "is_laundering_raw": label,
        "laundering_type_raw": "Scheme" if label == "1" else "Everyday",
        **fields,
    }


def make_message(message_id: int, raw_payment: dict, delay_hours: float = 0) -> dict:
    """Build a feed message posted ``delay_hours`` after the payment, which must have a valid date and time."""
    event_time = datetime.datetime.fromisoformat(
        f"{raw_payment['date_raw']} {raw_payment['time_raw']}"
    )
    return {
        "message_id": message_id,
        "posted_at": event_time + datetime.timedelta(hours=delay_hours),
        **raw_payment,
    }


def make_arrow_table(rows: Iterable[dict | Sequence], schema: str) -> pyarrow.Table:
    """Build an Arrow table from dicts or tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pyarrow.Table.from_pylist(records, arrow_schema)


def frame(
    spark: SparkSession, rows: Iterable[dict | Sequence], schema: str = RAW_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows, using the raw payment schema by default."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_staged_payments(
    spark: SparkSession, raw_payments: Iterable[dict]
) -> DataFrame:
    """Create a staged DataFrame with typed columns from raw payments."""
    return stage_transactions(frame(spark, raw_payments))


def write_parquet(
    path: Path, rows: Iterable[dict | Sequence], schema: str = RAW_SCHEMA
) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(make_arrow_table(rows, schema), path)


def write_csv(path: Path, raw_payments: Iterable[dict]) -> None:
    """Write payments as a CSV export. Values must not require quoting."""
    header = [column.removesuffix("_raw").capitalize() for column in RAW_COLUMNS]
    lines = [
        header,
        *([row[column] or "" for column in RAW_COLUMNS] for row in raw_payments),
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(",".join(line) + "\n" for line in lines), encoding="utf-8")


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in row order, as scalars for a single column or tuples otherwise."""
    rows = df.select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


# One smurfing pair inside one structuring group, and three unrelated payments, the last without a label.
SCREENED_WEEK = [
    payment("A", "R", 2000, on=0, label="1"),
    payment("A", "R", 2000, on=1, label="1"),
    payment("A", "R", 2000, on=2, label="0"),
    payment("B", "R", 2000, label="1"),
    payment("C", "R", 2000, label="0"),
    payment("D", "E", 50, label="1"),
    payment("F", "G", 50, label="0"),
    payment("H", "I", 50, label=None),
]
