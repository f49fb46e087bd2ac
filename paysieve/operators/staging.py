"""Parse raw string columns into typed payments and prepare the row-level input for the rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions import parsing
from paysieve.functions.columns import (
    prevent_filter_pushdown,
    sql_literal,
    aliased_columns,
)
from paysieve.functions.dates import week_end, week_start
from paysieve.schema import LABEL_COLUMNS, PAYMENT_COLUMNS, RAW_COLUMNS, TYPED_COLUMNS

TRIM_EXPRESSIONS = {name: parsing.strip(name) for name in RAW_COLUMNS}

# Staged columns, as SQL expressions over the trimmed raw columns.
STAGING_EXPRESSIONS = {
    "transaction_date": parsing.safe_date("date_raw"),
    "transaction_time": parsing.safe_time("time_raw"),
    "transaction_datetime": parsing.combine_datetime(
        "transaction_date", "date_raw", "transaction_time"
    ),
    "sender_account": "sender_account_raw",
    "receiver_account": "receiver_account_raw",
    "amount": parsing.safe_amount("amount_raw"),
    "payment_currency": "payment_currency_raw",
    "received_currency": "received_currency_raw",
    "sender_bank_location": "sender_bank_location_raw",
    "receiver_bank_location": "receiver_bank_location_raw",
    "payment_type": "payment_type_raw",
    "is_laundering": parsing.safe_integer("is_laundering_raw"),
    "transaction_pattern": "laundering_type_raw",
}

# Data quality failures that make a staged payment partly or fully unusable for screening or evaluation.
INVALID_CONDITIONS = {
    "date": "transaction_date IS NULL",
    "time": "transaction_time IS NULL",
    "sender": "coalesce(sender_account, '') = ''",
    "receiver": "coalesce(receiver_account, '') = ''",
    "currency": "coalesce(payment_currency, '') = ''",
    "amount": "amount IS NULL",
    "not_positive": "amount <= 0",
    "label": "is_laundering IS NULL OR is_laundering NOT IN (0, 1)",
}

NULL_COUNTS = {
    f"null_{column}": f"count_if({column} IS NULL)" for column in TYPED_COLUMNS
}


def to_raw_column_name(source_name: str) -> str:
    """Map a source column name to its raw name: ``Amount`` and ``amount_raw`` both map to ``amount_raw``."""
    return source_name.lower().removesuffix("_raw") + "_raw"


def conform_to_raw_schema(source_df: DataFrame) -> DataFrame:
    """Select the twelve payment columns from a source by name and cast them to string."""
    matches = {
        raw_name: [
            column
            for column in source_df.columns
            if to_raw_column_name(column) == raw_name
        ]
        for raw_name in RAW_COLUMNS
    }
    unresolved_columns = [
        raw_name for raw_name, columns in matches.items() if len(columns) != 1
    ]
    if unresolved_columns:
        raise ValueError(
            f"The source must have exactly one column for each of: {', '.join(unresolved_columns)}"
        )
    return source_df.selectExpr(
        *(
            f"CAST(`{columns[0]}` AS STRING) AS {raw_name}"
            for raw_name, columns in matches.items()
        )
    )


def validate_raw_schema(raw_df: DataFrame) -> DataFrame:
    """Check that all twelve raw columns exist as strings and return the DataFrame unchanged."""
    dtypes = dict(raw_df.dtypes)
    invalid_columns = [name for name in RAW_COLUMNS if dtypes.get(name) != "string"]
    if invalid_columns:
        raise ValueError(
            f"These raw columns are missing or not text: {', '.join(invalid_columns)}"
        )
    return raw_df


def stage_transactions(raw_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Trim and parse raw payments. Invalid values become null and no row is dropped.

    ``passthrough_columns`` are kept and placed before the staged columns. A filter on the result, such as an
    account filter, is pushed down and runs before the other columns are parsed.
    """
    trimmed = validate_raw_schema(raw_df).select(
        *passthrough_columns, *aliased_columns(**TRIM_EXPRESSIONS)
    )
    return trimmed.select(*passthrough_columns, *aliased_columns(**STAGING_EXPRESSIONS))


def prevent_reparsing(payments: DataFrame) -> DataFrame:
    """Block filter pushdown on date, time and amount columns so downstream filters do not parse them again."""
    parsed_columns = [
        column
        for column in TYPED_COLUMNS
        if column in payments.columns and column not in LABEL_COLUMNS
    ]
    return payments.withColumns(
        {column: F.expr(prevent_filter_pushdown(column)) for column in parsed_columns}
    )


def staging_null_audit(payments: DataFrame) -> DataFrame:
    """Return one row with the payment count and the null count of each parsed column."""
    return payments.select(
        *aliased_columns(total_transactions="count(*)", **NULL_COUNTS)
    )


def with_strict_timestamp(raw_df: DataFrame) -> DataFrame:
    """Add ``transaction_timestamp``, which is null unless the untrimmed date and time follow the fixed format."""
    return raw_df.select(
        "*",
        *aliased_columns(
            transaction_timestamp=parsing.parse_strict_datetime("date_raw", "time_raw")
        ),
    )


def timestamp_failures(df: DataFrame) -> DataFrame:
    """Return one row with the total row count and the number of rows that failed strict timestamp parsing."""
    return df.select(
        *aliased_columns(
            total_rows="count(*)",
            failed_timestamps="count_if(transaction_timestamp IS NULL)",
        )
    )


def find_invalid_payments(raw_df: DataFrame) -> DataFrame:
    """Return the original raw rows that match any of ``INVALID_CONDITIONS``, with all their failure ``reasons``."""
    staged = stage_transactions(
        raw_df.selectExpr("*", f"struct({', '.join(RAW_COLUMNS)}) AS original"),
        "original",
    )
    reasons = ", ".join(
        f"IF({condition}, {sql_literal(reason)}, NULL)"
        for reason, condition in INVALID_CONDITIONS.items()
    )
    invalid_payments = prevent_reparsing(staged).filter(
        " OR ".join(INVALID_CONDITIONS.values())
    )
    return invalid_payments.selectExpr(
        "original.*", f"split(concat_ws(',', {reasons}), ',') AS reasons"
    )


def count_invalid_by_reason(invalid_payments: DataFrame) -> DataFrame:
    """Count the rows from :func:`find_invalid_payments` per failure reason."""
    return (
        invalid_payments.selectExpr("explode(reasons) AS reason")
        .groupBy("reason")
        .agg(*aliased_columns(transaction_count="count(*)"))
    )


def positive_amounts(payments: DataFrame) -> DataFrame:
    """Keep payments with a positive amount. Zero, negative and null amounts never contribute to an alert."""
    return payments.filter("amount > 0")


def filter_account_transfers(payments: DataFrame) -> DataFrame:
    """Keep positive payments between two different non-null accounts."""
    return positive_amounts(payments).filter("sender_account != receiver_account")


def drop_labels(payments: DataFrame) -> DataFrame:
    """Drop the ground truth label columns."""
    return payments.drop(*LABEL_COLUMNS)


def week_bucket(payments: DataFrame) -> DataFrame:
    """Add the Monday (``period_start``) and the Sunday (``period_end``) of each payment's week."""
    week_start_expr = week_start("transaction_date")
    base_df = payments.drop("period_start", "period_end")
    return base_df.select(
        "*",
        *aliased_columns(
            period_start=week_start_expr, period_end=week_end(week_start_expr)
        ),
    )


def rule_input(payments: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Prepare the input for all rules: positive payments with their calendar week and without labels."""
    return week_bucket(
        positive_amounts(
            prevent_reparsing(
                drop_labels(payments).select(*PAYMENT_COLUMNS, *passthrough_columns)
            )
        )
    )
