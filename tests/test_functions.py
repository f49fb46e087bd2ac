"""Tests for column expressions, using handwritten cases and exact Python arithmetic as references."""

import datetime
import decimal
import math
from decimal import Decimal

import pytest
from hypothesis import settings, strategies

from paysieve.functions import dates, parsing
from paysieve.functions.columns import sql_literal
from tests.building import frame

# These inputs are synthetic, and many are intentionally malformed.
CONVERSIONS = {
    parsing.strip: {
        "007": "007",
        " \t a b\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}\n": "a b",
        "\x85écu\N{LINE SEPARATOR}": "écu",
        "à": "à",
        "\x1fa\N{ZERO WIDTH SPACE}": "\x1fa\N{ZERO WIDTH SPACE}",
        "  ": "",
        "": "",
        None: None,
    },
    parsing.safe_date: {
        "2023-01-05": datetime.date(2023, 1, 5),
        "2023-1-5": datetime.date(2023, 1, 5),
        "2024-02-29": datetime.date(2024, 2, 29),
        "0001-01-01": datetime.date(1, 1, 1),
        "1582-10-10": datetime.date(1582, 10, 10),
        **dict.fromkeys(
            [
                "2023",
                "2023-01",
                "2023-02-30",
                "0000-01-01",
                "+2023-01-05",
                "12023-01-05",
                "",
                None,
            ]
        ),
        **dict.fromkeys(
            [
                "2023-01-05 junk",
                "2023-01-05T00:00:00",
                "2023-01-05\n",
                "05/01/2023",
                "２０２３-01-05",
            ]
        ),
    },
    parsing.safe_time: {
        "23:59:59": "23:59:59",
        "9:5:3": "09:05:03",
        "10:00:00.5": "10:00:00.500000",
        "10:00:00.000": "10:00:00",
        "0:0:0.000001": "00:00:00.000001",
        **dict.fromkeys(
            [
                "24:00:00",
                "10:60:00",
                "10:00:60",
                "10",
                "10:00",
                "10:00:00+03:00",
                "10:00:00.",
                "",
                None,
            ]
        ),
        **dict.fromkeys(["10:00:00.1234567", "010:00:00"]),
    },
    parsing.safe_amount: {
        "12.34": Decimal("12.34"),
        "-5": Decimal(-5),
        "+.5": Decimal("0.5"),
        "5.": Decimal(5),
        "1e3": Decimal(1000),
        "5.E-1": Decimal("0.5"),
        "0.0000000005": Decimal("0.000000001"),
        "-5e-10": Decimal("-0.000000001"),
        "0.0000000004" + "9" * 60: Decimal(0),
        "0" * 50 + "1": Decimal(1),
        "9" * 29: Decimal("9" * 29),
        "0e99": Decimal(0),
        "1e-999999999": Decimal(0),
        **dict.fromkeys(
            ["1,000", "NaN", "Infinity", "n/a", ".", "e3", "1e", "1d", "٣", "", None]
        ),
        **dict.fromkeys(
            [
                "1" + "0" * 29,
                "9" * 29 + ".9999999995",
                "1e29",
                "1e999999999",
                "1e99999999999",
            ]
        ),
    },
    parsing.safe_integer: {
        "0": 0,
        "01": 1,
        "+1": 1,
        "-1": -1,
        str(-(2**63)): -(2**63),
        **dict.fromkeys(["1.0", "yes", "1L", str(2**63), "", None]),
    },
}

AMOUNTS = strategies.one_of(
    strategies.integers(-(10**14), 10**14), strategies.integers(-(10**34), 10**34)
).map(lambda unscaled: Decimal(f"{unscaled}e-9"))
RATES = strategies.integers(1, 10**12 - 1).map(
    lambda unscaled: Decimal(f"{unscaled}e-6")
)
property_test_settings = settings(
    max_examples=3, deadline=None, database=None, derandomize=True
)


def batches_of(*fields):
    return strategies.lists(strategies.tuples(*fields), min_size=60, max_size=100)


def evaluate_expression(spark, rows, schema: str, sql: str) -> list:
    return [
        row[0]
        for row in frame(spark, rows, schema).coalesce(1).selectExpr(sql).collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("convert", CONVERSIONS)
def test_parsing_requires_full_string_match(spark, setting, convert, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    cases = CONVERSIONS[convert]
    results = evaluate_expression(
        spark, [(text,) for text in cases], "text STRING", convert("text")
    )
    assert dict(zip(cases, results, strict=True)) == cases


def test_strict_datetime_rejects_whitespace_and_fractional_seconds_and_ignores_dst(
    spark,
):
    rows = [
        ("2025-3-30", "2:30:0"),
        (" 2025-03-30", "02:30:00"),
        ("2025-03-30", "02:30:00.0"),
        ("2025-03-30", "02:30:00\n"),
    ]
    results = evaluate_expression(
        spark, rows, "d STRING, t STRING", parsing.parse_strict_datetime("d", "t")
    )
    assert results == [datetime.datetime(2025, 3, 30, 2, 30), None, None, None]


def test_hour_spans_use_wall_clock_time(spark):
    spans = [
        ("2024-01-01 10:59", "2024-01-03 10:01"),
        ("2025-03-29 02:30", "2025-03-31 02:30"),
        ("1969-12-31 23:59", "1970-01-01"),
    ]
    rows = [tuple(map(datetime.datetime.fromisoformat, span)) for span in spans]
    hours_expr = f"array({dates.hour_boundaries_crossed('a', 'b')}, {dates.elapsed_hours('a', 'b')})"
    assert evaluate_expression(
        spark, rows, "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ", hours_expr
    ) == [[48, 47], [48, 48], [1, 0]]


def test_sql_literal_escapes_quotes_and_backslashes(spark):
    text = 'it\'s a \\n "test" at 100%'
    assert spark.range(1).selectExpr(sql_literal(text)).first()[0] == text
