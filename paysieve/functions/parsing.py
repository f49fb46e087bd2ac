"""Strict string parsing. A value that does not fully match its expected format becomes null.

Spark's own casts are too lenient for screening: they parse ``2023`` as a date, ignore trailing text and drop time
zone offsets. Every cast here is guarded by a regex that the entire value must match.
"""

from paysieve.schema import MONEY_TYPE

# The code points with the Unicode property White_Space.
WHITESPACE_CODE_POINTS = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE_CHARS = "".join(
    rf"\u{code_point:04X}" for code_point in WHITESPACE_CODE_POINTS
)

# Accepted input formats.
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
TIME_PATTERN = "(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
PADDED_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
FRACTIONAL_SECONDS_PATTERN = "(?:[.][0-9]{1,6})?"
INTEGER = "[+-]?[0-9]++"
NUMBER_PATTERN = "[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)"


def matches_pattern(text: str, pattern: str) -> str:
    """Return a predicate that is true if ``text`` fully matches the regular expression."""
    return rf"{text} RLIKE r'^{pattern}\z'"


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace from ``text``.

    Trimming with a large character set is slow, so values that begin and end with visible ASCII skip it.
    """
    last_byte = f"substring(CAST({text} AS BINARY), -1)"
    is_trimmed = f"{text} >= '!' AND {text} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return f"IF({is_trimmed}, {text}, btrim({text}, '{WHITESPACE_CHARS}'))"


def safe_date(text: str) -> str:
    """Parse a year-month-day string; null unless it is a valid calendar date."""
    return f"IF({matches_pattern(text, DATE_PATTERN)}, try_cast({text} AS DATE), NULL)"


def safe_time(text: str) -> str:
    """Normalize a time of day to an ``HH:mm:ss`` string, with six decimal places for nonzero fractional seconds."""
    normalized = f"substring(CAST(CAST(concat('1970-01-01 ', {text}) AS TIMESTAMP_NTZ) AS STRING), 12)"
    return (
        f"CASE WHEN {matches_pattern(text, PADDED_TIME_PATTERN)} THEN {text} "
        f"WHEN {matches_pattern(text, TIME_PATTERN + FRACTIONAL_SECONDS_PATTERN)} THEN rpad({normalized}, IF({text} RLIKE '[.]0*[1-9]', 15, 8), '0') END"
    )


def combine_datetime(date: str, date_text: str, time_text: str) -> str:
    """Combine a date and a valid time string into a TIMESTAMP_NTZ; null if either is null.

    ``date_text`` is the string that the date was parsed from. Reusing it avoids formatting the date again.
    """
    return f"IF({date} IS NULL, NULL, CAST(concat({date_text}, ' ', {time_text}) AS TIMESTAMP_NTZ))"


def parse_strict_datetime(date_text: str, time_text: str) -> str:
    """Parse date and time strings into a TIMESTAMP_NTZ without trimming. Fractional seconds are not allowed."""
    return combine_datetime(
        safe_date(date_text),
        date_text,
        f"IF({matches_pattern(time_text, TIME_PATTERN)}, {time_text}, NULL)",
    )


def safe_amount(text: str) -> str:
    """Parse a decimal, rounding half away from zero to nine decimal places; null on overflow."""
    decimal_expr = f"try_cast({text} AS {MONEY_TYPE})"
    # Rescaling a number like 1e-999999999 takes minutes, so first cast to double to detect values that round to zero.
    rounds_to_zero = f"abs(try_cast({text} AS DOUBLE)) < 1e-10"
    return (
        f"CASE WHEN {matches_pattern(text, NUMBER_PATTERN)} THEN {decimal_expr} "
        f"WHEN {matches_pattern(text, f'{NUMBER_PATTERN}[eE]{INTEGER}')} THEN IF({rounds_to_zero}, CAST(0 AS {MONEY_TYPE}), {decimal_expr}) END"
    )


def safe_integer(text: str) -> str:
    """Parse an optionally signed 64-bit integer. The most common value, 0, skips the regex check."""
    return f"CASE WHEN {text} = '0' THEN 0L WHEN {matches_pattern(text, INTEGER)} THEN try_cast({text} AS BIGINT) END"
