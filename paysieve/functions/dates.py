"""Calendar arithmetic on DATE and TIMESTAMP_NTZ values, where every day has 24 hours."""


def week_start(date: str) -> str:
    """Return the Monday on or before ``date``."""
    return f"trunc({date}, 'week')"


def week_end(monday: str) -> str:
    """Return the Sunday of the week that starts on ``monday``."""
    return f"date_add({monday}, 6)"


def epoch_hours(timestamp: str) -> str:
    """Return the number of whole wall-clock hours since the Unix epoch."""
    return f"(24L * unix_date(CAST({timestamp} AS DATE)) + hour({timestamp}))"


def epoch_micros(timestamp: str) -> str:
    """Return the number of wall-clock microseconds since the Unix epoch."""
    return f"(({timestamp} - TIMESTAMP_NTZ'1970-01-01 00:00:00') DIV INTERVAL 1 MICROSECOND)"


def hour_boundaries_crossed(start: str, end: str) -> str:
    """Count the hour boundaries crossed between two timestamps: 10:59 to 11:01 gives 1."""
    return f"({epoch_hours(end)} - {epoch_hours(start)})"


def elapsed_hours(start: str, end: str) -> str:
    """Count the full hours elapsed between two timestamps: 10:59 to 11:01 gives 0."""
    return f"(({epoch_micros(end)} - {epoch_micros(start)}) DIV 3600000000)"


def date_range_frame(date: str, days_before: int, days_after: int) -> str:
    """Build the ORDER BY and RANGE clauses of a window from ``days_before`` to ``days_after`` each row's date."""
    upper_bound = (
        f"{days_after} FOLLOWING" if days_after >= 0 else f"{-days_after} PRECEDING"
    )
    return f"ORDER BY unix_date({date}) RANGE BETWEEN {days_before} PRECEDING AND {upper_bound}"
