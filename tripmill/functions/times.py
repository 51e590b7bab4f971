"""Date and time arithmetic on timestamps without a time zone.

Avoids ``date_trunc``, ``date_format`` and ``timestampdiff``, which first convert a ``timestamp_ntz``
to the session time zone, where times in the daylight saving gap do not exist.
"""

from __future__ import annotations

from tripmill.functions.quoting import literal
from tripmill.periods import Interval


def to_date(timestamp: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({timestamp} AS DATE)"


def month_of(timestamp: str) -> str:
    """Return the first day of the timestamp's month, as a date."""
    return f"trunc({to_date(timestamp)}, 'month')"


def date_parts(timestamp: str) -> tuple[str, str]:
    """Extract the year and month number."""
    return f"BIGINT(year({timestamp}))", f"BIGINT(month({timestamp}))"


def within(timestamp: str, interval: Interval) -> str:
    """Build a filter for the half-open interval, using plain comparisons to allow Parquet predicate pushdown."""
    return f"({timestamp} >= {literal(interval.start)} AND {timestamp} < {literal(interval.end)})"


def duration_minutes(start: str, end: str) -> str:
    """Count the minute boundaries crossed: 10:00:59 to 10:01:01 is 1. Negative if ``end`` is before ``start``."""
    return f"({_epoch_minutes(end)} - {_epoch_minutes(start)})"


def _epoch_minutes(timestamp: str) -> str:
    return f"(unix_date({to_date(timestamp)}) * 1440L + hour({timestamp}) * 60 + minute({timestamp}))"


def file_month(filename: str) -> str:
    """Parse the month start date from a ``{service}_tripdata_{yyyy-MM}.{extension}`` filename."""
    return f"CAST(left(substring_index({filename}, '_tripdata_', -1), 7) AS DATE)"
