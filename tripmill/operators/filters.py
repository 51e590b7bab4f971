"""Row filters. Key and timestamp filters are written to allow predicate pushdown to the Parquet scan."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tripmill.functions.quoting import identifier
from tripmill.functions.times import within
from tripmill.periods import Interval


def filter_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where all ``columns`` are non-null."""
    return df.filter(
        " AND ".join(f"{identifier(column)} IS NOT NULL" for column in columns)
    )


def filter_interval(df: DataFrame, column: str, interval: Interval) -> DataFrame:
    """Keep rows whose timestamp falls within ``interval``. Rows with a null timestamp are dropped.

    Days, months and years can all be expressed as an :class:`Interval`. Unlike ``year(t) = 2020``,
    a range predicate lets the scan skip row groups.
    """
    return df.filter(within(identifier(column), interval))


def valid_amounts_condition(columns: Iterable[str]) -> str:
    """Build a SQL predicate requiring all ``columns`` to be non-negative. Null and NaN are invalid."""
    # ``nanvl`` also prevents pushdown to Parquet filters, which order negative zero below zero.
    return " AND ".join(f"nanvl({identifier(column)}, -1) >= 0" for column in columns)


def filter_valid_amounts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows that satisfy :func:`valid_amounts_condition`."""
    return df.filter(valid_amounts_condition(columns))
