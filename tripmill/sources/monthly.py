"""Monthly file naming conventions and helpers for listing the files a run requires."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators.columns import create_literal_df
from tripmill.periods import Interval, month_start
from tripmill.schemas import DATE, TEXT, build_schema

CSV = "csv"
GZIP_CSV = "csv.gz"
PARQUET = "parquet"

_FILENAME_PATTERN = "([a-z]+)_tripdata_([0-9]{4}-(?:0[1-9]|1[0-2]))[.]([A-Za-z0-9._-]+)"

# SQL expression for a row's monthly filename: the file's own name, or the parent directory name for a part file.
SOURCE_FILENAME_SQL = """
    IF(contains(_metadata.file_name, '_tripdata_'), _metadata.file_name,
       substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1))"""


@dataclass(frozen=True, order=True)
class MonthlyFile:
    """The source file for one service and month, named ``{service}_tripdata_{yyyy-MM}.{extension}``."""

    month: date
    service: str
    extension: str

    @property
    def name(self) -> str:
        """The filename, with the month zero-padded."""
        return f"{self.service}_tripdata_{self.month.isoformat()[:7]}.{self.extension}"

    @classmethod
    def named(cls, filename: str) -> MonthlyFile:
        """Parse a monthly filename. Raises ``ValueError`` if it does not match the naming convention."""
        match = re.fullmatch(_FILENAME_PATTERN, filename)
        if match is None:
            raise ValueError(f"{filename!r} is not named like a monthly trip file")
        service, month, extension = match.groups()
        return cls(month_start(month), service, extension)


def is_monthly_filename(filename: str) -> bool:
    """Return whether ``filename`` matches the monthly file naming convention."""
    return re.fullmatch(_FILENAME_PATTERN, filename) is not None


def monthly_files(
    services: Sequence[str], interval: Interval, extension: str
) -> list[MonthlyFile]:
    """List one file per service for each month that overlaps ``interval``, in chronological order."""
    return [
        MonthlyFile(month, service, extension)
        for month in interval.months()
        for service in dict.fromkeys(services)
    ]


def month_grid(spark: SparkSession, files: Iterable[MonthlyFile]) -> DataFrame:
    """Return one row per file, with ``taxi_type``, ``file_month`` and ``filename`` columns."""
    rows = [(file.service, file.month, file.name) for file in files]
    return create_literal_df(
        spark, rows, build_schema(taxi_type=TEXT, file_month=DATE, filename=TEXT)
    )
