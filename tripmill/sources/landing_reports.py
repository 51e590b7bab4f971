"""Per-file reports on the contents of a landing area before ingestion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmill.functions.conversion import parse_timestamp
from tripmill.functions.times import within
from tripmill.operators.aggregates import summarize
from tripmill.operators.columns import create_literal_df
from tripmill.periods import Interval
from tripmill.schemas import INTEGER, TEXT, build_schema
from tripmill.sources.landing import LandingArea, with_file_metadata
from tripmill.sources.monthly import (
    CSV,
    GZIP_CSV,
    MonthlyFile,
    month_grid,
    monthly_files,
)


def audit_landing(
    landing: LandingArea,
    services: Sequence[str],
    interval: Interval,
    extension: str = CSV,
) -> DataFrame:
    """Return one row per expected CSV file, with a ``present`` flag, ``line_count`` and ``size_bytes``.

    Missing files are reported with null metrics and do not raise an error. Unexpected files are ignored.
    """
    expected_files = monthly_files(services, interval, extension)
    sizes_df = _compute_file_sizes(
        landing, [file for file in expected_files if landing.has(file)]
    )
    files_df = month_grid(landing.spark, expected_files)
    return files_df.join(sizes_df, "filename", "left").selectExpr(
        *files_df.columns,
        "size_bytes IS NOT NULL AS present",
        "line_count",
        "size_bytes",
    )


def _compute_file_sizes(
    landing: LandingArea, files: Sequence[MonthlyFile]
) -> DataFrame:
    """Compute each file's non-header line count, including blanks, and its byte size as one uncompressed file."""
    spark = landing.spark
    if not files:
        return create_literal_df(
            spark,
            [],
            build_schema(filename=TEXT, line_count=INTEGER, size_bytes=INTEGER),
        )
    headers_df = create_literal_df(
        spark,
        [(file.name, len(landing.header(file).encode()) + 1) for file in files],
        build_schema(filename=TEXT, header_bytes=INTEGER),
    )
    lines_df = with_file_metadata(spark.read.text(landing.require(files))).selectExpr(
        "*", "octet_length(line) + 1 AS bytes"
    )
    totals_df = summarize(
        lines_df,
        ["filename"],
        pieces="count(DISTINCT piece)",
        lines="count(*)",
        bytes="sum(bytes)",
    )
    return headers_df.join(totals_df, "filename", "left").selectExpr(
        "filename",
        "coalesce(lines - pieces, 0) AS line_count",
        "coalesce(bytes - (pieces - 1) * header_bytes, 0) AS size_bytes",
    )


def scan_months(
    landing: LandingArea,
    services: Sequence[str],
    interval: Interval,
    extension: str = GZIP_CSV,
) -> DataFrame:
    """Report total rows, in-interval rows and the pickup time range for files whose month overlaps ``interval``.

    Reads only those files and returns one row for each. Raises :class:`MissingFileError` if any has not landed.
    """
    required_files = monthly_files(services, interval, extension)
    pickups_df = (
        landing.read_lines(required_files)
        .selectExpr("filename", "get(split(line, ',', 3), 1) AS text")
        .selectExpr("filename", f"{parse_timestamp('text')} AS pickup")
    )
    stats_df = summarize(
        pickups_df,
        ["filename"],
        row_count="count(*)",
        rows_in_interval=f"count_if({within('pickup', interval)})",
        first_pickup="min(pickup)",
        last_pickup="max(pickup)",
    )
    files_df = month_grid(landing.spark, required_files)
    report_df = files_df.join(stats_df, "filename", "left").fillna(
        0, ["row_count", "rows_in_interval"]
    )
    return report_df.select(*files_df.columns, *stats_df.columns[1:])
