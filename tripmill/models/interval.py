"""Models for the interval job: an append-only ingestion log, its cleaned trips, and a daily report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripmill.functions.times import to_date
from tripmill.operators.columns import replace_nan_with_null
from tripmill.operators.filters import filter_interval, filter_valid_amounts
from tripmill.operators.joins import join_lookup
from tripmill.operators.ranking import dedup_latest
from tripmill.periods import Interval
from tripmill.schemas import INGESTED_TRIPS, STAGED_TRIPS
from tripmill.sources.csv_lines import ParsedLines, parse_by_header
from tripmill.sources.landing import LandingArea
from tripmill.sources.monthly import MonthlyFile
from tripmill.tables.views import Relation, ViewModel

# A record is staged only if all of these columns are non-negative numbers.
REQUIRED_AMOUNTS = (
    "passenger_count",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)

# Deduplication key: rows that match on these columns are duplicates of the same record.
BUSINESS_COLUMNS = [
    name
    for name in INGESTED_TRIPS.names
    if name not in ("cbd_congestion_fee", "extracted_at")
]

# Maps lowercased CSV header names to ingestion log column names, where they differ.
_HEADER_COLUMN_MAPPING = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "lpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "lpep_dropoff_datetime": "dropoff_datetime",
    "ratecodeid": "ratecode_id",
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
}
_FILE_SCHEMA = StructType(
    [
        field
        for field in INGESTED_TRIPS
        if field.name not in ("taxi_type", "extracted_at")
    ]
)


def normalize_header(service: str, header: str) -> list[str]:
    """Map a CSV header to the log's column names. Green files without ``airport_fee`` use ``ehail_fee`` for it."""
    names = [
        _HEADER_COLUMN_MAPPING.get(name, name) for name in header.lower().split(",")
    ]
    if service == "green" and "airport_fee" not in names:
        return ["airport_fee" if name == "ehail_fee" else name for name in names]
    return names


def read_normalized_files(
    landing: LandingArea, files: Sequence[MonthlyFile]
) -> ParsedLines:
    """Parse yellow and green files into the ingestion log's columns, regardless of header order."""
    headers = {
        file.name: normalize_header(file.service, landing.header(file))
        for file in files
    }
    return parse_by_header(landing.read_lines(files), _FILE_SCHEMA, headers)


def filter_valid_extracts(extracts: DataFrame, interval: Interval) -> DataFrame:
    """Return the business columns and ``extracted_at`` of rows that qualify for staging, replacing NaN with null."""
    valid_extracts = filter_valid_amounts(
        filter_interval(extracts, "pickup_datetime", interval), REQUIRED_AMOUNTS
    )
    return replace_nan_with_null(
        valid_extracts.selectExpr(*BUSINESS_COLUMNS, "extracted_at")
    )


def get_latest_records(extracts: DataFrame, payment_lookup: DataFrame) -> DataFrame:
    """Keep the latest extraction of each record and add its payment type name, or null if the code has none."""
    enriched = join_lookup(
        dedup_latest(extracts, "extracted_at"),
        payment_lookup,
        on=("payment_type", "payment_type_id"),
        columns={"payment_type_name": "payment_type_name"},
    )
    return enriched.selectExpr(*STAGED_TRIPS.names)


def staging_trips(
    extracts: DataFrame, payment_lookup: DataFrame, interval: Interval
) -> DataFrame:
    """Return the valid records with a pickup time in ``interval``, deduplicated across extractions.

    A trip that is re-extracted with a changed value counts as a new record.
    """
    return get_latest_records(filter_valid_extracts(extracts, interval), payment_lookup)


@ViewModel
def daily_report(staged: Relation) -> str:
    """Aggregate trip count and average fare by pickup date and taxi type."""
    return f"""
        SELECT {to_date("pickup_datetime")} AS trip_date, taxi_type, count(*) AS trip_count, avg(fare_amount) AS avg_fare
        FROM {staged}
        GROUP BY ALL"""
