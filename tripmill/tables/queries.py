"""Queries that run the table writers on the trips in a data directory, using a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.models.derived import (
    EARLY_EXTRACTIONS,
    EXTRACTED_MONTHS,
    FILES_UP_TO_2019,
    TripData,
)
from tripmill.models.interval import staging_trips
from tripmill.operators.aggregates import summarize
from tripmill.operators.columns import replace_nan_with_null
from tripmill.operators.joins import mark_matches
from tripmill.operators.ranking import dedup_first
from tripmill.periods import Interval
from tripmill.plans.warehouse_load import get_dropoff_vendor_layout
from tripmill.schemas import STAGED_TRIPS
from tripmill.tables import incremental
from tripmill.tables.catalog import Namespace
from tripmill.tables.compaction import compact
from tripmill.tables.layout import Layout

RAW_RECORD_KEY = (
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
)
EXTRACT_KEY = ("pickup_datetime", "taxi_type", "vendor_id", "pu_location_id")
NEWEST_FIRST = (
    "extracted_at DESC NULLS LAST",
    "total_amount DESC NULLS LAST",
    "tip_amount DESC NULLS LAST",
    "dropoff_datetime ASC NULLS LAST",
)

RESTAGED_MONTHS = Interval.of("2024-11-01", "2025-01-01")
DELETED_DAYS = Interval.of("2024-10-10", "2024-10-13")


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the yellow Parquet trips partitioned by dropoff day and clustered by vendor, then read them back."""
    trips = TripData(spark, data_dir)["yellow_parquet_trips"]
    table = Namespace.scratch(spark).table("yellow_trips")
    return table.replace(trips, get_dropoff_vendor_layout("yellow", "vendorid")).scan()


def compact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extracts in two batches; return monthly row counts and file counts before and after compaction."""
    extracts = TripData(spark, data_dir)["trip_extracts"]
    table = Namespace.scratch(spark).table("ingested_trips")
    table.create_if_absent(
        extracts.schema, Layout.by_pickup("month", keeps_copies=True)
    )
    for batch_filter in (EARLY_EXTRACTIONS, f"NOT {EARLY_EXTRACTIONS}"):
        table.append(extracts.filter(batch_filter))
    file_counts = compact(table)
    row_counts = summarize(
        table.scan(), ["pickup_month AS month"], row_count="count(*)"
    )
    return file_counts.join(
        row_counts, file_counts.pickup_month.eqNullSafe(row_counts.month)
    ).drop("month")


def append_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the early extracts, append the later ones twice, and return row counts and pickup ranges per extract."""
    extracts = TripData(spark, data_dir)["trip_extracts"]
    table = (
        Namespace.scratch(spark)
        .table("ingested_trips")
        .replace(extracts.filter(EARLY_EXTRACTIONS))
    )
    for _ in ("run", "rerun"):
        table.append(extracts.filter(f"NOT {EARLY_EXTRACTIONS}"))
    return summarize(
        table.read(),
        ["taxi_type", "extracted_at"],
        row_count="count(*)",
        first_pickup="min(pickup_datetime)",
        last_pickup="max(pickup_datetime)",
    )


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yellow trip files up to 2019, then apply an insert-only merge of all later files."""
    trips = TripData(spark, data_dir)["yellow_tripdata"]
    table = Namespace.scratch(spark).table("yellow_tripdata")
    table.replace(
        trips.filter(FILES_UP_TO_2019),
        Layout.by_pickup("month", "tpep_pickup_datetime", keeps_copies=True),
    )
    incremental.merge_insert_only(
        table, trips.filter(f"NOT {FILES_UP_TO_2019}"), RAW_RECORD_KEY
    )
    return table.read()


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the later extracts into the early ones and label each trip as kept, updated or inserted."""
    extracts = replace_nan_with_null(TripData(spark, data_dir)["trip_extracts"])
    order_by = [*NEWEST_FIRST, f"struct({', '.join(extracts.columns)})"]
    early_df = extracts.filter(EARLY_EXTRACTIONS)
    late_df = extracts.filter(f"NOT {EARLY_EXTRACTIONS}")
    table = Namespace.scratch(spark).table("latest_trips")
    table.replace(
        dedup_first(early_df, EXTRACT_KEY, order_by), Layout.by_pickup("month")
    )
    incremental.merge_upsert(
        table, dedup_first(late_df, EXTRACT_KEY, order_by), EXTRACT_KEY
    )
    return mark_matches(table.read(), early_df, EXTRACT_KEY, "was_stored").selectExpr(
        *"taxi_type vendor_id pickup_datetime pu_location_id dropoff_datetime tip_amount total_amount".split(),
        "extracted_at",
        f"CASE WHEN {EARLY_EXTRACTIONS} THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS merge_action",
    )


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the yellow Parquet trips with schema evolution, handling a new column and different numeric types."""
    data = TripData(spark, data_dir)
    table = (
        Namespace.scratch(spark)
        .table("yellow_tripdata")
        .replace(data["yellow_tripdata"])
    )
    table.append(incremental.evolve_schema(table, data["yellow_parquet_trips"]))
    return table.read()


def replace_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the early extracts, backfill two months from all extracts, and delete three days."""
    data = TripData(spark, data_dir)
    extracts = data["trip_extracts"]
    payments = data["payment_lookup"]
    early_df = staging_trips(
        extracts.filter(EARLY_EXTRACTIONS), payments, EXTRACTED_MONTHS
    )
    table = (
        Namespace.scratch(spark)
        .table("staging_trips")
        .replace(early_df, Layout.by_pickup("month"), STAGED_TRIPS)
    )
    incremental.replace_interval(
        table, staging_trips(extracts, payments, RESTAGED_MONTHS), RESTAGED_MONTHS
    )
    incremental.replace_interval(table, early_df.filter("false"), DELETED_DAYS)
    return table.read()
