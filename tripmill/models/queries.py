"""Queries that build each model from a data directory, publish it to a scratch warehouse and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.models import interval, mart, staging
from tripmill.models.derived import EXTRACTED_MONTHS, TripData
from tripmill.plans.mart_build import refresh_fact
from tripmill.quality.checks import CheckSuite, primary_key
from tripmill.schemas import STAGED_TRIPS
from tripmill.tables.catalog import Namespace
from tripmill.tables.incremental import replace_interval
from tripmill.tables.layout import Layout
from tripmill.tables.table import Table


def stg_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return green trips that have a vendor, with standardized column names and malformed codes set to null."""
    namespace = Namespace.scratch(spark)
    raw = TripData(spark, data_dir).register(namespace, "green_tripdata")
    return staging.stg_green.publish(namespace, raw).read()


def stg_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow trips that have a vendor, with standardized column names and strict casts."""
    namespace = Namespace.scratch(spark)
    raw = TripData(spark, data_dir).register(namespace, "yellow_tripdata")
    return staging.stg_yellow.publish(namespace, raw).read()


def stg_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return for-hire trips that have a dispatching base, with standardized column names."""
    namespace = Namespace.scratch(spark)
    raw = TripData(spark, data_dir).register(namespace, "fhv_tripdata")
    return staging.stg_fhv.publish(namespace, raw).read()


def trips_unioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of staged green and yellow trips in a common schema, tagged by service."""
    return _publish_unioned(TripData(spark, data_dir), Namespace.scratch(spark)).read()


def trips_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated trips with a stable ID and a payment type description."""
    trip_data = TripData(spark, data_dir)
    namespace = Namespace.scratch(spark)
    payment_types = trip_data.register(namespace, "payment_type_lookup")
    return mart.trips_deduped.publish(
        namespace, _publish_unioned(trip_data, namespace), payment_types
    ).read()


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the zone dimension after validating that its primary key is non-null and unique."""
    zones_df = TripData(spark, data_dir).zones()
    CheckSuite({"dim_zones": primary_key("location_id")}).run(
        {"dim_zones": zones_df}
    ).raise_if_failed()
    return Namespace.scratch(spark).table("dim_zones").replace(zones_df).read()


def fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the trip fact table: one row per trip, with its zones and duration."""
    return refresh_fact(
        Namespace.scratch(spark).table("fct_trips"), TripData(spark, data_dir).fact()
    ).read()


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, trip counts and averages per pickup zone, month and service."""
    report_df = mart.monthly_zone_revenue(TripData(spark, data_dir).fact())
    return (
        Namespace.scratch(spark).table("monthly_zone_revenue").replace(report_df).read()
    )


def staging_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each valid record in the extraction log, with its payment type name."""
    return _write_staging_table(
        TripData(spark, data_dir), Namespace.scratch(spark)
    ).read()


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and average fare per day and taxi type, from a view over the staged trips."""
    namespace = Namespace.scratch(spark)
    return interval.daily_report.publish(
        namespace, _write_staging_table(TripData(spark, data_dir), namespace)
    ).read()


def _publish_unioned(trip_data: TripData, namespace: Namespace) -> Table:
    green = staging.stg_green.publish(
        namespace, trip_data.register(namespace, "green_tripdata")
    )
    yellow = staging.stg_yellow.publish(
        namespace, trip_data.register(namespace, "yellow_tripdata")
    )
    return mart.trips_unioned.publish(namespace, green, yellow)


def _write_staging_table(trip_data: TripData, namespace: Namespace) -> Table:
    staging_table = namespace.table("staging_trips").create_if_absent(
        STAGED_TRIPS, Layout.by_pickup("month")
    )
    replace_interval(staging_table, trip_data.staged(), EXTRACTED_MONTHS)
    return staging_table
