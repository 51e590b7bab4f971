"""Report entry points that run against the source tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.models import staging
from tripmill.models.derived import TripData, rename_to_staging_columns
from tripmill.models.mart import monthly_zone_revenue
from tripmill.operators import aggregates
from tripmill.operators.aggregates import summarize
from tripmill.operators.columns import union_labelled
from tripmill.periods import Interval
from tripmill.plans.warehouse_load import get_dropoff_vendor_layout, load_warehouse
from tripmill.reports import estimates, revenue, trips
from tripmill.reports.scan_cost import BenchmarkQuery, measure_scans
from tripmill.schemas import ALL_SERVICES
from tripmill.tables.catalog import Namespace, Warehouse

NOVEMBER_2025 = Interval.of_months("2025-11")
EARLY_MARCH_2024 = Interval.of_days("2024-03-01", "2024-03-15")
PREVIEW_ROWS = 10


def short_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count green trips of at most one mile in November 2025."""
    return trips.short_trip_count(
        TripData(spark, data_dir).parquet_trips("green"), NOVEMBER_2025
    )


def longest_trip_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup date of the longest green trip under 100 miles."""
    return trips.longest_trip_day(TripData(spark, data_dir).parquet_trips("green"))


def top_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup zone with the highest green revenue on 18 November 2025."""
    data = TripData(spark, data_dir)
    return trips.top_pickup_zone(
        data.parquet_trips("green"), data.zones(), Interval.of_days("2025-11-18")
    )


def largest_tip_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the best-tipped green trip of November 2025 from Larkmoor North ended."""
    data = TripData(spark, data_dir)
    return trips.largest_tip_dropoff(
        data.parquet_trips("green"), data.zones(), "Larkmoor North", NOVEMBER_2025
    )


def zero_fare_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow Parquet trips with a zero fare."""
    return trips.zero_fare_count(TripData(spark, data_dir)["yellow_parquet_trips"])


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup and dropoff location IDs of ten arbitrary yellow Parquet trips."""
    yellow_df = TripData(spark, data_dir)["yellow_parquet_trips"]
    return yellow_df.selectExpr(
        "pulocationid AS pu_location_id", "dolocationid AS do_location_id"
    ).limit(PREVIEW_ROWS)


def period_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per taxi type, by pickup year and by pickup month."""
    return trips.period_trip_count(
        TripData(spark, data_dir).raw_trips("taxi_type", "pickup_datetime")
    )


def longest_trip_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest trip under 100 miles per service and day, with its zones."""
    data = TripData(spark, data_dir)
    raw_df = data.raw_trips(
        *"service_type pickup_datetime trip_distance pickup_location_id dropoff_location_id".split()
    )
    return trips.longest_trip_per_day(raw_df, data.zones())


def service_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged yellow, green and for-hire pickups per month and zone, with the for-hire share."""
    data = TripData(spark, data_dir)
    models = {
        "yellow": staging.stg_yellow,
        "green": staging.stg_green,
        "fhv": staging.stg_fhv,
    }
    pickups = {
        service: model(data[f"{service}_tripdata"]).selectExpr(
            "pickup_datetime", "pickup_location_id"
        )
        for service, model in models.items()
    }
    return trips.service_share_by_zone(
        union_labelled("taxi_type", pickups), data.zones(), list(models), share_of="fhv"
    )


def distinct_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct yellow pickup locations in an external table and in its materialized copy."""
    namespace = Namespace.scratch(spark)
    external = TripData(spark, data_dir).register(namespace, "yellow_parquet_trips")
    tables = {
        "external": external,
        "materialized": namespace.table("yellow_trips").replace(external.read()),
    }
    dfs = {
        kind: rename_to_staging_columns(table.read(), "yellow")
        for kind, table in tables.items()
    }
    return union_labelled(
        "table_kind",
        {kind: trips.distinct_pickup_locations(dfs[kind]) for kind in tables},
    )


def vendors_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vendors with a dropoff from 1 to 15 March 2024, in an unpartitioned and a date-partitioned table."""
    namespace = Namespace.scratch(spark)
    plain = TripData(spark, data_dir).register(namespace, "yellow_parquet_trips")
    partitioned = namespace.table("yellow_trips").replace(
        plain.read(), get_dropoff_vendor_layout("yellow", "vendorid")
    )
    tables = {"plain": plain, "partitioned": partitioned}
    dropoffs = {
        kind: table.read_during("tpep_dropoff_datetime", EARLY_MARCH_2024)
        for kind, table in tables.items()
    }
    return (
        union_labelled("table_kind", dropoffs)
        .selectExpr("table_kind", "vendorid AS vendor_id")
        .distinct()
    )


def logical_scan_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logical bytes of yellow Parquet trips per column and dropoff date, and for 1 to 15 March 2024."""
    yellow_df = TripData(spark, data_dir)["yellow_parquet_trips"].drop("source_file")
    return aggregates.logical_scan_bytes(
        yellow_df, "tpep_dropoff_datetime", "dropoff_date", EARLY_MARCH_2024
    )


def measured_scan_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect scan metrics for three typical queries on the external, materialized and optimized yellow tables."""
    warehouse = Warehouse.scratch(spark)
    yellow_df = TripData(spark, data_dir)["yellow_parquet_trips"]
    tables = load_warehouse(
        yellow_df, "yellow", warehouse.folder("landing"), warehouse.namespace("rides")
    )
    queries = {
        "pickup_locations": BenchmarkQuery(("pu_location_id",)),
        "routes": BenchmarkQuery(("pu_location_id", "do_location_id")),
        "vendors_in_range": BenchmarkQuery(("vendor_id",), during=EARLY_MARCH_2024),
    }
    return measure_scans(tables, queries, "tpep_dropoff_datetime")


def best_revenue_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup zone with the highest green revenue in 2020."""
    year = Interval.of_year(2020)
    return revenue.best_revenue_zone(
        TripData(spark, data_dir).zone_totals(year), "Green", year
    )


def monthly_trip_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the green trip count for October 2019 from the revenue report."""
    month = Interval.of_months("2019-10")
    return revenue.monthly_trip_total(
        TripData(spark, data_dir).zone_totals(month), "Green", month
    )


def top_zones_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pickup zones by revenue per service and month."""
    return revenue.top_zones_per_month(TripData(spark, data_dir).zone_totals())


def zone_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's monthly revenue and trip count year over year."""
    return revenue.zone_revenue_growth(TripData(spark, data_dir).zone_totals())


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly trip count, revenue and average duration per pickup and dropoff borough pair."""
    columns = "service_type pickup_datetime pickup_borough dropoff_borough total_amount trip_duration_minutes"
    return revenue.borough_flows(TripData(spark, data_dir).fact(*columns.split()))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's trip share, fares and tips per service and month."""
    columns = (
        "service_type pickup_datetime payment_type_description fare_amount tip_amount"
    )
    return revenue.payment_mix(TripData(spark, data_dir).fact(*columns.split()))


def model_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the revenue report, the fact table, the staged for-hire trips and the raw tables."""
    data = TripData(spark, data_dir)
    raw_dfs = {
        name: data[name]
        for name in (
            "fhv_tripdata",
            "green_tripdata",
            "yellow_tripdata",
            "yellow_parquet_trips",
        )
    }
    models = {**raw_dfs, "stg_fhv": staging.stg_fhv(raw_dfs["fhv_tripdata"])}
    counts_df = union_labelled(
        "model",
        {name: df.selectExpr("count(*) AS row_count") for name, df in models.items()},
    )
    # Each trip contributes to exactly one report row, so computing the report once gives both counts.
    report_df = monthly_zone_revenue(
        data.fact("pickup_zone", "pickup_datetime", "service_type"),
        ["total_monthly_trips"],
    )
    mart_counts_df = summarize(
        report_df, [], groups="count(*)", trips="coalesce(sum(total_monthly_trips), 0)"
    )
    return counts_df.union(
        mart_counts_df.selectExpr(
            "stack(2, 'monthly_zone_revenue', groups, 'fct_trips', trips)"
        )
    )


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw row count and approximate distinct trip count per service and month."""
    raw_df = TripData(spark, data_dir).raw_trips(
        "service_type", "vendor_id", "pickup_datetime", "pickup_location_id"
    )
    return estimates.approx_distinct_trips(raw_df)


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of fare, tip and distance per service and month."""
    measures = ["fare_amount", "tip_amount", "trip_distance"]
    raw_df = TripData(spark, data_dir).raw_trips(
        "service_type", "pickup_datetime", *measures
    )
    return estimates.approx_quantiles(raw_df, measures)


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each service's hot keys: routes that account for at least 0.2% of its rows."""
    route_key = ("pickup_location_id", "dropoff_location_id")
    return estimates.frequent_routes(
        TripData(spark, data_dir).raw_trips(
            "taxi_type", *route_key, services=ALL_SERVICES
        )
    )
