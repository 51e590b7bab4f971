"""Reports on raw trips, without deduplication.

``trips_df`` uses the staging column names, and ``zones_df`` is the zone dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.conversion import nan_to_null
from tripmill.functions.quoting import literal
from tripmill.functions.times import date_parts, to_date, month_of
from tripmill.models.mart import join_zones
from tripmill.operators.aggregates import summarize
from tripmill.operators.filters import filter_interval
from tripmill.operators.ranking import dedup_first
from tripmill.periods import Interval

# Distances at or above this threshold are treated as meter errors.
MAX_PLAUSIBLE_MILES = 100


def short_trip_count(
    trips_df: DataFrame, interval: Interval, max_miles: float = 1.0
) -> DataFrame:
    """Count trips of at most ``max_miles`` picked up in the interval."""
    short_trips_df = filter_interval(trips_df, "pickup_datetime", interval).filter(
        F.col("trip_distance") <= max_miles
    )
    return summarize(short_trips_df, [], trip_count="count(*)")


def zero_fare_count(trips_df: DataFrame) -> DataFrame:
    """Count trips with a fare of exactly zero."""
    # Parquet filters distinguish -0.0 from 0.0, so this predicate must not be pushed down.
    return summarize(trips_df, [], zero_fare_count="count_if(fare_amount = 0)")


def distinct_pickup_locations(trips_df: DataFrame) -> DataFrame:
    """Return the exact count of distinct pickup locations."""
    return summarize(
        trips_df, [], distinct_pu_locations="count(DISTINCT pickup_location_id)"
    )


def longest_trip_day(
    trips_df: DataFrame, cutoff_miles: float = MAX_PLAUSIBLE_MILES
) -> DataFrame:
    """Return the pickup date and distance of the longest trip under ``cutoff_miles``.

    Ties are broken by earliest pickup.
    """
    valid_df = trips_df.filter(F.col("trip_distance") < cutoff_miles)
    longest_df = valid_df.orderBy(
        F.desc("trip_distance"), F.asc_nulls_last("pickup_datetime")
    ).limit(1)
    return longest_df.selectExpr(
        f"{to_date('pickup_datetime')} AS pickup_date", "trip_distance"
    )


def longest_trip_per_day(
    trips_df: DataFrame, zones_df: DataFrame, cutoff_miles: float = MAX_PLAUSIBLE_MILES
) -> DataFrame:
    """Return the longest trip under ``cutoff_miles`` per service and day, with its zones.

    Ties are broken by earliest pickup.
    """
    valid_df = trips_df.filter(
        F.col("pickup_datetime").isNotNull() & (F.col("trip_distance") < cutoff_miles)
    )
    longest_df = dedup_first(
        valid_df.selectExpr("*", f"{to_date('pickup_datetime')} AS pickup_date"),
        ["pickup_date", "service_type"],
        [
            "trip_distance DESC",
            "pickup_datetime",
            "pickup_location_id NULLS LAST",
            "dropoff_location_id NULLS LAST",
        ],
    )
    return join_zones(longest_df, zones_df).selectExpr(
        "service_type",
        "pickup_date",
        "pickup_datetime",
        "trip_distance",
        "pickup_zone",
        "dropoff_zone",
    )


def top_pickup_zone(
    trips_df: DataFrame, zones_df: DataFrame, interval: Interval
) -> DataFrame:
    """Return the pickup zone name with the highest sum of ``total_amount`` for pickups in the interval.

    Sums are rounded to cents for ranking so that floating-point summation order cannot affect ties.
    """
    location_totals_df = summarize(
        filter_interval(trips_df, "pickup_datetime", interval),
        ["pickup_location_id"],
        total=f"sum({nan_to_null('total_amount')})",
    )
    joined_df = join_zones(location_totals_df, zones_df, ends=["pickup"], how="inner")
    zone_totals_df = summarize(
        joined_df, ["pickup_zone"], total_amount_sum="sum(total)"
    )
    return zone_totals_df.orderBy(
        F.round("total_amount_sum", 2).desc_nulls_last(),
        F.asc_nulls_last("pickup_zone"),
    ).limit(1)


def largest_tip_dropoff(
    trips_df: DataFrame, zones_df: DataFrame, pickup_zone: str, interval: Interval
) -> DataFrame:
    """Return the dropoff zone and amount of the largest tip for pickups in the given zone and interval."""
    valid_df = filter_interval(trips_df, "pickup_datetime", interval).filter(
        f"{nan_to_null('tip_amount')} IS NOT NULL"
    )
    zone_trips_df = join_zones(valid_df, zones_df, how="inner").filter(
        F.col("pickup_zone") == pickup_zone
    )
    tips_df = zone_trips_df.select("dropoff_zone", "tip_amount")
    return tips_df.orderBy(
        F.desc("tip_amount"), F.asc_nulls_last("dropoff_zone")
    ).limit(1)


def period_trip_count(trips_df: DataFrame) -> DataFrame:
    """Count rows per taxi type at monthly and yearly grain. Yearly totals have a ``pickup_month`` of 0."""
    year, month = date_parts("pickup_datetime")
    monthly_df = summarize(
        trips_df.filter("pickup_datetime IS NOT NULL"),
        ["taxi_type", f"{year} AS pickup_year", f"{month} AS month"],
        trips="count(*)",
    )
    return summarize(
        monthly_df.selectExpr(
            "*", "stack(2, 'month', month, 'year', 0L) AS (grain, pickup_month)"
        ),
        ["taxi_type", "grain", "pickup_year", "pickup_month"],
        trip_count="sum(trips)",
    )


def service_share_by_zone(
    trips_df: DataFrame, zones_df: DataFrame, services: Sequence[str], share_of: str
) -> DataFrame:
    """Count each service's pickups per month and location, with the ``share_of`` service's share of the total."""
    count_exprs = {
        f"{service}_trips": f"count_if(taxi_type = {literal(service)})"
        for service in services
    }
    monthly_df = summarize(
        trips_df,
        [f"{month_of('pickup_datetime')} AS pickup_month", "pickup_location_id"],
        **count_exprs,
    )
    return join_zones(monthly_df, zones_df, ends=["pickup"]).selectExpr(
        "pickup_month",
        "pickup_location_id",
        "pickup_zone",
        *count_exprs,
        f"{share_of}_trips / ({' + '.join(count_exprs)}) AS {share_of}_share",
    )
