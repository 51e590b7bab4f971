"""Reports on the trip fact table and the monthly revenue report, both built from deduplicated trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.times import month_of
from tripmill.models.mart import REVENUE_KEY
from tripmill.operators.aggregates import summarize
from tripmill.operators.filters import filter_interval
from tripmill.operators.ranking import top_per_group
from tripmill.periods import Interval


def best_revenue_zone(
    revenue_df: DataFrame, service_type: str, months: Interval
) -> DataFrame:
    """Return a service's highest-revenue pickup zone over the given months, breaking ties by zone name."""
    totals_df = summarize(
        _filter_service_months(revenue_df, service_type, months),
        ["pickup_zone"],
        total_revenue="sum(revenue_monthly_total_amount)",
    )
    return totals_df.orderBy(F.desc_nulls_last("total_revenue"), "pickup_zone").limit(1)


def monthly_trip_total(
    revenue_df: DataFrame, service_type: str, months: Interval
) -> DataFrame:
    """Return a service's total trip count over the given months. The total is null if there are no trips."""
    return summarize(
        _filter_service_months(revenue_df, service_type, months),
        [],
        total_trips="sum(total_monthly_trips)",
    )


def top_zones_per_month(revenue_df: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` zones by revenue per service and month, with their revenue share."""
    group_keys = ["service_type", "revenue_month"]
    non_null_df = _select_monthly_totals(revenue_df).filter("revenue IS NOT NULL")
    with_total_df = non_null_df.selectExpr(
        "*", f"sum(revenue) OVER (PARTITION BY {', '.join(group_keys)}) AS total"
    )
    return top_per_group(
        with_total_df, group_keys, ["revenue DESC", "pickup_zone"], k, "place"
    ).selectExpr(
        *group_keys,
        "BIGINT(place) AS zone_rank",
        "pickup_zone",
        "revenue",
        "trip_count",
        "try_divide(DOUBLE(revenue), DOUBLE(total)) AS revenue_share",
    )


def zone_revenue_growth(revenue_df: DataFrame) -> DataFrame:
    """Compare each zone's monthly revenue and trip count with the same month of the prior year."""
    prior_year_window = """OVER (
        PARTITION BY pickup_zone, service_type
        ORDER BY year(revenue_month) * 12 + month(revenue_month) RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING)"""
    return _select_monthly_totals(revenue_df).selectExpr(
        *REVENUE_KEY,
        "revenue",
        f"max(revenue) {prior_year_window} AS prior_revenue",
        "trip_count",
        f"max(trip_count) {prior_year_window} AS prior_trip_count",
        f"{_safe_ratio_sql('revenue', 'prior_revenue')} AS revenue_ratio",
    )


def borough_flows(fact_df: DataFrame) -> DataFrame:
    """Compute trip count, revenue and average duration per service, month, pickup borough and dropoff borough."""
    return summarize(
        fact_df,
        [
            "service_type",
            f"{month_of('pickup_datetime')} AS pickup_month",
            "pickup_borough",
            "dropoff_borough",
        ],
        trip_count="count(*)",
        revenue="sum(total_amount)",
        avg_duration_minutes="avg(trip_duration_minutes)",
    )


def payment_mix(trips_df: DataFrame) -> DataFrame:
    """Compute each payment method's trip share, fares, tips and tip rate per service and month."""
    group_keys = ["service_type", "pickup_month", "payment_type_description"]
    totals_df = summarize(
        trips_df.selectExpr("*", f"{month_of('pickup_datetime')} AS pickup_month"),
        group_keys,
        trip_count="count(*)",
        fare_total="sum(fare_amount)",
        tip_total="sum(tip_amount)",
    )
    return totals_df.selectExpr(
        *group_keys,
        "trip_count",
        "trip_count / sum(trip_count) OVER (PARTITION BY service_type, pickup_month) AS trip_share",
        "fare_total",
        "tip_total",
        f"{_safe_ratio_sql('tip_total', 'fare_total')} AS tip_rate",
    )


def _filter_service_months(
    revenue_df: DataFrame, service_type: str, months: Interval
) -> DataFrame:
    return filter_interval(revenue_df, "revenue_month", months).filter(
        F.col("service_type") == service_type
    )


def _select_monthly_totals(revenue_df: DataFrame) -> DataFrame:
    return revenue_df.filter("revenue_month IS NOT NULL").selectExpr(
        *REVENUE_KEY,
        "revenue_monthly_total_amount AS revenue",
        "total_monthly_trips AS trip_count",
    )


def _safe_ratio_sql(numerator: str, denominator: str) -> str:
    """Build a SQL ratio that is null unless the denominator is positive.

    Casts to double because dividing two maximum-precision decimals keeps only six decimal places.
    """
    return f"IF({denominator} > 0, DOUBLE({numerator}) / DOUBLE({denominator}), NULL)"
