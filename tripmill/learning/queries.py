"""Named queries that fit models to the trips in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions.quoting import literal
from tripmill.learning import demand, fares, zones
from tripmill.learning.durations import PLAUSIBLE_TRIP_FILTER, DurationModel
from tripmill.learning.evaluation import report_holdout_error
from tripmill.models.derived import TripData
from tripmill.models.interval import daily_report
from tripmill.periods import Interval
from tripmill.scratch import materialized

TRAINING_CUTOFF = datetime(2020, 1, 1)
DEMAND_HISTORY = Interval.of_months("2024-10", "2025-02")
DEMAND_HORIZON = Interval.of_months("2025-03")


def fare_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's metered fare rates and the revenue lost on its zero-fare trips."""
    columns = (
        "service_type rate_code_id trip_distance trip_duration_minutes fare_amount"
    )
    return fares.fit_fare_rate_model(TripData(spark, data_dir).fact(*columns.split()))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on trips before 2020 and return actual and predicted minutes for trips from 2020 onwards."""
    output_columns = "service_type vendor_id pickup_datetime pickup_location_id trip_duration_minutes".split()
    fact = TripData(spark, data_dir).fact(
        *output_columns, "dropoff_location_id", "trip_distance"
    )
    trips = materialized(fact.filter(PLAUSIBLE_TRIP_FILTER))
    model = DurationModel.fit(
        trips.filter(f"pickup_datetime < {literal(TRAINING_CUTOFF)}")
    )
    predictions = model.predict(
        trips.filter(f"pickup_datetime >= {literal(TRAINING_CUTOFF)}")
    )
    report_holdout_error(
        predictions, "trip_duration_minutes", "predicted_minutes", "baseline_minutes"
    )
    return predictions.selectExpr(*output_columns, "predicted_minutes")


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast daily trips per taxi type for March 2025, training on the previous five months."""
    report = daily_report(TripData(spark, data_dir).staged())
    forecast = demand.forecast_daily_demand(report, DEMAND_HISTORY, DEMAND_HORIZON)
    report_holdout_error(
        forecast, "actual_trips", "forecast_trips", "baseline_trips", ["taxi_type"]
    )
    return forecast.drop("baseline_trips")


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank in the pickup-to-dropoff trip graph."""
    data = TripData(spark, data_dir)
    return zones.compute_zone_pagerank(
        data.fact("pickup_location_id", "dropoff_location_id"), data.zones()
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their time-of-day demand profile."""
    data = TripData(spark, data_dir)
    return zones.cluster_zones_by_demand(
        data.fact("pickup_location_id", "pickup_datetime"), data.zones()
    )
