"""Daily trip forecasts, used to estimate the expected volume of the next load."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from tripmill.functions.quoting import literal
from tripmill.functions.times import within
from tripmill.operators.filters import filter_interval
from tripmill.periods import Interval
from tripmill.scratch import materialized

RECENT_DAYS = 28

# Fraction of the recent deviation from the baseline that carries over into the forecast.
PERSISTENCE = 0.5


def forecast_daily_demand(
    report: DataFrame, history: Interval, horizon: Interval
) -> DataFrame:
    """Forecast trips for every day of ``horizon``, for each taxi type with trips in ``history``.

    The baseline is the historical day-of-week mean, counting days without trips as 0. The forecast
    adjusts it towards the level of the last four weeks, using the median deviation for robustness
    to outliers. ``actual_trips`` comes from the daily ``report`` and is returned for evaluation only.
    """
    report = materialized(report.select("taxi_type", "trip_date", "trip_count"))
    last_day = (horizon.end - timedelta.resolution).date()
    date_spine = (
        filter_interval(report, "trip_date", history)
        .select("taxi_type")
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence({literal(history.start.date())}, {literal(last_day)})) AS trip_date",
        )
    )
    daily_counts = date_spine.join(
        report, ["taxi_type", "trip_date"], "left"
    ).selectExpr("taxi_type", "trip_date", "coalesce(trip_count, 0) AS actual_trips")
    recent_interval = Interval(
        max(history.start, history.end - timedelta(days=RECENT_DAYS)), history.end
    )
    history_trips = f"IF({within('trip_date', history)}, actual_trips, NULL)"
    deviation = f"IF({within('trip_date', recent_interval)}, try_divide(actual_trips, baseline_trips) - 1, NULL)"
    forecast = (
        daily_counts.selectExpr(
            "*",
            f"avg({history_trips}) OVER (PARTITION BY taxi_type, weekday(trip_date)) AS baseline_trips",
        )
        .selectExpr(
            "*",
            f"coalesce(median({deviation}) OVER (PARTITION BY taxi_type), 0) AS departure",
        )
        .selectExpr(
            "* EXCEPT (departure)",
            f"baseline_trips * (1 + {PERSISTENCE} * departure) AS forecast_trips",
        )
    )
    return filter_interval(forecast, "trip_date", horizon)
