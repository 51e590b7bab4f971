"""Estimation of each service's metered fare rates from its trips."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from tripmill.learning.durations import PLAUSIBLE_TRIP_FILTER
from tripmill.operators.aggregates import summarize

METERED_RATE_CODE = 1
FARE_OUTLIER_THRESHOLD = 500

# Miles and minutes are treated as collinear if their unshared variance fraction (1 - r^2) is below this.
_COLLINEARITY_TOLERANCE = 1e-12

# Rounding errors from merging per-task means give a constant column a nonzero variance, far below this.
_ZERO_VARIANCE_TOLERANCE = 1e-22


def fit_fare_rate_model(fact: DataFrame) -> DataFrame:
    """Fit each service's base fare and per-mile and per-minute rates, and estimate revenue lost on zero-fare trips.

    With two predictors, least squares has a closed-form solution from means and covariances, so it takes
    one aggregation. The fitted values are null if miles and minutes are collinear or either is constant.
    """
    metered = fact.filter(
        f"rate_code_id = {METERED_RATE_CODE} AND {PLAUSIBLE_TRIP_FILTER}"
    )
    is_valid_fare = f"fare_amount > 0 AND fare_amount < {FARE_OUTLIER_THRESHOLD}"
    variables = {
        "miles": "trip_distance",
        "minutes": "trip_duration_minutes",
        "fare": "fare_amount",
    }
    moments = summarize(
        metered.selectExpr(
            "*",
            *(
                f"IF({is_valid_fare}, DOUBLE({column}), NULL) AS {name}"
                for name, column in variables.items()
            ),
        ),
        ["service_type"],
        training_trips="count(fare)",
        **{f"mean_{name}": f"avg({name})" for name in variables},
        **{
            f"{a}_{b}": f"covar_pop({a}, {b})"
            for a, b in combinations_with_replacement(variables, 2)
        },
        zero_fare_trips="count_if(fare_amount = 0)",
        unpaid_miles="sum(IF(fare_amount = 0, DOUBLE(trip_distance), 0))",
        unpaid_minutes="sum(IF(fare_amount = 0, trip_duration_minutes, 0))",
    ).filter("training_trips > 0")
    return moments.selectExpr(
        "*",
        "miles_miles * minutes_minutes - miles_minutes * miles_minutes AS spread",
        f"least(miles_miles, minutes_minutes) > {_ZERO_VARIANCE_TOLERANCE} AS both_vary",
        f"IF(both_vary AND spread > {_COLLINEARITY_TOLERANCE} * miles_miles * minutes_minutes, spread, NULL) AS determinant",
        "(miles_fare * minutes_minutes - minutes_fare * miles_minutes) / determinant AS per_mile",
        "(minutes_fare * miles_miles - miles_fare * miles_minutes) / determinant AS per_minute",
        "mean_fare - per_mile * mean_miles - per_minute * mean_minutes AS base_fare",
        "fare_fare - per_mile * miles_fare - per_minute * minutes_fare AS squared_error",
    ).selectExpr(
        "service_type",
        "training_trips",
        "base_fare",
        "per_mile",
        "per_minute",
        "sqrt(IF(squared_error < 0, 0, squared_error)) AS rmse",
        "zero_fare_trips",
        "base_fare * zero_fare_trips + per_mile * unpaid_miles + per_minute * unpaid_minutes AS missing_fare",
    )
