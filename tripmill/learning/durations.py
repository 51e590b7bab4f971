"""Trip duration prediction from features known at pickup.

Duration is distance times pace (minutes per mile), and pace is a product of factors for distance,
hour, pickup zone, dropoff zone and service. The factors are additive in log space, so each is fitted
as the mean residual of the previous ones: one small aggregate per factor, regardless of the number
of trips. The geometric mean is close to the median, which minimizes absolute error.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripmill.functions.quoting import literal
from tripmill.operators.aggregates import summarize
from tripmill.operators.joins import join_lookup
from tripmill.reports.trips import MAX_PLAUSIBLE_MILES
from tripmill.scratch import materialized

PLAUSIBLE_TRIP_FILTER = f"trip_distance > 0 AND trip_distance < {MAX_PLAUSIBLE_MILES} AND trip_duration_minutes BETWEEN 1 AND 180"

# Factor name -> (level expression, prior weight in trips), in fitting order. The prior shrinks each
# level's effect towards zero. Zones have high cardinality, so they need the strongest regularization.
_FACTORS = {
    "distance_band": ("floor(2 * log2(trip_distance))", 1),
    "hour_of_day": (
        "hour(pickup_datetime) + IF(weekday(pickup_datetime) >= 5, 24, 0)",
        3,
    ),
    "pickup_zone": ("pickup_location_id", 10),
    "dropoff_zone": ("dropoff_location_id", 10),
    "service": ("service_type", 10),
}
_FACTOR_LEVEL_EXPRS = [
    f"{level_expr} AS _{name}" for name, (level_expr, _) in _FACTORS.items()
]


@dataclass(frozen=True)
class DurationModel:
    """Fitted parameters: the overall paces (``None`` without training trips) and each factor's ``effect`` by ``level``."""

    log_pace: float | None
    minutes_per_mile: float | None
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        """Fit the model in a single scan of ``trips``, which must already be filtered to plausible trips."""
        group_stats = materialized(
            summarize(
                trips,
                _FACTOR_LEVEL_EXPRS,
                trips="count(*)",
                log_paces="sum(ln(trip_duration_minutes / DOUBLE(trip_distance)))",
                minutes="sum(trip_duration_minutes)",
                miles="sum(DOUBLE(trip_distance))",
            )
        )
        global_stats = group_stats.selectExpr(
            "sum(log_paces) / sum(trips)", "sum(minutes) / sum(miles)"
        )
        log_pace, minutes_per_mile = global_stats.first()
        group_stats = group_stats.selectExpr(
            "*", f"DOUBLE({literal(log_pace)}) AS _log_pace"
        )
        effects = {}
        for name, (_, prior_weight) in _FACTORS.items():
            smoothed_residual = (
                f"sum(log_paces - trips * _log_pace) / (sum(trips) + {prior_weight})"
            )
            effects[name] = materialized(
                summarize(group_stats, [f"_{name} AS level"], effect=smoothed_residual)
            )
            group_stats = _apply_factor_effect(group_stats, name, effects[name])
        return cls(log_pace, minutes_per_mile, effects)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``, and ``baseline_minutes`` based on the overall pace of the training set.

        A null or unseen level has no effect.
        """
        with_pace = trips.selectExpr(
            "*", *_FACTOR_LEVEL_EXPRS, f"DOUBLE({literal(self.log_pace)}) AS _log_pace"
        )
        for name, effects in self.effects.items():
            with_pace = _apply_factor_effect(with_pace, name, effects)
        return with_pace.selectExpr(
            *trips.columns,
            "DOUBLE(trip_distance) * exp(_log_pace) AS predicted_minutes",
            f"DOUBLE(trip_distance) * DOUBLE({literal(self.minutes_per_mile)}) AS baseline_minutes",
        )


def _apply_factor_effect(df: DataFrame, factor: str, effects: DataFrame) -> DataFrame:
    joined = join_lookup(
        df,
        effects,
        (f"_{factor}", "level"),
        {"_effect": "effect"},
        defaults={"_effect": 0.0},
    )
    return joined.selectExpr(
        "* EXCEPT (_log_pace, _effect)", "_log_pace + _effect AS _log_pace"
    )
