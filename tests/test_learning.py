"""Test fitted models for holdout accuracy, data leakage, and handling of degenerate inputs."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from tests.brute_force import brute_force_pagerank
from tests.support import at, collect_multiset, frame, run_sql, trip, write_tables
from tripmill.learning import queries
from tripmill.learning.demand import forecast_daily_demand
from tripmill.learning.durations import DurationModel
from tripmill.learning.evaluation import report_holdout_error
from tripmill.learning.fares import fit_fare_rate_model
from tripmill.learning.zones import cluster_zones_by_demand
from tripmill.schemas import FACT_TRIPS
from tripmill.specs import spec_sql


def query_fact_table(data_dir, query):
    return run_sql(data_dir, f"WITH fact AS ({spec_sql('fct_trips')}) {query}")[1]


def test_fare_model_recovers_exact_rates_and_returns_null_for_collinear_features(spark):
    def make_trip(service, miles, minutes, fare):
        values = {
            "trip_distance": miles,
            "trip_duration_minutes": minutes,
            "fare_amount": fare,
        }
        return {"service_type": service, "rate_code_id": 1, **values}

    trips = [
        make_trip("Green", miles, minutes, 3 + 2 * miles + minutes / 2)
        for miles in (1, 2, 4)
        for minutes in (5, 9)
    ]
    trips += [
        make_trip("Green", 10, 20, 0),
        make_trip("Green", 1, 5, 500),
        make_trip("Green", 0, 5, 9),
    ]
    trips += [make_trip("Never paid", 1, 5, 0)]
    trips += [
        make_trip("Yellow", step / 10, 3 * step, step * step) for step in (1, 2, 3, 7)
    ]
    fits = {
        row.service_type: row[1:]
        for row in fit_fare_rate_model(frame(spark, FACT_TRIPS, *trips)).collect()
    }
    assert fits == {
        "Green": pytest.approx((6, 3, 2, 0.5, 0, 1, 33), abs=1e-6),
        "Yellow": (4, *[None] * 4, 0, None),
    }


def test_fare_model_returns_null_for_constant_distance_across_partitions(spark):
    trips_df = spark.range(0, 4000, 1, 7).selectExpr(
        "STRING(id % 40) AS service_type",
        "1 AS rate_code_id",
        "0.1 + 0.37 * (id % 40) AS trip_distance",
        "1 + id % 13 AS trip_duration_minutes",
        "5 + id % 17 AS fare_amount",
    )
    assert collect_multiset(fit_fare_rate_model(trips_df), "per_mile") == {None: 40}


def test_duration_model_outperforms_average_pace_baseline(spark, sample_dir):
    valid_trip_filter = "trip_distance > 0 AND trip_distance < 100 AND trip_duration_minutes BETWEEN 1 AND 180"
    ((holdout_count, baseline_mae),) = query_fact_table(
        sample_dir,
        f"""SELECT count(*), avg(abs(trip_duration_minutes - trip_distance * (
                SELECT sum(trip_duration_minutes) / sum(trip_distance) FROM fact
                WHERE {valid_trip_filter} AND pickup_datetime < '2020-01-01')))
            FROM fact WHERE {valid_trip_filter} AND pickup_datetime >= '2020-01-01'""",
    )
    rows = queries.trip_duration_model(spark, sample_dir).collect()
    assert len(rows) == holdout_count
    assert (
        np.mean(
            [abs(row.predicted_minutes - row.trip_duration_minutes) for row in rows]
        )
        < 0.8 * baseline_mae
    )


def test_duration_model_uses_pickup_hour_without_target_leakage(spark):
    def make_trip(hour, minutes, zone=1):
        pickup = at("2019-01-07") + timedelta(hours=hour)
        return dict(
            pickup_datetime=pickup,
            trip_distance=2,
            trip_duration_minutes=minutes,
            pickup_location_id=zone,
        )

    model = DurationModel.fit(
        frame(spark, FACT_TRIPS, *[make_trip(3, 6), make_trip(17, 18)] * 200)
    )
    holdout_df = frame(
        spark,
        FACT_TRIPS,
        make_trip(3, 1),
        make_trip(3, 180),
        make_trip(17, 9, zone=None),
        make_trip(17, 9, zone=99),
    )
    assert collect_multiset(model.predict(holdout_df), "round(predicted_minutes)") == {
        6: 2,
        18: 2,
    }


def test_duration_model_predicts_null_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        green_tripdata=[
            trip("green", "2020-05-01", "2020-05-01 00:10", trip_distance=1)
        ],
    )
    assert collect_multiset(
        queries.trip_duration_model(spark, data_dir), "predicted_minutes"
    ) == {None: 1}


def test_forecast_tracks_level_shift_and_ignores_outlier_without_data_leakage(spark):
    rng = random.Random(2)
    days = [date(2024, 10, 1) + timedelta(days=offset) for offset in range(182)]
    base_counts = {
        day: 100 + 30 * (day.weekday() == 5) + rng.randrange(10) for day in days
    }
    scenarios = {
        "steady": base_counts,
        "rising": {
            day: count + 40 * (day >= date(2025, 2, 1))
            for day, count in base_counts.items()
        },
        "freak day": base_counts | {date(2025, 2, 20): 9000},
        "gone in March": {
            day: count for day, count in base_counts.items() if day.month != 3
        },
        "new in March": {date(2025, 3, 5): 1},
    }
    rows = [
        (name, day, count)
        for name, series in scenarios.items()
        for day, count in series.items()
    ]
    report_df = frame(
        spark, "taxi_type STRING, trip_date DATE, trip_count BIGINT", *rows
    )
    forecast_df = forecast_daily_demand(
        report_df, queries.DEMAND_HISTORY, queries.DEMAND_HORIZON
    )

    errors = report_holdout_error(
        forecast_df, "actual_trips", "forecast_trips", "baseline_trips", ["taxi_type"]
    )
    assert {error.taxi_type: error.held_out_rows for error in errors} == dict.fromkeys(
        list(scenarios)[:4], 31
    )
    error_ratios = {
        error.taxi_type: error.model_error / error.baseline_error for error in errors
    }
    assert error_ratios["rising"] < 0.6 and max(error_ratios.values()) < 1.2
    same_history_df = forecast_df.filter("taxi_type IN ('steady', 'gone in March')")
    assert set(
        collect_multiset(same_history_df, "trip_date", "forecast_trips").values()
    ) == {2}


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_forecast_error_is_within_tolerance_of_weekday_mean_baseline(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    daily_counts = Counter(
        {
            (taxi_type, day): count
            for day, taxi_type, count, _ in run_sql(data_dir, spec_sql("daily_report"))[
                1
            ]
        }
    )
    history = [date(2024, 10, 1) + timedelta(days=offset) for offset in range(151)]
    rows = queries.daily_demand_forecast(spark, data_dir).collect()
    for taxi_type in ("yellow", "green"):
        march_rows = [row for row in rows if row.taxi_type == taxi_type]
        weekday_means = [
            np.mean(
                [
                    daily_counts[taxi_type, day]
                    for day in history
                    if day.weekday() == weekday
                ]
            )
            for weekday in range(7)
        ]
        baseline_mae = np.mean(
            [
                abs(weekday_means[row.trip_date.weekday()] - row.actual_trips)
                for row in march_rows
            ]
        )
        assert len(march_rows) == 31
        assert all(
            row.actual_trips == daily_counts[taxi_type, row.trip_date]
            and row.forecast_trips >= 0
            for row in march_rows
        )
        assert (
            np.mean([abs(row.forecast_trips - row.actual_trips) for row in march_rows])
            <= 1.2 * baseline_mae + 0.5
        )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_zone_scores_match_brute_force_pagerank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    zones = dict(run_sql(data_dir, "SELECT locationid, zone_name FROM taxi_zones")[1])
    routes = query_fact_table(
        data_dir,
        "SELECT pickup_location_id, dropoff_location_id, count(*) FROM fact GROUP BY ALL",
    )
    edges = [
        (source, target, count)
        for source, target, count in routes
        if source in zones and target in zones
    ]
    scores = brute_force_pagerank(list(zones), edges)
    expected = [
        (
            zone,
            name,
            *(sum(e[2] for e in edges if e[endpoint] == zone) for endpoint in (0, 1)),
            pytest.approx(scores[zone]),
        )
        for zone, name in sorted(zones.items())
    ]
    assert (
        sorted(map(tuple, queries.zone_flow_rank(spark, data_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_each_zone_is_assigned_to_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pickups = query_fact_table(
        data_dir,
        """SELECT locationid, list(hour(pickup_datetime)) FROM fact JOIN taxi_zones ON locationid = pickup_location_id
           WHERE pickup_datetime IS NOT NULL GROUP BY ALL ORDER BY 1""",
    )
    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for _, hours in pickups]
    )
    rows = sorted(queries.zone_demand_clusters(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [
        (zone, len(hours), p.argmax()) for (zone, hours), p in zip(pickups, profiles)
    ]

    cluster_ids = np.array([row.cluster_id for row in rows])
    assert list(dict.fromkeys(cluster_ids)) == [0, 1, 2, 3]
    distances = np.array(
        [
            np.linalg.norm(profiles - profiles[cluster_ids == k].mean(axis=0), axis=1)
            for k in range(4)
        ]
    )
    assert [row.distance_to_centre for row in rows] == pytest.approx(
        distances.min(axis=0)
    )


@pytest.mark.parametrize(
    ("hours", "expected"), [([], []), ([8, 8], [0, 0]), ([9, 8, 9, 7], [0, 1, 0, 2])]
)
def test_cluster_count_does_not_exceed_distinct_profile_count(spark, hours, expected):
    pickups = [f"2019-01-01 {hour:02}:00" for hour in hours]
    trips = [
        {"pickup_location_id": zone, "pickup_datetime": pickup}
        for zone, pickup in enumerate(pickups)
    ]
    clusters_df = cluster_zones_by_demand(
        frame(spark, FACT_TRIPS, *trips), spark.range(9).toDF("location_id")
    )
    assert [row.cluster_id for row in sorted(clusters_df.collect())] == expected
