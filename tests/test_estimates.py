"""Check approximate and non-deterministic queries against exact results, within their error bounds."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from tests.support import at, collect_multiset, run_sql, trip, write_tables
from tripmill.reports import queries
from tripmill.specs import spec_sql


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write enough rows in one month to make the sketches approximate; a third are duplicates of one row."""
    rng = random.Random(5)
    rows = [
        trip(
            "yellow",
            at("2019-01-01") + timedelta(seconds=rng.randrange(35 * 86_400)),
            pulocationid=int(rng.paretovariate(1)),
            dolocationid=rng.choice([None, *range(30)]),
            fare_amount=round(rng.lognormvariate(2, 1), 2),
            tip_amount=rng.choice([None, 0, 0, -1, 2]),
        )
        for _ in range(30_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), yellow_tripdata=rows + rows[:1] * 15_000
    )


@pytest.fixture(params=["crowded_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, query, source="raw_taxi_trips"):
    return run_sql(data_dir, f"WITH trips AS ({spec_sql(source)}) {query}")[1]


def test_approx_distinct_trips_is_within_five_percent(spark, data_dir):
    exact_counts = run_exact_query(
        data_dir,
        """SELECT service_type, ifnull(strftime(pickup_month, '%Y-%m'), 'all'), count(*),
                  count(DISTINCT (vendor_id, pickup_datetime, pickup_location_id))
           FROM trips WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL
           GROUP BY service_type, ROLLUP (pickup_month)""",
    )
    expected = [
        (*key, pytest.approx(count, rel=0.05, abs=2))
        for *key, count in sorted(exact_counts)
    ]
    assert (
        sorted(map(tuple, queries.approx_distinct_trips(spark, data_dir).collect()))
        == expected
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = run_exact_query(
        data_dir,
        """SELECT service_type, pickup_month, measure, list(value ORDER BY value)
           FROM (UNPIVOT trips ON fare_amount, tip_amount, trip_distance INTO NAME measure VALUE value)
           WHERE pickup_month IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        tuple(row[:3]): row
        for row in queries.approx_fare_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(groups)
    for *key, values in groups:
        row, group_size = estimates[tuple(key)], len(values)
        assert row.value_count == group_size and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.002) * group_size + 1
            assert bisect_right(values, estimate) >= (quantile - 0.002) * group_size - 1


def test_approx_frequent_routes_matches_exact_counts(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT taxi_type, pickup_location_id, dropoff_location_id, count(*) AS n,
                  sum(count(*)) OVER (PARTITION BY taxi_type) AS total
           FROM trips WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
           GROUP BY 1, 2, 3 QUALIFY n * 500 >= total""",
        source="raw_trips_of_all_services",
    )
    assert collect_multiset(queries.approx_frequent_routes(spark, data_dir)) == Counter(
        expected
    )


def test_preview_returns_ten_rows_from_table(spark, awkward_dir):
    preview_rows = collect_multiset(queries.preview_trips(spark, awkward_dir))
    assert preview_rows.total() == 10
    assert preview_rows <= Counter(
        run_sql(
            awkward_dir, "SELECT pulocationid, dolocationid FROM yellow_parquet_trips"
        )[1]
    )


def test_scan_metrics_reflect_partition_and_column_pruning(spark, awkward_dir):
    cost = {
        (row.query, row.table_kind): row
        for row in queries.measured_scan_cost(spark, awkward_dir).collect()
    }
    ((row_count, vendor_count, day_count),) = run_sql(
        awkward_dir,
        """SELECT count(*), count(DISTINCT [vendorid]), count(DISTINCT tpep_dropoff_datetime::DATE)
           FROM yellow_parquet_trips WHERE tpep_dropoff_datetime::DATE BETWEEN '2024-03-01' AND '2024-03-15'""",
    )[1]
    pruned_scan = cost["vendors_in_range", "optimized"]
    full_scan = cost["routes", "optimized"]
    assert (pruned_scan.answer, pruned_scan.files_read, pruned_scan.rows_scanned) == (
        vendor_count,
        day_count,
        row_count,
    )
    assert (
        cost["vendors_in_range", "external"].answer
        == cost["vendors_in_range", "materialized"].answer
        == vendor_count
    )
    assert pruned_scan.file_bytes < full_scan.file_bytes
    assert (
        0
        < cost["pickup_locations", "optimized"].column_bytes
        < full_scan.column_bytes
        < full_scan.file_bytes
    )
