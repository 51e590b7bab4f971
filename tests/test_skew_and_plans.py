"""Scalability tests: skewed keys are split or reduced before the shuffle, and scans prune unneeded data."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from tests.support import collect_multiset, data_files, frame, get_physical_plan
from tripmill.models import staging
from tripmill.models.derived import TripData
from tripmill.operators import joins
from tripmill.plans.mart_build import TARGETS, read_trips_after
from tripmill.plans.monthly_load import MonthlyLoad
from tripmill.reports import queries as reports
from tripmill.schemas import SOURCE_TABLES
from tripmill.session import changed_settings
from tripmill.tables.incremental import merge_insert_only
from tripmill.tables.layout import Layout

ROW_COUNT = 240_000

# Spark size thresholds, scaled down to match the test data volume.
LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, ROW_COUNT, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )


@pytest.mark.parametrize(
    ("step", "expected_rows"),
    [
        (lambda df: joins.anti_join(df, df.filter("key > 0"), ["key"]), ROW_COUNT // 3),
        (lambda df: joins.semi_join(df, df, ["key"]), ROW_COUNT),
        (lambda df: joins.keep_least(df, ["key"], "payload"), 2 * ROW_COUNT // 3 + 1),
        (
            lambda df: joins.join_summary(df, ["key"], "copies > 1", copies="count(*)"),
            ROW_COUNT // 3,
        ),
    ],
    ids=["anti_join", "semi_join", "keep_least", "join_summary"],
)
def test_aqe_splits_skewed_join_partition(spark, hot_rows, step, expected_rows):
    with changed_settings(spark, LOW_THRESHOLD_CONF):
        result = step(hot_rows).selectExpr("count(*)", "max(payload)")
        assert result.collect()[0][0] == expected_rows
        assert "skew=true" in get_physical_plan(result)


def test_skewed_partition_is_written_by_multiple_tasks(spark, namespace, hot_rows):
    trips = hot_rows.selectExpr(
        "TIMESTAMP_NTZ '2019-01-01 00:00:00' + make_dt_interval(key % 6) AS time",
        "payload",
    )
    with changed_settings(spark, LOW_THRESHOLD_CONF):
        table = namespace.table("trips").replace(trips, Layout("time", "day"))
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in data_files(table.location)
    ]
    assert sum(rows_per_file) == ROW_COUNT
    assert max(rows_per_file) < ROW_COUNT / 10


def test_highly_compressible_duplicates_are_spread_across_files(
    spark, namespace, landing, hot_rows
):
    trips = hot_rows.selectExpr(
        "TIMESTAMP_NTZ '2019-01-01 00:00:00' + make_dt_interval(0, 0, 0, key * 5) AS time",
        "IF(key = 0, 'fhv_tripdata_2019-01.parquet', 'fhv_tripdata_2019-02.parquet') AS source_file",
    )
    layout = Layout("time", "day", keeps_copies=True)
    replaced_table = namespace.table("replaced").replace(trips, layout)
    merged_table = namespace.table("merged").replace(
        trips.filter("time > '2019-01-10'"), layout
    )
    merge_insert_only(merged_table, trips, ["time"])
    landing.land_parquet(trips)
    for output_dir in (replaced_table.location, merged_table.location, landing.root):
        rows_per_file = [
            pq.read_metadata(path).num_rows for path in data_files(output_dir)
        ]
        assert sum(rows_per_file) == ROW_COUNT
        assert max(rows_per_file) <= ROW_COUNT / 4


def test_fact_plan_has_single_shuffle_with_map_side_deduplication(spark, sample_dir):
    plan = get_physical_plan(TripData(spark, sample_dir).fact())
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.MULTILINE)) == 3
    assert "Python" not in plan


def test_lookups_above_broadcast_threshold_use_shuffle_join(spark, awkward_dir):
    data = TripData(spark, awkward_dir)
    expected = collect_multiset(data.fact())
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        assert "Broadcast" not in get_physical_plan(data.fact())
        assert collect_multiset(data.fact()) == expected


def test_report_scans_only_required_service_year_and_columns(spark, sample_dir):
    plan = get_physical_plan(reports.best_revenue_zone(spark, sample_dir))
    assert "yellow_tripdata" not in plan
    assert "GreaterThanOrEqual(lpep_pickup_datetime,2020-01-01" in plan
    (read_schema,) = re.findall(r"ReadSchema: struct<(vendorid.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "vendorid",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "pulocationid",
        "total_amount",
    ]


def test_dev_and_incremental_builds_prune_source_partitions(spark, landing, namespace):
    sources = {
        table.name: table
        for table in map(MonthlyLoad(landing, namespace).table, ["green", "yellow"])
    }
    payments = frame(spark, SOURCE_TABLES["payment_type_lookup"])
    sources["payment_type_lookup"] = namespace.table("payments").replace(payments)
    dev_df = staging.stg_green.publish(
        namespace, sources["green_tripdata"], pickups=TARGETS["dev"]
    ).read()
    incremental_df = read_trips_after(sources, "TIMESTAMP_NTZ '2019-01-01 08:00:00'")
    for df, expected_scans in ((dev_df, 1), (incremental_df, 2)):
        assert (
            len(
                re.findall(
                    r"PartitionFilters: .*pickup_date#\d+ >= 2019-01-01",
                    get_physical_plan(df),
                )
            )
            == expected_scans
        )


@pytest.mark.parametrize(
    "column",
    ["dropoff_zone", "trip_duration_minutes", "payment_type_description", "mta_tax"],
)
def test_projected_fact_matches_full_fact(spark, awkward_dir, column):
    data = TripData(spark, awkward_dir)
    assert collect_multiset(data.fact("trip_id", column)) == collect_multiset(
        data.fact(), "trip_id", column
    )
