"""Tests for seed loads, the three warehouse table variants, and JDBC reads and writes."""

from __future__ import annotations

from collections import Counter
from datetime import date
from math import inf, nan

import pytest

from tests.support import collect_multiset, data_files, frame, trip
from tripmill.errors import ChecksFailedError, IncompleteLoadError
from tripmill.plans.seeds import load_seeds
from tripmill.plans.warehouse_load import load_warehouse, reload_months
from tripmill.schemas import INTEGER, SOURCE_TABLES, TEXT, build_schema
from tripmill.sources.jdbc import Database
from tripmill.sources.monthly import MonthlyFile
from tripmill.tables.table import Table


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    return Database.of_session(spark, str(tmp_path_factory.mktemp("database")))


def test_seed_with_duplicate_key_does_not_replace_table(namespace, tmp_path):
    seeds = {"codes": build_schema(code=INTEGER, label=TEXT)}
    (tmp_path / "codes.csv").write_bytes(b'code,label\r\n1,""\r\n2,\r\n')
    table = load_seeds(namespace, str(tmp_path), seeds)["codes"]
    (tmp_path / "codes.csv").write_text("code,label\n1,a\n1,b\n")
    with pytest.raises(ChecksFailedError, match="unique on codes.code"):
        load_seeds(namespace, str(tmp_path), seeds)
    assert collect_multiset(table.read()) == Counter([(1, ""), (2, None)])


def test_warehouse_load_adds_new_months_without_duplicates(spark, namespace, tmp_path):
    monthly_rows = [
        trip(
            "yellow",
            None,
            f"2024-0{n}-01",
            source_file=f"yellow_tripdata_2024-0{n}.parquet",
        )
        for n in (1, 2)
    ]
    for batch in (monthly_rows[:1], monthly_rows):
        trips = frame(spark, SOURCE_TABLES["yellow_parquet_trips"], *batch)
        tables = load_warehouse(trips, "yellow", str(tmp_path), namespace)
    assert [
        collect_multiset(table.read(), "vendor_id", "pu_location_id")
        for table in tables.values()
    ] == [{(1, 1): 2}] * 3
    assert (
        tmp_path
        / namespace.name
        / "yellow_trips"
        / "yellow_tripdata_2024-02.parquet"
        / "_SUCCESS"
    ).exists()


def test_warehouse_load_overwrites_existing_month_unless_resuming(
    spark, namespace, tmp_path
):
    row = trip(
        "yellow", None, "2024-01-01", source_file="yellow_tripdata_2024-01.parquet"
    )
    for input_count, resume, expected_count in (
        (7, False, 7),
        (14, False, 14),
        (3, True, 14),
    ):
        trips = frame(
            spark, SOURCE_TABLES["yellow_parquet_trips"], *[row] * input_count
        )
        tables = load_warehouse(trips, "yellow", str(tmp_path), namespace, resume)
        assert [table.read().count() for table in tables.values()] == [
            expected_count
        ] * 3


def _make_yellow_trips(spark, *rows):
    """Build a DataFrame of 2024 yellow trips from (source file month, dropoff time) pairs."""
    trips = [
        trip(
            "yellow",
            None,
            dropoff,
            source_file=f"yellow_tripdata_2024-0{month}.parquet",
        )
        for month, dropoff in rows
    ]
    return frame(spark, SOURCE_TABLES["yellow_parquet_trips"], *trips)


def _collect_dropoff_days(tables):
    return [
        collect_multiset(table.read(), "day(tpep_dropoff_datetime)")
        for table in tables.values()
    ]


def test_reload_rewrites_only_affected_partitions(spark, namespace, tmp_path):
    load_args = "yellow", str(tmp_path), namespace
    initial_df = _make_yellow_trips(
        spark,
        (1, "2024-01-01"),
        (1, "2024-01-02"),
        (2, "2024-01-02"),
        (2, "2024-01-03"),
        (2, None),
    )
    optimized = load_warehouse(initial_df, *load_args)["optimized"]
    january_dir = (
        tmp_path / namespace.name / "yellow_trips" / "yellow_tripdata_2024-01.parquet"
    )
    unaffected_dirs = [january_dir, optimized.location / "dropoff_date=2024-01-01"]
    files_before = list(map(data_files, unaffected_dirs))

    for _ in range(2):
        assert (
            _collect_dropoff_days(
                reload_months(_make_yellow_trips(spark, (2, "2024-02-04")), *load_args)
            )
            == [{1: 1, 2: 1, 4: 1}] * 3
        )
    reloaded_tables = reload_months(
        _make_yellow_trips(spark),
        *load_args,
        delivered=[MonthlyFile.named("yellow_tripdata_2024-02.parquet")],
    )
    assert _collect_dropoff_days(reloaded_tables) == [{1: 1, 2: 1}] * 3
    assert optimized.partitions() == {date(2024, 1, 1), date(2024, 1, 2)}
    assert all(files_before) and list(map(data_files, unaffected_dirs)) == files_before


def test_reload_retry_after_crash_leaves_no_stale_rows(
    spark, namespace, tmp_path, monkeypatch
):
    def simulate_crash(*args, **kwargs):
        raise InterruptedError

    load_args = ("yellow", str(tmp_path), namespace)
    corrected_df = _make_yellow_trips(spark, (2, "2024-02-04"))
    load_warehouse(_make_yellow_trips(spark, (2, "2024-01-03")), *load_args)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "overwrite_partitions", simulate_crash)
        reload_months(corrected_df, *load_args)
    assert (
        _collect_dropoff_days(reload_months(corrected_df, *load_args)) == [{4: 1}] * 3
    )


def test_partitioned_jdbc_read_is_balanced_and_complete_with_skewed_values(
    spark, database
):
    df = spark.range(2048).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id * id END AS zone",
        "TIMESTAMP_NTZ '2019-03-09 00:00:00.000001' + make_dt_interval(IF(id = 0, 20000, 2), 0, id) AS time",
    )
    database.replace_table("sliced", df)
    assert (
        collect_multiset(database.read_table("sliced", "zone"))
        == collect_multiset(database.read_table("sliced", "time"))
        == collect_multiset(df)
    )
    partition_sizes = collect_multiset(
        database.read_table("sliced", "time"), "spark_partition_id()"
    ).values()
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.1 * min(
        partition_sizes
    )
    assert (
        database.read_query('SELECT * FROM sliced WHERE "zone" < 0', "time").collect()
        == []
    )


def test_jdbc_load_retries_after_duplicate_task_commit(spark, database, monkeypatch):
    original_overwrite = Database._overwrite
    duplicate_flags = [True, False, True, True, True]

    def flaky_overwrite(self, name, df, batch_rows):
        original_overwrite(
            self, name, df.union(df) if duplicate_flags.pop(0) else df, batch_rows
        )

    monkeypatch.setattr(Database, "_overwrite", flaky_overwrite)
    database.replace_table("retried", spark.range(3))
    assert collect_multiset(database.read_table("retried")) == Counter([0, 1, 2])
    with pytest.raises(IncompleteLoadError):
        database.replace_table("retried", spark.range(3))
