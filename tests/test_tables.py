from __future__ import annotations

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import collect_multiset, data_files, frame, get_physical_plan
from tripmill.errors import ContractError
from tripmill.periods import Interval
from tripmill.schemas import INTEGER, build_schema
from tripmill.tables.compaction import compact
from tripmill.tables.layout import Layout
from tripmill.tables.views import ViewModel

TRIPS_SCHEMA = "time TIMESTAMP_NTZ, vendor BIGINT"
DAILY_LAYOUT = Layout("time", "day", "day", ("vendor",))


def test_replace_clusters_files_and_preserves_null_timestamps(spark, namespace):
    rows = [("2024-03-01 10:00", vendor) for vendor in (3, 1, 2, 1)] + [
        (None, 1),
        ("2071-01-01", 1),
    ]
    namespace.table("trips").replace(frame(spark, TRIPS_SCHEMA, *rows), DAILY_LAYOUT)

    table = namespace.table("trips")
    assert table.layout == DAILY_LAYOUT
    assert table.partitions() == {date(2024, 3, 1), date(2071, 1, 1), None}
    vendors_per_file = sorted(
        pq.ParquetFile(path).read()["vendor"].to_pylist()
        for path in data_files(table.location)
    )
    assert vendors_per_file == [[1], [1], [1, 1, 2, 3]]


def test_interval_read_prunes_partitions(spark, namespace):
    timestamps = [
        "2024-02-29 23:59:59",
        "2024-03-01",
        "2024-03-15 23:59:59.999999",
        "2024-03-16",
    ]
    table = namespace.table("trips").replace(
        frame(spark, TRIPS_SCHEMA, *zip(timestamps, range(4))), DAILY_LAYOUT
    )
    for path in data_files(table.location):
        if path.parent.name in ("day=2024-02-29", "day=2024-03-16"):
            path.write_text("made-up damage: reading this would fail")
    assert collect_multiset(
        table.read(Interval.of_days("2024-03-01", "2024-03-15")), "vendor"
    ) == {1: 1, 2: 1}


def test_replace_drops_stale_partitions_and_can_read_from_target(spark, namespace):
    table = namespace.table("trips").replace(
        frame(spark, TRIPS_SCHEMA, ("2024-01-01", 1), ("2024-01-02", 2)), DAILY_LAYOUT
    )
    table.replace(table.read().filter("vendor = 2"), DAILY_LAYOUT)
    assert collect_multiset(table.scan(), "day", "vendor") == {(date(2024, 1, 2), 2): 1}
    assert len(data_files(table.location)) == 1


def test_failed_replace_preserves_original_and_leaves_no_staging_table(
    spark, namespace
):
    table = namespace.table("trips").replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(3).selectExpr("1 DIV id AS id"))
    assert collect_multiset(table.read()) == Counter([0, 1, 2])
    assert [entry.name for entry in spark.catalog.listTables(namespace.name)] == [
        "trips"
    ]


def test_append_aligns_by_name_and_rejects_schema_mismatch(spark, namespace):
    table = namespace.table("pairs").replace(frame(spark, "a INT, b INT", (1, 2)))
    files_before = data_files(table.location)
    table.append(frame(spark, "B INT, a INT", (4, 3)))
    with pytest.raises(ContractError, match="b, c"):
        table.append(frame(spark, "a INT, c INT", (5, 6)))
    assert collect_multiset(table.read()) == Counter([(1, 2), (3, 4)])
    assert files_before < data_files(table.location)


def test_external_table_reads_in_place_and_preserves_source_files(
    spark, namespace, tmp_path
):
    source = tmp_path / "codes" / "codes.csv"
    source.parent.mkdir()
    source.write_text("code\n1,ignored\n")
    for _ in range(2):
        table = namespace.table("codes")
        table.replace_with_external(
            str(source.parent), build_schema(code=INTEGER), "csv", header="true"
        )
    assert collect_multiset(table.read()) == {1: 1}
    assert source.exists()


def test_compaction_merges_small_files_and_skips_single_file_partitions(
    spark, namespace
):
    initial_df = frame(
        spark, TRIPS_SCHEMA, ("2024-01-01", 1), ("2024-01-02", 1), (None, 1)
    )
    table = namespace.table("trips").replace(initial_df, DAILY_LAYOUT)
    table.append(frame(spark, TRIPS_SCHEMA, ("2024-01-01", 1), (None, 2)))
    expected_rows = collect_multiset(table.read())
    unaffected_files = {
        path for path in data_files(table.location) if "01-02" in path.parent.name
    }

    assert collect_multiset(compact(table)) == Counter(
        [(date(2024, 1, 1), 2, 2, 1), (date(2024, 1, 2), 1, 0, 1), (None, 2, 2, 1)]
    )
    assert collect_multiset(table.read()) == expected_rows
    assert len(data_files(table.location)) == 3 and unaffected_files < data_files(
        table.location
    )
    assert collect_multiset(compact(table), "files_merged") == {0: 3}


def test_compaction_merges_small_files_without_rewriting_large_file(spark, namespace):
    large_df = spark.range(20_000).selectExpr(
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS time", "xxhash64(id) AS vendor"
    )
    table = namespace.table("trips").replace(large_df, DAILY_LAYOUT)
    (large_file,) = data_files(table.location)
    for vendor in range(3):
        table.append(frame(spark, TRIPS_SCHEMA, ("2024-01-01", vendor)))
    assert collect_multiset(compact(table, target_file_bytes=100_000)) == {
        (date(2024, 1, 1), 4, 3, 2): 1
    }
    assert large_file.exists()
    assert collect_multiset(compact(table)) == {(date(2024, 1, 1), 2, 2, 1): 1}
    assert table.read().count() == 20_003


@ViewModel
def doubled(rows, *, factor=2):
    return f"SELECT id * {factor} AS id FROM {rows}"


def test_published_view_reflects_source_table_changes(spark, namespace):
    table = namespace.table("numbers").replace(spark.range(2))
    view = doubled.publish(namespace, table, factor=10)
    table.replace(spark.range(3))
    assert spark.catalog.getTable(str(view)).tableType == "VIEW"
    assert collect_multiset(view.read()) == Counter([0, 10, 20])


def test_view_model_transform_drops_temp_views_and_keeps_input_cached(spark):
    cached_df = spark.range(3).filter("id > 0").persist()
    try:
        result = doubled(cached_df)
        assert collect_multiset(result) == Counter([2, 4])
        assert "InMemoryRelation" in get_physical_plan(result)
        assert spark.catalog.listTables("global_temp") == []
    finally:
        cached_df.unpersist()
