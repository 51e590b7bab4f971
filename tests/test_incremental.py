"""Test incremental table writers for correctness, preservation of unaffected data, and idempotency."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import at, collect_multiset, data_files, frame
from tripmill.errors import ConfigurationError
from tripmill.periods import Interval
from tripmill.tables import incremental
from tripmill.tables.layout import Layout

KEY_COLUMNS = ["time", "vendor"]
JANUARY = "2019-01-10 08:00"
FEBRUARY = "2019-02-10 08:00"
MARCH = "2019-03-10 02:30"


@pytest.fixture
def trips(spark):
    return lambda *rows: frame(
        spark, "time TIMESTAMP_NTZ, vendor BIGINT, note STRING", *rows
    )


@pytest.fixture
def stored(namespace, trips):
    return lambda *rows, grain="month": namespace.table("trips").replace(
        trips(*rows), Layout("time", "part", grain)
    )


def notes(table):
    return collect_multiset(table.read(), "note")


def list_partition_files(table, partition):
    return {
        path
        for path in data_files(table.location)
        if path.parent.name == f"part={partition}"
    }


def test_insert_only_keeps_batch_duplicates_never_updates_and_is_idempotent(
    stored, trips
):
    table = stored((JANUARY, 1, "old"), (None, None, "old"))
    batch_df = trips(
        (JANUARY, 1, "changed"),
        (None, None, "changed"),
        (JANUARY, None, "new"),
        (JANUARY, None, "new"),
    )
    original_files = data_files(table.location)
    for _ in range(2):
        incremental.merge_insert_only(table, batch_df, KEY_COLUMNS)
        assert notes(table) == {"old": 2, "new": 2}
    assert original_files < data_files(table.location)


def test_unregistered_partition_from_interrupted_run_causes_no_duplicates(
    spark, stored, trips
):
    table = stored((JANUARY, 1, "old"))
    batch_df = trips((FEBRUARY, 1, "new"))
    batch_df.write.parquet(str(table.location / "part=2019-02-01"))
    incremental.merge_insert_only(table, batch_df, KEY_COLUMNS)
    assert notes(table) == {"old": 1, "new": 1}


def test_stale_task_output_from_killed_run_is_not_committed(stored, trips):
    table = stored((JANUARY, 1, "old"))
    batch_df = trips((FEBRUARY, 1, "new"))
    batch_df.write.parquet(
        str(
            table.location
            / "_temporary/0/task_202401010000_0001_m_000000/part=2019-02-01"
        )
    )
    incremental.merge_insert_only(table, batch_df, KEY_COLUMNS)
    assert notes(table) == {"old": 1, "new": 1}


def test_upsert_rewrites_only_partitions_with_matching_keys(stored, trips):
    table = stored(
        (JANUARY, 1, "kept"),
        (FEBRUARY, 1, "old"),
        (FEBRUARY, 2, "kept"),
        (None, None, "old"),
    )
    batch_df = trips(
        (JANUARY, 2, "late"),
        (FEBRUARY, 1, None),
        (None, None, "changed"),
        (MARCH, 1, "new"),
    )
    january_files = list_partition_files(table, "2019-01-01")
    expected = Counter(["kept", "kept", "late", None, "changed", "new"])

    incremental.merge_upsert(table, batch_df, KEY_COLUMNS)
    assert notes(table) == expected
    assert january_files < list_partition_files(table, "2019-01-01")
    assert (table.location / "_pending").children() == []
    incremental.merge_upsert(table, batch_df, KEY_COLUMNS)
    assert notes(table) == expected


def test_upsert_accepts_batch_derived_from_target_table(stored):
    table = stored((JANUARY, 1, "x"))
    updated_df = table.read().selectExpr("time", "vendor", "concat(note, '!') AS note")
    incremental.merge_upsert(
        table,
        updated_df.union(
            updated_df.selectExpr("time + INTERVAL 1 MONTH", "vendor", "note")
        ),
        KEY_COLUMNS,
    )
    assert notes(table) == {"x!": 2}


def test_upsert_rewrites_only_files_with_changed_rows(spark, stored, trips):
    table = stored((JANUARY, 1, "kept"), (FEBRUARY, 1, "kept"))
    original_files = data_files(table.location)
    table.append(trips((JANUARY, 2, "old"), (JANUARY, 3, "neighbour")))
    original_conf = spark.conf.getAll

    incremental.merge_upsert(
        table, trips((JANUARY, 2, "changed"), (FEBRUARY, 1, "kept")), KEY_COLUMNS
    )
    (rewritten_file,) = data_files(table.location) ^ original_files
    assert sorted(pq.ParquetFile(rewritten_file).read()["note"].to_pylist()) == [
        "changed",
        "neighbour",
    ]
    incremental.merge_upsert(table, trips((JANUARY, 2, "changed")), KEY_COLUMNS)
    assert data_files(table.location) == original_files | {rewritten_file}
    assert spark.conf.getAll == original_conf


def test_upsert_moves_key_across_partitions_without_duplicates(stored, trips):
    table = stored((JANUARY, 1, "old"), (MARCH, 2, "kept"))
    incremental.merge_upsert(table, trips((FEBRUARY, 1, "moved")), ["vendor"])
    assert notes(table) == {"moved": 1, "kept": 1}
    assert table.partitions() == {date(2019, 2, 1), date(2019, 3, 1)}


def test_upsert_rejects_unpartitioned_table(namespace, trips):
    with pytest.raises(ConfigurationError, match="layout"):
        incremental.merge_upsert(
            namespace.table("plain").replace(trips()), trips(), KEY_COLUMNS
        )


@pytest.mark.parametrize("grain", ["day", "month"])
def test_replace_interval_clears_entire_interval_even_where_batch_has_no_rows(
    stored, trips, grain
):
    in_range = [
        "2019-01-10 12:00",
        "2019-01-11",
        "2019-02-01",
        "2019-02-28 23:59:59.999999",
    ]
    out_of_range = ["2019-01-10 11:59:59", "2019-03-01", None]
    table = stored(
        *((ts, 1, "old") for ts in in_range),
        *((ts, 1, "kept") for ts in out_of_range),
        grain=grain,
    )
    march_files = list_partition_files(table, "2019-03-01")
    interval = Interval.of("2019-01-10 12:00", "2019-03-01")

    for _ in range(2):
        incremental.replace_interval(table, trips(("2019-01-20", 1, "new")), interval)
        assert notes(table) == {"kept": 3, "new": 1}
    assert date(2019, 2, 1) not in table.partitions()
    assert list_partition_files(table, "2019-03-01") == march_files


def test_replace_interval_rejects_out_of_range_row_before_modifying_table(
    stored, trips
):
    table = stored((JANUARY, 1, "old"), (FEBRUARY, 1, "old"))
    with pytest.raises(PySparkException, match="has a row outside"):
        incremental.replace_interval(
            table, trips((FEBRUARY, 1, "stray")), Interval.of_months("2019-01")
        )
    assert notes(table) == {"old": 2}


def test_replace_interval_ignores_out_of_range_rows_filtered_upstream(
    spark, namespace, stored, trips
):
    table = stored((JANUARY, 1, "old"))
    source_df = (
        namespace.table("source")
        .replace(trips((JANUARY, 0, "new"), (FEBRUARY, 7, "unwanted")))
        .read()
    )
    batch_df = source_df.join(spark.range(1).toDF("vendor"), "vendor")
    incremental.replace_interval(table, batch_df, Interval.of_months("2019-01"))
    assert notes(table) == {"new": 1}


@pytest.mark.parametrize("grain", ["day", "month"])
def test_incremental_writers_handle_min_and_max_timestamps(stored, trips, grain):
    table = stored((datetime.min, 1, "old"), grain=grain)
    incremental.merge_above_high_water_mark(
        table,
        trips((datetime.min, 1, "first"), (datetime.max, 1, "old")),
        KEY_COLUMNS,
        timedelta(1),
    )
    incremental.merge_above_high_water_mark(
        table, trips((datetime.max, 2, "at the mark")), KEY_COLUMNS
    )
    incremental.merge_upsert(table, trips((datetime.max, 1, "last")), KEY_COLUMNS)
    incremental.replace_interval(table, trips(), Interval.of_year(2019))
    assert notes(table) == {"first": 1, "last": 1}


@pytest.mark.parametrize(
    ("lookback", "expected"),
    [
        (timedelta(), ["old", "old", "after"]),
        (timedelta(days=31), ["old", "changed", "at", "before", "after"]),
    ],
)
def test_merges_only_rows_strictly_above_high_water_mark_minus_lookback(
    stored, trips, lookback, expected
):
    table = stored((JANUARY, 1, "old"), (FEBRUARY, 1, "old"))
    batch_df = trips(
        *[
            (JANUARY, 1, "too old"),
            (None, 1, "undated"),
            ("2019-01-10 08:00:00.000001", 1, "before"),
        ],
        *[
            (FEBRUARY, 1, "changed"),
            (FEBRUARY, 2, "at"),
            ("2019-02-10 08:00:00.000001", 1, "after"),
        ],
    )
    assert incremental.high_water_mark(table) == at(FEBRUARY)
    for _ in range(2):
        incremental.merge_above_high_water_mark(table, batch_df, KEY_COLUMNS, lookback)
        assert notes(table) == Counter(expected)


def test_table_without_high_water_mark_is_rebuilt(stored, trips):
    table = stored((None, 1, "old"))
    incremental.merge_above_high_water_mark(
        table, trips((None, 2, "undated"), (JANUARY, 1, "new")), KEY_COLUMNS
    )
    assert notes(table) == {"undated": 1, "new": 1}


def test_schema_evolution_adds_columns_without_rewriting_files(spark, stored):
    table = stored((JANUARY, 1, "old"))
    original_files = data_files(table.location)
    batch_df = frame(
        spark,
        "fee DOUBLE, Vendor DOUBLE, time TIMESTAMP_NTZ",
        (1.75, 2.0, FEBRUARY),
        (0.0, 2.5, MARCH),
    )
    incremental.merge_above_high_water_mark(table, batch_df, KEY_COLUMNS)
    assert collect_multiset(table.read(), "vendor", "note", "fee") == Counter(
        [(1, "old", None), (2, None, 1.75), (None, None, 0.0)]
    )
    assert dict(table.dtypes)["vendor"] == "bigint"
    assert original_files < data_files(table.location)
