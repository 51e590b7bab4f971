"""Test how much data the fact table writers read, shuffle and store, using synthetic trips."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from itertools import product

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    at,
    collect_multiset,
    data_files,
    frame,
    run_sql,
    trip,
    write_tables,
)
from tripmill.models import mart
from tripmill.models.derived import TripData
from tripmill.named_queries import get_named_queries
from tripmill.operators import skew
from tripmill.specs import spec_sql
from tripmill.streaming.replay import replay
from tripmill.tables import incremental, positions
from tripmill.tables.layout import Layout

MONTHS = ["2019-01", "2019-08", "2019-12", "2020-02", "2020-03", "2020-04"]
TRIP_COUNT = 12_000


@pytest.fixture(scope="module")
def trips_dir(tmp_path_factory):
    """Write trips for the first day of each month, plus one late-arriving correction per month in the last file."""

    def make_record(month, second, file_month, total):
        pickup = at(f"{month}-01") + timedelta(seconds=second)
        return trip(
            "yellow",
            pickup,
            pickup,
            total_amount=total,
            source_file=f"yellow_tripdata_{file_month}.csv",
        )

    trip_counts = {
        month: 100 if month == "2019-12" else (TRIP_COUNT - 100) // 5
        for month in MONTHS
    }
    records = [
        make_record(month, second, month, 1)
        for month in MONTHS
        for second in range(trip_counts[month])
    ]
    records += [make_record(month, 70, MONTHS[-1], 2) for month in MONTHS]
    return write_tables(tmp_path_factory.mktemp("trips"), yellow_tripdata=records)


def sum_stage_metric(spark, metric, action):
    """Sum a Spark metric over the stages that ``action`` runs."""
    sc = spark.sparkContext

    def iter_stage_metrics():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        no_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
        stages = (
            sc._jsc.sc()
            .statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            stage = stages.next()
            yield stage.stageId(), getattr(stage, metric)()

    last_stage_id = max((stage_id for stage_id, _ in iter_stage_metrics()), default=-1)
    action()
    return sum(
        count for stage_id, count in iter_stage_metrics() if stage_id > last_stage_id
    )


@pytest.fixture
def shuffles_per_trip(spark, trips_dir):
    """Return a function that checks a query against its reference SQL and returns the shuffled rows per trip."""

    def verify_query(name):
        assert_same_rows(
            get_named_queries()[name](spark, trips_dir).collect(),
            run_sql(trips_dir, spec_sql(name))[1],
        )

    return (
        lambda name: sum_stage_metric(
            spark, "shuffleWriteRecords", lambda: verify_query(name)
        )
        / TRIP_COUNT
    )


def get_compression_codecs(folder):
    return {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in data_files(folder)
    }


def test_upsert_replaces_rows_by_position_in_file_batches(
    spark, namespace, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_REGROUPED_ROWS", 100)
    monkeypatch.setattr(positions, "MAX_BROADCAST_MASKS", 4)
    schema = "time TIMESTAMP_NTZ, id BIGINT, note STRING"
    times = [None, at("2019-01-01")]
    updated_ids = (0, 63, 64, 199)
    existing_rows = [
        (time, row_id, "old") for time in times for row_id in [*range(200), 0, 1]
    ]
    table = namespace.table("trips").replace(
        frame(spark, schema, *existing_rows), Layout("time", "day", compression="zstd")
    )
    batch = [
        (time, row_id, "new")
        for time in [*times, at("2019-01-02")]
        for row_id in updated_ids
    ]
    incremental.merge_upsert(table, frame(spark, schema, *batch), ["time", "id"])
    assert collect_multiset(table.read()) == Counter(
        [row for row in existing_rows if row[1] not in updated_ids] + batch
    )
    assert get_compression_codecs(table.location) == {"ZSTD"}


def test_upsert_scans_updated_file_only_for_keys_matches_and_rewrite(
    spark, namespace, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_REGROUPED_ROWS", 100)
    schema = "time TIMESTAMP_NTZ, id BIGINT, note STRING"
    times = [None, at("2019-01-01")]
    existing_rows = [
        (time, row_id, "old") for time in times for row_id in [*range(1000), 500, None]
    ]
    table = namespace.table("trips").replace(
        frame(spark, schema, *existing_rows), Layout("time", "day")
    )
    batch = [(time, row_id, "new") for time in times for row_id in (500, None)]
    batch_df = frame(spark, schema, *batch)
    records_read = sum_stage_metric(
        spark,
        "inputRecords",
        lambda: incremental.merge_upsert(table, batch_df, ["time", "id"]),
    )
    assert collect_multiset(table.read()) == Counter(
        [row for row in existing_rows if row[1] not in (500, None)] + batch
    )
    assert 1 <= records_read / len(existing_rows) < 3.5


def test_files_exceed_counts_rows_when_positions_are_inconclusive(spark, namespace):
    df = spark.range(300).selectExpr("TIMESTAMP_NTZ '2019-01-01 00:00:00' AS time")
    table = namespace.table("trips").replace(df, Layout("time", "day"))
    existing_df = table.read_with_files(table.partitions())
    first_row_bitmap = positions.RowPositionBitmap(
        table, existing_df.filter("_row = 0")
    )
    assert first_row_bitmap.files_exceed(299) and not first_row_bitmap.files_exceed(300)
    assert not positions.RowPositionBitmap(table, existing_df).files_exceed(300)
    assert not positions.RowPositionBitmap(
        table, existing_df.filter("false")
    ).files_exceed(0)


def test_hot_trip_key_is_deduplicated_before_repartitioning(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_TASK_ROWS", 50)
    records = [
        trip("yellow", None, payment_type=code or None, tip_amount=-code)
        for code in range(300)
    ]
    records += [
        trip("yellow", at("2019-01-01") + timedelta(hours=hour)) for hour in range(300)
    ]
    data = TripData(spark, write_tables(tmp_path, yellow_tripdata=records))
    partitioned_df = mart.in_pickup_ranges(data.unioned())
    lookup_df = data["payment_type_lookup"]
    assert max(collect_multiset(partitioned_df, "spark_partition_id()").values()) <= 50
    assert collect_multiset(
        mart.trips_deduped(partitioned_df, lookup_df)
    ) == collect_multiset(mart.trips_deduped(data.unioned(), lookup_df))


def test_only_skewed_days_are_split_across_partitions_by_trip_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_TASK_ROWS", 200)
    skewed_pickup = at("2019-01-10 08:00")
    records = [
        trip("yellow", at("2019-01-01") + timedelta(hours=hour)) for hour in range(600)
    ]
    records += [trip("yellow", pickup) for pickup in (datetime.min, datetime.max)]
    for pickup, zone, total in product(
        (skewed_pickup, None), [*range(300), None], (1, 2)
    ):
        records.append(trip("yellow", pickup, pulocationid=zone, total_amount=total))
    data = TripData(spark, write_tables(tmp_path, yellow_tripdata=records))
    partitioned_df = mart.in_pickup_ranges(data.unioned())
    lookup_df = data["payment_type_lookup"]
    partitions_per_day = Counter(
        day
        for day, _ in collect_multiset(
            partitioned_df, "date(pickup_datetime)", "spark_partition_id()"
        )
    )
    assert {day for day, count in partitions_per_day.items() if count > 1} == {
        skewed_pickup.date(),
        None,
    }
    assert max(collect_multiset(partitioned_df, "spark_partition_id()").values()) <= 200
    assert collect_multiset(
        mart.trips_deduped(partitioned_df, lookup_df)
    ) == collect_multiset(mart.trips_deduped(data.unioned(), lookup_df))


def test_empty_input_produces_empty_fact_table(spark, tmp_path):
    assert TripData(spark, write_tables(tmp_path)).gathered_fact().collect() == []


def test_merge_processes_each_batch_row_once(spark, namespace):
    schema = "time TIMESTAMP_NTZ, id BIGINT, note STRING"
    times = [None, at("2019-01-01")]
    existing_rows = [
        (time, row_id, "old") for time in times for row_id in (None, 1, 1, 2)
    ]
    table = namespace.table("trips").replace(
        frame(spark, schema, *existing_rows), Layout("time", "day")
    )
    batch = [
        (time, *row)
        for time in times
        for row in [(None, "changed"), (1, None), (2, "old"), (3, "new")]
    ]
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_processed.add(record_batch.num_rows)
            yield record_batch

    batch_df = frame(spark, schema, *batch)
    incremental.merge(
        table,
        batch_df,
        ["time", "id"],
        lambda _, incoming_df: incoming_df.mapInArrow(count_rows, schema),
    )
    assert collect_multiset(table.read()) == Counter(batch)
    assert rows_processed.value == len(batch)


def test_replay_compresses_table_copies_with_zstd(spark, tmp_path):
    replay([spark.range(30)], "id", (10, 20), str(tmp_path), lambda stream: None)
    assert get_compression_codecs(tmp_path) == {"ZSTD"}


def test_repartitioned_fact_scans_input_at_most_twice(spark, trips_dir, monkeypatch):
    monkeypatch.setattr(skew, "MIN_TASK_ROWS", 3000)
    records_read = sum_stage_metric(
        spark,
        "inputRecords",
        lambda: TripData(spark, trips_dir).gathered_fact().collect(),
    )
    assert 1 <= records_read / TRIP_COUNT < 2.5


def test_mart_build_shuffles_each_trip_once_for_fact_and_three_times_for_checks(
    shuffles_per_trip,
):
    assert 1 <= shuffles_per_trip("mart_build") < 4.5


def test_fact_drift_shuffles_each_trip_once_per_fact_and_once_per_fingerprint(
    shuffles_per_trip,
):
    assert 1 <= shuffles_per_trip("fact_drift") < 4.25
