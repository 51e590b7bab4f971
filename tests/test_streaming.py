"""Tests that streaming results are unaffected by arrival order, redelivery and mid-batch failures."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import at, collect_multiset, frame, trip
from tripmill.models.mart import dim_zones
from tripmill.periods import Interval
from tripmill.schemas import SOURCE_TABLES
from tripmill.streaming import extracts, mart
from tripmill.streaming.file_checks import maintain_file_checks
from tripmill.streaming.replay import replay
from tripmill.streaming.runner import process_available_batches, stream_parquet
from tripmill.tables.table import Table

WINTER_INTERVAL = Interval.of_months("2024-12", "2025-02")


class StreamSourceFolder:
    """Streaming input directory for one source table."""

    def __init__(self, spark, parent_dir, table):
        self.spark = spark
        self.folder = parent_dir / table
        self.schema = SOURCE_TABLES[table]
        self.folder.mkdir()

    def receive(self, *rows):
        frame(self.spark, self.schema, *rows).coalesce(1).write.mode("append").parquet(
            str(self.folder)
        )

    def stream(self):
        return stream_parquet(self.spark, str(self.folder), self.schema)


def stop(*arguments):
    raise RuntimeError("stopped")


def make_extract_row(pickup, extracted_at, fare=10.0):
    amounts = {
        "passenger_count": 1,
        "tip_amount": 0.0,
        "tolls_amount": 0.0,
        "total_amount": fare,
        "fare_amount": fare,
    }
    return {
        "pickup_datetime": pickup,
        "extracted_at": extracted_at,
        "taxi_type": "green",
        **amounts,
    }


def test_higher_ranked_record_replaces_existing_row_in_fact_and_report(
    spark, namespace, tmp_path, monkeypatch
):
    green = StreamSourceFolder(spark, tmp_path, "green_tripdata")
    yellow = StreamSourceFolder(spark, tmp_path, "yellow_tripdata")
    lookups = frame(spark, SOURCE_TABLES["payment_type_lookup"]), dim_zones(
        frame(spark, SOURCE_TABLES["taxi_zones"])
    )
    fact = namespace.table("fact")
    revenue = namespace.table("revenue")

    def run_stream():
        mart.maintain_fact(
            green.stream(),
            yellow.stream(),
            *lookups,
            fact,
            str(tmp_path / "state"),
            revenue,
            "day",
        )

    superseded_trip = trip("green", "2019-01-05", "2019-01-05 00:30", total_amount=100)
    green.receive(
        superseded_trip,
        trip("green", "2019-01-20", total_amount=1),
        trip("green", "2071-01-01", total_amount=2),
    )
    run_stream()
    green.receive(
        trip("green", "2019-01-05", "2019-01-05 00:10", total_amount=30),
        superseded_trip,
    )
    yellow.receive(trip("yellow", None, total_amount=4))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "overwrite_partitions", stop)
        run_stream()
    run_stream()

    assert collect_multiset(fact.read(), "total_amount") == Counter([30, 1, 2, 4])
    assert collect_multiset(
        revenue.read(),
        "revenue_month",
        "revenue_monthly_total_amount",
        "total_monthly_trips",
    ) == Counter([(date(2019, 1, 1), 31, 2), (date(2071, 1, 1), 2, 1), (None, 4, 1)])


def test_late_arriving_extract_does_not_overwrite_newer_extracted_at(
    spark, namespace, tmp_path
):
    source = StreamSourceFolder(spark, tmp_path, "trip_extracts")
    staging_table = namespace.table("staged")
    for extracted_at in ("2025-03-01", "2025-02-01"):
        source.receive(make_extract_row("2025-01-05", extracted_at))
        payments = frame(spark, SOURCE_TABLES["payment_lookup"])
        extracts.maintain_staging(
            source.stream(),
            payments,
            WINTER_INTERVAL,
            staging_table,
            str(tmp_path / "state"),
        )
    assert collect_multiset(staging_table.read(), "extracted_at") == {
        at("2025-03-01"): 1
    }


def test_daily_report_counts_records_exactly_once_after_restart(
    spark, namespace, tmp_path, monkeypatch
):
    source = StreamSourceFolder(spark, tmp_path, "trip_extracts")
    report = namespace.table("report")

    def run_stream():
        counted_table = namespace.table("counted")
        extracts.maintain_daily_report(
            source.stream(),
            WINTER_INTERVAL,
            counted_table,
            report,
            str(tmp_path / "state"),
        )

    source.receive(make_extract_row("2024-12-05", "2025-01-01"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "overwrite_partitions", stop)
        run_stream()
    source.receive(
        make_extract_row("2024-12-05", "2025-03-01"),
        make_extract_row("2024-12-05", "2025-03-01", fare=20.0),
    )
    run_stream()
    assert collect_multiset(report.read()) == {(date(2024, 12, 5), "green", 2, 15.0): 1}


def test_file_checks_count_batches_exactly_once_after_restart(
    spark, namespace, tmp_path, monkeypatch
):
    source = StreamSourceFolder(spark, tmp_path, "yellow_tripdata")
    results = namespace.table("results")
    zones = frame(
        spark, SOURCE_TABLES["taxi_zones"], {"locationid": 1}, {"locationid": 2}
    )

    source.receive(trip("yellow", "2019-01-01", total_amount=1))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "replace", lambda self, df: stop(df.collect()))
        maintain_file_checks(
            source.stream(), "yellow", zones, results, str(tmp_path / "state")
        )
    source.receive(
        trip("yellow", None, total_amount=-1, pulocationid=8, dolocationid=9)
    )
    maintain_file_checks(
        source.stream(), "yellow", zones, results, str(tmp_path / "state")
    )
    assert collect_multiset(results.read()) == {
        ("yellow_tripdata_2019-01.csv", 2, 0, 1, 0, 1, 0, 1, False): 1
    }


def test_replay_delivers_each_row_once_across_three_batches_and_two_runs(
    spark, tmp_path
):
    runs = []

    def collect_batches(stream):
        runs.append([])
        process_available_batches(
            stream,
            str(tmp_path / "state"),
            lambda batch: runs[-1].append(collect_multiset(batch)),
        )

    replay([spark.range(30)], "id", (10, 20), str(tmp_path / "feed"), collect_batches)
    assert [len(batches) for batches in runs] == [2, 1]
    assert sum((batch for batches in runs for batch in batches), Counter()) == Counter(
        range(30)
    )
