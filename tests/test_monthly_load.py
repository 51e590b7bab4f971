from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pytest

from tests.support import (
    collect_multiset,
    csv_header,
    csv_line,
    data_files,
    write_landing_file,
)
from tripmill.errors import MalformedFileError, MissingFileError
from tripmill.periods import Interval
from tripmill.plans.monthly_load import MonthlyLoad
from tripmill.streaming.new_files import ingest_new_files

MORNING = "2019-01-05 08:00:00"
EVENING = "2019-01-06 20:00:00"

# Synthetic CSV line, truncated on purpose.
TRUNCATED_LINE = "1,2019-01"


@pytest.fixture
def load(landing, namespace):
    return MonthlyLoad(landing, namespace)


def write_monthly_file(load, month, *lines, service="green"):
    write_landing_file(load.landing, f"{service}_tripdata_2019-{month:02}.csv", *lines)


def count_rows_by_month(load, service="green"):
    return collect_multiset(load.table(service).read(), "INT(substr(filename, -6, 2))")


def test_load_deduplicates_across_files_but_not_within_a_file(load):
    write_monthly_file(load, 1, *[csv_line("green", MORNING)] * 2)
    write_monthly_file(
        load, 2, csv_line("green", MORNING, tip_amount=9), csv_line("green", EVENING)
    )
    for month in ("2019-01", "2019-02", "2019-01"):
        load.load_month("green", month)
    assert count_rows_by_month(load) == {1: 2, 2: 1}
    table = load.table("green")
    partition_dirs = {path.parent.name for path in data_files(table.location)}
    assert partition_dirs == {"pickup_date=2019-01-05", "pickup_date=2019-01-06"}
    assert all(field.metadata["comment"] for field in table.read().schema)


@pytest.mark.parametrize(
    "twin",
    [csv_line("green", "", MORNING), csv_line("green", "", "", vendorid=f"1{MORNING}")],
    ids=["time as dropoff", "time in the vendor"],
)
def test_load_detects_duplicate_hash_across_partitions(load, twin):
    write_monthly_file(load, 1, csv_line("green", MORNING, ""))
    write_monthly_file(load, 2, twin)
    for month in ("2019-01", "2019-02"):
        load.load_month("green", month)
    assert count_rows_by_month(load) == {1: 1}


def test_missing_or_malformed_file_leaves_table_unchanged(load):
    write_monthly_file(load, 1, csv_line("green", MORNING), TRUNCATED_LINE)
    with pytest.raises(
        MalformedFileError, match="green_tripdata_2019-01.csv: 1 of 2 lines"
    ):
        load.load_month("green", "2019-01")
    with pytest.raises(MissingFileError, match="green_tripdata_2019-02.csv"):
        load.load_month("green", "2019-02")
    assert count_rows_by_month(load) == {}


@pytest.mark.parametrize("extension", ["csv", "csv.gz"])
@pytest.mark.parametrize("streamed", [False, True], ids=["batch", "stream"])
def test_load_rejects_tab_line_and_repeated_header_but_ignores_space_only_line(
    landing, namespace, tmp_path, extension, streamed
):
    load = MonthlyLoad(landing, namespace, extension)
    for month, line in enumerate(["\t", csv_header("green"), "  "], 1):
        write_landing_file(
            landing,
            f"green_tripdata_2019-{month:02}.{extension}",
            csv_line("green", MORNING),
            line,
        )
    outcomes = (
        ingest_new_files(load, str(tmp_path / "state"))
        if streamed
        else load.backfill_files(landing.files())
    )
    assert [outcome[1:3] for outcome in sorted(outcomes)] == [
        ("failed", 2),
        ("failed", 2),
        ("loaded", 1),
    ]


def test_backfill_recovers_from_crash_before_logging_and_retries_only_failed_files(
    load, monkeypatch
):
    write_monthly_file(load, 1, csv_line("green", MORNING), TRUNCATED_LINE)
    write_monthly_file(load, 2, *[csv_line("green", MORNING)] * 2)
    write_monthly_file(load, 3, csv_line("green", MORNING), csv_line("green", EVENING))
    quarter = Interval.of_months("2019-01", "2019-03")
    with monkeypatch.context() as patch:
        patch.setattr(MonthlyLoad, "record", lambda self, outcomes: None)
        load.backfill(["green"], quarter)

    assert [outcome.status for outcome in load.backfill(["green"], quarter)] == [
        "failed",
        "loaded",
        "loaded",
    ]
    assert count_rows_by_month(load) == {2: 2, 3: 1}

    write_monthly_file(load, 1, csv_line("green", "2019-01-07 00:00:00"))
    assert [outcome.filename for outcome in load.backfill(["green"], quarter)] == [
        "green_tripdata_2019-01.csv"
    ]
    report = collect_multiset(
        load.report(load.landing.files()), "status", "rows_inserted", "rows_skipped"
    )
    assert report == Counter([("loaded", 1, 0), ("loaded", 2, 0), ("loaded", 1, 1)])


def test_failed_backfill_preserves_completed_batches(load):
    write_monthly_file(load, 1, csv_line("green", MORNING))
    Path(str(load.landing.root), "green_tripdata_2019-02.csv.gz").write_text(
        "made-up damage: this is not gzip"
    )
    with pytest.raises(Exception, match="2019-02.csv.gz"):
        load.backfill_files(load.landing.files(), step=1)

    write_landing_file(
        load.landing,
        "green_tripdata_2019-02.csv.gz",
        csv_line("green", MORNING),
        csv_line("green", EVENING),
    )
    assert [
        outcome.lines_read
        for outcome in load.backfill_files(load.landing.files(), step=1)
    ] == [2]
    assert load.table("green").read().count() == 2


def test_streaming_ingest_loads_each_file_once_and_continues_after_malformed_file(
    load, tmp_path
):
    checkpoint = str(tmp_path / "checkpoint")
    assert ingest_new_files(load, checkpoint) == []

    write_monthly_file(load, 1, TRUNCATED_LINE, csv_line("green", EVENING))
    write_monthly_file(load, 2, csv_line("green", MORNING))
    assert sorted(outcome.status for outcome in ingest_new_files(load, checkpoint)) == [
        "failed",
        "loaded",
    ]

    write_landing_file(
        load.landing, "yellow_tripdata_2019-03.csv.gz", csv_line("yellow", MORNING)
    )
    assert [outcome.filename for outcome in ingest_new_files(load, checkpoint)] == [
        "yellow_tripdata_2019-03.csv.gz"
    ]
    assert ingest_new_files(load, checkpoint) == []
    assert collect_multiset(load.stored_rows(["green", "yellow"], "taxi_type")) == {
        "green": 1,
        "yellow": 1,
    }
    assert collect_multiset(load.outcomes(), "status") == {"loaded": 2, "failed": 1}


def test_streaming_ingest_waits_for_success_marker_and_ignores_file_age(load, tmp_path):
    checkpoint = str(tmp_path / "checkpoint")
    february_dir = Path(str(load.landing.root), "green_tripdata_2019-02.csv")
    write_monthly_file(load, 1, csv_line("green", MORNING))
    february_dir.mkdir()
    write_landing_file(
        load.landing, f"{february_dir.name}/part-0.csv", csv_line("green", EVENING)
    )
    os.utime(february_dir / "part-0.csv", (1e9, 1e9))
    ingest_new_files(load, checkpoint)
    assert count_rows_by_month(load) == {1: 1}

    write_landing_file(
        load.landing, f"{february_dir.name}/part-1.csv", csv_line("green", EVENING)
    )
    (february_dir / "_SUCCESS").touch()
    ingest_new_files(load, checkpoint)
    assert count_rows_by_month(load) == {1: 1, 2: 2}
