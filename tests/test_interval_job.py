from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from tests.support import (
    collect_multiset,
    csv_line,
    data_files,
    write_landing_file,
    frame,
)
from tripmill.errors import MalformedFileError, MissingFileError
from tripmill.periods import Interval
from tripmill.plans.interval_job import IntervalJob
from tripmill.schemas import SOURCE_TABLES

JANUARY = Interval.of_months("2019-01")
FEBRUARY = Interval.of_months("2019-02")


@pytest.fixture
def job(spark, landing, namespace):
    write_monthly_file(landing, 1, "2019-01-05 08:00:00")
    write_monthly_file(landing, 2, "2019-02-01 00:00:00", "2019-01-31 22:00:00")
    return IntervalJob(landing, namespace).prepare(
        frame(spark, SOURCE_TABLES["payment_lookup"], (1, "card"))
    )


def write_monthly_file(landing, month, *pickups):
    write_landing_file(
        landing,
        f"green_tripdata_2019-{month:02}.csv.gz",
        *(csv_line("green", pickup) for pickup in pickups),
    )


def read_daily_trip_counts(job):
    return dict(job.report.read().select("trip_date", "trip_count").collect())


def test_rerun_includes_late_arriving_trips_without_duplicates(job):
    assert job.run(JANUARY, ["green"]).passed
    job.run(FEBRUARY, ["green"])
    assert read_daily_trip_counts(job) == {date(2019, 1, 5): 1, date(2019, 2, 1): 1}
    job.run(JANUARY, ["green"])
    assert read_daily_trip_counts(job) == {
        date(2019, 1, 5): 1,
        date(2019, 1, 31): 1,
        date(2019, 2, 1): 1,
    }
    assert job.ingested.read().count() == 4


def test_quality_checks_include_staged_trips_outside_interval(job):
    write_landing_file(
        job.landing,
        "green_tripdata_2019-01.csv.gz",
        csv_line("green", "2019-01-05 08:00:00", vendorid=""),
    )
    write_monthly_file(job.landing, 2)
    job.run(JANUARY, ["green"])
    failed_checks = job.run(FEBRUARY, ["green"]).failed
    assert [(result.check_name, result.column_name) for result in failed_checks] == [
        ("not_null", "vendor_id")
    ]


def test_full_refresh_replaces_existing_data_only_on_success(job):
    job.run(FEBRUARY, ["green"])
    original_files = data_files(job.ingested.location) | data_files(job.staged.location)
    write_monthly_file(job.landing, 3, "made-up nonsense")
    with pytest.raises(
        MalformedFileError, match="2019-03.csv.gz.*a bad pickup_datetime"
    ):
        job.run(Interval.of_months("2019-01", "2019-03"), ["green"], full_refresh=True)
    with pytest.raises(MissingFileError, match="yellow_tripdata_2019-01"):
        job.run(JANUARY, full_refresh=True)
    assert (
        data_files(job.ingested.location) | data_files(job.staged.location)
        == original_files
    )

    job.run(JANUARY, ["green"], full_refresh=True)
    assert read_daily_trip_counts(job) == {date(2019, 1, 5): 1}
    assert job.ingested.read().count() == 1


def test_ingest_maps_columns_by_header_name(job):
    files = {
        "green_tripdata_2020-01": ("EHAIL_FEE,unheard_of,vendorid", "1.5,x,1.0"),
        "green_tripdata_2020-02": ("VendorID,ehail_fee,Airport_fee", "2,x,2.5,beyond"),
        "yellow_tripdata_2020-01": ("VendorID,ehail_fee", "3,x"),
        "yellow_tripdata_2020-02": ("VendorID", "4"),
        "yellow_tripdata_2020-03": ("VendorID", "5"),
    }
    for name, (header, line) in files.items():
        write_landing_file(job.landing, f"{name}.csv.gz", line, header=header)
    assert list(job.ingest(Interval.of_months("2020-01", "2020-03").months())) == [
        "green_tripdata_2020-03.csv.gz"
    ]
    assert collect_multiset(
        job.ingested.read(), "taxi_type", "vendor_id", "airport_fee"
    ) == Counter(
        [("green", 1, 1.5), ("green", 2, 2.5), ("yellow", 3, None), ("yellow", 4, None)]
    )
