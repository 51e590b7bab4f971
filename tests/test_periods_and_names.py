from __future__ import annotations

from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tripmill.named_queries import get_named_queries
from tripmill.operators.columns import snake_case
from tripmill.periods import Interval
from tripmill.sources.monthly import MonthlyFile, monthly_files


def test_interval_months_include_partial_months():
    assert Interval.of("2019-01-15", "2019-02-10").months() == [
        date(2019, 1, 1),
        date(2019, 2, 1),
    ]


def test_interval_end_is_exclusive():
    assert Interval.of("2019-12", "2020-01").months() == [date(2019, 12, 1)]
    assert Interval.of("2019-01-15", "2019-01-15").months() == []


def test_day_month_and_year_intervals_include_entire_last_period():
    assert Interval.of_days("2024-02-28", "2024-02-29") == Interval.of(
        "2024-02-28", "2024-03-01"
    )
    assert Interval.of_months("2020-01-31", "2020-12") == Interval.of_year(2020)


def test_interval_rejects_timezone_aware_or_reversed_bounds():
    with pytest.raises(ValueError, match="time zone"):
        Interval(datetime(2019, 1, 1, tzinfo=UTC), datetime(2019, 2, 1, tzinfo=UTC))
    with pytest.raises(ValueError, match="before it starts"):
        Interval.of("2019-02", "2019-01")


@given(st.dates(date(1990, 1, 1), date(2090, 1, 1)), st.integers(0, 800))
def test_interval_months_match_days_truncated_to_month(start_date, span_days):
    days = [
        date.fromordinal(start_date.toordinal() + offset)
        for offset in range(span_days + 1)
    ]
    assert Interval.of_days(days[0], days[-1]).months() == sorted(
        {day.replace(day=1) for day in days}
    )


def test_file_names_zero_pad_month_and_round_trip():
    files = monthly_files(
        ["green", "fhv", "green"], Interval.of_months("2020-04"), "csv.gz"
    )
    assert [file.name for file in files] == [
        "green_tripdata_2020-04.csv.gz",
        "fhv_tripdata_2020-04.csv.gz",
    ]
    assert [MonthlyFile.named(file.name) for file in files] == files


@pytest.mark.parametrize(
    "name",
    ["green_tripdata_2020-13.csv", "green_tripdata_2020-04.csv/../x", "notes.txt"],
)
def test_rejects_invalid_file_names(name):
    with pytest.raises(ValueError, match="not named like"):
        MonthlyFile.named(name)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("PULocationID", "pu_location_id"),
        ("VendorID", "vendor_id"),
        ("dropOff_datetime", "drop_off_datetime"),
        ("SR_Flag", "sr_flag"),
        ("Zone2Name", "zone2_name"),
    ],
)
def test_snake_case(name, expected):
    assert snake_case(name) == expected


def test_query_docs_are_up_to_date():
    query_docs = Path(__file__).parents[1].joinpath("QUERIES.md").read_text()
    for name, query in get_named_queries().items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in query_docs
