"""Test queries against hand-computed results, to catch bugs that a query shares with its reference SQL."""

from __future__ import annotations

from datetime import date
from math import nan

import pytest

from tests.support import assert_same_rows, at, csv_header, csv_line, trip, write_tables
from tripmill.named_queries import get_named_queries

ZONES = [
    (code, "North", name, "Core")
    for code, name in enumerate(["Quay", "Mill", "dock", "Yard", "Fen", "Bay"], 1)
]
PAYMENTS = [(1, "Card"), (2, "Cash"), (5, "Unknown")]
JANUARY, FEBRUARY, MARCH = (date(2019, month, 1) for month in (1, 2, 3))


@pytest.fixture
def result_of(spark, tmp_path):
    def run_query(name, **tables):
        data_dir = write_tables(
            tmp_path, taxi_zones=ZONES, payment_type_lookup=PAYMENTS, **tables
        )
        return get_named_queries()[name](spark, data_dir).collect()

    return run_query


def test_fhv_load_pickup_range_excludes_trips_without_dispatching_base(result_of):
    jan_file = "fhv_tripdata_2019-01.csv.gz"
    jul_file = "fhv_tripdata_2019-07.csv.gz"
    rows = [
        (None, "2019-01-01", jan_file),
        ("B1", "2019-01-02", jan_file),
        ("", "2019-01-03", jan_file),
    ]
    rows += [
        ("B1", None, jan_file),
        (None, "2019-01-04", jan_file),
        (None, "2019-07-01", jul_file),
    ]
    trips = [
        dict(zip(("dispatching_base_num", "pickup_datetime", "source_file"), row))
        for row in rows
    ]
    assert_same_rows(
        result_of("fhv_load", fhv_tripdata=trips),
        [
            (jan_file, 5, 3, 2, at("2019-01-02"), at("2019-01-03")),
            (jul_file, 1, 0, 0, None, None),
        ],
    )


def test_staging_funnel_assigns_each_row_to_one_category(result_of):
    def make_extract(extracted_at, pickup, **overrides):
        amounts = dict.fromkeys(
            [
                "passenger_count",
                "fare_amount",
                "tip_amount",
                "tolls_amount",
                "total_amount",
            ],
            1,
        )
        return (
            amounts
            | {
                "taxi_type": "green",
                "extracted_at": extracted_at,
                "pickup_datetime": pickup,
            }
            | overrides
        )

    early, late = "2024-11-02", "2024-12-02"
    out_of_range = [
        make_extract(early, None),
        make_extract(early, "2025-04-01", fare_amount=-1),
    ]
    invalid = [
        make_extract(early, "2024-10-05", tip_amount=value)
        for value in (nan, None, -0.5)
    ]
    valid = [
        *[make_extract(early, "2024-10-01")] * 2,
        make_extract(early, "2024-10-02"),
        make_extract(late, "2024-10-02"),
    ]
    assert_same_rows(
        result_of(
            "staging_funnel",
            trip_extracts=[
                *out_of_range,
                *invalid,
                *valid,
                make_extract(late, "2024-10-01", extra=2),
            ],
        ),
        [("green", at(early), 8, 2, 3, 2, 1), ("green", at(late), 2, 0, 0, 0, 2)],
    )


def test_mart_reconciliation_accounts_for_reversal_and_null_vendor(result_of):
    green = [trip("green", "2019-01-05", total_amount=total) for total in (10, -10, 3)]
    green += [
        trip("green", "2019-01-06", vendorid=None, total_amount=4),
        trip("green", "2019-01-07"),
    ]
    assert_same_rows(
        result_of(
            "mart_reconciliation",
            green_tripdata=green,
            yellow_tripdata=[trip("yellow", None)],
        ),
        [
            ("Green", JANUARY, 5, 1, 2, 2, 7, 4, -7, 10),
            ("Yellow", None, 1, 0, 0, 1, 0, 0, 0, 0),
        ],
    )


def test_high_water_mark_from_one_service_skips_trips_from_the_other(result_of):
    def make_trip(service, file_month, pickup):
        return trip(
            service, pickup, source_file=f"{service}_tripdata_2019-{file_month:02}.csv"
        )

    green = [
        make_trip("green", 2, pickup)
        for pickup in ("2019-01-19", "2019-01-20", "2019-02-03", "2019-02-03")
    ]
    yellow = [
        make_trip("yellow", 1, "2019-01-20"),
        make_trip("yellow", 2, "2019-01-20"),
    ]
    yellow += [make_trip("yellow", 3, "2019-02-02"), make_trip("yellow", 3, None)]
    assert_same_rows(
        result_of(
            "high_water_mark_losses", green_tripdata=green, yellow_tripdata=yellow
        ),
        [
            (JANUARY, "Yellow", None, 1, 1, 0),
            (FEBRUARY, "Green", at("2019-01-20"), 3, 1, 2),
            (MARCH, "Yellow", at("2019-02-03"), 1, 0, 1),
        ],
    )


def test_revenue_growth_compares_with_same_month_of_previous_year(result_of):
    totals = {
        "2019-01-05": 4,
        "2019-01-06": 4,
        "2020-01-05": 10,
        "2019-03-05": -2,
        "2020-03-05": 1,
        "2020-02-05": 7,
    }
    green = [
        trip("green", pickup, total_amount=total)
        for pickup, total in (totals | {None: 9}).items()
    ]
    assert_same_rows(
        result_of("zone_revenue_growth", green_tripdata=green),
        [
            ("Quay", JANUARY, "Green", 8, None, 2, None, None),
            ("Quay", MARCH, "Green", -2, None, 1, None, None),
            ("Quay", date(2020, 1, 1), "Green", 10, 8, 1, 2, 1.25),
            ("Quay", date(2020, 2, 1), "Green", 7, None, 1, None, None),
            ("Quay", date(2020, 3, 1), "Green", 1, -2, 1, 1, None),
        ],
    )


def test_payment_mix_groups_unknown_codes_together(result_of):
    payments = [(1, 8, 1), (1, 12, 4), (5, 1, None), (9, -1, 2), (None, None, None)]
    green = [
        trip(
            "green",
            f"2019-01-0{day}",
            payment_type=code,
            fare_amount=fare,
            tip_amount=tip,
        )
        for day, (code, fare, tip) in enumerate(payments, 1)
    ]
    assert_same_rows(
        result_of("payment_mix", green_tripdata=green + green[:1]),
        [
            ("Green", JANUARY, "Card", 2, 0.4, 20, 5, 0.25),
            ("Green", JANUARY, "Unknown", 3, 0.6, 0, 2, None),
        ],
    )


def test_top_zones_breaks_ties_by_code_point_and_reports_share_of_monthly_total(
    result_of,
):
    totals = {1: 5, 2: 20, 3: 10, 4: 10, 5: 5, 6: None, 99: 50}
    green = [
        trip("green", "2019-01-05", pulocationid=zone, total_amount=total)
        for zone, total in totals.items()
    ]
    ranking = [
        ("Unknown Zone", 50),
        ("Mill", 20),
        ("Yard", 10),
        ("dock", 10),
        ("Fen", 5),
    ]
    assert_same_rows(
        result_of("top_zones_per_month", green_tripdata=green),
        [
            ("Green", JANUARY, rank, zone, total, 1, total / 100)
            for rank, (zone, total) in enumerate(ranking, 1)
        ],
    )


def test_fare_quantiles_preserve_max_decimal_value(result_of):
    max_decimal = f"{'9' * 29}.{'9' * 9}"
    (row,) = result_of(
        "approx_fare_quantiles",
        green_tripdata=[trip("green", "2019-01-05", fare_amount=max_decimal)],
    )
    assert {str(row.p50), str(row.p90), str(row.p99)} == {max_decimal}


def test_mart_builds_from_csv_files_with_string_ids(result_of):
    filename = "green_tripdata_2019-01.csv"
    lines = [
        csv_line(
            "green",
            "2019-01-05 08:00:00",
            vendorid=vendor,
            pulocationid=zone,
            total_amount=total,
        )
        for vendor, zone, total in [
            ("1", "2", 5),
            ("1.0", "2.0", 7),
            ("2", "2", 1),
            ("", "2", 100),
        ]
    ]
    (row,) = result_of(
        "revenue_from_csv_files",
        trip_csv_files=[(filename, "green", JANUARY, csv_header("green"))],
        trip_csv_lines=[
            (line_number, filename, line) for line_number, line in enumerate(lines)
        ],
    )
    assert (
        row.pickup_zone,
        row.revenue_monthly_total_amount,
        row.total_monthly_trips,
    ) == ("Mill", 8, 2)


def test_trip_revisions_compares_each_trip_with_its_previous_extraction(result_of):
    first, second, third = (at(f"2025-0{month}-01") for month in (1, 2, 3))

    def make_extract(vendor, extracted_at, **overrides):
        return {
            "taxi_type": "green",
            "vendor_id": vendor,
            "extracted_at": extracted_at,
            **overrides,
        }

    unchanged = [
        make_extract(1, first, extra=nan, tip_amount=-0.0),
        *[make_extract(1, second, tip_amount=0.0)] * 2,
    ]
    unchanged += [make_extract(1, third, tip_amount=0.0, cbd_congestion_fee=1.0)]
    skipped_once = [
        make_extract(None, first, extra=-0.0),
        make_extract(None, third, extra=0.0, store_and_fwd_flag=""),
    ]
    swapped_tips = [make_extract(2, first, extra=n, tip_amount=n) for n in (1.0, 2.0)]
    swapped_tips += [
        make_extract(2, second, extra=n, tip_amount=3 - n) for n in (1.0, 2.0)
    ]
    reverted = [make_extract(3, run) for run in (first, second, third)] + [
        make_extract(3, second, trip_type=1, extra=1.0)
    ]
    assert_same_rows(
        result_of(
            "trip_revisions",
            trip_extracts=unchanged + skipped_once + swapped_tips + reverted,
        ),
        [
            ("green", None, None, None, third, first, 1, 1, "store_and_fwd_flag"),
            ("green", 2, None, None, second, first, 2, 2, ""),
            ("green", 3, None, None, second, first, 1, 0, "extra,trip_type"),
            ("green", 3, None, None, third, second, 0, 1, "extra,trip_type"),
        ],
    )


def test_compaction_reports_file_counts_per_month(result_of):
    loads = [
        ("2024-11-02", "2024-10-05"),
        ("2025-04-02", "2024-10-06"),
        ("2025-04-02", None),
    ]
    extracts = [
        {"extracted_at": extracted_at, "pickup_datetime": pickup}
        for extracted_at, pickup in loads
    ]
    assert_same_rows(
        result_of("compact_partitions", trip_extracts=extracts),
        [(date(2024, 10, 1), 2, 2, 1, 2), (None, 1, 0, 1, 1)],
    )
