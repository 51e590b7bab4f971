from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests.support import collect_multiset, data_files, frame, trip, write_tables
from tripmill.errors import ContractError
from tripmill.models import mart, staging
from tripmill.models.derived import TripData
from tripmill.plans.mart_build import MART_SOURCES, build_mart, refresh_fact
from tripmill.schemas import CSV_SCHEMAS

ZONES = [(1, "North", "Quay", "Core"), (2, "South", "Unknown Zone", "Outer")]
PICKUP = "2019-01-05 08:00:59"
DROPOFF = "2019-01-05 08:10:00"


def test_malformed_rate_code_is_null_for_green_and_raises_for_yellow(spark):
    rows = [{"vendorid": "1.0", "ratecodeid": "x"}, {"ratecodeid": "1"}]
    green_df = staging.stg_green(frame(spark, CSV_SCHEMAS["green"], *rows))
    assert collect_multiset(green_df, "vendor_id", "rate_code_id") == {(1, None): 1}
    with pytest.raises(PySparkException, match=r"column ratecodeid: value \[x]"):
        staging.stg_yellow(frame(spark, CSV_SCHEMAS["yellow"], *rows)).collect()


def test_deduplication_prefers_earliest_dropoff_then_highest_total_then_lowest_values(
    spark, tmp_path
):
    records = [
        trip("yellow", PICKUP, None, total_amount=99),
        trip("yellow", PICKUP, "2019-01-05 08:10:01", total_amount=99),
        trip("yellow", PICKUP, DROPOFF, total_amount=None),
        trip("yellow", PICKUP, DROPOFF, total_amount=10, payment_type=1, tip_amount=1),
        trip(
            "yellow", PICKUP, DROPOFF, total_amount=10, payment_type=None, tip_amount=2
        ),
    ]
    data = TripData(
        spark, write_tables(tmp_path, yellow_tripdata=records, taxi_zones=ZONES)
    )
    columns = "tip_amount payment_type payment_type_description trip_type ehail_fee trip_duration_minutes pickup_zone"
    assert collect_multiset(data.fact(), *columns.split()) == {
        (2, 0, "Unknown", 1, 0, 10, "Quay"): 1
    }


def test_unmatched_and_null_zones_are_grouped_under_unknown_zone(spark, tmp_path):
    records = [
        trip("green", PICKUP, pulocationid=zone, total_amount=1)
        for zone in (2, 9, None)
    ]
    data = TripData(
        spark, write_tables(tmp_path, green_tripdata=records, taxi_zones=ZONES)
    )
    report_df = mart.monthly_zone_revenue(
        data.fact(), ["total_monthly_trips", "revenue_monthly_fare"]
    )
    assert collect_multiset(report_df) == {
        ("Unknown Zone", date(2019, 1, 1), "Green", 3, None): 1
    }


def test_build_mart_is_idempotent_and_isolates_dev_from_prod(
    spark, warehouse, namespace, tmp_path
):
    records = [
        trip("green", PICKUP, total_amount=5, payment_type=1),
        trip("green", "2019-02-01", total_amount=7),
    ]
    data = TripData(
        spark, write_tables(tmp_path / "data", green_tripdata=records, taxi_zones=ZONES)
    )
    sources = {name: data.register(namespace, name) for name in MART_SOURCES}

    prod_build = build_mart(sources, warehouse, "prod")
    assert [
        (result.check_name, result.column_name) for result in prod_build.checks.failed
    ] == [("accepted_values", "payment_type")]
    assert collect_multiset(
        prod_build.checks.violations(prod_build.checks.failed[0]), "total_amount"
    ) == {7: 1}
    assert warehouse.namespace("prod_marts").table("check_results").read().count() == 21
    original_files = data_files(prod_build.model("fct_trips").location)

    dev_build = build_mart(sources, warehouse, "dev")
    assert dev_build.checks.passed
    assert collect_multiset(dev_build.model("fct_trips").read(), "total_amount") == {
        5: 1
    }
    assert prod_build.model("stg_green").read().count() == 2

    prod_rebuild = build_mart(sources, warehouse, "prod")
    assert data_files(prod_rebuild.model("fct_trips").location) == original_files
    assert collect_multiset(
        prod_rebuild.model("monthly_zone_revenue").read(),
        "revenue_monthly_total_amount",
    ) == Counter([5, 7])


def test_refresh_fact_rejects_schema_mismatch_before_writing(
    spark, namespace, tmp_path
):
    fact_df = TripData(
        spark, write_tables(tmp_path / "data", green_tripdata=[trip("green", PICKUP)])
    ).fact()
    table = refresh_fact(namespace.table("fct_trips"), fact_df)
    original_files = data_files(table.location)
    for full_refresh in (False, True):
        with pytest.raises(ContractError, match="tip_amount: missing"):
            refresh_fact(table, fact_df.drop("tip_amount"), full_refresh)
    assert data_files(table.location) == original_files
