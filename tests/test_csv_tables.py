"""Test external tables and schema inference for single CSV files. The malformed lines are synthetic."""

from __future__ import annotations

import math
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    at,
    collect_multiset,
    csv_header,
    csv_line,
    write_landing_file,
)
from tripmill.errors import MalformedFileError
from tripmill.operators.aggregates import describe_values
from tripmill.plans.csv_tables import (
    load_inferred,
    publish_external_table,
    summarize_external_tables,
    remove_malformed_lines,
)
from tripmill.schemas import CSV_SCHEMAS
from tripmill.sources.monthly import MonthlyFile

JANUARY, FEBRUARY = (
    MonthlyFile.named(f"green_tripdata_2019-0{month}.csv") for month in (1, 2)
)
PICKUP = "2019-01-05 08:00:00"
VALID_LINE = csv_line("green", PICKUP, total_amount=5)


def test_external_table_reflects_current_landing_file(landing, namespace):
    write_landing_file(
        landing,
        JANUARY.name,
        VALID_LINE + ",extra",
        "",
        "  ",
        header="\ufeff" + csv_header("green"),
    )
    table = publish_external_table(landing, JANUARY, namespace)
    assert table.name == "green_tripdata_2019_01_ext"
    assert table.dtypes == [
        (field.name, field.dataType.simpleString()) for field in CSV_SCHEMAS["green"]
    ]
    assert collect_multiset(table.read(), "total_amount") == {5: 1}

    write_landing_file(
        landing,
        JANUARY.name,
        *[VALID_LINE + ",2"] * 3,
        header=csv_header("green").upper() + ",airport_fee",
    )
    assert collect_multiset(table.read(), "total_amount") == {5: 3}


@pytest.mark.parametrize(
    "bad_line",
    [csv_line("green", PICKUP, total_amount="n/a"), "\t", csv_header("green")],
)
def test_external_table_queries_fail_on_malformed_line(landing, namespace, bad_line):
    write_landing_file(landing, JANUARY.name, VALID_LINE, bad_line)
    df = publish_external_table(landing, JANUARY, namespace).read()
    for query in (df, df.filter("total_amount > 1")):
        with pytest.raises(Exception, match=f"{JANUARY.name} holds a malformed line"):
            query.count()


@pytest.mark.parametrize("extension", ["csv", "csv.gz"])
def test_repair_is_visible_without_republishing_and_archives_original_file(
    landing, namespace, extension
):
    file = MonthlyFile(JANUARY.month, "green", extension)
    write_landing_file(landing, file.name, VALID_LINE, "1,2", VALID_LINE)
    write_landing_file(landing, FEBRUARY.name)
    for monthly_file in (file, FEBRUARY):
        publish_external_table(landing, monthly_file, namespace)

    def collect_summary():
        return (
            summarize_external_tables(namespace, [file, FEBRUARY])
            .drop("source_file", "table_name")
            .collect()
        )

    assert_same_rows(
        collect_summary(),
        [("failed", None, None, None, None), ("ok", 0, None, None, None)],
    )
    remove_malformed_lines(landing, [file])
    assert_same_rows(
        collect_summary(),
        [("ok", 2, at(PICKUP), at(PICKUP), 10), ("ok", 0, None, None, None)],
    )
    assert len(list(Path(str(landing.root)).glob(f"_superseded/*/{file.name}"))) == 1


def test_load_inferred_preserves_values_and_overwrites_on_reload(
    spark, landing, namespace
):
    lines = [f"{2**53},1,1,{PICKUP}", f"{2**53 + 1},1.0,1.0,", "3,-0.0,x", "3,0"]
    write_landing_file(landing, JANUARY.name, *lines, header="TripID,Fare,Code,Time")
    write_landing_file(landing, FEBRUARY.name, header="Empty")
    tables = {
        JANUARY: namespace.table("january"),
        FEBRUARY: namespace.table("february"),
    }
    load_inferred(landing, tables)
    load_inferred(landing, tables)
    column_stats = describe_values(
        spark, "name", {table.name: table.read() for table in tables.values()}
    ).collect()
    assert_same_rows(
        column_stats,
        [
            ("january", "trip_id", "bigint", 4, 0, 3, 3.0, 2.0**53, None, None),
            ("january", "fare", "double", 4, 0, 2, 0.0, 1.0, None, None),
            ("january", "code", "string", 4, 1, 3, None, None, None, None),
            (
                "january",
                "time",
                "timestamp_ntz",
                4,
                3,
                1,
                None,
                None,
                at(PICKUP),
                at(PICKUP),
            ),
            ("february", "empty", "string", 0, 0, 0, None, None, None, None),
        ],
    )
    assert all(
        math.copysign(1, row.min_number) == 1
        for row in column_stats
        if row.min_number is not None
    )
    assert describe_values(spark, "name", {}).count() == 0


def test_rejects_column_names_that_collide_after_normalization(landing, namespace):
    write_landing_file(landing, JANUARY.name, "1,2", header="VendorID,vendor_id")
    with pytest.raises(MalformedFileError, match="several columns are named vendor_id"):
        load_inferred(landing, {JANUARY: namespace.table("january")})
    assert not namespace.table("january").exists()
