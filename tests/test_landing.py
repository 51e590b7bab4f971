from __future__ import annotations

import gzip
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    at,
    collect_multiset,
    csv_header,
    csv_line,
    write_landing_file,
    frame,
)
from tripmill.errors import MissingFileError
from tripmill.periods import Interval
from tripmill.schemas import FHV_CSV, SOURCE_TABLES, YELLOW_CSV
from tripmill.sources import csv_files
from tripmill.sources import landing as landing_module
from tripmill.sources.csv_inference import read_inferred
from tripmill.sources.csv_lines import (
    parse_by_position,
    quarantine,
    log_malformed_files,
)
from tripmill.sources.landing_reports import audit_landing, scan_months
from tripmill.sources.monthly import MonthlyFile

JANUARY_FILE = "yellow_tripdata_2019-01.csv"


def make_fhv_df(spark, *months):
    rows = (
        {"dispatching_base_num": "B1", "source_file": f"fhv_tripdata_{month}.csv.gz"}
        for month in months
    )
    return frame(spark, SOURCE_TABLES["fhv_tripdata"], *rows)


def test_large_file_is_split_into_balanced_part_files_with_headers(
    spark, landing, monkeypatch
):
    monkeypatch.setattr(landing_module, "MAX_PIECE_LINES", 100)
    lines_df = frame(
        spark,
        SOURCE_TABLES["trip_csv_lines"],
        *((index, JANUARY_FILE, "é,1") for index in range(1000)),
    )
    headers_df = frame(
        spark, "source_file STRING, header_line STRING", (JANUARY_FILE, "a,b")
    )
    files = landing.land_lines(headers_df, lines_df, gzip=True)

    parts = [
        gzip.decompress(path.read_bytes()).splitlines()
        for path in Path(str(landing.root)).glob("*/part-*")
    ]
    assert len(parts) == 10
    assert all(part[0] == b"a,b" and 50 < len(part) < 150 for part in parts)
    assert collect_multiset(landing.read_lines(files)) == {
        (f"{JANUARY_FILE}.gz", "é,1"): 1000
    }
    audit_df = audit_landing(
        landing, ["yellow"], Interval.of_months("2019-01", "2019-02"), "csv.gz"
    )
    assert collect_multiset(audit_df, "present", "line_count", "size_bytes") == Counter(
        [(True, 1000, 4 + 5000), (False, None, None)]
    )


def test_resume_skips_complete_months_and_rewrites_incomplete_months(spark, landing):
    root = Path(str(landing.root))
    landing.land_csv(make_fhv_df(spark, "2019-01", "2019-02"))
    january_files = set(root.glob("*2019-01*/*"))
    (root / "fhv_tripdata_2019-02.csv.gz" / "_SUCCESS").unlink()
    assert [file.month.month for file in landing.files()] == [1]

    files = landing.land_csv(
        make_fhv_df(spark, "2019-01", "2019-02", "2019-03"), resume=True
    )
    assert set(root.glob("*2019-01*/*")) == january_files
    assert collect_multiset(landing.read_csv(files, FHV_CSV), "source_file") == Counter(
        file.name for file in files
    )
    assert [path.name for path in root.glob("_*")] == ["_incomplete"]


def test_landing_rejects_path_traversal_in_source_file_name(spark, landing):
    with pytest.raises(ValueError, match="not named like"):
        landing.land_parquet(
            frame(
                spark,
                "a INT, source_file STRING",
                (1, "../yellow_tripdata_2019-01.parquet"),
            )
        )


def test_read_parquet_merges_schemas_across_months(spark, landing):
    landing.land_parquet(
        frame(spark, "a INT, source_file STRING", (1, "green_tripdata_2024-01.parquet"))
    )
    landing.land_parquet(
        frame(
            spark,
            "b INT, a INT, source_file STRING",
            (3, 2, "green_tripdata_2024-02.parquet"),
        )
    )
    assert collect_multiset(landing.read_parquet(landing.files()), "a", "b") == {
        (1, None): 1,
        (2, 3): 1,
    }


def test_scan_months_reads_only_requested_files_and_reports_missing_file(landing):
    write_landing_file(
        landing,
        "green_tripdata_2019-01.csv.gz",
        csv_line("green", "2019-01-20 00:00:00"),
        "",
        "x",
    )
    Path(str(landing.root), "green_tripdata_2019-03.csv.gz").write_text(
        "made-up damage: this is not gzip"
    )
    scan_df = scan_months(landing, ["green"], Interval.of("2019-01-15", "2019-02-01"))
    assert collect_multiset(scan_df, "row_count", "rows_in_interval") == {(2, 1): 1}
    assert (
        scan_months(
            landing, ["green"], Interval.of("2019-03-15", "2019-03-15")
        ).collect()
        == []
    )
    with pytest.raises(MissingFileError, match="green_tripdata_2019-02.csv.gz"):
        scan_months(landing, ["green"], Interval.of("2019-01-15", "2019-02-10"))


def test_read_lines_preserves_raw_content(landing):
    lines = [
        '#1,"2',
        " a\\, b ",
        '""',
        "\0a,\0",
        "x" * 20_000,
        "h",
        "h",
        "\t",
        " \x01 ",
        "\0",
    ]
    write_landing_file(landing, JANUARY_FILE, "", "   ", *lines, header="\ufeffh")
    assert landing.header(MonthlyFile.named(JANUARY_FILE)) == "h"
    assert collect_multiset(landing.read_lines(landing.files()), "line") == Counter(
        lines
    )


def test_malformed_lines_are_rejected_and_quarantined_unchanged(landing, tmp_path):
    valid_line = csv_line(
        "yellow",
        "2019-01-01 00:00:00",
        ratecodeid="1.0",
        passenger_count="2.0",
        extra="",
    )
    # Synthetic lines, deliberately corrupted for this test.
    malformed_lines = [
        valid_line.rpartition(",")[0],
        csv_header("yellow"),
        csv_line("yellow", "", extra=" 1", tip_amount="x"),
    ]
    write_landing_file(landing, JANUARY_FILE, valid_line + ",ignored", *malformed_lines)
    parsed = parse_by_position(landing.read_lines(landing.files()), YELLOW_CSV)

    assert collect_multiset(
        parsed.rows(), "ratecodeid", "passenger_count", "extra", "filename"
    ) == {("1.0", 2, None, JANUARY_FILE): 1}
    assert collect_multiset(
        parsed.rejects(), "value_count", "reason", "bad_column", "bad_value"
    ) == {
        (17, "too_few_values", None, None): 1,
        (18, "bad_timestamp", "tpep_pickup_datetime", "tpep_pickup_datetime"): 1,
        (18, "bad_number", "extra", " 1"): 1,
    }
    assert (
        "3 of 4 lines are malformed"
        in log_malformed_files(parsed.file_summaries())[JANUARY_FILE]
    )
    quarantine(parsed.rejects(), "filename", str(tmp_path / "quarantine"))
    quarantined_lines = [
        line
        for path in tmp_path.glob("quarantine/*/part-*")
        for line in path.read_text().splitlines()
    ]
    assert sorted(quarantined_lines) == sorted(malformed_lines)


def test_schema_inference_includes_last_line(landing):
    lines = ["1,2,2019-01-01 00:00:00,,3"] * 300 + ["-4,.5,,,x,beyond"]
    write_landing_file(
        landing, JANUARY_FILE, *lines, header="VendorID,Fare,PickupTime,Blank,Code"
    )
    df = read_inferred(landing, MonthlyFile.named(JANUARY_FILE))
    assert df.schema.simpleString() == (
        "struct<vendor_id:bigint,fare:double,pickup_time:timestamp_ntz,blank:string,code:string>"
    )
    assert collect_multiset(df) == {
        (1, 2.0, at("2019-01-01"), None, "3"): 300,
        (-4, 0.5, None, None, "x"): 1,
    }


EDGE_CASE_TEXT = st.none() | st.text(
    st.sampled_from(list(" \t\n\r\",\\#'aé😀\0\x85\u2028\ufeff")), max_size=5
)
EDGE_CASE_ROWS = st.tuples(
    EDGE_CASE_TEXT,
    st.floats(allow_nan=False),
    st.none() | st.datetimes(),
    EDGE_CASE_TEXT,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(EDGE_CASE_ROWS, min_size=40))
def test_quoted_csv_round_trips(spark, tmp_path_factory, rows):
    df = frame(
        spark, "first STRING, number DOUBLE, time TIMESTAMP_NTZ, last STRING", *rows
    )
    output_dir = str(tmp_path_factory.mktemp("csv") / "rows.csv")
    csv_files.write_csv(df, output_dir)
    assert collect_multiset(
        csv_files.read_csv(spark, output_dir, df.schema)
    ) == Counter(rows)


def test_csv_round_trips_all_short_special_character_strings(spark, tmp_path):
    values = [
        "".join(chars)
        for length in range(4)
        for chars in product('\0\n\r",\\# a', repeat=length)
    ]
    df = frame(spark, "first STRING, last STRING", *zip(values, values))
    csv_files.write_csv(df, str(tmp_path / "texts.csv"))
    assert collect_multiset(
        csv_files.read_csv(spark, str(tmp_path / "texts.csv"), df.schema)
    ) == Counter(zip(values, values))


def test_export_csv_overwrites_previous_export(spark, tmp_path):
    for value in ("old", "new"):
        csv_files.export_csv(
            frame(spark, "a STRING, b STRING", (value, "")), str(tmp_path / "export")
        )
    assert [path.read_text() for path in tmp_path.glob("export/part-*")] == [
        "a,b\nnew,\n"
    ]
