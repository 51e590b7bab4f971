"""Test the CLI commands end to end, chained as in a scheduled pipeline."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    at,
    collect_multiset,
    csv_line,
    write_landing_file,
    frame,
    trip,
)
from tripmill import scratch
from tripmill.cli import main
from tripmill.errors import ConfigurationError
from tripmill.schemas import FHV_CSV, SOURCE_TABLES
from tripmill.sources.jdbc import Database

JANUARY_ARGS = ["--start", "2019-01", "--end", "2019-02"]


@pytest.fixture
def run(spark, warehouse):
    return lambda *args: main(
        ["--warehouse", warehouse.root, "--prefix", warehouse.prefix, *map(str, args)],
        spark,
    )


@pytest.fixture
def seeds(tmp_path):
    (tmp_path / "payment_lookup.csv").write_text(
        "payment_type_id,payment_type_name\n1,card\n"
    )
    (tmp_path / "payment_type_lookup.csv").write_text(
        "payment_type,description\n1,Card\n"
    )
    (tmp_path / "taxi_zones.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,North,Quay,Core\n"
    )
    return tmp_path


def test_pipeline_builds_and_validates_revenue_report_from_landing_csvs(
    spark, run, warehouse, landing, seeds
):
    scratch_dir = Path(scratch.get_shared_folder(spark))
    initial_step_dirs = set(scratch_dir.glob("step-*"))
    write_landing_file(
        landing,
        "green_tripdata_2019-01.csv",
        csv_line("green", "2019-01-05 08:00:00", vendorid="2.0"),
    )
    write_landing_file(
        landing,
        "yellow_tripdata_2019-01.csv",
        *[csv_line("yellow", "2019-01-05 08:00:00", total_amount=9)] * 2,
    )
    write_landing_file(
        landing,
        "fhv_tripdata_2019-01.csv.gz",
        "B1,2019-01-05 08:00:00,,,,,",
        header=",".join(FHV_CSV.names),
    )

    assert run("load-seeds", "--seeds", seeds) == 0
    assert (
        run(
            "load-month",
            "--landing",
            landing.root,
            "--service",
            "green",
            "--month",
            "2019-01",
        )
        == 0
    )
    assert run("backfill", "--landing", landing.root, *JANUARY_ARGS) == 0
    assert run("compact", "raw", "green_tripdata") == 0
    assert run("load-fhv", "--landing", landing.root, *JANUARY_ARGS) == 0
    assert run("build-mart", "--target", "prod") == 0

    revenue_df = warehouse.namespace("prod_marts").table("monthly_zone_revenue").read()
    assert collect_multiset(
        revenue_df, "pickup_zone", "service_type", "revenue_monthly_total_amount"
    ) == {
        ("Quay", "Green", 1): 1,
        ("Quay", "Yellow", 9): 1,
    }

    assert run("check-mart", "--target", "dev") == 1
    assert run("check-mart", "--target", "prod") == 0
    fact_table = warehouse.namespace("prod_marts").table("fct_trips")
    fact_table.overwrite_partitions(fact_table.read().replace(1, 6, "payment_type"))
    assert run("check-mart", "--target", "prod") == 1
    assert run("check-mart", "--target", "prod", "--models", "dim_zones") == 0
    assert run("check-mart", "--target", "prod", "--models", "fct_trips") == 1
    assert collect_multiset(fact_table.read(), "payment_type") == {6: 2}
    assert set(scratch_dir.glob("step-*")) == initial_step_dirs


def test_non_integer_id_fails_build_before_fact_table_is_written(
    run, warehouse, landing, seeds
):
    # The synthetic zone ID is deliberately invalid, and is in the record that deduplication would drop.
    lines = [csv_line("green", "2019-01-05 08:00:00", "2019-01-05 09:00:00")]
    lines += [
        csv_line(
            "green", "2019-01-05 08:00:00", "2019-01-05 10:00:00", dolocationid="1.5"
        )
    ]
    write_landing_file(landing, "green_tripdata_2019-01.csv", *lines)
    write_landing_file(landing, "yellow_tripdata_2019-01.csv")
    warehouse.namespace("raw").table("fhv_tripdata").create_if_absent(FHV_CSV)
    assert (
        run("load-seeds", "--seeds", seeds)
        == run("backfill", "--landing", landing.root, *JANUARY_ARGS)
        == 0
    )
    with pytest.raises(Exception, match=r"column dolocationid: value \[1.5]"):
        run("build-mart", "--target", "prod")
    marts = warehouse.namespace("prod_marts")
    assert (
        not marts.table("fct_trips").exists()
        and not marts.table("monthly_zone_revenue").exists()
    )


def test_csv_is_registered_repaired_and_loaded_with_inferred_schema(
    run, warehouse, landing
):
    # The second line is synthetic and deliberately truncated.
    lines = csv_line("green", "2019-01-05 08:00:00", vendorid="2") + ",extra", "1,2"
    write_landing_file(landing, "green_tripdata_2019-01.csv", *lines)
    file_args = ["--landing", landing.root, "--service", "green", "--month", "2019-01"]
    assert (
        run("register-csv", *file_args)
        == run("repair-csv", *file_args)
        == run("load-inferred", *file_args, "--table", "own")
        == 0
    )
    for table_name, vendor_id in (("green_tripdata_2019_01_ext", "2"), ("own", 2)):
        (row,) = warehouse.namespace("raw").table(table_name).read().collect()
        assert (len(row), *row[:2]) == (20, vendor_id, at("2019-01-05 08:00"))


def test_long_report_is_not_truncated(run, landing, capsys):
    assert (
        run(
            "audit-landing",
            "--landing",
            landing.root,
            "--start",
            "2019-01",
            "--end",
            "2021-04",
        )
        == 0
    )
    assert capsys.readouterr().out.count("_tripdata_") == 54


def test_failed_check_fails_run_without_rolling_back(
    run, warehouse, landing, seeds, caplog
):
    write_landing_file(
        landing,
        "green_tripdata_2019-01.csv.gz",
        csv_line("green", "2019-01-05 08:00:00", vendorid=""),
    )
    assert (
        run(
            "run-interval",
            "--landing",
            landing.root,
            "--seeds",
            seeds,
            *JANUARY_ARGS,
            "--services",
            "green",
        )
        == 1
    )
    assert "1 of 17 checks failed; not_null on staging_trips.vendor_id" in caplog.text
    assert collect_multiset(
        warehouse.namespace("trips").table("daily_report").read()
    ) == {(date(2019, 1, 5), "green", 1, 1.0): 1}


def test_missing_file_fails_scan_but_not_audit(run, landing, capsys):
    assert run("scan-months", "--landing", landing.root, *JANUARY_ARGS) == 1
    assert (
        run(
            "audit-landing",
            "--landing",
            landing.root,
            *JANUARY_ARGS,
            "--services",
            "fhv",
        )
        == 0
    )
    assert "fhv_tripdata_2019-01.csv|false" in capsys.readouterr().out


def test_rejected_file_can_be_inspected(run, landing, tmp_path, capsys):
    # The fare is synthetic and deliberately invalid.
    write_landing_file(
        landing,
        "green_tripdata_2019-01.csv",
        csv_line("green", "2019-01-05 08:00:00", fare_amount="n/a"),
    )
    file_args = ["--landing", landing.root, "--service", "green", "--month", "2019-01"]
    assert (
        run(
            "load-new-files",
            "--landing",
            landing.root,
            "--checkpoint",
            tmp_path / "state",
        )
        == 1
    )
    assert run("find-rejects", *file_args, "--output", tmp_path / "rejects") == 0
    assert run("infer-columns", *file_args) == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|bad_number|fare_amount|1|n/a|" in stdout and "|fare_amount|text|" in stdout


def test_monthly_parquet_exports_to_csv_and_loads_into_warehouse_and_database(
    spark, run, warehouse, landing, seeds, tmp_path
):
    record = trip(
        "green",
        "2019-01-05",
        "2019-01-06",
        source_file="green_tripdata_2019-01.parquet",
    )
    landing.land_parquet(frame(spark, SOURCE_TABLES["green_parquet_trips"], record))
    source_args = ["--source", landing.root]
    database = Database.of_session(spark, str(tmp_path / "database"))

    assert (
        run(
            "export-csv",
            *source_args,
            "--service",
            "green",
            "--month",
            "2019-01",
            "--output",
            tmp_path,
        )
        == 0
    )
    assert (
        run(
            "load-warehouse",
            *source_args,
            "--service",
            "green",
            *JANUARY_ARGS,
            "--landing",
            tmp_path,
        )
        == 0
    )
    assert (
        run(
            "reload-month",
            *source_args,
            "--service",
            "green",
            "--month",
            "2019-01",
            "--landing",
            tmp_path,
        )
        == 0
    )
    assert (
        run(
            "load-database",
            *source_args,
            "--month",
            "2019-01",
            "--seeds",
            seeds,
            "--url",
            database.url,
        )
        == 0
    )
    assert (tmp_path / "green_tripdata_2019-01.csv" / "_SUCCESS").exists()
    assert warehouse.namespace("rides").table("green_trips_optimized").partitions() == {
        date(2019, 1, 6)
    }
    assert database.read_table("green_taxi_data").count() == 1


def test_named_query_result_is_written_to_parquet(spark, run, sample_dir, tmp_path):
    assert (
        run(
            "query",
            "zero_fare_count",
            "--data",
            sample_dir,
            "--output",
            tmp_path / "answer",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "answer")).columns == ["zero_fare_count"]


def test_intermediate_data_uses_configured_checkpoint_dir(spark, monkeypatch):
    (path,) = scratch.materialized(spark.range(0, 1, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path

    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.tripmill.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    with pytest.raises(ConfigurationError, match="all executors share"):
        scratch.get_shared_folder(spark)
