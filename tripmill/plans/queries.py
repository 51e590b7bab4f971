"""Run each job end to end on a data directory, using a scratch warehouse."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tripmill.errors import JobError, MalformedFileError
from tripmill.functions.times import month_of
from tripmill.models.derived import FILES_UP_TO_2019, TripData, files_up_to_condition
from tripmill.operators.aggregates import describe_values, summarize
from tripmill.operators.columns import (
    rename_columns,
    add_constant_columns,
    union_all,
    union_by_name,
)
from tripmill.operators.joins import join_lookup
from tripmill.periods import Interval, month_start
from tripmill.plans import csv_tables, seeds
from tripmill.plans.fhv_load import fhv_load_report, load_fhv
from tripmill.plans.interval_job import IntervalJob
from tripmill.plans.mart_build import MART_SOURCES, MartBuild, build_mart, refresh_fact
from tripmill.plans.monthly_load import MonthlyLoad
from tripmill.plans.warehouse_load import load_warehouse
from tripmill.schemas import SOURCE_TABLES, TAXI_SERVICES
from tripmill.scratch import materialized
from tripmill.session import run_concurrently
from tripmill.sources.csv_files import write_csv
from tripmill.sources.jdbc import Database
from tripmill.sources.landing import LandingArea
from tripmill.sources.monthly import MonthlyFile
from tripmill.tables.catalog import Namespace, Warehouse

log = logging.getLogger(__name__)

JANUARY_2019 = Interval.of_months("2019-01")
FIRST_HALF_OF_2019 = Interval.of_months("2019-01", "2019-06")


def load_month_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each monthly yellow CSV file, reload the first, and return the resulting table."""
    return _load_month_by_month(spark, data_dir, "yellow")


def load_month_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each monthly green CSV file, reload the first, and return the resulting table."""
    return _load_month_by_month(spark, data_dir, "green")


def backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the CSV files through February 2019, resume with all files, and return the load report."""
    warehouse = Warehouse.scratch(spark)
    loader = MonthlyLoad(
        TripData(spark, data_dir).land_csv_files(warehouse), warehouse.namespace("raw")
    )
    files = loader.landing.files()
    loader.backfill_files(
        [file for file in files if file.month <= month_start("2019-02")]
    )
    loader.backfill_files(files)
    return loader.report(files)


def mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the production mart and return each model's row count, total amount and check results."""
    return _build_mart(spark, data_dir, "prod").summary()


def mart_build_dev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the development mart, which covers January 2019, and return its revenue report."""
    return _build_mart(spark, data_dir, "dev").model("monthly_zone_revenue").read()


def revenue_from_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue report of a mart built from backfilled CSV files. IDs are strings until staging casts them."""
    data = TripData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    loader = MonthlyLoad(data.land_csv_files(warehouse), warehouse.namespace("raw"))
    loader.backfill_files(loader.landing.files())
    empty_fhv_table = loader.namespace.table("fhv_tripdata").create_if_absent(
        SOURCE_TABLES["fhv_tripdata"]
    )
    trip_tables = {
        table.name: table
        for table in (*map(loader.table, TAXI_SERVICES), empty_fhv_table)
    }
    lookup_tables = {
        name: data.register(loader.namespace, name)
        for name in MART_SOURCES
        if name not in trip_tables
    }
    return (
        build_mart(trip_tables | lookup_tables, warehouse)
        .model("monthly_zone_revenue")
        .read()
    )


def fct_trips_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after an initial load of the files up to 2019 and an incremental run on all files."""
    return _run_incremental_fact_refresh(spark, data_dir, lookback=timedelta())


def fct_trips_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table as in :func:`fct_trips_incremental`, but with a 31-day lookback window."""
    return _run_incremental_fact_refresh(spark, data_dir, lookback=timedelta(days=31))


def ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every month whose two CSV files are valid, as of 1 July 2019, and return the ingested trips."""
    job = _create_interval_job(TripData(spark, data_dir))
    job.ingest(
        sorted({file.month for file in job.landing.files()}),
        extracted_at=datetime(2019, 7, 1),
    )
    return job.ingested.read()


def interval_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report after a full refresh of the interval job for January 2019; empty if the run fails."""
    data = TripData(spark, data_dir)
    job = _create_interval_job(data, JANUARY_2019).prepare(data["payment_lookup"])
    try:
        job.run(JANUARY_2019, full_refresh=True)
    except JobError as error:
        log.warning("the full refresh failed: %s", error)
    return job.report.read()


def interval_monthly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each month through June 2019, rerun January for late-arriving trips, and return the daily report."""
    data = TripData(spark, data_dir)
    job = _create_interval_job(data).prepare(data["payment_lookup"])
    job.run_months([*FIRST_HALF_OF_2019.months(), *JANUARY_2019.months()])
    return job.report.read()


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same monthly metrics from the external, materialized and optimized yellow tables."""
    warehouse = Warehouse.scratch(spark)
    trips_df = TripData(spark, data_dir)["yellow_parquet_trips"]
    tables = load_warehouse(
        trips_df, "yellow", warehouse.folder("landing"), warehouse.namespace("rides")
    )
    return summarize(
        union_all(
            add_constant_columns(table.read(), table_kind=kind)
            for kind, table in tables.items()
        ),
        ["table_kind", f"{month_of('tpep_dropoff_datetime')} AS dropoff_month"],
        row_count="count(*)",
        distinct_pu_locations="count(DISTINCT pu_location_id)",
        zero_fare_count="count_if(fare_amount = 0)",
    )


def load_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each CSV file into a table with an inferred schema, and profile every column's type and values."""
    warehouse = Warehouse.scratch(spark)
    landing = TripData(spark, data_dir).land_csv_files(warehouse)
    raw_ns = warehouse.namespace("raw")
    tables = {
        file: csv_tables.get_table_for_file(raw_ns, file, csv_tables.INFERRED)
        for file in landing.files()
    }
    csv_tables.load_inferred(landing, tables)
    return describe_values(
        spark,
        "source_file",
        {file.name: table.read() for file, table in tables.items()},
    )


def csv_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each CSV file's external table before and after removing malformed lines."""
    warehouse = Warehouse.scratch(spark)
    landing = TripData(spark, data_dir).land_csv_files(warehouse)
    raw_ns = warehouse.namespace("raw")
    files = landing.files()
    run_concurrently(
        spark,
        lambda file: csv_tables.publish_external_table(landing, file, raw_ns),
        files,
    )

    def summarize_tables(read_number: int) -> DataFrame:
        return csv_tables.summarize_external_tables(raw_ns, files).selectExpr(
            f"{read_number}L AS read_number", "*"
        )

    before_df = summarize_tables(1)
    failed_files = [
        MonthlyFile.named(row.source_file)
        for row in before_df.filter("status = 'failed'").collect()
    ]
    csv_tables.remove_malformed_lines(landing, failed_files)
    return union_all([before_df, summarize_tables(2)]).drop("source_file")


def fhv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land for-hire trips through June 2019, resume with the rest, load them, and return the per-file report."""
    warehouse = Warehouse.scratch(spark)
    trips_df = TripData(spark, data_dir)["fhv_tripdata"]
    landing = LandingArea(spark, warehouse.folder("landing"))
    landing.land_csv(trips_df.filter(files_up_to_condition("2019-06")))
    files = landing.land_csv(trips_df, resume=True)
    return fhv_load_report(load_fhv(landing, files, warehouse.namespace("raw")).read())


def load_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three lookup tables from CSV seed files and return their union."""
    data = TripData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    seed_dir = warehouse.folder("seeds")
    for name in seeds.LOOKUP_SEEDS:
        write_csv(data[name], seeds.seed_path(seed_dir, name))
    code_renames = dict.fromkeys(
        ["payment_type_id", "payment_type", "locationid"], "code"
    )
    label_renames = dict.fromkeys(
        ["payment_type_name", "description", "zone_name"], "label"
    )
    tables = seeds.load_seeds(warehouse.namespace("lookups"), seed_dir)
    lookups_df = union_by_name(
        add_constant_columns(
            rename_columns(tables[name].read(), code_renames | label_renames), seed=name
        )
        for name in tables
    )
    return lookups_df.selectExpr("seed", "code", "label", "borough", "service_zone")


def _load_month_by_month(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    loader = MonthlyLoad(
        TripData(spark, data_dir).land_csv_files(warehouse, [service]),
        warehouse.namespace("raw"),
    )
    files = loader.landing.files()
    for file in files + files[:1]:
        try:
            loader.load_month(service, file.month)
        except MalformedFileError as error:
            log.warning("refused %s", error)
    return loader.table(service).read()


def _build_mart(spark: SparkSession, data_dir: str, target: str) -> MartBuild:
    data = TripData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    raw_ns = warehouse.namespace("raw")
    return build_mart(
        {name: data.register(raw_ns, name) for name in MART_SOURCES}, warehouse, target
    )


def _run_incremental_fact_refresh(
    spark: SparkSession, data_dir: str, lookback: timedelta
) -> DataFrame:
    data = TripData(spark, data_dir)
    fact_table = Namespace.scratch(spark).table("fct_trips")
    refresh_fact(fact_table, data.gathered_fact(FILES_UP_TO_2019), gathered=True)
    return refresh_fact(
        fact_table, data.gathered_fact(), lookback=lookback, gathered=True
    ).read()


def _create_interval_job(data: TripData, months: Interval | None = None) -> IntervalJob:
    warehouse = Warehouse.scratch(data.spark)
    return IntervalJob(
        data.land_csv_files(warehouse, months=months, gzip=True),
        warehouse.namespace("trips"),
    )
