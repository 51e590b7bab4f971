"""Run each streaming job on a trip data folder in a scratch warehouse, with one stop and restart."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions.times import file_month
from tripmill.models.derived import EXTRACTED_MONTHS, TripData, files_up_to_condition
from tripmill.operators.aggregates import summarize
from tripmill.plans.monthly_load import MonthlyLoad
from tripmill.schemas import TAXI_SERVICES
from tripmill.sources.landing import LandingArea
from tripmill.streaming.extracts import maintain_daily_report, maintain_staging
from tripmill.streaming.file_checks import maintain_file_checks
from tripmill.streaming.mart import maintain_fact
from tripmill.streaming.new_files import ingest_new_files
from tripmill.streaming.replay import replay
from tripmill.tables.catalog import Warehouse
from tripmill.tables.table import Table

# Boundaries between replay deliveries: raw trips are split by file month, extracts by extraction time.
FILE_MONTH_CUTOFFS = (date(2019, 7, 1), date(2020, 1, 1))
EXTRACTION_CUTOFFS = (datetime(2024, 12, 2), datetime(2025, 2, 5))


def stream_ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files up to February 2019, then the rest, and summarize the rows by file and pickup date."""
    data = TripData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    loader = MonthlyLoad(
        LandingArea(spark, warehouse.folder("landing")), warehouse.namespace("raw")
    )
    cutoff_condition = files_up_to_condition("2019-02")
    for condition in (cutoff_condition, f"NOT {cutoff_condition}"):
        loader.landing.land_lines(
            data["trip_csv_files"].filter(condition), data["trip_csv_lines"]
        )
        ingest_new_files(loader, warehouse.folder("checkpoint"))
    keys = ["taxi_type", "filename", "pickup_date"]
    return summarize(
        loader.stored_rows(TAXI_SERVICES, *keys, "unique_row_id", "total_amount"),
        keys,
        row_count="count(*)",
        distinct_ids="count(DISTINCT unique_row_id)",
        total_amount="sum(total_amount)",
    )


def stream_staging_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full extraction log and return the resulting staging table."""
    data = TripData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    staging_table = warehouse.namespace("trips").table("staging_trips")
    checkpoint = warehouse.folder("checkpoint")
    _replay_extracts(
        data,
        warehouse,
        lambda extracts: maintain_staging(
            extracts,
            data["payment_lookup"],
            EXTRACTED_MONTHS,
            staging_table,
            checkpoint,
        ),
    )
    return staging_table.read()


def stream_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full extraction log and return the resulting daily report."""
    data = TripData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    namespace = warehouse.namespace("trips")
    checkpoint = warehouse.folder("checkpoint")
    dedup_table = namespace.table("counted_records")
    report_table = namespace.table("daily_report")
    _replay_extracts(
        data,
        warehouse,
        lambda extracts: maintain_daily_report(
            extracts, EXTRACTED_MONTHS, dedup_table, report_table, checkpoint
        ),
    )
    return report_table.read()


def stream_fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all raw green and yellow trips and return the resulting fact table."""
    warehouse = Warehouse.scratch(spark)
    fact = warehouse.namespace("marts").table("fct_trips")
    _replay_into_mart(TripData(spark, data_dir), warehouse, fact, revenue=None)
    return fact.read()


def stream_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all raw green and yellow trips and return the resulting revenue report."""
    warehouse = Warehouse.scratch(spark)
    marts = warehouse.namespace("marts")
    revenue = marts.table("monthly_zone_revenue")
    _replay_into_mart(
        TripData(spark, data_dir), warehouse, marts.table("fct_trips"), revenue
    )
    return revenue.read()


def stream_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all raw yellow trips and return the check failure counts per monthly file."""
    data = TripData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    results_table = warehouse.namespace("quality").table("file_checks")

    def run_job(trips: DataFrame) -> None:
        maintain_file_checks(
            trips,
            "yellow",
            data["taxi_zones"],
            results_table,
            warehouse.folder("checkpoint"),
        )

    replay(
        [data["yellow_tripdata"]],
        file_month("source_file"),
        FILE_MONTH_CUTOFFS,
        warehouse.folder("feed"),
        run_job,
    )
    return results_table.read()


def _replay_extracts(
    data: TripData, warehouse: Warehouse, job: Callable[[DataFrame], None]
) -> None:
    replay(
        [data["trip_extracts"]],
        "extracted_at",
        EXTRACTION_CUTOFFS,
        warehouse.folder("feed"),
        job,
    )


def _replay_into_mart(
    data: TripData, warehouse: Warehouse, fact: Table, revenue: Table | None
) -> None:
    def run_job(green: DataFrame, yellow: DataFrame) -> None:
        checkpoint = warehouse.folder("checkpoint")
        maintain_fact(
            green,
            yellow,
            data["payment_type_lookup"],
            data.zones(),
            fact,
            checkpoint,
            revenue,
        )

    source_dfs = [data["green_tripdata"], data["yellow_tripdata"]]
    replay(
        source_dfs,
        file_month("source_file"),
        FILE_MONTH_CUTOFFS,
        warehouse.folder("feed"),
        run_job,
    )
