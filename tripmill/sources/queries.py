"""Queries that run the readers and writers on a data directory's trips, using a scratch warehouse for files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions.times import to_date
from tripmill.models.derived import TripData
from tripmill.operators import columns
from tripmill.operators.aggregates import summarize
from tripmill.periods import Interval
from tripmill.schemas import CSV_SCHEMAS, TAXI_SERVICES, TIME_COLUMNS, YELLOW_CSV
from tripmill.scratch import materialized
from tripmill.sources import csv_files, landing_reports
from tripmill.sources.csv_inference import infer_columns
from tripmill.sources.csv_lines import (
    parse_by_position,
    quarantine,
    log_malformed_files,
)
from tripmill.sources.jdbc import Database
from tripmill.sources.landing import LandingArea
from tripmill.tables.catalog import Warehouse

AUDITED_YEAR = Interval.of_year(2019)
SCANNED_DATES = Interval.of("2019-01-15", "2019-04-10")


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the yellow Parquet trips as one dataset per month and read them back with their source file."""
    landing = LandingArea(spark, Warehouse.scratch(spark).folder("landing"))
    trips_df = TripData(spark, data_dir)["yellow_parquet_trips"]
    return landing.read_parquet(
        landing.land_parquet(trips_df), trips_df.drop("source_file").schema
    )


def scan_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the yellow CSV files with their declared schema, returning valid rows and logging parse errors."""
    landing = TripData(spark, data_dir).land_csv_files(
        Warehouse.scratch(spark), ["yellow"]
    )
    parsed = parse_by_position(landing.read_lines(landing.files()), YELLOW_CSV)
    log_malformed_files(parsed.file_summaries())
    return parsed.rows()


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every CSV line that would fail a monthly load and report its rejection reason."""
    data = TripData(spark, data_dir)
    lines_df = (
        data["trip_csv_lines"]
        .withColumnRenamed("line_text", "line")
        .filter("trim(line) != ''")
    )
    rejects_df = materialized(
        columns.union_all(
            parse_by_position(
                lines_df.filter(lines_df.source_file.startswith(f"{service}_")), schema
            ).rejects()
            for service, schema in CSV_SCHEMAS.items()
        )
    )
    quarantine(rejects_df, "source_file", Warehouse.scratch(spark).folder("quarantine"))
    return rejects_df.drop("line")


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snake_case name and inferred type of every column in each CSV file."""
    landing = TripData(spark, data_dir).land_csv_files(Warehouse.scratch(spark))
    return infer_columns(landing, landing.files())


def scan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and pickup times for only the gzip files covering mid-January to early April 2019."""
    landing = TripData(spark, data_dir).land_csv_files(
        Warehouse.scratch(spark), gzip=True
    )
    return landing_reports.scan_months(landing, TAXI_SERVICES, SCANNED_DATES)


def audit_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the presence and size of each CSV file expected for 2019."""
    landing = TripData(spark, data_dir).land_csv_files(Warehouse.scratch(spark))
    return landing_reports.audit_landing(landing, TAXI_SERVICES, AUDITED_YEAR)


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the green Parquet trips to CSV with a header and read them back."""
    trips_df = TripData(spark, data_dir)["green_parquet_trips"].drop("source_file")
    output_dir = Warehouse.scratch(spark).folder("green_trips.csv")
    csv_files.export_csv(trips_df, output_dir)
    return csv_files.read_csv(spark, output_dir, trips_df.schema)


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the yellow and green Parquet trips by column name, replacing NaN with null."""
    data = TripData(spark, data_dir)

    def load_trips(service: str) -> DataFrame:
        renames = dict(
            zip(TIME_COLUMNS[service], ("pickup_datetime", "dropoff_datetime"))
        )
        return columns.add_constant_columns(
            columns.rename_columns(data[f"{service}_parquet_trips"], renames),
            taxi_type=service,
        )

    combined_df = columns.replace_nan_with_null(
        columns.union_by_name(map(load_trips, TAXI_SERVICES))
    )
    return combined_df.selectExpr("* EXCEPT (taxi_type)", "taxi_type")


def scan_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count green trips per pickup date using partitioned JDBC reads of a table and a query for short trips."""
    database = Database.of_session(spark, Warehouse.scratch(spark).folder("database"))
    table = "green_trips"
    database.replace_table(table, TripData(spark, data_dir)["green_parquet_trips"])

    date_expr = f"{to_date('lpep_pickup_datetime')} AS pickup_date"
    trips_df = database.read_table(table, "lpep_pickup_datetime")
    short_df = database.read_query(
        f'SELECT * FROM {table} WHERE "trip_distance" <= 1', "lpep_pickup_datetime"
    )
    daily_df = summarize(
        trips_df, [date_expr], table_rows="count(*)", located_rows="count(pulocationid)"
    )
    counts_df = columns.union_by_name(
        [daily_df, summarize(short_df, [date_expr], short_rows="count(*)")]
    ).fillna(0)
    return summarize(
        counts_df,
        ["pickup_date"],
        **{name: f"sum({name})" for name in counts_df.columns[1:]},
    )
