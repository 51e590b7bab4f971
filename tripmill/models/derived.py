"""Models computed on the fly from the source tables in a data directory, without being materialized."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions.quoting import literal, is_in
from tripmill.functions.times import file_month
from tripmill.models import interval, mart, staging
from tripmill.operators.columns import rename_columns, add_constant_columns, union_all
from tripmill.operators.filters import filter_interval
from tripmill.periods import Interval, TimestampLike, month_start
from tripmill.schemas import FACT_TRIPS, SOURCE_TABLES, TAXI_SERVICES
from tripmill.sources.datasets import read_source, source_path
from tripmill.sources.landing import LandingArea
from tripmill.tables.catalog import Namespace, Warehouse
from tripmill.tables.table import Table

# The months covered by the extraction runs in the ``trip_extracts`` log.
EXTRACTED_MONTHS = Interval.of("2024-10-01", "2025-04-01")


def files_up_to_condition(month: TimestampLike) -> str:
    """Return a SQL predicate matching rows whose ``source_file`` is for ``month`` or earlier."""
    return f"({file_month('source_file')} <= {literal(month_start(month))})"


# Predicates selecting a table's contents before its latest batch, for runs that demonstrate a writer.
FILES_UP_TO_2019 = files_up_to_condition("2019-12")
EARLY_EXTRACTIONS = "(extracted_at < TIMESTAMP_NTZ '2025-02-01 00:00:00')"


def rename_to_staging_columns(raw: DataFrame, service: str) -> DataFrame:
    """Rename a service's raw columns to their staging names, without filtering or casting."""
    return rename_columns(
        raw,
        {
            raw_name: staged_name
            for staged_name, raw_name in staging.get_raw_column_names(service).items()
        },
    )


@dataclass(frozen=True)
class TripData:
    """A directory of source tables. ``data["taxi_zones"]`` reads a table; the methods derive models lazily."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_source(self.spark, self.folder, name)

    def register(self, namespace: Namespace, name: str) -> Table:
        """Register a source as an external table so that views can be defined over it."""
        return namespace.table(name).replace_with_external(
            source_path(self.folder, name), SOURCE_TABLES[name]
        )

    def raw_trips(
        self, *columns: str, services: Sequence[str] = TAXI_SERVICES
    ) -> DataFrame:
        """Union all raw rows of the services under the staging column names, without casting.

        ``columns`` may include ``taxi_type`` (e.g. ``yellow``) and ``service_type`` (e.g. ``Yellow``).
        """

        def read_service_trips(service: str) -> DataFrame:
            trips = rename_to_staging_columns(self[f"{service}_tripdata"], service)
            return add_constant_columns(
                trips, taxi_type=service, service_type=service.capitalize()
            ).selectExpr(*columns)

        return union_all(map(read_service_trips, services))

    def parquet_trips(self, service: str) -> DataFrame:
        """Read the Parquet version of a service's trips, with the staging column names."""
        return rename_to_staging_columns(self[f"{service}_parquet_trips"], service)

    def land_csv_files(
        self,
        warehouse: Warehouse,
        services: Sequence[str] = TAXI_SERVICES,
        months: Interval | None = None,
        gzip: bool = False,
    ) -> LandingArea:
        """Write the services' monthly CSV files to the landing area from the source tables of headers and lines."""
        landing = LandingArea(self.spark, warehouse.folder("landing"))
        files = self["trip_csv_files"].filter(is_in("taxi_type", services))
        if months is not None:
            files = files.filter(is_in("file_month", months.months()))
        landing.land_lines(files, self["trip_csv_lines"], gzip)
        return landing

    def zones(self) -> DataFrame:
        """Return the zone dimension."""
        return mart.dim_zones(self["taxi_zones"])

    def unioned(self, source_filter: str = "true") -> DataFrame:
        """Union the staged records of both services. ``source_filter`` is a SQL predicate on the raw rows."""
        return mart.trips_unioned(
            staging.stg_green(self["green_tripdata"].filter(source_filter)),
            staging.stg_yellow(self["yellow_tripdata"].filter(source_filter)),
        )

    def deduped(self, columns: Sequence[str], source_filter: str = "true") -> DataFrame:
        """Deduplicate trips, using only the tie-breakers and lookups needed for the given fact ``columns``."""
        payment_types = self["payment_type_lookup"].filter(
            literal("payment_type_description" in columns)
        )
        return mart.trips_deduped(
            self.unioned(source_filter),
            payment_types,
            order=mart.get_dedup_order(columns),
        )

    def fact(self, *columns: str, source_filter: str = "true") -> DataFrame:
        """Build the trip fact table. Selecting only the required ``columns`` makes it much cheaper to compute."""
        selected_columns = columns or FACT_TRIPS.names
        return mart.fct_trips(
            self.deduped(selected_columns, source_filter),
            self.zones(),
            selected_columns,
        )

    def gathered_fact(self, source_filter: str = "true") -> DataFrame:
        """Build the full fact table, range-partitioned by pickup time for writing. Eagerly counts the records."""
        trips = mart.trips_deduped(
            mart.in_pickup_ranges(self.unioned(source_filter)),
            self["payment_type_lookup"],
        )
        return mart.fct_trips(trips, self.zones())

    def zone_totals(self, pickup_interval: Interval | None = None) -> DataFrame:
        """Build the revenue report with only total amount and trip count, optionally filtered by pickup time."""
        fact = self.fact(
            "pickup_zone", "pickup_datetime", "service_type", "total_amount"
        )
        if pickup_interval is not None:
            fact = filter_interval(fact, "pickup_datetime", pickup_interval)
        return mart.monthly_zone_revenue(
            fact, ["revenue_monthly_total_amount", "total_monthly_trips"]
        )

    def staged(self) -> DataFrame:
        """Return the staged trips for the entire extraction log."""
        return interval.staging_trips(
            self["trip_extracts"], self["payment_lookup"], EXTRACTED_MONTHS
        )
