"""Run data quality checks and audit reports on a data directory. Check results are written to a scratch warehouse."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmill.errors import ContractError
from tripmill.models import mart
from tripmill.models.derived import EXTRACTED_MONTHS, TripData
from tripmill.operators import aggregates
from tripmill.operators.aggregates import summarize
from tripmill.operators.columns import (
    create_literal_df,
    add_constant_columns,
    union_all,
)
from tripmill.plans.interval_job import get_models_to_check
from tripmill.plans.mart_build import refresh_fact
from tripmill.plans.queries import fct_trips_incremental
from tripmill.quality import accounting, duplicates, revisions, suites
from tripmill.quality.checks import (
    CheckResult,
    Models,
    RowCheck,
    CheckSuite,
    accepted_values,
    relationships,
    unique,
    find_violations,
)
from tripmill.quality.contract import compare_schemas
from tripmill.schemas import ALL_SERVICES, BOOLEAN, FACT_TRIPS, TEXT, build_schema
from tripmill.scratch import materialized
from tripmill.tables.catalog import Namespace

log = logging.getLogger(__name__)

LOOKBACK_DAYS = (1, 7, 31, 92, 366)

_OCCURRENCE_AGGREGATES = {"row_count": "count(*)", "first_file": "min(source_file)"}


def mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mart's check suite and return one result per check."""
    data = TripData(spark, data_dir)
    checked_columns = sorted(
        {check.column for check in suites.MART_CHECKS.checks["fct_trips"]}
    )
    trips_df = materialized(data.deduped(checked_columns).select(*checked_columns))
    zones_df = data.zones()
    models = {
        "payment_type_lookup": data["payment_type_lookup"],
        "trips_deduped": trips_df,
        "dim_zones": zones_df,
        "fct_trips": mart.fct_trips(
            trips_df, zones_df, [*checked_columns, "pickup_zone", "dropoff_zone"]
        ),
    }
    return _run_and_store_checks(spark, suites.MART_CHECKS, models)


def staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the interval job's check suite and return one result per check."""
    data = TripData(spark, data_dir)
    return _run_and_store_checks(
        spark,
        suites.INTERVAL_CHECKS,
        get_models_to_check(data.staged(), data["payment_lookup"]),
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extracted rows with a null in a required column, one row per violation."""
    violations_df = _run_row_checks(
        TripData(spark, data_dir)["trip_extracts"], suites.REQUIRED_VALUES, "string"
    )
    required_columns = [check.column for check in suites.REQUIRED_VALUES]
    return violations_df.selectExpr(
        "column_name", "taxi_type", "extracted_at", *required_columns, "pu_location_id"
    )


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extracted rows with a negative count, distance or amount, one row per violation."""
    violations_df = _run_row_checks(
        TripData(spark, data_dir)["trip_extracts"],
        suites.NON_NEGATIVE_MEASURES,
        "double",
    )
    return violations_df.selectExpr(
        "column_name",
        "bad_value",
        "taxi_type",
        "extracted_at",
        "vendor_id",
        "pickup_datetime",
        "pu_location_id",
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid payment codes and flags, each with its row count and first source file."""
    trips_df = TripData(spark, data_dir).raw_trips(
        "service_type", "source_file", "payment_type", "store_and_fwd_flag"
    )
    checks = [
        accepted_values("payment_type", suites.ACCEPTED_PAYMENT_TYPES),
        accepted_values("store_and_fwd_flag", suites.ACCEPTED_FLAGS),
    ]
    return summarize(
        _run_row_checks(trips_df, checks, "string"),
        ["service_type", "column_name", "bad_value"],
        **_OCCURRENCE_AGGREGATES,
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location IDs missing from the zone lookup, each with its row count and first source file."""
    data = TripData(spark, data_dir)
    location_columns = ["pulocationid", "dolocationid"]
    tables = [f"{service}_tripdata" for service in ALL_SERVICES]
    trips_df = union_all(
        add_constant_columns(
            data[name].selectExpr("source_file", *location_columns), table_name=name
        )
        for name in tables
    )
    checks = [
        relationships(column, "taxi_zones", "locationid") for column in location_columns
    ]
    unmatched_df = _run_row_checks(
        trips_df, checks, "bigint", taxi_zones=data["taxi_zones"]
    )
    return summarize(
        unmatched_df,
        ["table_name", "column_name", "bad_value AS location_id"],
        **_OCCURRENCE_AGGREGATES,
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate trip keys in the raw data, with their row and file counts."""
    check = unique("service_type", "vendor_id", "pickup_datetime", "pickup_location_id")
    trips_df = TripData(spark, data_dir).raw_trips(*check.columns, "source_file")
    duplicates_df = materialized(
        check.violations(trips_df, {}, file_count="count(DISTINCT source_file)")
    )
    failure_count = duplicates_df.count()
    CheckResult(
        "trips", check.name, check.column, failure_count, passed=failure_count == 0
    ).log()
    return duplicates_df


def enforce_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three datasets with the fact table's schema contract. A dataset is written only if it matches."""
    data = TripData(spark, data_dir)
    fact_table = Namespace.scratch(spark).table("fct_trips")
    candidates = {
        "fct_trips": data.fact(),
        "trips_unioned": data.unioned(),
        "trip_extracts": data["trip_extracts"],
    }
    results = []
    for name, df in candidates.items():
        try:
            refresh_fact(fact_table, df, full_refresh=True)
            accepted = True
        except ContractError as error:
            log.warning("refused %s as the fact: %s", name, error)
            accepted = False
        results += [
            (name, *column, column.status, accepted)
            for column in compare_schemas(df.schema, FACT_TRIPS)
        ]
    string_fields = dict.fromkeys(
        ["candidate", "column_name", "expected_type", "actual_type", "status"], TEXT
    )
    return create_literal_df(
        spark, results, build_schema(**string_fields, accepted=BOOLEAN)
    )


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare strict and lenient casts of each raw green taxi rate code and trip type."""
    return accounting.cast_failures(
        TripData(spark, data_dir)["green_tripdata"], ["ratecodeid", "trip_type"]
    )


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of each column in the green taxi Parquet data."""
    return aggregates.profile_table(TripData(spark, data_dir)["green_parquet_trips"])


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each monthly file's rows by pickup month to identify intervals that need a backfill."""
    trips_df = TripData(spark, data_dir).raw_trips(
        "taxi_type", "source_file", "pickup_datetime", services=ALL_SERVICES
    )
    return accounting.late_arrivals(trips_df)


def row_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row hashes shared by distinct trips."""
    trips_df = TripData(spark, data_dir).raw_trips(
        "taxi_type", "source_file", *accounting.RECORD_KEY
    )
    return accounting.row_hash_collisions(trips_df)


def high_water_mark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that a strict high-water mark would load and skip each month."""
    return accounting.high_water_mark_losses(
        TripData(spark, data_dir).raw_trips("source_file", *mart.TRIP_KEY)
    )


def lookback_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of late-arriving trips recovered by lookback windows from one day to one year."""
    return accounting.lookback_sizing(
        TripData(spark, data_dir).raw_trips("source_file", *mart.TRIP_KEY),
        LOOKBACK_DAYS,
    )


def fact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stale and missing trips after an incremental run to show whether a full refresh is needed."""
    return accounting.fact_drift(
        fct_trips_incremental(spark, data_dir), TripData(spark, data_dir).fact()
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts and revenue with the fact table, by service and month."""
    data = TripData(spark, data_dir)
    columns = ("service_type", "pickup_datetime", "vendor_id", "total_amount")
    return accounting.mart_reconciliation(data.raw_trips(*columns), data.fact(*columns))


def staging_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each extraction's rows by staging outcome."""
    return accounting.staging_funnel(
        TripData(spark, data_dir)["trip_extracts"], EXTRACTED_MONTHS
    )


def trip_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that changed between consecutive extractions, with the changed columns."""
    return revisions.trip_revisions(TripData(spark, data_dir)["trip_extracts"])


def duplicate_trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of raw records transitively linked by a shared pickup or dropoff key."""
    trips_df = TripData(spark, data_dir).raw_trips(
        "service_type", *accounting.RECORD_KEY
    )
    return duplicates.duplicate_trip_clusters(trips_df)


def _run_and_store_checks(
    spark: SparkSession, suite: CheckSuite, models: Models
) -> DataFrame:
    results_table = Namespace.scratch(spark).table("check_results")
    suite.run(models, store=results_table)
    return results_table.read()


def _run_row_checks(
    trips_df: DataFrame,
    checks: Sequence[RowCheck],
    value_type: str,
    **parent_models: DataFrame,
) -> DataFrame:
    """Run the checks, log their results, and return the violations."""
    CheckSuite({"trips": checks}).run({"trips": trips_df, **parent_models})
    return find_violations(trips_df, checks, value_type, parent_models)
