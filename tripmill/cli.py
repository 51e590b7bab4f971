"""Command-line interface for running jobs from a scheduler or a shell.

The exit status is 0 on success, and 1 if a file was rejected, a check failed or the job could not run.
"""

from __future__ import annotations

import argparse
import logging
import os
from argparse import Namespace as Arguments
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tripmill.errors import JobError, MalformedFileError
from tripmill.models.derived import TripData
from tripmill.named_queries import get_named_queries
from tripmill.operators.aggregates import summarize
from tripmill.periods import Interval, as_datetime, month_start
from tripmill.plans import csv_tables, database_load
from tripmill.plans.fhv_load import load_fhv
from tripmill.plans.interval_job import IntervalJob
from tripmill.plans.mart_build import MART_SOURCES, TARGETS, build_mart, check_mart
from tripmill.plans.monthly_load import MONTHS_PER_BATCH, FileLoadResult, MonthlyLoad
from tripmill.plans.seeds import LOOKUP_SEEDS, load_seeds, seed_path
from tripmill.plans.warehouse_load import load_warehouse, reload_months
from tripmill.quality.suites import MART_CHECKS
from tripmill.schemas import ALL_SERVICES, CSV_SCHEMAS, TAXI_SERVICES
from tripmill.scratch import scratch_scope
from tripmill.session import build_session, cached
from tripmill.sources import csv_files, landing_reports
from tripmill.sources.csv_inference import infer_columns
from tripmill.sources.csv_lines import parse_by_position, quarantine
from tripmill.sources.jdbc import MAX_BATCH_ROWS, Database
from tripmill.sources.landing import LandingArea
from tripmill.sources.monthly import CSV, GZIP_CSV, PARQUET, MonthlyFile, monthly_files
from tripmill.streaming.new_files import ingest_new_files
from tripmill.tables.catalog import Warehouse
from tripmill.tables.compaction import compact
from tripmill.tables.table import Table

log = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "TRIPMILL_JDBC_PASSWORD"
RAW_NAMESPACE = "raw"
PREVIEW_ROWS = 50

_OPTIONS = {
    "--landing": {"required": True, "help": "folder of landed monthly files"},
    "--source": {"required": True, "help": "folder of delivered monthly Parquet files"},
    "--seeds": {"required": True, "help": "folder of the lookups as {name}.csv"},
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream remembers what it has seen",
    },
    "--data": {"help": "folder of source tables as {name}.parquet"},
    "--output": {"help": "folder to write to"},
    "--service": {"required": True, "choices": TAXI_SERVICES},
    "--services": {"nargs": "+", "choices": TAXI_SERVICES, "default": TAXI_SERVICES},
    "--month": {"required": True, "type": month_start, "help": "yyyy-MM"},
    "--start": {
        "required": True,
        "type": as_datetime,
        "help": "first moment: yyyy-MM, a date or a time",
    },
    "--end": {
        "required": True,
        "type": as_datetime,
        "help": "first moment that no longer counts",
    },
    "--extension": {"choices": (CSV, GZIP_CSV), "default": CSV},
    "--step": {
        "type": int,
        "default": MONTHS_PER_BATCH,
        "help": "months to merge at once; a stop costs at most these",
    },
    "--target": {"choices": tuple(TARGETS), "default": "dev"},
    "--models": {
        "nargs": "+",
        "choices": tuple(MART_CHECKS.checks),
        "default": (),
        "help": "by default all",
    },
    "--table": {
        "help": "name of the raw table; by default {service}_tripdata_{yyyy}_{MM}_inferred"
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "discard what the incremental tables hold",
    },
    "--resume": {
        "action": "store_true",
        "help": "skip the months that are landed instead of replacing them",
    },
    "--lookback-days": {
        "type": int,
        "default": 0,
        "help": "also merge trips this far before the latest stored one",
    },
    "--grain": {
        "choices": ("day", "month"),
        "default": "month",
        "help": "partitions of newly created trip tables",
    },
    "--url": {
        "required": True,
        "help": f"JDBC address; a password is taken from ${PASSWORD_ENV_VAR}",
    },
    "--user": {"help": "database user"},
    "--trip-table": {"default": database_load.TRIP_TABLE},
    "--zone-table": {"default": database_load.ZONE_TABLE},
    "--batch-rows": {"type": int, "default": MAX_BATCH_ROWS},
    "namespace": {"help": "such as raw or prod_marts"},
    "table": {"help": "such as yellow_tripdata or fct_trips"},
    "name": {
        "choices": tuple(get_named_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}

Job = Callable[[Warehouse, Arguments], None]
_COMMANDS: dict[str, tuple[Job, dict[str, dict]]] = {}


def _register_command(
    name: str, *options: str, **overrides: dict
) -> Callable[[Job], Job]:
    """Register a job as subcommand ``name`` with the given shared options and per-option ``overrides``."""

    def register(job: Job) -> Job:
        _COMMANDS[name] = job, {
            flag: _OPTIONS[flag] | overrides.get(flag.lstrip("-"), {})
            for flag in options
        }
        return job

    return register


@_register_command("load-month", "--landing", "--service", "--month", "--extension")
def _load_month(warehouse: Warehouse, args: Arguments) -> None:
    """Merge one monthly CSV file into its service's raw table."""
    log.info(
        "%s",
        _create_monthly_load(warehouse, args, args.extension).load_month(
            args.service, args.month
        ),
    )


@_register_command(
    "backfill", "--landing", "--services", "--start", "--end", "--extension", "--step"
)
def _backfill(warehouse: Warehouse, args: Arguments) -> None:
    """Merge a range of months in batches, resuming any earlier backfill, and print a per-file report."""
    loader = _create_monthly_load(warehouse, args, args.extension)
    results = loader.backfill(args.services, _get_interval(args), args.step)
    _print_report(
        loader.report(
            monthly_files(args.services, _get_interval(args), args.extension)
        ).orderBy("filename")
    )
    _raise_if_rejected(results)


@_register_command("load-new-files", "--landing", "--checkpoint")
def _load_new_files(warehouse: Warehouse, args: Arguments) -> None:
    """Merge every monthly CSV file that has landed since the last run."""
    _raise_if_rejected(
        ingest_new_files(_create_monthly_load(warehouse, args), args.checkpoint)
    )


@_register_command("load-fhv", "--landing", "--start", "--end")
def _load_fhv(warehouse: Warehouse, args: Arguments) -> None:
    """Overwrite the raw for-hire vehicle (FHV) table with the landed gzip CSV files for an interval."""
    files = monthly_files(["fhv"], _get_interval(args), GZIP_CSV)
    load_fhv(_landing(warehouse, args), files, warehouse.namespace(RAW_NAMESPACE))


@_register_command("load-seeds", "--seeds")
def _load_seeds(warehouse: Warehouse, args: Arguments) -> None:
    """Overwrite the lookup tables from their CSV seed files."""
    load_seeds(warehouse.namespace(RAW_NAMESPACE), args.seeds)


@_register_command(
    "build-mart", "--target", "--data", "--full-refresh", "--lookback-days", "--grain"
)
def _build_mart(warehouse: Warehouse, args: Arguments) -> None:
    """Build and validate the trip mart from the raw tables, or from a data directory if one is given."""
    sources = _get_mart_sources(warehouse, args)
    build = build_mart(
        sources,
        warehouse,
        args.target,
        args.full_refresh,
        timedelta(args.lookback_days),
        args.grain,
    )
    build.checks.raise_if_failed()


@_register_command("check-mart", "--target", "--data", "--models")
def _check_mart(warehouse: Warehouse, args: Arguments) -> None:
    """Run data quality checks on the existing trip mart, or on selected models, without rebuilding."""
    payment_types = _get_mart_sources(warehouse, args)["payment_type_lookup"]
    check_mart(payment_types, warehouse, args.target, args.models).raise_if_failed()


@_register_command(
    "run-interval",
    "--landing",
    "--seeds",
    "--start",
    "--end",
    "--services",
    "--full-refresh",
    "--grain",
)
def _run_interval(warehouse: Warehouse, args: Arguments) -> None:
    """Ingest the gzip CSV files for an interval, restage and validate its trips, and publish the daily report."""
    job = IntervalJob(
        _landing(warehouse, args), warehouse.namespace("trips"), args.grain
    )
    job.prepare(_read_seed(warehouse, args, "payment_lookup"))
    job.run(_get_interval(args), args.services, args.full_refresh).raise_if_failed()


@_register_command(
    "load-warehouse",
    "--source",
    "--service",
    "--start",
    "--end",
    "--landing",
    "--resume",
)
def _load_warehouse(warehouse: Warehouse, args: Arguments) -> None:
    """Land monthly Parquet files and publish them as an external, a materialized and an optimized table."""
    files = monthly_files([args.service], _get_interval(args), PARQUET)
    trips = LandingArea(warehouse.spark, args.source).read_parquet(files)
    load_warehouse(
        trips, args.service, args.landing, warehouse.namespace("rides"), args.resume
    )


@_register_command("reload-month", "--source", "--service", "--month", "--landing")
def _reload_month(warehouse: Warehouse, args: Arguments) -> None:
    """Overwrite a landed monthly Parquet file with a corrected one and refresh the three warehouse tables."""
    files = [MonthlyFile(args.month, args.service, PARQUET)]
    trips = LandingArea(warehouse.spark, args.source).read_parquet(files)
    reload_months(
        trips, args.service, args.landing, warehouse.namespace("rides"), delivered=files
    )


@_register_command(
    "load-database",
    "--source",
    "--month",
    "--seeds",
    "--url",
    "--user",
    "--trip-table",
    "--zone-table",
    "--batch-rows",
)
def _load_database(warehouse: Warehouse, args: Arguments) -> None:
    """Overwrite two database tables with a month of green trips and the zone lookup."""
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    database = Database(
        warehouse.spark,
        args.url,
        {key: value for key, value in credentials.items() if value},
    )
    trips = LandingArea(warehouse.spark, args.source).read_parquet(
        [MonthlyFile(args.month, "green", PARQUET)]
    )
    zones = _read_seed(warehouse, args, "taxi_zones")
    row_counts = database_load.load_database(
        trips,
        zones,
        database,
        args.month,
        args.trip_table,
        args.zone_table,
        args.batch_rows,
    )
    log.info("rows stored: %s", row_counts)


@_register_command(
    "export-csv",
    "--source",
    "--service",
    "--month",
    "--output",
    output={"required": True},
)
def _export_csv(warehouse: Warehouse, args: Arguments) -> None:
    """Export a monthly Parquet file as CSV with a header, to an output subdirectory named after the file."""
    trips = LandingArea(warehouse.spark, args.source).read_parquet(
        [MonthlyFile(args.month, args.service, PARQUET)]
    )
    csv_files.export_csv(
        trips.drop("source_file"),
        f"{args.output}/{MonthlyFile(args.month, args.service, CSV).name}",
    )


@_register_command(
    "audit-landing",
    "--landing",
    "--services",
    "--start",
    "--end",
    "--extension",
    services={"choices": ALL_SERVICES},
)
def _audit_landing(warehouse: Warehouse, args: Arguments) -> None:
    """Print which of an interval's CSV files have landed, and their sizes."""
    audit = landing_reports.audit_landing(
        _landing(warehouse, args), args.services, _get_interval(args), args.extension
    )
    _print_report(audit.orderBy("filename"))


@_register_command(
    "scan-months",
    "--landing",
    "--services",
    "--start",
    "--end",
    "--extension",
    extension={"default": GZIP_CSV},
)
def _scan_months(warehouse: Warehouse, args: Arguments) -> None:
    """Print the line count and pickup time range of each CSV file expected for an interval."""
    scan = landing_reports.scan_months(
        _landing(warehouse, args), args.services, _get_interval(args), args.extension
    )
    _print_report(scan.orderBy("filename"))


@_register_command(
    "find-rejects",
    "--landing",
    "--service",
    "--month",
    "--extension",
    "--output",
    output={"required": True},
)
def _find_rejects(warehouse: Warehouse, args: Arguments) -> None:
    """Copy a rejected file's malformed lines to a new quarantine directory and print the rejection reasons."""
    lines = _landing(warehouse, args).read_lines(
        [MonthlyFile(args.month, args.service, args.extension)]
    )
    with cached(
        parse_by_position(lines, CSV_SCHEMAS[args.service]).rejects()
    ) as rejects:
        quarantine(rejects, "filename", args.output)
        _print_report(
            summarize(
                rejects,
                ["reason", "bad_column"],
                lines="count(*)",
                example="min(bad_value)",
            )
        )


@_register_command(
    "infer-columns",
    "--landing",
    "--service",
    "--month",
    "--extension",
    service={"choices": ALL_SERVICES},
)
def _infer_columns(warehouse: Warehouse, args: Arguments) -> None:
    """Print the schema of a CSV file, inferred from all of its values."""
    file = MonthlyFile(args.month, args.service, args.extension)
    _print_report(
        infer_columns(_landing(warehouse, args), [file]).orderBy("column_position")
    )


@_register_command(
    "load-inferred",
    "--landing",
    "--service",
    "--month",
    "--extension",
    "--table",
    service={"choices": ALL_SERVICES},
)
def _load_inferred(warehouse: Warehouse, args: Arguments) -> None:
    """Overwrite a raw table with a CSV file's rows, using the inferred schema."""
    file = MonthlyFile(args.month, args.service, args.extension)
    raw = warehouse.namespace(RAW_NAMESPACE)
    table = (
        raw.table(args.table)
        if args.table
        else csv_tables.get_table_for_file(raw, file, csv_tables.INFERRED)
    )
    csv_tables.load_inferred(_landing(warehouse, args), {file: table})


@_register_command("register-csv", "--landing", "--service", "--month", "--extension")
def _register_csv(warehouse: Warehouse, args: Arguments) -> None:
    """Register a CSV file with its declared schema as the raw external table {service}_tripdata_{yyyy}_{MM}_ext."""
    file = MonthlyFile(args.month, args.service, args.extension)
    csv_tables.publish_external_table(
        _landing(warehouse, args), file, warehouse.namespace(RAW_NAMESPACE)
    )


@_register_command("repair-csv", "--landing", "--service", "--month", "--extension")
def _repair_csv(warehouse: Warehouse, args: Arguments) -> None:
    """Rewrite a landed CSV file without its malformed lines. The original is archived in the _superseded directory."""
    file = MonthlyFile(args.month, args.service, args.extension)
    csv_tables.remove_malformed_lines(_landing(warehouse, args), [file])


@_register_command("compact", "namespace", "table")
def _compact(warehouse: Warehouse, args: Arguments) -> None:
    """Compact the small files of a partitioned table and print the affected partitions."""
    report = compact(warehouse.namespace(args.namespace).table(args.table))
    _print_report(report.filter("files_merged > 0").orderBy(report.columns[0]))


@_register_command("query", "name", "--data", "--output", data={"required": True})
def _run_query(warehouse: Warehouse, args: Arguments) -> None:
    """Run a named query on a data directory; print a preview, or write all rows as Parquet to a new directory."""
    result = get_named_queries()[args.name](warehouse.spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(PREVIEW_ROWS, truncate=False)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. If ``spark`` is not given, start a session with a persistent Hive catalog.

    Named queries use an in-memory catalog instead, to keep their scratch tables out of the metastore.
    """
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripmill").setLevel(logging.INFO)
    catalog = "in-memory" if args.job is _run_query else "hive"
    spark = spark or build_session(
        settings={"spark.sql.catalogImplementation": catalog}
    )
    warehouse = Warehouse(
        spark, args.warehouse or spark.conf.get("spark.sql.warehouse.dir"), args.prefix
    )
    try:
        with scratch_scope():
            args.job(warehouse, args)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripmill", description=__doc__)
    parser.add_argument(
        "--warehouse",
        help="folder for new namespaces; by default spark.sql.warehouse.dir",
    )
    parser.add_argument(
        "--prefix", default="", help="put before the name of every namespace"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flag, settings in options.items():
            subparser.add_argument(flag, **settings)
    return parser


def _get_interval(args: Arguments) -> Interval:
    return Interval(args.start, args.end)


def _landing(warehouse: Warehouse, args: Arguments) -> LandingArea:
    return LandingArea(warehouse.spark, args.landing)


def _create_monthly_load(
    warehouse: Warehouse, args: Arguments, extension: str = CSV
) -> MonthlyLoad:
    return MonthlyLoad(
        _landing(warehouse, args), warehouse.namespace(RAW_NAMESPACE), extension
    )


def _get_mart_sources(warehouse: Warehouse, args: Arguments) -> dict[str, Table]:
    if args.data:
        data = TripData(warehouse.spark, args.data)
        source_namespace = warehouse.namespace(f"{args.target}_sources")
        return {name: data.register(source_namespace, name) for name in MART_SOURCES}
    raw = warehouse.namespace(RAW_NAMESPACE)
    return {name: raw.table(name) for name in MART_SOURCES}


def _read_seed(warehouse: Warehouse, args: Arguments, name: str) -> DataFrame:
    return csv_files.read_csv(
        warehouse.spark, seed_path(args.seeds, name), LOOKUP_SEEDS[name]
    )


def _raise_if_rejected(results: Sequence[FileLoadResult]) -> None:
    if errors := [result.problem for result in results if result.problem]:
        raise MalformedFileError("; ".join(errors))


def _print_report(report: DataFrame) -> None:
    """Print every row of a report. Reports are small: at most one row per file, column or partition."""
    with cached(report):
        report.show(report.count(), truncate=False)
