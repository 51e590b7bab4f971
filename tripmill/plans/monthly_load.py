"""Load monthly CSV files into one day-partitioned table per service.

Each row is keyed by a hash of its vendor, timestamps and zones, and only rows whose hash is not
already in the table are inserted. Loads are therefore idempotent, and a trip duplicated in a later
file is stored once. A file with any malformed line is rejected entirely.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, chain
from typing import NamedTuple

from pyspark.sql import DataFrame

from tripmill.errors import MalformedFileError
from tripmill.functions.keys import row_hash
from tripmill.functions.quoting import is_in
from tripmill.functions.times import to_date, file_month
from tripmill.operators.aggregates import summarize
from tripmill.operators.columns import (
    create_literal_df,
    add_constant_columns,
    union_all,
)
from tripmill.operators.ranking import dedup_first
from tripmill.periods import Interval, TimestampLike, month_start
from tripmill.schemas import (
    CSV_SCHEMAS,
    INTEGER,
    TEXT,
    TIME_COLUMNS,
    build_schema,
    get_column_types,
)
from tripmill.scratch import scratch_scope
from tripmill.session import run_concurrently
from tripmill.sources.csv_lines import (
    FileSummary,
    parse_by_position,
    count_lines_by_part,
)
from tripmill.sources.landing import LandingArea
from tripmill.sources.monthly import CSV, MonthlyFile, month_grid, monthly_files
from tripmill.tables.catalog import Namespace
from tripmill.tables.incremental import merge_insert_only
from tripmill.tables.layout import Layout, Partition
from tripmill.tables.table import Table

log = logging.getLogger(__name__)

MONTHS_PER_BATCH = 6
LOADED, FAILED = "loaded", "failed"


class FileLoadResult(NamedTuple):
    """The result of loading one file. ``problem`` holds the error message if the load failed."""

    filename: str
    status: str
    lines_read: int
    problem: str | None = None


_LOAD_RESULT_SCHEMA = build_schema(
    filename=TEXT, status=TEXT, lines_read=INTEGER, problem=TEXT
)


@dataclass(frozen=True)
class MonthlyLoad:
    """Loads files from ``landing`` into the ``{service}_tripdata`` tables in ``namespace``."""

    landing: LandingArea
    namespace: Namespace
    extension: str = CSV

    def table(self, service: str) -> Table:
        """Return the service's table, creating it with column descriptions if it does not exist."""
        schema = build_schema(
            unique_row_id=TEXT, filename=TEXT, **get_column_types(CSV_SCHEMAS[service])
        )
        layout = Layout.by_pickup("day", TIME_COLUMNS[service][0], keeps_copies=True)
        return self.namespace.table(f"{service}_tripdata").create_if_absent(
            schema, layout
        )

    def load_month(self, service: str, month: TimestampLike) -> FileLoadResult:
        """Load one monthly file. If it is missing or malformed, raise and leave the table unchanged."""
        (result,) = self._load_files(
            service, [MonthlyFile(month_start(month), service, self.extension)]
        )
        if result.status == FAILED:
            raise MalformedFileError(result.problem)
        return result

    def backfill(
        self, services: Sequence[str], interval: Interval, step: int = MONTHS_PER_BATCH
    ) -> list[FileLoadResult]:
        """Load the services' files for all months that overlap ``interval``; see :meth:`backfill_files`."""
        return self.backfill_files(
            monthly_files(services, interval, self.extension), step
        )

    def backfill_files(
        self, files: Sequence[MonthlyFile], step: int = MONTHS_PER_BATCH
    ) -> list[FileLoadResult]:
        """Load files in batches of ``step`` months, with one merge per service and batch.

        Equivalent to loading the files one by one. Malformed files are logged and skipped. Files already
        marked as loaded in ``load_log`` are not read again, so an interrupted backfill resumes from its
        last batch. Returns the results for the files that were read.
        """
        self.landing.require(files)
        loaded_filenames = {
            row.filename
            for row in self.outcomes().filter(is_in("status", [LOADED])).collect()
        }
        pending_files = [file for file in files if file.name not in loaded_filenames]
        results = []
        for months in batched(sorted({file.month for file in pending_files}), step):
            results += self._load_and_record(
                [file for file in pending_files if file.month in months]
            )
        return results

    def load_lines(self, service: str, lines_df: DataFrame) -> list[FileLoadResult]:
        """Validate the lines of complete files and merge the valid files into the service's table.

        If a row hash appears in several files, the earliest file takes precedence. Lines are parsed and
        hashed once into temporary columnar storage, which is removed afterwards. Validation and key
        matching read only a few columns, and full rows are shuffled only for the write.
        """
        table, (pickup_column, dropoff_column) = (
            self.table(service),
            TIME_COLUMNS[service],
        )
        row_id = row_hash(
            ["vendorid", pickup_column, dropoff_column, "pulocationid", "dolocationid"]
        )
        with scratch_scope():
            parsed = parse_by_position(lines_df, CSV_SCHEMAS[service]).saved(
                unique_row_id=row_id
            )
            summaries = parsed.file_summaries(
                to_date(pickup_column), **_build_pruning_aggregates(dropoff_column)
            )
            if valid_files := [file for file in summaries if not file.problem]:
                valid_df = parsed.rows().filter(
                    is_in("filename", [file.filename for file in valid_files])
                )
                order_expr = f"unix_date({file_month('filename')})"
                merge_insert_only(
                    table,
                    valid_df,
                    ["unique_row_id"],
                    _get_candidate_partitions(valid_files),
                    order_expr,
                    count_lines_by_part(valid_files),
                )
        return [
            FileLoadResult(
                file.filename,
                FAILED if file.problem else LOADED,
                file.lines_read,
                file.problem,
            )
            for file in summaries
        ]

    def record(self, results: Sequence[FileLoadResult]) -> None:
        """Log a warning for each rejected file and append all results to the ``load_log`` table."""
        for result in results:
            if result.status == FAILED:
                log.warning("refused %s", result.problem)
        if results:
            log_df = create_literal_df(
                self.namespace.spark, results, _LOAD_RESULT_SCHEMA
            ).selectExpr("*", "now() AS logged_at")
            self._log.create_if_absent(log_df.schema).append(log_df.coalesce(1))

    def outcomes(self) -> DataFrame:
        """Return the latest logged load result for each file."""
        if not self._log.exists():
            return create_literal_df(self.namespace.spark, [], _LOAD_RESULT_SCHEMA)
        return dedup_first(self._log.read(), ["filename"], ["logged_at DESC"]).drop(
            "logged_at"
        )

    def stored_rows(self, services: Sequence[str], *columns: str) -> DataFrame:
        """Union the services' tables, selecting ``columns``, which may include ``taxi_type`` and ``pickup_date``."""
        return union_all(
            add_constant_columns(
                self.table(service).scan(), taxi_type=service
            ).selectExpr(*columns)
            for service in services
        )

    def report(self, files: Sequence[MonthlyFile]) -> DataFrame:
        """Return each logged file's status, inserted and skipped row counts, and number of distinct pickup days."""
        inserted_counts_df = summarize(
            self.stored_rows(sorted(CSV_SCHEMAS), "filename", "pickup_date"),
            ["filename"],
            inserted="count(*)",
            days="count(DISTINCT pickup_date)",
        )
        logged_files_df = month_grid(self.namespace.spark, files).join(
            self.outcomes(), "filename"
        )
        return logged_files_df.join(inserted_counts_df, "filename", "left").selectExpr(
            "filename",
            "taxi_type",
            "file_month",
            "status",
            "lines_read",
            "coalesce(inserted, 0) AS rows_inserted",
            "lines_read - coalesce(inserted, 0) AS rows_skipped",
            "coalesce(days, 0) AS pickup_days",
        )

    @property
    def _log(self) -> Table:
        return self.namespace.table("load_log")

    def _load_and_record(self, files: Sequence[MonthlyFile]) -> list[FileLoadResult]:
        def load_service(service: str) -> list[FileLoadResult]:
            return self._load_files(
                service, [file for file in files if file.service == service]
            )

        services = sorted({file.service for file in files})
        results = list(
            chain.from_iterable(
                run_concurrently(self.namespace.spark, load_service, services)
            )
        )
        self.record(results)
        return results

    def _load_files(
        self, service: str, files: Sequence[MonthlyFile]
    ) -> list[FileLoadResult]:
        results = {
            result.filename: result
            for result in self.load_lines(service, self.landing.read_lines(files))
        }
        return [
            results.get(file.name, FileLoadResult(file.name, LOADED, 0))
            for file in files
        ]


def _build_pruning_aggregates(dropoff_column: str) -> dict[str, str]:
    """Build the aggregates, per file and pickup day, that :func:`_get_candidate_partitions` uses for pruning."""
    return {
        "dropoff_days": f"collect_set({to_date(dropoff_column)})",
        "ids_spell_times": "bool_or(contains(concat_ws('', vendorid, pulocationid, dolocationid), ':'))",
    }


def _get_candidate_partitions(
    summaries: Sequence[FileSummary],
) -> set[Partition] | None:
    """Return the partitions that may contain a hash matching an incoming row, or ``None`` to scan them all.

    A matching row's pickup time is either null or a substring of the hash input. The input has no separators,
    so that substring may also be the incoming row's dropoff time, or a string ID that looks like a timestamp.
    """
    daily_stats = [stats for summary in summaries for stats in summary.parts]
    if any(stats.ids_spell_times for stats in daily_stats):
        return None
    return {None}.union(*([stats.part, *stats.dropoff_days] for stats in daily_stats))
