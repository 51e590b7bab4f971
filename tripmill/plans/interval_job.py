"""The interval job: ingest monthly files, rebuild staging for a pickup interval, run checks and publish a report.

Ingestion is append-only and staging deduplicates the records, so any interval can safely be rerun
at any time. Rerunning an interval picks up late-arriving trips from later files.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from tripmill.errors import JobError, MalformedFileError
from tripmill.functions.quoting import literal
from tripmill.models.interval import daily_report, read_normalized_files, staging_trips
from tripmill.periods import Interval
from tripmill.quality.checks import CheckReport
from tripmill.quality.suites import INTERVAL_CHECKS
from tripmill.schemas import INGESTED_TRIPS, STAGED_TRIPS, TAXI_SERVICES
from tripmill.sources.csv_lines import (
    FileSummary,
    count_lines_by_part,
    log_malformed_files,
)
from tripmill.sources.landing import LandingArea
from tripmill.sources.monthly import GZIP_CSV, MonthlyFile, monthly_files
from tripmill.tables.catalog import Namespace
from tripmill.tables.incremental import replace_interval
from tripmill.tables.layout import Grain, Layout

log = logging.getLogger(__name__)


class IntervalJob:
    """Maintains a namespace's ``ingested_trips``, ``payment_lookup``, ``staging_trips`` and ``daily_report`` view."""

    def __init__(
        self, landing: LandingArea, namespace: Namespace, grain: Grain = "month"
    ) -> None:
        self.landing = landing
        self.namespace = namespace
        self.ingested = namespace.table("ingested_trips")
        self.payments = namespace.table("payment_lookup")
        self.staged = namespace.table("staging_trips")
        self.report = namespace.table(daily_report.name)
        self._log_layout = Layout.by_pickup(grain, keeps_copies=True)
        self._staged_layout = Layout.by_pickup(grain)

    def prepare(self, payment_lookup_df: DataFrame) -> IntervalJob:
        """Load the payment lookup, create the trip tables if they do not exist, and publish the report view."""
        self.payments.replace(payment_lookup_df)
        self.ingested.create_if_absent(INGESTED_TRIPS, self._log_layout)
        self.staged.create_if_absent(STAGED_TRIPS, self._staged_layout)
        daily_report.publish(self.namespace, self.staged)
        return self

    def run(
        self,
        interval: Interval,
        services: Sequence[str] = TAXI_SERVICES,
        full_refresh: bool = False,
        extracted_at: datetime | None = None,
    ) -> CheckReport:
        """Ingest the files that overlap ``interval``, rebuild staging for its pickups, and check all staged trips.

        A missing or malformed file raises before any table is modified. ``full_refresh`` overwrites
        both trip tables. ``extracted_at`` defaults to the current UTC time.
        """
        files = monthly_files(services, interval, GZIP_CSV)
        summaries = self._inspect(files)
        if errors := log_malformed_files(summaries):
            raise MalformedFileError("; ".join(errors.values()))
        extracted_df = self._extracts(files, extracted_at)
        if full_refresh:
            self.ingested.replace(
                extracted_df,
                self._log_layout,
                INGESTED_TRIPS,
                count_lines_by_part(summaries),
            )
            self.staged.replace(
                self._restaged(interval), self._staged_layout, STAGED_TRIPS
            )
        else:
            self.ingested.append(extracted_df, count_lines_by_part(summaries))
            replace_interval(self.staged, self._restaged(interval), interval)
        return INTERVAL_CHECKS.run(
            get_models_to_check(self.staged.read(), self.payments.read())
        )

    def run_months(
        self, months: Iterable[date], services: Sequence[str] = TAXI_SERVICES
    ) -> list[CheckReport | JobError]:
        """Run the months sequentially, continuing after a failed run. Return each month's report or error."""
        results: list[CheckReport | JobError] = []
        for month in months:
            try:
                results.append(self.run(Interval.of_months(month), services))
            except JobError as error:
                log.warning("the run for %s failed: %s", month, error)
                results.append(error)
        return results

    def ingest(
        self,
        months: Iterable[date],
        services: Sequence[str] = TAXI_SERVICES,
        extracted_at: datetime | None = None,
    ) -> dict[str, str]:
        """Append several months to ``ingested_trips`` in one batch, without staging. Return errors by file name.

        A month with a missing or malformed file is skipped for all services; the other months are ingested.
        """
        expected_files = [
            MonthlyFile(month, service, GZIP_CSV)
            for month in months
            for service in services
        ]
        landed_files = [file for file in expected_files if self.landing.has(file)]
        errors = {
            file.name: f"{file.name}: not landed"
            for file in expected_files
            if file not in landed_files
        }
        summaries = self._inspect(landed_files)
        errors |= log_malformed_files(summaries)
        rejected_months = {file.month for file in expected_files if file.name in errors}
        accepted_files = [
            file for file in landed_files if file.month not in rejected_months
        ]
        self.ingested.create_if_absent(INGESTED_TRIPS, self._log_layout)
        self.ingested.append(
            self._extracts(accepted_files, extracted_at), count_lines_by_part(summaries)
        )
        if errors:
            log.warning("refused the months of %s", ", ".join(errors))
        return errors

    def _inspect(self, files: Sequence[MonthlyFile]) -> list[FileSummary]:
        """Validate the files in a pass that collects only counts. Reading them twice is cheaper than caching them."""
        return read_normalized_files(self.landing, files).file_summaries(
            self._log_layout.partition_value
        )

    def _extracts(
        self, files: Sequence[MonthlyFile], extracted_at: datetime | None
    ) -> DataFrame:
        timestamp = extracted_at or datetime.now(UTC).replace(tzinfo=None)
        metadata_exprs = (
            "substring_index(filename, '_', 1) AS taxi_type",
            f"{literal(timestamp)} AS extracted_at",
        )
        return (
            read_normalized_files(self.landing, files)
            .rows()
            .selectExpr("* EXCEPT (filename)", *metadata_exprs)
        )

    def _restaged(self, interval: Interval) -> DataFrame:
        return staging_trips(
            self.ingested.read(interval), self.payments.read(), interval
        )


def get_models_to_check(
    staged_df: DataFrame, payment_lookup_df: DataFrame
) -> dict[str, DataFrame]:
    """Return the models covered by the interval job's data quality checks, keyed by name."""
    return {
        "payment_lookup": payment_lookup_df,
        "staging_trips": staged_df,
        "daily_report": daily_report(staged_df),
    }
