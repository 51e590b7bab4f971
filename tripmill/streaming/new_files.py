"""Ingest each new monthly CSV file in the landing area once."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame

from tripmill.plans.monthly_load import FileLoadResult, MonthlyLoad
from tripmill.schemas import TAXI_SERVICES
from tripmill.session import run_concurrently
from tripmill.sources.monthly import CSV, GZIP_CSV
from tripmill.streaming.runner import process_available_batches


def ingest_new_files(loader: MonthlyLoad, checkpoint: str) -> list[FileLoadResult]:
    """Load the landed files not yet recorded in ``checkpoint`` and return their load results.

    Malformed files are rejected and recorded in the load log without blocking other files. Once fixed,
    they must be loaded by a backfill. Each service has its own stream, layout and table.
    """
    landed_files = [
        file for file in loader.landing.files() if file.extension in (CSV, GZIP_CSV)
    ]
    results, log_lock = [], Lock()

    def ingest_service(service: str) -> None:
        files = [file for file in landed_files if file.service == service]

        def process_batch(batch_df: DataFrame) -> None:
            batch_results = loader.load_lines(
                service, loader.landing.data_lines(batch_df, files)
            )
            with log_lock:
                loader.record(batch_results)
                results.extend(batch_results)

        if files:
            process_available_batches(
                loader.landing.stream_text(files),
                f"{checkpoint}/{service}",
                process_batch,
            )

    run_concurrently(loader.namespace.spark, ingest_service, TAXI_SERVICES)
    return results
