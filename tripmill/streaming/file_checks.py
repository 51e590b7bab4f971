"""Count row-level data quality failures per source file in a stream of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmill.operators.aggregates import summarize
from tripmill.quality.checks import (
    accepted_values,
    non_negative,
    not_null,
    add_check_columns,
    relationships,
)
from tripmill.quality.suites import ACCEPTED_PAYMENT_TYPES
from tripmill.schemas import TIME_COLUMNS
from tripmill.streaming.runner import process_available_batches
from tripmill.tables.table import Table

# Each shuffle partition has a state store that writes files after every batch, even when its state is small.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": 4}


def count_failures_per_file(
    trips: DataFrame, service: str, zones: DataFrame
) -> DataFrame:
    """Return the row count, failures per check and overall ``passed`` flag for each ``source_file`` of raw trips."""
    pickup_column, _ = TIME_COLUMNS[service]
    checks_by_metric = {
        "null_vendor": [not_null("vendorid")],
        "null_pickup": [not_null(pickup_column)],
        "null_total": [not_null("total_amount")],
        "negative_total": [non_negative("total_amount")],
        "bad_payment": [accepted_values("payment_type", ACCEPTED_PAYMENT_TYPES)],
        "unknown_zone": [
            relationships(column, "zones", "locationid")
            for column in ("pulocationid", "dolocationid")
        ],
    }
    failure_exprs = {
        name: f"count_if({' OR '.join(c.violated for c in checks)})"
        for name, checks in checks_by_metric.items()
    }
    checked_df = add_check_columns(
        trips, checks_by_metric["unknown_zone"], {"zones": zones}
    )
    counts_df = summarize(
        checked_df, ["source_file"], row_count="count(*)", **failure_exprs
    )
    return counts_df.selectExpr("*", f"{' + '.join(checks_by_metric)} = 0 AS passed")


def maintain_file_checks(
    trips: DataFrame,
    service: str,
    zones: DataFrame,
    results_table: Table,
    checkpoint: str,
) -> None:
    """Update ``results_table`` with :func:`count_failures_per_file` over all trips streamed so far.

    The running counts have only one row per monthly file, so they are kept in Spark's state store.
    """
    counts_df = count_failures_per_file(trips, service, zones)
    results_table.create_if_absent(counts_df.schema)
    process_available_batches(
        counts_df,
        checkpoint,
        results_table.replace,
        mode="complete",
        settings=_SMALL_STATE_SETTINGS,
    )
