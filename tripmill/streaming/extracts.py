"""Incrementally update the staging table and daily report from a stream of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmill.models.interval import (
    BUSINESS_COLUMNS,
    daily_report,
    get_latest_records,
    filter_valid_extracts,
)
from tripmill.periods import Interval
from tripmill.schemas import STAGED_TRIPS
from tripmill.session import cached
from tripmill.streaming.runner import process_available_batches
from tripmill.tables.incremental import merge, merge_insert_only
from tripmill.tables.layout import Grain, Layout
from tripmill.tables.table import Table

# These columns are enough to find the partitions that may contain a duplicate without reading full records.
_DEDUP_HINT_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
)
_REPORT_LAYOUT = Layout("trip_date", "report_month", "month")


def maintain_staging(
    extracts: DataFrame,
    payment_lookup: DataFrame,
    interval: Interval,
    staging_table: Table,
    checkpoint: str,
    grain: Grain = "day",
) -> None:
    """Merge valid records into ``staging_table``, deduplicating them and keeping the latest extraction time."""

    def deduplicate(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return get_latest_records(
            incoming_df.unionByName(existing_df.drop("payment_type_name")),
            payment_lookup,
        )

    staging_table.create_if_absent(STAGED_TRIPS, Layout.by_pickup(grain))
    process_available_batches(
        filter_valid_extracts(extracts, interval),
        checkpoint,
        lambda batch_df: merge(
            staging_table, batch_df, _DEDUP_HINT_COLUMNS, deduplicate
        ),
    )


def maintain_daily_report(
    extracts: DataFrame,
    interval: Interval,
    dedup_table: Table,
    report_table: Table,
    checkpoint: str,
    grain: Grain = "month",
) -> None:
    """Update ``report_table`` with the daily report of all records streamed so far.

    The append-only ``dedup_table`` stores each distinct record, so a duplicate arriving months later
    is not counted twice. The report is recomputed from it for the months affected by each batch.
    """

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df.distinct()) as distinct_df:
            affected_partitions = merge_insert_only(
                dedup_table, distinct_df, BUSINESS_COLUMNS
            )
        report_table.overwrite_partitions(
            daily_report(dedup_table.read_months(affected_partitions))
        )

    stream_df = filter_valid_extracts(extracts, interval).drop("extracted_at")
    dedup_table.create_if_absent(stream_df.schema, Layout.by_pickup(grain))
    report_table.create_if_absent(
        daily_report(dedup_table.read()).schema, _REPORT_LAYOUT
    )
    process_available_batches(stream_df, checkpoint, process_batch)
