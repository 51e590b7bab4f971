"""Incrementally update the trip fact table and revenue report from streams of raw trips.

Unlike the incremental batch run, this uses no high-water mark. Late-arriving trips and higher-ranked
records for existing trips are always merged, so the tables match a full build regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmill.models import mart, staging
from tripmill.quality.contract import enforce_contract
from tripmill.schemas import FACT_TRIPS
from tripmill.streaming.runner import process_available_batches
from tripmill.tables.incremental import merge
from tripmill.tables.layout import Grain, Layout
from tripmill.tables.table import Table

_REVENUE_LAYOUT = Layout("revenue_month", "report_month", "month")


def maintain_fact(
    green: DataFrame,
    yellow: DataFrame,
    payment_types: DataFrame,
    zones: DataFrame,
    fact: Table,
    checkpoint: str,
    revenue: Table | None = None,
    grain: Grain = "day",
) -> None:
    """Merge the raw streams ``green`` and ``yellow`` into ``fact``, and update ``revenue`` if it is given.

    Incoming and existing records for the same trip are deduplicated using the mart's survivorship
    rules. The report is recomputed for the months affected by each batch, so amounts from replaced
    records are removed and a redelivered batch is not counted twice.
    """

    def build_fact_rows(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        # Only records with no existing match are repartitioned, so only they have the pickup range column.
        candidates_df = incoming_df.unionByName(
            existing_df, allowMissingColumns=True
        ).selectExpr(*incoming_df.columns)
        return enforce_contract(
            mart.fct_trips(mart.trips_deduped(candidates_df, payment_types), zones),
            FACT_TRIPS,
        )

    def process_batch(batch_df: DataFrame) -> None:
        affected_partitions = merge(
            fact, batch_df, mart.TRIP_KEY, build_fact_rows, mart.in_pickup_ranges
        )
        if revenue is not None:
            revenue.overwrite_partitions(
                mart.monthly_zone_revenue(fact.read_months(affected_partitions))
            )

    fact.create_if_absent(FACT_TRIPS, mart.get_fact_layout(grain))
    if revenue is not None:
        revenue.create_if_absent(
            mart.monthly_zone_revenue(fact.read()).schema, _REVENUE_LAYOUT
        )
    process_available_batches(
        mart.trips_unioned(staging.stg_green(green), staging.stg_yellow(yellow)),
        checkpoint,
        process_batch,
    )
