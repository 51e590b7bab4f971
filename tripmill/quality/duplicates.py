"""Detect duplicates that deduplication on a single key would miss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmill.operators.aggregates import summarize
from tripmill.operators.components import connected_components
from tripmill.operators.filters import filter_not_null
from tripmill.operators.joins import join_summary
from tripmill.quality.accounting import RECORD_KEY
from tripmill.scratch import materialized

_METER_KEY = ["service_type", "vendor_id"]
_PICKUP_KEY = ["pickup_datetime", "pickup_location_id", *_METER_KEY]
_DROPOFF_KEY = ["dropoff_datetime", "dropoff_location_id", *_METER_KEY]


def duplicate_trip_clusters(trips_df: DataFrame) -> DataFrame:
    """Return one row per cluster of records transitively linked by a shared pickup or dropoff key.

    No pairwise comparison is needed: records with the same pickup key are in the same cluster, as are
    pickup keys that share a dropoff key. Connected components runs on a graph whose nodes are the
    shared dropoff keys, with edges only where one pickup key maps to several of them. The graph stays
    small under heavy skew, even if a third of all records have the same pickup or dropoff key.
    """
    records_df = materialized(
        summarize(
            filter_not_null(trips_df, RECORD_KEY),
            ["service_type", *RECORD_KEY],
            copies="count(*)",
        )
    )
    shared_dropoffs_df = summarize(records_df, _DROPOFF_KEY, records="count(*)").filter(
        "records > 1"
    )
    nodes_df = materialized(
        shared_dropoffs_df.selectExpr(
            *_DROPOFF_KEY, "monotonically_increasing_id() AS node"
        )
    )
    edges_df = join_summary(
        records_df.join(nodes_df, _DROPOFF_KEY),
        _PICKUP_KEY,
        "ends > 1",
        ends="count(*)",
        first_node="min(node)",
    )
    components_df = connected_components(edges_df.select("node", "first_node"))

    pickups_df = summarize(
        records_df.join(nodes_df, _DROPOFF_KEY, "left"),
        _PICKUP_KEY,
        node="min(node)",
        last_dropoff="max(dropoff_datetime)",
        records="count(*)",
        copies="sum(copies)",
    )
    pickup_expr = "struct(pickup_datetime AS first_pickup, pickup_location_id)"
    clusters_df = summarize(
        pickups_df.filter("node IS NOT NULL OR records > 1").join(
            components_df, "node", "left"
        ),
        [
            *_METER_KEY,
            "coalesce(component, node) AS linked_ends",
            f"IF(node IS NULL, {pickup_expr}, NULL) AS lone_start",
        ],
        first_start=f"min({pickup_expr})",
        last_dropoff="max(last_dropoff)",
        record_count="sum(records)",
        row_count="sum(copies)",
        start_count="count(*)",
    )
    return clusters_df.select(
        *_METER_KEY,
        "first_start.*",
        "last_dropoff",
        "record_count",
        "row_count",
        "start_count",
    )
