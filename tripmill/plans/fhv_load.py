"""Load landed for-hire vehicle (FHV) trips into a raw table and publish the staging view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmill.models.staging import stg_fhv
from tripmill.operators.aggregates import summarize
from tripmill.schemas import FHV_CSV
from tripmill.sources.landing import LandingArea
from tripmill.sources.monthly import MonthlyFile
from tripmill.tables.catalog import Namespace
from tripmill.tables.table import Table


def load_fhv(
    landing: LandingArea, files: Sequence[MonthlyFile], namespace: Namespace
) -> Table:
    """Create or replace the raw table ``fhv_tripdata`` from ``files``, and publish ``stg_fhv`` over it.

    Raises :class:`MissingFileError` without making changes if any month has not fully landed.
    """
    raw_table = namespace.table("fhv_tripdata").replace(
        landing.read_csv(files, FHV_CSV)
    )
    stg_fhv.publish(namespace, raw_table)
    return raw_table


def fhv_load_report(raw_df: DataFrame) -> DataFrame:
    """Return each file's raw row count, plus the count, distinct bases and pickup time range of its staged rows."""
    return summarize(
        raw_df,
        ["source_file"],
        raw_rows="count(*)",
        staged_rows="count(dispatching_base_num)",
        distinct_bases="count(DISTINCT dispatching_base_num)",
        first_pickup="min(pickup_datetime) FILTER (WHERE dispatching_base_num IS NOT NULL)",
        last_pickup="max(pickup_datetime) FILTER (WHERE dispatching_base_num IS NOT NULL)",
    )
