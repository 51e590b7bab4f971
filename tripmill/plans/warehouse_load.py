"""Publish monthly Parquet files as three tables, ranging from cheapest to build to cheapest to query."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripmill.functions.quoting import is_in
from tripmill.operators.columns import normalize_column_names, rename_columns
from tripmill.operators.skew import count_rows_by_group
from tripmill.schemas import TIME_COLUMNS
from tripmill.sources.landing import LandingArea
from tripmill.sources.monthly import MonthlyFile
from tripmill.tables.catalog import Namespace
from tripmill.tables.layout import Layout
from tripmill.tables.table import Table

# Explicit snake_case mappings for column names whose word boundaries are lost when lowercased.
SNAKE_CASE_NAMES = {
    "vendorid": "vendor_id",
    "ratecodeid": "ratecode_id",
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
}

_TABLE_KINDS = ("external", "materialized", "optimized")

# Marks the optimized table as stale. Set before files are landed and cleared once the table is up to date.
_STALE_PROPERTY = "tripmill.behind_landing"


def get_dropoff_vendor_layout(service: str, vendor_column: str) -> Layout:
    """Return the layout for queries that filter on dropoff date and then filter or group by vendor."""
    _, dropoff_column = TIME_COLUMNS[service]
    return Layout(
        dropoff_column, "dropoff_date", "day", (vendor_column,), keeps_copies=True
    )


def load_warehouse(
    trips_df: DataFrame,
    service: str,
    landing_root: str,
    namespace: Namespace,
    resume: bool = False,
) -> dict[str, Table]:
    """Land ``trips_df`` by ``source_file`` and create or replace three tables over all landed months.

    Files are written to ``{landing_root}/{namespace}/{service}_trips`` with snake_case column names.
    Existing months are overwritten, or skipped if ``resume`` is set. The ``external`` table reads the
    files in place, ``materialized`` is a copy of it, and ``optimized`` is a further copy partitioned by
    dropoff day and clustered by vendor. Returns the tables keyed by kind.
    """
    standardized_df = _standardize_column_names(trips_df)
    landing = _get_landing_area(service, landing_root, namespace)
    tables = _get_service_tables(service, namespace)
    if tables["optimized"].exists():
        tables["optimized"].set_property(_STALE_PROPERTY, "true")
    landing.require(landing.land_parquet(standardized_df, resume))
    materialized_df = _publish_tables(
        landing, tables, standardized_df.drop("source_file").schema
    )
    tables["optimized"].replace(
        materialized_df, get_dropoff_vendor_layout(service, "vendor_id")
    )
    return tables


def reload_months(
    trips_df: DataFrame,
    service: str,
    landing_root: str,
    namespace: Namespace,
    delivered: Sequence[MonthlyFile] = (),
) -> dict[str, Table]:
    """Incrementally load corrected or new months, as a cheaper alternative to :func:`load_warehouse`.

    Each source file in ``trips_df`` overwrites the landed file of the same name, as does a file in ``delivered``
    that has no rows. Other landed months are unchanged. In the optimized table, only the dropoff-day partitions
    of the old and new rows are rewritten; the materialized table is unpartitioned and is rebuilt in full.

    If a run is interrupted after landing, the old rows' partitions can no longer be determined, so the next
    run fully rebuilds the optimized table. A schema change also triggers a full rebuild.
    """
    standardized_df = _standardize_column_names(trips_df)
    landing = _get_landing_area(service, landing_root, namespace)
    tables = _get_service_tables(service, namespace)
    layout = get_dropoff_vendor_layout(service, "vendor_id")
    optimized = tables["optimized"]
    data_df = standardized_df.drop("source_file")

    affected_days = None
    if optimized.exists():
        if (
            _STALE_PROPERTY not in optimized.properties()
            and optimized.dtypes == data_df.dtypes
        ):
            affected_days = layout.partitions_of(standardized_df)
            files = {
                *delivered,
                *map(
                    MonthlyFile.named,
                    count_rows_by_group(standardized_df, "source_file"),
                ),
            }
            if replaced_files := sorted(filter(landing.has, files)):
                affected_days |= layout.partitions_of(
                    landing.read_parquet(replaced_files, data_df.schema)
                )
        optimized.set_property(_STALE_PROPERTY, "true")

    landing.require(landing.land_parquet(standardized_df, delivered=delivered))
    materialized_df = _publish_tables(landing, tables, data_df.schema)
    if affected_days is None:
        optimized.replace(materialized_df, layout)
    else:
        optimized.overwrite_partitions(
            materialized_df.filter(is_in(layout.partition_value, affected_days)),
            emptied=affected_days,
        )
        optimized.set_property(_STALE_PROPERTY, None)
    return tables


def _standardize_column_names(trips_df: DataFrame) -> DataFrame:
    return normalize_column_names(rename_columns(trips_df, SNAKE_CASE_NAMES))


def _get_landing_area(
    service: str, landing_root: str, namespace: Namespace
) -> LandingArea:
    return LandingArea(
        namespace.spark, f"{landing_root}/{namespace.name}/{service}_trips"
    )


def _get_service_tables(service: str, namespace: Namespace) -> dict[str, Table]:
    return {kind: namespace.table(f"{service}_trips_{kind}") for kind in _TABLE_KINDS}


def _publish_tables(
    landing: LandingArea, tables: dict[str, Table], schema: StructType
) -> DataFrame:
    """Replace the external and materialized tables, and return the materialized table's rows."""
    location = str(landing.root.create_folder())
    external = tables["external"].replace_with_external(
        location, schema, recursiveFileLookup="true"
    )
    return tables["materialized"].replace(external.read()).read()
