"""Staging layer of the mart: standardizes the column names and types of each raw table."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql.types import DataType

from tripmill.functions.conversion import lenient_cast, strict_cast
from tripmill.functions.times import within
from tripmill.periods import Interval
from tripmill.schemas import DECIMAL, INTEGER, TEXT, TIMESTAMP_NTZ, TIME_COLUMNS
from tripmill.tables.views import Relation, ViewModel

STAGED_COLUMNS = {
    "vendor_id": INTEGER,
    "rate_code_id": INTEGER,
    "pickup_location_id": INTEGER,
    "dropoff_location_id": INTEGER,
    "pickup_datetime": TIMESTAMP_NTZ,
    "dropoff_datetime": TIMESTAMP_NTZ,
    "store_and_fwd_flag": TEXT,
    "passenger_count": INTEGER,
    "trip_distance": DECIMAL,
    "trip_type": INTEGER,
    "fare_amount": DECIMAL,
    "extra": DECIMAL,
    "mta_tax": DECIMAL,
    "tip_amount": DECIMAL,
    "tolls_amount": DECIMAL,
    "ehail_fee": DECIMAL,
    "improvement_surcharge": DECIMAL,
    "total_amount": DECIMAL,
    "payment_type": INTEGER,
}

# Yellow trip values for the columns that only green trips record. Yellow trips are always
# street hails and have no e-hail fee.
YELLOW_CONSTANTS = {"trip_type": 1, "ehail_fee": 0}

_RAW_NAMES = {
    "vendor_id": "vendorid",
    "rate_code_id": "ratecodeid",
    "pickup_location_id": "pulocationid",
    "dropoff_location_id": "dolocationid",
}


def get_raw_column_names(service: str) -> dict[str, str]:
    """Map each renamed staging column to its name in the service's raw table."""
    return _RAW_NAMES | dict(
        zip(("pickup_datetime", "dropoff_datetime"), TIME_COLUMNS[service])
    )


@ViewModel
def stg_green(raw: Relation, *, pickups: Interval | None = None) -> str:
    """Stage green trips that have a vendor, optionally filtered to the ``pickups`` interval.

    Green files are known to contain malformed values in three code columns, so non-integer values
    in those columns become null. Any other failed cast raises an error.
    """
    return _build_staging_sql(
        raw,
        "green",
        STAGED_COLUMNS,
        {"rate_code_id", "trip_type", "payment_type"},
        pickups,
    )


@ViewModel
def stg_yellow(raw: Relation, *, pickups: Interval | None = None) -> str:
    """Stage yellow trips that have a vendor, optionally filtered to the ``pickups`` interval.

    Any failed cast raises an error.
    """
    column_types = {
        name: dtype
        for name, dtype in STAGED_COLUMNS.items()
        if name not in YELLOW_CONSTANTS
    }
    return _build_staging_sql(raw, "yellow", column_types, (), pickups)


@ViewModel
def stg_fhv(raw: Relation) -> str:
    """Stage for-hire trips with a non-null (possibly empty) dispatching base. Values are unchanged."""
    return f"""
        SELECT dispatching_base_num, pickup_datetime, dropoff_datetime, pulocationid AS pickup_location_id,
               dolocationid AS dropoff_location_id, sr_flag, affiliated_base_number
        FROM {raw}
        WHERE dispatching_base_num IS NOT NULL"""


def _build_staging_sql(
    raw: Relation,
    service: str,
    types: Mapping[str, DataType],
    lenient_cols: Collection[str],
    pickups: Interval | None,
) -> str:
    raw_types = {name.lower(): dtype for name, dtype in raw.dtypes}
    raw_names = get_raw_column_names(service)

    def build_cast_sql(name: str) -> str:
        raw_name = raw_names.get(name, name)
        cast_args = (raw_name, raw_types[raw_name], types[name].simpleString())
        return (
            lenient_cast(*cast_args)
            if name in lenient_cols
            else strict_cast(*cast_args, column=raw_name)
        )

    predicates = ["vendorid IS NOT NULL"]
    if pickups is not None:
        predicates.append(within(build_cast_sql("pickup_datetime"), pickups))
        predicates.append(raw.partitions_during(raw_names["pickup_datetime"], pickups))
    projection = ", ".join(f"{build_cast_sql(name)} AS {name}" for name in types)
    return f"SELECT {projection} FROM {raw} WHERE {' AND '.join(predicates)}"
