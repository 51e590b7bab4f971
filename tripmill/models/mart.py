"""The trip mart: deduplicated trips, a star schema over them, and monthly revenue per zone."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tripmill.functions.keys import surrogate_key
from tripmill.functions.quoting import literal
from tripmill.functions.times import duration_minutes, month_of
from tripmill.models.staging import STAGED_COLUMNS, YELLOW_CONSTANTS
from tripmill.operators.aggregates import exact_mean_sql, summarize
from tripmill.operators.columns import rename_columns
from tripmill.operators.joins import JoinType, join_role_playing_dimension
from tripmill.operators.ranking import dedup_first, row_number_sql
from tripmill.operators.skew import RANGE_COLUMN, repartition_by_key_range
from tripmill.schemas import FACT_TRIPS
from tripmill.tables.layout import Grain, Layout
from tripmill.tables.views import Relation, ViewModel

# Defaults for a missing payment code, payment description and zone name.
UNKNOWN_PAYMENT_CODE = 0
UNKNOWN_PAYMENT = "Unknown"
UNKNOWN_ZONE = "Unknown Zone"

# The natural key of a trip. Pickup time comes first because it alone resolves
# nearly every sort comparison.
TRIP_KEY = ("pickup_datetime", "vendor_id", "pickup_location_id", "service_type")
TRIP_ENDS = ("pickup", "dropoff")

_RECORD_COLUMNS = [name for name in STAGED_COLUMNS if name not in TRIP_KEY]
_LEADING_TIE_BREAKS = {"dropoff_datetime": "ASC", "total_amount": "DESC"}
_TIE_BREAKS = _LEADING_TIE_BREAKS | {
    name: "ASC" for name in sorted(_RECORD_COLUMNS) if name not in _LEADING_TIE_BREAKS
}

# Maps derived fact columns to their source column, where it may differ between duplicates of a trip.
_DERIVED_FROM = {
    "dropoff_borough": "dropoff_location_id",
    "dropoff_zone": "dropoff_location_id",
    "trip_duration_minutes": "dropoff_datetime",
    "payment_type_description": "payment_type",
}

REVENUE_KEY = ("pickup_zone", "revenue_month", "service_type")
REVENUE_MEASURES = {
    "revenue_monthly_fare": "sum(fare_amount)",
    **{
        f"revenue_monthly_{charge}": f"sum({charge})"
        for charge in "extra mta_tax tip_amount tolls_amount ehail_fee improvement_surcharge total_amount".split()
    },
    "total_monthly_trips": "count(*)",
    "avg_monthly_passenger_count": "avg(passenger_count)",
    "avg_monthly_trip_distance": exact_mean_sql("trip_distance"),
}


def get_dedup_order(columns: Iterable[str] = FACT_TRIPS.names) -> list[str]:
    """Return the sort expressions for deduplicating trips, limited to those that can affect the fact ``columns``.

    Records rank by earliest dropoff, then highest total, then the other columns ascending in name order,
    with nulls last. Records still tied after the last requested column are identical in all requested
    columns, so a report on a few columns does not need to read, sort or shuffle the rest.
    """
    sort_columns = list(_TIE_BREAKS)
    required_columns = {_DERIVED_FROM.get(column, column) for column in columns}
    prefix_length = (
        max(
            (
                sort_columns.index(name)
                for name in required_columns
                if name in sort_columns
            ),
            default=0,
        )
        + 1
    )
    return [
        f"{name} {_TIE_BREAKS[name]} NULLS LAST"
        for name in sort_columns[:prefix_length]
    ]


@ViewModel
def trips_unioned(green: Relation, yellow: Relation) -> str:
    """Union the staged green and yellow records into one schema, tagged with their ``service_type``."""
    yellow_columns = (
        (
            f"CAST({YELLOW_CONSTANTS[name]} AS {data_type.simpleString()})"
            if name in YELLOW_CONSTANTS
            else name
        )
        for name, data_type in STAGED_COLUMNS.items()
    )
    return f"""
        SELECT {", ".join(STAGED_COLUMNS)}, 'Green' AS service_type FROM {green}
        UNION ALL
        SELECT {", ".join(yellow_columns)}, 'Yellow' FROM {yellow}"""


@ViewModel
def trips_deduped(
    records: Relation, payment_types: Relation, *, order: Sequence[str] | None = None
) -> str:
    """Keep each trip's first record by :func:`get_dedup_order`, adding a stable surrogate key and payment description.

    Keys and descriptions are added after the shuffle to reduce its size. Records from
    :func:`in_pickup_ranges` are ranked within their range partitions, which avoids another shuffle.
    """
    partition_keys = (
        [*TRIP_KEY, RANGE_COLUMN] if RANGE_COLUMN in dict(records.dtypes) else TRIP_KEY
    )
    passthrough_columns = [
        name for name in STAGED_COLUMNS if name not in ("vendor_id", "payment_type")
    ]
    return f"""
        WITH defaulted AS (
            SELECT * EXCEPT (payment_type), coalesce(payment_type, {UNKNOWN_PAYMENT_CODE}) AS payment_type
            FROM {records}
        ),
        placed AS (SELECT *, {row_number_sql(partition_keys, order or get_dedup_order())} AS place FROM defaulted)
        SELECT {surrogate_key(TRIP_KEY)} AS trip_id, vendor_id, service_type, {", ".join(passthrough_columns)},
               payment_type, coalesce(description, {literal(UNKNOWN_PAYMENT)}) AS payment_type_description
        FROM placed LEFT JOIN {payment_types} USING (payment_type)
        WHERE place = 1"""


def in_pickup_ranges(records: DataFrame) -> DataFrame:
    """Range-partition staged records by pickup time. Rows that deduplication would discard may be dropped early.

    This single shuffle serves both the ranking in :func:`trips_deduped` and writing the fact table by day or
    month, so the fact rows, which are more than twice as wide, are never shuffled.
    """

    def dedup_skewed_records(skewed_records: DataFrame) -> DataFrame:
        return dedup_first(
            skewed_records.fillna({"payment_type": UNKNOWN_PAYMENT_CODE}),
            TRIP_KEY,
            get_dedup_order(),
        )

    return repartition_by_key_range(records, TRIP_KEY, dedup_skewed_records)


def get_fact_layout(grain: Grain) -> Layout:
    """Return the fact table's storage layout. Uses zstd, as hex ids are half its size and Snappy cannot compress them."""
    return replace(Layout.by_pickup(grain), compression="zstd")


def dim_zones(zones: DataFrame) -> DataFrame:
    """Build the zone dimension: one row per location, with values unchanged."""
    renamed = rename_columns(zones, {"locationid": "location_id", "zone_name": "zone"})
    return renamed.selectExpr("location_id", "borough", "zone", "service_zone")


def join_zones(
    trips: DataFrame,
    zones: DataFrame,
    columns: Sequence[str] = ("zone",),
    ends: Sequence[str] = TRIP_ENDS,
    how: JoinType = "left",
) -> DataFrame:
    """Join the zone dimension on each ``{end}_location_id``, adding its ``columns`` as ``{end}_{column}``."""
    return join_role_playing_dimension(
        trips,
        zones,
        "location_id",
        {end: f"{end}_location_id" for end in ends},
        columns,
        how,
    )


def fct_trips(
    trips: DataFrame, zones: DataFrame, columns: Sequence[str] = FACT_TRIPS.names
) -> DataFrame:
    """Build the trip fact table: deduplicated trips with duration and, where known, pickup and dropoff borough and zone."""
    duration_expr = f"{duration_minutes('pickup_datetime', 'dropoff_datetime')} AS trip_duration_minutes"
    ends = [
        end
        for end in TRIP_ENDS
        if f"{end}_borough" in columns or f"{end}_zone" in columns
    ]
    trips_with_zones = join_zones(trips, zones, ["borough", "zone"], ends)
    return trips_with_zones.selectExpr(
        *(
            duration_expr if name == "trip_duration_minutes" else name
            for name in columns
        )
    )


def monthly_zone_revenue(
    fact: DataFrame, measures: Iterable[str] = tuple(REVENUE_MEASURES)
) -> DataFrame:
    """Aggregate exact revenue totals, trip count and averages by pickup zone name, month and service.

    Trips with a null zone name are grouped under ``Unknown Zone``, together with any actual zone of that name.
    """
    group_keys = [
        f"coalesce(pickup_zone, {literal(UNKNOWN_ZONE)}) AS pickup_zone",
        f"{month_of('pickup_datetime')} AS revenue_month",
        "service_type",
    ]
    return summarize(
        fact, group_keys, **{name: REVENUE_MEASURES[name] for name in measures}
    )
