"""Check suites for the mart and interval job models.

Some checks can fail on correct output by design: the mart fills null payment codes with 0,
which is not an accepted value, and staging keeps trips with a null vendor.
"""

from __future__ import annotations

from tripmill.quality.checks import (
    QueryCheck,
    CheckSuite,
    accepted_values,
    non_negative,
    not_null,
    primary_key,
    relationships,
)

SERVICE_TYPES = ("Green", "Yellow")
ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5)
ACCEPTED_FLAGS = ("Y", "N")

_TRIP_CHECKS = [
    *primary_key("trip_id"),
    *map(not_null, ["vendor_id", "service_type", "pickup_datetime", "total_amount"]),
    accepted_values("service_type", SERVICE_TYPES),
]

MART_CHECKS = CheckSuite(
    {
        "payment_type_lookup": primary_key("payment_type"),
        "trips_deduped": _TRIP_CHECKS,
        "dim_zones": primary_key("location_id"),
        "fct_trips": [
            *_TRIP_CHECKS,
            accepted_values("payment_type", ACCEPTED_PAYMENT_TYPES),
            relationships("pickup_location_id", "dim_zones", "location_id"),
            relationships("dropoff_location_id", "dim_zones", "location_id"),
        ],
    }
)

REQUIRED_VALUES = [
    not_null(name)
    for name in ("vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count")
]
NON_NEGATIVE_MEASURES = [
    non_negative(name)
    for name in (
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "tolls_amount",
        "total_amount",
    )
]

INTERVAL_CHECKS = CheckSuite(
    {
        "payment_lookup": [
            *primary_key("payment_type_id"),
            not_null("payment_type_name"),
        ],
        "staging_trips": [
            *REQUIRED_VALUES,
            not_null("payment_type_name"),
            *NON_NEGATIVE_MEASURES,
            QueryCheck(
                "row_count_positive", "SELECT count(*) > 0 FROM {model}", expected=True
            ),
        ],
        "daily_report": [non_negative("trip_count"), non_negative("avg_fare")],
    }
)
