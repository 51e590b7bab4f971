"""Schema definitions for the monthly files, source tables and model outputs."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INTEGER = LongType()
DOUBLE = DoubleType()
DECIMAL = DecimalType(38, 9)
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

_DESCRIPTIONS_BY_ALIASES = {
    ("vendorid", "vendor_id"): "Provider of the meter that recorded the trip",
    (
        "tpep_pickup_datetime",
        "lpep_pickup_datetime",
        "pickup_datetime",
    ): "Local time at which the trip began",
    (
        "tpep_dropoff_datetime",
        "lpep_dropoff_datetime",
        "dropoff_datetime",
    ): "Local time at which it ended",
    (
        "pulocationid",
        "pu_location_id",
        "pickup_location_id",
    ): "Zone in which the trip began",
    (
        "dolocationid",
        "do_location_id",
        "dropoff_location_id",
    ): "Zone in which the trip ended",
    (
        "ratecodeid",
        "ratecode_id",
        "rate_code_id",
    ): "Tariff: 1 metered, 2 flat, 3 to 6 special, 99 unknown",
    ("passenger_count",): "Passengers on board, entered by hand",
    ("trip_distance",): "Miles on the meter",
    ("store_and_fwd_flag",): "Y if the car sent the record late, else N",
    ("payment_type",): "Code of the payment method",
    ("trip_type",): "1 hailed in the street, 2 dispatched",
    ("fare_amount",): "Dollars for time and distance",
    ("extra",): "Dollars of night and rush-hour supplements",
    ("mta_tax",): "Dollars of transit tax",
    ("tip_amount",): "Dollars of recorded tip",
    ("tolls_amount",): "Dollars of road tolls",
    ("ehail_fee",): "Dollars for hailing by app",
    ("improvement_surcharge",): "Dollars of fleet improvement levy",
    ("congestion_surcharge",): "Dollars of congestion levy",
    ("airport_fee",): "Dollars for a pickup at an airport",
    ("cbd_congestion_fee",): "Dollars for entering the city centre",
    ("total_amount",): "Dollars charged in all",
    ("taxi_type", "service_type"): "Service that ran the trip",
    ("source_file", "filename"): "Monthly file that delivered the record",
    ("unique_row_id",): "Hex MD5 of vendor, both times and both zones",
    ("extracted_at",): "Time of the ingestion run that read the record",
    ("trip_id",): "Stable id of vendor, pickup time, pickup zone and service",
    ("trip_duration_minutes",): "Minute boundaries crossed from pickup to dropoff",
}
COLUMN_DESCRIPTIONS = {
    name: description
    for aliases, description in _DESCRIPTIONS_BY_ALIASES.items()
    for name in aliases
}


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order, adding known descriptions as column comments."""
    return StructType(
        [
            StructField(
                name,
                dtype,
                metadata=(
                    {"comment": COLUMN_DESCRIPTIONS[name]}
                    if name in COLUMN_DESCRIPTIONS
                    else {}
                ),
            )
            for name, dtype in columns.items()
        ]
    )


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of column names to data types."""
    return {field.name: field.dataType for field in schema}


def _override_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return ``schema`` with the given type overrides, preserving column order and appending new columns."""
    return build_schema(**(get_column_types(schema) | columns))


def _decimals_to_doubles(schema: StructType) -> StructType:
    return _override_schema(
        schema, **{field.name: DOUBLE for field in schema if field.dataType == DECIMAL}
    )


# Schemas of the monthly CSV files, with columns in file order.
YELLOW_CSV = build_schema(
    vendorid=TEXT,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=INTEGER,
    trip_distance=DECIMAL,
    ratecodeid=TEXT,
    store_and_fwd_flag=TEXT,
    pulocationid=TEXT,
    dolocationid=TEXT,
    payment_type=INTEGER,
    fare_amount=DECIMAL,
    extra=DECIMAL,
    mta_tax=DECIMAL,
    tip_amount=DECIMAL,
    tolls_amount=DECIMAL,
    improvement_surcharge=DECIMAL,
    total_amount=DECIMAL,
    congestion_surcharge=DECIMAL,
)
GREEN_CSV = build_schema(
    vendorid=TEXT,
    lpep_pickup_datetime=TIMESTAMP_NTZ,
    lpep_dropoff_datetime=TIMESTAMP_NTZ,
    store_and_fwd_flag=TEXT,
    ratecodeid=TEXT,
    pulocationid=TEXT,
    dolocationid=TEXT,
    passenger_count=INTEGER,
    trip_distance=DECIMAL,
    fare_amount=DECIMAL,
    extra=DECIMAL,
    mta_tax=DECIMAL,
    tip_amount=DECIMAL,
    tolls_amount=DECIMAL,
    ehail_fee=DECIMAL,
    improvement_surcharge=DECIMAL,
    total_amount=DECIMAL,
    payment_type=INTEGER,
    trip_type=TEXT,
    congestion_surcharge=DECIMAL,
)
FHV_CSV = build_schema(
    dispatching_base_num=TEXT,
    pickup_datetime=TIMESTAMP_NTZ,
    dropoff_datetime=TIMESTAMP_NTZ,
    pulocationid=INTEGER,
    dolocationid=INTEGER,
    sr_flag=INTEGER,
    affiliated_base_number=TEXT,
)

TAXI_SERVICES = ("yellow", "green")
ALL_SERVICES = (*TAXI_SERVICES, "fhv")
CSV_SCHEMAS = {"yellow": YELLOW_CSV, "green": GREEN_CSV}

# Pickup and dropoff timestamp column names in each service's source files.
TIME_COLUMNS = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "fhv": ("pickup_datetime", "dropoff_datetime"),
}

INGESTED_TRIPS = build_schema(
    vendor_id=INTEGER,
    pickup_datetime=TIMESTAMP_NTZ,
    dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=INTEGER,
    trip_distance=DOUBLE,
    ratecode_id=INTEGER,
    store_and_fwd_flag=TEXT,
    pu_location_id=INTEGER,
    do_location_id=INTEGER,
    payment_type=INTEGER,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
    trip_type=INTEGER,
    cbd_congestion_fee=DOUBLE,
    taxi_type=TEXT,
    extracted_at=TIMESTAMP_NTZ,
)

_AFTER_PAYMENT_TYPE = INGESTED_TRIPS.names.index("payment_type") + 1
STAGED_TRIPS = StructType(
    [
        *INGESTED_TRIPS.fields[:_AFTER_PAYMENT_TYPE],
        StructField("payment_type_name", TEXT),
        *(
            field
            for field in INGESTED_TRIPS.fields[_AFTER_PAYMENT_TYPE:]
            if field.name != "cbd_congestion_fee"
        ),
    ]
)

FACT_TRIPS = build_schema(
    trip_id=TEXT,
    vendor_id=INTEGER,
    service_type=TEXT,
    rate_code_id=INTEGER,
    pickup_location_id=INTEGER,
    pickup_borough=TEXT,
    pickup_zone=TEXT,
    dropoff_location_id=INTEGER,
    dropoff_borough=TEXT,
    dropoff_zone=TEXT,
    pickup_datetime=TIMESTAMP_NTZ,
    dropoff_datetime=TIMESTAMP_NTZ,
    store_and_fwd_flag=TEXT,
    passenger_count=INTEGER,
    trip_distance=DECIMAL,
    trip_type=INTEGER,
    trip_duration_minutes=INTEGER,
    fare_amount=DECIMAL,
    extra=DECIMAL,
    mta_tax=DECIMAL,
    tip_amount=DECIMAL,
    tolls_amount=DECIMAL,
    ehail_fee=DECIMAL,
    improvement_surcharge=DECIMAL,
    total_amount=DECIMAL,
    payment_type=INTEGER,
    payment_type_description=TEXT,
)

_LOADED_TYPE_OVERRIDES = {
    "vendorid": INTEGER,
    "pulocationid": INTEGER,
    "dolocationid": INTEGER,
    "source_file": TEXT,
}
_PARQUET_TYPE_OVERRIDES = {
    **_LOADED_TYPE_OVERRIDES,
    "passenger_count": DOUBLE,
    "ratecodeid": DOUBLE,
}

# Source tables in a data directory, each stored as ``{name}.parquet``.
SOURCE_TABLES = {
    "yellow_tripdata": _override_schema(
        YELLOW_CSV, ratecodeid=INTEGER, **_LOADED_TYPE_OVERRIDES
    ),
    "green_tripdata": _override_schema(GREEN_CSV, **_LOADED_TYPE_OVERRIDES),
    "fhv_tripdata": _override_schema(FHV_CSV, source_file=TEXT),
    "yellow_parquet_trips": _override_schema(
        _decimals_to_doubles(YELLOW_CSV), airport_fee=DOUBLE, **_PARQUET_TYPE_OVERRIDES
    ),
    "green_parquet_trips": _override_schema(
        _decimals_to_doubles(GREEN_CSV),
        trip_type=DOUBLE,
        cbd_congestion_fee=DOUBLE,
        **_PARQUET_TYPE_OVERRIDES,
    ),
    "trip_extracts": INGESTED_TRIPS,
    "trip_csv_lines": build_schema(line_id=INTEGER, source_file=TEXT, line_text=TEXT),
    "trip_csv_files": build_schema(
        source_file=TEXT, taxi_type=TEXT, file_month=DATE, header_line=TEXT
    ),
    "taxi_zones": build_schema(
        locationid=INTEGER, borough=TEXT, zone_name=TEXT, service_zone=TEXT
    ),
    "payment_lookup": build_schema(payment_type_id=INTEGER, payment_type_name=TEXT),
    "payment_type_lookup": build_schema(payment_type=INTEGER, description=TEXT),
}
