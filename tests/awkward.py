"""Generate a small synthetic dataset that covers the edge cases of each column type.

Values are sampled from short lists of edge cases, so duplicate keys and ties are common.
"""

from __future__ import annotations

import random
from datetime import date
from math import inf, nan
from pathlib import Path

from pyspark.sql.types import StructField

from tests.support import csv_header, trip, write_tables
from tripmill.schemas import (
    CSV_SCHEMAS,
    DECIMAL,
    DOUBLE,
    INTEGER,
    SOURCE_TABLES,
    TEXT,
    TIMESTAMP_NTZ,
)

_SAMPLE_VALUES_BY_TYPE = {
    INTEGER: [None, 1, 1, 1, 2, 2, 3, 12, 23, 0, -1],
    DECIMAL: [
        None,
        *"0 1 1 2.5 17.25 -3.5 99.999999999 100 0.000000001 123456789012.345678901".split(),
    ],
    DOUBLE: [
        None,
        nan,
        0.0,
        -0.0,
        1.0,
        1.0,
        1.5,
        2.0,
        2.0,
        0.1 + 0.2,
        7.25,
        99.99,
        100.0,
        1e-10,
        1234567.125,
        -2.5,
    ],
    TEXT: [
        *(
            None,
            "",
            " ",
            "Y",
            "N",
            "N ",
            "n",
            "1",
            "1.0",
            " 1 ",
            "+01",
            "1.",
            "1.5",
            "１",
            "9" * 20,
        ),
        *('a,"b"', "x\ny", "é😀"),
    ],
}

# Timestamps near query boundaries, in the DST gap, with fractional seconds, and in the distant past or future.
_BOUNDARY_TIMESTAMPS = ["0001-01-01", "9999-12-31 23:59:59.999999"]
_MART_TIMESTAMPS = [
    *(
        "1969-12-31 23:59:30",
        "2018-12-31 23:59:59.999999",
        "2019-01-01",
        "2019-01-01 00:00:00.5",
    ),
    *(
        "2019-01-01 00:20:01",
        "2019-02-01",
        "2019-03-10 01:59:59",
        "2019-03-10 02:30",
        "2019-03-10 03:10",
    ),
    *("2019-10-31 23:59:59", "2019-12-01", "2019-12-01 00:00:01", "2020-01-01"),
]
_EXTENDED_MART_TIMESTAMPS = [
    *_MART_TIMESTAMPS,
    "2020-01-01 00:00:01",
    "2020-01-01 00:45",
    "2020-03-08 02:15",
    "2071-05-30",
]
_DST_TRANSITION_TIMESTAMPS = [
    "2019-03-10 01:00",
    "2019-03-10 01:59:59",
    "2019-03-10 02:30",
    "2019-03-10 04:00",
    "2019-03-10 04:01",
]
_EXTRACT_TIMESTAMPS = [
    *(
        "2024-09-30 23:59:59.999999",
        "2024-10-01",
        "2024-10-09 23:59:59",
        "2024-10-10",
        "2024-10-13",
        "2024-11-01",
    ),
    *(
        "2024-11-03 01:30",
        "2025-01-01",
        "2025-03-09 02:30",
        "2025-04-01",
        *_BOUNDARY_TIMESTAMPS,
    ),
]
_SPRING_TIMESTAMPS = [
    "2024-02-29 23:59:59.999999",
    "2024-03-01",
    "2024-03-10 02:30",
    "2024-03-15 23:59:59.5",
    "2024-03-16",
]
_AUTUMN_TIMESTAMPS = [
    "2025-03-09 02:30",
    "2025-11-01",
    "2025-11-18",
    "2025-11-18 23:59:59.000001",
    "2025-12-01",
]
_RUN_TIMESTAMPS = [
    "2024-11-01 09:00",
    "2025-01-31 23:59:59.999999",
    "2025-02-01",
    "2025-03-01 09:00",
]

_VALID_CSV_VALUES = {
    TEXT: ["", "1", "1", "12", "23", "3", "1.0", " ", '"x'],
    INTEGER: ["", "1", "1", "2.0", "007", ".0", "3.", "-1"],
    DECIMAL: [
        "",
        "0",
        "1",
        "1",
        "2.50",
        ".5",
        "5.",
        "-0",
        "0.0000000005",
        "12.3456789014",
        "-1.25",
    ],
    TIMESTAMP_NTZ: [
        *("", "2019-01-01 00:00:00", "2019-01-15 00:00:00", "2019-02-28 23:59:59"),
        *("2019-03-10 02:30:00", "2019-04-10 00:00:00"),
    ],
}
# Synthetic, deliberately malformed test values.
_MALFORMED_CSV_VALUES = {
    INTEGER: ["1.5", "+1", " 1", "1e2", "９", "9223372036854775808", "-", "."],
    DECIMAL: ["1e2", "NaN", "1.2.3", "+1", "1 ", ".", "--1", "1" + "0" * 29],
    TIMESTAMP_NTZ: [
        "2019-02-29 00:00:00",
        "2019-01-01",
        "2019-01-01T00:00:00",
        "2019-01-01 24:00:00",
        "2019-1-01 00:00:00",
    ],
}


def write_data_folder(data_dir: Path, seed: int) -> str:
    rng = random.Random(seed)

    def generate_rows(
        table: str, count: int, timestamps: list[str], **overrides: list
    ) -> list[dict]:
        def get_candidates(field: StructField) -> list:
            return (
                overrides.get(field.name)
                or _SAMPLE_VALUES_BY_TYPE.get(field.dataType)
                or [None, *timestamps]
            )

        rows = [
            {
                field.name: rng.choice(get_candidates(field))
                for field in SOURCE_TABLES[table]
            }
            for _ in range(count)
        ]
        for base_row in rng.choices(rows, k=count):
            update_fields = rng.sample(SOURCE_TABLES[table].fields, 2) + [
                SOURCE_TABLES[table].fields[-1]
            ]
            updates = {
                field.name: rng.choice(get_candidates(field))
                for field in update_fields[rng.randrange(4) :]
            }
            rows.append(base_row | updates)
        return rows

    def generate_raw_trips(service: str) -> list[dict]:
        def generate_monthly_rows(
            timestamps: list[str], *months: str, **overrides: list
        ) -> list[dict]:
            return generate_rows(
                f"{service}_tripdata",
                120,
                timestamps,
                source_file=_names(service, "csv", *months),
                **overrides,
            )

        early_trips = generate_monthly_rows(
            _MART_TIMESTAMPS, "2019-01", "2019-08", "2019-12"
        )
        standard_rate_trips = generate_monthly_rows(
            _DST_TRANSITION_TIMESTAMPS,
            "2019-03",
            ratecodeid=[1 if service == "yellow" else "1.0"],
        )
        hash_collision_trips = [
            trip(service, "2019-01-01", pulocationid=1, dolocationid=23),
            trip(service, "2019-01-01", pulocationid=12, dolocationid=3),
            trip(service, "2019-01-01 00:00:00.5", pulocationid=12, dolocationid=3),
            trip(service, None, "2019-01-01", pulocationid=None, dolocationid=123),
        ]
        return (
            early_trips
            + standard_rate_trips
            + hash_collision_trips
            + generate_monthly_rows(
                _EXTENDED_MART_TIMESTAMPS + _BOUNDARY_TIMESTAMPS, "2020-01", "2021-03"
            )
        )

    extreme_values = {
        "extra": [*_SAMPLE_VALUES_BY_TYPE[DOUBLE], inf, -inf, 1e30],
        "ratecodeid": [*_SAMPLE_VALUES_BY_TYPE[DOUBLE], 2.0**63, -(2.0**63)],
    }
    files, lines = _generate_csv_files(rng)
    return write_tables(
        data_dir,
        yellow_tripdata=generate_raw_trips("yellow"),
        green_tripdata=generate_raw_trips("green"),
        fhv_tripdata=generate_rows(
            "fhv_tripdata",
            60,
            _MART_TIMESTAMPS,
            source_file=_names("fhv", "csv.gz", "2019-06", "2019-07"),
        ),
        yellow_parquet_trips=generate_rows(
            "yellow_parquet_trips",
            80,
            _SPRING_TIMESTAMPS + _BOUNDARY_TIMESTAMPS,
            source_file=_names("yellow", "parquet", "2024-02", "2024-03"),
            **extreme_values,
        ),
        green_parquet_trips=generate_rows(
            "green_parquet_trips",
            120,
            _AUTUMN_TIMESTAMPS + _BOUNDARY_TIMESTAMPS,
            source_file=_names("green", "parquet", "2025-11"),
            **extreme_values,
        ),
        trip_extracts=generate_rows(
            "trip_extracts",
            400,
            _EXTRACT_TIMESTAMPS,
            taxi_type=["yellow", "green"],
            extracted_at=_RUN_TIMESTAMPS,
        ),
        trip_csv_files=files,
        trip_csv_lines=lines,
        taxi_zones=[
            (1, "North", "Larkmoor North", ""),
            (2, None, 'Quay, "Old" ', " Outer"),
            (3, "North ", None, None),
            (12, "Süd", "Unknown Zone", "two\nlines"),
            (0, "", "Larkmoor North", "#1"),
            (77, "Far", "Unvisited", "\\"),
        ],
        payment_lookup=[(0, "flexible"), (1, ""), (2, " cash")],
        payment_type_lookup=[(1, "Card"), (2, None), (3, "Unknown")],
    )


def _names(service: str, extension: str, *months: str) -> list[str]:
    return [f"{service}_tripdata_{month}.{extension}" for month in months]


def _generate_csv_files(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    """Generate CSV file and line records.

    Green February is empty, yellow April and green May are malformed, and green June is missing.
    """
    files, lines = [], []
    for service, schema in CSV_SCHEMAS.items():
        for month in range(1, 7 if service == "yellow" else 6):
            file_name = f"{service}_tripdata_2019-{month:02}.csv"
            extra_columns = ["Airport_fee"] if month == 3 else []
            files.append(
                (
                    file_name,
                    service,
                    date(2019, month, 1),
                    ",".join([csv_header(service), *extra_columns]),
                )
            )
            if (service, month) == ("green", 2):
                continue
            is_malformed = (service, month) in (("yellow", 4), ("green", 5))
            file_lines = [
                "",
                "  ",
                *([csv_header(service), "1,2", ","] if is_malformed else []),
            ]
            for _ in range(60):
                values = [
                    _generate_csv_value(rng, field, is_malformed) for field in schema
                ] + ["1.25"] * len(extra_columns)
                file_lines += [
                    ",".join(values + rng.choice([[], [], [""], ["x", '"é']]))
                ] * rng.choice([1, 1, 2])
            lines += [
                (3 * (len(lines) + index), file_name, line)
                for index, line in enumerate(file_lines)
            ]
    return files, lines


def _generate_csv_value(
    rng: random.Random, field: StructField, allow_malformed: bool
) -> str:
    if allow_malformed and field.dataType != TEXT and rng.random() < 0.08:
        return rng.choice(_MALFORMED_CSV_VALUES[field.dataType])
    # Header-based ingestion parses the string ids as integers, so only the flag column can hold arbitrary text.
    is_id = field.dataType == TEXT and field.name != "store_and_fwd_flag"
    return rng.choice(
        _VALID_CSV_VALUES[field.dataType][:-2]
        if is_id
        else _VALID_CSV_VALUES[field.dataType]
    )
