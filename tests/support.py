"""Test helpers for building small synthetic inputs and inspecting results and query plans."""

from __future__ import annotations

import gzip
import io
import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill.schemas import (
    CSV_SCHEMAS,
    DECIMAL,
    SOURCE_TABLES,
    TIMESTAMP_NTZ,
    TIME_COLUMNS,
)
from tripmill.sources.datasets import source_path
from tripmill.sources.landing import LandingArea

at = datetime.fromisoformat

_MIXED_CASE_COLUMNS = {
    name.lower(): name
    for name in ("VendorID", "RatecodeID", "PULocationID", "DOLocationID")
}


def _build_arrow_table(
    schema: StructType, rows: Iterable[Sequence | Mapping]
) -> pa.Table:
    """Build an Arrow table from tuples or mappings (missing keys are null). Timestamps and decimals may be strings."""

    def coerce_value(value: object, data_type: object) -> object:
        if data_type == TIMESTAMP_NTZ and isinstance(value, str):
            return at(value)
        return (
            Decimal(str(value)) if data_type == DECIMAL and value is not None else value
        )

    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    assert all(record.keys() <= set(schema.names) for record in records)
    columns = {
        field.name: [
            coerce_value(record.get(field.name), field.dataType) for record in records
        ]
        for field in schema
    }
    return pa.table(columns, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: str | StructType, *rows: Sequence | Mapping
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_build_arrow_table(struct_type, rows), struct_type)


def write_tables(folder: Path, **rows: Iterable[Sequence | Mapping]) -> str:
    """Write the source tables to ``folder`` as Parquet and return its path. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SOURCE_TABLES.items():
        pq.write_table(
            _build_arrow_table(schema, rows.pop(name, [])),
            source_path(str(folder), name),
        )
    assert not rows
    return str(folder)


def trip(
    service: str,
    pickup: str | datetime | None,
    dropoff: str | datetime | None = None,
    **overrides: object,
) -> dict:
    """Build a raw trip record, defaulting to vendor 1, zone 1 to zone 2, and the January 2019 source file."""
    defaults = {
        "vendorid": 1,
        "pulocationid": 1,
        "dolocationid": 2,
        "source_file": f"{service}_tripdata_2019-01.csv",
    }
    return defaults | dict(zip(TIME_COLUMNS[service], (pickup, dropoff))) | overrides


def csv_header(service: str) -> str:
    return ",".join(
        _MIXED_CASE_COLUMNS.get(name, name) for name in CSV_SCHEMAS[service].names
    )


def csv_line(
    service: str, pickup: str, dropoff: str = "2019-01-31 23:00:00", **overrides: object
) -> str:
    """Build a CSV line in the service's schema. Unspecified columns default to 1."""
    values = dict(zip(TIME_COLUMNS[service], (pickup, dropoff))) | overrides
    return ",".join(str(values.get(name, 1)) for name in CSV_SCHEMAS[service].names)


def write_landing_file(
    landing: LandingArea, name: str, *lines: str, header: str | None = None
) -> None:
    """Simulate a supplier delivering a single monthly file to the landing area, gzipped if the name ends in ``.gz``."""
    content = "".join(
        f"{line}\n" for line in (header or csv_header(name.partition("_")[0]), *lines)
    ).encode()
    Path(str(landing.root), name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )


def collect_multiset(rows: DataFrame, *columns: str) -> Counter:
    """Collect the rows, or the given SQL expressions, into a multiset of tuples (scalars for a single column)."""
    collected = (rows.selectExpr(*columns) if columns else rows).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in collected)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance and other values exactly."""

    def sort_key(row: Sequence) -> list:
        exact_keys = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        float_keys = [
            (math.isnan(value), float(f"{value:.9g}"))
            for value in row
            if isinstance(value, float)
        ]
        return [
            [value is None for value in row],
            exact_keys,
            [(is_nan, 0.0 if is_nan else value) for is_nan, value in float_keys],
        ]

    actual = sorted(map(tuple, actual), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(v, rel=1e-8, abs=1e-9, nan_ok=True)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan, which is the final plan if ``rows`` has been collected."""
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def data_files(folder: object) -> set[Path]:
    """Return the Parquet files that Spark would read under a local folder."""
    root = Path(str(folder).removeprefix("file:"))
    files = root.rglob("part-*.parquet")
    return {
        path
        for path in files
        if not any(part.startswith(("_", ".")) for part in path.relative_to(root).parts)
    }
