"""Schema inference for CSV files that have a header but no declared schema.

Column types are inferred from every row. Sampling, or reading only the first chunk, could miss a
single incompatible value that later fails the load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from tripmill.errors import MalformedFileError
from tripmill.functions.conversion import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    matches,
    parse_timestamp,
)
from tripmill.functions.quoting import identifier
from tripmill.operators.aggregates import summarize
from tripmill.operators.columns import create_literal_df, snake_case
from tripmill.schemas import INTEGER, TEXT, build_schema
from tripmill.sources.landing import LandingArea
from tripmill.sources.monthly import MonthlyFile

SPARK_TYPES = {
    "integer": "bigint",
    "float": "double",
    "timestamp": "timestamp_ntz",
    "text": "string",
}

# Bit flags for the types a value can be parsed as. A bitwise AND gives the types valid for a whole column.
_INTEGER, _FLOAT, _TIMESTAMP = 1, 2, 4


def infer_columns(landing: LandingArea, files: Sequence[MonthlyFile]) -> DataFrame:
    """Return one row per file and column, with its original and snake_case names, non-null count and inferred type.

    The inferred type is the first of integer, float, timestamp and text that is valid for all values.
    Empty columns default to text.
    """
    columns = [
        (file.name, position, name, snake_case(name))
        for file in files
        for position, name in enumerate(landing.header(file).split(","), start=1)
    ]
    headers_df = create_literal_df(
        landing.spark,
        columns,
        build_schema(
            source_file=TEXT,
            column_position=INTEGER,
            header_name=TEXT,
            column_name=TEXT,
        ),
    )
    max_columns = max((position for _, position, _, _ in columns), default=1)
    values_df = landing.read_lines(files).selectExpr(
        "filename",
        f"posexplode(slice(split(line, ',', {max_columns + 1}), 1, {max_columns})) AS (position, value)",
    )
    type_mask_sql = f"""
        CASE
            WHEN {matches("value", INTEGER_PATTERN)} AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN {_INTEGER | _FLOAT}
            WHEN {matches("value", NUMBER_PATTERN)} THEN {_FLOAT}
            WHEN {parse_timestamp("value")} IS NOT NULL THEN {_TIMESTAMP}
            ELSE 0
        END"""
    column_stats_df = summarize(
        values_df.filter("value != ''"),
        ["filename AS source_file", "position + 1L AS column_position"],
        filled="count(*)",
        fits=f"bit_and({type_mask_sql})",
    )
    return headers_df.join(
        column_stats_df, ["source_file", "column_position"], "left"
    ).selectExpr(
        *headers_df.columns,
        f"""CASE
            WHEN fits & {_INTEGER} != 0 THEN 'integer'
            WHEN fits & {_FLOAT} != 0 THEN 'float'
            WHEN fits & {_TIMESTAMP} != 0 THEN 'timestamp'
            ELSE 'text'
        END AS inferred_type""",
        "coalesce(filled, 0) AS non_null_count",
    )


def read_inferred(landing: LandingArea, file: MonthlyFile) -> DataFrame:
    """Read a file with the types from :func:`infer_columns` and snake_case column names. Missing values are null.

    Raises :class:`MalformedFileError` if the normalized column names contain duplicates.
    """
    return read_all_inferred(landing, [file])[file]


def read_all_inferred(
    landing: LandingArea, files: Sequence[MonthlyFile]
) -> dict[MonthlyFile, DataFrame]:
    """Read each file as in :func:`read_inferred`, inferring all schemas in a single scan."""
    columns_by_file = {file.name: [] for file in files}
    for column in sorted(
        infer_columns(landing, files).collect(),
        key=lambda column: column.column_position,
    ):
        columns_by_file[column.source_file].append(column)
    return {
        file: _read_typed_rows(landing, file, columns_by_file[file.name])
        for file in files
    }


def _read_typed_rows(
    landing: LandingArea, file: MonthlyFile, columns: Sequence[Row]
) -> DataFrame:
    names = [column.column_name for column in columns]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise MalformedFileError(
            f"{file.name}: several columns are named {', '.join(duplicates)}"
        )
    values_df = landing.read_lines([file]).selectExpr(
        f"split(line, ',', {len(columns) + 1}) AS values"
    )
    return values_df.selectExpr(
        *(
            f"CAST(nullif(get(values, {index}), '') AS {SPARK_TYPES[column.inferred_type]}) "
            f"AS {identifier(column.column_name)}"
            for index, column in enumerate(columns)
        )
    )
