"""Transformations that rename, cast or add columns. None of them triggers a shuffle."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from tripmill.functions.conversion import (
    finite_or_null,
    lenient_cast,
    nan_to_null,
    strict_cast,
)
from tripmill.functions.quoting import Value, identifier, literal

_WORD_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``PULocationID`` to ``pu_location_id``."""
    return _WORD_BOUNDARY.sub("_", name).lower()


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Convert all column names to snake case."""
    return df.toDF(*map(snake_case, df.columns))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns in ``mapping``, matching case-insensitively. Other columns are unchanged."""
    lowercase_mapping = {old.lower(): new for old, new in mapping.items()}
    return df.toDF(*(lowercase_mapping.get(name.lower(), name) for name in df.columns))


def cast_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast columns strictly: an invalid value fails the job with an error naming the column and value."""
    return _convert_column_types(
        df,
        types,
        lambda name, source, target: strict_cast(
            identifier(name), source, target, name
        ),
    )


def safe_cast_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast columns leniently: an invalid value becomes null and its row is kept."""
    return _convert_column_types(
        df,
        types,
        lambda name, source, target: lenient_cast(identifier(name), source, target),
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return _transform_float_columns(df, nan_to_null)


def replace_non_finite_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    return _transform_float_columns(df, finite_or_null)


def add_constant_columns(df: DataFrame, **constants: Value) -> DataFrame:
    """Add constant columns, such as the service or a run's extraction timestamp."""
    return df.selectExpr(
        "*", *(f"{literal(value)} AS {name}" for name, value in constants.items())
    )


def fill_missing_columns(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Value] | None = None
) -> DataFrame:
    """Add the ``schema`` columns missing from ``df``, filled with their default value or null."""
    existing_columns = {name.lower() for name in df.columns}
    missing_exprs = [
        f"CAST({literal((defaults or {}).get(field.name))} AS {field.dataType.simpleString()}) "
        f"AS {identifier(field.name)}"
        for field in schema
        if field.name.lower() not in existing_columns
    ]
    return df.selectExpr("*", *missing_exprs) if missing_exprs else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, in any column order. Duplicates are kept."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union like :func:`union_all`, prepending ``label_column`` with each DataFrame's name."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {label_column}", "*")
        for name, df in dfs.items()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Value]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as per-file run metadata, from SQL literals so it needs no Python worker."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    projection = ", ".join(
        f"CAST({f'col{position}' if values else 'NULL'} AS {field.dataType.simpleString()}) "
        f"AS {identifier(field.name)}"
        for position, field in enumerate(schema, start=1)
    )
    return spark.sql(
        f"SELECT {projection} FROM VALUES {values}"
        if values
        else f"SELECT {projection} WHERE false"
    )


def _convert_column_types(
    df: DataFrame,
    types: Mapping[str, DataType],
    cast_fn: Callable[[str, str, str], str],
) -> DataFrame:
    source_types = dict(df.dtypes)
    return _replace_columns(
        df,
        {
            name: cast_fn(name, source_types[name], t.simpleString())
            for name, t in types.items()
        },
    )


def _transform_float_columns(
    df: DataFrame, transform_fn: Callable[[str], str]
) -> DataFrame:
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return _replace_columns(
        df, {name: transform_fn(identifier(name)) for name in float_columns}
    )


def _replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *(
            f"{expressions.get(name, identifier(name))} AS {identifier(name)}"
            for name in df.columns
        )
    )
