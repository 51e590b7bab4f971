"""Grouped aggregations and column statistics. All use partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.quoting import identifier, literal
from tripmill.functions.times import to_date, within
from tripmill.operators.columns import (
    create_literal_df,
    union_all,
    replace_nan_with_null,
)
from tripmill.periods import Interval
from tripmill.schemas import DOUBLE, INTEGER, TEXT, TIMESTAMP_NTZ, build_schema

FIXED_WIDTH_BYTES = 8

# ``describe_values`` unpivots each value into the column that matches its type, without casting it.
_VALUE_SLOTS = {
    "whole": INTEGER,
    "fraction": DOUBLE,
    "time": TIMESTAMP_NTZ,
    "text": TEXT,
}


def summarize(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute ``measures``. Without keys, return a single row.

    Keys are SQL expressions, so ``"trunc(day, 'month') AS month"`` aggregates by month.
    ``measures`` maps output column names to SQL aggregate expressions.
    """
    agg_exprs = [
        F.expr(f"{measure} AS {identifier(name)}") for name, measure in measures.items()
    ]
    return rows.groupBy(*map(F.expr, keys)).agg(*agg_exprs)


def exact_mean_sql(column: str) -> str:
    """Build SQL for the mean of a decimal column as a double. The result is independent of row order."""
    return f"try_divide(DOUBLE(sum({column})), count({column}))"


def unpivot_sql(records: Iterable[Mapping[str, str]]) -> str:
    """Build SQL that unpivots a wide row into one row per record. Each record maps output columns to expressions."""
    structs = (
        ", ".join(f"{expr} AS {name}" for name, expr in record.items())
        for record in records
    )
    return f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"


def profile_table(rows: DataFrame) -> DataFrame:
    """Return each column's position, type, and null and non-null counts in a single pass. NaN counts as null."""
    non_null_exprs = {
        f"filled_{index}": f"count({identifier(name)})"
        for index, name in enumerate(rows.columns)
    }
    counts_df = summarize(
        replace_nan_with_null(rows), [], total="count(*)", **non_null_exprs
    )
    return counts_df.selectExpr(
        unpivot_sql(
            {
                "column_name": literal(name),
                "column_position": f"{index + 1}L",
                "data_type": literal(dtype),
                "non_null_count": f"filled_{index}",
                "null_count": f"total - filled_{index}",
            }
            for index, (name, dtype) in enumerate(rows.dtypes)
        )
    )


def describe_values(
    spark: SparkSession, label_column: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the type, row/null/distinct counts and numeric or timestamp min/max of each table's columns.

    The first output column, ``label_column``, holds the table name. Columns must be ``bigint``, ``double``,
    ``timestamp_ntz`` or ``string``. Negative zero equals zero. All tables share two shuffles of distinct values.
    """
    slot_types = {slot: dtype.simpleString() for slot, dtype in _VALUE_SLOTS.items()}
    columns = [
        (table, name, dtype)
        for table, df in tables.items()
        for name, dtype in df.dtypes
    ]
    if unsupported_types := {dtype for _, _, dtype in columns} - set(
        slot_types.values()
    ):
        raise ValueError(
            f"cannot describe values of type {', '.join(sorted(unsupported_types))}"
        )

    def build_record(table: str, name: str, dtype: str) -> dict[str, str]:
        value_exprs = {
            slot: identifier(name) if dtype == t else f"CAST(NULL AS {t})"
            for slot, t in slot_types.items()
        }
        return (
            dict(zip(keys, map(literal, (table, name, dtype))))
            | value_exprs
            | {"weight": "1L"}
        )

    keys = [label_column, "column_name", "stored_type"]
    unpivoted_dfs = [
        df.selectExpr(unpivot_sql(build_record(table, *column) for column in df.dtypes))
        for table, df in tables.items()
    ]
    # Add a zero-weight null placeholder per column so that empty tables still appear in the output.
    placeholder_df = create_literal_df(
        spark,
        [(*column, *[None] * len(slot_types), 0) for column in columns],
        build_schema(**dict.fromkeys(keys, TEXT), **_VALUE_SLOTS, weight=INTEGER),
    )
    value_counts_df = summarize(
        union_all([placeholder_df, *unpivoted_dfs]),
        [*keys, *slot_types],
        copies="sum(weight)",
    )
    is_null = " AND ".join(f"{slot} IS NULL" for slot in slot_types)
    number_expr = "coalesce(DOUBLE(whole), fraction)"
    return summarize(
        value_counts_df,
        keys,
        row_count="sum(copies)",
        null_count=f"sum(IF({is_null}, copies, 0))",
        distinct_count=f"count_if(NOT ({is_null}))",
        min_number=f"min({number_expr})",
        max_number=f"max({number_expr})",
        min_time="min(time)",
        max_time="max(time)",
    )


def logical_scan_bytes(
    rows: DataFrame, time_column: str, day_column: str, scan_interval: Interval
) -> DataFrame:
    """Return uncompressed bytes per column and day, before and after partition pruning to ``scan_interval``.

    Numbers and timestamps count as 8 bytes, strings as their UTF-8 length, and nulls as 0. Summing over
    a query's columns gives the bytes billed by a warehouse that charges by logical size, without and
    with daily partitioning.
    """
    size_exprs = {
        f"bytes_{index}": (
            f"coalesce(sum(octet_length({identifier(name)})), 0)"
            if dtype in ("string", "binary")
            else f"count({identifier(name)}) * {FIXED_WIDTH_BYTES}"
        )
        for index, (name, dtype) in enumerate(rows.dtypes)
    }
    day = identifier(day_column)
    daily_df = summarize(
        rows, [f"{to_date(identifier(time_column))} AS {day}"], **size_exprs
    )
    unpivot_expr = unpivot_sql(
        {"column_name": literal(name), "logical_bytes": size}
        for name, size in zip(rows.columns, size_exprs)
    )
    return daily_df.selectExpr(day, unpivot_expr).selectExpr(
        "column_name",
        day,
        "logical_bytes",
        f"IF({within(day, scan_interval)}, logical_bytes, 0) AS bytes_after_pruning",
    )
