"""Skew-aware repartitioning that co-locates each group's rows for writing and splits large groups across tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.quoting import Value, identifier, is_in
from tripmill.functions.times import to_date
from tripmill.operators.aggregates import unpivot_sql, summarize
from tripmill.operators.columns import create_literal_df
from tripmill.schemas import INTEGER, build_schema

# Limits on the rows of one group per write task. Small batches are still spread across several
# tasks, while the minimum avoids launching tasks for only a few rows.
MAX_TASK_ROWS = 2_000_000
MIN_TASK_ROWS = 20_000
MIN_TASKS = 16

# Small enough for a task to sort in memory, even after more columns are added.
MAX_RANGE_ROWS = 200_000
_KEY_BUCKETS = 1024

RANGE_COLUMN = "_range"
# Day number assigned to rows with a null timestamp. Sorts before all real days.
_NULL_DAY_SENTINEL = -(2**32)


def count_rows_by_group(rows: DataFrame, group_expr: str) -> dict[Value, int]:
    """Count rows per value of a low-cardinality SQL expression, such as a day or a file name."""
    return dict(summarize(rows, [group_expr], rows="count(*)").collect())


def repartition_balanced(
    rows: DataFrame, column: str, row_counts: Mapping[Value, int]
) -> DataFrame:
    """Repartition by ``column`` into similarly sized partitions, coalescing small groups and splitting large ones.

    Spark measures partitions in compressed bytes, so it misses skew caused by duplicate rows. Groups
    whose ``row_counts`` exceed the per-task target are therefore salted with the input partition ID,
    which, unlike a random salt, is stable across task retries.
    """
    quoted_column = identifier(column)
    task_rows = min(
        max(sum(row_counts.values()) // MIN_TASKS, MIN_TASK_ROWS), MAX_TASK_ROWS
    )
    # Round up to powers of two to keep the CASE expression short regardless of the number of groups.
    salt_counts = {
        group: 2 ** (ceil(n / task_rows) - 1).bit_length()
        for group, n in row_counts.items()
        if n > task_rows
    }
    if not salt_counts:
        return rows.hint("rebalance", quoted_column)
    when_clauses = " ".join(
        f"WHEN {is_in(quoted_column, (group for group in salt_counts if salt_counts[group] == count))} THEN {count}"
        for count in set(salt_counts.values())
    )
    salted_df = rows.selectExpr(
        "*", f"spark_partition_id() % CASE {when_clauses} ELSE 1 END AS _salt"
    )
    return salted_df.hint("rebalance", quoted_column, "_salt").drop("_salt")


def repartition_by_key_range(
    rows: DataFrame, keys: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition into bounded-size ranges, each covering consecutive days or part of a high-volume day.

    The first key is the timestamp that determines the day. Each row's range ID is derived from its key
    and stored in :data:`RANGE_COLUMN`, so grouping by the keys and that column needs no shuffle. Ranges
    are computed from daily row counts, which avoids the extra sampling pass of ``repartitionByRange``.

    A key cannot be split across ranges, so the same pass also counts rows per key hash bucket. Rows in
    skewed buckets are passed through ``reduce_fn``, which must return only a few rows per key.
    """
    quoted_keys = list(map(identifier, keys))
    key_hash = f"xxhash64({', '.join(quoted_keys)})"
    day = f"coalesce(unix_date({to_date(quoted_keys[0])}), {_NULL_DAY_SENTINEL})"
    bucket = f"pmod({key_hash}, {_KEY_BUCKETS})"
    day_counts, bucket_counts = _count_rows_by_groupings(rows, [day, bucket])
    total_rows = sum(day_counts.values())
    task_rows = min(max(total_rows // MIN_TASKS, MIN_TASK_ROWS), MAX_RANGE_ROWS)
    if skewed_buckets := [
        group
        for group, n in bucket_counts.items()
        if n > task_rows + 2 * total_rows // _KEY_BUCKETS
    ]:
        is_skewed = is_in(bucket, skewed_buckets)
        rows = rows.filter(f"NOT ({is_skewed})").unionByName(
            reduce_fn(rows.filter(is_skewed))
        )

    ranges = list(_assign_day_ranges(day_counts, task_rows))
    ranges_df = create_literal_df(
        rows.sparkSession,
        ranges,
        build_schema(_day=INTEGER, _first=INTEGER, _shares=INTEGER),
    )
    assigned_df = rows.join(
        F.broadcast(ranges_df), F.expr(f"{day} = _day"), "left"
    ).selectExpr(
        *map(identifier, rows.columns),
        f"int(_first + pmod({key_hash}, _shares)) AS {RANGE_COLUMN}",
    )
    return assigned_df.repartitionById(
        max((start + splits for _, start, splits in ranges), default=1), RANGE_COLUMN
    )


def _count_rows_by_groupings(
    rows: DataFrame, groups: Sequence[str]
) -> list[dict[Value, int]]:
    """Compute :func:`count_rows_by_group` for several SQL expressions of the same type in a single pass."""
    values_df = rows.selectExpr(
        unpivot_sql(
            {"which": str(index), "value": expr} for index, expr in enumerate(groups)
        )
    )
    row_counts = [{} for _ in groups]
    for (grouping_index, value), row_count in count_rows_by_group(
        values_df, "struct(which, value)"
    ).items():
        row_counts[grouping_index][value] = row_count
    return row_counts


def _assign_day_ranges(
    day_counts: Mapping[int, int], task_rows: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each day with its first range ID and range count. A day shares the previous range if all its rows fit."""
    num_ranges = remaining_capacity = 0
    for day, row_count in sorted(day_counts.items()):
        splits = ceil(row_count / task_rows)
        if row_count > remaining_capacity:
            num_ranges = num_ranges + splits
            remaining_capacity = task_rows
        remaining_capacity -= row_count
        yield day, num_ranges - splits, splits
