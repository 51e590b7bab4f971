"""Incremental strategies for writing a batch to a table. The table itself is the only state.

Each strategy reads only the partitions relevant to the batch and commits a single change, so it is
safe to rerun after success or an interruption.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.quoting import identifier, literal, is_in
from tripmill.functions.times import within
from tripmill.operators.columns import (
    fill_missing_columns,
    rename_columns,
    safe_cast_columns,
    union_all,
)
from tripmill.operators.joins import (
    anti_join,
    find_conflicting_keys,
    keep_least,
    semi_join,
)
from tripmill.periods import Interval
from tripmill.schemas import get_column_types
from tripmill.scratch import materialized, scratch_scope
from tripmill.session import cached, changed_settings
from tripmill.tables.layout import Partition, PartitionSizes
from tripmill.tables.positions import RowPositionBitmap
from tripmill.tables.table import Table

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]
RepartitionFn = Callable[[DataFrame], DataFrame]

# Existing rows always take precedence over batch rows.
_EXISTING_ROW_PRECEDENCE = -(2**63) + 1

# Rewritten files with up to this many rows in total are shuffled with a merge's new rows to share output files.
MAX_REGROUPED_ROWS = 200_000

# Tasks that copy existing rows sort them by partition, which needs about ten times their on-disk size.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


def merge_insert_only(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    search_partitions: Iterable[Partition] | None = None,
    precedence: str = "0",
    partition_sizes: PartitionSizes | None = None,
) -> set[Partition]:
    """Append batch rows whose key is not in the table, without updating any. Key matching is null-safe.

    For each new key, all rows tied for the lowest ``precedence`` (an integer SQL expression) are
    inserted; by default, this includes all duplicates. If the key includes the layout's time column,
    only the batch's partitions are scanned for matches; otherwise all are. Pass ``search_partitions``
    to specify which partitions can contain a match, and ``partition_sizes``, if known, to avoid an
    extra pass over the batch. Returns the batch's partitions.
    """
    layout = table.require_layout()
    table.recover()
    if partition_sizes is None:
        partition_sizes = layout.sizes_of(batch_df)
    if search_partitions is None and layout.time_column in keys:
        search_partitions = partition_sizes.keys()
    existing_df = (
        table.read()
        if search_partitions is None
        else table.read_partitions(search_partitions)
    )
    quoted_keys = list(map(identifier, keys))
    candidate_keys_df = batch_df.selectExpr(
        *quoted_keys, f"{precedence} AS _claim"
    ).union(existing_df.selectExpr(*quoted_keys, str(_EXISTING_ROW_PRECEDENCE)))
    with scratch_scope():
        # Usually few keys conflict. Materializing them gives Spark their size, so it can join without shuffling by key.
        conflicting_keys_df = materialized(
            find_conflicting_keys(candidate_keys_df, keys, "_claim")
        )
        table.append(
            keep_least(batch_df, keys, precedence, conflicting_keys_df), partition_sizes
        )
    return set(partition_sizes)


def merge(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    combine_fn: CombineFn,
    repartition_fn: RepartitionFn | None = None,
    gathered: bool = False,
) -> set[Partition]:
    """Merge a batch using a custom rule, and return the partitions of the batch and of any replaced rows.

    ``combine_fn(existing_df, incoming_df)`` returns the rows that replace both inputs. It must be
    idempotent for a given batch and may only combine rows with equal ``keys``. It receives only the
    existing rows whose key appears in the batch. All partitions are scanned for those rows unless
    the key includes the layout's time column.

    Cost scales with the size of the change: only files containing a replaced row are rewritten, and a
    batch that changes nothing rewrites none. The batch may be derived from the table.

    ``repartition_fn`` repartitions batch rows by time in a way that ``combine_fn`` preserves. Unmatched
    rows are then written directly from ``combine_fn`` with no further shuffle. If the batch is already
    repartitioned (``gathered``), the same applies to its rows in partitions with no matches.
    """
    layout = table.require_layout()
    table.recover()
    key_includes_time = layout.time_column in keys

    def build_partition_filter(partitions: Iterable[Partition]) -> str:
        return (
            f"coalesce({is_in(layout.partition_value, partitions)}, false)"
            if key_includes_time
            else "true"
        )

    def prepare_inserts(rows: DataFrame) -> DataFrame:
        return combine_fn(
            table.read_partitions([]), repartition_fn(rows) if repartition_fn else rows
        )

    with cached(batch_df) as incoming_df, scratch_scope():
        batch_partitions = layout.partitions_of(incoming_df)
        search_partitions = (
            batch_partitions & table.partitions()
            if key_includes_time
            else table.partitions()
        )
        matched_positions = (
            _matches(
                table,
                search_partitions,
                incoming_df.filter(build_partition_filter(search_partitions)),
                keys,
            )
            if search_partitions
            else None
        )
        if matched_positions is None or not matched_positions.files:
            table.append(
                prepare_inserts(incoming_df),
                gathered=gathered or repartition_fn is not None,
            )
            return batch_partitions
        matched_partitions = {file.partition for file in matched_positions.files}
        candidates_df = incoming_df.filter(build_partition_filter(matched_partitions))
        matched_with_positions_df = union_all(
            [materialized(rows) for rows in matched_positions.rows()]
        )
        matched_df = matched_with_positions_df.drop("_file", "_row")
        # Two jobs compare the merged and existing rows. Materialize to avoid joining and combining the batch twice.
        merged_df = materialized(
            combine_fn(matched_df, semi_join(candidates_df, matched_df, keys))
        )
        replaced_positions = RowPositionBitmap(
            table, anti_join(matched_with_positions_df, merged_df, matched_df.columns)
        )
        changed_df = anti_join(merged_df, matched_df, matched_df.columns)
        unmatched_df = anti_join(candidates_df, matched_df, keys)
        other_partitions_df = incoming_df.filter(
            f"NOT {build_partition_filter(matched_partitions)}"
        )
        if repartition_fn:
            _replace_rows(
                table,
                replaced_positions,
                changed_df,
                [prepare_inserts(unmatched_df.union(other_partitions_df))],
            )
        elif gathered:
            _replace_rows(
                table,
                replaced_positions,
                changed_df.unionByName(prepare_inserts(unmatched_df)),
                [prepare_inserts(other_partitions_df)],
            )
        else:
            _replace_rows(
                table,
                replaced_positions,
                changed_df.unionByName(
                    prepare_inserts(unmatched_df.union(other_partitions_df))
                ),
                [],
            )
    return batch_partitions | {file.partition for file in replaced_positions.files}


def merge_upsert(
    table: Table, batch_df: DataFrame, keys: Sequence[str], gathered: bool = False
) -> None:
    """Upsert the batch: replace rows with matching keys and insert the rest. Key matching is null-safe.

    The batch must have one row per key. See :func:`merge` for what is read and written, and
    :meth:`Table.append` for ``gathered``.
    """
    merge(table, batch_df, keys, lambda _, incoming_df: incoming_df, gathered=gathered)


def replace_interval(table: Table, batch_df: DataFrame, interval: Interval) -> None:
    """Delete existing rows whose timestamp is in ``interval`` and insert the batch in their place.

    An empty batch still clears the interval. A batch row outside the interval fails the run before
    anything changes, because a rerun would duplicate that row.
    """
    layout = table.require_layout()
    table.recover()
    time_column = identifier(layout.time_column)
    in_interval = within(time_column, interval)
    error_message = literal(f"the batch for {table} has a row outside {interval}")
    batch_df = batch_df.withColumn(
        layout.time_column,
        F.expr(f"IF({in_interval}, {time_column}, raise_error({error_message}))"),
    )

    candidate_partitions = {
        day for day in table.partitions() if day and day <= interval.end.date()
    }
    affected_partitions = {
        day for day in candidate_partitions if interval.overlaps(layout.span(day))
    }
    boundary_partitions = {
        day for day in affected_partitions if not interval.covers(layout.span(day))
    }
    rows = (
        batch_df.unionByName(
            table.read_partitions(boundary_partitions).filter(f"NOT {in_interval}")
        )
        if boundary_partitions
        else batch_df
    )
    table.overwrite_partitions(rows, emptied=affected_partitions)


def high_water_mark(table: Table) -> datetime | None:
    """Return the maximum timestamp from the latest non-empty partition, or ``None`` if no row has a timestamp."""
    layout = table.require_layout()
    for partition in sorted(table.partitions() - {None}, reverse=True):
        ((max_timestamp,),) = (
            table.read_partitions([partition])
            .selectExpr(f"max({identifier(layout.time_column)})")
            .collect()
        )
        if max_timestamp is not None:
            return max_timestamp
    return None


def get_merge_lower_bound(
    table: Table, lookback: timedelta = timedelta()
) -> str | None:
    """Return a SQL expression for the table's high-water mark minus ``lookback``, or ``None`` if it has none."""
    table.recover()
    max_timestamp = high_water_mark(table)
    return max_timestamp and f"({literal(max_timestamp)} - {literal(lookback)})"


def merge_above_high_water_mark(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    lookback: timedelta = timedelta(),
    gathered: bool = False,
) -> None:
    """Upsert only the rows strictly later than the table's high-water mark minus ``lookback``.

    The key must determine a row's timestamp, so only existing rows above the bound can match (none
    without a lookback). The bound is a constant and is pushed down to the source scans of ``rows``. A table
    with no high-water mark is overwritten with all rows. For ``gathered``, see :meth:`Table.append`.
    """
    layout = table.require_layout()
    lower_bound = get_merge_lower_bound(table, lookback)
    if lower_bound is None:
        table.replace(
            evolve_schema(table, rows), layout, table.read().schema, gathered=gathered
        )
        return
    batch_df = evolve_schema(
        table, rows.filter(f"{identifier(layout.time_column)} > {lower_bound}")
    )
    if lookback > timedelta():
        merge_upsert(
            table, batch_df, list(dict.fromkeys([*keys, layout.time_column])), gathered
        )
    else:
        table.append(batch_df, gathered=gathered)


def evolve_schema(table: Table, batch_df: DataFrame) -> DataFrame:
    """Add the batch's new columns to the table and return the batch aligned to the table schema.

    Existing files are not rewritten; their rows are null in the new columns. Existing columns keep
    their types, and batch values that cannot be cast to those types become null.
    """
    table_schema = table.read().schema
    batch_df = rename_columns(batch_df, {name: name for name in table_schema.names})
    table.add_columns(
        field for field in batch_df.schema if field.name not in table_schema.names
    )
    return table.in_column_order(
        safe_cast_columns(
            fill_missing_columns(batch_df, table_schema), get_column_types(table_schema)
        )
    )


def _matches(
    table: Table,
    search_partitions: set[Partition],
    batch_df: DataFrame,
    keys: Sequence[str],
) -> RowPositionBitmap:
    """Return the positions of existing rows whose key appears in the batch, reading only the key columns."""
    existing_df = table.read_with_files(search_partitions).select(
        *map(identifier, keys), "_file", "_row"
    )
    return RowPositionBitmap(table, semi_join(existing_df, batch_df, keys))


def _replace_rows(
    table: Table,
    replaced_positions: RowPositionBitmap,
    added: DataFrame,
    gathered: Sequence[DataFrame],
) -> None:
    """Rewrite the affected files without the rows at ``replaced_positions`` and add the new rows in one commit."""
    files = replaced_positions.files
    retained_dfs = replaced_positions.neighbours()
    if replaced_positions.files_exceed(MAX_REGROUPED_ROWS):
        with changed_settings(table.spark, _SMALL_SPLIT_SETTINGS):
            table.replace_files(files, added, [*retained_dfs, *gathered])
    else:
        table.replace_files(
            files, union_all([*retained_dfs, table.in_column_order(added)]), gathered
        )
