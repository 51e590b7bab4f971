"""Small-file compaction. Each load of late-arriving rows adds a small file to every older partition it touches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmill.functions.quoting import identifier
from tripmill.operators.aggregates import summarize
from tripmill.operators.columns import create_literal_df
from tripmill.operators.skew import count_rows_by_group
from tripmill.schemas import DATE, INTEGER, build_schema
from tripmill.tables.changes import StoredFile
from tripmill.tables.table import Table

# Spark assigns about 64 MB of rows to each write task, which produces a file well above this size.
TARGET_FILE_BYTES = 2**24


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact files below the target size within each partition. Larger files are not read, and rows are unchanged.

    Returns ``files_before``, ``files_merged`` and ``files_after`` for each partition.
    """
    table.recover()
    partition_column = table.require_layout().partition_column
    small_files_expr = f"collect_list(IF(length < {int(target_file_bytes)}, substring_index(path, '/', -1), NULL))"
    partition_stats = summarize(
        table.files(),
        [identifier(partition_column)],
        files="count(*)",
        small=small_files_expr,
    ).collect()
    small_files_by_partition = {
        partition: names for partition, _, names in partition_stats if len(names) > 1
    }
    if files_to_compact := {
        StoredFile(partition, name)
        for partition, names in small_files_by_partition.items()
        for name in names
    }:
        table.replace_files(
            files_to_compact, table.read_files(files_to_compact).drop("_file", "_row")
        )
    file_counts_after = count_rows_by_group(table.files(), identifier(partition_column))
    return create_literal_df(
        table.spark,
        [
            (
                partition,
                file_count,
                len(small_files_by_partition.get(partition, ())),
                file_counts_after.get(partition, 0),
            )
            for partition, file_count, _ in partition_stats
        ],
        build_schema(
            **{partition_column: DATE},
            files_before=INTEGER,
            files_merged=INTEGER,
            files_after=INTEGER,
        ),
    )
