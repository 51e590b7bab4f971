"""Measure query scan costs across copies of a table to help choose a storage layout."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from tripmill.functions.quoting import identifier, literal
from tripmill.operators.aggregates import summarize
from tripmill.operators.columns import (
    create_literal_df,
    add_constant_columns,
    union_all,
)
from tripmill.periods import Interval
from tripmill.schemas import INTEGER, TEXT, build_schema
from tripmill.tables.table import Table

# Maps output column names to Spark's file scan metric names.
_SCAN_METRICS = {
    "files_read": "numFiles",
    "file_bytes": "filesSize",
    "rows_scanned": "numOutputRows",
}
_MEASUREMENT_KEY = ["query", "table_kind"]


@dataclass(frozen=True)
class BenchmarkQuery:
    """A query that counts distinct combinations of ``columns``, optionally filtered to the ``during`` interval."""

    columns: tuple[str, ...]
    during: Interval | None = None


def measure_scans(
    tables: Mapping[str, Table], queries: Mapping[str, BenchmarkQuery], time_column: str
) -> DataFrame:
    """Run each query on each table and return one row of metrics per ``query`` and ``table_kind``.

    ``answer`` is the query result. The executed scan provides ``files_read`` and ``file_bytes`` after
    partition pruning, and ``rows_scanned`` after Parquet predicate pushdown. ``column_bytes`` is the
    compressed size of only the scanned columns in those files.
    """
    spark = next(iter(tables.values())).spark
    measurements, file_dfs = [], []
    for name, query in queries.items():
        columns_sql = ", ".join(
            map(literal, [*query.columns, *([time_column] if query.during else [])])
        )
        for kind, table in tables.items():
            df = (
                table.read_during(time_column, query.during)
                if query.during
                else table.read()
            )
            measurements.append(
                (
                    name,
                    kind,
                    *_run_with_scan_metrics(df.select(*map(identifier, query.columns))),
                )
            )
            files_df = table.files(
                query.during if table.is_partitioned_by(time_column) else None
            )
            file_dfs.append(
                add_constant_columns(
                    files_df.selectExpr("path", f"array({columns_sql}) AS columns"),
                    query=name,
                    table_kind=kind,
                )
            )

    metric_types = dict.fromkeys(["answer", *_SCAN_METRICS], INTEGER)
    metrics_df = create_literal_df(
        spark, measurements, build_schema(query=TEXT, table_kind=TEXT, **metric_types)
    )
    sizes_df = summarize(
        _with_column_bytes(union_all(file_dfs)),
        _MEASUREMENT_KEY,
        column_bytes="sum(bytes)",
    )
    return metrics_df.join(sizes_df, _MEASUREMENT_KEY, "left").fillna(0)


def _run_with_scan_metrics(df: DataFrame) -> list[int]:
    count_df = df.distinct().selectExpr("count(*)")
    ((count,),) = count_df.collect()
    scans = list(_find_file_scans(count_df._jdf.queryExecution().executedPlan()))
    return [
        count,
        *(
            sum(scan.metrics().apply(name).value() for scan in scans)
            for name in _SCAN_METRICS.values()
        ),
    ]


def _find_file_scans(plan: JavaObject) -> Iterator[JavaObject]:
    """Yield the file scan nodes of an executed plan, including those nested in AQE query stages."""
    leaves = plan.collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        node_type = leaf.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            yield leaf
        elif node_type == "AdaptiveSparkPlanExec":
            yield from _find_file_scans(leaf.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from _find_file_scans(leaf.plan())


def _with_column_bytes(files_df: DataFrame) -> DataFrame:
    """Add ``bytes``, the compressed size of ``columns``, from the footer of the Parquet file at ``path``."""

    # Both functions are nested so they are pickled by value and executors do not need this package.
    def read_column_bytes(path: str, columns: list[str]) -> int:
        filesystem, fs_path = FileSystem.from_uri(
            quote(path.replace("s3a://", "s3://"), safe="/:@")
        )
        footer = pq.read_metadata(fs_path, filesystem=filesystem)
        row_groups = map(footer.row_group, range(footer.num_row_groups))
        chunks = (
            row_group.column(index)
            for row_group in row_groups
            for index in range(row_group.num_columns)
        )
        return sum(
            chunk.total_compressed_size
            for chunk in chunks
            if chunk.path_in_schema in columns
        )

    def add_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = map(
                read_column_bytes,
                batch["path"].to_pylist(),
                batch["columns"].to_pylist(),
            )
            yield batch.append_column("bytes", pa.array(sizes, pa.int64()))

    coalesced_df = files_df.coalesce(
        files_df.sparkSession.sparkContext.defaultParallelism
    )
    return coalesced_df.mapInArrow(
        add_sizes, files_df.selectExpr("*", "BIGINT(NULL) AS bytes").schema
    )
