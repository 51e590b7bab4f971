"""Read, create and write a single table or view.

Tables and views are regular catalog objects that any Spark SQL client can query. Concurrent writers
are not supported. An interrupted write either leaves the table unchanged or is completed by the next
writer; see :mod:`tripmill.tables.changes`.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Iterable, Sequence
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tripmill.errors import ConfigurationError, ContractError
from tripmill.functions.quoting import identifier, literal, is_in
from tripmill.operators.columns import create_literal_df
from tripmill.operators.filters import filter_interval
from tripmill.periods import Interval, month_start
from tripmill.schemas import DATE, INTEGER, TEXT, build_schema
from tripmill.sources.filesystem import ManagedFolder, StoragePath
from tripmill.tables.changes import (
    PENDING_FOLDER,
    PendingChange,
    StoredFile,
    partition_folder,
    partition_of_folder,
)
from tripmill.tables.layout import Layout, Partition, PartitionSizes

log = logging.getLogger(__name__)

_LAYOUT_PROPERTY = "tripmill.layout"
_FILE_LISTING_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)

# Table name suffixes for the staging table and the backup of the old table during a swap.
_BUILDING = "__building_"
_REPLACED = "__replaced_"


class Table:
    """A reference to a table or view by its SQL name. The object does not have to exist yet."""

    def __init__(self, spark: SparkSession, namespace: str, name: str) -> None:
        self.spark = spark
        self.namespace = namespace
        self.name = name

    def __str__(self) -> str:
        return f"{identifier(self.namespace)}.{identifier(self.name)}"

    def exists(self) -> bool:
        """Complete any interrupted table swap, then check whether the table exists in the catalog."""
        self._finish_swaps()
        return self._is_in_catalog()

    def properties(self) -> dict[str, str]:
        """Return the table properties."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self}").collect())

    def set_property(self, key: str, value: str | None) -> None:
        """Set a table property, or unset it if ``value`` is ``None``."""
        if value is None:
            self.spark.sql(
                f"ALTER TABLE {self} UNSET TBLPROPERTIES IF EXISTS ({literal(key)})"
            )
        else:
            self.spark.sql(
                f"ALTER TABLE {self} SET TBLPROPERTIES ({literal(key)} = {literal(value)})"
            )

    @cached_property
    def layout(self) -> Layout | None:
        """The layout that the table was created with; ``None`` if it has no date partitions."""
        layout_json = self.properties().get(_LAYOUT_PROPERTY)
        return Layout.from_json(layout_json) if layout_json else None

    def require_layout(self) -> Layout:
        """Return the layout or raise if missing, for operations that would otherwise rewrite the whole table."""
        if self.layout is None:
            raise ConfigurationError(
                f"{self} must be created with a layout of date partitions"
            )
        return self.layout

    @property
    def dtypes(self) -> list[tuple[str, str]]:
        """The column names and types, as in ``DataFrame.dtypes``."""
        return self.read().dtypes

    @cached_property
    def location(self) -> StoragePath:
        """The table's storage location."""
        ((description,),) = self.spark.sql(
            f"DESCRIBE EXTENDED {self} AS JSON"
        ).collect()
        return StoragePath(self.spark, unquote(json.loads(description)["location"]))

    def partitions(self) -> set[Partition]:
        """Return the table's partitions using only catalog metadata."""
        return {
            partition_of_folder(name)
            for (name,) in self.spark.sql(f"SHOW PARTITIONS {self}").collect()
        }

    def scan(self) -> DataFrame:
        """Read all rows, including the partition column."""
        return self.spark.table(str(self))

    def read(self, interval: Interval | None = None) -> DataFrame:
        """Read rows without the partition column, optionally filtering to ``interval`` with partition pruning."""
        df = self.scan()
        if interval is not None:
            layout = self.require_layout()
            df = filter_interval(
                df.filter(layout.overlapping(interval)), layout.time_column, interval
            )
        return df.drop(self.layout.partition_column) if self.layout else df

    def is_partitioned_by(self, time_column: str) -> bool:
        """Return whether a filter on ``time_column`` can prune partitions."""
        return self.layout is not None and self.layout.time_column == time_column

    def partitions_during(self, time_column: str, interval: Interval) -> str:
        """Return a predicate pruning :meth:`scan` to ``interval``; ``true`` if not partitioned by ``time_column``."""
        return (
            self.layout.overlapping(interval)
            if self.is_partitioned_by(time_column)
            else "true"
        )

    def read_after(self, time_column: str, timestamp_sql: str) -> DataFrame:
        """Read rows where ``time_column`` is after ``timestamp_sql``, pruning partitions where possible."""
        df = self.scan().filter(f"{identifier(time_column)} > {timestamp_sql}")
        if self.is_partitioned_by(time_column):
            df = df.filter(self.layout.reaching(timestamp_sql))
        return df.drop(self.layout.partition_column) if self.layout else df

    def read_during(self, time_column: str, interval: Interval) -> DataFrame:
        """Read rows where ``time_column`` is within ``interval``, pruning partitions where possible."""
        if self.is_partitioned_by(time_column):
            return self.read(interval)
        return filter_interval(self.read(), time_column, interval)

    def files(self, interval: Interval | None = None) -> DataFrame:
        """List each data file's ``path``, ``length`` and partition, optionally pruning partitions to ``interval``."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", self.layout is None
        )
        if self.layout is None:
            return reader.load(str(self.location)).select("path", "length")
        partition_column = self.layout.partition_column
        if not self.partitions():
            return create_literal_df(
                self.spark,
                [],
                build_schema(path=TEXT, length=INTEGER, **{partition_column: DATE}),
            )
        reader.schema(f"{_FILE_LISTING_SCHEMA}, {identifier(partition_column)} DATE")
        files = reader.load(str(self.location)).drop("modificationTime", "content")
        return files.filter(self.layout.overlapping(interval)) if interval else files

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions without scanning any others."""
        layout = self.require_layout()
        return (
            self.scan().filter(layout.among(partitions)).drop(layout.partition_column)
        )

    def read_with_files(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read ``partitions``, adding each row's :class:`StoredFile` (``_file``) and index in that file (``_row``)."""
        return self._with_files(self.require_layout().among(partitions))

    def read_files(self, files: Collection[StoredFile]) -> DataFrame:
        """Scan only the given files, adding the same metadata columns as :meth:`read_with_files`."""
        file_filter = is_in(
            "substring_index(_metadata.file_path, '/', -2)", map(self._path_of, files)
        )
        return self._with_files(
            f"{self.require_layout().among({file.partition for file in files})} AND {file_filter}"
        )

    def read_months(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the full months containing ``partitions``, regardless of partition granularity."""
        months = {partition and month_start(partition) for partition in partitions}
        return self.read_partitions(
            day for day in self.partitions() if (day and month_start(day)) in months
        )

    def create_if_absent(
        self, schema: StructType, layout: Layout | None = None
    ) -> Table:
        """Create an empty table from ``schema``, including column comments, if it does not exist."""
        if not self.exists():
            self._create(schema, layout)
        return self

    def replace(
        self,
        rows: DataFrame,
        layout: Layout | None = None,
        schema: StructType | None = None,
        sizes: PartitionSizes | None = None,
        gathered: bool = False,
    ) -> Table:
        """Create or replace the table. ``schema`` supplies column order and comments, if given.

        Data is written to a staging table that is swapped in only when complete. A failed write
        leaves the old table unchanged, and ``rows`` may be derived from it. For ``sizes`` and
        ``gathered``, see :meth:`append`.
        """
        self._finish_swaps()
        swap_id = uuid.uuid4().hex[:8]
        staging_table = self._sibling(_BUILDING, swap_id)
        try:
            staging_table._create(schema or rows.schema, layout)
            staging_table._arranged(rows, sizes, gathered).write.insertInto(
                str(staging_table)
            )
        except Exception:
            self.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
            raise
        if self._is_in_catalog():
            self._rename_to(self._sibling(_REPLACED, swap_id))
        self._finish_swap(swap_id)
        return self

    def replace_with_external(
        self,
        path: str,
        schema: StructType | None = None,
        file_format: str = "parquet",
        **options: str,
    ) -> Table:
        """Create or replace an external (unmanaged) table over the files at ``path``."""
        location = str(StoragePath(self.spark, path).absolute())
        self.spark.sql(f"DROP TABLE IF EXISTS {self}")
        self.spark.catalog.createTable(
            str(self), location, file_format, schema, **options
        )
        self.layout = None
        return self

    def replace_with_view(self, query: str) -> Table:
        """Create or replace a non-materialized view defined by ``query``."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self} AS {query}")
        self.layout = None
        return self

    def append(
        self,
        rows: DataFrame,
        sizes: PartitionSizes | None = None,
        gathered: bool = False,
    ) -> None:
        """Append ``rows``, resolving columns by name, without deduplicating or modifying existing files.

        For ``sizes``, see :meth:`Layout.distribute`. Set ``gathered`` to skip the shuffle when each task
        already holds rows for only a few table partitions.
        """
        self._change(None if gathered else rows, sizes, [rows] if gathered else [])

    def overwrite_partitions(
        self, rows: DataFrame, emptied: Collection[Partition] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any others listed in ``emptied``.

        ``rows`` may be derived from this table if it was read after :meth:`recover`.
        """
        self.require_layout()
        self._change(rows, cleared=emptied, overwrite=True)

    def replace_files(
        self,
        files: Collection[StoredFile],
        rows: DataFrame,
        gathered: Sequence[DataFrame] = (),
    ) -> None:
        """Replace ``files`` with ``rows``, which may belong to any partition. No other files are rewritten.

        Pre-partitioned DataFrames in ``gathered`` (see :meth:`append`) are written sequentially in the same commit.
        The inputs may be derived from this table if it was read after :meth:`recover`.
        """
        partitions = {file.partition for file in files}
        existing_files = {
            StoredFile(partition, path.name)
            for partition in partitions
            for path in (self.location / self._folder_of(partition)).children()
        }
        self._change(
            rows,
            gathered=gathered,
            cleared=partitions,
            kept=existing_files - set(files),
        )

    def recover(self) -> None:
        """Complete any interrupted writes. Call this before reading data that will be written back to the table."""
        self._finish_swaps()
        self._finish_changes()
        self._register_stray_partitions()

    def in_column_order(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` in the table's column order. Raise ``ContractError`` on missing or extra columns."""
        columns = self.read().columns
        if mismatched := {name.lower() for name in columns} ^ {
            name.lower() for name in rows.columns
        }:
            raise ContractError(
                f"{self} and the batch do not share the columns {', '.join(sorted(mismatched))}"
            )
        return (
            rows
            if rows.columns == columns
            else rows.selectExpr(*map(identifier, columns))
        )

    def add_columns(self, fields: Iterable[StructField]) -> None:
        """Add columns as a metadata-only change. The new columns are null for existing rows."""
        if new_fields := list(fields):
            self.spark.sql(
                f"ALTER TABLE {self} ADD COLUMNS ({StructType(new_fields).toNullable().toDDL()})"
            )

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        """Drop the given daily or monthly partitions."""
        if specs := ", ".join(map(self._clause_of, partitions)):
            self.spark.sql(f"ALTER TABLE {self} DROP IF EXISTS {specs}")

    def _with_files(self, condition: str) -> DataFrame:
        column = self.require_layout().partition_column
        file_expr = f"struct({identifier(column)} AS partition, _metadata.file_name AS name) AS _file"
        return (
            self.scan()
            .filter(condition)
            .selectExpr("*", file_expr, "_metadata.row_index AS _row")
            .drop(column)
        )

    def _create(self, schema: StructType, layout: Layout | None) -> None:
        statement = f"CREATE TABLE {self} ({schema.toNullable().toDDL()}) USING parquet"
        if layout is not None and layout.compression:
            statement += f" OPTIONS (compression {literal(layout.compression)})"
        if layout is not None:
            statement += f"""
                PARTITIONED BY ({identifier(layout.partition_column)} DATE)
                TBLPROPERTIES ({literal(_LAYOUT_PROPERTY)} = {literal(layout.to_json())})"""
        self.spark.sql(statement)
        self.layout = layout

    def _arranged(
        self,
        rows: DataFrame,
        sizes: PartitionSizes | None = None,
        gathered: bool = False,
    ) -> DataFrame:
        """Cast ``rows`` to the table schema and apply its partitioning and clustering. Invalid casts fail."""
        rows = self.in_column_order(rows)
        if rows.dtypes != (target_dtypes := self.dtypes):
            rows = rows.selectExpr(
                *(
                    f"CAST({identifier(name)} AS {dtype})"
                    for name, dtype in target_dtypes
                )
            )
        if (layout := self.layout) is None:
            return rows
        return layout.cluster(
            layout.with_partition(rows) if gathered else layout.distribute(rows, sizes)
        )

    def _change(
        self,
        rows: DataFrame | None,
        sizes: PartitionSizes | None = None,
        gathered: Sequence[DataFrame] = (),
        cleared: Collection[Partition] = (),
        kept: Collection[StoredFile] = (),
        overwrite: bool = False,
    ) -> None:
        """In one commit, add ``rows`` and ``gathered`` and empty the ``cleared`` partitions except ``kept`` files."""
        self._finish_changes()
        staging_dir = ManagedFolder(self.location / PENDING_FOLDER, "change")
        try:
            partition_column = self.layout.partition_column if self.layout else None
            compression = self.layout.compression if self.layout else None
            batches = [] if rows is None else [self._arranged(rows, sizes)]
            batches += [self._arranged(batch, gathered=True) for batch in gathered]
            for batch in batches:
                batch.write.parquet(
                    str(staging_dir), "append", partition_column, compression
                )
        except Exception:
            staging_dir.remove()
            raise
        overwritten_dirs = (
            {entry.name for entry in staging_dir.children()} if overwrite else set()
        )
        change = PendingChange(self.location, staging_dir)
        change.commit(
            overwritten_dirs.union(map(self._folder_of, cleared)),
            list(map(self._path_of, kept)),
        )
        change.finish(self.drop_partitions, self._add_partitions)
        staging_dir.remove()

    def _finish_changes(self) -> None:
        for staging_dir in (self.location / PENDING_FOLDER).children():
            if (change := PendingChange(self.location, staging_dir)).is_unfinished():
                log.warning(
                    "finishing a stopped change of %s; %s is not needed afterwards",
                    self,
                    staging_dir,
                )
                self._register_stray_partitions()
                change.finish(self.drop_partitions, self._add_partitions)

    def _register_stray_partitions(self) -> None:
        if self.layout is not None:
            partition_glob = self.location / f"{self.layout.partition_column}=*"
            if partition_glob.count_matches() != len(self.partitions()):
                self._sync_partitions()

    def _add_partitions(self, partitions: Iterable[Partition]) -> None:
        """Register partitions in the catalog and refresh this session's cached file listing."""
        if specs := " ".join(map(self._clause_of, partitions)):
            self.spark.sql(f"ALTER TABLE {self} ADD IF NOT EXISTS {specs}")
        self.spark.catalog.refreshTable(str(self))

    def _clause_of(self, partition: Partition) -> str:
        return f"PARTITION ({identifier(self.require_layout().partition_column)} = {literal(partition)})"

    def _folder_of(self, partition: Partition) -> str:
        return partition_folder(self.require_layout().partition_column, partition)

    def _path_of(self, file: StoredFile) -> str:
        return f"{self._folder_of(file.partition)}/{file.name}"

    def _is_in_catalog(self) -> bool:
        return self.spark.catalog.tableExists(str(self))

    def _sibling(self, suffix: str, swap_id: str) -> Table:
        return Table(self.spark, self.namespace, f"{self.name}{suffix}{swap_id}")

    def _finish_swaps(self) -> None:
        """Complete swaps that were interrupted after the old table was renamed to its backup name."""
        pattern = literal(f"{self.name}{_REPLACED}*")
        backup_tables = self.spark.sql(
            f"SHOW TABLES IN {identifier(self.namespace)} LIKE {pattern}"
        ).collect()
        for backup_table in backup_tables:
            log.warning("finishing a stopped replacement of %s", self)
            self._finish_swap(backup_table.tableName.rpartition(_REPLACED)[2])

    def _finish_swap(self, swap_id: str) -> None:
        """Rename the staging table to the target name, and only then drop the backup table.

        A rename moves the table directory, but not every catalog updates partition locations. Sync the backup's
        partitions before the staging table takes over those locations, or the drop would delete the new files.
        """
        staging_table = self._sibling(_BUILDING, swap_id)
        backup_table = self._sibling(_REPLACED, swap_id)
        if not self._is_in_catalog():
            if backup_table._is_in_catalog():
                backup_table._sync_partitions()
            staging_table._rename_to(self)
        vars(self).pop("layout", None)
        vars(self).pop("location", None)
        self._sync_partitions()
        self.spark.sql(f"DROP TABLE IF EXISTS {backup_table}")

    def _rename_to(self, target: Table) -> None:
        self.spark.sql(f"ALTER TABLE {self} RENAME TO {target}")

    def _sync_partitions(self) -> None:
        if self.layout is not None:
            self.spark.sql(f"REPAIR TABLE {self} SYNC PARTITIONS")
