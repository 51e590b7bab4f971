"""Parallel JDBC reads and writes for relational database tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.errors import ConfigurationError, IncompleteLoadError
from tripmill.functions.quoting import identifier
from tripmill.operators.columns import replace_non_finite_with_null
from tripmill.session import is_local_mode
from tripmill.sources.filesystem import StoragePath

log = logging.getLogger(__name__)

URL_SETTING = "spark.tripmill.jdbc.url"

MAX_BATCH_ROWS = 100_000
MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``properties`` holds options such as user and password; ``connections`` sets parallelism."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession, embedded_dir: str) -> Database:
        """Return the database configured by the session's ``spark.tripmill.jdbc.url``.

        If it is unset, a local session falls back to Spark's bundled Derby engine, running in-process
        and stored in the local ``embedded_dir``. Cluster executors cannot access an embedded database.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        path = StoragePath(spark, embedded_dir).absolute()
        if not is_local_mode(spark) or not str(path).startswith("file:"):
            raise ConfigurationError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        local_dir = str(path.create_folder()).removeprefix("file:")
        system_properties = spark.sparkContext._jvm.System.getProperties()
        system_properties.putIfAbsent(
            "derby.stream.error.file", f"{local_dir}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{local_dir}/derby;create=true")

    def replace_table(
        self, table: str, df: DataFrame, batch_size: int = MAX_BATCH_ROWS
    ) -> int:
        """Overwrite a table with ``df`` and return the number of rows written.

        NaN and infinities are stored as null because many databases reject them. Tasks commit
        independently, so a task lost right after its commit is retried and writes duplicates. The stored
        row count is therefore verified, and the whole load is retried on a mismatch.
        """
        if not 0 < batch_size <= MAX_BATCH_ROWS:
            raise ValueError(
                f"a batch holds from 1 to {MAX_BATCH_ROWS} rows, not {batch_size}"
            )
        expected_count = df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            self._overwrite(
                table,
                replace_non_finite_with_null(df).repartition(self.connections),
                batch_size,
            )
            (actual_count,) = self._one_row(f"SELECT COUNT(*) AS stored FROM {table}")
            if actual_count == expected_count:
                return expected_count
            log.warning(
                "%s holds %d rows instead of %d", table, actual_count, expected_count
            )
        raise IncompleteLoadError(
            f"{table} did not hold its {expected_count} rows after {MAX_LOAD_ATTEMPTS} attempts"
        )

    def read_table(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read a full table, in parallel if a numeric, date or timestamp ``partition_column`` is given.

        Partition boundaries are quantiles, since a single outlier date would skew equal-width ranges.
        The outer ranges are unbounded and nulls get their own partition, so every row is read exactly once.
        """
        if partition_column is None:
            return self.spark.read.jdbc(
                self.url, table, properties=self._read_properties
            )
        return self._read_slices(
            table, partition_column, self._quantiles(table, partition_column)
        )

    def read_query(self, query: str, partition_column: str | None = None) -> DataFrame:
        """Push a query down to the database and read its result, partitioned as in :meth:`read_table`."""
        return self.read_table(f"({query}) result_rows", partition_column)

    def _overwrite(self, table: str, df: DataFrame, batch_size: int) -> None:
        df.write.option("batchsize", batch_size).jdbc(
            self.url, table, "overwrite", dict(self.properties)
        )

    def _one_row(self, query: str) -> tuple:
        return tuple(self.read_query(query).collect()[0])

    def _quantiles(self, table: str, column: str) -> list:
        """Compute approximate quantiles of ``column``, reading only that column in equal-width ranges."""
        low, high = self._one_row(
            f'SELECT MIN("{column}") AS low, MAX("{column}") AS high FROM {table}'
        )
        if low == high or self.connections == 1:
            return []
        percentiles = [index / self.connections for index in range(1, self.connections)]
        bounds = [
            low + (high - low) * index / self.connections
            for index in range(1, self.connections)
        ]
        # Clamp to the maximum: percentile_approx uses doubles, which can round a value beyond its type's range.
        col = identifier(column)
        stats_df = self._read_slices(table, column, bounds).select(
            F.percentile_approx(col, percentiles), F.max(col)
        )
        quantiles_df = stats_df.toDF("cuts", "most").selectExpr(
            "transform(cuts, cut -> least(cut, most))"
        )
        return sorted(set(quantiles_df.first()[0]))

    def _read_slices(
        self, table: str, partition_column: str, boundaries: Sequence
    ) -> DataFrame:
        column = f'"{partition_column}"'
        predicates = [f"{column} IS NULL"]
        for low, high in pairwise([None, *map(_jdbc_literal, boundaries), None]):
            conditions = [
                f"{column} {op} {bound}"
                for op, bound in ((">=", low), ("<", high))
                if bound is not None
            ]
            predicates.append(" AND ".join(conditions) or f"{column} IS NOT NULL")
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._read_properties
        )

    @property
    def _read_properties(self) -> dict[str, str]:
        return {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.properties}


def _jdbc_literal(value: object) -> str:
    """Format a SQL literal, using portable JDBC escape syntax for dates and timestamps."""
    if isinstance(value, datetime):
        return f"{{ts '{value.isoformat(' ')}'}}"
    return f"{{d '{value.isoformat()}'}}" if isinstance(value, date) else str(value)
