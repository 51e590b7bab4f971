"""Table partitioning and the sort order of rows within files."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import DataFrame

from tripmill.functions.quoting import identifier, literal, is_in
from tripmill.functions.times import to_date, month_of
from tripmill.operators.skew import repartition_balanced, count_rows_by_group
from tripmill.periods import Interval

Grain = Literal["day", "month"]

# The start date of a daily or monthly partition. ``None`` is the partition for rows with a null timestamp.
Partition = date | None
PartitionSizes = Mapping[Partition, int]


@dataclass(frozen=True)
class Layout:
    """A table layout partitioned by the day or month of ``time_column``, with files sorted by ``cluster_by``.

    Partition pruning requires a stored column, so the day or month is written to ``partition_column``.
    ``keeps_copies`` marks a raw table that may contain any number of duplicates of a row.
    ``compression`` is the file compression codec and defaults to the session setting.
    """

    time_column: str
    partition_column: str
    grain: Grain = "day"
    cluster_by: tuple[str, ...] = ()
    keeps_copies: bool = False
    compression: str | None = None

    def __post_init__(self) -> None:
        if self.grain not in ("day", "month"):
            raise ValueError(f"partitions are by day or month, not by {self.grain}")

    @classmethod
    def by_pickup(
        cls,
        grain: Grain,
        time_column: str = "pickup_datetime",
        keeps_copies: bool = False,
    ) -> Layout:
        """Return the standard trip layout. Daily grain rewrites less per late row; monthly gives fewer, larger files."""
        return cls(
            time_column,
            "pickup_date" if grain == "day" else "pickup_month",
            grain,
            (),
            keeps_copies,
        )

    @classmethod
    def from_json(cls, text: str) -> Layout:
        """Deserialize a layout produced by :meth:`to_json`."""
        fields = json.loads(text)
        return cls(**fields | {"cluster_by": tuple(fields["cluster_by"])})

    def to_json(self) -> str:
        """Serialize the layout to JSON for storage in table metadata."""
        return json.dumps(asdict(self))

    @property
    def partition_value(self) -> str:
        """The SQL expression for a row's partition value."""
        return self._partition_of(identifier(self.time_column))

    def span(self, partition: date) -> Interval:
        """Return the time interval covered by a partition."""
        return (
            Interval.of_days(partition)
            if self.grain == "day"
            else Interval.of_months(partition)
        )

    def among(self, partitions: Iterable[Partition]) -> str:
        """Return a filter that prunes a scan to ``partitions``."""
        return is_in(identifier(self.partition_column), partitions)

    def overlapping(self, interval: Interval) -> str:
        """Return a filter that prunes a scan to the partitions overlapping ``interval``."""
        last_partition = self._partition_of(
            literal(interval.end - timedelta.resolution)
        )
        return f"{self.reaching(literal(interval.start))} AND {identifier(self.partition_column)} <= {last_partition}"

    def reaching(self, time_expr: str) -> str:
        """Return a filter that prunes a scan to the partition containing ``time_expr`` (SQL) and all later ones."""
        return f"{identifier(self.partition_column)} >= {self._partition_of(time_expr)}"

    def sizes_of(self, df: DataFrame) -> dict[Partition, int]:
        """Count the rows of ``df`` per table partition. The result has at most one entry per calendar day."""
        return count_rows_by_group(df, self.partition_value)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        return set(self.sizes_of(df))

    def distribute(
        self, df: DataFrame, partition_sizes: PartitionSizes | None = None
    ) -> DataFrame:
        """Add the partition column and repartition by it, splitting large partitions across tasks.

        If ``keeps_copies`` is set, rows are first counted per partition, unless ``partition_sizes``
        provides the counts or upper bounds on them.
        """
        if partition_sizes is None:
            partition_sizes = self.sizes_of(df) if self.keeps_copies else {}
        return repartition_balanced(
            self.with_partition(df), self.partition_column, partition_sizes
        )

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add the partition column without shuffling."""
        return df.selectExpr(
            "*", f"{self.partition_value} AS {identifier(self.partition_column)}"
        )

    def cluster(self, df: DataFrame) -> DataFrame:
        """Sort each task's rows by the partition column and ``cluster_by`` for writing."""
        return df.sortWithinPartitions(
            *map(identifier, [self.partition_column, *self.cluster_by])
        )

    def _partition_of(self, time_expr: str) -> str:
        return to_date(time_expr) if self.grain == "day" else month_of(time_expr)
