"""SQL models that can be used as both DataFrame transformations and catalog views."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import update_wrapper
from typing import Protocol

from pyspark.sql import DataFrame

from tripmill.periods import Interval
from tripmill.tables.catalog import Namespace
from tripmill.tables.table import Table


class Relation(Protocol):
    """A queryable table or view. ``str()`` returns its SQL name."""

    @property
    def dtypes(self) -> list[tuple[str, str]]:
        """The column names and types."""

    def partitions_during(self, time_column: str, interval: Interval) -> str:
        """Return a predicate that prunes partitions where ``time_column`` cannot be within ``interval``."""


class ViewModel:
    """Wraps a function that takes input relations and keyword parameters, and returns a ``SELECT``.

    These models are written in SQL because Spark only supports persistent views defined by SQL text.
    """

    def __init__(self, build_query: Callable[..., str]) -> None:
        self._select = build_query
        self.name = build_query.__name__
        update_wrapper(self, build_query)

    def __call__(self, *inputs: DataFrame, **parameters: object) -> DataFrame:
        """Apply the model to the input DataFrames. The result is evaluated lazily."""
        spark = inputs[0].sparkSession
        relations = [_GlobalTempView(df) for df in inputs]
        try:
            return spark.sql(self._select(*relations, **parameters))
        finally:
            for relation in relations:
                spark.catalog.dropGlobalTempView(relation.name)

    def publish(
        self, namespace: Namespace, *inputs: Table, **parameters: object
    ) -> Table:
        """Create or replace the view, named after the model, over catalog tables and views."""
        return namespace.table(self.name).replace_with_view(
            self._select(*inputs, **parameters)
        )


class _GlobalTempView:
    """A temp view over a DataFrame. It is global because a micro-batch and its lookups use different sessions."""

    def __init__(self, rows: DataFrame) -> None:
        self.name = f"input_{uuid.uuid4().hex}"
        self._rows = rows
        # Dropping a view also uncaches its exact plan, so add a no-op filter to preserve the caller's cache.
        rows.filter("true").createGlobalTempView(self.name)

    def __str__(self) -> str:
        return f"global_temp.{self.name}"

    @property
    def dtypes(self) -> list[tuple[str, str]]:
        return self._rows.dtypes

    def partitions_during(self, time_column: str, interval: Interval) -> str:
        return "true"
