"""Namespaces in the session catalog and the warehouse folder that stores them."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tripmill.functions.quoting import identifier, literal
from tripmill.scratch import get_shared_folder
from tripmill.session import tune_session
from tripmill.sources.filesystem import StoragePath
from tripmill.tables.table import Table


@dataclass(frozen=True)
class Namespace:
    """A catalog database."""

    spark: SparkSession
    name: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Namespace:
        """Create an empty namespace in its own scratch warehouse."""
        return Warehouse.scratch(spark).namespace("tables")

    def table(self, name: str) -> Table:
        """Return a handle to the named table or view in this namespace."""
        return Table(self.spark, self.name, name)


@dataclass(frozen=True)
class Warehouse:
    """A set of namespaces stored in folders under ``root``, with names that start with ``prefix``."""

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse in the cluster's shared folder, isolated from other runs."""
        name = f"run_{uuid.uuid4().hex[:12]}"
        return cls(
            tune_session(spark), f"{get_shared_folder(spark)}/{name}", f"{name}_"
        )

    def folder(self, name: str) -> str:
        """Return a path for non-table files, such as landed files or a streaming checkpoint."""
        return f"{self.root}/{name}"

    def namespace(self, name: str) -> Namespace:
        """Return the named namespace, creating it if it does not exist."""
        namespace = Namespace(self.spark, f"{self.prefix}{name}")
        location = StoragePath(
            self.spark, self.folder(f"{namespace.name}.db")
        ).absolute()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(namespace.name)} LOCATION {literal(str(location))}"
        )
        return namespace
