"""Load small lookup tables from CSV seed files with declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import StructType

from tripmill.quality.checks import CheckSuite, primary_key
from tripmill.schemas import SOURCE_TABLES
from tripmill.sources.csv_files import read_csv
from tripmill.tables.catalog import Namespace
from tripmill.tables.table import Table

LOOKUP_SEEDS = {
    name: SOURCE_TABLES[name]
    for name in ("payment_lookup", "payment_type_lookup", "taxi_zones")
}


def seed_path(seed_dir: str, name: str) -> str:
    """Return the path of the named seed's CSV file in ``seed_dir``."""
    return f"{seed_dir}/{name}.csv"


def load_seeds(
    namespace: Namespace, seed_dir: str, seeds: Mapping[str, StructType] = LOOKUP_SEEDS
) -> dict[str, Table]:
    """Create or replace one table per seed, with its declared schema.

    A seed's first column is its primary key. Duplicate keys would fan out trips in every join, so if any
    key is duplicated or null, :class:`ChecksFailedError` is raised and no table is modified.
    """
    dfs = {
        name: read_csv(namespace.spark, seed_path(seed_dir, name), schema)
        for name, schema in seeds.items()
    }
    CheckSuite(
        {name: primary_key(schema.names[0]) for name, schema in seeds.items()}
    ).run(dfs).raise_if_failed()
    return {name: namespace.table(name).replace(dfs[name]) for name in seeds}
