"""Read source tables from a data directory using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.schemas import SOURCE_TABLES


def source_path(data_dir: str, table_name: str) -> str:
    """Return the path of a source table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_source(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of :data:`tripmill.schemas.SOURCE_TABLES`. The explicit schema avoids a schema inference job."""
    return spark.read.schema(SOURCE_TABLES[table_name]).parquet(
        source_path(data_dir, table_name)
    )
