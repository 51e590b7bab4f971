"""Read folders as streams and run streaming queries until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmill.session import changed_settings
from tripmill.sources.landing import UNLIMITED_FILE_AGE_OPTIONS


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from ``folder`` and its subfolders."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **UNLIMITED_FILE_AGE_OPTIONS
    )
    if files_per_batch is not None:
        reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def process_available_batches(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame], object],
    mode: str = "append",
    settings: Mapping[str, object] | None = None,
) -> None:
    """Resume from ``checkpoint``, call ``process_batch`` on each available micro-batch, and return.

    An interrupted batch is redelivered on restart, so ``process_batch`` must be idempotent.
    ``settings`` apply only to this query, which copies the session configuration when it starts.
    """
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    with changed_settings(stream_df.sparkSession, settings or {}):
        query = (
            writer.foreachBatch(lambda batch_df, _: process_batch(batch_df))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
