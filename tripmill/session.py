"""SparkSession setup and helpers for caching and concurrent job execution."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tripmill").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return tune_session((builder.master(master) if master else builder).getOrCreate())


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply defaults tuned for tables with many date partitions, without overriding existing settings.

    These settings affect only performance, not results.
    """
    # With dynamic allocation, few executors may have registered yet.
    cores = max(spark.sparkContext.defaultParallelism, 8)
    defaults = {
        # Late-arriving rows cause small writes to many partitions. File open overhead then dominates,
        # so avoid coalescing such a write into a single task.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        # With few partitions, a hot key with a third of all rows is below the default threshold of 5x the median.
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        # Let AQE choose a cached batch's partition count based on its size.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # Run partition discovery with one task per core instead of one task per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, str(value))
    return spark


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks share one process and filesystem."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def run_concurrently[Item, Result](
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Collection[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to independent items, such as tables, as concurrent Spark jobs on up to ``max_workers`` threads.

    Waits for all calls to finish, then raises the first exception in input order, if any.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost cached partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
