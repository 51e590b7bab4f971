"""Intermediate results in the folder that all executors share, and when they are removed.

A step lasts until it is released, or until the innermost :func:`scratch_scope` around it ends.
Outside any scope it stays, because the DataFrame that a job returns may still read it.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tripmill.errors import ConfigurationError
from tripmill.session import is_local_mode
from tripmill.sources.filesystem import ManagedFolder, StoragePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class ScratchScope:
    """Tracks the scratch folders created within a :func:`scratch_scope`."""

    def __init__(self, outer: ScratchScope | None) -> None:
        self.outer = outer
        self.folders: list[ManagedFolder] = []

    def keep(self, step: DataFrame) -> DataFrame:
        """Exclude a :func:`materialized` result from this scope's cleanup and move it to the outer scope, if any."""
        self.folders.remove(_materialized_folders[step])
        if self.outer is not None:
            self.outer.folders.append(_materialized_folders[step])
        return step


_current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Delete the block's scratch folders on exit or error, except those retained by :meth:`ScratchScope.keep`."""
    scope = ScratchScope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for folder in scope.folders:
            folder.remove()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for checkpoints and scratch tables, which all executors must be able to access.

    On a cluster, configure it with ``spark.checkpoint.dir``. It may be left unset only in local mode,
    where it defaults to a temporary folder that is deleted at process exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local_mode(spark):
            raise ConfigurationError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tripmill-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Allocate a scratch folder under the shared folder and register it with the current scope, if any."""
    folder = ManagedFolder(StoragePath(spark, get_shared_folder(spark)), prefix)
    if (scope := _current_scope.get()) is not None:
        scope.folders.append(folder)
    return folder


def materialized(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``rows`` to the shared folder and read it back, so it is computed once and survives executor loss.

    Uses Parquet rather than ``checkpoint()`` so that downstream queries can prune columns and Spark
    chooses broadcast joins based on the actual size instead of an estimate.
    """
    folder = create_scratch_folder(rows.sparkSession, "step")
    rows.write.parquet(str(folder), compression=compression)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(str(folder))
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialized` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if (folder := _materialized_folders.pop(df, None)) is not None:
            folder.remove()
