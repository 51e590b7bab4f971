"""Discovery of the predefined queries by name.

Each package has a ``queries`` module whose public functions take a SparkSession and a data
directory and return a DataFrame.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "tables",
    "models",
    "quality",
    "plans",
    "reports",
    "learning",
    "streaming",
)


def get_named_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by function name."""
    modules = [import_module(f"tripmill.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
