"""Top-k selection from a table of counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_most_frequent(counts: DataFrame, column: str, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest counts in ``column``. Tied rows are kept or dropped together.

    The threshold comes from a small histogram of the counts. Sorting with a limit would instead
    send ``limit`` rows from every partition to a single task.
    """
    histogram = (
        counts.groupBy(column)
        .agg(F.count("*").alias("rows"))
        .orderBy(F.desc(column))
        .limit(limit + 1)
    )
    cumulative_rows = 0
    for count, num_rows in histogram.collect():
        cumulative_rows += num_rows
        if cumulative_rows > limit:
            return counts.filter(F.col(column) > count)
    return counts
