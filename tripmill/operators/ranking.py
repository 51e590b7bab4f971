"""Ranking, top-k selection and deduplication.

Orderings are lists of SQL sort expressions, such as ``"total_amount DESC NULLS LAST"``. Include
enough columns to break all ties, or the result will depend on how the data is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.quoting import identifier


def row_number_sql(keys: Sequence[str], order_by: Sequence[str]) -> str:
    """Build SQL for the 1-based row number within each key. Null key values are grouped together.

    This is safe for hot keys when filtered to the top few rows: Spark applies the per-key limit
    within each input partition before the shuffle.
    """
    return f"row_number() OVER (PARTITION BY {', '.join(map(identifier, keys))} ORDER BY {', '.join(order_by)})"


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number in a new ``rank_column``."""
    ranked_df = df.selectExpr(
        "*", f"{row_number_sql(keys, order_by)} AS {identifier(rank_column)}"
    )
    return ranked_df.filter(f"{identifier(rank_column)} <= {int(k)}")


def dedup_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return top_per_group(df, keys, order_by, 1, "_position").drop("_position")


def dedup_latest(df: DataFrame, version_column: str) -> DataFrame:
    """Deduplicate on all columns except ``version_column``, keeping the highest version.

    Nulls are treated as equal, as are negative zero and zero. This runs as a hash aggregate, so it
    needs no sort and partial aggregation removes duplicates before the shuffle.
    """
    group_columns = [identifier(name) for name in df.columns if name != version_column]
    latest_df = df.groupBy(*group_columns).agg(
        F.max(identifier(version_column)).alias(version_column)
    )
    return latest_df.selectExpr(*map(identifier, df.columns))
