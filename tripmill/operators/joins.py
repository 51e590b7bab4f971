"""Lookup joins and key comparisons.

These joins use no broadcast hints. Spark estimates the size of the smaller side from file or runtime
statistics and broadcasts it only below ``spark.sql.autoBroadcastJoinThreshold``. Above that it uses
a shuffle join, and adaptive query execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.quoting import Value, identifier, literal
from tripmill.operators.aggregates import summarize

JoinType = Literal["inner", "left"]


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: tuple[str, str],
    columns: Mapping[str, str],
    how: JoinType = "left",
    defaults: Mapping[str, Value] | None = None,
) -> DataFrame:
    """Join columns from a lookup table with a unique key.

    ``on`` gives the join keys of ``df`` and ``lookup_df``; ``columns`` maps each output column to
    its source column in the lookup. An inner join drops unmatched rows. A left join keeps them,
    filling the new columns with null or the value in ``defaults``.
    """
    foreign_key, lookup_key = on
    projected_df = lookup_df.selectExpr(
        f"{identifier(lookup_key)} AS _lookup_key",
        *(
            f"{identifier(source)} AS {identifier(name)}"
            for name, source in columns.items()
        ),
    )
    joined_df = df.join(
        projected_df, F.expr(f"{identifier(foreign_key)} = _lookup_key"), how
    ).drop("_lookup_key")
    for name, default in (defaults or {}).items():
        joined_df = joined_df.withColumn(
            name, F.expr(f"coalesce({identifier(name)}, {literal(default)})")
        )
    return joined_df


def join_role_playing_dimension(
    df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    roles: Mapping[str, str],
    columns: Sequence[str],
    how: JoinType = "left",
) -> DataFrame:
    """Join a dimension once per role, such as pickup zone and dropoff zone.

    ``roles`` maps each role to its foreign key in ``df``. The new columns are named ``{role}_{column}``.
    """
    for role, foreign_key in roles.items():
        df = join_lookup(
            df,
            dimension_df,
            (foreign_key, key),
            {f"{role}_{name}": name for name in columns},
            how,
        )
    return df


def join_summary(
    df: DataFrame, keys: Sequence[str], having: str, **measures: str
) -> DataFrame:
    """Join each row to its group's SQL aggregates (``measures``), keeping only groups that satisfy ``having``.

    An equivalent window function would send each entire group to one task. Here, partial aggregation
    reduces a hot key before the shuffle, and Spark can split skewed join partitions.
    """
    group_key = f"struct({', '.join(map(identifier, keys))}) AS _group"
    summary_df = summarize(df, [group_key], **measures).filter(having)
    return df.join(summary_df.select("_group.*", *measures), list(keys))


def find_conflicting_keys(
    df: DataFrame, keys: Sequence[str], value_expr: str
) -> DataFrame:
    """Return keys with multiple distinct values of ``value_expr``, and each key's minimum, for :func:`keep_least`."""
    group_key = f"{_key_struct_sql(_build_key_aliases(keys))} AS _group"
    bounds_df = summarize(
        df, [group_key], _least=f"min({value_expr})", _most=f"max({value_expr})"
    )
    return bounds_df.filter("_least < _most").select("_group.*", "_least")


def keep_least(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    conflicts_df: DataFrame | None = None,
) -> DataFrame:
    """Keep the rows with the minimum ``value_expr`` for each key, including ties.

    Equivalent to ``rank() = 1``, but avoids sending all tied rows of a hot key to one task. Only keys
    with conflicting values are joined back, and there are usually few. Pass them as ``conflicts_df``
    if the minimum must also account for rows outside ``df``.
    """
    if conflicts_df is None:
        conflicts_df = find_conflicting_keys(df, keys, value_expr)
    return df.join(
        conflicts_df,
        F.expr(
            f"{_null_safe_join_condition(_build_key_aliases(keys))} AND {value_expr} > _least"
        ),
        "left_anti",
    )


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in ``other_df``, using null-safe equality. Duplicates are kept."""
    return _join_on_distinct_keys(df, other_df, keys, "left_anti")


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is in ``other_df``, using null-safe equality. Duplicates are kept."""
    return _join_on_distinct_keys(df, other_df, keys, "left_semi")


def mark_matches(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether each row's key is in ``other_df``."""
    key_aliases = _build_key_aliases(keys)
    other_keys_df = distinct_keys(other_df, key_aliases).selectExpr(
        "*", "true AS _known"
    )
    joined_df = df.join(
        other_keys_df, F.expr(_null_safe_join_condition(key_aliases)), "left"
    )
    return joined_df.selectExpr(
        *map(identifier, df.columns), f"_known IS NOT NULL AS {identifier(flag_column)}"
    )


def distinct_keys(df: DataFrame, key_aliases: Mapping[str, str]) -> DataFrame:
    """Return the distinct key combinations, aliased for use as the right side of a join.

    Hot keys on this side are deduplicated before the shuffle. Deduplicating the keys as a single struct
    gives the join its own shuffle, which Spark needs in order to split skewed partitions on the other side.
    """
    return (
        df.selectExpr(f"{_key_struct_sql(key_aliases)} AS key")
        .distinct()
        .select("key.*")
    )


def _join_on_distinct_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = _build_key_aliases(keys)
    return df.join(
        distinct_keys(other_df, key_aliases),
        F.expr(_null_safe_join_condition(key_aliases)),
        how,
    )


def _build_key_aliases(keys: Sequence[str]) -> dict[str, str]:
    return {f"_key_{index}": key for index, key in enumerate(keys)}


def _key_struct_sql(key_aliases: Mapping[str, str]) -> str:
    return f"struct({', '.join(f'{identifier(key)} AS {identifier(alias)}' for alias, key in key_aliases.items())})"


def _null_safe_join_condition(key_aliases: Mapping[str, str]) -> str:
    return " AND ".join(
        f"{identifier(key)} <=> {identifier(alias)}"
        for alias, key in key_aliases.items()
    )
