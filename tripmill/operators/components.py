"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to a representative: the minimum of itself and its neighbours under some
ordering. A random ordering shrinks any graph, even a long chain, by a constant factor on average, so the
iteration count is logarithmic and each iteration is cheaper than the last. Each ordering is used twice in
a row, which fully contracts any star. The first ordering is by node ID, since edges usually point to the
smallest ID in a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmill.operators.aggregates import summarize
from tripmill.operators.joins import join_lookup
from tripmill.scratch import materialized, release_materialized, scratch_scope


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each connected node with a representative node of its component.

    ``raw_edges`` has two columns of string or integer IDs; edge direction and duplicates are ignored.
    The result has ``node`` and ``component`` columns and excludes nodes that have only self-loops.
    """
    with scratch_scope() as scope:
        edges = _normalize_edges(raw_edges)
        mappings = []
        while not mappings or not edges.isEmpty():
            mapping = _choose_representatives(edges, order=len(mappings) // 2)
            contracted = edges
            for endpoint in ("a", "b"):
                contracted = join_lookup(
                    contracted,
                    mapping,
                    (endpoint, "node"),
                    {f"new_{endpoint}": "component"},
                    "inner",
                )
            edges, previous_edges = (
                _normalize_edges(contracted.select("new_a", "new_b")),
                edges,
            )
            release_materialized(previous_edges)
            mappings.append(mapping)

        labels = mappings.pop()
        for mapping in reversed(mappings):
            joined_df = join_lookup(
                mapping, labels, ("component", "node"), {"later": "component"}
            )
            labels = joined_df.selectExpr(
                "node", "coalesce(later, component) AS component"
            )
        return scope.keep(materialized(labels) if mappings else labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered_pairs = (
        edges.toDF("x", "y")
        .filter("x != y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
    )
    return materialized(ordered_pairs.distinct())


def _choose_representatives(edges: DataFrame, order: int) -> DataFrame:
    candidates = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, candidate)"
    )
    min_expr = (
        f"min(struct(xxhash64({order}, candidate), candidate)).candidate"
        if order
        else "min(candidate)"
    )
    return materialized(summarize(candidates, ["node"], component=min_expr))
