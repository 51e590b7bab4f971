"""Weighted PageRank by power iteration, with one join and one aggregation per iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripmill.functions.quoting import literal
from tripmill.operators.aggregates import summarize
from tripmill.operators.joins import join_summary, mark_matches
from tripmill.scratch import materialized, release_materialized, scratch_scope


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``: its stationary probability in a random walk.

    ``edges`` has a ``source`` and ``target`` from ``nodes`` and a positive ``weight``; duplicate edges are
    allowed. With probability ``damping`` the walk follows an edge chosen by weight; otherwise, and always
    from a dangling node, it teleports to a random node. The L1 error of the scores is at most ``tolerance``.
    """
    num_nodes = nodes.count()
    if num_nodes == 0:
        return nodes.selectExpr("node", "0D AS score")
    with scratch_scope() as scope:
        edge_weights = summarize(
            edges, ["source AS node", "target"], weight="DOUBLE(sum(weight))"
        )
        transitions = materialized(
            join_summary(
                edge_weights, ["node"], "true", leaving="sum(weight)"
            ).selectExpr(
                "node", "target", f"{literal(damping)} * weight / leaving AS chance"
            )
        )
        initial_scores = mark_matches(
            nodes.select("node"), transitions, ["node"], "leads_on"
        ).selectExpr(
            "node",
            f"IF(leads_on, {literal(1 - damping)}, 1D) AS jump_chance",
            f"1D / {num_nodes} AS score",
            "0D AS before",
        )
        scores, teleport_mass, delta = _checkpoint_scores(initial_scores)
        # Each iteration scales the error by at most ``damping``, so the latest delta bounds the remaining error.
        while delta * damping / (1 - damping) > tolerance:
            previous_scores = scores
            scores, teleport_mass, delta = _checkpoint_scores(
                _propagate_scores(scores, transitions, teleport_mass / num_nodes)
            )
            release_materialized(previous_scores)
        return scope.keep(scores).select("node", "score")


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, teleport_share: float
) -> DataFrame:
    """Run one power iteration, in which each node receives ``teleport_share`` from teleportation."""
    teleports = scores.selectExpr(
        "node",
        "jump_chance",
        f"{literal(teleport_share)} AS arriving",
        "score AS before",
    )
    edge_contribs = transitions.join(scores, "node").selectExpr(
        "target AS node", "chance * score AS arriving"
    )
    contribs = teleports.unionByName(edge_contribs, allowMissingColumns=True)
    return summarize(
        contribs,
        ["node"],
        jump_chance="max(jump_chance)",
        score="sum(arriving)",
        before="max(before)",
    )


def _checkpoint_scores(scores: DataFrame) -> tuple[DataFrame, float, float]:
    """Materialize the scores, collecting the total teleport mass and L1 delta in the same pass."""
    observation = Observation()
    metrics = F.expr("sum(score * jump_chance) AS jumping"), F.expr(
        "sum(abs(score - before)) AS change"
    )
    materialized_scores = materialized(scores.observe(observation, *metrics))
    return materialized_scores, observation.get["jumping"], observation.get["change"]
