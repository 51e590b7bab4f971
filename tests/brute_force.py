"""Brute-force reference implementations of the graph algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence


def brute_force_components(edges: Sequence[tuple[int, int]]) -> list[list[int]]:
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    components, unvisited = [], set(neighbours)
    while unvisited:
        visited = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            - visited
        ):
            visited = visited | frontier
        components.append(sorted(visited))
        unvisited -= visited
    return sorted(components)


def brute_force_pagerank(
    nodes: Sequence[int], edges: Sequence[tuple[int, int, int]]
) -> dict[int, float]:
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        teleport_mass = sum(
            rank * (0.15 if out_weights[node] else 1) for node, rank in ranks.items()
        )
        next_ranks = dict.fromkeys(nodes, teleport_mass / len(nodes))
        for source, target, weight in edges:
            next_ranks[target] += 0.85 * ranks[source] * weight / out_weights[source]
        ranks = next_ranks
    return ranks
