"""Check connected components and PageRank against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.brute_force import brute_force_components, brute_force_pagerank
from tests.support import at, collect_multiset, frame, trip, write_tables
from tripmill.operators.components import connected_components
from tripmill.operators.pagerank import pagerank
from tripmill.quality.queries import duplicate_trip_clusters


def test_connected_components_handles_long_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(150)] + [
        (leaf, 1000) for leaf in range(1001, 1100)
    ]
    edges += [
        (rng.randrange(2000, 2120), rng.randrange(2000, 2120)) for _ in range(70)
    ] + [(5, 4), (9000, 9000)]

    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        frame(spark, "x LONG, y LONG", *edges)
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == brute_force_components(
        edges
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_empty_graph_has_no_components(spark):
    assert connected_components(frame(spark, "x STRING, y STRING")).collect() == []


def test_pagerank_handles_dangling_node_self_loop_and_isolated_node(spark):
    edges = [
        (1, 2, 5),
        (1, 2, 1),
        (1, 3, 2),
        (2, 1, 1),
        (2, 2, 3),
        (2, 4, 9),
        (3, 4, 1),
    ]
    nodes = [1, 2, 3, 4, 5]
    scores_df = pagerank(
        frame(spark, "node LONG", *zip(nodes)),
        frame(spark, "source LONG, target LONG, weight LONG", *edges),
    )
    assert dict(scores_df.collect()) == pytest.approx(
        brute_force_pagerank(nodes, edges), abs=1e-9
    )


def test_duplicate_clusters_handle_long_chains_and_skewed_start_and_end_keys(
    spark, tmp_path
):
    def make_trip(start, end, **overrides):
        return trip(
            "green",
            *(at("2019-01-01") + timedelta(seconds=offset) for offset in (start, end)),
            **overrides,
        )

    chained = [
        make_trip(step + shift, 10_000 + step)
        for step in range(400)
        for shift in (0, 1)
    ]
    skewed = [make_trip(20_000, 30_000 + end) for end in range(300)] + [
        make_trip(20_001 + n, 30_000) for n in range(300)
    ]
    unmatched = [
        make_trip(0, 10_000, vendorid=2),
        make_trip(0, 10_000, dolocationid=None),
        *[make_trip(40_000, 40_001)] * 2,
    ]
    data_dir = write_tables(
        tmp_path, green_tripdata=chained + chained[:5] + skewed + unmatched
    )
    clusters_df = duplicate_trip_clusters(spark, data_dir)
    assert collect_multiset(
        clusters_df, "record_count", "row_count", "start_count"
    ) == {(800, 805, 401): 1, (600, 600, 301): 1}
