"""Test multi-index nearest neighbour search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.samples import with_conflicting_columns
from tests.support import assert_same_rows, frame
from tripmill.llm.binary_codes import MultiIndex
from tripmill.llm.neighbours import IndexSettings, VectorIndex, recall


def vectors(spark, rows):
    return frame(spark, "vec_id LONG, embedding ARRAY<FLOAT>", *rows)


def brute_force_neighbours(embeddings, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: math.fsum(a * b for a, b in zip(embeddings[query_id], embedding))
            for vec_id, embedding in embeddings.items()
        }
        nearest_ids = sorted(
            (vec_id for vec_id in embeddings if vec_id != query_id),
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        )


def generate_vectors(kind):
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(3000, 32))
    if kind == "clustered":
        embeddings = (
            0.3 * embeddings
            + rng.normal(size=(12, 32))[rng.integers(0, 12, len(embeddings))]
            + 2
        )
    if kind == "uneven":
        embeddings *= rng.lognormal(size=(len(embeddings), 1))
    return embeddings.astype(np.float32).tolist()


def test_probing_finds_every_code_at_each_hamming_radius():
    rng = np.random.default_rng(0)
    bits = (rng.random((2000, 128)) < rng.random((2000, 1)) ** 3) ^ (
        rng.random(128) < 0.5
    )
    codes = np.packbits(bits, axis=1).view(np.uint64)
    index = MultiIndex(codes)
    for row in range(20):
        distances = (bits != bits[row]).sum(axis=1)
        expected = [
            np.flatnonzero(distances == radius).tolist() for radius in range(129)
        ]
        assert [ring.tolist() for ring in index.rings(codes[row])] == expected


@pytest.mark.parametrize("kind", ["even", "clustered", "uneven"])
def test_recall_across_multiple_shards(spark, kind):
    embeddings = dict(enumerate(generate_vectors(kind)))
    vectors_df = vectors(spark, embeddings.items())
    index = VectorIndex.build(
        vectors_df, IndexSettings(sample_rows=1000, shard_values=32 * 1500)
    )
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    exact_df = index.search_exactly(queries_df, 20)
    assert_same_rows(
        exact_df.collect(),
        brute_force_neighbours(embeddings, range(0, len(embeddings), 100), 20),
    )
    assert recall(index.search(queries_df, 20), exact_df) >= 0.95


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    embeddings = {
        0: [1.0, 0.0],
        3: [2.0, 1.0],
        2: [2.0, 1.0],
        1: [2.0, -1.0],
        -20: [-1.0, 0.5],
    }
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *embeddings.items(),
        (3, embeddings[3]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_embeddings, 10),
    ]
    vectors_df = with_conflicting_columns(vectors(spark, rows))
    assert_same_rows(
        VectorIndex.build(vectors_df).search(vectors_df, 20).collect(),
        brute_force_neighbours(embeddings, embeddings, 20),
    )


def test_duplicate_vectors_are_ranked_by_id(spark):
    embeddings = dict.fromkeys(range(300), [0.5, 0.25, -1.0])
    vectors_df = vectors(spark, embeddings.items())
    result_df = VectorIndex.build(vectors_df, IndexSettings(shard_values=300)).search(
        vectors_df.filter("vec_id < 2"), 5
    )
    assert_same_rows(result_df.collect(), brute_force_neighbours(embeddings, [0, 1], 5))


def test_empty_input_returns_no_neighbours(spark):
    vectors_df = vectors(spark, [])
    result_df = VectorIndex.build(vectors_df).search(vectors_df, 20)
    assert (result_df.columns, result_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )
