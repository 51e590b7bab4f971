"""Tests for cleanup of materialized intermediate results."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import frame
from tripmill.operators.components import connected_components
from tripmill.operators.pagerank import pagerank
from tripmill.scratch import (
    materialized,
    release_materialized,
    scratch_scope,
    get_shared_folder,
)
from tripmill.session import run_concurrently


@pytest.fixture
def new_steps(spark):
    scratch_dir = Path(get_shared_folder(spark))
    existing_steps = set(scratch_dir.glob("step-*"))
    return lambda: len(set(scratch_dir.glob("step-*")) - existing_steps)


def test_scope_cleans_up_results_not_promoted_to_outer_scope(spark, new_steps):
    with scratch_scope():
        with scratch_scope() as inner_scope:
            run_concurrently(spark, materialized, [spark.range(1), spark.range(2)])
            retained_df = inner_scope.keep(materialized(spark.range(3)))
            assert new_steps() == 3
        assert (new_steps(), retained_df.count()) == (1, 3)
    assert new_steps() == 0


def test_scope_cleans_up_on_exception(spark, new_steps):
    with pytest.raises(ZeroDivisionError), scratch_scope():
        release_materialized(materialized(spark.range(1)), spark.range(1))
        materialized(spark.range(1))
        raise ZeroDivisionError
    assert new_steps() == 0


def test_iterative_algorithms_retain_only_final_result(spark, new_steps):
    edges = frame(
        spark,
        "source LONG, target LONG, weight LONG",
        *((node, node + 1, 1) for node in range(4)),
    )
    assert connected_components(edges.select("source", "target")).count() == 5
    assert pagerank(spark.range(5).toDF("node"), edges, tolerance=0.5).count() == 5
    assert new_steps() == 2
