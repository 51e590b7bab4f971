"""Test apportionment against sequential seat allocation, and source mixing against its targets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest

from tests.llm.samples import (
    documents,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    split_on_whitespace,
)
from tests.support import collect_multiset, frame
from tripmill.llm.apportionment import allocate_sainte_lague
from tripmill.llm.mixing import Mixture, mix_sources, named_weights, plan_mix
from tripmill.llm.presets import MIXTURE


def allocate_seats_sequentially(votes, seats):
    allocated = [0] * len(votes)
    for _ in range(seats if any(votes) else 0):
        allocated[
            max(
                range(len(votes)),
                key=lambda party: (
                    Fraction(votes[party], 2 * allocated[party] + 1),
                    -party,
                ),
            )
        ] += 1
    return allocated


def compute_reference_targets(sizes, weights, total, max_repeats):
    capped = {}
    while True:
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        uncapped = {
            source: (total - sum(capped.values())) * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in uncapped
            if uncapped[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped | uncapped
        capped |= newly_capped


def corpus():
    rng = random.Random(3)
    hot_source_rows = make_document_rows(
        (generate_text(rng, rng.randrange(200)) for _ in range(300)), "hot", 100
    )
    return [*make_edge_case_documents(3000), *hot_source_rows, (999, "", "wordless")]


def test_sainte_lague_matches_sequential_allocation(spark):
    rng = random.Random(0)
    cases = [
        ([0, 0], 0),
        ([5, 5, 5], 4),
        ([7], 3),
        ([1, 3, 0, 9], 1),
        ([53, 24, 23], 7),
    ]
    cases += [
        ([rng.randrange(30) for _ in range(rng.randrange(1, 12))], rng.randrange(90))
        for _ in range(200)
    ]
    rows = [
        (case_id, *party_votes, seats)
        for case_id, (votes, seats) in enumerate(cases)
        for party_votes in enumerate(votes)
    ]
    allocation_df = allocate_sainte_lague(
        frame(spark, "house INT, party INT, votes LONG, house_seats LONG", *rows)
    )
    expected = [
        (case_id, *party_seats)
        for case_id, case in enumerate(cases)
        for party_seats in enumerate(allocate_seats_sequentially(*case))
    ]
    assert collect_multiset(allocation_df, "house", "party", "seats") == Counter(
        expected
    )


def test_plan_approximates_source_targets_within_document_repeat_limit(spark):
    rows = corpus()
    mixture = replace(MIXTURE, shard_documents=40)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_on_whitespace(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = compute_reference_targets(sizes, weights, 1.5 * sizes.total(), 2)

    plan = plan_mix(documents(spark, rows), mixture).collect()
    sampled_word_counts = Counter()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_on_whitespace(row[1]))) for row in rows
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            0
            <= row.taken
            == sum(end - start for start, end in row.taken_spans)
            <= 2 * row.size
        )
        sampled_word_counts[row.source] += row.taken
    assert sampled_word_counts == pytest.approx(targets, abs=2 * mixture.block_words)


def test_mix_matches_plan_and_is_deterministic_per_seed(spark):
    rows = corpus()
    mixture = Mixture(
        named_weights({"hot": 5, "é": 1, None: 1}), total_ratio=0.5, shard_documents=40
    )
    mixed_rows = collect_multiset(mix_sources(documents(spark, rows), mixture))
    assert mixed_rows == collect_multiset(
        mix_sources(documents(spark, rows[::-1]).repartition(5), mixture)
    )
    assert mixed_rows != collect_multiset(
        mix_sources(documents(spark, rows), replace(mixture, seed=1))
    )

    word_counts = Counter()
    texts_by_id = defaultdict(str)
    for doc_id, text, _ in rows:
        texts_by_id[doc_id] += text or ""
    for doc_id, text, source in mixed_rows.elements():
        assert source in ("hot", "é", None) and text in texts_by_id[doc_id]
        word_counts[doc_id] += len(split_on_whitespace(text))
    plan_df = plan_mix(documents(spark, rows), mixture).filter("taken > 0")
    assert word_counts == dict(plan_df.select("doc_id", "taken").collect())
