"""Test SimHash fingerprints and near-duplicate groups against an all-pairs Python reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.brute_force import brute_force_components
from tests.llm.samples import (
    documents,
    make_document_rows,
    make_edge_case_documents,
    order_key,
    generate_text,
)
from tests.support import collect_multiset, frame
from tripmill.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_similar_pairs(fingerprints, radius):
    return [
        (i, j)
        for i, j in combinations(range(len(fingerprints)), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.fixture(scope="module")
def corpus():
    """Return document rows, their fingerprints, and each document's near-duplicate group."""
    rng = random.Random(6)
    texts = ["ONE", "one two", "One\tTwo\n", "É", "é"]
    for _ in range(4):
        words = generate_text(rng, 300).split()
        for _ in range(15):
            words[rng.randrange(len(words))] = generate_text(rng, 1)
            texts.append(" ".join(words))
    rng.shuffle(texts)
    rows = make_edge_case_documents(70_000) + make_document_rows(texts, first_id=100)
    fingerprints = [simhash(text) for _, text, _ in rows]
    groups = {
        index: group
        for group in brute_force_components(brute_force_similar_pairs(fingerprints, 3))
        for index in group
    }
    return (
        rows,
        fingerprints,
        [
            [rows[member] for member in groups.get(index, [index])]
            for index in range(len(rows))
        ],
    )


def test_fingerprints_and_groups_match_brute_force(spark, corpus):
    expected = Counter(
        (
            row[0],
            f"{fingerprint:016x}",
            min((doc_id for doc_id, _, _ in group if doc_id is not None), default=None),
        )
        for row, fingerprint, group in zip(*corpus)
    )
    assert (
        collect_multiset(
            group_near_duplicates(documents(spark, corpus[0])),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, corpus):
    rows, _, groups = corpus
    assert collect_multiset(drop_near_duplicates(documents(spark, rows))) == Counter(
        {min(group, key=order_key) for group in groups}
    )


@pytest.mark.parametrize(
    ("radius", "hand_size"), [(0, 2048), (3, 2048), (3, 50), (4, 2048)]
)
def test_connected_components_match_brute_force(spark, radius, hand_size):
    rng, fingerprints = random.Random(radius), {0, 2**64 - 1}
    for variable_bits, cluster_size in ((18, 700), (64, 300)):
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(variable_bits), rng.randrange(9))
            for _ in range(cluster_size)
        )
        fingerprints |= {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    fingerprints = sorted(fingerprints)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = link_fingerprints(
        frame(spark, "fingerprint LONG", *zip(signed)), radius, hand_size
    ).collect()
    expected = [
        (signed[i], signed[j])
        for i, j in brute_force_similar_pairs(fingerprints, radius)
    ]
    assert brute_force_components(edges) == brute_force_components(expected)
