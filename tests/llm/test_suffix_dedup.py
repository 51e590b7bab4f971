"""Test byte-level substring deduplication against a brute-force index of all windows."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    documents,
    make_document_rows,
    make_edge_case_documents,
    order_key,
    generate_text,
)
from tests.support import collect_multiset
from tripmill.llm.suffix_array import longest_previous_factors, previous_smaller
from tripmill.llm.suffix_dedup import remove_repeated_bytes


def brute_force_deduplicate(rows, window, keep_first):
    occurrences = defaultdict(list)
    for row in rows:
        data = (row[1] or "").encode()
        key = order_key(row)
        for start in range(len(data) - window + 1):
            occurrences[data[start : start + window]].append((key, start))
    first_occurrences = {
        substring: min(positions) for substring, positions in occurrences.items()
    }
    expected = Counter()
    for row in rows:
        data = (row[1] or "").encode()
        key = order_key(row)
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            substring = data[start : start + window]
            if (
                first_occurrences[substring] < (key, start)
                if keep_first
                else len(occurrences[substring]) > 1
            ):
                removed_mask[start : start + window] = True
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        expected[
            row[0],
            len(data),
            removed_mask.sum(),
            sum(flag for flag, _ in groupby(removed_mask.tolist())),
            kept_bytes,
        ] += 1
    return expected


def collect_results(deduped_df):
    return collect_multiset(
        deduped_df,
        "doc_id",
        "n_bytes",
        "n_removed",
        "size(removed_spans)",
        "kept_bytes",
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_edge_cases_match_brute_force(spark, keep_first):
    rows = make_edge_case_documents()
    deduped_df = remove_repeated_bytes(documents(spark, rows), 400, keep_first)
    assert collect_results(deduped_df) == brute_force_deduplicate(rows, 400, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_skewed_anchors_are_reprocessed_without_losing_matches(spark, keep_first):
    rng = random.Random(5)
    rows = make_document_rows(
        "".join(rng.choices("ab", [4, 1], k=rng.randrange(200))) for _ in range(60)
    )
    rows += make_document_rows(
        (f"<{'=' * length}>" for length in range(20, 200, 7)), first_id=100
    )
    deduped_df = remove_repeated_bytes(
        documents(spark, rows), 24, keep_first, crowded_bytes=100
    )
    assert collect_results(deduped_df) == brute_force_deduplicate(rows, 24, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_match_inside_exact_duplicate_does_not_truncate_removed_span(spark, keep_first):
    rng = random.Random(3)
    # The texts and their edits are synthetic.
    originals = [generate_text(rng, 150) for _ in range(20)]
    rows = make_document_rows(
        text
        for original in originals
        for text in (original, original, f"<{original[-410:-5]}>")
    )
    deduped_df = remove_repeated_bytes(documents(spark, rows), 400, keep_first)
    assert collect_results(deduped_df) == brute_force_deduplicate(rows, 400, keep_first)


def test_match_requires_full_window_within_one_document(spark):
    passage = generate_text(random.Random(1), 100)[:400]
    rows = make_document_rows(
        [
            f"<{passage}>",
            f"[{passage[:399]}]",
            passage[:200],
            passage[200:],
            f"é{passage}ü",
        ]
    )
    texts = dict(
        remove_repeated_bytes(documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert texts == {doc_id: text for doc_id, text, _ in rows} | {5: "éü"}


@given(st.permutations(range(40)))
def test_previous_smaller_values(values):
    expected = [
        max((i for i in range(end) if values[i] < value), default=-1)
        for end, value in enumerate(values)
    ]
    assert previous_smaller(np.array(values)).tolist() == expected


@given(st.text("ab", min_size=1, max_size=60), st.integers(1, 40))
def test_longest_previous_factors(text, depth):
    lengths, sources = longest_previous_factors(
        np.frombuffer(text.encode(), np.uint8), np.arange(len(text)), depth
    )
    for start, (length, source) in enumerate(zip(lengths, sources)):
        match_lengths = (
            len(os.path.commonprefix([text[start:], text[prev_start:]]))
            for prev_start in range(start)
        )
        assert length == min(max(match_lengths, default=0), depth)
        assert length == 0 or (
            source < start and text.startswith(text[start : start + length], source)
        )
