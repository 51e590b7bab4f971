"""Test word-window deduplication against a brute-force index of all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.samples import (
    documents,
    make_document_rows,
    make_edge_case_documents,
    order_key,
    generate_text,
    split_on_whitespace,
)
from tripmill.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_windows


def brute_force_deduplicate(rows, window):
    first_occurrences, expected = {}, Counter()
    for row in sorted(rows, key=order_key):
        words, key, removed_positions = (
            split_on_whitespace(row[1]),
            order_key(row),
            set(),
        )
        for start in range(len(words) - window + 1):
            if first_occurrences.setdefault(
                tuple(words[start : start + window]), (key, start)
            ) != (key, start):
                removed_positions.update(range(start, start + window))
        expected[
            row[0],
            len(words),
            len(removed_positions),
            *(word for i, word in enumerate(words) if i not in removed_positions),
        ] += 1
    return expected


def collect_results(deduped_df):
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, *split_on_whitespace(row.text))
        for row in deduped_df.collect()
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_edge_cases_and_all_window_alignments_match_brute_force(spark):
    rng, texts = random.Random(2), []
    for first_offset in range(13):
        for second_offset in range(13):
            passage = generate_text(rng, 20)
            texts += [
                f"{generate_text(rng, first_offset)} {passage}",
                f"{generate_text(rng, second_offset)} {passage} end",
            ]
            texts.append(
                f"{generate_text(rng, second_offset)} {passage.partition(' ')[2]} short"
            )
    rows = make_edge_case_documents() + make_document_rows(texts, first_id=100)
    assert collect_results(
        remove_repeated_windows(documents(spark, rows))
    ) == brute_force_deduplicate(rows, 20)


@pytest.mark.parametrize("window", [1, 14, 30])
def test_overlapping_repeats_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    rows = make_document_rows(
        " ".join(rng.choices("ab", [6, 1], k=rng.randrange(120))) for _ in range(40)
    )
    assert collect_results(
        remove_repeated_windows(documents(spark, rows), window)
    ) == brute_force_deduplicate(rows, window)


def test_preserves_whitespace_of_retained_words(spark):
    rows = make_document_rows(["a b c", "\n x\ty a\nb  c z\n\nq "])
    deduped_rows = (
        remove_repeated_windows(documents(spark, rows), 3).orderBy("doc_id").collect()
    )
    assert [(row.text, row.removed_spans) for row in deduped_rows] == [
        ("a b c", []),
        ("\n x\ty z\n\nq ", [(2, 5)]),
    ]
