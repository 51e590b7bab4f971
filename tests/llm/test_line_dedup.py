"""Test fuzzy line deduplication against a brute-force pairwise edit distance reference."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    documents,
    make_document_rows,
    make_edge_case_documents,
    order_key,
    split_on_whitespace,
)
from tests.support import collect_multiset, frame
from tripmill.llm.edit_distance import within_edit_distance
from tripmill.llm.line_dedup import remove_similar_lines


def is_within_edit_distance(left, right, max_edits):
    if abs(len(left) - len(right)) > max_edits:
        return False
    first_mismatch = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    if first_mismatch is None:
        return True
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return max_edits > 0 and any(
        is_within_edit_distance(
            left[first_mismatch + a :], right[first_mismatch + b :], max_edits - 1
        )
        for a, b in edit_offsets
    )


def apply_random_edits(rng, line, n_edits, alphabet="abcé😀 "):
    for _ in range(n_edits):
        position = rng.choice(
            [0, len(line), rng.randrange(len(line) + 1), rng.randrange(len(line) + 1)]
        )
        line = (
            line[:position]
            + rng.choice(["", rng.choice(alphabet)])
            + line[position + rng.randrange(2) :]
        )
    return line


def brute_force_deduplicate(rows, max_edits, min_chars=24):
    def enumerate_lines(row):
        return [
            ((order_key(row), line_number), line)
            for line_number, line in enumerate((row[1] or "").split("\n"))
        ]

    def is_match(line, other):
        return line == other or (
            min(len(line), len(other)) >= min_chars
            and is_within_edit_distance(line, other, max_edits)
        )

    non_blank_lines = [
        (position, line)
        for row in rows
        for position, line in enumerate_lines(row)
        if split_on_whitespace(line)
    ]
    removed_positions = {
        position
        for position, line in non_blank_lines
        if any(
            other_position < position and is_match(line, other)
            for other_position, other in non_blank_lines
        )
    }
    return Counter(
        (
            row[0],
            "\n".join(
                line
                for position, line in enumerate_lines(row)
                if position not in removed_positions
            ),
        )
        for row in rows
    )


def generate_near_duplicates(seed):
    rng = random.Random(seed)
    templates = [
        "".join(rng.choices("abcdefgé😀 ", k=length)) for length in range(20, 50)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(templates), rng.randrange(6))
        for _ in range(500)
    ]
    return make_document_rows(
        ("\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)), first_id=100
    )


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_matches_brute_force_on_edge_cases_and_near_duplicates(spark, edits):
    rows = make_edge_case_documents() + generate_near_duplicates(edits)
    assert collect_multiset(
        remove_similar_lines(documents(spark, rows), edits), "doc_id", "text"
    ) == brute_force_deduplicate(rows, edits)


def test_splitting_skewed_buckets_preserves_all_matches(spark):
    rows = generate_near_duplicates(9)
    deduplicated_df = remove_similar_lines(
        documents(spark, rows), 2, crowded_lines=3, tile_lines=2
    )
    assert collect_multiset(
        deduplicated_df, "doc_id", "text"
    ) == brute_force_deduplicate(rows, 2)


def test_deduplicates_long_lines_that_differ_at_both_ends(spark):
    line = "".join(random.Random(1).choices("abcdefgh ", k=100_000))
    rows = make_document_rows(
        [f"x{line}x\nshort", f"y{line}\nshort\n\nshorts", f"zzz{line}zz"]
    )
    actual_rows = (
        remove_similar_lines(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [(row.n_lines, row.removed_lines) for row in actual_rows] == [
        (2, []),
        (4, [0, 1]),
        (1, []),
    ]


@pytest.mark.parametrize("limit", [0, 1, 2, 5, 30])
def test_banded_bit_parallel_edit_distance_matches_levenshtein(spark, limit):
    rng = random.Random(limit)
    left_strings = [
        "".join(rng.choices("ab😀", k=rng.randrange(3 * limit + 12)))
        for _ in range(2000)
    ]
    pairs = [
        (left, apply_random_edits(rng, left, rng.randrange(4 * limit + 3)))
        for left in left_strings
    ]
    comparison_df = frame(spark, "a STRING, b STRING", *pairs).select(
        within_edit_distance(F.col("a"), F.col("b"), limit),
        F.levenshtein("a", "b") <= limit,
    )
    assert set(collect_multiset(comparison_df)) == {(True, True), (False, False)}
