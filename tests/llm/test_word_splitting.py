"""Test pretokenization and token lookup for parity with a naive search and for efficiency. All texts are synthetic."""

from __future__ import annotations

import random
from itertools import pairwise, product

import pyarrow as pa
import pytest
import regex

from tripmill.llm import word_splitting
from tripmill.llm.byte_bpe import SPLIT_PATTERN


def split(texts, pattern=SPLIT_PATTERN):
    words, word_indices, offsets = word_splitting.pretokenize_texts(
        pa.array(texts), pattern
    )
    matches = [word.decode() for word in words.take(word_indices).to_pylist()]
    return [matches[start:end] for start, end in pairwise(offsets)]


def lookup_words(texts, known_words):
    ids = pa.array([[index] for index in range(len(known_words))], pa.list_(pa.int32()))
    lookup_table = pa.record_batch(
        {"word": pa.array(known_words, pa.binary()), "ids": ids}
    )
    results = pa.concat_arrays(
        list(
            word_splitting.lookup_token_ids(
                pa.array(texts), SPLIT_PATTERN, lookup_table
            )
        )
    )
    return [
        [part["word"] or part["ids"] for part in parts] for parts in results.to_pylist()
    ]


def record_calls(monkeypatch, function_name):
    calls = []
    original = getattr(word_splitting, function_name)

    def spy(*args):
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(word_splitting, function_name, spy)
    return calls


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\S+|\s", r"\p{L}{1,2}|\P{L}"])
def test_split_matches_regex_findall(pattern):
    rng = random.Random(3)
    fragments = [
        *"azAZ@[`{stl'  .,19\n\t\x00\x1c\x7f\x85\xa0\u0301é½日。😀",
        "'ll",
        "'re",
        " the",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]
    for batch in (texts, [""], ["only plain words"], ["1 2"]):
        assert split(batch, pattern) == [regex.findall(pattern, text) for text in batch]


def test_any_non_letter_ends_a_word():
    characters = "".join(
        chr(code_point)
        for code_point in range(0x32400)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [f"é{character}" for character in regex.findall(r"\P{L}", characters)]
    assert split(texts) == [list(text) for text in texts]


def test_alphabetic_words_skip_regex_search(monkeypatch):
    calls = record_calls(monkeypatch, "_matches")
    text = "".join(
        f" {word} é{word} {word}," for word in map("".join, product("abcdef", repeat=4))
    )
    assert split([text]) == [regex.findall(SPLIT_PATTERN, text)]
    assert [chunks.to_pylist() for chunks, _ in calls] == [[","]]


def test_lookup_compares_few_candidates(monkeypatch):
    calls = record_calls(monkeypatch, "rows_in")
    known_words = [f" {number}" for number in range(100_000)]
    assert lookup_words([" 7 99999 new 40000", "", " 8"], known_words) == [
        [[7, 99_999], b" new", [40_000]],
        [],
        [[8]],
    ]
    assert sum(len(candidates) for _, candidates in calls) < 100


def test_lookup_distinguishes_words_with_same_prefix_and_suffix_and_uses_last_duplicate():
    word_x, word_y, word_z = (f"aaaaaaaa{middle}bbbbbbbb" for middle in "xyz")
    assert lookup_words([word_x, word_y, word_z], [word_x, word_y, word_x]) == [
        [[2]],
        [[1]],
        [word_z.encode()],
    ]
    assert lookup_words(["", ""], [word_x]) == [[], []]
    assert lookup_words(["new"], [word_x]) == [[b"new"]]
