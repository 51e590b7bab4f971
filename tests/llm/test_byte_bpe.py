"""Test that byte-level BPE encoding matches tiktoken and that decoding round-trips exactly."""

from __future__ import annotations

import random

import pytest
import tiktoken
from pyspark.errors import PySparkException

from tests.llm.samples import documents, make_document_rows, make_edge_case_documents
from tests.support import frame, get_physical_plan
from tripmill.llm.byte_bpe import Vocabulary, decode_sequences, encode_documents
from tripmill.llm.presets import load_multilingual_vocabulary

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def assert_encodes_like_tiktoken(spark, rows, vocabulary, **options):
    reference_encoder = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    encoded_df = encode_documents(documents(spark, rows), vocabulary, **options)
    decoded_df = decode_sequences(encoded_df, vocabulary)
    plan = get_physical_plan(decoded_df)
    actual_rows = decoded_df.collect()
    assert (
        plan.count("aggregate([], Subquery") >= 2
    ), "the constants must not be copied into every row"
    assert len(plan) < 200_000
    assert len(actual_rows) == len(rows)
    for row in actual_rows:
        assert row.token_ids == reference_encoder.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_matches_tiktoken_on_edge_cases_long_words_and_multilingual_text(spark):
    rng = random.Random(8)
    texts = [
        "He's   sure we'll DON'T  \n\n  x\u00a0\u2003y \x1c\x85z <|endoftext|>",
        "½²٣ Привет, мир! 你好 👩\u200d👩\u200d👧  ",
        "a" * 20_001,
        " " * 3000 + "x" + "=" * 2000,
        "".join(rng.choices("etaoinshr", k=5000)),
        "".join(map(chr, rng.choices(range(0x4E00, 0x5E00), k=1000))),
        *("".join(rng.choices("the 's\n1é.", k=200)) for _ in range(30)),
    ]
    rows = make_edge_case_documents() + make_document_rows(texts, first_id=100)
    assert_encodes_like_tiktoken(
        spark, rows, load_multilingual_vocabulary(), remembered_words=500
    )


def test_matches_tiktoken_with_shuffled_ranks_and_long_range_merges(spark):
    rng = random.Random(1)
    tokens = sorted(
        {
            "".join(rng.choices("abc", k=rng.randrange(2, 6))).encode()
            for _ in range(120)
        }
    )
    rng.shuffle(tokens)
    # Each pair in the chain has higher merge priority than the previous one, so the last character determines every merge.
    chain = "".join(
        f"{chr(first)}{chr(second)}"
        for first in range(33, 38)
        for second in range(40, 90)
    )
    tokens += [chain[i : i + 2].encode() for i in reversed(range(len(chain) - 1))]
    vocabulary = Vocabulary(
        SINGLE_BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)},
        r"\S+|\s",
    )
    texts = [
        chain,
        chain[:-1],
        chain[1:],
        *("".join(rng.choices("abc", k=size)) for size in range(1, 700, 9)),
    ]
    assert_encodes_like_tiktoken(
        spark, make_document_rows([*texts, b" ".join(tokens).decode()]), vocabulary
    )


def test_decoding_preserves_null_and_rejects_unknown_ids(spark):
    def decode(token_ids):
        return (
            decode_sequences(
                frame(spark, "token_ids ARRAY<INT>", [token_ids]),
                Vocabulary(SINGLE_BYTE_RANKS),
            )
            .first()
            .decoded
        )

    assert (decode(None), decode([255, 0, 195])) == (None, b"\xff\x00\xc3")
    with pytest.raises(PySparkException, match="not in the vocabulary"):
        decode([256])


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
