"""Small synthetic corpora and test helpers for inspecting them."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

Document = tuple[int | None, str | None, str | None]

# Names of the operators' intermediate and output columns, plus some names that require quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "doc",
        "version",
        "input_0",
        "start",
        "anchor",
        "content",
        "removed",
        "kept",
        "size",
        "shard",
        "first",
        "line",
    ),
    *(
        "bucket",
        "fingerprint",
        "component",
        "domain",
        "n_words",
        "count",
        "score",
        "token_ids",
        "a.b",
        "x `y`",
    ),
]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, vocabulary_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary_size)}" for _ in range(n_words))


def order_key(document: Document) -> tuple[int, int]:
    """Return the sort key for the documented ordering: id (nulls last), then the signed hash of the text."""
    doc_id, text, _ = document
    digest = xxhash.xxh64_digest((text or "").encode(), seed=42)
    return 2**63 - 1 if doc_id is None else doc_id, int.from_bytes(
        digest, "big", signed=True
    )


def make_document_rows(
    texts: Iterable[str | None], source: str | None = "a", first_id: int = 1
) -> list[Document]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts, first_id)]


def make_edge_case_documents(long_text_words: int = 30_000) -> list[Document]:
    """Return rows covering nulls in each column, empty and long texts, duplicate ids, rows and passages, and special characters."""
    rng = random.Random(11)
    shared_passage = generate_text(rng, 120)
    duplicate_text = generate_text(rng, 90)
    long_text = generate_text(rng, long_text_words)
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\n\v\f\r ", None),
        (4, "one", "b"),
        (
            5,
            f"{generate_text(rng, 60)}\n{shared_passage}\n\n{generate_text(rng, 5)}\n",
            "b",
        ),
        (-6, f"  {shared_passage}", "B"),
        (7, duplicate_text, "c"),
        (7, duplicate_text, "c"),
        (7, generate_text(rng, 70), "c"),
        (None, f"{generate_text(rng, 55)}\n{shared_passage}", None),
        (None, None, None),
        (8, f"{long_text}\n{long_text[: len(long_text) // 3]}", "é"),
        (
            9,
            "Ünï\u00a0cödé 日本語 😀 İß \x00\x1c\x85\u2028 it's <b>#1</b> & 50% $x|y* \u0301e "
            * 30,
            "😀",
        ),
        (2**62, "ab" * 700, "\uffff"),
    ]


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    return frame(spark, "doc_id LONG, text STRING, source STRING", *rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
