"""Test language model scoring against two pure-Python n-gram models and on held-out documents."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.samples import (
    documents,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows
from tripmill.llm import lm_scoring
from tripmill.llm.corpus import saved
from tripmill.llm.lm_scoring import ModelSettings, score_documents
from tripmill.session import changed_settings


def extract_ngrams(text, vocabulary, order):
    tokens = [None] * (order - 1) + [
        word if word in vocabulary else ""
        for word in split_on_whitespace((text or "").lower())
    ]
    tokens.append(None)
    return [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]


def fit_reference_model(texts, vocabulary, settings):
    """Fit an n-gram model on ``texts`` and return a function that computes a text's mean loss."""
    counts_by_context = defaultdict(Counter)
    for text in texts:
        for ngram in extract_ngrams(text, vocabulary, settings.order):
            for start in range(settings.order):
                counts_by_context[ngram[start:-1]][ngram[-1]] += 1
    context_totals = {
        context: counts.total() for context, counts in counts_by_context.items()
    }

    def compute_probability(ngram):
        if not ngram:
            return 1 / (len(vocabulary) + 2)
        counts = counts_by_context.get(ngram[:-1])
        lower_order_prob = compute_probability(ngram[1:])
        if not counts:
            return lower_order_prob
        smoothed_count = (
            max(counts[ngram[-1]] - settings.discount, 0)
            + settings.discount * len(counts) * lower_order_prob
        )
        return smoothed_count / context_totals[ngram[:-1]]

    def compute_loss(text):
        ngrams = extract_ngrams(text, vocabulary, settings.order)
        return -sum(math.log2(compute_probability(ngram)) for ngram in ngrams) / len(
            ngrams
        )

    return compute_loss


@pytest.mark.parametrize(
    ("settings", "n_examples"),
    [
        (ModelSettings(broadcast_grams=50), 30),
        (ModelSettings(order=3), 30),
        (ModelSettings(order=1), 0),
    ],
)
def test_losses_match_reference_on_edge_cases(spark, settings, n_examples):
    rng = random.Random(1)
    rows = make_edge_case_documents(10_000) + make_document_rows(
        (generate_text(rng, 80, 60).upper() for _ in range(40)), first_id=100
    )
    examples = [None, *(generate_text(rng, 30, 200) for _ in range(n_examples))][
        :n_examples
    ]
    assert_exact_losses(spark, rows, examples, settings)


@pytest.mark.parametrize(
    "settings", [ModelSettings(), ModelSettings(order=4, broadcast_grams=50)]
)
def test_words_meeting_min_count_get_distinct_tokens(spark, settings):
    large_vocab_text = " ".join(f"w{i}" for i in range(70_000))
    long_word = "x" * 300
    rows = make_document_rows(
        [
            large_vocab_text,
            "w7 w8 w9",
            "w9 w7 w8",
            f"{long_word} w1",
            "corpus only corpus only",
            "once",
        ]
    )
    assert_exact_losses(
        spark,
        rows,
        [large_vocab_text, large_vocab_text, f"{long_word} {long_word} once"],
        settings,
    )


def test_materialized_bytes_per_token_are_bounded_for_rare_bigrams(spark, monkeypatch):
    file_sizes = []

    def save_and_record_sizes(df):
        materialized_df = saved(df)
        file_sizes.extend(
            os.path.getsize(path.removeprefix("file://"))
            for path in materialized_df.inputFiles()
        )
        return materialized_df

    monkeypatch.setattr(lm_scoring, "saved", save_and_record_sizes)
    rng = random.Random(3)
    texts = [
        " ".join(f"w{rng.randrange(2000)}" for _ in range(2000)) for _ in range(100)
    ]
    assert_exact_losses(
        spark,
        make_document_rows(texts),
        texts[:20],
        ModelSettings(broadcast_grams=2000),
    )
    assert sum(file_sizes) < 12 * 100 * 2000


def test_aggregates_counts_across_chunks_and_buckets(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_CHUNK_TOKENS", 500)
    rng = random.Random(4)
    texts = [generate_text(rng, 80, 60) for _ in range(40)] + [
        f"a{count} b " * count for count in (254, 255, 256)
    ]
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_exact_losses(
            spark, make_document_rows(texts), texts[30:], ModelSettings()
        )


def assert_exact_losses(spark, rows, examples, settings):
    vocabulary = set()
    for texts in (examples, [row[1] for row in rows]):
        counts = Counter(
            word for text in texts for word in split_on_whitespace((text or "").lower())
        )
        vocabulary |= {
            word for word, count in counts.items() if count >= settings.min_count
        }
    target_loss = fit_reference_model(examples, vocabulary, settings)
    background_loss = fit_reference_model(
        [row[1] for row in rows], vocabulary, settings
    )

    scored_df = score_documents(
        documents(spark, rows), documents(spark, make_document_rows(examples)), settings
    )
    assert_same_rows(
        scored_df.select(
            "doc_id", "n_tokens", "target_loss", "background_loss", "score"
        ).collect(),
        [
            (
                doc_id,
                len(split_on_whitespace(text)) + 1,
                target_loss(text),
                background_loss(text),
                target_loss(text) - background_loss(text),
            )
            for doc_id, text, _ in rows
        ],
    )


def test_held_out_in_domain_documents_score_lowest(spark):
    """Both domains have the same unigram distribution, so only word order distinguishes them."""
    rng = random.Random(2)

    def generate_random_walk(steps):
        word_id = rng.randrange(50)
        return " ".join(
            f"w{(word_id := word_id + rng.choice(steps)) % 50}" for _ in range(100)
        )

    rows = make_document_rows(
        (generate_random_walk([1, 2, 3, 7]) for _ in range(30)), "wanted"
    )
    rows += make_document_rows(
        (generate_random_walk([3, 7, 11, 12]) for _ in range(90)), "other", 100
    )
    examples_df = documents(
        spark, make_document_rows(generate_random_walk([1, 2, 3, 7]) for _ in range(30))
    )
    lowest_scoring = (
        score_documents(documents(spark, rows), examples_df)
        .orderBy("score")
        .limit(30)
        .collect()
    )
    assert {row.source for row in lowest_scoring} == {"wanted"}
