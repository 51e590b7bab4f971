"""Test document quality metrics against a pure-Python reference, and host filtering on synthetic hosts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import (
    documents,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    split_on_whitespace,
)
from tests.support import collect_multiset, frame
from tripmill.llm.quality_rules import METRIC_COLUMNS, BetaPrior, judge_documents


def compute_expected_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_metrics_match_reference_on_edge_cases_and_borderline_documents(spark):
    rng = random.Random(4)
    repeated_passage = " ".join(f"r{i}" for i in range(25))
    borderline_texts = [
        generate_text(rng, 49),
        generate_text(rng, 50),
        *(
            f"{repeated_passage} {generate_text(rng, n)} {repeated_passage}"
            for n in (49, 50)
        ),
    ]
    short_texts = [
        "a b",
        "a a a",
        "a a a a",
        "x\nx\n \n \nx \nx\r\nx",
        *(generate_text(rng, 60, 4) for _ in range(20)),
    ]
    rows = make_edge_case_documents() + make_document_rows(
        borderline_texts + short_texts, first_id=100
    )
    actual = collect_multiset(
        judge_documents(documents(spark, rows)),
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
    )
    assert actual == Counter(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text, _ in rows
    )


def test_host_rejection_requires_sufficient_evidence(spark):
    rng = random.Random(1)
    # The URLs are synthetic test data.
    hosts = {
        "https://www.Junk.example/a": (2, 30),
        "http://junk.example:80/b?c": (1, 30),
    }
    hosts |= {"unlucky": (1, 2), None: (1, 9)} | {
        f"fine{i}": (19, 1) for i in range(10)
    }
    rows = [
        (None, text, host)
        for host, (n_passing, n_failing) in hosts.items()
        for text in [
            *(generate_text(rng, 60) for _ in range(n_passing)),
            *["too short"] * n_failing,
        ]
    ]
    result_df = judge_documents(documents(spark, rows))
    assert collect_multiset(result_df.filter("kept"), "source") == {
        "unlucky": 1,
        None: 1,
    } | {f"fine{n}": 19 for n in range(10)}
    assert (
        len(collect_multiset(result_df.filter("host_rejected"), "host_failure_rate"))
        == 1
    )


def test_rejects_hosts_with_excessive_symbols_or_duplicate_lines(spark):
    rng = random.Random(2)
    # The low-quality text is synthetic test data.
    suffixes = {
        "symbols": "#" * 7,
        "few symbols": "#" * 6,
        "lines": "\nmenu" * 5,
        "few lines": "\nmenu" * 4,
    }
    rows = [
        (None, "\n".join(generate_text(rng, 10) for _ in range(6)) + suffix, host)
        for host, suffix in suffixes.items()
        for _ in range(20)
    ]
    result_df = judge_documents(documents(spark, rows))
    assert result_df.filter("base_failed").isEmpty()
    assert collect_multiset(result_df.filter("kept"), "source") == {
        "few symbols": 20,
        "few lines": 20,
    }


def test_prior_recovers_host_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(5, 200, 3000)
    failure_counts = rng.binomial(doc_counts, rng.beta(3, 12, len(doc_counts)))
    prior = BetaPrior.fit(
        frame(
            spark,
            "documents LONG, failures LONG",
            *zip(doc_counts.tolist(), failure_counts.tolist()),
        ),
        2,
    )
    assert (prior.mean, prior.documents) == pytest.approx((0.2, 15), rel=0.1)


@pytest.mark.parametrize(
    "hosts", [[(10, 3)], [(10, 0), (5, 0)], [(10, 10), (5, 5)], [(1, 0), (1, 1)]]
)
def test_prior_falls_back_to_corpus_rate_for_indistinguishable_hosts(spark, hosts):
    n_docs, n_failures = map(sum, zip(*hosts))
    assert BetaPrior.fit(
        frame(spark, "documents LONG, failures LONG", *hosts), 2
    ) == BetaPrior(n_failures / n_docs, n_docs)
