"""End-to-end pipeline tests on a corpus that exercises all five stages."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import (
    documents,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_on_whitespace,
)
from tripmill.llm.presets import MIXTURE, load_multilingual_vocabulary


def write_documents(spark, rows, data_dir):
    docs = documents(spark, rows).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text")}
    )
    with_conflicting_columns(docs).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    footer = generate_text(rng, 12)
    article = generate_text(rng, 200)
    clean_texts = [generate_text(rng, 80) for _ in range(20)]
    near_duplicates = [
        f"{article}\n{footer}",
        f"{clean_texts[0][::-1]}\n{footer}!",
        article,
        f"{article} {footer}".upper(),
    ]
    spam_rows = make_document_rows(
        ["spam " * 99] * 60 + [generate_text(rng, 80)], "junk", 300
    )
    rows = (
        make_document_rows(near_duplicates, "a", 100)
        + make_document_rows(clean_texts, "b", 200)
        + spam_rows
        + make_edge_case_documents(3000)
    )

    stage_inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs[name] = docs.columns, docs.collect()
            return stage(spark, docs, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    encoded = corpus_pipeline.run(
        spark, write_documents(spark, rows, tmp_path)
    ).collect()
    columns, (filtered, line_deduped, doc_deduped, mixed) = zip(
        *list(stage_inputs.values())[1:]
    )

    assert list(columns) == [corpus_pipeline.DOCUMENT_COLUMNS] * 4
    assert {row.doc_id for row in filtered} == {
        None,
        -6,
        5,
        7,
        8,
        *range(100, 104),
        *range(200, 220),
    }
    texts = {row.doc_id: row.text for row in line_deduped}
    assert (texts[100], texts[101], texts.get(102), texts[103]) == (
        near_duplicates[0],
        clean_texts[0][::-1],
        None,
        near_duplicates[3],
    )
    assert Counter(row.doc_id for row in line_deduped) - Counter(
        row.doc_id for row in doc_deduped
    ) == {103: 1, 7: 1}
    word_counts = [
        sum(len(split_on_whitespace(row.text)) for row in stage_rows)
        for stage_rows in (doc_deduped, mixed)
    ]
    assert word_counts[1] == pytest.approx(
        1.5 * word_counts[0], abs=3 * MIXTURE.block_words
    )
    assert all(row.n_chars == len(row.text) for row in line_deduped + mixed)

    tokens_by_id = {
        rank: token for token, rank in load_multilingual_vocabulary().ranks.items()
    }
    decoded = Counter(
        (row.doc_id, b"".join(map(tokens_by_id.get, row.token_ids)).decode())
        for row in encoded
    )
    assert decoded == Counter((row.doc_id, row.text) for row in mixed)


def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path):
    data_dir = write_documents(spark, make_edge_case_documents(300), tmp_path)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    filtered, line_deduped, doc_deduped, mixed, encoded = (
        Counter(row.doc_id for row in stage(spark, docs, data_dir).collect())
        for _, stage in corpus_pipeline.STAGES
    )
    blank_doc_ids = (1, 2, 3)
    assert [
        sum(counts[doc_id] for doc_id in blank_doc_ids)
        for counts in (filtered, line_deduped, doc_deduped, mixed)
    ] == [0, 3, 1, 0]
    assert [counts[7] for counts in (filtered, line_deduped, doc_deduped)] == [3, 3, 2]
    assert encoded == Counter(doc_id for doc_id, _, _ in make_edge_case_documents(300))


def test_encode_stage_round_trips_text(spark, tmp_path):
    rows = make_edge_case_documents(300)
    data_dir = write_documents(spark, rows, tmp_path)
    encoded = corpus_pipeline.encode(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    ).collect()
    expected = Counter(
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text, _ in rows
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == expected


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_documents(spark, [], tmp_path)).collect() == []
    )
