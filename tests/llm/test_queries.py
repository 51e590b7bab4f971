"""Test the named queries on the sample tables against reference SQL where possible, otherwise against brute force."""

from __future__ import annotations

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

from tests.llm import test_neighbours, test_suffix_dedup, test_token_records
from tests.support import assert_same_rows
from tripmill.llm import presets, queries
from tripmill.sources.datasets import source_path
from tripmill.specs import spec_sql


def read_rows(data_dir, table, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            source_path(data_dir, table), columns=[*columns]
        ).to_pylist()
    ]


@pytest.fixture(scope="module")
def rows(sample_dir):
    return read_rows(sample_dir, "documents", "doc_id", "text", "source")


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.repeated_window_removal]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{source_path(sample_dir, 'documents')}'"
        )
        expected = connection.sql(spec_sql(query.__name__))
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def test_repeated_byte_removal_digests_match_brute_force(spark, sample_dir, rows):
    expected = [
        (*counts, sha256(kept_bytes))
        for *counts, kept_bytes in test_suffix_dedup.brute_force_deduplicate(
            rows, 400, False
        )
    ]
    assert_same_rows(
        queries.repeated_byte_removal(spark, sample_dir).collect(), expected
    )


def test_byte_bpe_digests_match_tiktoken(spark, sample_dir, rows):
    vocabulary = presets.load_multilingual_vocabulary()
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    encoded = [
        (doc_id, encoding.encode_ordinary(text), text.encode())
        for doc_id, text, _ in rows
    ]
    expected = [
        (doc_id, len(ids), sha256(pack_token_ids(ids)), sha256(data))
        for doc_id, ids, data in encoded
    ]
    assert_same_rows(queries.byte_bpe_round_trip(spark, sample_dir).collect(), expected)


def test_token_record_checksums_match_reference(spark, sample_dir, rows):
    records = test_token_records.expected_records(rows, presets.load_word_tokenizer())
    expected = [
        (doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for doc_id, start, ids in records
    ]
    assert_same_rows(
        queries.token_record_round_trip(spark, sample_dir).collect(), expected
    )


def test_nearest_neighbours_recall_is_at_least_95_percent(spark, sample_dir):
    embeddings = dict(read_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    exact = list(
        test_neighbours.brute_force_neighbours(
            embeddings, [vec_id for vec_id in embeddings if vec_id % 20 == 0], 20
        )
    )
    neighbours_df = queries.nearest_neighbours(spark, sample_dir)
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    pairs = {(row.query_id, row.vec_id) for row in neighbours_df.collect()}
    assert len(pairs) == len(exact)
    assert sum(
        (query_id, neighbour_id) in pairs for query_id, _, neighbour_id, _ in exact
    ) >= 0.95 * len(exact)


def test_high_quality_documents_have_lower_mean_cross_entropy(spark, sample_dir):
    labels_df = spark.read.parquet(source_path(sample_dir, "labels")).filter(
        "toxic = 0"
    )
    scores_df = queries.cross_entropy_scores(spark, sample_dir).join(
        labels_df, "doc_id"
    )
    mean_scores = dict(scores_df.groupBy("quality").avg("score").collect())
    assert mean_scores[1] < mean_scores[0]
