"""Queries that run each corpus operator on a full table in a data directory, replacing large outputs with digests."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm import presets
from tripmill.llm.byte_bpe import decode_sequences, encode_documents
from tripmill.llm.expressions import words
from tripmill.llm.line_dedup import remove_similar_lines
from tripmill.llm.lm_scoring import select_labelled_examples, score_documents
from tripmill.llm.mixing import plan_mix
from tripmill.llm.neighbours import VectorIndex
from tripmill.llm.quality_rules import METRIC_COLUMNS, judge_documents
from tripmill.llm.simhash import group_near_duplicates
from tripmill.llm.substring_dedup import remove_repeated_windows
from tripmill.llm.suffix_dedup import remove_repeated_bytes
from tripmill.llm.token_records import map_token_records, write_token_records
from tripmill.scratch import create_scratch_folder
from tripmill.sources.datasets import source_path


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of any repeated 400-byte substring and summarize the result per document."""
    cleaned = remove_repeated_bytes(
        _table(spark, data_dir, "documents"), min_bytes=400, keep_first=False
    )
    n_spans = F.size("removed_spans").cast("long")
    digest = F.sha2("kept_bytes", 256)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a mixture 1.5 times the size of the corpus."""
    plan = plan_mix(_table(spark, data_dir, "documents"), presets.MIXTURE)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it and its source pass the quality rules."""
    evaluated = judge_documents(
        _table(spark, data_dir, "documents"), host_column="source", keep_text=False
    )
    return evaluated.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "host_failure_rate"
    )


def similar_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line."""
    cleaned = remove_similar_lines(_table(spark, data_dir, "documents"), max_edits=2)
    return cleaned.select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "text",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth vector, excluding the vector itself."""
    vectors = _table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    vocabulary = presets.load_multilingual_vocabulary()
    encoded = encode_documents(_table(spark, data_dir, "documents"), vocabulary)
    return decode_sequences(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_sha256_of_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and connected component, linking documents within Hamming distance 3."""
    docs = _table(spark, data_dir, "documents")
    grouped = group_near_duplicates(
        docs, shingle_words=3, max_distance=3, keep_text=False
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all but the first occurrence of each 20-word window and summarize the result per document."""
    cleaned = remove_repeated_windows(_table(spark, data_dir, "documents"), window=20)
    digest = F.sha2(F.array_join(words(F.col("text")), " "), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def token_record_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, read them back, and return each record's token count and checksum."""
    folder = str(create_scratch_folder(spark, "token-records"))
    write_token_records(
        _table(spark, data_dir, "documents"), folder, presets.load_word_tokenizer()
    )
    return map_token_records(
        spark,
        folder,
        _add_checksums,
        "doc_id LONG, start LONG, n_tokens LONG, ids_crc32 LONG",
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document against those labelled as high quality and non-toxic."""
    docs = _table(spark, data_dir, "documents")
    target_labels = _table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    scored = score_documents(docs, select_labelled_examples(docs, target_labels))
    return scored.select(
        "doc_id", "n_tokens", "target_loss", "background_loss", "score"
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(data_dir, name))


def _sha256_of_ids(sequences: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(ids).hexdigest() for ids in _as_uint32(sequences)], pa.string()
    )


def _add_checksums(records: pa.RecordBatch) -> pa.RecordBatch:
    sizes, checksums = zip(
        *((len(ids), zlib.crc32(ids)) for ids in _as_uint32(records["token_ids"]))
    )
    return (
        records.select(["doc_id", "start"])
        .append_column("n_tokens", sizes)
        .append_column("ids_crc32", checksums)
    )


def _as_uint32(sequences: pa.Array) -> Iterator[np.ndarray]:
    ids = sequences.values.to_numpy()
    return (
        ids[begin:end].astype("<u4")
        for begin, end in pairwise(sequences.offsets.to_pylist())
    )
