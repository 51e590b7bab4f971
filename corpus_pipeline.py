"""Prepare raw documents for training: filter, deduplicate lines and documents, mix sources and tokenize.

Each stage takes the session, the previous stage's output and the data directory. Every stage except
the last returns only the five ``documents`` columns. All columns are nullable, and empty input produces
empty output. Texts with no words fail the quality rules. When the other stages run in isolation, line
deduplication keeps such texts, SimHash keeps only one of them, mixing drops them, and encoding returns
no token ids. Duplicate rows pass through until the SimHash stage deduplicates them.

Usage: ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm import presets
from tripmill.llm.byte_bpe import decode_sequences, encode_documents
from tripmill.llm.corpus import saved
from tripmill.llm.expressions import has_word
from tripmill.llm.line_dedup import remove_similar_lines
from tripmill.llm.mixing import mix_sources
from tripmill.llm.quality_rules import judge_documents
from tripmill.llm.simhash import drop_near_duplicates
from tripmill.scratch import release_materialized, scratch_scope
from tripmill.session import build_session
from tripmill.sources.datasets import source_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and all documents from sources with a high failure rate."""
    return (
        judge_documents(docs, host_column="source")
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that lose all their words as a result."""
    deduplicated_df = remove_similar_lines(docs, max_edits=2)
    return _recompute_n_chars(
        deduplicated_df.filter((F.size("removed_lines") == 0) | has_word(F.col("text")))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3).select(
        DOCUMENT_COLUMNS
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source meets its target word count."""
    return _recompute_n_chars(mix_sources(docs, presets.MIXTURE))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 digest of the bytes they decode to."""
    vocabulary = presets.load_multilingual_vocabulary()
    decoded_df = decode_sequences(encode_documents(docs, vocabulary), vocabulary)
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return decoded_df.select("doc_id", "lang", "source", n_tokens, "token_ids", digest)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("byte_bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = spark.read.parquet(source_path(sf_dir, "documents"))
    for _, stage in STAGES:
        with scratch_scope() as scope:
            docs, previous_docs = scope.keep(saved(stage(spark, docs, sf_dir))), docs
        release_materialized(previous_docs)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Prepare a corpus of documents for training."
    )
    parser.add_argument("data_folder", help="holds documents.parquet")
    parser.add_argument(
        "output_folder", help="for the token ids, as Parquet; must not exist yet"
    )
    args = parser.parse_args()
    with scratch_scope():
        run(build_session(), args.data_folder).write.parquet(args.output_folder)


if __name__ == "__main__":
    main()
