"""Document scoring by cross-entropy difference (Moore and Lewis, ACL 2010).

Two n-gram models are trained: a target model on in-domain examples and a background model on the whole
corpus. They share the same order, smoothing (interpolated absolute discounting) and vocabulary, so their
losses can be subtracted per token. A low score means the text resembles the examples more than it does
the corpus as a whole.

The vocabulary is a table of unbounded size. A limited number of the most frequent words are looked up
in a broadcast, which also keeps hot keys out of the shuffle. The remaining words are resolved by a join.

All n-gram counts are exact, with no pruning. Tokenized texts are stored in *chunks* of a few megabytes.
Each chunk's distinct n-grams are shuffled into buckets and summed, and the totals are shuffled back;
contexts are handled the same way. A chunk emits each key only once, which avoids skew. Only counts are
shuffled: the losses would be several times larger, so they are computed locally for each chunk.

See :mod:`tripmill.llm.corpus` for how nulls, duplicate rows, extra columns and empty tables are handled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.arrays import (
    to_binary_array,
    expand_ranges,
    flatten_binary_array,
    rows_in,
    rebatch_by_bytes,
    split_words,
)
from tripmill.llm.blocks import (
    BLOCKS_SCHEMA,
    Bucket,
    BucketedKeys,
    decode_counts,
    sum_by_index,
)
from tripmill.llm.corpus import KEY_COLUMNS, Corpus, shuffle_hash_join, saved
from tripmill.llm.frequency import select_most_frequent
from tripmill.scratch import release_materialized, scratch_scope
from tripmill.session import changed_settings

MODELS = ("target", "background")

_BOUNDARY, _UNKNOWN, _FIRST_WORD = 0, 1, 2
_BATCH_BYTES = 2**23
# Approximate number of tokens per chunk and per bucket.
_CHUNK_TOKENS = 2**20
_MAX_BROADCAST_ROWS = 2**20
_MAX_BROADCAST_WORD_BYTES = 64
# By default, Parquet would buffer 100 chunks in memory before its first size check.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.block.size": 2**24,
}
# Each context has a total successor count per model, followed by a distinct successor count per model.
_CONTEXT_COUNTS = 2 * len(MODELS)
_LOSS_COLUMNS = [f"{model}_loss" for model in MODELS]
_PARTIAL_TOKENS_SCHEMA = "doc LONG, version LONG, n_words LONG, tokens BINARY, rare ARRAY<STRUCT<place: LONG, word: STRING>>"
_CHUNKS_SCHEMA = (
    "doc ARRAY<LONG>, version ARRAY<LONG>, n_tokens ARRAY<LONG>, tokens BINARY"
)
_SCORES_SCHEMA = (
    "doc LONG, version LONG, n_tokens LONG, target_loss DOUBLE, background_loss DOUBLE"
)


@dataclass(frozen=True)
class ModelSettings:
    """Settings shared by the target and background models.

    The vocabulary contains every lowercased word that occurs at least ``min_count`` times in either the
    examples or the corpus. All other words map to a single unknown token. ``broadcast_grams`` limits how
    many vocabulary entries are broadcast and does not affect the result.
    """

    order: int = 2
    discount: float = 0.75
    min_count: int = 2
    broadcast_grams: int = 2**20

    def __post_init__(self) -> None:
        if self.order < 1:
            raise ValueError("the order must be positive")
        if not 0 < self.discount <= 1:
            raise ValueError("the discount must be above 0 and at most 1")


def score_documents(
    docs: DataFrame, examples: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Add ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` (the loss difference) to each document.

    ``examples`` provides the in-domain ``text``. Losses are in bits per token. A document's tokens are its
    words plus an end marker, so an empty text has one token. With no examples, the target model is uniform.
    """
    corpus = Corpus(docs)
    texts_df = corpus.rows.select(*KEY_COLUMNS, F.make_valid_utf8("text").alias("text"))
    with scratch_scope() as scope:
        example_text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
        target_texts_df = saved(
            examples.select(
                *(F.lit(0).cast("long").alias(name) for name in KEY_COLUMNS),
                example_text,
            )
        )
        vocabulary_df = _build_vocabulary(
            [target_texts_df, texts_df], settings.min_count
        )
        tokenizer = _Tokenizer(vocabulary_df.count() + _FIRST_WORD)
        frequent_words = _broadcast_frequent_words(
            vocabulary_df, settings.broadcast_grams
        )
        target = _tokenize(target_texts_df, tokenizer, vocabulary_df, frequent_words)
        release_materialized(target_texts_df)
        background = _tokenize(texts_df, tokenizer, vocabulary_df, frequent_words)
        release_materialized(vocabulary_df)
        num_buckets = _compute_partition_count(
            target.union(background).select(F.explode("n_tokens").alias("tokens"))
        )
        ngram_levels = [
            _NGrams(tokenizer, order, num_buckets)
            for order in range(1, settings.order + 1)
        ]
        totals_df = reduce(
            DataFrame.unionByName,
            [
                _compute_ngram_totals(target, background, ngrams)
                for ngrams in ngram_levels
            ],
        )
        release_materialized(target)
        scores_df = scope.keep(
            saved(
                _score_documents(background, totals_df, ngram_levels, settings.discount)
            )
        )
    output_columns = {name: F.col(name) for name in ("n_tokens", *_LOSS_COLUMNS)}
    return corpus.result(
        corpus.with_findings(scores_df),
        **output_columns,
        score=F.col("target_loss") - F.col("background_loss"),
    )


def select_labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``labels``.

    Up to about a million labels are broadcast to avoid shuffling the texts.
    """
    ids_df = labels.select("doc_id")
    return docs.join(
        F.broadcast(ids_df) if ids_df.count() <= _MAX_BROADCAST_ROWS else ids_df,
        "doc_id",
        "left_semi",
    )


@dataclass(frozen=True)
class _Tokenizer:
    """Encodes texts as token IDs less than ``size``, each packed into ``width`` bytes."""

    size: int

    @property
    def width(self) -> int:
        return -(-self.size.bit_length() // 8)

    def look_up(
        self, frequent_words: Broadcast, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Encode each text as ``tokens`` using ``frequent_words``.

        Any other word is encoded as unknown and listed in ``rare`` for a later join.
        """
        known_words, known_tokens = frequent_words.value
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            words, offsets = split_words(pc.utf8_lower(batch["text"]))
            encoded = words.dictionary_encode()
            ids = known_tokens.take(rows_in(encoded.dictionary, known_words)).fill_null(
                _UNKNOWN
            )
            ids = ids.take(encoded.indices).to_numpy()
            rare_indices = np.flatnonzero(ids == _UNKNOWN)
            rare_offsets = np.searchsorted(rare_indices, offsets).astype(np.int32)
            positions = rare_indices - np.repeat(offsets[:-1], np.diff(rare_offsets))
            rare_words = pa.StructArray.from_arrays(
                [pa.array(positions), words.take(rare_indices)], ["place", "word"]
            )
            tokens = to_binary_array(self._packed(ids), offsets)
            columns = {
                "n_words": np.diff(offsets),
                "tokens": tokens,
                "rare": pa.ListArray.from_arrays(rare_offsets, rare_words),
            }
            yield pa.record_batch({name: batch[name] for name in KEY_COLUMNS} | columns)

    def chunks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge the ``joined`` rare-word IDs into ``tokens`` and yield one row per chunk of texts."""
        for batch in rebatch_by_bytes(batches, "tokens", _CHUNK_TOKENS * self.width):
            data, offsets = flatten_binary_array(batch["tokens"])
            tokens = data.reshape(-1, self.width).copy()
            offsets = offsets // self.width
            positions, ids = (
                field.to_numpy() for field in batch["joined"].flatten().flatten()
            )
            starts = np.repeat(
                offsets[:-1], batch["joined"].value_lengths().fill_null(0).to_numpy()
            )
            tokens[starts + positions] = self._packed(ids)
            doc_columns = {name: batch[name] for name in KEY_COLUMNS} | {
                "n_tokens": pa.array(np.diff(offsets) + 1)
            }
            list_columns = {
                name: pa.ListArray.from_arrays([0, len(batch)], values)
                for name, values in doc_columns.items()
            }
            yield pa.record_batch(
                list_columns | {"tokens": pa.array([tokens.tobytes()], pa.binary())}
            )

    def _packed(self, ids: np.ndarray) -> np.ndarray:
        return ids.astype(">u8").view(np.uint8).reshape(-1, 8)[:, -self.width :]


@dataclass(frozen=True)
class _NGrams:
    """Counts and scores n-grams of one ``order``, keyed by concatenated tokens and partitioned into ``buckets``."""

    tokens: _Tokenizer
    order: int
    buckets: int

    def count(
        self, model: str, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count each chunk's n-grams for ``model``. Only background chunks request the global totals."""
        for chunk in _iter_rows(batches):
            ngrams = BucketedKeys(self._of(chunk), self.buckets)
            counts = np.zeros((len(ngrams.keys), len(MODELS)), np.int64)
            counts[:, MODELS.index(model)] = np.bincount(ngrams.index)
            yield from ngrams.blocks(
                counts, chunk["chunk"].as_py() if model == "background" else None
            ).to_batches()

    def total(self, blocks: pa.Table) -> pa.Table:
        """Return a bucket's n-gram totals per requesting chunk, plus partial context counts with a null ``chunk``."""
        bucket = Bucket(blocks, len(MODELS))
        contexts = self._contexts(bucket.keys)
        counts = sum_by_index(
            contexts.index, np.hstack([bucket.totals, bucket.totals > 0])
        )
        return pa.concat_tables([bucket.answers(), contexts.blocks(counts)])

    def ask_for_contexts(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit each chunk's contexts with zero counts, to request their totals without changing them."""
        for chunk in _iter_rows(batches):
            contexts = self._contexts(self._of(chunk))
            zero_counts = np.zeros((len(contexts.keys), _CONTEXT_COUNTS), np.int64)
            yield from contexts.blocks(zero_counts, chunk["chunk"].as_py()).to_batches()

    def chances(
        self,
        chunk: pa.StructScalar,
        totals: pa.Table,
        lower_order_probs: list,
        discount: float,
    ) -> list[np.ndarray]:
        """Return token probabilities per model, redistributing the discounted mass by ``lower_order_probs``."""

        def decode_totals(kind: str, num_columns: int) -> np.ndarray:
            blocks = totals.filter(
                pc.and_(
                    pc.equal(totals["order"], self.order),
                    pc.equal(totals["kind"], kind),
                )
            )
            return decode_counts(blocks.sort_by("bucket"), num_columns).T

        ngrams = self._of(chunk)
        ngram_index = BucketedKeys(ngrams, self.buckets).index
        context_index = self._contexts(ngrams).index
        successor_counts = np.split(decode_totals("context", _CONTEXT_COUNTS), 2)
        probs = []
        for counts, context_totals, distinct_counts, backoff in zip(
            decode_totals("gram", len(MODELS)), *successor_counts, lower_order_probs
        ):
            backoff_mass = np.where(context_totals > 0, discount * distinct_counts, 1)
            mass = (
                np.maximum(counts - discount, 0)[ngram_index]
                + backoff_mass[context_index] * backoff
            )
            probs.append(mass / np.maximum(context_totals, 1)[context_index])
        return probs

    def _of(self, chunk: pa.StructScalar) -> np.ndarray:
        """Return the n-gram ending at each token in the chunk, as one row of bytes per n-gram."""
        token_dtype = np.dtype(f"V{self.tokens.width}")
        word_counts = chunk["n_tokens"].values.to_numpy() - 1
        starts = np.cumsum(word_counts + self.order) - word_counts
        padded = np.full(
            (starts[-1] + word_counts[-1] + 1) * token_dtype.itemsize,
            _BOUNDARY,
            np.uint8,
        ).view(token_dtype)
        padded[expand_ranges(starts, word_counts)] = np.frombuffer(
            chunk["tokens"].as_py(), token_dtype
        )
        ends = expand_ranges(starts, word_counts + 1)
        return np.column_stack(
            [padded.take(ends - lag) for lag in reversed(range(self.order))]
        ).view(np.uint8)

    def _contexts(self, ngrams: np.ndarray) -> BucketedKeys:
        """Drop the last token of each n-gram to get its context. The empty context is encoded as a zero byte."""
        contexts = (
            ngrams[:, : -self.tokens.width]
            if self.order > 1
            else np.zeros((len(ngrams), 1), np.uint8)
        )
        return BucketedKeys(contexts, self.buckets)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        words, _ = split_words(pc.utf8_lower(batch["text"]))
        yield pa.record_batch(words.value_counts().flatten(), ["gram", "count"])


def _build_vocabulary(text_dfs: list[DataFrame], min_count: int) -> DataFrame:
    """Return each ``word`` that reaches ``min_count`` for either model, with its ``count`` and a consecutive ``token`` ID."""
    counts_df = _aggregate_counts(
        [
            df.select("text").mapInArrow(_count_words, "gram STRING, count LONG")
            for df in text_dfs
        ]
    )
    words_df = counts_df.select(
        F.col("gram").alias("word"), F.greatest(*MODELS).alias("count")
    )
    # These IDs are consecutive within a partition and stable once materialized.
    id_columns = {
        "part": F.spark_partition_id(),
        "number": F.monotonically_increasing_id(),
    }
    numbered_df = saved(
        words_df.filter(F.col("count") >= min_count).withColumns(id_columns)
    )
    partition_stats_df = numbered_df.groupBy("part").agg(
        F.min("number").alias("least"), F.count("*").alias("words")
    )
    preceding_words = F.sum("words").over(Window.orderBy("part")) - F.col("words")
    offsets_df = partition_stats_df.select(
        "part", (_FIRST_WORD + preceding_words - F.col("least")).alias("shift")
    )
    vocabulary_df = saved(
        numbered_df.join(F.broadcast(offsets_df), "part").selectExpr(
            "word", "count", "number + shift AS token"
        )
    )
    release_materialized(numbered_df)
    return vocabulary_df


def _broadcast_frequent_words(vocabulary_df: DataFrame, limit: int) -> Broadcast:
    short_words_df = vocabulary_df.filter(
        F.octet_length("word") <= _MAX_BROADCAST_WORD_BYTES
    )
    top_words = (
        select_most_frequent(short_words_df, "count", limit)
        .select("word", "token")
        .toArrow()
    )
    return vocabulary_df.sparkSession.sparkContext.broadcast(
        [column.combine_chunks() for column in top_words.columns]
    )


def _tokenize(
    texts_df: DataFrame,
    tokens: _Tokenizer,
    vocabulary_df: DataFrame,
    frequent_words: Broadcast,
) -> DataFrame:
    """Tokenize the texts and return one row per chunk, each with a unique ``chunk`` ID."""
    encoded_df = texts_df.mapInArrow(
        partial(tokens.look_up, frequent_words), _PARTIAL_TOKENS_SCHEMA
    )
    partial_df = saved(encoded_df.withColumn("row", F.monotonically_increasing_id()))
    rare_words_df = shuffle_hash_join(
        partial_df.select("row", F.inline("rare")), vocabulary_df, "word"
    )
    rare_tokens_df = rare_words_df.groupBy("row").agg(
        F.collect_list(F.struct("place", "token")).alias("joined")
    )
    # Every chunk sends a block to every bucket, so coalesce small partitions to avoid many small chunks.
    joined_df = shuffle_hash_join(
        partial_df.drop("rare"), rare_tokens_df, "row", "left"
    ).coalesce(_compute_partition_count(partial_df.select("n_words")))
    packed_df = joined_df.drop("row", "n_words").mapInArrow(
        tokens.chunks, _CHUNKS_SCHEMA
    )
    with changed_settings(texts_df.sparkSession, _LARGE_ROW_PARQUET_OPTIONS):
        chunks_df = saved(
            packed_df.withColumn("chunk", F.monotonically_increasing_id())
        )
    release_materialized(partial_df)
    return chunks_df


def _aggregate_counts(partial_counts: list[DataFrame]) -> DataFrame:
    target_df, background_df = (
        counts_df.toDF("gram", model)
        for model, counts_df in zip(MODELS, partial_counts)
    )
    counts_df = target_df.unionByName(background_df, allowMissingColumns=True).fillna(0)
    return counts_df.groupBy("gram").agg(
        *(F.sum(model).alias(model) for model in MODELS)
    )


def _compute_partition_count(token_counts_df: DataFrame) -> int:
    """Return the number of chunks or buckets needed, given a single-column DataFrame of token counts."""
    ((total_tokens,),) = token_counts_df.groupBy().sum().collect()
    return (total_tokens or 0) // _CHUNK_TOKENS + 1


def _compute_ngram_totals(
    target: DataFrame, background: DataFrame, ngrams: _NGrams
) -> DataFrame:
    """Return blocks of both models' n-gram and context totals for each background chunk."""
    partial_counts = (
        chunks_df.mapInArrow(partial(ngrams.count, model), BLOCKS_SCHEMA)
        for model, chunks_df in zip(MODELS, (target, background))
    )
    aggregated_df = saved(
        DataFrame.union(*partial_counts)
        .groupBy("bucket")
        .applyInArrow(lambda blocks: ngrams.total(blocks), BLOCKS_SCHEMA)
    )
    context_totals_df = saved(
        aggregated_df.filter("chunk IS NULL")
        .union(background.mapInArrow(ngrams.ask_for_contexts, BLOCKS_SCHEMA))
        .groupBy("bucket")
        .applyInArrow(
            lambda blocks: Bucket(blocks, _CONTEXT_COUNTS).answers(), BLOCKS_SCHEMA
        )
    )
    ngram_totals_df = aggregated_df.filter("chunk IS NOT NULL").withColumn(
        "kind", F.lit("gram")
    )
    return ngram_totals_df.union(
        context_totals_df.withColumn("kind", F.lit("context"))
    ).withColumn("order", F.lit(ngrams.order))


def _score_documents(
    chunks_df: DataFrame,
    totals_df: DataFrame,
    ngram_levels: list[_NGrams],
    discount: float,
) -> DataFrame:
    """Compute each document's mean losses, interpolating token probabilities from the lowest order up."""

    def compute_losses(chunk_table: pa.Table, totals: pa.Table) -> pa.Table:
        (chunk,) = _iter_rows(chunk_table.to_batches())
        probs = [1 / ngram_levels[0].tokens.size] * len(MODELS)
        for ngrams in ngram_levels:
            probs = ngrams.chances(chunk, totals, probs, discount)
        doc_lengths = chunk["n_tokens"].values.to_numpy()
        mean_losses = (
            np.add.reduceat(-np.log2(p), np.cumsum(doc_lengths) - doc_lengths)
            / doc_lengths
            for p in probs
        )
        return pa.table(
            {name: chunk[name].values for name in (*KEY_COLUMNS, "n_tokens")}
            | dict(zip(_LOSS_COLUMNS, mean_losses))
        )

    scores_df = (
        chunks_df.groupBy("chunk")
        .cogroup(totals_df.drop("keys").groupBy("chunk"))
        .applyInArrow(compute_losses, _SCORES_SCHEMA)
    )
    return scores_df.groupBy(*KEY_COLUMNS).agg(
        *(F.max(name).alias(name) for name in ("n_tokens", *_LOSS_COLUMNS))
    )
