"""Weighted source mixing using Sainte-Lague apportionment of fixed-size word blocks.

Blocks (the apportionment's seats) are allocated to sources in proportion to their targets, then to each
source's shards in proportion to their sizes, so the shard quotas are integers that sum exactly to the
total. Each shard arranges its documents in a seeded random order and treats them as a circular buffer
of blocks. It reads its quota from a seeded start block, making further passes if the source is
upsampled. The selected blocks are contiguous, so at most two documents per shard are truncated.

Large sources are spread over many shards to avoid skew. Only tables with one row per source or shard
are ranked in a single task.

See :mod:`tripmill.llm.corpus` for how nulls, extra columns and empty tables are handled. Null is treated
as a regular source. Duplicate rows count as separate documents and may be sampled by different amounts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.apportionment import allocate_sainte_lague
from tripmill.llm.corpus import KEY_COLUMNS, Corpus, saved
from tripmill.llm.expressions import BLANK, NOT_BLANK, span, words
from tripmill.scratch import release_materialized

# Maps a source's name and 0-based index (in code point order, nulls last) to its weight.
Weights = Callable[[Column, Column], Column]

_MAX_SHARDS_PER_SOURCE = 2**14


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name, using ``default`` for unlisted sources."""

    def get_weight(source: Column, _: Column) -> Column:
        cases = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return F.coalesce(*cases, F.lit(float(default)))

    return get_weight


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign ``weights`` round-robin to the sources in sorted order."""
    return lambda _, index: F.lit([float(weight) for weight in weights])[
        index % len(weights)
    ]


@dataclass(frozen=True)
class Mixture:
    """Settings for mixing sources.

    The total budget is ``total_ratio`` times the corpus word count, divided among sources by their
    non-negative ``weights``. A source's target is capped at ``max_repeats`` times its size, and the excess
    is redistributed by weight. Each shard has about ``shard_documents`` documents.
    """

    weights: Weights
    total_ratio: float = 1.0
    max_repeats: int = 2
    block_words: int = 32
    shard_documents: int = 256
    seed: int = 0


def plan_mix(
    docs: DataFrame, mixture: Mixture, source_column: str = "source"
) -> DataFrame:
    """Return every document with its sampling plan. The result does not depend on row order.

    Adds the document's ``size`` in words, its source's ``source_size`` and ``target``, ``taken`` (the number
    of words sampled, including repeats) and ``taken_spans`` (one span of word positions per excerpt).
    """
    corpus = Corpus(docs)
    output_columns = {
        name: F.col(name)
        for name in ("size", "source_size", "target", "taken", "taken_spans")
    }
    return corpus.result(
        _build_sampling_plan(corpus, mixture, source_column), **output_columns
    )


def mix_sources(
    docs: DataFrame, mixture: Mixture, source_column: str = "source"
) -> DataFrame:
    """Return the mixed dataset, with the columns of ``docs`` and one row for each time a document is sampled.

    For a partially sampled document, ``text`` is the sampled excerpt. Documents with no words are dropped.
    """
    corpus = Corpus(docs)
    excerpts_df = _build_sampling_plan(corpus, mixture, source_column).select(
        "*", F.inline("taken_spans")
    )
    length = F.col("end") - F.col("begin")
    words_with_whitespace = F.regexp_extract_all(
        "text", F.lit(f"{NOT_BLANK}+{BLANK}*"), 0
    )
    excerpt = F.array_join(
        F.slice(words_with_whitespace, F.col("begin") + 1, length), ""
    )
    return corpus.result(
        excerpts_df,
        text=F.when(length == F.col("size"), F.col("text")).otherwise(excerpt),
    )


def _build_sampling_plan(
    corpus: Corpus, mixture: Mixture, source_column: str
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken`` and ``taken_spans`` to the corpus rows."""
    source_name = corpus.column(source_column).cast("string")
    # Wrap the name in a struct so that a null source is a valid join key and sorts last.
    keyed_df = corpus.rows.withColumn(
        "source",
        F.struct(source_name.isNull().alias("unnamed"), source_name.alias("name")),
    )
    num_shards = F.least(
        F.ceil(F.count("*") / mixture.shard_documents), F.lit(_MAX_SHARDS_PER_SOURCE)
    )
    sharded_df = keyed_df.join(
        saved(keyed_df.groupBy("source").agg(num_shards.alias("shards"))), "source"
    ).withColumns(
        {
            "shard": F.pmod(F.hash(F.lit(mixture.seed), *KEY_COLUMNS), "shards"),
            "size": F.size(words(F.col("text"))).cast("long"),
        }
    )
    shard_sizes_df = saved(
        sharded_df.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    )
    ranges_df = saved(
        _select_blocks(_allocate_shard_quotas(shard_sizes_df, mixture), mixture)
    )
    release_materialized(shard_sizes_df)

    shard_window = Window.partitionBy("source", "shard").orderBy(
        F.xxhash64(F.lit(mixture.seed), *KEY_COLUMNS), *KEY_COLUMNS
    )
    end_offset = F.sum("size").over(
        shard_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets_df = sharded_df.withColumn("offset", end_offset - F.col("size")).join(
        ranges_df, ["source", "shard"]
    )

    def get_pass_span(pass_index: Column) -> Column:
        doc_start = F.col("offset") + pass_index * F.col("shard_size")
        return span(
            *(
                F.least(F.greatest(F.col(bound) - doc_start, F.lit(0)), "size")
                for bound in ("take_from", "take_to")
            )
        )

    pass_spans = F.transform(
        F.sequence(F.lit(0), F.lit(mixture.max_repeats)), get_pass_span
    )
    num_sampled = F.aggregate(
        pass_spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["begin"]
    )
    first_word = F.get(F.filter(pass_spans, lambda s: s["end"] > s["begin"]), 0)[
        "begin"
    ]
    plan_df = offsets_df.withColumns({"taken": num_sampled, "first_word": first_word})
    return plan_df.withColumn(
        "taken_spans",
        _compute_sample_spans(F.col("size"), F.col("taken"), F.col("first_word")),
    )


def _compute_sample_spans(
    size: Column, num_sampled: Column, first_word: Column
) -> Column:
    """Return spans covering ``num_sampled`` words: full copies, then a remainder that wraps around from ``first_word``."""
    remainder_end = first_word + num_sampled % size
    full_spans = F.array_repeat(span(F.lit(0), size), (num_sampled / size).cast("int"))
    remainder_spans = F.array(
        span(first_word, F.least(remainder_end, size)),
        span(F.lit(0), remainder_end - size),
    )
    spans = F.concat(
        full_spans, F.filter(remainder_spans, lambda s: s["end"] > s["begin"])
    )
    return F.when(num_sampled > 0, spans).otherwise(F.array())


def _compute_source_targets(shard_sizes_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and a ``target`` computed by water-filling.

    Sources reach their caps in order of cap divided by weight. Whichever sources are assumed to be
    capped, the remaining words per unit of weight never exceed the true water level, so that level
    is the maximum over all candidates.
    """
    global_window = Window.partitionBy("house")
    sources_df = (
        shard_sizes_df.groupBy("source")
        .agg(F.sum("shard_size").alias("source_size"))
        .withColumn("house", F.lit("mix"))
    )
    weighted_df = sources_df.withColumns(
        {
            "weight": mixture.weights(
                F.col("source.name"),
                F.row_number().over(global_window.orderBy("source")) - 1,
            ),
            "most": F.col("source_size") * float(mixture.max_repeats),
            "total": F.sum("source_size").over(global_window)
            * float(mixture.total_ratio),
        }
    )
    ascending_window = global_window.orderBy(
        F.try_divide("most", "weight").asc_nulls_last(), "source"
    )
    capped_words = F.coalesce(
        F.sum("most").over(ascending_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    descending_window = global_window.orderBy(
        F.try_divide("most", "weight").desc_nulls_first(), F.desc("source")
    )
    remaining_weight = F.sum("weight").over(
        descending_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    levels_df = weighted_df.withColumn(
        "level", F.try_divide(F.col("total") - capped_words, remaining_weight)
    )
    target = F.least(
        "most",
        F.col("weight") * F.coalesce(F.max("level").over(global_window), F.lit(0.0)),
    )
    return levels_df.select("house", "source", "source_size", target.alias("target"))


def _allocate_shard_quotas(shard_sizes_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each shard with the number of ``blocks`` to sample from it."""
    total_blocks = F.round(
        F.sum("target").over(Window.partitionBy("house")) / mixture.block_words
    ).cast("long")
    allocation_columns = {
        "party": F.col("source"),
        "votes": F.col("target"),
        "house_seats": total_blocks,
    }
    source_quotas_df = allocate_sainte_lague(
        _compute_source_targets(shard_sizes_df, mixture).withColumns(allocation_columns)
    )
    shards_df = shard_sizes_df.join(
        source_quotas_df.selectExpr(
            "source", "source_size", "target", "seats AS house_seats"
        ),
        "source",
    )
    allocation_columns = {
        "house": F.col("source"),
        "party": F.col("shard"),
        "votes": F.col("shard_size"),
    }
    return allocate_sainte_lague(
        shards_df.withColumns(allocation_columns)
    ).withColumnRenamed("seats", "blocks")


def _select_blocks(quotas_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the range of word offsets to sample from each shard.

    Offsets past the end of the shard refer to later passes. The last block is truncated at the ``max_repeats`` cap.
    """
    num_blocks = F.greatest(F.ceil(F.col("shard_size") / mixture.block_words), F.lit(1))
    start = (
        F.pmod(F.xxhash64(F.lit(mixture.seed), "source", "shard"), num_blocks)
        * mixture.block_words
    )
    length = F.least(
        F.col("blocks") * mixture.block_words, F.col("shard_size") * mixture.max_repeats
    )
    bounds = start.alias("take_from"), (start + length).alias("take_to")
    return quotas_df.select(
        "source", "shard", "shard_size", "source_size", "target", *bounds
    )
