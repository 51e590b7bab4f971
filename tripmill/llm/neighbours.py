"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Each vector is assigned a learned binary code. Rows are hash-partitioned into shards of bounded size.
The hash includes the ID, so duplicate vectors do not cause skew. Every block of queries is run against
every shard, where each query retrieves all codes within a Hamming radius and reranks the candidates by
their full vectors. The radius grows until it is likely to include any row better than the current ``k``-th.

Input rows have an integer ``vec_id`` and an array ``embedding``; other columns are ignored. A row is
dropped if its ID is null, or if its vector is null, is all zeros, has a null or non-finite component, or
differs from the most common length. Rows are deduplicated, and queries with the same ID share a ranking.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.binary_codes import QuantizationModel, MultiIndex
from tripmill.llm.corpus import saved
from tripmill.scratch import release_materialized

_MATCHES_SCHEMA = "query_id LONG, vec_id LONG, score DOUBLE"
_MAX_TASKS = 2**17


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and sharding a vector index.

    ``bits`` is the code length and must be a multiple of 64. Codes are trained on at most ``sample_rows``
    vectors. Each shard and each query block holds about ``shard_values`` vector components.
    """

    bits: int = 128
    sample_rows: int = 10_000
    shard_values: int = 2**22
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bits < 64 or self.bits % 64:
            raise ValueError("bits must be a positive multiple of 64")


@dataclass(frozen=True)
class VectorIndex:
    """An index of ``size`` valid vectors and their quantization model. ``rows`` has ``vec_id``, ``vector`` and ``code``."""

    rows: DataFrame
    size: int
    model: QuantizationModel
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> VectorIndex:
        """Fit the quantization model on a sample and encode every valid vector."""
        valid_df = saved(_filter_valid_vectors(vectors))
        length_counts_df = valid_df.groupBy(F.size("vector").alias("length")).count()
        dimension, size = length_counts_df.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        filtered_df = valid_df.filter(F.size("vector") == dimension)

        sample_key = F.pmod(
            F.xxhash64(F.lit(settings.seed), "vec_id", "vector"), F.lit(max(size, 1))
        )
        sample_df = (
            filtered_df.filter(sample_key < settings.sample_rows)
            .orderBy(sample_key, "vec_id")
            .limit(settings.sample_rows)
        )
        model = QuantizationModel.fit(
            _to_matrix(sample_df.toArrow()["vector"], dimension),
            settings.bits,
            settings.seed,
        )
        encoded_df = saved(
            filtered_df.withColumn(
                "code", F.arrow_udf(_make_encoder(model), "array<long>")("vector")
            )
        )
        release_materialized(valid_df)
        return cls(encoded_df, size, model, settings)

    def search(self, queries: DataFrame, k: int, margin: float = 1.5) -> DataFrame:
        """Return each query's ``k`` approximate nearest neighbours (all rows if fewer), excluding its own ID.

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score`` (the double-precision inner
        product). Ties are broken by the smaller ID. The search radius extends ``margin`` standard deviations
        beyond the expected Hamming distance of a row that scores as well as the ``k``-th result. A larger
        margin improves recall but is slower.
        """
        return self._nearest(
            queries, k, partial(_find_approximate_matches, self.model, margin)
        )

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Run a brute-force search, as ground truth for measuring the :func:`recall` of :meth:`search`."""
        return self._nearest(queries, k, _find_exact_matches)

    def _nearest(self, queries: DataFrame, k: int, find_matches: Callable) -> DataFrame:
        dimension = len(self.model.centre)
        valid_queries_df = saved(
            _filter_valid_vectors(queries)
            .filter(F.size("vector") == dimension)
            .toDF("query_id", "query")
        )
        rows_per_task = max(self.settings.shard_values // dimension, 1)
        num_shards = max(math.ceil(self.size / rows_per_task), 1)
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(
            math.ceil(valid_queries_df.count() / rows_per_task),
            math.ceil(2 * parallelism / num_shards),
        )

        def partition_and_replicate(
            rows: DataFrame, hash_axis: tuple[str, int], replica_axis: tuple[str, int]
        ) -> DataFrame:
            assigned_df = rows.withColumn(
                hash_axis[0], F.pmod(F.hash(*rows.columns), F.lit(hash_axis[1]))
            )
            replicated_df = assigned_df.withColumn(
                replica_axis[0],
                F.explode(F.sequence(F.lit(0), F.lit(replica_axis[1] - 1))),
            )
            # This stage is compute-heavy for its data size, so set the partition count to prevent AQE coalescing.
            return replicated_df.repartition(
                min(num_shards * num_blocks, _MAX_TASKS), "shard", "block"
            ).groupBy("shard", "block")

        shard_axis = ("shard", num_shards)
        block_axis = ("block", num_blocks)
        cogrouped = partition_and_replicate(self.rows, shard_axis, block_axis).cogroup(
            partition_and_replicate(valid_queries_df, block_axis, shard_axis)
        )
        matches_df = cogrouped.applyInArrow(
            lambda rows, query_block: _search_shard(
                rows, query_block, dimension, k, find_matches
            ),
            _MATCHES_SCHEMA,
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return matches_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)


def recall(approximate_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of neighbours in ``exact_df`` found in ``approximate_df``, or 1 if ``exact_df`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact_df.join(
        approximate_df.select(*join_keys, F.lit(1).alias("hit")).distinct(),
        join_keys,
        "left",
    )
    return joined_df.selectExpr(
        "coalesce(try_divide(count(hit), count(*)), 1D)"
    ).first()[0]


class _Shard:
    """One shard of the index, loaded into NumPy arrays within a task."""

    def __init__(self, rows: pa.Table, dimension: int) -> None:
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _to_matrix(rows["vector"], dimension)
        self.codes = _to_matrix(rows["code"], len(rows["code"][0])).view(np.uint64)

    def rerank(
        self, rows: np.ndarray, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` of ``rows`` and their scores.

        Avoids matrix multiplication, which can give identical rows slightly different scores.
        """
        rows = rows[self.ids[rows] != query_id]
        scores = (self.vectors[rows] * query).sum(axis=1)
        top_k = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[top_k], scores[top_k]


def _search_shard(
    rows: pa.Table, queries: pa.Table, dimension: int, k: int, find_matches: Callable
) -> pa.Table:
    if rows.num_rows == 0 or queries.num_rows == 0:
        return pa.table(
            {
                "query_id": np.zeros(0, np.int64),
                "vec_id": np.zeros(0, np.int64),
                "score": np.zeros(0),
            }
        )
    shard = _Shard(rows, dimension)
    query_ids = queries["query_id"].to_numpy()
    top_rows, scores = zip(
        *find_matches(shard, query_ids, _to_matrix(queries["query"], dimension), k)
    )
    match_query_ids = np.repeat(query_ids, list(map(len, top_rows)))
    return pa.table(
        {
            "query_id": match_query_ids,
            "vec_id": shard.ids[np.concatenate(top_rows)],
            "score": np.concatenate(scores),
        }
    )


def _find_exact_matches(
    shard: _Shard, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[tuple]:
    return (
        shard.rerank(np.arange(len(shard.ids)), *query, k)
        for query in zip(query_ids, queries)
    )


def _find_approximate_matches(
    model: QuantizationModel,
    margin: float,
    shard: _Shard,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> Iterator[tuple]:
    """Yield each query's top ``k`` rows and scores by searching an expanding Hamming radius.

    Indexed vectors are centred before encoding and queries are not, which shifts all of a query's
    scores by the same constant.
    """
    index = MultiIndex(shard.codes)
    bits = model.rotation.shape[1]
    centred_norms = np.linalg.norm(shard.vectors - model.centre, axis=1).clip(
        np.finfo(np.float32).tiny
    )
    norm_bounds = np.array([centred_norms.min(), centred_norms.max()])

    def compute_search_radius(score: float, query: np.ndarray) -> int:
        min_cosine = (
            (score - query @ model.centre) / np.linalg.norm(query) / norm_bounds
        ).min()
        mismatch_prob = np.arccos(min_cosine.clip(-1, 1)) / np.pi
        return math.ceil(
            bits * mismatch_prob
            + margin * math.sqrt(bits * mismatch_prob * (1 - mismatch_prob))
        )

    for query_id, query, code in zip(query_ids, queries, model.encode(queries)):
        top_rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        max_radius = bits
        for radius, candidates in enumerate(index.rings(code)):
            if len(candidates):
                top_rows, scores = shard.rerank(
                    np.concatenate([top_rows, candidates]), query_id, query, k
                )
                max_radius = (
                    compute_search_radius(scores[-1], query)
                    if len(top_rows) == k
                    else bits
                )
            if radius >= max_radius:
                break
        yield top_rows, scores


def _make_encoder(model: QuantizationModel) -> Callable[[pa.Array], pa.Array]:
    def encode(vectors: pa.Array) -> pa.Array:
        codes = model.encode(
            _to_matrix(vectors, len(model.centre)) - model.centre
        ).view(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(0, codes.size + 1, codes.shape[1], np.int32), codes.ravel()
        )

    return encode


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    return typed_df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    ).distinct()


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(-1, width)
