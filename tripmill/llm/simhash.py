"""Near-duplicate document detection using SimHash fingerprints and bit-sliced comparison.

Identical fingerprints are deduplicated first. The 64 bits are split into ``max_distance + 2`` bands.
Fingerprints within ``max_distance`` match on at least two bands, so each pair of bands is used as a
bucket key (Manku, Jain and Das Sarma, WWW 2007). A task stores its buckets as 64 bit planes, where one
word holds the same bit of 64 fingerprints, and compares a fingerprint with a block of 64 at a time.

Each task emits a spanning forest of its matches instead of all pairs. Oversized buckets are split into
shards, and each pair of shards forms a tile that can be processed independently, so no match is missed.

See :mod:`tripmill.llm.corpus` for how nulls, duplicate rows, extra columns and empty tables are handled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.arrays import (
    unpack_bits,
    expand_ranges,
    mark_run_starts,
    slice_by_weight,
    rebatch_by_group,
)
from tripmill.llm.corpus import KEY_COLUMNS, Corpus, shuffle_hash_join, saved
from tripmill.llm.expressions import index_range
from tripmill.operators.components import connected_components
from tripmill.scratch import scratch_scope

BITS = 64

_HASH_SEED = 42
_ALL_LANES_MASK = np.uint64(2**BITS - 1)
_PLANES_BETWEEN_CHECKS = 8
_ROWS_PER_BATCH = 2**15
_BLOCKS_PER_BATCH = 2**14


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a non-null text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes (seed 42) of the text's shingles.
    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A shorter
    text is a single shingle, and a text with no words has fingerprint 0.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(content.as_py(), shingle_words) for content in texts], pa.int64()
        )

    return F.arrow_udf(simhash_batch, "long")(text.cast("binary"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    keep_text: bool = True,
) -> DataFrame:
    """Add a ``fingerprint`` (16 hex digits) and a ``component_id`` to each document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. The id of a
    connected component is its smallest ``doc_id``, or null if none of its documents has an id.
    Set ``keep_text=False`` to omit the text and avoid the cost of writing it.
    """
    corpus = Corpus(docs)
    grouped = _with_group_representative(corpus, shingle_words, max_distance, keep_text)
    return corpus.result(
        grouped,
        fingerprint=F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")),
        component_id=F.coalesce("least_id", corpus.column("doc_id").cast("long")),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the first document in each :func:`group_near_duplicates` group, and only its first row if duplicated."""
    corpus = Corpus(docs)
    grouped = _with_group_representative(
        corpus, shingle_words, max_distance, keep_text=True
    )
    return corpus.result(grouped.filter("first IS NULL OR first.row_id = row_id"))


def _with_group_representative(
    corpus: Corpus, shingle_words: int, max_distance: int, keep_text: bool
) -> DataFrame:
    """Add ``fingerprint``, ``row_id``, and the group's ``first`` and ``least_id`` (null for single-row groups)."""
    added_cols = {
        "fingerprint": fingerprint(F.col("text"), shingle_words),
        "row_id": F.monotonically_increasing_id(),
    }
    rows = corpus.save(corpus.rows.withColumns(added_cols), keep_text)
    id_cols = {
        "first": F.struct(*KEY_COLUMNS, "row_id"),
        "least_id": corpus.column("doc_id").cast("long"),
    }
    min_aggs = [F.min(name).alias(name) for name in id_cols]
    with scratch_scope() as scope:
        fingerprints = saved(
            rows.withColumns(id_cols)
            .groupBy("fingerprint")
            .agg(*min_aggs, F.count("*").alias("rows"))
        )
        components = connected_components(link_fingerprints(fingerprints, max_distance))
        members = (
            fingerprints.join(
                components.withColumnRenamed("node", "fingerprint"),
                "fingerprint",
                "left",
            )
            .filter("rows > 1 OR component IS NOT NULL")
            .withColumn("component", F.coalesce("component", "fingerprint"))
        )
        groups = saved(members.groupBy("component").agg(*min_aggs))
        labels = scope.keep(
            saved(members.select("fingerprint", "component").join(groups, "component"))
        )
    return shuffle_hash_join(rows, labels, "fingerprint", "left")


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, shard_size: int = 2048
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges produce the same connected components as the full set of pairs within ``max_distance``.
    ``shard_size`` bounds the work per task and does not affect connectivity.
    """
    if not 0 <= max_distance <= BITS - 2:
        raise ValueError(f"max_distance must be between 0 and {BITS - 2}")
    bounds = np.linspace(0, BITS, max_distance + 3).astype(int).tolist()
    bands = [2**end - 2**begin for begin, end in pairwise(bounds)]
    masks = (
        np.array(
            [first | second for first, second in combinations(bands, 2)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )
    bucket_keys = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        )
    )
    bucketed = distinct_fingerprints.select(
        "fingerprint", F.explode(bucket_keys).alias("bucket")
    )

    oversized = bucketed.groupBy("bucket").count().filter(F.col("count") > shard_size)
    shard_counts = saved(
        oversized.select(
            "bucket", F.ceil(F.col("count") / shard_size).cast("int").alias("hands")
        )
    )
    with_shard_counts = bucketed.join(shard_counts, "bucket", "left").fillna(
        1, ["hands"]
    )
    shard_pair = F.pmod(F.hash("fingerprint"), "hands"), F.col("other_hand")
    tiles = with_shard_counts.withColumn(
        "other_hand", F.explode(index_range(F.col("hands")))
    ).select(
        F.xxhash64("bucket", F.least(*shard_pair), F.greatest(*shard_pair)).alias(
            "tile"
        ),
        "fingerprint",
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(
        partial(_find_spanning_edges, radius=max_distance), "a LONG, b LONG"
    )


class BitPlanes:
    """Bit-sliced fingerprints: ``planes[bit, block]`` holds that bit of 64 fingerprints, one per lane."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        padded = np.pad(fingerprints, (0, -len(fingerprints) % BITS))
        self.planes = np.packbits(
            np.ascontiguousarray(unpack_bits(padded).T), axis=1, bitorder="little"
        ).view("<u8")

    def within(
        self, probes: np.ndarray, blocks: np.ndarray, lanes: np.ndarray, radius: int
    ) -> np.ndarray:
        """For each probe, return a bitmask of the given ``lanes`` in its block within Hamming distance ``radius``.

        All 64 distances are accumulated in parallel in bit-sliced counters, with one word per binary digit.
        The counters are initialized to overflow at ``radius + 1``. An overflow deactivates the lane, and
        blocks with no active lanes are pruned.
        """
        counter_bits = radius.bit_length()
        bias = 2**counter_bits - 1 - radius
        counters = [
            np.full(len(probes), _ALL_LANES_MASK if bias >> i & 1 else 0, np.uint64)
            for i in range(counter_bits)
        ]
        result, active = np.zeros(len(probes), np.uint64), np.arange(len(probes))
        # Fingerprints in a bucket match on runs of adjacent bits, so a strided scan finds differences sooner.
        for offset in range(BITS // _PLANES_BETWEEN_CHECKS):
            for bit in range(offset, BITS, BITS // _PLANES_BETWEEN_CHECKS):
                carry = self.planes[bit][blocks] ^ (
                    (probes >> np.uint64(bit) & np.uint64(1)) * _ALL_LANES_MASK
                )
                for i, digit in enumerate(counters):
                    counters[i], carry = digit ^ carry, digit & carry
                lanes = lanes & ~carry
            nonzero = np.flatnonzero(lanes)
            active, probes, blocks, lanes, *counters = (
                x[nonzero] for x in (active, probes, blocks, lanes, *counters)
            )
        result[active] = lanes
        return result


def _find_spanning_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "tile", _ROWS_PER_BATCH):
        tile_ids = np.cumsum(mark_run_starts(batch["tile"].to_numpy())) - 1
        sizes = np.bincount(tile_ids)
        fingerprints = batch["fingerprint"].to_numpy()[sizes[tile_ids] > 1]
        sizes = sizes[sizes > 1]
        values, nodes = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(values))
        for left, right in _find_similar_pairs(
            fingerprints.view(np.uint64), np.repeat(np.cumsum(sizes), sizes), radius
        ):
            roots = _union_components(roots, nodes[left], nodes[right])
        has_parent = values != values[roots]
        yield pa.record_batch({"a": values[roots][has_parent], "b": values[has_parent]})


def _find_similar_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs with ``i < j < ends[i]`` and Hamming distance at most ``radius``, in bounded batches."""
    planes = BitPlanes(fingerprints)
    rows = np.arange(len(fingerprints))
    first_blocks = (rows + 1) // BITS
    counts = np.where(rows + 1 < ends, (ends - 1) // BITS - first_blocks + 1, 0)
    for chunk in slice_by_weight(counts, _BLOCKS_PER_BATCH):
        probes = np.repeat(rows[chunk], counts[chunk])
        blocks = expand_ranges(first_blocks[chunk], counts[chunk])
        skipped_low = np.maximum(probes + 1 - BITS * blocks, 0).astype(np.uint64)
        skipped_high = np.maximum(BITS * (blocks + 1) - ends[probes], 0).astype(
            np.uint64
        )
        lanes = (_ALL_LANES_MASK << skipped_low) & (_ALL_LANES_MASK >> skipped_high)
        match_masks = planes.within(fingerprints[probes], blocks, lanes, radius)
        hits = np.flatnonzero(match_masks)
        hit_indices, lane_indices = np.nonzero(unpack_bits(match_masks[hits]))
        yield probes[hits[hit_indices]], BITS * blocks[hits[hit_indices]] + lane_indices


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given node pairs and return each node's root, the smallest node in its component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of one text. On bytes, ``lower`` and ``split`` handle only ASCII letters and whitespace."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _ROWS_PER_BATCH):
        bit_counts += unpack_bits(hashes[start : start + _ROWS_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return (
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8").item()
    )
