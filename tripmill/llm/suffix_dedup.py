"""Exact substring deduplication of long byte sequences using longest-previous-factor (LPF) arrays.

A single suffix array over the corpus would shuffle eight times the corpus size. Instead, suffixes are
partitioned so that all potential matches land in the same small suffix array:

1. A *window* is ``min_bytes`` bytes of a text, and its *anchor* (minimizer) is the minimum hash of its
   shorter, fixed-length substrings. Equal windows have equal anchors. Up to ``min_bytes`` consecutive
   windows with the same anchor form a *segment*.
2. A segment whose anchor occurs only once contains no duplicates. Only the other segments are extracted
   and shuffled, and identical ones are deduplicated before the shuffle.
3. Each task concatenates the segments of a group of anchors in corpus order and sorts their suffixes. A
   window duplicates an earlier one if its longest previous factor is at least ``min_bytes``.
4. Segments of a skewed anchor, which has too much data for one array, are processed recursively with
   anchors from longer substrings. At the last level, the anchor is the hash of the whole window.

Hashes are only used for partitioning; all matches are found by comparing bytes.
See :mod:`tripmill.llm.corpus` for how nulls, extra columns and empty tables are handled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.arrays import (
    doubling_steps,
    expand_ranges,
    flatten_binary_array,
    compute_rolling_hashes,
    mark_run_starts,
    rebatch_by_bytes,
    rebatch_by_group,
)
from tripmill.llm.corpus import KEY_COLUMNS, Corpus, shuffle_hash_join, saved
from tripmill.llm.expressions import (
    index_range,
    count_covered_positions,
    find_gaps,
    concat_bytes,
    let,
    merge_spans,
    span,
    normalize_nested_spans,
)
from tripmill.llm.suffix_array import longest_previous_factors
from tripmill.scratch import release_materialized, scratch_scope

_POSITION_COLUMNS = [*KEY_COLUMNS, "start"]
_SPANS_SCHEMA = "doc LONG, version LONG, begin LONG, end LONG"
_SEGMENTS_SCHEMA = "doc LONG, version LONG, start LONG, offset LONG, length LONG, anchor LONG, occurrences LONG"

# Long texts are split into overlapping chunks of this many windows.
_WINDOWS_PER_CHUNK = 2**16
_BATCH_BYTES = 2**16
_SEGMENTS_PER_ARRAY = 256


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    crowded_bytes: int = 2**20,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also occurs earlier in the corpus.

    With ``keep_first=False`` the other occurrence may be anywhere, so first occurrences are removed too, as are
    the texts of duplicate rows. Matches may overlap, never cross documents, and are computed on the original
    input. ``crowded_bytes`` limits the bytes one anchor adds to a suffix array and does not affect the result.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal runs of byte positions) and
    ``kept_bytes``. ``text`` is replaced by the remaining bytes, with U+FFFD where a removal splits a character.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    corpus = Corpus(docs)
    content = F.col("text").cast("binary")
    search = _SearchLevel(
        min_bytes, max(2 * min_bytes // 3, 1), keep_first, crowded_bytes
    )
    with scratch_scope() as scope:
        spans = _find_duplicate_spans(
            corpus.rows.select(
                *KEY_COLUMNS, F.inline(_split_into_chunks(content, min_bytes))
            ),
            search,
        )
        # A match may be nested in a segment that is removed entirely as an exact duplicate.
        merged_spans = merge_spans(
            normalize_nested_spans(F.collect_set(span(F.col("begin"), F.col("end"))))
        )
        spans_by_doc = scope.keep(
            saved(spans.groupBy(*KEY_COLUMNS).agg(merged_spans.alias("removed")))
        )

    removed_spans = F.coalesce("removed", F.array())
    deduped = corpus.with_findings(spans_by_doc).withColumn(
        "kept", _remove_runs(content, removed_spans)
    )
    return corpus.result(
        deduped,
        text=F.make_valid_utf8(F.col("kept").cast("string")),
        n_bytes=F.octet_length("text").cast("long"),
        n_removed=count_covered_positions(removed_spans),
        removed_spans=removed_spans,
        kept_bytes=F.col("kept"),
    )


@dataclass(frozen=True)
class _SearchLevel:
    """One level of the recursive search, where each window selects its anchor from ``choices`` substrings."""

    window: int
    choices: int
    keep_first: bool
    crowded_bytes: int

    def segments(self, chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each segment's location in its chunk, its anchor, and the number of distinct anchor positions."""
        for batch in rebatch_by_bytes(chunks, "content", _BATCH_BYTES):
            data, offsets = flatten_binary_array(batch["content"])
            hashes = compute_rolling_hashes(data, self.window - self.choices + 1)
            rows, starts = self._windows(offsets)
            anchor_positions = _sliding_argmin(hashes, self.choices)[starts]
            segment_starts = _split_long_runs(
                mark_run_starts(rows, hashes[anchor_positions]), self.window
            )
            columns = {
                name: batch[name].take(rows[segment_starts])
                for name in _POSITION_COLUMNS
            }
            columns["offset"] = starts[segment_starts] - offsets[rows[segment_starts]]
            columns["length"] = (
                np.diff(segment_starts, append=len(starts)) + self.window - 1
            )
            columns["anchor"] = hashes[anchor_positions[segment_starts]].view(np.int64)
            columns["occurrences"] = np.add.reduceat(
                mark_run_starts(anchor_positions), segment_starts, dtype=np.int64
            )
            yield pa.record_batch(columns)

    def matches(self, segments: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the duplicate spans among distinct segments. The input must be sorted by anchor."""
        for batch in rebatch_by_group(segments, "anchor", _SEGMENTS_PER_ARRAY):
            ordered = batch.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
            data, offsets = flatten_binary_array(ordered["content"])
            rows, starts = self._windows(offsets)
            match_lengths, match_positions = longest_previous_factors(
                data, starts, self.window
            )
            is_duplicate = match_lengths == self.window
            if not self.keep_first:
                is_duplicate[match_positions[is_duplicate]] = True
            rows, starts = rows[is_duplicate[starts]], starts[is_duplicate[starts]]
            run_starts = np.flatnonzero(
                mark_run_starts(rows, starts - np.arange(len(starts)))
            )
            rows = rows[run_starts]
            begins = (
                ordered["start"].to_numpy()[rows] + starts[run_starts] - offsets[rows]
            )
            ends = begins + np.diff(run_starts, append=len(starts)) + self.window - 1
            yield pa.record_batch(
                {name: ordered[name].take(rows) for name in KEY_COLUMNS}
                | {"begin": begins, "end": ends}
            )

    def _windows(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and start offset of every window that fits within a single row."""
        counts = np.diff(offsets) - self.window + 1
        return np.repeat(np.arange(len(counts)), counts), expand_ranges(
            offsets[:-1], counts
        )


def _find_duplicate_spans(chunks: DataFrame, search: _SearchLevel) -> DataFrame:
    """Return the spans to remove from ``chunks``, whose rows hold a document position and ``content``."""
    candidates = _find_candidate_segments(chunks, search)
    distinct_segments = saved(
        candidates.groupBy("anchor", "content")
        .agg(
            F.min(F.struct(*_POSITION_COLUMNS)).alias("first"),
            F.count("*").alias("copies"),
        )
        .select(
            "first.*",
            "anchor",
            "content",
            "copies",
            F.length("content").alias("length"),
        )
    )
    originals = (
        distinct_segments
        if search.keep_first
        else distinct_segments.filter("copies = 1")
    )
    exact_duplicates = candidates.join(
        originals, _POSITION_COLUMNS, "left_anti"
    ).selectExpr(*KEY_COLUMNS, "start AS begin", "start + length AS end")

    bytes_per_anchor = distinct_segments.groupBy("anchor").agg(
        F.sum("length").alias("bytes")
    )
    skewed_anchors = saved(
        bytes_per_anchor.filter(
            (F.col("bytes") > search.crowded_bytes) & F.lit(search.choices > 1)
        ).select("anchor")
    )
    spans = exact_duplicates.unionByName(
        distinct_segments.join(skewed_anchors, "anchor", "left_anti")
        .select(*_POSITION_COLUMNS, "anchor", "content")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search.matches, _SPANS_SCHEMA)
    )
    if skewed_anchors.isEmpty():
        return spans
    skewed_segments = distinct_segments.join(
        skewed_anchors, "anchor", "left_semi"
    ).select(*_POSITION_COLUMNS, "content")
    return spans.unionByName(
        _find_duplicate_spans(
            skewed_segments, replace(search, choices=max(search.choices // 8, 1))
        )
    )


def _find_candidate_segments(chunks: DataFrame, search: _SearchLevel) -> DataFrame:
    segments = saved(chunks.mapInArrow(search.segments, _SEGMENTS_SCHEMA))
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences")
    )
    repeated_anchors = saved(anchor_counts.filter("occurrences > 1").select("anchor"))
    segments_by_chunk = saved(
        shuffle_hash_join(segments, repeated_anchors, "anchor")
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.collect_set(F.struct("offset", "length", "anchor")).alias("wanted"))
    )
    release_materialized(segments, repeated_anchors)

    def extract_segments(chunk: Column) -> Column:
        return F.transform(
            "wanted",
            lambda segment: segment.withField(
                "content", chunk.substr(segment["offset"] + 1, segment["length"])
            ),
        )

    extracted = shuffle_hash_join(chunks, segments_by_chunk, _POSITION_COLUMNS).select(
        *_POSITION_COLUMNS, F.inline(let(F.col("content"), extract_segments))
    )
    candidates = saved(
        extracted.selectExpr(
            *KEY_COLUMNS, "start + offset AS start", "length", "anchor", "content"
        )
    )
    release_materialized(segments_by_chunk)
    return candidates


def _split_into_chunks(content: Column, window_size: int) -> Column:
    """Split ``content`` into overlapping chunks so that every window is contained in exactly one."""

    def build_chunks(data: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            chunk = data.substr(start + 1, F.lit(_WINDOWS_PER_CHUNK + window_size - 1))
            return F.struct(start.cast("long").alias("start"), chunk.alias("content"))

        return F.transform(
            index_range(F.length(data) - window_size + 1, _WINDOWS_PER_CHUNK),
            build_chunk,
        )

    return let(content, build_chunks)


def _remove_runs(content: Column, spans: Column) -> Column:
    def extract_gaps(data: Column) -> Column:
        return F.transform(
            find_gaps(spans, F.length(data)),
            lambda gap: data.substr(gap["begin"] + 1, gap["end"] - gap["begin"]),
        )

    return concat_bytes(let(content, extract_gaps))


def _split_long_runs(is_start: np.ndarray, max_length: int) -> np.ndarray:
    """Return the run start indices after splitting runs longer than ``max_length``."""
    starts = np.flatnonzero(is_start)
    split_counts = -(-np.diff(starts, append=len(is_start)) // max_length)
    return np.repeat(starts, split_counts) + max_length * expand_ranges(
        np.zeros_like(split_counts), split_counts
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing their upper 32 bits."""
    index_mask = np.uint64(2**32 - 1)
    keys = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    for step in doubling_steps(width):
        keys = np.minimum(keys[:-step], keys[step:])
    return (keys & index_mask).view(np.int64)
