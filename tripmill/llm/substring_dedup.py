"""Word-level substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period such that every residue is the difference of
two members. For any two positions, there is therefore a common offset, smaller than the period, that
moves both to covered positions. It is enough to hash only the *anchors*, shorter word sequences that
start at covered positions: two identical windows always share an anchor at the same offset, regardless
of alignment. For 20-word windows, this samples 4 of every 13 positions.

Duplicate anchors are expanded to all the windows that contain them, and only those windows are
compared, using 128-bit hashes. Both steps are aggregations, so even a passage that appears in a third
of all documents is reduced by partial aggregation before the shuffle.

See :mod:`tripmill.llm.corpus` for how nulls, duplicate rows, extra columns and empty tables are handled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.arrays import (
    unpack_bits,
    expand_ranges,
    compute_rolling_hashes,
    rebatch_by_bytes,
    split_words,
)
from tripmill.llm.corpus import KEY_COLUMNS, Corpus, shuffle_hash_join, saved
from tripmill.llm.expressions import count_covered_positions, merge_spans, span
from tripmill.scratch import release_materialized, scratch_scope

# Perfect difference sets, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Shorter anchors would often repeat by chance.
_MIN_ANCHOR_WORDS = 8
# Maximum consecutive windows per candidate range, so that a 64-bit mask has one bit per window.
_CANDIDATE_RANGE_SIZE = 64
_BATCH_BYTES = 2**22

_ANCHORS_SCHEMA = "doc LONG, version LONG, position LONG, anchor LONG"
_WINDOWS_SCHEMA = "hash_a LONG, hash_b LONG, place LONG"
_REMOVAL_RESULT_SCHEMA = (
    "STRUCT<kept: BINARY, n_words: LONG, removed: ARRAY<STRUCT<begin: INT, end: INT>>>"
)


def remove_repeated_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    An earlier occurrence starts in an earlier document, or earlier in the same one. Windows may overlap,
    never cross documents, and are matched against the original input. Adds ``n_words``, ``n_removed`` and
    ``removed_spans`` (maximal ranges of word positions). Words are removed from ``text`` along with their
    trailing whitespace; all other whitespace is preserved.
    """
    if window < 1:
        raise ValueError("window must be positive")
    corpus = Corpus(docs)
    cover = _DifferenceCover(window)
    texts = corpus.rows.select(*KEY_COLUMNS, "text")
    with scratch_scope() as scope:
        candidate_ranges = _find_candidate_ranges(texts, cover)
        duplicates = scope.keep(
            saved(_find_duplicate_windows(texts, candidate_ranges, cover))
        )

    removal_result = F.arrow_udf(cover.cut, _REMOVAL_RESULT_SCHEMA)(
        F.col("text").cast("binary"), "later"
    )
    return corpus.result(
        corpus.with_findings(duplicates).withColumn("cut", removal_result),
        text=F.col("cut.kept").cast("string"),
        n_words=F.col("cut.n_words"),
        n_removed=count_covered_positions(F.col("cut.removed")),
        removed_spans=F.col("cut.removed"),
    )


@dataclass(frozen=True)
class _DifferenceCover:
    """The sparsest difference cover for windows of ``window`` words, and the executor-side operations that use it."""

    window: int

    @property
    def period(self) -> int:
        return max(
            period
            for period in DIFFERENCE_COVERS
            if period <= max(self.window - _MIN_ANCHOR_WORDS + 1, 1)
        )

    def anchors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the position and hash of each anchor, skipping texts shorter than one window."""
        anchor_length = self.window - self.period + 1
        is_covered = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            (hashes, _), offsets = _hash_words(batch["text"])
            counts = np.where(
                np.diff(offsets) >= self.window, np.diff(offsets) - anchor_length + 1, 0
            )
            rows, positions = np.repeat(np.arange(len(counts)), counts), expand_ranges(
                np.zeros_like(counts), counts
            )
            covered_indices = np.flatnonzero(is_covered[positions % self.period])
            rows, positions = rows[covered_indices], positions[covered_indices]
            anchors = compute_rolling_hashes(hashes, anchor_length)[
                offsets[rows] + positions
            ].view(np.int64)
            keys = {name: batch[name].take(rows) for name in KEY_COLUMNS}
            yield pa.record_batch(keys | {"position": positions, "anchor": anchors})

    def windows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield two hashes and a corpus-order sort key (``place``) for each window in the ``stretches`` column."""
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            hash_halves, offsets = _hash_words(batch["text"])
            rows = np.repeat(
                np.arange(len(batch)), pc.list_value_length(batch["stretches"])
            )
            range_ids, begins, ends = (
                field.to_numpy() for field in batch["stretches"].flatten().flatten()
            )
            counts = np.maximum(
                np.minimum(ends, np.diff(offsets)[rows] - self.window + 1) - begins, 0
            )
            starts = expand_ranges(offsets[rows] + begins, counts)
            a, b = (
                compute_rolling_hashes(half, self.window)[starts].view(np.int64)
                for half in hash_halves
            )
            yield pa.record_batch(
                {
                    "hash_a": a,
                    "hash_b": b,
                    "place": expand_ranges(range_ids * _CANDIDATE_RANGE_SIZE, counts),
                }
            )

    def cut(self, texts: pa.Array, duplicates: pa.Array) -> pa.Array:
        """Remove the words covered by each text's duplicate windows."""
        spans_type = pa.list_(pa.struct({"begin": pa.int32(), "end": pa.int32()}))
        results = [
            self._cut_text(text.as_py(), ranges.as_py())
            for text, ranges in zip(texts, duplicates)
        ]
        return pa.array(
            results,
            pa.struct(
                {"kept": pa.binary(), "n_words": pa.int64(), "removed": spans_type}
            ),
        )

    def _cut_text(
        self, text: bytes, ranges: list[dict] | None
    ) -> tuple[bytes, int, list[tuple[int, int]]]:
        data = np.frombuffer(b" " + text, np.uint8)
        is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        word_offsets = np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])
        if not ranges:
            return text, len(word_offsets), []
        begins, masks = (
            np.array([window_range[name] for window_range in ranges])
            for name in ("begin", "mask")
        )
        range_indices, bit_indices = np.nonzero(unpack_bits(masks))
        starts = np.sort(begins[range_indices] + bit_indices)
        starts = starts[starts <= len(word_offsets) - self.window]
        gaps = np.diff(starts) > self.window
        spans = np.stack(
            [
                np.r_[starts[:1], starts[1:][gaps]],
                np.r_[starts[:-1][gaps], starts[-1:]] + self.window,
            ],
            1,
        )
        boundaries = [0, *np.append(word_offsets, len(text))[spans.ravel()], len(text)]
        cleaned_text = b"".join(
            text[begin:end] for begin, end in zip(boundaries[::2], boundaries[1::2])
        )
        return cleaned_text, len(word_offsets), list(map(tuple, spans.tolist()))


def _find_candidate_ranges(texts: DataFrame, cover: _DifferenceCover) -> DataFrame:
    """Return the ranges (``begin`` to ``end``) of start positions of windows that contain a duplicate anchor.

    The last windows may extend past the end of the text. Range ids (``stretch``) are assigned in corpus
    order, so the first occurrence of a window can be found with an integer minimum.
    """
    anchors = saved(texts.mapInArrow(cover.anchors, _ANCHORS_SCHEMA))
    dup_anchors = saved(
        anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
    )

    def expand_anchor(position: Column) -> Column:
        return span(F.greatest(position - cover.period + 1, F.lit(0)), position + 1)

    def split_run(run: Column) -> Column:
        begins = F.sequence(run["begin"], run["end"] - 1, F.lit(_CANDIDATE_RANGE_SIZE))
        return F.transform(
            begins,
            lambda begin: span(
                begin, F.least(begin + _CANDIDATE_RANGE_SIZE, run["end"])
            ),
        )

    runs = merge_spans(F.transform(F.collect_set("position"), expand_anchor))
    doc_runs = saved(
        shuffle_hash_join(anchors, dup_anchors, "anchor")
        .groupBy(*KEY_COLUMNS)
        .agg(runs.alias("runs"))
    )
    release_materialized(anchors, dup_anchors)
    sorted_runs = doc_runs.repartitionByRange(*KEY_COLUMNS).sortWithinPartitions(
        *KEY_COLUMNS
    )
    ranges = sorted_runs.select(
        *KEY_COLUMNS, F.inline(F.flatten(F.transform("runs", split_run)))
    )
    return saved(ranges.withColumn("stretch", F.monotonically_increasing_id()))


def _find_duplicate_windows(
    texts: DataFrame, ranges: DataFrame, cover: _DifferenceCover
) -> DataFrame:
    """Find the windows in each document that duplicate an earlier window.

    The ``later`` column lists each affected range's ``begin`` and a ``mask`` of its duplicate windows.
    """
    doc_ranges = ranges.groupBy(*KEY_COLUMNS).agg(
        F.collect_list(F.struct("stretch", "begin", "end")).alias("stretches")
    )
    windows = shuffle_hash_join(texts, saved(doc_ranges), KEY_COLUMNS).mapInArrow(
        cover.windows, _WINDOWS_SCHEMA
    )
    first_occurrences = (
        windows.groupBy("hash_a", "hash_b")
        .agg(F.min("place").alias("place"))
        .groupBy(F.expr(f"place div {_CANDIDATE_RANGE_SIZE} AS stretch"))
        .agg(
            F.expr(f"bit_or(shiftleft(1L, place % {_CANDIDATE_RANGE_SIZE})) AS firsts")
        )
    )
    mask = F.expr(
        f"shiftrightunsigned(-1L, {_CANDIDATE_RANGE_SIZE} - (end - begin)) & ~coalesce(firsts, 0)"
    )
    duplicates = (
        ranges.join(first_occurrences, "stretch", "left")
        .withColumn("mask", mask)
        .filter("mask != 0")
    )
    return duplicates.groupBy(*KEY_COLUMNS).agg(
        F.collect_list(F.struct("begin", "mask")).alias("later")
    )


def _hash_words(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the two 64-bit halves of each word's 128-bit hash, and the offsets of each text's words."""
    words, offsets = split_words(texts)
    encoded = words.cast(pa.binary()).dictionary_encode()
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(False))),
        np.uint64,
    )
    return [digests[half::2][encoded.indices.to_numpy()] for half in (0, 1)], offsets
