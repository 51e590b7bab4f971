"""Executor-side pre-tokenization of text batches into words for a byte-level vocabulary."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tripmill.llm.arrays import (
    flatten_binary_array,
    hash_slots,
    rows_in,
    mark_run_starts,
    slice_by_weight,
)

# The standard (GPT-2) byte-level split pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A partially tokenized text: runs of resolved ``ids``, interleaved with each unresolved ``word``.
TOKEN_PARTS_TYPE = "ARRAY<STRUCT<ids: ARRAY<INT>, word: BINARY>>"

_BATCH_BYTES = 2**22
# Lookups also hold the lookup table and the token ids in memory, so they use smaller batches.
_LOOKUP_BYTES = 2**21
_SLOT_BITS = 22
# A chunk of this form is exactly one match of SPLIT_PATTERN.
_PLAIN_WORD = r"^ ?\p{L}+$"


def pretokenize_texts(
    texts: pa.Array, pattern: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct matches of ``pattern``, each match's dictionary index, and per-text offsets into the indices.

    Texts are first split at boundaries that no match can span, so the regex only has to run on
    the distinct chunks.
    """
    data, offsets = flatten_binary_array(texts)
    is_boundary = _find_safe_split_offsets(data, pattern)
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = _build_string_array(data, chunk_offsets).dictionary_encode()
    words, indices_by_distinct_chunk = _split_chunks(chunks.dictionary, pattern)
    indices_by_chunk = indices_by_distinct_chunk.take(chunks.indices)
    return (
        words,
        indices_by_chunk.values.to_numpy(),
        indices_by_chunk.offsets.to_numpy()[np.searchsorted(chunk_offsets, offsets)],
    )


def count_words(
    batches: Iterable[pa.RecordBatch], pattern: str
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts for each ``word`` in the ``text`` column."""
    for batch in batches:
        for texts in _iter_batches(batch["text"], _BATCH_BYTES):
            words, word_indices, _ = pretokenize_texts(texts, pattern)
            yield pa.record_batch({"word": words, "count": np.bincount(word_indices)})


def lookup_token_ids(
    texts: pa.Array, pattern: str, lookup: pa.RecordBatch
) -> Iterator[pa.Array]:
    """Yield batches of texts as :data:`TOKEN_PARTS_TYPE`, using ``lookup`` to map each ``word`` to its ``ids``.

    If a word has duplicate entries, the last one is used.
    """
    lookup_slots = hash_slots(lookup["word"], _SLOT_BITS)
    for batch in _iter_batches(texts, _LOOKUP_BYTES):
        words, word_indices, offsets = pretokenize_texts(batch, pattern)
        # Prefilter the lookup: only the few entries that share a hash slot with a word in this batch can match.
        is_used = np.zeros(2**_SLOT_BITS, bool)
        is_used[hash_slots(words, _SLOT_BITS)] = True
        yield _build_token_parts(
            words, word_indices, offsets, lookup.filter(is_used[lookup_slots])
        )


def _find_safe_split_offsets(data: np.ndarray, pattern: str) -> np.ndarray:
    """Mark spaces after a visible ASCII character and, for ``SPLIT_PATTERN``, ASCII non-letters after an ASCII letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
    )
    if pattern == SPLIT_PATTERN:
        lowercased = data | 0x20
        is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return is_boundary


def _build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _split_chunks(chunks: pa.Array, pattern: str) -> tuple[pa.Array, pa.Array]:
    """Return the distinct matches and each chunk's list of indices into them. Plain words skip the regex search."""
    is_plain = np.zeros(len(chunks), bool)
    if pattern == SPLIT_PATTERN:
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD).to_numpy(False)
    plain_words = chunks.filter(is_plain).cast(pa.binary())
    matches, chunk_offsets = _matches(chunks.filter(~is_plain), pattern)
    words = pa.concat_arrays([plain_words, matches]).dictionary_encode()
    list_offsets = np.concatenate(
        [np.arange(len(plain_words)), len(plain_words) + chunk_offsets]
    ).astype(np.int32)
    row_indices = (
        np.where(is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain))
        - 1
    )
    return words.dictionary, pa.ListArray.from_arrays(list_offsets, words.indices).take(
        row_indices
    )


def _matches(chunks: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Return all matches and per-chunk offsets into them. Chunks that meet at a safe boundary are searched together."""
    data, offsets = flatten_binary_array(chunks)
    merged_chunks = _build_string_array(
        data, offsets[~_find_safe_split_offsets(data, pattern)[offsets]]
    ).to_numpy(False)
    matches = pa.array(
        chain.from_iterable(map(regex.compile(pattern).findall, merged_chunks)),
        pa.binary(),
    )
    _, match_offsets = flatten_binary_array(matches)
    if match_offsets[-1] != len(data):
        raise ValueError("the split pattern must match every character of a text")
    return matches, np.searchsorted(match_offsets, offsets)


def _build_token_parts(
    words: pa.Array, which: np.ndarray, offsets: np.ndarray, lookup: pa.RecordBatch
) -> pa.Array:
    lookup_indices = rows_in(words, lookup["word"])
    ids = lookup["ids"].take(lookup_indices).take(which)
    is_unknown = lookup_indices.is_null().to_numpy(False)[which]
    is_start = is_unknown | mark_run_starts(is_unknown)
    is_start[offsets[offsets < len(which)]] = True
    starts = np.flatnonzero(is_start)
    id_runs = pa.ListArray.from_arrays(
        ids.offsets.take(np.append(starts, len(which))), ids.values
    )
    unknown_words = words.take(pa.array(which[starts], mask=~is_unknown[starts]))
    parts = pa.StructArray.from_arrays([id_runs, unknown_words], ["ids", "word"])
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), parts
    )


def _iter_batches(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Yield batches of about ``size`` bytes, then release unused Arrow memory, as the worker is reused for other tasks."""
    yield from (
        texts[row_slice]
        for row_slice in slice_by_weight(pc.binary_length(texts).to_numpy(), size)
    )
    pa.default_memory_pool().release_unused()
