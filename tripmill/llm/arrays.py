"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_BATCH_SIZE = 2**15


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any of the equal-length ``keys`` arrays changes value."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit integer into a row of 64 bits, least significant first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to ``width`` elements by combining two windows per step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        yield step
        current_width += step


def compute_rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of ``window_size`` unsigned integers."""
    hashes = values.astype(np.uint64, copy=False)
    for step in doubling_steps(window_size):
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes = mixed
    return hashes * _HASH_MULTIPLIER


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last element, is below ``limit``."""
    bins = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    for begin, end in pairwise(
        [*np.flatnonzero(mark_run_starts(bins)).tolist(), len(weights)]
    ):
        yield slice(begin, end)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` bytes of a string or binary ``column``."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches to about ``target_rows`` rows without splitting a group. Input must be sorted by ``key``."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        group_starts = np.flatnonzero(mark_run_starts(pending[key].to_numpy()))
        for group_slice in slice_by_weight(np.diff(group_starts), target_rows):
            yield pending[
                group_starts[group_slice.start] : group_starts[group_slice.stop]
            ]
        pending = pending[group_starts[-1] :] if len(group_starts) else None
    if pending is not None:
        yield pending


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary array, which must not contain nulls."""
    large_binary = values.cast(pa.large_binary())
    _, offset_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(matrix: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Pack the rows of a byte matrix into one binary value per pair of consecutive ``row_offsets``."""
    buffers = [
        None,
        pa.py_buffer(row_offsets.astype(np.int64) * matrix.shape[1]),
        pa.py_buffer(matrix.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(row_offsets) - 1, buffers).cast(
        pa.binary()
    )


def hash_slots(values: pa.Array, num_bits: int) -> np.ndarray:
    """Hash each byte string to ``num_bits`` bits. For speed, only the first and last eight bytes are hashed."""
    slots = np.empty(len(values), np.int32)
    masks = np.array([256**width - 1 for width in range(9)], np.uint64)
    for begin in range(0, len(values), _HASH_BATCH_SIZE):
        row_slice = slice(begin, begin + _HASH_BATCH_SIZE)
        data, offsets = flatten_binary_array(values[row_slice])
        windows = np.ndarray(
            len(data) + 1,
            "<u8",
            np.concatenate([data, np.zeros(8, np.uint8)]),
            strides=1,
        )
        widths = np.minimum(np.diff(offsets), 8)
        prefixes = windows[offsets[:-1]] & masks[widths]
        suffixes = windows[offsets[1:] - widths] & masks[widths]
        slots[row_slice] = (
            (prefixes * _HASH_MULTIPLIER + suffixes) * _HASH_MULTIPLIER
        ) >> np.uint64(64 - num_bits)
    return slots


def rows_in(values: pa.Array, lookup: pa.Array) -> pa.Array:
    """Return each value's last index in ``lookup``, or null. Hashes the smaller ``values``, which must be distinct."""
    matches = pc.index_in(lookup, values).fill_null(-1).to_numpy()
    indices = np.full(len(values), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return pa.array(indices, mask=indices < 0)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts on ASCII whitespace. Return a flat array of words and each text's offsets into it."""
    parts = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(non_empty),
        np.concatenate([[0], np.cumsum(non_empty)])[parts.offsets.to_numpy()],
    )
