"""Per-key counts packed into blocks, so that each task shuffles one row per bucket instead of one per key.

Each key is a row of a byte matrix. Keys are only a few bytes long and most counts fit in one byte, so
one Spark row per key would take several times more space and time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tripmill.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    compute_rolling_hashes,
    mark_run_starts,
)

# ``small`` stores one byte per count. Counts that overflow are stored in ``large`` as eight bytes each.
BLOCKS_SCHEMA = "chunk LONG, bucket LONG, keys BINARY, small BINARY, large BINARY"

_OVERFLOW_MARKER = 255


class BucketedKeys:
    """Distinct ``keys`` ordered by bucket and first occurrence, with an ``index`` mapping each input row to its key."""

    def __init__(self, rows: np.ndarray, num_buckets: int) -> None:
        keys, index = factorize_rows(rows)
        hashes = np.zeros(len(keys), np.uint64)
        for column in keys.T:
            hashes = compute_rolling_hashes(hashes + column, 1)
        bucket_ids = ((hashes >> np.uint64(32)) % np.uint64(num_buckets)).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        inverse_order = np.empty(len(order), index.dtype)
        inverse_order[order] = np.arange(len(order))
        self.keys = keys.take(order, axis=0)
        self.index = inverse_order[index]
        self._bucket = bucket_ids[order]

    def blocks(self, counts: np.ndarray, chunk: int | None = None) -> pa.Table:
        """Pack each key and its row of ``counts`` into blocks. Pass the source ``chunk`` id to request their totals."""
        starts = np.flatnonzero(mark_run_starts(self._bucket))
        chunks = pa.repeat(pa.scalar(chunk, pa.int64()), len(starts))
        buckets = pa.array(self._bucket[starts].astype(np.int64))
        return _packed(
            chunks, buckets, self.keys, counts, np.append(starts, len(counts))
        )


class Bucket:
    """One bucket's blocks, aggregated into distinct ``keys`` and their ``totals``, with ``columns`` counts per key."""

    def __init__(self, blocks: pa.Table, columns: int) -> None:
        counts = decode_counts(blocks, columns)
        keys, offsets = flatten_binary_array(blocks["keys"].combine_chunks())
        self.keys, self._index = factorize_rows(keys.reshape(len(counts), -1))
        self.totals = sum_by_index(self._index, counts)
        self._blocks, self._bounds = blocks, offsets // self.keys.shape[1]

    def answers(self) -> pa.Table:
        """Return blocks that have a chunk id, with counts replaced by totals. Omit the keys, as the chunk has them."""
        totals = self.totals.take(self._index, axis=0)
        empty_keys = np.empty((len(totals), 0), np.uint8)
        responses = _packed(
            self._blocks["chunk"],
            self._blocks["bucket"],
            empty_keys,
            totals,
            self._bounds,
        )
        return responses.filter(responses["chunk"].is_valid())


def decode_counts(blocks: pa.Table, columns: int) -> np.ndarray:
    """Decode packed counts into a matrix with one row of ``columns`` counts for each key in each block."""
    small, large = (
        flatten_binary_array(blocks[name].combine_chunks())[0]
        for name in ("small", "large")
    )
    counts = small.astype(np.int64)
    counts[small == _OVERFLOW_MARKER] = large.view("<i8")
    return counts.reshape(-1, columns)


def sum_by_index(index: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the rows of ``counts``, grouped by ``index``."""
    return np.column_stack([np.bincount(index, column) for column in counts.T]).astype(
        np.int64
    )


def factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a byte matrix in order of first occurrence, and each input row's index into them."""
    width = rows.shape[1]
    coded = pa.Array.from_buffers(
        pa.binary(width), len(rows), [None, pa.py_buffer(rows.tobytes())]
    ).dictionary_encode()
    distinct = np.frombuffer(
        coded.dictionary.buffers()[1], np.uint8, len(coded.dictionary) * width
    )
    return distinct.reshape(-1, width), coded.indices.to_numpy()


def _packed(
    chunks: pa.Array,
    buckets: pa.Array,
    keys: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    overflow_indices = np.flatnonzero(counts >= _OVERFLOW_MARKER)
    large = counts.take(overflow_indices).astype("<i8").view(np.uint8).reshape(-1, 8)
    return pa.table(
        {
            "chunk": chunks,
            "bucket": buckets,
            "keys": to_binary_array(keys, offsets),
            "small": to_binary_array(
                np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8), offsets
            ),
            "large": to_binary_array(
                large, np.searchsorted(overflow_indices, offsets * counts.shape[1])
            ),
        }
    )
