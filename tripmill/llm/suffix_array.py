"""Suffix arrays and longest previous factor (LPF) arrays for the part of a corpus processed by one task."""

from __future__ import annotations

import numpy as np

from tripmill.llm.arrays import doubling_steps, mark_run_starts


class SuffixOrder:
    """The suffixes of a byte string, ranked by their first ``depth`` bytes using prefix doubling."""

    def __init__(self, data: np.ndarray, depth: int) -> None:
        self.depth = depth
        ranks = np.concatenate([data, np.zeros(2 * depth, np.uint8)]).astype(np.uint32)
        width = 1
        self._ranks_by_width = {width: ranks}
        for step in doubling_steps(depth):
            bits = int(ranks.max()).bit_length()
            pairs = (ranks[:-step].astype(np.uint64) << np.uint64(bits)) | ranks[step:]
            ranks = pairs.astype(np.uint32) if bits <= 16 else _dense_ranks(pairs)
            width = width + step
            self._ranks_by_width[width] = ranks

    def suffix_array(self, starts: np.ndarray) -> np.ndarray:
        """Return the given start positions sorted by suffix rank."""
        return starts[np.argsort(self._ranks_by_width[self.depth][starts])]

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length in bytes for each pair of suffixes, capped at ``depth``."""
        lcp = np.zeros(len(left), np.int64)
        for width, ranks in reversed(self._ranks_by_width.items()):
            lcp = np.minimum(
                lcp + width * (ranks[left + lcp] == ranks[right + lcp]), self.depth
            )
        return lcp


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source position of the longest earlier match for each position in ``data``.

    Only positions in ``starts`` are compared; all others have length 0. Lengths are capped at ``depth``.
    The longest earlier match is always with the nearest preceding or following suffix, in suffix order,
    that has a smaller position (Crochemore and Ilie, 2008).
    """
    order = SuffixOrder(data, depth)
    suffixes = order.suffix_array(starts)
    lengths = np.zeros(len(data), np.int64)
    sources = np.full(len(data), -1)
    for scan_order in (suffixes, suffixes[::-1]):
        nearest = previous_smaller(scan_order)
        positions = scan_order[nearest >= 0]
        candidates = scan_order[nearest[nearest >= 0]]
        lcp = order.common_prefix(positions, candidates)
        is_longer = lcp > lengths[positions]
        lengths[positions[is_longer]], sources[positions[is_longer]] = (
            lcp[is_longer],
            candidates[is_longer],
        )
    return lengths, sources


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous smaller element, or -1 if none. ``values`` must be distinct."""
    sparse_table = [values.astype(np.int32)]
    while 2 ** len(sparse_table) <= len(values):
        half_width = 2 ** (len(sparse_table) - 1)
        sparse_table.append(
            np.minimum(sparse_table[-1][:-half_width], sparse_table[-1][half_width:])
        )
    left = np.arange(len(values))
    for level in reversed(range(len(sparse_table))):
        next_left = left - 2**level
        left = np.where(
            (next_left >= 0) & (sparse_table[level][np.maximum(next_left, 0)] > values),
            next_left,
            left,
        )
    return left - 1


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.uint32)
    ranks[order] = np.cumsum(mark_run_starts(keys[order]), dtype=np.uint32)
    return ranks
