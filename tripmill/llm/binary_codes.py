"""Learned binary quantization of vectors, and multi-index hashing over one shard's codes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tripmill.llm.arrays import expand_ranges

SUBSTRING_BITS = 16

_KEYS = 2**SUBSTRING_BITS
_ROTATION_STEPS = 20


@dataclass(frozen=True)
class QuantizationModel:
    """A mean vector (``centre``) and a ``rotation`` matrix. The sign of each rotated coordinate gives one bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_bits: int, seed: int) -> QuantizationModel:
        """Fit a rotation onto the binary hypercube with iterative quantization (Gong and Lazebnik, CVPR 2011)."""
        centre = sample.sum(axis=0) / max(len(sample), 1)
        norms = np.linalg.norm(sample - centre, axis=1, keepdims=True)
        unit_vectors = (sample - centre) / np.where(norms > 0, norms, 1)
        rotation = _nearest_rotation(
            np.random.default_rng(seed).normal(size=(sample.shape[1], num_bits))
        )
        for _ in range(_ROTATION_STEPS):
            # Add the previous rotation to regularize directions that a small sample leaves underdetermined.
            rotation = _nearest_rotation(
                unit_vectors.T @ np.sign(unit_vectors @ rotation) + rotation
            )
        return cls(centre, rotation)

    def encode(self, directions: np.ndarray) -> np.ndarray:
        """Encode each direction vector as a binary code packed into a row of 64-bit words."""
        return np.packbits(directions @ self.rotation > 0, axis=1).view(np.uint64)


class MultiIndex:
    """An index with one hash table per 16-bit code substring (Norouzi, Punjani and Fleet, CVPR 2012)."""

    def __init__(self, codes: np.ndarray) -> None:
        self._words = np.ascontiguousarray(codes.T)
        substrings = codes.view(np.uint16).T
        self.tables = len(substrings)
        self._rows = np.argsort(substrings, axis=1, kind="stable")
        self._sizes = np.array(
            [np.bincount(keys, minlength=_KEYS) for keys in substrings], np.int32
        )
        self._starts = np.cumsum(self._sizes, axis=1, dtype=np.int32) - self._sizes
        popcounts = np.bitwise_count(np.arange(_KEYS))
        self._flips = [
            np.flatnonzero(popcounts == count) for count in range(SUBSTRING_BITS + 1)
        ]

    def rings(self, query_code: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the row indices of the codes at Hamming distance 0, 1, 2, ... from ``query_code``.

        Each step extends one table's search radius by one bit. At step ``radius``, table ``t`` has been probed to
        ``(radius - t) // tables`` bits, so any code not yet found in some table is farther away than ``radius``.
        """
        query_keys = query_code.view(np.uint16).tolist()
        distances = np.full(self._words.shape[1], -1, np.int16)
        for radius in range(self.tables * SUBSTRING_BITS + 1):
            num_flips, table = divmod(radius, self.tables)
            keys = self._flips[num_flips] ^ query_keys[table]
            keys = keys[np.flatnonzero(self._sizes[table][keys] > 0)]
            rows = self._rows[table][
                expand_ranges(self._starts[table][keys], self._sizes[table][keys])
            ]
            bit_diffs = [
                np.bitwise_count(words[rows] ^ query)
                for words, query in zip(self._words, query_code)
            ]
            distances[rows] = np.sum(bit_diffs, axis=0, dtype=np.int16)
            yield np.flatnonzero(distances == radius)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
