"""Bounded Levenshtein distance as a column expression, using a banded bit-parallel algorithm (Hyyro, 2003)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.llm.expressions import index_range, let

# The band (``2 * limit + 1`` bits) plus a carry bit must fit in a signed 64-bit integer.
MAX_LIMIT = 30


def within_edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return whether two strings differ by at most ``limit`` code point insertions, deletions and substitutions."""
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"the limit must be between 0 and {MAX_LIMIT}")
    min_len = F.least(F.length(left), F.length(right))

    def trim_and_compare(prefix_len: Column) -> Column:
        def compare(suffix_len: Column) -> Column:
            trimmed = [
                text.substr(prefix_len + 1, F.length(text) - prefix_len - suffix_len)
                for text in (left, right)
            ]
            char_arrays = F.array(
                *(F.array_remove(F.split(substring, ""), "") for substring in trimmed)
            )
            return let(
                char_arrays,
                lambda pair: _banded_distance(pair[0], pair[1], limit) <= limit,
            )

        return let(
            _bisect_max_length(
                min_len - prefix_len, lambda n: F.right(left, n) == F.right(right, n)
            ),
            compare,
        )

    # The common prefix and suffix do not affect the distance, so strip them for speed.
    is_match = let(
        _bisect_max_length(min_len, lambda n: F.left(left, n) == F.left(right, n)),
        trim_and_compare,
    )
    return F.when(F.abs(F.length(left) - F.length(right)) <= limit, is_match).otherwise(
        False
    )


def _bisect_max_length(
    max_length: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Binary search for the largest length up to ``max_length`` that satisfies a monotonic ``predicate``."""

    def search(upper_bound: Column) -> Column:
        def try_set_bit(length: Column, bit: Column) -> Column:
            candidate = length + F.call_function("shiftleft", F.lit(1), bit)
            return F.when(
                (candidate <= upper_bound) & predicate(candidate), candidate
            ).otherwise(length)

        return F.aggregate(
            F.sequence(F.length(F.bin(upper_bound)) - 1, F.lit(0), F.lit(-1)),
            F.lit(0),
            try_set_bit,
        )

    return let(max_length, search)


def _banded_distance(pattern: Column, text: Column, limit: int) -> Column:
    """Return the edit distance between two character arrays, or some value above ``limit`` if it exceeds ``limit``.

    The array sizes must differ by at most ``limit``. Bit ``k`` represents the cell ``k - limit`` rows below
    the main diagonal. ``rising`` and ``falling`` mark vertical deltas of +1 and -1 from the cell above.
    The distance is tracked along the diagonal ending in the last cell. It never decreases there, so the
    remaining steps are skipped once it exceeds ``limit``.
    """
    band_mask = F.lit(2 ** (2 * limit + 1) - 1).cast("long")
    above_first_row = F.lit(2**limit - 1).cast("long")

    def make_state(rising: Column, falling: Column, distance: Column) -> Column:
        return F.struct(
            rising.alias("rising"),
            falling.alias("falling"),
            distance.cast("int").alias("distance"),
        )

    def bitwise_nor(left: Column, right: Column) -> Column:
        return F.bitwise_not(left.bitwiseOR(right)).bitwiseAND(band_mask)

    def advance(state: Column, index: Column) -> Column:
        rising = state["rising"]
        falling = state["falling"]

        def compute_diag_zero(match_mask: Column) -> Column:
            carry_bits = (match_mask.bitwiseAND(rising) + rising).bitwiseXOR(rising)
            return (
                carry_bits.bitwiseOR(match_mask)
                .bitwiseOR(falling)
                .bitwiseAND(band_mask)
            )

        def update_state(diag_zero: Column) -> Column:
            horiz_pos = falling.bitwiseOR(bitwise_nor(diag_zero, rising))
            horiz_neg = diag_zero.bitwiseAND(rising)
            shifted_diag_zero = F.shiftright(diag_zero, 1)
            return make_state(
                horiz_neg.bitwiseOR(bitwise_nor(shifted_diag_zero, horiz_pos)),
                shifted_diag_zero.bitwiseAND(horiz_pos),
                state["distance"]
                + 1
                - F.getbit(diag_zero, limit + F.size(pattern) - F.size(text)),
            )

        match_bits = [
            F.when(
                F.get(pattern, index + (bit - limit)) == text[index],
                F.lit(2**bit).cast("long"),
            ).otherwise(0)
            for bit in range(2 * limit + 1)
        ]
        next_state = let(let(sum(match_bits), compute_diag_zero), update_state)
        return F.when(state["distance"] > limit, state).otherwise(next_state)

    initial_state = make_state(
        band_mask - above_first_row,
        above_first_row,
        F.abs(F.size(pattern) - F.size(text)),
    )
    return F.aggregate(index_range(F.size(text)), initial_state, advance)["distance"]
