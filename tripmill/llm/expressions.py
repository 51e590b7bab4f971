"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
BLANK = r"[\x20\x09-\x0D]"
NOT_BLANK = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use.

    Aggregating an empty array passes the initial value to the finish function and, unlike transform, builds no array.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, BLANK), "")


def has_word(text: Column) -> Column:
    """Return whether ``text`` contains at least one word, as defined by :func:`words`."""
    return text.rlike(NOT_BLANK)


def index_range(stop: Column, step: int = 1) -> Column:
    """Return ``range(0, stop, step)`` as an array. Empty if ``stop <= 0``, where ``sequence`` would count down."""
    return F.when(stop > 0, F.sequence(F.lit(0), stop - 1, F.lit(step))).otherwise(
        F.array()
    )


def concat_bytes(byte_strings: Column) -> Column:
    """Concatenate an array of byte strings. The casts only reinterpret the bytes, which need not be valid UTF-8."""
    return F.array_join(byte_strings.cast("array<string>"), "").cast("binary")


def hash_128(value: Column) -> list[Column]:
    """Return a 128-bit hash as ``hash_a`` and ``hash_b``, wide enough to make accidental collisions negligible."""
    return [
        F.xxhash64(value).alias("hash_a"),
        F.xxhash64(F.lit(1), value).alias("hash_b"),
    ]


def span(begin: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open interval ``[begin, end)``."""
    return F.struct(begin.cast("int").alias("begin"), end.cast("int").alias("end"))


def normalize_nested_spans(spans: Column) -> Column:
    """Return spans that cover the same positions as ``spans``, with none strictly nested inside another.

    A position is covered if more spans have begun than ended, so begins and ends can be sorted independently.
    """
    return F.zip_with(F.sort_array(spans["begin"]), F.sort_array(spans["end"]), span)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted. Input spans must not be strictly nested."""

    def merge_sorted(sorted_spans: Column) -> Column:
        def has_gap_after(index: Column) -> Column:
            return F.coalesce(
                F.get(sorted_spans, index)["end"]
                < F.get(sorted_spans, index + 1)["begin"],
                F.lit(True),
            )

        first_spans = F.filter(sorted_spans, lambda _, index: has_gap_after(index - 1))
        last_spans = F.filter(sorted_spans, lambda _, index: has_gap_after(index))
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: span(first["begin"], last["end"]),
        )

    return let(F.sort_array(spans), merge_sorted)


def find_gaps(spans: Column, length: Column) -> Column:
    """Return the complement of sorted, disjoint ``spans`` in ``[0, length)``. The first and last gaps may be empty."""
    return F.zip_with(
        F.concat(F.array(F.lit(0)), spans["end"]),
        F.concat(spans["begin"], F.array(length)),
        span,
    )


def count_covered_positions(spans: Column) -> Column:
    """Return the total length of disjoint ``spans``."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["begin"]
    )
