"""Row hashes and surrogate keys for records that arrive without an ID."""

from __future__ import annotations

from collections.abc import Sequence

from tripmill.functions.quoting import literal

_NULL_MARKER = "<null>"


def to_text(value: str) -> str:
    """Cast to string: integers in plain decimal, timestamps as ``yyyy-MM-dd HH:mm:ss`` plus any fractional seconds."""
    return f"CAST({value} AS STRING)"


def to_whole_second_text(timestamp: str) -> str:
    """Format a timestamp as in the CSV files: ``yyyy-MM-dd HH:mm:ss``, without fractional seconds."""
    return f"substring_index({to_text(timestamp)}, '.', 1)"


def concat_as_text(
    values: Sequence[str], separator: str = "", null_marker: str = ""
) -> str:
    """Concatenate the values as strings, replacing nulls with ``null_marker``."""
    parts = ", ".join(
        f"coalesce({to_text(value)}, {literal(null_marker)})" for value in values
    )
    return f"concat_ws({literal(separator)}, {parts})"


def row_hash(values: Sequence[str], separator: str = "") -> str:
    """Return the hex MD5 hash of the concatenated values, treating nulls as empty strings.

    The loaded tables are keyed without a separator, so zone pairs (1, 23) and (12, 3) collide.
    """
    return f"md5({concat_as_text(values, separator)})"


def surrogate_key(values: Sequence[str]) -> str:
    """Build a deterministic hex key from numbers, timestamps and labels, preserving nulls and field boundaries."""
    return f"md5({concat_as_text(values, '|', _NULL_MARKER)})"
