"""Type conversions with explicit validation rules.

A plain ``CAST`` rejects the code ``'1.0'``, truncates the number 1.5 to 1 and accepts ``'1e3'`` or
``'2019'`` in a file. These functions define exactly which values are converted. Type names follow
``DataFrame.dtypes``.
"""

from __future__ import annotations

from tripmill.functions.quoting import literal

# Accepted value formats in monthly CSV files. Digits must be ASCII, and whitespace is not trimmed.
INTEGER_PATTERN = "-?[0-9]+"
NUMBER_PATTERN = "-?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)"
TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_WHOLE_NUMBER_PATTERN = "-?[0-9]+(?:[.]0*)?"
_BARE_ZERO_PATTERN = "-?[.]0+"

# Accepted format for integer codes in raw table string columns, after trimming spaces.
_CODE_PATTERN = "[+-]?[0-9]+(?:[.]0+)?"


def matches(text: str, pattern: str) -> str:
    """Return a predicate that is true if the entire string matches the regular expression."""
    anchored = literal(rf"\A{pattern}\z")
    return f"({text} RLIKE {anchored})"


def nan_to_null(number: str) -> str:
    """Replace NaN with null, because Spark orders NaN above every number."""
    return f"nanvl({number}, NULL)"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({number}) < DOUBLE('inf'), {number}, NULL)"


def parse_timestamp(text: str) -> str:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if it is invalid."""
    return f"IF({matches(text, TIMESTAMP_PATTERN)}, TRY_CAST({text} AS TIMESTAMP_NTZ), NULL)"


def parse_value(text: str, target_type: str) -> str:
    """Parse a CSV field as ``target_type``, returning null if it is empty, malformed or out of range.

    Any whole number (such as ``2.0``) is a valid integer; decimals round half away from zero.
    """
    if target_type == "string":
        return f"nullif({text}, '')"
    if target_type == "timestamp_ntz":
        return parse_timestamp(text)
    if target_type == "bigint":
        return (
            f"CASE WHEN {matches(text, _WHOLE_NUMBER_PATTERN)} THEN {_parse_integer_part(text)} "
            f"WHEN {matches(text, _BARE_ZERO_PATTERN)} THEN 0L END"
        )
    cast_expr = f"TRY_CAST({text} AS {target_type})"
    if target_type == "double":
        cast_expr = finite_or_null(cast_expr)
    elif not target_type.startswith("decimal"):
        raise ValueError(f"a CSV layout cannot declare the type {target_type}")
    return f"IF({matches(text, NUMBER_PATTERN)}, {cast_expr}, NULL)"


def lenient_cast(value: str, source_type: str, target_type: str) -> str:
    """Cast ``value`` to ``target_type``, returning null if that type cannot represent it.

    Only whole numbers become integers: ``'01'``, ``' 1 '``, ``'1.0'`` and 1.0 give 1; 1.5 gives null.
    """
    if source_type == target_type:
        return value
    cast_expr = f"TRY_CAST({value} AS {target_type})"
    if target_type != "bigint":
        return cast_expr
    if source_type == "string":
        trimmed = f"trim({value})"
        return f"IF({matches(trimmed, _CODE_PATTERN)}, {_parse_integer_part(trimmed)}, NULL)"
    if source_type.startswith(("double", "float", "decimal")):
        return f"IF({value} % 1 = 0 AND {value} < {2**63}, {cast_expr}, NULL)"
    return cast_expr


def strict_cast(value: str, source_type: str, target_type: str, column: str) -> str:
    """Cast like :func:`lenient_cast`, but fail the job on an invalid value, reporting the value and its column."""
    if source_type == target_type:
        return value
    message = f"concat({literal(f'column {column}: value [')}, CAST({value} AS STRING), '] is not a {target_type}')"
    return f"IF({value} IS NULL, NULL, coalesce({lenient_cast(value, source_type, target_type)}, raise_error({message})))"


def _parse_integer_part(text: str) -> str:
    return f"TRY_CAST(substring_index({text}, '.', 1) AS BIGINT)"
