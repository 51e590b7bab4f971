"""Quoting and escaping for Spark SQL identifiers and literals."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal

Value = str | bool | int | float | Decimal | date | datetime | timedelta | None

# Spark substitutes ${...} variables in SQL, so escape dollar signs as well as backslashes and quotes.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def identifier(name: str) -> str:
    """Quote a column or table name so that it can safely contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Value) -> str:
    """Format a value as a SQL literal. Datetimes are treated as wall-clock times (``timestamp_ntz``)."""
    match value:
        case None:
            return "NULL"
        case str():
            return f"'{value.translate(_STRING_ESCAPES)}'"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case timedelta():
            return f"INTERVAL {value // timedelta.resolution} MICROSECONDS"
        case float():
            return f"DOUBLE('{value}')"
        case Decimal():
            return f"{value:f}BD"
        case int():
            return str(value)
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def is_in(expression: str, values: Iterable[Value]) -> str:
    """Build an ``IN`` predicate for ``expression``; a ``None`` in ``values`` matches null."""
    values = list(values)
    literals = ", ".join(literal(value) for value in values if value is not None)
    predicate = f"{expression} IN ({literals})" if literals else "false"
    return (
        f"({predicate} OR {expression} IS NULL)" if None in values else f"({predicate})"
    )
