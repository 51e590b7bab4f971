"""Validate a DataFrame against its schema contract before writing.

Column names are matched case-insensitively. Column order and nullability are ignored. Only schemas
are compared, so no data is read.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripmill.errors import ContractError


class ColumnComparison(NamedTuple):
    """A column's expected and actual types. A type is ``None`` if the column is absent from that schema."""

    column_name: str
    expected_type: str | None
    actual_type: str | None

    @property
    def status(self) -> str:
        """One of ``missing``, ``unexpected``, ``wrong_type`` or ``ok``."""
        if self.actual_type is None:
            return "missing"
        if self.expected_type is None:
            return "unexpected"
        return "ok" if self.actual_type == self.expected_type else "wrong_type"


def compare_schemas(
    actual_schema: StructType, expected_schema: StructType
) -> list[ColumnComparison]:
    """Return a comparison for every column in either schema, with the expected columns first."""
    expected = _get_type_names(expected_schema)
    actual = _get_type_names(actual_schema)
    return [
        ColumnComparison(name, expected.get(name), actual.get(name))
        for name in expected | actual
    ]


def enforce_contract(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Return ``df`` if it has exactly the expected columns and types; otherwise raise :class:`ContractError`."""
    mismatches = [
        f"{column.column_name}: {column.status} (declared {column.expected_type}, found {column.actual_type})"
        for column in compare_schemas(df.schema, expected_schema)
        if column.status != "ok"
    ]
    if mismatches:
        raise ContractError("; ".join(mismatches))
    return df


def _get_type_names(schema: StructType) -> dict[str, str]:
    return {field.name.lower(): field.dataType.simpleString() for field in schema}
