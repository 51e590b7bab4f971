"""Parse raw lines from monthly CSV files into typed rows.

Spark's CSV reader can ignore extra trailing values or reject invalid ones, but not both, and it cannot
report which value was invalid. This module therefore splits lines on every comma, with no quote
handling or trimming. Empty values become null. A line is *malformed* if it has too few
values or contains one that :func:`tripmill.functions.conversion.parse_value` rejects.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from tripmill.functions.conversion import parse_value
from tripmill.functions.quoting import Value, identifier, literal
from tripmill.operators.aggregates import summarize
from tripmill.schemas import INTEGER, TEXT, TIMESTAMP_NTZ
from tripmill.scratch import materialized

log = logging.getLogger(__name__)

# Text that follows the filename in strict parsing errors.
MALFORMED_LINE = "holds a malformed line"

TOO_FEW_VALUES = "too_few_values"
_BAD_VALUE_REASONS = {TIMESTAMP_NTZ: "bad_timestamp", INTEGER: "bad_integer"}
_BAD_NUMBER = "bad_number"


@dataclass(frozen=True)
class FileSummary:
    """Line statistics for one file. Each row in ``parts`` has a ``part`` key, a ``lines`` count and other metrics."""

    filename: str
    parts: Sequence[Row]

    @property
    def lines_read(self) -> int:
        """The number of lines, excluding the header and blank lines."""
        return sum(part.lines for part in self.parts)

    @property
    def problem(self) -> str | None:
        """An error message describing the malformed lines, or ``None`` if there are none."""
        if not (malformed_count := sum(part.malformed for part in self.parts)):
            return None
        column = max(
            (part.bad_column for part in self.parts if part.bad_column), default=None
        )
        example = f"a bad {column}" if column else "too few values"
        return f"{self.filename}: {malformed_count} of {self.lines_read} lines are malformed, one by {example}"


@dataclass(frozen=True)
class ParsedLines:
    """CSV lines with their typed values and parse errors.

    ``_fault`` is null for a valid line, -1 for a line with too few values, and otherwise the index
    in ``schema`` of the first invalid value. ``carried`` lists the passthrough columns.
    """

    frame: DataFrame
    schema: StructType
    carried: Sequence[str]

    def saved(self, **derived: str) -> ParsedLines:
        """Add ``derived`` columns and materialize to shared storage to avoid reparsing. Drops the raw line text."""
        derived_exprs = (
            f"{expression} AS {identifier(name)}"
            for name, expression in derived.items()
        )
        materialized_df = materialized(
            self.frame.selectExpr(*self._columns, *derived_exprs, "_fault")
        )
        return replace(self, frame=materialized_df, carried=[*self.carried, *derived])

    def rows(self) -> DataFrame:
        """Return one row per valid line, with the schema columns followed by the passthrough columns."""
        return self.frame.filter("_fault IS NULL").selectExpr(*self._columns)

    def lines(self) -> DataFrame:
        """Return the passthrough columns followed by the raw ``line`` for each valid line."""
        return self.frame.filter("_fault IS NULL").selectExpr(
            *map(identifier, self.carried), "line"
        )

    def rejects(self) -> DataFrame:
        """Return one row per malformed line, with the raw ``line``, its ``value_count`` and its first parse error."""
        reasons = [
            _BAD_VALUE_REASONS.get(field.dataType, _BAD_NUMBER) for field in self.schema
        ]
        return self.frame.filter("_fault IS NOT NULL").selectExpr(
            *map(identifier, self.carried),
            "line",
            "BIGINT(size(split(line, ','))) AS value_count",
            f"{self._at_fault(reasons, TOO_FEW_VALUES)} AS reason",
            f"{self._at_fault(self.schema.names, None)} AS bad_column",
            "get(_texts, _fault) AS bad_value",
        )

    def file_summaries(
        self, part: str = "NULL", **aggregations: str
    ) -> list[FileSummary]:
        """Count lines by ``filename`` and ``part``, a low-cardinality SQL expression such as a partition key."""
        counts_df = summarize(
            self.frame,
            ["filename", f"{part} AS part"],
            lines="count(*)",
            malformed="count(_fault)",
            _fault="max(_fault)",
            **aggregations,
        )
        parts = counts_df.selectExpr(
            "*", f"{self._at_fault(self.schema.names, None)} AS bad_column"
        ).collect()
        by_file = groupby(
            sorted(parts, key=lambda row: row.filename), key=lambda row: row.filename
        )
        return [
            FileSummary(filename, list(file_parts)) for filename, file_parts in by_file
        ]

    @property
    def _columns(self) -> list[str]:
        return [identifier(name) for name in (*self.schema.names, *self.carried)]

    @staticmethod
    def _at_fault(column_labels: Sequence[str], default: str | None) -> str:
        return f"coalesce(get(array({', '.join(map(literal, column_labels))}), _fault), {literal(default)})"


def log_malformed_files(summaries: Iterable[FileSummary]) -> dict[str, str]:
    """Log a warning for each file with malformed lines and return the messages keyed by ``filename``."""
    errors = {
        summary.filename: summary.problem for summary in summaries if summary.problem
    }
    for message in errors.values():
        log.warning("%s", message)
    return errors


def count_lines_by_part(summaries: Iterable[FileSummary]) -> dict[Value, int]:
    """Return the total line count for each ``part`` across all files."""
    line_counts = Counter()
    for summary in summaries:
        line_counts.update({part.part: part.lines for part in summary.parts})
    return line_counts


def quarantine(rejects_df: DataFrame, file_column: str, output_dir: str) -> None:
    """Write malformed lines unchanged to a new directory, partitioned by source file."""
    rejects_df.select(file_column, "line").write.partitionBy(file_column).text(
        output_dir
    )


def parse_by_position(lines_df: DataFrame, schema: StructType) -> ParsedLines:
    """Parse each ``line`` into ``schema`` by position, ignoring extra trailing values."""
    return _parse(
        _apply_projections(lines_df, _build_split_projections(schema)),
        schema,
        lines_df.columns,
    )


def build_strict_parse_sql(lines_sql: str, schema: StructType, filename: str) -> str:
    """Wrap a ``SELECT`` in the SQL form of :func:`parse_by_position`. A malformed line fails any query on it."""
    projections = [*_build_split_projections(schema), *_build_cast_projections(schema)]
    parsed_sql = reduce(
        lambda sql, exprs: f"SELECT *, {', '.join(exprs)} FROM ({sql})",
        projections,
        lines_sql,
    )
    reasons = ", ".join(
        map(literal, ["too few values", *(f"a bad {name}" for name in schema.names)])
    )
    message = f"concat({literal(f'{filename} {MALFORMED_LINE}, with ')}, elt(_fault + 2, {reasons}))"
    # Emit the whole row from a generator so predicate pushdown and column pruning cannot bypass validation.
    row_expr = f"IF(_fault IS NULL, struct({', '.join(map(identifier, schema.names))}), raise_error({message}))"
    return f"SELECT inline(array({row_expr})) FROM ({parsed_sql})"


def parse_by_header(
    lines_df: DataFrame, schema: StructType, headers: Mapping[str, Sequence[str]]
) -> ParsedLines:
    """Parse files with different headers into ``schema`` by column name, in a single scan.

    ``headers`` maps each ``filename`` to its column names. Missing columns are null, and columns
    not in the schema are ignored. A line must have at least as many values as its header.
    """
    layouts = []
    for filename, names in headers.items():
        positions = ", ".join(
            str(names.index(name) if name in names else -1) for name in schema.names
        )
        layouts.append(f"{literal(filename)}, struct({len(names)}, array({positions}))")
    layout_map = f"CAST(map({', '.join(layouts)}) AS MAP<STRING, STRUCT<width: INT, positions: ARRAY<INT>>>)"
    aligned_df = (
        lines_df.selectExpr("*", f"{layout_map}[filename] AS _layout")
        .selectExpr("*", "split(line, ',', _layout.width + 1) AS _values")
        .selectExpr(
            "*",
            "transform(_layout.positions, position -> get(_values, position)) AS _texts",
            "size(_values) < _layout.width AS _short",
        )
    )
    return _parse(aligned_df, schema, lines_df.columns)


def _parse(
    lines_df: DataFrame, schema: StructType, input_columns: Sequence[str]
) -> ParsedLines:
    return ParsedLines(
        _apply_projections(lines_df, _build_cast_projections(schema)),
        schema,
        [name for name in input_columns if name != "line"],
    )


def _apply_projections(
    df: DataFrame, projections: Iterable[Sequence[str]]
) -> DataFrame:
    return reduce(lambda acc, exprs: acc.selectExpr("*", *exprs), projections, df)


def _build_split_projections(schema: StructType) -> list[list[str]]:
    """Build the projections that split ``line`` into ``_texts`` and flag lines with too few values."""
    return [
        [f"split(line, ',', {len(schema) + 1}) AS _texts"],
        [f"size(_texts) < {len(schema)} AS _short"],
    ]


def _build_cast_projections(schema: StructType) -> list[list[str]]:
    """Build the projections that cast and validate ``_texts``, which holds the raw values in schema order."""
    raw_columns = [f"_text_{index}" for index in range(len(schema))]
    cast_exprs = [
        f"{parse_value(raw_column, field.dataType.simpleString())} AS {identifier(field.name)}"
        for raw_column, field in zip(raw_columns, schema)
    ]
    error_cases = " ".join(
        f"WHEN {identifier(field.name)} IS NULL AND {raw_columns[index]} != '' THEN {index}"
        for index, field in enumerate(schema)
        if field.dataType != TEXT
    )
    # Emit _fault from a generator to block predicate pushdown. Otherwise a
    # filter on it would be rewritten to split and parse the line again for every value.
    return [
        [
            f"get(_texts, {index}) AS {raw_column}"
            for index, raw_column in enumerate(raw_columns)
        ],
        cast_exprs,
        [f"explode(array(CASE WHEN _short THEN -1 {error_cases} END)) AS _fault"],
    ]
