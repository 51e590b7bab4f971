"""Declarative data quality checks and a suite runner.

Checks only report failures. They never drop rows, and each runs regardless of the other results.
Nulls pass every check except :func:`not_null`.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.errors import ChecksFailedError
from tripmill.functions.quoting import Value, identifier, literal, is_in
from tripmill.operators.aggregates import unpivot_sql, summarize
from tripmill.operators.columns import create_literal_df, union_all
from tripmill.operators.filters import filter_not_null
from tripmill.operators.joins import distinct_keys
from tripmill.schemas import BOOLEAN, INTEGER, TEXT, build_schema
from tripmill.tables.table import Table
from tripmill.tables.views import ViewModel

log = logging.getLogger(__name__)

Models = Mapping[str, DataFrame]

_CHECK_RESULT_SCHEMA = build_schema(
    model=TEXT,
    check_name=TEXT,
    column_name=TEXT,
    rows_checked=INTEGER,
    failures=INTEGER,
    passed=BOOLEAN,
)


@dataclass(frozen=True)
class RowCheck:
    """A row-level check. Each row that matches the SQL predicate ``violated`` counts as a failure."""

    name: str
    column: str
    violated: str

    def prepare(self, df: DataFrame, models: Models) -> DataFrame:
        """Return ``df`` with any helper columns needed to evaluate ``violated``."""
        return df

    def violations(self, df: DataFrame, models: Models) -> DataFrame:
        """Return the rows that fail the check."""
        return (
            self.prepare(df, models)
            .filter(self.violated)
            .selectExpr(*map(identifier, df.columns))
        )


@dataclass(frozen=True)
class _RelationshipCheck(RowCheck):
    parent: str
    parent_key: str
    match_column: str

    def prepare(self, df: DataFrame, models: Models) -> DataFrame:
        parent_keys_df = distinct_keys(
            models[self.parent], {self.match_column: self.parent_key}
        )
        return df.join(
            parent_keys_df,
            F.expr(f"{identifier(self.column)} = {identifier(self.match_column)}"),
            "left",
        )


@dataclass(frozen=True)
class UniqueCheck:
    """A uniqueness check. Each duplicate key counts as one failure; keys containing a null are ignored."""

    columns: tuple[str, ...]
    name = "unique"

    @property
    def column(self) -> str:
        """The comma-separated key columns, as shown in check results."""
        return ", ".join(self.columns)

    def violations(self, df: DataFrame, models: Models, **agg_exprs: str) -> DataFrame:
        """Return each duplicate key with its ``row_count`` and any additional SQL aggregates."""
        keys = [identifier(column) for column in self.columns]
        counts_df = summarize(
            filter_not_null(df, self.columns), keys, row_count="count(*)", **agg_exprs
        )
        return counts_df.filter("row_count > 1")


@dataclass(frozen=True)
class QueryCheck:
    """A check that a query on ``{model}`` returns a single value equal to ``expected``. Reports at most one failure."""

    name: str
    query: str
    expected: Value
    column: str = "*"

    def violations(self, df: DataFrame, models: Models) -> DataFrame:
        """Return one row describing the actual result, or no rows if the check passes."""
        result_df = ViewModel(lambda model: self.query.replace("{model}", str(model)))(
            df
        ).toDF("value")
        summary_df = summarize(
            result_df, [], value_count="count(*)", actual="first(value)"
        )
        return summary_df.filter(
            f"value_count != 1 OR NOT actual <=> {literal(self.expected)}"
        )


Check = RowCheck | UniqueCheck | QueryCheck


def not_null(column: str) -> RowCheck:
    """Check that the column contains no nulls."""
    return RowCheck("not_null", column, f"{identifier(column)} IS NULL")


def non_negative(column: str) -> RowCheck:
    """Check that the column contains no negative values. NaN and negative zero pass."""
    return RowCheck("non_negative", column, f"{identifier(column)} < 0")


def accepted_values(column: str, values: Iterable[Value]) -> RowCheck:
    """Check that every value is in ``values``. Strings must match exactly."""
    column_sql = identifier(column)
    return RowCheck(
        "accepted_values",
        column,
        f"({column_sql} IS NOT NULL AND NOT {is_in(column_sql, values)})",
    )


def relationships(column: str, parent: str, parent_key: str) -> RowCheck:
    """Check referential integrity: every value must exist in ``parent_key`` of the ``parent`` model."""
    match_column = f"_{column}_in_{parent}"
    violated = (
        f"({identifier(column)} IS NOT NULL AND {identifier(match_column)} IS NULL)"
    )
    return _RelationshipCheck(
        "relationships", column, violated, parent, parent_key, match_column
    )


def unique(*columns: str) -> UniqueCheck:
    """Check that the combination of ``columns`` is unique."""
    return UniqueCheck(columns)


def primary_key(column: str) -> list[Check]:
    """Check that the column is non-null and unique."""
    return [not_null(column), unique(column)]


def add_check_columns(
    df: DataFrame, checks: Iterable[RowCheck], models: Models
) -> DataFrame:
    """Add the helper columns needed to evaluate all ``checks`` in a single pass."""
    for check in checks:
        df = check.prepare(df, models)
    return df


def find_violations(
    df: DataFrame, checks: Sequence[RowCheck], value_type: str, models: Models
) -> DataFrame:
    """Return one row per input row and failed check, with ``column_name``, ``bad_value`` and the input columns."""
    invalid_df = add_check_columns(df, checks, models).filter(
        " OR ".join(check.violated for check in checks)
    )
    unpivot_expr = unpivot_sql(
        {
            "column_name": literal(check.column),
            "bad_value": f"CAST({identifier(check.column)} AS {value_type})",
            "_violated": check.violated,
        }
        for check in checks
    )
    return (
        invalid_df.selectExpr(unpivot_expr, *map(identifier, df.columns))
        .filter("_violated")
        .drop("_violated")
    )


class CheckResult(NamedTuple):
    """The outcome of one check on one model."""

    model: str
    check_name: str
    column_name: str
    failures: int
    passed: bool

    def __str__(self) -> str:
        status = "passed" if self.passed else f"failed {self.failures} times"
        return f"{self.check_name} on {self.model}.{self.column_name} {status}"

    def log(self) -> None:
        """Log the result at INFO level, or WARNING if the check failed."""
        log.log(logging.INFO if self.passed else logging.WARNING, "%s", self)


@dataclass(frozen=True)
class CheckSuite:
    """A collection of checks, keyed by model name."""

    checks: Mapping[str, Sequence[Check]]

    def of_models(self, model_names: Iterable[str]) -> CheckSuite:
        """Return a suite with only the checks for the given models."""
        return CheckSuite({name: self.checks[name] for name in model_names})

    @property
    def models_read(self) -> set[str]:
        """The names of the checked models and of the parent models used by relationship checks."""
        checks = (
            check for model_checks in self.checks.values() for check in model_checks
        )
        return {
            *self.checks,
            *(
                check.parent
                for check in checks
                if isinstance(check, _RelationshipCheck)
            ),
        }

    def results(self, models: Models) -> DataFrame:
        """Return one row per check with the :class:`CheckResult` fields. A model's row checks share one scan."""
        count_dfs = []
        for model_name, checks in self.checks.items():
            df = models[model_name]
            if row_checks := [check for check in checks if isinstance(check, RowCheck)]:
                count_exprs = {
                    check: f"count_if({check.violated})" for check in row_checks
                }
                count_dfs.append(
                    _count_failures(
                        add_check_columns(df, row_checks, models),
                        model_name,
                        count_exprs,
                    )
                )
            for check in checks:
                if not isinstance(check, RowCheck):
                    count_dfs.append(
                        _count_failures(
                            check.violations(df, models),
                            model_name,
                            {check: "count(*)"},
                        )
                    )
        return union_all(count_dfs).selectExpr("*", "failures = 0 AS passed")

    def run(self, models: Models, store: Table | None = None) -> CheckReport:
        """Run all checks, log the results, and overwrite the ``store`` table with them if one is given."""
        results_df = self.results(models)
        if store is not None:
            results_df = store.replace(results_df).read()
        report = CheckReport(
            self, models, sorted(CheckResult(*row) for row in results_df.collect())
        )
        for result in report.results:
            result.log()
        if not report.passed:
            log.warning(
                "the run has failed %d of its %d checks",
                len(report.failed),
                len(report.results),
            )
        return report


@dataclass(frozen=True)
class CheckReport:
    """The results of running a check suite."""

    suite: CheckSuite
    models: Models
    results: Sequence[CheckResult]

    def __str__(self) -> str:
        summary = f"{len(self.failed)} of {len(self.results)} checks failed"
        return "; ".join([summary, *map(str, self.failed)])

    @property
    def failed(self) -> list[CheckResult]:
        """The results of the failed checks."""
        return [result for result in self.results if not result.passed]

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return not self.failed

    def raise_if_failed(self) -> None:
        """Raise :class:`ChecksFailedError` unless every check passed."""
        if not self.passed:
            raise ChecksFailedError(str(self))

    def with_row_counts(self) -> DataFrame:
        """Return the results with a ``rows_checked`` column. Triggers a count of each checked model."""
        row_counts = {name: self.models[name].count() for name in self.suite.checks}
        rows = [
            (model, check, column, row_counts[model], *outcome)
            for model, check, column, *outcome in self.results
        ]
        return create_literal_df(
            next(iter(self.models.values())).sparkSession, rows, _CHECK_RESULT_SCHEMA
        )

    def violations(self, result: CheckResult) -> DataFrame:
        """Return the failing rows or keys for ``result``, computed on demand."""
        checks = {
            (check.name, check.column): check
            for check in self.suite.checks[result.model]
        }
        return checks[result.check_name, result.column_name].violations(
            self.models[result.model], self.models
        )


def _count_failures(
    df: DataFrame, model_name: str, count_exprs: Mapping[Check, str]
) -> DataFrame:
    agg_exprs = {
        f"failures_{index}": expr for index, expr in enumerate(count_exprs.values())
    }
    return summarize(df, [], **agg_exprs).selectExpr(
        f"{literal(model_name)} AS model",
        unpivot_sql(
            {
                "check_name": literal(check.name),
                "column_name": literal(check.column),
                "failures": count_column,
            }
            for check, count_column in zip(count_exprs, agg_exprs)
        ),
    )
