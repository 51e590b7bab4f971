from __future__ import annotations

from collections import Counter
from math import nan

import pytest

from tests.support import collect_multiset, frame
from tripmill.errors import ChecksFailedError, ContractError
from tripmill.quality.checks import (
    QueryCheck,
    CheckSuite,
    accepted_values,
    non_negative,
    not_null,
    relationships,
    unique,
)
from tripmill.quality.contract import compare_schemas, enforce_contract
from tripmill.quality.suites import INTERVAL_CHECKS, MART_CHECKS
from tripmill.schemas import DOUBLE, INTEGER, TEXT, build_schema


def test_suite_runs_all_checks_and_reports_violations(spark):
    rows = [(1, 1, -1.0), (1, 7, nan), (1, 7, -0.0), (None, None, None), (None, 2, 3.0)]
    models = {
        "trips": frame(spark, "id INT, zone INT, fare DOUBLE", *rows),
        "zones": frame(spark, "id INT", (1,), (2,), (2,), (None,)),
    }
    checks = [
        not_null("id"),
        unique("id"),
        non_negative("fare"),
        accepted_values("id", [1]),
    ]
    report = CheckSuite({"trips": [*checks, relationships("zone", "zones", "id")]}).run(
        models
    )

    results = {result.check_name: result for result in report.results}
    assert {
        name: (result.failures, result.passed) for name, result in results.items()
    } == {
        "not_null": (2, False),
        "unique": (1, False),
        "non_negative": (1, False),
        "accepted_values": (0, True),
        "relationships": (2, False),
    }
    assert collect_multiset(report.violations(results["unique"])) == {(1, 3): 1}
    assert collect_multiset(report.violations(results["non_negative"])) == {
        (1, 1, -1.0): 1
    }
    assert report.violations(results["relationships"]).columns == ["id", "zone", "fare"]
    with pytest.raises(
        ChecksFailedError, match="4 of 5 checks failed.*unique on trips.id"
    ):
        report.raise_if_failed()


def test_query_check_requires_single_row_with_expected_value(spark):
    checks = [
        QueryCheck("right", "SELECT max(id) FROM {model}", 1),
        QueryCheck("wrong", "SELECT min(id) FROM {model}", 1),
        QueryCheck("null", "SELECT max(id) FROM {model} WHERE id > 1", 1),
        QueryCheck("no_row", "SELECT id FROM {model} WHERE id > 1", None),
        QueryCheck("two_rows", "SELECT 1 FROM {model}", 1),
    ]
    report = CheckSuite({"numbers": checks}).run({"numbers": spark.range(2)})
    assert [result.check_name for result in report.results if result.passed] == [
        "right"
    ]


def test_declared_suites_have_expected_check_counts():
    suites = (MART_CHECKS, INTERVAL_CHECKS)
    check_counts = [
        Counter(check.name for checks in suite.checks.values() for check in checks)
        for suite in suites
    ]
    assert check_counts == [
        {"not_null": 12, "unique": 4, "accepted_values": 3, "relationships": 2},
        {"not_null": 7, "unique": 1, "non_negative": 8, "row_count_positive": 1},
    ]


def test_contract_enforces_names_and_types_ignoring_case_and_order(spark):
    expected_schema = build_schema(id=INTEGER, name=TEXT)
    valid_df = frame(spark, "NAME STRING, id BIGINT")
    assert enforce_contract(valid_df, expected_schema) is valid_df
    comparisons = compare_schemas(build_schema(id=DOUBLE, other=TEXT), expected_schema)
    assert [comparison.status for comparison in comparisons] == [
        "wrong_type",
        "missing",
        "unexpected",
    ]
    with pytest.raises(
        ContractError, match=r"id: wrong_type \(declared bigint, found int\)"
    ):
        enforce_contract(frame(spark, "id INT, name STRING"), expected_schema)
