from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import md5
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import at, collect_multiset, frame
from tripmill.functions.conversion import lenient_cast, parse_value
from tripmill.functions.keys import row_hash, surrogate_key, to_whole_second_text
from tripmill.functions.quoting import identifier, literal, is_in
from tripmill.functions.times import duration_minutes


def evaluate_expression(spark, data_type, values, expression):
    df = frame(spark, f"position INT, x {data_type}", *enumerate(values)).selectExpr(
        "position", expression
    )
    return [result for _, result in sorted(df.collect())]


def test_literals_and_identifiers_round_trip_special_characters(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "é😀\n",
        "",
        None,
        True,
        -7,
        0.1,
        -inf,
    ]
    values += [Decimal("1E-9"), date(2019, 1, 1), at("2019-03-10 02:30:00.000001")]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(literal, values))}").first()) == values
    )
    assert spark.sql(f"SELECT 1 AS {identifier('a`b.c d')}").columns == ["a`b.c d"]


def test_is_in_matches_null_only_if_listed(spark):
    conditions = (
        f"array({is_in('x', [1, None])}, {is_in('x', [1])} IS TRUE, {is_in('x', [])})"
    )
    assert evaluate_expression(spark, "INT", [1, None], conditions) == [
        [True, True, False],
        [True, False, False],
    ]


@pytest.mark.parametrize(
    ("target", "cases"),
    [
        ("string", {"": None, " 1.0 ": " 1.0 "}),
        ("bigint", {"2.0": 2, "2.": 2, "-.0": 0, "007": 7, str(-(2**63)): -(2**63)}),
        (
            "bigint",
            dict.fromkeys(
                ["", ".", "-", "1.5", "+1", " 1", "1e2", "１", "1\u2028", str(2**63)]
            ),
        ),
        (
            "decimal(38,9)",
            {
                ".5": Decimal("0.5"),
                "-0.0000000005": Decimal("-1E-9"),
                "9" * 29: Decimal("9" * 29),
            },
        ),
        (
            "decimal(38,9)",
            dict.fromkeys(["1e2", "1.2.3", "NaN", "9" * 29 + ".9999999995"]),
        ),
        (
            "decimal(38,9)",
            {
                "0" * 60 + "1": 1,
                "0." + "0" * 60 + "1": 0,
                "0." + "9" * 14_000: 1,
                "1" * 14_000: None,
            },
        ),
        ("bigint", {"0" * 60 + "1." + "0" * 60: 1, "1." + "0" * 60 + "1": None}),
        (
            "double",
            {"0.1": 0.1, "5.": 5.0, "1d": None, "Infinity": None, "9" * 400: None},
        ),
        (
            "timestamp_ntz",
            {
                "2019-03-10 02:30:00": at("2019-03-10 02:30"),
                "2020-02-29 00:00:00": at("2020-02-29"),
            },
        ),
        (
            "timestamp_ntz",
            dict.fromkeys(
                ["2019-02-29 00:00:00", "2019-01-01", "2019-01-01 23:59:60", "2019"]
            ),
        ),
    ],
)
def test_parse_value_converts_csv_fields(spark, target, cases):
    assert evaluate_expression(
        spark, "STRING", cases, parse_value("x", target)
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("source", "target", "cases"),
    [
        (
            "string",
            "bigint",
            {
                "01": 1,
                " 1 ": 1,
                "+1.00": 1,
                "1.": None,
                "1.5": None,
                "\t1": None,
                "": None,
            },
        ),
        (
            "double",
            "bigint",
            {2.0: 2, 2.0**62: 2**62, 2.0**63: None, 1.5: None, nan: None, inf: None},
        ),
        (
            "double",
            "decimal(38,9)",
            {1.0000000005: Decimal("1.000000001"), 1e29: None, nan: None, -inf: None},
        ),
    ],
)
def test_lenient_cast_returns_null_for_invalid_values(spark, source, target, cases):
    assert evaluate_expression(
        spark, source, cases, lenient_cast("x", source, target)
    ) == list(cases.values())


def test_duration_counts_wall_clock_minute_boundaries(spark):
    trips_df = frame(
        spark,
        "start TIMESTAMP_NTZ, end TIMESTAMP_NTZ, expected BIGINT",
        ("2019-01-01 10:00:59", "2019-01-01 10:01:01", 1),
        ("2019-01-01 10:00:00", "2019-01-01 10:00:59.999999", 0),
        ("2019-03-10 01:30", "2019-03-10 02:30", 60),
        ("2019-01-02", "2019-01-01", -1440),
        ("2019-01-01", None, None),
    )
    assert collect_multiset(
        trips_df, f"{duration_minutes('start', 'end')} <=> expected"
    ) == {True: 5}


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(st.datetimes(), st.datetimes()), min_size=20, max_size=40))
def test_duration_matches_python_datetime_arithmetic(spark, pairs):
    def to_minute_index(timestamp):
        return (timestamp - datetime.min) // timedelta(minutes=1)

    rows = [
        (start, end, to_minute_index(end) - to_minute_index(start))
        for start, end in pairs
    ]
    trips_df = frame(spark, "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ, n BIGINT", *rows)
    assert collect_multiset(trips_df, f"{duration_minutes('a', 'b')} = n") == {
        True: len(pairs)
    }


def test_row_hash_concatenates_without_separator_by_default(spark):
    timestamp = "2019-01-01 00:00:00.5"
    df = frame(
        spark,
        "v INT, t TIMESTAMP_NTZ, a INT, b INT",
        (None, timestamp, 1, 23),
        (None, timestamp, 12, 3),
    )
    expressions = ["v", to_whole_second_text("t"), "a", "b"]
    assert collect_multiset(df, row_hash(expressions)) == {
        md5(b"2019-01-01 00:00:00123").hexdigest(): 2
    }
    assert len(collect_multiset(df, row_hash(expressions, "|"))) == 2


def test_surrogate_key_distinguishes_nulls_and_column_positions(spark):
    df = frame(
        spark,
        "a INT, b INT",
        (1, None),
        (None, 1),
        (1, 23),
        (12, 3),
        (None, None),
        (None, None),
    )
    assert sorted(collect_multiset(df, surrogate_key(["a", "b"])).values()) == [
        1,
        1,
        1,
        1,
        2,
    ]
