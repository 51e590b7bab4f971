from __future__ import annotations

from collections import Counter
from math import nan

import pytest
from pyspark.errors import PySparkException

from tests.support import collect_multiset, frame, get_physical_plan, write_tables
from tripmill.operators import columns, joins
from tripmill.operators.filters import filter_interval, filter_valid_amounts
from tripmill.operators.ranking import dedup_first, dedup_latest
from tripmill.periods import Interval
from tripmill.schemas import INTEGER, TEXT, build_schema
from tripmill.sources.datasets import read_source


def test_strict_cast_error_includes_column_and_value(spark):
    codes = frame(spark, "rate STRING", ("1.0",), (None,), ("n/a",))
    assert collect_multiset(
        columns.cast_columns(codes.limit(2), {"rate": INTEGER})
    ) == {1: 1, None: 1}
    assert collect_multiset(columns.safe_cast_columns(codes, {"rate": INTEGER})) == {
        1: 1,
        None: 2,
    }
    with pytest.raises(
        PySparkException, match=r"column rate: value \[n/a] is not a bigint"
    ):
        columns.cast_columns(codes, {"rate": INTEGER}).collect()


def test_rename_is_case_insensitive_and_preserves_other_columns(spark):
    df = frame(spark, "VendorID INT, PULocationID INT")
    assert columns.rename_columns(df, {"vendorid": "vendor"}).columns == [
        "vendor",
        "PULocationID",
    ]
    assert columns.normalize_column_names(df).columns == ["vendor_id", "pu_location_id"]


def test_fills_missing_columns_with_default_or_null(spark):
    filled_df = columns.fill_missing_columns(
        frame(spark, "A INT", (7,)), build_schema(a=TEXT, b=INTEGER, c=TEXT), {"b": 1}
    )
    assert filled_df.dtypes == [("A", "int"), ("b", "bigint"), ("c", "string")]
    assert collect_multiset(filled_df) == {(7, 1, None): 1}


def test_union_aligns_by_name_not_position(spark):
    dfs = [frame(spark, "a INT, b INT", (1, 2)), frame(spark, "c INT, a INT", (3, 4))]
    assert collect_multiset(columns.union_by_name(dfs)) == {
        (1, 2, None): 1,
        (4, None, 3): 1,
    }


def test_amount_filter_drops_null_nan_and_negative_values(spark):
    fares = frame(spark, "fare DOUBLE", (None,), (nan,), (-1.0,), (0.0,), (-0.0,))
    assert collect_multiset(filter_valid_amounts(fares, ["fare"])) == {0.0: 2}


def test_amount_filter_keeps_rows_when_parquet_file_has_only_negative_zeros(
    spark, tmp_path
):
    extracts = read_source(
        spark,
        write_tables(tmp_path, trip_extracts=[{"tip_amount": -0.0}] * 3),
        "trip_extracts",
    )
    assert filter_valid_amounts(extracts, ["tip_amount"]).count() == 3


def test_year_filter_is_pushed_down_as_range_predicate(spark, sample_dir):
    filtered_df = filter_interval(
        read_source(spark, sample_dir, "fhv_tripdata"),
        "pickup_datetime",
        Interval.of_year(2019),
    )
    assert (
        "GreaterThanOrEqual(pickup_datetime,2019-01-01T00:00), LessThan(pickup_datetime,2020-01"
        in get_physical_plan(filtered_df)
    )


def test_lookup_joins_keep_or_drop_unmatched_rows(spark):
    trips = frame(spark, "start INT, stop INT", (1, 2), (1, 9), (None, 1))
    zones = frame(spark, "id INT, name STRING", (1, "Quay"), (2, None))
    roles = {"from": "start", "to": "stop"}
    left_df, inner_df = (
        joins.join_role_playing_dimension(trips, zones, "id", roles, ["name"], how)
        for how in ("left", "inner")
    )
    assert collect_multiset(left_df, "from_name", "to_name") == {
        ("Quay", None): 2,
        (None, "Quay"): 1,
    }
    assert collect_multiset(inner_df) == {(1, 2, "Quay", None): 1}
    labelled_df = joins.join_lookup(
        trips, zones, ("stop", "id"), {"label": "name"}, defaults={"label": "?"}
    )
    assert collect_multiset(labelled_df, "label") == {"?": 2, "Quay": 1}


def test_key_matching_is_null_safe_and_preserves_duplicates(spark):
    left_df = frame(
        spark, "a INT, b INT", (1, None), (1, None), (None, 1), (0, 1), (0, 1)
    )
    right_df = frame(spark, "a INT, b INT", (1, None), (1, None), (None, 1))
    assert collect_multiset(joins.anti_join(left_df, right_df, ["a", "b"])) == {
        (0, 1): 2
    }
    assert collect_multiset(joins.semi_join(left_df, right_df, ["a", "b"])) == {
        (1, None): 2,
        (None, 1): 1,
    }
    assert collect_multiset(
        joins.mark_matches(left_df, right_df, ["a", "b"], "known"), "known"
    ) == {True: 3, False: 2}


def test_keep_least_preserves_ties(spark):
    df = frame(
        spark,
        "id STRING, month INT",
        ("a", 2),
        ("a", 1),
        ("a", 1),
        ("b", 3),
        (None, 2),
        (None, 4),
    )
    assert collect_multiset(joins.keep_least(df, ["id"], "month")) == {
        ("a", 1): 2,
        ("b", 3): 1,
        (None, 2): 1,
    }


def test_dedup_first_keeps_one_whole_row_per_key(spark):
    df = frame(
        spark,
        "k INT, a INT, b INT",
        (1, None, 0),
        (1, 5, 1),
        (1, 5, 2),
        (None, 7, 7),
        (None, 6, None),
    )
    assert collect_multiset(
        dedup_first(df, ["k"], ["a NULLS LAST", "b DESC"])
    ) == Counter([(1, 5, 2), (None, 6, None)])


def test_dedup_latest_keeps_latest_version(spark):
    df = frame(
        spark, "v INT, tip DOUBLE", (1, 0.0), (2, -0.0), (3, None), (4, None), (1, 1.0)
    )
    assert collect_multiset(dedup_latest(df, "v")) == Counter(
        [(2, 0.0), (4, None), (1, 1.0)]
    )
