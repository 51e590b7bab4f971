"""Detect changes between extractions of a trip. Staging keeps every valid version, so each revision adds a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmill.functions.quoting import identifier, literal
from tripmill.models.interval import BUSINESS_COLUMNS
from tripmill.operators.aggregates import unpivot_sql, summarize
from tripmill.operators.columns import replace_nan_with_null

EXTRACTED_TRIP_KEY = ("taxi_type", "vendor_id", "pickup_datetime", "pu_location_id")


def trip_revisions(extracts_df: DataFrame) -> DataFrame:
    """Return one row per trip and extraction whose records differ from the trip's previous extraction.

    A record is a distinct combination of the business columns, treating NaN as null and negative zero as zero.
    The result contains the trip key, both extraction timestamps, the counts of added and removed records, and
    ``changed_columns``, a sorted, comma-separated list of the columns whose value sets differ. That list is
    empty when the records only combine the same values differently.

    Only extraction timestamps and column names are collected into arrays, so the records of a skewed key
    (for example, one caused by a clock reset) are never collected into a single row.
    """
    value_columns = [
        name for name in BUSINESS_COLUMNS if name not in EXTRACTED_TRIP_KEY
    ]
    revision_key = ["trip", "extracted_at", "previous_extracted_at"]
    unpivoted_df = _compare_successive_extracts(extracts_df, value_columns).selectExpr(
        *revision_key,
        "in_older",
        "in_newer",
        unpivot_sql(
            {"column_name": literal(name), "value": f"STRING({identifier(name)})"}
            for name in value_columns
        ),
    )
    value_diffs_df = summarize(
        unpivoted_df,
        [*revision_key, "column_name", "value"],
        differs="any(in_older) != any(in_newer)",
        added="count_if(NOT in_older)",
        removed="count_if(NOT in_newer)",
    )
    # After the unpivot, each record is counted once per column, so divide by the number of columns.
    revisions_df = summarize(
        value_diffs_df,
        revision_key,
        records_added=f"sum(added) DIV {len(value_columns)}",
        records_removed=f"sum(removed) DIV {len(value_columns)}",
        changed_columns="array_join(sort_array(collect_set(column_name) FILTER (WHERE differs)), ',')",
    )
    return revisions_df.filter("records_added + records_removed > 0").selectExpr(
        "trip.*", "* EXCEPT (trip)"
    )


def _compare_successive_extracts(
    extracts_df: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Return the records in each pair of consecutive extractions of a trip, flagged ``in_older`` and ``in_newer``.

    Full rows are shuffled once to deduplicate records. Trips that are unchanged across all their
    extractions (the vast majority) are then filtered out.
    """
    records_df = summarize(
        replace_nan_with_null(extracts_df),
        [f"struct({', '.join(EXTRACTED_TRIP_KEY)}) AS trip", *value_columns],
        held_at="collect_set(extracted_at)",
    )
    trip_runs_df = summarize(
        records_df.selectExpr(
            "trip", "size(held_at) AS times_held", "explode(held_at) AS run"
        ),
        ["trip"],
        runs="sort_array(collect_set(run))",
        least_held="min(times_held)",
    )
    run_pairs_df = trip_runs_df.filter("least_held < size(runs)").selectExpr(
        "trip",
        "inline(arrays_zip(slice(runs, 1, size(runs) - 1), slice(runs, 2, size(runs)))) "
        "AS (previous_extracted_at, extracted_at)",
    )
    flagged_df = records_df.join(run_pairs_df, "trip").selectExpr(
        "*",
        "array_contains(held_at, previous_extracted_at) AS in_older",
        "array_contains(held_at, extracted_at) AS in_newer",
    )
    return flagged_df.filter("in_older OR in_newer")
