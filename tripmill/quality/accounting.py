"""Audit reports that show which rows each load rule keeps, drops or incorrectly merges."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from tripmill.functions.conversion import lenient_cast
from tripmill.functions.keys import concat_as_text, row_hash, to_whole_second_text
from tripmill.functions.quoting import identifier, literal
from tripmill.functions.times import to_date, file_month, month_of, within
from tripmill.models.interval import REQUIRED_AMOUNTS, filter_valid_extracts
from tripmill.models.mart import TRIP_KEY
from tripmill.operators.aggregates import unpivot_sql, summarize
from tripmill.operators.columns import create_literal_df, union_by_name
from tripmill.operators.filters import filter_not_null, valid_amounts_condition
from tripmill.operators.joins import semi_join
from tripmill.operators.ranking import dedup_latest
from tripmill.periods import Interval
from tripmill.schemas import DATE, FACT_TRIPS, TIMESTAMP_NTZ, build_schema
from tripmill.scratch import materialized

# Composite key that identifies a raw record when merging monthly files.
RECORD_KEY = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
)


def cast_failures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct non-null value of the string ``columns`` with its row count and integer cast.

    A null ``lenient_value`` means that a lenient cast loses the value and a strict cast fails.
    """
    values_df = df.selectExpr(
        unpivot_sql(
            {"column_name": literal(name), "raw_value": identifier(name)}
            for name in columns
        )
    )
    counts_df = summarize(
        values_df.filter("raw_value IS NOT NULL"),
        values_df.columns,
        row_count="count(*)",
    )
    cast_expr = lenient_cast("raw_value", "string", "bigint")
    return counts_df.selectExpr(
        *values_df.columns,
        f"{cast_expr} AS lenient_value",
        f"{cast_expr} IS NULL AS strict_fails",
        "row_count",
    )


def late_arrivals(trips_df: DataFrame) -> DataFrame:
    """Count rows by service, file month and pickup month. Months with late-arriving rows need a backfill."""
    daily_df = summarize(
        trips_df,
        ["taxi_type", "source_file", f"{to_date('pickup_datetime')} AS day"],
        rows="count(*)",
    )
    monthly_df = summarize(
        daily_df,
        [
            "taxi_type",
            f"{file_month('source_file')} AS file_month",
            f"{month_of('day')} AS pickup_month",
        ],
        row_count="sum(rows)",
        pickup_days="count(DISTINCT day)",
    )
    months_late_expr = "(year(file_month) - year(pickup_month)) * 12L + month(file_month) - month(pickup_month)"
    return monthly_df.selectExpr(
        "taxi_type",
        "file_month",
        "pickup_month",
        f"{months_late_expr} AS months_late",
        "row_count",
        "pickup_days",
    )


def row_hash_collisions(trips_df: DataFrame) -> DataFrame:
    """Find row hashes shared by distinct records, which would cause a merge on the hash to skip valid trips.

    Nearly all hash inputs are unique. A first pass over fingerprints finds the duplicated ones, so
    the expensive distinct counts run only on those rows.
    """
    hash_inputs = [
        to_whole_second_text(name) if name.endswith("datetime") else name
        for name in RECORD_KEY
    ]
    trips_df = trips_df.selectExpr(
        "*", f"xxhash64(taxi_type, {concat_as_text(hash_inputs)}) AS fingerprint"
    )
    duplicates_df = materialized(
        summarize(trips_df, ["fingerprint"], rows="count(*)").filter("rows > 1")
    )
    return summarize(
        semi_join(trips_df, duplicates_df, ["fingerprint"]),
        ["taxi_type", f"{row_hash(hash_inputs)} AS unique_row_id"],
        distinct_keys=f"count(DISTINCT struct({', '.join(RECORD_KEY)}))",
        row_count="count(*)",
        file_count="count(DISTINCT source_file)",
    ).filter("distinct_keys > 1")


def high_water_mark_losses(trips_df: DataFrame) -> DataFrame:
    """Count the new trips that a strict high-water mark would load and skip, by file month and service.

    Each trip is assigned to the first monthly file that contains it. The high-water mark is the latest
    pickup across both services in earlier files, so one far-future pickup causes trips in all later
    files to be skipped.
    """
    dated_df = filter_not_null(trips_df, ["vendor_id", "pickup_datetime"]).selectExpr(
        *TRIP_KEY, f"{file_month('source_file')} AS file_month"
    )
    max_pickups = sorted(
        summarize(dated_df, ["file_month"], pickup="max(pickup_datetime)").collect()
    )
    previous_marks = [None, *accumulate((row.pickup for row in max_pickups), max)]
    high_water_marks_df = create_literal_df(
        trips_df.sparkSession,
        zip((row.file_month for row in max_pickups), previous_marks),
        build_schema(file_month=DATE, high_water_mark=TIMESTAMP_NTZ),
    )
    first_seen_df = summarize(dated_df, TRIP_KEY, file_month="min(file_month)")
    return summarize(
        first_seen_df.join(high_water_marks_df, "file_month"),
        ["file_month", "service_type", "high_water_mark"],
        new_trips="count(*)",
        admitted_trips="count_if(high_water_mark IS NULL OR pickup_datetime > high_water_mark)",
        lost_trips="count_if(pickup_datetime <= high_water_mark)",
    )


def lookback_sizing(trips_df: DataFrame, lookback_days: Sequence[int]) -> DataFrame:
    """Compute the share of late-arriving trips a monthly run would recover, by service and lookback window.

    A trip is late if its pickup precedes the month of the first file that contains it. The run for
    that month looks back ``lookback_days`` from the start of the month.
    """
    valid_df = filter_not_null(trips_df, ["vendor_id", "pickup_datetime"])
    first_seen_df = summarize(
        valid_df, TRIP_KEY, file_month=f"min({file_month('source_file')})"
    )
    days_late_expr = f"datediff(file_month, {to_date('pickup_datetime')}) AS days_late"
    delays_df = summarize(
        first_seen_df, ["service_type", days_late_expr], trips="count(*)"
    )
    lookback_literals = ", ".join(f"{int(days)}L" for days in lookback_days)
    return summarize(
        delays_df.selectExpr(
            "*", f"explode(array({lookback_literals})) AS lookback_days"
        ),
        ["service_type", "lookback_days"],
        trip_count="sum(trips)",
        late_trips="sum(IF(days_late > 0, trips, 0))",
        recovered_trips="sum(IF(days_late BETWEEN 1 AND lookback_days, trips, 0))",
    ).selectExpr("*", "try_divide(recovered_trips, late_trips) AS recovered_share")


def fact_drift(stored_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Measure drift between an incremental fact table and a full rebuild, by service and pickup month.

    A trip is *stale* if its values differ between the two, *missing* if it is only in the rebuild, and
    *surplus* if it is only in the stored table. Keys and 64-bit hashes are shuffled instead of full rows.
    """

    def hash_rows(fact_df: DataFrame, hash_column: str) -> DataFrame:
        hash_inputs = ", ".join(
            f"{name} IS NULL, {name}" for name in FACT_TRIPS.names if name != "trip_id"
        )
        return fact_df.selectExpr(
            *TRIP_KEY, f"xxhash64({hash_inputs}) AS {hash_column}"
        )

    unioned_df = union_by_name(
        [hash_rows(stored_df, "stored"), hash_rows(rebuilt_df, "rebuilt")]
    )
    return summarize(
        summarize(unioned_df, TRIP_KEY, stored="max(stored)", rebuilt="max(rebuilt)"),
        ["service_type", f"{month_of('pickup_datetime')} AS pickup_month"],
        current_trips="count_if(stored = rebuilt)",
        stale_trips="count_if(stored != rebuilt)",
        missing_trips="count_if(stored IS NULL)",
        surplus_trips="count_if(rebuilt IS NULL)",
    )


def mart_reconciliation(raw_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Break down raw counts and revenue into null-vendor, duplicate and fact rows, by service and pickup month."""
    group_keys = ["service_type", f"{month_of('pickup_datetime')} AS pickup_month"]
    stage_expr = "IF(vendor_id IS NULL, 'no_vendor', 'staged') AS stage"
    stage_totals_df = summarize(
        raw_df, [*group_keys, stage_expr], rows="count(*)", amount="sum(total_amount)"
    ).unionByName(
        summarize(
            fact_df,
            [*group_keys, "'fact' AS stage"],
            rows="count(*)",
            amount="sum(total_amount)",
        )
    )
    # Use a signed sum for duplicates: subtracting two max-precision decimals would lose a digit of scale.
    category_templates = {
        "raw": "IF(stage != 'fact', {0}, NULL)",
        "no_vendor": "IF(stage = 'no_vendor', {0}, NULL)",
        "duplicate": "CASE stage WHEN 'staged' THEN {0} WHEN 'fact' THEN -{0} END",
        "fact": "IF(stage = 'fact', {0}, NULL)",
    }
    agg_exprs = {
        f"{category}_{measure}": f"coalesce(sum({template.format(measure)}), 0)"
        for measure in ("rows", "amount")
        for category, template in category_templates.items()
    }
    return summarize(stage_totals_df, ["service_type", "pickup_month"], **agg_exprs)


def staging_funnel(extracts_df: DataFrame, interval: Interval) -> DataFrame:
    """Count the out-of-interval, invalid, superseded and staged rows in each extraction."""
    group_keys = ["taxi_type", "extracted_at"]
    in_interval = within("pickup_datetime", interval)
    ingested_df = summarize(
        extracts_df,
        group_keys,
        ingested="count(*)",
        inside=f"count_if({in_interval})",
        valid=f"count_if({in_interval} AND {valid_amounts_condition(REQUIRED_AMOUNTS)})",
    )
    staged_df = summarize(
        dedup_latest(filter_valid_extracts(extracts_df, interval), "extracted_at"),
        group_keys,
        staged="count(*)",
    )
    return summarize(
        union_by_name([ingested_df, staged_df]).fillna(0),
        group_keys,
        ingested_rows="sum(ingested)",
        outside_rows="sum(ingested - inside)",
        invalid_rows="sum(inside - valid)",
        superseded_rows="sum(valid - staged)",
        staged_rows="sum(staged)",
    )
