"""Fast estimates from raw trip scans, for sizing a build and monitoring drift.

Only sketches and partial aggregates are shuffled, never the trip rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tripmill.functions.keys import to_text
from tripmill.functions.quoting import literal
from tripmill.functions.times import month_of
from tripmill.operators.aggregates import unpivot_sql, summarize
from tripmill.operators.filters import filter_not_null
from tripmill.operators.joins import join_summary
from tripmill.scratch import materialized

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
_LOG2_BUCKETS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_trips(trips_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trips by service and pickup month, plus an ``all`` rollup per service."""
    monthly_df = summarize(
        filter_not_null(trips_df, ["vendor_id", "pickup_datetime"]),
        ["service_type", f"{month_of('pickup_datetime')} AS month"],
        rows="count(*)",
        sketch=f"hll_sketch_agg(xxhash64(vendor_id, pickup_datetime, pickup_location_id), {_LOG2_BUCKETS})",
    )
    periods_df = monthly_df.selectExpr(
        "*",
        f"explode(array(substring_index({to_text('month')}, '-', 2), 'all')) AS period",
    )
    return summarize(
        periods_df,
        ["service_type", "period"],
        row_count="sum(rows)",
        approx_trips="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def approx_quantiles(
    trips_df: DataFrame,
    measures: Sequence[str],
    quantiles: Mapping[str, float] = QUANTILES,
    relative_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate quantiles of each measure by service and pickup month.

    Each quantile is an actual input value, with a rank error of at most ``relative_error`` times the group
    size. The sketch stores doubles, which cannot represent every decimal exactly, so a second scan recovers
    the original values.
    """
    group_keys = ["service_type", "pickup_month"]
    month_expr = f"{month_of('pickup_datetime')} AS pickup_month"
    dated_df = filter_not_null(trips_df, ["pickup_datetime"]).selectExpr(
        "*", month_expr
    )
    quantiles_expr = f"array({', '.join(map(literal, quantiles.values()))})"
    accuracy = round(1 / relative_error)
    sketch_exprs = {
        name: f"struct(count({name}) AS size, percentile_approx(DOUBLE({name}), {quantiles_expr}, {accuracy}) AS at)"
        for name in measures
    }
    unpivot_expr = unpivot_sql(
        {"measure": literal(name), "value_count": f"{name}.size"}
        | {label: f"{name}.at[{index}]" for index, label in enumerate(quantiles)}
        for name in measures
    )
    estimates_df = materialized(
        summarize(dated_df, group_keys, **sketch_exprs)
        .selectExpr(*group_keys, unpivot_expr)
        .filter("value_count > 0")
    )
    values_df = dated_df.selectExpr(
        *group_keys,
        unpivot_sql({"measure": literal(name), "value": name} for name in measures),
    )
    original_value_exprs = {
        label: f"min(IF(DOUBLE(value) = DOUBLE({label}), value, NULL))"
        for label in quantiles
    }
    return summarize(
        values_df.join(estimates_df, [*group_keys, "measure"]),
        [*group_keys, "measure", "value_count"],
        **original_value_exprs,
    )


def frequent_routes(trips_df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the pickup/dropoff pairs that make up at least ``min_share`` of a service's rows with non-null locations.

    Route cardinality is low, so each task's exact partial counts are as small as a sketch would be.
    """
    route_key = ["pickup_location_id", "dropoff_location_id"]
    counts_df = summarize(
        filter_not_null(trips_df, route_key),
        ["taxi_type", *route_key],
        approx_rows="count(*)",
    )
    with_total_df = join_summary(
        counts_df, ["taxi_type"], "true", total_rows="sum(approx_rows)"
    )
    return with_total_df.filter(f"approx_rows / total_rows >= {literal(min_share)}")
