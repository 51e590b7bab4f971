"""Build the trip mart: staging and intermediate views, the star schema, the revenue report, and quality checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from tripmill.errors import JobError
from tripmill.models import mart, staging
from tripmill.operators.aggregates import summarize
from tripmill.operators.columns import add_constant_columns, union_all
from tripmill.periods import Interval
from tripmill.quality.checks import CheckReport
from tripmill.quality.contract import enforce_contract
from tripmill.quality.suites import MART_CHECKS
from tripmill.schemas import DECIMAL, FACT_TRIPS, TIME_COLUMNS
from tripmill.scratch import materialized
from tripmill.tables.catalog import Warehouse
from tripmill.tables.incremental import (
    merge_above_high_water_mark,
    get_merge_lower_bound,
)
from tripmill.tables.layout import Grain
from tripmill.tables.table import Table

MART_SOURCES = (
    "green_tripdata",
    "yellow_tripdata",
    "fhv_tripdata",
    "payment_type_lookup",
    "taxi_zones",
)

# Pickup interval used to filter the taxi trips for each build target.
TARGETS = {"prod": None, "dev": Interval.of("2019-01-01", "2019-02-01")}


def refresh_fact(
    table: Table,
    fact_df: DataFrame,
    full_refresh: bool = False,
    lookback: timedelta = timedelta(),
    grain: Grain = "month",
    gathered: bool = False,
) -> Table:
    """Refresh the fact table from ``fact_df``, which must match the declared schema.

    The first run and a full refresh write all trips, partitioned by ``grain``. Incremental runs upsert
    on ``trip_id`` only the trips picked up after the high-water mark (the latest stored pickup) minus
    ``lookback``. Without a lookback, late-arriving trips and corrections are missed until the next full
    refresh. Set ``gathered`` to skip the shuffle on write when ``fact_df`` is already partitioned by
    pickup time, for example by :func:`mart.in_pickup_ranges`.
    """
    enforce_contract(fact_df, FACT_TRIPS)
    if full_refresh or not table.exists():
        return table.replace(
            fact_df, mart.get_fact_layout(grain), FACT_TRIPS, gathered=gathered
        )
    merge_above_high_water_mark(table, fact_df, ["trip_id"], lookback, gathered)
    return table


@dataclass(frozen=True)
class MartBuild:
    """Published models by layer, with check results. A failed check fails the run but leaves the models published."""

    layers: Mapping[str, list[Table]]
    checks: CheckReport

    def model(self, name: str) -> Table:
        """Return the published model with the given name."""
        return {
            table.name: table for tables in self.layers.values() for table in tables
        }[name]

    def summary(self) -> DataFrame:
        """Return one row per model: layer, materialization, row count, total amount, and checks run and failed."""
        return union_all(
            self._describe(layer, table)
            for layer, tables in self.layers.items()
            for table in tables
        )

    def _describe(self, layer: str, table: Table) -> DataFrame:
        df = (
            self.checks.models[table.name]
            if table.name in self.checks.models
            else table.scan()
        )
        sum_exprs = [
            f"sum({name})" for name in df.columns if name.endswith("total_amount")
        ]
        total_expr = (
            sum_exprs[0] if sum_exprs else f"CAST(NULL AS {DECIMAL.simpleString()})"
        )
        results = [
            result for result in self.checks.results if result.model == table.name
        ]
        return add_constant_columns(
            summarize(df, [], row_count="count(*)", total_amount=total_expr),
            model=table.name,
            layer=layer,
            materialized="table" if layer == "marts" else "view",
        ).selectExpr(
            "model",
            "layer",
            "materialized",
            "row_count",
            "total_amount",
            f"{len(results)}L AS checks_run",
            f"{sum(not result.passed for result in results)}L AS checks_failed",
        )


def build_mart(
    sources: Mapping[str, Table],
    warehouse: Warehouse,
    target: str = "prod",
    full_refresh: bool = False,
    lookback: timedelta = timedelta(),
    grain: Grain = "month",
) -> MartBuild:
    """Build every model from the :data:`MART_SOURCES`, then run the checks and store their results.

    Each target has its own namespaces, ``{target}_staging``, ``{target}_intermediate`` and
    ``{target}_marts``, so development builds are isolated from production. The fact table is incremental;
    see :func:`refresh_fact` for the last three arguments.
    """
    pickup_interval = TARGETS[target]
    layers = ("staging", "intermediate", "marts")
    staging_ns, intermediate_ns, marts_ns = (
        warehouse.namespace(f"{target}_{layer}") for layer in layers
    )

    green = staging.stg_green.publish(
        staging_ns, sources["green_tripdata"], pickups=pickup_interval
    )
    yellow = staging.stg_yellow.publish(
        staging_ns, sources["yellow_tripdata"], pickups=pickup_interval
    )
    fhv = staging.stg_fhv.publish(staging_ns, sources["fhv_tripdata"])
    unioned = mart.trips_unioned.publish(intermediate_ns, green, yellow)
    deduped = mart.trips_deduped.publish(
        intermediate_ns, unioned, sources["payment_type_lookup"]
    )

    zones = marts_ns.table("dim_zones").replace(
        mart.dim_zones(sources["taxi_zones"].read())
    )
    fact = marts_ns.table("fct_trips")
    lower_bound = (
        None
        if full_refresh or not fact.exists()
        else get_merge_lower_bound(fact, lookback)
    )
    trips_df = (
        _repartition_and_dedup_trips(unioned.read(), sources)
        if lower_bound is None
        else read_trips_after(sources, lower_bound, pickup_interval)
    )
    refresh_fact(
        fact,
        mart.fct_trips(trips_df, zones.read()),
        full_refresh,
        lookback,
        grain,
        gathered=True,
    )
    revenue = marts_ns.table("monthly_zone_revenue").replace(
        mart.monthly_zone_revenue(fact.read())
    )
    return MartBuild(
        {
            "staging": [green, yellow, fhv],
            "intermediate": [unioned, deduped],
            "marts": [zones, fact, revenue],
        },
        check_mart(sources["payment_type_lookup"], warehouse, target),
    )


def read_trips_after(
    sources: Mapping[str, Table], lower_bound: str, interval: Interval | None = None
) -> DataFrame:
    """Return deduplicated trips picked up after the SQL expression ``lower_bound``, partitioned by pickup time.

    Reads the raw tables directly because the published views hide their partitions and prevent partition pruning.
    """
    green_df, yellow_df = (
        model(
            sources[f"{service}_tripdata"].read_after(
                TIME_COLUMNS[service][0], lower_bound
            ),
            pickups=interval,
        )
        for service, model in (
            ("green", staging.stg_green),
            ("yellow", staging.stg_yellow),
        )
    )
    return _repartition_and_dedup_trips(
        mart.trips_unioned(green_df, yellow_df), sources
    )


def check_mart(
    payment_types: Table,
    warehouse: Warehouse,
    target: str = "prod",
    models: Sequence[str] = (),
) -> CheckReport:
    """Run :func:`check_stored_models` on a target's ``models`` (all by default) and store the results."""
    marts_ns = warehouse.namespace(f"{target}_marts")
    tables = {
        "payment_type_lookup": payment_types,
        "trips_deduped": warehouse.namespace(f"{target}_intermediate").table(
            mart.trips_deduped.name
        ),
        "dim_zones": marts_ns.table("dim_zones"),
        "fct_trips": marts_ns.table("fct_trips"),
    }
    return check_stored_models(tables, models, store=marts_ns.table("check_results"))


def check_stored_models(
    tables: Mapping[str, Table], models: Sequence[str] = (), store: Table | None = None
) -> CheckReport:
    """Run the declared checks for ``models`` (all ``tables`` by default) on the stored data, without rebuilding."""
    suite = MART_CHECKS.of_models(models or tables)
    if missing := [
        name
        for name in sorted(suite.models_read)
        if name not in tables or not tables[name].exists()
    ]:
        raise JobError(
            f"not built yet: {', '.join(str(tables.get(name, name)) for name in missing)}"
        )
    dfs = {name: tables[name].read() for name in suite.models_read}
    if "trips_deduped" in suite.checks:
        # The view re-ranks all records on every read, so materialize it once with only the checked columns.
        checked_columns = sorted(
            {check.column for check in suite.checks["trips_deduped"]}
        )
        dfs["trips_deduped"] = materialized(
            dfs["trips_deduped"].select(*checked_columns), compression="zstd"
        )
    return suite.run(dfs, store)


def _repartition_and_dedup_trips(
    trips_df: DataFrame, sources: Mapping[str, Table]
) -> DataFrame:
    return mart.trips_deduped(
        mart.in_pickup_ranges(trips_df), sources["payment_type_lookup"].read()
    )
