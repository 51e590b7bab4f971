"""Zone-level analytics: PageRank centrality and clustering by hourly demand."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tripmill.errors import JobError
from tripmill.models.mart import join_zones
from tripmill.operators.aggregates import summarize
from tripmill.operators.pagerank import pagerank
from tripmill.scratch import materialized

HOURS = range(24)

_KMEANS_SEEDS = range(20)
_KMEANS_MAX_ITERATIONS = 500


def compute_zone_pagerank(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's outbound and inbound trip counts and PageRank, using only trips between known zones."""
    routes = summarize(
        fact, ["pickup_location_id", "dropoff_location_id"], weight="count(*)"
    )
    edges = materialized(
        join_zones(routes, zones, columns=[], how="inner").toDF(
            "source", "target", "weight"
        )
    )
    trip_counts = summarize(
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, leaving, arriving)"
        ),
        ["node"],
        trips_out="sum(leaving)",
        trips_in="sum(arriving)",
    )
    nodes = zones.selectExpr("location_id AS node", "zone")
    ranked = nodes.join(trip_counts, "node", "left").join(
        pagerank(nodes, edges), "node"
    )
    return ranked.fillna(0, ["trips_out", "trips_in"]).withColumnRenamed(
        "node", "location_id"
    )


def build_demand_profiles(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the trip count, earliest peak hour and 24 hourly shares for each known zone with timestamped pickups."""
    hourly_counts = summarize(
        fact.filter("pickup_datetime IS NOT NULL"),
        ["pickup_location_id", "hour(pickup_datetime) AS hour"],
        trips="count(*)",
    )
    return summarize(
        join_zones(hourly_counts, zones, columns=[], ends=["pickup"], how="inner"),
        ["pickup_location_id AS location_id"],
        trip_count="sum(trips)",
        by_hour="map_from_entries(collect_list(struct(hour, trips)))",
    ).selectExpr(
        "location_id",
        "trip_count",
        f"transform(sequence(0, {HOURS[-1]}), hour -> coalesce(by_hour[hour], 0) / trip_count) AS profile",
        "array_position(profile, array_max(profile)) - 1 AS peak_hour",
    )


def cluster_zones_by_demand(fact: DataFrame, zones: DataFrame, k: int = 4) -> DataFrame:
    """Group zones into ``k`` clusters with k-means on :func:`build_demand_profiles`, weighting all zones equally.

    Fewer clusters are returned only if there are fewer than ``k`` distinct profiles. Cluster ids start
    at 0 and are ordered by each cluster's minimum location id.
    """
    profiles = materialized(build_demand_profiles(fact, zones))
    assignments = _assign_clusters(
        profiles, min(k, profiles.select("profile").distinct().count())
    )
    centroids = summarize(
        assignments,
        ["cluster"],
        first_location="min(location_id)",
        centre=f"array({', '.join(f'avg(profile[{hour}])' for hour in HOURS)})",
    )
    first_locations = sorted(
        row.first_location for row in centroids.select("first_location").collect()
    )
    squared_diffs = (
        "zip_with(profile, centre, (share, mean) -> (share - mean) * (share - mean))"
    )
    return assignments.join(centroids, "cluster").selectExpr(
        "location_id",
        "trip_count",
        "peak_hour",
        f"array_position(array({', '.join(map(str, first_locations))}), first_location) - 1 AS cluster_id",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance_to_centre",
    )


def _assign_clusters(profiles: DataFrame, k: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed if the initialization leaves a cluster empty."""
    if k <= 1:
        return profiles.selectExpr("*", "0 AS cluster")
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(
        predictionCol="cluster", k=k, tol=1e-9, maxIter=_KMEANS_MAX_ITERATIONS
    )
    for seed in _KMEANS_SEEDS:
        model = kmeans.setSeed(seed).fit(features_df)
        if all(model.summary.clusterSizes):
            return model.transform(features_df)
    raise JobError(
        f"k-means found no {k} non-empty clusters from {len(_KMEANS_SEEDS)} starts"
    )
