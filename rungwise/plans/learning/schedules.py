"""Cluster players by the hours of the day in which they score."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    sqrt,
    struct,
    var_pop,
    when,
    zip_with,
)

from rungwise.plans.readings import compute_reading_deltas
from rungwise.sources.scratch import checkpoint
from rungwise.sources.tables import read_table

_HOURS = range(24)

Centroids = dict[int, list[float]]


def build_scoring_profiles(stats: DataFrame, min_increases: int) -> DataFrame:
    """Count each player's score increases and compute their distribution by UTC hour (``profile``)."""
    increases = (
        compute_reading_deltas(stats)
        .where(col("gain") > 0)
        .withColumn("hour", F.hour("ts"))
    )
    hourly_shares = [count_if(col("hour") == hour) / count("*") for hour in _HOURS]
    return (
        increases.groupBy("username")
        .agg(count("*").alias("rises"), array(*hourly_shares).alias("profile"))
        .where(col("rises") >= min_increases)
    )


def cluster_schedules(
    stats: DataFrame,
    num_clusters: int = 4,
    min_increases: int = 10,
    tolerance: float = 0.01,
) -> DataFrame:
    """Run k-means on player profiles and return each ``cluster`` and ``distance`` to its centroid.

    Clusters are initialized from each player's busiest block of hours, so the result is
    deterministic and never worse than that baseline. Lloyd's algorithm then runs until the relative
    improvement in inertia (the sum of squared distances) falls below ``tolerance``. Each iteration
    is a single aggregation that collects only per-cluster statistics.
    """
    profiles = checkpoint(build_scoring_profiles(stats, min_increases))
    block_costs = {
        block: -sum(
            col("profile")[hour]
            for hour in _HOURS
            if hour * num_clusters // 24 == block
        )
        for block in range(num_clusters)
    }
    assignment = _min_cost_cluster(block_costs)
    centroids, inertia = _compute_centroids(profiles, assignment)
    while inertia > 0:
        assignment = _min_cost_cluster(
            _squared_distances(
                _reseed_empty_clusters(profiles, centroids, num_clusters)
            )
        )
        previous_inertia, (centroids, inertia) = inertia, _compute_centroids(
            profiles, assignment
        )
        if inertia >= previous_inertia * (
            1 - tolerance if len(centroids) == num_clusters else 1
        ):
            break

    distance_cases = [
        when(col("cluster") == k, d) for k, d in _squared_distances(centroids).items()
    ]
    distance = sqrt(coalesce(*distance_cases, lit(0.0)))
    return (
        profiles.withColumn("cluster", assignment)
        .withColumn("distance", distance)
        .drop("profile")
    )


def _min_cost_cluster(costs: dict[int, Column]) -> Column:
    """Return the cluster with the minimum cost, breaking ties by lowest cluster id."""
    candidates = [
        struct(cost.alias("cost"), lit(k).alias("cluster")) for k, cost in costs.items()
    ]
    return array_min(array(*candidates))["cluster"]


def _squared_distances(centroids: Centroids) -> dict[int, Column]:
    def squared_distance(centroid: list[float]) -> Column:
        squared_diffs = zip_with(
            "profile", lit(centroid), lambda x, y: (x - y) * (x - y)
        )
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return {k: squared_distance(centroid) for k, centroid in centroids.items()}


def _compute_centroids(
    profiles: DataFrame, assignment: Column
) -> tuple[Centroids, float]:
    """Return the cluster centroids and the inertia (within-cluster sum of squared distances)."""
    hourly_stats = (
        profiles.select(assignment.alias("cluster"), "profile")
        .select("cluster", posexplode("profile").alias("hour", "share"))
        .groupBy("cluster", "hour")
        .agg(avg("share"), var_pop("share") * count("*"))
    )
    centroids, inertia = {}, 0.0
    for k, _, mean, sum_of_squares in sorted(hourly_stats.collect()):
        centroids.setdefault(k, []).append(mean)
        inertia += sum_of_squares
    return centroids, inertia


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Reseed each empty cluster with the profile farthest from its nearest centroid."""
    centroids = dict(centroids)
    for k in sorted(set(range(num_clusters)) - set(centroids)):
        min_squared_distance = array_min(array(*_squared_distances(centroids).values()))
        centroids[k] = profiles.orderBy(
            min_squared_distance.desc(), "username"
        ).first()["profile"]
    return centroids


def play_schedule_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players by the hours of the day in which they score."""
    return cluster_schedules(read_table(spark, data_dir, "division_stats"))
