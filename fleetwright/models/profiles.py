"""Cluster warehouses by their hourly demand profile using k-means.

K-means is prone to poor local optima, so it is run many times and the best run is kept. The runs share
table scans: each pass over the profiles initializes or updates the centroids of all runs at once.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.operators.forecast.riders import (
    aggregate_by_hour,
    filter_valid_forecast,
)
from fleetwright.shifts import HOURS_PER_DAY
from fleetwright.sources.scratch import materialize

NUM_RESTARTS = 40

# A run has converged when an iteration reduces its cost (total squared distance) by less than this fraction.
CONVERGENCE_TOLERANCE = 1e-3


def build_day_profiles(forecast: DataFrame) -> DataFrame:
    """Return each warehouse's ``profile`` (share of total orders by hour) and earliest ``peak_hour``."""
    orders = F.col("forecasted_orders")
    warehouse_totals = (
        filter_valid_forecast(forecast)
        .filter(orders > 0)
        .groupBy("warehouse")
        .agg(
            aggregate_by_hour(F.sum, orders).alias("by_hour"),
            F.sum(orders).alias("total"),
        )
    )
    return warehouse_totals.select(
        "warehouse",
        (F.array_position("by_hour", F.array_max("by_hour")) - 1)
        .cast("int")
        .alias("peak_hour"),
        F.transform(
            "by_hour", lambda count: F.coalesce(count, F.lit(0)) / F.col("total")
        ).alias("profile"),
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int, num_restarts: int = NUM_RESTARTS
) -> DataFrame:
    """Add each warehouse's ``cluster``, and the squared ``distance`` to that cluster's mean profile."""
    profiles = materialize(profiles, "day-profiles")
    weighted_profiles = materialize(
        profiles.groupBy("profile").agg(F.count("*").alias("weight")), "day-shapes"
    )
    centroids, means = _fit_best_run(
        weighted_profiles,
        _init_centroids(weighted_profiles, num_clusters, num_restarts),
    )
    assigned = profiles.withColumn(
        "cluster", _nearest_centroid(_array_literal(centroids))["cluster"]
    )
    return assigned.withColumn(
        "distance", _squared_distance(F.get(_array_literal(means), "cluster"))
    ).drop("profile")


def _init_centroids(
    weighted_profiles: DataFrame, num_clusters: int, num_restarts: int
) -> np.ndarray:
    """Return k-means++ centroids indexed by (run, cluster, hour), with at most one cluster per distinct profile.

    Weighted sampling divides an exponential draw by each row's weight and picks the row with the minimum.
    """
    centroids = np.zeros((num_restarts, 0, HOURS_PER_DAY))
    for cluster in range(num_clusters):
        sampling_weight = F.col("weight") * F.coalesce(
            F.col("nearest.distance"), F.lit(1.0)
        )
        uniform = (
            F.shiftrightunsigned(F.xxhash64("profile", "run", F.lit(cluster)), 12) + 0.5
        ) / 2.0**52
        sampled_profile = F.min_by("profile", -F.log(uniform) / sampling_weight)
        samples = sorted(
            _assign_clusters_per_run(weighted_profiles, centroids)
            .filter(sampling_weight > 0)
            .groupBy("run")
            .agg(sampled_profile)
            .collect()
        )
        if not samples:
            break
        centroids = np.concatenate(
            [centroids, np.array([centroid for _, centroid in samples])[:, None]],
            axis=1,
        )
    return centroids


def _fit_best_run(
    weighted_profiles: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate all runs to convergence and return the centroids and cluster means of the lowest-cost run."""
    converged_runs = []
    while len(centroids):
        sizes, means, costs = _compute_cluster_stats(weighted_profiles, centroids)
        improvements = (sizes * ((means - centroids) ** 2).sum(axis=2)).sum(axis=1)
        converged = improvements <= CONVERGENCE_TOLERANCE * costs + np.finfo(float).eps
        converged_runs += zip(
            (costs - improvements)[converged], centroids[converged], means[converged]
        )
        centroids = means[~converged]
    return min(converged_runs, key=lambda run: run[0])[1:]


def _compute_cluster_stats(
    weighted_profiles: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each cluster's size and mean, and each run's total squared distance, in a single pass."""
    weight = F.col("weight")
    mean = F.array(
        *(
            F.expr(f"sum(weight * profile[{hour}]) / sum(weight)")
            for hour in range(HOURS_PER_DAY)
        )
    )
    by_cluster = _assign_clusters_per_run(weighted_profiles, centroids).groupBy(
        "run", "nearest.cluster"
    )
    stats = by_cluster.agg(
        F.sum(weight), mean, F.sum(weight * F.col("nearest.distance"))
    )
    sizes = np.zeros(centroids.shape[:2])
    means = centroids.copy()
    costs = np.zeros(len(centroids))
    for run, cluster, size, centroid, cost in sorted(stats.collect()):
        sizes[run, cluster], means[run, cluster] = size, centroid
        costs[run] += cost
    return sizes, means, costs


def _assign_clusters_per_run(
    weighted_profiles: DataFrame, centroids: np.ndarray
) -> DataFrame:
    with_centroids = weighted_profiles.select(
        "*", F.posexplode(_array_literal(centroids)).alias("run", "centres")
    )
    return with_centroids.withColumn("nearest", _nearest_centroid(F.col("centres")))


def _array_literal(values: np.ndarray) -> Column:
    """Build a nested array literal. Passing it as JSON takes one JVM call instead of one per element."""
    return F.from_json(
        F.lit(json.dumps(values.tolist())),
        "array<" * values.ndim + "double" + ">" * values.ndim,
    )


def _squared_distance(centroid: Column) -> Column:
    diffs = F.zip_with(
        "profile", centroid, lambda share, centroid_share: share - centroid_share
    )
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)


def _nearest_centroid(centroids: Column) -> Column:
    def build_candidate(centroid: Column, cluster: Column) -> Column:
        return F.struct(
            _squared_distance(centroid).alias("distance"), cluster.alias("cluster")
        )

    return F.array_min(F.transform(centroids, build_candidate))
