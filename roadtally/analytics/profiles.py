"""Cluster cameras by their hourly traffic profile."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from roadtally.cluster import materialize

_HOURS = 24
# Smaller differences between shares are treated as floating-point error.
_CONVERGENCE_TOLERANCE = 1e-12


class _ClusterStats(NamedTuple):
    """Statistics for each non-empty cluster; ``means`` and ``variances`` have one column per hour."""

    names: list[int]
    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray


def cluster_camera_profiles(records: DataFrame, k: int = 4) -> DataFrame:
    """Run k-means on each camera's share of records per hour of day.

    Lloyd's algorithm starts with one cluster, splits the one with the highest inertia while there are
    fewer than ``k``, and runs until the centroids converge. It is deterministic, and each iteration
    collects only one row per cluster and hour. A cluster's ID is its smallest ``camera_id``.
    """
    shares_sql = ", ".join(
        f"sum(if(hour = {hour}, count, 0)) / sum(count)" for hour in range(_HOURS)
    )
    profiles = materialize(
        records.groupBy("camera_id", F.hour("timestamp").alias("hour"))
        .count()
        .groupBy("camera_id")
        .agg(F.sum("count").alias("n_records"), expr(f"array({shares_sql}) AS profile"))
    )

    centroids = np.zeros((1, _HOURS))
    while True:
        assignments = _assign_clusters(profiles, centroids)
        stats = _summarize_clusters(assignments)
        updated = _update_centroids(stats, k) if stats.names else centroids
        if (
            updated.shape == centroids.shape
            and np.abs(updated - centroids).max() < _CONVERGENCE_TOLERANCE
        ):
            break
        centroids = updated

    cluster_ids = lit(stats.names).cast("array<bigint>")
    return assignments.select(
        "camera_id",
        "n_records",
        cluster_ids[col("cluster")].alias("cluster_id"),
        "distance",
    )


def _assign_clusters(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the index of the nearest centroid as ``cluster`` and the Euclidean ``distance`` to it."""
    centroids_sql = ", ".join(
        f"array({', '.join(f'{share!r}D' for share in centroid)})"
        for centroid in centroids.tolist()
    )
    distance_sql = "sqrt(aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, d) -> sum + d))"
    candidates_sql = f"transform(array({centroids_sql}), (centre, i) -> struct({distance_sql} AS distance, i AS cluster))"
    return profiles.selectExpr("*", f"inline(array(array_min({candidates_sql})))")


def _summarize_clusters(assignments: DataFrame) -> _ClusterStats:
    aggs = [
        "min(camera_id) AS name",
        "count(*) AS size",
        "avg(share) AS mean",
        "var_pop(share) AS var",
    ]
    rows = sorted(
        assignments.selectExpr(
            "cluster", "camera_id", "posexplode(profile) AS (hour, share)"
        )
        .groupBy("cluster", "hour")
        .agg(*map(expr, aggs))
        .collect()
    )
    return _ClusterStats(
        names=[row.name for row in rows[::_HOURS]],
        sizes=np.array([row.size for row in rows[::_HOURS]]),
        means=np.reshape([row.mean for row in rows], (-1, _HOURS)),
        variances=np.reshape([row.var for row in rows], (-1, _HOURS)),
    )


def _update_centroids(stats: _ClusterStats, k: int) -> np.ndarray:
    """Return the cluster means as the new centroids.

    If there are fewer than ``k``, split the cluster with the highest inertia along its highest-variance hour.
    """
    means = stats.means
    split_idx = np.argmax(stats.sizes * stats.variances.sum(axis=1))
    stddevs = np.sqrt(stats.variances[split_idx])
    if len(means) >= k or stddevs.max() < _CONVERGENCE_TOLERANCE:
        return means
    offset = np.eye(_HOURS)[stddevs.argmax()] * stddevs.max() / 1000
    return np.vstack(
        [
            np.delete(means, split_idx, axis=0),
            means[split_idx] - offset,
            means[split_idx] + offset,
        ]
    )
