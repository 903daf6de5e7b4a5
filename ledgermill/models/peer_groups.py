"""Cluster companies into peer groups by running k-means on their business profiles.

MLlib's k-means initializes from a sample that depends on partitioning. This implementation
initializes from a fixed-size grid summary and uses exact sums, so the result is deterministic.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    count,
    floor,
    lit,
    stddev_pop,
    struct,
)

from ledgermill.analytics.fundamentals import (
    PROFILE_RATIOS,
    build_business_profiles,
    load_fundamentals,
)
from ledgermill.functions.amounts import clip
from ledgermill.matching.peers import distance_to
from ledgermill.sources.workspace import (
    log,
    materialize,
    resolve_output_folder,
    write_table,
)

# The grid summary has at most (_GRID_STEPS + 2) ** 4 cells, regardless of the number of stocks.
_GRID_STEPS = 12
_N_STARTS = 20
_GRID_ITERATIONS = 25
_MAX_ITERATIONS = 60
# The fit has converged once no centroid moves by more than this fraction of the centroids' range.
_CONVERGENCE_TOLERANCE = 2e-3
_DISTANCE_EPSILON = 1e-12


def peer_groups(profiles: DataFrame, n_groups: int) -> DataFrame:
    """Add a ``cluster_id`` to the output of `build_business_profiles`, which is scanned once per iteration."""
    centroids = _init_centroids(profiles, n_groups)
    if not len(centroids):
        return profiles.withColumn("cluster_id", lit(0))
    for _ in range(_MAX_ITERATIONS):
        previous = _fill_missing_centroids(profiles, centroids, n_groups)
        centroids, _ = _collect_centroids(profiles, _nearest_centroid(previous))
        if (
            previous.shape == centroids.shape
            and np.abs(previous - centroids).max()
            <= _CONVERGENCE_TOLERANCE * np.ptp(centroids, axis=0).max()
        ):
            break
    else:
        log.warning(
            "The peer groups were still moving after %d passes.", _MAX_ITERATIONS
        )
    return profiles.withColumn("cluster_id", _nearest_centroid(previous))


def cluster_peer_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_groups: int = 5
) -> DataFrame:
    """Cluster stocks into peer groups, since the stock list has no industry field, and save the mean profiles."""
    assignments = peer_groups(
        materialize(build_business_profiles(load_fundamentals(spark, data_dir))),
        n_groups,
    )
    path = f"{resolve_output_folder(spark, 'peer-groups', out_dir)}/groups"
    groups = write_table(_mean_profiles(assignments, col("cluster_id")), path)
    distance = distance_to([col(f"mean_{name}") for name in PROFILE_RATIOS]).alias(
        "distance"
    )
    return assignments.join(broadcast(groups), "cluster_id").select(
        "stock_code", "period_end", "cluster_id", distance
    )


def _mean_profiles(profiles: DataFrame, group: Column) -> DataFrame:
    size = count("*")
    totals = {
        name: F.sum(col(name).cast("decimal(18, 15)")).cast("double")
        for name in PROFILE_RATIOS
    }
    means = ((total / size).alias(f"mean_{name}") for name, total in totals.items())
    return profiles.groupBy(group).agg(size.alias("n_stocks"), *means)


def _collect_centroids(
    profiles: DataFrame, group: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Collect each group's centroid and size to the driver. The number of groups must be bounded."""
    rows = sorted(_mean_profiles(profiles, group.alias("group")).collect())
    return np.array([row[2:] for row in rows]), np.array([row.n_stocks for row in rows])


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = array(*(distance_to(centroid) for centroid in centroids.tolist()))
    return array_position(distances, array_min(distances)).cast("int") - 1


def _fill_missing_centroids(
    profiles: DataFrame, centroids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Reseed missing centroids one at a time with the profile farthest from its nearest centroid."""
    while len(centroids) < n_groups:
        min_distance = array_min(
            array(*(distance_to(centroid) for centroid in centroids.tolist()))
        )
        distance, *farthest = profiles.agg(
            F.max(struct(min_distance, *PROFILE_RATIOS))
        ).first()[0]
        if distance < _DISTANCE_EPSILON:
            break
        centroids = np.vstack([centroids, farthest])
    return centroids


def _grid_cell(profiles: DataFrame) -> Column:
    """Bin each profile into a grid cell, clipping z-scores to [-3, 3] so outliers do not stretch the grid."""
    moments = (
        struct(F.round(avg(name), 6), F.round(stddev_pop(name), 6))
        for name in PROFILE_RATIOS
    )
    z_scores = (
        (col(name) - (mean or 0.0)) / (stddev or _DISTANCE_EPSILON)
        for name, (mean, stddev) in zip(PROFILE_RATIOS, profiles.agg(*moments).first())
    )
    return array(
        *(floor(clip(z_score, -3, 3) * _GRID_STEPS / 6) for z_score in z_scores)
    )


def _init_centroids(profiles: DataFrame, n_groups: int) -> np.ndarray:
    """Return the best of several k-means++ runs on the grid summary, or its cells if there are too few."""
    cells, weights = _collect_centroids(profiles, _grid_cell(profiles))
    if len(cells) <= n_groups:
        return cells
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids[None]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, len(PROFILE_RATIOS)))
        sampling_weights = weights
        while len(centroids) < n_groups:
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_GRID_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            for cluster_id in np.unique(labels):
                centroids[cluster_id] = np.average(
                    cells, axis=0, weights=weights * (labels == cluster_id)
                )
        return centroids

    return min(
        (run_kmeans() for _ in range(_N_STARTS)),
        key=lambda candidate: weights @ squared_distances(candidate).min(axis=1),
    )
