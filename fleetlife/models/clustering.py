"""Per-dataset k-means clustering, run for all datasets at once.

A single run of Lloyd's algorithm, as in MLlib, often ends well above the minimum inertia
(within-cluster sum of squares) if a fleet is small or has outliers. Centroids are therefore
initialised from the best of many restarts on a bounded sample. Lloyd's algorithm then runs on all
rows until convergence.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from fleetlife.operators.lookup import Lookup
from fleetlife.operators.ordering import top_k_per_group
from fleetlife.operators.sampling import SEED
from fleetlife.schema import DATASET_COL

CLUSTER = "cluster"

# Centroid initialisation: distinct points sampled per dataset, and restarts run on that sample.
_SAMPLE_POINTS = 1000
_NUM_RESTARTS = 40
# When k is chosen automatically, each extra cluster must reduce the inertia by at least this factor.
_SCATTER_RATIO = 2
_TOLERANCE = 1e-6
_CENTROIDS_SCHEMA = "dataset string, centres array<array<double>>"

Centroids = dict[str, np.ndarray]


def with_clusters(
    df: DataFrame, features_col: str, n_clusters: Mapping[str, int | None]
) -> DataFrame:
    """Add a zero-based `cluster` to a materialised DataFrame, using the double array `features_col`.

    No cluster is empty. Each dataset's k comes from `n_clusters`, capped at its number of distinct
    points. If k is missing or not positive, clusters are added as long as each one halves the
    inertia.
    """
    centroids = {}
    unconverged = _initial_centres(df, features_col, n_clusters)
    while unconverged:
        means = (
            compute_centroids(
                _assign_clusters(df, features_col, unconverged), features_col
            )
            .orderBy(CLUSTER)
            .collect()
        )
        for dataset, current in list(unconverged.items()):
            updated = np.array(
                [row["centre"] for row in means if row[DATASET_COL] == dataset]
            )
            # Reject centroids that would leave a cluster empty.
            if len(updated) == len(current) or dataset not in centroids:
                centroids[dataset], unconverged[dataset] = current, updated
            if len(updated) < len(current) or np.allclose(
                updated, current, rtol=0, atol=_TOLERANCE
            ):
                del unconverged[dataset]
    return _assign_clusters(df, features_col, centroids)


def compute_centroids(clustered_df: DataFrame, features_col: str) -> DataFrame:
    """Compute each cluster's `centre` as the mean of its points."""
    exploded_df = clustered_df.select(
        DATASET_COL, CLUSTER, posexplode(features_col).alias("axis", "x")
    )
    means_df = exploded_df.groupBy(DATASET_COL, CLUSTER, "axis").agg(
        avg("x").alias("x")
    )
    centroid = sort_array(collect_list(struct("axis", "x")))["x"]
    return means_df.groupBy(DATASET_COL, CLUSTER).agg(centroid.alias("centre"))


def squared_distance(a: Column | str, b: Column | str) -> Column:
    squared_diffs = zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int
) -> tuple[float, np.ndarray]:
    """Run k-means restarts on weighted, distinct points; return the best inertia and its centroids."""
    rng = np.random.default_rng(SEED)
    runs = (
        _refine_clusters(
            points, weights, _kmeans_plus_plus_init(points, weights, k, rng)
        )
        for _ in range(_NUM_RESTARTS)
    )
    return min(runs, key=lambda run: run[0])


def _assign_clusters(
    df: DataFrame, features_col: str, centroids: Centroids
) -> DataFrame:
    centroid_rows = [
        (dataset, matrix.tolist()) for dataset, matrix in centroids.items()
    ]
    joined_df = Lookup.of_rows(
        df.sparkSession, centroid_rows, _CENTROIDS_SCHEMA, [DATASET_COL]
    ).join(df)
    candidates = transform(
        "centres",
        lambda centroid, i: struct(squared_distance(features_col, centroid), i),
    )
    nearest = array_min(candidates).cast("struct<distance: double, number: int>")
    return joined_df.select(*df.columns, nearest["number"].alias(CLUSTER))


def _initial_centres(
    df: DataFrame, features_col: str, n_clusters: Mapping[str, int | None]
) -> Centroids:
    def fit_sample(sample: pa.Table) -> pa.Table:
        dataset = sample[DATASET_COL][0].as_py()
        sample = sample.sort_by("draw")
        points = np.array(sample[features_col].to_pylist())
        weights = sample["count"].to_numpy()
        k = min(n_clusters.get(dataset) or 0, len(points))
        centroids = (
            fit_weighted_kmeans(points, weights, k)[1]
            if k > 0
            else _fit_centres_auto_k(points, weights)
        )
        return pa.table({DATASET_COL: [dataset], "centres": [centroids.tolist()]})

    point_counts_df = df.groupBy(DATASET_COL, features_col).count()
    sampling_key = F.abs(xxhash64(features_col).cast("double")) / col("count")
    sample_df = top_k_per_group(
        point_counts_df,
        [DATASET_COL],
        [sampling_key, features_col],
        _SAMPLE_POINTS,
        "draw",
    )
    centroids_df = sample_df.groupBy(DATASET_COL).applyInArrow(
        fit_sample, _CENTROIDS_SCHEMA
    )
    return {
        dataset: np.array(centroids) for dataset, centroids in centroids_df.collect()
    }


def _fit_centres_auto_k(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    inertia, centroids = fit_weighted_kmeans(points, weights, 1)
    for k in range(2, math.isqrt(len(points)) + 1):
        next_inertia, next_centroids = fit_weighted_kmeans(points, weights, k)
        if next_inertia * _SCATTER_RATIO > inertia:
            break
        inertia, centroids = next_inertia, next_centroids
    return centroids


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - centroids).sum(axis=2)


def _kmeans_plus_plus_init(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
):
    """Pick `k` seeds by k-means++ (squared-distance) sampling and return the initial cluster labels."""
    seed_indices, sampling_weights = [], weights
    for _ in range(k):
        seed_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            points, points[seed_indices]
        ).min(axis=1)
    return _squared_distances(points, points[seed_indices]).argmin(axis=1)


def _refine_clusters(points: np.ndarray, weights: np.ndarray, labels: np.ndarray):
    """Run Lloyd iterations, with Hartigan moves when they stall; return the inertia and centroids."""
    point_indices = np.arange(len(points))
    k = labels.max() + 1
    while True:
        membership = (labels == np.arange(k)[:, None]) * weights
        sizes = membership.sum(axis=1)
        centroids = membership @ points / sizes[:, None]
        sq_dists = _squared_distances(points, centroids)
        assigned_sq_dists = sq_dists[point_indices, labels]
        nearest = sq_dists.argmin(axis=1)
        min_gain = 1e-12 * (1 + weights @ assigned_sq_dists)
        if (
            weights @ (assigned_sq_dists - sq_dists.min(axis=1)) > min_gain
            and len(set(nearest)) == k
        ):
            labels = nearest
            continue
        remaining_sizes = sizes[labels] - weights
        removal_gains = np.where(
            remaining_sizes > 0,
            assigned_sq_dists * sizes[labels] / np.maximum(remaining_sizes, 1),
            0,
        )
        gains = weights[:, None] * (
            removal_gains[:, None] - sq_dists * sizes / (sizes + weights[:, None])
        )
        gains[point_indices, labels] = 0
        if gains.max() <= min_gain:
            return weights @ assigned_sq_dists, centroids
        best_point, target_cluster = np.unravel_index(gains.argmax(), gains.shape)
        labels[best_point] = target_cluster
