"""Detect clusters of near-duplicate vectors that are too large for pairwise comparison.

Vectors within half the threshold angle of a centroid are guaranteed to match each other, and form a
*dense cluster* (the `crowd` column). Any cluster larger than a tile makes its LSH buckets oversized,
however small a fraction of the dataset it is. Centroids are therefore estimated from a sample of
each oversized bucket in the first hash table. They are then hashed like any other vector and joined
to candidate members on the buckets of all hash tables.

This is only an optimization: unclustered vectors are compared in tiles and get the same matches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from fleetlife.llm import vectors
from fleetlife.llm.frames import checkpoint_and_release_shuffle
from fleetlife.operators.lookup import Lookup

BUCKET_COLUMNS = ["table", "key"]

# Vectors sampled per full tile, unless the bucket is large enough to hit the sample size limit.
_TILE_WITNESSES = 32
# Minimum number of sampled vectors in a cluster, regardless of how many rows each represents.
_MIN_WITNESSES = 4
_CENTROID_SCHEMA = "crowd bigint, size double, centre array<double>, keys array<int>"


def compute_bucket_keys(unit_vectors: np.ndarray, hyperplanes: np.ndarray) -> pa.Array:
    """Compute each vector's LSH key per table. `hyperplanes` has axes (dimension, table, plane)."""
    keys = (np.tensordot(unit_vectors, hyperplanes, 1) > 0) @ (
        1 << np.arange(hyperplanes.shape[2])
    )
    return pa.array(list(keys.astype(np.int32)), pa.list_(pa.int32()))


@dataclass(frozen=True)
class DenseClusterFinder:
    """Finds clusters of at least `tile_rows` vectors, sampling up to about `sample_rows` per bucket."""

    planes: np.ndarray
    threshold: float
    tile_rows: int
    sample_rows: int
    seed: int

    def with_crowds(self, df: DataFrame) -> DataFrame:
        """Add a null or nonzero `crowd` id to materialized rows of `vec_id`, `embedding` and `keys`."""
        centroids = checkpoint_and_release_shuffle(self._centres(df))
        if centroids.count() == 0:
            return df.withColumn("crowd", lit(None).cast("long"))
        return checkpoint_and_release_shuffle(
            df.join(self._members(df, centroids), "vec_id", "left")
        )

    def _centres(self, df: DataFrame) -> DataFrame:
        """Return one row per `crowd` with its estimated `size`, `centre` and the centre's `keys`."""

        def estimate_centroids(sample: pa.Table) -> pa.Table:
            unit_vectors = vectors.to_unit_vectors(
                sample.sort_by("vec_id")["embedding"]
            )
            weight = sample["count"][0].as_py() / len(sample)
            min_size = max(self.tile_rows / weight, _MIN_WITNESSES)
            groups = list(
                _find_dense_groups(
                    unit_vectors @ unit_vectors.T >= self.threshold, min_size
                )
            )
            membership = np.reshape(groups, (-1, len(unit_vectors)))
            centroids = membership @ unit_vectors
            centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
            columns = {
                "crowd": (sample["home"][0].as_py() << 32) + 1 + np.arange(len(groups)),
                "size": weight * membership.sum(axis=1),
                "centre": pa.array(list(centroids), pa.list_(pa.float64())),
                "keys": compute_bucket_keys(centroids, self.planes),
            }
            return pa.table(columns)

        bucketed = df.select("vec_id", "embedding", col("keys")[0].alias("home"))
        bucket_size = col("count")
        oversized_buckets = Lookup.of(
            bucketed.groupBy("home").count().filter(bucket_size > self.tile_rows),
            ["home"],
        )
        sample_size = least(
            bucket_size * _TILE_WITNESSES / self.tile_rows, lit(self.sample_rows)
        )
        is_sampled = pmod(xxhash64(lit(self.seed), "vec_id"), bucket_size) < sample_size
        return (
            oversized_buckets.join(bucketed)
            .filter(is_sampled)
            .groupBy("home")
            .applyInArrow(estimate_centroids, _CENTROID_SCHEMA)
        )

    def _members(self, df: DataFrame, centroids: DataFrame) -> DataFrame:
        """Return the `crowd` id of each `vec_id` that belongs to a cluster.

        A cluster split by a hyperplane has a centroid on each side. To merge the parts, each bucket
        keeps only its largest cluster and each vector is assigned to the largest one in range.
        """
        half_angle_cosine = math.sqrt((1 + self.threshold) / 2) + 1e-12

        @arrow_udf("boolean")
        def is_near_centroid(
            embeddings: pa.Array, centroid_vectors: pa.Array
        ) -> pa.Array:
            cosines = (
                vectors.to_unit_vectors(embeddings)
                * vectors.to_matrix(centroid_vectors)
            ).sum(axis=1)
            return pa.array(cosines >= half_angle_cosine)

        buckets = posexplode("keys").alias(*BUCKET_COLUMNS)
        largest_cluster = F.max(struct("size", "crowd"))["crowd"].alias("crowd")
        bucket_clusters = (
            centroids.select("size", "crowd", buckets)
            .groupBy(*BUCKET_COLUMNS)
            .agg(largest_cluster)
        )
        candidates = Lookup.of(bucket_clusters, BUCKET_COLUMNS).join(
            df.select("vec_id", buckets)
        )
        with_embeddings = (
            candidates.select("vec_id", "crowd")
            .distinct()
            .join(df.hint("merge"), "vec_id")
        )
        with_centroids = Lookup.of(centroids.drop("keys"), ["crowd"]).join(
            with_embeddings
        )
        return (
            with_centroids.filter(is_near_centroid("embedding", "centre"))
            .groupBy("vec_id")
            .agg(largest_cluster)
        )


def _find_dense_groups(adjacency: np.ndarray, min_size: float) -> Iterator[np.ndarray]:
    """Yield disjoint group masks by greedily taking the largest set of unassigned neighbours."""
    is_unassigned = np.ones(len(adjacency), bool)
    degrees = adjacency.sum(axis=0)
    while degrees.max() >= min_size:
        group = is_unassigned & adjacency[:, degrees.argmax()]
        yield group
        is_unassigned &= ~group
        degrees -= adjacency[group].sum(axis=0)
