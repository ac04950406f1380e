"""Deduplicate embeddings whose cosine similarity reaches a threshold.

Vectors are bucketed with random-hyperplane locality-sensitive hashing (LSH) over several hash
tables. Only their binary codes are shuffled to the buckets (see `binary_codes`). A pair is a
candidate if its estimated similarity plus the error bound reaches the threshold. Full vectors are
joined in only for candidate pairs, which are then verified with the exact cosine similarity.

Pairs are never materialized as rows. A pair is counted in the first table where it collides, and
each task emits a link count and one partner per vector. Large buckets are split into tiles. A dense
cluster whose vectors are all guaranteed to link (see `crowds`) skips pairwise comparison within the
cluster, so its cost stays linear in its size even if it makes up a third of the input.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fleetlife.llm import vectors
from fleetlife.llm.binary_codes import (
    BinaryCoder,
    compute_error_bounds,
    estimate_cosines,
)
from fleetlife.llm.components import connected_components
from fleetlife.llm.crowds import BUCKET_COLUMNS, DenseClusterFinder, compute_bucket_keys
from fleetlife.llm.frames import checkpoint_and_release_shuffle
from fleetlife.operators.lookup import Lookup
from fleetlife.runtime import ConfigurableLimit, create_local_df, union_all

# Vectors per side of a tile: one task compares this many vectors of a bucket with as many others.
TILE_VECTORS = ConfigurableLimit("spark.fleetlife.llm.tileVectors", 1000)

# LSH tables searched per batch. Each batch's shuffle files are released before the next starts.
_TABLES_PER_BATCH = 8
_VECTORS_PER_FILE = 1_000_000
# Fraction of the false-negative budget allotted to the error bounds. The LSH tables get the rest.
_BOUND_RISK_FRACTION = 0.1
_TILE_COLUMNS = [*BUCKET_COLUMNS, "first_part", "second_part"]
_LINK_SUMMARY_SCHEMA = "vec_id bigint, n_links bigint, partner bigint"


@dataclass(frozen=True)
class EmbeddingDeduplicator:
    """Link vectors of equal dimension whose double-precision cosine similarity reaches `threshold`.

    There are no false positives. Regardless of input size, a pair exactly at the threshold is
    missed with probability at most `miss_chance`, and a more similar pair far less often.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked,
    and neither are null ids. Rows that share an id are reduced to their minimum valid vector.
    Columns other than `vec_id` and `embedding` are ignored, regardless of their names.
    """

    threshold: float = 0.95
    miss_chance: float = 0.01
    # Upper bound on the average bucket size. Smaller buckets need more LSH tables.
    bucket_rows: int = 512
    # Maximum vectors sampled per bucket to detect dense clusters. All rows are then assigned.
    sample_rows: int = 2000
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_chance < 1):
            raise ValueError(
                "The threshold and the chance of a miss must lie between 0 and 1"
            )

    def components(self, embeddings: DataFrame) -> DataFrame:
        """Return one row per id with `vec_id`, `n_links`, `component_id` and `kept`.

        `component_id` is the smallest id in the connected component, and only that vector is kept.
        Empty input gives an empty result.
        """
        is_valid = isnotnull("vec_id") & vectors.is_finite() & (vectors.magnitude() > 0)
        min_embedding = F.min(when(is_valid, col("embedding"))).alias("embedding")
        by_id = checkpoint_and_release_shuffle(
            embeddings.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
                min_embedding
            )
        )
        spark = by_id.sparkSession
        spaces = vectors.split_by_dimension(by_id)
        summaries = (summary for space in spaces for summary in self._findings(space))
        links = union_all(
            [create_local_df(spark, [], _LINK_SUMMARY_SCHEMA), *summaries]
        )
        n_files = sum(space.n_rows for space in spaces) // _VECTORS_PER_FILE
        n_files = max(n_files, spark.sparkContext.defaultParallelism)
        roots = connected_components(links.select("vec_id", "partner"), n_files)
        link_counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
        return (
            by_id.join(link_counts, "vec_id", "left")
            .join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select(
                "vec_id",
                zeroifnull("n_links").alias("n_links"),
                coalesce("root", "vec_id").alias("component_id"),
                isnull("root").alias("kept"),
            )
        )

    def drop_near_duplicates(self, embeddings: DataFrame) -> DataFrame:
        """Return the rows whose id is marked as `kept`, unchanged."""
        duplicates = (
            self.components(embeddings).filter("NOT kept").selectExpr("vec_id AS later")
        )
        return embeddings.join(
            duplicates, embeddings["vec_id"] == duplicates["later"], "left_anti"
        )

    def tables_for(self, n_rows: int) -> tuple[int, int]:
        """Return the number of LSH tables and hyperplanes per table needed to meet `miss_chance`."""
        n_planes = (math.ceil(n_rows / self.bucket_rows) - 1).bit_length()
        if n_planes == 0:
            return 1, 0
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** n_planes
        return (
            math.ceil(
                math.log(
                    (1 - _BOUND_RISK_FRACTION) * self.miss_chance, 1 - collision_prob
                )
            ),
            n_planes,
        )

    def _findings(self, space: vectors.VectorSpace) -> Iterator[DataFrame]:
        """Yield link summaries: a partial link count per vector and a `partner` in its component."""
        rng = np.random.default_rng(self.seed)
        coder = BinaryCoder.random(space.dimension, rng)
        n_tables, n_planes = self.tables_for(space.n_rows)
        planes = rng.normal(size=(space.dimension, n_tables, n_planes))
        tile_rows = TILE_VECTORS.of(space.rows.sparkSession)
        finder = DenseClusterFinder(
            planes, self.threshold, tile_rows, self.sample_rows, self.seed
        )
        encoded = finder.with_crowds(
            checkpoint_and_release_shuffle(_encode_vectors(space.rows, coder, planes))
        )
        yield _summarize_cluster_links(encoded.dropna(subset="crowd"))
        for first_table in range(0, n_tables, _TABLES_PER_BATCH):
            members = encoded.select("*", posexplode("keys").alias(*BUCKET_COLUMNS))
            members = members.filter(
                col("table").between(first_table, first_table + _TABLES_PER_BATCH - 1)
            )
            yield checkpoint_and_release_shuffle(
                self._compared(_assign_tiles(members), encoded, coder.record)
            )

    def _compared(
        self, members: DataFrame, encoded: DataFrame, code_dtype: np.dtype
    ) -> DataFrame:
        """Summarize each tile's links: select candidates by binary code, then verify on full vectors."""
        key_columns = [*_TILE_COLUMNS, "part", "vec_id"]

        def find_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            codes = vectors.from_binary(tile["code"], code_dtype)
            error_bounds = compute_error_bounds(
                codes, codes, self.threshold, _BOUND_RISK_FRACTION * self.miss_chance
            )
            flat_indices = np.flatnonzero(
                estimate_cosines(codes, codes) + error_bounds >= self.threshold
            )
            return _filter_owned_pairs(tile, *np.divmod(flat_indices, len(codes)))

        def select_candidates(tile: pa.Table) -> pa.Table:
            pair_counts = np.bincount(
                np.concatenate(find_candidate_pairs(tile)), minlength=len(tile)
            )
            return tile.select(key_columns).filter(pair_counts > 0)

        def verify_candidates(tile: pa.Table) -> pa.Table:
            (a, b), unit_vectors = find_candidate_pairs(tile), vectors.to_unit_vectors(
                tile["embedding"]
            )
            is_link = (unit_vectors @ unit_vectors.T)[a, b] >= self.threshold
            return _summarize_links(tile["vec_id"].to_numpy(), a[is_link], b[is_link])

        required_columns = [
            *key_columns,
            "crowd",
            "code",
            F.slice("keys", 1, "table").alias("earlier_keys"),
        ]
        tiles = members.select(*required_columns).groupBy(*_TILE_COLUMNS)
        candidates = tiles.applyInArrow(
            select_candidates, members.select(*key_columns).schema
        )
        with_embeddings = candidates.join(encoded.hint("merge"), "vec_id").select(
            *required_columns, "embedding"
        )
        return with_embeddings.groupBy(*_TILE_COLUMNS).applyInArrow(
            verify_candidates, _LINK_SUMMARY_SCHEMA
        )


def _encode_vectors(df: DataFrame, coder: BinaryCoder, planes: np.ndarray) -> DataFrame:
    """Add each vector's binary `code` and its bucket `keys`, one per LSH table."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = vectors.to_unit_vectors(batch["embedding"])
            codes = vectors.to_binary(
                coder.encode(unit_vectors, batch["vec_id"].to_numpy())
            )
            keys = compute_bucket_keys(unit_vectors, planes)
            yield batch.append_column("code", codes).append_column("keys", keys)

    return df.mapInArrow(encode, f"{df.schema.toDDL()}, code binary, keys array<int>")


def _summarize_cluster_links(members: DataFrame) -> DataFrame:
    clusters = members.groupBy("crowd").agg(
        (count("*") - 1).alias("n_links"), F.min("vec_id").alias("partner")
    )
    return (
        Lookup.of(clusters, ["crowd"])
        .join(members)
        .select("vec_id", "n_links", "partner")
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each bucket into parts, and replicate each row to every tile involving its `part`.

    The bucket's largest dense cluster gets its own parts, which need no comparison with each other.
    """
    tile_rows = TILE_VECTORS.of(members.sparkSession)
    largest_cluster = F.max(when(isnotnull("crowd"), struct("count", "crowd")))
    n_members = F.sum("count")
    cluster_size = coalesce(largest_cluster["count"], lit(0))
    cluster_counts = members.groupBy(*BUCKET_COLUMNS, "crowd").count()
    buckets = cluster_counts.groupBy(*BUCKET_COLUMNS).agg(
        n_members.alias("n_members"),
        largest_cluster["crowd"].alias("largest"),
        ceil((n_members - cluster_size) / tile_rows).alias("loose_parts"),
        ceil(cluster_size / tile_rows).alias("crowded_parts"),
    )
    large_buckets = Lookup.of(
        buckets.filter(col("n_members") > tile_rows), BUCKET_COLUMNS
    )
    n_regular_parts = col("loose_parts")
    n_cluster_parts = col("crowded_parts")
    id_hash = xxhash64("vec_id")
    in_largest_cluster = col("crowd") == col("largest")
    part = when(
        in_largest_cluster, n_regular_parts + pmod(id_hash, n_cluster_parts)
    ).otherwise(pmod(id_hash, n_regular_parts))
    n_tiles = (
        when(in_largest_cluster, n_regular_parts)
        .otherwise(n_regular_parts + n_cluster_parts)
        .cast("int")
    )
    return (
        large_buckets.join(members, "left")
        .fillna({"loose_parts": 1, "crowded_parts": 0})
        .select("*", posexplode(array_repeat(part, n_tiles)).alias("other", "part"))
        .withColumn("first_part", least("part", "other"))
        .withColumn("second_part", greatest("part", "other"))
    )


def _filter_owned_pairs(
    tile: pa.Table, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the row-index pairs that are not counted by another tile, LSH table or dense cluster."""
    ids = tile["vec_id"].to_numpy()
    part = tile["part"].to_numpy()
    cluster_ids = tile["crowd"].fill_null(0).to_numpy()
    is_owned = (ids[a] < ids[b]) & (
        (cluster_ids[a] != cluster_ids[b]) | (cluster_ids[a] == 0)
    )
    if tile["first_part"][0] != tile["second_part"][0]:
        is_owned &= part[a] != part[b]
    for keys in vectors.to_matrix(tile["earlier_keys"]).T:
        a, b = a[is_owned], b[is_owned]
        is_owned = keys[a] != keys[b]
    return a[is_owned], b[is_owned]


def _summarize_links(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Return each linked row's link count and the id of the first row in its connected component."""
    labels = np.arange(len(ids))
    while (labels[a] != labels[b]).any():
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        labels = labels[labels]
    n_links = np.bincount(np.concatenate([a, b]), minlength=len(ids))
    return pa.table({"vec_id": ids, "n_links": n_links, "partner": ids[labels]}).filter(
        n_links > 0
    )
