"""Hard negative mining: find rows with a different label that score almost as high as a positive.

Each anchor is scored exactly against every row (see `bit_planes`), in one same-label pass for the
positives and one different-label pass for the negatives. Anchors and rows are both hashed into
shards of bounded size, and each task processes one pair of shards. A task emits only its top-k
rows, so frequent labels and large groups of identical vectors cause no skew. Nothing is broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fleetlife.llm import vectors
from fleetlife.llm.bit_planes import BitPlanes
from fleetlife.llm.frames import checkpoint_and_release_shuffle
from fleetlife.operators.ordering import top_k_per_group
from fleetlife.runtime import (
    ConfigurableLimit,
    create_local_df,
    get_shuffle_partitions,
    union_all,
)

# Per-task memory budget for a shard of packed rows, or of anchors and their results.
SHARD_BYTES = ConfigurableLimit("spark.fleetlife.llm.scoringBytes", 32 << 20)

# Anchors and rows per scoring block, sized so that lookup tables and scores fit in the CPU cache.
_BLOCK_ANCHORS = 128
_BLOCK_ROWS = 512
_BYTES_PER_ROW = 32
_INT64_INFO = np.iinfo(np.int64)
_MATCH_SCHEMA = "anchor_id bigint, band bigint, vec_id bigint, score bigint"
_TRIPLET_SCHEMA = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
    "positive_score bigint, negative_score bigint"
)


@dataclass(frozen=True)
class HardNegativeMiner:
    """Mines (anchor, positive, negative) triplets from labelled embeddings.

    A row's score is its inner product with the anchor, with each component `x` quantized to
    `floor(scale * x)`. Rows are ranked by descending score, with ties broken by ascending id.

    An anchor's positives are the top `n_positives` other rows with the same label. A positive's
    negatives are the top `n_negatives` rows with a different label whose score, as a percentage of
    the positive's, is in the inclusive range `percents`. Lower-scoring rows give little training
    signal, and higher-scoring rows are likely to be mislabelled.
    """

    n_positives: int = 5
    n_negatives: int = 3
    percents: tuple[int, int] = (50, 95)
    scale: int = 256

    def __post_init__(self):
        if min(self.n_positives, self.n_negatives, self.scale) < 1:
            raise ValueError(
                "The numbers of positives and negatives, and the scale, start at 1"
            )
        if not 0 <= self.percents[0] <= self.percents[1] <= 100:
            raise ValueError(f"Percents must rise from 0 to 100, not {self.percents}")

    def mine(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        """Mine triplets for the anchors in a DataFrame with `vec_id`, `embedding` and `label`.

        Returns `anchor_id`, `positive_id`, the negative's 1-based `rank`, `negative_id`,
        `positive_score` and `negative_score`. A positive with a score below 0 has no negatives.

        Rows are dropped if the id, label or vector is null, the vector is empty, or a component is
        null or non-finite. Duplicate ids are resolved by keeping the minimum (label, is_anchor,
        embedding). Only vectors of the same dimension are compared. Empty input gives an empty
        result, and other columns are ignored. Raises an error if components are large enough for a
        score to overflow 64 bits.
        """
        is_valid = isnotnull("vec_id") & isnotnull("label") & vectors.is_finite()
        label = col("label").cast("string").alias("label")
        min_row = F.min(struct(label, is_anchor.alias("is_anchor"), "embedding")).alias(
            "row"
        )
        by_id = embeddings.filter(is_valid).groupBy(
            col("vec_id").cast("long").alias("vec_id")
        )
        deduped = checkpoint_and_release_shuffle(
            by_id.agg(min_row).select("vec_id", "row.*")
        )
        empty_df = create_local_df(deduped.sparkSession, [], _TRIPLET_SCHEMA)
        return union_all(
            [empty_df, *map(self._triplets, vectors.split_by_dimension(deduped))]
        )

    def _triplets(self, space: vectors.VectorSpace) -> DataFrame:
        layout = BitPlanes.holding(
            space.dimension, math.floor(self.scale * space.magnitude)
        )
        packed = checkpoint_and_release_shuffle(self._packed(space.rows, layout))
        anchors = packed.filter("is_anchor").selectExpr(
            "vec_id AS anchor_id", "label AS anchor_label", "planes AS anchor_planes"
        )
        index = _SearchIndex(
            packed.drop("is_anchor"), layout, space.n_rows, anchors.count()
        )
        unbounded = {"lows": lit([_INT64_INFO.min]), "highs": lit([_INT64_INFO.max])}
        positives = index.best(
            anchors.withColumns(unbounded), 1, self.n_positives, alike=True
        )
        positives = checkpoint_and_release_shuffle(positives)
        banded_anchors = anchors.join(self._bands(positives), "anchor_id")
        negatives = index.best(
            banded_anchors, self.n_positives, self.n_negatives, alike=False
        )
        aliases = "vec_id AS positive_id", "score AS positive_score"
        return negatives.join(
            positives.selectExpr("anchor_id", "rank - 1 AS band", *aliases),
            ["anchor_id", "band"],
        ).selectExpr(
            "anchor_id",
            "positive_id",
            "rank",
            "vec_id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )

    def _packed(self, df: DataFrame, layout: BitPlanes) -> DataFrame:
        @arrow_udf("binary")
        def pack(embeddings: pa.Array) -> pa.Array:
            quantized = np.floor(
                self.scale * vectors.to_matrix(embeddings).astype(np.float64)
            )
            return vectors.to_binary(layout.pack(quantized.astype(np.int64)))

        return df.withColumn("planes", pack("embedding")).drop("embedding")

    def _bands(self, positives: DataFrame) -> DataFrame:
        """Return each anchor's score bands, one per positive. A missing positive's is empty."""
        lower, upper = (
            col("score").cast("decimal(19)") * p / 100 for p in self.percents
        )

        def pivot_by_rank(bound: Column, default: int) -> Column:
            bounds = (
                when(col("rank") == i + 1, bound) for i in range(self.n_positives)
            )
            return array(
                *(coalesce(F.max(b).cast("long"), lit(default)) for b in bounds)
            )

        lows = pivot_by_rank(ceil(lower), 1)
        highs = pivot_by_rank(floor(upper), 0)
        return positives.groupBy("anchor_id").agg(
            lows.alias("lows"), highs.alias("highs")
        )


@dataclass(frozen=True)
class _SearchIndex:
    """Exact top-k search over packed `rows` with `vec_id`, `label` and `planes`."""

    rows: DataFrame
    layout: BitPlanes
    n_rows: int
    n_anchors: int

    def best(self, anchors: DataFrame, n_bands: int, k: int, alike: bool) -> DataFrame:
        """Return the top `k` rows per anchor and score `band`, with their `score` and `rank`.

        Band `i` spans `lows[i]` to `highs[i]`. If `alike` is true, only rows with the anchor's
        label match; otherwise only rows with a different label do.
        """
        spark = self.rows.sparkSession
        layout = self.layout
        max_bytes = SHARD_BYTES.of(spark)
        row_bytes = layout.record.itemsize + _BYTES_PER_ROW
        anchor_bytes = row_bytes + n_bands * k * _BYTES_PER_ROW
        min_row_shards = min(
            get_shuffle_partitions(spark), math.ceil(self.n_rows / _BLOCK_ROWS)
        )
        n_row_shards = max(
            math.ceil(self.n_rows * row_bytes / max_bytes), min_row_shards
        )
        n_anchor_shards = max(math.ceil(self.n_anchors * anchor_bytes / max_bytes), 1)

        def replicate_to_tiles(df: DataFrame, start: Column, step: int, n_tiles: int):
            tile_ids = sequence(start, start + step * (n_tiles - 1), lit(step))
            exploded = df.withColumn("tile", explode(tile_ids.cast("array<int>")))
            return exploded.repartitionById(
                n_anchor_shards * n_row_shards, "tile"
            ).groupBy("tile")

        def search_tile(anchor_shard: pa.Table, row_shard: pa.Table) -> pa.Table:
            blocks = _find_tile_matches(anchor_shard, row_shard, layout, k, alike)
            columns = np.hstack([np.zeros((4, 0), np.int64), *blocks])
            return pa.table(list(columns), ["anchor_id", "band", "vec_id", "score"])

        first_tile = pmod(xxhash64("anchor_id"), lit(n_anchor_shards)) * n_row_shards
        row_shard_id = pmod(xxhash64("vec_id"), lit(n_row_shards))
        tiles = replicate_to_tiles(anchors, first_tile, 1, n_row_shards).cogroup(
            replicate_to_tiles(self.rows, row_shard_id, n_row_shards, n_anchor_shards)
        )
        matches = tiles.applyInArrow(search_tile, _MATCH_SCHEMA)
        return top_k_per_group(
            matches, ["anchor_id", "band"], [desc("score"), "vec_id"], k, "rank"
        )


def _find_tile_matches(
    anchors: pa.Table, rows: pa.Table, layout: BitPlanes, k: int, alike: bool
) -> Iterator[np.ndarray]:
    """Yield the top-k matches for each block of anchors, as stacked `_MATCH_SCHEMA` columns."""
    if len(anchors) == 0 or len(rows) == 0:
        return
    anchors = anchors.sort_by("anchor_label")
    rows = rows.sort_by("vec_id")
    merged = pa.concat_arrays([*anchors["anchor_label"].chunks, *rows["label"].chunks])
    anchor_labels, labels = np.split(
        merged.dictionary_encode().indices.to_numpy(), [len(anchors)]
    )
    ids = rows["vec_id"].to_numpy()
    records = vectors.from_binary(rows["planes"], layout.record)
    for start in range(0, len(anchors), _BLOCK_ANCHORS):
        block = anchors.slice(start, _BLOCK_ANCHORS)
        block_ids = block["anchor_id"].to_numpy()
        block_labels = anchor_labels[start:][: len(block)]
        sums = layout.subset_sums(
            vectors.from_binary(block["anchor_planes"], layout.record)
        )
        top_k = _TopKBuffer(block, k, layout.score_type)
        candidates = (
            np.flatnonzero(np.isin(labels, block_labels))
            if alike
            else np.arange(len(rows))
        )
        for batch in np.split(
            candidates, range(_BLOCK_ROWS, len(candidates), _BLOCK_ROWS)
        ):
            is_eligible = (labels[batch, None] == block_labels) == alike
            if alike:
                is_eligible &= ids[batch, None] != block_ids
            top_k.offer(ids[batch], layout.scores(sums, records[batch]), is_eligible)
        band, anchor_idx = np.divmod(top_k.slots, len(block))
        yield np.stack([block_ids[anchor_idx], band, top_k.ids, top_k.scores])


class _TopKBuffer:
    """Running top-k rows per (band, anchor) slot. Rows must be offered in ascending id order."""

    def __init__(self, anchors: pa.Table, k: int, score_type: np.dtype):
        limits = np.iinfo(score_type)
        self._lows, self._highs = (
            vectors.to_matrix(anchors[name])
            .T.clip(limits.min, limits.max)
            .astype(score_type, "C")
            for name in ("lows", "highs")
        )
        self._count = k
        self.slots = self.ids = self.scores = np.zeros(0, np.int64)

    def offer(
        self, ids: np.ndarray, scores: np.ndarray, is_eligible: np.ndarray
    ) -> None:
        in_band = (
            is_eligible
            & (scores >= self._lows[:, None])
            & (scores <= self._highs[:, None])
        )
        band, row, anchor = np.unravel_index(np.flatnonzero(in_band), in_band.shape)
        slots = np.append(self.slots, band * scores.shape[1] + anchor)
        ids = np.append(self.ids, ids[row])
        scores = np.append(self.scores, scores[row, anchor])
        order = np.lexsort([ids, -scores, slots])
        rank = np.arange(1, len(order) + 1) - np.searchsorted(
            slots[order], slots[order]
        )
        top_idx = order[rank <= self._count]
        kth_idx = order[rank == self._count]
        self.slots, self.ids, self.scores = (
            slots[top_idx],
            ids[top_idx],
            scores[top_idx],
        )
        # Later rows have larger ids and lose ties, so a full slot only accepts higher scores.
        self._lows.flat[slots[kth_idx]] = scores[kth_idx] + 1
