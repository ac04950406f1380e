"""Tests for bit-plane scoring against a matrix product and triplet mining against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from fleetlife.llm.bit_planes import BitPlanes
from fleetlife.llm.hard_negatives import SHARD_BYTES, HardNegativeMiner
from fleetlife.runtime import create_local_df
from tests.llm.corpora import to_multiset
from tests.settings import override_spark_conf

EMBEDDINGS_SCHEMA = (
    "vec_id bigint, embedding array<double>, label int, rank string, is_anchor string"
)


def run_miner(spark, rows, anchor_stride: int):
    df = create_local_df(
        spark, [(*row, "x", "x") for row in rows], EMBEDDINGS_SCHEMA
    ).repartition(3)
    return HardNegativeMiner().mine(df, col("vec_id") % anchor_stride == 0)


def brute_force_triplets(rows, anchor_stride: int):
    ids, values, labels = zip(*rows, strict=True)
    matrix = np.floor(256 * np.array(values)).astype(int)
    for anchor, vector, anchor_label in zip(ids, matrix, labels, strict=True):
        if anchor % anchor_stride:
            continue
        ranked = sorted(
            zip((matrix @ vector).tolist(), ids, labels), key=lambda r: (-r[0], r[1])
        )
        negatives = [(score, i) for score, i, label in ranked if label != anchor_label]
        for positive_score, positive, _ in [
            row for row in ranked if row[2] == anchor_label and row[1] != anchor
        ][:5]:
            hard_negatives = [
                (score, i)
                for score, i in negatives
                if 50 * positive_score <= 100 * score <= 95 * positive_score
            ]
            for rank, (score, negative) in enumerate(hard_negatives[:3], 1):
                yield anchor, positive, rank, negative, positive_score, score


@pytest.mark.parametrize("dimension", [1, 8, 13, 128])
@pytest.mark.parametrize("magnitude", [0, 1, 127, 255, 2**26])
def test_scores_match_matrix_product(dimension, magnitude):
    values = np.random.default_rng(0).integers(
        -magnitude - 1, magnitude + 1, (40, dimension)
    )
    values[:2] = [[magnitude], [-magnitude - 1]]
    layout = BitPlanes.holding(dimension, magnitude)
    records = layout.pack(values)
    assert (
        layout.scores(layout.subset_sums(records[:7]), records) == values @ values[:7].T
    ).all()


def test_raises_when_scores_would_overflow_64_bits():
    with pytest.raises(OverflowError):
        BitPlanes.holding(64, 2**40)


@pytest.mark.parametrize("share_bytes", [SHARD_BYTES.default, 30_000])
def test_triplets_match_brute_force_with_ties_and_skewed_labels(spark, share_bytes):
    rng = np.random.default_rng(1)
    values = rng.integers(-3, 4, (1500, 5)) / 200
    values[:500] = values[0]
    labels = np.where(rng.random(1500) < 0.4, 0, rng.integers(1, 300, 1500))
    rows = list(
        zip((rng.permutation(1500) - 700).tolist(), values.tolist(), labels.tolist())
    )
    with override_spark_conf(spark, {SHARD_BYTES.setting: share_bytes}):
        assert to_multiset(run_miner(spark, rows, 7)) == to_multiset(
            brute_force_triplets(rows, 7)
        )


def test_edge_case_rows(spark):
    rows_2d = [(0, [1, 0], 1), (1, [100 / 256, 9], 1), (2, [-1, 0], 1), (10, [0, 0], 2)]
    rows_2d += [
        (i, [score / 256, 0], 2) for i, score in enumerate([49, 50, 95, 96], start=3)
    ]
    rows_1d = [(20, [2], 1), (21, [2], 1), (22, [1.5], 2)]
    invalid_vectors = [
        None,
        [],
        [0.3, None],
        [0.3, math.nan],
        [math.inf, 0],
        [0.3] * 100_000,
    ]
    ignored_rows = [(30 + i, vector, 2) for i, vector in enumerate(invalid_vectors)]
    ignored_rows += [
        (None, [0.3, 0], 2),
        (40, [0.3, 0], None),
        (4, [0.3, 0], 3),
        *rows_2d,
    ]
    expected = [*brute_force_triplets(rows_2d, 10), *brute_force_triplets(rows_1d, 10)]
    assert [row[:4] for row in expected[:2]] == [(0, 1, 1, 5), (0, 1, 2, 4)]
    assert to_multiset(
        run_miner(spark, rows_2d + rows_1d + ignored_rows, 10)
    ) == to_multiset(expected)


@pytest.mark.parametrize("rows", [[], [(1, [1], 1), (2, [1], 1), (3, [0.7], 2)]])
def test_returns_no_triplets_without_anchors(spark, rows):
    assert run_miner(spark, rows, 10).collect() == []
