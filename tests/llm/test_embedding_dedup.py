"""Tests for binary code error bounds and for embedding deduplication against brute force."""

import math

import numpy as np
import pytest

from fleetlife.llm.binary_codes import (
    BinaryCoder,
    compute_error_bounds,
    estimate_cosines,
)
from fleetlife.llm.crowds import DenseClusterFinder, compute_bucket_keys
from fleetlife.llm.embedding_dedup import TILE_VECTORS, EmbeddingDeduplicator
from fleetlife.runtime import create_local_df
from tests.llm.corpora import to_multiset
from tests.settings import override_spark_conf

EMBEDDINGS_SCHEMA = (
    "vec_id bigint, embedding array<double>, kept string, code string, root string"
)


def units(rng: np.random.Generator, count: int, dimension: int = 64) -> np.ndarray:
    values = rng.normal(size=(count, dimension))
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def make_vectors_at_cosine(
    rng: np.random.Generator, originals: np.ndarray, cosine
) -> np.ndarray:
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.normal(size=originals.shape)
    orthogonal -= originals * (orthogonal * originals).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * originals + np.sqrt(1 - cosine**2) * orthogonal


def table(spark, rows):
    return create_local_df(
        spark, [(*row, "x", "x", "x") for row in rows], EMBEDDINGS_SCHEMA
    ).repartition(3)


def brute_force_dedup(matrix: np.ndarray) -> list[tuple]:
    adjacency, component_ids = matrix @ matrix.T >= 0.95, np.arange(len(matrix))
    while (
        (propagated_ids := np.where(adjacency, component_ids, len(matrix)).min(axis=1))
        < component_ids
    ).any():
        component_ids = propagated_ids
    return [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(matrix))
    ]


@pytest.mark.parametrize("cosine", [0.0, 0.6, 0.95])
def test_cosine_estimates_are_unbiased_and_within_error_bounds(cosine):
    rng = np.random.default_rng(0)
    basis_vector = np.eye(1, 40)
    pair = np.vstack([basis_vector, make_vectors_at_cosine(rng, basis_vector, cosine)])
    errors = []
    bounds = []
    for _ in range(1000):
        codes = BinaryCoder.random(40, rng).encode(pair, rng.integers(1 << 60, size=2))
        errors.append(cosine - estimate_cosines(codes, codes)[0, 1])
        bounds.append(compute_error_bounds(codes, codes, cosine, risk=0.05)[0, 1])
    assert abs(np.mean(errors)) < 3.5 * np.std(errors) / math.sqrt(len(errors))
    assert np.mean(np.greater(errors, bounds)) <= 0.05


def test_error_bounds_prune_unrelated_vectors():
    rng = np.random.default_rng(0)
    codes = BinaryCoder.random(64, rng).encode(units(rng, 500), np.arange(500))
    is_candidate = (
        estimate_cosines(codes, codes)
        + compute_error_bounds(codes, codes, 0.95, risk=0.001)
        >= 0.95
    )
    assert (is_candidate == np.eye(500)).all()


@pytest.mark.parametrize("n_rows", [2, 513, 10**6, 10**11])
def test_lsh_parameters_bound_false_negative_rate_at_any_scale(n_rows):
    n_tables, n_planes = EmbeddingDeduplicator().tables_for(n_rows)
    assert n_rows / 2**n_planes <= 512
    assert (1 - (1 - math.acos(0.95) / math.pi) ** n_planes) ** n_tables < 0.01


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(1)
    originals = units(rng, 2000)
    cosines = 0.95 + 1e-9 * np.repeat([[1], [-1]], 1000, axis=0)
    matrix = np.vstack([originals, make_vectors_at_cosine(rng, originals, cosines)])
    components_df = EmbeddingDeduplicator(bucket_rows=16).components(
        table(spark, enumerate(matrix.tolist()))
    )
    link_counts = np.array([row.n_links for row in sorted(components_df.collect())])
    expected = np.array([n_links for _, n_links, *_ in brute_force_dedup(matrix)])
    assert expected.sum() == 2000 and (link_counts <= expected).all()
    assert link_counts.sum() >= 0.98 * expected.sum()


def test_dense_clusters_chains_and_exact_duplicates_with_small_tiles(spark):
    rng = np.random.default_rng(2)
    centre, duplicated_vector, *_ = base_vectors = units(rng, 400)
    cosines = rng.uniform(0.985, 1, size=(300, 1)) ** rng.choice(
        [0.3, 0.3, 1], (300, 1)
    )
    angles = 0.17 * np.arange(12)[:, None]
    chain = np.cos(angles) * np.eye(64)[0] + np.sin(angles) * np.eye(64)[1]
    dense_cluster = make_vectors_at_cosine(rng, np.tile(centre, (300, 1)), cosines)
    matrix = rng.permutation(
        np.vstack(
            [base_vectors, dense_cluster, np.tile(duplicated_vector, (100, 1)), chain]
        )
    )
    with override_spark_conf(spark, {TILE_VECTORS.setting: 30}):
        df = table(spark, enumerate(matrix.tolist()))
        assert to_multiset(
            EmbeddingDeduplicator(miss_chance=1e-6).components(df)
        ) == to_multiset(brute_force_dedup(matrix))


def test_each_large_group_forms_one_dense_cluster_regardless_of_data_fraction(spark):
    rng = np.random.default_rng(3)
    n_groups = 40
    group_size = 150
    originals = np.repeat(units(rng, n_groups), group_size, axis=0)
    matrix = np.vstack(
        [make_vectors_at_cosine(rng, originals, 0.999), units(rng, 1000)]
    )
    planes = rng.normal(size=(64, 10, 9))
    keys = compute_bucket_keys(matrix, planes).to_pylist()
    assert (
        len(
            {
                (i // group_size, row_keys[0])
                for i, row_keys in enumerate(keys[: len(originals)])
            }
        )
        > n_groups
    )
    schema = "vec_id bigint, embedding array<double>, keys array<int>"
    df = create_local_df(spark, zip(range(len(matrix)), matrix.tolist(), keys), schema)
    finder = DenseClusterFinder(
        planes, threshold=0.95, tile_rows=30, sample_rows=50, seed=0
    )
    assignments = finder.with_crowds(df).select("vec_id", "crowd").collect()
    cluster_ids = [cluster_id for _, cluster_id in sorted(assignments)]
    group_cluster_ids = cluster_ids[: len(originals) : group_size]
    assert len(set(group_cluster_ids) - {None}) == n_groups
    assert (
        cluster_ids
        == [cluster_id for cluster_id in group_cluster_ids for _ in range(group_size)]
        + [None] * 1000
    )


def test_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [1, math.inf]]
    singletons = [
        *enumerate(invalid_vectors * 2),
        (None, [1, 1]),
        (20, [-1, -1]),
        (21, [1] * 100_000),
    ]
    representatives = [(-(2**62), [1e300, 1e300]), (40, [1, 1, 1]), (40, [1, 1, 1])]
    duplicates = [
        (30, [1e-300, 1e-300]),
        (31, None),
        (31, [2, 2]),
        (31, [3, -3]),
        (41, [2, 2, 2]),
    ]
    deduplicated_df = EmbeddingDeduplicator().drop_near_duplicates(
        table(spark, singletons + representatives + duplicates)
    )
    assert to_multiset(deduplicated_df.drop("embedding")) == to_multiset(
        (i, "x", "x", "x") for i, _ in singletons + representatives
    )


def test_empty_table(spark):
    components_df = EmbeddingDeduplicator().components(table(spark, []))
    assert (components_df.columns, components_df.count()) == (
        ["vec_id", "n_links", "component_id", "kept"],
        0,
    )
