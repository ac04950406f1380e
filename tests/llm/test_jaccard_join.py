"""Tests for the Jaccard similarity join against brute force and for its prefix filter guarantee."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from fleetlife.llm import arrays, jaccard_join
from fleetlife.llm.blocks import BLOCK_BYTES
from fleetlife.llm.components import connected_components
from fleetlife.llm.jaccard_join import TILE_MEMBERS, JaccardJoin
from fleetlife.llm.signatures import PrefixFilterScheme, ShingleSets
from fleetlife.runtime import checkpoint, create_local_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    documents,
    apply_random_edits,
    random_text,
    make_corpus_with_duplicates,
)
from tests.settings import override_spark_conf


def get_shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(rows, join: JaccardJoin) -> list[tuple]:
    shingle_sets = [(doc_id, get_shingles(text, join.width)) for doc_id, text in rows]
    roots, threshold = {doc_id: doc_id for doc_id, _ in rows}, Fraction(
        str(join.threshold)
    )
    for (a, x), (b, y) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if (overlap := len(x & y)) >= threshold * (len(x) + len(y) - overlap):
            low, high = sorted([roots[a], roots[b]])
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [(doc_id, len(shingles), roots[doc_id]) for doc_id, shingles in shingle_sets]


@pytest.mark.parametrize(
    ("join", "limits"),
    [
        (JaccardJoin(), {}),
        (
            JaccardJoin(0.85, 3, (2, 20)),
            {BLOCK_BYTES.setting: 20_000, TILE_MEMBERS.setting: 7},
        ),
    ],
)
def test_components_match_brute_force(spark, join, limits):
    rng = random.Random(3)
    rows = make_corpus_with_duplicates(seed=2)
    edited_text = random_text(rng, 100)
    for doc_id in rng.sample(range(1000), 25):
        rows.append((doc_id, edited_text := apply_random_edits(rng, edited_text, 1)))
    with override_spark_conf(spark, limits):
        assert to_multiset(join.components(documents(spark, rows))) == to_multiset(
            brute_force_components(rows, join)
        )


def test_links_and_link_counts_match_brute_force(spark):
    rows = make_corpus_with_duplicates(seed=4)
    members = {(doc_id, frozenset(get_shingles(text, 5))) for doc_id, text in rows}
    valid_members = sorted(
        (m for m in members if m[0] is not None and m[1]), key=lambda m: m[0]
    )
    min_id_by_set = {shingles: doc_id for doc_id, shingles in reversed(valid_members)}
    expected_pairs, n_links = set(), Counter()
    for (a, x), (b, y) in combinations(valid_members, 2):
        union = len(x) + len(y) - (overlap := len(x & y))
        if 5 * overlap >= 4 * union:
            n_links.update([(a, x), (b, y)])
            if x != y:
                expected_pairs.add(
                    (*sorted([min_id_by_set[x], min_id_by_set[y]]), overlap / union)
                )

    with override_spark_conf(spark, {TILE_MEMBERS.setting: 7}):
        links = JaccardJoin().links(documents(spark, rows))
    assert to_multiset(
        links.pairs.select("a.doc_id", "b.doc_id", "similarity")
    ) == to_multiset(expected_pairs)
    expected_counts = to_multiset(
        (doc_id, len(shingles), n_links[doc_id, shingles])
        for doc_id, shingles in members
    )
    assert to_multiset(links.counts().drop("set")) == expected_counts


def test_keeps_one_document_per_component_with_inclusive_threshold(spark):
    rows = [(4, "a b c d"), (2, "A b c d e"), (3, "a b c x y"), (7, ""), (8, None)]
    rows += [(None, "a b c d")]
    deduplicated_df = JaccardJoin(width=1).drop_near_duplicates(documents(spark, rows))
    assert to_multiset(deduplicated_df) == to_multiset(
        (*row, *CONFLICTING_COLUMNS) for row in rows[1:]
    )


def test_empty_table(spark):
    components_df = JaccardJoin().components(documents(spark, []))
    assert (components_df.columns, components_df.count()) == (
        ["doc_id", "n_shingles", "component_id"],
        0,
    )
    assert JaccardJoin().links(documents(spark, [])).counts().count() == 0


def test_path_graph_with_random_ids_forms_one_component(spark):
    nodes = random.Random(0).sample(range(100), 40)
    edges_df = create_local_df(
        spark, [*zip(nodes, nodes[1:]), (500, 500), (501, None)], "a long, b long"
    )
    assert to_multiset(connected_components(edges_df, 2)) == to_multiset(
        (n, min(nodes)) for n in sorted(nodes)[1:]
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
@pytest.mark.parametrize("size", [1, 5, 17, 34, 70, 130])
def test_similar_sets_share_a_signature_within_size_limits(threshold, size):
    rng = np.random.default_rng(size)
    universe = np.sort(arrays.scrambled(np.arange(1, size + 1)))
    membership = rng.random((60, size)) < rng.uniform(0.5, 1.05, (60, 1))
    sets = ShingleSets(
        universe[np.nonzero(membership)[1]],
        arrays.lengths_to_offsets(membership.sum(axis=1)),
    )
    frequencies = membership.sum(axis=0)
    scheme = PrefixFilterScheme(threshold, np.quantile(frequencies, [0.05, 0.2]))
    size_limits = [{} for _ in membership]
    for set_index, signature, limit in scheme.signatures(
        sets, frequencies[np.nonzero(membership)[1]]
    ):
        size_limits[set_index][signature] = limit
    for a, b in combinations(np.flatnonzero(sets.sizes), 2):
        if int((membership[a] & membership[b]).sum()) >= threshold * int(
            (membership[a] | membership[b]).sum()
        ):
            shared_signatures = size_limits[a].keys() & size_limits[b].keys()
            size_a, size_b = sets.sizes[[a, b]]
            assert any(
                size_limits[a][s] >= size_b and size_limits[b][s] >= size_a
                for s in shared_signatures
            )


@pytest.mark.parametrize(
    ("step", "n_rows"),
    [
        (jaccard_join._pair_with_bucket_centres, 99_999),
        (jaccard_join._filter_multi_component_buckets, 100_000),
    ],
)
def test_skewed_bucket_is_split_across_partitions(spark, step, n_rows):
    members_df = spark.range(110_000, numPartitions=11).selectExpr(
        *("id AS doc_id", "xxhash64(id) AS set", "50L AS size", "60L AS reach"),
        *("if(id < 100000, 0, id) AS bucket", "id % 3 AS root"),
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with override_spark_conf(spark, skew_join_conf):
        partition_counts = (
            checkpoint(step(members_df)).groupBy(spark_partition_id()).count().collect()
        )
    assert (
        sum(count for _, count in partition_counts) == n_rows
        and max(count for _, count in partition_counts) <= 20_000
    )
