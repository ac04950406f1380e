"""Test byte- and word-level deduplication and their data structures against brute force."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from fleetlife.llm.blocks import BLOCK_BYTES
from fleetlife.llm.passages import HOT_ANCHOR_THRESHOLD
from fleetlife.llm.substring_dedup import (
    ReferenceBlock,
    factorize,
    remove_repeated_words,
)
from fleetlife.llm.suffix_dedup import Transform, merge, remove_repeated_bytes
from tests.llm.corpora import (
    to_multiset,
    mark_repeated_windows,
    documents,
    make_corpus_with_duplicates,
    drop_marked_units,
    without_repeated_bytes,
)
from tests.settings import override_spark_conf

# The second config forces many blocks per task and the code paths for frequent and hot anchors.
LIMIT_OVERRIDES = [{}, {BLOCK_BYTES.setting: 20_000, HOT_ANCHOR_THRESHOLD.setting: 40}]


@pytest.mark.parametrize(
    ("limits", "length"),
    [(LIMIT_OVERRIDES[0], 50), (LIMIT_OVERRIDES[1], 50), (LIMIT_OVERRIDES[1], 13)],
)
def test_byte_dedup_matches_brute_force(spark, limits, length):
    rows = make_corpus_with_duplicates()
    expected = to_multiset(without_repeated_bytes(rows, length))
    with override_spark_conf(spark, limits):
        result_df = remove_repeated_bytes(documents(spark, rows), length)
        assert to_multiset(result_df.withColumn("spans", size("spans"))) == expected


@pytest.mark.parametrize(
    ("limits", "window"),
    [(LIMIT_OVERRIDES[0], 20), (LIMIT_OVERRIDES[1], 20), (LIMIT_OVERRIDES[1], 3)],
)
def test_word_dedup_matches_brute_force(spark, limits, window):
    rows = make_corpus_with_duplicates(seed=1)
    expected = to_multiset(
        (
            doc_id,
            len(words),
            sum(mask),
            b" ".join(drop_marked_units(words, mask)).decode(),
        )
        for doc_id, words, mask in mark_repeated_windows(
            rows, lambda data: tuple(data.split()), window, True
        )
    )
    with override_spark_conf(spark, limits):
        assert (
            to_multiset(
                remove_repeated_words(documents(spark, rows), window).drop("spans")
            )
            == expected
        )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_handles_empty_corpus_and_blank_text(spark, remove):
    assert remove(documents(spark, [])).count() == 0
    result_df = remove(documents(spark, [(1, None), (2, "")]))
    assert to_multiset(
        result_df.select("doc_id", "n_removed", F.length("kept"))
    ) == to_multiset([(1, 0, 0), (2, 0, 0)])


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=30), min_size=1, max_size=5),
    st.integers(1, 3),
)
def test_merged_transforms_sort_all_rotations(shards, symbol_bytes):
    depth = 12
    transforms = [
        Transform.of(np.frombuffer(shard.encode(), np.uint8), depth, symbol_bytes)
        for shard in shards
    ]
    interleave, lcp = merge(transforms, depth // symbol_bytes)
    starts = [iter(transform.starts) for transform in transforms]
    rotations = [
        (shards[i] * (depth + 1))[next(starts[i]) :][:depth] for i in interleave
    ]
    assert rotations == sorted(rotations)
    lcp_bytes = [
        len(os.path.commonprefix(pair)) for pair in zip(["", *rotations], rotations)
    ]
    assert lcp.tolist() == [length // symbol_bytes for length in lcp_bytes]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=80))
def test_factorization_uses_longest_previous_matches(symbols):
    symbols = [*symbols, -1]
    expected_lengths = [
        max(
            (len(os.path.commonprefix([symbols[i:], symbols[j:]])) for j in range(i)),
            default=0,
        )
        for i in range(len(symbols))
    ]
    block = ReferenceBlock(np.array(symbols))
    assert block.longest_matches(np.arange(len(symbols))).tolist() == expected_lengths
    _, starts, lengths = factorize(block, np.array([0]), np.array([len(symbols)]))
    assert [*starts, len(symbols)] == [0, *np.cumsum(np.maximum(lengths, 1))]
