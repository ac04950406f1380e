"""Tests for benchmark decontamination against a brute-force reference."""

import random
import re

import pyarrow as pa
import pytest

from fleetlife.llm import arrays, decontamination
from fleetlife.runtime import create_local_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    documents,
    make_corpus_with_duplicates,
)
from tests.settings import override_spark_conf

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> tuple:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(text: str | None, items) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    ngram_index = {}
    for item_id, item in items:
        item = tokenize(item)
        for i in range(max(len(item) - 9, bool(item))):
            ngram_index.setdefault(item[i : i + 10], set()).add(item_id)
    for width in {len(ngram) for ngram in ngram_index}:
        for i in range(len(words) - width + 1):
            if ids := ngram_index.get(words[i : i + width]):
                hit_positions.update(range(i, i + width))
                matched_ids |= ids
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
        bool(hit_positions),
    )


@pytest.mark.parametrize("limits", [{}, {decontamination.INDEX_BYTES.setting: 8000}])
def test_find_contamination_matches_brute_force(spark, limits):
    rng = random.Random(0)
    rows = make_corpus_with_duplicates()
    texts = [text for _, text in rng.sample(rows, 15) if text]
    items = [
        (i, ", ".join(text.upper().split()[3:28])) for i, text in enumerate(texts[:3])
    ]
    items += [(i, "; ".join(text.split()[2:27])) for i, text in enumerate(texts[3:], 3)]
    items += [
        items[4],
        (None, texts[4]),
        (90, None),
        (91, "?!"),
        (92, "One"),
        (93, "la la la"),
    ]
    with override_spark_conf(spark, limits):
        benchmark_df = create_local_df(spark, items, ITEMS_SCHEMA)
        results = decontamination.find_contamination(
            documents(spark, rows), benchmark_df
        ).collect()
    actual = to_multiset(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated)
        for r in results
    )
    assert actual == to_multiset(
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    )


def test_large_benchmark_is_broadcast_one_shard_at_a_time(spark, monkeypatch):
    broadcasts = []
    live_counts = []
    original_broadcast = spark.sparkContext.broadcast

    def spy_broadcast(value):
        live_counts.append(sum(shard._jbroadcast.isValid() for shard in broadcasts))
        broadcasts.append(original_broadcast(value))
        return broadcasts[-1]

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    items = [(item_id, f"question {item_id}") for item_id in range(9)]
    docs_df = documents(spark, [*items, (9, "no question")])
    with override_spark_conf(spark, {decontamination.INDEX_BYTES.setting: 150}):
        clean_df = decontamination.drop_contaminated(
            docs_df, create_local_df(spark, items, ITEMS_SCHEMA)
        )
    assert to_multiset(clean_df) == to_multiset(
        [(9, "no question", *CONFLICTING_COLUMNS)]
    )
    assert live_counts == [0, 0, 0]


def test_hits_are_verified_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(arrays, "scrambled", lambda values: values * 0)
    windows = pa.table({"window": [b"a b", b"c d"], "item_id": ["1", "2"]})
    matches = decontamination._WindowSet.of(windows).findings(
        pa.array(["x C, d", "a", "b a"])
    )
    assert matches.field("item_ids").to_pylist() == [["2"], [], []]


def test_removes_contaminated_documents_or_spans(spark):
    rows = [(1, "Ünï: The Answer, is 42! End"), (2, "the answer"), (3, None)]
    docs_df = documents(spark, rows)
    benchmark_df = create_local_df(spark, [(1, "the answer is 42")], ITEMS_SCHEMA)
    clean_rows = [(*row, *CONFLICTING_COLUMNS) for row in rows[1:]]
    assert to_multiset(
        decontamination.drop_contaminated(docs_df, benchmark_df)
    ) == to_multiset(clean_rows)
    redacted_df = decontamination.remove_contaminated_spans(docs_df, benchmark_df)
    assert to_multiset(redacted_df) == to_multiset(
        [(1, "Ünï: ! End", *CONFLICTING_COLUMNS), *clean_rows]
    )


def test_empty_tables(spark):
    empty_benchmark_df = create_local_df(spark, [], ITEMS_SCHEMA)
    assert (
        decontamination.drop_contaminated(
            documents(spark, [(1, "a")]), empty_benchmark_df
        ).count()
        == 1
    )
    assert (
        decontamination.find_contamination(
            documents(spark, []), empty_benchmark_df
        ).count()
        == 0
    )
