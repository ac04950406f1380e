"""Tests for source mixing with weighted fair queueing: targets, fairness and determinism."""

import heapq
import random
import struct
from collections import Counter

import pytest
import xxhash

from fleetlife.llm import mixing
from fleetlife.llm.queries import build_training_mix
from fleetlife.runtime import SLICE_ROWS, create_local_df
from tests.llm.corpora import to_multiset
from tests.settings import override_spark_conf

SCHEMA = "doc_id bigint, text string, source string, size string, taken string"


def make_corpus(spark, source_sizes: dict):
    """Build documents of up to ten words that sum to each source's size, plus edge-case rows."""
    rng, rows = random.Random(0), []
    for source, remaining in source_sizes.items():
        while remaining:
            remaining -= (count := min(remaining, rng.randint(1, 10)))
            rows.append((len(rows) or None, "w\t" * count, source, "x", "x"))
    edge_cases = (
        [rows[5], (-1, None, None, "x", "x"), (-2, " ", None, "x", "x")] if rows else []
    )
    return create_local_df(spark, rows + edge_cases, SCHEMA)


def get_shuffle_key(epoch: int, doc_id: int | None) -> int:
    """Return a document's shuffle key: a chained xxHash64 of the seed (42), epoch and id."""
    hash_value = 42
    fields = [("<i", 42), ("<i", epoch), ("<q", doc_id)]
    for fmt, value in fields:
        if value is not None:
            hash_value = xxhash.xxh64_intdigest(struct.pack(fmt, value), hash_value)
    return hash_value


def simulate_fair_queue(rows, targets: dict, budget: int, n_epochs: int):
    """Yield the reference schedule, always serving the queue with the earliest finish time."""
    sizes = {(row.source, row.doc_id): len((row.text or "").split()) for row in rows}

    def iter_queue(source):
        doc_ids = [
            doc_id for (s, doc_id), size in sizes.items() if s == source and size
        ]
        cumulative_size = 0
        for epoch in range(1, n_epochs + 1):
            for _, doc_id in sorted(
                (get_shuffle_key(epoch, doc_id), doc_id) for doc_id in doc_ids
            ):
                cumulative_size += sizes[source, doc_id]
                yield cumulative_size / targets[source], source or "", (
                    doc_id,
                    source,
                    epoch,
                )

    for position, (*_, (doc_id, source, epoch)) in enumerate(
        heapq.merge(*map(iter_queue, targets)), 1
    ):
        if budget > 0:
            size = sizes[source, doc_id]
            yield position, doc_id, source, epoch, size, min(size, budget)
            budget -= size


def test_schedule_matches_sequential_simulation(spark):
    docs = make_corpus(spark, {"B": 90, "a": 1100, "b": 500, "é": 270, None: 40})
    mix = build_training_mix(docs)
    targets = dict(mix.targets.select("source", "target").collect())
    assert to_multiset(mix.schedule) == to_multiset(
        simulate_fair_queue(docs.collect(), targets, 3000, n_epochs=2)
    )


def test_every_schedule_prefix_tracks_target_proportions(spark):
    # With sources in code point order, the weights are 3, 1, 2, 3 and 1. The budget is 9,000.
    docs = make_corpus(spark, {"B": 200, "a": 2000, "b": 3000, "é": 700, None: 100})
    targets = {"B": 400, "a": 7000 / 3, "b": 14000 / 3, "é": 1400, None: 200}
    mix = build_training_mix(docs)
    assert {row.source: row.target for row in mix.targets.collect()} == pytest.approx(
        targets
    )

    schedule = sorted(mix.schedule.collect())
    served = Counter()
    assert [row.position for row in schedule] == list(range(1, len(schedule) + 1))
    for row in schedule:
        served[row.source] += row.taken
        assert all(
            abs(served[s] - t * served.total() / 9000) < 30 for s, t in targets.items()
        )
    assert served.total() == 9000

    usage = mix.usage().collect()
    assert len(usage) == docs.count() - 1
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    assert sum(row.taken for row in usage) == 9000
    mixed_df = mixing.build_mixed_documents(docs, mix).select(
        "position", "doc_id", "taken"
    )
    assert to_multiset(mixed_df) == to_multiset(
        (row.position, row.doc_id, row.taken) for row in schedule
    )
    with override_spark_conf(spark, {SLICE_ROWS.setting: 150}):
        assert (
            sorted(build_training_mix(docs.repartition(5)).schedule.collect())
            == schedule
        )


def test_handles_empty_corpus_and_null_text(spark):
    assert build_training_mix(make_corpus(spark, {})).usage().count() == 0
    usage_df = build_training_mix(
        create_local_df(spark, [(1, None, "a", "x", "x")], SCHEMA)
    ).usage()
    assert to_multiset(
        usage_df.select("doc_id", "size", "target", "taken")
    ) == to_multiset([(1, 0, 0.0, 0)])


def test_tied_sources_alternate_and_long_documents_are_not_split(spark):
    rows = [(n, "w " * 4, "ab"[n % 2], "x", "x") for n in range(20)]
    rows += [(20 + n, "w " * 200_000, "ab"[n], "x", "x") for n in range(2)]
    for docs, total in ((rows[:20], 80), (rows, 400_080)):
        sizes_df = mixing.compute_document_sizes(create_local_df(spark, docs, SCHEMA))
        mix = mixing.mix_sources(sizes_df, mixing.assign_cyclic_weights(sizes_df, [1]))
        schedule, served, finish_times = sorted(mix.schedule.collect()), Counter(), []
        for row in schedule:
            served[row.source] += row.taken
            finish_times.append(served[row.source])
        assert [row.position for row in schedule] == list(range(1, len(docs) + 1))
        assert finish_times == sorted(finish_times) and served.total() == total
