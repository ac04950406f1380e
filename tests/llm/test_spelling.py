"""Test spelling variant grouping against an all-pairs comparison. The words are synthetic."""

import random

import pytest

from fleetlife.llm import spelling
from fleetlife.llm.tries import STRINGS_PER_RANGE, with_trie_nodes
from fleetlife.runtime import create_local_df
from tests.llm.corpora import to_multiset, documents
from tests.settings import override_spark_conf

VOCABULARY_SCHEMA = "word string, n bigint, form string, prefix string, place string"


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    shorter, longer = sorted((a, b), key=len)
    first_diff = next(
        (i for i, (x, y) in enumerate(zip(shorter, longer)) if x != y), len(shorter)
    )
    return longer[:first_diff] + longer[first_diff + 1 :] == shorter


def brute_force_variants(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        w: min(neighbors[w], key=lambda other: (-counts[other], other), default=w)
        for w in counts
    }
    parents = {
        word: top_neighbor[word]
        for word in counts
        if counts[top_neighbor[word]] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    ]


def make_similar_words(count: int) -> list[str]:
    rng = random.Random(0)
    samples = (rng.choices("aabé😀￮", k=rng.randint(0, 7)) for _ in range(count))
    return sorted(set(map("".join, samples)))


def test_prefixes_map_one_to_one_to_trie_nodes(spark):
    words = make_similar_words(400)
    with override_spark_conf(spark, {STRINGS_PER_RANGE.setting: 20}):
        words_df = create_local_df(spark, zip(words), "w string")
        rows = with_trie_nodes(words_df, "w", len(words)).collect()
    assert [row.w for row in sorted(rows, key=lambda row: row.place)] == words
    prefix_nodes = {
        (row.w[:depth], node) for row in rows for depth, node in enumerate(row.nodes)
    }
    assert (
        len(prefix_nodes)
        == len(dict(prefix_nodes))
        == len({node for _, node in prefix_nodes})
    )
    pruned_prefixes = [
        row.w[: len(row.nodes)] for row in rows if len(row.nodes) <= len(row.w)
    ]
    assert pruned_prefixes and all(
        sum(w.startswith(prefix) for w in words) == 1 for prefix in pruned_prefixes
    )


def test_variants_match_brute_force(spark):
    rng, long_word = random.Random(1), "xy" * 30_000
    counts = {word: rng.choice([1, 1, 2, 3, 4, 9]) for word in make_similar_words(700)}
    counts |= {"z" * length: 2**length for length in range(20, 31)}
    counts |= {long_word: 8, long_word + "q": 4, long_word[:999] + long_word[1000:]: 3}
    rows = [*counts.items(), (long_word, 1), (None, 5), ("none", None), ("zero", 0)]
    counts[long_word] += 1
    vocabulary = create_local_df(
        spark, [(*row, "x", "x", "x") for row in rows], VOCABULARY_SCHEMA
    )
    assert to_multiset(spelling.group_variants(vocabulary)) == to_multiset(
        brute_force_variants(counts)
    )


def test_word_counts_for_edge_case_documents(spark):
    rows = [
        (1, "Élite ÉLITE-élite9tiny"),
        (2, None),
        (None, ""),
        (3, "Often× " * 100_000),
    ]
    occurrences = spelling.extract_words(documents(spark, [*rows, rows[0]]))
    assert dict(spelling.count_words(occurrences).collect()) == {
        "Élite": 4,
        "often×": 100_000,
    }


def test_empty_table(spark):
    empty_df = spelling.count_words(spelling.extract_words(documents(spark, [])))
    assert spelling.group_variants(empty_df).collect() == []
    with pytest.raises(ValueError, match="circles"):
        spelling.group_variants(empty_df, min_ratio=1)
