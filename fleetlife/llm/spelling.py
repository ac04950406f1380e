"""Group the spelling variants of a vocabulary using an index of trie node pairs.

Every prefix of a word is a node in the vocabulary's trie, and every suffix is a node in the trie of
the reversed words. Splitting a word at one position therefore gives a pair of integers, whether the
split deletes a letter or only marks an insertion point. Two words are *neighbours* (one code point
insertion, deletion or substitution apart) if and only if they share a pair.

The index stores aggregates over each pair's words, so neighbours are never enumerated pairwise.
Regardless of word frequency, a pair has at most one word per letter of the alphabet, plus one.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    get,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    translate,
    when,
    zeroifnull,
)

from fleetlife.llm.frames import checkpoint_and_release_shuffle, text_or_empty
from fleetlife.llm.tries import with_trie_nodes

# Matches runs of ASCII letters and characters from the Latin-1 letter block.
LATIN_WORD_PATTERN = "[A-Za-zÀ-ÿ]+"

_NODE_PAIR_COLUMNS = ["prefix", "suffix"]


def extract_words(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return (`doc_id`, `word`) for every match of `pattern` in `text`, lowercasing only A to Z.

    Texts are never truncated. Null and empty texts produce no words, duplicate rows are not
    deduplicated, and other columns are ignored.
    """
    matches = explode_outer(regexp_extract_all(text_or_empty(), lit(pattern), 0))
    words = docs.select("doc_id", matches.alias("word")).dropna(subset="word")
    lowered = translate("word", string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = length("word") == octet_length("word")
    return words.withColumn("word", when(is_ascii, lower("word")).otherwise(lowered))


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each `word` that meets `min_length` and `min_count`, with its occurrence count `n`."""
    long_words = occurrences.filter(length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )


def group_variants(vocabulary: DataFrame, min_ratio: float = 2) -> DataFrame:
    """Map each `word`, with occurrence count `n`, to the more common spelling it is a variant of.

    Returns `word`, `form`, `root`, `n`, `n_near` and `form_n`. `form` is the most frequent of the
    word's `n_near` neighbours, with ties broken by code point order. It is null unless it occurs at
    least `min_ratio` times as often as the word. `root` is the last word in the chain of forms.

    Counts of duplicate words are summed, and rows without a word or a positive count are dropped.
    The cost is linear in word length. An empty input gives an empty result, and other columns are
    ignored.
    """
    if min_ratio <= 1:
        raise ValueError("Forms could run in circles unless the ratio is above 1")
    grouped = vocabulary.filter(isnotnull("word") & (col("n") > 0)).groupBy("word")
    words = _with_prefix_suffix_nodes(
        checkpoint_and_release_shuffle(grouped.agg(F.sum("n").cast("long").alias("n")))
    )
    form_lookup = words.select(
        col("word_no").alias("form_no"), col("word").alias("form")
    )
    is_variant = col("best.n") >= min_ratio * col("n")
    neighbour_stats = checkpoint_and_release_shuffle(
        _summarize_neighbours(words).withColumn("best", when(is_variant, col("best")))
    )
    form_ids = neighbour_stats.select(
        "word_no", (-col("best.precedence")).alias("form_no")
    )
    forms = checkpoint_and_release_shuffle(form_ids.join(form_lookup, "form_no"))
    return (
        words.join(neighbour_stats.drop("n"), "word_no", "left")
        .join(_with_roots(forms), "word_no", "left")
        .select(
            "word",
            "form",
            coalesce("root", "word").alias("root"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            col("best.n").alias("form_n"),
        )
    )


def _with_prefix_suffix_nodes(words: DataFrame) -> DataFrame:
    """Add `word_no`, in code point order, and the trie nodes of shared `prefixes` and `suffixes`."""
    n_words = words.count()
    with_prefixes = with_trie_nodes(words, "word", n_words).selectExpr(
        "reverse(word) AS reversed", "n", "place AS word_no", "nodes AS prefixes"
    )
    with_suffixes = with_trie_nodes(
        checkpoint_and_release_shuffle(with_prefixes), "reversed", n_words
    )
    columns = (
        "reverse(reversed) AS word",
        "n",
        "word_no",
        "prefixes",
        "nodes AS suffixes",
    )
    return checkpoint_and_release_shuffle(with_suffixes.selectExpr(*columns))


def _generate_deletion_keys(words: DataFrame) -> DataFrame:
    """Return one row per word and node pair, with the number of letters `skipped` between the nodes.

    Deleting any letter of a run such as `ll` gives the same word, so `starts_run` flags the first.
    """
    split_pos = col("cut")
    skipped = col("skipped")
    is_repeated_letter = get("letters", split_pos).eqNullSafe(
        get("letters", split_pos - 1)
    )
    return (
        words.withColumn("letters", split("word", ""))
        .select("*", posexplode("prefixes").alias("cut", "prefix"))
        .select("*", explode(lit([0, 1])).alias("skipped"))
        .select(
            "prefix",
            get("suffixes", size("letters") - split_pos - skipped).alias("suffix"),
            "word_no",
            "n",
            "skipped",
            ((skipped == 1) & ~is_repeated_letter).alias("starts_run"),
        )
        .dropna(subset=_NODE_PAIR_COLUMNS)
    )


def _summarize_neighbours(words: DataFrame) -> DataFrame:
    """Compute `n_near` and `best` for each word that has neighbours.

    `best` is the most frequent of the word and its neighbours.
    """
    deletion_keys = _generate_deletion_keys(words).repartition(*_NODE_PAIR_COLUMNS)
    key_stats = deletion_keys.groupBy(*_NODE_PAIR_COLUMNS).agg(
        count_if(col("skipped") == 0).alias("n_shorter"),
        count_if(col("skipped") == 1).alias("n_longer"),
        count_if("starts_run").alias("n_insertions"),
        F.max(struct("n", (-col("word_no")).alias("precedence"))).alias("best"),
    )
    shared_keys = key_stats.filter(col("n_shorter") + col("n_longer") > 1)
    n_neighbours = expr(
        "if(skipped = 0, n_insertions, n_longer - 1 + if(starts_run, n_shorter, 0))"
    )
    return (
        deletion_keys.join(shared_keys.hint("merge"), _NODE_PAIR_COLUMNS)
        .groupBy("word_no", "n")
        .agg(F.sum(n_neighbours).alias("n_near"), F.max("best").alias("best"))
    )


def _with_roots(forms: DataFrame) -> DataFrame:
    """Add the `root` of each word with a `form` by pointer jumping, doubling the hops each round."""
    chains = forms.selectExpr("word_no", "form", "form_no AS root_no", "form AS root")
    while True:
        next_hops = chains.selectExpr(
            "word_no AS root_no", "root_no AS next_no", "root AS next"
        )
        chains = checkpoint_and_release_shuffle(
            chains.join(next_hops, "root_no", "left").selectExpr(
                "word_no",
                "form",
                "coalesce(next_no, root_no) AS root_no",
                "coalesce(next, root) AS root",
                "next IS NOT NULL AS has_moved",
            )
        )
        if chains.filter("has_moved").count() == 0:
            return chains.select("word_no", "form", "root")
