"""Small synthetic test corpora with many duplicates and edge cases."""

import random
from collections import Counter
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from fleetlife.runtime import create_local_df

Documents = list[tuple[int | None, str | None]]

# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "doc",
    "block",
    "size",
    "features",
    "spans",
    "Score",
    "key",
    "odd.name",
]


def random_text(rng: random.Random, n_words: int) -> str:
    syllables = ["ta", "Ro", "mié", "ßu", "ken", "漢", "lo", "vi", "nd", "é"]
    words = (rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [random_text(rng, 1)]
    return " ".join(words)


def make_corpus_with_duplicates(seed: int = 0) -> Documents:
    """Generate a corpus with exact and near duplicates, shared passages and periodic texts.

    Also includes null values, duplicate IDs and fully duplicated rows.
    """
    rng = random.Random(seed)
    originals = [random_text(rng, rng.randint(1, 150)) for _ in range(30)]
    passage = random_text(rng, 60)
    line = random_text(rng, 9)
    frequent_text = random_text(rng, 120)
    texts = [
        *originals,
        *rng.choices(originals, k=15),
        *(
            apply_random_edits(rng, rng.choice(originals), rng.randint(1, 4))
            for _ in range(40)
        ),
        *(apply_random_edits(rng, frequent_text, rng.randint(0, 4)) for _ in range(70)),
        *(
            f"{random_text(rng, rng.randint(0, 20))}\n{passage}\t{random_text(rng, 3)}"
            for _ in range(20)
        ),
        *(f"{random_text(rng, 12)} {line} {random_text(rng, 12)}" for _ in range(40)),
        *(
            None,
            None,
            "",
            "",
            " \t\n",
            "one",
            "ONE",
            "one two",
            "a" * 3000,
            "a" * 70,
            "la " * 900,
        ),
        frequent_text.upper(),
        frequent_text.replace(" ", " \r\n"),
        f"{line} " * 50,
        f"{random_text(rng, 40_000)} {passage}",
    ]
    rng.shuffle(texts)
    rows = list(
        zip(rng.sample(range(-500, 2**40, 2**29), len(texts)), texts, strict=True)
    )
    duplicate_row = (2**41, random_text(rng, 40))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (duplicate_row[0], originals[0]),
        (None, f"{passage} end"),
    ]


def documents(spark: SparkSession, rows: Documents) -> DataFrame:
    """Create a multi-partition DataFrame with `doc_id`, `text` and all `CONFLICTING_COLUMNS`."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    wide_rows = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    return create_local_df(
        spark, wide_rows, f"doc_id bigint, text string, {extra_schema}"
    ).repartition(3)


def sort_documents(rows: Documents) -> Documents:
    """Sort documents by ID (nulls last), then by text."""
    return sorted(
        rows, key=lambda row: (row[0] is None, row[0], (row[1] or "").encode())
    )


def mark_repeated_windows(rows, tokenize, window_size: int, within_documents: bool):
    """Yield each row's ID, its tokens and a mask of the tokens in previously seen windows."""
    first_seen = {}
    for row_index, (doc_id, text) in enumerate(sort_documents(rows)):
        tokens = tokenize((text or "").encode())
        mask = [False] * len(tokens)
        for start in range(len(tokens) - window_size + 1):
            location = (row_index, start) if within_documents else doc_id
            if (
                first_seen.setdefault(tokens[start : start + window_size], location)
                != location
            ):
                mask[start : start + window_size] = [True] * window_size
        yield doc_id, tokens, mask


def drop_marked_units(tokens, mask) -> list:
    return [
        token for token, is_marked in zip(tokens, mask, strict=True) if not is_marked
    ]


def without_repeated_bytes(rows, window_size: int):
    """Yield each row's ID, byte count, removed byte count, removed span count and remaining bytes."""
    for doc_id, data, mask in mark_repeated_windows(
        rows, bytes, window_size, within_documents=False
    ):
        n_spans = sum(is_marked for is_marked, _ in groupby(mask))
        yield doc_id, len(data), sum(mask), n_spans, bytes(
            drop_marked_units(data, mask)
        )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for comparisons that ignore order but count duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
