"""Tests for Order MinHash: agreement with a reference implementation and sensitivity to edits."""

import random
import struct
from collections import Counter

import xxhash
from pyspark.sql.functions import col, lit

from fleetlife.llm.fingerprints import OrderMinHash, with_fingerprints
from tests.llm.corpora import to_multiset, documents, apply_random_edits


def spark_xxhash64(*parts: bytes) -> int:
    """Reproduce Spark's `xxhash64`, which seeds each part's hash with the previous digest."""
    digest = 42
    for part in parts:
        digest = xxhash.xxh64_intdigest(part, digest)
    return digest


def upper_32_bits(digest: int) -> int:
    return struct.unpack("<ii", struct.pack("<Q", digest))[1]


def reference_fingerprint(text: str | None, minhash: OrderMinHash) -> str:
    tokens = (text or "").encode().split()
    kmer_counts = Counter()
    occurrence_hashes = []
    kmers = [
        spark_xxhash64(*tokens[i : i + minhash.k])
        for i in range(max(len(tokens) - minhash.k, 0) + 1)
    ]
    for kmer in map(upper_32_bits, kmers):
        parts = struct.pack("<q", kmer), struct.pack("<i", kmer_counts[kmer])
        occurrence_hashes.append(upper_32_bits(spark_xxhash64(*parts)))
        kmer_counts[kmer] += 1
    slots = []
    for j in range(minhash.n_slots):
        rotated = [
            (value + 2**31 - j * (2**32 // minhash.n_slots)) % 2**32
            for value in occurrence_hashes
        ]
        min_indices = sorted(range(len(kmers)), key=rotated.__getitem__)[
            : minhash.tuple_size
        ]
        slots.append(
            spark_xxhash64(*(struct.pack("<Q", kmers[i]) for i in sorted(min_indices)))
            >> 40
        )
    return "".join(f"{slot:06x}" for slot in slots)


def words(seed: int, count: int, vocab_size: int) -> str:
    return " ".join(
        f"wé{n}" for n in random.Random(seed).choices(range(vocab_size), k=count)
    )


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \n",
        "one",
        "a b",
        "a b a b a",
        "x " * 500,
        words(0, 30_000, 20),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, words(1, 90, 9))]
    minhash = OrderMinHash(2, 3, 10)
    fingerprints_df = with_fingerprints(documents(spark, rows), minhash).select(
        "doc_id", "fingerprint"
    )
    assert to_multiset(fingerprints_df) == to_multiset(
        (doc_id, reference_fingerprint(text, minhash)) for doc_id, text in rows
    )
    assert with_fingerprints(documents(spark, [])).count() == 0


def test_similarity_decreases_with_edits_and_reordering(spark):
    rng = random.Random(0)
    minhash = OrderMinHash()
    lines = [words(i, 80, 9999) for i in range(8)]
    text = " ".join(lines)
    variants = [
        text,
        apply_random_edits(rng, text, 10),
        apply_random_edits(rng, text, 100),
        " ".join(lines[::-1]),
    ]
    docs_df = with_fingerprints(
        documents(spark, list(enumerate([*variants, words(9, 640, 9999)])))
    )
    similarity = minhash.likeness(
        col("fingerprint"), lit(reference_fingerprint(text, minhash))
    )
    identical, few_edits, many_edits, reordered, unrelated = (
        r[1] for r in sorted(to_multiset(docs_df.select("doc_id", similarity)))
    )
    assert 1 == identical > few_edits > 0.75 > many_edits > reordered >= unrelated == 0
    assert reordered < 0.3
