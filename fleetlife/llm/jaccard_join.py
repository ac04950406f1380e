"""Cluster documents by the exact Jaccard similarity of their word shingles.

Shingle frequencies are computed over the corpus, and every document that could have a match gets
prefix-filter signatures (see `signatures`). Documents that share a signature form a *bucket*.
Candidate pairs from the buckets are verified against their full shingle sets.

Identical sets are deduplicated to one representative. Clustering avoids expanding a bucket into all
its pairs. Each member is first compared with the bucket's centre, which links a large group of
near-duplicates with one comparison per member. All pairs that are still in different components are
then compared, so the components match those of the full similarity join. `JaccardJoin.links`
returns the full join.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fleetlife.llm import arrays
from fleetlife.llm.blocks import Blocks, Tally, hashes_to_keys, decode_repeated_keys
from fleetlife.llm.components import connected_components
from fleetlife.llm.frames import BATCH_BYTES, checkpoint_and_release_shuffle
from fleetlife.llm.signatures import PrefixFilterScheme, ShingleSets
from fleetlife.llm.text import Texts, byte_lengths, split_by_size
from fleetlife.runtime import ConfigurableLimit

# Bucket members per side of one task's pairwise comparison. Larger buckets are split into tiles.
TILE_MEMBERS = ConfigurableLimit("spark.fleetlife.llm.tileMembers", 1000)

# Edges are much smaller than texts, so write one edge file per this many bytes of corpus.
_CORPUS_BYTES_PER_FILE = 64 << 20
_PROFILE_SCHEMA = (
    "doc_id bigint, size bigint, digest binary, "
    "signatures array<struct<bucket: bigint, reach: bigint>>, text binary"
)
_SET_REF_TYPE = "struct<doc_id: bigint, set: bigint>"
_PAIR_SCHEMA = f"a {_SET_REF_TYPE}, b {_SET_REF_TYPE}, similarity double"


@dataclass(frozen=True)
class SimilarityJoinResult:
    """Result of the full similarity join. Identical shingle sets are not expanded into pairs."""

    # One row per document: doc_id, n_shingles and `set`, a shingle set id shared by duplicates.
    # The set id is null when prefix filtering alone shows that the document has no matches.
    members: DataFrame
    # One row per matching pair of distinct sets: `a` and `b`, each a `set` with its minimum
    # `doc_id`, ordered so that a < b, and their Jaccard `similarity`.
    pairs: DataFrame

    def counts(self) -> DataFrame:
        """Return `members` with `n_links`, the number of other documents each one matches."""
        doc_counts = (
            self.members.dropna(subset="set").groupBy("set").agg(count("*").alias("n"))
        )
        edges = self.pairs.select(col("a.set").alias("near"), "b.set")
        neighbour_counts = (
            edges.union(edges.select("set", "near"))
            .join(doc_counts, "set")
            .select("near", "n")
        )
        totals = (
            doc_counts.withColumn("n", col("n") - 1)
            .union(neighbour_counts)
            .groupBy("set")
            .sum("n")
        )
        # Checkpoint the totals so AQE can split join partitions skewed by many duplicates.
        with_counts = self.members.join(
            checkpoint_and_release_shuffle(totals.toDF("set", "n_links")), "set", "left"
        )
        return with_counts.select(
            *self.members.columns, zeroifnull("n_links").alias("n_links")
        )


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join that links documents whose shingle sets have Jaccard similarity >= `threshold`.

    A shingle is `width` consecutive words, with ASCII letters lowercased, represented by a 64-bit
    hash. A shorter text is a single shingle. Null, empty and blank texts never match.
    """

    threshold: float = 0.8
    width: int = 5
    class_limits: tuple[int, ...] = PrefixFilterScheme.class_limits

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and the width at least 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` for each input row.

        `component_id` is the smallest id in the document's connected component. Rows with the same
        id are one node, with the links of all their texts. A row with a null id has no links.
        Columns other than `doc_id` and `text` are ignored.
        """
        profiles, roots = self._join(docs)
        sizes = profiles.select("doc_id", col("size").alias("n_shingles"))
        return _with_component_root(sizes, roots).withColumnRenamed(
            "root", "component_id"
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return, unchanged, the rows whose id is null or the smallest in their component."""
        _, roots = self._join(docs)
        duplicate_ids = roots.select(col("node").alias("doc_id"))
        return docs.join(
            duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
        )

    def links(self, docs: DataFrame) -> SimilarityJoinResult:
        """Return all matching pairs with their similarity.

        The cost grows with the number of links between distinct sets; `components` avoids that.
        Duplicate rows count as one document, and an id with several distinct sets counts once per
        set. Rows with a null id or no words appear in `members` but have no links.
        """
        profiles, n_files = self._profiles(docs)
        _, sets = _deduplicate_shingle_sets(profiles, n_files)
        candidate_members = checkpoint_and_release_shuffle(
            _filter_multi_component_buckets(
                _members(sets).withColumn("root", col("set"))
            )
        )
        pairs = self._verified(_generate_cross_component_pairs(candidate_members), sets)
        ordered_pairs = pairs.withColumns(
            {"a": least("a", "b"), "b": greatest("a", "b")}
        )
        set_id = when(isnotnull("digest") & isnotnull("doc_id"), _shingle_set_id())
        members = profiles.select(
            "doc_id", col("size").alias("n_shingles"), set_id.alias("set")
        )
        return SimilarityJoinResult(
            members.distinct(), checkpoint_and_release_shuffle(ordered_pairs)
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def _join(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        profiles, n_files = self._profiles(docs)
        return profiles, self._roots(profiles, n_files)

    def _profiles(self, docs: DataFrame) -> tuple[DataFrame, int]:
        """Compute each row's set size, plus digest, signatures and text for rows that may match.

        Also returns the number of files to use for this corpus's edge tables.
        """
        blocks = Blocks.of(docs)
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        n_files = max(math.ceil(blocks.n_bytes / _CORPUS_BYTES_PER_FILE), n_cores)
        n_blocks = blocks.count
        scheme = PrefixFilterScheme(self._ratio, self.class_limits)

        def count_shingles(documents: pa.Table) -> Tally:
            tokens = [sets.tokens for _, sets in self._shingled(documents)]
            keys, counts = np.unique(
                hashes_to_keys(np.concatenate(tokens), n_blocks), return_counts=True
            )
            return Tally(keys, counts, np.zeros(len(keys), np.uint8))

        def profile_block(documents: pa.Table, messages: pa.Table) -> pa.Table:
            repeated_keys = decode_repeated_keys(messages)
            profiles = []
            for rows, sets in self._shingled(documents):
                frequencies = np.ones(len(sets.tokens), np.int64)
                positions, entries = repeated_keys.find(
                    hashes_to_keys(sets.tokens, n_blocks)
                )
                frequencies[positions] = repeated_keys.counts[entries]
                profiles.append(
                    _build_profiles(rows, sets, scheme.signatures(sets, frequencies))
                )
            return pa.concat_tables(profiles)

        return (
            checkpoint_and_release_shuffle(
                blocks.with_messages(
                    blocks.repeated_keys(count_shingles), profile_block, _PROFILE_SCHEMA
                )
            ),
            n_files,
        )

    def _shingled(self, documents: pa.Table) -> Iterator[tuple[pa.Table, ShingleSets]]:
        for row_slice in split_by_size(byte_lengths(documents["text"]), BATCH_BYTES):
            rows = documents[row_slice]
            yield rows, ShingleSets.of(Texts.of(rows["text"]), self.width)

    def _roots(self, profiles: DataFrame, n_files: int) -> DataFrame:
        """Return (`node`, `root`) for every document that is not the root of its component."""

        def checkpoint_edges(edges: DataFrame) -> DataFrame:
            return checkpoint_and_release_shuffle(edges.coalesce(n_files))

        def build_edges(candidates: DataFrame) -> DataFrame:
            return checkpoint_edges(
                self._verified(candidates, sets).selectExpr("a.doc_id a", "b.doc_id b")
            )

        duplicate_edges, sets = _deduplicate_shingle_sets(profiles, n_files)
        members = _members(sets)
        initial_edges = build_edges(_pair_with_bucket_centres(members)).union(
            checkpoint_edges(duplicate_edges)
        )
        roots = connected_components(initial_edges, n_files)
        cross_edges = build_edges(
            _generate_cross_component_pairs(
                checkpoint_and_release_shuffle(
                    _filter_multi_component_buckets(
                        _with_component_root(members, roots)
                    )
                )
            )
        )
        return (
            roots
            if cross_edges.isEmpty()
            else connected_components(roots.union(cross_edges), n_files)
        )

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the candidate pairs (`a`, `b`) that meet the threshold, with `similarity`."""
        texts = sets.select("doc_id", _shingle_set_id().alias("set"), "text")
        numerator, denominator = self._ratio.as_integer_ratio()

        def verify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in split_by_size(
                    byte_lengths(batch["text_a"]), BATCH_BYTES
                ):
                    rows = batch[row_slice]
                    encoded_texts = pa.concat_arrays(
                        [rows["text_a"], rows["text_b"]]
                    ).dictionary_encode()
                    shingle_sets = ShingleSets.of(
                        Texts.of(encoded_texts.dictionary), self.width
                    )
                    a, b = encoded_texts.indices.to_numpy().reshape(2, -1)
                    overlap = np.fromiter(map(shingle_sets.overlap, a, b), np.int64)
                    union = shingle_sets.sizes[a] + shingle_sets.sizes[b] - overlap
                    scored = rows.select(["a", "b"]).append_column(
                        "similarity", overlap / union
                    )
                    yield scored.filter(denominator * overlap >= numerator * union)

        def member_key(side: str) -> Column:
            return struct(f"{side}.doc_id", f"{side}.set").alias(side)

        def with_text(df: DataFrame, side: str) -> DataFrame:
            side_columns = struct("doc_id", "set").alias(side), col("text").alias(
                f"text_{side}"
            )
            return df.join(texts.select(*side_columns), side)

        distinct_pairs = pairs.select(member_key("a"), member_key("b")).distinct()
        pairs_with_text = with_text(with_text(distinct_pairs, "a"), "b")
        return pairs_with_text.select("a", "b", "text_a", "text_b").mapInArrow(
            verify_batches, _PAIR_SCHEMA
        )


def _build_profiles(
    rows: pa.Table, sets: ShingleSets, signatures: np.ndarray
) -> pa.Table:
    row_indices, bucket, reach = signatures.T
    has_signatures = np.bincount(row_indices, minlength=len(rows)) > 0
    digests = [
        hashlib.blake2b(sets[index], digest_size=16).digest() if has_signature else None
        for index, has_signature in enumerate(has_signatures)
    ]
    entries = arrays.to_struct_array(bucket=bucket, reach=reach)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "size": sets.sizes,
            "digest": pa.array(digests, pa.binary()),
            "signatures": arrays.to_list_array(row_indices, entries, len(rows)),
            "text": rows["text"].take(
                pa.array(np.arange(len(rows)), mask=~has_signatures)
            ),
        }
    )


def _deduplicate_shingle_sets(
    profiles: DataFrame, n_files: int
) -> tuple[DataFrame, DataFrame]:
    """Return edges from each candidate `doc_id` to its set's `first` id, and those ids' profiles."""
    keys = ["digest", "doc_id"]
    candidates = profiles.dropna(subset=keys)
    min_ids = candidates.groupBy("digest").agg(F.min("doc_id").alias("first"))
    representatives = checkpoint_and_release_shuffle(min_ids.coalesce(n_files)).hint(
        "merge"
    )
    duplicate_edges = candidates.join(representatives, "digest").select(
        "doc_id", "first"
    )
    # Including the id in the join key spreads the texts of a large duplicate group across tasks.
    return duplicate_edges, checkpoint_and_release_shuffle(
        candidates.join(representatives.toDF(*keys), keys, "left_semi").dropDuplicates(
            keys
        )
    )


def _shingle_set_id() -> Column:
    return xxhash64("digest")


def _members(sets: DataFrame) -> DataFrame:
    """Explode the signatures into one row per shingle set and bucket."""
    return sets.select(
        "doc_id", _shingle_set_id().alias("set"), "size", inline("signatures")
    )


def _with_component_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("root", coalesce("root", "doc_id"))


def _member_struct() -> Column:
    return struct("doc_id", "set", "size", "reach")


def _passes_size_filter() -> Column:
    return (col("a.size") <= col("b.reach")) & (col("b.size") <= col("a.reach"))


def _join_bucket_summaries(
    members: DataFrame, summaries: DataFrame, condition: str
) -> DataFrame:
    """Join members to the bucket summaries that satisfy `condition`.

    AQE can't split a skewed join with an aggregate on the same key. Checkpointing the summaries
    lets it spread the members of a very large bucket across tasks.
    """
    return members.join(
        checkpoint_and_release_shuffle(summaries.filter(condition)), "bucket"
    )


def _pair_with_bucket_centres(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's centre, the member with the fewest rarer shingles."""
    centrality = struct(col("size") - col("reach"), "doc_id", "set")
    centres = members.groupBy("bucket").agg(
        min_by(_member_struct(), centrality).alias("b"), count("*").alias("n_members")
    )
    left_members = members.select("bucket", _member_struct().alias("a"))
    pairs = _join_bucket_summaries(left_members, centres, "n_members > 1")
    return pairs.filter((col("a.doc_id") != col("b.doc_id")) & _passes_size_filter())


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets with several components, recording the largest as `main`."""
    tile_size = TILE_MEMBERS.of(members.sparkSession)
    component_sizes = members.groupBy("bucket", "root").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "root")).getField("root").alias("main"),
        ceil(F.sum("count") / tile_size).alias("member_tiles"),
        ceil((F.sum("count") - F.max("count")) / tile_size).alias("outsider_tiles"),
    )
    return _join_bucket_summaries(members, buckets, "outsider_tiles > 0")


def _generate_cross_component_pairs(bucket_members: DataFrame) -> DataFrame:
    """Generate candidate pairs that share a bucket but have different `root` values.

    Every such pair includes an *outsider*, a member outside the bucket's main component. Both sides
    of the join are split into tiles to spread a large bucket across tasks.
    """

    def assign_tiles(df: DataFrame, side: str, role: str, other_role: str) -> DataFrame:
        return df.select(
            "bucket",
            pmod("set", f"{role}_tiles").alias(f"{role}_tile"),
            explode(sequence(lit(0), col(f"{other_role}_tiles") - 1)).alias(
                f"{other_role}_tile"
            ),
            _member_struct().alias(side),
            struct(col("root") == col("main"), "root").alias(f"standing_{side}"),
        )

    outsiders = assign_tiles(
        bucket_members.filter(col("root") != col("main")), "b", "outsider", "member"
    )
    pairs = assign_tiles(bucket_members, "a", "member", "outsider").join(
        outsiders, ["bucket", "member_tile", "outsider_tile"]
    )
    return pairs.filter((col("standing_a") > col("standing_b")) & _passes_size_filter())
