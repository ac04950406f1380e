"""Detect and remove benchmark contamination in training text.

Texts are tokenized into words: runs of ASCII letters, ASCII digits and non-ASCII characters, with
A to Z lowercased. A benchmark n-gram (the `window` column) is `ngram_size` consecutive words of an
item, or the whole item if it is shorter. A hash index of these n-grams is broadcast, every corpus
n-gram is looked up in it, and each hash match is verified against the actual words. The corpus is
not shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from fleetlife.llm import arrays
from fleetlife.llm.frames import (
    with_text_annotations,
    let,
    unnest_with_text,
    replace_spans,
    text_or_empty,
    unnest_document,
    nest_document,
)
from fleetlife.llm.text import ALPHANUMERIC, Texts, Words
from fleetlife.runtime import (
    ConfigurableLimit,
    checkpoint,
    checkpoint_to_parquet,
    union_all,
)

# Bytes of benchmark n-grams per broadcast. Larger benchmarks are sharded, with one scan per shard.
INDEX_BYTES = ConfigurableLimit("spark.fleetlife.llm.benchmarkBytes", 64 << 20)

_MATCH_SCHEMA = (
    "n_words bigint, "
    "spans array<struct<start: bigint, end: bigint, start_word: bigint, end_word: bigint>>, "
    "item_ids array<string>"
)
_ARRAY_COLUMNS = ("spans", "item_ids")
_BYTES_PER_ENTRY = 32


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Flag the words of each `text` that match an n-gram of the benchmark (`item_id`, `text`).

    Adds `n_words`, the merged matching `spans` as byte and word offsets, the sorted `item_ids` of
    the matched n-grams, the number of matched words `n_hit`, and `contaminated`. Null and empty
    texts have no words: such a document is clean, and such an item matches nothing. Duplicate
    items count once. An item with a null id still matches but is omitted from `item_ids`. Texts are
    never truncated, existing columns with an output name are overwritten, and an empty benchmark
    matches nothing.
    """
    *other_shards, last_shard = _split_into_shards(
        extract_benchmark_ngrams(benchmark, ngram_size)
    )
    shard_matches = [_materialize_shard_matches(docs, shard) for shard in other_shards]
    annotated = _scan_documents(docs, _broadcast_shard(last_shard))
    if shard_matches:
        annotated = _merge_shard_matches(annotated, union_all(shard_matches))
    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda acc, s: acc + s.end_word - s.start_word
    )
    return annotated.withColumns({"n_hit": n_hit, "contaminated": size("spans") > 0})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Return the documents that contain no benchmark n-gram, unchanged."""
    annotated = find_contamination(nest_document(docs), benchmark, ngram_size)
    return annotated.filter(~col("contaminated")).select("doc.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Return all documents with each matching span removed, from its first word through its last."""
    annotated = find_contamination(nest_document(docs), benchmark, ngram_size)
    return unnest_with_text(annotated, replace_spans(col("text"), col("spans"), ""))


def extract_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return distinct pairs of `window` (a space-joined n-gram) and `item_id` (cast to string)."""

    def extract_ngrams(texts: pa.Array) -> pa.StructArray:
        words = _tokenize(Texts.of(texts))
        n_ngrams = np.maximum(
            words.counts - ngram_size + 1, np.minimum(words.counts, 1)
        )
        item_idx = arrays.lengths_to_segment_ids(n_ngrams)
        starts = arrays.ranges(words.bounds[:-1], n_ngrams)
        lengths = np.minimum(words.counts, ngram_size)[item_idx]
        ngrams = words.joined(arrays.ranges(starts, lengths), lengths)
        return arrays.to_struct_array(
            windows=arrays.to_list_array(item_idx, ngrams, len(texts))
        )

    items = benchmark.select(col("item_id").cast("string"), "text")
    annotated = with_text_annotations(
        items, "text", extract_ngrams, "windows array<binary>"
    )
    return annotated.select(explode("windows").alias("window"), "item_id").distinct()


@dataclass(frozen=True)
class _WindowSet:
    """An index of distinct n-grams sorted by hash, with a bitmap of occupied slots as a prefilter."""

    hashes: np.ndarray
    occupied: np.ndarray
    widths: list[int]
    windows: pa.Array
    items: pa.ListArray

    @classmethod
    def of(cls, pairs: pa.Table) -> "_WindowSet":
        grouped = pairs.group_by("window").aggregate([("item_id", "list")])
        words = Texts.of(grouped["window"]).words()
        word_hashes = words.hashes()
        widths = np.unique(words.counts).tolist()
        hashes = np.zeros(len(grouped), np.uint64)
        for width in widths:
            indices = np.flatnonzero(words.counts == width)
            hashes[indices] = arrays.hash_ngrams(word_hashes, width)[
                words.bounds[indices]
            ]
        occupied = np.zeros(16 << len(hashes).bit_length(), bool)
        occupied[hashes % len(occupied)] = True
        order = np.argsort(hashes)
        ngrams, items = (
            arrays.to_contiguous_array(grouped[name])
            for name in ("window", "item_id_list")
        )
        return cls(
            hashes[order], occupied, widths, ngrams.take(order), items.take(order)
        )

    def occurrences(self, words: Words) -> Iterator[np.ndarray]:
        """Yield verified matches as rows of (text index, start word, exclusive end word, n-gram index)."""
        word_hashes = words.hashes()
        for width in self.widths:
            ngram_hashes = arrays.hash_ngrams(word_hashes, width)
            starts = np.flatnonzero(
                self.occupied[ngram_hashes.view(np.int64) & (len(self.occupied) - 1)]
            )
            lower_bounds = np.searchsorted(
                self.hashes, ngram_hashes[starts], side="left"
            )
            n_equal = (
                np.searchsorted(self.hashes, ngram_hashes[starts], side="right")
                - lower_bounds
            )
            starts = np.repeat(starts, n_equal)
            ngram_idx = arrays.ranges(lower_bounds, n_equal)
            lengths = np.full(len(starts), width)
            ngrams = words.joined(arrays.ranges(starts, lengths), lengths)
            is_match = np.asarray(pc.equal(ngrams, self.windows.take(ngram_idx)), bool)
            text_idx = arrays.find_segment_ids(words.bounds, starts)
            candidates = np.column_stack([text_idx, starts, starts + width, ngram_idx])
            yield candidates[is_match & (starts + width <= words.bounds[text_idx + 1])]

    def findings(self, column: pa.Array) -> pa.StructArray:
        texts = Texts.of(column)
        words = _tokenize(texts)
        matches = np.concatenate([np.empty((0, 4), np.int64), *self.occurrences(words)])
        text_idx, starts, ends = arrays.merge_spans(
            matches[:, 0], matches[:, 1], matches[:, 2]
        )
        spans = arrays.to_struct_array(
            start=words.starts[starts] - texts.bounds[text_idx],
            end=words.ends[ends - 1] - texts.bounds[text_idx],
            start_word=starts - words.bounds[text_idx],
            end_word=ends - words.bounds[text_idx],
        )
        return arrays.to_struct_array(
            n_words=words.counts,
            spans=arrays.to_list_array(text_idx, spans, len(texts)),
            item_ids=self._items_by_text(matches[:, 0], matches[:, 3], len(texts)),
        )

    def _items_by_text(
        self, text_idx: np.ndarray, ngram_idx: np.ndarray, n_texts: int
    ) -> pa.ListArray:
        packed_pairs = np.unique(text_idx << 32 | ngram_idx)
        items = self.items.take(packed_pairs & 0xFFFFFFFF)
        text_idx = (packed_pairs >> 32)[items.value_parent_indices().to_numpy()]
        pairs = pa.table({"text": text_idx, "item": items.flatten()}).drop_null()
        pairs = pairs.group_by(["text", "item"], use_threads=False).aggregate([])
        pairs = pairs.sort_by([("text", "ascending"), ("item", "ascending")])
        return arrays.to_list_array(
            pairs["text"].to_numpy(), arrays.to_contiguous_array(pairs["item"]), n_texts
        )


def _tokenize(texts: Texts) -> Words:
    return texts.lowered().words(ALPHANUMERIC)


def _split_into_shards(ngrams: DataFrame) -> list[DataFrame]:
    """Estimate the index size and split the n-grams into the fewest shards that each fit a broadcast."""
    ngrams = checkpoint(ngrams)
    entry_bytes = (
        octet_length("window")
        + octet_length(text_or_empty("item_id"))
        + _BYTES_PER_ENTRY
    )
    total_bytes = ngrams.agg(F.sum(entry_bytes)).first()[0] or 1
    n_shards = math.ceil(total_bytes / INDEX_BYTES.of(ngrams.sparkSession))
    shard_id = pmod(xxhash64("window", "item_id"), lit(n_shards))
    return [ngrams.filter(shard_id == i) for i in range(n_shards)]


def _broadcast_shard(shard: DataFrame) -> Broadcast:
    return shard.sparkSession.sparkContext.broadcast(
        vars(_WindowSet.of(shard.toArrow()))
    )


def _scan_documents(docs: DataFrame, broadcast_index: Broadcast) -> DataFrame:
    return with_text_annotations(
        docs,
        "text",
        lambda texts: _WindowSet(**broadcast_index.value).findings(texts),
        _MATCH_SCHEMA,
    )


def _text_digest() -> Column:
    return sha2(text_or_empty(), 256).alias("digest")


def _materialize_shard_matches(docs: DataFrame, shard: DataFrame) -> DataFrame:
    """Checkpoint one shard's matches so its broadcast can be destroyed before the next is created."""
    broadcast_index = _broadcast_shard(shard)
    try:
        matches = _scan_documents(docs.select("text"), broadcast_index).filter(
            size("spans") > 0
        )
        return checkpoint_to_parquet(matches.select(_text_digest(), *_ARRAY_COLUMNS))
    finally:
        broadcast_index.destroy()


def _merge_shard_matches(annotated: DataFrame, shard_matches: DataFrame) -> DataFrame:
    """Merge the matches from the other benchmark shards into `annotated`, joining on the text digest."""
    by_digest = shard_matches.groupBy("digest").agg(
        *(flatten(collect_set(c)).alias(c) for c in _ARRAY_COLUMNS)
    )
    joined = (
        nest_document(annotated)
        .select("doc", _text_digest())
        .join(by_digest, "digest", "left")
    )
    spans, items = (
        array_union(f"doc.{c}", coalesce(c, f"doc.{c}")) for c in _ARRAY_COLUMNS
    )
    doc = (
        col("doc")
        .withField("spans", _merge_word_spans(spans))
        .withField("item_ids", sort_array(items))
    )
    return unnest_document(joined, doc)


def _merge_word_spans(spans: Column) -> Column:
    """Merge spans whose word ranges overlap or are adjacent."""

    def sort_endpoints(side: str) -> Column:
        pairs = arrays_zip(
            spans[f"{side}_word"].alias("word"), spans[side].alias("byte")
        )
        return sort_array(pairs).alias(side)

    def build_span(start: Column, end: Column) -> Column:
        offsets = start.byte.alias("start"), end.byte.alias("end")
        return struct(
            *offsets, start.word.alias("start_word"), end.word.alias("end_word")
        )

    def merge(endpoints: Column) -> Column:
        def is_gap(i: Column) -> Column:
            is_disjoint = get(endpoints.start, i).word > get(endpoints.end, i - 1).word
            return coalesce(is_disjoint, lit(True))

        starts = F.filter(endpoints.start, lambda _, i: is_gap(i))
        return zip_with(
            starts, F.filter(endpoints.end, lambda _, i: is_gap(i + 1)), build_span
        )

    return let(struct(sort_endpoints("start"), sort_endpoints("end")), merge)
