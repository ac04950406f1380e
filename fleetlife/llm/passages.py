"""Shuffle together all passages of a corpus that could share a window of text.

A text is a sequence of *units* (bytes or words). The *anchor* of a window is its minimizer: the
*seed* (k-mer) inside it with the smallest hash. Equal windows have equal anchors, so:

1. Anchors are counted across the corpus. A window whose anchor occurs once is unique and is never
   shuffled.
2. Every other anchor is assigned a *bucket* (the `home` column), which receives all its windows.
   The bucket key is the hash of one of the text segments that contain the anchor. Consecutive
   anchors of a copied passage therefore share a bucket, and the passage is shuffled as one row.
3. A *matcher* finds the repeats within a batch of buckets, and they are sent back to their blocks.

No repeat is missed, and bucket size does not grow with the corpus. A common anchor gets its own
bucket, the windows of a hot anchor are bucketed by their own hash, and identical passages are
deduplicated so that only the first is passed on.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from fleetlife.llm import arrays
from fleetlife.llm.blocks import (
    Blocks,
    Tally,
    hashes_to_keys,
    get_block_id,
    decode_repeated_keys,
)
from fleetlife.llm.text import Texts, split_by_size
from fleetlife.runtime import ConfigurableLimit, get_shuffle_partitions

# Occurrence count above which an anchor's windows are bucketed individually to avoid skew.
HOT_ANCHOR_THRESHOLD = ConfigurableLimit("spark.fleetlife.llm.crowdedAnchor", 16_384)

# An anchor is common if its count exceeds this fraction of the hot anchor threshold.
_COMMON_FRACTION = 1 / 32
# Segment size in window lengths. This also caps the number of windows that start in one passage.
_SEGMENT_WINDOWS = 24
# Windows per chunk when computing anchors, and the bits reserved for a seed's index in the chunk.
_STEP, _STEP_BITS = 1 << 15, 17

# A passage of `length` units occurs at each of `starts` in a block, within one document. A null
# `passage` marks a row that is already known to be a repeat.
_PASSAGE_SCHEMA = "home bigint, doc_id bigint, block int, starts array<bigint>, length bigint, passage binary"
_REPEAT_SCHEMA = "block int, start bigint, end bigint"

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


class UnitSequence(Protocol):
    """The texts of a block, concatenated into one sequence of units."""

    # Text `i` spans units `bounds[i]` to `bounds[i + 1]`.
    bounds: np.ndarray

    def seed_hashes(self, start: int, end: int, width: int) -> np.ndarray:
        """Hash every run of `width` consecutive units between `start` and `end`."""

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return unit ranges as binary values that are equal if and only if their units are."""


@dataclass(frozen=True)
class RepeatSearch:
    """Defines what counts as a repeat and how repeats are found among passages."""

    units: Callable[[Texts], UnitSequence]
    window: int
    seed: int
    # Whether a match with an earlier window of the same document counts as a repeat.
    within_documents: bool
    # Maps passages in corpus order and their document ids to the (passage, start, end) of repeats.
    matcher: Callable[[Texts, np.ndarray], Spans]

    def run(
        self,
        docs: DataFrame,
        report_fn: Callable[[pa.Table, UnitSequence, Spans], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call `report_fn` with each block's documents, units and maximal repeated spans."""
        if not 1 <= self.seed <= self.window <= _STEP:
            raise ValueError(
                f"The window must be from 1 to {_STEP} units, not {self.window}"
            )
        spark, blocks = docs.sparkSession, Blocks.of(docs)
        n_blocks = blocks.count
        hot_threshold = HOT_ANCHOR_THRESHOLD.of(spark)

        def emit_passages(documents: pa.Table, messages: pa.Table) -> pa.Table:
            return self._passages(
                documents, decode_repeated_keys(messages), n_blocks, hot_threshold
            )

        def report_repeats(documents: pa.Table, repeats: pa.Table) -> pa.Table:
            units = self.units(Texts.of(documents["text"]))
            starts = repeats["start"].to_numpy()
            ends = repeats["end"].to_numpy()
            text_ids = arrays.find_segment_ids(units.bounds, starts)
            text_offsets = units.bounds[text_ids]
            spans = arrays.merge_spans(
                text_ids, starts - text_offsets, ends - text_offsets
            )
            return report_fn(documents, units, spans)

        anchors = blocks.repeated_keys(
            lambda documents: self._anchors(documents, n_blocks)
        )
        repeats = (
            blocks.with_messages(anchors, emit_passages, _PASSAGE_SCHEMA)
            .repartition(get_shuffle_partitions(spark), "home")
            .sortWithinPartitions("home", "doc_id", "starts")
            .mapInArrow(self._repeats, _REPEAT_SCHEMA)
        )
        return blocks.with_messages(repeats, report_repeats, schema)

    def _runs(self, units: UnitSequence, n_blocks: int) -> Spans:
        """Return (key, start, exclusive end) for each run of windows sharing an anchor occurrence."""
        n_seeds = self.window - self.seed + 1
        n_windows = int(units.bounds[-1]) - self.window + 1
        is_boundary = np.zeros(units.bounds[-1] + 1, bool)
        is_boundary[units.bounds] = is_boundary[
            np.maximum(units.bounds - self.window + 1, 0)
        ] = True
        hashes = [np.empty(0, np.uint64)]
        starts = [np.empty(0, np.int64)]
        for start in range(0, n_windows, _STEP):
            end = min(start + _STEP, n_windows)
            seeds = units.seed_hashes(start, end + self.window - 1, self.seed)
            minimizers = seeds >> _STEP_BITS << _STEP_BITS | np.arange(
                len(seeds), dtype=np.uint64
            )
            minimizers = _sliding_window_min(minimizers, n_seeds)
            run_starts = np.flatnonzero(
                arrays.is_run_start(minimizers) | is_boundary[start:end]
            )
            hashes.append(seeds[minimizers[run_starts] & ((1 << _STEP_BITS) - 1)])
            starts.append(run_starts + start)
        starts = np.concatenate(starts)
        ends = np.append(starts, n_windows)[1:]
        in_bounds = (
            starts + self.window
            <= units.bounds[arrays.find_segment_ids(units.bounds, starts) + 1]
        )
        keys = hashes_to_keys(
            arrays.scrambled(np.concatenate(hashes)[in_bounds]), n_blocks
        )
        return keys, starts[in_bounds], ends[in_bounds]

    def _anchors(self, documents: pa.Table, n_blocks: int) -> Tally:
        """Count a block's anchors, tagging each with the hash of one segment that contains it."""
        keys, starts, _ = self._runs(self.units(Texts.of(documents["text"])), n_blocks)
        segment_ids = get_block_id(documents) << 32 | starts // (
            self.window * _SEGMENT_WINDOWS
        )
        tags = arrays.scrambled(segment_ids + 1).astype(np.uint32)
        return Tally.of(keys, np.ones(len(keys), np.uint8), tags)

    def _passages(
        self,
        documents: pa.Table,
        anchor_counts: Tally,
        n_blocks: int,
        hot_threshold: int,
    ) -> pa.Table:
        """Merge a block's windows with repeated anchors into passages keyed by bucket."""
        units = self.units(Texts.of(documents["text"]))
        keys, starts, ends = self._runs(units, n_blocks)
        run_idx, anchor_idx = anchor_counts.find(keys)
        starts = starts[run_idx]
        ends = ends[run_idx]
        anchors = anchor_counts.take(anchor_idx)
        buckets = np.where(
            anchors.counts > hot_threshold * _COMMON_FRACTION,
            ~anchors.keys,
            anchors.tags,
        )

        n_skipped = starts - arrays.lengths_to_offsets(ends - starts)[:-1]
        segment_ids = starts // (self.window * _SEGMENT_WINDOWS)
        passage_offsets = arrays.find_run_offsets(
            buckets,
            n_skipped,
            segment_ids,
            arrays.find_segment_ids(units.bounds, starts),
        )
        first_idx = passage_offsets[:-1]
        last_idx = passage_offsets[1:] - 1
        starts, n_windows, buckets = (
            starts[first_idx],
            ends[last_idx] - starts[first_idx],
            buckets[first_idx],
        )
        passages = units.cut(starts, n_windows + self.window - 1).dictionary_encode()

        is_hot = anchors.counts[first_idx] > hot_threshold
        parts = [
            (
                passages.filter(~is_hot),
                starts[~is_hot],
                n_windows[~is_hot],
                buckets[~is_hot],
            ),
            self._single_windows(
                units, passages.filter(is_hot), starts[is_hot], n_windows[is_hot]
            ),
        ]
        return pa.concat_tables(
            [self._addressed(documents, units, *part) for part in parts]
        )

    def _single_windows(
        self,
        units: UnitSequence,
        passages: pa.DictionaryArray,
        starts: np.ndarray,
        n_windows: np.ndarray,
    ) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray, np.ndarray]:
        """Split passages into single windows, slicing the text only once per distinct passage."""
        _, first_idx, inverse = np.unique(
            passages.indices, return_index=True, return_inverse=True
        )
        window_starts = arrays.ranges(starts[first_idx], n_windows[first_idx])
        windows = units.cut(
            window_starts, np.full(len(window_starts), self.window)
        ).dictionary_encode()
        windows = windows.take(
            arrays.ranges(
                arrays.lengths_to_offsets(n_windows[first_idx])[inverse], n_windows
            )
        )
        digests = map(xxhash.xxh3_64_intdigest, windows.dictionary.to_pylist())
        buckets = np.fromiter(digests, np.uint64).view(np.int64)[
            windows.indices.to_numpy()
        ]
        return (
            windows,
            arrays.ranges(starts, n_windows),
            np.ones(len(buckets), np.int64),
            buckets,
        )

    def _addressed(
        self,
        documents: pa.Table,
        units: UnitSequence,
        passages: pa.DictionaryArray,
        starts: np.ndarray,
        n_windows: np.ndarray,
        buckets: np.ndarray,
    ) -> pa.Table:
        """Build one row per distinct passage in a block, plus null-text rows for later duplicates."""
        doc_ids = documents["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        text_ids = arrays.find_segment_ids(units.bounds, starts)
        lengths = n_windows + self.window - 1
        _, first_idx, inverse = np.unique(
            passages.indices, return_index=True, return_inverse=True
        )
        order_key = starts if self.within_documents else doc_ids[text_ids]
        is_duplicate = order_key > order_key[first_idx][inverse]

        original_idx = np.flatnonzero(~is_duplicate)[
            np.argsort(inverse[~is_duplicate], kind="stable")
        ]
        distinct = {
            "home": buckets[first_idx],
            "doc_id": doc_ids[text_ids[first_idx]],
            "starts": arrays.to_list_array(
                inverse[original_idx], starts[original_idx], len(first_idx)
            ),
            "length": lengths[first_idx],
            "passage": passages.take(first_idx).dictionary_decode(),
        }
        text_ids, starts, ends = arrays.merge_spans(
            text_ids[is_duplicate],
            starts[is_duplicate],
            (starts + lengths)[is_duplicate],
        )
        duplicates = {
            "home": doc_ids[text_ids],
            "doc_id": doc_ids[text_ids],
            "starts": arrays.to_list_array(
                np.arange(len(text_ids)), starts, len(text_ids)
            ),
            "length": ends - starts,
            "passage": pa.nulls(len(text_ids), pa.binary()),
        }
        rows = pa.concat_tables([pa.table(distinct), pa.table(duplicates)])
        return rows.append_column(
            "block", [np.full(len(rows), get_block_id(documents), np.int32)]
        )

    def _repeats(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find repeats in a stream of passages sorted by bucket, buffering only distinct ones."""
        pending = []
        for batch in batches:
            rows = pa.concat_tables(
                [*pending, pa.Table.from_batches([batch])]
            ).combine_chunks()
            codes = (
                arrays.to_contiguous_array(rows["passage"])
                .dictionary_encode()
                .indices.fill_null(-1)
            )
            is_new = np.diff(np.maximum.accumulate(codes.to_numpy()), prepend=-1) > 0
            duplicate_idx = np.flatnonzero(~is_new)
            yield _to_block_spans(
                rows,
                duplicate_idx,
                np.zeros_like(duplicate_idx),
                rows["length"].to_numpy()[duplicate_idx],
            )
            rows = rows.filter(is_new)
            if len(rows):
                last_bucket_start = arrays.find_run_offsets(rows["home"].to_numpy())[-2]
                yield from self._matched(rows[:last_bucket_start])
                pending = [rows[last_bucket_start:]]
        for rows in pending:
            yield from self._matched(rows)

    def _matched(self, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        """Run the matcher on whole buckets, in chunks sized for the CPU cache."""
        bucket_offsets = arrays.find_run_offsets(rows["home"].to_numpy())
        bucket_sizes = np.add.reduceat(rows["length"].to_numpy(), bucket_offsets[:-1])
        for chunk in split_by_size(bucket_sizes, _STEP):
            group = rows[bucket_offsets[chunk.start] : bucket_offsets[chunk.stop]]
            doc_ids = group["doc_id"].to_numpy()
            starts = pc.list_element(group["starts"], 0).to_numpy()
            order = np.lexsort([starts, doc_ids])
            group = group.take(order)
            yield _to_block_spans(
                group, *self.matcher(Texts.of(group["passage"]), doc_ids[order])
            )


def _to_block_spans(
    rows: pa.Table, passage_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert passage-relative spans to block-relative spans, one per occurrence of the passage."""
    occurrences = arrays.to_contiguous_array(rows["starts"]).take(passage_idx)
    span_idx = occurrences.value_parent_indices().to_numpy()
    offsets = occurrences.flatten().to_numpy()
    block_ids = rows["block"].to_numpy()[passage_idx[span_idx]]
    return pa.record_batch(
        {
            "block": block_ids,
            "start": offsets + starts[span_idx],
            "end": offsets + ends[span_idx],
        }
    )


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every `width` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def compute_keep_mask(
    bounds: np.ndarray, spans: Spans
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the block's units outside the spans, and the number removed per text."""
    text_ids, starts, ends = spans
    edges = np.concatenate(
        [[0], (bounds[text_ids] + [starts, ends]).T.ravel(), bounds[-1:]]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    return keep_mask, np.bincount(text_ids, ends - starts, len(bounds) - 1).astype(
        np.int64
    )


def group_spans_by_text(spans: Spans, n_texts: int) -> pa.ListArray:
    """Return the spans of each text as a list of (`start`, `end`) structs."""
    text_ids, starts, ends = spans
    return arrays.to_list_array(
        text_ids, arrays.to_struct_array(start=starts, end=ends), n_texts
    )
