"""Deduplicate byte substrings across documents by merging Burrows-Wheeler transforms (BWTs).

`passages` co-locates text that could share a substring. That text is split into small shards, and
each shard is transformed independently. The BWTs are merged by refining their *interleave* (Holt
and McMillan, Bioinformatics 30, 2014): pass `h` orders the rows of all shards by their first `h`
symbols, using only the BWTs. The pass in which two adjacent rows first differ gives their longest
common prefix, or LCP (Egidi and Manzini, SPIRE 2017). Rows that never differ form the interval of a
repeated substring. Suffixes from different shards are never compared or sorted together.

A row starts at every byte, but a symbol is up to five bytes wide to reduce the number of passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlife.llm import arrays
from fleetlife.llm.frames import SPANS_TYPE
from fleetlife.llm.passages import (
    RepeatSearch,
    Spans,
    compute_keep_mask,
    group_spans_by_text,
)
from fleetlife.llm.text import Texts, sliding_uint64_view, split_by_size

SHARD_BYTES = 1 << 13
MAX_SYMBOL_BYTES = 5

_RESULT_SCHEMA = (
    f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary"
)


def remove_repeated_bytes(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove from `text` all substrings of `min_length` bytes that occur under a smaller `doc_id`.

    Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans`,
    and the remaining bytes as `kept`, which is binary because a span may split a character.

    Substrings are matched against the original input and never cross document boundaries.
    Duplicates within a document, or between rows with the same id, are retained. A null text is
    treated as empty, null ids sort last, and other columns are ignored.
    """
    search = RepeatSearch(
        units=_ByteSequence,
        window=min_length,
        seed=(min_length + 1) // 2 - (min_length > 2),
        within_documents=False,
        matcher=lambda passages, doc_ids: find_repeated_spans(
            passages, doc_ids, min_length
        ),
    )
    return search.run(docs, _remove_spans, _RESULT_SCHEMA)


@dataclass(frozen=True)
class Transform:
    """The BWT of a shard: the start offset and preceding symbol of each sorted rotation."""

    starts: np.ndarray
    last: np.ndarray

    @classmethod
    def of(cls, shard: np.ndarray, depth: int, symbol_bytes: int = 1) -> "Transform":
        """Sort the rotations by at least their first `depth` bytes, which is all a merge reads.

        Each round packs the rotation's start offset and as many ranks as fit into one sort key.
        """
        size = len(shard)
        start_bits = len(shard).bit_length()
        ranks = shard.astype(np.int64)
        rank_bits = 8
        prefix_len = 1
        while True:
            n_ranks = (63 - start_bits) // rank_bits
            keys = ranks
            for offset in range(1, n_ranks):
                keys = keys << rank_bits | np.roll(ranks, -offset * prefix_len)
            keys = np.sort(keys << start_bits | np.arange(size))
            starts = keys & ((1 << start_bits) - 1)
            prefix_len = prefix_len * n_ranks
            if prefix_len >= depth:
                break
            ranks[starts] = np.cumsum(arrays.is_run_start(keys >> start_bits))
            rank_bits = start_bits
        wrapped = np.append(shard.take(range(-symbol_bytes, 0), mode="wrap"), shard)
        return cls(
            starts,
            sliding_uint64_view(wrapped.tobytes())[starts].byteswap()
            >> 64 - 8 * symbol_bytes,
        )


def merge(transforms: Sequence[Transform], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the rows of several BWTs, ordering them by their first `depth` symbols.

    Returns the interleave (the index of each merged row's source BWT) and the LCP array (the length
    of each row's common prefix with the previous row, in symbols and capped at `depth`).
    """
    alphabet, bwt = np.unique(
        np.concatenate([t.last for t in transforms]), return_inverse=True
    )
    # Narrow integer types let NumPy use radix sort instead of a comparison sort.
    bwt = bwt.astype(np.min_scalar_type(len(alphabet)))
    interleave = arrays.lengths_to_segment_ids(
        [len(transform.last) for transform in transforms]
    )
    interleave = interleave.astype(np.min_scalar_type(len(transforms)))
    merged_bwt = np.empty_like(bwt)
    lcp = np.zeros(len(bwt), np.uint16)
    first_symbols_differ = arrays.is_run_start(np.sort(bwt, kind="stable"))
    is_interval_start = np.zeros(len(bwt), bool)
    n_intervals = 0
    for pass_idx in range(depth):
        merged_bwt[np.argsort(interleave, kind="stable")] = bwt
        # A stable sort on each row's preceding symbol extends the sorted prefix by one symbol.
        order = np.argsort(merged_bwt, kind="stable")
        interleave = interleave.take(order)
        interval_ids = np.cumsum(is_interval_start, dtype=np.int32).take(order)
        is_interval_start = arrays.is_run_start(interval_ids) | first_symbols_differ
        if n_intervals == (n_intervals := np.count_nonzero(is_interval_start)):
            lcp[~is_interval_start] += depth - pass_idx
            break
        lcp += ~is_interval_start
    return interleave, lcp


def find_repeated_spans(
    passages: Texts,
    doc_ids: np.ndarray,
    min_length: int,
    shard_bytes: int = SHARD_BYTES,
) -> Spans:
    """Return the spans covered by `min_length`-byte substrings that occur under a smaller id."""
    data = np.frombuffer(passages.data, np.uint8)
    lengths = np.diff(passages.bounds)
    shards = [
        passages.bounds[[part.start, part.stop]]
        for part in split_by_size(lengths, shard_bytes)
    ]
    symbol_bytes = max(n for n in range(1, MAX_SYMBOL_BYTES + 1) if min_length % n == 0)
    transforms = [
        Transform.of(data[start:end], min_length, symbol_bytes) for start, end in shards
    ]
    interleave, lcp = merge(transforms, min_length // symbol_bytes)

    starts = np.empty(len(data), np.int64)
    starts[np.argsort(interleave, kind="stable")] = np.concatenate(
        [
            transform.starts + start
            for transform, (start, _) in zip(transforms, shards, strict=True)
        ]
    )
    passage_idx = arrays.lengths_to_segment_ids(lengths)[starts]
    # Rotations extend past the end of their passage, but those substrings are not in the corpus.
    in_bounds = starts + min_length <= passages.bounds[passage_idx + 1]
    interval_offsets = arrays.find_run_offsets(
        np.cumsum(lcp * symbol_bytes < min_length)[in_bounds]
    )
    starts = starts[in_bounds]
    passage_idx = passage_idx[in_bounds]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids[passage_idx], interval_offsets[:-1]),
        np.diff(interval_offsets),
    )

    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[starts[doc_ids[passage_idx] > min_doc_ids]] = True
    starts = np.flatnonzero(is_duplicate)
    passage_idx = arrays.find_segment_ids(passages.bounds, starts)
    starts -= passages.bounds[passage_idx]
    return arrays.merge_spans(passage_idx, starts, starts + min_length)


class _ByteSequence:
    """A batch of texts viewed as a sequence of bytes."""

    def __init__(self, texts: Texts):
        self.data, self.bounds = texts.data, texts.bounds

    def seed_hashes(self, start: int, end: int, width: int) -> np.ndarray:
        chunks = sliding_uint64_view(self.data[start:end]).copy()
        n_seeds = end - start - width + 1
        hashes = np.zeros(n_seeds, np.uint64)
        for offset in range(0, width, 8):
            hashes += chunks[offset : offset + n_seeds] << 8 * max(
                offset + 8 - width, 0
            )
            hashes ^= hashes >> 32
            hashes *= arrays.GOLDEN_RATIO_64
        return hashes

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        byte_ranges = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
        return pa.array(
            (self.data[start:end] for start, end in byte_ranges), pa.binary()
        )


def _remove_spans(documents: pa.Table, units: _ByteSequence, spans: Spans) -> pa.Table:
    keep_mask, n_removed = compute_keep_mask(units.bounds, spans)
    n_bytes = np.diff(units.bounds)
    data = np.frombuffer(units.data, np.uint8)
    deduplicated = Texts(
        data[keep_mask].tobytes(), arrays.lengths_to_offsets(n_bytes - n_removed)
    )
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "spans": group_spans_by_text(spans, len(documents)),
            "kept": deduplicated.column(),
        }
    )
