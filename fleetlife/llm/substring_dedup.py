"""Remove duplicate word sequences from a corpus using relative Lempel-Ziv parsing.

`passages` routes every part of a document to the *reference block* that contains all the text it
could duplicate. The block is indexed with a suffix array, and each passage is parsed greedily into
*factors*: the longest prefix of the remaining text that also starts earlier in the block, or else a
single word (Kuruppu, Puglisi and Zobel, SPIRE 2010). A factor at least as long as the window is a
duplicate span.

Greedy parsing can split a duplicate window across two factors, but never three, since the second
factor is as long as possible. Also checking the windows that straddle exactly one factor boundary
therefore makes the result exact.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetlife.llm import arrays
from fleetlife.llm.frames import SPANS_TYPE
from fleetlife.llm.passages import (
    RepeatSearch,
    Spans,
    compute_keep_mask,
    group_spans_by_text,
)
from fleetlife.llm.text import Texts

_RESULT_SCHEMA = (
    f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary"
)


def remove_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word of `text` covered by a sequence of `window` words that also starts earlier.

    "Earlier" means in a document with a smaller `doc_id`, or at a smaller offset in the same
    document. Words are split on ASCII whitespace and compared without normalisation. Windows are
    matched against the original input, before any removal.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the maximal removed `spans` as
    word offsets, and the remaining words joined by single spaces as `kept`.

    Rows with the same id are ordered by text. A null text has no words, null ids sort last, and
    other columns are ignored.
    """
    search = RepeatSearch(
        units=_WordSequence,
        window=window,
        seed=(2 * window + 4) // 5,
        within_documents=True,
        matcher=lambda passages, _: find_duplicate_spans(passages, window),
    )
    deduplicated_df = search.run(docs, _remove_spans, _RESULT_SCHEMA)
    return deduplicated_df.withColumn("kept", col("kept").cast("string"))


class ReferenceBlock:
    """A suffix array index over a symbol sequence, for finding the longest earlier match.

    The last symbol must be unique within the sequence.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        # Prefix doubling: level `j` ranks the substring of 2^j symbols at each position. The last
        # level ranks the suffixes.
        self._names, keys = [], symbols
        while True:
            suffix_array = np.argsort(keys)
            ranks = np.empty(size, np.int32)
            ranks[suffix_array] = np.cumsum(arrays.is_run_start(keys[suffix_array]))
            self._names.append(ranks)
            if ranks[suffix_array[-1]] == size:
                break
            keys = ranks.astype(np.int64) << 32 | np.roll(
                ranks, -(1 << len(self._names) - 1)
            )
        # Sparse table: level `j` holds the minimum start position of the 2^j suffixes beginning at
        # each rank. Ranks are 1-based, and both ends are padded with a sentinel of -1.
        self._earliest = [np.pad(suffix_array.astype(np.int32), 1, constant_values=-1)]
        for level in range(int(np.bincount(self._names[0]).max()).bit_length() - 1):
            prev_level = self._earliest[-1]
            self._earliest.append(
                np.minimum(prev_level, np.roll(prev_level, -(1 << level)))
            )

    def longest_matches(self, positions: np.ndarray) -> np.ndarray:
        """Return, for each position, the length of the longest match that starts earlier."""
        left, right = (
            self._earlier_neighbour(positions, direction) for direction in (-1, 1)
        )
        return np.maximum(self._shared(positions, left), self._shared(positions, right))

    def _earlier_neighbour(self, positions: np.ndarray, direction: int) -> np.ndarray:
        """Find the nearest suffix in `direction` that starts earlier, or -1 if none can match."""
        ranks = self._names[-1][positions] + direction
        for level, min_starts in reversed(list(enumerate(self._earliest))):
            first_ranks = (
                ranks if direction > 0 else np.maximum(ranks + 1 - (1 << level), 0)
            )
            ranks = ranks + (min_starts[first_ranks] > positions) * (direction << level)
        starts = self._earliest[0][ranks]
        return np.where(starts < positions, starts, -1)

    def _shared(self, positions: np.ndarray, sources: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(positions), np.int64)
        has_source = sources >= 0
        for level, ranks in reversed(list(enumerate(self._names[:-1]))):
            is_match = ranks[positions + lengths] == ranks[sources + lengths]
            lengths += (is_match & has_source) * (1 << level)
        return lengths


def factorize(block: ReferenceBlock, starts: np.ndarray, ends: np.ndarray) -> Spans:
    """Greedily parse the given ranges of the block into (range, start, length) factors.

    All ranges advance in lockstep. The first occurrence of a symbol yields a factor of length 0.
    """
    factors = []
    range_ids = np.arange(len(starts))
    positions = starts
    while len(range_ids):
        lengths = block.longest_matches(positions)
        factors.append(np.stack([range_ids, positions, lengths]))
        positions = positions + np.maximum(lengths, 1)
        is_active = positions < ends[range_ids]
        range_ids = range_ids[is_active]
        positions = positions[is_active]
    factors = np.hstack(factors)
    return tuple(factors[:, np.argsort(factors[1])])


def find_duplicate_spans(passages: Texts, window: int) -> Spans:
    """Return the word spans covered by windows that also start earlier in the passages."""
    words = passages.words()
    # A unique sentinel after each passage prevents matches from crossing passage boundaries.
    sentinels = -1 - np.arange(len(passages))
    block = ReferenceBlock(
        np.insert(words.encoded().indices.to_numpy(), words.bounds[1:], sentinels)
    )
    bounds = words.bounds + np.arange(len(words.bounds))
    _, starts, lengths = factorize(block, bounds[:-1], bounds[1:])

    # Also check the windows that start inside one factor and end inside the next.
    boundaries = starts[1:]
    min_starts = np.maximum(starts[:-1] + 1, boundaries - window + 1)
    max_starts = np.minimum(boundaries - 1, boundaries + lengths[1:] - window)
    straddling_starts = arrays.ranges(
        min_starts, np.maximum(max_starts - min_starts + 1, 0)
    )
    starts = np.append(starts, straddling_starts)
    lengths = np.append(lengths, block.longest_matches(straddling_starts))

    starts = starts[lengths >= window]
    lengths = lengths[lengths >= window]
    passage_idx = arrays.find_segment_ids(bounds, starts)
    starts = starts - bounds[passage_idx]
    return arrays.merge_spans(passage_idx, starts, starts + lengths)


class _WordSequence:
    """A batch of texts viewed as a sequence of words."""

    def __init__(self, texts: Texts):
        self.words = texts.words()
        self.bounds = self.words.bounds

    @cached_property
    def _hashes(self) -> np.ndarray:
        return self.words.hashes()

    def seed_hashes(self, start: int, end: int, width: int) -> np.ndarray:
        return arrays.hash_ngrams(self._hashes[start:end], width)

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return self.words.joined(arrays.ranges(starts, lengths), lengths)


def _remove_spans(documents: pa.Table, units: _WordSequence, spans: Spans) -> pa.Table:
    keep_mask, n_removed = compute_keep_mask(units.bounds, spans)
    n_words = units.words.counts
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_words": n_words,
            "n_removed": n_removed,
            "spans": group_spans_by_text(spans, len(documents)),
            "kept": units.words.joined(np.flatnonzero(keep_mask), n_words - n_removed),
        }
    )
