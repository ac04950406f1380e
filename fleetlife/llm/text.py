"""Batches of texts stored in a single UTF-8 buffer, with words as offsets into that buffer."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlife.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    find_run_offsets,
    scrambled,
    to_contiguous_array,
)

# Lookup tables of word bytes: everything but ASCII whitespace, or letters, digits and non-ASCII.
NOT_SPACE = bytes(not bytes([code]).isspace() for code in range(256))
ALPHANUMERIC = bytes(code > 0x7F or bytes([code]).isalnum() for code in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        column = to_contiguous_array(column).cast(pa.large_binary()).fill_null(b"")
        if len(column) == 0:
            return cls(b"", np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        return cls(
            bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased. Offsets are unchanged."""
        return replace(self, data=self.data.lower())

    def column(self) -> pa.Array:
        """Return the texts as a binary array without copying the data buffer."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def words(self, word_bytes: bytes = NOT_SPACE) -> "Words":
        """Tokenise each text into maximal runs of word bytes."""
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts.

    Word `j` is `data[starts[j]:ends[j]]`. Text `i` contains words `bounds[i]:bounds[i + 1]`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte chunks."""
        chunks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = scrambled(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_idx] - 1) // 8
        word_idx = long_idx[lengths_to_segment_ids(n_tail_chunks)]
        offsets = 8 * ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
        tail_chunks = chunks[self.starts[word_idx] + offsets]
        tail_chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        tail_chunks = scrambled(tail_chunks + scrambled(offsets))
        hashes[long_idx] += np.add.reduceat(
            tail_chunks, lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return scrambled(hashes + GOLDEN_RATIO_64 * lengths.astype(np.uint64))

    def take(self, positions: np.ndarray) -> pa.Array:
        """Return the words at the given positions as a binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return Texts(self.data, offsets).column().take(2 * positions)

    def encoded(self) -> pa.DictionaryArray:
        """Dictionary-encode the words using the vocabulary of this batch."""
        return self.take(np.arange(len(self.starts))).dictionary_encode()

    def joined(self, positions: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words at `positions` into space-separated phrases of `lengths` words."""
        word_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), self.take(positions)
        )
        return pc.binary_join(word_lists, b" ")


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray((len(data),), "<u8", data + bytes(8), strides=(1,))


def byte_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the byte length of each value in a string or binary column, or 0 for nulls."""
    return (
        to_contiguous_array(pc.binary_length(column).fill_null(0))
        .to_numpy()
        .astype(np.int64)
    )


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size exceeds `limit` by at most one row."""
    boundaries = find_run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return (slice(start, end) for start, end in pairwise(boundaries))
