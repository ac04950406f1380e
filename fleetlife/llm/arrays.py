"""NumPy utilities for ragged arrays, where segment `i` is `values[offsets[i]:offsets[i + 1]]`."""

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def scrambled(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes. The result is indexed by start position."""
    n_ngrams = max(len(hashes) - width + 1, 0)
    ngram_hashes = hashes[:n_ngrams].copy()
    for offset in range(1, width):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += hashes[offset : offset + n_ngrams]
    return scrambled(ngram_hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_segment_ids(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the id of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal rows."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def merge_spans(
    segment_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each segment. Positions must be below 2^32."""
    base = segment_ids.astype(np.int64) << 32
    start_keys = np.sort(base + starts)
    end_keys = np.sort(base + ends)
    is_first = np.ones(len(start_keys), bool)
    is_first[1:] = start_keys[1:] > end_keys[:-1]
    start_keys = start_keys[is_first]
    end_keys = end_keys[np.roll(is_first, -1)]
    return start_keys >> 32, start_keys & 0xFFFFFFFF, end_keys & 0xFFFFFFFF


def to_list_array(
    segment_ids: np.ndarray, values: pa.Array | np.ndarray, n_segments: int
) -> pa.ListArray:
    """Group values into one list per segment. The values must be sorted by segment id."""
    offsets = np.searchsorted(segment_ids, np.arange(n_segments + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
