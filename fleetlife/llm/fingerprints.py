"""Order MinHash: document fingerprints that are sensitive to edit distance.

A k-mer is `k` consecutive tokens. Repeated k-mers are distinguished by their occurrence number.
Each hash function selects the `tuple_size` numbered k-mers with the smallest hashes; these are
sorted by text position and hashed into one slot of the fingerprint. Two texts match in a slot only
if they share those k-mers in the same order, so reordering passages lowers their similarity just as
replacing them does. (Marçais, DeBlasio, Pandey and Kingsford, Bioinformatics 35, 2019.)

The hash functions are rotations of a single hash: function `j` is `hash - j * step`, modulo the
hash range, so a text's k-mers are sorted once for all of them. Everything is a column expression.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from fleetlife.llm.frames import let, text_or_empty

# A token is a word, split every 24 characters, or one character of a script written without spaces.
_UNSPACED_SCRIPT_RANGES = r"฀-໿぀-ヿ㐀-鿿"
_TOKEN_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,24}}+|\S"

# An entry packs a signed 32-bit hash (high bits) and a position (low bits) into one bigint, so
# entries sort by hash and then by position.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_SLOT_DIGITS = 6


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprint parameters. Fingerprints are only comparable if built with the same parameters."""

    k: int = 2
    tuple_size: int = 2
    n_slots: int = 64

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint as `n_slots` groups of hex digits. Equal texts get equal fingerprints.

        A text with fewer than `k` tokens is a single k-mer, and one with fewer than `tuple_size`
        k-mers uses all of them in every tuple. Null, empty and blank texts share one fingerprint.
        Long texts are not truncated.
        """
        tokens = regexp_extract_all(coalesce(text, lit("")), lit(_TOKEN_PATTERN), 0)
        return let(let(tokens, self._kmers), self._slots)

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the similarity of two fingerprints as the fraction of matching slots, from 0 to 1."""

        def find_matching_slots(pair: Column) -> Column:
            starts = sequence(
                lit(1), lit(self.n_slots * _SLOT_DIGITS), lit(_SLOT_DIGITS)
            )
            width = lit(_SLOT_DIGITS)
            return F.filter(
                starts, lambda i: pair[0].substr(i, width) == pair[1].substr(i, width)
            )

        pair = array(left.cast("binary"), right.cast("binary"))
        return size(let(pair, find_matching_slots)) / self.n_slots

    def _kmers(self, tokens: Column) -> Column:
        """Return the hash of the k-mer at each position."""
        starts = sequence(lit(0), greatest(size(tokens) - self.k, lit(0)))
        return transform(
            starts,
            lambda i: xxhash64(*(get(tokens, i + offset) for offset in range(self.k))),
        )

    def _slots(self, kmers: Column) -> Column:
        step = (1 << 32) // self.n_slots << _POSITION_BITS
        rotations = array(
            *(lit(j * step - (1 << 63)).cast("long") for j in range(self.n_slots))
        )

        def compute_slot(hash_ring: Column, start: Column) -> Column:
            indices = sequence(
                start, start + least(size(hash_ring), lit(self.tuple_size)) - 1
            )
            positions = transform(
                indices, lambda i: _unpack_position(hash_ring[i % size(hash_ring)])
            )
            digest = xxhash64(transform(sort_array(positions), lambda i: kmers[i]))
            digits = F.hex(shiftrightunsigned(digest, 64 - 4 * _SLOT_DIGITS))
            return lpad(digits, _SLOT_DIGITS, "0")

        def compute_slots(hash_ring: Column) -> Column:
            starts = transform(
                rotations, lambda rotation: count_below(hash_ring, rotation)
            )
            return lower(
                array_join(
                    transform(starts, lambda start: compute_slot(hash_ring, start)), ""
                )
            )

        by_kmer = sort_array(transform(kmers, _pack_entry))
        return let(sort_array(let(by_kmer, _rehash_with_occurrence)), compute_slots)


def with_fingerprints(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add the `fingerprint` of each `text`. Rows are processed independently, without a shuffle."""
    return docs.withColumn("fingerprint", minhash.fingerprint(text_or_empty()))


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than `value`, using binary search."""
    top_bit = floor(log2(size(sorted_array) + 1)).cast("int")

    def advance(count: Column, bit: Column) -> Column:
        next_count = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, next_count - 1) < value, next_count).otherwise(
            count
        )

    return aggregate(sequence(top_bit, lit(0)), lit(0), advance)


def _pack_entry(digest: Column, position: Column) -> Column:
    return digest.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _unpack_position(entry: Column) -> Column:
    return entry.bitwiseAND(_POSITION_MASK)


def _rehash_with_occurrence(by_kmer: Column) -> Column:
    """Rehash each entry with its occurrence number. Entries must be sorted by k-mer and position."""

    def get_kmer_hash(i: Column) -> Column:
        return shiftright(get(by_kmer, i), _POSITION_BITS)

    def rehash(entry: Column, i: Column) -> Column:
        first_idx = count_below(by_kmer, entry.bitwiseAND(~_POSITION_MASK))
        occurrence = when(
            get_kmer_hash(i) == get_kmer_hash(i - 1), i - first_idx
        ).otherwise(0)
        return _pack_entry(
            xxhash64(get_kmer_hash(i), occurrence), _unpack_position(entry)
        )

    return transform(by_kmer, rehash)
