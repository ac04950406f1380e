"""Hash-partition a corpus into blocks of a few megabytes and count keys across blocks.

Some operators need a statistic for every few bytes of text, where one Spark row each would be too
expensive. Instead, each block pre-aggregates its keys and shuffles them packed at four bytes per
key. As in any partial aggregation, a hot key costs its receiver at most one entry per block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from fleetlife.llm import arrays
from fleetlife.llm.frames import text_or_empty
from fleetlife.llm.text import Texts
from fleetlife.runtime import ConfigurableLimit, get_shuffle_partitions

# Average text bytes per block. A task holds one block at a time and needs about 25x that in memory.
BLOCK_BYTES = ConfigurableLimit("spark.fleetlife.llm.blockBytes", 6 << 20)

_BYTES_PER_ROW = 32
_PACKED_FIELDS = ("keys", "counts", "tags")
_MESSAGE_SCHEMA = "block int, sender int, keys binary, counts binary, tags binary"
_MAX_COUNT = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class Tally:
    """Distinct keys in ascending order, each with its occurrence count and minimum tag.

    The upper 32 bits of a key identify the block that aggregates it.
    """

    keys: np.ndarray
    counts: np.ndarray
    tags: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray, tags: np.ndarray) -> "Tally":
        order = np.argsort(keys)
        keys = keys[order]
        run_starts = np.flatnonzero(arrays.is_run_start(keys))
        totals = np.minimum(
            np.add.reduceat(counts[order], run_starts, dtype=np.int64), _MAX_COUNT
        )
        return cls(
            keys[run_starts], totals, np.minimum.reduceat(tags[order], run_starts)
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up `keys` and return the indices of the matches in `keys` and in this tally."""
        bitmap = np.zeros(8 << len(self.keys).bit_length(), bool)
        bitmap[self.keys & (len(bitmap) - 1)] = True
        candidates = np.flatnonzero(bitmap[keys & (len(bitmap) - 1)])
        indices = np.minimum(
            np.searchsorted(self.keys, keys[candidates]), len(self.keys) - 1
        )
        is_found = self.keys[indices] == keys[candidates]
        return candidates[is_found], indices[is_found]

    def take(self, indices: np.ndarray) -> "Tally":
        return Tally(self.keys[indices], self.counts[indices], self.tags[indices])


def hashes_to_keys(hashes: np.ndarray, n_blocks: int) -> np.ndarray:
    """Reduce hashes to `Tally` keys. About 1 in 4,000 keys collides, regardless of corpus size.

    Counts can therefore be overestimated but never underestimated, and are consistent across blocks.
    """
    return (
        (hashes >> 32) * np.uint64(n_blocks) >> 32 << 32 | hashes & 0xFFFFFFFF
    ).view(np.int64)


@dataclass(frozen=True)
class Blocks:
    """Documents (`doc_id`, `text`) hash-partitioned by id. All passes in a plan reuse one shuffle."""

    rows: DataFrame
    count: int
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Blocks":
        """Split documents into blocks based on corpus size. Each task gets equally many blocks."""
        spark = docs.sparkSession
        n_partitions = get_shuffle_partitions(docs.sparkSession)
        df = docs.select(
            col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
        )
        n_bytes = df.agg(F.sum(length("text") + _BYTES_PER_ROW)).first()[0] or 1
        n_blocks = (
            math.ceil(n_bytes / BLOCK_BYTES.of(spark) / n_partitions) * n_partitions
        )
        block_id = pmod(xxhash64("doc_id"), lit(n_blocks)).cast("int")
        return cls(df.withColumn("block", block_id), n_blocks, n_bytes)

    def repeated_keys(self, count_fn: Callable[[pa.Table], Tally]) -> DataFrame:
        """Aggregate key counts across blocks and send each block its keys with a total above one.

        Pass the result to `with_messages` and unpack it there with `decode_repeated_keys`.
        """

        def compute_partial_counts(documents: pa.Table) -> pa.Table:
            tally = count_fn(_sort_documents(documents))
            return _packed(tally, tally.keys >> 32, get_block_id(documents))

        partial_counts = _group_by_block(self.rows).applyInArrow(
            compute_partial_counts, _MESSAGE_SCHEMA
        )
        return _group_by_block(partial_counts).applyInArrow(
            _build_replies, _MESSAGE_SCHEMA
        )

    def with_messages(
        self,
        messages: DataFrame,
        process_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup documents and messages by `block` and apply `process_fn` to each group.

        Documents are always sorted by id, so positions within a block are stable.
        """
        cogrouped = _group_by_block(self.rows).cogroup(_group_by_block(messages))
        return cogrouped.applyInArrow(
            lambda documents, block_messages: process_fn(
                _sort_documents(documents), block_messages
            ),
            schema,
        )


def get_block_id(table: pa.Table) -> int:
    """Return the id of the block that the table's rows belong to."""
    return table["block"][0].as_py()


def decode_repeated_keys(messages: pa.Table) -> Tally:
    """Decode a block's repeated keys and their total counts from `Blocks.repeated_keys` messages."""
    senders, tally = _unpack_messages(messages)
    return Tally(senders << 32 | tally.keys, tally.counts, tally.tags)


def _group_by_block(df: DataFrame):
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), "block").groupBy(
        "block"
    )


def _sort_documents(documents: pa.Table) -> pa.Table:
    return documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _build_replies(messages: pa.Table) -> pa.Table:
    senders, partial_counts = _unpack_messages(messages)
    totals = Tally.of(partial_counts.keys, partial_counts.counts, partial_counts.tags)
    repeated = totals.take(totals.counts > 1)
    positions, indices = repeated.find(partial_counts.keys)
    return _packed(repeated.take(indices), senders[positions], get_block_id(messages))


def _packed(tally: Tally, receivers: np.ndarray, sender: int) -> pa.Table:
    """Serialize a tally into one message per receiver. Entries must be sorted by receiver."""
    offsets = arrays.find_run_offsets(receivers)
    block_ids = receivers[offsets[:-1]].astype(np.int32)
    fields = {
        name: Texts(getattr(tally, name).astype("<u4").tobytes(), 4 * offsets).column()
        for name in _PACKED_FIELDS
    }
    return pa.table(
        {"block": block_ids, "sender": np.full_like(block_ids, sender), **fields}
    )


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, Tally]:
    """Return each entry's sender and the entries, sorted by sender. Keys hold only the low 32 bits."""
    messages = messages.sort_by("sender")
    fields = [Texts.of(messages[name]) for name in _PACKED_FIELDS]
    senders = np.repeat(messages["sender"].to_numpy(), np.diff(fields[0].bounds) // 4)
    values = (np.frombuffer(field.data, "<u4").astype(np.int64) for field in fields)
    return senders.astype(np.int64), Tally(*values)
