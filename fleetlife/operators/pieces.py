"""Lossless compression of packed segments to reduce shuffle size.

Spark shuffles numbers row by row, 8 bytes each, which its codec compresses poorly. Here each task
first encodes its rows of a segment as one columnar *block*. A double is stored as a delta-encoded
fixed-point integer if that round-trips exactly, and as raw bits otherwise.
Readings have few decimals and change slowly, so the encoded bytes are mostly zeros.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, collect_set, lit, posexplode, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from fleetlife.functions.readings import quote_identifier
from fleetlife.operators.segments import (
    SEGMENT_KEY,
    join_segment_metadata,
    pack,
    with_segment,
)
from fleetlife.schema import CYCLE_COL, CYCLE_KEY

_BLOCKS = "_pieces"
_POWERS_OF_TEN = 10.0 ** np.arange(10)
# Each encoded value takes 8 bytes for its delta, 8 for its raw bits and 1 for its decimal scale.
_BYTES_PER_VALUE = 17
# Sentinel decimal scale that marks a null.
_NULL_MARKER = 255
# Values sampled per column to choose its decimal scale. A poor choice only costs space.
_SAMPLE_SIZE = 256
# Approximate number of rows that `decompress_segments` decompresses at once.
_BATCH_ROWS = 8192


def pack_compressed(cycles: DataFrame) -> DataFrame:
    """Pack cycles like `pack`, but compress them before the shuffle.

    `rows` may be null until `decompress_segments` or `iter_decompressed_batches` populates it.
    Falls back to `pack` if any packed column is neither a double nor a long.
    """
    field_names = [
        CYCLE_COL,
        *(column for column in cycles.columns if column not in CYCLE_KEY),
    ]
    row_type = StructType(
        [StructField(name, cycles.schema[name].dataType) for name in field_names]
    )
    if any(
        field.dataType.simpleString() not in ("double", "bigint") for field in row_type
    ):
        return pack(cycles)
    # Use positional aliases because `mapInArrow` doesn't support column names with dots.
    value_exprs = (
        f"{quote_identifier(name)} AS _{index}"
        for index, name in enumerate(field_names[1:])
    )
    segmented_df = with_segment(cycles).selectExpr(
        *SEGMENT_KEY, CYCLE_COL, *value_exprs
    )
    sorted_df = segmented_df.sortWithinPartitions(*segmented_df.columns)
    schema = (
        f"{sorted_df.select(*SEGMENT_KEY).schema.toDDL()}, n_rows bigint, data binary"
    )
    return (
        sorted_df.mapInArrow(_compress_batches, StructType.fromDDL(schema).toNullable())
        # As in `with_segment`, this filter lets all branches of a plan reuse one shuffle.
        .where(" AND ".join(f"{key} IS NOT NULL" for key in SEGMENT_KEY))
        .groupBy(*SEGMENT_KEY)
        .agg(collect_set(struct("n_rows", "data")).alias(_BLOCKS))
        .withColumn("rows", lit(None).cast(ArrayType(row_type)))
    )


def decompress_segments(segments: DataFrame) -> DataFrame:
    """Populate `rows` from the compressed blocks. Uncompressed segments are returned unchanged."""
    if _BLOCKS not in segments.columns:
        return segments
    array_type = segments.schema["rows"].dataType
    row_type = to_arrow_type(array_type.elementType)

    @arrow_udf(array_type)
    def decompress(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for blocks in batches:
            for start, end in _runs(_segment_row_counts(blocks), _BATCH_ROWS):
                yield _rows(blocks[start:end], row_type)

    return segments.withColumn("rows", decompress(_BLOCKS)).drop(_BLOCKS)


def split_columns(segments: DataFrame, index_col: str, value_col: str) -> DataFrame:
    """Split compressed segments of doubles into one segment per value column.

    `index_col` holds the zero-based column index. The `rows` of each new segment contain the cycle
    and `value_col`.
    """
    row_type = to_arrow_type(segments.schema["rows"].dataType.elementType)

    @arrow_udf("array<struct<n_rows: bigint, data: binary>>")
    def recompress(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for blocks in batches:
            for start, end in _runs(_segment_row_counts(blocks), _BATCH_ROWS):
                yield _compress_columns(_rows(blocks[start:end], row_type))

    null_rows = lit(None).cast(
        f"array<struct<{CYCLE_COL}: bigint, {quote_identifier(value_col)}: double>>"
    )
    return (
        segments.select("*", posexplode(recompress(_BLOCKS)).alias(index_col, "_piece"))
        .withColumns({_BLOCKS: array("_piece"), "rows": null_rows})
        .drop("_piece")
    )


def deduplicate_compressed(cycles: DataFrame, notes: DataFrame) -> DataFrame:
    """Deduplicate and join `notes` like `deduplicate_cycles`, using a compressed shuffle."""
    # Join first: Spark loses the partitioning on decompression, so a later join would reshuffle.
    segments = decompress_segments(
        join_segment_metadata(pack_compressed(cycles), notes)
    )
    columns = cycles.columns + notes.drop(*SEGMENT_KEY).columns
    return segments.selectExpr("*", "inline_outer(rows)").selectExpr(
        *map(quote_identifier, columns)
    )


def iter_decompressed_batches(
    segments: pa.RecordBatch, batch_rows: int, padding_rows: int
) -> Iterator[pa.RecordBatch]:
    """Decompress segments within a task, yielding about `batch_rows` rows at a time.

    Each segment counts an extra `padding_rows` toward the batch size.
    """
    is_compressed = _BLOCKS in segments.column_names
    sizes = (
        _segment_row_counts(segments[_BLOCKS])
        if is_compressed
        else segments["rows"].value_lengths().to_numpy()
    )
    for start, end in _runs(sizes + padding_rows, batch_rows):
        batch = segments[start:end]
        if is_compressed:
            rows = _rows(batch[_BLOCKS], batch["rows"].type.value_type)
            batch = batch.drop_columns([_BLOCKS, "rows"]).append_column("rows", rows)
        yield batch


def _compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each sorted batch into one block per segment, keeping the first row per cycle."""
    for batch in filter(len, batches):
        batch = batch.take(_group_start_indices(batch, [*SEGMENT_KEY, CYCLE_COL]))
        starts = _group_start_indices(batch, SEGMENT_KEY)
        planes = np.vstack(
            [_encode_byte_planes(c, starts) for c in batch.columns[len(SEGMENT_KEY) :]]
        )
        offsets = np.append(starts, batch.num_rows)
        data = _compress_byte_planes(planes, offsets)
        keys = batch.select(SEGMENT_KEY).take(starts).columns
        yield pa.record_batch(
            [*keys, np.diff(offsets), data], [*SEGMENT_KEY, "n_rows", "data"]
        )


def _compress_columns(segments: pa.ListArray) -> pa.ListArray:
    """Compress each segment's `rows` into one block per value column, each including the cycles."""
    offsets, (cycles, *columns) = (
        segments.offsets.to_numpy(),
        segments.flatten().flatten(),
    )
    starts = offsets[:-1]
    lengths = np.diff(offsets).astype("i8")
    cycle_planes = _encode_byte_planes(cycles, starts)
    by_column = [
        _compress_byte_planes(
            np.vstack([cycle_planes, _encode_byte_planes(c, starts)]), offsets
        )
        for c in columns
    ]
    data = pa.array(
        [
            block
            for segment_blocks in zip(*by_column, strict=True)
            for block in segment_blocks
        ],
        pa.binary(),
    )
    blocks = pa.StructArray.from_arrays(
        [lengths.repeat(len(columns)), data], ["n_rows", "data"]
    )
    return pa.ListArray.from_arrays(
        np.arange(len(offsets), dtype="i4") * len(columns), blocks
    )


def _compress_byte_planes(planes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    codec = pa.Codec("zstd")
    return [
        codec.compress(planes[:, start:end].tobytes(), asbytes=True)
        for start, end in pairwise(offsets)
    ]


def _encode_byte_planes(column: pa.Array, starts: np.ndarray) -> np.ndarray:
    """Encode a column as one row per byte position. Delta encoding restarts at `starts`."""
    values = column.fill_null(0).to_numpy()
    valid = np.asarray(column.is_valid())
    decimals = 0
    integers = values
    raw_bits = np.zeros(len(values), "i8")
    if values.dtype == float:
        _, sample_raw_bits = _encode_fixed_point(
            values[:: len(values) // _SAMPLE_SIZE + 1], _POWERS_OF_TEN[:, None]
        )
        # Falling back to raw bits costs about as much as 16 extra digits.
        decimals = np.argmin(
            np.arange(len(_POWERS_OF_TEN)) + 16 * (sample_raw_bits != 0).mean(axis=1)
        )
        integers, raw_bits = _encode_fixed_point(values, _POWERS_OF_TEN[decimals])
    deltas = np.diff(integers, prepend=0)
    deltas[starts] = integers[starts]
    # Zigzag encoding puts the sign in the lowest bit, so small deltas have zero high bytes.
    words = (deltas << 1) ^ (deltas >> 63), raw_bits
    tags = np.where(valid, decimals, _NULL_MARKER).astype("u1")
    return np.vstack(
        [*(word.astype("<i8").view("u1").reshape(-1, 8).T for word in words), tags]
    )


def _encode_fixed_point(
    values: np.ndarray, scale_factor: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-point integers for values that round-trip exactly, and raw bits for the rest."""
    with np.errstate(invalid="ignore", over="ignore"):
        integers = np.rint(values * scale_factor).astype("i8")
    is_exact = (integers / scale_factor).view("i8") == values.view("i8")
    return integers * is_exact, values.view("i8") * ~is_exact


def _rows(segments: pa.ListArray, row_type: pa.StructType) -> pa.ListArray:
    """Decode each segment's blocks into the `rows` array that `pack` would produce."""
    codec, (lengths, data) = pa.Codec("zstd"), segments.flatten().flatten()
    lengths = lengths.to_numpy()
    shape = (len(row_type), _BYTES_PER_VALUE, -1)
    sizes = (lengths * len(row_type) * _BYTES_PER_VALUE).tolist()
    buffers = map(codec.decompress, data.to_pylist(), sizes)
    planes = np.concatenate(
        [np.frombuffer(buffer, "u1").reshape(shape) for buffer in buffers], axis=2
    )
    words = np.zeros((len(row_type), 2, planes.shape[2]), "u8")
    for column, byte in np.argwhere(planes[:, :-1].max(axis=2)).tolist():
        words[column, byte // 8] |= planes[column, byte].astype("u8") << 8 * (byte % 8)
    deltas = (words[:, 0] >> 1) ^ -(words[:, 0] & 1)
    raw_bits = words[:, 1]
    tags = planes[:, -1]
    starts = lengths.cumsum() - lengths
    prefix_sums = deltas.cumsum(axis=1)
    integers = (
        prefix_sums
        - (prefix_sums[:, starts] - deltas[:, starts]).repeat(lengths, axis=1)
    ).view("i8")
    doubles = (
        (integers / _POWERS_OF_TEN.take(tags, mode="clip")).view("u8") | raw_bits
    ).view("f8")
    values = [
        (doubles if field.type == pa.float64() else integers)[i]
        for i, field in enumerate(row_type)
    ]

    valid = tags != _NULL_MARKER
    segment_ids = np.arange(len(segments)).repeat(_segment_row_counts(segments))
    row_indices = _deduplicated_row_indices(segment_ids, values, valid)
    columns = [
        pa.array(v[row_indices], mask=~is_valid[row_indices])
        for v, is_valid in zip(values, valid, strict=True)
    ]
    offsets = (
        segment_ids[row_indices].searchsorted(np.arange(len(segments) + 1)).astype("i4")
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, fields=list(row_type))
    )


def _deduplicated_row_indices(
    segment_ids: np.ndarray, values: list[np.ndarray], valid: np.ndarray
) -> np.ndarray:
    """Return one row index per segment and cycle, in key order.

    Among duplicates, keep the row that comes first in Spark's sort order.
    """
    order = np.lexsort((values[0], segment_ids))
    is_new_key = np.append(
        True, (np.diff(values[0][order]) != 0) | (np.diff(segment_ids[order]) != 0)
    )
    if not is_new_key.all():
        sort_keys = [key for pair in zip(valid, values, strict=True) for key in pair]
        order = np.lexsort((*reversed(sort_keys), segment_ids))
    return order[is_new_key]


def _group_start_indices(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    key_changes = [
        np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys
    ]
    return np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))


def _segment_row_counts(segments: pa.ListArray) -> np.ndarray:
    """Return each segment's total row count across its blocks."""
    block_counts = segments.value_lengths().to_numpy()
    return np.add.reduceat(
        segments.flatten().field("n_rows").to_numpy(),
        block_counts.cumsum() - block_counts,
    )


def _runs(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return the (start, end) indices of consecutive chunks of about `target_size` each."""
    starts = np.flatnonzero(np.diff(sizes.cumsum() // target_size, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])
