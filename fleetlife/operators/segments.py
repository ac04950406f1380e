"""Partition engine histories into bounded segments to avoid data skew.

A window partitioned by engine sends a whole history through one task, and a single endurance rig
may hold a third of all rows. Histories are therefore split into segments with a bounded number of
cycles. Most engines fit in one. Engine-level values are computed on a small table with one row per
segment, and joined back on the key that the readings are already partitioned by.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    raise_error,
    shiftright,
    sort_array,
)

from fleetlife.functions.readings import quote_identifier
from fleetlife.operators.ordering import SLICE
from fleetlife.runtime import SEGMENT_CYCLES, SLICE_ROWS, get_shuffle_partitions
from fleetlife.schema import CYCLE_COL, CYCLE_KEY, DATASET_COL, ENGINE_COL

SEGMENT = "_segment"
# The engine comes first because Spark's sorter compares a prefix of the first column.
SEGMENT_KEY = [ENGINE_COL, DATASET_COL, SEGMENT]


def with_segment(cycles: DataFrame) -> DataFrame:
    """Add a segment index that increases with the cycle. Segment 0 spans both sides of cycle 0.

    A null dataset, engine or cycle fails the job, since the row can't be assigned to a history.
    """
    segment_size = SEGMENT_CYCLES.of(cycles.sparkSession)
    checked_keys = {
        key: coalesce(key, raise_error(f"A cycle has a null {key}"))
        for key in CYCLE_KEY
    }
    segmented_df = cycles.withColumns(checked_keys).withColumn(
        SEGMENT, expr(f"{CYCLE_COL} div {segment_size}")
    )
    # Joins infer this filter. Applying it to every branch of a plan lets them reuse one shuffle.
    return segmented_df.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in SEGMENT_KEY)
    )


def with_slice(segments: DataFrame) -> DataFrame:
    """Add a `SLICE` index that buckets consecutive segments, for tables with one row per segment.

    A history can have too many segments for one task, so windows run within slices first.
    """
    slice_size = SLICE_ROWS.of(segments.sparkSession)
    # A nullable join key would add a filter to its branch of the plan and prevent shuffle reuse.
    return segments.withColumn(SLICE, expr(f"coalesce({SEGMENT} div {slice_size}, 0)"))


def pack(cycles: DataFrame) -> DataFrame:
    """Collect each segment's cycles into a sorted, deduplicated `rows` array.

    Partial aggregation removes duplicate rows before the shuffle. All columns are packed, so
    select the required ones first.
    """
    fields = ", ".join(
        [
            CYCLE_COL,
            *(quote_identifier(c) for c in cycles.columns if c not in CYCLE_KEY),
        ]
    )
    is_new_cycle = f"(row, i) -> i = 0 OR row.{CYCLE_COL} > seen[i - 1].{CYCLE_COL}"
    return (
        with_segment(cycles)
        .selectExpr(*SEGMENT_KEY, f"struct({fields}) AS row")
        .groupBy(*SEGMENT_KEY)
        .agg(sort_array(collect_set("row")).alias("seen"))
        .selectExpr(*SEGMENT_KEY, f"filter(seen, {is_new_cycle}) AS rows")
    )


def deduplicate_cycles(cycles: DataFrame, notes: DataFrame | None = None) -> DataFrame:
    """Return one row per engine and cycle, treating rows with the same key as duplicates.

    `notes` holds one row of metadata per segment, joined without reshuffling the cycles. Packing
    costs about half as much as `dropDuplicates` but prevents column pruning, so select the required
    columns first. Key-only input is cheaper still, because 64 cycles share one bitmask.
    """
    columns = cycles.columns + (
        [] if notes is None else notes.drop(*SEGMENT_KEY).columns
    )
    if set(cycles.columns) == set(CYCLE_KEY):
        # Repartition explicitly, or AQE would coalesce the small bitmasks into a single task.
        n_partitions = get_shuffle_partitions(cycles.sparkSession)
        packed_df = _build_cycle_bitmasks(cycles).repartition(
            n_partitions, *SEGMENT_KEY
        )
        unpack = _unpack_cycle_bitmasks
    else:
        packed_df, unpack = pack(cycles), _unpack_rows
    enriched_df = (
        packed_df if notes is None else join_segment_metadata(packed_df, notes)
    )
    return unpack(enriched_df).selectExpr(*map(quote_identifier, columns))


def segment_sizes(cycles: DataFrame) -> DataFrame:
    """Return each segment's distinct cycle count (`n_cycles`) and last cycle (`end_cycle`)."""
    aggregates = [
        F.sum(bit_count("mask")).alias("n_cycles"),
        F.max("end_cycle").alias("end_cycle"),
    ]
    return _build_cycle_bitmasks(cycles).groupBy(*SEGMENT_KEY).agg(*aggregates)


def join_segment_metadata(
    segments: DataFrame, notes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join one row of metadata per segment onto packed segments without reshuffling them."""
    return segments.join(notes.hint("shuffle_hash"), SEGMENT_KEY, how)


def get_multi_segment_keys(cycles: DataFrame) -> DataFrame:
    """Return the segment keys of all engines with cycles outside segment 0.

    The filter is pushed down to the scan, so almost no data is read if there are no such engines.
    """
    nonzero_df = _filter_nonzero_segments(cycles)
    keys_df = nonzero_df.selectExpr(
        ENGINE_COL, DATASET_COL, f"explode(array(0, {SEGMENT})) AS {SEGMENT}"
    )
    return keys_df.distinct()


def max_segment_offset(cycles: DataFrame) -> int:
    """Return the largest absolute segment index. Runs one job, without a shuffle."""
    offsets_df = _filter_nonzero_segments(cycles).select(F.abs(SEGMENT).alias(SEGMENT))
    max_row = offsets_df.orderBy(desc(SEGMENT)).first()
    return max_row[SEGMENT] if max_row else 0


def _filter_nonzero_segments(cycles: DataFrame) -> DataFrame:
    segment_size = SEGMENT_CYCLES.of(cycles.sparkSession)
    return with_segment(
        cycles.filter(~col(CYCLE_COL).between(1 - segment_size, segment_size - 1))
    )


def _unpack_rows(segments: DataFrame) -> DataFrame:
    # Segments are never empty. Plain `inline` would recompute every array just to check that.
    return segments.selectExpr("*", "inline_outer(rows)")


def _build_cycle_bitmasks(cycles: DataFrame) -> DataFrame:
    return (
        with_segment(cycles)
        .groupBy(*SEGMENT_KEY, shiftright(CYCLE_COL, 6).alias("word"))
        .agg(
            expr(f"bit_or(shiftleft(1L, int({CYCLE_COL} & 63))) AS mask"),
            F.max(CYCLE_COL).alias("end_cycle"),
        )
    )


def _unpack_cycle_bitmasks(masks: DataFrame) -> DataFrame:
    set_bits = masks.selectExpr("*", "explode(sequence(0, 63)) AS bit").filter(
        "getbit(mask, bit) = 1"
    )
    return set_bits.selectExpr("*", f"word * 64 + bit AS {CYCLE_COL}")
