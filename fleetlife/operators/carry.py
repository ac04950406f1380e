"""Propagate lookback state across the segments of a long engine history.

Any contiguous block of a series is reduced to a small *summary*: its `n_rows` and `n_valid` counts,
its `tail`, and its `gains`. The tail holds the last `reach` readings (the maximum lookback),
preceded in a longer block by the latest valid reading before them. The gains are the exponentially
weighted moving averages (EWMAs) of the block alone, initialised to 0.

Summaries of adjacent blocks can be merged. When a history has too many segments for one task, the
prefix scan therefore runs in two levels: over segments within each slice, then over the engine's
slices. Features computed from a segment and its lookback state match a single pass over the history.
"""

import math
import sys
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from fleetlife.functions.readings import is_valid, quote_identifier, finite_or_null
from fleetlife.operators.ordering import SLICE
from fleetlife.operators.pieces import decompress_segments
from fleetlife.operators.segments import (
    SEGMENT,
    SEGMENT_KEY,
    join_segment_metadata,
    max_segment_offset,
    with_slice,
    get_multi_segment_keys,
)
from fleetlife.operators.series import ewma_decay_factor
from fleetlife.runtime import SLICE_ROWS
from fleetlife.schema import CYCLE_COL, DATASET_COL, ENGINE_COL

_SERIES_KEY = [ENGINE_COL, DATASET_COL, "sensor_no"]
_SLICE_KEY = [*_SERIES_KEY, SLICE]
_LOOKBACK_COLUMN_TYPES = {
    "rows_before": "bigint",
    "last_cycle": "bigint",
    "past": "array<array<double>>",
}


def with_lookback_state(
    segments: DataFrame,
    cycles: DataFrame,
    sensors: Sequence[str],
    lookback: int,
    spans: Sequence[int],
) -> DataFrame:
    """Add `rows_before`, the engine's `last_cycle`, and the lookback state `past` to packed segments.

    `cycles` are the rows that were packed. Histories that stay within segment 0 get nulls.

    `past` has one array per sensor. It holds the fill value for missing history (the latest valid
    reading more than `lookback` rows back, or else the engine's first), the `lookback` readings
    before the segment, and then the EWMA for each span up to the start of the segment.
    """
    max_offset = max_segment_offset(cycles)
    if max_offset == 0:
        null_cols = {
            name: lit(None).cast(dtype)
            for name, dtype in _LOOKBACK_COLUMN_TYPES.items()
        }
        return segments.withColumns(null_cols)
    multi_segment_df = decompress_segments(
        join_segment_metadata(segments, get_multi_segment_keys(cycles))
    )
    summaries = _summarise_segments(multi_segment_df, sensors, lookback, spans)
    if max_offset < SLICE_ROWS.of(segments.sparkSession):
        prefix_summaries = _scan_series(summaries, SEGMENT, lookback, spans)
    else:
        prefix_summaries = _scan_series_by_slice(summaries, lookback, spans)
    return join_segment_metadata(
        segments, _collect_lookback_state(prefix_summaries, lookback, spans), "left"
    )


def _collect_lookback_state(
    prefix_summaries: DataFrame, lookback: int, spans: Sequence[int]
) -> DataFrame:
    """Aggregate the per-sensor prefix summaries into one row of lookback state per segment."""
    # Available history, oldest first. The nulls pad a history shorter than `lookback`.
    padded_history = (
        f"concat(array(origin), array_repeat(double(null), {lookback}), before.tail)"
    )
    ewmas = _double_array_sql(
        f"origin * pow({decay}D, nullif(before.n_valid, 0)) + before.gains[{index}]"
        for index, decay in enumerate(map(ewma_decay_factor, spans))
    )
    return (
        prefix_summaries.withColumn(
            "numbers", expr(f"concat({_tail_sql(padded_history, lookback)}, {ewmas})")
        )
        .groupBy(*SEGMENT_KEY)
        .agg(
            F.max("before.n_rows").alias("rows_before"),
            F.max("last_cycle").alias("last_cycle"),
            sort_array(collect_list(struct("sensor_no", "numbers")))["numbers"].alias(
                "past"
            ),
        )
    )


def _summarise_segments(
    segments: DataFrame, sensors: Sequence[str], lookback: int, spans: Sequence[int]
) -> DataFrame:
    """Return the summary (`own`), `end_cycle` and `first_valid` reading per segment and sensor."""
    # With no sensors, a placeholder column still propagates the row counts and the last cycle.
    sensor_cols = (
        ", ".join(f"rows.{quote_identifier(sensor)}" for sensor in sensors)
        or "array(0D)"
    )
    partial_ewmas = _double_array_sql(
        f"aggregate(valid, 0D, (average, x) -> x + {ewma_decay_factor(span)}D * (average - x))"
        for span in spans
    )
    last_rows = f"slice(readings, -least(n_rows, {lookback}), {lookback})"
    recent = f"transform({last_rows}, x -> {finite_or_null('x')})"
    fill_value = "get(valid, size(valid) - size(array_compact(recent)) - 1)"
    tail = f"if(n_rows > {lookback}, concat(array({fill_value}), recent), recent)"
    return (
        segments.selectExpr(
            "*",
            "size(rows) AS n_rows",
            f"element_at(rows, -1).{CYCLE_COL} AS end_cycle",
        )
        .selectExpr("*", f"posexplode(array({sensor_cols})) AS (sensor_no, readings)")
        .selectExpr(
            "*",
            f"filter(readings, x -> {is_valid('x')}) AS valid",
            f"{recent} AS recent",
        )
        .select(
            *SEGMENT_KEY,
            "sensor_no",
            "end_cycle",
            expr("try_element_at(valid, 1) AS first_valid"),
            _summary_struct("n_rows", "size(valid)", tail, partial_ewmas).alias("own"),
        )
    )


def _scan_series(
    blocks: DataFrame, order_col: str, lookback: int, spans: Sequence[int]
) -> DataFrame:
    """Add each block's prefix summary, and the `last_cycle` and first valid reading of its series."""
    window = Window.partitionBy(*_SERIES_KEY).orderBy(order_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _with_prefix_summary(blocks, _SERIES_KEY, order_col, lookback, spans).select(
        "*",
        F.max("end_cycle").over(full_window).alias("last_cycle"),
        F.first("first_valid", ignorenulls=True).over(full_window).alias("origin"),
    )


def _scan_series_by_slice(
    summaries: DataFrame, lookback: int, spans: Sequence[int]
) -> DataFrame:
    """Like `_scan_series`, but no window partition holds more than one slice of segments."""
    segment_prefixes = _with_prefix_summary(
        with_slice(summaries), _SLICE_KEY, SEGMENT, lookback, spans
    )
    valid_segment = when(isnotnull("first_valid"), col(SEGMENT))
    slice_summaries = segment_prefixes.groupBy(*_SLICE_KEY).agg(
        max_by(_merge_summaries("before", "own", lookback, spans), SEGMENT).alias(
            "own"
        ),
        F.max("end_cycle").alias("end_cycle"),
        min_by("first_valid", valid_segment).alias("first_valid"),
    )
    slice_prefixes = _scan_series(slice_summaries, SLICE, lookback, spans).select(
        *_SLICE_KEY, col("before").alias("before_slice"), "last_cycle", "origin"
    )
    prefix_summary = _merge_summaries("before_slice", "before", lookback, spans)
    return segment_prefixes.join(slice_prefixes, _SLICE_KEY).withColumn(
        "before", prefix_summary
    )


def _with_prefix_summary(
    blocks: DataFrame,
    by: Sequence[str],
    order_col: str,
    lookback: int,
    spans: Sequence[int],
) -> DataFrame:
    """Add `before`, which merges the `own` summaries of all preceding blocks in the group.

    An EWMA is linear in the readings: it is the sum of the partial EWMAs (`gains`) of all blocks so
    far, each decayed by the number of valid readings since that block.
    """
    window = Window.partitionBy(*by).orderBy(order_col)
    start = Window.unboundedPreceding
    preceding_window = window.rowsBetween(start, -1)
    # No block is empty, so `lookback` rows never span more than `lookback` blocks.
    recent_window = window.rowsBetween(-lookback, -1)
    older_window = window.rowsBetween(start, -lookback - 1)
    fill_value = last(expr(_last_valid_sql("own.tail")), ignorenulls=True).over(
        older_window
    )
    recent_tails = flatten(collect_list("own.tail").over(recent_window))
    cumulative_df = blocks.withColumns(
        {
            "rows_before": zeroifnull(F.sum("own.n_rows").over(preceding_window)),
            "valid_so_far": zeroifnull(F.sum("own.n_valid").over(preceding_window))
            + col("own.n_valid"),
            "tails": concat(array_compact(array(fill_value)), recent_tails),
            # Partition blocks with no valid readings separately, or they would enlarge the frames.
            "idle": when(col("own.n_valid") == 0, col(order_col)),
        }
    )

    # After this many readings, the cumulative decay factor underflows a double.
    decay_cutoff = math.ceil(
        -math.log(sys.float_info.min) * (max(spans, default=1) + 1) / 2
    )
    decay_window = (
        Window.partitionBy(*by, "idle")
        .orderBy("valid_so_far")
        .rangeBetween(-decay_cutoff, 0)
    )
    contribution = struct(
        col("valid_so_far").alias("since"), col("own.gains").alias("gains")
    )
    decayed_sums = _double_array_sql(
        "aggregate(sources, 0D, (total, source) -> "
        f"total + source.gains[{index}] * pow({decay}D, valid_so_far - source.since))"
        for index, decay in enumerate(map(ewma_decay_factor, spans))
    )
    running_ewmas = when(isnull("idle"), expr(decayed_sums))
    prefix_ewmas = _double_array_sql(
        f"coalesce(gains_before[{index}], 0D)" for index in range(len(spans))
    )
    prefix_summary = _summary_struct(
        "rows_before",
        "valid_so_far - own.n_valid",
        _tail_sql("tails", lookback),
        prefix_ewmas,
    )
    return (
        cumulative_df.withColumn(
            "sources", collect_list(contribution).over(decay_window)
        )
        .withColumn(
            "gains_before", last(running_ewmas, ignorenulls=True).over(preceding_window)
        )
        .select(*blocks.columns, prefix_summary.alias("before"))
    )


def _merge_summaries(
    first: str, second: str, lookback: int, spans: Sequence[int]
) -> Column:
    """Merge the summaries of two consecutive blocks, given the names of their summary columns."""
    partial_ewmas = _double_array_sql(
        f"{first}.gains[{index}] * pow({decay}D, {second}.n_valid) + {second}.gains[{index}]"
        for index, decay in enumerate(map(ewma_decay_factor, spans))
    )
    n_rows, n_valid = (
        f"{first}.{field} + {second}.{field}" for field in ("n_rows", "n_valid")
    )
    return _summary_struct(
        n_rows,
        n_valid,
        _tail_sql(f"concat({first}.tail, {second}.tail)", lookback),
        partial_ewmas,
    )


def _summary_struct(n_rows: str, n_valid: str, tail: str, partial_ewmas: str) -> Column:
    counts = f"bigint({n_rows}) AS n_rows, bigint({n_valid}) AS n_valid"
    return expr(f"struct({counts}, {tail} AS tail, {partial_ewmas} AS gains)")


def _tail_sql(readings: str, lookback: int) -> str:
    """Build the SQL for the tail of an array of readings. Invalid readings must already be null."""
    fill_value = _last_valid_sql(f"slice({readings}, 1, size({readings}) - {lookback})")
    truncated = (
        f"concat(array({fill_value}), slice({readings}, -{lookback}, {lookback}))"
    )
    return f"if(size({readings}) > {lookback}, {truncated}, {readings})"


def _last_valid_sql(readings: str) -> str:
    return f"try_element_at(array_compact({readings}), -1)"


def _double_array_sql(values: Iterable[str]) -> str:
    return f"cast(array({', '.join(values)}) AS array<double>)"
