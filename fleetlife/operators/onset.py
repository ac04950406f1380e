"""Detect the cycle at which each sensor of a failed engine starts to drift.

Each series is fitted with a hinge model: constant up to a change point, then linear. The fit for a
candidate cycle needs only five sums over the later readings, so all candidates are evaluated in
one pass. A preliminary pass summarises each segment, so that every segment can be given those sums
for the segments after it. An engine's history never has to fit in a single task.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, expr, lit, struct

from fleetlife.functions.readings import quote_identifier
from fleetlife.operators.chunks import as_matrix
from fleetlife.operators.ordering import SLICE, with_running_sums
from fleetlife.operators.segments import (
    SEGMENT,
    SEGMENT_KEY,
    join_segment_metadata,
    pack,
)
from fleetlife.runtime import SLICE_ROWS, checkpoint
from fleetlife.schema import CYCLE_COL, CYCLE_KEY, ENGINE_KEY, get_sensor_columns

_SERIES_KEY = [*ENGINE_KEY, "sensor_no"]
# Per-segment statistics of the valid readings. `t` and `y` are the mean cycle and mean reading;
# `tt`, `ty` and `yy` are sums of centred products.
_SUMMARY_FIELDS = (
    "n",
    "lo",
    "hi",
    "last_valid",
    "end_cycle",
    "t",
    "y",
    "tt",
    "ty",
    "yy",
)
_FIT_FIELDS = ("explained", "onset_cycle", "level", "slope")


def detect_drift_onsets(cycles: DataFrame) -> DataFrame:
    """Fit `level + slope * max(0, cycle - onset)` by least squares for each engine and sensor.

    Returns `n_readings`, the best `onset_cycle`, the RUL at that cycle, the fitted parameters and
    the R-squared as `explained`. Poor fits are not filtered out. Invalid readings are skipped.
    Constant series and series with fewer than three readings are omitted.
    """
    sensors = get_sensor_columns(cycles.columns)
    segments = pack(cycles.select(*CYCLE_KEY, *map(quote_identifier, sensors)))
    segment_stats = checkpoint(
        _apply_per_sensor(segments, sensors, _summarise_segment, _SUMMARY_FIELDS)
    )
    series_stats = checkpoint(
        segment_stats.groupBy(*_SERIES_KEY)
        .agg(
            expr("bigint(sum(n)) AS n_readings"),
            expr("try_divide(sum(n * y), sum(n)) AS mean"),
            expr("max(last_valid) AS origin"),
            expr("bigint(max(end_cycle)) AS last_cycle"),
            expr("min(lo) < max(hi) AS varies"),
        )
        .filter("n_readings >= 3 AND varies")
    )
    enriched_segments = join_segment_metadata(
        segments, _build_segment_context(segment_stats.join(series_stats, _SERIES_KEY))
    )
    fits = _apply_per_sensor(
        enriched_segments, sensors, _fit_best_onset, _FIT_FIELDS
    ).filter("explained >= 0")
    best_fits = fits.groupBy(*_SERIES_KEY).agg(F.max(struct(*_FIT_FIELDS)).alias("fit"))
    return best_fits.join(series_stats, _SERIES_KEY).select(
        *ENGINE_KEY,
        lit(sensors)[col("sensor_no")].alias("sensor"),
        "n_readings",
        expr("bigint(fit.onset_cycle) AS onset_cycle"),
        expr("last_cycle - bigint(fit.onset_cycle) AS rul_at_onset"),
        "fit.level",
        "fit.slope",
        "fit.explained",
    )


def _build_segment_context(segment_stats: DataFrame) -> DataFrame:
    """Build each segment's `notes` metadata array, with one entry per series.

    An entry holds the series' sensor index, count, mean, last valid cycle and sum of squares,
    followed by the sums of 1, u, u * u, v and u * v over the later segments. `u` is the number of
    cycles before the last valid one and `v` is the mean-centred reading. Keeping these values small
    preserves floating-point precision in the sums.
    """
    n = col("n")
    u = col("origin") - col("t")
    v = col("y") - col("mean")
    segment_sums = [n, n * u, col("tt") + n * u * u, n * v, n * u * v - col("ty")]
    terms = {f"sum_{index}": term for index, term in enumerate(segment_sums)}
    reverse_ordered = segment_stats.withColumn("age_order", -col(SEGMENT)).withColumn(
        SLICE, expr(f"age_order div {SLICE_ROWS.of(segment_stats.sparkSession)}")
    )
    squares = {"squares": col("yy") + n * v * v}
    cumulative = with_running_sums(
        reverse_ordered, _SERIES_KEY, ["age_order"], terms | squares
    )
    suffix_sums = (col(name) - term for name, term in terms.items())
    entry = array(
        "sensor_no", "n_readings", "mean", "origin", "squares_total", *suffix_sums
    )
    return cumulative.groupBy(*SEGMENT_KEY).agg(collect_list(entry).alias("notes"))


def _apply_per_sensor(
    segments: DataFrame,
    sensors: Sequence[str],
    func: Callable,
    output_columns: Sequence[str],
) -> DataFrame:
    """Apply `func` to each segment's cycles, readings and any metadata; one row per segment and sensor."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            metadata_columns = batch.drop_columns([*SEGMENT_KEY, "rows"]).columns
            for packed_rows, *metadata in zip(
                batch["rows"], *metadata_columns, strict=True
            ):
                matrix = as_matrix(
                    pa.RecordBatch.from_struct_array(packed_rows.values),
                    [CYCLE_COL, *sensors],
                )
                results.append(
                    func(
                        matrix[0], matrix[1:], *(np.array(m.as_py()) for m in metadata)
                    )
                )
            segment_indices, sensor_no = np.divmod(
                np.arange(len(batch) * len(sensors)), len(sensors)
            )
            keys = batch.select(SEGMENT_KEY).take(segment_indices).columns
            columns = [*keys, sensor_no, *np.hstack(results)]
            yield pa.record_batch(columns, [*SEGMENT_KEY, "sensor_no", *output_columns])

    key_ddl = segments.select(*SEGMENT_KEY).schema.toDDL()
    output_ddl = " double, ".join(output_columns)
    return segments.mapInArrow(
        process_batches, f"{key_ddl}, sensor_no bigint, {output_ddl} double"
    )


def _summarise_segment(cycles: np.ndarray, readings: np.ndarray) -> np.ndarray:
    valid = np.isfinite(readings)
    n = valid.sum(axis=1)
    values = np.where(valid, np.broadcast_arrays(cycles, readings), 0)
    means = values.sum(axis=2) / np.maximum(n, 1)
    t, y = (values - means[:, :, None]) * valid
    last_valid, hi = np.where(valid, values, -np.inf).max(axis=2)
    lo = np.where(valid, readings, np.inf).min(axis=1)
    products = ((a * b).sum(axis=1) for a, b in ((t, t), (t, y), (y, y)))
    return np.array(
        [n, lo, hi, last_valid, np.full(len(n), cycles[-1]), *means, *products]
    )


def _fit_best_onset(
    cycles: np.ndarray, readings: np.ndarray, notes: np.ndarray
) -> np.ndarray:
    """Find each sensor's best onset within a segment. `explained` is -1 if there is no candidate."""
    fits = np.full((len(_FIT_FIELDS), len(readings)), -1.0)
    sensor_indices = notes[:, 0].astype(int)
    n, mean, origin, total_squares, *suffix_sums = notes.T[1:, :, None]
    cycles = cycles[::-1]
    readings = readings[sensor_indices, ::-1]
    valid = np.isfinite(readings)
    u = (origin - cycles) * valid
    v = np.where(valid, readings - mean, 0)
    count, sum_u, sum_uu, sum_v, sum_uv = suffix_sums + np.cumsum(
        [valid, u, u * u, v, u * v], axis=2
    )

    hinge_sum = count * u - sum_u
    covariance = u * sum_v - sum_uv
    variance = count * u * u - 2 * u * sum_u + sum_uu - hinge_sum * hinge_sum / n
    slope = covariance / np.where(u > 0, variance, np.inf)
    r_squared = np.where(u > 0, np.minimum(slope * covariance / total_squares, 1), -1)
    candidate_fits = np.broadcast_arrays(
        r_squared, cycles, mean - slope * hinge_sum / n, slope
    )
    fits[:, sensor_indices] = np.array(candidate_fits)[
        :, np.arange(len(sensor_indices)), r_squared.argmax(axis=1)
    ]
    return fits
