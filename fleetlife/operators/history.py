"""Per-engine time series features: rolling statistics, lags, trends and smoothing.

Windows are row-based and ordered by cycle, so missing cycles leave no gap in a window.
Duplicate rows are counted once, and each engine is processed independently.

Spark groups the cycles into bounded segments and propagates state between the segments of long
histories (`segments`, `carry`). Features are computed on Arrow batches (`series`) because SQL has
no recursive average, and its sliding frames re-aggregate the whole frame for every row, which is
several times slower.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlife.operators.chunks import (
    Chunk,
    SegmentLayout,
    as_matrix,
    chunks,
    result_schema,
    segmented,
    segment_by_sensor,
    iter_sensor_chunks,
)
from fleetlife.operators.moments import (
    GroupKey,
    Moments,
    reduce_moments,
    split_by_group,
)
from fleetlife.operators.naming import ColumnNames
from fleetlife.operators.series import SegmentedSeries
from fleetlife.schema import (
    CYCLE_COL,
    CYCLE_KEY,
    DATASET_COL,
    ENGINE_KEY,
    get_sensor_columns,
)

# Default sizes, in rows.
WINDOWS = (5, 10, 20)
LAGS = (1, 3, 5)
SPANS = (5, 10, 20)
TREND_WINDOW = 10

_ROLLING_STATISTICS = ("rolling_mean", "rolling_std", "rolling_min", "rolling_max")
_ROLLING_KINDS = (*_ROLLING_STATISTICS, "rolling_count")
_NON_ROLLING_KINDS = {
    "reading": lambda series, size: series.values,
    "diff": lambda series, size: series.difference(),
    "delta": lambda series, size: series.values - series.lag(size),
    "lag": SegmentedSeries.lag,
    "slope": SegmentedSeries.slope,
    "ewma": SegmentedSeries.exponential_average,
}


@dataclass(frozen=True)
class Feature:
    """A statistic computed over a sensor's history.

    - `reading`: the current row's value, null if invalid.
    - `rolling_mean`, `rolling_min`, `rolling_max`: over the valid readings in the last `size`
      rows, null if there are none. `rolling_std` is their sample standard deviation (0 for fewer
      than two readings), and `rolling_count` is their count.
    - `lag`: the latest valid reading at least `size` rows back, falling back to the engine's first.
    - `delta`: the reading minus that lag.
    - `diff`: the change since the previous row, 0 unless both readings are valid.
    - `slope`: the least-squares slope over the last `size` rows, 0 for fewer than two readings.
    - `ewma`: the exponentially weighted moving average with alpha = 2 / (size + 1), null before
      the first reading.
    """

    kind: str
    size: int | None = None

    def __post_init__(self):
        if self.kind not in (*_ROLLING_KINDS, *_NON_ROLLING_KINDS):
            raise ValueError(f"Unknown kind of feature: {self.kind!r}")
        if self.kind not in ("reading", "diff") and (
            self.size is None or self.size < 1
        ):
            raise ValueError(f"{self.kind} needs a size of at least 1, not {self.size}")

    @property
    def name(self) -> str:
        return self.kind if self.size is None else f"{self.kind}_{self.size}"

    def column_for(self, sensor: str) -> str:
        """Return this feature's column name for `sensor` in a wide-format feature table."""
        return sensor if self.kind == "reading" else f"{sensor}_{self.name}"


READING = Feature("reading")
SensorFeature = tuple[str, Feature]


def rolling(windows: Iterable[int] = WINDOWS) -> list[Feature]:
    """Return rolling mean, standard deviation, minimum and maximum features for each window."""
    return [Feature(kind, size) for size in windows for kind in _ROLLING_STATISTICS]


def lag_features(lags: Iterable[int] = LAGS) -> list[Feature]:
    """Return a gap-filled lag feature for each offset."""
    return [Feature("lag", size) for size in lags]


def trend(window: int = TREND_WINDOW) -> list[Feature]:
    """Return the first-difference and rolling-slope features."""
    return [Feature("diff"), Feature("slope", window)]


def ewma_features(spans: Iterable[int] = SPANS) -> list[Feature]:
    """Return an exponentially weighted moving average feature for each span."""
    return [Feature("ewma", size) for size in spans]


def with_features(
    cycles: DataFrame, features: Sequence[Feature], names: ColumnNames = ColumnNames()
) -> DataFrame:
    """Deduplicate cycles and add a `{sensor}_{feature}` column for every sensor and feature."""

    def add_features(df: DataFrame) -> DataFrame:
        sensor_features = list(product(get_sensor_columns(df.columns), features))
        output_columns = {
            *CYCLE_KEY,
            *(feature.column_for(sensor) for sensor, feature in sensor_features),
        }
        passthrough_columns = [
            column for column in df.columns if column not in output_columns
        ]
        return feature_table(df, sensor_features, passthrough_columns).drop(
            "last_cycle"
        )

    return names.apply(add_features, cycles)


def feature_rows(
    cycles: DataFrame,
    sensors: Sequence[str],
    features: Sequence[Feature],
    clustered: bool = False,
) -> DataFrame:
    """Return one row per cycle and sensor, with one column per feature.

    `clustered` returns the same rows clustered by sensor, at the cost of an extra shuffle of the
    compressed readings. Features with repeated values, such as minima, maxima and means, then take
    less storage: one sensor's values fit in Parquet's dictionaries, while all sensors' overflow them.
    """
    if clustered:
        return _compute_clustered_features(cycles, sensors, features)
    return _compute_sensor_features(
        cycles, sensors, features, CYCLE_KEY, latest_only=False
    )


def latest_feature_rows(
    cycles: DataFrame, sensors: Sequence[str], features: Sequence[Feature]
) -> DataFrame:
    """Return the features at `last_cycle` per engine and sensor, with the row count as `n_cycles`."""
    keys = [*ENGINE_KEY, "last_cycle", "row_no"]
    latest = _compute_sensor_features(cycles, sensors, features, keys, latest_only=True)
    return latest.withColumnRenamed("row_no", "n_cycles")


def feature_table(
    cycles: DataFrame,
    sensor_features: Sequence[SensorFeature],
    passengers: Sequence[str] = (),
) -> DataFrame:
    """Return one row per cycle with its key, its engine's `last_cycle` and the features.

    `passengers` lists input columns to pass through unchanged.
    """
    return Histories.of(cycles, sensor_features, passengers).table(
        sensor_features, passengers
    )


@dataclass(frozen=True)
class Histories:
    """Cycles packed into segments for a set of features. Cache `segments` to reuse it across passes."""

    cycles: DataFrame
    layout: SegmentLayout
    segments: DataFrame

    @classmethod
    def of(
        cls,
        cycles: DataFrame,
        sensor_features: Sequence[SensorFeature],
        passengers: Sequence[str] = (),
    ) -> "Histories":
        layout = _build_layout(sensor_features, passengers)
        return cls(cycles, layout, segmented(cycles, layout))

    def table(
        self, sensor_features: Sequence[SensorFeature], passengers: Sequence[str] = ()
    ) -> DataFrame:
        """Return the `feature_table` for a subset of the features and passthrough columns."""
        layout = self.layout
        base_columns = [*CYCLE_KEY, "last_cycle", *passengers]
        names = [feature.column_for(sensor) for sensor, feature in sensor_features]

        def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches, layout):
                features = map(
                    _to_nullable_array,
                    _compute_selected_features(chunk, layout, sensor_features),
                )
                yield pa.record_batch(
                    [*map(chunk.column, base_columns), *features],
                    names=base_columns + names,
                )

        return self.segments.mapInArrow(
            compute, result_schema(self.cycles, layout, base_columns, names)
        )

    def moments(
        self,
        sensor_features: Sequence[SensorFeature],
        passengers: Sequence[str] = (),
        by: str = DATASET_COL,
    ) -> dict[str | int, Moments]:
        """Compute the moments of the passthrough and feature columns of `table`, grouped by `by`.

        `by` is the dataset column or a low-cardinality passthrough column. Features are aggregated
        in the task that computes them, so the wide table is never materialised.
        """
        layout = self.layout
        names = [
            *passengers,
            *(feature.column_for(sensor) for sensor, feature in sensor_features),
        ]

        def extract_matrices(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[tuple[GroupKey, np.ndarray]]:
            for chunk in chunks(batches, layout):
                values = [
                    as_matrix(chunk.rows, passengers),
                    *_compute_selected_features(chunk, layout, sensor_features),
                ]
                yield from split_by_group(np.vstack(values), [chunk.column(by)])

        moments = reduce_moments(self.segments, extract_matrices, names)
        return {group: summary for (group,), summary in moments.items()}

    def weighted_sums(
        self,
        sensor_features: Sequence[SensorFeature],
        passengers: Sequence[str],
        by: str,
        coefficients: Mapping[str | int, tuple[float, Mapping[str, float]]],
    ) -> DataFrame:
        """Return each cycle's key, passthrough columns and a `weighted_sum` of columns of `table`.

        `coefficients` maps each value of the passthrough column `by` to an intercept and column
        weights. Nulls are treated as 0. Features are summed in the task that computes them, so the
        wide table is never materialised.
        """
        layout = self.layout
        base_columns = [*CYCLE_KEY, *passengers]
        names = [
            *passengers,
            *(feature.column_for(sensor) for sensor, feature in sensor_features),
        ]
        schema = result_schema(self.cycles, layout, base_columns, ["weighted_sum"])

        def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index_by_name = {name: index for index, name in enumerate(names)}
            for chunk in chunks(batches, layout):
                arrays = [
                    as_matrix(chunk.rows, passengers),
                    *_compute_selected_features(chunk, layout, sensor_features),
                ]
                values = np.vstack(arrays)
                groups = np.asarray(chunk.column(by))
                values[np.isnan(values)] = 0
                sums = np.empty(len(groups))
                for group in np.unique(groups):
                    (intercept, weights), group_mask = (
                        coefficients[group],
                        groups == group,
                    )
                    terms = values.compress(group_mask, axis=1)[
                        [index_by_name[name] for name in weights]
                    ]
                    terms *= np.array(list(weights.values()))[:, None]
                    sums[group_mask] = terms.sum(axis=0, initial=intercept)
                yield pa.record_batch(
                    [*map(chunk.column, base_columns), sums], names=schema.names
                )

        return self.segments.mapInArrow(compute, schema)


def _compute_sensor_features(
    cycles: DataFrame,
    sensors: Sequence[str],
    features: Sequence[Feature],
    keys: list[str],
    latest_only: bool,
) -> DataFrame:
    layout = _build_layout(
        [(sensor, feature) for sensor in sensors for feature in features]
    )
    schema = result_schema(
        cycles, layout, [*keys, "sensor"], [f.name for f in features]
    )
    names = schema.names

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sensor_names = pa.array(layout.sensors, pa.string())
        for chunk in chunks(batches, layout):
            row_indices = np.arange(chunk.rows.num_rows)
            values = _evaluate_features(chunk.series, features).values()
            if latest_only:
                row_indices = row_indices[
                    np.equal(chunk.column(CYCLE_COL), chunk.column("last_cycle"))
                ]
                values = [matrix[:, row_indices] for matrix in values]
            tiled_indices = pa.array(np.tile(row_indices, len(sensor_names)))
            columns = [
                *(chunk.column(key).take(tiled_indices) for key in keys),
                sensor_names.take(
                    np.repeat(np.arange(len(sensor_names)), len(row_indices))
                ),
                *(_to_nullable_array(matrix.ravel()) for matrix in values),
            ]
            yield pa.record_batch(columns, names=names)

    return segmented(cycles, layout).mapInArrow(compute, schema)


def _compute_clustered_features(
    cycles: DataFrame, sensors: Sequence[str], features: Sequence[Feature]
) -> DataFrame:
    layout = _build_layout(list(product(sensors, features)))
    schema = result_schema(
        cycles, layout, [*CYCLE_KEY, "sensor"], [f.name for f in features]
    )
    names = schema.names

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, sensor in iter_sensor_chunks(batches, layout):
            values = (
                _to_nullable_array(matrix[0])
                for matrix in _evaluate_features(chunk.series, features).values()
            )
            yield pa.record_batch(
                [*map(chunk.column, CYCLE_KEY), sensor, *values], names=names
            )

    return segment_by_sensor(cycles, layout).mapInArrow(compute, schema)


def _build_layout(
    sensor_features: Sequence[SensorFeature], passengers: Sequence[str] = ()
) -> SegmentLayout:
    features = {feature for _, feature in sensor_features}
    return SegmentLayout(
        sensors=list(dict.fromkeys(sensor for sensor, _ in sensor_features)),
        passengers=list(passengers),
        reach=max((f.size or 1 for f in features if f.kind != "ewma"), default=1),
        spans=sorted(f.size for f in features if f.kind == "ewma"),
    )


def _evaluate_features(
    series: SegmentedSeries, features: Sequence[Feature]
) -> dict[Feature, np.ndarray]:
    rolling_stats = series.rolling(f.size for f in features if f.kind in _ROLLING_KINDS)
    return {
        feature: (
            rolling_stats[feature.kind, feature.size]
            if feature.kind in _ROLLING_KINDS
            else _NON_ROLLING_KINDS[feature.kind](series, feature.size)
        )
        for feature in dict.fromkeys(features)
    }


def _compute_selected_features(
    chunk: Chunk, layout: SegmentLayout, sensor_features: Sequence[SensorFeature]
) -> list[np.ndarray]:
    values = _evaluate_features(
        chunk.series, [feature for _, feature in sensor_features]
    )
    return [
        values[feature][layout.sensors.index(sensor)]
        for sensor, feature in sensor_features
    ]


def _to_nullable_array(values: np.ndarray) -> pa.Array:
    """Wrap the values in a zero-copy Arrow array, marking NaN as null."""
    validity = pa.py_buffer(np.packbits(~np.isnan(values), bitorder="little"))
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.float64(), len(values), [validity, data])
