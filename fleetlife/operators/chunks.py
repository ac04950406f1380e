"""Feed segments and their lookback state to the Arrow tasks that compute history features."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from fleetlife.functions.readings import quote_identifier
from fleetlife.operators import carry
from fleetlife.operators.pieces import (
    iter_decompressed_batches,
    pack_compressed,
    split_columns,
)
from fleetlife.operators.segments import SEGMENT, SEGMENT_KEY
from fleetlife.operators.series import SegmentedSeries
from fleetlife.runtime import get_shuffle_partitions
from fleetlife.schema import CYCLE_COL, DATASET_COL, ENGINE_COL, ENGINE_KEY

# Rows per chunk; small enough for the working arrays to stay in the CPU cache.
_CHUNK_ROWS = 2048
# Rows per chunk when each row holds a single sensor.
_SENSOR_CHUNK_ROWS = 32768


@dataclass(frozen=True)
class SegmentLayout:
    """The columns stored in each segment and the lookback state it requires.

    `reach` is the maximum lookback of any window or lag, and `spans` are the spans of the
    exponential moving averages. `passengers` are columns that are passed through unchanged.
    """

    sensors: Sequence[str]
    passengers: Sequence[str] = ()
    reach: int = 1
    spans: Sequence[int] = ()


def segmented(cycles: DataFrame, layout: SegmentLayout) -> DataFrame:
    """Pack cycles into segments and add the columns from `carry.with_lookback_state`.

    The readings are shuffled once, compressed. The summary and the join both reuse that shuffle.
    """
    input_df = _cast_input_columns(cycles, layout)
    segments = pack_compressed(input_df)
    return carry.with_lookback_state(
        segments, input_df, layout.sensors, layout.reach, layout.spans
    )


def segment_by_sensor(cycles: DataFrame, layout: SegmentLayout) -> DataFrame:
    """Like `segmented` without passthrough columns, but with one row per segment and `sensor`.

    This shuffles the compressed readings a second time, so that each task holds a single sensor.
    The session's shuffle partitions are split evenly among the sensors, with at least one each.
    """
    n_sensors = max(len(layout.sensors), 1)
    sensor_index = col("sensor_no")
    partitions_per_sensor = math.ceil(
        get_shuffle_partitions(cycles.sparkSession) / n_sensors
    )
    sensor_cols = {
        "sensor": lit(list(layout.sensors))[sensor_index],
        "past": F.slice("past", sensor_index + 1, 1),
    }
    return (
        split_columns(segmented(cycles, layout), "sensor_no", "reading")
        .withColumns(sensor_cols)
        .repartitionById(
            n_sensors * partitions_per_sensor,
            sensor_index * partitions_per_sensor
            + pmod(F.hash(*SEGMENT_KEY), partitions_per_sensor),
        )
        # Sort the rare cycle numbers of long histories last, to keep dictionary encoding effective.
        .sortWithinPartitions(SEGMENT, DATASET_COL, ENGINE_COL)
    )


def result_schema(
    cycles: DataFrame,
    layout: SegmentLayout,
    base_cols: Sequence[str],
    features: Sequence[str],
) -> StructType:
    """Build the output schema: `base_cols` (`Chunk` columns or `sensor`), then the features."""
    types = {"sensor": StringType(), "last_cycle": LongType(), "row_no": LongType()}
    types |= {
        field.name: field.dataType
        for field in _cast_input_columns(cycles, layout).schema
    }
    types |= dict.fromkeys(features, DoubleType())
    return StructType(
        [StructField(name, types[name]) for name in [*base_cols, *features]]
    )


class Chunk:
    """A small batch of complete segments within a task, unpacked into rows in cycle order."""

    def __init__(self, segments: pa.RecordBatch, layout: SegmentLayout):
        self.segments = segments
        self.rows = pa.RecordBatch.from_struct_array(segments["rows"].flatten())
        values = as_matrix(self.rows, layout.sensors)
        values[np.isinf(values)] = np.nan
        lookback_states = {
            segment_index: np.array(state, dtype=float)
            for segment_index, state in enumerate(segments["past"].to_pylist())
            if state is not None
        }
        lengths = segments["rows"].value_lengths().to_numpy()
        self.series = SegmentedSeries(
            values, lengths, lookback_states, layout.reach, layout.spans
        )

    def column(self, name: str) -> pa.Array:
        """Return a key, sensor, passthrough, `last_cycle` or `row_no` column, one value per row."""
        starts = self.series.starts
        lengths = self.series.lengths
        segment_indices = self.series.owner
        if name in ENGINE_KEY:
            return self.segments[name].take(segment_indices)
        if name == "last_cycle":
            segment_end_cycles = self.rows[CYCLE_COL].take(starts + lengths - 1)
            return pc.coalesce(self.segments[name], segment_end_cycles).take(
                segment_indices
            )
        if name == "row_no":
            offsets = self.segments["rows_before"].fill_null(0).to_numpy() - starts
            return pa.array(
                np.arange(1, len(segment_indices) + 1) + offsets[segment_indices]
            )
        return self.rows[name]


def chunks(batches: Iterable[pa.RecordBatch], layout: SegmentLayout) -> Iterator[Chunk]:
    """Yield chunks from the `mapInArrow` batches of a `segmented` DataFrame."""
    for batch in batches:
        for segments in iter_decompressed_batches(batch, _CHUNK_ROWS, layout.reach):
            yield Chunk(segments, layout)


def iter_sensor_chunks(
    batches: Iterable[pa.RecordBatch], layout: SegmentLayout
) -> Iterator[tuple[Chunk, pa.Array]]:
    """Yield chunks from `segment_by_sensor` batches, along with the sensor name of every row."""
    single_sensor_layout = replace(layout, sensors=["reading"])
    for batch in batches:
        for segments in iter_decompressed_batches(
            batch, _SENSOR_CHUNK_ROWS, layout.reach
        ):
            chunk = Chunk(segments, single_sensor_layout)
            yield chunk, segments["sensor"].take(chunk.series.owner)


def as_matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert numeric columns to a matrix with one row per column, using NaN for null."""
    values = np.empty((len(columns), batch.num_rows))
    for index, column in enumerate(columns):
        values[index] = batch[column].to_numpy(zero_copy_only=False)
    return values


def _cast_input_columns(cycles: DataFrame, layout: SegmentLayout) -> DataFrame:
    return cycles.selectExpr(
        DATASET_COL,
        *(f"bigint({key}) AS {key}" for key in (ENGINE_COL, CYCLE_COL)),
        *(
            quote_identifier(name)
            for name in layout.passengers
            if name not in layout.sensors
        ),
        *(
            f"double({name}) AS {name}"
            for name in map(quote_identifier, layout.sensors)
        ),
    )
