"""A recurrent network that predicts remaining useful life (RUL) from an engine's full history.

The recurrent layer is linear and diagonal, as in a linear recurrent unit (Orvieto et al., 2023).
Its state updates compose exactly, so state can be propagated through a history of any length, even
one split across many tasks. A fixed random layer adds the non-linearity, and only the readout is
trained, as in an echo state network (Jaeger, 2001). Training is then a single exact, distributed
aggregation over all rows.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetlife.functions.life import RUL_CAP
from fleetlife.models import linear
from fleetlife.models.design import TARGET
from fleetlife.operators.chunks import SegmentLayout, chunks, result_schema, segmented
from fleetlife.operators.moments import GroupKey, reduce_moments, split_by_group
from fleetlife.operators.sampling import SEED
from fleetlife.operators.scaling import Scaler, fit_ranges
from fleetlife.operators.series import SegmentedSeries
from fleetlife.schema import CYCLE_COL, CYCLE_KEY, DATASET_COL, get_reading_columns

# Per-row ridge penalty for the readout layer.
_READOUT_PENALTY = 1e-8


@dataclass(frozen=True)
class EchoStateNetwork:
    """One leaky integrator per reading and span, followed by a layer of `units` tanh neurons."""

    spans: tuple[int, ...] = (8, 30, 120)
    units: int = 32
    input_scale: float = 0.1
    seed: int = SEED

    def layout(
        self, reading_cols: Sequence[str], keep: Sequence[str] = ()
    ) -> SegmentLayout:
        """Return the layout needed to carry recurrent state across segment boundaries."""
        return SegmentLayout(reading_cols, list(keep), spans=self.spans)

    def n_outputs(self, n_readings: int) -> int:
        return n_readings * len(self.spans) + self.units

    def states(self, series: SegmentedSeries) -> np.ndarray:
        """Compute both layers' outputs for every row, from readings scaled to about [0, 1].

        Each integrator is initialised with its first valid reading, and carries its state forward
        over invalid ones.
        """
        hidden_state = np.vstack(
            [series.exponential_average(span) for span in self.spans]
        )
        hidden_state = np.nan_to_num(hidden_state - 0.5)
        rng = np.random.default_rng(self.seed)
        weights = rng.normal(
            scale=self.input_scale, size=(self.units, len(hidden_state))
        )
        bias = rng.normal(scale=0.3, size=(self.units, 1))
        return np.vstack([hidden_state, np.tanh(weights @ hidden_state + bias)])


@dataclass(frozen=True)
class SequenceModel:
    """An echo state network with input scaling and a trained readout for each dataset."""

    network: EchoStateNetwork
    scaler: Scaler
    readouts: dict[str, linear.LinearModel]

    @classmethod
    def fit(
        cls, cycles: DataFrame, network: EchoStateNetwork = EchoStateNetwork()
    ) -> "SequenceModel":
        """Fit the model to capped RUL using run-to-failure engines."""
        scaler = Scaler(fit_ranges(cycles, get_reading_columns(cycles.columns)))
        layout = network.layout(scaler.columns)
        unit_cols = [f"unit_{i}" for i in range(network.n_outputs(len(scaler.columns)))]

        def build_examples(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[tuple[GroupKey, np.ndarray]]:
            for chunk in chunks(batches, layout):
                rul = np.subtract(chunk.column("last_cycle"), chunk.column(CYCLE_COL))
                values = np.vstack(
                    [network.states(chunk.series), np.minimum(rul, RUL_CAP)]
                )
                yield from split_by_group(values, [chunk.column(DATASET_COL)])

        segments_df = segmented(scaler.transform(cycles), layout)
        readouts = {
            dataset: linear.ridge(moments, unit_cols, _READOUT_PENALTY * moments.n)
            for (dataset,), moments in reduce_moments(
                segments_df, build_examples, [*unit_cols, TARGET]
            ).items()
        }
        return cls(network, scaler, readouts)

    def predict(self, cycles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Predict RUL at each distinct cycle in a fitted dataset.

        Returns the cycle key, `last_cycle`, the columns in `keep` and `predicted`.
        """
        network, readouts = self.network, self.readouts
        layout = network.layout(self.scaler.columns, keep)
        passthrough_cols = [*CYCLE_KEY, "last_cycle", *keep]

        def predict_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches, layout):
                models = [
                    readouts[dataset]
                    for dataset in chunk.segments[DATASET_COL].to_pylist()
                ]
                coefs = np.array([[*m.weights, m.intercept] for m in models])[
                    chunk.series.owner
                ].T
                predicted = (coefs[:-1] * network.states(chunk.series)).sum(
                    axis=0
                ) + coefs[-1]
                columns = [
                    *map(chunk.column, passthrough_cols),
                    predicted.clip(0, RUL_CAP),
                ]
                yield pa.record_batch(columns, names=[*passthrough_cols, "predicted"])

        scaled_df = self.scaler.transform(
            cycles.filter(col(DATASET_COL).isin(list(readouts)))
        )
        schema = result_schema(scaled_df, layout, passthrough_cols, ["predicted"])
        return segmented(scaled_df, layout).mapInArrow(predict_batches, schema)
