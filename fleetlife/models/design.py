"""The design matrix: one row per cycle with its split, target and feature vector."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr

from fleetlife.functions.readings import quote_identifier
from fleetlife.operators.lookup import Lookup
from fleetlife.operators.moments import (
    GroupKey,
    Moments,
    Ranges,
    column_moments,
    reduce_moments,
    split_by_group,
)
from fleetlife.operators.sampling import SEED, split_cycles
from fleetlife.runtime import cached
from fleetlife.schema import (
    CYCLE_KEY,
    DATASET_COL,
    SPLIT_COL,
    get_reading_columns,
    get_column_role,
)

TARGET = "target"
PREDICTION_COLUMNS = [*CYCLE_KEY, SPLIT_COL, TARGET, "predicted"]
_IDENTITY_RANGE = (0.0, 1.0)


@dataclass(frozen=True)
class FeatureSpace:
    """The reading columns that each dataset uses as features, with their scaling ranges.

    A reading is a feature if it is valid in every row of the dataset. Sensors are min-max scaled;
    settings are not.
    """

    readings: list[str]
    ranges: dict[str, Ranges]

    @classmethod
    def fit(cls, cycles_df: DataFrame) -> "FeatureSpace":
        """Select features and compute their ranges in one scan. Duplicate rows have no effect."""
        reading_cols = get_reading_columns(cycles_df.columns)
        bounds_exprs = (
            f"if(count({c}) = count(*), array(min({c}), max({c})), array())"
            for c in map(quote_identifier, reading_cols)
        )
        bounds_rows = (
            cycles_df.groupBy(DATASET_COL)
            .agg(expr(f"array({', '.join(bounds_exprs)})"))
            .collect()
        )
        ranges = {
            dataset: {
                name: tuple(bounds)
                for name, bounds in zip(reading_cols, dataset_bounds, strict=True)
                if bounds and all(map(math.isfinite, bounds))
            }
            for dataset, dataset_bounds in sorted(bounds_rows)
        }
        return cls._scaling_sensors(reading_cols, ranges)

    @classmethod
    def of(
        cls, reading_cols: list[str], moments: Mapping[GroupKey, Moments]
    ) -> "FeatureSpace":
        """Build the feature space from grouped moments whose keys start with the dataset."""
        dataset_moments = {}
        for (dataset, *_), group_moments in moments.items():
            dataset_moments[dataset] = (
                dataset_moments[dataset].merge(group_moments)
                if dataset in dataset_moments
                else group_moments
            )
        ranges = {
            dataset: summary.select(
                summary.select(reading_cols).complete_columns()
            ).ranges()
            for dataset, summary in dataset_moments.items()
        }
        return cls._scaling_sensors(reading_cols, ranges)

    @classmethod
    def _scaling_sensors(
        cls, reading_cols: list[str], ranges: dict[str, Ranges]
    ) -> "FeatureSpace":
        def get_scaling_ranges(observed: Ranges) -> Ranges:
            return {
                name: (
                    observed[name]
                    if get_column_role(name) == "sensor"
                    else _IDENTITY_RANGE
                )
                for name in observed
            }

        return cls(
            reading_cols,
            {
                dataset: get_scaling_ranges(observed)
                for dataset, observed in ranges.items()
            },
        )

    def names(self) -> dict[str, list[str]]:
        """Return each dataset's feature names in vector order."""
        return {dataset: list(ranges) for dataset, ranges in self.ranges.items()}

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Replace the reading columns with a `features` array, which is null for unknown datasets."""
        index_of = self.readings.index
        scaling_rows = [
            (
                dataset,
                [
                    (index_of(name), lo, hi - lo or 1.0)
                    for name, (lo, hi) in ranges.items()
                ],
            )
            for dataset, ranges in self.ranges.items()
        ]
        schema = "dataset string, scales array<struct<place: int, lo: double, width: double>>"
        feature_expr = "(readings[scale.place] - scale.lo) / scale.width"
        assembled_df = df.withColumn("readings", array(*self.readings)).drop(
            *self.readings
        )
        return (
            Lookup.of_rows(df.sparkSession, scaling_rows, schema, [DATASET_COL])
            .join(assembled_df, "left")
            .withColumn("features", expr(f"transform(scales, scale -> {feature_expr})"))
            .drop("readings", "scales")
        )


@dataclass(frozen=True)
class Design:
    """A design matrix with its feature names and summary statistics.

    `matrix` contains the cycle key, `split_name`, `target` and `features`. `moments` summarises
    the features, `rul` and `target` by dataset and split, which is sufficient to fit linear models.
    If the features are plain readings, `space` applies the same vectorisation to new rows.
    """

    matrix: DataFrame
    features: dict[str, list[str]]
    moments: dict[GroupKey, Moments]
    space: FeatureSpace | None = None

    @classmethod
    def of_readings(cls, cycles_df: DataFrame, seed: int = SEED) -> "Design":
        """Build a design that uses the valid readings of failed engines as features."""
        reading_cols = get_reading_columns(cycles_df.columns)
        split_df = split_cycles(cycles_df, seed=seed)
        raw_moments = column_moments(
            split_df, [DATASET_COL, SPLIT_COL], [*reading_cols, "rul", TARGET]
        )
        space = FeatureSpace.of(reading_cols, raw_moments)
        scaled_moments = {
            group: moments.scaled(space.ranges[group[0]])
            for group, moments in raw_moments.items()
        }
        matrix = space.vectorize(split_df).select(
            *CYCLE_KEY, SPLIT_COL, TARGET, "features"
        )
        return cls(matrix, space.names(), scaled_moments, space)

    @classmethod
    def of_vectors(
        cls, matrix: DataFrame, feature_names: dict[str, list[str]]
    ) -> "Design":
        """Build a design from a vectorised matrix with `rul` and each dataset's feature names."""

        def iter_group_matrices(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[tuple[GroupKey, np.ndarray]]:
            for batch in batches:
                for dataset in batch[DATASET_COL].unique():
                    dataset_batch = batch.filter(pc.equal(batch[DATASET_COL], dataset))
                    values = (
                        dataset_batch["values"]
                        .flatten()
                        .to_numpy()
                        .reshape(dataset_batch.num_rows, -1)
                        .T
                    )
                    yield from split_by_group(
                        values, [dataset_batch[DATASET_COL], dataset_batch[SPLIT_COL]]
                    )

        labels_expr = f"array(double(rul), double({TARGET}))"
        values_df = matrix.selectExpr(
            DATASET_COL, SPLIT_COL, f"concat(features, {labels_expr}) AS values"
        )
        moments = {
            (dataset, split): group_moments._replace(
                columns=[*feature_names[dataset], "rul", TARGET]
            )
            for (dataset, split), group_moments in reduce_moments(
                values_df, iter_group_matrices, columns=[]
            ).items()
        }
        return cls(matrix, feature_names, moments)

    @property
    def spark(self) -> SparkSession:
        return self.matrix.sparkSession

    @contextmanager
    def cached(self) -> Iterator["Design"]:
        """Yield a copy of this design with its matrix cached for the duration of the context."""
        with cached(self.matrix) as matrix:
            yield replace(self, matrix=matrix)

    def moments_of(self, split: str) -> dict[str, Moments]:
        """Return the moments of `split` for each dataset that has rows in it."""
        return {
            dataset: moments
            for (dataset, name), moments in self.moments.items()
            if name == split
        }

    def development_rows(self) -> DataFrame:
        """Return the train and validation rows. Test engines are held out during model selection."""
        return self.matrix.filter(col(SPLIT_COL) != "test")
