"""Remaining useful life (RUL) model for in-service engines that tolerates missing readings.

First, each cycle's readings are fused into a health index: the best linear estimate of the target
from the valid readings in that row. Imputing a typical value instead would be inaccurate in a
fleet with several operating conditions. Second, the index is smoothed over the engine's history
with EWMAs of several spans, and a quadratic regression on those averages predicts RUL.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, struct

from fleetlife.functions.life import RUL_CAP, clip_rul
from fleetlife.models import linear
from fleetlife.models.design import TARGET
from fleetlife.models.gaps import Gaussian, find_missingness_patterns
from fleetlife.operators import history
from fleetlife.operators.chunks import as_matrix
from fleetlife.operators.labels import label_failed
from fleetlife.operators.moments import (
    GroupKey,
    Moments,
    PairMoments,
    column_moments,
    reduce_moments,
    split_by_group,
)
from fleetlife.runtime import cached, checkpoint_to_parquet
from fleetlife.schema import (
    CYCLE_COL,
    CYCLE_KEY,
    DATASET_COL,
    get_reading_columns,
    require_columns,
)

_EWMA_FEATURES = [
    ("health", feature) for feature in history.ewma_features((5, 20, 60, 200))
]
_LINEAR_TERMS = [feature.column_for(name) for name, feature in _EWMA_FEATURES]
_POLYNOMIAL_TERMS = _LINEAR_TERMS + [
    " * ".join(p) for p in combinations_with_replacement(_LINEAR_TERMS, 2)
]
# Per-row ridge penalties for the standardised readings and the polynomial terms, respectively.
_INDEX_PENALTY = 1e-4
_TERM_PENALTY = 1e-5
# Expectation-maximisation (EM) iterations after the initial pairwise correlation estimate.
_REFINEMENT_ITERATIONS = 2


class HealthIndex(NamedTuple):
    """Sufficient statistics for regressing the target on any subset of a dataset's readings."""

    columns: list[str]
    mean: list[float]
    spread: list[float]
    correlation: list[list[float]]
    target_covariance: list[float]
    target_mean: float

    @classmethod
    def of(cls, moments: Moments) -> "HealthIndex":
        """Standardise the non-constant readings, given moments whose last column is the target."""
        varying_cols = [
            c for c, (lo, hi) in moments.ranges().items() if lo < hi and c != TARGET
        ]
        selected = moments.select([*varying_cols, TARGET])
        covariance = selected.scatter / selected.n
        std = np.sqrt(np.diag(covariance))[:-1]
        return cls(
            varying_cols,
            selected.mean[:-1].tolist(),
            std.tolist(),
            (covariance[:-1, :-1] / np.outer(std, std)).tolist(),
            (covariance[:-1, -1] / std).tolist(),
            float(selected.mean[-1]),
        )

    def importances(self) -> dict[str, float]:
        """Return the increase in the index's mean squared error from dropping each reading."""
        precision = np.linalg.inv(
            self.correlation + _INDEX_PENALTY * np.eye(len(self.columns))
        )
        mse_increases = (precision @ self.target_covariance) ** 2 / np.diag(precision)
        return dict(zip(self.columns, mse_increases.tolist(), strict=True))

    def evaluate(self, readings: np.ndarray) -> np.ndarray:
        """Compute each row's index as a fraction of `RUL_CAP`, or NaN if no reading is valid."""
        standardised = (readings - self.mean) / self.spread
        valid = np.isfinite(standardised)
        patterns, pattern_ids = find_missingness_patterns(valid)
        grams = np.array(self.correlation) * (
            patterns[:, :, None] & patterns[:, None, :]
        )
        grams += _INDEX_PENALTY * np.eye(len(self.columns))
        weights = np.linalg.solve(
            grams, (patterns * self.target_covariance)[:, :, None]
        )[:, :, 0]
        offset = (np.where(valid, standardised, 0.0) * weights[pattern_ids]).sum(axis=1)
        # Clip to limit the effect of a single outlier on the moving averages.
        index = ((self.target_mean + offset) / RUL_CAP).clip(-0.5, 1.5)
        return np.where(valid.any(axis=1), index, np.nan)


@dataclass(frozen=True)
class HealthModel:
    """The fitted health index and RUL regression for each dataset."""

    indices: dict[str, HealthIndex]
    regressions: dict[str, linear.LinearModel]

    @classmethod
    def fit(cls, cycles: DataFrame) -> "HealthModel":
        """Fit the model to capped RUL using run-to-failure engines."""
        with cached(label_failed(cycles)) as labelled_df:
            indices = _fit_indices(labelled_df.withColumn(TARGET, clip_rul(col("rul"))))
            terms_df = _terms(labelled_df, indices)
        train_df = terms_df.withColumn(
            TARGET, clip_rul(col("last_cycle") - col(CYCLE_COL))
        )
        regressions = {
            dataset: linear.ridge(moments, _POLYNOMIAL_TERMS, _TERM_PENALTY * moments.n)
            for (dataset,), moments in column_moments(
                train_df, [DATASET_COL], [*_POLYNOMIAL_TERMS, TARGET]
            ).items()
        }
        return cls(indices, regressions)

    def estimate(self, cycles: DataFrame) -> DataFrame:
        """Predict RUL at the `last_cycle` of each engine in a fitted dataset."""
        return (
            self.trajectories(cycles)
            .filter(col(CYCLE_COL) == col("last_cycle"))
            .drop(CYCLE_COL)
        )

    def trajectories(self, cycles: DataFrame) -> DataFrame:
        """Predict RUL at each distinct cycle in a fitted dataset, using the history up to it."""
        known_df = cycles.filter(col(DATASET_COL).isin(list(self.regressions)))
        key_cols = [*CYCLE_KEY, "last_cycle"]
        features_df = _terms(known_df, self.indices).select(
            *key_cols, array(*_POLYNOMIAL_TERMS).alias("features")
        )
        return linear.predict(features_df, self.regressions).selectExpr(
            *key_cols, f"greatest(least(predicted, {RUL_CAP}), 0) AS predicted"
        )

    def to_dict(self) -> dict:
        """Return the model state as a JSON-serialisable dict."""
        return {
            "indices": {name: index._asdict() for name, index in self.indices.items()},
            "regressions": {
                name: model._asdict() for name, model in self.regressions.items()
            },
        }

    @classmethod
    def from_dict(cls, state: dict) -> "HealthModel":
        return cls(
            {name: HealthIndex(**index) for name, index in state["indices"].items()},
            {
                name: linear.LinearModel(**model)
                for name, model in state["regressions"].items()
            },
        )


def _fit_indices(labelled_df: DataFrame) -> dict[str, HealthIndex]:
    """Fit a health index per dataset on all valid readings. Expects one row per cycle."""
    columns = [*get_reading_columns(labelled_df.columns), TARGET]
    pair_moments = column_moments(labelled_df, [DATASET_COL], columns, PairMoments)
    models = {
        dataset: Gaussian.of_pairs(pairs, TARGET)
        for (dataset,), pairs in pair_moments.items()
    }
    for _ in range(_REFINEMENT_ITERATIONS):
        expected_moments = _expected_moments(labelled_df, columns, models)
        models = {
            dataset: Gaussian.of(moments)
            for dataset, moments in expected_moments.items()
        }
    indices = {
        dataset: HealthIndex.of(moments)
        for dataset, moments in expected_moments.items()
    }
    return {dataset: index for dataset, index in indices.items() if index.columns}


def _expected_moments(
    df: DataFrame, columns: list[str], models: Mapping[str, Gaussian]
) -> dict[str, Moments]:
    """Compute each dataset's expected complete-data moments under its model (the EM E-step)."""

    def impute_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[GroupKey, np.ndarray]]:
        for batch in batches:
            for (dataset,), values in split_by_group(
                as_matrix(batch, columns), [batch[DATASET_COL]]
            ):
                model = models[dataset]
                imputed, correction = model.complete(
                    values[np.isin(columns, model.columns)]
                )
                yield from (
                    ((dataset, "filled"), imputed),
                    ((dataset, "doubt"), correction),
                )

    moments = reduce_moments(
        df.select(DATASET_COL, *columns), impute_batches, columns=[]
    )
    return {
        dataset: moments[dataset, "filled"]._replace(
            columns=model.columns,
            scatter=moments[dataset, "filled"].scatter
            + moments[dataset, "doubt"].scatter,
        )
        for dataset, model in models.items()
    }


def _terms(cycles: DataFrame, indices: Mapping[str, HealthIndex]) -> DataFrame:
    """Compute the polynomial regression terms for each distinct cycle.

    An engine is treated as fully healthy until it has a valid health index.
    """
    reading_cols = sorted(
        {column for index in indices.values() for column in index.columns}
    )
    require_columns(cycles.columns, reading_cols)

    @arrow_udf("double")
    def health_index_udf(rows: pa.Array) -> pa.Array:
        datasets = rows.field(DATASET_COL).dictionary_encode()
        result = np.full(len(rows), np.nan)
        for code, dataset in enumerate(datasets.dictionary.to_pylist()):
            if index := indices.get(dataset):
                mask = datasets.indices.to_numpy() == code
                columns = [
                    rows.field(c).to_numpy(zero_copy_only=False)[mask]
                    for c in index.columns
                ]
                result[mask] = index.evaluate(np.column_stack(columns))
        return pa.array(result)

    health_df = cycles.select(
        *CYCLE_KEY, health_index_udf(struct(DATASET_COL, *reading_cols)).alias("health")
    )
    # Checkpoint to Parquet so that the scans for long histories can skip other engines' rows.
    ewma_df = history.feature_table(
        checkpoint_to_parquet(health_df), _EWMA_FEATURES
    ).fillna(1.0, _LINEAR_TERMS)
    return ewma_df.selectExpr(
        *CYCLE_KEY, "last_cycle", *(f"{t} AS `{t}`" for t in _POLYNOMIAL_TERMS)
    )
