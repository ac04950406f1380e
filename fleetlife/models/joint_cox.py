"""Multivariable Cox proportional-hazards model over all sensors, with per-engine survival curves.

The weights maximise Breslow's log partial likelihood with an L2 penalty of half their squared norm.
With engines sorted by descending age, risk-set sums become cumulative sums. A fleet is therefore
range-partitioned into bounded slices, each of which needs only the totals of the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_list,
    exp,
    lit,
    sort_array,
    stddev,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fleetlife.models import linear
from fleetlife.models.survival import conditional_log_survival
from fleetlife.operators.engines import dataset_names
from fleetlife.operators.lookup import Lookup
from fleetlife.operators.ordering import SLICE, with_running_sums, range_partition
from fleetlife.runtime import checkpoint
from fleetlife.schema import DATASET_COL, ENGINE_COL, ENGINE_KEY

HORIZONS = tuple(range(10, 151, 10))

# Sort by descending age (`youth` is -age). Each age's failure-count row follows its engine rows.
_ORDER_COLUMNS = ["youth", "failures", "has_failed", ENGINE_COL]
_TOLERANCE = 1e-8
_MAX_ITERATIONS = 100

SliceKey = tuple[str, int]


@dataclass(frozen=True)
class JointCox:
    """Fitted weights, engine relative risks and baseline hazard increments for each dataset."""

    weights: dict[str, linear.LinearModel]
    engines: DataFrame
    steps: DataFrame

    @classmethod
    def fit(cls, first_readings: DataFrame, sensors: Sequence[str]) -> "JointCox":
        """Fit on the output of `cox.get_first_readings`, for each dataset with a failed engine."""
        engines_df = checkpoint(_standardise_readings(first_readings, sensors))
        failures_df = (
            engines_df.filter("has_failed").groupBy(DATASET_COL, "age").count()
        )
        df = engines_df.withColumn("count", lit(0)).unionByName(
            failures_df, allowMissingColumns=True
        )
        df = df.withColumnRenamed("count", "failures").withColumn("youth", -col("age"))
        datasets = dataset_names(engines_df.filter("has_failed"))
        partitioned_df = range_partition(
            df.filter(col(DATASET_COL).isin(datasets)), [DATASET_COL], _ORDER_COLUMNS
        )
        models = {
            dataset: linear.LinearModel(list(sensors), weights.tolist(), 0.0)
            for dataset, weights in _maximise_likelihood(
                partitioned_df, datasets, len(sensors)
            ).items()
        }
        risk_df = linear.predict(partitioned_df, models).withColumn(
            "relative_risk", exp("predicted")
        )
        at_risk_df = with_running_sums(
            risk_df,
            [DATASET_COL],
            _ORDER_COLUMNS,
            {"at_risk": zeroifnull("relative_risk")},
        )
        steps_df = at_risk_df.filter("failures > 0")
        steps_df = steps_df.selectExpr(
            DATASET_COL, "age", "-failures / at_risk AS log_step"
        )
        return cls(models, risk_df.filter("failures = 0"), checkpoint(steps_df))

    def baseline(self) -> DataFrame:
        """Return baseline survival (an engine with average first readings) at each failure age."""
        steps_df = range_partition(self.steps, [DATASET_COL], ["age"])
        cumulative_df = with_running_sums(
            steps_df, [DATASET_COL], ["age"], {"log_survival": col("log_step")}
        )
        return cumulative_df.select(
            DATASET_COL, "age", exp("log_survival").alias("survival")
        )

    def outlook(self, horizons: Sequence[int] = HORIZONS) -> DataFrame:
        """Return each running engine's survival probability per horizon, given its current age."""
        forecast_df = conditional_log_survival(
            self.engines.filter("NOT has_failed"), self.steps, horizons
        )
        survival = exp(col("relative_risk") * col("log_survival")).alias("survival")
        return forecast_df.select(
            *ENGINE_KEY, "horizon_cycles", "age", "relative_risk", survival
        )


def _standardise_readings(
    first_readings: DataFrame, sensors: Sequence[str]
) -> DataFrame:
    """Convert each engine's first readings to z-scores, using 0 for missing or constant ones."""
    readings_df = checkpoint(first_readings)
    group_cols = [DATASET_COL, "sensor"]
    std = when(F.min("x") < F.max("x"), stddev("x"))
    stats_df = readings_df.groupBy(*group_cols).agg(
        avg("x").alias("mean"), std.alias("spread")
    )
    z_score = zeroifnull(try_divide(col("x") - col("mean"), "spread")).alias("z")
    indexed_z_score = struct(array_position(lit(list(sensors)), col("sensor")), z_score)
    return (
        Lookup.of(stats_df, group_cols)
        .join(readings_df)
        .groupBy(*ENGINE_KEY, "has_failed", "age")
        .agg(sort_array(collect_list(indexed_z_score))["z"].alias("features"))
    )


def _maximise_likelihood(
    df: DataFrame, datasets: Sequence[str], n_features: int
) -> dict[str, np.ndarray]:
    """Run Newton's method for all datasets at once, halving any step that lowers the objective."""
    pending = {dataset: np.zeros(n_features) for dataset in datasets}
    best = {}
    converged = {}
    for _ in range(_MAX_ITERATIONS):
        if not pending:
            return converged
        for dataset, terms in _evaluate_likelihoods(df, pending).items():
            weights = pending.pop(dataset)
            objective = terms[0, 0] - weights @ weights / 2
            best_objective, best_weights = best.get(dataset, (objective, weights))
            if not objective >= best_objective - _TOLERANCE * abs(best_objective):
                pending[dataset] = (weights + best_weights) / 2
                continue
            best[dataset] = objective, weights
            step = np.linalg.solve(
                terms[1:, 1:] + np.eye(n_features), terms[0, 1:] - weights
            )
            has_converged = np.abs(step).max(initial=0) < _TOLERANCE
            (converged if has_converged else pending)[dataset] = weights + step
    raise ArithmeticError(f"The fit did not converge for {sorted(pending)}")


def _evaluate_likelihoods(
    df: DataFrame, weights: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Evaluate the log partial likelihood and its derivatives for each dataset.

    Each result holds the log likelihood at `[0, 0]`, the gradient at `[0, 1:]` and the information
    matrix at `[1:, 1:]`.
    """
    active_df = df.filter(col(DATASET_COL).isin(list(weights)))
    prefix_sums = {}
    totals = {}
    if SLICE in active_df.columns:
        slice_moments = _aggregate_by_slice(
            active_df, lambda key, table: _risk_moments(table, weights[key[0]])
        )
        for key, moments in sorted(slice_moments.items()):
            prefix_sums[key] = totals.get(key[0], 0 * moments)
            totals[key[0]] = prefix_sums[key] + moments
    else:
        active_df = active_df.withColumn(SLICE, lit(0))
    slice_terms = _aggregate_by_slice(
        active_df,
        lambda key, table: _terms(table, weights[key[0]], prefix_sums.get(key)),
    )
    return {
        dataset: sum(terms for key, terms in slice_terms.items() if key[0] == dataset)
        for dataset in weights
    }


def _aggregate_by_slice(
    df: DataFrame, agg_fn: Callable[[SliceKey, pa.Table], np.ndarray]
) -> dict[SliceKey, np.ndarray]:
    def aggregate_slice(key: tuple, table: pa.Table) -> pa.Table:
        dataset, slice_id = (scalar.as_py() for scalar in key)
        matrix = agg_fn(
            (dataset, slice_id),
            table.sort_by([(c, "ascending") for c in _ORDER_COLUMNS]),
        )
        return pa.table(
            {DATASET_COL: [dataset], "number": [slice_id], "matrix": [matrix.tolist()]}
        )

    schema = "dataset string, number bigint, matrix array<array<double>>"
    results = (
        df.groupBy(DATASET_COL, SLICE).applyInArrow(aggregate_slice, schema).collect()
    )
    return {
        (dataset, slice_id): np.array(matrix) for dataset, slice_id, matrix in results
    }


def _features_and_risks(
    table: pa.Table, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix (with a leading column of ones) and each row's relative risk.

    Both are zero for failure-count rows.
    """
    is_engine = table["failures"].to_numpy() == 0
    x = np.zeros((len(table), len(weights) + 1))
    x[is_engine, 0] = 1
    features = table["features"].combine_chunks().flatten().to_numpy()
    x[is_engine, 1:] = features.reshape(is_engine.sum(), len(weights))
    return x, is_engine * np.exp(x[:, 1:] @ weights)


def _risk_moments(table: pa.Table, weights: np.ndarray) -> np.ndarray:
    x, risk = _features_and_risks(table, weights)
    return x.T * risk @ x


def _terms(
    table: pa.Table, weights: np.ndarray, prefix_sum: np.ndarray | None
) -> np.ndarray:
    """Compute one slice's contribution to `_evaluate_likelihoods`.

    `prefix_sum` is the sum of `_risk_moments` over all preceding slices.
    """
    x, risk = _features_and_risks(table, weights)
    prefix_sum = np.zeros((x.shape[1],) * 2) if prefix_sum is None else prefix_sum
    failures = table["failures"].to_numpy()
    event_idx = np.flatnonzero(failures)
    risk_set_sums = (prefix_sum[0] + np.cumsum(x * risk[:, None], axis=0))[event_idx]
    means = risk_set_sums / risk_set_sums[:, :1]
    hazard = np.zeros(len(table))
    hazard[event_idx] = failures[event_idx] / risk_set_sums[:, 0]
    cum_hazard = np.cumsum(hazard[::-1])[::-1]

    terms = (
        prefix_sum * hazard.sum()
        + x.T * (risk * cum_hazard) @ x
        - means.T * failures[event_idx] @ means
    )
    failed_sums = table["has_failed"].fill_null(False).to_numpy() @ x
    terms[0] = failed_sums - failures[event_idx] @ means
    terms[0, 0] = failed_sums[1:] @ weights - failures[event_idx] @ np.log(
        risk_set_sums[:, 0]
    )
    return terms
