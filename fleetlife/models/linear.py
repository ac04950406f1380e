"""Least squares, ridge and lasso regression.

The loss of a linear model depends on the data only through its moments. A single pass is therefore
enough for every dataset, model and regularisation strength, and for the errors on held-out engines.
Solving from moments also handles linearly dependent features, which are common here: several
sensors are exact functions of the operating condition.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fleetlife.functions.readings import transform_columns, finite_or_null
from fleetlife.models.design import TARGET, Design
from fleetlife.operators.lookup import Lookup
from fleetlife.operators.moments import GroupKey, Moments
from fleetlife.runtime import create_local_df
from fleetlife.schema import DATASET_COL

# Grid of regularisation strengths for ridge and lasso.
ALPHAS = (0.1, 1.0, 10.0, 100.0)
LASSO_MAX_ITERATIONS = 10_000
# Correlation matrix eigenvalues below this fraction of the largest are treated as rounding error.
_RANK_TOLERANCE = 1e-13


class LinearModel(NamedTuple):
    features: list[str]
    weights: list[float]
    intercept: float

    def mean_squared_error(self, moments: Moments) -> float:
        """Compute the mean squared error over the rows summarised by `moments`."""
        selected = moments.select([*self.features, TARGET])
        residual_coefs = np.append(self.weights, -1.0)
        variance = max(
            residual_coefs @ selected.scatter @ residual_coefs / selected.n, 0.0
        )
        return float(variance + (self.intercept + residual_coefs @ selected.mean) ** 2)


PenalisedFit = Callable[[Moments, Sequence[str], float], LinearModel]


class AlphaTrial(NamedTuple):
    """A model fitted on the train split at one regularisation strength, with its errors."""

    alpha: float
    model: LinearModel
    train_rmse: float
    validation_rmse: float


class Baselines(NamedTuple):
    """Least squares, tuned ridge and tuned lasso models, keyed by model name and then dataset."""

    models: dict[str, dict[str, LinearModel]]
    searches: dict[str, dict[str, list[AlphaTrial]]]

    @classmethod
    def fit(cls, design: Design, alphas: Sequence[float] = ALPHAS) -> "Baselines":
        searches = {
            "ridge": search_alpha(design, ridge, alphas),
            "lasso": search_alpha(design, lasso, alphas),
        }
        tuned_models = {
            name: select_best_models(search) for name, search in searches.items()
        }
        return cls(
            {"linear_regression": fit_least_squares(design), **tuned_models}, searches
        )


def least_squares(moments: Moments, features: Sequence[str]) -> LinearModel:
    """Minimise the squared error, returning the minimum-norm solution if it is not unique."""

    def solve(gram: np.ndarray, target_cov: np.ndarray) -> np.ndarray:
        # Determine the rank on standardised features, so that it doesn't depend on their units.
        std = np.sqrt(np.diag(gram))
        eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(std, std))
        basis = eigenvectors / std[:, None]
        nonzero = eigenvalues > eigenvalues[-1] * _RANK_TOLERANCE
        weights = basis[:, nonzero] @ (
            basis[:, nonzero].T @ target_cov / eigenvalues[nonzero]
        )
        null_space, _ = np.linalg.qr(basis[:, ~nonzero])
        return weights - null_space @ (null_space.T @ weights)

    return _fit_from_moments(moments, features, solve)


def ridge(moments: Moments, features: Sequence[str], alpha: float) -> LinearModel:
    """Minimise the sum of squared errors plus `alpha` times the sum of squared weights."""

    def solve(gram: np.ndarray, target_cov: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            gram + alpha / moments.n * np.eye(len(target_cov)), target_cov
        )

    return _fit_from_moments(moments, features, solve)


def lasso(moments: Moments, features: Sequence[str], alpha: float) -> LinearModel:
    """Minimise half the mean squared error plus `alpha` times the sum of absolute weights."""

    def solve(gram: np.ndarray, target_cov: np.ndarray) -> np.ndarray:
        # Coordinate descent finds the signs of the weights long before their values converge. Given
        # the signs, solve the active set exactly and accept the result if the KKT conditions hold.
        weights = np.zeros(len(target_cov))
        for _ in range(LASSO_MAX_ITERATIONS):
            for j, row in enumerate(gram):
                rho = target_cov[j] - row @ weights + row[j] * weights[j]
                weights[j] = (rho - min(max(rho, -alpha), alpha)) / row[j]
            signs, active = np.sign(weights), weights != 0
            candidate = np.zeros_like(weights)
            active_gram = gram[np.ix_(active, active)]
            candidate[active] = np.linalg.lstsq(
                active_gram, (target_cov - alpha * signs)[active]
            )[0]
            residual_cov = target_cov - gram @ candidate
            kkt_violation = np.where(
                active,
                np.abs(residual_cov - alpha * signs),
                np.abs(residual_cov) - alpha,
            )
            if (np.sign(candidate) == signs).all() and (
                kkt_violation <= 1e-9 * alpha
            ).all():
                return candidate
        return weights

    return _fit_from_moments(moments, features, solve)


def fit_least_squares(design: Design) -> dict[str, LinearModel]:
    """Fit `least_squares` for each dataset that has training engines."""
    return {
        dataset: least_squares(train_moments, design.features[dataset])
        for dataset, train_moments in design.moments_of("train").items()
    }


def search_alpha(
    design: Design, fit_fn: PenalisedFit, alphas: Sequence[float] = ALPHAS
) -> dict[str, list[AlphaTrial]]:
    """Grid-search `alphas` for `ridge` or `lasso` in each dataset that has validation engines."""
    train_moments = design.moments_of("train")

    def run_trial(
        dataset: str, validation_moments: Moments, alpha: float
    ) -> AlphaTrial:
        model = fit_fn(train_moments[dataset], design.features[dataset], alpha)
        rmses = (
            model.mean_squared_error(m) ** 0.5
            for m in (train_moments[dataset], validation_moments)
        )
        return AlphaTrial(alpha, model, *rmses)

    return {
        dataset: [run_trial(dataset, validation_moments, alpha) for alpha in alphas]
        for dataset, validation_moments in design.moments_of("validation").items()
    }


def best_trial(trials: Sequence[AlphaTrial]) -> AlphaTrial:
    """Return the trial with the lowest validation RMSE, breaking ties by the smallest alpha."""
    return min(trials, key=lambda trial: (trial.validation_rmse, trial.alpha))


def select_best_models(
    searches: Mapping[str, Sequence[AlphaTrial]],
) -> dict[str, LinearModel]:
    """Return the model from each dataset's best trial."""
    return {dataset: best_trial(trials).model for dataset, trials in searches.items()}


def trial_table(
    spark: SparkSession, searches: Mapping[str, Sequence[AlphaTrial]]
) -> DataFrame:
    """Return one row per dataset and alpha, with its errors, L1 norm and feature counts."""
    rows = [
        (
            dataset,
            trial.alpha,
            trial.train_rmse,
            trial.validation_rmse,
            float(np.abs(trial.model.weights).sum()),
            len(trial.model.weights),
            np.count_nonzero(trial.model.weights),
            trial is best_trial(trials),
        )
        for dataset, trials in searches.items()
        for trial in trials
    ]
    schema = (
        "dataset string, alpha double, train_rmse double, validation_rmse double, "
        "l1_norm double, n_features int, n_selected int, chosen boolean"
    )
    return create_local_df(spark, rows, schema)


def weight_table(spark: SparkSession, models: Mapping[str, LinearModel]) -> DataFrame:
    """Return one row per dataset and feature, with its weight and the model's intercept."""
    rows = [
        (dataset, feature, weight, model.intercept)
        for dataset, model in models.items()
        for feature, weight in zip(model.features, model.weights, strict=True)
    ]
    schema = "dataset string, feature string, weight double, intercept double"
    return create_local_df(spark, rows, schema)


def predict(df: DataFrame, models: Mapping[str, LinearModel]) -> DataFrame:
    """Add `predicted` from `features`; null if the dataset has no model or a feature is invalid."""
    return predict_by_group(
        df, [DATASET_COL], {(dataset,): model for dataset, model in models.items()}
    )


def predict_by_group(
    df: DataFrame, group_cols: Sequence[str], models: Mapping[GroupKey, LinearModel]
) -> DataFrame:
    """Like `predict`, but with one model per group. `group_cols` must be string columns."""
    model_rows = [
        (*group, model.weights, model.intercept) for group, model in models.items()
    ]
    schema = (
        "".join(f"{name} string, " for name in group_cols)
        + "weights array<double>, intercept double"
    )
    prediction_expr = "aggregate(zip_with(features, weights, (x, w) -> x * w), intercept, (a, b) -> a + b)"
    scored_df = (
        Lookup.of_rows(df.sparkSession, model_rows, schema, group_cols)
        .join(df, "left")
        .select(*df.columns, expr(prediction_expr).alias("predicted"))
    )
    return transform_columns(scored_df, ["predicted"], finite_or_null)


def _fit_from_moments(
    moments: Moments,
    features: Sequence[str],
    solve: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> LinearModel:
    """Solve for the weights from the covariance matrix. Constant features get a weight of 0."""
    selected = moments.select([*features, TARGET])
    covariance = selected.scatter / selected.n
    varying_idx = np.flatnonzero(np.diag(covariance)[:-1] > 0)
    weights = np.zeros(len(features))
    if len(varying_idx):
        weights[varying_idx] = solve(
            covariance[np.ix_(varying_idx, varying_idx)], covariance[varying_idx, -1]
        )
    intercept = selected.mean[-1] - weights @ selected.mean[:-1]
    return LinearModel(list(features), weights.tolist(), float(intercept))
