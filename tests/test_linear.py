"""Test that linear models fitted from moments match those fitted directly on the rows."""

import numpy as np
import pandas as pd
import pytest

from fleetlife.models import linear
from fleetlife.models.cycle_model import CycleModel
from fleetlife.models.design import Design
from fleetlife.operators.moments import Moments
from fleetlife.operators.sampling import split_cycles
from fleetlife.queries import streams, training
from fleetlife.queries.definitions import load_analysis_sql
from fleetlife.schema import CYCLE_KEY
from fleetlife.sources.store import load_state
from fleetlife.sources.tables import read_train_cycles
from tests import brute_force
from tests.brute_force import rmse
from tests.comparing import assert_same_rows, to_sorted_tuples, run_sql


def compute_ridge_residuals(
    rows: pd.DataFrame, x: np.ndarray, alpha: float
) -> pd.Series:
    is_train = (rows.split_name == "train").to_numpy()
    weights, intercept = brute_force.fit_ridge(
        x[is_train], rows.target[is_train], alpha
    )
    return x @ weights + intercept - rows.target


def test_least_squares_matches_reference(spark, folder):
    expected = pd.concat(
        rows.assign(predicted=rows.target + compute_ridge_residuals(rows, x, 0))
        for rows, x in brute_force.build_design_matrices(folder).values()
        if (rows.split_name == "train").any()
    )
    columns = [*CYCLE_KEY, "split_name", "target", "predicted"]
    expected = expected.loc[expected.split_name != "test", columns]
    assert_same_rows(training.linear_regression_rul(spark, folder), expected, 1e-4)


def test_identical_features_get_equal_weights():
    values = np.array([[1.0, 2, 3], [1, 2, 3], [5, 5, 5], [2, 4, 6]])
    model = linear.least_squares(
        Moments.of(["a", "b", "c", "target"], values), ["a", "b", "c"]
    )
    assert [*model.weights, model.intercept] == pytest.approx([1, 1, 0, 0])


def test_ridge_search_saves_best_model(spark, folder, tmp_path):
    expected = []
    for dataset, (rows, x) in brute_force.build_design_matrices(folder).items():
        if (rows.split_name == "validation").any():
            errors = [
                compute_ridge_residuals(rows, x, alpha) for alpha in linear.ALPHAS
            ]
            scores = pd.DataFrame(
                error.groupby(rows.split_name).apply(rmse) for error in errors
            )
            is_best = np.arange(len(scores)) == scores.validation.argmin()
            trials = zip(
                linear.ALPHAS, scores.train, scores.validation, is_best, strict=True
            )
            expected += [(dataset, *trial) for trial in trials]
    actual = training.ridge_alpha_search(spark, folder, str(tmp_path))
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns), 1e-7)

    model = CycleModel.from_dict(load_state(spark, f"{tmp_path}/model"))
    validation_df = split_cycles(read_train_cycles(spark, folder)).where(
        "split_name = 'validation'"
    )
    scored = model.predict(validation_df).toPandas()
    actual_rmse = (scored.predicted - scored.target).groupby(scored.dataset).apply(rmse)
    reported_rmse = dict(
        to_sorted_tuples(actual.where("chosen"), "dataset", "validation_rmse")
    )
    assert actual_rmse.to_dict() == pytest.approx(reported_rmse)


def test_lasso_satisfies_kkt_conditions(spark, folder):
    searches = linear.search_alpha(
        Design.of_readings(read_train_cycles(spark, folder)), linear.lasso
    )
    report = (
        training.lasso_alpha_search(spark, folder)
        .toPandas()
        .set_index(["dataset", "alpha"])
    )
    assert len(report) == 4 * len(searches) > 0
    designs = brute_force.build_design_matrices(folder)
    for dataset, trials in searches.items():
        rows, x = designs[dataset]
        is_train = (rows.split_name == "train").to_numpy()
        for alpha, model, _, _ in trials:
            weights = np.array(model.weights)
            errors = x @ weights + model.intercept - rows.target.to_numpy()
            neg_gradient = -x[is_train].T @ errors[is_train] / is_train.sum()
            assert errors[is_train].mean() == pytest.approx(0, abs=1e-8)
            assert (np.abs(neg_gradient) <= alpha + 1e-6).all()
            assert neg_gradient[weights != 0] == pytest.approx(
                alpha * np.sign(weights[weights != 0])
            )

            reported = report.loc[dataset, alpha]
            objective = rmse(errors[is_train]) ** 2 / 2 + alpha * np.abs(weights).sum()
            validation_rmse = rmse(errors[rows.split_name == "validation"])
            assert reported.objective == pytest.approx(objective)
            assert reported.validation_rmse == pytest.approx(validation_rmse)
            assert (reported.n_features, reported.n_selected) == (
                x.shape[1],
                (weights != 0).sum(),
            )
            assert reported.chosen == (
                alpha == report.loc[dataset].validation_rmse.idxmin()
            )


def test_reported_weights_reproduce_holdout_metrics(spark, folder):
    weights = training.linear_model_weights(spark, folder).toPandas()
    metrics = training.holdout_metrics(spark, folder).toPandas()
    assert set(weights.model_name) == {"linear_regression", "ridge", "lasso"}
    designs = brute_force.build_design_matrices(folder)
    for (dataset, name), model in weights.groupby(["dataset", "model_name"]):
        rows, x = designs[dataset]
        model = model.set_index("feature").loc[brute_force.complete_columns(rows)]
        errors = x @ model.weight + model.intercept.iloc[0] - rows.target
        errors = errors[rows.split_name == "test"]
        reported = metrics.set_index(["dataset", "model_name"]).loc[dataset, name]
        expected = len(errors), errors.abs().mean(), rmse(errors)
        assert (reported.n_rows, reported.mae, reported.rmse) == pytest.approx(expected)


def test_streaming_predictions_match_reference(spark, folder):
    upserted = run_sql(load_analysis_sql("stream_cycle_upsert"), folder).to_pandas()
    expected = upserted[[*CYCLE_KEY, "message_id"]].assign(predicted=np.nan)
    for dataset, (rows, x) in brute_force.build_design_matrices(folder).items():
        weights, intercept = brute_force.fit_ridge(x, rows.target, 1.0)
        features = upserted.loc[
            upserted.dataset == dataset, brute_force.complete_columns(rows)
        ]
        features = features[np.isfinite(features).all(axis=1)]
        expected.loc[features.index, "predicted"] = (
            brute_force.scaled(features, rows) @ weights + intercept
        )
    assert_same_rows(streams.stream_rul_scoring(spark, folder), expected, 1e-6)
