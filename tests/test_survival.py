"""Tests that Weibull and Cox fits match reference solutions of their likelihood equations by bisection."""

import numpy as np
import pandas as pd
import pytest

from fleetlife.models import cox
from fleetlife.queries import lives
from fleetlife.runtime import create_local_df
from fleetlife.schema import SENSOR_COLS
from fleetlife.sources.store import VersionedTable
from tests import brute_force
from tests.comparing import assert_same_rows, to_sorted_tuples


def load_engine_summary(data_dir: str) -> pd.DataFrame:
    """Return one row per engine with its age and the first valid reading of each column."""
    cycles = pd.concat(
        brute_force.load_cycles(data_dir, table).assign(
            has_failed=table == "train_cycles"
        )
        for table in ("train_cycles", "test_cycles")
    )
    cleaned = cycles.replace([np.inf, -np.inf], np.nan).assign(
        age=cycles.time_cycles + cycles.rul
    )
    return cleaned.groupby(
        ["dataset", "has_failed", "engine_id"], as_index=False
    ).first()


def fit_reference_weibull(age: np.ndarray, has_failed: np.ndarray) -> tuple:
    if len(set(age[has_failed])) < 2:
        return (np.nan,) * 4
    log_ages = np.log(age / age.max())

    def score(shape: float) -> float:
        return (
            1 / shape
            + log_ages[has_failed].mean()
            - np.average(log_ages, weights=np.exp(shape * log_ages))
        )

    shape = brute_force.find_root(score, 0, 99)
    scale = ((age**shape).sum() / has_failed.sum()) ** (1 / shape)
    log_hazard = np.log(shape / scale) + (shape - 1) * np.log(age[has_failed] / scale)
    log_likelihood = log_hazard.sum() - ((age / scale) ** shape).sum()
    return shape, scale, log_likelihood, scale * np.log(2) ** (1 / shape)


def fit_reference_cox_beta(
    x: np.ndarray, age: np.ndarray, has_failed: np.ndarray
) -> float:
    if len(set(x)) < 2:
        return np.nan
    at_risk = age >= age[has_failed, None]
    x_diff = np.where(at_risk, (x - x[has_failed, None]) / x.std(ddof=1), 0)
    if not ((x_diff > 0).any() and (x_diff < 0).any()):
        return np.nan

    def score(beta: float) -> float:
        risk = at_risk * np.exp(
            beta * x_diff - (beta * x_diff).max(axis=1, keepdims=True)
        )
        return -((risk * x_diff).sum(axis=1) / risk.sum(axis=1)).sum()

    return brute_force.find_root(score, -1e6, 1e6)


def test_weibull_fit_matches_reference(spark, folder):
    actual = lives.weibull_lifetime_fit(spark, folder)
    expected = [
        (dataset, fleet.has_failed.sum(), (~fleet.has_failed).sum())
        + fit_reference_weibull(fleet.age.to_numpy(float), fleet.has_failed.to_numpy())
        for dataset, fleet in load_engine_summary(folder)
        .query("age >= 1")
        .groupby("dataset")
    ]
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns), 1e-7)


def test_cox_fit_matches_reference(spark, folder):
    expected = []
    for dataset, fleet in load_engine_summary(folder).groupby("dataset"):
        for sensor in SENSOR_COLS:
            non_null = fleet.dropna(subset=sensor)
            beta = fit_reference_cox_beta(
                *(non_null[name].to_numpy() for name in (sensor, "age", "has_failed"))
            )
            expected.append((dataset, sensor, len(non_null), beta, np.exp(beta)))
    actual = lives.cox_sensor_hazards(spark, folder)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns), 1e-7)


def test_cox_fit_is_stable_when_risks_overflow_a_double(spark):
    x = np.array([-1e4, 1.0, 3.0, 2.0, 5.0, 4.0])
    age = np.arange(1, 7)
    rows = [
        ("a", "sensor_1", int(t), True, value) for t, value in zip(age, x, strict=True)
    ]
    schema = "dataset string, sensor string, age bigint, has_failed boolean, x double"
    [(beta,)] = to_sorted_tuples(
        cox.fit_sensor_hazards(create_local_df(spark, rows, schema)), "beta"
    )
    assert beta == pytest.approx(fit_reference_cox_beta(x, age, np.full(6, True)))
    assert beta < -1000


def test_survival_curves_use_optimal_multivariate_cox_weights(spark, folder, tmp_path):
    actual = lives.cox_engine_survival(spark, folder, str(tmp_path))
    weights, baselines = (
        VersionedTable(spark, f"{tmp_path}/{name}").read().toPandas()
        for name in ("weights", "baseline")
    )
    expected = []
    for dataset, dataset_weights in weights.groupby("dataset"):
        engines = load_engine_summary(folder).query("dataset == @dataset")
        x = engines[SENSOR_COLS].astype(float)
        beta = dataset_weights.set_index("sensor").weight[SENSOR_COLS].to_numpy()
        z = ((x - x.mean()) / x.std().where(x.nunique() > 1)).fillna(0).to_numpy()
        ages = engines.age.to_numpy()
        failed = engines.has_failed.to_numpy()
        risks = np.exp(z @ beta)
        risk_matrix = (ages >= ages[failed, None]) * risks
        hazard_increments = 1 / risk_matrix.sum(axis=1)
        assert z[failed].sum(
            axis=0
        ) - hazard_increments @ risk_matrix @ z == pytest.approx(beta, abs=1e-7)

        final_survival = baselines.survival[baselines.dataset == dataset].min()
        assert final_survival == pytest.approx(np.exp(-hazard_increments.sum()))
        for engine_id, age, risk in zip(
            engines.engine_id[~failed], ages[~failed], risks[~failed]
        ):
            for horizon in range(10, 151, 10):
                cumulative_hazard = hazard_increments[
                    (age < ages[failed]) & (ages[failed] <= age + horizon)
                ].sum()
                expected.append(
                    (
                        dataset,
                        engine_id,
                        horizon,
                        age,
                        risk,
                        np.exp(-risk * cumulative_hazard),
                    )
                )
    assert set(weights.dataset) == set(brute_force.load_cycles(folder).dataset)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))
