"""Test that models beat the training-mean baseline on held-out engines and handle edge cases."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr
from fleetlife.models.health import HealthModel
from fleetlife.models.recurrent import SequenceModel
from fleetlife.queries import training
from fleetlife.queries.definitions import load_analysis_sql
from fleetlife.runtime import SEGMENT_CYCLES, create_local_df
from fleetlife.schema import CYCLE_KEY
from fleetlife.sources.store import VersionedTable
from fleetlife.sources.tables import CYCLE_KEY_SCHEMA
from tests import brute_force
from tests.brute_force import rmse
from tests.comparing import assert_same_rows, to_sorted_tuples, run_sql
from tests.settings import override_spark_conf


def stored(spark, path) -> pd.DataFrame:
    return VersionedTable(spark, str(path)).read().toPandas()


def load_expected_rows(data_dir: str, *splits: str) -> pd.DataFrame:
    """Return the cycles in the given splits, excluding datasets with no training engines."""
    fleets = [rows for rows, _ in brute_force.build_design_matrices(data_dir).values()]
    rows = pd.concat(fleet for fleet in fleets if (fleet.split_name == "train").any())
    return rows.loc[rows.split_name.isin(splits), [*CYCLE_KEY, "split_name", "target"]]


def assert_valid_predictions(predictions, data_dir: str, shows_wear: bool) -> None:
    assert_same_rows(
        predictions.drop("predicted"),
        load_expected_rows(data_dir, "train", "validation"),
    )
    for _, rows in predictions.toPandas().groupby("dataset"):
        assert np.isfinite(rows.predicted).all()
        train = rows[rows.split_name == "train"]
        validation = rows[rows.split_name == "validation"]
        if shows_wear:
            baseline_rmse = rmse(train.target.mean() - validation.target)
            assert rmse(validation.predicted - validation.target) < 0.7 * baseline_rmse


def test_sequence_model(spark, folder, fleets):
    assert_valid_predictions(
        training.sequence_model_rul(spark, folder), folder, shows_wear=folder == fleets
    )


def test_sequence_model_uses_full_history(spark):
    rows = [("a", 1, cycle, cycle / 100 + np.sin(cycle)) for cycle in range(1, 151)]
    cycles = create_local_df(spark, rows, f"{CYCLE_KEY_SCHEMA}, sensor_1 double")
    model = SequenceModel.fit(cycles)

    def predict(df) -> np.ndarray:
        return np.array(
            to_sorted_tuples(model.predict(df), "time_cycles", "predicted")
        )[:, 1]

    baseline = predict(cycles)
    perturbed = predict(
        cycles.withColumn("sensor_1", expr("if(time_cycles = 5, 9, sensor_1)"))
    )
    assert (
        perturbed[:4] == pytest.approx(baseline[:4])
        and abs(perturbed[80] - baseline[80]) > 0.01
    )
    with override_spark_conf(spark, {SEGMENT_CYCLES.setting: 16}):
        assert predict(cycles) == pytest.approx(baseline, abs=1e-6)


def test_health_index_fits_rows_with_nulls_and_ignores_duplicates(spark):
    # No row has both sensors, and sensor_2 is non-null in only 10% of the rows.
    rows = [
        ("a", engine_id, cycle, *((wear, None) if cycle % 10 else (None, 50 - wear)))
        for engine_id in range(4)
        for cycle in range(1, 61)
        for wear in [cycle + 3 * np.sin(cycle * (engine_id + 1))]
    ]
    schema = f"{CYCLE_KEY_SCHEMA}, sensor_1 double, sensor_2 double"
    model, model_with_duplicates = (
        HealthModel.fit(create_local_df(spark, data, schema))
        for data in (rows, rows + rows[:9] * 50)
    )
    predicted_rul = 125 * model.indices["a"].evaluate(
        np.array([[20, np.nan], [np.nan, 30]])
    )
    assert predicted_rul == pytest.approx([40, 40], abs=5)
    cycles = create_local_df(spark, rows[:100], schema)
    assert_same_rows(
        model_with_duplicates.estimate(cycles), model.estimate(cycles), 1e-6
    )


def test_prediction_interval_coverage_and_width(spark, folder, fleets):
    intervals = training.ensemble_prediction_intervals(spark, folder)
    expected = load_expected_rows(folder, "validation").drop(columns="split_name")
    assert_same_rows(intervals.select(*expected.columns), expected)
    target_std = load_expected_rows(folder, "train").groupby("dataset").target.std()
    for dataset, rows in intervals.toPandas().groupby("dataset"):
        assert rows.predicted.between(rows.lower_bound, rows.upper_bound).all()
        if folder == fleets:
            assert rows.target.between(rows.lower_bound, rows.upper_bound).mean() > 0.75
            assert (rows.upper_bound - rows.lower_bound).mean() < 2 * target_std[
                dataset
            ]


def test_scores_test_engines_against_ground_truth(spark, folder, fleets, tmp_path):
    predictions = training.score_test_engines(spark, folder, str(tmp_path))
    engines_sql = f"""
        SELECT dataset, engine_id, last_cycle, truth_rul FROM ({load_analysis_sql("align_truth")})
        WHERE engine_id IS NOT NULL AND dataset IN (SELECT dataset FROM train_cycles)
    """
    assert_same_rows(
        predictions.select(*predictions.columns[:4]), run_sql(engines_sql, folder)
    )

    reported_rmse = dict(
        to_sorted_tuples(
            VersionedTable(spark, f"{tmp_path}/metrics").read(), "dataset", "rmse"
        )
    )
    cycles = brute_force.load_cycles(folder)
    scored = predictions.toPandas()
    assert scored.predicted.between(0, 125).all()
    for dataset, rows in scored.dropna().groupby("dataset"):
        actual = rows.truth_rul.clip(upper=125)
        assert reported_rmse[dataset] == pytest.approx(rmse(rows.predicted - actual))
        if folder == fleets:
            training_mean = cycles.rul[cycles.dataset == dataset].clip(upper=125).mean()
            assert rmse(rows.residual) < 0.7 * rmse(training_mean - actual)


def test_dashboard_ranks_all_running_engines(spark, folder, fleets, tmp_path):
    ranked_df = training.engine_health_dashboard(spark, folder, str(tmp_path))
    risk_sql = f"""
        SELECT dataset, engine_id, age AS last_cycle, p_failure AS p_failure_50
        FROM ({load_analysis_sql("failure_probabilities")})
        WHERE horizon_cycles = 50 AND dataset IN (SELECT dataset FROM train_cycles)
    """
    assert_same_rows(
        ranked_df.select(*ranked_df.columns[:3], "p_failure_50"),
        run_sql(risk_sql, folder),
    )
    engines = ranked_df.toPandas().sort_values(["predicted", "engine_id"])
    assert (engines.priority_no == engines.groupby("dataset").cumcount() + 1).all()

    cycles = stored(spark, tmp_path / "cycles")
    test_cycles = brute_force.load_cycles(folder, "test_cycles")
    assert len(cycles) == test_cycles.dataset.isin(engines.dataset).sum()
    assert cycles.predicted.between(cycles.lower_bound, cycles.upper_bound).all()
    for name in ("sensors", "importance", "survival"):
        assert not stored(spark, tmp_path / name).empty
    if folder == fleets:
        target_std = brute_force.load_cycles(folder).rul.clip(upper=125).std()
        accuracy = stored(spark, tmp_path / "accuracy")
        assert (
            accuracy.rmse.max() < 0.7 * target_std
            and accuracy.mean_width.max() < 2 * target_std
        )
        assert np.average(accuracy.coverage, weights=accuracy.n_rows) > 0.75
