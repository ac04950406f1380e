"""Tests that cross-validation and explanations match a reference pipeline fitted directly on the rows."""

import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException

from fleetlife.operators import history
from fleetlife.operators.labels import label_failed, with_clipped_rul
from fleetlife.plans.cross_validation import cross_validate
from fleetlife.queries import training
from fleetlife.runtime import create_local_df, get_shared_dir
from fleetlife.schema import CYCLE_KEY, READING_COLS, SENSOR_COLS
from fleetlife.sources import files
from fleetlife.sources.store import VersionedTable
from fleetlife.sources.tables import CYCLE_KEY_SCHEMA
from tests import brute_force
from tests.comparing import assert_same_rows, to_sorted_tuples


def refit_reference_model(train: pd.DataFrame, holdout: pd.DataFrame):
    """Return the clean columns, the mean target, and feature contributions for each valid holdout row."""
    clean_cols = brute_force.get_clean_columns(train)
    target = train.rul.clip(upper=125).to_numpy()
    candidates = brute_force.candidates(train, clean_cols)
    redundancy = brute_force.compute_redundancy(candidates)
    features = list(redundancy.feature[~redundancy.dropped])
    valid_holdout = holdout[np.isfinite(holdout[clean_cols]).all(axis=1)]
    contributions = pd.DataFrame(0.0, valid_holdout.index, features)
    if features and len(valid_holdout):
        x_train = brute_force.scaled(candidates[features], candidates)
        x_holdout = brute_force.scaled(
            brute_force.candidates(valid_holdout, clean_cols)[features], candidates
        )
        contributions[:] = (x_holdout - x_train.mean(axis=0)) * brute_force.fit_ridge(
            x_train, target, 1
        )[0]
    return clean_cols, target.mean(), contributions


def compute_out_of_fold_predictions(
    cycles: pd.DataFrame,
) -> tuple[pd.DataFrame, list[tuple]]:
    predictions, fold_states = [], []
    for dataset, group in cycles.groupby("dataset"):
        engine_ids = sorted(
            set(group.engine_id), key=lambda e: hashlib.md5(b"42:%d" % e).hexdigest()
        )
        folds = group.engine_id.map(
            {engine_id: 1 + i % 5 for i, engine_id in enumerate(engine_ids)}
        )
        for fold, holdout in group.groupby(folds) if len(engine_ids) > 1 else []:
            clean_cols, baseline, contributions = refit_reference_model(
                group[folds != fold], holdout
            )
            labels = holdout[CYCLE_KEY].assign(
                fold_no=fold, target=holdout.rul.clip(upper=125)
            )
            estimates = baseline + contributions.sum(axis=1)
            predictions.append(
                labels.assign(n_features=contributions.shape[1], predicted=estimates)
            )
            fold_states.append((dataset, fold, clean_cols, list(contributions)))
    return pd.concat(predictions), fold_states


def test_each_fold_excludes_holdout_engines_from_training(spark, awkward, tmp_path):
    expected, fold_states = compute_out_of_fold_predictions(
        brute_force.load_cycles(awkward)
    )
    actual = training.cross_validate_by_engine(spark, awkward, str(tmp_path))
    assert_same_rows(actual, expected, 1e-5)
    assert (
        sorted(VersionedTable(spark, f"{tmp_path}/folds").read().collect())
        == fold_states
    )
    for row in VersionedTable(spark, f"{tmp_path}/metrics").read().collect():
        subset = expected[expected.dataset == row.dataset].dropna()
        subset = (
            subset if row.fold_no is None else subset[subset.fold_no == row.fold_no]
        )
        assert row.rmse == pytest.approx(
            brute_force.rmse(subset.predicted - subset.target)
        )


def test_histories_are_resegmented_only_if_rows_are_excluded(
    spark, tmp_path, monkeypatch
):
    segmented_datasets = []
    original_segmented = history.segmented

    def spy_segmented(cycles, layout):
        segmented_datasets.append(cycles.first().dataset)
        return original_segmented(cycles, layout)

    monkeypatch.setattr(history, "segmented", spy_segmented)
    # Synthetic data. A sensor with nulls in two folds is dropped by every fold.
    null_keys_by_dataset = {
        "complete": [],
        "one gap": [(1, 3)],
        "two gaps": [(1, 3), (2, 3)],
    }
    rows = [
        (
            dataset,
            engine_id,
            n,
            n + engine_id / 3,
            None if (engine_id, n) in null_keys else n * engine_id % 5 / 2,
        )
        for dataset, null_keys in null_keys_by_dataset.items()
        for engine_id in (1, 2, 3)
        for n in range(1, 8 + engine_id)
    ]
    schema = f"{CYCLE_KEY_SCHEMA}, sensor_1 double, sensor_2 double"
    entries_before = files.entries(spark, get_shared_dir(spark))
    predictions = cross_validate(
        create_local_df(spark, rows * 2, schema), str(tmp_path)
    )["predictions"]
    assert sorted(segmented_datasets) == ["complete", "one gap", "one gap", "two gaps"]
    assert to_sorted_tuples(predictions.read(), *CYCLE_KEY) == [row[:3] for row in rows]
    assert to_sorted_tuples(
        predictions.read().where("predicted IS NULL"), *CYCLE_KEY
    ) == [("one gap", 1, 3)]
    assert files.entries(spark, get_shared_dir(spark)) == entries_before


def test_empty_input_yields_empty_tables_and_null_key_raises(spark, tmp_path):
    schema = f"{CYCLE_KEY_SCHEMA}, sensor_1 double"
    tables = cross_validate(create_local_df(spark, [], schema), str(tmp_path))
    assert all(table.read().isEmpty() for table in tables.values())
    with pytest.raises(PySparkException, match="null time_cycles"):
        cross_validate(
            create_local_df(spark, [("a", 1, None, 0.5)], schema), str(tmp_path)
        )


def test_contributions_sum_to_prediction(spark, folder, tmp_path):
    expected = []
    test_cycles = brute_force.load_cycles(folder, "test_cycles")
    for dataset, train in brute_force.load_cycles(folder).groupby("dataset"):
        _, baseline, contributions = refit_reference_model(
            train, test_cycles[test_cycles.dataset == dataset]
        )
        for index, row in (
            test_cycles.loc[contributions.index].groupby("engine_id").tail(1).iterrows()
        ):
            row_contributions = contributions.loc[index]
            prediction_fields = (
                row.time_cycles,
                baseline,
                baseline + row_contributions.sum(),
            )
            for name in READING_COLS:
                total = sum(
                    row_contributions[column]
                    for column in contributions
                    if f"{column}_".startswith(f"{name}_")
                )
                expected.append(
                    (dataset, row.engine_id, name, *prediction_fields, total)
                )
    actual = training.explain_engine_estimates(spark, folder, str(tmp_path))
    expected = pd.DataFrame(expected, columns=actual.columns)
    assert_same_rows(actual, expected, 1e-5)

    ranking = (
        VersionedTable(spark, f"{tmp_path}/sensor_ranking")
        .read()
        .orderBy("rank_no")
        .toPandas()
    )
    importance = (
        expected.contribution.abs()
        .groupby([expected.dataset, expected.column_name])
        .mean()
    )
    for dataset, dataset_ranking in ranking.groupby("dataset"):
        sorted_importance = sorted(importance[dataset][SENSOR_COLS], reverse=True)
        assert list(dataset_ranking.mean_abs_contribution) == pytest.approx(
            sorted_importance, abs=1e-5
        )
