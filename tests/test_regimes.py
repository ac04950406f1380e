"""Test operating regime detection and regime-adjusted wear statistics."""

import numpy as np
import pandas as pd
import pytest

from fleetlife.models import regimes
from fleetlife.operators.labels import label_failed
from fleetlife.queries import sensors
from fleetlife.runtime import create_local_df
from fleetlife.schema import SENSOR_COLS, SETTING_COLS
from fleetlife.sources.tables import CYCLE_KEY_SCHEMA, read_train_cycles
from tests import brute_force
from tests.comparing import assert_same_rows, to_sorted_tuples


def test_recovers_synthetic_regimes_and_wear(spark):
    rows = [
        ("a", 1, cycle, 20.0 * (cycle % 3) + cycle / 1000, 5000.0 * (cycle % 3) + cycle)
        for cycle in range(1, 61)
    ]
    rows += [("a", 1, 61, float("nan"), 0.0), rows[0]]
    cycles = create_local_df(
        spark, rows, f"{CYCLE_KEY_SCHEMA}, setting_1 double, sensor_1 double"
    )
    labelled_df = label_failed(regimes.with_regimes(cycles, {"a": 3}))
    expected = [(cycle, cycle % 3 + 1) for cycle in range(1, 61)] + [(61, None)]
    assert to_sorted_tuples(labelled_df, "time_cycles", "regime_no") == expected
    (wear,) = regimes.wear_within_regimes(labelled_df).collect()
    assert wear[2:] == pytest.approx((60, 1, -1), abs=1e-4)


def test_infers_regime_count_without_catalog(spark, fleets):
    cycles = read_train_cycles(spark, fleets).where("dataset IN ('FL01', 'FL02')")
    regime_counts = (
        regimes.with_regimes(cycles, {"FL02": None}).groupBy("dataset").max("regime_no")
    )
    assert dict(regime_counts.collect()) == {"FL01": 1, "FL02": 6}


@pytest.mark.parametrize("count", [12, 23])
def test_detects_many_well_separated_regimes(spark, count):
    noise = np.random.default_rng(0).normal(0, 0.01, (30 * count, 2))
    points = enumerate(
        (np.array(divmod(n % count, 5)) + x).tolist() for n, x in enumerate(noise)
    )
    schema = f"{CYCLE_KEY_SCHEMA}, setting_1 double, setting_2 double"
    cycles = create_local_df(
        spark, [("a", 1, n, *point) for n, point in points], schema
    )
    sizes = regimes.with_regimes(cycles, {}).groupBy("regime_no").count()
    assert to_sorted_tuples(sizes, "regime_no", "count") == [
        (n + 1, 30) for n in range(count)
    ]


def test_settings_are_weighted_by_distinct_cycle_count(spark):
    rows = [("a", 1, cycle, float(cycle % 2)) for cycle in range(4000)] + [
        ("a", 2, 1, 3.0)
    ] * 9000
    cycles = create_local_df(spark, rows, f"{CYCLE_KEY_SCHEMA}, setting_1 double")
    assignments = (
        regimes.with_regimes(cycles, {"a": 2})
        .select("setting_1", "regime_no")
        .distinct()
    )
    assert dict(assignments.collect()) == {0: 1, 1: 2, 3: 2}


def test_regime_reports_match_reference(spark, folder, fleets):
    detected_regimes = sensors.operating_regimes(spark, folder).toPandas()
    if folder == fleets:
        catalog = pd.read_parquet(f"{folder}/dataset_catalog.parquet").set_index(
            "dataset"
        )
        counts = detected_regimes.dataset.value_counts()
        assert (counts == catalog.operating_conditions[counts.index]).all()

    expected = []
    cycles = brute_force.load_cycles(folder).replace([np.inf, -np.inf], np.nan)
    for dataset, rows in cycles.dropna(subset=SETTING_COLS).groupby("dataset"):
        centroids = detected_regimes[detected_regimes.dataset == dataset]
        points = rows[SETTING_COLS].to_numpy()[:, None]
        nearest = (
            np.square(points - centroids[SETTING_COLS].to_numpy())
            .sum(axis=2)
            .argmin(axis=1)
        )
        assert list(np.bincount(nearest)) == list(centroids.n_rows)
        for sensor in SENSOR_COLS:
            pairs = rows[[sensor, "rul"]].assign(regime=nearest).dropna()
            if len(pairs):
                expected.append(
                    (dataset, sensor, len(pairs), *compute_share_and_correlation(pairs))
                )
    actual = sensors.regime_adjusted_wear(spark, folder)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns), 1e-7)


def compute_share_and_correlation(pairs: pd.DataFrame) -> tuple[float, float]:
    by_regime = pairs.groupby("regime")
    residuals = pairs.drop(columns="regime") - by_regime.transform("mean")
    sensor = pairs.columns[0]
    variance_share = (
        1 - residuals[sensor].var() / pairs[sensor].var()
        if pairs[sensor].nunique() > 1
        else np.nan
    )
    return variance_share, (
        residuals[sensor].corr(residuals.rul)
        if by_regime.nunique().max().min() > 1
        else np.nan
    )
