"""Test that sensor drifts match a pandas reference and that their clustering is near-optimal."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from fleetlife.models import fault_modes
from fleetlife.models.clustering import fit_weighted_kmeans
from fleetlife.queries import lives
from fleetlife.runtime import create_local_df
from fleetlife.schema import ENGINE_KEY, SENSOR_COLS
from fleetlife.sources.store import VersionedTable
from tests import brute_force
from tests.comparing import assert_same_rows, to_sorted_tuples


def compute_expected_drifts(data_dir: str) -> pd.DataFrame:
    rows = brute_force.load_cycles(data_dir).replace([np.inf, -np.inf], np.nan)
    rows = rows.dropna(subset="operational_setting_1")
    by_regime = rows.groupby(
        [rows.dataset, np.floor(rows.operational_setting_1 + 0.5)]
    )[SENSOR_COLS]
    std = by_regime.transform("std").where(by_regime.transform("nunique") > 1, np.inf)
    rows[SENSOR_COLS] = (rows[SENSOR_COLS] - by_regime.transform("mean")) / std
    windows = rows.groupby(ENGINE_KEY).head(20), rows.groupby(ENGINE_KEY).tail(20)
    start_means, end_means = (
        window.groupby(ENGINE_KEY)[SENSOR_COLS].mean() for window in windows
    )
    return (
        (end_means - start_means)
        .fillna(0)
        .apply(list, axis=1)
        .reset_index(name="drift")
    )


def brute_force_min_inertia(points: np.ndarray, k: int) -> float:
    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            points[labels == j].var(axis=0).sum() * (labels == j).sum()
            for j in set(labels)
        )

    return min(
        compute_inertia(np.array([0, *rest]))
        for rest in product(range(k), repeat=len(points) - 1)
    )


def test_clusters_engines_by_drift(spark, folder, tmp_path):
    clustered_df = lives.fault_mode_groups(spark, folder, str(tmp_path))
    assert_same_rows(
        clustered_df.select(*ENGINE_KEY, "drift"), compute_expected_drifts(folder), 1e-7
    )
    mode_counts = (
        pd.read_parquet(f"{folder}/dataset_catalog.parquet")
        .set_index("dataset")
        .fault_modes
    )
    profiles = VersionedTable(spark, f"{tmp_path}/modes").read().toPandas()
    profiles = profiles.set_index(["dataset", "mode_no", "sensor"]).sort_index()
    for dataset, engines in (
        clustered_df.toPandas().sort_values("engine_id").groupby("dataset")
    ):
        k = mode_counts.dropna().get(dataset, engines.mode_no.max())
        assert list(engines.mode_no.unique()) == list(range(1, int(k) + 1))
        for mode, cluster in engines.groupby("mode_no"):
            points = np.stack(cluster.drift)
            profile = profiles.loc[dataset, mode].loc[SENSOR_COLS]
            assert list(profile.mean_drift) == pytest.approx(points.mean(axis=0))
            assert set(profile.n_engines) == {len(cluster)}
            distances = np.linalg.norm(points - points.mean(axis=0), axis=1)
            assert list(cluster.distance) == pytest.approx(distances)


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("k", [2, 3])
def test_kmeans_finds_global_optimum_for_small_fleets(seed, k):
    points = np.random.default_rng(seed).standard_t(3, size=(8, 21))
    assert fit_weighted_kmeans(points, np.ones(8), k)[0] == pytest.approx(
        brute_force_min_inertia(points, k)
    )


def test_recovers_synthetic_modes_when_fleet_exceeds_sample_size(spark):
    noise = np.random.default_rng(0).normal(size=(3000, 2))
    rows = [
        ("many", i, [x + 30 * (i % 3), y]) for i, (x, y) in enumerate(noise.tolist())
    ]
    rows += [("twins", i, [float(i % 2), 0.0]) for i in range(6)]
    drifts = create_local_df(
        spark, rows, "dataset string, engine_id bigint, drift array<double>"
    )
    clustered_df = fault_modes.assign_fault_modes(drifts, {"many": 0, "twins": 5})
    expected = [(name, i, 1 + i % (3 if name == "many" else 2)) for name, i, _ in rows]
    assert to_sorted_tuples(clustered_df, *ENGINE_KEY, "mode_no") == expected
