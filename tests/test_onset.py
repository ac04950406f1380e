"""Test that drift onsets match a brute-force least-squares fit at every candidate cycle."""

import numpy as np
import pytest

from fleetlife.operators.onset import detect_drift_onsets
from fleetlife.queries.sensors import degradation_onset
from fleetlife.schema import SENSOR_COLS
from tests import brute_force


def fit_onset_candidates(cycles: np.ndarray, readings: np.ndarray) -> np.ndarray:
    """Return the intercept, slope and R2 of a hinge fit at each cycle except the last."""
    hinges = np.maximum(cycles - cycles[:-1, None], 0)
    centred = hinges - hinges.mean(axis=1, keepdims=True)
    slopes = centred @ (readings - readings.mean()) / np.square(centred).sum(axis=1)
    intercepts = readings.mean() - slopes * hinges.mean(axis=1)
    mse = np.square(intercepts[:, None] + slopes[:, None] * hinges - readings).mean(
        axis=1
    )
    return np.column_stack([intercepts, slopes, 1 - mse / readings.var()])


def test_onsets_match_brute_force(spark, folder):
    onsets_by_key = {row[:3]: row for row in degradation_onset(spark, folder).collect()}
    for engine_key, rows in brute_force.load_cycles(folder).groupby(
        ["dataset", "engine_id"]
    ):
        for sensor in SENSOR_COLS:
            is_valid = np.isfinite(rows[sensor].to_numpy())
            cycles = rows.time_cycles.to_numpy()[is_valid]
            readings = rows[sensor].to_numpy()[is_valid]
            if len(readings) >= 3 and np.ptp(readings):
                row, expected = onsets_by_key.pop(
                    (*engine_key, sensor)
                ), fit_onset_candidates(cycles, readings)
                assert row.n_readings == len(readings)
                assert row.rul_at_onset == rows.time_cycles.max() - row.onset_cycle
                assert row.explained == pytest.approx(expected[:, 2].max(), abs=1e-7)
                (fit,) = expected[cycles[:-1] == row.onset_cycle]
                assert row[-3:] == pytest.approx(fit, abs=1e-7)
    assert not onsets_by_key


def test_detects_late_onset_in_long_history(spark):
    cycles = spark.range(200_000).selectExpr(
        "'a' AS dataset",
        "1L AS engine_id",
        "id AS time_cycles",
        "9000 + 0.5D * greatest(id - 199990, 0) AS sensor_1",
    )
    assert detect_drift_onsets(cycles).first()[3:] == pytest.approx(
        (200_000, 199_990, 9, 9000, 0.5, 1)
    )
