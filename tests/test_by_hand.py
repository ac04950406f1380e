"""Test reports on small tables against hand-computed values."""

from math import inf, nan

import pyarrow.parquet as pq
import pytest

from fleetlife.models import survival
from fleetlife.operators import evaluation, quality
from fleetlife.queries import intake, sensors
from fleetlife.runtime import to_arrow_table, create_local_df
from fleetlife.schema import READING_COLS
from fleetlife.sources.store import VersionedTable
from fleetlife.sources.tables import CYCLE_KEY_SCHEMA, CYCLES_SCHEMA
from tests.comparing import to_sorted_tuples

SERIES = {
    # The quartiles are 2 and 4, so 7 lies exactly on the upper IQR fence.
    "sensor_1": [1, 2, 3, 4, 7],
    "sensor_2": [2, 4, None, 8, 100],
    "sensor_3": [10, 8, 6, nan, inf],
    "sensor_4": [5] * 5,
}


@pytest.fixture(scope="module")
def five_cycles(spark, tmp_path_factory) -> str:
    """Write one engine's `SERIES` readings, duplicating the last row, and return the directory."""
    data_dir = tmp_path_factory.mktemp("by-hand")
    rows = [
        ("a", 1, i + 1, *(SERIES.get(c, [None] * 5)[i] for c in READING_COLS))
        for i in range(5)
    ]
    pq.write_table(
        to_arrow_table([*rows, rows[4]], CYCLES_SCHEMA),
        data_dir / "train_cycles.parquet",
    )
    return str(data_dir)


def collect_by_sensor(df) -> dict[str, tuple]:
    return {row.sensor: row[2:] for row in df.collect()}


def make_predictions_df(spark, *rows):
    schema = "split_name string, engine_id long, time_cycles long, actual long, predicted double"
    return create_local_df(spark, rows, schema).selectExpr(
        "*", "'a' AS dataset", "'m' AS model_name"
    )


def test_moments_quartiles_and_skew(spark, five_cycles):
    stats = collect_by_sensor(sensors.describe_sensors(spark, five_cycles))
    assert stats["sensor_1"] == pytest.approx(
        (5, 3.4, 5.3**0.5, 1, 2, 3, 4, 7, 12.6 / 5.3**1.5)
    )
    assert stats["sensor_2"][3:8] == (2, 3.5, 6, 31, 100)
    assert stats["sensor_4"] == (5, 5, 0, 5, 5, 5, 5, 5, 0)


def test_value_on_iqr_fence_is_not_an_outlier(spark, five_cycles):
    box_stats = collect_by_sensor(sensors.sensor_box_stats(spark, five_cycles))
    assert box_stats["sensor_1"] == (5, 2, 3, 4, 1, 7, 0, 0)
    assert box_stats["sensor_2"] == (4, 3.5, 6, 31, 2, 8, 0, 1)
    outliers = sensors.sensor_outliers(spark, five_cycles).collect()
    assert outliers == [("a", 1, 5, "sensor_2", 100, "high", 72.25)]


def test_histogram_puts_max_in_last_bin_and_constant_in_middle_bin(spark, five_cycles):
    bins = sensors.reading_histograms(spark, five_cycles).collect()
    nonempty_bins = {
        (row.column_name, row.bin_no): row[3:] for row in bins if row.n_rows
    }
    assert len(bins) == 4 * 30
    assert sorted(bin_no for name, bin_no in nonempty_bins if name == "sensor_1") == [
        0,
        5,
        10,
        15,
        29,
    ]
    assert nonempty_bins["sensor_4", 15] == pytest.approx((5, 5 + 1 / 30, 5))


def test_correlations_use_pairwise_complete_rows(spark, five_cycles):
    pairs = sensors.sensor_correlation_matrix(spark, five_cycles).collect()
    correlations = {row[1:3]: row[3:] for row in pairs}
    assert correlations["sensor_1", "sensor_3"] == pytest.approx((3, -1))
    assert correlations["sensor_2", "sensor_1"] == pytest.approx(
        (4, 343 / (21 * 6835) ** 0.5)
    )
    assert correlations["sensor_1", "sensor_4"] == (5, None)


def test_censored_engines_stay_in_risk_set_until_censoring_time(spark):
    lifetimes = [
        (10, True),
        (20, False),
        (20, True),
        (30, True),
        (40, False),
        (5, False),
    ]
    schema = "dataset string, engine_id long, age long, has_failed boolean"
    ages_df = create_local_df(
        spark, [("a", n, *lifetime) for n, lifetime in enumerate(lifetimes)], schema
    )
    curve = to_sorted_tuples(
        survival.kaplan_meier(ages_df), "age", "n_at_risk", "survival"
    )
    assert [at_risk for _, at_risk, _ in curve] == [6, 5, 4, 2, 1]
    assert [survival_prob for *_, survival_prob in curve] == pytest.approx(
        [1, 0.8, 0.6, 0.3, 0.3]
    )
    failure_probs = dict(
        to_sorted_tuples(survival.failure_chances(ages_df, [15]), "age", "p_failure")
    )
    assert failure_probs == pytest.approx({5: 0.4, 20: 0.5, 40: 0})


def test_overfitting_detection_and_empty_horizons(spark):
    train = ("train", 1, 1, 10, 10), ("train", 1, 2, 0, 0)
    validation = ("validation", 2, 1, 50, 53), ("validation", 2, 2, 40, 39)
    metrics_df = evaluation.metrics(make_predictions_df(spark, *train, *validation))
    (report,) = evaluation.detect_overfitting(metrics_df).collect()
    assert report[2:] == pytest.approx((1, 0.8, 0.2, True))
    errors_df = evaluation.horizon_errors(
        make_predictions_df(spark, *validation, ("validation", 2, 3, 0, 9))
    )
    actual = to_sorted_tuples(errors_df, "n_rows", "mean_abs_error", "std_abs_error")
    assert actual == [(0, None, None), (0, None, None), pytest.approx((2, 2, 2**0.5))]


def test_alert_outcomes_use_first_alert(spark):
    early = ("test", 1, 1, 30, 9), ("test", 1, 2, 20, 15), ("test", 1, 3, 5, 2)
    missed = ("test", 2, 1, 10, 11)
    healthy = ("test", 3, 1, 90, 80)
    alerts_df = evaluation.alert_outcomes(
        make_predictions_df(spark, *early, missed, healthy), [10]
    )
    assert alerts_df.first()[3:] == (10, 3, 1, 1, 30, 30)


def test_permanently_stuck_sensor_does_not_mask_transient_fault(spark):
    def make_reading(engine_id: int, cycle: int) -> float:
        return 0 if engine_id == 0 or engine_id == 1 and 5 <= cycle < 17 else cycle

    rows = [
        ("a", e, cycle, make_reading(e, cycle), 1)
        for e in range(5)
        for cycle in range(1, 41)
    ]
    cycles = create_local_df(
        spark, rows, f"{CYCLE_KEY_SCHEMA}, sensor_1 double, sensor_2 double"
    )
    actual = {
        row[1:3]: row[3:] for row in quality.detect_stuck_sensors(cycles).collect()
    }
    assert actual == {
        (0, "sensor_1"): (31, 10, 40, 0.17, False),
        (1, "sensor_1"): (3, 14, 16, 0.17, False),
        **{
            (engine_id, "sensor_2"): (31, 10, 40, 0.775, True) for engine_id in range(5)
        },
    }


def test_preview_stores_column_names_and_types(spark, five_cycles, tmp_path):
    intake.preview_rows(spark, five_cycles, str(tmp_path))
    key_types = {"dataset": "string", "engine_id": "bigint", "time_cycles": "bigint"}
    columns_df = VersionedTable(spark, f"{tmp_path}/columns").read()
    assert dict(columns_df.collect()) == key_types | dict.fromkeys(
        READING_COLS, "double"
    )
