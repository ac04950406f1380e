"""Test that history features match a row-by-row reference regardless of segmentation."""

from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from fleetlife.operators import history
from fleetlife.operators.history import Feature
from fleetlife.runtime import SEGMENT_CYCLES, SLICE_ROWS, create_local_df
from tests.brute_force import compute_history_feature
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.settings import override_spark_conf

SCHEMA = "dataset string, engine_id bigint, time_cycles bigint, sensor_a double"
FEATURES = [
    history.READING,
    *history.rolling([1, 3]),
    *history.lag_features([1, 3]),
    *history.trend(3),
    *history.ewma_features([1, 2, 50]),
    Feature("delta", 2),
]
READING_STRATEGY = st.sampled_from([None, nan, inf, -inf]) | st.integers(-999, 999).map(
    lambda x: x / 8
)
ENGINES_STRATEGY = st.lists(
    st.dictionaries(st.integers(-12, 60), READING_STRATEGY, min_size=1), min_size=8
)
LONG_GAP_SERIES = dict(enumerate([7.0, *[None] * 50, 9.0]))
LATE_START_SERIES = dict(enumerate([*[nan] * 50, 9.0, None]))


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    engines=ENGINES_STRATEGY,
    segment_cycles=st.sampled_from([1, 2, 5, 16]),
    slice_rows=st.sampled_from([2, 1, 7, 1000]),
)
@example(
    engines=[LONG_GAP_SERIES, LATE_START_SERIES], segment_cycles=2, slice_rows=1000
)
@example(
    engines=[LONG_GAP_SERIES, LATE_START_SERIES], segment_cycles=5, slice_rows=1000
)
@example(engines=[LONG_GAP_SERIES, LATE_START_SERIES], segment_cycles=1, slice_rows=5)
def test_features_do_not_depend_on_segments(spark, engines, segment_cycles, slice_rows):
    rows, expected = [], []
    for engine_id, readings in enumerate(engines):
        cycles = sorted(readings)
        rows += [("a", engine_id, cycle, x) for cycle, x in readings.items()] * 2
        series = [readings[cycle] for cycle in cycles]
        keys = {
            "dataset": "a",
            "engine_id": engine_id,
            "time_cycles": cycles,
            "sensor": "sensor_a",
        }
        features = {
            f.name: compute_history_feature(series, f.kind, f.size) for f in FEATURES
        }
        expected.append(pd.DataFrame(keys | features))
    conf = {SEGMENT_CYCLES.setting: segment_cycles, SLICE_ROWS.setting: slice_rows}
    with override_spark_conf(spark, conf):
        actual = history.feature_rows(
            create_local_df(spark, rows, SCHEMA), ["sensor_a"], FEATURES
        )
        assert_same_rows(actual, pd.concat(expected))


@pytest.mark.parametrize("slice_rows", [3, SLICE_ROWS.default])
def test_ewma_is_accurate_when_history_exceeds_lookback(spark, slice_rows):
    series = np.random.default_rng(1).normal(9000, 5, 20_000)
    rows = [("a", 1, cycle, x) for cycle, x in enumerate(series)]
    expected = [series[0]]
    for x in series[1:]:
        expected.append(expected[-1] + (x - expected[-1]) / 3)
    with override_spark_conf(
        spark, {SEGMENT_CYCLES.setting: 10, SLICE_ROWS.setting: slice_rows}
    ):
        features_df = history.with_features(
            create_local_df(spark, rows, SCHEMA), history.ewma_features([5])
        )
        actual = [
            x
            for _, x in to_sorted_tuples(features_df, "time_cycles", "sensor_a_ewma_5")
        ]
    np.testing.assert_allclose(actual, expected, rtol=1e-13)


def test_with_features_preserves_existing_columns(spark):
    rows = [
        ("a", 3, cycle, x, "kept") for cycle, x in [(6, 4), (1, 10), (5, 6), (2, 8)]
    ]
    schema = "dataset string, engine_id int, time_cycles int, Sensor_A int, note string"
    features = [Feature("rolling_mean", 3), *history.trend(3), Feature("lag", 3)]
    features_df = history.with_features(create_local_df(spark, rows, schema), features)
    feature_cols = [
        "Sensor_A_rolling_mean_3",
        "Sensor_A_diff",
        "Sensor_A_slope_3",
        "Sensor_A_lag_3",
    ]
    assert features_df.columns[3:] == ["Sensor_A", "note", *feature_cols]
    assert to_sorted_tuples(features_df, *features_df.columns[2:]) == [
        (1, 10, "kept", 10, 0, 0, 10),
        (2, 8, "kept", 9, -2, -2, 10),
        (5, 6, "kept", 8, -2, -2, 10),
        (6, 4, "kept", 6, -2, -2, 10),
    ]


def test_constant_window_stats_are_exact_after_spike(spark):
    rows = [("a", 1, cycle, 1e12 if cycle == 1 else 518.67) for cycle in range(1, 9)]
    features = [
        Feature("rolling_mean", 5),
        Feature("rolling_std", 5),
        Feature("slope", 5),
    ]
    stats_df = history.feature_rows(
        create_local_df(spark, rows, SCHEMA), ["sensor_a"], features
    )
    assert set(
        to_sorted_tuples(stats_df.where("time_cycles > 5"), *stats_df.columns[4:])
    ) == {(518.67, 0, 0)}


@pytest.mark.parametrize("kind, size", [("median", 3), ("lag", 0), ("ewma", None)])
def test_invalid_feature_raises(kind, size):
    with pytest.raises(ValueError):
        Feature(kind, size)


def test_weighted_sums_match_feature_table(spark):
    rows = [
        ("a", n % 2, n, n * n % 5 / 3 if n else None, 1 + n % 2, n / 7)
        for n in range(20)
    ]
    cycles = create_local_df(spark, rows, f"{SCHEMA}, part int, load double")
    features = [("sensor_a", Feature("ewma", 3))]
    passthrough_cols = ["part", "load"]
    histories = history.Histories.of(cycles, features, passthrough_cols)
    coefficients = {1: (0.5, {"load": 2.0, "sensor_a_ewma_3": -3.0}), 2: (7.0, {})}
    formula = "if(part = 1, 0.5 + 2 * load - 3 * zeroifnull(sensor_a_ewma_3), 7) AS weighted_sum"
    sums = histories.weighted_sums(features, passthrough_cols, "part", coefficients)
    assert_same_rows(
        sums,
        histories.table(features, passthrough_cols).selectExpr(
            *sums.columns[:-1], formula
        ),
    )
