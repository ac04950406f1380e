"""Tests that approximate aggregations stay within their documented error bounds."""

import numpy as np

from fleetlife.operators import quality
from fleetlife.queries import accuracy, intake, sensors
from fleetlife.queries.definitions import load_analysis_sql
from fleetlife.schema import READING_COLS, SENSOR_COLS
from tests import brute_force
from tests.comparing import run_sql


def assert_quantile(estimate: float, probability: float, values: np.ndarray) -> None:
    assert estimate in values
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def load_valid_values(
    data_dir: str, columns: list[str]
) -> dict[tuple[str, str], np.ndarray]:
    return {
        (dataset, column): group[column][np.isfinite(group[column])].to_numpy()
        for dataset, group in brute_force.load_cycles(data_dir).groupby("dataset")
        for column in columns
    }


def test_approx_sensor_quartiles(spark, folder):
    readings = {
        key: values
        for key, values in load_valid_values(folder, SENSOR_COLS).items()
        if len(values)
    }
    estimates = sensors.approx_sensor_quartiles(spark, folder).collect()
    assert sorted(row[:2] for row in estimates) == sorted(readings)
    for row in estimates:
        values = readings[row[:2]]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, probability in ((row.q1, 0.25), (row.q2, 0.5), (row.q3, 0.75)):
            assert_quantile(estimate, probability, values)


def test_approx_error_quantiles(spark, folder):
    residuals = run_sql(load_analysis_sql("prediction_residuals"), folder).to_pandas()
    errors_by_run = residuals.groupby(
        ["dataset", "model_name", "split_name"]
    ).abs_residual
    estimates = accuracy.approx_error_quantiles(spark, folder).collect()
    assert sorted(row[:3] for row in estimates) == sorted(errors_by_run.groups)
    for row in estimates:
        errors = errors_by_run.get_group(row[:3]).to_numpy()
        assert (row.n, row.max_abs_error) == (len(errors), errors.max())
        for estimate, probability in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_quantile(estimate, probability, errors)


def test_approx_distinct_values(spark, folder):
    values_by_column = load_valid_values(folder, ["engine_id", *READING_COLS])
    estimates = intake.approx_distinct_values(spark, folder).collect()
    assert sorted(row[:2] for row in estimates) == sorted(values_by_column)
    for row in estimates:
        exact_count = len(set(values_by_column[row[:2]]))
        assert abs(row.n_distinct - exact_count) <= 0.05 * exact_count
        assert row.is_constant == (exact_count == 1)


def test_approx_distinct_counts_when_cardinality_exceeds_sketch_size(spark):
    cycles = spark.range(500_000).selectExpr(
        "'a' AS dataset", "id AS engine_id", "id / 7 sensor_1"
    )
    for row in quality.approx_distinct_counts(cycles).collect():
        assert abs(row.n_distinct / 500_000 - 1) < 0.05
