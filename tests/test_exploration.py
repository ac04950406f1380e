"""Test that the exploration job writes the same tables as the standalone analyses."""

from math import inf, nan

import pytest
from pyspark.errors import PySparkException

from fleetlife.operators import profiling, quality
from fleetlife.operators.histograms import column_histograms
from fleetlife.operators.scaling import fit_ranges
from fleetlife.operators.segments import deduplicate_cycles
from fleetlife.plans.exploration import profile_telemetry
from fleetlife.queries.definitions import load_analysis_sql
from fleetlife.runtime import create_local_df
from fleetlife.schema import get_reading_columns
from fleetlife.sources.tables import CYCLE_KEY_SCHEMA, read_train_cycles
from tests.comparing import assert_same_rows, to_sorted_tuples, run_sql
from tests.counting import with_row_counter

SCHEMA = f"{CYCLE_KEY_SCHEMA}, setting_1 double, sensor_1 double, sensor_2 double"

ANALYSIS_BY_TABLE = {
    "readings_against_life": "sensor_rul_sample",
    "reading_histograms": "reading_histograms",
    "label_histograms": "rul_histograms",
    "lifetime_histogram": "lifetime_distribution",
    "response_to_settings": "sensor_by_setting",
    "lifecycle_means": "lifecycle_profile",
    "sensor_correlations": "sensor_correlation_matrix",
    "wear_trends": "exploration_report",
    "trajectory": "engine_trajectory",
    "shapes": "dataset_summary",
    "invalid_readings": "missing_counts",
    "sensor_statistics": "describe_sensors",
    "sensor_box_plots": "sensor_box_stats",
}


def test_all_tables_match_reference_sql(spark, awkward, tmp_path):
    tables = profile_telemetry(read_train_cycles(spark, awkward), str(tmp_path))
    assert tables.keys() == ANALYSIS_BY_TABLE.keys()
    for name, analysis in ANALYSIS_BY_TABLE.items():
        actual_df = tables[name].read()
        query = load_analysis_sql(analysis)
        if name in ("shapes", "invalid_readings"):
            query += " WHERE split_name = 'train'"
        assert_same_rows(actual_df, run_sql(query, awkward).select(actual_df.columns))


def test_profiling_scans_input_four_times(spark, awkward, tmp_path):
    cycles = read_train_cycles(spark, awkward)
    rows_read = spark.sparkContext.accumulator(0)
    profile_telemetry(with_row_counter(cycles, rows_read), str(tmp_path))
    assert rows_read.value == 4 * cycles.count()


@pytest.mark.parametrize("engine_id", [None, 2])
def test_conflicting_duplicates_match_standalone_analyses(spark, tmp_path, engine_id):
    # Synthetic data: the extremes and most invalid readings are in rows that deduplication drops.
    rows = [
        ("a", 1, 1, 0.5, 1.0, None),
        ("a", 1, 1, 0.5, 90.0, inf),
        ("a", 1, 2, 0.5, 2.0, nan),
        ("a", 2, 7, 0.5, 3.0, None),
        ("a", 2, 7, 0.7, nan, None),
        ("b", 2, 0, None, None, None),
    ]
    cycles = create_local_df(spark, rows, SCHEMA)
    ranges = fit_ranges(cycles, get_reading_columns(cycles.columns))
    expected = {
        "readings_against_life": profiling.readings_against_life(cycles),
        "reading_histograms": column_histograms(deduplicate_cycles(cycles), ranges),
        "lifetime_histogram": profiling.lifetime_histogram(cycles),
        "trajectory": profiling.get_engine_trajectory(cycles, engine_id),
        "shapes": quality.dataset_shapes(cycles),
        "invalid_readings": quality.invalid_readings(cycles),
    }
    tables = profile_telemetry(cycles, str(tmp_path), engine_id)
    for name, expected_df in expected.items():
        assert_same_rows(tables[name].read(), expected_df, tolerance=0)
    shapes = to_sorted_tuples(
        tables["shapes"].read(), "dataset", "n_delivered", "n_rows", "n_sensors"
    )
    assert shapes == [("a", 5, 3, 2), ("b", 1, 1, 0)]


def test_empty_input_produces_empty_tables(spark, tmp_path):
    tables = profile_telemetry(create_local_df(spark, [], SCHEMA), str(tmp_path))
    assert [
        name for name in ANALYSIS_BY_TABLE if not tables[name].read().isEmpty()
    ] == []


def test_null_key_raises(spark, tmp_path):
    cycles = create_local_df(spark, [("a", None, 1, 0.5, 1.0, 2.0)], SCHEMA)
    with pytest.raises(PySparkException, match="null engine_id"):
        profile_telemetry(cycles, str(tmp_path))
