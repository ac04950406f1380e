"""Queries that profile the sensor data of failed engines. Invalid readings are ignored."""

from pyspark.sql import DataFrame, SparkSession

from fleetlife.models import regimes
from fleetlife.operators import profiling
from fleetlife.operators.histograms import column_histograms
from fleetlife.operators.labels import label_failed
from fleetlife.operators.onset import detect_drift_onsets
from fleetlife.operators.scaling import fit_ranges
from fleetlife.operators.segments import deduplicate_cycles
from fleetlife.plans.exploration import profile_telemetry
from fleetlife.runtime import resolve_output_dir
from fleetlife.schema import (
    CYCLE_KEY,
    DATASET_COL,
    READING_COLS,
    SENSOR_COLS,
    SETTING_COLS,
)
from fleetlife.sources.tables import read_train_cycles, read_table


def exploration_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the tables for the exploratory charts and return the sensor wear trends."""
    tables = profile_telemetry(
        read_train_cycles(spark, folder), resolve_output_dir(spark, output)
    )
    return tables["wear_trends"].read()


def describe_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact descriptive statistics and skewness for each sensor."""
    return profiling.sensor_distribution(
        deduplicate_cycles(_load_sensor_readings(spark, folder))
    ).describe()


def sensor_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics for each sensor: quartiles, whiskers and outlier counts."""
    return profiling.sensor_distribution(
        deduplicate_cycles(_load_sensor_readings(spark, folder))
    ).box_plot()


def sensor_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings outside the box plot fences, to trace sensor faults to engines and cycles."""
    return profiling.find_outlier_readings(_load_sensor_readings(spark, folder))


def approx_sensor_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each sensor's quartiles in bounded memory, with at most 0.1% rank error."""
    return profiling.approx_quartiles_by_sensor(
        deduplicate_cycles(_load_sensor_readings(spark, folder))
    )


def reading_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 30-bin histogram for each setting and sensor."""
    cycles = read_train_cycles(spark, folder)
    return column_histograms(
        deduplicate_cycles(cycles), fit_ranges(cycles, READING_COLS)
    )


def sensor_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute signed pairwise sensor correlations, to identify redundant sensors."""
    return profiling.sensor_correlations(
        deduplicate_cycles(_load_sensor_readings(spark, folder))
    )


def sensor_by_setting(spark: SparkSession, folder: str) -> DataFrame:
    """Compute statistics for each sensor by operating setting."""
    return profiling.response_to_settings(
        deduplicate_cycles(read_train_cycles(spark, folder))
    )


def sensor_rul_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of 2,000 cycles per dataset, with readings and RUL."""
    return profiling.readings_against_life(_load_sensor_readings(spark, folder))


def lifecycle_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fleet means by life fraction, which aligns engines with different lifetimes."""
    return profiling.lifecycle_means(label_failed(_load_sensor_readings(spark, folder)))


def degradation_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each sensor's smoothed level and trend by failure horizon."""
    return profiling.summarise_degradation(read_train_cycles(spark, folder))


def degradation_onset(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the cycle at which each sensor of each failed engine starts to drift."""
    return detect_drift_onsets(read_train_cycles(spark, folder))


def operating_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the settings and cycle count of each operating regime in each dataset."""
    return regimes.describe_regimes(
        _load_cycles_with_regimes(spark, folder).drop(*SENSOR_COLS)
    )


def regime_adjusted_wear(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sensor wear trends, controlling for the operating regime."""
    return regimes.wear_within_regimes(
        label_failed(_load_cycles_with_regimes(spark, folder).drop(*SETTING_COLS))
    )


def _load_cycles_with_regimes(spark: SparkSession, folder: str) -> DataFrame:
    catalog = read_table(spark, folder, "dataset_catalog").select(
        DATASET_COL, "operating_conditions"
    )
    return regimes.with_regimes(
        read_train_cycles(spark, folder), dict(catalog.collect())
    )


def _load_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_train_cycles(spark, folder).select(*CYCLE_KEY, *SENSOR_COLS)
