"""Queries for engine lifetimes, remaining useful life (RUL) labels and survival analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlife.functions.life import assign_horizon
from fleetlife.functions.readings import nan_to_null, transform_columns
from fleetlife.models import backtest, cox, fault_modes, survival
from fleetlife.models.joint_cox import JointCox
from fleetlife.models.linear import weight_table
from fleetlife.operators import engines, labels, profiling
from fleetlife.runtime import resolve_output_dir
from fleetlife.schema import (
    CYCLE_KEY,
    DATASET_COL,
    LABEL_COLS,
    READING_COLS,
    SENSOR_COLS,
)
from fleetlife.sources.raw_format import parse_rul_lines
from fleetlife.sources.store import overwrite_tables
from fleetlife.sources.tables import read_train_cycles, read_table, read_test_cycles


def rul_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each failed engine's cycles with RUL, clipped RUL, horizon and life fraction."""
    labelled = labels.with_clipped_rul(_labels(spark, folder))
    return labels.with_life_fraction(labelled).select(
        *CYCLE_KEY,
        *LABEL_COLS,
        assign_horizon(col("rul_clipped")).alias("horizon"),
        "cycle_norm"
    )


def running_engine_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each running engine's cycles with the RUL derived from the ground-truth file."""
    ground_truth = parse_rul_lines(read_table(spark, folder, "rul_lines"))
    cycles = read_test_cycles(spark, folder).select(*CYCLE_KEY)
    return labels.with_clipped_rul(labels.label_running(cycles, ground_truth))


def clip_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise how much of each dataset is affected by clipping the RUL target."""
    return labels.clipping_summary(_labels(spark, folder))


def rul_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute RUL histograms of the training cycles, before and after clipping."""
    return profiling.label_histograms(_labels(spark, folder))


def engine_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lifetime of each failed engine in each dataset."""
    return engines.lifetimes(read_train_cycles(spark, folder))


def lifetime_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 20-bin histogram of engine lifetimes for each dataset."""
    return profiling.lifetime_histogram(read_train_cycles(spark, folder))


def engine_trajectory(
    spark: SparkSession, folder: str, engine_id: int | None = None
) -> DataFrame:
    """Return one engine's full labelled history, defaulting to the lowest ID in each dataset."""
    return profiling.get_engine_trajectory(read_train_cycles(spark, folder), engine_id)


def last_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last 100 recorded cycles of each failed engine."""
    final_cycles = engines.get_final_cycles(read_train_cycles(spark, folder))
    return transform_columns(
        final_cycles.select(*CYCLE_KEY, "recency", *READING_COLS),
        READING_COLS,
        nan_to_null,
    )


def survival_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of each dataset."""
    return survival.kaplan_meier(_load_engine_ages(spark, folder))


def failure_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each running engine's probability of failure within 50, 100 and 150 cycles."""
    return survival.failure_chances(_load_engine_ages(spark, folder))


def weibull_lifetime_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a Weibull lifetime distribution per dataset, with running engines right-censored."""
    return survival.fit_weibull(_load_engine_ages(spark, folder))


def cox_sensor_hazards(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a univariate Cox model per sensor, using each engine's first reading as the covariate."""
    first_readings = cox.get_first_readings(
        read_train_cycles(spark, folder), read_test_cycles(spark, folder)
    )
    return cox.fit_sensor_hazards(first_readings)


def cox_engine_survival(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict a survival curve per running engine, and save the Cox weights and baseline curves."""
    first_readings = cox.get_first_readings(
        read_train_cycles(spark, folder), read_test_cycles(spark, folder)
    )
    model = JointCox.fit(first_readings, SENSOR_COLS)
    weights = weight_table(spark, model.weights).selectExpr(
        DATASET_COL, "feature AS sensor", "weight"
    )
    tables = {"weights": weights, "baseline": model.baseline()}
    overwrite_tables(spark, resolve_output_dir(spark, output), tables)
    return model.outlook()


def survival_backtest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backtest three survival models, saving per-engine outcomes and returning the scores."""
    test_cycles = read_test_cycles(spark, folder)
    probabilities = backtest.forecast_failures(
        read_train_cycles(spark, folder), test_cycles
    )
    ground_truth = parse_rul_lines(read_table(spark, folder, "rul_lines"))
    outcomes = {
        "outcomes": backtest.with_outcomes(probabilities, test_cycles, ground_truth)
    }
    tables = overwrite_tables(spark, resolve_output_dir(spark, output), outcomes)
    return backtest.score_forecasts(tables["outcomes"].read())


def fault_mode_groups(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each failed engine's sensor drift and fault mode, and save the mode profiles."""
    n_modes = (
        read_table(spark, folder, "dataset_catalog")
        .select(DATASET_COL, "fault_modes")
        .collect()
    )
    drifts = fault_modes.compute_sensor_drifts(read_train_cycles(spark, folder))
    engine_modes = fault_modes.assign_fault_modes(drifts, dict(n_modes))
    tables = {
        "engines": engine_modes,
        "modes": fault_modes.describe_modes(engine_modes, SENSOR_COLS),
    }
    return overwrite_tables(spark, resolve_output_dir(spark, output), tables)[
        "engines"
    ].read()


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return labels.label_failed(read_train_cycles(spark, folder).select(*CYCLE_KEY))


def _load_engine_ages(spark: SparkSession, folder: str) -> DataFrame:
    return survival.get_engine_ages(
        read_train_cycles(spark, folder), read_test_cycles(spark, folder)
    )
