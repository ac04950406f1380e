"""Profiling tables for exploratory charts of a fleet's sensors and lifetimes.

Unless stated otherwise, inputs have one row per engine and cycle. Null, NaN and infinite
readings are ignored.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_samp,
    expr,
    inline,
    lit,
    stddev,
    struct,
    try_divide,
    when,
)

from fleetlife.functions.life import RUL_CAP, clip_rul, assign_horizon
from fleetlife.functions.readings import (
    nan_to_null,
    build_unpivot_expr,
    quote_identifier,
    transform_columns,
    finite_or_null,
)
from fleetlife.operators import history
from fleetlife.operators.distributions import QUARTILES, SKETCH_ACCURACY, Distribution
from fleetlife.operators.engines import get_last_cycles, filter_first_engines
from fleetlife.operators.histograms import histogram
from fleetlife.operators.labels import (
    label_failed,
    with_clipped_rul,
    with_life_fraction,
)
from fleetlife.operators.moments import PairMoments, column_moments
from fleetlife.operators.sampling import SEED, sample_cycles
from fleetlife.operators.segments import deduplicate_cycles
from fleetlife.runtime import checkpoint, create_local_df
from fleetlife.schema import (
    CYCLE_COL,
    CYCLE_KEY,
    DATASET_COL,
    ENGINE_COL,
    ENGINE_KEY,
    get_reading_columns,
    get_sensor_columns,
    get_setting_columns,
)

# (label column, bin count) for each remaining useful life (RUL) histogram.
LABEL_HISTOGRAMS = (("rul", 50), ("rul", 30), ("rul_clipped", 30))
# Correlations within this tolerance are rounding noise and are treated as zero.
_CORRELATION_TOLERANCE = 1e-12


def unpivot_sensors(cycles: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot sensor columns into `sensor` and `value` rows, with null for invalid readings."""
    sensors = get_sensor_columns(cycles.columns)
    return _nullify_invalid_readings(cycles).unpivot(
        list(id_columns), sensors, "sensor", "value"
    )


def sensor_distribution(cycles: DataFrame) -> Distribution:
    """Return the exact value distribution per dataset and sensor."""
    return Distribution(unpivot_sensors(cycles, [DATASET_COL]), [DATASET_COL, "sensor"])


def find_outlier_readings(cycles: DataFrame) -> DataFrame:
    """Return readings outside their sensor's box plot fences. The input may contain duplicates."""
    outliers = sensor_distribution(deduplicate_cycles(cycles)).outliers(
        unpivot_sensors(cycles, CYCLE_KEY)
    )
    return outliers.withColumnRenamed("value", "reading").distinct()


def approx_quartiles_by_sensor(cycles: DataFrame) -> DataFrame:
    """Compute each sensor's exact count, min and max, with quartiles from a fixed-size sketch."""
    probabilities = ", ".join(f"{probability}D" for probability in QUARTILES.values())
    fields = {
        sensor: {
            "n": f"count({quote_identifier(sensor)})",
            "min_value": f"min({quote_identifier(sensor)})",
            "estimates": f"percentile_approx({quote_identifier(sensor)}, array({probabilities}), {SKETCH_ACCURACY})",
            "max_value": f"max({quote_identifier(sensor)})",
        }
        for sensor in get_sensor_columns(cycles.columns)
    }
    quartiles = [
        col("estimates")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return (
        _nullify_invalid_readings(cycles)
        .groupBy(DATASET_COL)
        .agg(expr(build_unpivot_expr("sensor", fields)))
        .filter("n > 0")
        .select(DATASET_COL, "sensor", "n", "min_value", *quartiles, "max_value")
    )


def label_histograms(
    labelled_df: DataFrame,
    histogram_specs: Sequence[tuple[str, int]] = LABEL_HISTOGRAMS,
    cap: int = RUL_CAP,
) -> DataFrame:
    """Compute RUL histograms before and after clipping, keyed by label and bin count."""
    counts = checkpoint(
        labelled_df.groupBy(DATASET_COL, "rul").agg(count("*").alias("weight"))
    )
    variants = [
        struct(
            lit(label).alias("label_name"),
            lit(bins).alias("n_bins"),
            col(label).alias("value"),
        )
        for label, bins in histogram_specs
    ]
    values = with_clipped_rul(counts, cap).select(
        DATASET_COL, "weight", inline(array(*variants))
    )
    return histogram(values, [DATASET_COL, "label_name", "n_bins"], "n_bins")


def lifetime_histogram(cycles: DataFrame, bins: int = 20) -> DataFrame:
    """Compute a histogram of engine lifetimes per dataset. The input may contain duplicates."""
    by_lifetime = get_last_cycles(cycles).groupBy(
        DATASET_COL, col("last_cycle").alias("value")
    )
    counts = checkpoint(by_lifetime.agg(count("*").alias("weight")))
    return histogram(counts, [DATASET_COL], bins).withColumnRenamed(
        "n_rows", "n_engines"
    )


def sensor_correlations(cycles: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each ordered sensor pair, on rows where both are valid."""
    sensors = get_sensor_columns(cycles.columns)
    rows = [
        (
            dataset,
            sensors[a],
            sensors[b],
            int(moments.n[a, b]),
            None if np.isnan(r) else r,
        )
        for (dataset,), moments in column_moments(
            cycles, [DATASET_COL], sensors, PairMoments
        ).items()
        for (a, b), r in np.ndenumerate(moments.correlation())
    ]
    schema = "dataset string, sensor_a string, sensor_b string, n_pairs bigint, pearson_r double"
    return create_local_df(cycles.sparkSession, rows, schema)


def response_to_settings(cycles: DataFrame) -> DataFrame:
    """Compute each sensor's count, mean, min and max per distinct value of each setting."""
    sensors = get_sensor_columns(cycles.columns)
    statistics = {
        "n_rows": "count",
        "total": "sum",
        "min_value": "min",
        "max_value": "max",
    }
    fields = {
        sensor: {
            name: f"{agg_func}({quote_identifier(sensor)})"
            for name, agg_func in statistics.items()
        }
        for sensor in sensors
    }
    return (
        _nullify_invalid_readings(cycles)
        .unpivot(
            [DATASET_COL, *sensors],
            get_setting_columns(cycles.columns),
            "setting",
            "setting_value",
        )
        .filter("setting_value IS NOT NULL")
        .groupBy(DATASET_COL, "setting", "setting_value")
        .agg(expr(build_unpivot_expr("sensor", fields)))
        .filter("n_rows > 0")
        .selectExpr(
            DATASET_COL,
            "setting",
            "sensor",
            "setting_value",
            "n_rows",
            "total / n_rows AS mean_value",
            "min_value",
            "max_value",
        )
    )


def lifecycle_means(labelled_df: DataFrame) -> DataFrame:
    """Average each sensor per dataset and distinct life fraction (`cycle_norm`)."""
    sensors = get_sensor_columns(labelled_df.columns)
    return (
        with_life_fraction(labelled_df)
        .filter("cycle_norm IS NOT NULL")
        .groupBy(DATASET_COL, "cycle_norm")
        .agg(
            count("*").alias("n_rows"),
            *(
                expr(f"avg({finite_or_null(s)}) AS {quote_identifier(s)}")
                for s in sensors
            ),
        )
    )


def wear_trends(labelled_df: DataFrame) -> DataFrame:
    """Compute each sensor's summary statistics, correlation with RUL and trend with wear."""
    value = col("value")
    rul = when(value.isNotNull(), col("rul"))
    has_variance = F.min(value) < F.max(value)
    correlation = when(
        has_variance & (F.min(rul) < F.max(rul)),
        try_divide(covar_samp(value, rul), stddev(value) * stddev(rul)),
    )
    trend = (
        when(count(value) == 0, "empty")
        .when(~has_variance, "constant")
        .when(correlation < -_CORRELATION_TOLERANCE, "rising")
        .when(correlation > _CORRELATION_TOLERANCE, "falling")
        .otherwise("none")
    )
    return (
        unpivot_sensors(labelled_df, [DATASET_COL, "rul"])
        .groupBy(DATASET_COL, "sensor")
        .agg(
            count(value).alias("n_valid"),
            count_if(value.isNull()).alias("n_invalid"),
            avg(value).alias("mean_value"),
            stddev(value).alias("std_value"),
            correlation.alias("rul_corr"),
            trend.alias("trend"),
        )
    )


def summarise_degradation(
    cycles: DataFrame, window: int = history.TREND_WINDOW
) -> DataFrame:
    """Average each sensor's rolling mean and slope per RUL horizon.

    The input is the telemetry of failed engines, and may contain duplicates.
    """
    sensors = get_sensor_columns(cycles.columns)
    rolling_mean = history.Feature("rolling_mean", window)
    slope = history.Feature("slope", window)
    features_df = history.feature_table(
        cycles, [(s, f) for s in sensors for f in (rolling_mean, slope)]
    )
    # A window without readings has a null mean and a slope of 0, so it affects neither sum.
    fields = {
        sensor: {
            "n_rows": f"count({quote_identifier(rolling_mean.column_for(sensor))})",
            "levels": f"sum({quote_identifier(rolling_mean.column_for(sensor))})",
            "slopes": f"sum({quote_identifier(slope.column_for(sensor))})",
        }
        for sensor in sensors
    }
    return (
        features_df.withColumn(
            "horizon", assign_horizon(clip_rul(col("last_cycle") - col(CYCLE_COL)))
        )
        .filter("horizon IS NOT NULL")
        .groupBy(DATASET_COL, "horizon")
        .agg(expr(build_unpivot_expr("sensor", fields)))
        .filter("n_rows > 0")
        .selectExpr(
            DATASET_COL,
            "sensor",
            "horizon",
            "n_rows",
            "levels / n_rows AS mean_level",
            "slopes / n_rows AS mean_slope",
        )
    )


def get_engine_trajectory(
    cycles: DataFrame, engine_id: int | None = None, failures: DataFrame | None = None
) -> DataFrame:
    """Return one failed engine's labelled history per dataset, defaulting to the lowest engine ID.

    The input may contain duplicates. Pass `failures`, the key of each engine's last cycle, to avoid
    a scan.
    """
    if engine_id is None:
        engine_df = filter_first_engines(cycles, 1, failures)
    else:
        engine_df = cycles.filter(col(ENGINE_COL) == engine_id)
    labelled_df = with_clipped_rul(label_failed(engine_df))
    return transform_columns(
        labelled_df, get_reading_columns(cycles.columns), nan_to_null
    )


def readings_against_life(
    cycles: DataFrame,
    size: int = 2000,
    seed: int = SEED,
    failures: DataFrame | None = None,
) -> DataFrame:
    """Sample the cycles of failed engines and return (RUL, reading) pairs per sensor.

    The input may contain duplicates. Pass `failures`, the key of each engine's last cycle, to avoid
    a scan.
    """
    last_cycles = get_last_cycles(cycles if failures is None else failures)
    sample_df = sample_cycles(cycles, size, seed).join(last_cycles, ENGINE_KEY)
    return unpivot_sensors(sample_df, [*CYCLE_KEY, "last_cycle"]).selectExpr(
        *CYCLE_KEY, "sensor", f"last_cycle - {CYCLE_COL} AS rul", "value AS reading"
    )


def _nullify_invalid_readings(cycles: DataFrame) -> DataFrame:
    return transform_columns(
        cycles, get_reading_columns(cycles.columns), finite_or_null
    )
