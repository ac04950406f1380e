"""Cox proportional hazards models of failure risk, using each sensor's first reading as covariate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    stddev,
    try_divide,
    when,
)

from fleetlife.functions.readings import is_valid, build_unpivot_expr, quote_identifier
from fleetlife.models.newton import solve_by_group
from fleetlife.operators.lookup import Lookup
from fleetlife.operators.ordering import (
    SLICE,
    with_running_maxima,
    with_running_sums,
    range_partition,
)
from fleetlife.runtime import checkpoint
from fleetlife.schema import CYCLE_COL, DATASET_COL, ENGINE_KEY, get_sensor_columns

_GROUP_KEY = [DATASET_COL, "sensor"]
# `youth` is the negated age. In this order, a running sum covers exactly the risk set.
_ORDER_COLUMNS = ["youth"]
# Risk scores are exponentials that can exceed the range of a double, so they are summed in log-risk
# buckets of this width. A score within the overlap of a bucket's upper edge also counts in the next
# bucket; smaller scores are below floating-point precision there.
_LOG_RISK_BUCKET_WIDTH = 400
_LOG_RISK_BUCKET_OVERLAP = 80


def get_first_readings(failed_df: DataFrame, running_df: DataFrame) -> DataFrame:
    """Return `age`, `has_failed` and the first valid reading `x` (or null) per engine and sensor."""
    sensor_exprs = {
        sensor: {
            "x": f"min_by({quote_identifier(sensor)}, if({is_valid(sensor)}, {CYCLE_COL}, null))"
        }
        for sensor in get_sensor_columns(failed_df.columns)
    }
    return (
        failed_df.withColumn("has_failed", lit(True))
        .unionByName(running_df.withColumn("has_failed", lit(False)))
        .groupBy(*ENGINE_KEY, "has_failed")
        .agg(
            F.max(CYCLE_COL).alias("age"),
            expr(build_unpivot_expr("sensor", sensor_exprs)),
        )
    )


def fit_sensor_hazards(engines_df: DataFrame) -> DataFrame:
    """Fit a Cox model with Breslow ties per dataset and sensor on the output of `get_first_readings`.

    `beta` is the log hazard ratio per standard deviation. It is null unless at least one failure
    had a higher reading in its risk set and at least one had a lower reading in its risk set;
    otherwise the likelihood has no unique finite maximum.
    """
    cohorts_df = range_partition(
        engines_df.groupBy(*_GROUP_KEY, (-col("age")).alias("youth"), "x").agg(
            count("x").alias("n"), count_if("has_failed").alias("failures")
        ),
        _GROUP_KEY,
        _ORDER_COLUMNS,
    )
    stats_lookup = Lookup.of(
        engines_df.groupBy(*_GROUP_KEY).agg(
            count("x").alias("n_engines"),
            avg("x").alias("mean"),
            stddev("x").alias("spread"),
        ),
        _GROUP_KEY,
    )
    age_key = [*_GROUP_KEY, *_ORDER_COLUMNS, *({SLICE} & set(cohorts_df.columns))]
    z = try_divide(col("x") - col("mean"), "spread").alias("z")
    standardized_df = (
        stats_lookup.join(cohorts_df)
        .select(*age_key, z, "n", "failures")
        .filter("z IS NOT NULL")
    )
    events_df = checkpoint(_aggregate_failures_by_age(standardized_df, age_key))
    estimable_groups_df = (
        events_df.groupBy(*_GROUP_KEY)
        .agg(
            (bool_or("higher_at_risk") & bool_or("lower_at_risk")).alias("has_maximum")
        )
        .filter("has_maximum")
        .select(*_GROUP_KEY)
    )
    terms_df = checkpoint(
        standardized_df.selectExpr(
            *age_key,
            "z AS highest",
            "z AS lowest",
            "n",
            "0 AS failures",
            "0D AS failed_z",
        ).union(
            events_df.selectExpr(
                *age_key, "highest", "lowest", "0", "failures", "failed_z"
            )
        )
    )
    solutions_df = solve_by_group(
        estimable_groups_df,
        lambda betas: _score_and_information(betas.join(terms_df), age_key),
    )
    return stats_lookup.table.join(solutions_df, _GROUP_KEY, "left").selectExpr(
        *_GROUP_KEY, "n_engines", "guess AS beta", "exp(guess) AS hazard_ratio"
    )


def _aggregate_failures_by_age(
    standardized_df: DataFrame, age_key: list[str]
) -> DataFrame:
    """Return the failure count, the failures' sum of z and the risk set's z range per failure age."""
    failed_z = when(col("failures") > 0, col("z"))
    by_age_df = standardized_df.groupBy(*age_key).agg(
        F.sum("failures").alias("failures"),
        F.sum(col("failures") * col("z")).alias("failed_z"),
        F.min(failed_z).alias("lowest_failed"),
        F.max(failed_z).alias("highest_failed"),
        F.min("z").alias("min_z"),
        F.max("z").alias("max_z"),
    )
    max_exprs = {"highest": col("max_z"), "minus_lowest": -col("min_z")}
    return (
        with_running_maxima(by_age_df, _GROUP_KEY, _ORDER_COLUMNS, max_exprs)
        .filter("failures > 0")
        .selectExpr(
            *age_key,
            "failures",
            "failed_z",
            "highest",
            "-minus_lowest AS lowest",
            "highest > lowest_failed AS higher_at_risk",
            "-minus_lowest < highest_failed AS lower_at_risk",
        )
    )


def _score_and_information(terms_df: DataFrame, age_key: list[str]) -> DataFrame:
    """Compute the first and second derivatives of each group's log partial likelihood at `guess`.

    Each input row represents either `n` engines with the same z, or the failures at one age.
    Failure rows use the running sums from the bucket of the largest risk score in their risk set.
    """
    beta, z = col("guess"), col("highest")
    log_risk = greatest(beta * z, beta * col("lowest"))
    overlap = when(col("n") > 0, _LOG_RISK_BUCKET_OVERLAP).otherwise(0)
    risk = col("n") * exp(log_risk - col("level") * _LOG_RISK_BUCKET_WIDTH)
    buckets = sequence(_log_risk_bucket(log_risk), _log_risk_bucket(log_risk + overlap))
    by_age_df = (
        terms_df.withColumn("level", explode(buckets))
        .groupBy(*age_key, "guess", "level")
        .agg(
            F.sum("failures").alias("failures"),
            F.sum("failed_z").alias("failed_z"),
            *(F.sum(risk * z**k).alias(f"own_{k}") for k in range(3)),
        )
    )
    sum_exprs = {f"sum_{k}": col(f"own_{k}") for k in range(3)}
    return (
        with_running_sums(by_age_df, [*_GROUP_KEY, "level"], _ORDER_COLUMNS, sum_exprs)
        .filter("failures > 0")
        .groupBy(*_GROUP_KEY, "guess")
        .agg(
            expr("sum(failed_z - failures * sum_1 / sum_0) AS value"),
            expr("sum(failures * (pow(sum_1 / sum_0, 2) - sum_2 / sum_0)) AS slope"),
        )
    )


def _log_risk_bucket(log_risk: Column) -> Column:
    return floor(log_risk / _LOG_RISK_BUCKET_WIDTH + 0.5)
