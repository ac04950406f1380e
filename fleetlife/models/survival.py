"""Survival analysis of engine lifetimes, using both failed and running engines.

An engine's age is its last recorded cycle. A running engine is right-censored at that age: its
lifetime is only known to exceed it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    expm1,
    expr,
    lit,
    log,
    log1p,
    sequence,
    sort_array,
    struct,
)

from fleetlife.models.newton import solve_by_group
from fleetlife.operators.engines import get_last_cycles
from fleetlife.operators.lookup import Lookup
from fleetlife.operators.ordering import with_running_sums, range_partition
from fleetlife.runtime import checkpoint
from fleetlife.schema import DATASET_COL, ENGINE_COL, ENGINE_KEY

# Planning horizons, in cycles.
HORIZONS = (50, 100, 150)


def get_engine_ages(failed: DataFrame, running: DataFrame) -> DataFrame:
    """Return one row per engine in each input, with its `age` and a `has_failed` flag."""

    def select_ages(cycles: DataFrame, has_failed: bool) -> DataFrame:
        return get_last_cycles(cycles).select(
            *ENGINE_KEY,
            col("last_cycle").alias("age"),
            lit(has_failed).alias("has_failed")
        )

    return select_ages(failed, True).union(select_ages(running, False))


def life_table(ages: DataFrame) -> DataFrame:
    """Count the failed and censored engines per dataset and age."""
    return ages.groupBy(DATASET_COL, "age").agg(
        count_if("has_failed").alias("n_failed"),
        count_if(~col("has_failed")).alias("n_censored"),
    )


def kaplan_meier(ages: DataFrame) -> DataFrame:
    """Return the life table with the number at risk and the survival estimate at each age."""
    table = with_running_sums(
        _build_risk_table(ages),
        [DATASET_COL],
        ["age"],
        {"log_survival": col("log_step")},
    )
    survival = exp("log_survival").alias("survival")
    return table.select(
        DATASET_COL, "age", "n_at_risk", "n_failed", "n_censored", survival
    )


def failure_chances(ages: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Estimate each running engine's Kaplan-Meier probability of failing within each horizon."""
    ages = checkpoint(ages)
    failure_steps = _build_risk_table(ages).filter("n_failed > 0")
    survival_df = conditional_log_survival(
        ages.filter("NOT has_failed"), failure_steps, horizons
    )
    p_failure = F.abs(expm1("log_survival")).alias("p_failure")
    return survival_df.select(
        DATASET_COL, ENGINE_COL, "horizon_cycles", "age", p_failure
    )


def conditional_log_survival(
    engines: DataFrame, steps: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Compute `log_survival` per engine and horizon by summing `log_step` over the horizon's ages.

    Each failure age is exploded to the earlier ages whose horizon covers it, so the fan-out is
    bounded by the longest horizon. The engines then need only an equi-join on their current age.
    """
    horizon = explode(lit(list(horizons))).alias("horizon_cycles")
    distance = explode(sequence(lit(1), "horizon_cycles"))
    # Sum at most `horizon` terms in age order, so failure probability is monotonic in the horizon.
    terms = sort_array(collect_list(struct("distance", "log_step")))
    log_survival = aggregate(terms, lit(0.0), lambda acc, step: acc + step["log_step"])
    survival_by_age = (
        steps.select(DATASET_COL, "age", "log_step", horizon)
        .withColumn("distance", distance)
        .groupBy(
            DATASET_COL, (col("age") - col("distance")).alias("age"), "horizon_cycles"
        )
        .agg(log_survival.alias("log_survival"))
    )
    survival_lookup = Lookup.of(survival_by_age, [DATASET_COL, "age", "horizon_cycles"])
    return survival_lookup.join(engines.select("*", horizon), "left").fillna(
        0.0, ["log_survival"]
    )


def fit_weibull(ages: DataFrame) -> DataFrame:
    """Fit a Weibull distribution to each dataset's lifetimes by maximum likelihood.

    For a given shape the optimal scale has a closed form, which leaves one equation in the shape.
    Ages are divided by the maximum age so that their powers can't overflow. The fit is null with
    fewer than two distinct failure ages; ages below 1 are excluded.
    """
    age_counts = checkpoint(life_table(ages.filter("age >= 1")))
    dataset_stats = Lookup.of(
        age_counts.groupBy(DATASET_COL).agg(
            F.sum("n_failed").alias("failures"),
            F.sum("n_censored").alias("survivors"),
            F.max("age").alias("oldest"),
            count_if(col("n_failed") > 0).alias("failure_ages"),
        ),
        [DATASET_COL],
    )
    observations = dataset_stats.join(age_counts).withColumn(
        "log_age", log(col("age") / col("oldest"))
    )
    shape, log_age = exp("guess"), col("log_age")
    weight = (col("n_failed") + col("n_censored")) * exp(shape * log_age)
    first_moment, second_moment = (
        F.sum(weight * log_age**k) / F.sum(weight) for k in (1, 2)
    )
    mean_log_age = F.sum(col("n_failed") * log_age) / F.sum("n_failed")
    newton_aggs = [
        (1 / shape + mean_log_age - first_moment).alias("value"),
        (-1 / shape - shape * (second_moment - first_moment**2)).alias("slope"),
        mean_log_age.alias("mean_log_age"),
        log(F.sum(weight) / F.sum("n_failed")).alias("log_power"),
    ]
    solutions = solve_by_group(
        dataset_stats.table.filter("failure_ages >= 2").select(DATASET_COL),
        lambda log_shapes: log_shapes.join(observations)
        .groupBy(DATASET_COL, "guess")
        .agg(*newton_aggs),
    )
    scale = col("oldest") * exp(col("log_power") / shape)
    log_likelihood = col("failures") * expr(
        "guess - log_power + (exp(guess) - 1) * mean_log_age - ln(oldest) - 1"
    )
    return dataset_stats.table.join(solutions, DATASET_COL, "left").select(
        DATASET_COL,
        col("failures").alias("n_failed"),
        col("survivors").alias("n_censored"),
        shape.alias("weibull_shape"),
        scale.alias("weibull_scale"),
        log_likelihood.alias("log_likelihood"),
        (scale * F.pow(math.log(2), 1 / shape)).alias("median_life"),
    )


def _build_risk_table(ages: DataFrame) -> DataFrame:
    """Return the life table with `n_at_risk` and `log_step`, the log survival rate at each age."""
    n_removed = col("n_failed") + col("n_censored")
    table = range_partition(life_table(ages), [DATASET_COL], ["age"])
    log_step = log1p(-col("n_failed") / col("n_at_risk"))
    return (
        with_running_sums(table, [DATASET_COL], ["age"], {"gone": n_removed})
        .withColumn("n_at_risk", col("gone_total") - col("gone") + n_removed)
        .withColumn("log_step", coalesce(log_step, lit(-math.inf)))
    )
