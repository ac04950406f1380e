"""Backtesting of failure probabilities against the actual outcomes of running engines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit

from fleetlife.models import cox, survival
from fleetlife.models.joint_cox import JointCox
from fleetlife.operators.engines import get_last_cycles
from fleetlife.operators.evaluation import MODEL
from fleetlife.operators.labels import join_truth
from fleetlife.operators.lookup import Lookup
from fleetlife.operators.ordering import with_running_sums, range_partition
from fleetlife.runtime import checkpoint, run_concurrently, union_all
from fleetlife.schema import DATASET_COL, ENGINE_KEY, get_sensor_columns

_HORIZON_COLUMN = "horizon_cycles"
_FORECAST_KEYS = [DATASET_COL, MODEL, _HORIZON_COLUMN]
# Probabilities that are equal when rounded to this many decimal places count as ties.
_DECIMALS = 9


def forecast_failures(
    failed_df: DataFrame,
    running_df: DataFrame,
    horizons: Sequence[int] = survival.HORIZONS,
) -> DataFrame:
    """Forecast each running engine's `probability` of failing within each horizon.

    Kaplan-Meier, Weibull and Cox models are fitted on both failed and running engines. Datasets
    with no failed engine are skipped, and datasets with no Weibull fit get no Weibull forecast.
    """
    datasets_with_failures = Lookup.of(
        failed_df.select(DATASET_COL).distinct(), [DATASET_COL]
    )
    ages_df = checkpoint(
        datasets_with_failures.join(survival.get_engine_ages(failed_df, running_df))
    )

    def forecast_kaplan_meier() -> DataFrame:
        probabilities_df = survival.failure_chances(ages_df, horizons)
        return probabilities_df.withColumnRenamed("p_failure", "probability")

    def forecast_weibull() -> DataFrame:
        params_lookup = Lookup.of(
            survival.fit_weibull(ages_df).dropna(subset="weibull_shape"), [DATASET_COL]
        )
        cum_hazard_start, cum_hazard_end = (
            f"pow(({age}) / weibull_scale, weibull_shape)"
            for age in (
                "greatest(age, 0)",
                f"greatest(double(age) + {_HORIZON_COLUMN}, 0)",
            )
        )
        engines_df = params_lookup.join(ages_df.filter("NOT has_failed"))
        horizons_df = engines_df.withColumn(
            _HORIZON_COLUMN, explode(lit(list(horizons)))
        )
        return horizons_df.withColumn(
            "probability", expr(f"abs(expm1({cum_hazard_start} - {cum_hazard_end}))")
        )

    def forecast_cox() -> DataFrame:
        model = JointCox.fit(
            cox.get_first_readings(failed_df, running_df),
            get_sensor_columns(failed_df.columns),
        )
        return model.outlook(horizons).withColumn("probability", 1 - col("survival"))

    forecasters = {
        "kaplan_meier": forecast_kaplan_meier,
        "weibull": forecast_weibull,
        "cox": forecast_cox,
    }
    return union_all(
        df.select(*ENGINE_KEY, lit(name).alias(MODEL), _HORIZON_COLUMN, "probability")
        for name, df in run_concurrently(
            failed_df.sparkSession, lambda n: forecasters[n](), forecasters
        ).items()
    )


def with_outcomes(
    forecasts_df: DataFrame, running_df: DataFrame, truth_df: DataFrame
) -> DataFrame:
    """Add the `failed` outcome to forecasts, keeping engines with ground truth and a positive age."""
    labelled_df = join_truth(get_last_cycles(running_df), truth_df).dropna(
        subset="truth_rul"
    )
    engines_df = labelled_df.selectExpr(
        *ENGINE_KEY, "last_cycle AS age", "truth_rul"
    ).filter("age > 0")
    has_failed = col("truth_rul") <= col(_HORIZON_COLUMN)
    return forecasts_df.join(engines_df, ENGINE_KEY).withColumn("failed", has_failed)


def score_forecasts(outcomes_df: DataFrame) -> DataFrame:
    """Compute failures, mean probability, Brier score and concordance per dataset, model and horizon.

    Concordance is the fraction of (failed, surviving) engine pairs in which the failed engine had
    the higher probability, with ties counted as half. It is computed from a running count of
    survivors, which avoids a pairwise join.
    """
    probability = col("probability")
    buckets_df = outcomes_df.groupBy(
        *_FORECAST_KEYS, F.round(probability, _DECIMALS).alias("level")
    ).agg(
        count_if("failed").alias("failures"),
        count_if(~col("failed")).alias("survivors"),
        F.sum(probability).alias("expected"),
        F.sum((probability - col("failed").cast("int")) ** 2).alias("squares"),
    )
    partitioned_df = range_partition(buckets_df, _FORECAST_KEYS, ["level"])
    cumulative_df = with_running_sums(
        partitioned_df, _FORECAST_KEYS, ["level"], {"so_far": col("survivors")}
    )
    n_pairs = "double(sum(failures)) * sum(survivors)"
    return cumulative_df.groupBy(*_FORECAST_KEYS).agg(
        expr("sum(failures + survivors) AS n_engines"),
        expr("sum(failures) AS n_failed"),
        expr("sum(expected) / sum(failures + survivors) AS mean_probability"),
        expr("sum(squares) / sum(failures + survivors) AS brier"),
        expr(
            f"try_divide(sum(failures * (so_far - survivors / 2)), {n_pairs}) AS concordance"
        ),
    )
