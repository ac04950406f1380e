"""Evaluate remaining useful life (RUL) predictions, given as columns `actual` and `predicted`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    inline,
    isnull,
    lit,
    percentile_approx,
    sqrt,
    stddev,
    struct,
    try_divide,
    var_pop,
    when,
)

from fleetlife.functions.life import (
    assign_horizon,
    get_horizon_labels,
    asymmetric_penalty,
)
from fleetlife.functions.readings import is_valid
from fleetlife.operators.distributions import SKETCH_ACCURACY, Distribution
from fleetlife.operators.histograms import histogram
from fleetlife.operators.ordering import top_k_per_group
from fleetlife.schema import CYCLE_COL, DATASET_COL, ENGINE_COL, SPLIT_COL

MODEL = "model_name"
# Identifies a run: one model's predictions for one split of one dataset.
RUN_KEY = [DATASET_COL, MODEL, SPLIT_COL]
# The baseline models, simplest first. Ties in error are broken in this order.
MODEL_NAMES = (
    "linear_regression",
    "ridge",
    "lasso",
    "random_forest",
    "gradient_boosting",
)
# A model overfits if its train R2 exceeds its validation R2 by more than this.
OVERFIT_GAP = 0.1
# Candidate thresholds on predicted RUL for raising a maintenance alert.
ALERT_THRESHOLDS = (10, 25, 50)
# Relative tolerance for ties: errors this close differ only by floating-point summation order.
_TIE_TOLERANCE = 1e-12


def clean_scoring_log(log: DataFrame) -> DataFrame:
    """Keep the scoring log entries with a target and a finite prediction, and deduplicate them."""
    valid_df = log.filter(f"actual IS NOT NULL AND {is_valid('predicted')}")
    return valid_df.dropDuplicates(["prediction_id", *RUN_KEY])


def with_errors(predictions: DataFrame) -> DataFrame:
    """Add `residual` (positive if RUL is overestimated), `abs_residual`, `penalty` and `horizon`."""
    return predictions.withColumns(
        {
            "residual": _residual(),
            "abs_residual": F.abs(_residual()),
            "penalty": asymmetric_penalty(_residual()),
            "horizon": assign_horizon(col("actual")),
        }
    )


def metrics(predictions: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Compute MAE, RMSE, R2 (null for a constant target) and total asymmetric penalty per group."""
    mse = avg(_residual() * _residual())
    # Merging partial aggregates can leave the variance of a constant slightly above 0.
    variance = when(F.min("actual") < F.max("actual"), var_pop("actual"))
    return predictions.groupBy(*by).agg(
        count("*").alias("n_rows"),
        avg(F.abs(_residual())).alias("mae"),
        sqrt(mse).alias("rmse"),
        (1 - try_divide(mse, variance)).alias("r2"),
        F.sum(asymmetric_penalty(_residual())).alias("score"),
    )


def flag_best_model(scores: DataFrame) -> DataFrame:
    """Add `is_best` to `metrics`: true for each dataset's model with the lowest validation RMSE."""
    model_priority = array_position(lit(list(MODEL_NAMES)), col(MODEL))
    validation_rmse = when(col(SPLIT_COL) == "validation", col("rmse"))
    dataset_window = Window.partitionBy(DATASET_COL)
    has_lowest_rmse = validation_rmse <= F.min(validation_rmse).over(dataset_window) * (
        1 + _TIE_TOLERANCE
    )
    ranking_window = dataset_window.orderBy(
        desc("is_best"), model_priority == 0, model_priority, MODEL
    )
    flagged = scores.withColumn("is_best", has_lowest_rmse)
    return flagged.withColumn(
        "is_best", col(MODEL) == first(MODEL).over(ranking_window)
    )


def detect_overfitting(scores: DataFrame, max_gap: float = OVERFIT_GAP) -> DataFrame:
    """Compare each model's train and validation R2, given the output of `metrics`."""
    train_r2, validation_r2 = (
        F.max(when(col(SPLIT_COL) == split, col("r2")))
        for split in ("train", "validation")
    )
    return (
        scores.filter(col(SPLIT_COL).isin("train", "validation"))
        .groupBy(DATASET_COL, MODEL)
        .agg(
            train_r2.alias("train_r2"),
            validation_r2.alias("validation_r2"),
            (train_r2 - validation_r2).alias("r2_gap"),
            coalesce(train_r2 - validation_r2 > max_gap, lit(False)).alias("overfit"),
        )
    )


def horizon_errors(predictions: DataFrame, include_failures: bool = False) -> DataFrame:
    """Return count, mean and stddev of absolute error per run and horizon, including empty ones.

    Cycles at failure are excluded from all horizons unless `include_failures` is set.
    """
    horizon = assign_horizon(col("actual"), include_lowest=include_failures)

    def summarise_horizon(label: str) -> Column:
        abs_error = when(horizon == label, F.abs(_residual()))
        return struct(
            lit(label).alias("horizon"),
            count(abs_error).alias("n_rows"),
            avg(abs_error).alias("mean_abs_error"),
            stddev(abs_error).alias("std_abs_error"),
        )

    return predictions.groupBy(*RUN_KEY).agg(
        inline(array(*map(summarise_horizon, get_horizon_labels())))
    )


def horizon_box_plots(predictions: DataFrame) -> DataFrame:
    """Compute box plot statistics of the residuals for each run and non-empty horizon."""
    errors = with_errors(predictions).filter("horizon IS NOT NULL")
    values = errors.withColumnRenamed("residual", "value")
    return Distribution(values, [*RUN_KEY, "horizon"]).box_plot()


def error_histogram(predictions: DataFrame, bins: int = 50) -> DataFrame:
    """Compute a histogram of each run's residuals."""
    return histogram(predictions.withColumn("value", _residual()), RUN_KEY, bins)


def approx_abs_error_quantiles(predictions: DataFrame) -> DataFrame:
    """Estimate each run's p50, p90 and p99 absolute error using a fixed-size sketch."""
    abs_error = F.abs(_residual())
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        abs_error, [p / 100 for p in percentiles], SKETCH_ACCURACY
    )
    return predictions.groupBy(*RUN_KEY).agg(
        count("*").alias("n"),
        *(
            estimates[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
        F.max(abs_error).alias("max_abs_error"),
    )


def worst_engines(predictions: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` engines that contribute most to each run's asymmetric score."""
    aggregations = {
        "score": F.sum(asymmetric_penalty(_residual())),
        "n_rows": count("*"),
        "n_late": count_if(_residual() > 0),
        "mae": avg(F.abs(_residual())),
    }
    engine_metrics = predictions.groupBy(*RUN_KEY, ENGINE_COL).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    worst = top_k_per_group(
        engine_metrics, RUN_KEY, [desc("score"), ENGINE_COL], k, "rank_no"
    )
    return worst.select(*RUN_KEY, "rank_no", ENGINE_COL, *aggregations)


def alert_outcomes(
    predictions: DataFrame, thresholds: Sequence[int] = ALERT_THRESHOLDS
) -> DataFrame:
    """Backtest maintenance alerts raised when an engine's predicted RUL first falls to a threshold.

    An engine's lead time is its actual RUL at the first alert. It counts as missed if its actual
    RUL fell to the threshold but no prediction did.
    """
    threshold = col("threshold")
    alert = when(col("predicted") <= threshold, struct(CYCLE_COL, "actual"))
    return (
        predictions.withColumn("threshold", explode(lit(list(thresholds))))
        .groupBy(*RUN_KEY, "threshold", ENGINE_COL)
        .agg(F.min(alert)["actual"].alias("lead"), F.min("actual").alias("least_life"))
        .groupBy(*RUN_KEY, "threshold")
        .agg(
            count("*").alias("n_engines"),
            count("lead").alias("n_alerted"),
            count_if(isnull("lead") & (col("least_life") <= threshold)).alias(
                "n_missed"
            ),
            avg("lead").alias("mean_lead"),
            F.min("lead").alias("min_lead"),
        )
    )


def _residual() -> Column:
    return col("predicted") - col("actual")
