"""Accuracy of logged predictions. Rows without a target or a finite prediction are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlife.operators import evaluation
from fleetlife.schema import SPLIT_COL
from fleetlife.sources.tables import read_table


def prediction_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each prediction with its error, asymmetric penalty and horizon."""
    return evaluation.with_errors(_read_scoring_log(spark, folder).drop("scored_at"))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MAE, RMSE, R2 and the asymmetric score per model and split."""
    return evaluation.metrics(_read_scoring_log(spark, folder))


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compute validation metrics per model and flag the best model for each dataset."""
    validation_df = _read_scoring_log(spark, folder).filter(
        col(SPLIT_COL) == "validation"
    )
    return evaluation.flag_best_model(evaluation.metrics(validation_df)).drop(SPLIT_COL)


def overfit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flag models that perform much better on the train split than on the validation split."""
    return evaluation.detect_overfitting(
        evaluation.metrics(_read_scoring_log(spark, folder))
    )


def residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 50-bin histogram of each model's signed errors."""
    return evaluation.error_histogram(_read_scoring_log(spark, folder))


def error_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's error magnitude at short, medium and long horizons to failure."""
    return evaluation.horizon_errors(_read_scoring_log(spark, folder))


def error_box_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics of signed errors by horizon, to show early or late bias."""
    return evaluation.horizon_box_plots(_read_scoring_log(spark, folder))


def approx_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each model's absolute error quantiles, with a rank error of at most 0.1 percent."""
    return evaluation.approx_abs_error_quantiles(_read_scoring_log(spark, folder))


def worst_predicted_engines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten engines that contribute most to each model's asymmetric score."""
    return evaluation.worst_engines(_read_scoring_log(spark, folder))


def alert_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute alert lead times and missed engine counts per model and alert threshold."""
    return evaluation.alert_outcomes(_read_scoring_log(spark, folder))


def _read_scoring_log(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.clean_scoring_log(read_table(spark, folder, "model_predictions"))
