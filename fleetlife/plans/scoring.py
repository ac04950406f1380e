"""Predict the remaining useful life (RUL) of engines in service."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetlife.functions.life import clip_rul
from fleetlife.models.health import HealthModel
from fleetlife.operators import evaluation
from fleetlife.operators.labels import join_truth
from fleetlife.schema import DATASET_COL, ENGINE_KEY
from fleetlife.sources.store import (
    VersionedTable,
    load_state,
    save_state,
    overwrite_tables,
)


def train_health_model(failed: DataFrame, model_path: str) -> None:
    """Fit the health model on failed engines and save it with all of its feature state."""
    save_state(failed.sparkSession, model_path, HealthModel.fit(failed).to_dict())


def score_engines(
    running: DataFrame, truth: DataFrame, model_path: str, output: str
) -> dict[str, VersionedTable]:
    """Score running engines with a saved model, and evaluate against ground truth where available.

    Writes 'estimates' with one row per engine, and 'metrics' with one row per dataset. The ground
    truth is clipped to the same cap as the training target before evaluation.
    """
    spark = running.sparkSession
    model = HealthModel.from_dict(load_state(spark, model_path))
    actual = clip_rul(col("truth_rul"))
    estimates = join_truth(model.estimate(running), truth).select(
        *ENGINE_KEY,
        "last_cycle",
        "truth_rul",
        "predicted",
        (col("predicted") - actual).alias("residual"),
    )
    tables = overwrite_tables(spark, output, {"estimates": estimates})
    eval_df = (
        tables["estimates"]
        .read()
        .filter("truth_rul IS NOT NULL")
        .withColumn("actual", actual)
    )
    return tables | overwrite_tables(
        spark, output, {"metrics": evaluation.metrics(eval_df, [DATASET_COL])}
    )
