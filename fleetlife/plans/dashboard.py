"""Build the maintenance dashboard tables: engine priorities and supporting diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from fleetlife.functions.life import clip_rul
from fleetlife.models import survival
from fleetlife.models.design import TARGET
from fleetlife.models.health import HealthModel
from fleetlife.models.intervals import Bands
from fleetlife.operators import evaluation, history
from fleetlife.operators.labels import join_truth
from fleetlife.operators.ordering import numbered
from fleetlife.runtime import checkpoint, create_local_df
from fleetlife.schema import (
    CYCLE_COL,
    DATASET_COL,
    ENGINE_COL,
    ENGINE_KEY,
    get_sensor_columns,
)
from fleetlife.sources.store import VersionedTable, overwrite_tables

# Forecast horizon, in cycles, for the reported failure probability.
RISK_HORIZON = 50
LEVEL_AND_TREND_FEATURES = (history.Feature("ewma", 10), history.Feature("slope", 10))


def write_dashboard(
    failed: DataFrame,
    running: DataFrame,
    truth: DataFrame,
    output: str,
    coverage: float = 0.9,
) -> dict[str, VersionedTable]:
    """Train on the failed engines, score the running ones, and write these tables to `output`.

    - 'engines': latest prediction, interval and failure risk per engine, ranked by urgency
    - 'cycles': prediction and prediction interval for every cycle
    - 'sensors': latest level and trend per engine and sensor
    - 'importance': feature importance per sensor, as a share of the total gain from sensors
    - 'survival': survival curve per dataset
    - 'accuracy': error metrics and interval coverage against `truth`, which is used only here
    """
    spark = failed.sparkSession
    sensors = get_sensor_columns(running.columns)
    model = HealthModel.fit(failed)
    target = clip_rul(col("last_cycle") - col(CYCLE_COL))
    bands = Bands.fit(model.trajectories(failed).withColumn(TARGET, target), coverage)
    ages = checkpoint(survival.get_engine_ages(failed, running))
    detail_dfs = {
        "cycles": bands.bound(model.trajectories(running)),
        "sensors": history.latest_feature_rows(
            running, sensors, LEVEL_AND_TREND_FEATURES
        ),
        "importance": _build_importance_table(spark, model, sensors),
        "survival": survival.kaplan_meier(ages),
    }
    tables = overwrite_tables(spark, output, detail_dfs)

    risk_col = col("p_failure").alias(f"p_failure_{RISK_HORIZON}")
    risk_df = survival.failure_chances(ages, [RISK_HORIZON]).select(
        *ENGINE_KEY, risk_col
    )
    latest_df = (
        tables["cycles"]
        .read()
        .filter(col(CYCLE_COL) == col("last_cycle"))
        .drop(CYCLE_COL)
    )
    engines = latest_df.join(risk_df, ENGINE_KEY)
    summary_dfs = {
        "engines": numbered(
            engines, [DATASET_COL], ["predicted", ENGINE_COL], "priority_no"
        ),
        "accuracy": _compute_accuracy(latest_df, truth),
    }
    return tables | overwrite_tables(spark, output, summary_dfs)


def _build_importance_table(
    spark: SparkSession, model: HealthModel, sensors: list[str]
) -> DataFrame:
    rows = []
    for dataset in model.regressions:
        gains = model.indices[dataset].importances() if dataset in model.indices else {}
        total = sum(gains.get(sensor, 0.0) for sensor in sensors) or 1.0
        rows += [
            (dataset, sensor, gains.get(sensor, 0.0) / total) for sensor in sensors
        ]
    return create_local_df(
        spark, rows, "dataset string, sensor string, importance double"
    )


def _compute_accuracy(latest_df: DataFrame, truth: DataFrame) -> DataFrame:
    eval_df = join_truth(latest_df, truth).withColumn(
        "actual", clip_rul(col("truth_rul"))
    )
    eval_df = eval_df.filter(col("actual").isNotNull())
    is_covered = col("actual").between(col("lower_bound"), col("upper_bound"))
    interval_metrics = eval_df.groupBy(DATASET_COL).agg(
        avg(is_covered.cast("int")).alias("coverage"),
        avg(col("upper_bound") - col("lower_bound")).alias("mean_width"),
    )
    return evaluation.metrics(eval_df, [DATASET_COL]).join(
        interval_metrics, DATASET_COL
    )
