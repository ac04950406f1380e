"""Streaming jobs. Each processes all available input and returns its output table.

Rerunning a job with the same `output` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetlife.models.cycle_model import CycleModel
from fleetlife.operators.scaling import fit_ranges
from fleetlife.runtime import resolve_output_dir
from fleetlife.schema import CYCLE_KEY, ENGINE_KEY, READING_COLS, SENSOR_COLS
from fleetlife.sources.store import save_state
from fleetlife.sources.tables import read_train_cycles, read_table_stream
from fleetlife.streaming import features, ingest, monitoring, scoring


def stream_raw_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse incoming raw lines into a typed table, quarantining malformed lines."""
    lines = read_table_stream(spark, folder, "raw_lines")
    return ingest.ingest_lines(lines, resolve_output_dir(spark, output)).result()


def stream_cycle_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest version of each cycle, handling late, duplicate and corrected messages."""
    cycles = ingest.ingest_messages(
        _read_feed_stream(spark, folder), resolve_output_dir(spark, output)
    ).result()
    return cycles.select(
        *CYCLE_KEY, "message_id", "received_at", "recorded_at", *READING_COLS
    )


def stream_engine_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute each engine's time-series features as of its latest cycle."""
    job = features.start_feature_stream(
        _read_feed_stream(spark, folder), resolve_output_dir(spark, output)
    )
    rolling_exprs = [
        f"rolling_{stat}_10 AS {stat}_10" for stat in ("mean", "min", "max", "std")
    ]
    return job.result().selectExpr(
        *ENGINE_KEY,
        "sensor",
        "last_cycle",
        "n_cycles",
        *rolling_exprs,
        "slope_10",
        "ewma_10",
    )


def stream_sensor_drift(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute daily counts of readings that are invalid or outside the training range."""
    ranges = fit_ranges(read_train_cycles(spark, folder), SENSOR_COLS)
    job = monitoring.monitor_sensors(
        _read_feed_stream(spark, folder), ranges, resolve_output_dir(spark, output)
    )
    return job.result()


def stream_rul_scoring(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train and save a ridge model, then use it to predict RUL for each incoming cycle."""
    output = resolve_output_dir(spark, output)
    save_state(
        spark,
        f"{output}/model",
        CycleModel.fit(read_train_cycles(spark, folder)).to_dict(),
    )
    job = scoring.score_messages(
        _read_feed_stream(spark, folder), f"{output}/model", output
    )
    return job.result().drop("received_at")


def stream_model_metrics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute daily accuracy metrics for each model from the prediction log stream."""
    prediction_log = read_table_stream(spark, folder, "model_predictions")
    return monitoring.monitor_models(
        prediction_log, resolve_output_dir(spark, output)
    ).result()


def _read_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_stream(spark, folder, "cycle_feed")
