"""Input table schemas and readers. Each table is a Parquet file or directory, `{table}.parquet`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetlife.schema import READING_COLS, SPLIT_COL

READINGS_SCHEMA = ", ".join(f"{name} double" for name in READING_COLS)
CYCLE_KEY_SCHEMA = "dataset string, engine_id bigint, time_cycles bigint"
CYCLES_SCHEMA = f"{CYCLE_KEY_SCHEMA}, {READINGS_SCHEMA}"
LABELLED_SCHEMA = f"{CYCLES_SCHEMA}, rul bigint"
LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    # Run-to-failure engines.
    "train_cycles": CYCLES_SCHEMA,
    # Engines that are still in service.
    "test_cycles": CYCLES_SCHEMA,
    # Unparsed lines from telemetry files and ground-truth RUL files.
    "raw_lines": LINES_SCHEMA,
    "rul_lines": LINES_SCHEMA,
    # Messages from in-service engines, each with one new or corrected cycle.
    "cycle_feed": (
        f"message_id bigint, received_at timestamp, recorded_at timestamp, {CYCLES_SCHEMA}"
    ),
    # The scoring log of deployed models.
    "model_predictions": (
        "prediction_id bigint, scored_at timestamp, dataset string, model_name string, "
        "split_name string, engine_id bigint, time_cycles bigint, actual bigint, predicted double"
    ),
    # One row per known dataset.
    "dataset_catalog": (
        "dataset string, source_kind string, operating_conditions int, fault_modes int"
    ),
}


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{input_dir}/{table_name}.parquet"
    )


def read_train_cycles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the cycles of run-to-failure engines."""
    return read_table(spark, input_dir, "train_cycles")


def read_test_cycles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the cycles of in-service engines."""
    return read_table(spark, input_dir, "test_cycles")


def build_report_by_split(
    spark: SparkSession, input_dir: str, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `report_fn` to the train and test cycles and union the results with a split column."""
    train_df, test_df = (
        report_fn(read_table(spark, input_dir, f"{split}_cycles")).select(
            lit(split).alias(SPLIT_COL), "*"
        )
        for split in ("train", "test")
    )
    return train_df.union(test_df)


def read_table_stream(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream that picks up newly added files."""
    # The file stream source rejects a plain path to a single file, but accepts a glob matching it.
    path_glob = f"{input_dir}/{{{table_name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path_glob)
