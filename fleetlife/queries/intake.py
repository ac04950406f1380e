"""Data quality checks to run on the input data before downstream processing."""

from pyspark.sql import DataFrame, SparkSession

from fleetlife.operators import engines, labels, quality
from fleetlife.runtime import create_local_df, resolve_output_dir
from fleetlife.schema import DATASET_COL
from fleetlife.sources import raw_format
from fleetlife.sources.store import VersionedTable
from fleetlife.sources.tables import (
    read_train_cycles,
    build_report_by_split,
    read_table,
    read_test_cycles,
)


def check_file_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Check file-based datasets for missing files and mismatched ground truth and engine counts."""
    expected_datasets = read_table(spark, folder, "dataset_catalog").filter(
        "source_kind = 'files'"
    )
    return raw_format.check_dataset_completeness(
        expected_datasets,
        read_table(spark, folder, "raw_lines"),
        read_table(spark, folder, "rul_lines"),
    )


def rejected_raw_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine the raw lines that can't be parsed, each with its rejection reason."""
    quarantine = VersionedTable(spark, f"{resolve_output_dir(spark, output)}/rejected")
    quarantine.overwrite(
        raw_format.get_rejected_lines(read_table(spark, folder, "raw_lines"))
    )
    return quarantine.read()


def align_truth(spark: SparkSession, folder: str) -> DataFrame:
    """Join ground truth to running engines by position, keeping unmatched rows from both sides."""
    truth = raw_format.parse_rul_lines(read_table(spark, folder, "rul_lines"))
    return labels.truth_alignment(read_test_cycles(spark, folder), truth)


def cycle_sequence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate rows and missing cycles per engine, which would distort history features."""
    return build_report_by_split(spark, folder, engines.audit_sequences)


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shape of each dataset, joined with its catalog metadata."""
    shapes = build_report_by_split(spark, folder, quality.dataset_shapes)
    enriched_df = shapes.join(
        read_table(spark, folder, "dataset_catalog"), DATASET_COL, "left"
    )
    return enriched_df.select(*shapes.columns, "operating_conditions", "fault_modes")


def missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing and infinite values, and the engines affected, per setting and sensor."""
    return build_report_by_split(spark, folder, quality.invalid_readings)


def preview_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the first five rows of each training dataset, and write the schema to a table."""
    cycles = read_train_cycles(spark, folder)
    schema_df = create_local_df(
        spark, cycles.dtypes, "column_name string, data_type string"
    )
    VersionedTable(spark, f"{resolve_output_dir(spark, output)}/columns").overwrite(
        schema_df
    )
    return quality.get_first_rows(cycles)


def approx_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each column's cardinality, to classify it as constant, discrete or continuous."""
    return quality.approx_distinct_counts(read_train_cycles(spark, folder))


def stuck_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Find each engine's sensors that repeat the same valid value for ten or more rows in a row."""
    return build_report_by_split(spark, folder, quality.detect_stuck_sensors)
