"""Load raw text files into labelled tables."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fleetlife.operators.labels import label_failed, label_running
from fleetlife.runtime import (
    run_concurrently,
    create_local_df,
    temp_storage_scope,
    checkpoint_to_parquet,
)
from fleetlife.schema import CYCLE_KEY, ENGINE_COL, READING_COLS
from fleetlife.sources import files, raw_format, text_files
from fleetlife.sources.layers import Layer

_log = logging.getLogger(__name__)


class LoadReport(NamedTuple):
    """Load statistics for one file.

    `n_truth_lines` is None for failed engines, which need no ground truth file.
    """

    n_records: int
    n_engines: int
    n_truth_lines: int | None
    empty_columns: list[str]

    @property
    def truth_mismatch(self) -> bool:
        return self.n_truth_lines not in (None, self.n_engines)


class LoadedDataset(NamedTuple):
    """One file's labelled cycles (all-null columns dropped), rejected lines and load report."""

    cycles: DataFrame
    rejected: DataFrame
    report: LoadReport


def load_dataset(
    spark: SparkSession, folder: str, dataset: str, split: str = "train"
) -> LoadedDataset:
    """Parse and label `{folder}/{split}_{dataset}.txt`.

    'train' engines ran until failure. 'test' engines are labelled from `RUL_{dataset}.txt`, and
    get a null label if it has no parseable line for them. Raises FileNotFoundError if the
    telemetry file is missing, and ValueError for any other split.
    """
    lines = text_files.read_lines(
        spark, folder, [text_files.get_telemetry_file_name(dataset, split)]
    )
    parsed = checkpoint_to_parquet(
        raw_format.parse_cycles(lines, "position").select(*CYCLE_KEY, *READING_COLS)
    )
    if split == "train":
        labelled = label_failed(parsed)
        n_truth_lines = None
    else:
        truth = read_truth(spark, folder, dataset)
        labelled = label_running(parsed, truth)
        n_truth_lines = truth.count()

    n_records, n_engines, *non_null_counts = parsed.selectExpr(
        "count(*)",
        f"count(DISTINCT {ENGINE_COL})",
        *(f"count({name})" for name in READING_COLS),
    ).first()
    empty_cols = [
        name
        for name, count in zip(READING_COLS, non_null_counts, strict=True)
        if count == 0
    ]
    report = LoadReport(n_records, n_engines, n_truth_lines, empty_cols)
    _log.info("%s %s has %d cycles of %d engines", dataset, split, n_records, n_engines)
    if report.truth_mismatch:
        _log.warning(
            "%s has %d engines but %d truth lines", dataset, n_engines, n_truth_lines
        )
    rejected = raw_format.get_rejected_lines(lines, "position")
    return LoadedDataset(labelled.drop(*empty_cols), rejected, report)


def read_truth(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Read a dataset's ground truth RUL file, returning an empty DataFrame if it is missing."""
    file_name = text_files.get_rul_file_name(dataset)
    file_names = [file_name] if files.exists(spark, f"{folder}/{file_name}") else []
    return raw_format.parse_rul_lines(
        text_files.read_lines(spark, folder, file_names), "position"
    )


def load_folder(
    spark: SparkSession,
    folder: str,
    split: str,
    output: str,
    datasets: Sequence[str] | None = None,
) -> Layer:
    """Load the given datasets (default: all found in `folder`) into the layer `{output}/cycles`.

    Rejected lines are quarantined in the layer `{output}/rejected`.
    """
    layer = Layer(spark, f"{output}/cycles")
    quarantine = Layer(spark, f"{output}/rejected")

    def ingest_dataset(dataset: str) -> None:
        with temp_storage_scope(spark):
            loaded = load_dataset(spark, folder, dataset, split)
            quarantine.table(dataset).overwrite(loaded.rejected)
            layer.overwrite(dataset, loaded.cycles, report=loaded.report._asdict())

    if datasets is None:
        datasets = text_files.list_datasets(spark, folder, split)
    run_concurrently(spark, ingest_dataset, datasets)
    return layer


def build_load_report(layer: Layer) -> DataFrame:
    """Return record counts and data quality issues for each dataset written by `load_folder`."""
    reports = {
        name: LoadReport(**layer.table(name).facts()["report"])
        for name in layer.datasets()
    }
    return create_local_df(
        layer.spark,
        [
            (dataset, *report, report.truth_mismatch)
            for dataset, report in reports.items()
        ],
        "dataset string, n_records bigint, n_engines bigint, n_truth_lines bigint, "
        "empty_columns array<string>, truth_mismatch boolean",
    )
