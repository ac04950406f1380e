"""Read raw text files, preserving each line's source file and order."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from fleetlife.runtime import create_local_df, union_all
from fleetlife.sources import files

FILE_SPLITS = ("train", "test")
_LINES_SCHEMA = "file_name string, position struct<part: string, block: bigint, row: bigint>, line_text string"


def get_telemetry_file_name(dataset: str, split: str) -> str:
    """Return the file name for a dataset's run-to-failure ('train') or in-service ('test') data."""
    if split not in FILE_SPLITS:
        raise ValueError(f"The split must be one of {FILE_SPLITS}, not {split!r}")
    return f"{split}_{dataset}.txt"


def get_rul_file_name(dataset: str) -> str:
    """Return the name of the ground-truth RUL file for a dataset's in-service engines."""
    return f"RUL_{dataset}.txt"


def list_datasets(spark: SparkSession, input_dir: str, split: str) -> list[str]:
    """List the datasets that have a telemetry file for `split` in `input_dir`."""
    prefix, suffix = get_telemetry_file_name("*", split).split("*")
    if not files.exists(spark, input_dir):
        raise FileNotFoundError(f"No such folder: {input_dir}")
    pattern = re.compile(f"{re.escape(prefix)}(.+){re.escape(suffix)}", re.DOTALL)
    matches = (
        pattern.fullmatch(entry.name) for entry in files.entries(spark, input_dir)
    )
    return [match[1] for match in matches if match]


def read_lines(
    spark: SparkSession, input_dir: str, file_names: Sequence[str]
) -> DataFrame:
    """Read the given files into `file_name`, `position` and `line_text` columns.

    A large file is split across tasks, and no task knows how many lines precede its block, so
    `position` is a sort key rather than a line number. A name may also refer to a directory, whose
    part files are ordered by name.
    """
    position = struct(
        col("_metadata.file_name").alias("part"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
    )

    def read_file(name: str) -> DataFrame:
        if not files.exists(spark, f"{input_dir}/{name}"):
            raise FileNotFoundError(f"No such file: {input_dir}/{name}")
        return spark.read.text(
            files.escape_glob(f"{input_dir}/{name}"), lineSep="\n"
        ).select(
            lit(name).alias("file_name"),
            position.alias("position"),
            col("value").alias("line_text"),
        )

    return (
        union_all(map(read_file, file_names))
        if file_names
        else create_local_df(spark, [], _LINES_SCHEMA)
    )
