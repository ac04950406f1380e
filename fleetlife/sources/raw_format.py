"""Parsers for raw telemetry and ground-truth RUL files.

A telemetry line contains the engine ID, the cycle and 24 readings, separated by single spaces. A
RUL line contains one integer and is matched to an engine only by its position in the file.

Input DataFrames have `file_name`, `line_text` and a column that orders the lines within a file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    regexp_extract,
    rtrim,
    size,
    when,
)

from fleetlife.operators.ordering import get_latest_rows, numbered
from fleetlife.schema import CYCLE_COL, DATASET_COL, ENGINE_COL, READING_COLS, SPLIT_COL

# File name and line patterns. \z, unlike $, doesn't match before a trailing newline.
_WHITESPACE = " \t\n\v\f\r"
_TELEMETRY_FILE_PATTERN = r"(?s)^(train|test)_(.+)\.txt\z"
_RUL_FILE_PATTERN = r"(?s)^RUL_(.+)\.txt\z"
_INTEGER_PATTERN = r"[0-9]{1,18}"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_VALID_KEY_PATTERN = rf"^{_INTEGER_PATTERN} {_INTEGER_PATTERN}(?: |\z)"
_READING_PATTERN = rf" (?:{_DECIMAL_PATTERN}|NaN|inf|-inf)?+"
_VALID_LINE_PATTERN = rf"^{_INTEGER_PATTERN} {_INTEGER_PATTERN}(?:{_READING_PATTERN}){{0,{len(READING_COLS)}}}+\s*+\z"
_N_FIELDS = 2 + len(READING_COLS)

PARSED_KEY = [ENGINE_COL, CYCLE_COL, SPLIT_COL, DATASET_COL]


def get_rejected_lines(lines: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Return the lines that fail validation, unchanged, with the first matching `reason`.

    The reasons are 'unknown_file', 'too_many_fields', 'bad_key' and 'bad_reading'. Blank lines,
    lines with missing trailing readings and duplicate cycles are not rejected.
    """
    reason = (
        when(~col("file_name").rlike(_TELEMETRY_FILE_PATTERN), "unknown_file")
        .when(
            size(F.split(_trimmed_line(), " ", _N_FIELDS + 1)) > _N_FIELDS,
            "too_many_fields",
        )
        .when(~_trimmed_line().rlike(_VALID_KEY_PATTERN), "bad_key")
        .otherwise("bad_reading")
    )
    invalid_lines = lines.filter(~_is_valid_line() & (_trimmed_line() != ""))
    return invalid_lines.select(
        "file_name", order_col, reason.alias("reason"), "line_text"
    )


def parse_valid_lines(lines: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Parse valid lines into typed rows. NaN, empty and missing readings become null."""
    tokenized_lines = lines.filter(_is_valid_line()).select(
        regexp_extract("file_name", _TELEMETRY_FILE_PATTERN, 1).alias(SPLIT_COL),
        regexp_extract("file_name", _TELEMETRY_FILE_PATTERN, 2).alias(DATASET_COL),
        order_col,
        F.split(_trimmed_line(), " ").alias("fields"),
    )
    return tokenized_lines.selectExpr(
        SPLIT_COL,
        DATASET_COL,
        f"try_cast(get(fields, 0) AS bigint) AS {ENGINE_COL}",
        f"try_cast(get(fields, 1) AS bigint) AS {CYCLE_COL}",
        order_col,
        *(
            f"nanvl(try_cast(get(fields, {index}) AS double), null) AS {name}"
            for index, name in enumerate(READING_COLS, start=2)
        ),
    )


def parse_cycles(lines: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Parse lines and deduplicate by file, engine and cycle, keeping the last valid line."""
    return get_latest_rows(parse_valid_lines(lines, order_col), PARSED_KEY, [order_col])


def parse_rul_lines(lines: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Parse non-blank RUL file lines into `dataset`, 1-based `position_no` and `truth_rul`.

    A malformed line gets a null `truth_rul` but keeps its position, so later engines stay aligned.
    """
    rul_text = btrim("line_text", lit(_WHITESPACE))
    parsed_lines = lines.filter(
        col("file_name").rlike(_RUL_FILE_PATTERN) & (rul_text != "")
    ).select(
        regexp_extract("file_name", _RUL_FILE_PATTERN, 1).alias(DATASET_COL),
        order_col,
        when(
            rul_text.rlike(rf"^{_INTEGER_PATTERN}\z"), rul_text.try_cast("long")
        ).alias("truth_rul"),
    )
    return numbered(parsed_lines, [DATASET_COL], [order_col], "position_no").drop(
        order_col
    )


def check_dataset_completeness(
    expected_datasets: DataFrame, lines: DataFrame, rul_lines: DataFrame
) -> DataFrame:
    """Report whether each expected dataset has all three files and one RUL line per test engine."""
    split = regexp_extract("file_name", _TELEMETRY_FILE_PATTERN, 1)
    engine_id = regexp_extract("line_text", f"^({_INTEGER_PATTERN}) ", 1).try_cast(
        "long"
    )
    telemetry_counts = (
        lines.filter(
            col("file_name").rlike(_TELEMETRY_FILE_PATTERN) & (_trimmed_line() != "")
        )
        .groupBy(
            regexp_extract("file_name", _TELEMETRY_FILE_PATTERN, 2).alias(DATASET_COL)
        )
        .agg(
            count_if(split == "train").alias("n_train_lines"),
            count_if(split == "test").alias("n_test_lines"),
            count_distinct(when(split == "test", engine_id)).alias("n_test_engines"),
        )
    )
    rul_counts = (
        rul_lines.filter(
            col("file_name").rlike(_RUL_FILE_PATTERN) & (_trimmed_line() != "")
        )
        .groupBy(regexp_extract("file_name", _RUL_FILE_PATTERN, 1).alias(DATASET_COL))
        .agg(count("*").alias("n_truth_lines"))
    )
    line_count_cols = ["n_train_lines", "n_test_lines", "n_truth_lines"]
    status = (
        when(least(*line_count_cols) == 0, "missing_file")
        .when(col("n_truth_lines") != col("n_test_engines"), "truth_mismatch")
        .otherwise("complete")
    )
    return (
        expected_datasets.join(telemetry_counts, DATASET_COL, "left")
        .join(rul_counts, DATASET_COL, "left")
        .select(DATASET_COL, *line_count_cols, "n_test_engines")
        .fillna(0)
        .withColumn("status", status)
    )


def _trimmed_line() -> Column:
    return rtrim("line_text", lit(_WHITESPACE))


def _is_valid_line() -> Column:
    return col("file_name").rlike(_TELEMETRY_FILE_PATTERN) & col("line_text").rlike(
        _VALID_LINE_PATTERN
    )
