"""Test helper for measuring how many times a job scans its input."""

from pyspark import Accumulator
from pyspark.sql import DataFrame


def with_row_counter(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Return the rows of `df` unchanged, adding the row count to `rows_read` on every scan."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)
