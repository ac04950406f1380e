"""Lookup tables for joining per-group statistics back onto the source rows."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from fleetlife.runtime import MAX_BROADCAST_ROWS, to_arrow_table, checkpoint

_MAX_BROADCAST_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class Lookup:
    """A materialised table with one or a few rows per group, whose size determines the join strategy.

    A small table is broadcast. A large one uses a shuffle join, where adaptive query execution
    splits any skewed partitions on the other side.
    """

    table: DataFrame
    keys: list[str]
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Checkpoint the table, and collect it to the driver if it is small enough to broadcast."""
        spark = table.sparkSession
        table = checkpoint(table)
        head = table.limit(MAX_BROADCAST_ROWS.of(spark) + 1).toArrow()
        if _can_broadcast(spark, head):
            return cls(
                spark.createDataFrame(head, table.schema), list(keys), is_small=True
            )
        return cls(table, list(keys), is_small=False)

    @classmethod
    def of_rows(
        cls,
        spark: SparkSession,
        rows: Sequence[Sequence],
        schema: str,
        keys: Sequence[str],
    ) -> "Lookup":
        """Build a lookup from local rows of fitted parameters. No Spark job is needed to size it."""
        table = to_arrow_table(rows, schema)
        return cls(
            spark.createDataFrame(table, schema),
            list(keys),
            _can_broadcast(spark, table),
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup table onto `df`, the left side of an inner, left, semi or anti join."""
        return df.join(
            broadcast(self.table) if self.is_small else self.table, self.keys, how
        )


def _can_broadcast(spark: SparkSession, table: pa.Table) -> bool:
    return (
        table.num_rows <= MAX_BROADCAST_ROWS.of(spark)
        and table.nbytes <= _MAX_BROADCAST_BYTES
    )
