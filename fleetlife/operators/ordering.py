"""Row numbers, running aggregates and top-k rows within groups of any size.

A plain window function processes a whole group in one task. To avoid that, a large table is first
range-partitioned into slices of consecutive rows. Windows are evaluated within each slice, and a
table with one row per group and slice propagates the aggregates across slices.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lit,
    spark_partition_id,
    zeroifnull,
)

from fleetlife.runtime import SLICE_ROWS, checkpoint, get_shuffle_partitions

SLICE = "_slice"


def range_partition(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Checkpoint the rows and, if they are too many for one task, add a range partition ID as `SLICE`.

    Rows with equal `by` and `order` values share a slice. The second checkpoint pins the sampled
    range bounds, so that every later stage and every retried task sees the same slices.
    """
    spark, df = rows.sparkSession, checkpoint(rows)
    n_slices = math.ceil(df.count() / SLICE_ROWS.of(spark))
    if n_slices <= 1:
        return df
    partitioned = df.repartitionByRange(
        max(n_slices, get_shuffle_partitions(spark)), *by, *order
    )
    return checkpoint(partitioned.withColumn(SLICE, spark_partition_id()))


def with_running_sums(
    df: DataFrame, by: Sequence[str], order: Sequence[str], exprs: Mapping[str, Column]
) -> DataFrame:
    """Add each expression's inclusive running sum as `{name}` and its group sum as `{name}_total`.

    `df` must come from `range_partition`, or have a `SLICE` column that is non-decreasing in `order`.
    """
    return _with_running_aggregate(
        df,
        by,
        order,
        exprs,
        F.sum,
        lambda current, offset: current + zeroifnull(offset),
    )


def with_running_maxima(
    df: DataFrame, by: Sequence[str], order: Sequence[str], exprs: Mapping[str, Column]
) -> DataFrame:
    """Like `with_running_sums`, but add the running maximum and the group maximum."""
    return _with_running_aggregate(df, by, order, exprs, F.max, greatest)


def numbered(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group as the bigint column `name`."""
    ranked = with_running_sums(
        range_partition(rows, by, order), by, order, {name: lit(1)}
    )
    return ranked.select(*rows.columns, name)


def top_k_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int, name: str
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in the column `name`.

    For `k` up to 1,000, Spark limits each partition to `k` rows per group before the shuffle.
    For a larger `k`, the caller must bound the group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(name, row_number).filter(col(name) <= k)


def get_latest_rows(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the highest values in the `precedence` columns."""
    return top_k_per_group(
        rows, key, [desc(name) for name in precedence], 1, "_rank"
    ).drop("_rank")


def _with_running_aggregate(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    exprs: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    has_slices = SLICE in df.columns
    group_window = Window.partitionBy(*by)
    slice_window = Window.partitionBy(*by, SLICE) if has_slices else group_window
    running_window = slice_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_df = df.withColumns(
        {name: aggregate(expr).over(running_window) for name, expr in exprs.items()}
    )
    if not has_slices:
        return running_df.withColumns(
            {
                f"{name}_total": aggregate(expr).over(group_window)
                for name, expr in exprs.items()
            }
        )

    preceding_window = group_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_aggregates = (
        df.groupBy(*by, SLICE)
        .agg(*(aggregate(expr).alias(name) for name, expr in exprs.items()))
        .select(
            *by,
            SLICE,
            *(
                aggregate(name).over(preceding_window).alias(f"_past_{name}")
                for name in exprs
            ),
            *(
                aggregate(name).over(group_window).alias(f"{name}_total")
                for name in exprs
            ),
        )
    )
    return (
        running_df.join(slice_aggregates, [*by, SLICE])
        .withColumns({name: combine(col(name), col(f"_past_{name}")) for name in exprs})
        .drop(*(f"_past_{name}" for name in exprs))
    )
