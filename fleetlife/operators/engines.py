"""Engine-level aggregations and filters. The input may contain duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lag,
    lit,
    sort_array,
    xxhash64,
)

from fleetlife.operators.lookup import Lookup
from fleetlife.operators.ordering import (
    SLICE,
    numbered,
    with_running_sums,
    top_k_per_group,
)
from fleetlife.operators.segments import (
    SEGMENT,
    SEGMENT_KEY,
    join_segment_metadata,
    with_slice,
    pack,
    segment_sizes,
    with_segment,
)
from fleetlife.runtime import checkpoint_to_parquet
from fleetlife.schema import CYCLE_COL, DATASET_COL, ENGINE_COL, ENGINE_KEY


class DatasetPartitions:
    """Rows written once to Parquet, partitioned by dataset so that reads can prune partitions."""

    def __init__(self, rows: DataFrame):
        self._rows = checkpoint_to_parquet(
            rows.withColumn("_folder", xxhash64(DATASET_COL)), "_folder"
        )

    def all(self) -> DataFrame:
        return self._rows.drop("_folder")

    def __getitem__(self, dataset: str) -> DataFrame:
        partition_df = self._rows.filter(col("_folder") == xxhash64(lit(dataset)))
        return partition_df.filter(col(DATASET_COL) == dataset).drop("_folder")


def dataset_names(rows: DataFrame) -> list[str]:
    """Return the distinct dataset names in sorted order."""
    return sorted(
        row[DATASET_COL] for row in rows.select(DATASET_COL).distinct().collect()
    )


def get_last_cycles(cycles: DataFrame) -> DataFrame:
    """Return one row per engine with its `last_cycle`. Duplicate rows don't affect the result."""
    return cycles.groupBy(*ENGINE_KEY).agg(F.max(CYCLE_COL).alias("last_cycle"))


def get_engine_sizes(cycles: DataFrame) -> DataFrame:
    """Return one row per engine with its last cycle as `lifetime` and its distinct cycle count."""
    return (
        segment_sizes(cycles)
        .groupBy(*ENGINE_KEY)
        .agg(F.max("end_cycle").alias("lifetime"), F.sum("n_cycles").alias("n_cycles"))
    )


def filter_first_engines(
    cycles: DataFrame, n_engines: int, engines: DataFrame | None = None
) -> DataFrame:
    """Keep the rows of the `n_engines` engines with the lowest IDs in each dataset.

    A first scan selects the engines from the key columns. An upper bound on their IDs then lets the
    second scan skip other row groups. Pass `engines`, with one row per engine, to avoid the first.
    """
    keys = (
        cycles.select(*ENGINE_KEY).distinct()
        if engines is None
        else engines.select(*ENGINE_KEY)
    )
    selected = Lookup.of(
        top_k_per_group(keys, [DATASET_COL], [ENGINE_COL], n_engines, "_rank"),
        ENGINE_KEY,
    )
    (max_engine_id,) = selected.table.agg(F.max(ENGINE_COL)).first()
    return selected.join(cycles.filter(col(ENGINE_COL) <= max_engine_id), "left_semi")


def lifetimes(cycles: DataFrame) -> DataFrame:
    """Return each engine's row number within its dataset, last cycle and distinct cycle count."""
    return numbered(
        get_engine_sizes(cycles), [DATASET_COL], [ENGINE_COL], "engine_no"
    ).select(*ENGINE_KEY, "engine_no", "lifetime", "n_cycles")


def get_final_cycles(cycles: DataFrame, n_rows: int = 100) -> DataFrame:
    """Return the last `n_rows` distinct cycles of each engine. `recency` is 1 for the latest."""
    sizes = with_slice(segment_sizes(cycles))
    last_segments = (
        with_running_sums(sizes, ENGINE_KEY, [SEGMENT], {"seen": col("n_cycles")})
        .selectExpr(*SEGMENT_KEY, "seen_total - seen AS rows_after")
        .filter(col("rows_after") < n_rows)
    )
    return (
        join_segment_metadata(pack(cycles), last_segments)
        .selectExpr(
            "*", f"posexplode(slice(reverse(rows), 1, int({n_rows} - rows_after)))"
        )
        .selectExpr(*ENGINE_KEY, "col.*", "int(rows_after + pos + 1) AS recency")
    )


def audit_sequences(cycles: DataFrame) -> DataFrame:
    """Count each engine's duplicate rows and missing cycles, and find its longest gap."""
    gaps_sql = "transform(seen, (cycle, i) -> if(i = 0, 0, cycle - seen[i - 1] - 1))"
    segment_audits = (
        with_segment(cycles)
        .groupBy(*SEGMENT_KEY)
        .agg(
            sort_array(collect_set(CYCLE_COL)).alias("seen"), count("*").alias("n_rows")
        )
        .selectExpr(
            *SEGMENT_KEY,
            "element_at(seen, 1) AS first_cycle",
            "element_at(seen, -1) AS last_cycle",
            "size(seen) AS n_cycles",
            "n_rows - size(seen) AS n_repeats",
            f"array_max({gaps_sql}) AS longest_gap",
        )
    )
    slice_audits = _merge_audits(
        with_slice(segment_audits), [*ENGINE_KEY, SLICE], SEGMENT
    )
    return _merge_audits(slice_audits, ENGINE_KEY, SLICE)


def _merge_audits(
    partial_audits: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Merge the audits of consecutive cycle ranges into one audit per group."""
    previous_end = lag("last_cycle").over(Window.partitionBy(*by).orderBy(order_col))
    return (
        partial_audits.withColumn("gap_before", col("first_cycle") - previous_end - 1)
        .groupBy(*by)
        .agg(
            expr("min(first_cycle) AS first_cycle"),
            expr("max(last_cycle) AS last_cycle"),
            expr("sum(n_cycles) AS n_cycles"),
            expr("sum(n_repeats) AS n_repeats"),
            expr("max(last_cycle) - min(first_cycle) - sum(n_cycles) + 1 AS n_lost"),
            expr("max(greatest(longest_gap, gap_before)) AS longest_gap"),
        )
    )
