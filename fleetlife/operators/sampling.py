"""Deterministic cycle sampling and engine-level splits, both ordered by a seeded hash."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    floor,
    lit,
    sqrt,
    substring,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fleetlife.functions.keys import hash_to_fraction, seeded_hash
from fleetlife.functions.life import RUL_CAP, clip_rul
from fleetlife.operators.labels import label_failed
from fleetlife.operators.lookup import Lookup
from fleetlife.operators.ordering import SLICE, with_running_sums, top_k_per_group
from fleetlife.operators.segments import deduplicate_cycles
from fleetlife.runtime import checkpoint
from fleetlife.schema import CYCLE_COL, DATASET_COL, ENGINE_COL, ENGINE_KEY, SPLIT_COL

SEED = 42
SPLITS = ("train", "validation", "test")
# Cumulative fractions of a dataset's engines at which the train and validation splits end.
SPLIT_BOUNDS = (0.7, 0.85)


def sample_cycles(
    cycles: DataFrame, size: int = 2000, seed: int = SEED, oversampling: float = 2.0
) -> DataFrame:
    """Return up to `size` distinct cycles per dataset, choosing those with the smallest hashes.

    Hashes are uniform, so an estimated row count gives a hash threshold, and only rows below it are
    shuffled. The threshold is raised until every dataset has enough rows or is fully included.
    """
    cycle_hash = seeded_hash(seed, ENGINE_COL, CYCLE_COL)
    approx_count = approx_count_distinct(xxhash64(ENGINE_COL, CYCLE_COL)).alias(
        "_estimate"
    )
    dataset_counts = Lookup.of(
        cycles.groupBy(DATASET_COL).agg(approx_count), [DATASET_COL]
    )
    while True:
        threshold = lit(float(size * oversampling)) / col("_estimate")
        filtered_df = dataset_counts.join(cycles).filter(
            hash_to_fraction(cycle_hash) < threshold
        )
        candidates = checkpoint(deduplicate_cycles(filtered_df))
        complete_datasets = (
            candidates.groupBy(DATASET_COL).count().filter(col("count") >= size)
        )
        if (
            dataset_counts.table.filter(threshold < 1)
            .join(complete_datasets, DATASET_COL, "left_anti")
            .isEmpty()
        ):
            break
        oversampling *= 4
    sample_df = top_k_per_group(
        candidates, [DATASET_COL], [cycle_hash, ENGINE_COL, CYCLE_COL], size, "_draw"
    )
    return sample_df.select(*cycles.columns)


def assign_splits(
    cycles: DataFrame, seed: int = SEED, bounds: tuple[float, float] = SPLIT_BOUNDS
) -> DataFrame:
    """Assign each dataset's engines to train, validation and test splits in seeded hash order.

    Returns one row per engine with its `shuffle_no` and `split_name`. Whole engines are assigned
    because adjacent cycles are so similar that a row-level split would cause data leakage.
    Partitioning by hash prefix distributes the ranking of a large fleet across tasks.
    """
    if not 0 <= bounds[0] <= bounds[1] <= 1:
        raise ValueError(f"Split bounds must rise from 0 to 1, not {bounds}")
    engines = cycles.select(*ENGINE_KEY).distinct()
    hashed_df = engines.withColumn("_hash", seeded_hash(seed, ENGINE_COL)).withColumn(
        SLICE, substring("_hash", 1, 3)
    )
    ranked_df = with_running_sums(
        hashed_df, [DATASET_COL], ["_hash", ENGINE_COL], {"shuffle_no": lit(1)}
    )
    train_end, validation_end = (
        floor(bound * col("shuffle_no_total")) for bound in bounds
    )
    split = (
        when(col("shuffle_no") <= train_end, "train")
        .when(col("shuffle_no") <= validation_end, "validation")
        .otherwise("test")
    )
    return ranked_df.select(*ENGINE_KEY, "shuffle_no", split.alias(SPLIT_COL))


def with_split(cycles: DataFrame, seed: int = SEED) -> DataFrame:
    """Add the `split_name` from `assign_splits` to every row, without shuffling the rows.

    Each row's engine hash is compared with the minimum hash of each split in its dataset.
    """
    engine_hash = seeded_hash(seed, ENGINE_COL)
    min_hashes = [
        F.min(when(col(SPLIT_COL) == name, engine_hash)).alias(f"_{name}")
        for name in SPLITS[1:]
    ]
    split = (
        when(engine_hash >= col("_test"), "test")
        .when(engine_hash >= col("_validation"), "validation")
        .otherwise("train")
    )
    bounds = Lookup.of(
        assign_splits(cycles, seed).groupBy(DATASET_COL).agg(*min_hashes), [DATASET_COL]
    )
    return bounds.join(cycles).withColumn(SPLIT_COL, split).drop("_validation", "_test")


def split_cycles(cycles: DataFrame, cap: int = RUL_CAP, seed: int = SEED) -> DataFrame:
    """Return the distinct cycles of failed engines with `split_name`, `rul` and capped `target`."""
    engine_splits = assign_splits(cycles, seed).drop("shuffle_no")
    return label_failed(cycles, engine_splits).withColumn(
        "target", clip_rul(col("rul"), cap)
    )


def summarise_splits(df: DataFrame) -> DataFrame:
    """Compute sizes and target statistics per dataset and split, including empty splits."""
    target = col("target")
    engine_stats = df.groupBy(*ENGINE_KEY, SPLIT_COL).agg(
        count("*").alias("n"),
        F.sum(target.cast("double")).alias("total"),
        F.sum(target.cast("double") * target).alias("squares"),
        F.min(target).alias("lo"),
        F.max(target).alias("hi"),
    )
    # Replicate each engine across all three splits so that an empty split still has a group.
    exploded_df = engine_stats.withColumnRenamed(SPLIT_COL, "own").withColumn(
        SPLIT_COL, explode(lit(list(SPLITS)))
    )
    masked_stats = {
        name: when(col("own") == col(SPLIT_COL), col(name))
        for name in ("n", "total", "squares", "lo", "hi")
    }
    n = F.sum(masked_stats["n"])
    total = F.sum(masked_stats["total"])
    return exploded_df.groupBy(DATASET_COL, SPLIT_COL).agg(
        count(masked_stats["n"]).alias("n_engines"),
        (count(masked_stats["n"]) / count("*")).alias("engine_share"),
        zeroifnull(n).alias("n_rows"),
        (total / n).alias("target_mean"),
        sqrt(
            try_divide(F.abs(F.sum(masked_stats["squares"]) - total / n * total), n - 1)
        ).alias("target_std"),
        F.min(masked_stats["lo"]).alias("target_min"),
        F.max(masked_stats["hi"]).alias("target_max"),
    )
