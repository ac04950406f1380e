"""Label cycles with remaining useful life (RUL)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    try_divide,
    when,
)

from fleetlife.functions.life import RUL_CAP, clip_rul
from fleetlife.functions.readings import quote_identifier
from fleetlife.operators.engines import get_last_cycles
from fleetlife.operators.lookup import Lookup
from fleetlife.operators.ordering import numbered
from fleetlife.operators.pieces import deduplicate_compressed
from fleetlife.operators.segments import SEGMENT_KEY, deduplicate_cycles, with_segment
from fleetlife.schema import CYCLE_COL, DATASET_COL, ENGINE_COL, ENGINE_KEY


def label_failed(
    cycles: DataFrame, engines: DataFrame | None = None, compress: bool = False
) -> DataFrame:
    """Deduplicate the cycles of run-to-failure engines and add `rul`, which is 0 at the last cycle.

    Deduplication and labelling share a single shuffle of the readings. `engines` is an optional
    table with one row per engine, whose columns are joined onto the cycles. `compress` applies
    lossless compression to the shuffle. It prevents column pruning, so it suits jobs that keep
    every column.
    """
    segments = (
        with_segment(cycles)
        .groupBy(*SEGMENT_KEY)
        .agg(F.max(CYCLE_COL).alias(CYCLE_COL))
    )
    last_cycles = get_last_cycles(segments)
    if engines is not None:
        last_cycles = last_cycles.join(engines, ENGINE_KEY)
    # Referencing each segment's max cycle keeps both join sides' plans alike, so they share one scan.
    last_cycle = greatest(CYCLE_COL, "last_cycle")
    segment_metadata = (
        segments.join(last_cycles, ENGINE_KEY)
        .withColumn("last_cycle", last_cycle)
        .drop(CYCLE_COL)
    )
    rul = col("last_cycle") - col(CYCLE_COL)
    deduplicate = deduplicate_compressed if compress else deduplicate_cycles
    return (
        deduplicate(cycles, segment_metadata).withColumn("rul", rul).drop("last_cycle")
    )


def label_running(cycles: DataFrame, truth: DataFrame) -> DataFrame:
    """Deduplicate the cycles of engines stopped before failure and add `rul`.

    `truth` holds each engine's ground-truth RUL at its last recorded cycle. `rul` is null for
    engines without ground truth.
    """
    engines = join_truth(get_last_cycles(cycles), truth).select(
        *ENGINE_KEY, "truth_rul"
    )
    return (
        label_failed(cycles, engines)
        .withColumn("rul", col("rul") + col("truth_rul"))
        .drop("truth_rul")
    )


def join_truth(engines: DataFrame, truth: DataFrame, how: str = "left") -> DataFrame:
    """Join the i-th smallest engine ID of each dataset to the ground-truth row at `position_no` i."""
    ranked_engines = numbered(engines, [DATASET_COL], [ENGINE_COL], "position_no")
    return ranked_engines.join(truth, [DATASET_COL, "position_no"], how)


def truth_alignment(cycles: DataFrame, truth: DataFrame) -> DataFrame:
    """Return the match status of every position that has an engine or a ground-truth row.

    Ground truth for datasets with no cycles is ignored.
    """
    datasets = Lookup.of(cycles.select(DATASET_COL).distinct(), [DATASET_COL])
    truth_rows = datasets.join(truth).withColumn("has_line", lit(True))
    status = (
        when(isnull(ENGINE_COL), "no_engine")
        .when(isnull("has_line"), "no_truth")
        .when(isnull("truth_rul"), "unreadable")
        .otherwise("matched")
    )
    return join_truth(get_last_cycles(cycles), truth_rows, "full").select(
        DATASET_COL,
        "position_no",
        ENGINE_COL,
        "last_cycle",
        "truth_rul",
        status.alias("status"),
    )


def with_clipped_rul(
    labelled: DataFrame, cap: int = RUL_CAP, label: str = "rul"
) -> DataFrame:
    """Add `{label}_clipped`, the training target."""
    return labelled.withColumn(
        f"{label}_clipped", clip_rul(col(quote_identifier(label)), cap)
    )


def with_life_fraction(labelled: DataFrame) -> DataFrame:
    """Add `cycle_norm`, the elapsed fraction of the engine's lifetime; null if the lifetime is 0."""
    return labelled.withColumn(
        "cycle_norm", try_divide(CYCLE_COL, col(CYCLE_COL) + col("rul"))
    )


def clipping_summary(labelled: DataFrame, cap: int = RUL_CAP) -> DataFrame:
    """Count the cycles and engines whose RUL exceeds `cap`, per dataset."""
    return (
        labelled.groupBy(*ENGINE_KEY)
        .agg(count("*").alias("cycles"), count_if(col("rul") > cap).alias("clipped"))
        .groupBy(DATASET_COL)
        .agg(
            F.sum("cycles").alias("n_rows"),
            F.sum("clipped").alias("n_clipped"),
            (F.sum("clipped") / F.sum("cycles")).alias("share_clipped"),
            count_if(col("clipped") > 0).alias("n_engines_clipped"),
        )
    )
