"""Incremental batch updates to the telemetry and feature tables of engines in service."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetlife.functions.readings import nan_to_null, transform_columns
from fleetlife.operators import feed, history
from fleetlife.operators.lookup import Lookup
from fleetlife.operators.segments import deduplicate_cycles
from fleetlife.runtime import SEGMENT_CYCLES, checkpoint, temp_storage_scope
from fleetlife.schema import (
    CYCLE_COL,
    ENGINE_KEY,
    get_reading_columns,
    get_sensor_columns,
)
from fleetlife.sources.store import VersionedTable

TRACKED_FEATURES = (history.Feature("rolling_mean", 10), history.Feature("ewma", 10))


def cycle_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a table bucketed by engine and segment, so updates rewrite only affected buckets."""
    segment_expr = f"{CYCLE_COL} div {SEGMENT_CYCLES.of(spark)}"
    return VersionedTable(spark, path, [*feed.ENGINE_BUCKET_KEY, segment_expr])


def store_cycles(table: VersionedTable, cycles: DataFrame) -> None:
    """Initialize a telemetry table with deduplicated cycles, converting NaN to null."""
    table.overwrite(
        transform_columns(
            deduplicate_cycles(cycles), get_reading_columns(cycles.columns), nan_to_null
        )
    )


def merge_feed(
    table: VersionedTable, messages: DataFrame, quarantine: VersionedTable
) -> None:
    """Atomically upsert messages into the affected buckets, quarantining those without a key."""
    quarantine.overwrite(
        feed.filter_unkeyed_messages(messages).dropDuplicates(["message_id"])
    )
    buckets = table.buckets_of(feed.filter_keyed_messages(messages))
    merged_df = feed.upsert_messages(table.read(buckets), messages)
    table.replace_buckets(
        buckets, merged_df, {"message_id": None, "change_kind": "untouched"}
    )


def store_features(
    table: VersionedTable,
    cycles: DataFrame,
    features: Sequence[history.Feature] = TRACKED_FEATURES,
) -> None:
    """Initialize a feature table with one row per cycle and one column per sensor and feature."""
    features_df = _compute_features(cycles, features).withColumn(
        "refreshed", lit(False)
    )
    # Averages compress poorly. Pass a size estimate, as too few buckets would force a second write.
    table.overwrite(
        features_df, expected_bytes=8 * len(features_df.columns) * cycles.count()
    )


def refresh_features(
    table: VersionedTable,
    cycles: DataFrame,
    messages: DataFrame,
    features: Sequence[history.Feature] = TRACKED_FEATURES,
) -> None:
    """Recompute features for the engines in `messages`, and replace their rows in a feature table.

    `cycles` is the existing telemetry, which may already include some of the messages. A late or
    corrected cycle affects every later row of its engine, so all rows of that engine are replaced
    and flagged as `refreshed`. The refresh is idempotent.
    """
    with temp_storage_scope(table.spark):
        changed_engines = Lookup.of(
            feed.filter_keyed_messages(messages).select(*ENGINE_KEY).distinct(),
            ENGINE_KEY,
        )
        histories = checkpoint(
            feed.upsert_messages(
                deduplicate_cycles(changed_engines.join(cycles)), messages
            )
        )
        refreshed_df = _compute_features(histories, features).withColumn(
            "refreshed", lit(True)
        )
        buckets = table.buckets_of(histories)
        unmatched_df = changed_engines.join(table.read(buckets), "left_anti")
        unchanged_df = unmatched_df.withColumn("refreshed", lit(False))
        table.replace_buckets(
            buckets, unchanged_df.unionByName(refreshed_df), {"refreshed": False}
        )


def _compute_features(
    cycles: DataFrame, features: Sequence[history.Feature]
) -> DataFrame:
    feature_specs = list(product(get_sensor_columns(cycles.columns), features))
    return history.feature_table(cycles, feature_specs).drop("last_cycle")
