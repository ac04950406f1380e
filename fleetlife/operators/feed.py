"""Ingest messages from in-service engines. Each reports one cycle and may be a duplicate or correction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from fleetlife.functions.readings import (
    nan_to_null,
    quote_identifier,
    transform_columns,
)
from fleetlife.operators.ordering import get_latest_rows
from fleetlife.schema import (
    CYCLE_COL,
    CYCLE_KEY,
    DATASET_COL,
    ENGINE_COL,
    get_reading_columns,
)

# Sort key for deduplication: the message with the highest values is the latest for its cycle.
PRECEDENCE_COLUMNS = ["received_at", "message_id"]
# Bucketing key of the stored cycles. The cast is needed because a number's hash depends on its type.
ENGINE_BUCKET_KEY = [DATASET_COL, f"bigint({ENGINE_COL})"]
_HAS_CYCLE_KEY = f"{ENGINE_COL} IS NOT NULL AND {CYCLE_COL} IS NOT NULL"


def filter_keyed_messages(feed: DataFrame) -> DataFrame:
    """Return messages with a non-null engine and cycle, converting NaN readings to null."""
    return transform_columns(
        feed.filter(_HAS_CYCLE_KEY), get_reading_columns(feed.columns), nan_to_null
    )


def filter_unkeyed_messages(feed: DataFrame) -> DataFrame:
    """Return messages with a null engine or cycle, unchanged."""
    return feed.filter(f"NOT ({_HAS_CYCLE_KEY})")


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message for each cycle."""
    return get_latest_rows(filter_keyed_messages(feed), CYCLE_KEY, PRECEDENCE_COLUMNS)


def upsert_messages(target: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the latest messages into a table with one row per cycle.

    A message overwrites all readings of its cycle, even with nulls. The result also includes each
    row's source `message_id` in this merge, and a `change_kind` of 'inserted', 'updated' or
    'untouched'.
    """
    reading_columns = get_reading_columns(target.columns)
    existing = target.select(*CYCLE_KEY, struct(*reading_columns).alias("old"))
    updates = get_latest_messages(feed).select(
        *CYCLE_KEY, "message_id", struct(*reading_columns).alias("new")
    )
    return existing.join(updates, CYCLE_KEY, "full").selectExpr(
        *CYCLE_KEY,
        *(
            f"coalesce(new, old).{quote_identifier(name)} AS {quote_identifier(name)}"
            for name in reading_columns
        ),
        "message_id",
        "CASE WHEN new IS NULL THEN 'untouched' WHEN old IS NULL THEN 'inserted' "
        "ELSE 'updated' END AS change_kind",
    )
