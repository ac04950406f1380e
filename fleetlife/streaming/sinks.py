"""Streaming sinks that write to versioned tables.

Spark replays the last micro-batch after a restart. Every sink here uses only idempotent upserts,
so no input is lost or double-counted.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from fleetlife.runtime import temp_storage_scope
from fleetlife.sources.store import UpsertTable

BATCH_ID_COL = "batch_id"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamingTable(NamedTuple):
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: UpsertTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read().drop(BATCH_ID_COL)


def start(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch, checkpointing to `{output}/checkpoint`.

    `trigger_interval` is a duration such as '1 minute'. If omitted, the query processes all
    available data and then stops. Intermediate results are cleaned up after each micro-batch.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temp_storage_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_with_cleanup
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_aggregate_sink(
    agg_df: DataFrame,
    key_cols: Sequence[str],
    output: str,
    trigger_interval: str | None,
) -> StreamingTable:
    """Upsert the latest row for each group of a streaming aggregation into `{output}/figures`.

    There is no watermark, so late data is always accepted and state never expires. Unless the
    session configures a state store, RocksDB is used to keep state on disk, off the executor heap.
    """
    spark = agg_df.sparkSession
    table = UpsertTable(spark, f"{output}/figures", key_cols, [BATCH_ID_COL])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df.withColumn(BATCH_ID_COL, lit(batch_id).cast("long")))

    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        return StreamingTable(
            start(agg_df, output, upsert_batch, trigger_interval), table
        )
    # The query copies the session config on start, so the override can be unset afterwards.
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        return StreamingTable(
            start(agg_df, output, upsert_batch, trigger_interval), table
        )
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
