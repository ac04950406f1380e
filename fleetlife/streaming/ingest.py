"""Ingest raw lines and messages into cycle tables, handling out-of-order arrival."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlife.operators import feed
from fleetlife.schema import CYCLE_KEY
from fleetlife.sources import raw_format
from fleetlife.sources.store import UpsertTable
from fleetlife.streaming.sinks import StreamingTable, start


def ingest_lines(
    lines_df: DataFrame, output: str, every: str | None = None
) -> StreamingTable:
    """Parse streamed lines into `{output}/cycles`, routing invalid ones to `{output}/rejected`."""
    spark = lines_df.sparkSession
    cycles_table = UpsertTable(
        spark, f"{output}/cycles", raw_format.PARSED_KEY, ["line_no"]
    )
    rejected_table = UpsertTable(
        spark, f"{output}/rejected", ["line_no", "file_name"], ["reason"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_table.upsert(raw_format.get_rejected_lines(batch_df))
        cycles_table.upsert(raw_format.parse_valid_lines(batch_df))

    return StreamingTable(start(lines_df, output, upsert_batch, every), cycles_table)


def ingest_messages(
    messages_df: DataFrame, output: str, every: str | None = None
) -> StreamingTable:
    """Upsert the latest message for each cycle into `{output}/cycles`."""
    store = MessageStore(messages_df.sparkSession, output)
    query = start(
        messages_df, output, lambda batch_df, batch_id: store.add(batch_df), every
    )
    return StreamingTable(query, store.cycles)


class MessageStore:
    """Stores the latest message per cycle and quarantines those missing an engine or cycle key."""

    def __init__(self, spark: SparkSession, output: str, bucket_by: Sequence[str] = ()):
        self.cycles = UpsertTable(
            spark, f"{output}/cycles", CYCLE_KEY, feed.PRECEDENCE_COLUMNS, bucket_by
        )
        self.rejected = UpsertTable(
            spark, f"{output}/rejected", ["message_id"], ["received_at"]
        )

    def add(self, messages_df: DataFrame) -> None:
        self.rejected.upsert(feed.filter_unkeyed_messages(messages_df))
        self.cycles.upsert(feed.filter_keyed_messages(messages_df))
