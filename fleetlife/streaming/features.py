"""Incrementally update the latest history features for each engine."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fleetlife.operators import feed, history
from fleetlife.operators.lookup import Lookup
from fleetlife.runtime import cached
from fleetlife.schema import ENGINE_KEY, get_sensor_columns
from fleetlife.sources.store import UpsertTable
from fleetlife.streaming.ingest import MessageStore
from fleetlife.streaming.sinks import BATCH_ID_COL, StreamingTable, start

STREAMING_FEATURES = (
    *history.rolling([10]),
    history.Feature("slope", 10),
    history.Feature("ewma", 10),
)


def start_feature_stream(
    messages_df: DataFrame,
    output: str,
    features: Sequence[history.Feature] = STREAMING_FEATURES,
    trigger_interval: str | None = None,
) -> StreamingTable:
    """Maintain one feature row per engine and sensor in `{output}/features`.

    A late or corrected cycle can change an average no matter how old it is, so bounded per-engine
    state cannot give exact results. Instead, cycles are persisted and bucketed by engine. Each
    micro-batch reads only the affected engines' buckets and recomputes their features.
    """
    spark = messages_df.sparkSession
    sensor_cols = get_sensor_columns(messages_df.columns)
    store = MessageStore(spark, output, feed.ENGINE_BUCKET_KEY)
    table = UpsertTable(
        spark, f"{output}/features", [*ENGINE_KEY, "sensor"], [BATCH_ID_COL]
    )

    def update_features(batch_df: DataFrame, batch_id: int) -> None:
        store.add(batch_df)
        engine_keys = Lookup.of(
            feed.filter_keyed_messages(batch_df).select(*ENGINE_KEY).distinct(),
            ENGINE_KEY,
        )
        with cached(store.cycles.matching(engine_keys)) as history_df:
            latest_df = history.latest_feature_rows(history_df, sensor_cols, features)
            table.upsert(latest_df.withColumn(BATCH_ID_COL, lit(batch_id).cast("long")))

    return StreamingTable(
        start(messages_df, output, update_features, trigger_interval), table
    )
