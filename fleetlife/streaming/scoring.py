"""Predict remaining useful life (RUL) for cycles as they arrive."""

from pyspark.sql import DataFrame

from fleetlife.models.cycle_model import CycleModel
from fleetlife.operators import feed
from fleetlife.schema import CYCLE_KEY
from fleetlife.sources.store import UpsertTable, load_state
from fleetlife.streaming.sinks import StreamingTable, start


def score_messages(
    messages_df: DataFrame,
    model_path: str,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingTable:
    """Score each cycle's latest message with a saved `CycleModel` into `{output}/estimates`."""
    spark = messages_df.sparkSession
    model = CycleModel.from_dict(load_state(spark, model_path))
    scored_df = model.predict(feed.filter_keyed_messages(messages_df))
    predictions_df = scored_df.select(*CYCLE_KEY, *feed.PRECEDENCE_COLUMNS, "predicted")
    table = UpsertTable(
        spark, f"{output}/estimates", CYCLE_KEY, feed.PRECEDENCE_COLUMNS
    )
    query = start(
        predictions_df,
        output,
        lambda batch_df, batch_id: table.upsert(batch_df),
        trigger_interval,
    )
    return StreamingTable(query, table)
