"""Daily health metrics for sensors and models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetlife.functions.keys import utc_day
from fleetlife.operators import evaluation
from fleetlife.operators.lookup import Lookup
from fleetlife.operators.profiling import unpivot_sensors
from fleetlife.operators.scaling import unpivot_ranges
from fleetlife.schema import DATASET_COL
from fleetlife.streaming.sinks import StreamingTable, start_aggregate_sink


def monitor_sensors(
    messages_df: DataFrame,
    ranges_df: DataFrame,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingTable:
    """Count invalid and out-of-range readings per dataset, recording day and sensor.

    `ranges_df` comes from `scaling.fit_ranges`; out-of-range counts are null for sensors without a
    range. Redelivered messages are deduplicated, and messages without `recorded_at` are dropped.
    """
    group_cols = [DATASET_COL, "utc_day", "sensor"]
    dated_df = messages_df.filter("recorded_at IS NOT NULL").withColumn(
        "utc_day", utc_day("recorded_at")
    )
    readings_df = unpivot_sensors(
        dated_df.dropDuplicates(["message_id"]), [DATASET_COL, "utc_day"]
    )
    metrics_df = (
        Lookup.of(unpivot_ranges(ranges_df, "sensor"), [DATASET_COL, "sensor"])
        .join(readings_df, "left")
        .groupBy(*group_cols)
        .agg(
            expr("count(value) AS n_valid"),
            expr("count_if(value IS NULL) AS n_invalid"),
            expr("avg(value) AS mean_value"),
            expr("if(count(lo) > 0, count_if(value < lo), null) AS n_below"),
            expr("if(count(hi) > 0, count_if(value > hi), null) AS n_above"),
        )
    )
    return start_aggregate_sink(metrics_df, group_cols, output, trigger_interval)


def monitor_models(
    log_df: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingTable:
    """Maintain metrics per model, split and day from a streaming scoring log."""
    group_cols = [*evaluation.RUN_KEY, "utc_day"]
    clean_df = evaluation.clean_scoring_log(log_df).withColumn(
        "utc_day", utc_day("scored_at")
    )
    return start_aggregate_sink(
        evaluation.metrics(clean_df, group_cols), group_cols, output, trigger_interval
    )
