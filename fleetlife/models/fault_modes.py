"""Identification of a fleet's fault modes by clustering the sensor drift of its failed engines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    count,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    row_number,
    sqrt,
)

from fleetlife.functions.keys import operating_condition
from fleetlife.functions.readings import quote_identifier, finite_or_null
from fleetlife.models.clustering import (
    CLUSTER,
    compute_centroids,
    squared_distance,
    with_clusters,
)
from fleetlife.operators.lookup import Lookup
from fleetlife.operators.ordering import top_k_per_group
from fleetlife.operators.segments import deduplicate_cycles
from fleetlife.runtime import cached, checkpoint
from fleetlife.schema import (
    CYCLE_COL,
    CYCLE_KEY,
    DATASET_COL,
    ENGINE_COL,
    ENGINE_KEY,
    SETTING_COLS,
    get_sensor_columns,
)

MODE = "mode_no"


def compute_sensor_drifts(
    cycles_df: DataFrame, n_rows: int = 20, condition_setting: str = SETTING_COLS[0]
) -> DataFrame:
    """Compute each engine's per-sensor `drift`: mean of the last `n_rows` minus mean of the first.

    Readings are z-scored per dataset and operating condition, and constant readings map to 0.
    Invalid readings and rows without a condition are excluded. A sensor's drift is 0 if either
    window has no valid reading.
    """
    sensors = get_sensor_columns(cycles_df.columns)
    group_key = [DATASET_COL, "condition"]
    condition = operating_condition(condition_setting).alias("condition")
    with_condition_df = cycles_df.select(
        *CYCLE_KEY, condition, *map(quote_identifier, sensors)
    ).dropna(subset="condition")
    readings_expr = f"array({', '.join(map(finite_or_null, sensors))}) AS x"

    def build_array_expr(template: str) -> str:
        return f"array({', '.join(template.format(i=i) for i in range(len(sensors)))})"

    with cached(
        deduplicate_cycles(with_condition_df).selectExpr(
            *CYCLE_KEY, "condition", readings_expr
        )
    ) as readings_df:
        stddev_template = "if(min(x[{i}]) < max(x[{i}]), stddev(x[{i}]), double('inf'))"
        stats_df = readings_df.groupBy(*group_key).agg(
            expr(f"{build_array_expr('avg(x[{i}])')} AS mean"),
            expr(f"{build_array_expr(stddev_template)} AS spread"),
        )
        early_df, late_df = (
            top_k_per_group(
                readings_df, ENGINE_KEY, [order], n_rows, "_row"
            ).withColumn("late", lit(is_late))
            for order, is_late in ((asc(CYCLE_COL), False), (desc(CYCLE_COL), True))
        )
        z = expr("transform(x, (value, i) -> try_divide(value - mean[i], spread[i]))")
        standardized_df = (
            Lookup.of(stats_df, group_key)
            .join(early_df.union(late_df))
            .withColumn("z", z)
        )
        drift_template = (
            "zeroifnull(avg(if(late, z[{i}], null)) - avg(if(late, null, z[{i}])))"
        )
        return checkpoint(
            standardized_df.groupBy(*ENGINE_KEY).agg(
                expr(f"{build_array_expr(drift_template)} drift")
            )
        )


def assign_fault_modes(
    drifts_df: DataFrame, n_modes: Mapping[str, int | None]
) -> DataFrame:
    """Add each engine's `mode_no` and its `distance` from that mode's centroid.

    Modes are the clusters found by `with_clusters`, numbered from 1 in order of minimum engine ID.
    """
    clustered_df = with_clusters(drifts_df, "drift", n_modes)
    cluster_key = [DATASET_COL, CLUSTER]
    mode_number = row_number().over(
        Window.partitionBy(DATASET_COL).orderBy(F.min(ENGINE_COL))
    )
    mode_numbers_df = clustered_df.groupBy(*cluster_key).agg(mode_number.alias(MODE))
    modes_lookup = Lookup.of(
        mode_numbers_df.join(compute_centroids(clustered_df, "drift"), cluster_key),
        cluster_key,
    )
    distance = sqrt(squared_distance("drift", "centre")).alias("distance")
    return modes_lookup.join(clustered_df).select(*ENGINE_KEY, "drift", MODE, distance)


def describe_modes(engine_modes_df: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Return the engine count and mean drift per dataset, mode and sensor."""
    drift = explode(map_from_arrays(lit(list(sensors)), "drift")).alias(
        "sensor", "change"
    )
    return (
        engine_modes_df.select(DATASET_COL, MODE, drift)
        .groupBy(DATASET_COL, MODE, "sensor")
        .agg(count("*").alias("n_engines"), avg("change").alias("mean_drift"))
    )
