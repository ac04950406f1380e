"""Data quality metrics for telemetry tables. Inputs may contain duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from fleetlife.functions.readings import (
    is_valid,
    nan_to_null,
    build_unpivot_expr,
    quote_identifier,
    transform_columns,
)
from fleetlife.operators import history
from fleetlife.operators.engines import get_engine_sizes, filter_first_engines
from fleetlife.operators.lookup import Lookup
from fleetlife.operators.ordering import top_k_per_group
from fleetlife.operators.segments import deduplicate_cycles
from fleetlife.runtime import checkpoint
from fleetlife.schema import (
    CYCLE_COL,
    CYCLE_KEY,
    DATASET_COL,
    ENGINE_COL,
    ENGINE_KEY,
    get_reading_columns,
    get_sensor_columns,
    get_setting_columns,
)

# A HyperLogLog sketch with 2**14 buckets has a relative standard error of 0.8 percent.
_SKETCH_BITS = 14


def get_first_rows(cycles: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return each dataset's first distinct rows by engine and cycle, numbered in `row_no`."""
    readings = get_reading_columns(cycles.columns)
    candidates = deduplicate_cycles(filter_first_engines(cycles, n_rows))
    first_rows = top_k_per_group(
        candidates, [DATASET_COL], [ENGINE_COL, CYCLE_COL], n_rows, "row_no"
    )
    return transform_columns(
        first_rows.select(DATASET_COL, "row_no", ENGINE_COL, CYCLE_COL, *readings),
        readings,
        nan_to_null,
    )


def delivery_count_aggregates(cycles: DataFrame) -> list[Column]:
    """Build aggregates that count delivered rows and non-empty setting and sensor columns."""

    def count_non_empty_sql(columns: list[str]) -> str:
        return " + ".join(
            ["0", *(f"int(count({nan_to_null(c)}) > 0)" for c in columns)]
        )

    return [
        count("*").alias("n_delivered"),
        expr(count_non_empty_sql(get_setting_columns(cycles.columns))).alias(
            "n_settings"
        ),
        expr(count_non_empty_sql(get_sensor_columns(cycles.columns))).alias(
            "n_sensors"
        ),
    ]


def dataset_shapes(
    cycles: DataFrame,
    engines: DataFrame | None = None,
    delivered: DataFrame | None = None,
) -> DataFrame:
    """Count delivered rows, distinct rows, engines and non-empty columns per dataset.

    Optionally pass precomputed `engines` (from `get_engine_sizes`) and `delivered`
    (`delivery_count_aggregates` per dataset). Each avoids a scan.
    """
    if delivered is None:
        delivered = cycles.groupBy(DATASET_COL).agg(*delivery_count_aggregates(cycles))
    return (
        _aggregate_dataset_sizes(cycles, engines)
        .join(delivered, DATASET_COL)
        .select(
            DATASET_COL, "n_delivered", "n_rows", "n_engines", "n_settings", "n_sensors"
        )
        .withColumn("n_columns", 2 + col("n_settings") + col("n_sensors"))
    )


def invalid_readings(cycles: DataFrame, engines: DataFrame | None = None) -> DataFrame:
    """Count missing values, infinite values and affected engines per dataset and reading column.

    Only invalid cells and the key columns are shuffled. Pass precomputed `engines` (from
    `get_engine_sizes`) to avoid a scan.
    """
    readings = get_reading_columns(cycles.columns)
    invalid_counts = (
        cycles.unpivot(CYCLE_KEY, readings, "column_name", "value")
        .filter(f"NOT {is_valid('value')}")
        .selectExpr(
            *CYCLE_KEY, "column_name", f"{nan_to_null('value')} IS NULL AS is_missing"
        )
        .distinct()
        .groupBy(DATASET_COL, "column_name")
        .agg(
            count_if("is_missing").alias("n_missing"),
            count_if(~col("is_missing")).alias("n_infinite"),
            count_distinct(ENGINE_COL).alias("n_engines_affected"),
        )
    )
    return (
        _aggregate_dataset_sizes(cycles, engines)
        .select(DATASET_COL, explode(lit(readings)).alias("column_name"), "n_rows")
        .join(invalid_counts, [DATASET_COL, "column_name"], "left")
        .fillna(0)
    )


def approx_distinct_counts(cycles: DataFrame) -> DataFrame:
    """Estimate the distinct engines and each reading column's distinct valid values per dataset.

    `is_constant` is exact. Sketches ignore duplicates, so no input rows are shuffled.
    """

    def hash_sql(column: str) -> str:
        # XXH64 is collision-free for 8-byte values. Adding 0 normalises -0.0 to 0.0.
        return (
            f"if({is_valid(column)}, xxhash64({quote_identifier(column)} + 0D), null)"
        )

    readings = get_reading_columns(cycles.columns)
    hashed_df = transform_columns(cycles, readings, hash_sql)
    fields = {
        column: {
            "n_distinct": f"hll_sketch_estimate(hll_sketch_agg({quote_identifier(column)}, {_SKETCH_BITS}))",
            "is_constant": f"coalesce(min({quote_identifier(column)}) = max({quote_identifier(column)}), false)",
        }
        for column in [ENGINE_COL, *readings]
    }
    return hashed_df.groupBy(DATASET_COL).agg(
        expr(build_unpivot_expr("column_name", fields))
    )


def detect_stuck_sensors(
    cycles: DataFrame, n_rows: int = 10, steady_share: float = 0.5
) -> DataFrame:
    """Find cycles that end a run of `n_rows` identical valid readings, per engine and sensor.

    Returns the count, first and last of these cycles for each affected engine. `frozen_share` is
    the fraction of the dataset's rows on which the sensor is stuck. `steady_by_nature` flags
    sensors stuck in more than `steady_share` of the engines, which indicates a constant or
    low-resolution signal rather than a fault.
    """
    rolling_features = [
        history.Feature(f"rolling_{stat}", n_rows) for stat in ("count", "min", "max")
    ]
    rolling_count, rolling_min, rolling_max = (
        col(feature.name) for feature in rolling_features
    )
    stuck_cycle = when(
        (rolling_count == n_rows) & (rolling_min == rolling_max), col(CYCLE_COL)
    )
    agg_funcs = {"n_frozen": count, "first_frozen": F.min, "last_frozen": F.max}
    engine_stats = checkpoint(
        history.feature_rows(
            cycles, get_sensor_columns(cycles.columns), rolling_features
        )
        .groupBy(*ENGINE_KEY, "sensor")
        .agg(
            count("*").alias("n"),
            *(func(stuck_cycle).alias(name) for name, func in agg_funcs.items()),
        )
    )
    sensor_stats = engine_stats.groupBy(DATASET_COL, "sensor").agg(
        expr("sum(n_frozen) / sum(n) AS frozen_share"),
        (expr("count_if(n_frozen > 0) / count(*)") > steady_share).alias(
            "steady_by_nature"
        ),
    )
    stuck_df = Lookup.of(sensor_stats, [DATASET_COL, "sensor"]).join(
        engine_stats.filter("n_frozen > 0")
    )
    return stuck_df.select(
        *ENGINE_KEY, "sensor", *agg_funcs, "frozen_share", "steady_by_nature"
    )


def _aggregate_dataset_sizes(cycles: DataFrame, engines: DataFrame | None) -> DataFrame:
    engines = get_engine_sizes(cycles) if engines is None else engines
    aggregates = [F.sum("n_cycles").alias("n_rows"), count("*").alias("n_engines")]
    return engines.groupBy(DATASET_COL).agg(*aggregates)
