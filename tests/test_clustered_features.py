"""Test that clustering features by sensor, which reduces storage size, yields the same rows."""

from math import inf, nan

import duckdb
import pytest
from pyspark.sql.functions import spark_partition_id

from fleetlife.operators import history
from fleetlife.runtime import SEGMENT_CYCLES, create_local_df
from fleetlife.sources.tables import CYCLE_KEY_SCHEMA
from tests.comparing import to_sorted_tuples
from tests.settings import override_spark_conf

SCHEMA = f"{CYCLE_KEY_SCHEMA}, z double, `x.y` int"
KEY_EXPRS = "'a' AS dataset", "id div 200 AS engine_id", "id % 200 AS time_cycles"
FEATURES = [
    *history.rolling(),
    *history.lag_features(),
    *history.trend(),
    *history.ewma_features(),
]


@pytest.mark.parametrize("segment_cycles", [8, SEGMENT_CYCLES.default])
def test_clustering_preserves_exact_values(spark, segment_cycles):
    # These faulty readings are synthetic test data.
    doubles = [
        None,
        nan,
        inf,
        -inf,
        1 / 3,
        -0.0,
        1e12,
        -518.67,
        518.67,
        518.68,
        0.1 + 0.2,
    ]
    rows = [
        ("ab"[n % 2], n % 3, n // 2 - 9, doubles[n % 11], n % 7 or None)
        for n in range(400)
    ]
    cycles = create_local_df(spark, [*rows, *rows, ("c", 2**40, 1, None, None)], SCHEMA)
    with override_spark_conf(spark, {SEGMENT_CYCLES.setting: segment_cycles}):
        feature_dfs = (
            history.feature_rows(cycles, ["z", "x.y"], FEATURES, c)
            for c in (True, False)
        )
        actual, expected = (
            list(map(repr, to_sorted_tuples(df, *df.columns))) for df in feature_dfs
        )
    assert len(actual) == 802
    assert actual == expected


@pytest.mark.parametrize("rows, sensors", [([], ["z"]), ([("a", 1, 1, 2.0, 3)], [])])
def test_returns_no_rows_without_readings(spark, rows, sensors):
    cycles = create_local_df(spark, rows, SCHEMA)
    assert (
        history.feature_rows(cycles, sensors, FEATURES, clustered=True).collect() == []
    )


def test_long_history_is_split_into_single_sensor_partitions(spark):
    cycles = create_local_df(spark, [("a", 1, n, n / 7, n) for n in range(400)], SCHEMA)
    with override_spark_conf(
        spark, {SEGMENT_CYCLES.setting: 8, "spark.sql.shuffle.partitions": 6}
    ):
        features_df = history.feature_rows(
            cycles, ["z", "x.y"], history.rolling(), clustered=True
        )
        partitions_df = features_df.select(
            spark_partition_id().alias("task"), "sensor"
        ).distinct()
        assert to_sorted_tuples(partitions_df, "task", "sensor") == list(
            enumerate(["z"] * 3 + ["x.y"] * 3)
        )
