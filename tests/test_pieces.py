"""Test that segment compression is lossless and reduces shuffle size."""

from math import inf, nan

import pytest
from pyspark.sql import DataFrame

from fleetlife.operators import history
from fleetlife.operators.labels import label_failed
from fleetlife.operators.pieces import decompress_segments, pack_compressed
from fleetlife.operators.segments import SEGMENT_KEY, pack
from fleetlife.runtime import SEGMENT_CYCLES, create_local_df
from fleetlife.schema import SENSOR_COLS
from fleetlife.sources.tables import CYCLE_KEY_SCHEMA
from tests.comparing import assert_same_rows
from tests.settings import override_spark_conf


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle bytes written."""

    def sum_shuffle_bytes(plan) -> int:
        metric = plan.metrics().get("shuffleBytesWritten")
        children = plan.children()
        bytes_written = metric.get().value() if metric.isDefined() else 0
        return bytes_written + sum(
            sum_shuffle_bytes(children.apply(k)) for k in range(children.size())
        )

    with override_spark_conf(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        return sum_shuffle_bytes(execution.executedPlan())


@pytest.fixture(scope="module")
def cycles(spark) -> DataFrame:
    sensor_exprs = (
        f"round(500 + randn({k}) / 3, 2) AS {sensor}"
        for k, sensor in enumerate(SENSOR_COLS)
    )
    key_exprs = "'a' AS dataset", "id div 200 AS engine_id", "id % 200 AS time_cycles"
    return spark.range(2000, numPartitions=2).selectExpr(*key_exprs, *sensor_exprs)


@pytest.mark.parametrize("n_partitions", [1, 3])
def test_compression_round_trip_is_lossless(spark, n_partitions):
    doubles = [
        None,
        nan,
        inf,
        -inf,
        1 / 3,
        5e-324,
        1.7e308,
        -518.67,
        518.67,
        0.1 + 0.2,
        2.0**63,
    ]
    longs = [None, -(2**63), 2**63 - 1, 0, 7]
    # Duplicate cycle keys have conflicting values, both within and across partitions.
    rows = [
        ("ab"[n % 2], n % 3, n % 37 - 9, doubles[n % 11], longs[n % 5])
        for n in range(400)
    ]
    rows += [("c", 1, 1, -0.0, 1), ("c", 1, 2, 0.0, 1)]
    df = create_local_df(spark, rows * 2, f"{CYCLE_KEY_SCHEMA}, `x.y` double, z bigint")
    df = df.repartition(n_partitions)
    with override_spark_conf(spark, {SEGMENT_CYCLES.setting: 16}):
        segment_dfs = decompress_segments(pack_compressed(df)), pack(df)
        actual, expected = (
            repr(segments.orderBy(SEGMENT_KEY).collect()) for segments in segment_dfs
        )
    assert actual == expected


def test_ewma_shuffles_under_one_third_of_uncompressed_bytes(cycles):
    ewma_df = history.feature_rows(cycles, SENSOR_COLS, history.ewma_features())
    assert 0 < measure_shuffle_bytes(ewma_df) < measure_shuffle_bytes(pack(cycles)) / 3


def test_compressed_labelling_returns_same_rows_with_smaller_shuffle(cycles):
    compressed_df = label_failed(cycles, compress=True)
    uncompressed_df = label_failed(cycles)
    assert_same_rows(compressed_df, uncompressed_df, tolerance=0)
    assert (
        0
        < measure_shuffle_bytes(compressed_df)
        < measure_shuffle_bytes(uncompressed_df) / 3
    )


def test_rolling_stats_of_long_histories_share_one_compressed_shuffle(
    spark, cycles, tmp_path
):
    cycles.filter("engine_id = 0 OR time_cycles < 190").write.parquet(
        f"{tmp_path}/cycles"
    )
    mixed_length_df = spark.read.parquet(f"{tmp_path}/cycles")
    with override_spark_conf(spark, {SEGMENT_CYCLES.setting: 190}):
        stats_df = history.feature_rows(mixed_length_df, SENSOR_COLS, history.rolling())
        assert (
            0
            < measure_shuffle_bytes(stats_df)
            < measure_shuffle_bytes(pack(mixed_length_df)) / 2
        )
