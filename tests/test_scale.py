"""Tests for the query plan properties required to scale to very large inputs."""

import re
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, udf, when

from fleetlife.operators import history, moments, sampling
from fleetlife.operators.engines import (
    DatasetPartitions,
    audit_sequences,
    get_final_cycles,
)
from fleetlife.operators.labels import label_failed
from fleetlife.operators.lookup import Lookup
from fleetlife.operators.ordering import SLICE, numbered, range_partition
from fleetlife.operators.segments import max_segment_offset, pack
from fleetlife.queries import intake, lives, training
from fleetlife.runtime import (
    MAX_BROADCAST_ROWS,
    SEGMENT_CYCLES,
    SLICE_ROWS,
    get_shared_dir,
)
from fleetlife.schema import CYCLE_KEY
from fleetlife.sources.tables import read_train_cycles
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.settings import override_spark_conf

AUTO_BROADCAST_DISABLED = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_executed_plan(df: DataFrame) -> str:
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


def count_sensor_scans(plan: str) -> int:
    """Count the file scans that read a sensor column. A reused exchange doesn't repeat its scan."""
    return len(re.findall(r"FileScan parquet \[[^\]]*sensor_", plan))


@pytest.fixture
def rig(spark) -> DataFrame:
    """Return a skewed dataset: a single engine with 200,000 cycles."""
    return spark.range(200_000).selectExpr(
        "'a' AS dataset",
        "id div 200000 AS engine_id",
        "id AS time_cycles",
        "sin(id) AS sensor_1",
    )


@pytest.mark.parametrize(
    "analysis",
    [
        lives.rul_labels,
        lives.clip_impact,
        intake.cycle_sequence_audit,
        training.split_summary,
    ],
)
def test_key_only_analyses_prune_sensor_columns(spark, fleets, analysis):
    assert count_sensor_scans(get_executed_plan(analysis(spark, fleets))) == 0


@pytest.mark.parametrize("analysis", [lives.last_cycles])
@pytest.mark.parametrize("slice_rows", [2, SLICE_ROWS.default])
def test_readings_are_scanned_once(spark, awkward, analysis, slice_rows):
    with override_spark_conf(
        spark, {SEGMENT_CYCLES.setting: 8, SLICE_ROWS.setting: slice_rows}
    ):
        assert count_sensor_scans(get_executed_plan(analysis(spark, awkward))) == 1


def test_planning_history_features_runs_one_single_stage_job(spark, rig):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "planning")
    try:
        history.with_features(rig, history.ewma_features())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    (job_id,) = tracker.getJobIdsForGroup("planning")
    assert len(tracker.getJobInfo(job_id).stageIds) == 1


def test_max_segment_offset_handles_positive_and_negative_cycles(rig):
    negated_df = rig.withColumn("time_cycles", -col("time_cycles"))
    short_filter = "time_cycles < 4096"
    assert list(
        map(max_segment_offset, [rig, negated_df, rig.where(short_filter)])
    ) == [48, 48, 0]


def test_labelling_scans_keys_and_readings_once_each(spark, awkward):
    assert (
        get_executed_plan(label_failed(read_train_cycles(spark, awkward))).count(
            "FileScan"
        )
        == 2
    )


def test_engine_filter_is_pushed_down_to_scan(spark, fleets):
    with override_spark_conf(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert "EqualTo(engine_id,1)" in get_executed_plan(
            lives.engine_trajectory(spark, fleets, 1)
        )


@pytest.mark.parametrize(
    "job",
    [
        label_failed,
        lambda cycles: history.with_features(cycles, history.ewma_features()),
    ],
)
def test_long_history_is_spread_across_partitions(spark, rig, job):
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        partition_counts = job(rig).groupBy(spark_partition_id()).count()
        sizes = [size for (size,) in to_sorted_tuples(partition_counts, "count")]
    assert sum(sizes) == 200_000 and max(sizes) < 60_000


@pytest.mark.parametrize("job", [label_failed, get_final_cycles, audit_sequences])
def test_results_are_independent_of_segment_and_slice_size(spark, rig, job):
    # The longest gap in the cycle sequence spans entire slices.
    cycles = rig.where("time_cycles < 300 AND time_cycles NOT BETWEEN 215 AND 260")
    expected = job(cycles).toPandas()
    with override_spark_conf(spark, {SEGMENT_CYCLES.setting: 4, SLICE_ROWS.setting: 3}):
        assert_same_rows(job(cycles), expected)


def test_state_propagation_depth_adapts_to_longest_history(spark, rig):
    def get_plan(n_cycles: int) -> str:
        cycles = rig.where(col("time_cycles") < n_cycles)
        return get_executed_plan(history.with_features(cycles, history.ewma_features()))

    with override_spark_conf(spark, {SEGMENT_CYCLES.setting: 4, SLICE_ROWS.setting: 3}):
        one_segment, one_slice, two_slices = map(get_plan, (4, 12, 13))
    assert "Window" not in one_segment and "Window" in one_slice
    assert SLICE not in one_slice and SLICE in two_slices


def test_pack_deduplicates_identical_rows(rig):
    duplicates_df = rig.withColumns(
        {"time_cycles": lit(1), "sensor_1": lit(float("nan"))}
    )
    assert to_sorted_tuples(pack(duplicates_df).selectExpr("size(rows) AS n"), "n") == [
        (1,)
    ]


def test_large_group_is_range_partitioned_for_row_numbering(spark, rig):
    with override_spark_conf(spark, {SLICE_ROWS.setting: 20_000}):
        slice_sizes = (
            range_partition(rig, ["dataset"], ["time_cycles"]).groupBy(SLICE).count()
        )
        assert max(to_sorted_tuples(slice_sizes, "count")) < (40_000,)
        ranked_df = numbered(rig, ["dataset"], ["time_cycles"], "place")
        assert ranked_df.where("place = time_cycles + 1").count() == 200_000


def test_lookup_is_broadcast_only_within_row_limit(spark):
    with override_spark_conf(
        spark, {MAX_BROADCAST_ROWS.setting: 10, **AUTO_BROADCAST_DISABLED}
    ):
        for size, is_broadcast in ((10, True), (11, False)):
            joined_df = Lookup.of(spark.range(size), ["id"]).join(spark.range(100))
            assert ("Broadcast" in get_executed_plan(joined_df), joined_df.count()) == (
                is_broadcast,
                size,
            )


def test_large_lookup_is_computed_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)
    lookup_df = spark.range(50).select(
        udf(lambda n: udf_calls.add(1) or n, "long")("id").alias("id")
    )
    with override_spark_conf(spark, {MAX_BROADCAST_ROWS.setting: 10}):
        assert (
            Lookup.of(lookup_df, ["id"]).join(spark.range(100)).count()
            == udf_calls.value
            == 50
        )


def test_selecting_a_dataset_uses_partition_pruning(spark, awkward):
    main_df = DatasetPartitions(read_train_cycles(spark, awkward))["main"]
    assert re.search(r"PartitionFilters: \[[^\]]*_folder", get_executed_plan(main_df))


@pytest.mark.parametrize("key", CYCLE_KEY)
@pytest.mark.parametrize(
    "job",
    [
        label_failed,
        lambda cycles: history.with_features(cycles, history.lag_features()),
    ],
)
def test_null_key_fails_the_job(rig, job, key):
    cycles = rig.limit(3).withColumn(key, when(col("sensor_1") != 0, col(key)))
    with pytest.raises(PySparkException, match=f"null {key}"):
        job(cycles).collect()


def test_sample_is_complete_when_oversampling_is_too_low(spark, awkward):
    cycles = read_train_cycles(spark, awkward)
    sample_df = sampling.sample_cycles(cycles, 20, oversampling=0.1)
    assert_same_rows(sample_df, sampling.sample_cycles(cycles, 20, oversampling=1000))
    assert sample_df.where("dataset = 'main'").count() == 20


def test_moments_pass_wide_rows_to_python_as_one_array_column(spark, monkeypatch):
    column_counts = []
    original_reduce = moments.reduce_moments

    def spy_reduce_moments(df, *args):
        column_counts.append(len(df.columns))
        return original_reduce(df, *args)

    monkeypatch.setattr(moments, "reduce_moments", spy_reduce_moments)
    column_exprs = (f"id * {k} AS `times.{k}`" for k in range(150))
    wide_df = spark.range(5).selectExpr(
        "'a' AS dataset", "nullif(id, 2) AS gaps", *column_exprs
    )
    (summary,) = moments.column_moments(
        wide_df, ["dataset"], wide_df.columns[1:]
    ).values()
    assert column_counts == [2] and summary.n_missing.tolist() == [1] + [0] * 150
    assert summary.mean[1:] == pytest.approx([2 * k for k in range(150)])
    assert moments.column_moments(wide_df, ["dataset"], [])["a",].n == 5


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))
