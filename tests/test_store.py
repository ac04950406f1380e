"""Tests that table writes are atomic and updates are idempotent."""

import pytest
from pyspark.errors import PySparkException

from fleetlife.operators.lookup import Lookup
from fleetlife.plans import updates
from fleetlife.plans.updates import cycle_table
from fleetlife.runtime import BUCKET_BYTES, create_local_df
from fleetlife.sources import files
from fleetlife.sources.store import UpsertTable, VersionedTable, load_state, save_state
from fleetlife.sources.tables import read_table, read_test_cycles
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.settings import override_spark_conf


def test_failed_overwrite_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.overwrite(spark.range(2), source="first")
    with pytest.raises(PySparkException):
        table.overwrite(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('stop')) AS id")
        )
    assert (to_sorted_tuples(table.read(), "id"), table.facts()) == (
        [(0,), (1,)],
        {"source": "first"},
    )

    table.overwrite(table.read().selectExpr("id + 5 AS id"))
    assert to_sorted_tuples(table.read(), "id") == [(5,), (6,)]
    assert table.superseded() == [f"{tmp_path}/v000001", f"{tmp_path}/v000002"]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()


def test_load_state_returns_latest_version(spark, tmp_path):
    save_state(spark, str(tmp_path), {"weight": 1})
    save_state(spark, str(tmp_path), {"weight": 0.1 + 0.2})
    assert load_state(spark, str(tmp_path)) == {"weight": 0.1 + 0.2}


def test_upserts_keep_highest_rank_per_key_and_compact(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], ["rank"])
    for rank in (3, 9, 1, 4, 9, 5, 2, 6, 8, 7):
        table.upsert(
            create_local_df(spark, [(0, rank), (rank, 0)], "key int, rank int")
        )
    assert to_sorted_tuples(table.read(), "key", "rank") == [
        (0, 9),
        *((key, 0) for key in range(1, 10)),
    ]
    assert len(table.folders()) == 3


def test_merge_feed_is_idempotent_for_readings(spark, awkward, tmp_path):
    table = cycle_table(spark, f"{tmp_path}/a")
    quarantine = VersionedTable(spark, f"{tmp_path}/b")
    messages = read_table(spark, awkward, "cycle_feed")
    updates.store_cycles(table, read_test_cycles(spark, awkward))
    updates.merge_feed(table, messages, quarantine)
    first_result = table.read()
    updates.merge_feed(table, messages, quarantine)
    assert_same_rows(
        table.read().drop("change_kind"), first_result.drop("change_kind"), tolerance=0
    )
    null_key_message_ids = [(n,) for n in range(240) if n % 23 == 0 or n % 29 == 0]
    assert to_sorted_tuples(quarantine.read(), "message_id") == null_key_message_ids


def test_refresh_features_is_idempotent(spark, awkward, tmp_path):
    table = cycle_table(spark, str(tmp_path))
    cycles = read_test_cycles(spark, awkward)
    messages = read_table(spark, awkward, "cycle_feed")
    updates.store_features(table, cycles)
    updates.refresh_features(table, cycles, messages)
    first_result = table.read()
    updates.refresh_features(table, cycles, messages)
    assert_same_rows(table.read(), first_result)


def test_single_engine_feed_rewrites_one_bucket(spark, fleets, tmp_path):
    table = cycle_table(spark, f"{tmp_path}/a")
    quarantine = VersionedTable(spark, f"{tmp_path}/b")
    messages = read_table(spark, fleets, "cycle_feed")
    updates.store_cycles(table, read_test_cycles(spark, fleets))
    updates.merge_feed(table, messages, quarantine)
    dirs_before = set(table.folders())
    n_rows = table.read().count()
    message_id = messages.dropna(subset=["engine_id", "time_cycles"]).first().message_id

    updates.merge_feed(table, messages.filter(f"message_id = {message_id}"), quarantine)
    assert len(dirs_before) == 8 and len(dirs_before - set(table.folders())) == 1
    change_counts = table.read().groupBy("change_kind", "message_id").count()
    assert set(change_counts.collect()) == {
        ("untouched", None, n_rows - 1),
        ("updated", message_id, 1),
    }


def test_write_amplification_stays_bounded_as_table_grows(spark, tmp_path):
    def measure_bytes_rewritten(n_engines: int) -> int:
        cycles = spark.range(50 * n_engines).selectExpr(
            "'a' AS dataset",
            "id div 50 AS engine_id",
            "id % 50 AS time_cycles",
            "sin(id) sensor_1",
        )
        messages = cycles.filter("engine_id < 3 AND time_cycles = 0")
        messages = messages.selectExpr(
            "*", "engine_id AS message_id", "now() AS received_at"
        )
        table = cycle_table(spark, f"{tmp_path}/{n_engines}")
        updates.store_cycles(table, cycles)
        dirs_before = table.folders()
        updates.merge_feed(
            table, messages, VersionedTable(spark, f"{tmp_path}/rejected")
        )
        change_counts = dict(table.read().groupBy("change_kind").count().collect())
        assert change_counts == {"updated": 3, "untouched": 50 * n_engines - 3}
        return sum(
            files.get_dir_size(spark, path)
            for path in table.folders()
            if path not in dirs_before
        )

    with override_spark_conf(spark, {BUCKET_BYTES.setting: 30_000}):
        small_table_bytes = measure_bytes_rewritten(500)
        large_table_bytes = measure_bytes_rewritten(5000)
    assert (
        large_table_bytes < 2 * small_table_bytes and large_table_bytes < 3 * 2 * 30_000
    )


def test_growing_table_is_rebucketed_and_keeps_highest_rank_per_key(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], ["rank"], bucket_by=["id"])
    with override_spark_conf(spark, {BUCKET_BYTES.setting: 10_000}):
        for n_rows, rank in ((10, 5), (20_000, 1), (20, 3)):
            table.upsert(
                spark.range(n_rows).selectExpr("id", f"{rank} AS rank", "sin(id) AS x")
            )
    assert dict(table.read().groupBy("rank").count().collect()) == {
        5: 10,
        3: 10,
        1: 19_980,
    }
    assert len(table.buckets_of(spark.range(20_000))) >= 16
    matched_df = table.matching(Lookup.of(spark.range(15, 16), ["id"]))
    assert (
        to_sorted_tuples(matched_df, "id", "rank") == [(15, 3)]
        and len(matched_df.inputFiles()) == 2
    )


def test_key_lookup_uses_bucket_pruning(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], ["rank"], bucket_by=["id"])
    for rank in range(9):
        table.upsert(
            spark.range(100, numPartitions=1).selectExpr("id", f"{rank} AS rank")
        )
    matched_df = table.matching(Lookup.of(spark.range(7, 8), ["id"]))
    assert matched_df.collect() == [(7, 8)]
    assert (len(matched_df.inputFiles()), len(table.read().inputFiles())) == (2, 16)


def test_old_versions_are_listed_only_if_version_hint_is_corrupt(
    spark, tmp_path, monkeypatch
):
    for version in range(1, 1001):
        (tmp_path / f"v{version:06d}").mkdir()
    table = UpsertTable(spark, str(tmp_path), ["id"], ["id"])
    table.upsert(spark.range(1))
    with monkeypatch.context() as patch:
        patch.delattr(files, "entries")
        table.upsert(spark.range(2))
    (tmp_path / "latest").write_text("v00")
    assert (table.version(), table.read().count()) == ("v001002", 2)


def test_large_feature_table_is_written_once(spark, tmp_path):
    cycles = spark.range(20_000).selectExpr(
        "'a' AS dataset",
        "id div 50 AS engine_id",
        "id % 50 AS time_cycles",
        "sin(id) sensor_1",
    )
    table = cycle_table(spark, str(tmp_path))
    with override_spark_conf(spark, {BUCKET_BYTES.setting: 20_000}):
        updates.store_features(table, cycles)
    assert (table.version(), table.read().count()) == ("v000001", 20_000)
    assert len(table.folders()) >= 16
