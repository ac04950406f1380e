"""Tests that jobs clean up their own checkpoints and leave all others intact."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetlife.queries import streams
from fleetlife.runtime import (
    checkpoint,
    run_concurrently,
    temp_storage_scope,
    get_shared_dir,
    checkpoint_to_parquet,
)
from fleetlife.sources import files


def stored(spark) -> set[str]:
    return {entry.name for entry in files.entries(spark, get_shared_dir(spark))}


@pytest.mark.parametrize("store", [checkpoint, checkpoint_to_parquet])
def test_scope_removes_only_its_own_checkpoints(spark, store):
    existing_df = store(spark.range(3))
    entries_before = stored(spark)
    with temp_storage_scope(spark):
        outer_df = store(existing_df)
        with temp_storage_scope(spark):
            run_concurrently(spark, lambda n: store(outer_df.limit(n)), [1, 2])
            assert len(stored(spark) - entries_before) == 3
        store(outer_df)
        assert len(stored(spark) - entries_before) == 2 and outer_df.count() == 3
    assert stored(spark) == entries_before and existing_df.count() == 3


def test_scope_cleans_up_after_failed_write(spark):
    entries_before = stored(spark)
    with pytest.raises(Exception, match="spoilt"), temp_storage_scope(spark):
        checkpoint(spark.range(1))
        checkpoint_to_parquet(
            spark.range(1)
            .selectExpr("if(id = 0, raise_error('spoilt'), id) AS id")
            .coalesce(1)
        )
    assert stored(spark) == entries_before


def test_scope_preserves_checkpoints_from_other_threads(spark):
    with ThreadPoolExecutor(1) as pool, temp_storage_scope(spark):
        other_thread_df = pool.submit(checkpoint, spark.range(3)).result()
    assert other_thread_df.count() == 3


def test_stream_cleans_up_micro_batch_temp_storage(spark, awkward, tmp_path):
    entries_before = stored(spark)
    assert streams.stream_engine_features(spark, awkward, str(tmp_path)).count() > 0
    assert stored(spark) == entries_before
