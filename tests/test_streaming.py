"""Tests that streaming jobs match the batch result despite micro-batch boundaries and restarts."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetlife.queries import streams
from fleetlife.sources.store import UpsertTable, VersionedTable
from fleetlife.sources.tables import read_table_stream
from fleetlife.streaming import ingest
from tests.comparing import assert_same_rows, to_sorted_tuples

STREAMS = [
    (streams.stream_raw_ingest, "raw_lines"),
    (streams.stream_cycle_upsert, "cycle_feed"),
    (streams.stream_engine_features, "cycle_feed"),
    (streams.stream_sensor_drift, "cycle_feed"),
    (streams.stream_rul_scoring, "cycle_feed"),
    (streams.stream_model_metrics, "model_predictions"),
]


@pytest.mark.parametrize("job, source", STREAMS)
def test_recovers_from_crash_with_out_of_order_batches(
    spark, awkward, tmp_path, monkeypatch, job, source
):
    source_table = pq.read_table(f"{awkward}/{source}.parquet")
    batch_indices = np.array_split(
        np.random.default_rng(3).permutation(source_table.num_rows), 3
    )
    shutil.copy(f"{awkward}/train_cycles.parquet", tmp_path)
    (tmp_path / f"{source}.parquet").mkdir()

    def write_batch_and_run(batch_id: int):
        pq.write_table(
            source_table.take(batch_indices[batch_id]),
            tmp_path / f"{source}.parquet/{batch_id}.parquet",
        )
        return job(spark, str(tmp_path), str(tmp_path / "output"))

    def upsert_then_crash(table, changes, original_upsert=UpsertTable.upsert):
        original_upsert(table, changes)
        raise InterruptedError

    write_batch_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_crash)
        write_batch_and_run(1)
    assert_same_rows(write_batch_and_run(2), job(spark, awkward))


def test_long_running_stream_quarantines_malformed_lines(spark, awkward, tmp_path):
    lines = read_table_stream(spark, awkward, "raw_lines")
    stream = ingest.ingest_lines(lines, str(tmp_path), every="1 second")
    try:
        stream.query.processAllAvailable()
        assert stream.query.isActive
    finally:
        stream.query.stop()
    reasons = to_sorted_tuples(
        VersionedTable(spark, f"{tmp_path}/rejected").read(), "reason"
    )
    assert set(reasons) == {
        ("unknown_file",),
        ("too_many_fields",),
        ("bad_key",),
        ("bad_reading",),
    }
