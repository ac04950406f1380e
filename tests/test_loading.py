"""Test loading raw text files into the labelled tables that feed the silver and gold layers."""

from pathlib import Path

import pytest
from fleetlife.plans import loading
from fleetlife.sources import files
from tests.comparing import to_sorted_tuples
from tests.settings import override_spark_conf


@pytest.fixture
def raw(tmp_path) -> Path:
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    # Synthetic data, including the malformed line.
    lines = [
        "7 1 0.1 0.2 100 1.5  ",
        "7 2 0.3 0.2 100 0.0  \r",
        "3 1 0.1 0.2 100 4.5",
        "3 2 0.2 0.2 100 2,5",
        "",
        "3 3 0.1 0.2 100 9.0",
        "7 2 0.3 0.2 100 6.5",
    ]
    for name in ("train_A.txt", "test_A.txt"):
        (raw_dir / name).write_text("\n".join(lines))
    (raw_dir / "RUL_A.txt").write_text("10 \n\n20 \n")
    return raw_dir


def test_train_rul_is_zero_at_last_cycle(spark, raw):
    loaded = loading.load_dataset(spark, str(raw), "A")
    assert to_sorted_tuples(
        loaded.cycles, "engine_id", "time_cycles", "sensor_1", "rul"
    ) == [
        (3, 1, 4.5, 2),
        (3, 3, 9.0, 0),
        (7, 1, 1.5, 1),
        (7, 2, 6.5, 0),
    ]
    assert loaded.cycles.columns[-2:] == ["sensor_1", "rul"]
    assert to_sorted_tuples(loaded.rejected, "file_name", "reason") == [
        ("train_A.txt", "bad_reading")
    ]
    assert loaded.report[:3] == (4, 2, None)


def test_ground_truth_is_joined_to_test_engines_by_position(spark, raw):
    loaded = loading.load_dataset(spark, str(raw), "A", "test")
    assert to_sorted_tuples(loaded.cycles, "engine_id", "rul") == [
        (3, 10),
        (3, 12),
        (7, 20),
        (7, 21),
    ]
    assert not loaded.report.truth_mismatch


def test_reports_incomplete_ground_truth(spark, raw, tmp_path):
    (raw / "RUL_A.txt").write_text("10\n")
    layer = loading.load_folder(spark, str(raw), "test", str(tmp_path / "loaded"))
    assert to_sorted_tuples(
        loading.build_load_report(layer), "n_truth_lines", "truth_mismatch"
    ) == [(1, True)]
    assert to_sorted_tuples(layer.read("A").filter("engine_id = 7"), "rul") == [
        (None,),
        (None,),
    ]


def test_missing_file_or_unknown_split_raises(spark, raw):
    with pytest.raises(FileNotFoundError, match="train_B.txt"):
        loading.load_dataset(spark, str(raw), "B")
    with pytest.raises(ValueError, match="validation"):
        loading.load_dataset(spark, str(raw), "A", "validation")


def test_preserves_line_order_across_input_partitions(spark, raw):
    (raw / "test_A.txt").write_text("".join(f"{n % 100} 1 {n}\n" for n in range(300)))
    (raw / "RUL_A.txt").write_text("".join(f"{1000 + n}\n" for n in range(100)))
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": 150}):
        cycles = loading.load_dataset(spark, str(raw), "A", "test").cycles
        actual = to_sorted_tuples(cycles, "engine_id", "operational_setting_1", "rul")
    assert actual == [(n, 200 + n, 1000 + n) for n in range(100)]
