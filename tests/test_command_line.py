"""Tests for the CLI commands, run in the shared test Spark session."""

import pytest

from fleetlife.__main__ import main
from fleetlife.queries.catalog import discover_analyses


def test_list_describes_every_analysis(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_analyses()
    )


def test_load_prints_dataset_summary(spark, tmp_path, capsys):
    (tmp_path / "train_A.txt").write_text("1 1 0.5\n1 2 0.7\n")
    main(["load", str(tmp_path), str(tmp_path / "loaded"), "--dataset", "A"])
    assert "|A|2|1|" in capsys.readouterr().out.replace(" ", "")


def test_run_rejects_unknown_analysis():
    with pytest.raises(SystemExit):
        main(["run", "nothing", "tables"])
