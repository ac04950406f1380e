"""Small input tables covering edge cases. All data is synthetic."""

from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlife.schema import READING_COLS
from fleetlife.sources.tables import SCHEMAS

# A dataset name that needs escaping in paths, patterns and SQL.
SPECIAL_CHARS_NAME = "it's [a] 100% {fleet}"
_START_TIME = datetime(2025, 3, 1, 23, 30, tzinfo=UTC)
_INVALID_READINGS = [None, nan, inf, -inf]


def write_tables(output_dir: Path, seed: int = 7) -> str:
    rng = np.random.default_rng(seed)
    train_rows = _make_cycles(
        rng,
        {
            "main": {
                **{engine: range(1, 12 + 3 * engine) for engine in range(2, 12)},
                -4: range(1, 21),
                13: [1],
                14: [0],
                15: [3, 4],
                # Gaps create single-row segments, which are shorter than any window.
                16: [*range(1, 30), *range(40, 400, 13), *range(400, 430), 10**6],
                17: range(-9, 8),
                2**62: range(1, 160),
            },
            SPECIAL_CHARS_NAME: {
                engine: range(1, 9 + engine % 3) for engine in range(1, 8)
            },
            "007": {1: range(1, 7), 2: range(1, 5)},
            "one row": {5: [9]},
            "void": {engine: range(1, 2 + engine) for engine in range(1, 6)},
        },
    )
    test_rows = _make_cycles(
        rng,
        {
            "main": {
                2: range(1, 12),
                3: range(1, 31),
                9: [1, 2, 50, 51],
                70: [5],
                71: [10**6 + 1],
            },
            SPECIAL_CHARS_NAME: {1: range(1, 6), 4: range(2, 4)},
            "007": {1: range(1, 3)},
            "void": {1: [1, 2]},
            "untrained": {1: range(1, 4)},
        },
    )
    test_rows[3]["sensor_2"], test_rows[4]["sensor_3"], test_rows[5]["sensor_1"] = (
        inf,
        1e4,
        None,
    )
    tables = {
        "train_cycles": _shuffle_with_duplicates(rng, train_rows),
        "test_cycles": _shuffle_with_duplicates(rng, test_rows),
        "cycle_feed": _shuffle_with_duplicates(rng, _make_messages(rng)),
        "model_predictions": _shuffle_with_duplicates(rng, _make_predictions(rng)),
        "raw_lines": _make_line_rows(_make_telemetry_files(rng)),
        "rul_lines": _make_line_rows(_RUL_FILES),
        "dataset_catalog": [
            {"dataset": "main", "source_kind": "tables", "operating_conditions": 1},
            *(
                {"dataset": name, "source_kind": "files"}
                for name in ("a", "b_1", "junk", "lost")
            ),
        ],
    }
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _make_readings(rng: np.random.Generator, wear: float) -> dict:
    row = {
        name: round(100 * i + (i % 3 - 1) * 4 * wear + rng.normal(), 2)
        for i, name in enumerate(READING_COLS)
    }
    return row | {
        "operational_setting_1": float(rng.choice([-0.0, 0.0, 0.5, 20.0])),
        "operational_setting_2": rng.choice([0.25, 0.5] * 8 + _INVALID_READINGS),
        "operational_setting_3": 100.0,
        "sensor_1": 518.67,
        "sensor_5": float(rng.choice([21.6, 21.61], p=[0.9, 0.1])),
        "sensor_6": -2 * row["sensor_3"],
        "sensor_7": rng.choice([row["sensor_7"]] * 4 + _INVALID_READINGS),
        "sensor_8": None,
        "sensor_9": row["sensor_9"] + 1e6,
        "sensor_10": row["sensor_10"] if rng.random() < 0.06 else nan,
        "sensor_11": row["sensor_11"] if wear < 0.5 else 1300.1,
        "sensor_12": row["sensor_12"] + 500 * (rng.random() < 0.02),
        "sensor_13": row["sensor_13"] if wear > 0.6 else None,
    }


def _make_cycles(rng: np.random.Generator, engines_by_dataset: dict) -> list[dict]:
    return [
        {"dataset": dataset, "engine_id": engine, "time_cycles": cycle}
        | _make_readings(rng, n / len(cycles))
        | (dict.fromkeys(READING_COLS, nan) if dataset == "void" else {})
        for dataset, engines in engines_by_dataset.items()
        for engine, cycles in engines.items()
        for n, cycle in enumerate(cycles, start=1)
    ]


def _shuffle_with_duplicates(rng: np.random.Generator, rows: list[dict]) -> list[dict]:
    return list(rng.permutation(rows + rows[::7] + rows[:1] * 30))


def _make_messages(rng: np.random.Generator) -> list[dict]:
    return [
        {
            "message_id": i,
            "received_at": _START_TIME + timedelta(hours=int(rng.integers(4))),
            "recorded_at": _START_TIME - timedelta(minutes=17 * i) if i % 11 else None,
            "dataset": [
                "main",
                "main",
                "main",
                SPECIAL_CHARS_NAME,
                "void",
                "untrained",
            ][i % 6],
            "engine_id": int(rng.choice([2, 3, 88])) if i % 23 else None,
            "time_cycles": int(rng.integers(8, 40)) if i % 29 else None,
            **_make_readings(rng, rng.uniform(-1, 2)),
            **({"sensor_2": nan} if i % 13 == 0 else {}),
        }
        for i in range(240)
    ]


def _make_predictions(rng: np.random.Generator) -> list[dict]:
    targets = [0, 1, 25, 50, 51, 100, 101, 125, 150, 151, -3, None]
    records = [
        (
            "main",
            model,
            split,
            actual,
            round((actual or 0) + rng.normal(scale=noise_std), 1),
        )
        for model in ("ridge", "Ridge", "random_forest")
        for split, noise_std in (("train", 3), ("validation", 25), ("test", 10))
        for actual in targets * 4
    ]
    records += [
        ("main", "ridge", "test", 40, value)
        for value in (*_INVALID_READINGS, 1e5, -300.0)
    ]
    records += [
        ("tied", model, "validation", 10, 12.0) for model in ("a", "lasso", "ridge")
    ]
    records += [("flat", "lasso", "train", 0, 2.0)] * 3 + [
        ("none", "lasso", "train", None, 1.0)
    ]
    columns = ["dataset", "model_name", "split_name", "actual", "predicted"]
    return [
        dict(zip(columns, record, strict=True))
        | {
            "prediction_id": i,
            "scored_at": _START_TIME + timedelta(minutes=i % 60),
            "engine_id": i % 13,
            "time_cycles": i % 5,
        }
        for i, record in enumerate(records)
    ]


def _make_telemetry_files(rng: np.random.Generator) -> dict[str, list[str]]:
    def make_valid_lines(engines: dict) -> list[str]:
        rows = _make_cycles(rng, {"": engines})
        lines = [" ".join(map(str, list(row.values())[1:])) + "  " for row in rows]
        return [line.replace("nan", "NaN").replace("None", "") for line in lines]

    # Synthetic, deliberately malformed lines.
    malformed_lines = [
        "engine cycle a b",
        " 1 2 3",
        "7",
        "7\t8 1.0",
        "-1 2 3",
        "1234567890123456789 1",
        "\ufeff1 1 1",
        "\u0661 2 3",
        "1 2" + " 0.5" * 25,
        *(f"1 2 {token} 4" for token in "nan Inf +inf 1,5 2.0f 1d 0x1F . 1e".split()),
        "1 2 3\r4",
        "1 2 3\u00a0",
    ]
    edge_case_lines = [
        "",
        " \t\r",
        "003 0099 +1.5E+2  .5 5. -inf NaN 1e999\r",
        "3 100",
        "1 2 9.5 \t",
    ]
    return {
        "train_a.txt": malformed_lines
        + make_valid_lines({1: range(1, 25), 2: range(1, 31)})
        + make_valid_lines({1: [3]}),
        "test_a.txt": make_valid_lines({10: range(1, 4), 9: range(1, 6), 1: [2]})
        + edge_case_lines
        + malformed_lines,
        "train_b_1.txt": make_valid_lines({1: range(1, 6)}) + edge_case_lines,
        "test_b_1.txt": make_valid_lines({4: range(1, 3)}),
        f"train_{SPECIAL_CHARS_NAME}.txt": make_valid_lines({1: range(1, 9)}),
        "test_no truth.txt": make_valid_lines({1: [1]}),
        "train_junk.txt": malformed_lines,
        "Train_a.txt": make_valid_lines({1: [1]}) + [""],
        "train_a.txt.bak": make_valid_lines({1: [1]}),
    }


_RUL_FILES = {
    "RUL_main.txt": ["112 ", "", " 0007\t\r", "n/a", "200"],
    f"RUL_{SPECIAL_CHARS_NAME}.txt": ["5", "6", "-7", "1 2"],
    "RUL_a.txt": ["10 ", " ", "x", "030"],
    "RUL_b_1.txt": ["8"],
    "rul_007.txt": ["1"],
}


def _make_line_rows(lines_by_file: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": 3 * i, "line_text": line}
        for name, lines in lines_by_file.items()
        for i, line in reversed(list(enumerate(lines)))
    ]
