"""Telemetry column names and helpers that classify columns by role.

Each dataset represents one fleet and is always processed independently. An engine is identified by
its dataset and engine ID, and has one row per operating cycle.
"""

import re
from collections.abc import Iterable

DATASET_COL = "dataset"
ENGINE_COL = "engine_id"
CYCLE_COL = "time_cycles"
SPLIT_COL = "split_name"

ENGINE_KEY = [DATASET_COL, ENGINE_COL]
CYCLE_KEY = [DATASET_COL, ENGINE_COL, CYCLE_COL]
LABEL_COLS = ["rul", "rul_clipped"]

# Reading columns, in the same order as the fields in the raw files.
SETTING_COLS = [f"operational_setting_{number}" for number in range(1, 4)]
SENSOR_COLS = [f"sensor_{number}" for number in range(1, 22)]
READING_COLS = SETTING_COLS + SENSOR_COLS

_DERIVED_SUFFIX = re.compile(r"_(diff|(rolling_[a-z]+|lag|delta|slope|ewma)_\d+)$")


def get_column_role(column: str) -> str:
    """Classify a column as 'key', 'label', 'derived', 'sensor', 'setting' or 'other'."""
    name = column.lower()
    if name in CYCLE_KEY:
        return "key"
    if name in LABEL_COLS:
        return "label"
    if "sensor" in name:
        return "derived" if _DERIVED_SUFFIX.search(name) else "sensor"
    return "setting" if "setting" in name else "other"


def get_columns_by_role(columns: Iterable[str], *roles: str) -> list[str]:
    """Return the columns matching `roles`, grouped by role and in input order within each role."""
    columns = list(columns)
    return [
        column
        for role in roles
        for column in columns
        if get_column_role(column) == role
    ]


def get_sensor_columns(columns: Iterable[str]) -> list[str]:
    """Return the raw sensor columns, excluding derived features."""
    return get_columns_by_role(columns, "sensor")


def get_setting_columns(columns: Iterable[str]) -> list[str]:
    """Return the operating setting columns."""
    return get_columns_by_role(columns, "setting")


def get_reading_columns(columns: Iterable[str]) -> list[str]:
    """Return the setting columns followed by the raw sensor columns."""
    return get_columns_by_role(columns, "setting", "sensor")


def get_feature_columns(columns: Iterable[str]) -> list[str]:
    """Return the columns usable as model features, which excludes keys and labels."""
    return get_columns_by_role(columns, "setting", "sensor", "derived")


def require_columns(available: Iterable[str], required: Iterable[str]) -> None:
    """Raise a ValueError listing the missing required columns, if there are any."""
    available = set(available)
    missing = [column for column in required if column not in available]
    if missing:
        raise ValueError(f"The input lacks these columns: {', '.join(missing)}")
