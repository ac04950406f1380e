"""Naive single-machine reference implementations of calculations that SQL cannot express."""

import hashlib
import math
from functools import cache

import numpy as np
import pandas as pd

from fleetlife.schema import CYCLE_KEY, READING_COLS, SENSOR_COLS, SETTING_COLS


def load_cycles(folder: str, table_name: str = "train_cycles") -> pd.DataFrame:
    """Load deduplicated, sorted cycles and add `rul`, the cycles left until each engine's last."""
    df = pd.read_parquet(f"{folder}/{table_name}.parquet").drop_duplicates(CYCLE_KEY)
    df = df.sort_values(CYCLE_KEY, ignore_index=True)[CYCLE_KEY + READING_COLS]
    last_cycles = df.groupby(["dataset", "engine_id"]).time_cycles.transform("last")
    return df.assign(rul=last_cycles - df.time_cycles)


def compute_history_feature(
    series: list[float], kind: str, size: int | None
) -> list[float]:
    """Compute one feature row by row over an engine's readings. NaN represents null."""
    valid_points = [
        (i, x) for i, x in enumerate(series) if x is not None and math.isfinite(x)
    ]
    value_by_index = dict(valid_points)

    def compute_at(i: int) -> float:
        current = value_by_index.get(i, math.nan)
        if kind == "reading":
            return current
        if kind == "diff":
            return np.nan_to_num(current - value_by_index.get(i - 1, math.nan))
        if kind in ("lag", "delta"):
            fallback = valid_points[0][1] if valid_points else math.nan
            lag = [fallback, *(x for j, x in valid_points if j <= i - size)][-1]
            return lag if kind == "lag" else current - lag
        if kind == "ewma":
            ewma, *rest = [x for j, x in valid_points if j <= i] or [math.nan]
            for x in rest:
                ewma += (x - ewma) * 2 / (size + 1)
            return ewma
        window = (
            np.array([point for point in valid_points if i - size < point[0] <= i])
            .reshape(-1, 2)
            .T
        )
        if kind in ("slope", "rolling_std"):
            cov = np.cov(window) if window.shape[1] > 1 else np.diag([1.0, 0.0])
            return cov[0, 1] / cov[0, 0] if kind == "slope" else math.sqrt(cov[1, 1])
        return (
            getattr(window[1], kind.removeprefix("rolling_"))()
            if window.size
            else math.nan
        )

    return [compute_at(i) for i in range(len(series))]


def complete_columns(df: pd.DataFrame) -> list[str]:
    return [column for column in READING_COLS if np.isfinite(df[column]).all()]


def get_clean_columns(df: pd.DataFrame) -> list[str]:
    """Return the reading columns that cleaning retains for one dataset."""
    complete_cols = complete_columns(df)
    if len(df) == 1:
        return complete_cols
    varying_cols = [
        name
        for name in complete_cols
        if name in SENSOR_COLS and df[name].var() >= 0.001
    ]
    report = compute_redundancy(df[varying_cols])
    return [name for name in complete_cols if name in SETTING_COLS] + list(
        report.feature[~report.dropped]
    )


def compute_redundancy(df: pd.DataFrame) -> pd.DataFrame:
    """Report each column's max absolute correlation with earlier ones and the first above 0.95."""
    centred = df - df.mean()
    unit_vectors = {
        c: centred[c].to_numpy() / np.linalg.norm(centred[c])
        for c in _get_non_constant_columns(df)
    }
    report = []
    for i, name in enumerate(df):
        earlier_cols = [
            other for other in df.columns[:i] if {name, other} <= unit_vectors.keys()
        ]
        abs_corrs = {
            other: abs(unit_vectors[name] @ unit_vectors[other])
            for other in earlier_cols
        }
        correlated_col = next(
            (other for other in earlier_cols if abs_corrs[other] > 0.95), None
        )
        max_abs_corr = max(abs_corrs.values(), default=math.nan)
        report.append(
            (name, i + 1, max_abs_corr, correlated_col is not None, correlated_col)
        )
    columns = ["feature", "feature_no", "max_abs_corr", "dropped", "partner"]
    return pd.DataFrame(report, columns=columns).astype({"dropped": bool})


def candidates(df: pd.DataFrame, clean_cols: list[str]) -> pd.DataFrame:
    """Compute the ordered candidate features for one dataset's valid rows."""
    sensor_cols = [name for name in clean_cols if name in SENSOR_COLS]
    by_engine = df.groupby("engine_id")
    lags = {
        s: pd.concat({k: by_engine[s].shift(k) for k in range(20)}, axis=1)
        for s in sensor_cols
    }
    features = {name: df[name] for name in clean_cols}
    for size in (5, 10, 20):
        for s in sensor_cols:
            for kind in ("mean", "std", "min", "max"):
                features[f"{s}_rolling_{kind}_{size}"] = getattr(
                    lags[s].iloc[:, :size], kind
                )(axis=1)
    for k in (1, 3, 5):
        features |= {f"{s}_lag_{k}": lags[s].ffill(axis=1)[k] for s in sensor_cols}
    for s in sensor_cols:
        dy = lags[s].iloc[:, :10].sub(df[s], axis=0)
        dx = (dy.count(axis=1).to_numpy()[:, None] - 1) / 2 - np.arange(10) + 0 * dy
        features[f"{s}_diff"] = -dy[1]
        features[f"{s}_slope_10"] = (dy * dx).sum(axis=1) / (dx * dx).sum(axis=1)
    for span in (5, 10, 20):
        for s in sensor_cols:
            ewma_values = []
            for x, is_first in zip(df[s], lags[s][1].isna(), strict=True):
                previous = x if is_first else ewma_values[-1]
                ewma_values.append(previous + (x - previous) * 2 / (span + 1))
            features[f"{s}_ewma_{span}"] = ewma_values
    return pd.DataFrame(features, index=df.index).fillna(0)


@cache
def compute_gold_state(
    folder: str,
) -> dict[str, tuple[list[str], pd.DataFrame, pd.DataFrame]]:
    """Return the clean columns, candidate features and redundancy report for each dataset."""
    state = {}
    for dataset, df in load_cycles(folder).groupby("dataset"):
        features_df = candidates(df, get_clean_columns(df))
        state[dataset] = (
            get_clean_columns(df),
            features_df,
            compute_redundancy(features_df),
        )
    return state


def scaled(df: pd.DataFrame, train_df: pd.DataFrame) -> np.ndarray:
    """Min-max scale all columns except the settings, using their ranges in `train_df`."""
    scale_cols = [name for name in df if name not in SETTING_COLS]
    lo = train_df[scale_cols].min()
    hi = train_df[scale_cols].max()
    result = df.copy()
    result[scale_cols] = (df[scale_cols] - lo) / (hi - lo).replace(0, 1)
    return result.to_numpy()


def build_design_matrices(folder: str) -> dict[str, tuple[pd.DataFrame, np.ndarray]]:
    """Return each dataset's rows, with split and target, and its matrix of scaled valid readings."""
    result = {}
    for dataset, df in load_cycles(folder).groupby("dataset"):
        engine_ids = sorted(
            set(df.engine_id), key=lambda e: hashlib.md5(b"42:%d" % e).hexdigest()
        )
        splits = np.split(
            engine_ids, [int(0.7 * len(engine_ids)), int(0.85 * len(engine_ids))]
        )
        split_names = ["train", "validation", "test"]
        split_by_engine = {
            engine: name
            for name, ids in zip(split_names, splits, strict=True)
            for engine in ids
        }
        features_df = df[complete_columns(df)]
        df = df.assign(
            split_name=df.engine_id.map(split_by_engine), target=np.minimum(df.rul, 125)
        )
        result[dataset] = df, scaled(features_df, features_df)
    return result


def fit_ridge(x: np.ndarray, y: np.ndarray, alpha: float) -> tuple[np.ndarray, float]:
    """Return ridge weights and intercept; `alpha=0` gives the minimum-norm least-squares fit."""
    centred = np.where(np.ptp(x, axis=0) > 0, x - x.mean(axis=0), 0)
    augmented = np.vstack([centred, math.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        augmented, np.pad(y - y.mean(), (0, x.shape[1])), rcond=1e-10
    )[0]
    return weights, y.mean() - x.mean(axis=0) @ weights


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def find_root(decreasing_fn, lo: float, hi: float) -> float:
    """Find the root of a decreasing function by bisection."""
    for _ in range(60):
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if decreasing_fn(mid) > 0 else (lo, mid)
    return lo


def _get_non_constant_columns(df: pd.DataFrame) -> list[str]:
    return [name for name in df if df[name].nunique() > 1]
