"""Helpers for validating embedding columns and converting them to NumPy matrices."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    count,
    forall,
    greatest,
    lit,
)

from fleetlife.llm.arrays import to_contiguous_array
from fleetlife.llm.text import Texts


class VectorSpace(NamedTuple):
    """Rows whose embeddings have the same dimension and can therefore be compared."""

    rows: DataFrame
    dimension: int
    n_rows: int
    # Maximum absolute value of any component.
    magnitude: float


def is_finite() -> Column:
    """Return whether `embedding` is non-null and has no null, NaN or infinite components."""
    return forall("embedding", lambda x: F.abs(x) < math.inf).eqNullSafe(True)


def magnitude() -> Column:
    """Return the maximum absolute value in `embedding`, or 0 if it is empty."""
    return greatest(array_max("embedding"), -array_min("embedding"), lit(0.0))


def split_by_dimension(df: DataFrame) -> list[VectorSpace]:
    """Split a materialised DataFrame by `embedding` dimension, skipping single-row groups."""
    dimension_expr = array_size("embedding")
    stats_df = (
        df.filter(dimension_expr > 0)
        .groupBy(dimension_expr)
        .agg(count("*"), F.max(magnitude()))
    )
    return [
        VectorSpace(
            df.filter(dimension_expr == dimension), dimension, n_rows, max_magnitude
        )
        for dimension, n_rows, max_magnitude in sorted(stats_df.collect())
        if n_rows > 1
    ]


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    values = to_contiguous_array(column).flatten().to_numpy()
    return values.reshape(len(column), len(values) // len(column))


def to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise finite, non-zero vectors in double precision, avoiding overflow."""
    values = to_matrix(column).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def to_binary(records: np.ndarray) -> pa.Array:
    """Serialise each entry along the first axis to a binary value."""
    return Texts(
        records.tobytes(), np.arange(len(records) + 1) * records[:1].nbytes
    ).column()


def from_binary(column: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialise records encoded by `to_binary`."""
    return np.frombuffer(Texts.of(column).data, dtype)
