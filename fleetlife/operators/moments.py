"""Single-pass means, variances and correlations of many columns, per group.

One SQL aggregate per column pair does not scale to the few hundred columns of a feature table.
Instead, each task reduces its rows to a p x p summary with a matrix product, and the summaries are
merged in a two-level tree aggregation. Summary size is independent of the row count.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from fleetlife.functions.readings import quote_identifier

# Maximum number of partial summaries per group after the executor-side merge.
_MERGE_BUCKETS = 32
_VALUES = "_values"

GroupKey = tuple[str, ...]
Ranges = dict[str, tuple[float, float]]
MatrixExtractor = Callable[
    [Iterable[pa.RecordBatch]], Iterable[tuple[GroupKey, np.ndarray]]
]


class Moments(NamedTuple):
    """Mergeable summary statistics. `scatter` holds the sums of products of deviations from the mean.

    Apart from the counts, a column's statistics are only meaningful if it has no invalid values.
    """

    columns: list[str]
    n: int
    n_missing: np.ndarray
    n_invalid: np.ndarray
    lo: np.ndarray
    hi: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, columns: list[str], values: np.ndarray) -> "Moments":
        """Summarise a matrix of shape (n_columns, n_observations) with at least one observation."""
        invalid = ~np.isfinite(values)
        n_missing = np.isnan(values).sum(axis=1)
        values = np.where(invalid, 0.0, values)
        lo, hi = values.min(axis=1), values.max(axis=1)
        # Clipping makes the mean of a constant column exact, so its scatter is exactly 0.
        mean = values.mean(axis=1).clip(lo, hi)
        centred = values - mean[:, None]
        scatter = centred @ centred.T
        return cls(
            columns,
            values.shape[1],
            n_missing,
            invalid.sum(axis=1),
            lo,
            hi,
            mean,
            scatter,
        )

    def merge(self, other: "Moments") -> "Moments":
        """Merge two summaries using the pairwise update of Chan, Golub and LeVeque."""
        n = self.n + other.n
        delta = other.mean - self.mean
        return Moments(
            self.columns,
            n,
            self.n_missing + other.n_missing,
            self.n_invalid + other.n_invalid,
            np.minimum(self.lo, other.lo),
            np.maximum(self.hi, other.hi),
            self.mean + delta * (other.n / n),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n),
        )

    def select(self, columns: Sequence[str]) -> "Moments":
        """Return the summary for a subset of the columns, in the given order."""
        indices = np.array(
            [self.columns.index(column) for column in columns], dtype=int
        )
        vectors = (self.n_missing, self.n_invalid, self.lo, self.hi, self.mean)
        scatter = self.scatter[np.ix_(indices, indices)]
        return Moments(
            list(columns), self.n, *(vector[indices] for vector in vectors), scatter
        )

    def ranges(self) -> Ranges:
        """Return the minimum and maximum of each column."""
        bounds = zip(self.lo.tolist(), self.hi.tolist(), strict=True)
        return dict(zip(self.columns, bounds, strict=True))

    def scaled(self, ranges: Ranges) -> "Moments":
        """Return the summary as if the columns in `ranges` had been min-max scaled."""
        lo, hi = np.array([ranges.get(column, (0.0, 1.0)) for column in self.columns]).T
        width = np.where(hi == lo, 1.0, hi - lo)
        return self._replace(
            lo=(self.lo - lo) / width,
            hi=(self.hi - lo) / width,
            mean=(self.mean - lo) / width,
            scatter=self.scatter / np.outer(width, width),
        )

    def complete_columns(self) -> list[str]:
        """Return the columns with no null, NaN or infinite values."""
        return [
            c
            for c, count in zip(self.columns, self.n_invalid, strict=True)
            if count == 0
        ]

    def variance(self) -> np.ndarray:
        """Return the sample variances; NaN for fewer than two rows."""
        return np.diag(self.scatter) / (self.n - 1 if self.n > 1 else np.nan)

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix; NaN where a column is constant."""
        norms = np.where(self.lo < self.hi, np.sqrt(np.diag(self.scatter)), 0.0)
        return _correlation(self.scatter, np.outer(norms, norms))


class PairMoments(NamedTuple):
    """Pairwise-complete `Moments`: entry [i, j] describes column i over rows where i and j are valid."""

    columns: list[str]
    n: np.ndarray
    lo: np.ndarray
    hi: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, columns: list[str], values: np.ndarray) -> "PairMoments":
        """Summarise a matrix of shape (n_columns, n_observations) with at least one observation."""
        valid = np.isfinite(values)
        values = np.where(valid, values, 0.0)
        n, lo, hi, mean, squares, scatter = np.zeros((6, len(columns), len(columns)))
        # Columns with no invalid values share the same row mask, so they are processed together.
        is_complete = valid.all(axis=1)
        for column_indices in (
            np.flatnonzero(is_complete),
            *np.flatnonzero(~is_complete)[:, None],
        ):
            pair_mask = valid & valid[column_indices].all(axis=0)
            n[:, column_indices] = count = pair_mask.sum(axis=1, keepdims=True)
            lo[:, column_indices] = np.where(pair_mask, values, np.inf).min(
                axis=1, keepdims=True
            )
            hi[:, column_indices] = np.where(pair_mask, values, -np.inf).max(
                axis=1, keepdims=True
            )
            pair_mean = (values * pair_mask).sum(axis=1, keepdims=True) / np.maximum(
                count, 1
            )
            centred = (values - pair_mean) * pair_mask
            mean[:, column_indices] = pair_mean
            squares[:, column_indices] = (centred * centred).sum(axis=1, keepdims=True)
            scatter[:, column_indices] = centred @ centred[column_indices].T
        return cls(columns, n, lo, hi, mean, squares, (scatter + scatter.T) / 2)

    def merge(self, other: "PairMoments") -> "PairMoments":
        """Merge two summaries into one that covers the rows of both."""
        weight = other.n / np.maximum(self.n + other.n, 1)
        delta = other.mean - self.mean
        return PairMoments(
            self.columns,
            self.n + other.n,
            np.minimum(self.lo, other.lo),
            np.maximum(self.hi, other.hi),
            self.mean + delta * weight,
            self.squares + other.squares + delta * delta * (self.n * weight),
            self.scatter + other.scatter + delta * delta.T * (self.n * weight),
        )

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix; NaN where a column is constant over the pair's rows."""
        norms = np.where(self.lo < self.hi, np.sqrt(self.squares), 0.0)
        return _correlation(self.scatter, norms * norms.T)


Summary = TypeVar("Summary", Moments, PairMoments)


def column_moments(
    rows: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    kind: type[Summary] = Moments,
) -> dict[GroupKey, Summary]:
    """Summarise numeric columns per group. `by` must be low-cardinality, e.g. dataset, split or fold."""
    by, columns = list(by), list(columns)

    def extract_matrices(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[GroupKey, np.ndarray]]:
        for batch in batches:
            flat_values = batch[_VALUES].flatten().to_numpy(zero_copy_only=False)
            values = np.ascontiguousarray(
                flat_values.reshape(batch.num_rows, len(columns)).T
            )
            yield from split_by_group(values, [batch[name] for name in by])

    # Spark transfers one array column to Python much faster than the equivalent separate columns.
    casts_sql = ", ".join(f"double({quote_identifier(column)})" for column in columns)
    array_sql = f"cast(array({casts_sql}) AS array<double>) AS {_VALUES}"
    return reduce_moments(
        rows.selectExpr(*map(quote_identifier, by), array_sql),
        extract_matrices,
        columns,
        kind,
    )


def split_by_group(
    values: np.ndarray, keys: Sequence[pa.Array]
) -> Iterator[tuple[GroupKey, np.ndarray]]:
    """Group a matrix's observations by `keys`, yielding each group key and its submatrix."""
    codes = np.zeros(values.shape[1], dtype=np.int64)
    for key in keys:
        encoded = key.dictionary_encode(null_encoding="encode")
        codes = codes * len(encoded.dictionary) + encoded.indices.to_numpy()
    for code, first_index in zip(*np.unique(codes, return_index=True), strict=True):
        yield tuple(key[first_index].as_py() for key in keys), values.compress(
            codes == code, axis=1
        )


def reduce_moments(
    rows: DataFrame,
    matrices: MatrixExtractor,
    columns: list[str],
    kind: type[Summary] = Moments,
) -> dict[GroupKey, Summary]:
    """Summarise the per-group output of the `matrices` function without materialising it."""

    def merge_by_group(
        summaries: Iterable[tuple[GroupKey, Summary]],
    ) -> dict[GroupKey, Summary]:
        totals = {}
        for group, summary in summaries:
            totals[group] = totals[group].merge(summary) if group in totals else summary
        return totals

    def serialise(totals: dict[GroupKey, Summary]) -> Iterator[pa.RecordBatch]:
        for group, summary in totals.items():
            yield pa.record_batch(
                {
                    "group": [repr(group)],
                    "summary": [pickle.dumps((group, tuple(summary)))],
                }
            )

    def deserialise(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[GroupKey, Summary]]:
        for batch in batches:
            for group, fields in map(pickle.loads, batch.column("summary").to_pylist()):
                yield group, kind(*fields)

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return serialise(
            merge_by_group(
                (g, kind.of(columns, values)) for g, values in matrices(batches)
            )
        )

    def merge_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return serialise(merge_by_group(deserialise(batches)))

    schema = "group string, summary binary"
    partial_summaries = (
        rows.mapInArrow(summarise_partition, schema)
        .withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .repartition("group", "lane")
        .mapInArrow(merge_partials, schema)
    )
    return dict(
        sorted(
            merge_by_group(
                deserialise(partial_summaries.toArrow().to_batches())
            ).items()
        )
    )


def _correlation(scatter: np.ndarray, scale: np.ndarray) -> np.ndarray:
    correlation = (scatter / np.where(scale > 0, scale, np.nan)).clip(-1, 1)
    np.fill_diagonal(correlation, np.where(np.diag(scale) > 0, 1.0, np.nan))
    return correlation
