"""The arithmetic of history features, as it runs inside a task.

Arrays have one row per sensor and one column per cycle, with NaN for an invalid reading. Such a
reading takes up its place in a window but contributes no value.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np


def ewma_decay_factor(span: int) -> float:
    """The share of an exponential average that survives one more reading."""
    return 1 - 2 / (span + 1)


class SegmentedSeries:
    """Segments of several engines laid end to end, so that one array operation serves them all.

    Each segment is preceded by an anchor column, from which missing lags are filled, and by
    `reach` lead-in columns, which keep windows away from its neighbour. `pasts` gives their
    content, as `carry.with_pasts` describes it, for the segments that are not a whole history.
    """

    def __init__(
        self,
        values: np.ndarray,
        lengths: np.ndarray,
        pasts: Mapping[int, np.ndarray],
        reach: int,
        spans: Sequence[int],
    ):
        n_sensors, n_rows = values.shape
        lead = reach + 1
        self.values, self.lengths = values, lengths
        self.starts = np.cumsum(lengths) - lengths
        self.owner = np.repeat(np.arange(len(lengths)), lengths)
        self._reach, self._spans = reach, list(spans)
        self._valid = ~np.isnan(values)
        self._anchors = self.starts + np.arange(len(lengths)) * lead
        self._places = np.arange(n_rows) + (self.owner + 1) * lead

        last_rows = (self.starts + lengths - 1)[self.owner]
        valid_rows = np.where(self._valid, np.arange(n_rows), last_rows)
        first_valid_rows = np.minimum.reduceat(valid_rows, self.starts, axis=1)
        self._padded = np.full((n_sensors, n_rows + len(lengths) * lead), np.nan)
        self._padded[:, self._places] = values
        self._padded[:, self._anchors] = np.take_along_axis(
            values, first_valid_rows, axis=1
        )
        self._averages = np.full((len(spans), n_sensors, len(lengths)), np.nan)
        for segment, past in pasts.items():
            anchor = self._anchors[segment]
            self._padded[:, anchor : anchor + lead] = past[:, :lead]
            self._averages[:, :, segment] = past[:, lead:].T

    def lag(self, rows: int) -> np.ndarray:
        """The latest valid reading at least `rows` earlier, or else the engine's first one."""
        return self._filled.take(self._places - rows, axis=1)

    def difference(self) -> np.ndarray:
        """The change since the previous row; 0 unless both readings are valid."""
        return _coalesce(self.values - self._padded.take(self._places - 1, axis=1), 0.0)

    def rolling(self, sizes: Iterable[int]) -> dict[tuple[str, int], np.ndarray]:
        """Count, mean, sample deviation and extremes of trailing windows, by kind and size."""
        if not (sizes := set(sizes)):
            return {}
        latest = self._back(self._filled, 0)
        count, total, squares = np.zeros((3, *latest.shape))
        lo, hi = np.full((2, *latest.shape), np.nan)
        results = {}
        for back, (present, distance) in enumerate(self._frame(max(sizes))):
            count += present
            total += distance
            squares += distance * distance
            np.fmin(lo, self._back(self._padded, back), out=lo)
            np.fmax(hi, self._back(self._padded, back), out=hi)
            if (size := back + 1) in sizes:
                shift = total / np.maximum(count, 1)
                variance = np.maximum(squares - total * shift, 0) / np.maximum(
                    count - 1, 1
                )
                results["rolling_mean", size] = self._own(
                    np.where(count, latest + shift, np.nan)
                )
                results["rolling_count", size] = self._own(count)
                results["rolling_std", size] = self._own(np.sqrt(variance))
                results["rolling_min", size] = self._own(lo)
                results["rolling_max", size] = self._own(hi)
        return results

    def slope(self, size: int) -> np.ndarray:
        """The least-squares slope of a trailing window against row position; 0 below two values."""
        count, sum_x, sum_xx, sum_y, sum_xy = np.zeros(
            (5, *self._back(self._padded, 0).shape)
        )
        for back, (present, distance) in enumerate(self._frame(size)):
            count += present
            sum_x -= back * present
            sum_xx += back * back * present
            sum_y += distance
            sum_xy -= back * distance
        spread = np.maximum(count * sum_xx - sum_x * sum_x, 1)
        return self._own((count * sum_xy - sum_x * sum_y) / spread)

    def exponential_average(self, span: int) -> np.ndarray:
        """The recursive average that starts at the first valid reading and skips invalid ones.

        The recursion tracks the distance to the latest reading, which is exactly 0 for a flat
        series. It is solved by doubling, in about log2(segment length) array operations.
        """
        carried = self._averages[self._spans.index(span)]
        latest, previous = self.lag(0), self.lag(1)
        previous[:, self.starts] = _coalesce(carried, previous[:, self.starts])
        kept = np.where(self._valid, ewma_decay_factor(span), 1.0)
        distance = kept * _coalesce(previous - latest, 0.0)
        kept[:, self.starts] = 0
        step = 1
        while step < self.lengths.max():
            distance[:, step:] += kept[:, step:] * distance[:, :-step]
            kept[:, step:] = kept[:, step:] * kept[:, :-step]
            step *= 2
        has_reading = (
            self._source.take(self._places, axis=1) > self._anchors[self.owner]
        )
        return np.where(
            has_reading | ~np.isnan(carried)[:, self.owner], latest + distance, np.nan
        )

    @cached_property
    def _source(self) -> np.ndarray:
        """For every padded column, the latest column that is valid or an anchor."""
        usable = ~np.isnan(self._padded)
        usable[:, self._anchors] = True
        return np.maximum.accumulate(usable * np.arange(usable.shape[1]), axis=1)

    @cached_property
    def _filled(self) -> np.ndarray:
        return np.take_along_axis(self._padded, self._source, axis=1)

    def _frame(self, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Going back row by row: 1 where a reading is valid, and its distance to the latest one.

        Sums of such distances keep their precision however large the readings are.
        """
        validity = (~np.isnan(self._padded)).astype(float)
        readings = _coalesce(self._padded, 0.0)
        latest = self._back(_coalesce(self._filled, 0.0), 0)
        for back in range(size):
            present = self._back(validity, back)
            yield present, (self._back(readings, back) - latest) * present

    def _back(self, padded: np.ndarray, rows: int) -> np.ndarray:
        return padded[:, self._reach - rows : padded.shape[1] - rows]

    def _own(self, shifted: np.ndarray) -> np.ndarray:
        """Drop the anchors and lead-ins from a result that is aligned like `_back`."""
        return shifted.take(self._places - self._reach, axis=1)


def _coalesce(preferred: np.ndarray, fallback: np.ndarray | float) -> np.ndarray:
    return np.where(np.isnan(preferred), fallback, preferred)
