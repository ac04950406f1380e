"""Covariance estimation for data with missing values.

Pairwise correlations are computed from different subsets of rows, so they are slightly
inconsistent, which breaks a regression on nearly collinear columns. Expectation-maximisation (EM)
corrects this: missing values are imputed with their conditional means given the rest of the row,
and the moments are recomputed with the conditional covariance added.
"""

from typing import NamedTuple

import numpy as np

from fleetlife.operators.moments import Moments, PairMoments

_MIN_EIGENVALUE = 1e-8


class Gaussian(NamedTuple):
    """A multivariate normal distribution. `precision` is the inverse correlation matrix."""

    columns: list[str]
    mean: np.ndarray
    spread: np.ndarray
    precision: np.ndarray

    @classmethod
    def of_pairs(cls, pair_moments: PairMoments, required_column: str) -> "Gaussian":
        """Build an initial estimate for `required_column` and all non-constant columns."""
        selected = (np.diag(pair_moments.lo) < np.diag(pair_moments.hi)) | np.equal(
            pair_moments.columns, required_column
        )
        std = np.sqrt(
            np.diag(pair_moments.squares)[selected] / np.diag(pair_moments.n)[selected]
        )
        precision = _invert_correlation(
            pair_moments.correlation()[np.ix_(selected, selected)]
        )
        columns = np.compress(selected, pair_moments.columns).tolist()
        return cls(columns, np.diag(pair_moments.mean)[selected], std, precision)

    @classmethod
    def of(cls, moments: Moments) -> "Gaussian":
        """Estimate the distribution from the moments of complete rows."""
        std = np.sqrt(np.diag(moments.scatter) / moments.n)
        return cls(
            moments.columns,
            moments.mean,
            std,
            _invert_correlation(moments.correlation()),
        )

    def complete(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Impute missing entries of an (n_columns, n_rows) matrix with their conditional means.

        Returns the imputed matrix and a correction matrix whose scatter is the summed conditional
        covariance that imputation leaves out.
        """
        missing = ~np.isfinite(values.T)
        scale = np.where(self.spread, self.spread, 1)
        standardised = np.where(missing, 0, values.T - self.mean) / scale
        patterns, pattern_ids = find_missingness_patterns(~missing)
        both_missing = ~patterns[:, :, None] & ~patterns[:, None, :]
        precision_blocks = np.where(
            both_missing, self.precision, np.eye(len(self.columns))
        )
        covariances = np.linalg.inv(precision_blocks) * both_missing

        row_idx, col_idx = np.nonzero(missing)
        adjustments = (
            covariances[pattern_ids[row_idx], col_idx]
            * (standardised @ self.precision)[row_idx]
        )
        imputed = values.copy()
        imputed[col_idx, row_idx] = self.mean[col_idx] - self.spread[
            col_idx
        ] * adjustments.sum(axis=1)
        counts = np.bincount(pattern_ids, minlength=len(patterns))
        eigenvalues, eigenvectors = np.linalg.eigh(np.tensordot(counts, covariances, 1))
        cov_factor = (
            self.spread[:, None] * eigenvectors * np.sqrt(eigenvalues.clip(0) / 2)
        )
        return imputed, np.hstack([cov_factor, -cov_factor])


def find_missingness_patterns(valid_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a mostly true mask, and the pattern index of each row."""
    has_missing = ~valid_mask.all(axis=1)
    packed = np.ascontiguousarray(np.packbits(valid_mask[has_missing], axis=1))
    keys = packed.view(f"V{packed.shape[1]}").ravel()
    _, first_idx, inverse_idx = np.unique(keys, return_index=True, return_inverse=True)
    pattern_ids = np.full(len(valid_mask), len(first_idx))
    pattern_ids[has_missing] = inverse_idx
    return (
        np.vstack(
            [valid_mask[has_missing][first_idx], np.ones(valid_mask.shape[1], bool)]
        ),
        pattern_ids,
    )


def _invert_correlation(correlation: np.ndarray) -> np.ndarray:
    """Invert a correlation matrix, treating NaN as 0 and forcing it to be positive definite."""
    matrix = np.nan_to_num(correlation)
    np.fill_diagonal(matrix, 1)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return (
        eigenvectors / np.maximum(np.abs(eigenvalues), _MIN_EIGENVALUE) @ eigenvectors.T
    )
