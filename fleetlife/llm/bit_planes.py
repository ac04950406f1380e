"""Exact inner products of integer vectors using the Method of Four Russians.

Vectors are stored as *bit planes*: plane `p` holds bit `p` of every component in two's complement,
packed eight components per byte. Each byte is therefore a bitmask over eight dimensions. With all
256 subset sums of an anchor's components precomputed, one table lookup replaces eight
multiplications, and a shift-and-add over the planes gives the full inner product.
"""

import math
from dataclasses import dataclass

import numpy as np

_GROUP_SIZE = 8


@dataclass(frozen=True)
class BitPlanes:
    """Layout for vectors with `dimension` components of `n_planes` bits, including the sign bit."""

    dimension: int
    n_planes: int

    @classmethod
    def holding(cls, dimension: int, magnitude: int) -> "BitPlanes":
        """Create a layout that fits components from `-magnitude - 1` to `magnitude`."""
        layout = cls(dimension, magnitude.bit_length() + 1)
        if layout.score_type.hasobject:
            raise OverflowError(
                f"Products of components up to {magnitude} don't fit in 64 bits"
            )
        return layout

    @property
    def record(self) -> np.dtype:
        """The dtype of one packed vector, with bytes indexed by plane and dimension group."""
        return np.dtype(
            (np.uint8, (self.n_planes, math.ceil(self.dimension / _GROUP_SIZE)))
        )

    @property
    def score_type(self) -> np.dtype:
        """The smallest dtype that can represent any inner product, as well as the maximum plus one."""
        return np.min_scalar_type(-(self.dimension << 2 * (self.n_planes - 1)) - 2)

    def pack(self, values: np.ndarray) -> np.ndarray:
        """Pack each row of an integer matrix into a bit-plane record."""
        planes = ((values >> plane & 1).astype(bool) for plane in range(self.n_planes))
        return np.stack(
            [np.packbits(bits, axis=1, bitorder="little") for bits in planes], axis=1
        )

    def unpack(self, records: np.ndarray) -> np.ndarray:
        """Unpack records into an integer matrix, zero-padded to a multiple of the group size."""
        weights = 1 << np.arange(self.n_planes)
        weights[-1] *= -1
        return weights @ np.unpackbits(records, axis=2, bitorder="little")

    def subset_sums(self, anchors: np.ndarray) -> np.ndarray:
        """Build subset-sum lookup tables for packed anchors, indexed by group, byte and anchor."""
        # This dtype is also wide enough for the sum over all groups of a plane.
        sum_dtype = np.min_scalar_type(-(self.dimension << self.n_planes - 1) - 1)
        groups = (
            self.unpack(anchors)
            .T.reshape(-1, _GROUP_SIZE, 1, len(anchors))
            .astype(sum_dtype)
        )
        tables = np.zeros((len(groups), 1 << _GROUP_SIZE, len(anchors)), sum_dtype)
        for bit in range(_GROUP_SIZE):
            tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + groups[:, bit]
        return tables

    def scores(self, tables: np.ndarray, records: np.ndarray) -> np.ndarray:
        """Compute inner products, with one row per record and one column per anchor in `tables`."""

        def score_plane(plane: int) -> np.ndarray:
            total = np.zeros((len(records), tables.shape[2]), tables.dtype)
            for table, bitmasks in zip(tables, records[:, plane].T, strict=True):
                total += table.take(bitmasks, axis=0)
            return total

        scores = -score_plane(self.n_planes - 1).astype(self.score_type)
        for plane in reversed(range(self.n_planes - 1)):
            scores <<= 1
            scores += score_plane(plane)
        return scores
