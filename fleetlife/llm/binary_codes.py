"""Cosine similarity estimation with 1-bit quantization (RaBitQ; Gao and Long, SIGMOD 2024).

A unit vector is randomly rotated and quantized to its signs, which define a hypercube vertex. Its
*correction factor* is its cosine similarity with that vertex. The inner product of the vertex and
a query vector, divided by the factor, is an unbiased estimate of the two vectors' cosine. The query
is itself quantized to four bits per dimension, using stochastic rounding to avoid adding bias.
"""

import math
from dataclasses import dataclass

import numpy as np

from fleetlife.llm import arrays

# Codes are padded to a multiple of this many bits. More bits give tighter error bounds.
_WORD_BITS = 64
_MAX_QUANTIZATION_LEVEL = 15


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes vectors using a random rotation matrix of shape (dimension, n_bits)."""

    rotation: np.ndarray

    @classmethod
    def random(cls, dimension: int, rng: np.random.Generator) -> "BinaryCoder":
        n_bits = math.ceil(dimension / _WORD_BITS) * _WORD_BITS
        q, r = np.linalg.qr(rng.normal(size=(n_bits, dimension)))
        return cls((q * np.sign(np.diag(r))).T)

    @property
    def n_bits(self) -> int:
        return self.rotation.shape[1]

    @property
    def record(self) -> np.dtype:
        """The structured dtype of a code. Component `i` dequantizes to `low + step * levels[i]`."""
        packed_fields = [
            ("signs", "u1", (self.n_bits // 8,)),
            ("levels", "u1", (self.n_bits // 2,)),
        ]
        return np.dtype(
            [*packed_fields, ("factor", "<f4"), ("low", "<f4"), ("step", "<f4")]
        )

    def encode(self, unit_vectors: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Encode unit vectors. Rounding is seeded per vector, so it is independent of batching."""
        rotated = unit_vectors @ self.rotation
        codes = np.empty(len(unit_vectors), self.record)
        codes["signs"] = np.packbits(rotated > 0, axis=1)
        codes["factor"] = np.minimum(
            np.abs(rotated).sum(axis=1) / math.sqrt(self.n_bits), 1
        )
        codes["low"] = rotated.min(axis=1)
        codes["step"] = np.maximum(
            np.ptp(rotated, axis=1) / _MAX_QUANTIZATION_LEVEL, 1e-9
        )
        rng_states = arrays.scrambled(seeds)[:, None] + np.arange(
            self.n_bits, dtype=np.uint64
        )
        scaled = (rotated - codes["low"][:, None]) / codes["step"][:, None]
        levels = (
            (scaled + arrays.scrambled(rng_states) / 2.0**64)
            .clip(0, _MAX_QUANTIZATION_LEVEL)
            .astype(np.uint8)
        )
        high_nibbles, low_nibbles = np.hsplit(levels, 2)
        codes["levels"] = high_nibbles << 4 | low_nibbles
        return codes


def estimate_cosines(codes: np.ndarray, query_codes: np.ndarray) -> np.ndarray:
    """Estimate pairwise cosine similarities, with one row per code and one column per query code."""
    signs = 2 * np.unpackbits(codes["signs"], axis=1).astype(np.float32) - 1
    levels = np.hstack(
        [query_codes["levels"] >> 4, query_codes["levels"] & _MAX_QUANTIZATION_LEVEL]
    )
    dequantized = query_codes["low"][:, None] + query_codes["step"][:, None] * levels
    return (
        signs / (math.sqrt(signs.shape[1]) * codes["factor"][:, None]) @ dequantized.T
    )


def compute_error_bounds(
    codes: np.ndarray, query_codes: np.ndarray, min_cosine: float, risk: float
) -> np.ndarray:
    """Bound how much `estimate_cosines` can underestimate a true cosine of at least `min_cosine`.

    The rotation and rounding errors are both sub-Gaussian, so each bound is exceeded with
    probability at most `risk`.
    """
    factor = codes["factor"][:, None]
    n_bits = 8 * codes["signs"].shape[1]
    variance = (1 - min_cosine**2) * (1 - factor**2) / (n_bits - 1) + query_codes[
        "step"
    ] ** 2 / 4
    return np.sqrt(variance) * (math.sqrt(-2 * math.log(risk)) / factor)
