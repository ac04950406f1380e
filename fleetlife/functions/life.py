"""Column expressions for remaining useful life (RUL), measured in cycles."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expm1, when

# Engines show no degradation this far from failure, so training targets are capped at this value.
RUL_CAP = 125
# Bin edges for the short, medium and long horizons.
HORIZON_EDGES = (0, 50, 100, 150)
# Error, in cycles, over which the penalty grows by a factor of e. Late predictions cost more.
EARLY_ERROR_SCALE = 13
LATE_ERROR_SCALE = 10


def clip_rul(rul: Column, cap: int = RUL_CAP) -> Column:
    """Clip RUL to at most `cap`, preserving nulls."""
    return when(rul > cap, cap).otherwise(rul)


def get_horizon_labels(edges: Sequence[int] = HORIZON_EDGES) -> list[str]:
    """Return the horizon labels, from shortest to longest."""
    return [f"{lo}-{hi}" for lo, hi in pairwise(edges)]


def assign_horizon(
    rul: Column, edges: Sequence[int] = HORIZON_EDGES, include_lowest: bool = False
) -> Column:
    """Bin RUL into a horizon label, or return null if it falls in no bin.

    Bins exclude their lower edge and include their upper edge, so the failure cycle itself has no
    horizon unless `include_lowest` is set.
    """
    horizon = when(rul < edges[0] if include_lowest else rul <= edges[0], None)
    for upper, label in zip(edges[1:], get_horizon_labels(edges), strict=True):
        horizon = horizon.when(rul <= upper, label)
    return horizon


def asymmetric_penalty(residual: Column) -> Column:
    """Return the asymmetric penalty for a residual (predicted minus actual RUL)."""
    return expm1(
        when(residual < 0, -residual / EARLY_ERROR_SCALE).otherwise(
            residual / LATE_ERROR_SCALE
        )
    )
