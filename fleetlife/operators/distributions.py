"""Exact quartiles and box plots of a `value` column, per group.

Spark's exact `percentile` collects all distinct values of a group in one task. This module first
aggregates to value counts, which for quantised sensor readings removes nearly all rows before the
shuffle, then derives quartiles from distributed cumulative counts. Nulls are ignored throughout.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from fleetlife.operators.lookup import Lookup
from fleetlife.operators.ordering import with_running_sums, range_partition

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
# Box plot fences lie this many interquartile ranges outside the box.
IQR_MULTIPLIER = 1.5
# Quantised readings often lie exactly on a fence; rounding error must not flag them as outliers.
FENCE_TOLERANCE = 1e-9
# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


class Distribution:
    """The exact distribution of `value` in each group. The input is scanned only once."""

    def __init__(self, values: DataFrame, by: Sequence[str]):
        self.by = list(by)
        self.counts = range_partition(value_counts(values, by), by, ["value"])
        self.quartiles = Lookup.of(self._quartiles(), by)

    def describe(self) -> DataFrame:
        """Return count, mean, sample stddev, min, max, quartiles and bias-corrected skewness.

        Moments are computed about the median, which is never more than one standard deviation from
        the mean. This preserves precision when the spread is small relative to the values.
        """
        n = col("n")
        deviation = col("value") - col("q2")
        power_sums = (
            self.quartiles.join(self.counts)
            .groupBy(*self.by, "n", *QUARTILES)
            .agg(
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
                *(
                    F.sum(col("weight") * deviation**k).alias(f"power_{k}")
                    for k in (1, 2, 3)
                ),
            )
        )
        first_moment, second_moment, third_moment = (
            try_divide(f"power_{k}", n) for k in (1, 2, 3)
        )
        m2 = greatest(second_moment - first_moment**2, lit(0.0))
        m3 = third_moment - 3 * first_moment * second_moment + 2 * first_moment**3
        skew = sqrt(n * (n - 1.0)) / (n - 2) * try_divide(m3, m2**1.5)
        return power_sums.select(
            *self.by,
            "n",
            (col("q2") + first_moment).alias("mean_value"),
            when(n > 1, sqrt(m2 * n / (n - 1))).alias("std_value"),
            "min_value",
            *QUARTILES,
            "max_value",
            when(n > 2, coalesce(skew, lit(0.0))).alias("skew"),
        )

    def box_plot(self) -> DataFrame:
        """Return quartiles, whiskers and low and high outlier counts for groups with values."""
        side = _outlier_side()
        inlier_value = when(side.isNull(), col("value"))
        return (
            self.quartiles.join(self.counts.filter("weight > 0"))
            .groupBy(*self.by, "n", *QUARTILES)
            .agg(
                F.min(inlier_value).alias("whisker_lo"),
                F.max(inlier_value).alias("whisker_hi"),
                F.sum(when(side == "low", col("weight")).otherwise(0)).alias("n_below"),
                F.sum(when(side == "high", col("weight")).otherwise(0)).alias(
                    "n_above"
                ),
            )
        )

    def outliers(self, values: DataFrame) -> DataFrame:
        """Return the rows outside their group's fences, with the `side` and the `fence` crossed."""
        lower, upper = _fences()
        return (
            self.quartiles.join(values)
            .withColumn("side", _outlier_side())
            .filter("side IS NOT NULL")
            .withColumn("fence", when(col("side") == "low", lower).otherwise(upper))
            .select(*values.columns, "side", "fence")
        )

    def _quartiles(self) -> DataFrame:
        ranked = with_running_sums(
            self.counts, self.by, ["value"], {"rank": col("weight")}
        )

        def value_at(position: Column) -> Column:
            return F.min(when(col("rank") > position, col("value")))

        def interpolate_quantile(quantile: float) -> Column:
            position = quantile * (col("rank_total") - 1)
            lower = value_at(floor(position))
            upper = value_at(ceil(position))
            return lower + F.max(position - floor(position)) * (upper - lower)

        return ranked.groupBy(*self.by).agg(
            F.max("rank_total").alias("n"),
            *(
                interpolate_quantile(quantile).alias(name)
                for name, quantile in QUARTILES.items()
            ),
        )


def value_counts(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each value per group as `weight`. Nulls get weight 0, so all-null groups are kept."""
    return values.groupBy(*by, "value").agg(count("value").alias("weight"))


def _fences() -> tuple[Column, Column]:
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    return col("q1") - margin, col("q3") + margin


def _outlier_side() -> Column:
    lower, upper = _fences()
    value = col("value")
    return when(value < lower - FENCE_TOLERANCE, "low").when(
        value > upper + FENCE_TOLERANCE, "high"
    )
