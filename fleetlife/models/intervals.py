"""Prediction intervals from a cross-validated ensemble.

Training engines are split into folds, and one ridge model is fitted with each fold left out. Every
training cycle then gets an out-of-fold prediction. Predictions are bucketed into bands, and the
quantiles of the true targets in each band give the interval. Intervals are narrow near failure and
for healthy engines, and wide in the early stages of degradation.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    percentile,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from fleetlife.functions.life import RUL_CAP
from fleetlife.models import linear
from fleetlife.models.design import TARGET, FeatureSpace
from fleetlife.operators.lookup import Lookup
from fleetlife.operators.moments import GroupKey, Moments, column_moments
from fleetlife.runtime import checkpoint
from fleetlife.schema import (
    CYCLE_COL,
    DATASET_COL,
    ENGINE_COL,
    SPLIT_COL,
    get_reading_columns,
)

# Fold label for engines excluded from training; they are scored with the ensemble mean.
_HELD_OUT = "held_out"
_RIDGE_ALPHA = 0.01
# Predictions are bucketed into bands of this width, with one interval per band.
_BAND_WIDTH_CYCLES = 5
# Shrinkage strength: the dataset's pooled errors count as this many rows in each band.
_MIN_POOLED_ROWS = 20
# Total weight of each engine's rows, so that a long-running engine doesn't dominate the bounds.
_ENGINE_WEIGHT = 1_000_000_000


@dataclass(frozen=True)
class Bands:
    """Prediction interval bounds for each dataset and prediction band."""

    bounds: Lookup

    @classmethod
    def fit(cls, predictions: DataFrame, coverage: float = 0.9) -> "Bands":
        """Calibrate on cycles with `target`, their engine's `last_cycle` and a capped `predicted`.

        Each band's error quantiles are shrunk towards the dataset's pooled quantiles, with
        stronger shrinkage for bands with fewer rows.
        """
        band_centre = (col("band") + 0.5) * _BAND_WIDTH_CYCLES
        weight = ceil(_ENGINE_WEIGHT / greatest("last_cycle", lit(RUL_CAP)))
        # Targets are integers up to the cap, so each dataset has few distinct error values.
        errors_df = checkpoint(
            _with_prediction_band(predictions)
            .groupBy(DATASET_COL, "band", (col(TARGET) - band_centre).alias("error"))
            .agg(F.sum(weight).alias("weight"), count("*").alias("n"))
        )
        tail_prob = (1 - coverage) / 2
        quantiles = percentile("error", [tail_prob, 1 - tail_prob], col("weight"))
        per_band_df = errors_df.groupBy(DATASET_COL, "band").agg(
            quantiles.alias("own"), F.sum("n").alias("n")
        )
        pooled_df = errors_df.groupBy(DATASET_COL).agg(quantiles.alias("pooled"))
        all_bands = explode(
            sequence(lit(0).cast("long"), lit(RUL_CAP // _BAND_WIDTH_CYCLES))
        )
        band_weight = col("n") / (col("n") + _MIN_POOLED_ROWS)
        shrunk_bounds = transform(
            "pooled",
            lambda q, i: band_centre
            + q
            + zeroifnull(band_weight * (col("own")[i] - q)),
        )
        bands_df = pooled_df.withColumn("band", all_bands).join(
            per_band_df, [DATASET_COL, "band"], "left"
        )
        bounds_df = bands_df.select(DATASET_COL, "band", shrunk_bounds.alias("ends"))
        return cls(Lookup.of(bounds_df, [DATASET_COL, "band"]))

    def bound(self, predictions: DataFrame) -> DataFrame:
        """Add `lower_bound` and `upper_bound`, widened if necessary to contain `predicted`."""
        return self.bounds.join(_with_prediction_band(predictions), "left").select(
            *predictions.columns,
            expr("least(predicted, greatest(ends[0], 0)) AS lower_bound"),
            expr(f"greatest(predicted, least(ends[1], {RUL_CAP})) AS upper_bound"),
        )


@dataclass(frozen=True)
class IntervalEnsemble:
    """Ridge models keyed by dataset and fold, with interval bounds for each prediction band."""

    space: FeatureSpace
    members: dict[GroupKey, linear.LinearModel]
    bands: Bands

    @classmethod
    def fit(
        cls, df: DataFrame, coverage: float = 0.9, n_folds: int = 10
    ) -> "IntervalEnsemble":
        """Fit on the train split of `sampling.split_cycles` and calibrate to `coverage`."""
        reading_cols = get_reading_columns(df.columns)
        is_train = col(SPLIT_COL) == "train"
        fold_id = when(is_train, pmod(xxhash64(ENGINE_COL), n_folds).cast("string"))
        folds_df = df.withColumn("fold", fold_id.otherwise(_HELD_OUT))
        group_moments = column_moments(
            folds_df, [DATASET_COL, "fold"], [*reading_cols, TARGET]
        )
        space = FeatureSpace.of(reading_cols, group_moments)

        members = {}
        for dataset, ranges in space.ranges.items():
            fold_moments = {
                fold: moments.scaled(ranges)
                for (fold_dataset, fold), moments in group_moments.items()
                if fold_dataset == dataset and fold != _HELD_OUT
            }
            members |= {
                (dataset, fold): m
                for fold, m in _members(fold_moments, list(ranges)).items()
            }

        out_of_fold_df = _predict_ensemble(folds_df.filter(is_train), space, members)
        calibration_df = out_of_fold_df.withColumn(
            "last_cycle", col(CYCLE_COL) + col("rul")
        )
        return cls(space, members, Bands.fit(calibration_df, coverage))

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the reading columns with `predicted`, `lower_bound` and `upper_bound`."""
        scored_df = _predict_ensemble(
            df.withColumn("fold", lit(_HELD_OUT)), self.space, self.members
        )
        passthrough_cols = df.drop(*self.space.readings).columns
        return self.bands.bound(scored_df.select(*passthrough_cols, "predicted"))


def _with_prediction_band(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("band", floor(col("predicted") / _BAND_WIDTH_CYCLES))


def _predict_ensemble(
    df: DataFrame, space: FeatureSpace, members: Mapping[GroupKey, linear.LinearModel]
) -> DataFrame:
    predicted = col("predicted")
    clipped = (
        when(predicted < 0, 0).when(predicted > RUL_CAP, RUL_CAP).otherwise(predicted)
    )
    scored_df = linear.predict_by_group(
        space.vectorize(df), [DATASET_COL, "fold"], members
    )
    return scored_df.withColumn("predicted", clipped)


def _members(
    fold_moments: Mapping[str, Moments], features: list[str]
) -> dict[str, linear.LinearModel]:
    """Fit a leave-one-fold-out model per fold, and average them for held-out engines."""
    members = {}
    for fold, own_moments in fold_moments.items():
        train_moments = [
            m for other_fold, m in fold_moments.items() if other_fold != fold
        ] or [own_moments]
        members[fold] = linear.ridge(
            reduce(Moments.merge, train_moments), features, _RIDGE_ALPHA
        )
    if members:
        _, weights, intercepts = zip(*members.values(), strict=True)
        mean_weights = np.mean(weights, axis=0).tolist()
        members[_HELD_OUT] = linear.LinearModel(
            features, mean_weights, float(np.mean(intercepts))
        )
    return members
