"""Detect a fleet's operating regimes by clustering its operational settings.

When engines run under several operating conditions, those conditions affect the sensors far more
than wear does. Wear is then only detectable by comparing cycles within the same regime.
"""

from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    ceil,
    col,
    count,
    explode,
    expr,
    isnotnull,
    sqrt,
    try_divide,
)

from fleetlife.functions.readings import quote_identifier
from fleetlife.operators.lookup import Lookup
from fleetlife.operators.profiling import unpivot_sensors
from fleetlife.operators.sampling import SEED
from fleetlife.operators.scaling import Scaler, fit_ranges
from fleetlife.operators.segments import deduplicate_cycles
from fleetlife.runtime import checkpoint, run_concurrently
from fleetlife.schema import CYCLE_KEY, DATASET_COL, get_setting_columns

REGIME = "regime_no"

# An extra regime must reduce the within-cluster sum of squares (WCSS) by at least this factor.
_SCATTER_DROP_RATIO = 8
# WCSS below this fraction of the total sum of squares is treated as measurement noise.
_NOISE_FRACTION = 1e-4
# Every k up to this value is tried. Beyond it, k is doubled to find the range worth searching.
_INITIAL_MAX_CLUSTERS = 10
# Points are split into replicas that each carry at most 1 / _PARTS of the dataset's total weight.
_PARTS = 10_000


def with_regimes(cycles: DataFrame, n_regimes: Mapping[str, int | None]) -> DataFrame:
    """Add `regime_no` to every row, or null if any of the row's settings is invalid.

    Regimes are k-means clusters of the min-max scaled settings of the deduplicated cycles, numbered
    from 1 in centroid order. If `n_regimes` has no count for a dataset, the elbow method picks the
    k with the sharpest drop in WCSS, with no upper limit, or 1 if WCSS only decreases gradually.
    """
    spark = cycles.sparkSession
    settings = get_setting_columns(cycles.columns)
    feature_cols = {f"_scaled_{name}": col(quote_identifier(name)) for name in settings}
    features_df = cycles.withColumns(feature_cols)
    deduplicated = deduplicate_cycles(features_df.select(*CYCLE_KEY, *feature_cols))
    points = checkpoint(deduplicated.groupBy(DATASET_COL, *feature_cols).count())
    scaler = Scaler(fit_ranges(points, list(feature_cols)))
    valid_points = scaler.transform(points).dropna()
    weight = col("count")
    features = [col(quote_identifier(name)) for name in feature_cols]
    sum_squares = sum(
        F.sum(weight * x * x) - F.sum(weight * x) ** 2 / F.sum(weight) for x in features
    )
    summaries = valid_points.groupBy(DATASET_COL).agg(
        count("*"), F.sum(weight), sum_squares
    )
    dataset_stats = {dataset: stats for dataset, *stats in summaries.collect()}

    def fit_centroids(dataset: str) -> list[list[float]]:
        (n_points, n_cycles, total_ss), requested_k = dataset_stats[
            dataset
        ], n_regimes.get(dataset)
        dataset_points = valid_points.filter(col(DATASET_COL) == dataset)
        # MLlib ignores weights when initialising centroids, so replicate heavily weighted points.
        n_replicas = ceil(weight * (_PARTS / n_cycles)).cast("int")
        replica_weight = explode(array_repeat(weight / n_replicas, n_replicas)).alias(
            "count"
        )
        vectors = dataset_points.select(
            array_to_vector(array(*feature_cols)).alias("features"), replica_weight
        )
        fit = cache(partial(_fit_kmeans, vectors))
        k = (
            min(requested_k, n_points)
            if requested_k
            else _find_elbow_k(spark, fit, total_ss, n_points)
        )
        if k < 2:
            return [[0.0] * len(settings)]
        return sorted(centroid.tolist() for centroid in fit(k).clusterCenters())

    centroid_rows = list(run_concurrently(spark, fit_centroids, dataset_stats).items())
    schema = "dataset string, centres array<array<double>>"
    distance_sql = " + ".join(
        f"pow({quote_identifier(name)} - c[{i}], 2)"
        for i, name in enumerate(feature_cols)
    )
    return (
        Lookup.of_rows(spark, centroid_rows, schema, [DATASET_COL])
        .join(scaler.transform(features_df), "left")
        .withColumn("distances", expr(f"transform(centres, c -> {distance_sql})"))
        .withColumn(
            REGIME, expr("int(array_position(distances, array_min(distances)))")
        )
        .select(*cycles.columns, REGIME)
    )


def _fit_kmeans(vectors: DataFrame, k: int) -> KMeansModel:
    return KMeans(k=k, weightCol="count", initSteps=4, seed=SEED).fit(vectors)


def _find_elbow_k(
    spark: SparkSession,
    fit: Callable[[int], KMeansModel],
    total_ss: float,
    n_points: int,
) -> int:
    """Return the k with the sharpest drop in WCSS relative to k - 1, or 1 if there is no elbow.

    For a single continuous distribution, doubling k reduces WCSS by a factor of at most 4. The
    search stops once an extra cluster gains too little to distinguish an elbow from noise.
    """
    noise_floor = _NOISE_FRACTION * total_ss

    def get_cost(k: int) -> float:
        return noise_floor + (fit(k).summary.trainingCost if k > 1 else total_ss)

    def get_drop_ratios(low: int, high: int) -> dict[int, float]:
        costs = run_concurrently(spark, get_cost, range(low, high + 1))
        return {k: costs[k - 1] / costs[k] for k in range(low + 1, high + 1)}

    low = min(_INITIAL_MAX_CLUSTERS, n_points)
    candidates = {
        k: ratio
        for k, ratio in get_drop_ratios(1, low).items()
        if ratio >= _SCATTER_DROP_RATIO
    }
    while low < n_points and get_cost(low) >= _SCATTER_DROP_RATIO * noise_floor:
        high = min(2 * low, n_points)
        if get_cost(low) >= _SCATTER_DROP_RATIO * get_cost(high):
            candidates |= get_drop_ratios(low, high)
        if (
            get_cost(low) - get_cost(high)
            < (high - low) * (_SCATTER_DROP_RATIO - 1) * noise_floor
        ):
            break
        low = high
    return max(candidates, key=candidates.get, default=1)


def describe_regimes(cycles: DataFrame) -> DataFrame:
    """Return the distinct cycle count and mean settings of each regime from `with_regimes`."""
    means = [avg(name).alias(name) for name in get_setting_columns(cycles.columns)]
    assigned_cycles = deduplicate_cycles(cycles).filter(isnotnull(REGIME))
    return assigned_cycles.groupBy(DATASET_COL, REGIME).agg(
        count("*").alias("n_rows"), *means
    )


def wear_within_regimes(labelled: DataFrame) -> DataFrame:
    """Compute each sensor's variance explained by regime and its within-regime RUL correlation.

    `regime_share` is the between-regime fraction of the sensor's variance. `rul_corr` is its
    correlation with `rul` after both are centred within each regime. Either is null where it is
    undefined. The input must have one row per cycle.
    """
    regime_stats = (
        unpivot_sensors(
            labelled.filter(isnotnull(REGIME)), [DATASET_COL, REGIME, "rul"]
        )
        .filter("value IS NOT NULL")
        .groupBy(DATASET_COL, "sensor", REGIME)
        .agg(
            expr("count(*) AS n"),
            expr("if(min(value) = max(value), min(value), avg(value)) AS mean"),
            expr(
                "if(min(value) = max(value), 0, count(*) * var_pop(value)) AS value_squares"
            ),
            expr("count(*) * var_pop(rul) AS rul_squares"),
            expr("count(*) * covar_pop(value, rul) AS products"),
        )
        .withColumn(
            "offset", expr("mean - min(mean) OVER (PARTITION BY dataset, sensor)")
        )
    )
    between_ss = expr("sum(n * offset * offset) - pow(sum(n * offset), 2) / sum(n)")
    within_ss = F.sum("value_squares")
    return regime_stats.groupBy(DATASET_COL, "sensor").agg(
        F.sum("n").alias("n_rows"),
        try_divide(between_ss, between_ss + within_ss).alias("regime_share"),
        try_divide(F.sum("products"), sqrt(within_ss * F.sum("rul_squares"))).alias(
            "rul_corr"
        ),
    )
