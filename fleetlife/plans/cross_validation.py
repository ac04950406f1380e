"""K-fold cross-validation grouped by engine, with every pipeline step refitted in each fold.

Cleaning, scaling, pruning and ridge regression depend on the training rows only through their
moments, which are mergeable. Rows are therefore aggregated by fold, and each fold's model is
fitted on the merged moments of the other folds. Adding folds requires no extra pass over the data.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from fleetlife.functions.life import clip_rul
from fleetlife.functions.readings import quote_identifier, finite_or_null
from fleetlife.models import linear
from fleetlife.models.design import TARGET
from fleetlife.operators import evaluation, history
from fleetlife.operators.cleaning import CleaningRules, judge_moments
from fleetlife.operators.engines import DatasetPartitions
from fleetlife.operators.featurizer import FeatureRecipe, Featurizer
from fleetlife.operators.labels import label_failed
from fleetlife.operators.moments import Moments, column_moments
from fleetlife.operators.naming import ColumnNames
from fleetlife.operators.sampling import SEED, assign_splits
from fleetlife.runtime import (
    checkpoint,
    run_concurrently,
    create_local_df,
    temp_storage_scope,
    union_all,
)
from fleetlife.schema import (
    CYCLE_KEY,
    DATASET_COL,
    ENGINE_KEY,
    get_reading_columns,
    get_sensor_columns,
    get_setting_columns,
)
from fleetlife.sources.store import VersionedTable, overwrite_tables
from fleetlife.sources.tables import CYCLE_KEY_SCHEMA

FOLD = "fold_no"
_PREDICTIONS_SCHEMA = (
    f"{CYCLE_KEY_SCHEMA}, {FOLD} int, {TARGET} bigint, n_features int, predicted double"
)
_FOLDS_SCHEMA = (
    f"dataset string, {FOLD} int, kept_columns array<string>, features array<string>"
)


class FoldModel(NamedTuple):
    """The featurizer and regressor for one fold, fitted on the engines of the other folds."""

    featurizer: Featurizer
    regressor: linear.LinearModel

    def on_unscaled(self, features: list[str]) -> linear.LinearModel:
        """Return an equivalent regressor over unscaled `features`, a superset of its own features."""
        weights = dict.fromkeys(features, 0.0)
        intercept = self.regressor.intercept
        for name, weight in zip(
            self.regressor.features, self.regressor.weights, strict=True
        ):
            lo, hi = self.featurizer.ranges.get(name, (0.0, 1.0))
            weights[name] = weight / (hi - lo or 1.0)
            intercept -= weights[name] * lo
        return linear.LinearModel(features, list(weights.values()), intercept)


def cross_validate(
    cycles: DataFrame,
    output: str,
    names: ColumnNames = ColumnNames(),
    n_folds: int = 5,
    alpha: float = 1.0,
    rules: CleaningRules = CleaningRules(),
    recipe: FeatureRecipe = FeatureRecipe(),
    seed: int = SEED,
) -> dict[str, VersionedTable]:
    """Write out-of-fold 'predictions', the columns selected in the 'folds', and per-fold 'metrics'.

    The metrics row with a null `fold_no` aggregates all folds. If the cycles are unlabelled, each
    engine is assumed to have failed at its last cycle. Rows with an invalid value in a column that
    their fold selected get a null prediction. Datasets with a single engine produce no rows.
    """
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {n_folds}")
    spark = cycles.sparkSession
    with temp_storage_scope(spark):
        partitions = DatasetPartitions(
            _assign_folds(names.adopt(cycles), n_folds, recipe.rul_cap, seed)
        )
        raw_moments = column_moments(
            partitions.all(),
            [DATASET_COL, FOLD],
            get_reading_columns(partitions.all().columns),
        )

        def validate_dataset(dataset: str) -> tuple[dict[int, FoldModel], DataFrame]:
            fold_moments = {
                fold: moments
                for (name, fold), moments in raw_moments.items()
                if name == dataset
            }
            selected_cols = {
                fold: [
                    v.column_name
                    for v in judge_moments(train_moments, rules)
                    if v.outcome == "kept"
                ]
                for fold, train_moments in _leave_one_fold_out_moments(
                    fold_moments
                ).items()
            }
            all_valid = not any(
                fold_moments[fold].select(selected_cols[fold]).n_invalid.any()
                for fold in selected_cols
            )
            histories = _pack_histories(partitions[dataset], selected_cols, recipe)
            if all_valid:
                # No rows will be filtered out, so scoring can reuse the histories from fitting.
                histories = replace(histories, segments=checkpoint(histories.segments))
            models = _fit_folds(histories, selected_cols, recipe, alpha)
            return models, _predict_out_of_fold(histories, models, all_valid)

        results = run_concurrently(
            spark,
            validate_dataset,
            [dataset for dataset, fold in raw_moments if fold == 2],
        )
        prediction_dfs = [
            create_local_df(spark, [], _PREDICTIONS_SCHEMA),
            *(df for _, df in results.values()),
        ]
        tables = overwrite_tables(
            spark, output, {"predictions": names.restore(union_all(prediction_dfs))}
        )
    fold_rows = [
        (dataset, fold, model.featurizer.inputs, model.featurizer.features)
        for dataset, (models, _) in results.items()
        for fold, model in models.items()
    ]
    metrics_df = _compute_fold_metrics(tables["predictions"].read())
    summary_dfs = {
        "folds": create_local_df(spark, fold_rows, _FOLDS_SCHEMA),
        "metrics": metrics_df,
    }
    return tables | overwrite_tables(spark, output, summary_dfs)


def _assign_folds(
    cycles: DataFrame, n_folds: int, rul_cap: int, seed: int
) -> DataFrame:
    """Return the deduplicated cycles with their `target` and their engine's assigned fold."""
    fold = ((col("shuffle_no") - 1) % n_folds + 1).cast("int").alias(FOLD)
    engine_folds = assign_splits(cycles, seed).select(*ENGINE_KEY, fold)
    label_exprs = ["bigint(rul) AS given_life"] if "rul" in cycles.columns else []
    df = cycles.selectExpr(
        *CYCLE_KEY,
        *label_exprs,
        *map(quote_identifier, get_reading_columns(cycles.columns)),
    )
    rul = col("given_life" if label_exprs else "rul")
    return label_failed(df, engine_folds).withColumn(TARGET, clip_rul(rul, rul_cap))


def _leave_one_fold_out_moments(
    fold_moments: Mapping[int, Moments],
) -> dict[int, Moments]:
    """For each fold, merge the moments of all other folds."""
    return {
        fold: reduce(
            Moments.merge, (fold_moments[f] for f in fold_moments if f != fold)
        )
        for fold in fold_moments
    }


def _pack_histories(
    df: DataFrame, selected_cols: Mapping[int, list[str]], recipe: FeatureRecipe
) -> history.Histories:
    """Pack one dataset's histories, including every column that cleaning selects in any fold."""
    used_cols = [
        name
        for name in df.columns
        if any(name in cols for cols in selected_cols.values())
    ]
    feature_specs = recipe.candidates(get_sensor_columns(used_cols))
    return history.Histories.of(
        df, feature_specs, [FOLD, TARGET, *get_setting_columns(used_cols)]
    )


def _fit_folds(
    histories: history.Histories,
    selected_cols: Mapping[int, list[str]],
    recipe: FeatureRecipe,
    alpha: float,
) -> dict[int, FoldModel]:
    """Fit all folds of one dataset in a single pass, given the columns selected for each fold."""
    numeric_cols = [TARGET, *get_setting_columns(histories.layout.passengers)]
    fold_moments = histories.moments(
        recipe.candidates(histories.layout.sensors), numeric_cols, FOLD
    )
    models = {}
    for fold, train_moments in _leave_one_fold_out_moments(fold_moments).items():
        if TARGET not in train_moments.complete_columns():
            raise ValueError("Some cycles have no label")
        featurizer = Featurizer.of_moments(train_moments, selected_cols[fold], recipe)
        regressor = linear.ridge(
            train_moments.scaled(featurizer.ranges), featurizer.features, alpha
        )
        models[fold] = FoldModel(featurizer, regressor)
    return models


def _predict_out_of_fold(
    histories: history.Histories, models: Mapping[int, FoldModel], all_valid: bool
) -> DataFrame:
    """Score all folds of one dataset in a single pass, using the union of their features.

    Rows that are invalid for their fold must be excluded from the histories, so if there are any,
    the valid rows are repacked.
    """

    def build_fold_case_expr(values: Mapping[int, object]) -> str:
        return f"CASE {FOLD} {' '.join(f'WHEN {f} THEN {v}' for f, v in values.items())} END"

    featurizers = {fold: model.featurizer for fold, model in models.items()}
    features = list(
        dict.fromkeys(
            name for featurizer in featurizers.values() for name in featurizer.features
        )
    )
    feature_specs = list(
        dict.fromkeys(
            spec
            for featurizer in featurizers.values()
            for spec in featurizer.derivations
        )
    )
    is_valid = build_fold_case_expr(
        {fold: featurizer.usable() for fold, featurizer in featurizers.items()}
    )
    passthrough_cols = [FOLD, TARGET, *get_setting_columns(features)]
    regressors = {fold: model.on_unscaled(features) for fold, model in models.items()}
    coefficients = {
        fold: (regressor.intercept, dict(zip(features, regressor.weights, strict=True)))
        for fold, regressor in regressors.items()
    }
    cycles = histories.cycles
    valid_histories = (
        histories
        if all_valid
        else history.Histories.of(
            cycles.filter(is_valid), feature_specs, passthrough_cols
        )
    )
    scored_df = valid_histories.weighted_sums(
        feature_specs, passthrough_cols, FOLD, coefficients
    ).selectExpr(
        *CYCLE_KEY, FOLD, TARGET, f"{finite_or_null('weighted_sum')} AS predicted"
    )
    if not all_valid:
        invalid_df = cycles.filter(f"NOT ({is_valid})").select(*CYCLE_KEY, FOLD, TARGET)
        scored_df = scored_df.unionByName(invalid_df, allowMissingColumns=True)
    n_features = build_fold_case_expr(
        {fold: len(featurizer.features) for fold, featurizer in featurizers.items()}
    )
    return scored_df.selectExpr(
        *CYCLE_KEY, FOLD, TARGET, f"{n_features} AS n_features", "predicted"
    )


def _compute_fold_metrics(predictions: DataFrame) -> DataFrame:
    eval_df = predictions.dropna(subset="predicted").withColumnRenamed(TARGET, "actual")
    rollup_df = eval_df.withColumn(FOLD, explode(array(FOLD, lit(None))))
    return evaluation.metrics(rollup_df, [DATASET_COL, FOLD])
