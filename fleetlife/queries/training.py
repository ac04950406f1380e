"""Queries for data splitting, feature diagnostics and model training on failed engines.

The target is remaining useful life (RUL) clipped at 125 cycles. Unless a query uses the gold layer,
the features are the readings that are valid throughout a dataset, with sensors scaled to [0, 1].
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlife.functions.life import clip_rul
from fleetlife.models import diagnostics, linear, trees
from fleetlife.models.cycle_model import CycleModel
from fleetlife.models.design import TARGET, Design, FeatureSpace
from fleetlife.models.intervals import IntervalEnsemble
from fleetlife.models.recurrent import SequenceModel
from fleetlife.operators import sampling
from fleetlife.operators.distributions import value_counts
from fleetlife.operators.histograms import histogram
from fleetlife.plans import dashboard, gold, scoring, study, winners
from fleetlife.plans.cross_validation import cross_validate
from fleetlife.plans.explaining import explain_engines
from fleetlife.runtime import (
    checkpoint,
    resolve_output_dir,
    temp_storage_scope,
    checkpoint_to_parquet,
)
from fleetlife.schema import CYCLE_COL, CYCLE_KEY, DATASET_COL, SPLIT_COL
from fleetlife.sources.raw_format import parse_rul_lines
from fleetlife.sources.store import save_state
from fleetlife.sources.tables import read_train_cycles, read_table, read_test_cycles


def split_engines(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each dataset's engines to a deterministic 70/15/15 train/validation/test split."""
    return sampling.assign_splits(read_train_cycles(spark, folder))


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and target statistics of each split."""
    return sampling.summarise_splits(_load_split_targets(spark, folder))


def split_target_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 30-bin histogram of the target for each split."""
    targets = _load_split_targets(spark, folder).withColumnRenamed(TARGET, "value")
    return histogram(
        checkpoint(value_counts(targets, [DATASET_COL, SPLIT_COL])),
        [DATASET_COL, SPLIT_COL],
        30,
    )


def design_matrix(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each cycle's split, target and feature vector, and save the feature names."""
    cycles = read_train_cycles(spark, folder)
    feature_space = FeatureSpace.fit(cycles)
    save_state(
        spark,
        f"{resolve_output_dir(spark, output)}/feature_names",
        feature_space.names(),
    )
    vectorized = feature_space.vectorize(sampling.split_cycles(cycles))
    return vectorized.select(*CYCLE_KEY, SPLIT_COL, TARGET, "features")


def target_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most positive and most negative feature-RUL correlations (train split)."""
    return diagnostics.target_correlations(_build_design(spark, folder))


def collinear_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Count the highly collinear feature pairs in the train split and list the first ten."""
    return diagnostics.collinear_pairs(_build_design(spark, folder))


def feature_spread_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Report low-variance features and the feature-to-row ratio of the train split."""
    return diagnostics.feature_spread(_build_design(spark, folder))


def linear_regression_rul(spark: SparkSession, folder: str) -> DataFrame:
    """Fit least-squares models and predict RUL for the train and validation cycles."""
    design = _build_design(spark, folder)
    models = linear.fit_least_squares(design)
    return linear.predict(design.development_rows(), models).drop("features")


def ridge_alpha_search(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Evaluate ridge regression at four alphas and save the best model on the validation split."""
    trials = _run_alpha_search(
        _build_design(spark, folder), linear.ridge, resolve_output_dir(spark, output)
    )
    return trials.select(
        DATASET_COL, "alpha", "train_rmse", "validation_rmse", "chosen"
    )


def lasso_alpha_search(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Evaluate lasso at four alphas, report selected feature counts, and save the best model."""
    return _run_alpha_search(
        _build_design(spark, folder), linear.lasso, resolve_output_dir(spark, output)
    ).selectExpr(
        DATASET_COL,
        "alpha",
        "train_rmse * train_rmse / 2 + alpha * l1_norm AS objective",
        "validation_rmse",
        "n_features",
        "n_selected",
        "chosen",
    )


def linear_model_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature weights of the least-squares, tuned ridge and tuned lasso models."""
    return study.baseline_weights(
        spark, linear.Baselines.fit(_build_design(spark, folder))
    )


def holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the linear models on the test split, which is held out from training and tuning."""
    design = _build_design(spark, folder)
    return study.holdout_metrics(design, linear.Baselines.fit(design))


def random_forest_rul(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit a random forest; save and return train and validation predictions, and save metrics."""
    return _fit_and_predict_trees(
        _build_design(spark, folder), trees.RandomForest(), output
    )


def gradient_boosting_rul(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit boosted trees; save and return train and validation predictions, and save metrics."""
    return _fit_and_predict_trees(
        _build_design(spark, folder), trees.GradientBoosting(), output
    )


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 features by random forest importance for each dataset."""
    with _build_design(spark, folder).cached() as design:
        return trees.top_features(
            spark, trees.fit_importances(design, trees.RandomForest())
        )


def ensemble_prediction_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Predict RUL with a 90% prediction interval for each validation cycle."""
    cycles = checkpoint_to_parquet(
        sampling.split_cycles(read_train_cycles(spark, folder))
    )
    validation_cycles = cycles.filter(col(SPLIT_COL) == "validation").drop(
        SPLIT_COL, "rul"
    )
    return IntervalEnsemble.fit(cycles).predict(validation_cycles)


def sequence_model_rul(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit an RNN; save and return train and validation predictions, and save metrics."""
    cycles = sampling.with_split(read_train_cycles(spark, folder))
    model = SequenceModel.fit(cycles.filter(col(SPLIT_COL) == "train"))
    predictions = model.predict(
        cycles.filter(col(SPLIT_COL) != "test"), keep=[SPLIT_COL]
    )
    labelled_predictions = predictions.withColumn(
        TARGET, clip_rul(col("last_cycle") - col(CYCLE_COL))
    )
    return study.store_predictions(
        labelled_predictions, resolve_output_dir(spark, output)
    )["predictions"].read()


def baseline_model_study(
    spark: SparkSession, folder: str, output: str | None = None, **parameters
) -> DataFrame:
    """Build the gold layer, compare five regressors on it, and flag the best one per dataset."""
    output = resolve_output_dir(spark, output)
    design = study.gold_design(
        gold.build_layers(read_train_cycles(spark, folder), output)
    )
    tables = study.run_study(
        design, f"{output}/study", f"{output}/ensembles", **parameters
    )
    return tables["metrics"].read()


def best_model_holdout(
    spark: SparkSession, folder: str, output: str | None = None, **parameters
) -> DataFrame:
    """Save the study's best regressor per dataset, reload it, and score the test split."""
    output = resolve_output_dir(spark, output)
    gold_layer = gold.build_layers(read_train_cycles(spark, folder), output)
    tables = winners.run_holdout(
        gold_layer, f"{output}/holdout", f"{output}/ensembles", **parameters
    )
    return tables["predictions"].read().drop(SPLIT_COL)


def cross_validate_by_engine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return out-of-fold predictions, fitting cleaning, features and ridge on other engines."""
    tables = cross_validate(
        read_train_cycles(spark, folder), resolve_output_dir(spark, output)
    )
    return tables["predictions"].read()


def explain_engine_estimates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Attribute each running engine's predicted RUL to its sensors and settings, in cycles."""
    output = resolve_output_dir(spark, output)
    gold_layer = gold.build_layers(read_train_cycles(spark, folder), output)
    return explain_engines(gold_layer, read_test_cycles(spark, folder), output)[
        "contributions"
    ].read()


def score_test_engines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train on failed engines, then score each running engine against its ground-truth RUL."""
    output = resolve_output_dir(spark, output)
    scoring.train_health_model(read_train_cycles(spark, folder), f"{output}/model")
    ground_truth = parse_rul_lines(read_table(spark, folder, "rul_lines"))
    tables = scoring.score_engines(
        read_test_cycles(spark, folder), ground_truth, f"{output}/model", output
    )
    return tables["estimates"].read()


def engine_health_dashboard(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the dashboard tables and return the running engines ranked by RUL."""
    train_cycles = read_train_cycles(spark, folder)
    test_cycles = read_test_cycles(spark, folder)
    ground_truth = parse_rul_lines(read_table(spark, folder, "rul_lines"))
    tables = dashboard.write_dashboard(
        train_cycles, test_cycles, ground_truth, resolve_output_dir(spark, output)
    )
    return tables["engines"].read()


def _load_split_targets(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.split_cycles(read_train_cycles(spark, folder).select(*CYCLE_KEY))


def _build_design(spark: SparkSession, folder: str) -> Design:
    return Design.of_readings(read_train_cycles(spark, folder))


def _run_alpha_search(
    design: Design, fit_fn: linear.PenalisedFit, output: str
) -> DataFrame:
    search_results = linear.search_alpha(design, fit_fn)
    best_model = CycleModel(design.space, linear.select_best_models(search_results))
    save_state(design.spark, f"{output}/model", best_model.to_dict())
    return linear.trial_table(design.spark, search_results)


def _fit_and_predict_trees(
    design: Design, learner: trees.Learner, output: str | None
) -> DataFrame:
    output = resolve_output_dir(design.spark, output)
    with temp_storage_scope(design.spark), design.cached() as cached_design:
        models = trees.fit(cached_design, learner, folder=f"{output}/ensemble")
        predictions = trees.predict(cached_design.development_rows(), models)
        return study.store_predictions(predictions, output)["predictions"].read()
