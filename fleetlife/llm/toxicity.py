"""Toxicity scoring with gradient-boosted trees on dense features and isotonic calibration.

The features use a lexicon learned from the labelled rows, so it covers the languages in that data.
Training features are computed with out-of-fold lexicons, so the trees learn how well terms
generalise to unseen text. Likewise, the calibrator is fitted on out-of-fold margins. The final
lexicon and trees are fitted on all rows.
"""

import logging
import math
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    concat,
    count_if,
    explode,
    lit,
    log,
    pmod,
    tanh,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fleetlife.llm import arrays
from fleetlife.llm.frames import (
    with_text_annotations,
    checkpoint_and_release_shuffle,
    text_or_empty,
    unnest_document,
    nest_document,
)
from fleetlife.llm.signatures import ShingleSets
from fleetlife.llm.text import Texts
from fleetlife.llm.toxic_features import (
    STEM_LENGTHS,
    STEM_MARKER,
    TIER_THRESHOLDS,
    Spellings,
    extract_toxicity_features,
)
from fleetlife.operators.lookup import Lookup
from fleetlife.runtime import cached, create_local_df, union_all
from fleetlife.sources.store import load_state, save_state

THRESHOLD = 0.5

_FOLDS = range(4)
# Sentinel for the held-out fold when fitting on all rows.
_NO_FOLD = -1
_ROWS_PER_TRAINING_TASK = 2500
# An isotonic fit has flat regions. Blending in the uncalibrated probability with this weight
# preserves the ranking within them and keeps scores strictly between 0 and 1.
_RAW_SCORE_WEIGHT = 0.02
# Use larger batches than usual, because the vocabulary is normalised once per batch.
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. An untrained model (no trees) scores every text as 0."""

    lexicon: Mapping[str, float] | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that `text` is toxic, and `predicted`, 1 if score >= 0.5.

        Null and empty texts are scored as having no words, and long texts are not truncated.
        Existing `score` and `predicted` columns are overwritten. Does not trigger a shuffle.
        """
        if self.trees is None:
            scored_df = docs.withColumn("score", lit(0.0))
        else:
            margins_df = _predict_margins(
                self.trees, _with_features(nest_document(docs), self.lexicon)
            )
            raw_score = (1 + tanh("margin")) / 2
            score = (1 - _RAW_SCORE_WEIGHT) * col(
                "calibrated"
            ) + _RAW_SCORE_WEIGHT * raw_score
            doc = col("doc").withField("score", score)
            scored_df = unnest_document(self.calibration.transform(margins_df), doc)
        return scored_df.withColumn(
            "predicted", (col("score") >= THRESHOLD).cast("int")
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out documents predicted to be toxic and return the rest unchanged."""
        return (
            self.score(nest_document(docs))
            .filter(col("predicted") == 0)
            .select("doc.*")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save a new model version at `path`. If interrupted, the previous version stays active."""
        stages_path = None
        if self.trees is not None:
            stages_path = f"{path}/stages-{uuid.uuid4().hex}"
            PipelineModel([self.trees, self.calibration]).save(stages_path)
        save_state(spark, path, {"lexicon": self.lexicon, "stages": stages_path})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        state = load_state(spark, path)
        stages = PipelineModel.load(state["stages"]).stages if state["stages"] else []
        return cls(state["lexicon"], *stages)


@dataclass(frozen=True)
class ToxicityTrainer:
    """Trains a `ToxicityModel` with the given hyperparameters."""

    # Maximum number of labelled rows to train on, sampled by a hash of `doc_id`.
    max_rows: int = 10_000
    n_trees: int = 16
    depth: int = 3
    step_size: float = 0.25
    seed: int = 42

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit a model on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

        Other label values are ignored, and an id with both labels is treated as toxic. Exact and
        near-duplicate texts are deduplicated. The result is independent of input partitioning. If
        either class is missing, log a warning and return an untrained model that rejects nothing.
        """
        examples_df = self._examples(docs, labels)
        fold_counts = np.zeros((len(_FOLDS), 2), int)
        for fold, label, count in (
            examples_df.groupBy("fold", "label").count().collect()
        ):
            fold_counts[fold, label] = count
        class_counts = fold_counts.sum(axis=0)
        if not class_counts.all():
            logging.getLogger(__name__).warning(
                "Untrained: %d clean and %d toxic rows", *class_counts
            )
            return ToxicityModel()

        *oof_lexicons, lexicon = self._lexicons(
            examples_df, float(class_counts[1] / class_counts.sum())
        )
        fold_dfs = (
            _with_features(examples_df.filter(col("fold") == f), oof_lexicons[f])
            for f in _FOLDS
        )
        train_df = _repartition_deterministically(
            union_all(fold_dfs).drop("text"), class_counts.sum()
        )
        # A fold can only be held out if the remaining folds contain both classes.
        holdout_folds = [
            fold
            for fold in _FOLDS
            if fold_counts[fold].any() and (class_counts > fold_counts[fold]).all()
        ]
        # Fit sequentially, because each concurrent fit uses driver memory.
        with cached(train_df):
            models = {
                fold: self._trees(train_df, fold) for fold in [*holdout_folds, _NO_FOLD]
            }
        margin_dfs = [
            _predict_margins(models[fold], train_df.filter(col("fold") == fold))
            for fold in holdout_folds
        ]
        return ToxicityModel(
            lexicon, models[_NO_FOLD], _fit_calibrator(docs.sparkSession, margin_dfs)
        )

    def _trees(self, train_df: DataFrame, holdout_fold: int) -> GBTClassificationModel:
        return GBTClassifier(
            maxIter=self.n_trees,
            maxDepth=self.depth,
            stepSize=self.step_size,
            maxBins=128,
            minInstancesPerNode=3,
            seed=self.seed,
        ).fit(train_df.filter(col("fold") != holdout_fold))

    def _examples(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Build the training sample: `text`, `family` (near-duplicate group), `label` and `fold`."""
        valid_labels_df = labels.filter(col("toxic").cast("int").isin(0, 1))
        valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
            F.max(col("toxic").cast("int")).alias("label")
        )
        matched_df = valid_labels_df.join(docs.select("doc_id"), "doc_id", "left_semi")
        sample_df = matched_df.orderBy(xxhash64(lit(self.seed), "doc_id")).limit(
            self.max_rows
        )
        texts_df = Lookup.of(sample_df, ["doc_id"]).join(
            docs.select("doc_id", text_or_empty().alias("text"))
        )
        hashed_df = with_text_annotations(
            texts_df, "text", _compute_minhash_groups, "family bigint"
        )
        deduplicated_df = hashed_df.groupBy("family", "label").agg(
            F.min("text").alias("text")
        )
        fold = pmod(xxhash64("family"), lit(len(_FOLDS))).alias("fold")
        return _repartition_deterministically(
            deduplicated_df.select("*", fold), self.max_rows
        )

    def _lexicons(self, examples_df: DataFrame, prior: float) -> list[dict[str, float]]:
        """Build term-to-score lexicons: one per held-out fold, followed by one from all rows."""

        def tokenize(texts: pa.Array) -> pa.StructArray:
            return arrays.to_struct_array(
                words=Spellings.of(Texts.of(texts)).distinct_words()
            )

        def extract_stems(length: int) -> Column:
            long_words = F.filter("words", lambda word: F.length(word) >= length)
            return transform(
                long_words, lambda w: concat(w.substr(1, length), lit(STEM_MARKER))
            )

        def score_term(holdout_fold: int) -> Column:
            is_train = col("fold") != holdout_fold
            n_toxic, n_clean = (
                count_if(is_train & (col("label") == label)) for label in (1, 0)
            )
            return _log_likelihood_ratio(n_toxic, n_clean, prior)

        terms = array_distinct(concat("words", *map(extract_stems, STEM_LENGTHS)))
        toxic_terms_df = (
            with_text_annotations(
                examples_df, "text", tokenize, "words array<string>", _BATCH_BYTES
            )
            .select("fold", "label", explode(terms).alias("term"))
            .filter(col("term") != "")
            .groupBy("term")
            .agg(array(*map(score_term, [*_FOLDS, _NO_FOLD])).alias("evidence"))
            .filter(array_max("evidence") >= TIER_THRESHOLDS[0])
        )
        term_scores = sorted(toxic_terms_df.collect())
        return [
            {
                term: scores[i]
                for term, scores in term_scores
                if scores[i] >= TIER_THRESHOLDS[0]
            }
            for i in range(len(_FOLDS) + 1)
        ]


def _repartition_deterministically(df: DataFrame, n_rows: int) -> DataFrame:
    """Partition and sort by row content, then checkpoint, so floating-point sums are reproducible."""
    n_partitions = math.ceil(n_rows / _ROWS_PER_TRAINING_TASK)
    partitioned_df = df.repartitionById(
        n_partitions, pmod("family", lit(n_partitions)).cast("int")
    )
    return checkpoint_and_release_shuffle(
        partitioned_df.sortWithinPartitions("family", "label")
    )


def _compute_minhash_groups(texts: pa.Array) -> pa.StructArray:
    """Return each text's minimum shingle hash, which its near duplicates are likely to share."""
    shingle_sets = ShingleSets.of(Texts.of(texts), width=5)
    min_hashes = np.append(shingle_sets.tokens.view(np.int64), 0)[
        shingle_sets.bounds[:-1]
    ]
    return arrays.to_struct_array(
        family=np.where(shingle_sets.sizes > 0, min_hashes, 0)
    )


def _log_likelihood_ratio(n_toxic: Column, n_clean: Column, prior: float) -> Column:
    """Return the log-likelihood ratio of a term's toxic rate against the prior.

    The result is 0 if the term's toxic rate is closer to the prior than to 1.
    """
    toxic_rate = try_divide(n_toxic, n_toxic + n_clean)
    llr = n_toxic * log(toxic_rate / prior) + zeroifnull(
        n_clean * log((1 - toxic_rate) / (1 - prior))
    )
    return when(toxic_rate >= (1 + prior) / 2, llr).otherwise(0.0)


def _with_features(df: DataFrame, lexicon: Mapping[str, float]) -> DataFrame:
    def featurize(texts: pa.Array) -> pa.StructArray:
        matrix = extract_toxicity_features(texts, lexicon)
        feature_lists = pa.FixedSizeListArray.from_arrays(
            matrix.ravel(), matrix.shape[1]
        )
        return arrays.to_struct_array(features=feature_lists)

    features_df = with_text_annotations(
        df, "text", featurize, "features array<double>", _BATCH_BYTES
    )
    return features_df.withColumn("features", array_to_vector(col("features")))


def _predict_margins(model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    margin = vector_to_array(col(model.getRawPredictionCol()))[1]
    return model.transform(df).select(*df.columns, margin.alias("margin"))


def _fit_calibrator(
    spark: SparkSession, margin_dfs: list[DataFrame]
) -> IsotonicRegressionModel:
    """Fit an isotonic calibrator. Two synthetic anchor rows keep it defined on very small inputs."""
    anchors_df = create_local_df(
        spark, [(-1.0, 0), (1.0, 1)], "margin double, label int"
    )
    calibration_df = union_all(
        [anchors_df, *(df.select("margin", "label") for df in margin_dfs)]
    )
    return IsotonicRegression(featuresCol="margin", predictionCol="calibrated").fit(
        calibration_df
    )
