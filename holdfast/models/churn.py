"""The churn classifiers, built on MLlib: boosted trees, their calibrated ensemble and a logistic benchmark."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from threading import Lock

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.errors import ValidationError
from holdfast.models.calibration import apply_calibrator, fit_calibrator
from holdfast.operators.rfm import RFM_COLUMNS
from holdfast.operators.sampling import TEST, TRAIN, stratified_split
from holdfast.runtime import run_concurrently, materialize
from holdfast.settings import TrainingConfig, TreeParams

VECTOR_COLUMN = "_inputs"

# With far fewer rows per task, scheduling overhead would dominate each tree training pass.
_ROWS_PER_TASK = 100_000

# Without a minimum information gain, MLlib keeps splitting pure nodes.
_MIN_SPLIT_GAIN = 1e-12

# Every training task is serialized with all the trees built since the last checkpoint.
_TREES_PER_CHECKPOINT = 4


def get_input_columns(features: DataFrame) -> tuple[str, ...]:
    """Return the feature column names: every column except the id and the label."""
    return tuple(
        name for name in features.columns if name not in ("customer_id", "churned")
    )


def input_array(input_cols: Sequence[str]) -> Column:
    """Combine `input_cols` into an array of doubles, casting booleans to 0 or 1."""
    return F.expr(f"array({', '.join(f'double(`{name}`)' for name in input_cols)})")


def with_feature_vector(features: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Assemble `input_cols` into `VECTOR_COLUMN`, the feature vector that the models read."""
    return features.withColumn(VECTOR_COLUMN, array_to_vector(input_array(input_cols)))


def with_log_odds(
    vectors_df: DataFrame, gbt_model: GBTClassificationModel, output_col: str
) -> DataFrame:
    """Add the log-odds of churn (twice MLlib's margin) to the output of `with_feature_vector`."""
    return (
        gbt_model.transform(vectors_df)
        .withColumn(output_col, 2 * vector_to_array("_margins")[1])
        .drop("_margins")
    )


def with_probability(
    vectors_df: DataFrame, gbt_model: GBTClassificationModel, output_col: str
) -> DataFrame:
    """Add the uncalibrated churn probability to the output of `with_feature_vector`."""
    return with_log_odds(vectors_df, gbt_model, output_col).withColumn(
        output_col, _sigmoid(F.col(output_col))
    )


def truncate_ensemble(
    gbt_model: GBTClassificationModel, n_trees: int
) -> GBTClassificationModel:
    """Return the model as if training had stopped after `n_trees`. The constructor is only available on the JVM."""
    java_model = gbt_model._java_obj
    args = (
        gbt_model.uid,
        java_model.trees()[:n_trees],
        java_model.treeWeights()[:n_trees],
        gbt_model.numFeatures,
        gbt_model.numClasses,
    )
    truncated = GBTClassificationModel(
        gbt_model._new_java_obj(java_model.getClass().getName(), *args)
    )
    return gbt_model._copyValues(truncated, {gbt_model.maxIter: n_trees})


@dataclass(frozen=True)
class FoldEnsembles:
    """The ensembles trained with `setting`, one per held-out fold, and their cross-validated `auc`."""

    setting: TreeParams
    ensembles: tuple[GBTClassificationModel, ...]
    auc: float

    def begin_with(self, params: TreeParams) -> bool:
        """Return whether the ensembles for `params` can be obtained by truncating these."""
        return self.setting == replace(
            params, n_trees=max(params.n_trees, self.setting.n_trees)
        )


@dataclass(frozen=True)
class ChurnModel:
    """Boosted trees and an isotonic calibrator per fold; a customer's probability is the mean over the folds.

    The allocation multiplies this probability by monetary values, so it must be calibrated and not merely rank well.
    """

    inputs: tuple[str, ...]
    trees: tuple[GBTClassificationModel, ...]
    score_maps: tuple[IsotonicRegressionModel, ...]

    def score(self, features: DataFrame, output_col: str = "p_churn") -> DataFrame:
        """Add the calibrated churn probability to a feature table, without a shuffle."""
        return self.score_vectors(
            with_feature_vector(features, self.inputs), output_col
        ).drop(VECTOR_COLUMN)

    def score_vectors(self, vectors_df: DataFrame, output_col: str) -> DataFrame:
        """Add the calibrated churn probability to rows that already have `VECTOR_COLUMN`."""
        fold_cols = [f"_fold_{i}" for i in range(len(self.trees))]
        for name, gbt_model, calibrator in zip(
            fold_cols, self.trees, self.score_maps, strict=True
        ):
            vectors_df = apply_calibrator(
                with_probability(vectors_df, gbt_model, name), calibrator, name, name
            )
        return vectors_df.withColumn(
            output_col, sum(map(F.col, fold_cols)) / len(fold_cols)
        ).drop(*fold_cols)


class TrainingSet:
    """A feature table that is split and materialized once, then reused by every fit.

    MLlib samples rows per partition. Partitioning and sort order here depend only on the data, so a fit is independent
    of input order and cluster size. Test customers are never used for fitting.
    """

    def __init__(
        self,
        features: DataFrame,
        options: TrainingConfig,
        seed: int,
        with_test_set: bool = True,
    ) -> None:
        self.spark = features.sparkSession
        self.inputs = get_input_columns(features)
        self.options, self.seed = options, seed
        split = stratified_split(features, options, seed, with_test_set)
        self.n_train = split.n_train
        self.n_test = split.n_test
        n_partitions = max(2, math.ceil(split.n_train / _ROWS_PER_TASK))
        self.rows = materialize(
            split.rows.repartition(n_partitions, "customer_id").sortWithinPartitions(
                "customer_id"
            )
        )
        self._examples: tuple[DataFrame, dict[int, float]] | None = None
        self._examples_lock = Lock()
        self._best: FoldEnsembles | None = None
        self._best_lock = Lock()

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("fold") == TEST)

    @property
    def fills_folds(self) -> bool:
        """Whether every cross-validation fold has at least one customer."""
        return self.n_train >= self.options.n_folds

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Cache the training examples across multiple fits, each of which scans them several times."""
        examples = self._stored_examples()[0].persist()
        try:
            yield
        finally:
            examples.unpersist()

    def held_out(self, cv_fold: int) -> DataFrame:
        """Return the labels and feature vectors of one cross-validation fold."""
        return (
            self._stored_examples()[0]
            .where(F.col("cv_fold") == cv_fold)
            .select("churned", VECTOR_COLUMN)
        )

    def fit_trees(
        self, params: TreeParams, without: int | None = None
    ) -> GBTClassificationModel:
        """Fit class-weighted boosted trees with logistic loss, excluding the fold `without` if given."""
        self._require(1 if without is None else self.options.n_folds)
        examples, fold_weights = self._stored_examples()
        # MLlib takes the minimum leaf weight as a fraction of the total weight. At 0.5 or above, no split is possible.
        leaf_fraction = params.min_leaf_weight / sum(
            weight for fold, weight in fold_weights.items() if fold != without
        )
        can_split = leaf_fraction < 0.5
        estimator = GBTClassifier(
            featuresCol=VECTOR_COLUMN,
            labelCol="churned",
            weightCol="class_weight",
            maxIter=params.n_trees,
            maxDepth=params.max_depth if can_split else 0,
            stepSize=params.learning_rate,
            subsamplingRate=params.row_share,
            featureSubsetStrategy=str(float(params.column_share)),
            minWeightFractionPerNode=leaf_fraction if can_split else 0.0,
            minInfoGain=_MIN_SPLIT_GAIN,
            checkpointInterval=_TREES_PER_CHECKPOINT,
            seed=self.seed,
        )
        model = estimator.fit(
            examples if without is None else examples.where(F.col("cv_fold") != without)
        )
        return (
            model.setRawPredictionCol("_margins")
            .setProbabilityCol("")
            .setPredictionCol("")
        )

    def keep_if_best(self, candidate: FoldEnsembles) -> None:
        """Retain only the ensembles with the best AUC so far, so that calibration can reuse them without refitting."""
        with self._best_lock:
            if self._best is None or candidate.auc > self._best.auc:
                self._best = candidate

    def fit_calibrated(self, params: TreeParams) -> ChurnModel:
        """For each fold, fit trees on the other folds and calibrate them on the held-out fold."""
        best = self._best

        def fit_fold(
            cv_fold: int,
        ) -> tuple[GBTClassificationModel, IsotonicRegressionModel]:
            if best and best.begin_with(params):
                gbt_model = truncate_ensemble(best.ensembles[cv_fold], params.n_trees)
            else:
                gbt_model = self.fit_trees(params, without=cv_fold)
            return gbt_model, fit_calibrator(
                with_probability(self.held_out(cv_fold), gbt_model, "score"), "score"
            )

        tasks = (partial(fit_fold, cv_fold) for cv_fold in range(self.options.n_folds))
        gbt_models, calibrators = zip(
            *run_concurrently(self.spark, *tasks, at_most=self.options.concurrent_fits),
            strict=True,
        )
        return ChurnModel(self.inputs, gbt_models, calibrators)

    def fit_logistic(self, input_cols: Sequence[str] = RFM_COLUMNS) -> Column:
        """Fit a logistic regression on the unscaled `input_cols` and return its churn probability as a column.

        It minimises the summed log loss plus half the squared weights; MLlib's penalty applies to the mean loss.
        """
        self._require(1)
        estimator = LogisticRegression(
            featuresCol=VECTOR_COLUMN,
            labelCol="churned",
            family="binomial",
            regParam=1 / self.n_train,
            standardization=False,
            maxIter=1000,
            tol=1e-9,
        )
        model = estimator.fit(
            with_feature_vector(
                self.rows.where(F.col("fold") == TRAIN), input_cols
            ).select("churned", VECTOR_COLUMN)
        )
        weights = model.coefficients.toArray().tolist()
        terms = (
            F.col(name) * weight
            for name, weight in zip(input_cols, weights, strict=True)
        )
        return _sigmoid(sum(terms, F.lit(model.intercept)))

    def _stored_examples(self) -> tuple[DataFrame, dict[int, float]]:
        """Return the vectorized training examples, materialized once for all fits, and each fold's total weight."""
        with self._examples_lock:
            if self._examples is None:
                vectors_df = with_feature_vector(
                    self.rows.where(F.col("fold") == TRAIN), self.inputs
                )
                examples = materialize(
                    vectors_df.select(
                        "churned", "class_weight", "cv_fold", VECTOR_COLUMN
                    )
                )
                fold_weights = dict.fromkeys(range(self.options.n_folds), 0.0)
                for cv_fold, weight, count in sorted(
                    examples.groupBy("cv_fold", "class_weight").count().collect()
                ):
                    fold_weights[cv_fold] += weight * count
                self._examples = examples, fold_weights
            return self._examples

    def _require(self, min_customers: int) -> None:
        if self.n_train < min_customers:
            raise ValidationError(
                f"the fit needs {min_customers} or more training customers, but has {self.n_train}"
            )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
