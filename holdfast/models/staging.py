"""Staged predictions and AUC for every boosting iteration, computed in a single pass over the data."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.arrow import matrix_to_list_array, list_array_to_matrix
from holdfast.operators.metrics import compute_auc_from_runs

# Each iteration's scores are ranked in range buckets of about this many customers, with boundaries taken from a sample.
CUSTOMERS_PER_RANGE = 500_000
_SAMPLED_PER_RANGE = 50

_LEAVES = "_leaves"
_PARCEL = "cv_fold int, tree int, range_no int, scores array<double>, n_churned array<int>, n_stayed array<int>"
_RUN = "cv_fold bigint, tree bigint, score double, n_churned bigint, n_stayed bigint, wins double"


def with_staged_log_odds(
    features_df: DataFrame, trees: GBTClassificationModel, output_col: str
) -> DataFrame:
    """Add an array column whose element i is the churn log-odds predicted by the first i + 1 trees.

    `features_df` is the output of `with_feature_vector`. MLlib provides each row's leaf index in every tree. The leaf
    values, whose number is bounded by the hyperparameters, are shipped in the task closure and summed on the executors.
    """
    leaf_values = leaf_log_odds(trees)
    flat_values = np.concatenate(leaf_values)
    offsets = np.cumsum([0, *map(len, leaf_values[:-1])])

    @F.arrow_udf("array<double>")
    def accumulate_log_odds(leaves: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            flat_values[
                list_array_to_matrix(leaves, len(offsets)).astype(np.intp) + offsets
            ].cumsum(axis=1)
        )

    leaves_df = trees.transform(
        features_df, {trees.leafCol: _LEAVES, trees.rawPredictionCol: ""}
    )
    return leaves_df.withColumn(
        output_col, accumulate_log_odds.asNondeterministic()(vector_to_array(_LEAVES))
    ).drop(_LEAVES)


def leaf_log_odds(trees: GBTClassificationModel) -> list[np.ndarray]:
    """Return each leaf's log-odds contribution, per tree. MLlib's debug string lists the leaves in index order."""
    _, *tree_dumps = re.split(r"^ *Tree \d+ ", trees.toDebugString, flags=re.MULTILINE)
    predictions = (
        np.array(re.findall(r"Predict: (\S+)", dump), float) for dump in tree_dumps
    )
    return [
        2 * weight * leaves
        for weight, leaves in zip(trees.treeWeights, predictions, strict=True)
    ]


def compute_staged_auc(
    staged_df: DataFrame, n_trees: int, n_customers: int
) -> DataFrame:
    """Compute the exact `roc_auc` per `tree` and `cv_fold` from the `churned` label and the `staged` score array.

    `n_customers` is the approximate row count. One row per customer and tree would be expensive to shuffle and sort, so
    each batch pre-aggregates tied scores and emits one histogram per tree, fold and score bucket.
    """
    boundaries = _compute_bucket_boundaries(staged_df, n_trees, n_customers)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds = np.asarray(batch["cv_fold"])
            churned = np.asarray(batch["churned"]) == 1
            scores = list_array_to_matrix(batch["staged"], n_trees)
            for cv_fold in np.unique(folds):
                yield _build_bucket_histograms(
                    cv_fold,
                    scores[folds == cv_fold],
                    churned[folds == cv_fold],
                    boundaries,
                )

    histograms_df = staged_df.select("cv_fold", "churned", "staged").mapInArrow(
        aggregate_batches, _PARCEL
    )
    runs_df = histograms_df.groupBy("cv_fold", "tree", "range_no").applyInArrow(
        _summarise_score_bucket, _RUN
    )
    return compute_auc_from_runs(runs_df, ["tree", "cv_fold"])


def _compute_bucket_boundaries(
    staged_df: DataFrame, n_trees: int, n_customers: int
) -> np.ndarray:
    """Estimate the score bucket boundaries for each tree. They affect only load balancing, not the result."""
    n_buckets = math.ceil(n_customers / CUSTOMERS_PER_RANGE)
    if n_buckets <= 1:
        return np.empty((n_trees, 0))
    fraction = min(1.0, n_buckets * _SAMPLED_PER_RANGE / n_customers)
    sample = np.reshape(
        [
            row.staged
            for row in staged_df.select("staged").sample(fraction, seed=0).collect()
        ],
        (-1, n_trees),
    )
    step = max(1, math.ceil(len(sample) / n_buckets))
    return np.sort(sample, axis=0)[step::step].T


def _build_bucket_histograms(
    cv_fold: int, scores: np.ndarray, churned: np.ndarray, boundaries: np.ndarray
) -> pa.RecordBatch:
    """Return one row per tree and non-empty bucket, with its distinct scores and their class counts."""
    keys, sizes, histograms = [], [], []
    for tree, (tree_scores, tree_boundaries) in enumerate(
        zip(scores.T, boundaries, strict=True)
    ):
        histograms.append(_aggregate_tied_scores(tree_scores, churned, ~churned))
        n_scores = np.bincount(
            tree_boundaries.searchsorted(histograms[-1][0], side="right")
        )
        keys += [(cv_fold, tree, bucket) for bucket in np.flatnonzero(n_scores)]
        sizes += n_scores[n_scores > 0].tolist()
    distinct_scores, n_churned, n_stayed = map(
        np.concatenate, zip(*histograms, strict=True)
    )
    offsets = np.cumsum([0, *sizes], dtype=np.int32)
    arrays = distinct_scores, n_churned.astype(np.int32), n_stayed.astype(np.int32)
    columns = [
        *map(pa.array, np.array(keys, np.int32).T),
        *(pa.ListArray.from_arrays(offsets, x) for x in arrays),
    ]
    return pa.record_batch(
        columns,
        names=["cv_fold", "tree", "range_no", "scores", "n_churned", "n_stayed"],
    )


def _summarise_score_bucket(parcels: pa.Table) -> pa.Table:
    """Merge the partial histograms of one tree, fold and bucket into a single run for `compute_auc_from_runs`."""
    arrays = (
        np.asarray(parcels[name].combine_chunks().flatten())
        for name in ("scores", "n_churned", "n_stayed")
    )
    scores, n_churned, n_stayed = _aggregate_tied_scores(*arrays)
    u_statistic = (n_churned * (n_stayed.cumsum() - n_stayed / 2)).sum()
    run = {
        "score": scores[0],
        "n_churned": int(n_churned.sum()),
        "n_stayed": int(n_stayed.sum()),
        "wins": u_statistic,
    }
    return pa.Table.from_pylist(
        [{name: parcels[name][0].as_py() for name in ("cv_fold", "tree")} | run]
    )


def _aggregate_tied_scores(
    scores: np.ndarray, n_churned: np.ndarray, n_stayed: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct scores in ascending order, with the churned and retained customer counts for each."""
    distinct_scores, inverse = np.unique(scores, return_inverse=True)
    return (
        distinct_scores,
        np.bincount(inverse, n_churned),
        np.bincount(inverse, n_stayed),
    )
