"""Checkpoint hyperparameter search results so that an interrupted search can resume without refitting models."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import astuple

from pyspark.sql import functions as F

from holdfast import __version__
from holdfast.models.churn import TrainingSet, input_array
from holdfast.operators.sampling import TRAIN
from holdfast.settings import TreeParams
from holdfast.sources.files import HadoopDirectory

# Validation AUCs, indexed by boosting iteration and then by fold.
FoldAucs = list[list[float]]


class SearchJournal:
    """Cache of fold AUCs with one JSON file per validated ensemble. Only one search may write to a `folder` at a time.

    Entries are keyed by a digest of the training data and everything else that affects a fit. Changing a feature value,
    label or seed invalidates the cache, while a search with more candidates reuses those already evaluated.
    """

    def __init__(self, training: TrainingSet, folder: str) -> None:
        self._entries = HadoopDirectory(
            training.spark, f"{folder}/{_training_digest(training)}"
        )

    def recall(
        self, params: TreeParams, compute_aucs: Callable[[], FoldAucs]
    ) -> FoldAucs:
        """Return the cached AUCs for `params`, computing and storing them on a cache miss."""
        filename = f"trees-{'-'.join(map(str, astuple(params)))}.json"
        if not self._entries.holds(filename):
            self._entries.write_json(filename, compute_aucs())
        return self._entries.read_json(filename)


def _training_digest(training: TrainingSet) -> str:
    row_hash = F.xxhash64(
        "customer_id", "churned", "cv_fold", input_array(training.inputs)
    ).cast("decimal(28, 0)")
    checksum = (
        training.rows.where(F.col("fold") == TRAIN).agg(F.sum(row_hash)).first()[0]
    )
    key_parts = (
        checksum,
        training.n_train,
        training.options.n_folds,
        training.seed,
        training.spark.version,
        __version__,
    )
    return hashlib.sha256(repr(key_parts).encode()).hexdigest()[:16]
