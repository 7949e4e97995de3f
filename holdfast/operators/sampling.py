"""Exact, reproducible train/test splits and cross-validation folds, stratified by label."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.errors import ValidationError
from holdfast.functions.columns import seeded_hash
from holdfast.operators.ordering import assign_shuffled_positions
from holdfast.settings import TrainingConfig

TRAIN, TEST = "train", "test"


@dataclass(frozen=True)
class DatasetSplit:
    """Customer rows tagged with `fold`, plus the split sizes. Only training rows have `cv_fold` and `class_weight`."""

    rows: DataFrame
    n_train: int
    n_test: int


def stratified_split(
    labelled_df: DataFrame,
    config: TrainingConfig,
    seed: int,
    with_test_set: bool = True,
) -> DatasetSplit:
    """Assign customers to the test set and training folds using a seeded shuffle within each class.

    The test size is rounded up and allocated proportionally across classes. Fold sizes differ by at most one,
    overall and per class. Churners are weighted to balance the classes in training. The result is independent
    of row order and partitioning, which `randomSplit` and `sampleBy` do not guarantee.
    """
    label = F.col("churned")
    tagged_df = labelled_df.withColumn(
        "_label", F.when(label.isin(0, 1), label.cast("int")).otherwise(-1)
    )
    shuffled = assign_shuffled_positions(
        tagged_df, seeded_hash(seed, "split", "customer_id"), "customer_id", ["_label"]
    )
    if n_invalid_labels := shuffled.total("position", -1):
        raise ValidationError(
            f"churned must be 0 or 1, but is not for {n_invalid_labels} customers"
        )

    n_retained = shuffled.total("position", 0)
    n_churned = shuffled.total("position", 1)
    n_total = n_retained + n_churned
    n_test = (
        math.ceil(n_total * Fraction(str(config.test_share))) if with_test_set else 0
    )
    n_churned_test = round(Fraction(n_test * n_churned, n_total or 1))
    n_retained_train = n_retained - (n_test - n_churned_test)
    n_churned_train = n_churned - n_churned_test

    def choose_by_label(if_retained: float, if_churned: float) -> Column:
        return F.when(label == 1, if_churned).otherwise(if_retained)

    is_train = F.col("position") <= choose_by_label(n_retained_train, n_churned_train)
    # Continue the round-robin assignment from retained to churned customers to keep overall fold sizes balanced too.
    cv_fold = (
        F.col("position") - 1 + choose_by_label(0, n_retained_train)
    ) % config.n_folds
    churner_weight = (
        n_retained_train / n_churned_train
        if n_retained_train and n_churned_train
        else 1.0
    )
    split_df = shuffled.rows.select(
        *labelled_df.columns,
        F.when(is_train, TRAIN).otherwise(TEST).alias("fold"),
        F.when(is_train, cv_fold.cast("int")).alias("cv_fold"),
        F.when(is_train, choose_by_label(1.0, churner_weight)).alias("class_weight"),
    )
    return DatasetSplit(split_df, n_total - n_test, n_test)
