"""Compare churn models with baselines that need no training, on two populations.

The purchase model gives every one-time buyer a `p_alive` of 1, although most of them are labelled as
churned. Over all customers, 1 - p_alive can therefore rank worse than chance and inflate any model's gain.
Gains over it are reported only among repeat buyers, where it is a fair baseline.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.metrics import (
    brier_score,
    unpivot_scores,
    columns_by_name,
    roc_auc,
)
from holdfast.operators.sampling import TEST, TRAIN
from holdfast.runtime import create_literal_df

POOLED = "pooled"
REPEAT_BUYERS = "repeat_buyers_only"
MAJORITY = "majority"
DROPOUT = "one_minus_p_alive"
RECENCY = "recency"


def get_track_filters() -> dict[str, Column]:
    """Return the filter condition for each track (evaluation population)."""
    return {POOLED: F.lit(True), REPEAT_BUYERS: F.col("is_one_time_buyer") == 0}


def get_ranking_baselines() -> dict[str, Column]:
    """Return baseline scores that rank customers by risk but are not churn probabilities."""
    return {DROPOUT: 1 - F.col("p_alive"), RECENCY: F.col("days_since_last_purchase")}


def explode_by_track(customers: DataFrame) -> DataFrame:
    """Explode each customer into one row per `track` they belong to."""
    tracks = (
        F.when(condition, name) for name, condition in get_track_filters().items()
    )
    return customers.withColumn("track", F.explode(F.array_compact(F.array(*tracks))))


def compare_models(scored_df: DataFrame, model_columns: Sequence[str]) -> DataFrame:
    """Compute test AUC and Brier score on both tracks, for the baselines and the probabilities in `model_columns`.

    `scored_df` must have `track` and `fold` columns. The `majority` baseline predicts the track's training churn
    rate for every customer. Each track and model pair gets a row with a `report_order`, even if the track is empty.
    """
    keys = ["track", "model"]
    test_df = scored_df.where(F.col("fold") == TEST)
    probabilities = columns_by_name(*model_columns)
    scores = {MAJORITY: F.lit(0.0), **get_ranking_baselines(), **probabilities}
    auc_df = roc_auc(
        unpivot_scores(test_df, scores, "track", name="model"), keys
    ).select(*keys, F.col("n_scored").alias("n_test"), "auc")

    churn_rate = {
        fold: F.avg(F.when(F.col("fold") == fold, F.col("churned")))
        for fold in (TRAIN, TEST)
    }
    predicted = F.coalesce(churn_rate[TRAIN], F.lit(0.0))
    actual = churn_rate[TEST]
    brier_df = scored_df.groupBy("track").agg(
        F.lit(MAJORITY).alias("model"),
        (actual * (1 - predicted) ** 2 + (1 - actual) * predicted**2).alias("brier"),
    )
    if model_columns:
        model_brier_df = brier_score(
            unpivot_scores(test_df, probabilities, "track", name="model"), keys
        )
        brier_df = brier_df.unionByName(model_brier_df.select(*keys, "brier"))

    grid = [
        (track, model, i)
        for i, (track, model) in enumerate(product(get_track_filters(), scores))
    ]
    metrics = (
        create_literal_df(
            scored_df.sparkSession, grid, "track string, model string, report_order int"
        )
        .join(auc_df, keys, "left")
        .join(brier_df, keys, "left")
        .fillna(0, "n_test")
    )
    dropout_auc = F.max(F.when(F.col("model") == DROPOUT, F.col("auc"))).over(
        Window.partitionBy("track")
    )
    is_comparable = (F.col("track") == REPEAT_BUYERS) & (F.col("model") != MAJORITY)
    return metrics.withColumn(
        "incremental_auc_over_p_alive",
        F.when(is_comparable, F.col("auc") - dropout_auc),
    )
