"""Ranking and calibration metrics for churn scores, computed for any number of scores in one query plan.

The operators take a long-format DataFrame with a finite `score`, the label `churned`, and score identifier columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import constant, bin_index, is_finite, unpivot_columns
from holdfast.operators.ordering import (
    BUCKET_COLUMN,
    repartition_by_bucket,
    compute_quantile_edges,
    assign_range_buckets,
)


def columns_by_name(*columns: str) -> dict[str, Column]:
    """Map each score column name to its `Column`, for use with `unpivot_scores`."""
    return {name: F.col(name) for name in columns}


def unpivot_scores(
    df: DataFrame, scores: Mapping[str, Column], *id_cols: str, name: str = "score_name"
) -> DataFrame:
    """Unpivot `scores` to one row per customer and score, dropping null and non-finite scores."""
    return df.select(*id_cols, "churned", unpivot_columns(scores, name, "score")).where(
        is_finite("score")
    )


def roc_auc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `n_scored`, `n_churned` and the exact `auc` per group; `auc` is null if either class is absent.

    AUC is the fraction of churned/retained pairs in which the churned customer scores higher, with ties counting half.
    Pair counts are aggregated per score, per range bucket and then across buckets, which avoids a cross join.
    """
    bucketed_df = repartition_by_bucket(
        assign_range_buckets(
            _group_tied_scores(scored_df, group_cols), [*group_cols, "score"]
        )
    )
    return compute_auc_from_runs(
        _merge_runs(bucketed_df, [*group_cols, BUCKET_COLUMN]), group_cols
    )


def compute_auc_from_runs(runs_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `roc_auc` from runs, which are partial aggregates over disjoint score ranges.

    Each run holds its minimum `score`, `n_churned`, `n_stayed` and `wins`, the number of correctly ranked
    pairs within the run.
    """
    return _merge_runs(runs_df, group_cols).select(
        *group_cols,
        F.expr("n_churned + n_stayed AS n_scored"),
        "n_churned",
        F.try_divide("wins", pair_count()).alias("auc"),
    )


def pair_count() -> Column:
    """Return a run's churned/retained pair count, as a double because billions of customers overflow a long."""
    return F.expr("double(n_churned) * n_stayed")


def approximate_auc(
    scored_df: DataFrame, group_cols: Sequence[str], max_error: float = 0.001
) -> DataFrame:
    """Approximate `roc_auc` to within `max_error` in one pass, using a fixed-size quantile sketch per class.

    Each class is represented by m evenly spaced quantiles with rank error e. Its CDF error is at most
    1/(2m) + e, and the AUC error is at most the sum over both classes, regardless of skew or ties.
    """
    n_quantiles = round(2 / max_error)
    probabilities = constant(
        [(i + 0.5) / n_quantiles for i in range(n_quantiles)], "array<double>"
    )
    sketches_df = scored_df.groupBy(*group_cols, "churned").agg(
        F.count("*").alias("n"),
        F.percentile_approx("score", probabilities, accuracy=5 * n_quantiles).alias(
            "quantiles"
        ),
    )
    quantiles_df = sketches_df.select(
        *group_cols, "churned", "n", F.explode("quantiles").alias("score")
    )
    # Each quantile is weighted by its full class size, so the counts are inflated by a factor of exactly n_quantiles.
    estimate_df = compute_auc_from_runs(
        _group_tied_scores(quantiles_df, group_cols, weight="n"), group_cols
    )
    return estimate_df.withColumns(
        {
            name: F.expr(f"{name} DIV {n_quantiles}")
            for name in ("n_scored", "n_churned")
        }
    )


def brier_score(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `n_scored`, `brier` (mean squared error), `mean_predicted` and the observed `churn_rate` per group."""
    error = F.col("score") - F.col("churned")
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_scored"),
        F.avg(error * error).alias("brier"),
        F.avg("score").alias("mean_predicted"),
        F.avg("churned").alias("churn_rate"),
    )


def reliability_curve(scored_df: DataFrame, n_bins: int) -> DataFrame:
    """Compare predicted and observed churn per `score_name` and quantile bin; tied scores share a bin."""
    bin_no = F.lit(None).cast("int")
    for name, edges in compute_quantile_edges(
        scored_df, "score", "score_name", n_bins
    ).items():
        bin_no = F.when(
            F.col("score_name") == name, bin_index("score", edges)
        ).otherwise(bin_no)
    return scored_df.groupBy("score_name", bin_no.alias("bin_no")).agg(
        F.count("*").alias("n_customers"),
        F.avg("score").alias("mean_predicted"),
        F.avg("churned").alias("observed_churn_rate"),
    )


def _group_tied_scores(
    scored_df: DataFrame, group_cols: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Aggregate to one run per distinct score, so that even a heavily skewed score becomes a single row."""
    class_counts = (
        F.expr(f"sum(churned * {weight}) AS n_churned"),
        F.expr(f"sum((1 - churned) * {weight}) AS n_stayed"),
    )
    return (
        scored_df.groupBy(*group_cols, "score")
        .agg(*class_counts)
        .withColumn("wins", pair_count() / 2)
    )


def _merge_runs(runs_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each group's runs, adding to `wins` every pair whose retained customer is in a lower-scoring run."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs_df.withColumn("stayed_below", F.sum("n_stayed").over(preceding_window))
        .groupBy(*group_cols)
        .agg(
            F.expr("min(score) AS score"),
            F.expr("sum(wins + double(n_churned) * coalesce(stayed_below, 0)) AS wins"),
            F.expr("sum(n_churned) AS n_churned"),
            F.expr("sum(n_stayed) AS n_stayed"),
        )
    )
