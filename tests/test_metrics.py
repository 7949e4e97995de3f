from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from holdfast.models.calibration import recalibrate
from holdfast.operators import metrics
from holdfast.queries import backtests
from holdfast.sources.tables import table_path
from tests.support import pairwise_auc


@pytest.fixture(scope="module")
def scores():
    rng = np.random.default_rng(3)
    churned = rng.integers(0, 2, 400)
    return pd.DataFrame(
        {
            "customer_id": np.arange(400),
            "churned": churned,
            "sharp": 0.5 * churned + rng.normal(0, 0.5, 400),
            "blunt": np.where(
                rng.random(400) < 0.4,
                0.0,
                (0.6 * churned + rng.normal(0, 0.5, 400)).round(1),
            ),
            "constant": 0.3,
        }
    )


def test_auc_equals_fraction_of_correctly_ranked_pairs(spark, scores, many_slices):
    unpivoted_df = metrics.unpivot_scores(
        spark.createDataFrame(scores),
        metrics.columns_by_name("sharp", "blunt", "constant"),
    )
    auc_by_score = {
        row.score_name: row.auc
        for row in metrics.roc_auc(unpivoted_df, ["score_name"]).collect()
    }
    assert auc_by_score == pytest.approx(
        {name: pairwise_auc(scores[name], scores.churned) for name in auc_by_score},
        rel=1e-12,
    )
    assert auc_by_score["constant"] == 0.5


def test_approximate_auc_is_within_tolerance_for_clustered_or_tied_scores(spark):
    noisy_score = F.randn(1) + F.col("churned")
    score_exprs = {
        "smooth": noisy_score,
        "clustered": 0.999999 + noisy_score * 1e-12,
        "tied": F.floor(noisy_score),
        "one_sided": F.greatest(noisy_score, F.lit(1.0)),
    }
    labels_df = spark.range(0, 120_000, 1, 16).withColumn(
        "churned", (F.col("id") % 10 == 0).cast("int")
    )
    unpivoted_df = metrics.unpivot_scores(
        labels_df.withColumns(score_exprs), metrics.columns_by_name(*score_exprs)
    )
    exact_rows = sorted(metrics.roc_auc(unpivoted_df, ["score_name"]).collect())
    approx_rows = sorted(
        metrics.approximate_auc(unpivoted_df, ["score_name"]).collect()
    )
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    assert [row.auc for row in approx_rows] == pytest.approx(
        [row.auc for row in exact_rows], abs=0.001
    )


def test_approximate_auc_query_uses_only_valid_probabilities(
    spark, awkward_dir, empty_dir
):
    scores_pdf = pd.read_parquet(table_path(awkward_dir, "backtest_scores"))
    for name, n_scored, n_churned, auc in backtests.approx_roc_auc(
        spark, awkward_dir
    ).collect():
        valid_pdf = scores_pdf[scores_pdf[name].between(0, 1)]
        assert (n_scored, n_churned) == (len(valid_pdf), valid_pdf.churned.sum())
        assert auc == pytest.approx(
            pairwise_auc(valid_pdf[name], valid_pdf.churned), abs=0.001
        )
    assert [
        tuple(row[1:]) for row in backtests.approx_roc_auc(spark, empty_dir).collect()
    ] == [(0, 0, None)] * 2


def test_isotonic_score_map_matches_reference_isotonic_regression(
    spark, awkward_dir, many_slices
):
    scores_pdf = pd.read_parquet(table_path(awkward_dir, "backtest_scores"))
    valid_pdf = (
        scores_pdf[np.isfinite(scores_pdf.score_a)]
        .set_index("customer_id")
        .sort_index()
    )
    label_stats_pdf = (
        valid_pdf[valid_pdf.fold == "train"]
        .groupby("score_a")
        .churned.agg(["sum", "count"])
    )

    def compute_range_sums(index, column):
        prefix_sums = np.append(0, label_stats_pdf[column].cumsum())
        return prefix_sums[index + 1 :] - prefix_sums[: index + 1, None]

    # Apply the max-min formula for isotonic regression to the mean labels of all ranges containing each score.
    fitted = [
        (compute_range_sums(index, "sum") / compute_range_sums(index, "count"))
        .min(axis=1)
        .max()
        for index in range(len(label_stats_pdf))
    ]
    actual_pdf = (
        backtests.isotonic_score_map(spark, awkward_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    assert actual_pdf.index.tolist() == valid_pdf.index.tolist()
    assert actual_pdf.p_isotonic.tolist() == pytest.approx(
        np.interp(valid_pdf.score_a, label_stats_pdf.index, fitted), abs=1e-12
    )


def test_recalibrate_returns_nulls_without_training_rows(spark, scores):
    calibrated_df = recalibrate(
        spark.createDataFrame(scores.assign(fold="test")), "sharp", "p"
    )
    assert [row.p for row in calibrated_df.collect()] == [None] * 400
