"""Queries that evaluate and recalibrate historical churn scores against observed outcomes."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import is_finite
from holdfast.models.calibration import recalibrate
from holdfast.operators import comparison, metrics
from holdfast.operators.bootstrap import paired_auc_bootstrap
from holdfast.operators.sampling import TEST, TRAIN
from holdfast.runtime import create_literal_df
from holdfast.settings import DEFAULTS
from holdfast.sources.tables import read_table

MODEL_SCORE_COLUMNS = ("score_a", "score_b")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC per fold for both models and both ranking baselines."""
    score_columns = (
        metrics.columns_by_name(*MODEL_SCORE_COLUMNS)
        | comparison.get_ranking_baselines()
    )
    auc_df = metrics.roc_auc(
        metrics.unpivot_scores(
            _read_backtest_scores(spark, data_dir), score_columns, "fold"
        ),
        ["fold", "score_name"],
    )
    return _fill_missing_groups(auc_df, fold=(TRAIN, TEST), score_name=score_columns)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC over all customers to within 0.001, in a single pass without sorting."""
    scores = metrics.unpivot_scores(
        _read_backtest_scores(spark, data_dir),
        metrics.columns_by_name(*MODEL_SCORE_COLUMNS),
    ).where("score BETWEEN 0 AND 1")
    return _fill_missing_groups(
        metrics.approximate_auc(scores, ["score_name"]), score_name=MODEL_SCORE_COLUMNS
    )


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score, mean prediction and observed churn rate per model and fold."""
    scores = metrics.unpivot_scores(
        _read_backtest_scores(spark, data_dir),
        metrics.columns_by_name(*MODEL_SCORE_COLUMNS),
        "fold",
    )
    return _fill_missing_groups(
        metrics.brier_score(scores, ["fold", "score_name"]),
        fold=(TRAIN, TEST),
        score_name=MODEL_SCORE_COLUMNS,
    )


def heuristic_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics for the three heuristic baselines that any trained model should outperform."""
    return comparison.compare_models(
        comparison.explode_by_track(_read_backtest_scores(spark, data_dir)), ()
    ).drop("report_order")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both models with the baselines on the test customers scored by all of them."""
    fully_scored = _read_backtest_scores(spark, data_dir).where(
        is_finite(*MODEL_SCORE_COLUMNS, "p_alive")
    )
    return comparison.compare_models(
        comparison.explode_by_track(fully_scored), MODEL_SCORE_COLUMNS
    ).drop("report_order")


def reliability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn on the test fold, per model and score decile."""
    scores = metrics.unpivot_scores(
        _read_test_fold(spark, data_dir), metrics.columns_by_name(*MODEL_SCORE_COLUMNS)
    )
    return metrics.reliability_curve(scores, DEFAULTS.evaluation.reliability_bins)


def bootstrap_auc_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired bootstrap test of the AUC gain of `score_a` over 1 - p_alive for test-fold repeat buyers."""
    repeat_buyers = _read_test_fold(spark, data_dir).where(
        comparison.get_track_filters()[comparison.REPEAT_BUYERS]
    )
    baseline = comparison.get_ranking_baselines()[comparison.DROPOUT]
    return paired_auc_bootstrap(
        repeat_buyers, F.col("score_a"), baseline, DEFAULTS.evaluation, DEFAULTS.seed
    )


def isotonic_score_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate the overconfident `score_a` with isotonic regression fitted on the training fold."""
    calibrated = recalibrate(
        _read_backtest_scores(spark, data_dir), "score_a", "p_isotonic"
    )
    return calibrated.select("customer_id", "fold", "score_a", "p_isotonic")


def _read_backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "backtest_scores")


def _read_test_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_backtest_scores(spark, data_dir).where(F.col("fold") == TEST)


def _fill_missing_groups(
    metrics_df: DataFrame, **group_values: Iterable[str]
) -> DataFrame:
    """Return `metrics_df` with a row for every combination of `group_values`; missing groups get counts of 0."""
    all_groups = create_literal_df(
        metrics_df.sparkSession,
        product(*group_values.values()),
        ", ".join(f"{key} string" for key in group_values),
    )
    count_columns = [name for name in metrics_df.columns if name.startswith("n_")]
    return all_groups.join(metrics_df, list(group_values), "left").fillna(
        0, count_columns
    )
