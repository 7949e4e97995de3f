from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from holdfast.errors import ValidationError
from holdfast.models import evaluation
from holdfast.models.churn import TrainingSet, get_input_columns
from holdfast.models.importance import permutation_importance
from holdfast.operators.sampling import stratified_split
from holdfast.runtime import create_literal_df
from holdfast.settings import DEFAULTS, TrainingConfig, TreeParams
from holdfast.sources.tables import table_path
from tests.support import FAST_SETTINGS, pairwise_auc

TREE_PARAMS = TreeParams(max_depth=4, column_share=1.0, min_leaf_weight=5, n_trees=4)


@pytest.fixture(scope="module")
def training(spark, planted):
    return TrainingSet(spark.createDataFrame(planted), FAST_SETTINGS.training, seed=1)


@pytest.fixture(scope="module")
def model(training):
    return training.fit_calibrated(TREE_PARAMS)


@pytest.fixture(scope="module")
def sample_features(sample_dir):
    return (
        pd.read_parquet(table_path(sample_dir, "churn_features"))
        .set_index("customer_id")
        .sort_index()
    )


def collect_by_customer(df):
    return df.toPandas().set_index("customer_id").sort_index()


def make_labels_df(spark, n_stayed, n_churned):
    rows = [
        (customer_id, int(customer_id < n_churned))
        for customer_id in range(n_stayed + n_churned)
    ]
    return create_literal_df(spark, rows, "customer_id bigint, churned int")


@pytest.mark.parametrize(
    ("n_stayed", "n_churned"), [(0, 0), (1, 0), (0, 15), (3, 3), (34, 1), (2574, 2367)]
)
def test_stratified_split_is_exact_and_balanced(spark, n_stayed, n_churned):
    n = n_stayed + n_churned
    split = stratified_split(
        make_labels_df(spark, n_stayed, n_churned), TrainingConfig(), seed=42
    )
    rows = split.rows.toPandas()
    train = rows[rows.fold == "train"]
    test = rows[rows.fold == "test"]
    assert (
        (len(train), len(test))
        == (split.n_train, split.n_test)
        == (n - math.ceil(n / 5), math.ceil(n / 5))
    )
    assert abs(test.churned.sum() - len(test) * n_churned / max(n, 1)) < 1
    assert test.cv_fold.isna().all() and test.class_weight.isna().all()
    for subset in (train, train[train.churned == 0], train[train.churned == 1]):
        assert np.ptp([(subset.cv_fold == fold).sum() for fold in range(5)]) <= 1
    if train.churned.nunique() == 2:
        assert train.groupby("churned").class_weight.sum().tolist() == pytest.approx(
            [(train.churned == 0).sum()] * 2
        )


def test_split_depends_on_seed_not_partitioning_or_row_order(spark):
    def collect_folds(df, seed):
        return collect_by_customer(stratified_split(df, TrainingConfig(), seed).rows)

    customers = make_labels_df(spark, 600, 400)
    baseline = collect_folds(customers, 42)
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        assert collect_folds(
            customers.orderBy(F.desc("customer_id")).repartition(5), 42
        ).equals(baseline)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert not collect_folds(customers, 43).equals(baseline)
    assert pairwise_auc(baseline.index, baseline.fold == "test") == pytest.approx(
        0.5, abs=0.05
    )


def test_rejects_invalid_labels_and_insufficient_training_data(spark):
    with pytest.raises(ValidationError, match="not for 2 customers"):
        stratified_split(
            make_labels_df(spark, 1, 1).union(spark.sql("VALUES (7, NULL), (8, 2)")),
            TrainingConfig(),
            0,
        )
    with pytest.raises(
        ValidationError, match="needs 5 or more training customers, but has 3"
    ):
        TrainingSet(
            make_labels_df(spark, 2, 2).withColumn("x", F.lit(1)), TrainingConfig(), 0
        ).fit_calibrated(TREE_PARAMS)


def test_input_columns_exclude_only_id_and_label(spark, planted):
    assert get_input_columns(spark.createDataFrame(planted)) == (
        "strong",
        "weak",
        "noise",
        "constant",
    )


def test_calibrated_model_learns_signal_and_corrects_for_class_weights(training, model):
    scored = collect_by_customer(model.score(training.test))
    assert pairwise_auc(scored.p_churn, scored.churned) > 0.85
    assert scored.p_churn.between(0, 1).all()
    assert scored.p_churn.mean() == pytest.approx(scored.churned.mean(), abs=0.05)


def test_holdout_labels_do_not_leak_into_training(spark, planted, training, model):
    modified_training = TrainingSet(
        spark.createDataFrame(planted.iloc[::-1]), FAST_SETTINGS.training, seed=1
    )
    flipped_labels = F.when(F.col("fold") == "test", 1 - F.col("churned")).otherwise(
        F.col("churned")
    )
    modified_training.rows = modified_training.rows.withColumn(
        "churned", flipped_labels
    )
    refit_model = modified_training.fit_calibrated(TREE_PARAMS)
    actual, expected = (
        collect_by_customer(m.score(training.test)).p_churn.tolist()
        for m in (refit_model, model)
    )
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("churn_rate", [0.1, 0.9])
def test_trees_respect_min_leaf_weight(spark, planted, tmp_path, churn_rate):
    imbalanced = planted.assign(
        churned=(np.random.default_rng(0).random(len(planted)) < churn_rate).astype(
            "int32"
        )
    )
    training = TrainingSet(spark.createDataFrame(imbalanced), TrainingConfig(), seed=1)
    for held_out_fold in (0, None):
        training.fit_trees(
            TreeParams(max_depth=7, min_leaf_weight=10, n_trees=2), held_out_fold
        ).save(f"{tmp_path}/{held_out_fold}")
        nodes = spark.read.parquet(f"{tmp_path}/{held_out_fold}/data").select(
            "nodeData.*"
        )
        (min_weight,) = (
            nodes.where("leftChild < 0").agg(F.min(F.col("impurityStats")[0])).first()
        )
        assert 10 - 1e-9 < min_weight < 12


def test_unsatisfiable_min_leaf_weight_prevents_splits(spark, planted):
    small_training = TrainingSet(
        spark.createDataFrame(planted.head(20)), TrainingConfig(), seed=1
    )
    assert (
        small_training.fit_trees(replace(TREE_PARAMS, min_leaf_weight=17)).totalNumNodes
        == TREE_PARAMS.n_trees
    )


def test_permutation_importance_matches_in_memory_reference(spark, training, model):
    actual = (
        permutation_importance(model, training.test, n_shuffles=20, seed=0)
        .toPandas()
        .set_index("feature")
    )
    test = training.test.toPandas()
    rng = np.random.default_rng(0)
    permutations = [test.strong, *(rng.permutation(test.strong) for _ in range(20))]
    copies = pd.concat(
        test.assign(copy=i, strong=strong) for i, strong in enumerate(permutations)
    )
    scored = model.score(
        spark.createDataFrame(copies.drop(columns=["cv_fold", "class_weight"]))
    ).toPandas()
    baseline_auc, *permuted_aucs = (
        pairwise_auc(rows.p_churn, rows.churned) for _, rows in scored.groupby("copy")
    )

    assert actual.index[:2].tolist() == ["strong", "weak"]
    assert actual.mean_auc_drop["strong"] == pytest.approx(
        baseline_auc - np.mean(permuted_aucs), abs=0.03
    )
    assert actual.mean_auc_drop["constant"] == 0
    assert (actual.baseline_auc["noise"], actual.n_test["noise"]) == pytest.approx(
        (baseline_auc, 300)
    )


def test_benchmark_reports_auc_gains_only_for_repeat_buyers(spark, sample_features):
    result = evaluation.run_benchmark(
        spark.createDataFrame(sample_features.reset_index()), FAST_SETTINGS
    )
    metrics = (
        result.metrics.toPandas()
        .sort_values("report_order")
        .set_index(["track", "model"])
    )
    pooled = metrics.loc["pooled"]
    repeat = metrics.loc["repeat_buyers_only"]
    models = [
        "majority",
        "one_minus_p_alive",
        "recency",
        "logistic",
        "boosted_raw",
        "boosted_calibrated",
    ]
    assert pooled.index.tolist() == repeat.index.tolist() == models
    assert set(pooled.n_test) == {400} and set(repeat.n_test) == {
        math.ceil((sample_features.frequency > 0).sum() / 5)
    }
    assert pooled.brier.isna().tolist() == [False, True, True, False, False, False]
    assert pooled.incremental_auc_over_p_alive.isna().all()
    auc_gains = repeat.auc - repeat.auc["one_minus_p_alive"]
    assert repeat.incremental_auc_over_p_alive[1:].tolist() == pytest.approx(
        auc_gains[1:].tolist()
    )

    calibrated = repeat.loc["boosted_calibrated"]
    assert metrics.delta_vs_p_alive_p_value.count() == 1
    assert (
        calibrated.delta_vs_p_alive_ci_low
        < calibrated.incremental_auc_over_p_alive
        < calibrated.delta_vs_p_alive_ci_high
    )
    test_scores = result.pooled.scores.where("fold = 'test'").toPandas()
    assert pooled.auc["boosted_calibrated"] == pytest.approx(
        pairwise_auc(test_scores.boosted_calibrated, test_scores.churned)
    )


def test_benchmark_runs_without_repeat_buyers(spark, sample_features, caplog):
    one_time_buyers = spark.createDataFrame(
        sample_features[sample_features.is_one_time_buyer == 1].reset_index()
    )
    metrics = evaluation.run_benchmark(
        one_time_buyers, FAST_SETTINGS
    ).metrics.toPandas()
    assert metrics.groupby("track").auc.count().to_dict() == {
        "pooled": 6,
        "repeat_buyers_only": 0,
    }
    assert "repeat_buyers_only: no trees were fitted" in caplog.text


def test_evaluates_baselines_when_track_is_too_small_for_cross_validation(
    spark, sample_features
):
    small_sample = (
        sample_features[sample_features.is_one_time_buyer == 0]
        .groupby("churned")
        .head(3)
    )
    metrics = evaluation.run_benchmark(
        spark.createDataFrame(small_sample.reset_index()), DEFAULTS
    ).metrics.toPandas()
    repeat = metrics[metrics.track == "repeat_buyers_only"].sort_values("report_order")
    assert repeat.n_test.tolist() == [2] * 6
    assert repeat.auc.notna().tolist() == [True] * 4 + [False] * 2
    assert (repeat.auc.iloc[0], repeat.brier.iloc[0]) == (0.5, 0.25)


def test_warns_when_calibration_does_not_improve_brier_score(caplog):
    evaluation.log_calibration("pooled", raw=(0.8, 0.2), calibrated=(0.8, 0.19))
    assert "did not lower" not in caplog.text
    evaluation.log_calibration("pooled", raw=(0.8, 0.2), calibrated=(0.8, 0.2))
    assert "did not lower" in caplog.text
