from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel

from holdfast.models import search, staging
from holdfast.models.churn import TrainingSet, with_log_odds
from holdfast.models.journal import SearchJournal
from holdfast.models.search import (
    StopReason,
    Trial,
    sample_hyperparameters,
    random_search,
)
from holdfast.models.staging import with_staged_log_odds
from holdfast.settings import SearchSpace, TrainingConfig, TreeParams
from tests.support import pairwise_auc, get_physical_plan

SUBSAMPLED_TREE_PARAMS = TreeParams(
    max_depth=3,
    learning_rate=0.1,
    row_share=0.7,
    column_share=0.6,
    min_leaf_weight=3,
    n_trees=6,
)


def make_training_set(spark, customers, **options):
    return TrainingSet(
        spark.createDataFrame(customers), TrainingConfig(n_folds=2, **options), seed=1
    )


def predict_held_out_log_odds(training, params, fold):
    model = training.fit_trees(params, without=fold)
    return (
        with_log_odds(training.held_out(fold), model, "score")
        .select("score", "churned")
        .toPandas()
    )


def test_hyperparameter_sampling_is_deterministic_without_duplicates():
    candidates = sample_hyperparameters(SearchSpace(), 30, seed=42)
    assert len(set(candidates)) == 30
    assert (
        candidates
        == sample_hyperparameters(SearchSpace(), 30, seed=42)
        != sample_hyperparameters(SearchSpace(), 30, seed=1)
    )
    for params in candidates:
        assert all(
            getattr(params, name) in values
            for name, values in vars(SearchSpace()).items()
        )
    assert (
        len(
            sample_hyperparameters(
                SearchSpace((3, 3, 4), (0.1,), (1.0,), (1.0,), (1,)), 30, seed=42
            )
        )
        == 2
    )


def test_staged_scores_and_aucs_match_ensemble_of_same_size(spark, planted):
    training = make_training_set(spark, planted)
    staged_df = with_staged_log_odds(
        training.held_out(0),
        training.fit_trees(SUBSAMPLED_TREE_PARAMS, without=0),
        "staged",
    )
    staged_scores = np.array(
        [row.staged for row in staged_df.select("staged").collect()]
    )
    trial = search.validate(
        training, SUBSAMPLED_TREE_PARAMS, SUBSAMPLED_TREE_PARAMS.n_trees
    )
    for n_trees in (1, 5):
        folds = [
            predict_held_out_log_odds(
                training, replace(SUBSAMPLED_TREE_PARAMS, n_trees=n_trees), fold
            )
            for fold in (0, 1)
        ]
        aucs = [pairwise_auc(fold.score, fold.churned) for fold in folds]
        assert staged_scores[:, n_trees - 1] == pytest.approx(
            folds[0].score.tolist(), abs=1e-12
        )
        assert trial.means[n_trees - 1] == pytest.approx(np.mean(aucs))
        assert trial.deviations[n_trees - 1] == pytest.approx(np.std(aucs))


def test_validation_does_not_explode_staged_scores(spark, planted, monkeypatch):
    training = make_training_set(spark, planted)
    dataframe_cls = type(spark.range(0))
    plans = []
    original_collect = dataframe_cls.collect
    monkeypatch.setattr(
        dataframe_cls,
        "collect",
        lambda df: plans.append(get_physical_plan(df)) or original_collect(df),
    )
    search.staged_fold_aucs(training, replace(SUBSAMPLED_TREE_PARAMS, n_trees=2))
    assert any("running_sums" in plan for plan in plans) and not any(
        "explode" in plan for plan in plans
    )


@pytest.mark.parametrize("per_range", [1000, 70, 7])
def test_staged_auc_is_exact_for_any_range_size(spark, monkeypatch, per_range):
    monkeypatch.setattr(staging, "CUSTOMERS_PER_RANGE", per_range)
    rng = np.random.default_rng(3)
    folds = np.arange(300) % 3
    churned = np.where(folds == 2, 1, rng.integers(0, 2, 300))
    distinct_scores = rng.normal(churned)
    scores = np.column_stack([np.zeros(300), distinct_scores.round(), distinct_scores])
    rows = zip(folds.tolist(), churned.tolist(), scores.tolist(), strict=True)
    staged_df = spark.createDataFrame(
        rows, "cv_fold int, churned int, staged array<double>"
    )
    auc_rows = staging.compute_staged_auc(staged_df, 3, 300).collect()
    assert [row.n_scored for row in auc_rows] == [100] * 9
    for row in auc_rows:
        fold_mask = folds == row.cv_fold
        expected = (
            pairwise_auc(scores[fold_mask, row.tree], churned[fold_mask])
            if row.cv_fold < 2
            else None
        )
        assert row.auc == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize(
    ("curve", "n_chosen", "n_validated", "ending"),
    [
        ([0.6, 0.7, 0.7, 0.6, 0.9, 0.9], 2, 4, StopReason.PLATEAU),
        ([0.6, 0.5, 0.7, 0.8, 0.8, 0.7], 4, 6, StopReason.PLATEAU),
        ([0.6, 0.5, 0.7, 0.6, 0.8, 0.8], 5, 6, StopReason.CEILING),
        ([0.6, 0.7, 0.6], 2, 3, StopReason.HEAT),
    ],
)
def test_early_stopping_respects_patience_and_prefers_fewer_trees_on_ties(
    curve, n_chosen, n_validated, ending
):
    trial = Trial.of(
        TreeParams(),
        [[auc - 0.1, auc + 0.1] for auc in curve],
        TrainingConfig(patience=2, max_trees=6),
    )
    assert (trial.setting.n_trees, len(trial.means), trial.ending) == (
        n_chosen,
        n_validated,
        ending,
    )
    assert (trial.auc_mean, trial.auc_std) == pytest.approx((curve[n_chosen - 1], 0.1))


def test_low_learning_rate_uses_more_trees_and_warns_at_max_trees(
    spark, planted, caplog
):
    space = SearchSpace((1,), (0.1, 1.0), (1.0,), (1.0,), (1,))
    training = make_training_set(
        spark, planted, max_trees=24, patience=6, heat_trees=0, search_space=space
    )
    low_lr_trial, high_lr_trial = sorted(
        random_search(training).trials, key=lambda trial: trial.setting.learning_rate
    )
    assert low_lr_trial.setting.n_trees > high_lr_trial.setting.n_trees
    assert (low_lr_trial.ending, high_lr_trial.ending) == (
        StopReason.CEILING,
        StopReason.PLATEAU,
    )
    assert caplog.text.count("still improving at max_trees = 24") == 1


@pytest.fixture
def grown(monkeypatch):
    """Stub validation with synthetic AUC curves and return the recorded calls.

    Each curve peaks at 0.9 / learning_rate trees, with higher peaks for low learning rates and shallow trees.
    """
    calls = []

    def fake_validate(training, params, n_trees, _journal):
        calls.append((params, n_trees))
        peak_auc = 0.8 - params.learning_rate / 10 - params.max_depth / 1000
        curve = [
            [peak_auc - abs(0.9 - i * params.learning_rate) / 10]
            for i in range(1, n_trees + 1)
        ]
        return Trial.of(params, curve, training.options)

    monkeypatch.setattr(search, "validate", fake_validate)
    return calls


def test_pruning_keeps_best_trial_per_learning_rate_and_matches_full_search(
    spark, planted, grown
):
    full_result = random_search(make_training_set(spark, planted, heat_trees=0))
    assert StopReason.HEAT not in {trial.ending for trial in full_result.trials}

    grown.clear()
    pruned_result = random_search(make_training_set(spark, planted))
    completed_rates = [
        trial.setting.learning_rate
        for trial in pruned_result.trials
        if trial.ending is not StopReason.HEAT
    ]
    assert sorted(completed_rates) == list(SearchSpace().learning_rate)
    assert (
        pruned_result.best == full_result.best
        and pruned_result.best.setting.n_trees == 90
    )
    assert sorted(n_trees for _, n_trees in grown) == [*[8] * 30, 24, 29, 37, 100, 100]


def test_underestimated_initial_tree_count_does_not_change_result(
    spark, planted, grown, monkeypatch
):
    training = make_training_set(spark, planted)
    params = TreeParams(learning_rate=0.02)
    expected = search.run_trial(training, params)
    monkeypatch.setattr(search, "_likely_peak", lambda *_: 0)
    assert search.run_trial(training, params) == expected and len(expected.means) == 55
    assert [n_trees for _, n_trees in grown] == [100, 10, 20, 40, 100]


def test_resumed_search_fits_only_trials_missing_from_journal(
    spark, planted, tmp_path, monkeypatch
):
    evaluated_params = []
    original_fold_aucs = search.staged_fold_aucs

    def interrupt_on_third_call(training, params):
        evaluated_params.append(params)
        if len(evaluated_params) == 3:
            raise KeyboardInterrupt
        return original_fold_aucs(training, params)

    options = {
        "n_candidates": 3,
        "max_trees": 2,
        "concurrent_fits": 2,
        "search_space": SearchSpace(max_depth=(1,)),
    }
    training = make_training_set(spark, planted, **options)
    expected = random_search(training)
    monkeypatch.setattr(search, "staged_fold_aucs", interrupt_on_third_call)
    with pytest.raises(KeyboardInterrupt):
        random_search(training, str(tmp_path))
    assert (
        random_search(make_training_set(spark, planted[::-1], **options), str(tmp_path))
        == expected
    )
    assert evaluated_params[3:] == [evaluated_params[2]]


def test_journal_is_keyed_by_training_data_seed_and_tree_params(
    spark, planted, tmp_path
):
    def get_or_record_auc(training, auc, params=SUBSAMPLED_TREE_PARAMS):
        return SearchJournal(training, str(tmp_path)).recall(params, lambda: [[auc]])

    customers = planted.head(40)
    baseline = make_training_set(spark, customers)
    assert (
        get_or_record_auc(baseline, 0.1 + 0.2)
        == get_or_record_auc(baseline, 0.9)
        == [[0.1 + 0.2]]
    )
    assert get_or_record_auc(
        baseline, 0.4, replace(SUBSAMPLED_TREE_PARAMS, n_trees=7)
    ) == [[0.4]]
    assert get_or_record_auc(
        make_training_set(spark, customers.assign(constant=8)), 0.5
    ) == [[0.5]]
    baseline.seed += 1
    assert get_or_record_auc(baseline, 0.6) == [[0.6]]


def test_single_class_fold_gets_chance_level_auc(spark, planted):
    trial = search.validate(
        make_training_set(spark, planted.head(20).assign(churned=1)),
        SUBSAMPLED_TREE_PARAMS,
        2,
    )
    assert (trial.means, trial.deviations, trial.setting.n_trees) == (
        (0.5, 0.5),
        (0, 0),
        1,
    )


@pytest.fixture
def fits(monkeypatch):
    """Record the held-out fold of each ensemble fitted during a test."""
    held_out_folds = []
    original_fit_trees = TrainingSet.fit_trees

    def spy_fit_trees(training, params, without=None):
        held_out_folds.append(without)
        return original_fit_trees(training, params, without)

    monkeypatch.setattr(TrainingSet, "fit_trees", spy_fit_trees)
    return held_out_folds


def test_calibration_reuses_cross_validation_models(spark, planted, fits, tmp_path):
    training = make_training_set(spark, planted)
    truncated_params = replace(SUBSAMPLED_TREE_PARAMS, n_trees=2)
    fresh_model = training.fit_calibrated(truncated_params)
    search.validate(training, SUBSAMPLED_TREE_PARAMS, 3)
    search.validate(training, replace(SUBSAMPLED_TREE_PARAMS, max_depth=1), 1)
    fits.clear()
    reused_model = training.fit_calibrated(truncated_params)
    assert not fits
    assert (
        reused_model.score(training.rows).collect()
        == fresh_model.score(training.rows).collect()
    )

    reused_model.trees[0].save(str(tmp_path / "trees"))
    saved = GBTClassificationModel.load(str(tmp_path / "trees"))
    fitted = fresh_model.trees[0]
    assert (saved.treeWeights, saved.numFeatures) == (
        fitted.treeWeights,
        fitted.numFeatures,
    )
    assert all(
        saved.getOrDefault(param.name) == value
        for param, value in fitted.extractParamMap().items()
    )

    for other_params in (
        replace(truncated_params, n_trees=4),
        replace(truncated_params, max_depth=2),
    ):
        fits.clear()
        training.fit_calibrated(other_params)
        assert sorted(fits) == [0, 1]


def test_search_caches_then_unpersists_training_data(spark, planted, monkeypatch):
    training = make_training_set(spark, planted, n_candidates=2)
    plans = []

    def fake_fold_aucs(training, params):
        plans.append(get_physical_plan(training.held_out(0)))
        return [[0.5]] * params.n_trees

    monkeypatch.setattr(search, "staged_fold_aucs", fake_fold_aucs)
    random_search(training)
    assert plans and all("InMemoryTableScan" in plan for plan in plans)
    assert "InMemoryTableScan" not in get_physical_plan(training.held_out(0))


def test_deep_trees_with_high_learning_rate_stop_soon_after_peak_auc(
    spark, planted, grown
):
    training = make_training_set(spark, planted)
    deep_params = TreeParams(max_depth=7, learning_rate=0.2)
    training.n_train = 160_000
    trial = search.run_trial(training, deep_params)
    search.run_trial(training, replace(deep_params, max_depth=4))
    assert [n_trees for _, n_trees in grown] == [30, 100]
    assert trial == search.validate(training, deep_params, 100, None)
