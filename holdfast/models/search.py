"""Random hyperparameter search for gradient-boosted trees, with early stopping per candidate.

Lower learning rates need more trees, so a fixed tree count would bias the comparison. Each candidate is fitted once per
fold, and every boosting iteration is scored on the held-out folds in one pass. All validation curves are retained, but
only the best candidate's ensembles are kept, for reuse in calibration.
"""

from __future__ import annotations

import logging
import math
import random
import statistics
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, replace
from enum import StrEnum
from functools import partial, reduce

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.churn import FoldEnsembles, TrainingSet
from holdfast.models.journal import FoldAucs, SearchJournal
from holdfast.models.staging import compute_staged_auc, with_staged_log_odds
from holdfast.runtime import run_concurrently, create_literal_df
from holdfast.settings import SearchSpace, TrainingConfig, TreeParams

log = logging.getLogger(__name__)

# Fallback AUC for a fold that is missing a class, where no ranking is better than another.
_CHANCE = 0.5

# DDL schema for `TreeParams`, in field order.
_SETTING = "max_depth int, learning_rate double, row_share double, column_share double, min_leaf_weight int, n_trees int"


class StopReason(StrEnum):
    """The reason boosting stopped for a candidate."""

    PLATEAU = "plateau"
    CEILING = "ceiling"
    HEAT = "heat"


@dataclass(frozen=True)
class Trial:
    """A candidate with its best tree count, and the mean and population std of its fold AUCs at each iteration."""

    setting: TreeParams
    means: tuple[float, ...]
    deviations: tuple[float, ...]
    ending: StopReason

    @classmethod
    def of(
        cls,
        setting: TreeParams,
        fold_aucs: Sequence[Sequence[float]],
        config: TrainingConfig,
    ) -> Trial:
        """Build a trial, stopping early after `patience` trees without a better mean AUC. Ties go to fewer trees."""
        means, best_n_trees = [], 1
        for n_trees, aucs in enumerate(fold_aucs, 1):
            means.append(statistics.fmean(aucs))
            if means[-1] > means[best_n_trees - 1]:
                best_n_trees = n_trees
            if n_trees - best_n_trees >= config.patience:
                stop_reason = StopReason.PLATEAU
                break
        else:
            stop_reason = (
                StopReason.CEILING
                if len(means) >= config.max_trees
                else StopReason.HEAT
            )
        deviations = tuple(map(statistics.pstdev, fold_aucs[: len(means)]))
        return cls(
            replace(setting, n_trees=best_n_trees),
            tuple(means),
            deviations,
            stop_reason,
        )

    @property
    def auc_mean(self) -> float:
        return self.means[self.setting.n_trees - 1]

    @property
    def auc_std(self) -> float:
        return self.deviations[self.setting.n_trees - 1]


@dataclass(frozen=True)
class SearchResult:
    """All trials of a search, in sampling order."""

    trials: tuple[Trial, ...]

    @property
    def best(self) -> Trial:
        """The trial with the highest mean AUC. Ties go to the earliest trial."""
        return max(self.trials, key=lambda trial: trial.auc_mean)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per trial at its best tree count. MLlib has no leaf penalties, so `l1` and `l2` are null."""
        rows = (
            (
                i,
                *astuple(trial.setting),
                None,
                None,
                trial.auc_mean,
                trial.auc_std,
                trial is self.best,
                trial.ending,
            )
            for i, trial in enumerate(self.trials, 1)
        )
        schema = (
            f"candidate_no int, {_SETTING}, l1 double, l2 double, cv_auc_mean double, cv_auc_std double, "
            "is_best boolean, ending string"
        )
        return create_literal_df(spark, rows, schema)

    def curves(self, spark: SparkSession) -> DataFrame:
        """Return the validation curves, with one row per trial and evaluated tree count."""
        rows, best = [], self.best
        for i, trial in enumerate(self.trials, 1):
            for n_trees, stats in enumerate(
                zip(trial.means, trial.deviations, strict=True), 1
            ):
                is_chosen = n_trees == trial.setting.n_trees
                rows.append(
                    (
                        i,
                        n_trees,
                        trial.setting.learning_rate,
                        *stats,
                        is_chosen,
                        is_chosen and trial is best,
                    )
                )
        schema = (
            "candidate_no int, n_trees int, learning_rate double, cv_auc_mean double, cv_auc_std double, "
            "is_chosen boolean, is_best boolean"
        )
        return create_literal_df(spark, rows, schema)

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the trials to Parquet, to be loaded with `read`."""
        rows = (
            (i, vars(trial.setting), trial.means, trial.deviations, trial.ending)
            for i, trial in enumerate(self.trials, 1)
        )
        fields = "means array<double>, deviations array<double>, ending string"
        create_literal_df(
            spark, rows, f"candidate_no int, setting struct<{_SETTING}>, {fields}"
        ).write.parquet(path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> SearchResult:
        rows = sorted(spark.read.parquet(path).collect())
        return cls(
            tuple(
                Trial(TreeParams(*params), *map(tuple, curves), StopReason(reason))
                for _, params, *curves, reason in rows
            )
        )


def sample_hyperparameters(space: SearchSpace, n: int, seed: int) -> list[TreeParams]:
    """Sample `n` candidates uniformly from `space` without replacement, or all of them if there are fewer."""
    axes = [list(dict.fromkeys(values)) for values in astuple(space)]
    shape = [len(values) for values in axes]
    flat_indices = random.Random(seed).sample(
        range(math.prod(shape)), min(n, math.prod(shape))
    )
    coords = (np.unravel_index(flat_index, shape) for flat_index in flat_indices)
    return [
        TreeParams(*(values[index] for values, index in zip(axes, coord, strict=True)))
        for coord in coords
    ]


def random_search(
    training: TrainingSet, journal_folder: str | None = None
) -> SearchResult:
    """Cross-validate the sampled candidates at each boosting iteration, and warn if any stop while still improving.

    If `heat_trees` is set, a screening round compares candidates with the same learning rate, for which equal tree
    counts are comparable. The best still-improving candidate per learning rate is then trained to completion and the
    rest are pruned. Otherwise, every candidate is trained to completion independently.

    If `journal_folder` is set, an interrupted search resumes from its completed validations and gives the same result.
    """
    config = training.options
    journal = SearchJournal(training, journal_folder) if journal_folder else None
    candidates = sample_hyperparameters(
        config.search_space, config.n_candidates, training.seed
    )

    def evaluate_all(
        settings: Sequence[TreeParams], evaluate: Callable[[TreeParams], Trial]
    ) -> dict[TreeParams, Trial]:
        parallelism = math.ceil(config.concurrent_fits / config.n_folds)
        results = run_concurrently(
            training.spark,
            *(partial(evaluate, setting) for setting in settings),
            at_most=parallelism,
        )
        return dict(zip(settings, results, strict=True))

    trials, promoted = {}, candidates
    with training.cached():
        if 0 < config.heat_trees < config.max_trees:
            trials = evaluate_all(
                candidates,
                lambda setting: validate(training, setting, config.heat_trees, journal),
            )
            improving = [
                setting
                for setting in reversed(candidates)
                if trials[setting].ending is StopReason.HEAT
            ]
            sorted_by_auc = sorted(
                improving, key=lambda setting: trials[setting].auc_mean
            )
            promoted = {
                setting.learning_rate: setting for setting in sorted_by_auc
            }.values()
        sorted_by_learning_rate = sorted(
            promoted, key=lambda setting: setting.learning_rate
        )
        trials |= evaluate_all(
            sorted_by_learning_rate,
            lambda setting: run_trial(training, setting, journal),
        )

    result = SearchResult(tuple(trials[setting] for setting in candidates))
    for i, trial in enumerate(result.trials, 1):
        if trial.ending is StopReason.CEILING:
            log.warning(
                "setting %d was still improving at max_trees = %d: %s",
                i,
                config.max_trees,
                trial.setting,
            )
    if n_pruned := sum(trial.ending is StopReason.HEAT for trial in result.trials):
        log.warning(
            "%d settings lost their heat while still improving; heat_trees = 0 grows them all",
            n_pruned,
        )
    log.info(
        "best of %d settings, with AUC %.4f: %s",
        len(candidates),
        result.best.auc_mean,
        result.best.setting,
    )
    return result


def run_trial(
    training: TrainingSet, setting: TreeParams, journal: SearchJournal | None = None
) -> Trial:
    """Cross-validate a candidate until its AUC plateaus or it reaches `max_trees`.

    MLlib has no warm start, so the initial tree count is an overestimate, and the model is refitted with twice as many
    if it is too low. A larger ensemble starts with the same trees, so the result does not depend on the estimate.
    """
    config = training.options
    n_trees = config.patience + _likely_peak(training.n_train, setting)
    while True:
        is_near_limit = 2 * n_trees > config.max_trees
        trial = validate(
            training, setting, config.max_trees if is_near_limit else n_trees, journal
        )
        if trial.ending is not StopReason.HEAT:
            return trial
        n_trees *= 2


def validate(
    training: TrainingSet,
    setting: TreeParams,
    n_trees: int,
    journal: SearchJournal | None = None,
) -> Trial:
    """Cross-validate a candidate with `n_trees` trees, reusing cached AUCs from `journal` if available."""
    fit_params = replace(setting, n_trees=n_trees)
    compute_aucs = partial(staged_fold_aucs, training, fit_params)
    return Trial.of(
        setting,
        journal.recall(fit_params, compute_aucs) if journal else compute_aucs(),
        training.options,
    )


def staged_fold_aucs(training: TrainingSet, setting: TreeParams) -> FoldAucs:
    """Fit one ensemble per fold and compute the exact held-out AUC at each boosting iteration."""
    config = training.options
    folds = range(config.n_folds)

    def fit_and_score_fold(cv_fold: int) -> tuple[GBTClassificationModel, DataFrame]:
        model = training.fit_trees(setting, without=cv_fold)
        staged_df = with_staged_log_odds(training.held_out(cv_fold), model, "staged")
        return model, staged_df.select(
            "churned", F.lit(cv_fold).alias("cv_fold"), "staged"
        )

    tasks = (partial(fit_and_score_fold, cv_fold) for cv_fold in folds)
    ensembles, score_dfs = zip(
        *run_concurrently(training.spark, *tasks, at_most=config.concurrent_fits),
        strict=True,
    )
    rows = (
        compute_staged_auc(
            reduce(DataFrame.union, score_dfs), setting.n_trees, training.n_train
        )
        .dropna()
        .collect()
    )
    aucs = {(row.tree, row.cv_fold): row.auc for row in rows}
    fold_aucs = [
        [aucs.get((tree, cv_fold), _CHANCE) for cv_fold in folds]
        for tree in range(setting.n_trees)
    ]
    training.keep_if_best(
        FoldEnsembles(setting, ensembles, Trial.of(setting, fold_aucs, config).auc_mean)
    )
    return fold_aucs


def _likely_peak(n_customers: int, setting: TreeParams) -> int:
    """Estimate the tree count by which validation AUC peaks. More customers or a lower learning rate increase it.

    This is a heuristic. Deep trees have few customers per leaf, so at a high learning rate they overfit much earlier.
    """
    trees_to_plateau = n_customers**0.25 / setting.learning_rate**0.5
    trees_to_overfit = (
        4 * n_customers**0.2 / (2 ** (setting.max_depth / 2) * setting.learning_rate)
    )
    return math.ceil(min(trees_to_plateau, trees_to_overfit))
