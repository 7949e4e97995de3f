"""Tuning, calibrating and benchmarking the churn model, separately on all customers and on repeat buyers."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.models.churn import (
    VECTOR_COLUMN,
    ChurnModel,
    TrainingSet,
    with_probability,
    with_feature_vector,
)
from holdfast.models.search import SearchResult, random_search
from holdfast.operators.bootstrap import paired_auc_bootstrap
from holdfast.operators.comparison import (
    DROPOUT,
    POOLED,
    RECENCY,
    REPEAT_BUYERS,
    compare_models,
    get_ranking_baselines,
    get_track_filters,
)
from holdfast.operators.metrics import (
    brier_score,
    unpivot_scores,
    columns_by_name,
    roc_auc,
)
from holdfast.operators.sampling import TEST
from holdfast.runtime import run_concurrently, materialize
from holdfast.settings import EvaluationConfig, Settings, TreeParams

log = logging.getLogger(__name__)

LOGISTIC = "logistic"
RAW = "boosted_raw"
CALIBRATED = "boosted_calibrated"


@dataclass(frozen=True)
class TrackResult:
    """Training results for one population. `scores` has every customer's fold and each model's probability.

    With fewer training customers than folds, `search` and `model` are None and the boosted tree scores are null.
    """

    training: TrainingSet
    search: SearchResult | None
    model: ChurnModel | None
    scores: DataFrame


@dataclass(frozen=True)
class BenchmarkResult:
    """The pooled track, whose model goes into production, and the metrics of both tracks."""

    pooled: TrackResult
    metrics: DataFrame


def refit(
    training: TrainingSet, params: TreeParams
) -> tuple[GBTClassificationModel, ChurnModel]:
    """Fit boosted trees on the full training set, and a calibrated model with the same number of trees per fold."""
    tasks = partial(training.fit_trees, params), partial(
        training.fit_calibrated, params
    )
    gbt_model, calibrated_model = run_concurrently(training.spark, *tasks)
    return gbt_model, calibrated_model


def fit_and_score(
    training: TrainingSet, params: TreeParams
) -> tuple[ChurnModel, DataFrame]:
    """Return the calibrated model for `params`, and all customers with `RAW` and `CALIBRATED` score columns."""
    gbt_model, calibrated_model = refit(training, params)
    raw_scores = with_probability(
        with_feature_vector(training.rows, training.inputs), gbt_model, RAW
    )
    return calibrated_model, calibrated_model.score_vectors(
        raw_scores, CALIBRATED
    ).drop(VECTOR_COLUMN)


def evaluate_on_test(
    scores: DataFrame, *score_cols: str
) -> dict[str, tuple[float | None, float]]:
    """Return the AUC and Brier score of each probability column on the test set."""
    long_df = unpivot_scores(
        scores.where(F.col("fold") == TEST), columns_by_name(*score_cols)
    )
    metrics = roc_auc(long_df, ["score_name"]).join(
        brier_score(long_df, ["score_name"]), "score_name"
    )
    return {
        name: (auc, brier)
        for name, auc, brier in metrics.select("score_name", "auc", "brier").collect()
    }


def log_calibration(
    track: str, raw: tuple[float | None, float], calibrated: tuple[float | None, float]
) -> None:
    """Log (AUC, Brier) before and after calibration, which is applied regardless so that runs stay comparable."""
    log.info(
        "%s: test AUC and Brier are %s and %s raw, %s and %s calibrated",
        track,
        *raw,
        *calibrated,
    )
    if calibrated[1] >= raw[1]:
        log.warning(
            "%s: calibration did not lower the Brier score (%.4f to %.4f)",
            track,
            raw[1],
            calibrated[1],
        )


def run_benchmark(
    features: DataFrame, settings: Settings, journal_folder: str | None = None
) -> BenchmarkResult:
    """Split, tune and calibrate each track independently, and compare its models with the baselines.

    Every track is split and its baselines are evaluated, whatever its size. Only models with too little data to fit
    have null metrics. Both hyperparameter searches can resume from `journal_folder`.
    """
    run_track = partial(_run_track, settings=settings, journal_folder=journal_folder)
    tasks = (
        partial(run_track, name, features.where(predicate))
        for name, predicate in get_track_filters().items()
    )
    tracks = dict(
        zip(
            get_track_filters(),
            run_concurrently(features.sparkSession, *tasks),
            strict=True,
        )
    )
    scores = reduce(
        DataFrame.unionByName,
        (
            track.scores.withColumn("track", F.lit(name))
            for name, track in tracks.items()
        ),
    )
    metrics = materialize(_compute_metrics(scores, settings.evaluation, settings.seed))
    _log_findings(metrics, settings.evaluation)
    return BenchmarkResult(tracks[POOLED], metrics)


def _run_track(
    name: str, features: DataFrame, settings: Settings, journal_folder: str | None
) -> TrackResult:
    training = TrainingSet(features, settings.training, settings.seed)
    null_score = F.lit(None).cast("double")
    track_folder = journal_folder and f"{journal_folder}/{name}"
    search, logistic_score = run_concurrently(
        training.spark,
        lambda: random_search(training, track_folder) if training.fills_folds else None,
        lambda: training.fit_logistic() if training.n_train else null_score,
    )
    if search:
        model, scored_df = fit_and_score(training, search.best.setting)
    else:
        log.warning(
            "%s: no trees were fitted, as it has only %d training customers",
            name,
            training.n_train,
        )
        model = None
        scored_df = training.rows.withColumns({RAW: null_score, CALIBRATED: null_score})
    output_cols = (
        "customer_id",
        "fold",
        "churned",
        "p_alive",
        "days_since_last_purchase",
        RAW,
        CALIBRATED,
    )
    return TrackResult(
        training,
        search,
        model,
        materialize(scored_df.select(*output_cols, logistic_score.alias(LOGISTIC))),
    )


def _compute_metrics(
    scores: DataFrame, options: EvaluationConfig, seed: int
) -> DataFrame:
    repeat_test = scores.where(
        (F.col("track") == REPEAT_BUYERS) & (F.col("fold") == TEST)
    )
    auc_gain = paired_auc_bootstrap(
        repeat_test, F.col(CALIBRATED), get_ranking_baselines()[DROPOUT], options, seed
    ).select(
        F.lit(REPEAT_BUYERS).alias("track"),
        F.lit(CALIBRATED).alias("model"),
        *(
            F.col(name).alias(f"delta_vs_p_alive_{name}")
            for name in ("ci_low", "ci_high", "p_value")
        ),
    )
    comparison = compare_models(scores, [LOGISTIC, RAW, CALIBRATED])
    metrics = comparison.withColumn(
        "n_test", F.max("n_test").over(Window.partitionBy("track"))
    )
    return metrics.join(materialize(auc_gain), ["track", "model"], "left")


def _log_findings(metrics: DataFrame, options: EvaluationConfig) -> None:
    rows = {(row.track, row.model): row for row in metrics.collect()}
    for track in get_track_filters():
        raw = rows[track, RAW]
        calibrated = rows[track, CALIBRATED]
        if raw.brier is not None:
            log_calibration(
                track, (raw.auc, raw.brier), (calibrated.auc, calibrated.brier)
            )

    p_value = rows[REPEAT_BUYERS, CALIBRATED].delta_vs_p_alive_p_value
    if p_value is not None and p_value >= options.significance:
        log.warning(
            "among repeat buyers the model's AUC gain over 1 - p_alive may be chance (p = %.3f)",
            p_value,
        )
    if (rows[REPEAT_BUYERS, RECENCY].incremental_auc_over_p_alive or 0) < 0:
        log.info("among repeat buyers, recency alone ranks worse than 1 - p_alive")
