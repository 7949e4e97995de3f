"""Monitor a saved churn model for feature and score drift during the months before labels become available."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from functools import partial, reduce
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.ml import BgNbdModel, MarketEncoder, chains
from holdfast.models.value import PurchaseModel
from holdfast.operators.drift import compute_quantile_sketches, compute_ks_distances
from holdfast.operators.features import get_feature_names
from holdfast.operators.rfm import build_rolling_histories
from holdfast.plans.rescoring import (
    restore_training_settings,
    build_profiles_at_cutoff,
    load_pipeline_model,
    materialize_rolling_profiles,
)
from holdfast.plans.stages import read_activity_tables
from holdfast.runtime import run_concurrently, create_literal_df, materialize
from holdfast.settings import Settings
from holdfast.sources.workspace import Workspace

log = logging.getLogger(__name__)

_SCORE_COLUMN = "p_churn"


def train_risk_pipeline(
    workspace: Workspace, purchase_model: PurchaseModel, settings: Settings
) -> PipelineModel:
    """Fit the market encoder and calibrated trees on all customers at the cutoff, with `p_alive` from `purchase_model`.

    Save the pipeline as `risk_chain` and return the reloaded model. The tree stage is omitted if there are fewer
    customers than folds.
    """
    profiles = materialize(
        build_profiles_at_cutoff(
            read_activity_tables(workspace), settings.windows, settings.features
        )
    )
    n_markets = settings.features.n_markets
    stages = [MarketEncoder(numMarkets=n_markets), BgNbdModel(**asdict(purchase_model))]
    if (n_customers := profiles.count()) >= settings.training.n_folds:
        stages.append(chains.churn_estimator(get_feature_names(n_markets), settings))
    else:
        log.warning(
            "no trees were fitted, as there are only %d customers at %s",
            n_customers,
            settings.windows.cutoff,
        )
    artifact = workspace.model("risk_chain")
    artifact.publish(Pipeline(stages=stages).fit(profiles).save)
    return PipelineModel.load(artifact.path())


def report_drift(
    pipeline_model: PipelineModel,
    cutoffs: Sequence[date],
    workspace: Workspace,
    settings: Settings,
) -> DataFrame:
    """Write and return the `model_drift` report for a pipeline trained at the cutoff in `settings`.

    The report has one row per `cutoff_date` (including the training cutoff) and `feature`, with `n_customers`,
    `mean_value` and `input_distance`, the Kolmogorov-Smirnov distance from the distribution at the training cutoff.
    `mean_p_churn` and `score_distance` are the equivalent statistics for the scores. No labels are used, and a
    statistic is null if it cannot be computed because there are no customers or no tree stage.
    """
    spark = workspace.spark
    activity = read_activity_tables(workspace)
    training_cutoff = settings.windows.cutoff
    dates = sorted({training_cutoff, *cutoffs})
    feature_names = get_feature_names(settings.features.n_markets)
    snapshots = build_rolling_histories(
        activity.as_of(dates[-1]).transactions, dates, settings.windows
    ).drop("churned")
    profiles = materialize_rolling_profiles(
        snapshots, activity, dates, settings.features
    )

    def compute_sketches_at(cutoff: date) -> DataFrame:
        scored = pipeline_model.transform(
            profiles.where(F.col("cutoff_date") == cutoff).drop("cutoff_date")
        )
        monitored_cols = [
            name for name in (*feature_names, _SCORE_COLUMN) if name in scored.columns
        ]
        return materialize(
            compute_quantile_sketches(scored, monitored_cols)
        ).withColumn("cutoff_date", F.lit(cutoff))

    join_keys = ["cutoff_date", "feature"]
    sketches = reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(compute_sketches_at, day) for day in dates), at_most=4
        ),
    )
    distances = compute_ks_distances(
        sketches,
        sketches.where(F.col("cutoff_date") == training_cutoff),
        by=["cutoff_date"],
    )
    drift_stats = materialize(
        sketches.drop("quantiles").join(distances, join_keys, "left")
    )
    score_drift = drift_stats.where(F.col("feature") == _SCORE_COLUMN)
    report = (
        create_literal_df(
            spark, product(dates, feature_names), "cutoff_date date, feature string"
        )
        .join(drift_stats, join_keys, "left")
        .selectExpr(
            *join_keys,
            "coalesce(n, 0) AS n_customers",
            "mean AS mean_value",
            "distance AS input_distance",
        )
        .join(
            score_drift.selectExpr(
                join_keys[0], "mean AS mean_p_churn", "distance AS score_distance"
            ),
            join_keys[0],
            "left",
        )
    )
    return workspace.report("model_drift").write(report, *join_keys)


def monitor_drift(
    workspace: Workspace, cutoffs: Sequence[date], settings: Settings
) -> DataFrame:
    """Run `report_drift` on the models saved in the workspace by a retention run."""
    return report_drift(
        load_pipeline_model(workspace),
        cutoffs,
        workspace,
        restore_training_settings(workspace, settings),
    )
