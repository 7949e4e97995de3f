"""Score customers at a later date with a saved model pipeline, without labels or retraining."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from holdfast.ml import CalibratedTreesModel, MarketEncoder, MarketEncoderModel, chains
from holdfast.models.value import SCORE_COLUMNS
from holdfast.operators.dependence import PURCHASE_BEHAVIOUR_COLUMNS
from holdfast.operators.features import (
    ActivityTables,
    build_customer_profiles,
    get_feature_names,
    build_rolling_profiles,
)
from holdfast.operators.rfm import (
    RFM_COLUMNS,
    SUMMARY_COLUMNS,
    build_customer_histories,
)
from holdfast.plans.stages import read_activity_tables
from holdfast.runtime import run_concurrently
from holdfast.settings import FeatureSettings, Settings, WindowSettings
from holdfast.sources.workspace import Workspace


def build_profiles_at_cutoff(
    activity: ActivityTables, windows: WindowSettings, feature_settings: FeatureSettings
) -> DataFrame:
    """Build pipeline inputs for every customer with a purchase by the cutoff, including `churned` if there is a holdout.

    Features use only rows that have passed the leakage guard against post-cutoff data.
    """
    activity_at_cutoff = activity.as_of(windows.cutoff)
    if windows.holdout_days:
        customers = build_customer_histories(activity.transactions, windows).select(
            *SUMMARY_COLUMNS, "churned"
        )
    else:
        customers = build_customer_histories(
            activity_at_cutoff.transactions, windows
        ).select(*SUMMARY_COLUMNS)
    return build_customer_profiles(
        customers, activity_at_cutoff, windows.cutoff, feature_settings
    )


def materialize_rolling_profiles(
    snapshots: DataFrame,
    activity: ActivityTables,
    cutoffs: Sequence[date],
    feature_settings: FeatureSettings,
) -> DataFrame:
    """Write profiles for `build_rolling_histories` snapshots to a scratch table that is cheap to filter by cutoff."""
    profiles = build_rolling_profiles(snapshots, activity, cutoffs, feature_settings)
    return Workspace(snapshots.sparkSession).table("profiles").replace(profiles)


def build_retention_pipeline(settings: Settings, tuned: bool = False) -> Pipeline:
    """Build the value and churn risk pipeline: the market encoder, both value models and calibrated trees.

    Fit it on labelled output from `build_profiles_at_cutoff`. If `tuned`, the tree hyperparameters and number of trees
    are selected by the same search as in the churn stage.
    """
    n_markets = settings.features.n_markets
    churn_estimator = chains.churn_estimator(
        get_feature_names(n_markets), settings, tuned
    ).setTestShare(settings.training.test_share)
    return Pipeline(
        stages=[
            MarketEncoder(numMarkets=n_markets),
            *chains.value_stages(settings),
            churn_estimator,
        ]
    )


def load_pipeline_model(workspace: Workspace) -> PipelineModel:
    """Load the latest models saved by the feature, value and churn stages as a single `PipelineModel`."""
    markets_path, value_path, churn_path = (
        workspace.model(name).path() for name in ("markets", "value", "churn")
    )
    encoder, value_pipeline, churn_model = run_concurrently(
        workspace.spark,
        lambda: MarketEncoderModel.load(markets_path),
        lambda: PipelineModel.load(value_path),
        lambda: CalibratedTreesModel.load(churn_path),
    )
    return PipelineModel([encoder, *value_pipeline.stages, churn_model])


def restore_training_settings(workspace: Workspace, settings: Settings) -> Settings:
    """Return a copy of `settings` with the cutoff and feature settings used to train the saved models."""
    manifest = workspace.model("markets").required_manifest()
    cutoff = date.fromisoformat(manifest["cutoff"])
    windows = WindowSettings(cutoff, cutoff, manifest["new_cohort_days"])
    return replace(
        settings, windows=windows, features=FeatureSettings(**manifest["rules"])
    )


def write_scores(
    pipeline_model: PipelineModel, profiles: DataFrame, workspace: Workspace
) -> DataFrame:
    """Write and return `rescored_customers`: RFM summary, purchase behaviour, value scores and `p_churn` per customer."""
    scores = pipeline_model.transform(profiles).select(
        "customer_id",
        *RFM_COLUMNS,
        *PURCHASE_BEHAVIOUR_COLUMNS,
        *SCORE_COLUMNS,
        "p_churn",
    )
    return workspace.table("rescored_customers").replace(scores)


def rescore(workspace: Workspace, cutoff: date, settings: Settings) -> DataFrame:
    """Score the workspace's loaded customers at `cutoff` with its saved models, then write and return the scores."""
    training_settings = restore_training_settings(workspace, settings)
    profiles = build_profiles_at_cutoff(
        read_activity_tables(workspace),
        training_settings.windows.unlabelled_at(cutoff),
        training_settings.features,
    )
    return write_scores(load_pipeline_model(workspace), profiles, workspace)
