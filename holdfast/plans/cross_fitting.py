"""Out-of-fold scores for every customer.

In-sample scores are optimistically biased, and every customer is a candidate for the budget. Each fold is therefore
scored by a single `Pipeline` of value and churn models fitted only on the other folds.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.ml import chains
from holdfast.models.churn import get_input_columns
from holdfast.models.importance import rank_features
from holdfast.models.value import has_valid_history, has_valid_spend
from holdfast.operators import metrics
from holdfast.operators.sampling import stratified_split
from holdfast.runtime import run_concurrently, materialize
from holdfast.settings import Settings
from holdfast.sources.workspace import Workspace

OVERALL = "all"


def cross_fit(
    features_df: DataFrame, workspace: Workspace, settings: Settings
) -> DataFrame:
    """Write and return `cross_fitted_scores`: each valid customer's fold, scores and fitted value model parameters.

    Each fold's pipeline overwrites the input `p_alive`, and is saved as `fold_chain_N` and reloaded before scoring.
    Also writes fold metrics to `cross_fitted_metrics` and fold 0's feature importance to `cross_fitted_importance`.
    """
    spark = workspace.spark
    input_cols = get_input_columns(features_df)
    valid_df = features_df.where(has_valid_history() & has_valid_spend())
    customers_df = materialize(
        stratified_split(
            valid_df, settings.training, settings.seed, with_test_set=False
        ).rows
    )
    pipeline = Pipeline(
        stages=[
            *chains.value_stages(settings),
            chains.churn_estimator(input_cols, settings),
        ]
    )

    def score_fold(cv_fold: int) -> DataFrame:
        is_held_out = F.col("cv_fold") == cv_fold
        model_artifact = workspace.model(f"fold_chain_{cv_fold}")
        model_artifact.publish(pipeline.fit(customers_df.where(~is_held_out)).save)
        model = PipelineModel.load(model_artifact.path())
        scored_df = model.transform(customers_df.where(is_held_out))
        if cv_fold == 0:
            importance_df = rank_features(
                model.stages[-1].ensemble,
                scored_df,
                settings.evaluation.n_shuffles,
                settings.seed,
            )
            workspace.report("cross_fitted_importance").write(importance_df)
        estimate_cols = (
            F.lit(estimate).alias(name)
            for name, estimate in chains.value_estimates(model).items()
        )
        return scored_df.select(
            "customer_id",
            "churned",
            "cv_fold",
            "p_alive",
            "clv_12m",
            "p_churn",
            *estimate_cols,
        )

    fold_dfs = run_concurrently(
        spark,
        *(partial(score_fold, cv_fold) for cv_fold in range(settings.training.n_folds)),
    )
    scores_df = workspace.table("cross_fitted_scores").replace(
        reduce(DataFrame.union, fold_dfs)
    )
    workspace.report("cross_fitted_metrics").write(
        _compute_fold_metrics(scores_df), "cv_fold"
    )
    return scores_df


def _compute_fold_metrics(scores_df: DataFrame) -> DataFrame:
    exploded_df = scores_df.selectExpr(
        f"explode(array(string(cv_fold), '{OVERALL}')) AS cv_fold",
        "churned",
        "p_churn AS score",
    )
    return metrics.roc_auc(exploded_df, ["cv_fold"]).join(
        metrics.brier_score(exploded_df, ["cv_fold"]).drop("n_scored"), "cv_fold"
    )
