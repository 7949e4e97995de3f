"""The six stages that turn order lines into a retention plan.

Each stage validates its input and writes its tables and reports to the workspace. Downstream stages read
the persisted tables, so nothing is computed twice and a lost executor never forces a whole stage to rerun.
`holdfast.plans.run` decides which stages need to run.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.errors import ValidationError
from holdfast.ml import MarketEncoderModel, TunedTreesModel, chains
from holdfast.models import fitting, forecasts, posterior
from holdfast.models.averaging import AveragedValueModel
from holdfast.models.churn import ChurnModel
from holdfast.models.evaluation import CALIBRATED, RAW, run_benchmark
from holdfast.models.importance import rank_features
from holdfast.models.search import SearchResult
from holdfast.models.value import SCORE_COLUMNS, PurchaseModel
from holdfast.operators import (
    allocation,
    cleaning,
    dependence,
    features,
    metrics,
    rfm,
    segments,
    strategies,
)
from holdfast.operators.sampling import TEST
from holdfast.runtime import run_concurrently, materialize
from holdfast.settings import Settings
from holdfast.sources.workspace import Workspace

log = logging.getLogger(__name__)


def run_load_stage(lines: DataFrame, workspace: Workspace, settings: Settings) -> None:
    """Load raw order lines into `clean_lines`, `cancellations` and `transactions` (one row per invoice)."""
    rules = settings.cleaning
    clean_lines, cancellations = run_concurrently(
        workspace.spark,
        lambda: workspace.table("clean_lines").replace(
            cleaning.clean_lines(lines, rules)
        ),
        lambda: workspace.table("cancellations").replace(
            cleaning.get_cancellation_lines(lines)
        ),
    )
    audit, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.report("cleaning_audit").write(
            cleaning.cleaning_audit(lines, rules, clean_lines, cancellations)
        ),
        lambda: workspace.table("transactions").replace(
            cleaning.build_transactions(clean_lines, n_stored=clean_lines.count())
        ),
    )
    cleaning.warn_if_few_duplicates(audit.first().rows_removed, rules)


def run_rfm_stage(workspace: Workspace, settings: Settings) -> None:
    """Write each customer's RFM summary at the cutoff to `rfm_calibration` and their label to `churn_labels`."""
    transactions = workspace.table("transactions").read()
    rfm.require_holdout(transactions, settings.windows)
    histories = materialize(
        rfm.build_customer_histories(transactions, settings.windows).select(
            *rfm.SUMMARY_COLUMNS, "churned"
        )
    )
    rfm.require_consistent_ages(histories)
    base_rates = rfm.churn_base_rates(histories).withColumn(
        "new_cohort_share", F.try_divide("n_new_cohort", "n_customers")
    )
    run_concurrently(
        workspace.spark,
        lambda: workspace.table("rfm_calibration").replace(histories.drop("churned")),
        lambda: workspace.table("churn_labels").replace(
            histories.select("customer_id", "churned", "is_new_cohort")
        ),
        lambda: workspace.report("label_rates").write(base_rates, "population"),
        lambda: workspace.report("suspect_labels").write(
            rfm.suspect_labels(histories, settings.windows)
        ),
    )


def run_value_stage(workspace: Workspace, settings: Settings) -> None:
    """Fit and save the value models, write every customer's scores to `clv`, and evaluate them on the holdout.

    If `sampler.scoring_draws` is set, the saved model consists of that many posterior draws, and all scores and
    evaluations are averaged over them.
    """
    spark, windows = workspace.spark, settings.windows
    histories = workspace.table("rfm_calibration").read()
    *estimators, value_scorer = chains.value_stages(settings)
    fitted_models = run_concurrently(
        spark, *(partial(estimator.fit, histories) for estimator in estimators)
    )
    fit_summaries = {model.summary.likelihood: model.summary for model in fitted_models}
    if settings.sampler.scoring_draws:
        posterior_model = _fit_posterior_model(histories, workspace, settings)
        pipeline_model = PipelineModel(
            [chains.posterior_stage(posterior_model.draws, settings)]
        )
        purchase_model, score_names = (
            posterior_model.purchases,
            posterior_model.score_names,
        )
    else:
        pipeline_model = PipelineModel([*fitted_models, value_scorer])
        purchase_model, score_names = (
            PurchaseModel(**fitted_models[0].estimates),
            SCORE_COLUMNS,
        )
    scored = pipeline_model.transform(histories.select("customer_id", *rfm.RFM_COLUMNS))
    clv, _ = run_concurrently(
        spark,
        lambda: workspace.table("clv").replace(
            scored.select("customer_id", *score_names)
        ),
        lambda: workspace.model("value").publish(pipeline_model.save),
    )

    purchase_days = rfm.aggregate_purchase_days(
        workspace.table("transactions").read(), windows
    )
    holdout_results = materialize(
        clv.join(histories, "customer_id")
        .join(rfm.count_holdout_purchases(purchase_days), "customer_id", "left")
        .select("frequency", "predicted_purchases_holdout", "actual_holdout_purchases")
    )
    tracking = forecasts.cumulative_tracking(
        histories, purchase_days, purchase_model, windows
    )
    calibration = forecasts.holdout_calibration(holdout_results)
    run_concurrently(
        spark,
        lambda: workspace.report("fit_diagnostics").write(
            fitting.build_fit_diagnostics(spark, fit_summaries)
        ),
        lambda: workspace.report("holdout_error").write(
            forecasts.holdout_error(holdout_results)
        ),
        lambda: workspace.report("holdout_calibration").write(
            calibration, forecasts.bucket_sort_key()
        ),
        lambda: workspace.report("cumulative_purchases").write(tracking, "day_offset"),
    )


def run_feature_stage(
    workspace: Workspace,
    settings: Settings,
    purchase_model: PurchaseModel | None = None,
) -> None:
    """Write the churn features and label to `features`, and save the market encoder with its selected countries.

    `p_alive` comes from `purchase_model` if one is given, and otherwise from the value stage.
    """
    cutoff = settings.windows.cutoff
    activity_at_cutoff = read_activity_tables(workspace).as_of(cutoff)
    markets = features.get_top_markets(
        activity_at_cutoff.transactions, settings.features.n_markets
    )
    customers = read_labelled_summaries(workspace)
    if purchase_model:
        customers = customers.withColumn("p_alive", purchase_model.probability_alive())
    else:
        customers = customers.join(
            workspace.table("clv").read().select("customer_id", "p_alive"),
            "customer_id",
        )

    joined = materialize(
        features.join_features(
            customers, activity_at_cutoff, cutoff, markets, settings.features
        )
    )
    encoder = MarketEncoderModel(
        markets=markets, numMarkets=settings.features.n_markets
    )
    training_metadata = {
        "cutoff": cutoff.isoformat(),
        "new_cohort_days": settings.windows.new_cohort_days,
    }
    n_filled, *_ = run_concurrently(
        workspace.spark,
        lambda: features.count_missing(joined),
        lambda: workspace.table("features").replace(features.fill_missing(joined)),
        lambda: workspace.model("markets").publish(
            encoder.save, rules=vars(settings.features), **training_metadata
        ),
    )
    log.info("filled %d missing feature values with 0", n_filled)


def run_churn_stage(
    feature_table: DataFrame,
    workspace: Workspace,
    settings: Settings,
    resume: bool = True,
) -> None:
    """Tune, calibrate, benchmark and save the churn model, and write each customer's probability to `churn_scores`.

    Training customers are scored too, since all customers are candidates for the budget; `fold` identifies them. With
    `resume`, hyperparameter searches record progress in a workspace journal and skip trials already completed for the
    same customers.
    """
    spark = workspace.spark
    workspace.report("churn_base_rates").write(
        rfm.churn_base_rates(feature_table), "population"
    )
    result = run_benchmark(
        feature_table, settings, workspace.journal("search") if resume else None
    )
    pooled = result.pooled
    if pooled.model is None:
        raise ValidationError(
            f"{pooled.training.n_train} training customers are too few for a churn model"
        )

    scores = pooled.scores.select(
        "customer_id", F.col(CALIBRATED).alias("p_churn"), "fold"
    )
    test_scores = metrics.unpivot_scores(
        pooled.scores.where(F.col("fold") == TEST),
        metrics.columns_by_name(RAW, CALIBRATED),
    )

    def report_reliability() -> None:
        curves = metrics.reliability_curve(
            test_scores, settings.evaluation.reliability_bins
        )
        workspace.report("reliability_curves").write(curves, "score_name", "bin_no")

    def report_importance() -> None:
        ranking = rank_features(
            pooled.model,
            pooled.training.test,
            settings.evaluation.n_shuffles,
            settings.seed,
        )
        workspace.report("feature_importance").write(ranking)

    run_concurrently(
        spark,
        report_reliability,
        report_importance,
        lambda: write_churn_metrics(result.metrics, workspace),
        lambda: save_tuned_model(pooled.search, pooled.model, workspace),
        lambda: workspace.table("churn_scores").replace(scores),
    )


def run_allocation_stage(
    value_scores: DataFrame,
    risk_scores: DataFrame,
    playbook: DataFrame | None,
    workspace: Workspace,
    settings: Settings,
) -> DataFrame:
    """Write the budget allocation plan for both cost policies and its supporting reports, and return the plan.

    `risk_scores` must contain `p_churn`, `fold` and the purchase behaviour columns from `holdfast.operators.dependence`.
    """
    campaign = settings.campaign
    customers = materialize(allocation.join_value_and_risk(value_scores, risk_scores))
    scored = allocation.filter_scored_customers(customers)

    def write_plan() -> DataFrame:
        plan = materialize(
            allocation.build_allocation_plan(
                customers.drop(*dependence.PURCHASE_BEHAVIOUR_COLUMNS), campaign
            )
        )
        workspace.report("allocation").write_parts(plan)
        workspace.report("budget_utilisation").write(
            allocation.budget_utilisation(plan, campaign)
        )
        return plan

    def write_segments() -> None:
        banded = segments.with_bands(scored, campaign.bands)
        sort_keys = segments.segment_order(campaign.bands)
        workspace.report("segment_summary").write(
            segments.segment_summary(banded, playbook), *sort_keys
        )
        contingency = workspace.report("segment_contingency").write(
            dependence.build_band_contingency_table(banded, campaign.bands), *sort_keys
        )
        workspace.report("segment_chi_square").write(
            dependence.chi_square_test(contingency)
        )

    plan, *_ = run_concurrently(
        workspace.spark,
        write_plan,
        write_segments,
        lambda: workspace.report("habit_correlations").write(
            dependence.habit_correlations(scored)
        ),
        lambda: workspace.report("value_risk_correlation").write(
            dependence.value_risk_correlation(scored)
        ),
        lambda: write_strategy_comparison(scored, workspace, settings),
        lambda: write_sensitivity(scored, workspace, settings),
        lambda: workspace.report("value_risk_density").write(
            segments.compute_hexbin_density(scored), "cell_x", "cell_y"
        ),
        lambda: allocation.log_match_counts(value_scores, risk_scores, customers),
    )
    return plan


def save_tuned_model(
    search_result: SearchResult, model: ChurnModel, workspace: Workspace
) -> None:
    """Save a search's calibrated best model, and report each trial's hyperparameters, tree count and curve."""
    spark = workspace.spark
    run_concurrently(
        spark,
        lambda: workspace.model("churn").publish(
            TunedTreesModel(model, search_result).save
        ),
        lambda: workspace.report("search_trials").write(search_result.table(spark)),
        lambda: workspace.report("search_curves").write(search_result.curves(spark)),
    )


def write_churn_metrics(
    benchmark_metrics: DataFrame, workspace: Workspace
) -> DataFrame:
    """Write and return the benchmark metrics, ordered with the pooled track first and baselines before models."""
    return workspace.report("churn_metrics").write(
        benchmark_metrics, "report_order", hide=["report_order"]
    )


def write_strategy_comparison(
    scored: DataFrame, workspace: Workspace, settings: Settings
) -> DataFrame:
    """Write the strategy comparison with a `note` column stating that values are modelled; return it without the note."""
    comparison = strategies.compare_strategies(scored, settings.campaign, settings.seed)
    annotated = comparison.withColumn("note", F.lit(strategies.VALUE_NOTE))
    return workspace.report("strategy_comparison").write(annotated).drop("note")


def write_sensitivity(
    scored: DataFrame, workspace: Workspace, settings: Settings
) -> DataFrame:
    """Write the uplift-by-cost sensitivity grid and return one row per scenario."""
    scenarios = materialize(allocation.compute_sensitivity(scored, settings.campaign))
    workspace.report("sensitivity").write(
        allocation.pivot_sensitivity(scenarios, settings.campaign), "uplift"
    )
    return scenarios


def read_activity_tables(workspace: Workspace) -> features.ActivityTables:
    """Read the three tables written by the load stage."""
    table_names = ("clean_lines", "cancellations", "transactions")
    return features.ActivityTables(
        **{name: workspace.table(name).read() for name in table_names}
    )


def read_labelled_summaries(workspace: Workspace) -> DataFrame:
    """Read the RFM stage's customer summaries joined with their churn labels."""
    labels = workspace.table("churn_labels").read().select("customer_id", "churned")
    return workspace.table("rfm_calibration").read().join(labels, "customer_id")


def _fit_posterior_model(
    histories: DataFrame, workspace: Workspace, settings: Settings
) -> AveragedValueModel:
    spark, sampler = workspace.spark, settings.sampler
    samples = posterior.sample_both(histories, sampler, settings.seed)
    workspace.report("posterior_summary").write(
        posterior.posterior_summary(spark, samples, sampler)
    )
    draws = posterior.joint_draws(samples, sampler.scoring_draws)
    workspace.table("parameter_draws").replace(posterior.draws_table(spark, draws))
    return AveragedValueModel(draws)
