"""Queries that allocate the retention budget and test the robustness of the allocation."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import allocation, strategies
from holdfast.plans import experiment, stages
from holdfast.plans.run import Inputs, RetentionRun
from holdfast.queries import inputs
from holdfast.runtime import materialize
from holdfast.settings import DEFAULTS
from holdfast.sources.tables import read_table, table_path
from holdfast.sources.workspace import Workspace

CAMPAIGN = DEFAULTS.campaign
BUDGET_PER_CUSTOMER = 1.0


def budget_allocation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the allocation stage on precomputed values and risk scores, write all its reports and return the plan."""
    run_inputs = Inputs(
        playbook=table_path(data_dir, "retention_playbook"),
        customer_values=table_path(data_dir, "customer_values"),
        risk_scores=table_path(data_dir, "risk_scores"),
    )
    return RetentionRun(run_inputs, Workspace(spark)).allocation()


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's value at risk and the expected save from a retention offer."""
    values, risks = (
        read_table(spark, data_dir, name) for name in ("customer_values", "risk_scores")
    )
    matched = allocation.join_value_and_risk(values, risks)
    allocation.log_match_counts(values, risks, matched)
    return allocation.with_expected_save(
        matched.select("customer_id", "clv_12m", "p_churn"), CAMPAIGN
    )


def variable_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's contact cost, which rises with purchase activity, and the expected save net of it."""
    expected_saves = allocation.with_expected_save(
        inputs.load_matched_customers(spark, data_dir), CAMPAIGN
    )
    saves_with_cost = allocation.with_variable_cost(expected_saves, CAMPAIGN)
    return saves_with_cost.select(
        "customer_id", "variable_cost", "expected_save_variable_cost"
    )


def allocate_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers selected under a uniform offer cost, ranked by priority."""
    return allocation.build_shortlist(
        inputs.load_matched_customers(spark, data_dir), CAMPAIGN
    )


def allocate_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers selected under variable costs, ranked by expected save per unit of cost."""
    selected = allocation.allocate_variable_cost(
        variable_cost(spark, data_dir), CAMPAIGN
    )
    return selected.select(
        "customer_id",
        "priority_no",
        "variable_cost",
        "expected_save_variable_cost",
        "running_cost",
    )


def allocate_scaled_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both policies with a budget proportional to the customer count, so it covers a large share of customers."""
    scored = inputs.load_scored_customers(
        spark, data_dir, "predicted_purchases_holdout"
    )
    plan = allocation.build_allocation_plan(
        scored, replace(CAMPAIGN, budget=BUDGET_PER_CUSTOMER * scored.count())
    )
    return plan.select("customer_id", *allocation.PLAN_COLUMNS).drop("value_at_risk")


def budget_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the eligible and selected customer counts and the unspent budget for each policy."""
    scored = inputs.load_scored_customers(
        spark, data_dir, "predicted_purchases_holdout"
    )
    return allocation.budget_utilisation(
        allocation.build_allocation_plan(scored, CAMPAIGN), CAMPAIGN
    )


def random_targeting_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each of 100 random selections under the same budget."""
    return strategies.random_selections(
        inputs.load_scored_customers(spark, data_dir), CAMPAIGN, DEFAULTS.seed
    )


def strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a comparison of random, value-only, risk-only and risk-weighted targeting."""
    return stages.write_strategy_comparison(
        inputs.load_scored_customers(spark, data_dir), Workspace(spark), DEFAULTS
    )


def allocation_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the plan's net value under alternative uplift and cost assumptions."""
    scored = allocation.filter_scored_customers(
        inputs.load_matched_customers(spark, data_dir)
    )
    return stages.write_sensitivity(scored, Workspace(spark), DEFAULTS)


def budget_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net value at 100 budget levels to show where additional budget stops adding value."""
    return allocation.compute_budget_frontier(
        inputs.load_scored_customers(spark, data_dir), CAMPAIGN
    )


def no_classifier_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shortlist from raw order lines in one query plan, using the stored model's 1 - p_alive as churn risk."""
    return _build_shortlist_by_dropout(inputs.load_histories(spark, data_dir))


def offer_uplift_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a random half of `no_classifier_shortlist` to the control arm and compare its churn with the offer arm's."""
    histories = materialize(inputs.load_histories(spark, data_dir))
    workspace = Workspace(spark)
    experiment.assign_arms(
        _build_shortlist_by_dropout(histories), workspace, DEFAULTS.seed
    )
    outcomes, report = experiment.measure_uplift(histories, workspace, CAMPAIGN)
    uplift_metrics = report.select(
        "offer_churn_rate", "control_churn_rate", "measured_uplift", "p_value"
    ).first()
    return outcomes.withColumns(
        {
            name: F.lit(value).cast("double")
            for name, value in uplift_metrics.asDict().items()
        }
    )


def _build_shortlist_by_dropout(histories: DataFrame) -> DataFrame:
    customer_values = inputs.STORED_MODEL.score(
        histories, DEFAULTS.windows.holdout_days, DEFAULTS.valuation
    )
    expected_saves = allocation.with_expected_save(
        customer_values.withColumn("p_churn", 1 - F.col("p_alive")), CAMPAIGN
    )
    selected = allocation.allocate_uniform_cost(
        expected_saves.select("customer_id", "p_alive", "clv_12m", "expected_save"),
        CAMPAIGN,
    )
    return selected.drop("priority_no")
