"""Allocate the retention budget across customers.

An offer is expected to save a fraction `uplift` of a customer's value at risk (lifetime value times churn
probability). Only offers that save more than they cost are selected, even if budget remains. Ties are always
broken by the lowest customer id. The number of selected customers is not assumed to be small.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import constant, is_finite, sum_or_zero
from holdfast.operators.grouping import group_by_with_empty_groups
from holdfast.operators.ordering import get_top_k, compute_running_totals
from holdfast.runtime import run_concurrently, create_literal_df
from holdfast.settings import CampaignConfig

log = logging.getLogger(__name__)

PLAN_COLUMNS = (
    "value_at_risk",
    "expected_save",
    "selected_uniform_cost",
    "variable_cost",
    "expected_save_variable_cost",
    "selected_variable_cost_knapsack",
)


def join_value_and_risk(clv_df: DataFrame, churn_df: DataFrame) -> DataFrame:
    """Inner join lifetime value forecasts and churn scores on `customer_id`."""
    return clv_df.join(churn_df, "customer_id")


def log_match_counts(
    clv_df: DataFrame, churn_df: DataFrame, matched_df: DataFrame
) -> None:
    """Log customer counts before and after the join, to help detect inputs from different runs."""
    counts = run_concurrently(
        matched_df.sparkSession, clv_df.count, churn_df.count, matched_df.count
    )
    log.info("%d customers have a value and %d a churn score; %d have both", *counts)


def filter_scored_customers(customers: DataFrame) -> DataFrame:
    """Keep customers whose lifetime value and churn probability are both finite."""
    return customers.where(is_finite("clv_12m", "p_churn"))


def with_expected_save(customers: DataFrame, campaign: CampaignConfig) -> DataFrame:
    """Add `value_at_risk` and an offer's `expected_save` at the base cost. Both are null for unscored customers."""
    value_at_risk = F.when(
        is_finite("clv_12m", "p_churn"), F.col("clv_12m") * F.col("p_churn")
    )
    return customers.withColumns(
        {
            "value_at_risk": value_at_risk,
            "expected_save": value_at_risk * campaign.uplift - campaign.cost,
        }
    )


def with_variable_cost(df: DataFrame, campaign: CampaignConfig) -> DataFrame:
    """Add `variable_cost` and the expected save net of that cost to the output of `with_expected_save`.

    Cost grows with the logarithm of predicted purchases, assuming that more active accounts cost more to retain.
    """
    purchases = F.col("predicted_purchases_holdout")
    cost = F.when(
        is_finite(purchases),
        campaign.cost
        * (1 + campaign.cost_slope * F.log1p(F.greatest(purchases, F.lit(0.0)))),
    )
    return df.withColumns(
        {
            "variable_cost": cost,
            "expected_save_variable_cost": F.col("value_at_risk") * campaign.uplift
            - cost,
        }
    )


def ranking_order(score: Column | str) -> list[Column]:
    """Return the sort order for all customer rankings: `score` descending, then `customer_id` ascending."""
    return [F.desc(score), F.asc("customer_id")]


def allocate_uniform_cost(df: DataFrame, campaign: CampaignConfig) -> DataFrame:
    """Select the top `with_expected_save` rows within budget and add `priority_no`. Optimal when costs are equal."""
    return get_top_k(
        df.where("expected_save > 0"),
        ranking_order("expected_save"),
        campaign.n_affordable,
    )


def build_shortlist(customers: DataFrame, campaign: CampaignConfig) -> DataFrame:
    """Return the customers selected by the uniform-cost policy, with their priority, value, risk and expected save."""
    selected_df = allocate_uniform_cost(
        with_expected_save(
            customers.select("customer_id", "clv_12m", "p_churn"), campaign
        ),
        campaign,
    )
    return selected_df.select(
        "customer_id", "priority_no", "clv_12m", "p_churn", "expected_save"
    )


def allocate_variable_cost(df: DataFrame, campaign: CampaignConfig) -> DataFrame:
    """Select the `with_variable_cost` rows to fund and add `priority_no` and `running_cost`.

    Uses a greedy knapsack: customers are selected by expected save per unit of cost until one exceeds the
    remaining budget. The optimality gap is less than one offer's expected save.
    """
    expected_save = F.col("expected_save_variable_cost")
    cost = F.col("variable_cost")
    # No offer is cheaper than the base cost, so lower-ranked customers cannot fit in the budget.
    max_candidates = campaign.n_affordable + 1
    candidates = get_top_k(
        df.where(expected_save > 0),
        ranking_order(expected_save / cost),
        max_candidates,
        running_cost=cost,
    )
    return candidates.where(F.col("running_cost") <= campaign.budget)


def build_allocation_plan(customers: DataFrame, campaign: CampaignConfig) -> DataFrame:
    """Return all customers with the `PLAN_COLUMNS`, including each policy's expected save and selection flag."""
    plan = with_variable_cost(with_expected_save(customers, campaign), campaign)
    uniform_df, greedy_df = run_concurrently(
        customers.sparkSession,
        lambda: allocate_uniform_cost(
            plan.select("customer_id", "expected_save"), campaign
        ),
        lambda: allocate_variable_cost(
            plan.select("customer_id", "variable_cost", "expected_save_variable_cost"),
            campaign,
        ),
    )
    selections = {
        "selected_uniform_cost": uniform_df,
        "selected_variable_cost_knapsack": greedy_df,
    }
    for flag, selected_df in selections.items():
        plan = plan.join(
            selected_df.select("customer_id", F.lit(True).alias(flag)),
            "customer_id",
            "left",
        )
    return plan.fillna(False, list(selections)).select(
        *customers.columns, *PLAN_COLUMNS
    )


def budget_utilisation(plan: DataFrame, campaign: CampaignConfig) -> DataFrame:
    """Summarise `build_allocation_plan` output per policy: eligible and selected counts, spend and remaining budget."""
    policies = {
        "uniform": (
            "expected_save",
            "selected_uniform_cost",
            F.lit(float(campaign.cost)),
        ),
        "greedy": (
            "expected_save_variable_cost",
            "selected_variable_cost_knapsack",
            F.col("variable_cost"),
        ),
    }
    policy_summaries = (
        F.struct(
            F.lit(policy).alias("policy"),
            F.count_if(F.col(save_col) > 0).alias("n_eligible"),
            F.count_if(selected_col).alias("n_selected"),
            sum_or_zero(F.when(F.col(selected_col), cost)).alias("spent"),
        )
        for policy, (save_col, selected_col, cost) in policies.items()
    )
    totals = plan.agg(F.array(*policy_summaries).alias("rows")).select(F.inline("rows"))
    return totals.withColumn(
        "left_over", F.greatest(campaign.budget - F.col("spent"), F.lit(0.0))
    )


def compute_sensitivity(scored_df: DataFrame, campaign: CampaignConfig) -> DataFrame:
    """Compute the uniform-cost policy's reach and net value for each uplift and cost in the sweep.

    Neither parameter affects the ranking, so customers are ranked once for all scenarios.
    """
    uplifts = sorted(set(campaign.uplift_sweep))
    reach_by_cost = {
        cost: replace(campaign, cost=cost).n_affordable for cost in campaign.cost_sweep
    }
    cost_scenarios = [
        {"cost_per_customer": cost, "reach": n} for cost, n in reach_by_cost.items()
    ]
    value_at_risk_df = with_expected_save(scored_df, campaign).select(
        "customer_id", "value_at_risk"
    )
    offers = (
        get_top_k(
            value_at_risk_df,
            ranking_order("value_at_risk"),
            max(reach_by_cost.values()),
        )
        .select(
            "*",
            F.inline(
                constant(
                    cost_scenarios,
                    "array<struct<cost_per_customer: double, reach: bigint>>",
                )
            ),
        )
        .where("priority_no <= reach")
        .withColumn("uplift", F.explode(constant(uplifts, "array<double>")))
        .withColumn("save", F.expr("value_at_risk * uplift - cost_per_customer"))
        .where("save > 0")
    )
    return group_by_with_empty_groups(
        offers, uplift=uplifts, cost_per_customer=reach_by_cost
    ).agg(
        F.count("save").alias("n_selected"),
        sum_or_zero("save").alias("net_value_retained"),
    )


def pivot_sensitivity(scenarios: DataFrame, campaign: CampaignConfig) -> DataFrame:
    """Pivot the net values from `compute_sensitivity` to one row per uplift and one column per cost."""
    net_values = (
        F.max(
            F.when(F.col("cost_per_customer") == cost, F.col("net_value_retained"))
        ).alias(f"cost={float(cost)}")
        for cost in sorted(set(campaign.cost_sweep))
    )
    return scenarios.groupBy("uplift").agg(*net_values)


def compute_budget_frontier(
    scored_df: DataFrame, campaign: CampaignConfig
) -> DataFrame:
    """Compute the uniform-cost policy's net value and marginal save for budgets covering 1% to 100% of customers."""
    n_customers = scored_df.count()
    eligible_df = (
        with_expected_save(scored_df, campaign)
        .where("expected_save > 0")
        .select("customer_id", "expected_save")
    )
    running_totals = compute_running_totals(
        eligible_df,
        ranking_order("expected_save"),
        {"n_selected": F.lit(1), "net_value_retained": F.col("expected_save")},
    )
    reach_by_percent = {
        percent: percent * n_customers // 100 for percent in range(1, 101)
    }
    budget_steps = [
        (percent, float(k * campaign.cost), min(k, running_totals.total("n_selected")))
        for percent, k in reach_by_percent.items()
    ]
    marginal_customers = running_totals.rows.where(
        F.col("n_selected").isin({n_selected for _, _, n_selected in budget_steps})
    )
    return (
        create_literal_df(
            scored_df.sparkSession,
            budget_steps,
            "reach_pct int, budget double, n_selected bigint",
        )
        .join(F.broadcast(marginal_customers), "n_selected", "left")
        .select(
            "reach_pct",
            "budget",
            "n_selected",
            F.coalesce("net_value_retained", F.lit(0.0)).alias("net_value_retained"),
            F.col("expected_save").alias("marginal_save"),
        )
    )
