"""Tests for the randomised offer experiment and the walk-forward backtest."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from holdfast.models.value import ValueModel
from holdfast.operators.rfm import build_customer_histories
from holdfast.plans import experiment, stages
from holdfast.plans.walk_forward import run_walk_forward
from holdfast.queries import budget, inputs
from holdfast.settings import DEFAULTS, TreeParams, WindowSettings
from holdfast.sources.workspace import Workspace
from tests.support import FAST_SETTINGS, assert_same_rows, pairwise_auc

FEW_TREES_SETTINGS = replace(
    FAST_SETTINGS, training=replace(FAST_SETTINGS.training, trees=TreeParams(n_trees=2))
)
BEFORE_ANY_SALE = date(2009, 1, 1)
WITHOUT_PAST = date(2010, 3, 9)
CUTOFF = date(2011, 3, 9)


@pytest.mark.parametrize("n", [0, 1, 1001])
def test_assigns_half_of_customers_to_control_regardless_of_row_order(
    spark, workspace, n
):
    customers_df = spark.range(n).toDF("customer_id")
    arms = experiment.assign_arms(customers_df, workspace, seed=42).collect()
    assert [arm for _, arm in arms].count("control") == n // 2 and len(arms) == n
    assert_same_rows(
        experiment.assign_arms(
            customers_df.repartition(3), workspace, seed=42
        ).collect(),
        arms,
    )
    if n > 1:
        customer_ids, is_control = zip(
            *((customer_id, arm == "control") for customer_id, arm in arms), strict=True
        )
        assert pairwise_auc(customer_ids, is_control) == pytest.approx(0.5, abs=0.06)


def test_uplift_is_relative_churn_reduction(spark, workspace):
    arms_pdf = experiment.assign_arms(
        spark.range(200).toDF("customer_id"), workspace, seed=1
    ).toPandas()
    arms_pdf["churned"] = (
        arms_pdf.groupby("arm").cumcount()
        < arms_pdf.arm.map({"offer": 30, "control": 50})
    ).astype("int32")
    _, report_df = experiment.measure_uplift(
        spark.createDataFrame(arms_pdf), workspace, DEFAULTS.campaign
    )
    # Each cell differs from its expected count (40 or 60) by 10, or 9.5 after Yates' continuity correction.
    p_value = math.erfc(math.sqrt(9.5**2 * (2 / 40 + 2 / 60) / 2))
    assert tuple(report_df.first()) == pytest.approx(
        (100, 100, 0.3, 0.5, 0.4, 0.2, p_value)
    )


def test_experiment_population_matches_shortlist(spark, small_dir, empty_dir):
    for data_dir in (small_dir, empty_dir):
        dfs = budget.offer_uplift_test_job(
            spark, data_dir
        ), budget.no_classifier_shortlist(spark, data_dir)
        assert_same_rows(*(df.select("customer_id").collect() for df in dfs))


@pytest.fixture(scope="module")
def backtest(spark, small_dir):
    run = inputs.create_run(spark, small_dir)
    run.load()
    activity = stages.read_activity_tables(run.workspace)
    forecasts_df = run_walk_forward(
        activity,
        [BEFORE_ANY_SALE, WITHOUT_PAST, CUTOFF],
        run.workspace,
        FEW_TREES_SETTINGS,
    )
    return activity, forecasts_df, run.workspace


def test_backtest_pairs_forecasts_with_actuals(backtest):
    activity, forecasts_df, workspace = backtest
    latest_df = forecasts_df.where(F.col("cutoff_date") == CUTOFF)
    (params,) = (
        latest_df.select("r", "alpha", "a", "b", "p", "q", "v").distinct().collect()
    )
    histories_df = build_customer_histories(
        activity.transactions, WindowSettings(CUTOFF, date(2011, 9, 8))
    )
    expected_df = (
        ValueModel.of(*params)
        .score(histories_df, 183, DEFAULTS.valuation)
        .selectExpr(
            "customer_id",
            "predicted_purchases_holdout",
            "actual_holdout_purchases",
            "predicted_purchases_holdout * expected_avg_value",
            "churned",
        )
    )
    actual_df = latest_df.select(
        "customer_id",
        "predicted_purchases",
        "actual_purchases",
        "predicted_revenue",
        "churned",
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())

    forecasts_pdf = forecasts_df.toPandas()
    assert forecasts_pdf.p_churn.isna().equals(
        forecasts_pdf.cutoff_date == WITHOUT_PAST
    )
    assert (forecasts_pdf.actual_revenue > 0).equals(forecasts_pdf.churned == 0)
    expected_mae = (
        (forecasts_pdf.predicted_revenue - forecasts_pdf.actual_revenue)
        .abs()
        .groupby(forecasts_pdf.cutoff_date)
        .mean()
    )
    reported_mae_df = (
        workspace.report("backtest_value").read().select("cutoff_date", "revenue_mae")
    )
    assert_same_rows(reported_mae_df.collect(), expected_mae.items())
    auc_by_model = dict(
        workspace.report("backtest_churn").read().select("model", "auc").collect()
    )
    scored_pdf = forecasts_pdf.dropna()
    assert auc_by_model["boosted_calibrated"] == pytest.approx(
        pairwise_auc(scored_pdf.p_churn, scored_pdf.churned)
    )
    assert auc_by_model["majority"] == 0.5


def test_post_cutoff_data_does_not_leak_into_forecasts(spark, backtest):
    activity, forecasts_df, _ = backtest
    as_of_forecasts_df = run_walk_forward(
        activity.as_of(CUTOFF), [CUTOFF], Workspace(spark), FEW_TREES_SETTINGS
    )
    cutoff_dfs = (
        df.where(F.col("cutoff_date") == CUTOFF)
        for df in (as_of_forecasts_df, forecasts_df)
    )
    assert_same_rows(
        *(
            df.drop("actual_purchases", "actual_revenue", "churned").collect()
            for df in cutoff_dfs
        )
    )
