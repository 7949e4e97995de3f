"""A randomised trial (A/B test) of the retention offer, to measure the uplift assumed by the budget plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import seeded_hash
from holdfast.operators import dependence
from holdfast.operators.ordering import assign_shuffled_positions
from holdfast.runtime import materialize
from holdfast.settings import CampaignConfig
from holdfast.sources.workspace import Workspace

OFFER, CONTROL = "offer", "control"


def assign_arms(targeted_df: DataFrame, workspace: Workspace, seed: int) -> DataFrame:
    """Write and return `trial_arms`, assigning half of the targeted customers, rounded down, to the control arm.

    Assignment depends only on the customer IDs and the seed, so scores, outcomes and row order cannot bias the trial.
    """
    customers_df = materialize(targeted_df.select("customer_id"))
    shuffled = assign_shuffled_positions(
        customers_df, seeded_hash(seed, "trial", "customer_id"), "customer_id"
    )
    arm = F.when(
        F.col("position") <= shuffled.total("position") // 2, CONTROL
    ).otherwise(OFFER)
    return workspace.table("trial_arms").replace(
        shuffled.rows.select("customer_id", arm.alias("arm"))
    )


def measure_uplift(
    labels_df: DataFrame, workspace: Workspace, campaign: CampaignConfig
) -> tuple[DataFrame, DataFrame]:
    """Join the stored trial arms to the churn labels, write the one-row `offer_uplift` report, and return both.

    `measured_uplift` is the offer arm's churn reduction relative to control; it is null if either churn rate is unknown
    or the control rate is 0. `p_value` comes from a chi-square test of independence between arm and churn.
    """
    arms_df = workspace.table("trial_arms").read()
    outcomes_df = materialize(
        arms_df.join(labels_df.select("customer_id", "churned"), "customer_id")
    )
    contingency_df = dependence.build_contingency_table(
        outcomes_df, arm=(OFFER, CONTROL), churned=(0, 1)
    )
    churned_by_arm = {
        arm: F.when(F.col("arm") == arm, F.col("churned")) for arm in (OFFER, CONTROL)
    }
    summary_df = outcomes_df.agg(
        *(
            F.count(churned).alias(f"n_{arm}")
            for arm, churned in churned_by_arm.items()
        ),
        *(
            F.avg(churned).alias(f"{arm}_churn_rate")
            for arm, churned in churned_by_arm.items()
        ),
        (
            1
            - F.try_divide(F.avg(churned_by_arm[OFFER]), F.avg(churned_by_arm[CONTROL]))
        ).alias("measured_uplift"),
        F.lit(campaign.uplift).alias("assumed_uplift"),
        F.lit(
            dependence.chi_square_test(contingency_df, ("arm", "churned"))
            .first()
            .p_value
        ).alias("p_value"),
    )
    return outcomes_df, workspace.report("offer_uplift").write(summary_df)
