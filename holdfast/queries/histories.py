"""Queries that summarise purchase histories and analyse the churn label."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import rfm
from holdfast.plans.incremental import CustomerSummaryTable, split_into_batches
from holdfast.queries import inputs
from holdfast.runtime import materialize
from holdfast.settings import DEFAULTS
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace

WINDOWS = DEFAULTS.windows
BACKFILL_MONTHS = 12
SHORTER_HOLDOUTS = (30, 60, 90, 120, 150)


def rfm_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load and RFM stages and return the stored summaries with their churn labels."""
    return inputs.create_run(spark, data_dir).rfm()


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's frequency, recency, age, monetary value and new-cohort flag without writing output."""
    return inputs.load_histories(spark, data_dir).select(*rfm.SUMMARY_COLUMNS)


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label customers with no holdout purchases as churned, and flag those too new to label reliably."""
    return inputs.load_histories(spark, data_dir).select(
        "customer_id", "churned", "is_new_cohort"
    )


def calibration_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split transactions into calibration and holdout windows; fail if the holdout is empty."""
    columns = ("customer_id", "invoice", "invoice_date", "revenue")
    transactions = materialize(inputs.transactions(spark, data_dir).select(*columns))
    rfm.require_holdout(transactions, WINDOWS)
    return rfm.split_windows(transactions, WINDOWS)


def purchase_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions into purchase events for the value models, one per customer, window and day."""
    return rfm.aggregate_purchase_days(inputs.transactions(spark, data_dir), WINDOWS)


def holdout_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout purchase days for each customer in the calibration window."""
    return inputs.load_histories(spark, data_dir).select(
        "customer_id", "actual_holdout_purchases"
    )


def rfm_invariant_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether recency exceeds customer age in any precomputed RFM summary."""
    return rfm.summarise_age_violations(read_table(spark, data_dir, "rfm_histories"))


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeat buyers whose churn label is unreliable because their mean purchase interval exceeds the holdout."""
    return rfm.suspect_labels(inputs.load_histories(spark, data_dir), WINDOWS)


def churn_base_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate for all customers, one-time buyers and repeat buyers."""
    return rfm.churn_base_rates(inputs.load_histories(spark, data_dir))


def rolling_cutoff_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build RFM summaries and labels for backtests at the cut-off and the 12 preceding monthly cut-offs."""
    return rfm.build_rolling_histories(
        inputs.transactions(spark, data_dir),
        inputs.get_monthly_cutoffs(BACKFILL_MONTHS),
        WINDOWS,
    )


def label_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate under shorter holdouts and count the churned customers who purchase again later."""
    holdout_lengths = [*SHORTER_HOLDOUTS, WINDOWS.holdout_days]
    return rfm.compute_label_window_sensitivity(
        inputs.transactions(spark, data_dir), WINDOWS, holdout_lengths
    )


def rfm_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write summaries from lines loaded through the cut-off date, then merge the rest up to the holdout end.

    `previous_frequency` is the frequency in the initial snapshot, or null for customers missing from it.
    """
    initial_batch, incremental_batch = split_into_batches(
        read_table(spark, data_dir, "order_lines"), [WINDOWS.cutoff + timedelta(1)]
    )
    summary_table = CustomerSummaryTable(Workspace(spark), DEFAULTS)
    summary_table.transactions.merge(initial_batch, delivery_no=1)
    initial_snapshot = summary_table.roll_forward(WINDOWS.cutoff)
    previous_frequencies = initial_snapshot.select(
        "customer_id", F.col("frequency").alias("previous_frequency")
    )
    summary_table.transactions.merge(incremental_batch, delivery_no=2)
    return summary_table.roll_forward(WINDOWS.holdout_end).join(
        previous_frequencies, "customer_id", "left"
    )
