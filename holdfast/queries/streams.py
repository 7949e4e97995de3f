"""Queries that run a streaming job over all files of a source table and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.incremental import CustomerActivityTable, DailyTotalsTable
from holdfast.plans.ingest import file_ledger
from holdfast.queries.inputs import STORED_MODEL
from holdfast.settings import DEFAULTS
from holdfast.sources.tables import read_table, stream_table
from holdfast.sources.workspace import Workspace
from holdfast.streaming import jobs


def stream_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit table of loaded and quarantined row counts per extract file."""
    workspace = Workspace(spark)
    jobs.run_available_now(
        jobs.load_extracts(stream_table(spark, data_dir, "extract_files"), workspace)
    )
    return file_ledger(workspace).read().drop("missing_columns")


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean order lines, deduplicated across the whole stream; write cancellations to a separate table."""
    workspace = Workspace(spark)
    lines = stream_table(spark, data_dir, "order_lines")
    jobs.run_available_now(jobs.route_lines(lines, workspace, DEFAULTS.cleaning))
    clean_table, _ = jobs.get_routed_ledgers(workspace)
    return clean_table.read()


def stream_daily_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and line, customer and invoice counts, including late-arriving lines."""
    workspace = Workspace(spark)
    totals = DailyTotalsTable(workspace, DEFAULTS.cleaning)
    jobs.run_available_now(
        jobs.track_daily_totals(
            stream_table(spark, data_dir, "order_lines"), workspace, totals
        )
    )
    return totals.table.read()


def stream_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM summary and probability of being active at the end of the holdout period."""
    workspace = Workspace(spark)
    customers = CustomerActivityTable(
        workspace, DEFAULTS, STORED_MODEL.purchases, DEFAULTS.windows.holdout_end
    )
    jobs.run_available_now(
        jobs.track_customers(
            stream_table(spark, data_dir, "order_lines"), workspace, customers
        )
    )
    return customers.read()


def stream_budget_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers allocated budget after joining all streamed churn scores to the stored customer values."""
    workspace = Workspace(spark)
    risks = stream_table(spark, data_dir, "risk_scores")
    values = read_table(spark, data_dir, "customer_values")
    jobs.run_available_now(
        jobs.track_shortlist(risks, values, workspace, DEFAULTS.campaign)
    )
    return workspace.table("shortlist").read()
