"""Streaming jobs that write to workspace tables. Each job returns a writer for the caller to trigger and start.

Duplicates can arrive months after the original and late data must not be dropped, so there is no
watermark and Spark's state store would grow without bound. State is kept in the stored tables instead,
where it is partition-pruned by month and survives executor loss. Batch replays after a restart are
idempotent, and the final tables do not depend on arrival order or micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from holdfast.operators import allocation, cleaning
from holdfast.plans.incremental import (
    CustomerActivityTable,
    DailyTotalsTable,
    OrderLineTable,
)
from holdfast.plans.ingest import ingest_extracts
from holdfast.runtime import run_concurrently
from holdfast.settings import CampaignConfig, CleaningSettings
from holdfast.sources.schemas import ORDER_LINE_SCHEMA
from holdfast.sources.workspace import Workspace


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the stream last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def load_extracts(files_df: DataFrame, workspace: Workspace) -> DataStreamWriter:
    """Load each incoming extract file exactly once into the tables written by `ingest_extracts`."""
    return _create_stream_writer(
        files_df,
        workspace,
        "file_ledger",
        lambda batch_df, _: ingest_extracts(batch_df, workspace),
    )


def route_lines(
    lines_df: DataFrame, workspace: Workspace, rules: CleaningSettings
) -> DataStreamWriter:
    """Deduplicate order lines and route them to the `streamed_clean_lines` and `streamed_cancellations` tables."""
    sales_table, cancellations_table = get_routed_ledgers(workspace)

    def route_batch(batch_df: DataFrame, _batch_id: int) -> None:
        run_concurrently(
            workspace.spark,
            lambda: sales_table.add_sales(batch_df, rules),
            lambda: cancellations_table.add(batch_df.where(cleaning.is_cancellation())),
        )

    return _create_stream_writer(
        lines_df.select(*ORDER_LINE_SCHEMA), workspace, "routed_lines", route_batch
    )


def get_routed_ledgers(workspace: Workspace) -> tuple[OrderLineTable, OrderLineTable]:
    """Return the clean-line and cancellation tables written by `route_lines`."""
    return OrderLineTable(workspace, "streamed_clean_lines"), OrderLineTable(
        workspace, "streamed_cancellations"
    )


def track_daily_totals(
    lines_df: DataFrame, workspace: Workspace, totals_table: DailyTotalsTable
) -> DataStreamWriter:
    """Update the daily totals for the dates in each micro-batch."""
    return _create_stream_writer(
        lines_df.select(*ORDER_LINE_SCHEMA),
        workspace,
        "daily_totals",
        lambda batch_df, _: totals_table.merge(batch_df),
    )


def track_customers(
    lines_df: DataFrame, workspace: Workspace, activity_table: CustomerActivityTable
) -> DataStreamWriter:
    """Update the activity summaries for the customers in each micro-batch."""
    return _create_stream_writer(
        lines_df.select(*ORDER_LINE_SCHEMA),
        workspace,
        "customer_activity",
        lambda batch_df, _: activity_table.merge(batch_df),
    )


def track_shortlist(
    risk_scores_df: DataFrame,
    clv_df: DataFrame,
    workspace: Workspace,
    campaign: CampaignConfig,
) -> DataStreamWriter:
    """Maintain the `shortlist` table of customers selected within the campaign budget as churn scores arrive.

    Each customer is scored once per campaign, so evicted customers cannot re-enter and the shortlist is the only
    state needed.
    """
    shortlist_table = workspace.table("shortlist")

    def update_shortlist(batch_df: DataFrame, batch_id: int) -> None:
        if shortlist_table.has_batch(batch_id):
            return
        candidates_df = allocation.join_value_and_risk(
            clv_df.select("customer_id", "clv_12m"), batch_df
        )
        if shortlist_table.version():
            candidates_df = candidates_df.unionByName(
                shortlist_table.read().select(*candidates_df.columns)
            )
        shortlist_table.replace(
            allocation.build_shortlist(candidates_df, campaign), batch_no=batch_id
        )

    return _create_stream_writer(
        risk_scores_df.select("customer_id", "p_churn"),
        workspace,
        "shortlist",
        update_shortlist,
    )


def _create_stream_writer(
    stream_df: DataFrame,
    workspace: Workspace,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", workspace.stream_checkpoint(checkpoint_name)
    ).foreachBatch(process_batch)
