"""Input loaders and helpers shared by the query modules."""

from __future__ import annotations

from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from holdfast.models.value import ValueModel
from holdfast.operators import allocation, cleaning, rfm
from holdfast.plans.run import Inputs, RetentionRun
from holdfast.runtime import materialize
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources.tables import read_order_lines, read_table, table_path
from holdfast.sources.workspace import Workspace

# Parameters of the current value models, for queries that score without fitting.
STORED_MODEL = ValueModel.of(r=0.8, alpha=60.0, a=0.8, b=4.0, p=2.0, q=4.0, v=600.0)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the eight typed business columns from the union of all order line sheets, without deduplicating."""
    return read_order_lines(spark, [table_path(data_dir, "order_lines")])


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated merchandise sales to known customers, with revenue per line."""
    return cleaning.clean_lines(order_lines(spark, data_dir), DEFAULTS.cleaning)


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cleaned lines to one row per customer and invoice without writing output."""
    return cleaning.build_transactions(clean_order_lines(spark, data_dir))


def load_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's RFM summary at the cut-off and their holdout outcome from the order lines."""
    return rfm.build_customer_histories(transactions(spark, data_dir), DEFAULTS.windows)


def load_matched_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers present in both `customer_values` and `risk_scores`."""
    values, risks = (
        read_table(spark, data_dir, name) for name in ("customer_values", "risk_scores")
    )
    return allocation.join_value_and_risk(values, risks)


def load_scored_customers(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Return matched customers with a valid value and risk score, materialized because they are read several times."""
    scored = allocation.filter_scored_customers(load_matched_customers(spark, data_dir))
    return materialize(
        scored.select("customer_id", "clv_12m", "p_churn", *extra_columns)
    )


def get_monthly_cutoffs(lookback_months: int) -> list[date]:
    """Return the cut-off and the same day in each of the preceding `lookback_months` months."""
    return [
        (DEFAULTS.windows.cutoff - pd.DateOffset(months=offset)).date()
        for offset in range(lookback_months + 1)
    ]


def create_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    **extra_inputs: object,
) -> RetentionRun:
    """Create a run that reads the order lines in `data_dir` and writes to a new workspace."""
    return RetentionRun(
        Inputs((table_path(data_dir, "order_lines"),), **extra_inputs),
        Workspace(spark),
        settings,
    )
