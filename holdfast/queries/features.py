"""Queries that build the churn model's features, by feature group and as a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import cleaning, features
from holdfast.operators.rfm import RFM_COLUMNS
from holdfast.queries import inputs
from holdfast.runtime import materialize
from holdfast.settings import DEFAULTS

CUTOFF = DEFAULTS.windows.cutoff


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline through the features stage, using the stored model's `p_alive`, and return the stored table."""
    return inputs.create_run(
        spark, data_dir, purchase_model=inputs.STORED_MODEL.purchases
    ).features()


def leakage_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the three feature inputs to the cut-off, check for leakage and report excluded future and undated rows."""
    relevant_lines = inputs.order_lines(spark, data_dir).where(
        cleaning.is_sale(DEFAULTS.cleaning) | cleaning.is_cancellation()
    )
    # Only dates are checked, so all three inputs can share one narrow projection of the deduplicated lines.
    line_dates = materialize(
        cleaning.distinct_lines(relevant_lines).select(
            *cleaning.INVOICE_KEY, "invoice_date"
        )
    )
    sales = line_dates.where(~cleaning.is_cancellation())
    activity = features.ActivityTables(
        sales,
        line_dates.where(cleaning.is_cancellation()),
        cleaning.aggregate_invoices(sales),
    )
    activity.as_of(CUTOFF)
    return activity.leakage_report(CUTOFF)


def rfm_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM summaries with recency ratio, days since last purchase, purchase rate and a one-time buyer flag."""
    return features.with_ratios(inputs.load_histories(spark, data_dir)).select(
        "customer_id", *RFM_COLUMNS, *features.RATIOS
    )


def interpurchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of the gaps between each customer's purchase days; -1 if undefined."""
    return _compute_timing_features(_read_lines_to_cutoff(spark, data_dir)).select(
        "customer_id", *features.GAPS
    )


def basket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's order value statistics and mean items and distinct products per order."""
    return features.compute_basket_features(
        _read_transactions_to_cutoff(spark, data_dir)
    ).select("customer_id", *features.BASKET)


def breadth_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's distinct products and active months."""
    lines = _read_lines_to_cutoff(spark, data_dir)
    return (
        features.compute_product_features(lines)
        .join(_compute_timing_features(lines), "customer_id")
        .select("customer_id", *features.BREADTH)
    )


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Herfindahl index of each customer's revenue across products; 1 means a single product."""
    return features.compute_product_features(
        _read_lines_to_cutoff(spark, data_dir)
    ).select("customer_id", "herfindahl_index")


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's recent revenue with their historical average."""
    timing = _compute_timing_features(_read_lines_to_cutoff(spark, data_dir))
    return timing.select(
        "customer_id",
        "tenure_days",
        "total_revenue",
        "recent_revenue",
        "revenue_trend_90d",
    )


def returns_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and value of each customer's cancelled orders."""
    cancellations = features.up_to(
        cleaning.get_cancellation_lines(inputs.order_lines(spark, data_dir)), CUTOFF
    )
    baskets = features.compute_basket_features(
        _read_transactions_to_cutoff(spark, data_dir)
    )
    return features.with_returns(baskets, cancellations).select(
        "customer_id", *features.RETURNS
    )


def country_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each customer's primary country, with one flag per top market and one for all others."""
    n_markets = DEFAULTS.features.n_markets
    transactions = materialize(
        _read_transactions_to_cutoff(spark, data_dir).select("customer_id", "country")
    )
    return features.compute_country_features(
        transactions, features.get_top_markets(transactions, n_markets), n_markets
    )


def _read_lines_to_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.up_to(inputs.clean_order_lines(spark, data_dir), CUTOFF)


def _read_transactions_to_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.up_to(inputs.transactions(spark, data_dir), CUTOFF)


def _compute_timing_features(lines: DataFrame) -> DataFrame:
    return features.compute_timing_features(lines, CUTOFF, DEFAULTS.features.trend_days)
