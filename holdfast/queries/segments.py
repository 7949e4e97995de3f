"""Queries that analyse the relationship between lifetime value and churn risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import allocation, dependence, segments
from holdfast.queries import inputs
from holdfast.settings import DEFAULTS
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace

BANDS = DEFAULTS.campaign.bands


def value_risk_terciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a low, medium or high tercile for value and for risk."""
    return segments.with_bands(inputs.load_scored_customers(spark, data_dir), BANDS)


def approx_tercile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the tercile cut points without a global sort."""
    return segments.approximate_cut_points(
        allocation.filter_scored_customers(
            inputs.load_matched_customers(spark, data_dir)
        ),
        len(BANDS),
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each segment's size, mean value, mean risk and recommended action."""
    playbook = read_table(spark, data_dir, "retention_playbook")
    summary = segments.segment_summary(value_risk_terciles(spark, data_dir), playbook)
    return (
        Workspace(spark)
        .report("segment_summary")
        .write(summary, *segments.segment_order(BANDS))
    )


def segment_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's observed count and its expected count if value and risk were independent."""
    return dependence.build_band_contingency_table(
        value_risk_terciles(spark, data_dir), BANDS
    )


def segment_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence on the segment contingency table."""
    return dependence.chi_square_test(segment_contingency(spark, data_dir))


def value_risk_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation between value and risk."""
    return dependence.value_risk_correlation(
        inputs.load_scored_customers(spark, data_dir)
    )


def habit_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlations of value and risk with recency ratio and purchase rate."""
    return dependence.habit_correlations(
        inputs.load_scored_customers(
            spark, data_dir, *dependence.PURCHASE_BEHAVIOUR_COLUMNS
        )
    )


def value_risk_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per bin for a hexbin plot of risk against log value."""
    return segments.compute_hexbin_density(
        inputs.load_scored_customers(spark, data_dir)
    )
