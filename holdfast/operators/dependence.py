"""Measure the statistical dependence between lifetime value and churn risk.

Both are computed from the same purchase history. If they have a strong negative correlation, few customers
are both high-value and high-risk, and the allocation effectively ranks on a single signal.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import is_finite, sum_or_zero
from holdfast.functions.special import chi_square_p_value, correlation_p_value
from holdfast.operators.grouping import group_by_with_empty_groups
from holdfast.operators.ordering import compute_centred_ranks
from holdfast.operators.segments import SEGMENT_COLUMNS
from holdfast.runtime import create_literal_df

PURCHASE_BEHAVIOUR_COLUMNS = ("recency_ratio", "purchase_rate")

# Smaller p-values are dominated by floating-point error and are reported as 0.
_MIN_P_VALUE = 1e-12


def compute_spearman(
    customers: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the exact Spearman correlation and two-sided p-value for each (`target`, `primitive`) column pair.

    Only customers with finite values in all listed columns are included, and each column is ranked once.
    Both results are null if there are fewer than three customers or a column is constant.
    """
    columns = sorted({name for pair in pairs for name in pair})
    ranks = compute_centred_ranks(
        customers.where(is_finite(*columns)), "customer_id", columns
    )

    def sum_products(left_col: str, right_col: str) -> Column:
        return F.sum(F.col(left_col) * F.col(right_col))

    n, *correlations = ranks.agg(
        F.count("*"),
        *(
            F.try_divide(
                sum_products(x, y), F.sqrt(sum_products(x, x) * sum_products(y, y))
            )
            for x, y in pairs
        ),
    ).first()
    rows = []
    for pair, r in zip(pairs, correlations, strict=True):
        if r is None or n < 3:
            rows.append((*pair, n, None, None))
        else:
            rows.append(
                (
                    *pair,
                    n,
                    max(-1.0, min(1.0, r)),
                    _zero_small_p_value(correlation_p_value(r, n)),
                )
            )
    schema = "target string, primitive string, n_customers bigint, spearman_r double, spearman_p double"
    return create_literal_df(customers.sparkSession, rows, schema)


def value_risk_correlation(customers: DataFrame) -> DataFrame:
    """Return the Spearman correlation between lifetime value and churn risk as a single row."""
    return compute_spearman(customers, [("clv_12m", "p_churn")]).select(
        "n_customers", "spearman_r", "spearman_p", _format_p_value("spearman_p")
    )


def habit_correlations(customers: DataFrame) -> DataFrame:
    """Compute rank correlations of value and risk with the `PURCHASE_BEHAVIOUR_COLUMNS` that could explain both."""
    return compute_spearman(
        customers, list(product(("clv_12m", "p_churn"), PURCHASE_BEHAVIOUR_COLUMNS))
    )


def build_band_contingency_table(
    banded_df: DataFrame, bands: Sequence[str]
) -> DataFrame:
    """Return `observed` and `expected` (under independence) customer counts for each pair of non-empty bands."""
    return build_contingency_table(banded_df, clv_tercile=bands, risk_tercile=bands)


def build_contingency_table(df: DataFrame, **categories: Sequence) -> DataFrame:
    """Build a contingency table for any two low-cardinality columns, given the possible values of each."""
    observations = df.select(*categories, F.lit(1).alias("member"))
    cells = (
        group_by_with_empty_groups(observations, **categories)
        .agg(F.count("member").alias("observed"))
        .coalesce(1)
    )
    row_total, column_total = (
        F.sum("observed").over(Window.partitionBy(name)).cast("double")
        for name in categories
    )
    expected = F.try_divide(
        row_total * column_total, F.sum("observed").over(Window.partitionBy())
    )
    return cells.withColumn("expected", expected).where("expected > 0")


def chi_square_test(
    cells: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Run Pearson's chi-square test of independence on the output of `build_contingency_table`.

    Returns a single row. Yates' correction is applied to 2x2 tables.
    """
    abs_residual = F.abs(F.col("observed") - F.col("expected"))
    n, n_rows, n_columns, pearson_chi2, yates_chi2 = cells.agg(
        sum_or_zero("observed"),
        *(F.size(F.collect_set(name)) for name in columns),
        sum_or_zero(abs_residual**2 / F.col("expected")),
        sum_or_zero(
            F.greatest(abs_residual - 0.5, F.lit(0.0)) ** 2 / F.col("expected")
        ),
    ).first()
    dof = max(n_rows - 1, 0) * max(n_columns - 1, 0)
    statistic = {0: 0.0, 1: yates_chi2}.get(dof, pearson_chi2)
    row = (n, statistic, dof, _zero_small_p_value(chi_square_p_value(statistic, dof)))
    result = create_literal_df(
        cells.sparkSession,
        [row],
        "n_customers bigint, chi2 double, dof int, p_value double",
    )
    return result.select("*", _format_p_value("p_value"))


def _zero_small_p_value(p_value: float) -> float:
    return float(p_value) if p_value >= _MIN_P_VALUE else 0.0


def _format_p_value(column_name: str) -> Column:
    """Format a p-value for display. Large samples make every test significant, so tiny values are shown as a bound."""
    formatted = F.concat(F.lit("= "), F.format_number(column_name, 3))
    return (
        F.when(F.col(column_name) < 0.001, "< 0.001")
        .otherwise(formatted)
        .alias("p_text")
    )
