"""Compute point-in-time churn features for each customer, using no data from after the cut-off.

Features of the same grain share one aggregation. Lines are pre-aggregated per customer by day or product.
Both have bounded cardinality, so no single task receives all of a large customer's lines.
Inputs with a `CUTOFF` column are aggregated per customer and cut-off.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.errors import ValidationError
from holdfast.functions.columns import (
    constant,
    finite_or_null,
    midnight,
    safe_divide,
    sum_or_zero,
)
from holdfast.operators.rfm import RFM_COLUMNS
from holdfast.runtime import dealt_by, repartition_by_key_range
from holdfast.settings import FeatureSettings

RATIOS = (
    "recency_ratio",
    "days_since_last_purchase",
    "purchase_rate",
    "is_one_time_buyer",
)
GAPS = ("avg_interpurchase_days", "std_interpurchase_days")
BASKET = (
    "mean_order_value",
    "std_order_value",
    "max_order_value",
    "mean_items_per_order",
    "mean_distinct_products_per_order",
)
BREADTH = ("n_distinct_stock_codes", "n_distinct_months_active")
RETURNS = ("n_cancelled_orders", "cancelled_value", "cancelled_value_share")
BEHAVIOUR = (
    *RFM_COLUMNS,
    *RATIOS,
    *GAPS,
    *BASKET,
    *BREADTH,
    "herfindahl_index",
    "revenue_trend_90d",
    *RETURNS,
)
INVOICES_BY_COUNTRY = "invoices_by_country"
CUTOFF = "cutoff_date"

# Sentinel for interpurchase statistics with too few purchases to be defined; 0 would imply continuous buying.
UNDEFINED_GAP = -1.0
OTHER_MARKET = "Other"

# Each task holds small aggregation buffers per cut-off. Above this many cut-offs, tasks get fewer rows to compensate.
_CUTOFFS_PER_SHARE = 8


@dataclass(frozen=True)
class ActivityTables:
    """The three timestamped tables that features are computed from."""

    clean_lines: DataFrame
    cancellations: DataFrame
    transactions: DataFrame

    def as_of(self, cutoff: date) -> ActivityTables:
        """Return the tables without undated rows or rows after `cutoff`, validated by `require_no_leakage`."""
        snapshot = ActivityTables(
            **{name: up_to(table, cutoff) for name, table in vars(self).items()}
        )
        snapshot.require_no_leakage(cutoff)
        return snapshot

    def require_no_leakage(self, cutoff: date | Column) -> None:
        """Raise `ValidationError` if any table has rows after the cut-off, which would cause label leakage."""
        is_after_cutoff = F.col("invoice_date") > midnight(cutoff)
        after_cutoff_df = ActivityTables(
            *(table.where(is_after_cutoff) for table in vars(self).values())
        )._times()
        violations = (
            after_cutoff_df.groupBy("table_name")
            .agg(F.count("*"), F.max("invoice_date"))
            .collect()
        )
        if violations:
            details = "; ".join(
                f"{count} in {name}, the latest at {latest}"
                for name, count, latest in sorted(violations)
            )
            cutoff_label = "their cut-off" if isinstance(cutoff, Column) else cutoff
            raise ValidationError(
                f"feature inputs have rows dated after {cutoff_label}: {details}"
            )

    def leakage_report(self, cutoff: date) -> DataFrame:
        """Report per table how many rows `as_of` keeps and how many it excludes to prevent leakage."""
        invoice_date = F.col("invoice_date")
        is_within_cutoff = invoice_date <= midnight(cutoff)
        reports = (
            table.agg(
                F.lit(name).alias("table_name"),
                F.count_if(is_within_cutoff).alias("n_kept"),
                F.count_if(~is_within_cutoff).alias("n_after_cutoff"),
                F.count_if(invoice_date.isNull()).alias("n_undated"),
                F.max(invoice_date).alias("latest_time"),
                F.max(F.when(is_within_cutoff, invoice_date)).alias("latest_kept_time"),
            )
            for name, table in vars(self).items()
        )
        return reduce(DataFrame.unionByName, reports)

    def _times(self) -> DataFrame:
        timestamp_dfs = (
            table.select(F.lit(name).alias("table_name"), "invoice_date")
            for name, table in vars(self).items()
        )
        return reduce(DataFrame.unionByName, timestamp_dfs)


def up_to(rows: DataFrame, cutoff: date | Column) -> DataFrame:
    """Keep rows dated at or before 00:00 on `cutoff`."""
    return rows.where(F.col("invoice_date") <= midnight(cutoff))


def with_ratios(rfm_df: DataFrame) -> DataFrame:
    """Add the `RATIOS` features, which depend only on the customer's RFM summary."""
    return rfm_df.withColumns(
        {
            "recency_ratio": safe_divide("recency", "t"),
            "days_since_last_purchase": F.expr("t - recency"),
            "purchase_rate": safe_divide("frequency", "t"),
            "is_one_time_buyer": F.expr("int(frequency = 0)"),
        }
    )


def compute_timing_features(
    lines: DataFrame, cutoff: date | Column, trend_days: int
) -> DataFrame:
    """Compute each customer's interpurchase statistics (`GAPS`), active months and revenue trend.

    `revenue_trend_90d` is the revenue in the last `trend_days` divided by the customer's average revenue for a
    period of that length. It defaults to a neutral 1 for customers whose tenure is at most `trend_days`.
    """
    keys = _keys(lines)
    is_recent = F.col("invoice_date") > midnight(cutoff - timedelta(days=trend_days))
    daily_totals = lines.groupBy(*keys, F.expr("date(invoice_date) AS day")).agg(
        F.min("invoice_date").alias("first_time"),
        F.sum("line_revenue").alias("revenue"),
        F.sum(F.when(is_recent, F.col("line_revenue"))).alias("recent_revenue"),
    )
    elapsed_days = F.extract(F.lit("DAY"), midnight(cutoff) - F.min("first_time"))
    customers = (
        daily_totals.withColumn(
            "previous", F.lag("day").over(Window.partitionBy(*keys).orderBy("day"))
        )
        .groupBy(*keys)
        .agg(
            F.expr(
                f"coalesce(avg(datediff(day, previous)), {UNDEFINED_GAP}) AS avg_interpurchase_days"
            ),
            F.expr(
                f"coalesce(stddev_samp(datediff(day, previous)), {UNDEFINED_GAP}) AS std_interpurchase_days"
            ),
            F.expr(
                "count_if(previous IS NULL OR previous < trunc(day, 'month')) AS n_distinct_months_active"
            ),
            F.greatest(elapsed_days, F.lit(1)).cast("long").alias("tenure_days"),
            F.sum("revenue").alias("total_revenue"),
            sum_or_zero("recent_revenue").alias("recent_revenue"),
        )
    )
    baseline_revenue = F.expr("total_revenue / tenure_days") * trend_days
    trend = F.when(
        F.col("tenure_days") > trend_days,
        F.try_divide("recent_revenue", baseline_revenue),
    )
    return customers.withColumn("revenue_trend_90d", F.coalesce(trend, F.lit(1.0)))


def compute_product_features(lines: DataFrame) -> DataFrame:
    """Compute each customer's distinct product count and Herfindahl index (sum of squared revenue shares)."""
    products = lines.groupBy(*_keys(lines), "stock_code").agg(
        F.sum("line_revenue").alias("revenue")
    )
    revenue = F.when(F.col("stock_code").isNotNull(), F.col("revenue"))
    return products.groupBy(*_keys(lines)).agg(
        F.count("stock_code").alias("n_distinct_stock_codes"),
        safe_divide(F.sum(revenue * revenue), F.sum(revenue) * F.sum(revenue)).alias(
            "herfindahl_index"
        ),
    )


def compute_basket_features(transactions: DataFrame) -> DataFrame:
    """Compute each customer's order size and value features (`BASKET`) and `gross_revenue`."""
    return transactions.groupBy(*_keys(transactions)).agg(
        F.avg("revenue").alias("mean_order_value"),
        F.coalesce(F.stddev_samp("revenue"), F.lit(0.0)).alias("std_order_value"),
        F.max("revenue").alias("max_order_value"),
        F.avg("quantity").alias("mean_items_per_order"),
        F.avg("n_distinct_products").alias("mean_distinct_products_per_order"),
        F.sum("revenue").alias("gross_revenue"),
    )


def with_returns(basket_features: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Add `RETURNS` to the output of `compute_basket_features`. Refunds include fees, so their share can exceed 1."""
    refunds = (
        cancellations.where("customer_id IS NOT NULL")
        .groupBy(*_keys(basket_features))
        .agg(
            F.count_distinct("invoice").alias("n_cancelled_orders"),
            F.sum(F.col("quantity") * -finite_or_null("price")).alias(
                "cancelled_value"
            ),
        )
    )
    return (
        basket_features.join(refunds, _keys(basket_features), "left")
        .fillna(0, ["n_cancelled_orders", "cancelled_value"])
        .withColumn(
            "cancelled_value_share", safe_divide("cancelled_value", "gross_revenue")
        )
    )


def get_top_markets(transactions: DataFrame, n_markets: int) -> list[str]:
    """Return the top `n_markets` countries by descending transaction count, breaking ties by name."""
    return get_top_markets_from_counts(
        transactions.where("country IS NOT NULL").groupBy("country").count(), n_markets
    )


def get_top_markets_from_counts(counts: DataFrame, n_markets: int) -> list[str]:
    """Rank countries as `get_top_markets` does, from a precomputed transaction `count` per `country`."""
    return [
        row.country
        for row in counts.orderBy(F.desc("count"), "country").take(n_markets)
    ]


def get_country_flag_names(n_markets: int) -> list[str]:
    """Return the country flag column names. Naming by rank keeps the feature schema independent of the data."""
    return [*(f"country_{rank}" for rank in range(1, n_markets + 1)), "country_other"]


def encode_country_flags(
    country: Column, markets: Sequence[str], n_markets: int
) -> dict[str, Column]:
    """One-hot encode `country` into the `get_country_flag_names` columns. Null maps to `country_other`."""
    rank = F.coalesce(
        F.array_position(constant(markets, "array<string>"), country), F.lit(0)
    )
    flag_ranks = zip(
        get_country_flag_names(n_markets), [*range(1, n_markets + 1), 0], strict=True
    )
    return {name: (rank == flag_rank).cast("int") for name, flag_rank in flag_ranks}


def get_feature_names(n_markets: int) -> tuple[str, ...]:
    """Return the churn model's feature names, in the column order of `join_features`."""
    return (*BEHAVIOUR, *get_country_flag_names(n_markets), "p_alive", "is_new_cohort")


def compute_country_features(
    transactions: DataFrame, markets: Sequence[str], n_markets: int
) -> DataFrame:
    """Compute each customer's most frequent country, its group among `markets`, and its one-hot flags."""
    counts = transactions.groupBy("customer_id", "country").count()
    country_sort_key = F.when(
        F.col("country").isNotNull(), F.struct(-F.col("count"), "country")
    )
    primary_countries = counts.groupBy("customer_id").agg(
        F.min(country_sort_key)["country"].alias("primary_country")
    )

    flags = encode_country_flags(F.col("primary_country"), markets, n_markets)
    country_group = F.when(
        flags["country_other"] == 0, F.col("primary_country")
    ).otherwise(OTHER_MARKET)
    return primary_countries.withColumns({"country_group": country_group, **flags})


def join_features(
    customers: DataFrame,
    snapshot: ActivityTables,
    cutoff: date,
    markets: Sequence[str],
    settings: FeatureSettings,
) -> DataFrame:
    """Join all churn features to `customers`, which must have the RFM summary, `p_alive` and, for training, `churned`.

    `snapshot` is the activity as of the cut-off. Customers missing from it get nulls; see `fill_missing`.
    """
    country_features = compute_country_features(
        snapshot.transactions, markets, settings.n_markets
    )
    joined_df = _with_behaviour_features(customers, snapshot, cutoff, settings).join(
        country_features, "customer_id", "left"
    )
    label_columns = ["churned"] if "churned" in customers.columns else []
    flag_columns = get_country_flag_names(settings.n_markets)
    return joined_df.select(
        "customer_id",
        *BEHAVIOUR,
        *flag_columns,
        "p_alive",
        *label_columns,
        "is_new_cohort",
    )


def build_customer_profiles(
    customers: DataFrame,
    snapshot: ActivityTables,
    cutoff: date,
    settings: FeatureSettings,
) -> DataFrame:
    """Add the model-independent churn features to `customers`: zero-filled `BEHAVIOUR` and `INVOICES_BY_COUNTRY`.

    The pipeline stages in `holdfast.ml` add the country flags and `p_alive`.
    """
    return build_rolling_profiles(
        customers.withColumn(CUTOFF, F.lit(cutoff)), snapshot, [cutoff], settings
    ).drop(CUTOFF)


def build_rolling_profiles(
    customers: DataFrame,
    activity: ActivityTables,
    cutoffs: Sequence[date],
    settings: FeatureSettings,
) -> DataFrame:
    """Compute the `build_customer_profiles` features as of each customer row's `CUTOFF`, which must be in `cutoffs`.

    All cut-offs share one set of shuffles: rows are repartitioned first, then exploded for each cut-off that
    includes them. The `activity` tables are scanned several times, so they should be materialised.
    """
    size_factor = math.ceil(len(cutoffs) / _CUTOFFS_PER_SHARE)
    cutoff = F.col(CUTOFF)
    cutoff_dates = constant(sorted(set(map(str, cutoffs))), "array<date>")

    def explode_by_cutoff(rows: DataFrame) -> DataFrame:
        return up_to(rows.withColumn(CUTOFF, F.explode(cutoff_dates)), cutoff)

    def repartition_and_explode(key: str, rows: DataFrame) -> DataFrame:
        return explode_by_cutoff(
            repartition_by_key_range(
                rows, size_factor * rows.count(), "customer_id", key
            )
        )

    snapshot = ActivityTables(
        *(
            up_to(table, max(cutoffs, default=date.min))
            for table in vars(activity).values()
        )
    )
    ActivityTables(*map(explode_by_cutoff, vars(snapshot).values())).require_no_leakage(
        cutoff
    )
    daily_totals = dealt_by(
        _aggregate_daily_lines(snapshot.clean_lines),
        size_factor * snapshot.clean_lines.count(),
        "customer_id",
    )
    transactions = repartition_and_explode("invoice_date", snapshot.transactions)
    feature_dfs = (
        compute_timing_features(
            explode_by_cutoff(daily_totals), cutoff, settings.trend_days
        ),
        compute_product_features(
            repartition_and_explode("stock_code", snapshot.clean_lines)
        ),
        with_returns(
            compute_basket_features(transactions),
            repartition_and_explode("invoice", snapshot.cancellations),
        ),
        _count_invoices_by_country(transactions),
    )
    joined_df = reduce(
        lambda left, right: left.join(right, _keys(right), "left"),
        feature_dfs,
        with_ratios(customers),
    )
    return fill_missing(
        joined_df.select(
            *dict.fromkeys([*customers.columns, *BEHAVIOUR, INVOICES_BY_COUNTRY])
        )
    )


def count_missing(features: DataFrame) -> int:
    """Count the null and NaN values that `fill_missing` would replace."""
    numeric_columns = (
        f"`{name}`"
        for name, data_type in features.dtypes
        if data_type in ("int", "bigint", "double")
    )
    missing_per_row = F.expr(
        " + ".join(f"int({name} IS NULL OR isnan({name}))" for name in numeric_columns)
    )
    return features.agg(sum_or_zero(missing_per_row)).first()[0]


def fill_missing(features: DataFrame) -> DataFrame:
    """Fill missing numeric values with 0, since the estimators accept neither null nor NaN."""
    return features.fillna(0)


def _keys(rows: DataFrame) -> list[str]:
    return [CUTOFF, "customer_id"] if CUTOFF in rows.columns else ["customer_id"]


def _aggregate_daily_lines(lines: DataFrame) -> DataFrame:
    """Aggregate lines per customer and day, keeping the earliest timestamp.

    Lines at exactly midnight form a separate row, because a cut-off includes 00:00 but not the rest of that day.
    """
    daily_groups = lines.groupBy(
        "customer_id",
        F.expr("date(invoice_date)"),
        F.expr("invoice_date > date(invoice_date)"),
    )
    totals = daily_groups.agg(
        F.min("invoice_date").alias("first_time"),
        F.sum("line_revenue").alias("line_revenue"),
    )
    return totals.selectExpr(
        "customer_id", "first_time AS invoice_date", "line_revenue"
    )


def _count_invoices_by_country(transactions: DataFrame) -> DataFrame:
    counts = (
        transactions.where("country IS NOT NULL")
        .groupBy(*_keys(transactions), "country")
        .count()
    )
    counts_by_country = F.map_from_entries(
        F.collect_list(F.struct("country", "count"))
    ).alias(INVOICES_BY_COUNTRY)
    return counts.groupBy(*_keys(transactions)).agg(counts_by_country)


def _with_behaviour_features(
    customers: DataFrame,
    snapshot: ActivityTables,
    cutoff: date,
    settings: FeatureSettings,
) -> DataFrame:
    feature_dfs = (
        compute_timing_features(snapshot.clean_lines, cutoff, settings.trend_days),
        compute_product_features(snapshot.clean_lines),
        with_returns(
            compute_basket_features(snapshot.transactions), snapshot.cancellations
        ),
    )
    return reduce(
        lambda left, right: left.join(right, "customer_id", "left"),
        feature_dfs,
        with_ratios(customers),
    )
