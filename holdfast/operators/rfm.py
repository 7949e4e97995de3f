"""Recency, frequency and monetary value (RFM) summaries and churn labels derived from purchase histories.

Retail churn is not directly observed, so the label is a proxy: no purchase in the holdout window.
Transactions are pre-aggregated to purchase days before grouping by customer to avoid skew. The date range
bounds the rows per customer, so even a reseller with a third of all line items produces a small group.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.errors import ValidationError
from holdfast.functions.columns import constant, midnight, safe_divide
from holdfast.operators.grouping import group_by_with_empty_groups
from holdfast.settings import WindowSettings

CALIBRATION, HOLDOUT = "calibration", "holdout"
RFM_COLUMNS = ("frequency", "recency", "t", "monetary_value")
SUMMARY_COLUMNS = ("customer_id", *RFM_COLUMNS, "is_new_cohort")

_BUYER_TYPES = ("one_time", "repeat")


def split_windows(transactions_df: DataFrame, windows: WindowSettings) -> DataFrame:
    """Filter transactions to the calibration and holdout windows and tag each with its `window_name`.

    The comparison uses the full timestamp, so noon on the cut-off date falls in the holdout.
    """
    invoice_ts = F.col("invoice_date")
    window_name = F.when(invoice_ts <= midnight(windows.cutoff), CALIBRATION).otherwise(
        HOLDOUT
    )
    return transactions_df.where(
        invoice_ts <= midnight(windows.holdout_end)
    ).withColumn("window_name", window_name)


def require_holdout(transactions_df: DataFrame, windows: WindowSettings) -> None:
    """Raise `ValidationError` if the holdout is empty, since every customer would be labelled as churned."""
    if (
        split_windows(transactions_df, windows)
        .where(F.col("window_name") == HOLDOUT)
        .isEmpty()
    ):
        raise ValidationError(
            f"the holdout from {windows.cutoff} to {windows.holdout_end} holds no transaction"
        )


def aggregate_purchase_days(
    transactions_df: DataFrame, windows: WindowSettings
) -> DataFrame:
    """Aggregate to one purchase event per customer, window and day, even if an order spans several invoices."""
    return (
        split_windows(transactions_df, windows)
        .groupBy(
            "customer_id", "window_name", F.expr("date(invoice_date) AS purchase_day")
        )
        .agg(F.count("*").alias("n_invoices"), F.sum("revenue").alias("revenue"))
    )


def count_holdout_purchases(purchase_days_df: DataFrame) -> DataFrame:
    """Compute `actual_holdout_purchases` for customers with holdout rows in the `aggregate_purchase_days` output."""
    holdout_df = purchase_days_df.where(F.col("window_name") == HOLDOUT)
    return holdout_df.groupBy("customer_id").agg(
        F.count("*").alias("actual_holdout_purchases")
    )


def build_customer_histories(
    transactions_df: DataFrame, windows: WindowSettings
) -> DataFrame:
    """Return one row per customer who purchased by the cut-off, with the columns of `summarise_purchase_days`."""
    return summarise_purchase_days(
        aggregate_purchase_days(transactions_df, windows), windows
    )


def summarise_purchase_days(
    purchase_days_df: DataFrame, windows: WindowSettings
) -> DataFrame:
    """Summarise the output of `aggregate_purchase_days` per customer.

    `frequency` counts the purchase days after the first, and `monetary_value` is their mean revenue.
    `recency` and `t` are the customer's age in days at the last purchase and at the cut-off. Customers too
    new to have a purchase pattern are flagged `is_new_cohort`. `actual_holdout_purchases` and `churned` come
    from the holdout.
    """
    totals_df = (
        purchase_days_df.withColumn(
            "known_day",
            F.expr(f"CASE WHEN window_name = '{CALIBRATION}' THEN purchase_day END"),
        )
        .withColumn(
            "first_day", F.min("known_day").over(Window.partitionBy("customer_id"))
        )
        .groupBy("customer_id", "first_day")
        .agg(
            F.lit(windows.cutoff).alias("cutoff_date"),
            F.expr("max(known_day) AS last_day"),
            F.expr("count_if(known_day > first_day) AS frequency"),
            F.expr(
                "sum(revenue) FILTER (WHERE known_day > first_day) AS repeat_revenue"
            ),
            F.expr("count_if(known_day IS NULL) AS actual_holdout_purchases"),
            F.expr("count_if(known_day IS NULL) > 0 AS returned"),
        )
    )
    return _derive_rfm_summaries(totals_df, windows.new_cohort_days).drop("cutoff_date")


def build_rolling_histories(
    transactions_df: DataFrame, cutoffs: Sequence[date], windows: WindowSettings
) -> DataFrame:
    """Build RFM summaries and churn labels for each `cutoff_date`, using the holdout length from `windows`.

    Extra cut-offs add no shuffles: each customer's days are sorted once and aggregated per cut-off in their partition.
    A day with purchases both at and after midnight has two rows, and only the first can have `opens_day` set.
    """
    purchase_day = F.col("purchase_day")
    customer_window = Window.partitionBy("customer_id").orderBy(
        "purchase_day", "known_by"
    )
    totals_df = (
        transactions_df.where("invoice_date IS NOT NULL")
        .groupBy(
            "customer_id",
            F.expr("date(invoice_date) AS purchase_day"),
            _earliest_cutoff_date().alias("known_by"),
        )
        .agg(F.sum("revenue").alias("revenue"))
        .withColumns(
            {
                "first_day": F.first(purchase_day).over(customer_window),
                "opens_day": purchase_day > F.lag(purchase_day).over(customer_window),
            }
        )
        .withColumn(
            "cutoff_date",
            F.explode(constant(sorted(set(map(str, cutoffs))), "array<date>")),
        )
        .withColumn("known", F.expr("known_by <= cutoff_date"))
        .groupBy("cutoff_date", "customer_id", "first_day")
        .agg(
            F.expr("max(purchase_day) FILTER (WHERE known) AS last_day"),
            F.expr("count_if(known AND opens_day) AS frequency"),
            F.expr(
                "sum(revenue) FILTER (WHERE known AND purchase_day > first_day) AS repeat_revenue"
            ),
            F.expr(
                f"bool_or(NOT known AND known_by <= cutoff_date + {windows.holdout_days}) AS returned"
            ),
        )
    )
    return _derive_rfm_summaries(totals_df, windows.new_cohort_days).select(
        "cutoff_date", *SUMMARY_COLUMNS, "churned"
    )


def summarise_age_violations(histories_df: DataFrame, n_examples: int = 5) -> DataFrame:
    """Return a one-row report of customers whose `recency` exceeds their age `t`, with the lowest IDs as examples."""
    is_violation = F.col("t") < F.col("recency")
    examples_df = (
        histories_df.where(is_violation)
        .select("customer_id")
        .orderBy("customer_id")
        .limit(n_examples)
        .agg(
            F.array_join(
                F.sort_array(F.collect_list("customer_id")).cast("array<string>"), ","
            )
        )
    )
    counts_df = histories_df.agg(
        F.count("*").alias("n_customers"),
        F.count_if(is_violation).alias("n_violations"),
    )
    return counts_df.select(
        "*",
        examples_df.scalar().alias("example_ids"),
        (F.col("n_violations") == 0).alias("passed"),
    )


def require_consistent_ages(histories_df: DataFrame) -> None:
    """Raise `ValidationError` if any `recency` exceeds `t`, since the purchase model is undefined for such rows."""
    report = summarise_age_violations(histories_df).first()
    if not report.passed:
        raise ValidationError(
            f"t is below recency for {report.n_violations} customers, such as {report.example_ids}"
        )


def suspect_labels(histories_df: DataFrame, windows: WindowSettings) -> DataFrame:
    """Count repeat buyers whose churn label is unreliable because their mean purchase interval exceeds the holdout."""
    is_suspect = F.try_divide("recency", "frequency") > windows.holdout_days
    return (
        histories_df.where("frequency > 0")
        .agg(
            F.count("*").alias("n_repeat_buyers"),
            F.count_if(is_suspect).alias("n_suspect"),
        )
        .withColumn("suspect_share", safe_divide("n_suspect", "n_repeat_buyers"))
    )


def churn_base_rates(labelled_df: DataFrame) -> DataFrame:
    """Compute the size, new-cohort count and churn rate for all customers, one-time buyers and repeat buyers."""
    populations_df = labelled_df.selectExpr(
        "explode(array('all', if(frequency = 0, 'one_time', 'repeat'))) AS population",
        "churned",
        "is_new_cohort",
    )
    return group_by_with_empty_groups(
        populations_df, population=("all", *_BUYER_TYPES)
    ).agg(
        F.expr("count(churned) AS n_customers"),
        F.expr("count_if(churned = 1) AS n_churned"),
        F.expr("count_if(is_new_cohort) AS n_new_cohort"),
        F.expr("avg(churned) AS churn_rate"),
    )


def compute_label_window_sensitivity(
    transactions_df: DataFrame, windows: WindowSettings, holdout_lengths: Sequence[int]
) -> DataFrame:
    """Compute churn for each holdout length in days, and count the churners who return within the full holdout."""
    is_calibration = F.col("window_name") == CALIBRATION
    calibration_day = F.when(is_calibration, F.expr("date(invoice_date)"))
    customers_df = (
        split_windows(transactions_df, windows)
        .groupBy("customer_id")
        .agg(
            (F.max(calibration_day) > F.min(calibration_day)).alias("repeats"),
            F.datediff(
                F.min(F.when(~is_calibration, _earliest_cutoff_date())),
                F.lit(windows.cutoff),
            ).alias("days_to_return"),
        )
        .where("repeats IS NOT NULL")
        .withColumn("population", F.expr("if(repeats, 'repeat', 'one_time')"))
        .withColumn(
            "holdout_days",
            F.explode(constant(sorted(set(holdout_lengths)), "array<int>")),
        )
        .withColumn(
            "churned",
            F.expr("int(days_to_return IS NULL OR days_to_return > holdout_days)"),
        )
    )
    return group_by_with_empty_groups(
        customers_df, holdout_days=holdout_lengths, population=_BUYER_TYPES
    ).agg(
        F.expr("count(churned) AS n_customers"),
        F.expr("count_if(churned = 1) AS n_churned"),
        F.expr("avg(churned) AS churn_rate"),
        F.expr("count_if(days_to_return > holdout_days) AS n_returned_later"),
    )


def _earliest_cutoff_date() -> Column:
    """Return the earliest cut-off that includes a transaction: the date of the first midnight at or after it."""
    return F.expr("date(invoice_date - INTERVAL 1 MICROSECOND) + 1")


def _derive_rfm_summaries(totals_df: DataFrame, new_cohort_days: int) -> DataFrame:
    derived_cols = {
        "recency": F.expr("bigint(datediff(last_day, first_day))"),
        "t": F.expr("bigint(datediff(cutoff_date, first_day))"),
        "monetary_value": safe_divide("repeat_revenue", "frequency"),
        "is_new_cohort": F.expr(
            f"datediff(cutoff_date, first_day) <= {new_cohort_days:d}"
        ),
        "churned": F.expr("int(NOT returned)"),
    }
    return (
        totals_df.where("last_day IS NOT NULL")
        .withColumns(derived_cols)
        .drop("repeat_revenue", "returned")
    )
