"""Forecasts for the whole customer base, and their validation against holdout actuals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.models.averaging import AveragedPurchases
from holdfast.models.value import (
    PurchaseModel,
    ValueModel,
    has_valid_history,
    has_valid_spend,
)
from holdfast.operators.rfm import HOLDOUT
from holdfast.runtime import create_literal_df
from holdfast.settings import ValuationSettings, WindowSettings

# Replaces a zero-day horizon, so that the tracking curve starts at the cut-off date.
_EPSILON_DAYS = 1e-6


def with_holdout_forecast(
    histories: DataFrame, model: PurchaseModel, holdout_days: int
) -> DataFrame:
    """Add `predicted_purchases_holdout` to the valid `histories`."""
    forecast = model.with_forecast(histories.where(has_valid_history()), [holdout_days])
    expected_purchases = model.probability_alive() * F.col("if_active")[0]
    return forecast.withColumn("predicted_purchases_holdout", expected_purchases).drop(
        "if_active"
    )


def holdout_error(forecasts: DataFrame) -> DataFrame:
    """Return one row with the MAE and RMSE of `predicted_purchases_holdout` against `actual_holdout_purchases`."""
    error = F.col("predicted_purchases_holdout") - _actual_purchases()
    return forecasts.select(error.alias("error")).agg(
        F.count("*").alias("n_customers"),
        F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
    )


def holdout_calibration(forecasts: DataFrame, top_bucket: int = 7) -> DataFrame:
    """Return mean predicted and actual holdout purchases by `frequency`, to show where the forecast is biased."""
    frequency = F.col("frequency")
    bucket = F.when(frequency < top_bucket, frequency.cast("string")).otherwise(
        f"{top_bucket}+"
    )
    return (
        forecasts.groupBy(bucket.alias("frequency_bucket"))
        .agg(
            F.count("*").alias("n_customers"),
            F.avg("predicted_purchases_holdout").alias("mean_predicted"),
            F.avg(_actual_purchases()).alias("mean_actual"),
        )
        .withColumn("abs_error", F.abs(F.col("mean_predicted") - F.col("mean_actual")))
    )


def bucket_sort_key() -> Column:
    """Return the numeric sort key for the buckets of `holdout_calibration`."""
    return F.substring_index("frequency_bucket", "+", 1).cast("int")


def cumulative_tracking(
    histories: DataFrame,
    purchase_days: DataFrame,
    model: PurchaseModel | AveragedPurchases,
    windows: WindowSettings,
    n_steps: int = 30,
) -> DataFrame:
    """Return cumulative actual and predicted repeat purchases over the holdout for the customers in `histories`.

    `purchase_days` comes from `aggregate_purchase_days`. Customers first seen in the holdout have no forecast and are
    excluded. A total over all customers varies little between draws, so an averaged model uses every tenth draw.
    """
    offsets = list(
        range(0, windows.holdout_days + 1, max(1, windows.holdout_days // n_steps))
    )
    steps = create_literal_df(
        histories.sparkSession, enumerate(offsets), "step int, day_offset int"
    )

    daily_counts = (
        purchase_days.where(F.col("window_name") == HOLDOUT)
        .join(histories, "customer_id", "left_semi")
        .groupBy(F.datediff("purchase_day", F.lit(windows.cutoff)).alias("day"))
        .count()
    )
    actual = (
        daily_counts.withColumn("day_offset", F.explode(F.lit(offsets)))
        .where("day <= day_offset")
        .groupBy("day_offset")
        .agg(F.sum("count").alias("cumulative_actual"))
    )
    horizons = [max(offset, _EPSILON_DAYS) for offset in offsets]
    if isinstance(model, AveragedPurchases):
        totals = AveragedPurchases(model.draws[::10]).total_forecast(
            histories, horizons
        )
    else:
        totals = _aggregate_forecast(histories, model, horizons, purchases=F.lit(1.0))
    predicted = totals.withColumnRenamed("purchases", "cumulative_predicted")
    return (
        steps.join(actual, "day_offset", "left")
        .join(predicted, "step", "left")
        .drop("step")
        .fillna(0)
    )


def monthly_forecast(
    histories: DataFrame, model: ValueModel, valuation: ValuationSettings
) -> DataFrame:
    """Forecast monthly purchases, revenue and discounted margin from existing customers."""
    cumulative = _aggregate_forecast(
        histories.where(has_valid_spend()),
        model.purchases,
        valuation.month_ends,
        purchases=F.lit(1.0),
        revenue=model.spend.expected_value(),
    )
    cumulative_by_month = {
        row.step + 1: (row.purchases, row.revenue) for row in cumulative.collect()
    }
    rows = []
    for month in range(1, valuation.months + 1):
        previous = cumulative_by_month.get(month - 1, (0.0, 0.0))
        current = cumulative_by_month.get(month, (0.0, 0.0))
        purchases = current[0] - previous[0]
        revenue = current[1] - previous[1]
        rows.append(
            (
                month,
                purchases,
                revenue,
                valuation.margin * revenue / (1 + valuation.monthly_discount) ** month,
            )
        )
    schema = "month_no int, expected_purchases double, expected_revenue double, discounted_margin double"
    return create_literal_df(histories.sparkSession, rows, schema)


def _actual_purchases() -> Column:
    return F.coalesce("actual_holdout_purchases", F.lit(0))


def _aggregate_forecast(
    histories: DataFrame,
    model: PurchaseModel,
    horizons: Sequence[float],
    **weights: Column,
) -> DataFrame:
    """Sum expected purchases per horizon (indexed by `step`), weighted by each per-customer column in `weights`.

    Customers are pre-aggregated by frequency and age, so the series is evaluated once per pair, not per customer.
    """
    grouped_df = (
        histories.where(has_valid_history())
        .withColumn("_alive", model.probability_alive())
        .groupBy("frequency", "t")
        .agg(
            *(
                F.sum(F.col("_alive") * column).alias(name)
                for name, column in weights.items()
            )
        )
    )
    return (
        model.with_forecast(grouped_df, horizons)
        .select(*weights, F.posexplode("if_active").alias("step", "each"))
        .groupBy("step")
        .agg(*(F.sum(F.col(name) * F.col("each")).alias(name) for name in weights))
    )
