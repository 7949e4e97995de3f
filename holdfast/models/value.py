"""Lifetime value from the BG/NBD purchase model and the Gamma-Gamma spend model (Fader, Hardie and Lee, 2005).

BG/NBD assumes that each customer buys at a constant individual rate and may churn permanently after any repeat
purchase. Gamma-Gamma assumes that spend varies around a customer-specific mean. All durations are in days.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.arrow import matrix_to_list_array
from holdfast.functions.columns import is_finite
from holdfast.functions.purchases import factorize_pairs, expected_purchases_if_active
from holdfast.settings import ValuationSettings

SCORE_COLUMNS = (
    "predicted_purchases_holdout",
    "p_alive",
    "expected_avg_value",
    "clv_12m",
)


class RfmColumns(NamedTuple):
    """Column names of a customer's recency, frequency and monetary value (RFM) summary."""

    frequency: str = "frequency"
    recency: str = "recency"
    age: str = "t"
    spend: str = "monetary_value"


def has_valid_history(columns: RfmColumns = RfmColumns()) -> Column:
    """Return a predicate that selects the rows for which the purchase model is defined."""
    return (F.col(columns.frequency) >= 0) & F.col(columns.recency).between(
        0, F.col(columns.age)
    )


def has_valid_spend(columns: RfmColumns = RfmColumns()) -> Column:
    """Return a predicate that selects the rows that the spend model can score."""
    return (
        (F.col(columns.frequency) >= 0)
        & (F.col(columns.spend) >= 0)
        & is_finite(columns.spend)
    )


@dataclass(frozen=True)
class PurchaseModel:
    """BG/NBD model: across customers, purchase rates follow Gamma(r, alpha) and dropout probabilities Beta(a, b)."""

    r: float
    alpha: float
    a: float
    b: float

    def probability_alive(self, columns: RfmColumns = RfmColumns()) -> Column:
        """Return P(alive) at the cut-off. It is 1 for one-time buyers, as dropout can only follow a repeat purchase."""
        x = F.col(columns.frequency)
        inactivity_ratio = (self.alpha + F.col(columns.age)) / (
            self.alpha + F.col(columns.recency)
        )
        dropout_odds = self.a / (self.b + (x - 1)) * F.pow(inactivity_ratio, self.r + x)
        return F.when(x == 0, 1.0).otherwise(1 / (1 + dropout_odds))

    def with_forecast(
        self,
        df: DataFrame,
        horizons: Sequence[float],
        weights: np.ndarray | None = None,
        frequency: Column | str = "frequency",
        age: Column | str = "t",
    ) -> DataFrame:
        """Add `if_active`, an array of the expected purchases within each horizon, given that the customer is active.

        If `weights` is given, the array holds one weighted sum per row of weights instead. The forecast depends only on
        frequency and age, so each partition is sorted by them and each distinct pair is computed once per batch.
        """
        parameters = astuple(self)

        @F.arrow_udf("array<double>")
        def forecast(frequencies: pa.Array, ages: pa.Array) -> pa.Array:
            *unique_pairs, inverse = factorize_pairs(
                np.asarray(frequencies), np.asarray(ages)
            )
            expected = expected_purchases_if_active(parameters, *unique_pairs, horizons)
            return matrix_to_list_array(
                (
                    expected
                    if weights is None
                    else compute_weighted_sums(expected, weights)
                )[inverse]
            )

        # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter that uses its result.
        forecast_udf = forecast.asNondeterministic()
        return df.sortWithinPartitions(frequency, age).withColumn(
            "if_active", forecast_udf(frequency, age)
        )


@dataclass(frozen=True)
class SpendModel:
    """Gamma-Gamma model: purchase values follow Gamma(p, s), and s follows Gamma(q, v) across customers, with q > 1."""

    p: float
    q: float
    v: float

    @property
    def population_mean(self) -> float:
        """The expected spend per purchase for a customer with no history."""
        return self.p * self.v / (self.q - 1)

    def expected_value(self, columns: RfmColumns = RfmColumns()) -> Column:
        """Return the customer's mean spend shrunk toward the population mean, or null if their spend is invalid."""
        x, p = F.col(columns.frequency), float(self.p)
        return F.when(
            has_valid_spend(columns),
            p * (self.v + x * F.col(columns.spend)) / (p * x + (self.q - 1)),
        )


@dataclass(frozen=True)
class ValueModel:
    """Customer lifetime value model that combines a purchase model and a spend model with fixed parameters."""

    purchases: PurchaseModel
    spend: SpendModel

    @classmethod
    def of(
        cls, r: float, alpha: float, a: float, b: float, p: float, q: float, v: float
    ) -> ValueModel:
        return cls(PurchaseModel(r, alpha, a, b), SpendModel(p, q, v))

    @property
    def parameters(self) -> dict[str, float]:
        return asdict(self.purchases) | asdict(self.spend)

    def score(
        self, histories_df: DataFrame, holdout_days: int, valuation: ValuationSettings
    ) -> DataFrame:
        """Filter `histories_df` to valid rows and add the `SCORE_COLUMNS`, without a shuffle.

        `clv_12m` is the total margin on each month's expected purchases, discounted to the cut-off.
        """
        valid_df = histories_df.where(has_valid_history()).withColumns(
            {
                "p_alive": self.purchases.probability_alive(),
                "expected_avg_value": self.spend.expected_value(),
            }
        )
        forecast_df = self.purchases.with_forecast(
            valid_df, *compute_forecast_weights(holdout_days, valuation)
        )
        holdout_purchases, discounted_purchases = (
            F.col("p_alive") * F.col("if_active")[index] for index in (0, 1)
        )
        clv = valuation.margin * F.col("expected_avg_value") * discounted_purchases
        return forecast_df.withColumns(
            {"predicted_purchases_holdout": holdout_purchases, "clv_12m": clv}
        ).drop("if_active")


def compute_forecast_weights(
    holdout_days: int, valuation: ValuationSettings
) -> tuple[list[int], np.ndarray]:
    """Return the forecast horizons and two rows of weights, for holdout purchases and discounted purchases.

    Discounting each month's increment is equivalent to weighting cumulative purchases by the decrease in the discount
    factor, which avoids catastrophic cancellation between nearly equal forecasts.
    """
    discount_factors = (1 + valuation.monthly_discount) ** -np.arange(
        1.0, valuation.months + 1
    )
    weights = np.zeros((2, valuation.months + 1))
    weights[0, 0] = 1
    weights[1, 1:] = -np.diff(discount_factors, append=0)
    return [holdout_days, *valuation.month_ends], weights


def compute_weighted_sums(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute `values @ weights.T` without BLAS, so that rounding does not depend on a row's position."""
    return (values[..., None, :] * weights).sum(axis=-1)
