"""Log-likelihoods, gradients and Hessians of the BG/NBD and Gamma-Gamma models.

Each log-likelihood splits into terms that depend on a customer's full history, which are aggregated in Spark, and
gamma-function terms that depend only on the purchase count. Spark has no lgamma, but the latter need only a histogram
of purchase counts, whose size is bounded by the number of days observed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from itertools import product
from typing import ClassVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.special import digamma, log_beta, log_rising_factorial, trigamma
from holdfast.models.value import has_valid_history, has_valid_spend

# The spend parameters have log-normal priors around their typical values, wide enough for a factor of 50 either way.
PRIOR_LOG_DEVIATION = 2.0

# Shape and scale of the Weibull priors on r and alpha. The scale is a multiple of the parameter's typical value.
_WEIBULL_SHAPE, _WEIBULL_SCALE = 1.25, 5.0


class Likelihood(ABC):
    """Model interface used by the optimiser and the sampler.

    The SQL expressions can reference the parameters and the history `columns` by name. The mean of `scale` is used to
    scale the starting points. Each entry in `steps` defines intermediate columns for later expressions. `value`,
    `gradient` and `hessian` are per-customer terms; omitted Hessian entries are zero.
    """

    name: ClassVar[str]
    parameters: ClassVar[Sequence[str]]
    lower_limits: ClassVar[Sequence[float]]
    columns: ClassVar[Mapping[str, str]]
    scale: ClassVar[str]
    steps: ClassVar[Sequence[Mapping[str, str]]]
    value: ClassVar[str]
    gradient: ClassVar[Mapping[str, str]]
    hessian: ClassVar[Mapping[tuple[str, str], str]]

    @abstractmethod
    def usable(self) -> Column:
        """Return a predicate that selects the customers used to fit the model."""

    @abstractmethod
    def starting_points(self, mean_count: float, mean_scale: float) -> np.ndarray:
        """Return initial parameter vectors for the given means of `x` and `scale`, most typical first."""

    @abstractmethod
    def log_prior(
        self, log_params: np.ndarray, typical_log_params: np.ndarray
    ) -> np.ndarray:
        """Return the unnormalised log prior density for each row of log(parameter - lower limit) values."""

    @abstractmethod
    def batch_value(
        self, params: np.ndarray, batch: Mapping[str, np.ndarray]
    ) -> np.ndarray:
        """Evaluate `value` on a batch of rows. For thousands of parameter vectors, NumPy is 10x faster than SQL."""

    @abstractmethod
    def count_value(self, params: Sequence[np.ndarray], x: np.ndarray) -> np.ndarray:
        """Evaluate the terms that depend only on the purchase count `x`. All arguments support NumPy broadcasting."""

    @abstractmethod
    def count_derivatives(
        self, params: np.ndarray, x: np.ndarray, n: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient and Hessian of `count_value`, summed over the `n` customers with each purchase count."""

    def within_prior(
        self, log_params: np.ndarray, covariance: np.ndarray
    ) -> np.ndarray:
        """Project `log_params` onto the prior's support, using the Mahalanobis distance defined by `covariance`."""
        return log_params


class PurchaseLikelihood(Likelihood):
    """BG/NBD likelihood for customers with `x` repeat purchases.

    The odds that a customer dropped out at their last purchase are `hazard / unseen`: the prior dropout odds divided by
    the probability that an active customer makes no purchase since then. `gone` is the posterior dropout probability,
    `doubt` is gone * (1 - gone), and `silence` and `pull` are the log-odds' derivatives with respect to r and alpha.
    """

    name = "bgnbd"
    parameters = ("r", "alpha", "a", "b")
    lower_limits = (0.0, 0.0, 0.0, 0.0)
    columns = {"x": "frequency", "recency": "recency", "t": "t"}
    scale = "t"
    steps = (
        {
            "exposure": "log1p(t / alpha)",
            "silence": "if(x = 0, 0D, log1p((t - recency) / (alpha + recency)))",
            "hazard": "if(x = 0, 0D, a / (b + (x - 1)))",
            "at_end": "1 / (alpha + t)",
            "at_last": "1 / (alpha + recency)",
        },
        {"unseen": "exp(-(r + x) * silence)", "pull": "(r + x) * (at_end - at_last)"},
        {
            "gone": "hazard / (hazard + unseen)",
            "doubt": "hazard * unseen / ((hazard + unseen) * (hazard + unseen))",
        },
    )
    value = "(r + x) * (silence - exposure) + if(x = 0, 0D, ln(hazard + unseen))"
    gradient = {
        "r": "gone * silence - exposure",
        "alpha": "gone * pull + (r + x) * (1 / alpha - at_end)",
        "a": "gone / a",
        "b": "-gone * hazard / a",
    }
    hessian = {
        ("r", "r"): "doubt * silence * silence",
        (
            "r",
            "alpha",
        ): "doubt * silence * pull + gone * (at_end - at_last) + 1 / alpha - at_end",
        ("r", "a"): "doubt * silence / a",
        ("r", "b"): "-doubt * silence * hazard / a",
        ("alpha", "alpha"): (
            "doubt * pull * pull - gone * pull * (at_end + at_last) + (r + x) * (at_end * at_end - 1 / (alpha * alpha))"
        ),
        ("alpha", "a"): "doubt * pull / a",
        ("alpha", "b"): "-doubt * pull * hazard / a",
        ("a", "a"): "(doubt - gone) / (a * a)",
        ("a", "b"): "-doubt * hazard / (a * a)",
        ("b", "b"): "(doubt + gone) * hazard * hazard / (a * a)",
    }

    def usable(self) -> Column:
        return has_valid_history()

    def starting_points(self, mean_count: float, mean_scale: float) -> np.ndarray:
        days_per_purchase = max(mean_scale, 1.0) / max(mean_count, 1e-3)
        beta_shapes = ((1.0, 5.0), (0.1, 0.3), (0.1, 5.0), (5.0, 5.0), (5.0, 100.0))
        return np.array(
            [
                (r, r * days_per_purchase / 1.5, a, b)
                for r, (a, b) in product((0.7, 4.0), beta_shapes)
            ]
        )

    def log_prior(
        self, log_params: np.ndarray, typical_log_params: np.ndarray
    ) -> np.ndarray:
        """Return the log prior, with a uniform mean dropout probability a / (a + b) and a + b ~ Pareto(1, 1)."""
        weibull_terms = _WEIBULL_SHAPE * (
            log_params[:, :2] - typical_log_params[:2] - np.log(_WEIBULL_SCALE)
        )
        log_sum = np.logaddexp(log_params[:, 2], log_params[:, 3])
        dropout_log_prior = np.where(
            log_sum >= 0, log_params[:, 2] + log_params[:, 3] - 3 * log_sum, -np.inf
        )
        return (weibull_terms - np.exp(weibull_terms)).sum(axis=1) + dropout_log_prior

    def within_prior(
        self, log_params: np.ndarray, covariance: np.ndarray
    ) -> np.ndarray:
        for _ in range(20):
            log_sum = np.logaddexp(*log_params[2:])
            gradient = np.array([0, 0, *np.exp(log_params[2:] - log_sum)])
            log_params = log_params + covariance @ gradient * max(-log_sum, 0) / (
                gradient @ covariance @ gradient
            )
        return log_params

    def batch_value(
        self, params: np.ndarray, batch: Mapping[str, np.ndarray]
    ) -> np.ndarray:
        (r, alpha, a, b), x = params, batch["x"]
        age_term, recency_term = (
            (r + x) * np.log1p(batch[column] / alpha) for column in ("t", "recency")
        )
        hazard = a / (b + np.maximum(x - 1, 0))
        return np.where(
            x == 0,
            -age_term,
            np.log(hazard + np.exp(recency_term - age_term)) - recency_term,
        )

    def count_value(self, params: Sequence[np.ndarray], x: np.ndarray) -> np.ndarray:
        r, alpha, a, b = params
        return (
            log_rising_factorial(r, x)
            - x * np.log(alpha)
            + log_rising_factorial(b, x)
            - log_rising_factorial(a + b, x)
        )

    def count_derivatives(
        self, params: np.ndarray, x: np.ndarray, n: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        r, alpha, a, b = params
        bases = np.array([[r], [b], [a + b]])
        r1, b1, ab1 = (digamma(bases + x) - digamma(bases)) @ n
        r2, b2, ab2 = (trigamma(bases + x) - trigamma(bases)) @ n
        hessian = np.diag([r2, x @ n / alpha**2, -ab2, b2 - ab2])
        hessian[2, 3] = hessian[3, 2] = -ab2
        return np.array([r1, -(x @ n) / alpha, -ab1, b1 - ab1]), hessian


class SpendLikelihood(Likelihood):
    """Gamma-Gamma likelihood for customers with `x` repeat purchases and a positive mean spend `m`."""

    name = "gamma_gamma"
    parameters = ("p", "q", "v")
    lower_limits = (0.0, 1.0, 0.0)
    columns = {"x": "frequency", "m": "monetary_value"}
    scale = "ln(m)"
    steps = (
        {
            "own": "log1p(v / (x * m))",
            "shared": "log1p(x * m / v)",
            "pooled": "1 / (v + x * m)",
        },
    )
    value = "-scale - p * x * own - q * shared"
    gradient = {"p": "-x * own", "q": "-shared", "v": "q / v - (p * x + q) * pooled"}
    hessian = {
        ("p", "v"): "-x * pooled",
        ("q", "v"): "1 / v - pooled",
        ("v", "v"): "(p * x + q) * pooled * pooled - q / (v * v)",
    }

    def usable(self) -> Column:
        return (
            has_valid_spend() & (F.col("frequency") > 0) & (F.col("monetary_value") > 0)
        )

    def starting_points(self, mean_count: float, mean_scale: float) -> np.ndarray:
        shapes = product((2.0, 0.5, 10.0), (4.0, 1.5, 15.0))
        return np.array([(p, q, np.exp(mean_scale) * q / p) for p, q in shapes])

    def log_prior(
        self, log_params: np.ndarray, typical_log_params: np.ndarray
    ) -> np.ndarray:
        return (
            -np.square((log_params - typical_log_params) / PRIOR_LOG_DEVIATION).sum(
                axis=1
            )
            / 2
        )

    def batch_value(
        self, params: np.ndarray, batch: Mapping[str, np.ndarray]
    ) -> np.ndarray:
        (p, q, v), x = params, batch["x"]
        total_spend = x * batch["m"]
        return (
            -batch["scale"]
            - p * x * np.log1p(v / total_spend)
            - q * np.log1p(total_spend / v)
        )

    def count_value(self, params: Sequence[np.ndarray], x: np.ndarray) -> np.ndarray:
        p, q, _ = params
        return -log_beta(p * x, q)

    def count_derivatives(
        self, params: np.ndarray, x: np.ndarray, n: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        p, q, _ = params
        psi = digamma(p * x + q)
        psi1 = trigamma(p * x + q)
        hessian = np.diag(
            [(x**2 * (psi1 - trigamma(p * x))) @ n, (psi1 - trigamma(q)) @ n, 0.0]
        )
        hessian[0, 1] = hessian[1, 0] = (x * psi1) @ n
        return (
            np.array([(x * (psi - digamma(p * x))) @ n, (psi - digamma(q)) @ n, 0.0]),
            hessian,
        )


PURCHASE_LIKELIHOOD = PurchaseLikelihood()
SPEND_LIKELIHOOD = SpendLikelihood()
