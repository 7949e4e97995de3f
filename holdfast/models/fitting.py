"""Maximum-likelihood fits of the value models, using Newton's method with one Spark aggregation per iteration.

Each pass evaluates all segments still being optimised. A fit typically takes about ten passes, regardless of data size.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.likelihoods import (
    PURCHASE_LIKELIHOOD,
    SPEND_LIKELIHOOD,
    Likelihood,
)
from holdfast.models.newton import NewtonOptimiser
from holdfast.models.surface import (
    GLOBAL_SEGMENT,
    LikelihoodEvaluation,
    LikelihoodSurface,
)
from holdfast.runtime import run_concurrently, create_literal_df
from holdfast.settings import ValuationSettings

log = logging.getLogger(__name__)

MAX_PASSES = 80


@dataclass(frozen=True)
class FitResult:
    """The best parameters found for one model and segment.

    `converged` is false if the optimiser reached `MAX_PASSES`, hit its bounds, or ended on a likelihood ridge
    where the parameters are not identifiable.
    """

    likelihood: Likelihood
    n_customers: int
    best: LikelihoodEvaluation
    converged: bool

    @property
    def estimates(self) -> dict[str, float]:
        return dict(
            zip(self.likelihood.parameters, self.best.point.tolist(), strict=True)
        )

    @property
    def covariance(self) -> np.ndarray | None:
        """The inverse of the observed information matrix, or None if that is not positive definite."""
        scale = np.outer(self.best.point, self.best.point)
        eigenvalues, eigenvectors = np.linalg.eigh(-self.best.hessian * scale)
        return (
            (eigenvectors / eigenvalues) @ eigenvectors.T * scale
            if eigenvalues.min() > 0
            else None
        )

    @property
    def trusted(self) -> bool:
        return self.converged and self.covariance is not None


def _init_optimisers(surface: LikelihoodSurface, segment: str) -> list[NewtonOptimiser]:
    starts = surface.starting_points(segment)
    return [
        NewtonOptimiser(surface.likelihood.lower_limits, starts[0], start)
        for start in starts
    ]


def _deduplicate_optimisers(optimisers: list[NewtonOptimiser]) -> list[NewtonOptimiser]:
    """Sort by descending likelihood, dropping optimisers that coincide with a better one and would repeat its steps."""
    distinct: list[NewtonOptimiser] = []
    for optimiser in sorted(optimisers, key=lambda opt: -opt.height):
        if not any(optimiser.has_met(other) for other in distinct):
            distinct.append(optimiser)
    return distinct


def maximise_likelihood(surface: LikelihoodSurface) -> dict[str, FitResult]:
    """Fit each segment of `surface` independently. Unreliable fits are still returned, with a logged warning.

    A likelihood can have several local maxima, so each segment is optimised from all its starting points.
    """
    likelihood = surface.likelihood
    optimisers = {
        segment: _init_optimisers(surface, segment) for segment in surface.populations
    }
    for _ in range(MAX_PASSES):
        active = {
            segment: [opt for opt in group if not opt.finished]
            for segment, group in optimisers.items()
        }
        trial_points = {
            segment: np.vstack([opt.trials for opt in group])
            for segment, group in active.items()
            if group
        }
        if not trial_points:
            break
        for segment, evaluations in surface.readings(trial_points).items():
            remaining = iter(evaluations)
            for optimiser in active[segment]:
                optimiser.advance(islice(remaining, len(optimiser.trials)))
            optimisers[segment] = _deduplicate_optimisers(optimisers[segment])

    fits = {}
    for segment, (best_opt, *_) in optimisers.items():
        fits[segment] = FitResult(
            likelihood,
            surface.populations[segment].size,
            best_opt.best,
            best_opt.converged,
        )
        if not fits[segment].trusted:
            log.warning(
                "the %s fit for %s (%d customers) has not converged to a clear maximum; do not trust its parameters",
                likelihood.name,
                segment,
                fits[segment].n_customers,
            )
    return fits


def fit(likelihood: Likelihood, histories: DataFrame) -> FitResult | None:
    """Fit one model to all usable `histories`, or return None if there are none."""
    return maximise_likelihood(LikelihoodSurface(likelihood, histories)).get(
        GLOBAL_SEGMENT
    )


def fit_purchase_and_spend_models(
    histories: DataFrame, valuation: ValuationSettings
) -> dict[Likelihood, FitResult | None]:
    """Fit the purchase and spend models concurrently, and check that spend is independent of frequency."""
    purchase_fit, spend_fit, _ = run_concurrently(
        histories.sparkSession,
        lambda: fit(PURCHASE_LIKELIHOOD, histories),
        lambda: fit(SPEND_LIKELIHOOD, histories),
        lambda: warn_if_spend_correlates_with_frequency(histories, valuation),
    )
    return {PURCHASE_LIKELIHOOD: purchase_fit, SPEND_LIKELIHOOD: spend_fit}


def build_fit_diagnostics(
    spark: SparkSession, fits: dict[Likelihood, FitResult | None]
) -> DataFrame:
    """Return one row per model and parameter, with its standard error and whether the fit can be trusted."""
    rows = []
    for likelihood, result in fits.items():
        for i, name in enumerate(likelihood.parameters):
            if result is None:
                rows.append((likelihood.name, name, 0, None, None, None, None, False))
                continue
            std_error = (
                None if result.covariance is None else np.sqrt(result.covariance[i, i])
            )
            stats = (
                result.best.value,
                result.best.point[i],
                std_error,
                result.best.gradient[i],
            )
            rows.append(
                (likelihood.name, name, result.n_customers, *stats, result.trusted)
            )
    schema = (
        "model string, parameter_name string, n_customers bigint, log_likelihood double, "
        "estimate double, std_error double, gradient double, trusted boolean"
    )
    return create_literal_df(spark, rows, schema)


def check_spend_independence(
    histories: DataFrame, valuation: ValuationSettings
) -> DataFrame:
    """Return a one-row check of the spend model's assumption that frequency and monetary value are independent."""
    x, m = F.col("frequency"), F.col("monetary_value")
    both_vary = (F.min(x) < F.max(x)) & (F.min(m) < F.max(m))
    correlation = F.when(
        both_vary, F.try_divide(F.covar_pop(x, m), F.stddev_pop(x) * F.stddev_pop(m))
    )
    is_violated = F.coalesce(
        F.abs("pearson_r") > valuation.max_spend_correlation, F.lit(False)
    )
    return (
        histories.where(SPEND_LIKELIHOOD.usable())
        .agg(F.count("*").alias("n_customers"), correlation.alias("pearson_r"))
        .withColumn("assumption_violated", is_violated)
    )


def warn_if_spend_correlates_with_frequency(
    histories: DataFrame, valuation: ValuationSettings
) -> None:
    """Log a warning, without raising, if `check_spend_independence` reports a violation."""
    check = check_spend_independence(histories, valuation).first()
    if check.assumption_violated:
        log.warning(
            "frequency and spend correlate at %.3f; treat expected spend as approximate",
            check.pearson_r,
        )
