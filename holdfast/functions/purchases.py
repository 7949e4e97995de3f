"""Expected purchases under the BG/NBD model, conditional on the customer still being active.

The published formula needs the Gaussian hypergeometric function, which Spark lacks, and suffers catastrophic
cancellation for frequent buyers and near a = 1. This module computes the same quantity as a series of positive
terms: the sum over n of the negative binomial probability of n purchase opportunities in the horizon, times the
expected number of those n that occur before the customer drops out.

Where the series would be long, the equivalent integral over the dropout probability is evaluated on a fixed grid.
Both methods are accurate to about twelve digits, so the cost of a forecast is bounded for any parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Each element uses the shortest series length with negligible truncation error, or falls back to quadrature.
_SERIES_LENGTHS = np.array([16, 24, 32, 48, 64, 96, 128, 192, 256, 384, 512, 768])
_LOG_TRUNCATION_THRESHOLD = 32.0

_N_QUADRATURE_NODES = 641
_CELLS_PER_SERIES, _CELLS_PER_INTEGRAL = 8192, 128


def factorize_pairs(
    frequency: np.ndarray, age: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (frequency, age) pairs as two arrays, and each row's index into them."""
    pairs, inverse = np.unique(frequency + 1j * age, return_inverse=True)
    return pairs.real, pairs.imag, inverse


def expected_purchases_if_active(
    parameters: Sequence[float | np.ndarray],
    frequency: np.ndarray,
    age: np.ndarray,
    horizons: Sequence[float],
) -> np.ndarray:
    """Compute expected purchases under (r, alpha, a, b). The last axis indexes `horizons`, given in days.

    The parameters, `frequency` and `age` broadcast against each other. Each element is computed independently,
    so identical customers get identical scores in any batch.
    """
    r, alpha, a, b, x, age = (
        np.asarray(values, float)[..., None] for values in (*parameters, frequency, age)
    )
    broadcast_args = np.broadcast_arrays(
        r + x, a, b + x, np.asarray(horizons, float) / (alpha + age)
    )
    shape, _, _, scaled_horizon = flat_args = [
        values.ravel() for values in broadcast_args
    ]

    # Terms required: the negative binomial mean, plus seven standard deviations, plus the geometric tail length.
    decay_rate = np.log1p(1 / np.maximum(scaled_horizon, 1e-300))
    required_terms = (
        shape * scaled_horizon
        + 7 * np.sqrt(shape * scaled_horizon * (1 + scaled_horizon))
        + _LOG_TRUNCATION_THRESHOLD / decay_rate
        + 4
    )
    methods = np.searchsorted(_SERIES_LENGTHS, required_terms)
    result = np.empty(len(scaled_horizon))
    for method in np.flatnonzero(np.bincount(methods)):
        indices = np.flatnonzero(methods == method)
        is_series = method < len(_SERIES_LENGTHS)
        batch_size = _CELLS_PER_SERIES if is_series else _CELLS_PER_INTEGRAL
        for batch in np.split(indices, range(batch_size, len(indices), batch_size)):
            inputs = [values[batch] for values in flat_args]
            result[batch] = (
                _sum_series(*inputs, _SERIES_LENGTHS[method])
                if is_series
                else _integrate_trapezoid(*inputs)
            )
    return result.reshape(broadcast_args[0].shape)


def _sum_series(
    shape: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    scaled_horizon: np.ndarray,
    n_terms: int,
) -> np.ndarray:
    """Sum the series. `shape` and `b` include the purchase count, and `scaled_horizon` is horizon / (alpha + age)."""
    z = scaled_horizon / (1 + scaled_horizon)
    a_plus_b = a + b
    pmf = np.exp(-shape * np.log1p(scaled_horizon))
    survival = np.ones(len(z))
    expected_purchases = np.zeros(len(z))
    total = np.zeros(len(z))
    for n in range(n_terms):
        pmf *= (shape + n) * z * (1 / (n + 1))
        expected_purchases += survival
        survival *= (b + n) / (a_plus_b + n)
        total += pmf * expected_purchases
    return total


def _integrate_trapezoid(*arrays: np.ndarray) -> np.ndarray:
    """Compute E[(1 - (1 + p * scaled_horizon)^-shape) / p] for p ~ Beta(a, b) by the trapezoid rule on logit(p).

    Outside the grid, the density is either negligible or decays geometrically under a constant integrand, in which
    case the tail is summed as a geometric series.
    """
    shape, a, b, scaled_horizon = (values[:, None] for values in arrays)
    mode = np.log(a / b)
    half_width = 10 * np.sqrt(1 / a + 1 / b)
    low = np.maximum(
        mode - half_width - 45 / np.maximum(a - 1, 1e-9),
        -_LOG_TRUNCATION_THRESHOLD - np.log1p((1 + shape) * scaled_horizon + b),
    )
    high = np.minimum(
        mode + half_width + 45 / b, _LOG_TRUNCATION_THRESHOLD + np.log1p(a)
    )
    step = (high - low) / (_N_QUADRATURE_NODES - 1)
    logits = low + step * np.arange(_N_QUADRATURE_NODES)
    log_density = -a * np.logaddexp(0, -logits) - b * np.logaddexp(0, logits)
    weights = np.exp(log_density - log_density.max(axis=1, keepdims=True))
    weights[:, :1] /= -np.expm1(-a * step)
    weights[:, -1:] /= -np.expm1(-b * step)
    p = 1 / (1 + np.exp(-logits))
    return (weights * -np.expm1(-shape * np.log1p(p * scaled_horizon)) / p).sum(
        axis=1
    ) / weights.sum(axis=1)
