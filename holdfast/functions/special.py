"""Gamma-family functions and tail probabilities, applied to aggregates and never to customer rows."""

from __future__ import annotations

import math

import numpy as np
from numpy.typing import ArrayLike

# Arguments are shifted up by this amount using the recurrence G(x+1) = x G(x), after which the asymptotic
# series below are accurate to double precision.
_RECURRENCE_SHIFT = 16
_BERNOULLI = {2: 1 / 6, 4: -1 / 30, 6: 1 / 42, 8: -1 / 30, 10: 5 / 66}


def log_rising_factorial(x: ArrayLike, n: ArrayLike) -> np.ndarray:
    """Compute lgamma(x + n) - lgamma(x), avoiding catastrophic cancellation for large `x`."""
    x = np.asarray(x, dtype=float)
    low = x + _RECURRENCE_SHIFT
    high = x + _RECURRENCE_SHIFT + n
    stirling = (low - 0.5) * np.log1p(n / low) + n * (np.log(high) - 1)
    series = sum(
        b / (k * (k - 1)) * (high ** (1 - k) - low ** (1 - k))
        for k, b in _BERNOULLI.items()
    )
    return (
        stirling
        + series
        - sum(np.log1p(n / (x + step)) for step in range(_RECURRENCE_SHIFT))
    )


def log_beta(a: ArrayLike, b: ArrayLike) -> np.ndarray:
    """Compute the natural logarithm of the beta function."""
    smaller = np.minimum(a, b)
    larger = np.maximum(a, b)
    return (
        log_rising_factorial(1.0, smaller)
        - np.log(smaller)
        - log_rising_factorial(larger, smaller)
    )


def digamma(x: ArrayLike) -> np.ndarray:
    """Compute the first derivative of lgamma."""
    x = np.asarray(x, dtype=float)
    shifted = x + _RECURRENCE_SHIFT
    series = (
        np.log(shifted)
        - 0.5 / shifted
        - sum(b / k * shifted**-k for k, b in _BERNOULLI.items())
    )
    return series - sum(1 / (x + step) for step in range(_RECURRENCE_SHIFT))


def trigamma(x: ArrayLike) -> np.ndarray:
    """Compute the second derivative of lgamma."""
    x = np.asarray(x, dtype=float)
    shifted = x + _RECURRENCE_SHIFT
    series = (
        1 / shifted
        + 0.5 / shifted**2
        + sum(b * shifted ** (-k - 1) for k, b in _BERNOULLI.items())
    )
    return series + sum((x + step) ** -2 for step in range(_RECURRENCE_SHIFT))


def correlation_p_value(correlation: float, n: int) -> float:
    """Return the two-sided p-value for a correlation of `n` pairs, using Student's t with n - 2 degrees of freedom."""
    r_squared, half_dof = correlation**2, (n - 2) / 2
    if r_squared >= 1:
        return 0.0
    if r_squared == 0:
        return 1.0
    prefactor = math.exp(
        0.5 * math.log(r_squared)
        + half_dof * math.log1p(-r_squared)
        - log_beta(0.5, half_dof)
    )
    if r_squared < 1.5 / (half_dof + 2.5):
        return 1 - prefactor * _beta_continued_fraction(0.5, half_dof, r_squared)
    return prefactor * _beta_continued_fraction(half_dof, 0.5, 1 - r_squared)


def _beta_continued_fraction(a: float, b: float, x: float, depth: int = 300) -> float:
    """Evaluate the continued fraction of the incomplete beta function (DLMF 8.17.22) by backward recurrence."""
    tail = 1.0
    for m in range(depth, -1, -1):
        even = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        tail = 1 + odd / (1 + even / tail)
    return 1 / (a * tail)


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Return the chi-square upper-tail probability, computed as a finite sum for integer degrees of freedom."""
    if dof == 0 or statistic <= 0:
        return 1.0
    half_statistic = statistic / 2
    powers = (k / 2 for k in range(dof % 2, dof, 2))
    tail = sum(
        math.exp(
            power * math.log(half_statistic) - half_statistic - math.lgamma(power + 1)
        )
        for power in powers
    )
    return min(1.0, tail + (math.erfc(math.sqrt(half_statistic)) if dof % 2 else 0.0))
