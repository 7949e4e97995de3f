from __future__ import annotations

import math

import numpy as np
import pytest

from holdfast.functions import special

ARGUMENTS = [1e-6, 0.3, 1.0, 7.5, 400.0]


@pytest.mark.parametrize("start", [*ARGUMENTS, 1e12])
def test_log_rising_factorial_matches_sum_of_logs(start):
    lengths = np.array([0, 1, 2, 50])
    expected = [
        math.fsum(math.log(start + j) for j in range(length)) for length in lengths
    ]
    assert special.log_rising_factorial(start, lengths) == pytest.approx(
        expected, rel=1e-13, abs=1e-13
    )


@pytest.mark.parametrize("x", ARGUMENTS)
def test_log_beta_digamma_and_trigamma_are_consistent_with_lgamma(x):
    step = x * 1e-5
    expected_log_beta = math.lgamma(x) + math.lgamma(2.5) - math.lgamma(x + 2.5)
    assert special.log_beta(x, 2.5) == pytest.approx(expected_log_beta, rel=1e-12)
    assert special.digamma(x) == pytest.approx(
        (math.lgamma(x + step) - math.lgamma(x - step)) / (2 * step), rel=1e-8
    )
    expected_trigamma = (special.digamma(x + step) - special.digamma(x - step)) / (
        2 * step
    )
    assert special.trigamma(x) == pytest.approx(expected_trigamma, rel=1e-8)


@pytest.mark.parametrize("n", [3, 4, 11, 300])
@pytest.mark.parametrize("r", [0.0, 1e-4, -0.1, 0.35, 0.9, -1.0])
def test_correlation_p_value_matches_null_tail_probability(n, r):
    def integrate_tail(limit: float) -> float:
        points, weights = np.polynomial.legendre.leggauss(200)
        half_width = math.acos(limit) / 2
        return half_width * weights @ np.sin(half_width * (points + 1)) ** (n - 3)

    assert special.correlation_p_value(r, n) == pytest.approx(
        integrate_tail(abs(r)) / integrate_tail(0), rel=1e-9
    )


@pytest.mark.parametrize("z", [0.5, 1.7, 1.8, 5.0])
def test_correlation_p_value_matches_normal_approximation_for_large_n(z):
    expected = math.erfc(z / math.sqrt(2))
    assert special.correlation_p_value(z / math.sqrt(1e9), 10**9) == pytest.approx(
        expected, rel=1e-5
    )


@pytest.mark.parametrize(
    ("statistic", "dof"),
    [(3.841459, 1), (5.991465, 2), (7.814728, 3), (9.487729, 4), (16.918978, 9)],
)
def test_chi_square_p_value_at_five_percent_critical_values(statistic, dof):
    assert special.chi_square_p_value(statistic, dof) == pytest.approx(0.05, rel=1e-6)
