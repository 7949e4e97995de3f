"""Tests that posterior scores stay within error bounds of the best-fit point estimates."""

from __future__ import annotations

from itertools import product

import numpy as np

from holdfast.functions.purchases import expected_purchases_if_active
from holdfast.queries import value
from tests.test_value_fits import purchase_log_likelihood, spend_log_likelihood

SCORE_COLUMNS = [
    "predicted_purchases_holdout",
    "p_alive",
    "expected_avg_value",
    "clv_12m",
]


def compute_scores(params, customers_pdf):
    r, alpha, a, b, p, q, v = params
    x, recency, t, monetary_value = (
        customers_pdf[["frequency", "recency", "t", "monetary_value"]].to_numpy(float).T
    )
    log_odds = np.log(a / (b + np.maximum(x - 1, 0))) + (r + x) * np.log(
        (alpha + t) / (alpha + recency)
    )
    p_alive = np.where(x > 0, np.exp(-np.logaddexp(0, log_odds)), 1)
    (holdout_purchases,) = expected_purchases_if_active((r, alpha, a, b), x, t, [183]).T
    monthly_purchases = np.diff(
        expected_purchases_if_active((r, alpha, a, b), x, t, list(range(30, 361, 30))),
        prepend=0,
    )
    expected_avg_value = p * (v + x * monetary_value) / (p * x + q - 1)
    discounted_purchases = monthly_purchases @ 1.01 ** -np.arange(1.0, 13)
    return np.array(
        [
            p_alive * holdout_purchases,
            p_alive,
            expected_avg_value,
            0.3 * expected_avg_value * p_alive * discounted_purchases,
        ]
    )


def delta_method_errors(params, customers_pdf, step=1e-3):
    """Estimate each score's standard error from the log-likelihood Hessian in log-parameter space."""

    def log_likelihood(shift):
        perturbed_params = params * np.exp(shift)
        return purchase_log_likelihood(
            perturbed_params[:4], customers_pdf
        ) + spend_log_likelihood(perturbed_params[4:], customers_pdf)

    def compute_hessian_entry(row_shift, col_shift):
        return (
            sum(
                i * j * log_likelihood(i * row_shift + j * col_shift)
                for i, j in product((1, -1), repeat=2)
            )
            / (2 * step) ** 2
        )

    def compute_score_derivatives(shift):
        return (
            compute_scores(params * np.exp(shift), customers_pdf)
            - compute_scores(params / np.exp(shift), customers_pdf)
        ) / (2 * step)

    shifts = step * np.eye(len(params))
    covariance = np.linalg.inv(
        [
            [-compute_hessian_entry(row_shift, col_shift) for col_shift in shifts]
            for row_shift in shifts
        ]
    )
    jacobian = np.array([compute_score_derivatives(shift) for shift in shifts])
    return np.sqrt(np.einsum("isc,ij,jsc->sc", jacobian, covariance, jacobian))


def test_posterior_scores_and_std_agree_with_delta_method(spark, sample_dir):
    best_fit_pdf = (
        value.lifetime_value_job(spark, sample_dir).orderBy("customer_id").toPandas()
    )
    posterior_pdf = (
        value.posterior_lifetime_value_job(spark, sample_dir)
        .orderBy("customer_id")
        .toPandas()
    )
    assert (
        posterior_pdf.customer_id.equals(best_fit_pdf.customer_id)
        and (posterior_pdf.frequency > 0).sum() >= 500
    )

    params = best_fit_pdf.loc[0, ["r", "alpha", "a", "b", "p", "q", "v"]].to_numpy(
        float
    )
    point_estimates = compute_scores(params, posterior_pdf)
    standard_errors = delta_method_errors(params, posterior_pdf)
    is_active = posterior_pdf.p_alive >= 0.1
    np.testing.assert_allclose(
        best_fit_pdf[SCORE_COLUMNS].T, point_estimates, rtol=1e-6, atol=1e-9
    )
    assert (
        abs(posterior_pdf[SCORE_COLUMNS].T.to_numpy() - point_estimates)
        <= 1.5 * standard_errors + 1e-9
    )[:, is_active].all()
    assert (
        (posterior_pdf.clv_12m_std / standard_errors[-1])[is_active]
        .between(1 / 1.5, 1.5)
        .all()
    )
