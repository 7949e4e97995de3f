"""Test model fits and the posterior against reference likelihoods and customers simulated with known parameters."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from holdfast.models import fitting
from holdfast.models.likelihoods import PURCHASE_LIKELIHOOD, SPEND_LIKELIHOOD
from holdfast.models.surface import GLOBAL_SEGMENT, LikelihoodSurface
from holdfast.queries import features_sql, histories_sql, value
from holdfast.settings import ValuationSettings
from holdfast.sources.tables import table_path
from tests.support import run_sql

TRUE_PARAMS = {
    "r": 0.9,
    "alpha": 50.0,
    "a": 0.7,
    "b": 3.0,
    "p": 2.5,
    "q": 4.0,
    "v": 300.0,
}


def simulate_customers(n_customers: int, seed: int) -> pd.DataFrame:
    """Simulate customers from the BG/NBD and Gamma-Gamma models using `TRUE_PARAMS`."""
    rng, rows = np.random.default_rng(seed), []
    r, alpha, a, b, p, q, v = TRUE_PARAMS.values()
    for customer_id in range(n_customers):
        age = float(rng.integers(1, 556))
        arrival_times = np.sort(
            rng.uniform(0, age, rng.poisson(rng.gamma(r, 1 / alpha) * age))
        )
        purchase_times = arrival_times[: rng.geometric(rng.beta(a, b))]
        spends = rng.gamma(p, 1 / rng.gamma(q, 1 / v), len(purchase_times))
        rows.append(
            (
                customer_id,
                len(purchase_times),
                purchase_times.max(initial=0),
                age,
                spends.mean() if len(purchase_times) else 0.0,
            )
        )
    return pd.DataFrame(
        rows, columns=["customer_id", "frequency", "recency", "t", "monetary_value"]
    )


def purchase_log_likelihood(point, customers) -> float:
    r, alpha, a, b = point
    x, recency, t = (
        np.asarray(customers[name]) for name in ("frequency", "recency", "t")
    )
    j = np.arange(x.max())
    log_products = np.append(0, np.cumsum(np.log((r + j) * (b + j) / (a + b + j))))
    log_odds = np.log(a / (b + np.maximum(x - 1, 0))) + (r + x) * np.log1p(
        (t - recency) / (alpha + recency)
    )
    dropout_terms = np.where(x > 0, np.logaddexp(0, log_odds), 0)
    return float(
        np.sum(
            log_products[x]
            - r * np.log1p(t / alpha)
            - x * np.log(alpha + t)
            + dropout_terms
        )
    )


def spend_log_likelihood(point, customers) -> float:
    p, q, v = point
    x, m = np.asarray(customers["frequency"]), np.asarray(customers["monetary_value"])
    x, m = x[x > 0], m[x > 0]
    gamma_terms = [
        math.lgamma(p * count + q) - math.lgamma(p * count) - math.lgamma(q)
        for count in x.tolist()
    ]
    power_terms = (
        q * np.log(v)
        + (p * x - 1) * np.log(m)
        + p * x * np.log(x)
        - (p * x + q) * np.log(v + x * m)
    )
    return float(np.sum(gamma_terms + power_terms))


REFERENCE_LOG_LIKELIHOODS = {
    PURCHASE_LIKELIHOOD: purchase_log_likelihood,
    SPEND_LIKELIHOOD: spend_log_likelihood,
}
parametrize_models = pytest.mark.parametrize(
    "likelihood", REFERENCE_LOG_LIKELIHOODS, ids=lambda likelihood: likelihood.name
)


def random_search_max_log_likelihood(likelihood, customers: pd.DataFrame) -> float:
    """Return the highest log-likelihood found by differential evolution from random starting points."""
    rng = np.random.default_rng(0)
    lower_bounds = np.array(likelihood.lower_limits)
    points, customers = (
        rng.uniform(-5, 8, (40, len(lower_bounds))),
        customers.to_records(),
    )
    values = np.array(
        [
            REFERENCE_LOG_LIKELIHOODS[likelihood](
                lower_bounds + np.exp(point), customers
            )
            for point in points
        ]
    )
    for _ in range(3000):
        target, *donors = rng.choice(len(points), 4, replace=False)
        trial = np.clip(
            points[donors[0]] + 0.6 * (points[donors[1]] - points[donors[2]]), -12, 14
        )
        if (
            trial_value := REFERENCE_LOG_LIKELIHOODS[likelihood](
                lower_bounds + np.exp(trial), customers
            )
        ) > values[target]:
            points[target], values[target] = trial, trial_value
    return values.max()


@pytest.fixture(scope="module")
def customers():
    return simulate_customers(4000, seed=1)


@parametrize_models
def test_surface_and_derivatives_match_reference_likelihood(
    spark, customers, many_slices, likelihood
):
    point = np.array([1.3 * TRUE_PARAMS[name] for name in likelihood.parameters])
    surface = LikelihoodSurface(likelihood, spark.createDataFrame(customers))
    (evaluation,) = surface.readings({GLOBAL_SEGMENT: point[None]})[GLOBAL_SEGMENT]

    def reference_at(offset):
        return REFERENCE_LOG_LIKELIHOODS[likelihood](point + offset, customers)

    steps = np.diag(point * 1e-3)
    gradient = [(reference_at(i) - reference_at(-i)) / (2 * i.sum()) for i in steps]
    hessian = [
        [
            (
                reference_at(i + j)
                - reference_at(i - j)
                - reference_at(j - i)
                + reference_at(-i - j)
            )
            / (4 * i.sum() * j.sum())
            for j in steps
        ]
        for i in steps
    ]
    assert [evaluation.value, *surface.values(point[None])] == pytest.approx(
        [reference_at(0)] * 2, rel=1e-12
    )
    assert evaluation.gradient == pytest.approx(gradient, rel=1e-4)
    assert evaluation.hessian == pytest.approx(np.array(hessian), rel=1e-4)


@parametrize_models
def test_fit_recovers_known_parameters(spark, customers, likelihood):
    fit = fitting.fit(likelihood, spark.createDataFrame(customers))
    std_errors = np.sqrt(np.diag(fit.covariance))
    assert fit.trusted
    assert np.all(
        np.abs(fit.best.point - [TRUE_PARAMS[name] for name in likelihood.parameters])
        < 3 * std_errors
    )
    assert np.all(np.abs(fit.best.gradient * std_errors) < 0.05)


@parametrize_models
def test_small_segments_each_reach_maximum_likelihood(spark, likelihood):
    segments = {
        f"{size}-{seed}": simulate_customers(size, seed)
        for size in (2, 4, 9, 30, 51)
        for seed in range(3)
    }
    identical_histories = simulate_customers(5, 0).assign(
        frequency=3, recency=90.0, t=100.0
    )
    segments["all alike"] = identical_histories.assign(
        monetary_value=[9.0, 10, 10, 10, 11]
    )
    combined_pdf = pd.concat(
        segment_pdf.assign(segment=name) for name, segment_pdf in segments.items()
    )
    fits = fitting.maximise_likelihood(
        LikelihoodSurface(likelihood, spark.createDataFrame(combined_pdf), "segment")
    )
    for name, fit in fits.items():
        if fit.n_customers > 1:
            assert (
                fit.best.value
                > random_search_max_log_likelihood(likelihood, segments[name]) - 0.01
            ), name
            assert fit.best.value == pytest.approx(
                REFERENCE_LOG_LIKELIHOODS[likelihood](fit.best.point, segments[name]),
                rel=1e-7,
            )


def test_optimiser_uses_all_starts_for_any_segment_size_and_merges_converging_runs(
    spark, customers, monkeypatch
):
    combined_pdf = pd.concat(
        customers.head(size).assign(segment=str(size)) for size in (50, 51, 4000)
    )
    surface = LikelihoodSurface(
        PURCHASE_LIKELIHOOD, spark.createDataFrame(combined_pdf), "segment"
    )
    point_counts = []
    original_readings = surface.readings

    def spy_readings(points):
        point_counts.append(
            {segment: len(segment_points) for segment, segment_points in points.items()}
        )
        return original_readings(points)

    monkeypatch.setattr(surface, "readings", spy_readings)
    fitting.maximise_likelihood(surface)
    assert point_counts[0] == dict.fromkeys(
        ["50", "51", "4000"], len(surface.starting_points("50"))
    )
    assert [counts["4000"] for counts in point_counts if "4000" in counts][-1] <= 4


def test_warns_when_spend_correlates_with_frequency(spark, customers, caplog):
    fitting.warn_if_spend_correlates_with_frequency(
        spark.createDataFrame(customers), ValuationSettings()
    )
    assert not caplog.text
    correlated_pdf = customers.assign(monetary_value=1000.0 - customers.frequency)
    fitting.warn_if_spend_correlates_with_frequency(
        spark.createDataFrame(correlated_pdf), ValuationSettings()
    )
    assert "correlate at -1.000" in caplog.text


def test_fit_queries_exclude_invalid_rows(spark, awkward_dir):
    histories_pdf = pd.read_parquet(table_path(awkward_dir, "rfm_histories"))
    cases = {
        PURCHASE_LIKELIHOOD: (
            value.bgnbd_fit,
            histories_pdf.query("frequency >= 0 and 0 <= recency <= t"),
        ),
        SPEND_LIKELIHOOD: (
            value.gamma_gamma_fit,
            histories_pdf.query("frequency > 0 and 0 < monetary_value < inf"),
        ),
    }
    diagnostics_pdf = (
        value.fit_diagnostics(spark, awkward_dir).toPandas().set_index("parameter_name")
    )
    for likelihood, (query, valid_pdf) in cases.items():
        fit = query(spark, awkward_dir).first()
        point = [fit[name] for name in likelihood.parameters]
        assert fit.n_customers == len(valid_pdf)
        assert fit.log_likelihood == pytest.approx(
            REFERENCE_LOG_LIKELIHOODS[likelihood](point, valid_pdf), rel=1e-9
        )
        assert (
            fit.log_likelihood
            > random_search_max_log_likelihood(likelihood, valid_pdf) - 0.01
        )
        assert diagnostics_pdf.estimate[
            list(likelihood.parameters)
        ].tolist() == pytest.approx(point)


def test_fit_queries_preserve_output_shape_on_empty_input(spark, empty_dir):
    assert tuple(value.bgnbd_fit(spark, empty_dir).first()) == (
        0,
        None,
        None,
        None,
        None,
        None,
    )
    assert tuple(value.gamma_gamma_fit(spark, empty_dir).first()) == (
        0,
        None,
        None,
        None,
        None,
        None,
    )
    assert [
        row.trusted for row in value.fit_diagnostics(spark, empty_dir).collect()
    ] == [False] * 7
    assert value.bgnbd_fit_by_country(spark, empty_dir).count() == 0


def test_fits_each_country_group_separately(spark, small_dir):
    sql = f"""SELECT country_group, frequency, recency, t
              FROM ({histories_sql.RFM_SUMMARY}) JOIN ({features_sql.COUNTRY_FEATURES}) USING (customer_id)"""
    _, rows = run_sql(sql, small_dir)
    markets = pd.DataFrame(
        rows, columns=["market", "frequency", "recency", "t"]
    ).groupby("market")
    fits = value.bgnbd_fit_by_country(spark, small_dir).collect()
    assert {
        fit.country_group: fit.n_customers for fit in fits
    } == markets.size().to_dict()
    for fit in fits:
        market_pdf = markets.get_group(fit.country_group)
        assert fit.log_likelihood == pytest.approx(
            purchase_log_likelihood(fit[2:6], market_pdf), rel=1e-9
        )
        assert (
            fit.log_likelihood
            > random_search_max_log_likelihood(PURCHASE_LIKELIHOOD, market_pdf) - 0.01
        )


def test_large_sample_posterior_is_centred_on_mle(spark, sample_dir):
    summary_pdf = value.value_model_posterior(spark, sample_dir).toPandas()
    fits_pdf = value.fit_diagnostics(spark, sample_dir).toPandas()
    assert summary_pdf.converged.all() and (summary_pdf.effective_draws > 1000).all()
    assert summary_pdf.n_customers.tolist() == fits_pdf.n_customers.tolist()
    assert (
        (summary_pdf.posterior_median - fits_pdf.estimate).abs()
        < 0.3 * fits_pdf.std_error
    ).all()
    assert summary_pdf.posterior_sd.tolist() == pytest.approx(
        fits_pdf.std_error.tolist(), rel=0.15
    )


def test_dropout_prior_is_uniform_in_mean_and_pareto_in_concentration():
    log_a, log_b = (
        axis.ravel() for axis in np.meshgrid(*[np.linspace(-12, 12, 1500)] * 2)
    )
    density = np.exp(
        PURCHASE_LIKELIHOOD.log_prior(
            np.column_stack([0 * log_a, 0 * log_a, log_a, log_b]), np.zeros(4)
        )
    )
    a, b = np.exp(log_a), np.exp(log_b)
    probabilities = [
        np.average(event, weights=density)
        for event in (a / (a + b) < 0.3, a + b > 4, a + b < 1)
    ]
    assert probabilities == pytest.approx([0.3, 1 / 4, 0], abs=0.005)
