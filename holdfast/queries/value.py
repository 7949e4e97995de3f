"""Queries that fit, apply and evaluate the lifetime value models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.ml.chains import value_estimates
from holdfast.models import fitting, forecasts, posterior
from holdfast.models.averaging import score_under_draws
from holdfast.models.likelihoods import PURCHASE_LIKELIHOOD, SPEND_LIKELIHOOD
from holdfast.models.surface import LikelihoodSurface
from holdfast.models.value import (
    SCORE_COLUMNS,
    SpendModel,
    has_valid_history,
    has_valid_spend,
)
from holdfast.operators import features, rfm
from holdfast.queries import inputs
from holdfast.queries.inputs import STORED_MODEL
from holdfast.runtime import run_concurrently, create_literal_df, materialize
from holdfast.settings import DEFAULTS
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace

HOLDOUT_DAYS = DEFAULTS.windows.holdout_days

_PURCHASE_FIT_SCHEMA = "n_customers bigint, r double, alpha double, a double, b double, log_likelihood double"
_SPEND_FIT_SCHEMA = "n_customers bigint, p double, q double, v double, population_mean_spend double, log_likelihood double"
_EMPTY_FIT_ROW = (0, None, None, None, None, None)


def lifetime_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline through the value stage; return customer RFM summaries, scores and the fitted parameters."""
    run = inputs.create_run(spark, data_dir)
    scores = run.value()
    params = value_estimates(PipelineModel.load(run.workspace.model("value").path()))
    summaries = (
        run.workspace.table("rfm_calibration")
        .read()
        .select("customer_id", *rfm.RFM_COLUMNS)
    )
    return summaries.join(scores, "customer_id").withColumns(
        {name: F.lit(value) for name, value in params.items()}
    )


def posterior_lifetime_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline through the value stage; return scores averaged over all posterior draws, with uncertainty."""
    n_draws = DEFAULTS.sampler.chains * DEFAULTS.sampler.draws
    run = inputs.create_run(
        spark,
        data_dir,
        replace(DEFAULTS, sampler=replace(DEFAULTS.sampler, scoring_draws=n_draws)),
    )
    scores = run.value()
    return (
        run.rfm()
        .select("customer_id", *rfm.RFM_COLUMNS)
        .join(scores, "customer_id")
        .withColumn("n_draws", F.lit(n_draws))
    )


def bgnbd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the BG/NBD purchase-rate and dropout parameters on all valid histories."""
    fit = fitting.fit(PURCHASE_LIKELIHOOD, _read_histories(spark, data_dir))
    return create_literal_df(
        spark,
        [_to_purchase_fit_row(fit) if fit else _EMPTY_FIT_ROW],
        _PURCHASE_FIT_SCHEMA,
    )


def gamma_gamma_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Gamma-Gamma spend model on all repeat buyers; warn if spend correlates with frequency."""
    histories = _read_histories(spark, data_dir)
    fit, _ = run_concurrently(
        spark,
        lambda: fitting.fit(SPEND_LIKELIHOOD, histories),
        lambda: fitting.warn_if_spend_correlates_with_frequency(
            histories, DEFAULTS.valuation
        ),
    )
    if fit is None:
        return create_literal_df(spark, [_EMPTY_FIT_ROW], _SPEND_FIT_SCHEMA)
    row = (
        fit.n_customers,
        *fit.best.point,
        SpendModel(**fit.estimates).population_mean,
        fit.best.value,
    )
    return create_literal_df(spark, [row], _SPEND_FIT_SCHEMA)


def fit_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fitted parameter, its standard error and whether its model's fit is reliable."""
    return fitting.build_fit_diagnostics(
        spark,
        fitting.fit_purchase_and_spend_models(
            _read_histories(spark, data_dir), DEFAULTS.valuation
        ),
    )


def spend_independence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between frequency and spend for repeat buyers, which the spend model assumes is 0."""
    return fitting.check_spend_independence(
        _read_histories(spark, data_dir), DEFAULTS.valuation
    )


def bgnbd_fit_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one BG/NBD model per top market and one for all other countries, sharing passes over the data."""
    n_markets = DEFAULTS.features.n_markets
    calibration = features.up_to(
        inputs.transactions(spark, data_dir), DEFAULTS.windows.cutoff
    )
    transactions = materialize(
        calibration.select("customer_id", "invoice_date", "revenue", "country")
    )
    countries = features.compute_country_features(
        transactions, features.get_top_markets(transactions, n_markets), n_markets
    )
    histories = rfm.build_customer_histories(transactions, DEFAULTS.windows).join(
        countries, "customer_id"
    )
    fits = fitting.maximise_likelihood(
        LikelihoodSurface(PURCHASE_LIKELIHOOD, histories, segment="country_group")
    )
    rows = ((market, *_to_purchase_fit_row(fit)) for market, fit in fits.items())
    return create_literal_df(
        spark, rows, f"country_group string, {_PURCHASE_FIT_SCHEMA}"
    )


def value_model_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample and store posterior draws of all seven parameters; return their intervals and chain diagnostics."""
    samples = posterior.sample_both(
        _read_histories(spark, data_dir), DEFAULTS.sampler, DEFAULTS.seed
    )
    Workspace(spark).table("parameter_draws").replace(
        posterior.draws_table(spark, posterior.joint_draws(samples))
    )
    return posterior.posterior_summary(spark, samples, DEFAULTS.sampler)


def probability_alive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's probability of still being active, using the stored model."""
    valid_histories = _read_histories(spark, data_dir).where(has_valid_history())
    return valid_histories.select(
        "customer_id", STORED_MODEL.purchases.probability_alive().alias("p_alive")
    )


def expected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's expected purchases in the holdout period, using the stored model."""
    return _compute_holdout_forecasts(spark, data_dir).select(
        "customer_id", "predicted_purchases_holdout"
    )


def expected_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's expected spend per purchase, using the stored model."""
    valid_histories = _read_histories(spark, data_dir).where(has_valid_spend())
    return valid_histories.select(
        "customer_id", STORED_MODEL.spend.expected_value().alias("expected_avg_value")
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's 12-month CLV (discounted margin) and its components, using the stored models."""
    scored = STORED_MODEL.score(
        _read_histories(spark, data_dir), HOLDOUT_DAYS, DEFAULTS.valuation
    )
    return scored.select("customer_id", *SCORE_COLUMNS)


def posterior_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the `customer_lifetime_value` scores over the stored posterior draws."""
    draws = read_table(spark, data_dir, "parameter_draws")
    return score_under_draws(
        _read_histories(spark, data_dir), draws, HOLDOUT_DAYS, DEFAULTS.valuation
    )


def holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE and RMSE of the stored model's per-customer holdout purchase forecasts."""
    return forecasts.holdout_error(_compute_holdout_forecasts(spark, data_dir))


def holdout_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return predicted versus actual holdout purchases by calibration-period frequency."""
    buckets = forecasts.holdout_calibration(_compute_holdout_forecasts(spark, data_dir))
    return (
        Workspace(spark)
        .report("holdout_calibration")
        .write(buckets, forecasts.bucket_sort_key())
    )


def cumulative_purchase_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative actual and predicted repeat purchases across all customers over the holdout period."""
    windows = DEFAULTS.windows
    days = materialize(
        rfm.aggregate_purchase_days(inputs.transactions(spark, data_dir), windows)
    )
    return forecasts.cumulative_tracking(
        rfm.summarise_purchase_days(days, windows),
        days,
        STORED_MODEL.purchases,
        windows,
    )


def monthly_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly purchases, revenue and discounted margin across all customers."""
    return forecasts.monthly_forecast(
        _read_histories(spark, data_dir), STORED_MODEL, DEFAULTS.valuation
    )


def _read_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rfm_histories").withColumnRenamed(
        "test_frequency", "actual_holdout_purchases"
    )


def _compute_holdout_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.with_holdout_forecast(
        _read_histories(spark, data_dir), STORED_MODEL.purchases, HOLDOUT_DAYS
    )


def _to_purchase_fit_row(fit: fitting.FitResult) -> tuple:
    return (fit.n_customers, *fit.best.point, fit.best.value)
