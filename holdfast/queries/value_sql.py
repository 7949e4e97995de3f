"""DuckDB SQL for the queries in `holdfast.queries.value` that do not fit a model."""

from holdfast.queries.inputs_sql import (
    CUTOFF,
    HOLDOUT_END,
    WITH_HISTORIES,
    build_forecast_ctes,
)

_WITH_FORECASTS = "WITH" + build_forecast_ctes("rfm_histories")
_WITH_OUTCOMES = f"""WITH {build_forecast_ctes("rfm_histories", horizons="[183]")},
outcomes AS (
    SELECT customer_id, frequency, y AS predicted, coalesce(test_frequency, 0) AS actual
    FROM forecasts JOIN rfm_histories USING (customer_id)
)"""

SPEND_INDEPENDENCE_CHECK = """
SELECT count(*) AS n_customers,
       CASE WHEN count(DISTINCT frequency) > 1 AND count(DISTINCT monetary_value) > 1
            THEN corr(frequency, monetary_value) END AS pearson_r,
       coalesce(abs(pearson_r) > 0.10, false) AS assumption_violated
FROM rfm_histories WHERE frequency > 0 AND monetary_value > 0 AND isfinite(monetary_value)"""

PROBABILITY_ALIVE = f"{_WITH_FORECASTS} SELECT customer_id, p_alive FROM modelled"
EXPECTED_PURCHASES = f"{_WITH_OUTCOMES} SELECT customer_id, predicted AS predicted_purchases_holdout FROM outcomes"

EXPECTED_ORDER_VALUE = """
SELECT customer_id, 2 * (600 + frequency * monetary_value) / (2 * frequency + 3) AS expected_avg_value
FROM rfm_histories WHERE frequency >= 0 AND monetary_value >= 0 AND isfinite(monetary_value)"""

CUSTOMER_LIFETIME_VALUE = f"{_WITH_FORECASTS} SELECT * FROM scores"

POSTERIOR_MEAN_SCORES = f"""WITH {build_forecast_ctes("rfm_histories", draws="parameter_draws")}
SELECT customer_id, avg(predicted_purchases_holdout) AS predicted_purchases_holdout, avg(p_alive) AS p_alive,
       avg(expected_avg_value) AS expected_avg_value, avg(clv_12m) AS clv_12m
FROM scores GROUP BY customer_id"""

HOLDOUT_ERROR = f"""{_WITH_OUTCOMES}
SELECT count(*) AS n_customers, avg(abs(predicted - actual)) AS mae, sqrt(avg(pow(predicted - actual, 2))) AS rmse
FROM outcomes"""

HOLDOUT_CALIBRATION = f"""{_WITH_OUTCOMES}
SELECT if(frequency >= 7, '7+', frequency::VARCHAR) AS frequency_bucket, count(*) AS n_customers,
       avg(predicted) AS mean_predicted, avg(actual) AS mean_actual, abs(mean_predicted - mean_actual) AS abs_error
FROM outcomes GROUP BY frequency_bucket"""

CUMULATIVE_PURCHASE_TRACKING = f"""{WITH_HISTORIES},
{build_forecast_ctes("histories", horizons="[greatest(d::DOUBLE, 1e-6) FOR d IN range(0, 181, 6)]")},
holdout_days AS (
    SELECT DISTINCT customer_id, invoice_date::DATE - ({CUTOFF})::DATE AS days_in
    FROM transactions SEMI JOIN histories USING (customer_id)
    WHERE invoice_date > {CUTOFF} AND invoice_date <= {HOLDOUT_END}
)
SELECT d::INT AS day_offset, (SELECT count(*) FROM holdout_days WHERE days_in <= d) AS cumulative_actual,
       (SELECT coalesce(sum(y), 0) FROM forecasts WHERE floor(h) = d) AS cumulative_predicted
FROM range(0, 181, 6) AS offsets(d)"""

MONTHLY_VALUE_FORECAST = f"""{_WITH_FORECASTS}
SELECT i::INT AS month_no, coalesce(sum(purchases), 0) AS expected_purchases,
       coalesce(sum(purchases * expected_avg_value), 0) AS expected_revenue,
       0.30 * expected_revenue / pow(1.01, i) AS discounted_margin
FROM range(1, 13) AS all_months(i) LEFT JOIN months ON months.month_no = i AND expected_avg_value IS NOT NULL
GROUP BY i"""
