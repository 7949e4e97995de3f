"""DuckDB reference SQL for `holdfast.queries.features`."""

from holdfast.queries.inputs_sql import CUTOFF, WITH_HISTORIES, build_forecast_ctes

_WITH_FEATURE_GROUPS = f"""{WITH_HISTORIES},
known_lines AS (SELECT * FROM clean_lines WHERE invoice_date <= {CUTOFF}),
known_transactions AS (SELECT * FROM transactions WHERE invoice_date <= {CUTOFF}),
ratios AS (
    SELECT customer_id, frequency, recency, t, monetary_value, if(t = 0, 0, recency / t) AS recency_ratio,
           t - recency AS days_since_last_purchase, if(t = 0, 0, frequency / t) AS purchase_rate,
           (frequency = 0)::INT AS is_one_time_buyer
    FROM histories
),
gaps AS (
    SELECT customer_id, coalesce(avg(gap), -1) AS avg_interpurchase_days,
           coalesce(stddev_samp(gap), -1) AS std_interpurchase_days
    FROM (SELECT customer_id, lead(day) OVER (PARTITION BY customer_id ORDER BY day) - day AS gap
          FROM (SELECT DISTINCT customer_id, invoice_date::DATE AS day FROM known_lines))
    GROUP BY customer_id
),
baskets AS (
    SELECT customer_id, avg(revenue) AS mean_order_value, coalesce(stddev_samp(revenue), 0) AS std_order_value,
           max(revenue) AS max_order_value, avg(quantity) AS mean_items_per_order,
           avg(n_distinct_products) AS mean_distinct_products_per_order
    FROM known_transactions GROUP BY customer_id
),
breadth AS (
    SELECT customer_id, count(DISTINCT stock_code) AS n_distinct_stock_codes,
           count(DISTINCT date_trunc('month', invoice_date)) AS n_distinct_months_active
    FROM known_lines GROUP BY customer_id
),
concentration AS (
    SELECT customer_id, coalesce(sum(share * share), 0) AS herfindahl_index
    FROM (SELECT customer_id, revenue / sum(revenue) OVER (PARTITION BY customer_id) AS share
          FROM (SELECT customer_id, sum(line_revenue) FILTER (stock_code IS NOT NULL) AS revenue
                FROM known_lines GROUP BY customer_id, stock_code))
    GROUP BY customer_id
),
trends AS (
    SELECT customer_id, greatest(date_sub('day', min(invoice_date), {CUTOFF}), 1) AS tenure_days,
           sum(line_revenue) AS total_revenue,
           coalesce(sum(line_revenue) FILTER (invoice_date > {CUTOFF} - INTERVAL 90 DAY), 0) AS recent_revenue,
           if(tenure_days <= 90 OR total_revenue = 0, 1, recent_revenue / (total_revenue / tenure_days * 90))
               AS revenue_trend_90d
    FROM known_lines GROUP BY customer_id
),
refunds AS (
    SELECT customer_id, count(DISTINCT invoice) AS n_cancelled_orders,
           coalesce(-sum(quantity * price) FILTER (isfinite(price)), 0) AS cancelled_value,
           if(gross = 0, 0, cancelled_value / gross) AS cancelled_value_share
    FROM (SELECT customer_id, sum(revenue) AS gross FROM known_transactions GROUP BY customer_id)
    LEFT JOIN (SELECT * FROM cancellations WHERE invoice_date <= {CUTOFF}) USING (customer_id)
    GROUP BY customer_id, gross
),
markets AS (
    SELECT country AS primary_country, row_number() OVER (ORDER BY count(*) DESC, country) AS place
    FROM known_transactions WHERE country IS NOT NULL GROUP BY country QUALIFY place <= 5
),
countries AS (
    SELECT customer_id, primary_country, if(place IS NULL, 'Other', primary_country) AS country_group,
           if(place = 1, 1, 0) AS country_1, if(place = 2, 1, 0) AS country_2, if(place = 3, 1, 0) AS country_3,
           if(place = 4, 1, 0) AS country_4, if(place = 5, 1, 0) AS country_5, if(place IS NULL, 1, 0) AS country_other
    FROM (SELECT customer_id, first(country ORDER BY n DESC, country) AS primary_country
          FROM (SELECT customer_id, country, count(country) AS n FROM known_transactions GROUP BY ALL)
          GROUP BY customer_id)
    LEFT JOIN markets USING (primary_country)
)"""

FEATURE_TABLE_JOB = f"""{_WITH_FEATURE_GROUPS}, {build_forecast_ctes("histories")}
SELECT * EXCLUDE (tenure_days, total_revenue, recent_revenue, primary_country, country_group)
FROM ratios
JOIN gaps USING (customer_id)
JOIN baskets USING (customer_id)
JOIN breadth USING (customer_id)
JOIN concentration USING (customer_id)
JOIN trends USING (customer_id)
JOIN refunds USING (customer_id)
JOIN countries USING (customer_id)
JOIN (SELECT customer_id, p_alive, churned, is_new_cohort FROM modelled) USING (customer_id)"""

LEAKAGE_GUARD = WITH_HISTORIES + " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, count(*) FILTER (invoice_date <= {CUTOFF}) AS n_kept,
       count(*) FILTER (invoice_date > {CUTOFF}) AS n_after_cutoff, count(*) - count(invoice_date) AS n_undated,
       max(invoice_date) AS latest_time, max(invoice_date) FILTER (invoice_date <= {CUTOFF}) AS latest_kept_time
FROM {table}""" for table in ("clean_lines", "cancellations", "transactions"))

RFM_RATIO_FEATURES = f"{_WITH_FEATURE_GROUPS} SELECT * FROM ratios"
INTERPURCHASE_FEATURES = f"{_WITH_FEATURE_GROUPS} SELECT * FROM gaps"
BASKET_FEATURES = f"{_WITH_FEATURE_GROUPS} SELECT * FROM baskets"
BREADTH_FEATURES = f"{_WITH_FEATURE_GROUPS} SELECT * FROM breadth"
SPEND_CONCENTRATION = f"{_WITH_FEATURE_GROUPS} SELECT * FROM concentration"
REVENUE_TREND = f"{_WITH_FEATURE_GROUPS} SELECT * FROM trends"
RETURNS_FEATURES = f"{_WITH_FEATURE_GROUPS} SELECT * FROM refunds"
COUNTRY_FEATURES = f"{_WITH_FEATURE_GROUPS} SELECT * FROM countries"
