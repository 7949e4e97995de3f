"""DuckDB SQL for `holdfast.queries.inputs`, and the CTEs shared by the other SQL modules."""

LINE_COLUMNS = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country"
CUTOFF = "TIMESTAMP '2011-06-09'"
HOLDOUT_END = "TIMESTAMP '2011-12-09'"

# CTEs that apply each cleaning step to the order lines and aggregate them into transactions.
WITH_TRANSACTIONS = f"""
WITH distinct_lines AS (SELECT DISTINCT {LINE_COLUMNS} FROM order_lines),
cancellations AS (SELECT * FROM distinct_lines WHERE invoice LIKE 'C%'),
main_lines AS (SELECT * FROM distinct_lines WHERE coalesce(invoice, '') NOT LIKE 'C%'),
identified_lines AS (SELECT * FROM main_lines WHERE customer_id IS NOT NULL),
product_lines AS (
    SELECT * FROM identified_lines
    WHERE stock_code IS NULL OR NOT (
        stock_code IN ('POST', 'DOT', 'D', 'M', 'm', 'C2', 'C3', 'S', 'BANK CHARGES', 'AMAZONFEE',
                       'ADJUST', 'ADJUST2', 'CRUK', 'TEST001', 'TEST002', 'PADS', 'GIFT', 'B')
        OR regexp_matches(stock_code, '^[gG][iI][fF][tT]_0001'))
),
clean_lines AS (
    SELECT *, quantity * price AS line_revenue FROM product_lines WHERE quantity > 0 AND price > 0 AND isfinite(price)
),
transactions AS (
    SELECT customer_id, invoice, min(invoice_date) AS invoice_date, sum(line_revenue) AS revenue,
           sum(quantity)::BIGINT AS quantity, count(DISTINCT stock_code) AS n_distinct_products,
           first(country ORDER BY invoice_date NULLS LAST, country) FILTER (country IS NOT NULL) AS country
    FROM clean_lines WHERE invoice IS NOT NULL GROUP BY customer_id, invoice
)"""


def build_histories_sql(cutoff: str) -> str:
    """Build SQL for customer RFM summaries as of the SQL timestamp `cutoff`, with 183-day holdout outcomes."""
    return f"""
    SELECT customer_id, frequency, last_day - first_day AS recency, ({cutoff})::DATE - first_day AS t, monetary_value,
           t <= 60 AS is_new_cohort, coalesce(n_days, 0) AS actual_holdout_purchases, (n_days IS NULL)::INT AS churned
    FROM (
        SELECT customer_id, count(*) - 1 AS frequency, min(day) AS first_day, max(day) AS last_day,
               coalesce(list_avg(list(revenue ORDER BY day)[2:]), 0) AS monetary_value
        FROM (SELECT customer_id, invoice_date::DATE AS day, sum(revenue) AS revenue
              FROM transactions WHERE invoice_date <= {cutoff} GROUP BY ALL)
        GROUP BY customer_id
    ) LEFT JOIN (
        SELECT customer_id, count(DISTINCT invoice_date::DATE) AS n_days FROM transactions
        WHERE invoice_date > {cutoff} AND invoice_date <= {cutoff} + INTERVAL 183 DAY GROUP BY customer_id
    ) USING (customer_id)"""


WITH_HISTORIES = f"{WITH_TRANSACTIONS},\nhistories AS ({build_histories_sql(CUTOFF)})"

STORED_PARAMETERS = """(
    SELECT 1 AS draw_id, 0.8::DOUBLE AS r, 60::DOUBLE AS alpha, 0.8::DOUBLE AS a, 4::DOUBLE AS b,
           2::DOUBLE AS p, 4::DOUBLE AS q, 600::DOUBLE AS v)"""
MONTH_ENDS_AND_HOLDOUT = "list_append(range(30, 361, 30), 183)"


def build_forecast_ctes(
    histories: str,
    draws: str = STORED_PARAMETERS,
    horizons: str = MONTH_ENDS_AND_HOLDOUT,
) -> str:
    """Build CTEs: `modelled` and `scores` per customer and draw, and `forecasts` of expected purchases y per horizon h.

    Unlike the Spark implementation, the forecasts use the published hypergeometric formula.
    """
    return f"""
modelled AS (
    SELECT *,
           CASE WHEN frequency = 0 THEN 1
                ELSE 1 / (1 + a / (b + frequency - 1) * pow((alpha + t) / (alpha + recency), r + frequency))
           END AS p_alive,
           CASE WHEN isfinite(monetary_value) AND monetary_value >= 0
                THEN p * (v + frequency * monetary_value) / (p * frequency + q - 1)
           END AS expected_avg_value
    FROM (SELECT *, unnest((SELECT list(draw) FROM {draws} AS draw WHERE q > 1), recursive := true) FROM {histories})
    WHERE frequency >= 0 AND recency BETWEEN 0 AND t
),
series AS (
    SELECT draw_id, frequency, t, h, (a + b + frequency - 1) / (a - 1) * (1 - pow(1 - z, r + frequency) * list_reduce(
        range(ceil((2 * z * (r + frequency) + 50) / (1 - z))::BIGINT, 0, -1)::DOUBLE[],
        lambda tail, n:
            1 + tail * z * (r + frequency + n - 1) * (b + frequency + n - 1) / (a + b + frequency + n - 2) / n,
        1::DOUBLE)) AS if_alive
    FROM (SELECT *, h / (alpha + t + h) AS z
          FROM (SELECT *, unnest({horizons}) AS h
                FROM (SELECT DISTINCT draw_id, r, alpha, a, b, frequency, t FROM modelled)))
),
forecasts AS (
    SELECT customer_id, draw_id, p_alive, expected_avg_value, h, p_alive * if_alive AS y
    FROM modelled JOIN series USING (draw_id, frequency, t)
),
months AS (
    SELECT *, (h / 30)::INT AS month_no,
           y - lag(y, 1, 0) OVER (PARTITION BY customer_id, draw_id ORDER BY h) AS purchases
    FROM forecasts WHERE h % 30 = 0
),
scores AS (
    SELECT customer_id, y AS predicted_purchases_holdout, p_alive, expected_avg_value,
           0.30 * expected_avg_value * discounted AS clv_12m
    FROM forecasts JOIN (
        SELECT customer_id, draw_id, sum(purchases / pow(1.01, month_no)) AS discounted FROM months GROUP BY ALL
    ) USING (customer_id, draw_id)
    WHERE h = 183
)"""


# CTEs that join value and risk scores, compute each offer's expected savings and rank customers under each policy.
WITH_EXPECTED_SAVES = """
WITH saves AS (
    SELECT *,
           CASE WHEN isfinite(clv_12m) AND isfinite(p_churn) THEN clv_12m * p_churn END AS value_at_risk,
           value_at_risk * 0.2 - 5 AS expected_save,
           CASE WHEN isfinite(predicted_purchases_holdout)
                THEN 5 * (1 + 0.2 * ln(1 + greatest(predicted_purchases_holdout, 0))) END AS variable_cost,
           value_at_risk * 0.2 - variable_cost AS expected_save_variable_cost
    FROM customer_values JOIN risk_scores USING (customer_id)
),
scored AS (SELECT * FROM saves WHERE value_at_risk IS NOT NULL),
uniform_order AS (
    SELECT *, row_number() OVER (ORDER BY expected_save DESC, customer_id) AS priority_no
    FROM saves WHERE expected_save > 0
),
greedy_order AS (
    SELECT *, row_number() OVER by_return AS priority_no, sum(variable_cost) OVER by_return AS running_cost
    FROM saves WHERE expected_save_variable_cost > 0
    WINDOW by_return AS (ORDER BY expected_save_variable_cost / variable_cost DESC, customer_id)
)"""

ORDER_LINES = f"SELECT {LINE_COLUMNS} FROM order_lines"
CLEAN_ORDER_LINES = f"{WITH_TRANSACTIONS} SELECT * FROM clean_lines"
TRANSACTIONS = f"{WITH_TRANSACTIONS} SELECT * FROM transactions"
