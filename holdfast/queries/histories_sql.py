"""DuckDB reference SQL for `holdfast.queries.histories`."""

from holdfast.queries.inputs_sql import (
    CUTOFF,
    HOLDOUT_END,
    WITH_HISTORIES,
    WITH_TRANSACTIONS,
    build_histories_sql,
)

_SUMMARY_COLUMNS = "customer_id, frequency, recency, t, monetary_value, is_new_cohort"

RFM_LABELS_JOB = f"{WITH_HISTORIES} SELECT {_SUMMARY_COLUMNS}, churned FROM histories"
RFM_SUMMARY = f"{WITH_HISTORIES} SELECT {_SUMMARY_COLUMNS} FROM histories"
CHURN_LABELS = (
    f"{WITH_HISTORIES} SELECT customer_id, churned, is_new_cohort FROM histories"
)
HOLDOUT_PURCHASES = (
    f"{WITH_HISTORIES} SELECT customer_id, actual_holdout_purchases FROM histories"
)

CALIBRATION_HOLDOUT_SPLIT = f"""{WITH_TRANSACTIONS}
SELECT customer_id, invoice, invoice_date, revenue,
       CASE WHEN invoice_date <= {CUTOFF} THEN 'calibration' ELSE 'holdout' END AS window_name
FROM transactions WHERE invoice_date <= {HOLDOUT_END}"""

PURCHASE_DAYS = f"""
SELECT customer_id, window_name, invoice_date::DATE AS purchase_day, count(*) AS n_invoices, sum(revenue) AS revenue
FROM ({CALIBRATION_HOLDOUT_SPLIT}) GROUP BY ALL"""

RFM_INVARIANT_CHECK = """
SELECT count(*) AS n_customers, count(*) FILTER (t < recency) AS n_violations,
       coalesce(array_to_string(min(customer_id, 5) FILTER (t < recency), ','), '') AS example_ids,
       n_violations = 0 AS passed
FROM rfm_histories"""

SUSPECT_LABELS = f"""{WITH_HISTORIES}
SELECT count(*) AS n_repeat_buyers, count(*) FILTER (recency > 183 * frequency) AS n_suspect,
       coalesce(n_suspect / nullif(n_repeat_buyers, 0), 0) AS suspect_share
FROM histories WHERE frequency > 0"""

CHURN_BASE_RATES = f"""{WITH_HISTORIES}
SELECT population, count(customer_id) AS n_customers, count(*) FILTER (churned = 1) AS n_churned,
       count(*) FILTER (is_new_cohort) AS n_new_cohort, avg(churned) AS churn_rate
FROM (VALUES ('all'), ('one_time'), ('repeat')) AS populations(population)
LEFT JOIN (
    SELECT *, unnest(['all', if(frequency = 0, 'one_time', 'repeat')]) AS population FROM histories
) USING (population)
GROUP BY population"""

ROLLING_CUTOFF_SNAPSHOTS = WITH_TRANSACTIONS + " UNION ALL ".join(
    f"\nSELECT ({cutoff})::DATE AS cutoff_date, {_SUMMARY_COLUMNS}, churned FROM ({build_histories_sql(cutoff)})"
    for cutoff in (f"{CUTOFF} - INTERVAL {months} MONTH" for months in range(13))
)

LABEL_WINDOW_SENSITIVITY = f"""{WITH_HISTORIES},
customers AS (
    SELECT customer_id, if(frequency = 0, 'one_time', 'repeat') AS population,
           (SELECT min(invoice_date) FROM transactions WHERE transactions.customer_id = histories.customer_id
            AND invoice_date > {CUTOFF} AND invoice_date <= {HOLDOUT_END}) AS returned_at
    FROM histories
)
SELECT holdout_days, population, count(customer_id) AS n_customers,
       n_customers - count(*) FILTER (returned_at <= {CUTOFF} + to_days(holdout_days)) AS n_churned,
       n_churned / nullif(n_customers, 0) AS churn_rate,
       count(*) FILTER (returned_at > {CUTOFF} + to_days(holdout_days)) AS n_returned_later
FROM (SELECT unnest([30, 60, 90, 120, 150, 183]) AS holdout_days, population
      FROM (VALUES ('one_time'), ('repeat')) AS populations(population))
LEFT JOIN customers USING (population)
GROUP BY holdout_days, population"""

RFM_ROLL_FORWARD = f"""{WITH_TRANSACTIONS},
previous AS (
    WITH order_lines AS (SELECT * FROM main.order_lines WHERE loaded_at < TIMESTAMP '2011-06-10')
    SELECT customer_id, frequency AS previous_frequency FROM ({RFM_SUMMARY})
)
SELECT {_SUMMARY_COLUMNS}, previous_frequency FROM ({build_histories_sql(HOLDOUT_END)}) LEFT JOIN previous USING (customer_id)"""
