"""DuckDB SQL for the final tables of `holdfast.queries.streams`, as batch queries over the whole input."""

from holdfast.queries.budget_sql import ALLOCATE_UNIFORM
from holdfast.queries.inputs_sql import (
    CLEAN_ORDER_LINES,
    HOLDOUT_END,
    WITH_TRANSACTIONS,
    build_forecast_ctes,
)
from holdfast.queries.loading_sql import WITH_EXTRACTS

STREAM_EXTRACT_INGEST = f"""{WITH_EXTRACTS}
SELECT file_name, received_at, accepted, coalesce(sent, 0) AS n_data_lines, coalesce(good, 0) AS n_loaded,
       if(accepted, n_data_lines - n_loaded, 0) AS n_quarantined
FROM extract_files JOIN headers USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS sent FROM data_lines GROUP BY ALL) USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS good FROM loaded GROUP BY ALL) USING (file_name)"""

STREAM_CLEAN_LINES = CLEAN_ORDER_LINES

STREAM_DAILY_PURCHASES = f"""{WITH_TRANSACTIONS}
SELECT invoice_date::DATE AS purchase_day, count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT (customer_id, invoice)) FILTER (invoice IS NOT NULL) AS n_invoices, sum(line_revenue) AS revenue
FROM clean_lines WHERE invoice_date IS NOT NULL GROUP BY purchase_day"""

STREAM_CUSTOMER_RFM = f"""{WITH_TRANSACTIONS},
customers AS (
    SELECT customer_id, min(day) AS first_day, max(day) AS last_day, count(*) - 1 AS frequency,
           last_day - first_day AS recency, ({HOLDOUT_END})::DATE - first_day AS t,
           coalesce(list_avg(list(revenue ORDER BY day)[2:]), 0) AS monetary_value
    FROM (SELECT customer_id, invoice_date::DATE AS day, sum(line_revenue) AS revenue
          FROM clean_lines WHERE invoice_date <= {HOLDOUT_END} GROUP BY ALL)
    GROUP BY customer_id
), {build_forecast_ctes("customers")}
SELECT customer_id, first_day, last_day, frequency, recency, t, monetary_value, p_alive FROM modelled"""

STREAM_BUDGET_SHORTLIST = ALLOCATE_UNIFORM
