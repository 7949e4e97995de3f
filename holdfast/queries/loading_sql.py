"""DuckDB SQL for `holdfast.queries.loading`."""

from holdfast.queries.inputs_sql import LINE_COLUMNS, TRANSACTIONS, WITH_TRANSACTIONS

LOAD_TRANSACTIONS_JOB = TRANSACTIONS

# CTEs that parse extract files into headers, data lines and valid records.
WITH_EXTRACTS = r"""
WITH file_lines AS (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT file_name, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM extract_files)
),
records AS (
    SELECT *, regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') AS well_quoted,
           [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM file_lines
),
headers AS (
    SELECT file_name, CASE WHEN line = '' THEN 0 ELSE len(fields) END AS width,
           ['invoice', 'stock_code', 'description', 'quantity', 'invoice_date', 'price', 'customer_id', 'country']
               AS required,
           ['Invoice', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'Price', 'Customer ID', 'Country'] AS raw,
           [least(list_position(fields, required[i]), list_position(fields, raw[i])) FOR i IN range(1, 9)] AS places,
           [required[i] FOR i IN range(1, 9) IF places[i] IS NULL] AS missing,
           len(missing) = 0 AS accepted
    FROM records WHERE line_no = 1
),
data_lines AS (SELECT * FROM records WHERE line_no > 1 AND line <> ''),
loaded AS (
    SELECT * EXCLUDE (f) FROM (
        SELECT f, file_name, f[1] AS invoice, f[2] AS stock_code, f[3] AS description,
               TRY_CAST(regexp_extract(f[4], '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS quantity,
               CASE WHEN strftime(TRY_CAST(f[5] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[5]
                         AND year(TRY_CAST(f[5] AS TIMESTAMP)) BETWEEN 1 AND 9999
                    THEN TRY_CAST(f[5] AS TIMESTAMP) END AS invoice_date,
               TRY_CAST(regexp_extract(f[6], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS price,
               TRY_CAST(regexp_extract(f[7], '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS customer_id, f[8] AS country
        FROM (SELECT file_name, [nullif(fields[place], '') FOR place IN places] AS f
              FROM data_lines JOIN headers USING (file_name) WHERE accepted AND well_quoted AND len(fields) = width)
    )
    WHERE (f[4] IS NULL) = (quantity IS NULL) AND (f[5] IS NULL) = (invoice_date IS NULL)
      AND (f[6] IS NULL) = (price IS NULL) AND (f[7] IS NULL) = (customer_id IS NULL)
)"""

EXTRACT_HEADER_CHECK = f"""{WITH_EXTRACTS}
SELECT file_name, accepted, coalesce(array_to_string(missing, ','), '') AS missing_columns,
       (width - 8 + len(missing))::INT AS n_extra_columns
FROM headers"""

INGEST_EXTRACT_FILES = f"{WITH_EXTRACTS} SELECT * FROM loaded"
EXTRACTS_TO_TRANSACTIONS = f"{WITH_EXTRACTS}, order_lines AS (SELECT * FROM loaded) SELECT * FROM ({TRANSACTIONS})"
DEDUP_ORDER_LINES = (
    f"SELECT {LINE_COLUMNS}, count(*) AS n_copies FROM order_lines GROUP BY ALL"
)
SPLIT_CANCELLATIONS = f"{WITH_TRANSACTIONS} SELECT * FROM cancellations"
DROP_ANONYMOUS_LINES = f"{WITH_TRANSACTIONS} SELECT * FROM identified_lines"
DROP_NON_PRODUCT_LINES = f"{WITH_TRANSACTIONS} SELECT * FROM product_lines"

CLEANING_AUDIT = f"""{WITH_TRANSACTIONS},
sizes(step_no, step_name, rows_after) AS (
    SELECT 0, 'input', count(*) FROM order_lines
    UNION ALL SELECT 1, 'duplicates', count(*) FROM distinct_lines
    UNION ALL SELECT 2, 'cancellations', count(*) FROM main_lines
    UNION ALL SELECT 3, 'anonymous', count(*) FROM identified_lines
    UNION ALL SELECT 4, 'non_product', count(*) FROM product_lines
    UNION ALL SELECT 5, 'non_positive', count(*) FROM clean_lines
)
SELECT *, rows_before - rows_after AS rows_removed, coalesce(rows_removed / nullif(rows_before, 0), 0) AS share_removed,
       step_no = 1 AND rows_removed < 1000 AS too_few_duplicates
FROM (SELECT step_no, step_name, lag(rows_after) OVER (ORDER BY step_no) AS rows_before, rows_after FROM sizes)
WHERE step_no > 0"""

SHEET_OVERLAP_REPORT = f"""
SELECT invoice_date::DATE AS invoice_day, count(*) AS n_rows, count(DISTINCT sheet_name) AS n_sheets,
       count(DISTINCT ({LINE_COLUMNS})) AS n_distinct_lines,
       count(DISTINCT ({LINE_COLUMNS}, sheet_name)) - n_distinct_lines AS n_overlap_copies,
       n_rows - n_distinct_lines - n_overlap_copies AS n_same_sheet_copies
FROM order_lines WHERE invoice_date IS NOT NULL GROUP BY invoice_day"""

TRANSACTIONS_UPSERT = f"""{WITH_TRANSACTIONS},
arrivals AS (
    SELECT struct_pack({LINE_COLUMNS}) AS line,
           CASE WHEN min(loaded_at) < TIMESTAMP '2010-12-10' THEN 1
                WHEN min(loaded_at) < TIMESTAMP '2011-06-10' THEN 2 ELSE 3 END AS delivery
    FROM order_lines GROUP BY line
)
SELECT * FROM transactions JOIN (
    SELECT customer_id, invoice, min(delivery) AS first_delivery, max(delivery) AS last_delivery
    FROM clean_lines JOIN arrivals ON struct_pack({LINE_COLUMNS}) IS NOT DISTINCT FROM line GROUP BY ALL
) USING (customer_id, invoice)"""
