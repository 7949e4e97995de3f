"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE
letters(letter) AS (VALUES ('A'), ('B'), ('C'), ('D'), ('E')),
orders(filter_order) AS (
    SELECT '' UNION ALL SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
),
steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS letter, left(filter_order, step - 1) AS earlier
    FROM orders, range(1, 6) numbers(step) WHERE length(filter_order) = 5
),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM texts
),
kinds AS (
    SELECT part, failed, count(*) AS n,
        count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE quality = 1)) AS n_good,
        count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1)) AS n_toxic
    FROM judged GROUP BY part, failed
),
replayed AS (
    SELECT *, contains(failed, letter) AS fails, translate(failed, earlier, '') <> failed AS gone FROM kinds, steps
),
totals AS (
    SELECT part, filter_order, step, letter,
        sum(if(NOT fails AND NOT gone, n, 0))::BIGINT AS kept,
        sum(if(fails AND NOT gone, n, 0))::BIGINT AS removed,
        sum(if(fails AND gone, n, 0))::BIGINT AS redundant,
        sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
        sum(if(fails AND NOT gone, n_good, 0))::BIGINT AS good_lost,
        sum(if(fails AND NOT gone, n_toxic, 0))::BIGINT AS toxic_lost
    FROM replayed GROUP BY ALL
)
SELECT * EXCLUDE letter, (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM totals
"""
