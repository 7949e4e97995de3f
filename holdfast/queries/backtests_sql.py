"""DuckDB reference SQL for the exact queries in `holdfast.queries.backtests`. AUC uses the rank-sum formula."""

_AUC_EXPR = "(sum(mid_rank * churned) - sum(churned) * (sum(churned) + 1) / 2) / nullif(sum(churned) * sum(1 - churned), 0)"


def _build_mid_rank_sql(relation: str, partition_by: str) -> str:
    return f"""(
    SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY score)
              + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2 AS mid_rank
    FROM {relation})"""


_WITH_SCORES = """
WITH scores AS (
    SELECT * FROM (
        SELECT fold, churned, unnest(['score_a', 'score_b', 'one_minus_p_alive', 'recency']) AS score_name,
               unnest([score_a, score_b, 1 - p_alive, days_since_last_purchase]) AS score
        FROM backtest_scores
    ) WHERE isfinite(score)
),
grid AS (
    SELECT fold, unnest(['score_a', 'score_b', 'one_minus_p_alive', 'recency']) AS score_name
    FROM (VALUES ('train'), ('test')) AS folds(fold)
)"""

ROC_AUC = f"""{_WITH_SCORES}
SELECT fold, score_name, count(score) AS n_scored, count(*) FILTER (churned = 1) AS n_churned, {_AUC_EXPR} AS auc
FROM grid LEFT JOIN {_build_mid_rank_sql("scores", "fold, score_name")} USING (fold, score_name) GROUP BY fold, score_name"""

BRIER_SCORE = f"""{_WITH_SCORES}
SELECT fold, score_name, count(score) AS n_scored, avg(pow(score - churned, 2)) AS brier,
       avg(score) AS mean_predicted, avg(churned) AS churn_rate
FROM grid LEFT JOIN scores USING (fold, score_name)
WHERE score_name IN ('score_a', 'score_b') GROUP BY fold, score_name"""

RELIABILITY_CURVE = f"""{_WITH_SCORES},
tested AS (SELECT * FROM scores WHERE fold = 'test' AND score_name IN ('score_a', 'score_b')),
deciles AS (
    SELECT score_name, [ordered[k * (len(ordered) - 1) // 10 + 1] FOR k IN range(1, 10)] AS edges
    FROM (SELECT score_name, list(score ORDER BY score) AS ordered FROM tested GROUP BY score_name)
)
SELECT score_name, len([edge FOR edge IN edges IF edge < score])::INT AS bin_no, count(*) AS n_customers,
       avg(score) AS mean_predicted, avg(churned) AS observed_churn_rate
FROM tested JOIN deciles USING (score_name) GROUP BY score_name, bin_no"""


def _build_comparison_sql(relation: str, model_names: str) -> str:
    return f"""
WITH tracked AS (
    SELECT *, 'pooled' AS track FROM {relation}
    UNION ALL SELECT *, 'repeat_buyers_only' FROM {relation} WHERE is_one_time_buyer = 0
),
tested AS (
    SELECT track, churned, unnest(['majority', 'one_minus_p_alive', 'recency', 'score_a', 'score_b']) AS model,
           unnest([train_rate, 1 - p_alive, days_since_last_purchase, score_a, score_b]) AS score
    FROM (SELECT *, coalesce(avg(churned) FILTER (fold = 'train') OVER (PARTITION BY track), 0) AS train_rate
          FROM tracked)
    WHERE fold = 'test'
),
measured AS (
    SELECT track, model, count(score) AS n_test, {_AUC_EXPR} AS auc,
           avg(pow(score - churned, 2)) FILTER (model NOT IN ('one_minus_p_alive', 'recency')) AS brier
    FROM (SELECT track, unnest([{model_names}]) AS model FROM (VALUES ('pooled'), ('repeat_buyers_only')) AS tracks(track))
    LEFT JOIN {_build_mid_rank_sql("tested", "track, model")} USING (track, model)
    GROUP BY track, model
)
SELECT *, CASE WHEN track = 'repeat_buyers_only' AND model <> 'majority'
               THEN auc - (SELECT auc FROM measured WHERE track = 'repeat_buyers_only' AND model = 'one_minus_p_alive')
          END AS incremental_auc_over_p_alive
FROM measured"""


HEURISTIC_BASELINES = _build_comparison_sql(
    "backtest_scores", "'majority', 'one_minus_p_alive', 'recency'"
)
MODEL_COMPARISON = _build_comparison_sql(
    "(SELECT * FROM backtest_scores WHERE isfinite(score_a) AND isfinite(score_b) AND isfinite(p_alive))",
    "'majority', 'one_minus_p_alive', 'recency', 'score_a', 'score_b'",
)
