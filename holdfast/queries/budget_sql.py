"""DuckDB reference SQL for the queries in `holdfast.queries.budget` that do not use random sampling."""

from holdfast.queries.inputs_sql import (
    WITH_HISTORIES,
    WITH_EXPECTED_SAVES,
    build_forecast_ctes,
)


def _build_policy_columns_sql(budget: str) -> str:
    return f"""expected_save,
       customer_id IN (SELECT customer_id FROM uniform_order WHERE 5 * priority_no <= {budget})
           AS selected_uniform_cost,
       variable_cost, expected_save_variable_cost,
       customer_id IN (SELECT customer_id FROM greedy_order WHERE running_cost <= {budget})
           AS selected_variable_cost_knapsack"""


BUDGET_ALLOCATION_JOB = f"""{WITH_EXPECTED_SAVES}
SELECT customer_id, predicted_purchases_holdout, p_alive, expected_avg_value, clv_12m, p_churn, fold, value_at_risk,
       {_build_policy_columns_sql("5000")}
FROM saves"""

VALUE_AT_RISK = f"{WITH_EXPECTED_SAVES} SELECT customer_id, clv_12m, p_churn, value_at_risk, expected_save FROM saves"
VARIABLE_COST = f"{WITH_EXPECTED_SAVES} SELECT customer_id, variable_cost, expected_save_variable_cost FROM saves"

ALLOCATE_UNIFORM = f"""{WITH_EXPECTED_SAVES}
SELECT customer_id, priority_no, clv_12m, p_churn, expected_save FROM uniform_order WHERE priority_no <= 1000"""

ALLOCATE_GREEDY = f"""{WITH_EXPECTED_SAVES}
SELECT customer_id, priority_no, variable_cost, expected_save_variable_cost, running_cost
FROM greedy_order WHERE running_cost <= 5000"""

ALLOCATE_SCALED_BUDGET = f"""{WITH_EXPECTED_SAVES}
SELECT customer_id, {_build_policy_columns_sql("(SELECT count(*) FROM scored)")} FROM scored"""

BUDGET_UTILISATION = f"""{WITH_EXPECTED_SAVES}
SELECT *, 5000 - spent AS left_over FROM (
    SELECT 'uniform' AS policy, count(*) AS n_eligible, least(count(*), 1000) AS n_selected,
           5::DOUBLE * n_selected AS spent
    FROM uniform_order
    UNION ALL
    SELECT 'greedy', count(*), count(*) FILTER (running_cost <= 5000),
           coalesce(max(running_cost) FILTER (running_cost <= 5000), 0)
    FROM greedy_order
)"""

ALLOCATION_SENSITIVITY = f"""{WITH_EXPECTED_SAVES}
SELECT uplift, cost_per_customer, len(funded) AS n_selected, coalesce(list_sum(funded), 0) AS net_value_retained
FROM (
    SELECT *, [at_risk * uplift - cost_per_customer FOR at_risk IN best_first[:floor(5000 / cost_per_customer)::INT]
               IF at_risk * uplift - cost_per_customer > 0] AS funded
    FROM (SELECT uplift, unnest([2.5, 5, 7.5, 10, 15]::DOUBLE[]) AS cost_per_customer,
                 (SELECT coalesce(list(value_at_risk ORDER BY value_at_risk DESC), []) FROM scored) AS best_first
          FROM unnest([0.05, 0.1, 0.2, 0.3, 0.5]::DOUBLE[]) AS uplifts(uplift))
)"""

BUDGET_FRONTIER = f"""{WITH_EXPECTED_SAVES}
SELECT reach_pct, 5::DOUBLE * k AS budget, count(priority_no) AS n_selected,
       coalesce(sum(expected_save), 0) AS net_value_retained, min(expected_save) AS marginal_save
FROM (SELECT i::INT AS reach_pct, i * (SELECT count(*) FROM scored) // 100 AS k FROM range(1, 101) AS percents(i))
LEFT JOIN uniform_order ON priority_no <= k
GROUP BY reach_pct, k"""

NO_CLASSIFIER_SHORTLIST = f"""{WITH_HISTORIES}, {build_forecast_ctes("histories")}
SELECT customer_id, p_alive, clv_12m, clv_12m * (1 - p_alive) * 0.2 - 5 AS expected_save
FROM scores WHERE expected_save > 0 ORDER BY expected_save DESC, customer_id LIMIT 1000"""
