"""DuckDB SQL for `holdfast.queries.segments`, except queries that need a quantile sketch or Student's t."""

from holdfast.queries.inputs_sql import WITH_EXPECTED_SAVES


def _build_band_sql(column: str) -> str:
    sorted_values = f"list({column} ORDER BY {column})"
    low_cut, medium_cut = (
        f"(SELECT {sorted_values}[{k} * (count(*) - 1) // 3 + 1] FROM scored)"
        for k in (1, 2)
    )
    return f"CASE WHEN {column} <= {low_cut} THEN 'Low' WHEN {column} <= {medium_cut} THEN 'Medium' ELSE 'High' END"


_WITH_BANDS = f"""{WITH_EXPECTED_SAVES},
banded AS (
    SELECT customer_id, clv_12m, p_churn, {_build_band_sql("clv_12m")} AS clv_tercile, {_build_band_sql("p_churn")} AS risk_tercile
    FROM scored
),
cells AS (
    SELECT clv_tercile, risk_tercile, coalesce(n, 0) AS observed,
           value_total * risk_total / (SELECT count(*) FROM banded) AS expected
    FROM (SELECT *, unnest(['Low', 'Medium', 'High']) AS risk_tercile
          FROM (SELECT clv_tercile, count(*) AS value_total FROM banded GROUP BY ALL))
    JOIN (SELECT risk_tercile, count(*) AS risk_total FROM banded GROUP BY ALL) USING (risk_tercile)
    LEFT JOIN (
        SELECT clv_tercile, risk_tercile, count(*) AS n FROM banded GROUP BY ALL
    ) USING (clv_tercile, risk_tercile)
)"""

VALUE_RISK_TERCILES = f"{_WITH_BANDS} SELECT * FROM banded"

SEGMENT_SUMMARY = f"""{_WITH_BANDS}
SELECT clv_tercile, risk_tercile, count(*) AS n_customers, avg(clv_12m) AS mean_clv, avg(p_churn) AS mean_p_churn,
       coalesce(any_value(recommended_action), 'Review manually') AS recommended_action
FROM banded LEFT JOIN retention_playbook USING (clv_tercile, risk_tercile) GROUP BY clv_tercile, risk_tercile"""

SEGMENT_CONTINGENCY = f"{_WITH_BANDS} SELECT * FROM cells"

# Three bands give 0, 1, 2 or 4 degrees of freedom. For 1, the p-value uses the series expansion of the error function.
SEGMENT_CHI_SQUARE = f"""{_WITH_BANDS},
tested AS (
    SELECT coalesce(sum(observed), 0)::BIGINT AS n_customers,
           if(count(*) = 0, 0, (count(DISTINCT clv_tercile) - 1) * (count(DISTINCT risk_tercile) - 1))::INT AS dof,
           CASE dof WHEN 0 THEN 0 WHEN 1 THEN sum(pow(greatest(abs(observed - expected) - 0.5, 0), 2) / expected)
                ELSE sum(pow(observed - expected, 2) / expected) END AS chi2
    FROM cells
),
tails AS (
    SELECT *, CASE WHEN chi2 = 0 THEN 1 WHEN chi2 > 100 THEN 0 WHEN dof = 2 THEN exp(-chi2 / 2)
                   WHEN dof = 4 THEN exp(-chi2 / 2) * (1 + chi2 / 2)
                   ELSE 1 - list_sum([exp((k + 0.5) * ln(chi2 / 2) - chi2 / 2 - lgamma(k + 1.5)) FOR k IN range(200)])
              END AS tail
    FROM tested
)
SELECT n_customers, chi2, dof, if(tail < 1e-12, 0, tail) AS p_value,
       if(tail < 0.001, '< 0.001', printf('= %.3f', tail)) AS p_text
FROM tails"""

VALUE_RISK_DENSITY = f"""{WITH_EXPECTED_SAVES},
points AS (
    SELECT x, y, min(x) OVER () AS x0, max(x) OVER () - min(x) OVER () AS dx,
           min(y) OVER () AS y0, max(y) OVER () - min(y) OVER () AS dy
    FROM (SELECT p_churn AS x, log10(greatest(clv_12m, 1)) AS y FROM scored)
),
placed AS (
    SELECT *, if(dx = 0, 0, 40 * (x - x0) / dx) AS u, if(dy = 0, 0, 23 * (y - y0) / dy) AS w,
           floor(u + 0.5) AS au, floor(w + 0.5) AS aw, least(floor(u), 39) + 0.5 AS bu, floor(w) + 0.5 AS bw,
           pow(u - au, 2) + 3 * pow(w - aw, 2) < pow(u - bu, 2) + 3 * pow(w - bw, 2) AS takes_a,
           (2 * if(takes_a, au, bu))::INT AS cell_x, (2 * if(takes_a, aw, bw))::INT AS cell_y
    FROM points
)
SELECT cell_x, cell_y, x0 + cell_x / 80 * dx AS centre_p_churn, pow(10, y0 + cell_y / 46 * dy) AS centre_clv,
       count(*) AS n_customers
FROM placed GROUP BY ALL"""
