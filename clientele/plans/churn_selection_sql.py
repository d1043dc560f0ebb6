"""DuckDB reference SQL for the exact results of :mod:`clientele.plans.churn_selection` with default arguments."""

from clientele.plans.churn_data_sql import CUSTOMERS_WITH_SPLIT
from clientele.plans.churn_selection import CONTINUOUS_COLUMNS

OUTLIER_SCREENING = f"""
    WITH customers AS {CUSTOMERS_WITH_SPLIT},
    cells AS (
        SELECT customer_id, split, name, value
        FROM customers UNPIVOT (value FOR name IN ({", ".join(CONTINUOUS_COLUMNS)}))
        WHERE isfinite(value)),
    quartiles AS (
        SELECT name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
        FROM cells WHERE split = 'train' GROUP BY name HAVING q1 < q3),
    outlying AS (
        SELECT customer_id, list(name ORDER BY list_position({list(CONTINUOUS_COLUMNS)}, name)) AS names
        FROM cells JOIN quartiles USING (name)
        WHERE greatest(q1 - value, value - q3) > 3 * (q3 - q1) + 1e-9 GROUP BY customer_id)
    SELECT customer_id, split, coalesce(names, []) AS outlier_columns,
           split = 'train' AND names IS NOT NULL AS removed
    FROM customers LEFT JOIN outlying USING (customer_id)"""
