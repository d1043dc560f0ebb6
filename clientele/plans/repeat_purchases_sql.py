"""DuckDB reference queries for the exact results of :mod:`clientele.plans.repeat_purchases`.

The queries assume default job arguments.
"""

from clientele.plans.common_sql import (
    AS_OF,
    MONEY,
    purchaser_metrics_sql,
    qualifying_orders_sql,
)

COHORT_RETENTION = f"""
    WITH purchases AS (
        SELECT *, date_trunc('month', min(order_day) OVER (PARTITION BY member_id)) AS cohort,
               datediff('month', cohort, order_day) AS months_since
        FROM {qualifying_orders_sql()}),
    calendar AS (
        SELECT cohort, count(DISTINCT member_id) AS cohort_size,
               unnest(generate_series(0, datediff('month', cohort, DATE '{AS_OF}'))) AS months_since
        FROM purchases GROUP BY cohort),
    totals AS (
        SELECT cohort, months_since, cohort_size, count(DISTINCT member_id) AS n_buyers,
               count(DISTINCT (member_id, order_id)) FILTER (order_id IS NOT NULL) AS n_orders,
               sum(coalesce(amount, 0))::{MONEY} AS revenue
        FROM calendar LEFT JOIN purchases USING (cohort, months_since) GROUP BY ALL)
    SELECT strftime(cohort, '%Y-%m') AS cohort_month, months_since::INT AS months_since,
           cohort_size, n_buyers, n_orders, revenue, n_buyers / cohort_size AS retention,
           (sum(revenue) OVER (PARTITION BY cohort ORDER BY months_since))::{MONEY}
           AS cumulative_revenue
    FROM totals"""

# Training, test and inference rows for the lapse model, excluding its predictions.
LAPSE_EXAMPLES = f"""
    SELECT member_id, DATE '2021-09-22' AS as_of,
           if(md5('42:' || member_id) < '33333333', 'test', 'train') AS split,
           recency, frequency, revenue,
           (member_id NOT IN (SELECT member_id FROM {qualifying_orders_sql()}
                              WHERE order_day > DATE '2021-09-22'))::INT AS label
    FROM {purchaser_metrics_sql("2021-09-22")}
    UNION ALL
    SELECT member_id, DATE '{AS_OF}', 'current', recency, frequency, revenue, NULL
    FROM {purchaser_metrics_sql()}"""
