"""DuckDB reference queries for the exact results of :mod:`clientele.plans.order_quality`.

The queries assume default job arguments.
"""

from clientele.plans.common_sql import (
    AS_OF,
    MONEY,
    SUCCESSFUL_ORDER_FILTER,
    qualifying_orders_sql,
    segmented_members_sql,
    parse_day_sql,
)

DAILY_ORDER_VOLUME = f"""
    WITH dated AS (SELECT *, {parse_day_sql("order_date")} AS order_day FROM member_orders),
    calendar AS (
        SELECT unnest(generate_series(min(order_day), DATE '{AS_OF}', INTERVAL 1 DAY))::DATE
               AS order_day FROM dated)
    SELECT order_day, count(order_id) AS n_rows, count(DISTINCT order_id) AS n_orders,
           count(*) FILTER (loaded_at >= order_day + 1) AS n_late_rows,
           sum(coalesce(amount, 0))::{MONEY} AS amount
    FROM calendar LEFT JOIN dated USING (order_day) GROUP BY order_day"""

ORDER_QUALIFICATION_AUDIT = f"""
    WITH judged AS (
        SELECT o.*, CASE
            WHEN {parse_day_sql("order_date")} IS NULL THEN 'invalid_date'
            WHEN order_date > '{AS_OF}' THEN 'after_cutoff'
            WHEN (order_type IN (0, 2)) IS NOT TRUE THEN 'order_type'
            WHEN (status_id IN (11, 12, 14, 15, 20, 74, 75)) IS NOT TRUE THEN 'status'
            WHEN m.member_id IS NULL THEN 'unknown_member'
            WHEN m.member_id IN (SELECT member_id FROM blocked_members) THEN 'blocked'
            WHEN member_type IS NULL OR member_type = 'retailer' THEN 'member_type'
            WHEN is_flagged IS DISTINCT FROM 0 THEN 'flagged'
            WHEN signup_date IS NULL OR signup_date > DATE '{AS_OF}' THEN 'signup'
            ELSE 'qualifies' END AS reason
        FROM member_orders o LEFT JOIN members m ON m.member_id = o.member_id)
    SELECT reason, count(order_id) AS n_rows, count(DISTINCT order_id) AS n_orders,
           count(DISTINCT member_id) AS n_members, coalesce(sum(amount), 0)::{MONEY} AS amount
    FROM (SELECT unnest(['invalid_date', 'after_cutoff', 'order_type', 'status', 'unknown_member',
                         'blocked', 'member_type', 'flagged', 'signup', 'qualifies']) AS reason)
    LEFT JOIN judged USING (reason) GROUP BY reason"""

REPEATED_ORDER_IMPACT = f"""
    SELECT member_id, count(DISTINCT order_id) AS frequency, count(*) - frequency AS extra_rows,
           sum(paid)::{MONEY} AS revenue, (sum(paid) FILTER (version = 1))::{MONEY} AS revenue_once
    FROM (SELECT *, coalesce(amount, 0) AS paid, row_number() OVER (
              PARTITION BY member_id, order_id ORDER BY loaded_at DESC, paid DESC) AS version
          FROM {qualifying_orders_sql()})
    GROUP BY member_id HAVING extra_rows > 0"""

_ON_TIME_FILTER = "loaded_at < TIMESTAMP '2021-12-23 00:00:00'"
LATE_ORDER_RESTATEMENT = f"""
    SELECT member_id, p.rfm_score AS published_score, r.rfm_score AS restated_score,
           p.category AS published_category, r.category AS restated_category,
           coalesce(n, 0) AS late_rows
    FROM {segmented_members_sql(AS_OF, f"{SUCCESSFUL_ORDER_FILTER} AND {_ON_TIME_FILTER}")} p JOIN {segmented_members_sql()} r USING (member_id)
    LEFT JOIN (SELECT member_id, count(*) AS n FROM {qualifying_orders_sql()} WHERE NOT {_ON_TIME_FILTER}
               GROUP BY member_id) USING (member_id)
    WHERE p.rfm_score <> r.rfm_score"""
