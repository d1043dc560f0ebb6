"""DuckDB reference SQL for :mod:`clientele.plans.log_reports` with default arguments."""

from clientele.plans.common_sql import (
    LOG_ENTRIES,
    MONEY,
    SUCCESSFUL_ORDER_FILTER,
    segment_as_of_sql,
    parse_day_sql,
)

SEGMENT_PERIODS = f"""
    SELECT member_id, (row_number() OVER days)::INT AS period_no, category,
           rfm_score AS entry_score, day AS valid_from, lead(day) OVER days AS valid_to
    FROM (SELECT * FROM {LOG_ENTRIES} QUALIFY
          category IS DISTINCT FROM lag(category) OVER (PARTITION BY member_id ORDER BY day))
    WINDOW days AS (PARTITION BY member_id ORDER BY day)"""

SEGMENT_STATE_AS_OF = f"""
    SELECT member_id, category, rfm_score, day AS logged_on, member_since, category_since
    FROM (SELECT * FROM {LOG_ENTRIES} WHERE day <= DATE '2021-09-30'
          QUALIFY day = max(day) OVER (PARTITION BY member_id))
    JOIN (SELECT member_id, min(valid_from) AS member_since, max(valid_from) AS category_since
          FROM ({SEGMENT_PERIODS}) WHERE valid_from <= DATE '2021-09-30' GROUP BY member_id)
    USING (member_id)"""

SEGMENT_DAILY_HEADCOUNT = f"""
    SELECT as_of::DATE AS as_of, category,
           count(*) FILTER (valid_from <= as_of AND (valid_to > as_of) IS NOT FALSE) AS n_members,
           count(*) FILTER (valid_from = as_of) AS n_entered,
           count(*) FILTER (valid_to = as_of) AS n_left
    FROM (SELECT *, unnest(generate_series(DATE '2021-01-01', DATE '2021-12-18', INTERVAL 1 DAY))
          AS as_of FROM ({SEGMENT_PERIODS}))
    GROUP BY ALL"""

SEGMENT_TRANSITION_MATRIX = f"""
    WITH periods AS ({SEGMENT_PERIODS})
    SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY move_month, from_category) AS share
    FROM (SELECT left(b.valid_from::VARCHAR, 7) AS move_month, a.category AS from_category,
                 b.category AS to_category, count(*) AS n_moves,
                 count(DISTINCT a.member_id) AS n_members
          FROM periods a JOIN periods b ON a.member_id = b.member_id AND a.valid_to = b.valid_from
          GROUP BY ALL)"""

SEGMENT_DWELL_TIMES = f"""
    SELECT category, count(days) AS n_closed, count(*) - count(days) AS n_open,
           avg(days) AS mean_days, quantile_cont(days, 0.5) AS median_days,
           quantile_cont(days, 0.9) AS p90_days
    FROM (SELECT category, (valid_to - valid_from)::DOUBLE AS days FROM ({SEGMENT_PERIODS}))
    GROUP BY category"""

SEGMENT_MIX_FORECAST = f"""
    WITH RECURSIVE earlier AS {segment_as_of_sql("2021-11-18")}, today AS {segment_as_of_sql("2021-12-18")},
    rates AS (
        SELECT e.category AS origin, t.category AS target,
               count(*) / sum(count(*)) OVER (PARTITION BY e.category) AS rate
        FROM earlier e JOIN today t USING (member_id) GROUP BY e.category, t.category
        UNION ALL
        SELECT DISTINCT category, category, 1 FROM today
        WHERE category NOT IN (SELECT category FROM earlier)),
    mix AS (
        SELECT 0 AS step, category, count(*)::DOUBLE AS expected_members
        FROM today GROUP BY category
        UNION ALL
        SELECT step + 1, target, sum(expected_members * rate)
        FROM mix JOIN rates ON origin = category WHERE step < 12 GROUP BY step, target)
    SELECT * FROM mix"""

REVENUE_BY_SEGMENT_AT_ORDER = f"""
    SELECT left(order_date, 7) AS order_month, category, count(DISTINCT order_id) AS n_orders,
           count(DISTINCT o.member_id) AS n_members, sum(coalesce(amount, 0))::{MONEY} AS revenue
    FROM (SELECT *, {parse_day_sql("order_date")} AS order_day FROM member_orders
          WHERE {SUCCESSFUL_ORDER_FILTER} AND order_day IS NOT NULL) o
    ASOF LEFT JOIN {LOG_ENTRIES} e ON e.member_id = o.member_id AND o.order_day > e.day
    GROUP BY ALL"""
