"""DuckDB SQL equivalents of the :mod:`clientele.plans.upkeep` jobs with default arguments."""

from clientele.plans.common_sql import MONEY, entries, newest, qualifying_orders_sql

REFRESHED_STATE = f"""
    WITH earlier AS {newest("segment_snapshots", "created_on < '2021-12-21'")},
         incoming AS {entries("segment_snapshots", "created_on = '2021-12-21'")}
    SELECT i.*, e.category AS previous_category,
           e.member_id IS NULL OR (i.category <> e.category) IS TRUE AS logged
    FROM incoming i LEFT JOIN earlier e USING (member_id)
    UNION ALL
    SELECT *, category, false FROM earlier
    WHERE member_id NOT IN (SELECT member_id FROM incoming)"""

_LOGGED_ENTRIES = f"""(
    SELECT *, lag(category) OVER days AS previous_category,
           lag(rfm_score) OVER days AS previous_score, lag(created_on) OVER days AS previous_on,
           lead(created_on) OVER days AS next_on
    FROM {entries("segment_snapshots")} WINDOW days AS (PARTITION BY member_id ORDER BY created_on)
    QUALIFY previous_on IS NULL OR category <> previous_category)"""

REPLAYED_LOG = f"""
    SELECT member_id, category, rfm_score, created_on, previous_category FROM {_LOGGED_ENTRIES}"""

PENDING_SEGMENT_CHANGES = f"""
    SELECT member_id, category, rfm_score, created_on,
           if(previous_on IS NULL, 'first_seen', 'changed') AS kind,
           previous_category, previous_score, previous_on
    FROM {_LOGGED_ENTRIES} WHERE next_on IS NULL"""

PREVIOUS_STATE = f"""
    SELECT * FROM {entries("segment_snapshots")}
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY created_on DESC) = 2"""

COMPACTED_STATE = f"SELECT * FROM {newest('segment_snapshots')}"

STATE_LOG_DISAGREEMENTS = f"""
    SELECT member_id,
           CASE WHEN l.member_id IS NULL THEN 'missing_in_log'
                WHEN s.member_id IS NULL THEN 'missing_in_state'
                WHEN s.category IS DISTINCT FROM l.category THEN 'category_differs' END AS issue,
           s.category AS state_category, s.created_on AS state_on,
           l.category AS log_category, l.created_on AS log_on
    FROM {newest("segment_snapshots", "created_on <= '2021-12-18'")} s
    FULL JOIN {newest("segment_log", "created_on <= '2021-12-18'")} l USING (member_id)
    WHERE issue IS NOT NULL"""

MERGED_MEMBER_METRICS = f"""
    SELECT member_id, count(DISTINCT order_id) AS frequency,
           sum(coalesce(amount, 0))::{MONEY} AS revenue, max(order_day) AS last_order_date,
           max(CASE WHEN loaded_at < '2021-12-01' THEN 1 WHEN loaded_at < '2021-12-16' THEN 2
                    ELSE 3 END) AS last_delivery
    FROM {qualifying_orders_sql()} GROUP BY member_id"""
