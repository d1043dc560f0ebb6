"""DuckDB reference SQL for :mod:`clientele.plans.corrections` with default arguments."""

from clientele.plans.common_sql import MONEY, entries


def replayed_tables_sql(condition: str) -> str:
    """Return SQL that replays matching snapshots into log and state rows tagged by ``table_name``."""
    return f"""(
        WITH days AS (
            SELECT *,
                   lag(created_on) OVER own IS NULL OR category <> lag(category) OVER own AS logged,
                   lead(created_on) OVER own IS NULL AS is_newest
            FROM {entries("segment_snapshots", condition)}
            WINDOW own AS (PARTITION BY member_id ORDER BY created_on))
        SELECT 'log' AS table_name, member_id, created_on, category, rfm_score
        FROM days WHERE logged
        UNION ALL
        SELECT 'state', member_id, created_on, category, rfm_score FROM days WHERE is_newest)"""


ROLLBACK_DIFFERENCES = f"""
    WITH loaded AS {replayed_tables_sql("true")},
         repaired AS {replayed_tables_sql("created_on <> '2021-12-20'")}
    SELECT *, 'removed' AS action FROM (FROM loaded EXCEPT FROM repaired)
    UNION ALL
    SELECT *, 'added' FROM (FROM repaired EXCEPT FROM loaded)"""

ERASURE_COUNTS = f"""
    WITH histories AS (
        SELECT table_name, created_on AS day, member_id,
               member_id NOT IN (SELECT member_id FROM members) AS gone
        FROM (SELECT 'segment_snapshots' AS table_name, * FROM segment_snapshots
              UNION ALL SELECT 'segment_log', * FROM segment_log)),
    marked_orders AS (
        SELECT *, (member_id IN (SELECT member_id FROM histories WHERE gone)) IS TRUE AS gone
        FROM member_orders)
    SELECT table_name, day, count(*) FILTER (gone) AS n_erased,
           count(*) FILTER (NOT gone) AS n_rows,
           count(DISTINCT member_id) FILTER (NOT gone) AS n_members, NULL::BIGINT AS n_consumers,
           NULL::{MONEY} AS amount
    FROM histories GROUP BY table_name, day
    UNION ALL
    SELECT 'member_orders', loaded_at::DATE::VARCHAR AS day, count(*) FILTER (gone), count(*),
           count(DISTINCT member_id) FILTER (NOT gone),
           count(DISTINCT consumer_id) FILTER (NOT gone),
           sum(coalesce(amount, 0))::{MONEY}
    FROM marked_orders GROUP BY day"""
