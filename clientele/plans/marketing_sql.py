"""DuckDB reference SQL for :mod:`clientele.plans.marketing` with default arguments."""

from clientele.plans.common_sql import entries, message, segment_as_of_sql

SEGMENT_DAILY_DELTA = f"""
    SELECT member_id, category AS new_rfm
    FROM {entries("segment_log", "created_on = '2021-12-18'")}"""

OUTBOX_BATCHES = f"""
    SELECT batch_no, count(*)::INT AS n_messages,
           '[' || string_agg({message("category")}, ',' ORDER BY member_id) || ']' AS payload
    FROM (SELECT *, (row_number() OVER (ORDER BY member_id) - 1) // 10 AS batch_no
          FROM {entries("segment_log", "created_on = '2021-12-18'")})
    GROUP BY batch_no"""

OUTAGE_DRILL_RECEIPTS = f"""
    WITH batches AS ({OUTBOX_BATCHES})
    SELECT 1 AS run_no, batch_no, n_messages, batch_no % 7 <> 0 AS accepted FROM batches
    UNION ALL
    SELECT 2, batch_no, n_messages, true FROM batches WHERE batch_no % 7 = 0"""

_VENDOR = '"vendorCode":"abc",'
CATCH_UP_MESSAGES = f"""
    SELECT member_id, synced.category AS synced_rfm, latest.category AS new_rfm,
           {message("latest.category", _VENDOR)} AS message
    FROM {segment_as_of_sql("2021-12-18")} latest LEFT JOIN {segment_as_of_sql("2021-12-04")} synced
    USING (member_id) WHERE latest.category IS DISTINCT FROM synced.category"""

CATCH_UP_DRILL_RECEIPTS = f"""
    WITH batches AS (
        SELECT batch_no, count(*)::INT AS n_messages,
               '[' || string_agg(message, ',' ORDER BY member_id) || ']' AS payload,
               CASE batch_no % 7 WHEN 0 THEN ['refused', 'accepted']
                   WHEN 3 THEN ['refused', 'refused', 'set_aside'] ELSE ['accepted'] END AS outcomes
        FROM (SELECT *, (row_number() OVER (ORDER BY member_id) - 1) // 10 AS batch_no
              FROM ({CATCH_UP_MESSAGES}))
        GROUP BY batch_no)
    SELECT batch_no, generate_subscripts(outcomes, 1)::INT AS attempt, n_messages, payload,
           unnest(outcomes) AS outcome
    FROM batches"""
