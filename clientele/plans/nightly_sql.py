"""DuckDB reference queries for :mod:`clientele.plans.nightly` with default arguments."""

from clientele.plans.common_sql import AS_OF, newest, segmented_members_sql

STATE_AFTER_NIGHTLY_RUN = f"""
    WITH earlier AS {newest("segment_snapshots", f"created_on < '{AS_OF}'")}
    SELECT member_id, s.category, s.rfm_score, s.created_on,
           e.member_id IS NULL OR (s.category <> e.category) IS TRUE AS logged
    FROM {segmented_members_sql()} s LEFT JOIN earlier e USING (member_id)
    UNION ALL
    SELECT member_id, category, rfm_score, created_on, false FROM earlier
    WHERE member_id NOT IN (SELECT member_id FROM members)"""

_BACKFILL_SEGMENTS = " UNION ALL ".join(
    f"SELECT * FROM {segmented_members_sql(f'2021-12-0{n}')}" for n in range(1, 8)
)
BACKFILLED_SNAPSHOTS = f"""
    SELECT member_id, category, rfm_score, created_on, category IS DISTINCT FROM
           lag(category) OVER (PARTITION BY member_id ORDER BY created_on) AS logged
    FROM ({_BACKFILL_SEGMENTS})"""
