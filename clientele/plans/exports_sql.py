"""DuckDB reference SQL for :mod:`clientele.plans.exports` with default arguments."""

from clientele.plans.common_sql import AS_OF, segmented_members_sql

PUBLISHED_STATE_CENSUS = f"""
    SELECT created_on, category, count(*) AS n_rows,
           count(*) FILTER (rfm_score = '000') AS n_unscored,
           (sum(count(*)) OVER ())::BIGINT AS table_rows
    FROM (SELECT created_on, category, rfm_score FROM {segmented_members_sql()}
          UNION ALL
          SELECT created_on, category, rfm_score FROM segment_snapshots
          WHERE created_on <> '{AS_OF}')
    GROUP BY created_on, category"""

EXPORTED_SNAPSHOT = """
    SELECT member_id, category, rfm_score, created_on FROM segment_snapshots
    WHERE created_on = '2021-12-21'"""

MEMBER_METRIC_PAGES = f"""
    SELECT member_id, row_no // 5000000 AS page_no, row_no, recency, frequency, revenue
    FROM (SELECT *, row_number() OVER (ORDER BY member_id) - 1 AS row_no FROM {segmented_members_sql()})"""
