"""DuckDB reference SQL for :mod:`clientele.plans.incremental` with default arguments."""

from clientele.plans.common_sql import SUCCESSFUL_ORDER_FILTER, segmented_members_sql

_NIGHTLY_SEGMENTS = " UNION ALL ".join(
    "SELECT * FROM "
    + segmented_members_sql(
        f"2021-12-{day}",
        f"{SUCCESSFUL_ORDER_FILTER} AND loaded_at::DATE <= DATE '2021-12-{day + 1}'",
    )
    for day in range(16, 23)
)
NIGHTLY_SNAPSHOTS = f"""
    SELECT member_id, created_on, recency, frequency, revenue, rfm_score, category,
           category IS DISTINCT FROM
           lag(category) OVER (PARTITION BY member_id ORDER BY created_on) AS logged
    FROM ({_NIGHTLY_SEGMENTS})"""
