"""DuckDB reference queries for the final output of the streaming jobs with default settings."""

from clientele.plans.common_sql import (
    message,
    purchaser_metrics_sql,
    rfm_scores_sql,
    tenure_label_sql,
)
from clientele.plans.upkeep_sql import REPLAYED_LOG

ORDER_METRICS = f"SELECT * FROM {purchaser_metrics_sql()}"

LIVE_SEGMENTS = f"""
    SELECT member_id, rfm_score, coalesce(category, {tenure_label_sql()}) AS category
    FROM {rfm_scores_sql(purchaser_metrics_sql(), cuts_from=purchaser_metrics_sql("2021-11-30"))}
    JOIN members USING (member_id) LEFT JOIN segment_rules USING (rfm_score)"""

SEGMENT_CHANGES = f"SELECT * EXCLUDE (previous_category) FROM ({REPLAYED_LOG})"

# The batch ids assume that the whole log arrives in a single micro-batch.
OUTBOX_MESSAGES = f"""
    SELECT *, {message("new_rfm")} AS message, '0/' ||
           (row_number() OVER (ORDER BY created_on, member_id, new_rfm NULLS FIRST) - 1) // 10
           AS batch_id
    FROM (SELECT DISTINCT member_id, created_on, category AS new_rfm FROM segment_log)"""

ORDER_LEDGER = """
    SELECT * EXCLUDE (loaded_at), min(loaded_at::DATE) OVER own AS first_load_day,
           loaded_at::DATE AS last_load_day, count(*) OVER own AS n_rows,
           count(DISTINCT (member_id, consumer_id, order_type, status_id, amount, order_date))
           OVER own AS n_versions
    FROM member_orders WINDOW own AS (PARTITION BY order_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC,
        amount DESC NULLS LAST, status_id DESC NULLS LAST, order_type DESC NULLS LAST,
        order_date DESC NULLS LAST, member_id DESC NULLS LAST, consumer_id DESC NULLS LAST) = 1"""
