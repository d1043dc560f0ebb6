"""DuckDB reference queries for :mod:`clientele.plans.segmentation` with default arguments."""

from clientele.plans.common_sql import (
    AS_OF,
    MONEY,
    quintile_cuts_sql,
    purchaser_metrics_sql,
    qualifying_orders_sql,
    rfm_scores_sql,
    segmented_members_sql,
)


def _single_status_metrics_sql(group_keys: str, member_filter: str) -> str:
    return f"""(
        SELECT {group_keys}, (DATE '{AS_OF}' - max(order_day))::INT AS recency, count(*) AS frequency,
               sum(amount)::{MONEY} AS revenue
        FROM {qualifying_orders_sql(AS_OF, "status_id = 15", member_filter)} GROUP BY {group_keys})"""


RFM_SEGMENTS = (
    f"SELECT member_id, category, rfm_score, created_on FROM {segmented_members_sql()}"
)

MEMBER_RFM_METRICS = f"""
    SELECT member_id, recency, frequency, revenue, is_purchaser, tenure_label FROM {segmented_members_sql()}"""

RFM_QUINTILE_CUTS = f"""
    SELECT metric, pct, cut::VARCHAR::DOUBLE AS cut, purchasers FROM {quintile_cuts_sql(purchaser_metrics_sql())}"""

RFM_SCORES_FROM_CSV = f"SELECT * FROM {rfm_scores_sql(purchaser_metrics_sql())}"

_NOT_RETAILER = "member_type <> 'retailer'"
SINGLE_STATUS_MEMBER_METRICS = (
    f"SELECT * FROM {_single_status_metrics_sql('member_id', _NOT_RETAILER)}"
)

CONSUMER_SEGMENTS = f"""
    SELECT member_id, consumer_id, recency, frequency, revenue, rfm_score, category
    FROM {rfm_scores_sql(_single_status_metrics_sql("member_id, consumer_id", "member_type = '1'"))}
    LEFT JOIN segment_rules USING (rfm_score)"""
