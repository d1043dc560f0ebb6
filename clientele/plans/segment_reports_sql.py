"""DuckDB reference queries for :mod:`clientele.plans.segment_reports` with default arguments."""

from clientele.plans.common_sql import (
    AS_OF,
    MONEY,
    qualifying_orders_sql,
    segmented_members_sql,
    tenure_label_sql,
)

SEGMENT_VALUE_SUMMARY = f"""
    SELECT category, is_purchaser, count(*) AS n_members, sum(frequency)::BIGINT AS n_orders,
           sum(s.revenue)::{MONEY} AS revenue,
           sum(s.revenue)::DOUBLE / nullif(sum(sum(s.revenue)) OVER (), 0) AS revenue_share,
           avg(recency) FILTER (is_purchaser) AS mean_recency
    FROM {segmented_members_sql()} s GROUP BY category, is_purchaser"""

SEGMENT_RULE_COVERAGE = f"""
    SELECT rfm_score, r.category, count(member_id) AS n_members,
           coalesce(sum(revenue), 0)::{MONEY} AS revenue,
           count(member_id) / nullif(sum(count(member_id)) OVER (), 0) AS member_share
    FROM (SELECT n::VARCHAR AS rfm_score FROM range(111, 556) AS numbers(n)
          WHERE n::VARCHAR SIMILAR TO '[1-5]+')
    LEFT JOIN segment_rules r USING (rfm_score) LEFT JOIN {segmented_members_sql()} USING (rfm_score)
    GROUP BY rfm_score, r.category"""

NON_PURCHASER_AUDIENCE = f"""
    SELECT member_id, (DATE '{AS_OF}' + 1 - signup_date)::INT AS account_days,
           {tenure_label_sql()} AS tenure_label,
           CASE WHEN member_id IN (SELECT member_id FROM blocked_members) THEN 'blocked'
                WHEN member_type IS NULL OR member_type = 'retailer' THEN 'member_type'
                WHEN is_flagged IS DISTINCT FROM 0 THEN 'flagged'
                WHEN signup_date IS NULL OR signup_date > DATE '{AS_OF}' THEN 'signup'
                ELSE 'no_orders' END AS reason
    FROM members WHERE member_id NOT IN (SELECT member_id FROM {qualifying_orders_sql()})"""

SEGMENT_PURCHASE_BACKTEST = f"""
    SELECT category, is_purchaser AS was_purchaser, count(DISTINCT member_id) AS n_members,
           count(DISTINCT o.member_id) AS n_buyers,
           count(DISTINCT (member_id, order_id)) FILTER (order_id IS NOT NULL) AS n_orders,
           coalesce(sum(amount), 0)::{MONEY} AS revenue, n_buyers / n_members AS buy_rate
    FROM {segmented_members_sql("2021-09-22")}
    LEFT JOIN (SELECT * FROM {qualifying_orders_sql()} WHERE order_day > DATE '2021-09-22') o USING (member_id)
    WHERE signup_date <= DATE '2021-09-22' GROUP BY category, is_purchaser"""

CHURN_RATE_BY_SEGMENT = f"""
    SELECT category, count(*) AS n_members, count(*) FILTER (churn IN (0, 1)) AS n_labelled,
           count(*) FILTER (churn = 1) AS n_churned,
           n_churned / nullif(n_labelled, 0) AS churn_rate,
           coalesce(sum(revenue) FILTER (churn = 1), 0)::{MONEY} AS churned_revenue
    FROM {segmented_members_sql()} LEFT JOIN churn_customers USING (customer_id) GROUP BY category"""
