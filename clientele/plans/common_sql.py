"""Shared fragments for the DuckDB reference SQL that reproduces the jobs' results.

The SQL favours readability over performance and shares no logic with the Spark code, so the two
implementations cross-check each other. Every function returns a parenthesised subquery or an
expression.
"""

AS_OF = "2021-12-22"
SUCCESSFUL_ORDER_FILTER = (
    "order_type IN (0, 2) AND status_id IN (11, 12, 14, 15, 20, 74, 75)"
)
MONEY = "DECIMAL(28, 2)"


def parse_day_sql(column: str) -> str:
    parsed_date = f"TRY_CAST({column} AS DATE)"
    return f"(CASE WHEN length({column}) = 10 AND {parsed_date}::VARCHAR = {column} THEN {parsed_date} END)"


def tenure_label_sql(as_of: str = AS_OF) -> str:
    return f"""(CASE WHEN DATE '{as_of}' + 1 - signup_date <= 60 THEN 'RNP_60'
        WHEN DATE '{as_of}' + 1 - signup_date <= 120 THEN 'RNP_120' ELSE 'RNP_120+' END)"""


def qualifying_orders_sql(
    as_of: str = AS_OF,
    order_filter: str = SUCCESSFUL_ORDER_FILTER,
    member_filter: str = "member_type <> 'retailer'",
) -> str:
    return f"""(
        SELECT o.*, {parse_day_sql("order_date")} AS order_day
        FROM member_orders o JOIN members m USING (member_id)
        WHERE {order_filter} AND {member_filter} AND {parse_day_sql("order_date")} <= DATE '{as_of}'
          AND is_flagged = 0 AND signup_date <= DATE '{as_of}'
          AND member_id NOT IN (SELECT member_id FROM blocked_members))"""


def purchaser_metrics_sql(
    as_of: str = AS_OF, order_filter: str = SUCCESSFUL_ORDER_FILTER
) -> str:
    return f"""(
        SELECT member_id, (DATE '{as_of}' - max(order_day))::INT AS recency,
               count(DISTINCT order_id) AS frequency, sum(coalesce(amount, 0))::{MONEY} AS revenue
        FROM {qualifying_orders_sql(as_of, order_filter)} GROUP BY member_id)"""


def quintile_cuts_sql(metrics: str) -> str:
    """Return SQL for ``metric, pct, cut, purchasers``, using exact decimal interpolation."""
    return f"""(
        WITH sorted AS (
            SELECT metric, list(value ORDER BY value) AS sample, count(*) AS n
            FROM (SELECT recency::{MONEY} AS recency, frequency::{MONEY} AS frequency, revenue
                  FROM {metrics}) UNPIVOT (value FOR metric IN (recency, frequency, revenue))
            GROUP BY metric),
        placed AS (
            SELECT metric, pct, n, (n - 1) * pct % 100 AS hundredths,
                   sample[(n - 1) * pct // 100 + 1] AS low,
                   sample[((n - 1) * pct + 99) // 100 + 1] AS high
            FROM (SELECT metric, unnest([20, 40, 60, 80]) AS pct
                  FROM (VALUES ('recency'), ('frequency'), ('revenue')) AS names(metric))
            LEFT JOIN sorted USING (metric))
        SELECT metric, pct, low + (high - low) * hundredths::DECIMAL(2, 0) * 0.01 AS cut,
               coalesce(n, 0) AS purchasers
        FROM placed)"""


def rfm_scores_sql(metrics: str, cuts_from: str | None = None) -> str:
    """Return SQL that adds the R, F and M scores and the combined ``rfm_score`` to ``metrics``."""

    def count_cuts_below_sql(metric: str) -> str:
        return f"""(SELECT count(*) FROM points
            WHERE metric = '{metric}' AND (cut < m.{metric}) IS NOT FALSE)::INT"""

    return f"""(
        WITH points AS {quintile_cuts_sql(cuts_from or metrics)}
        SELECT *, concat(r_score, f_score, m_score) AS rfm_score
        FROM (SELECT m.*, 1 + {count_cuts_below_sql("recency")} AS r_score, 5 - {count_cuts_below_sql("frequency")} AS f_score,
                     5 - {count_cuts_below_sql("revenue")} AS m_score
              FROM {metrics} m))"""


def segmented_members_sql(
    as_of: str = AS_OF, order_filter: str = SUCCESSFUL_ORDER_FILTER
) -> str:
    """Return SQL for all members with their metrics, RFM score and category."""
    return f"""(
        SELECT member_id, customer_id, signup_date, coalesce(recency, 0) AS recency,
               coalesce(frequency, 0) AS frequency, coalesce(revenue, 0)::{MONEY} AS revenue,
               s.rfm_score IS NOT NULL AS is_purchaser, {tenure_label_sql(as_of)} AS tenure_label,
               coalesce(s.rfm_score, '000') AS rfm_score,
               coalesce(r.category, {tenure_label_sql(as_of)}) AS category, '{as_of}' AS created_on
        FROM members LEFT JOIN {rfm_scores_sql(purchaser_metrics_sql(as_of, order_filter))} s USING (member_id)
        LEFT JOIN segment_rules r ON r.rfm_score = coalesce(s.rfm_score, '000'))"""


def entries(table: str, condition: str = "true") -> str:
    """Return SQL that deduplicates the matching rows to one per member and day."""
    return f"""(
        SELECT * FROM {table} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY member_id, created_on
            ORDER BY rfm_score NULLS LAST, category NULLS LAST) = 1)"""


def newest(table: str, condition: str = "true") -> str:
    """Return SQL for each member's latest matching row."""
    return f"""(
        SELECT * FROM {entries(table, condition)}
        QUALIFY created_on = max(created_on) OVER (PARTITION BY member_id))"""


def message(category_column: str, leading_fields: str = "") -> str:
    return f"""concat('{{{leading_fields}"identifier":', to_json(member_id), ',"key":"profileSync",',
        '"value":{{"userId":', to_json(member_id), ',"attributes":{{"RFM Category":',
        coalesce(to_json({category_column})::VARCHAR, 'null'), '}}}}}}')"""


LOG_ENTRIES = f"""(
    SELECT member_id, category, rfm_score, {parse_day_sql("created_on")} AS day
    FROM {entries("segment_log", "category IS NOT NULL")} WHERE day IS NOT NULL)"""


def segment_as_of_sql(as_of: str) -> str:
    """Return SQL for ``member_id, category`` as of a date, derived from the change log."""
    return f"""(SELECT member_id, arg_max(category, day) AS category
        FROM {LOG_ENTRIES} WHERE day <= DATE '{as_of}' GROUP BY member_id)"""
