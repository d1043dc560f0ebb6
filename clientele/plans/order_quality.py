"""Data quality reports on raw orders and how data issues affect RFM scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.config import (
    AS_OF,
    METRICS,
    DEFAULT_PURCHASE_RULES,
    UNSCORED_RFM_CODE,
    PurchaseRules,
)
from clientele.functions.dates import ISO_DATE_PATTERN
from clientele.functions.scores import lookup_segment
from clientele.functions.values import sum_amounts, zero_if_null
from clientele.operators.metrics import (
    compute_metrics_by_view,
    compute_duplicate_order_impact,
)
from clientele.operators.profiling import sketch_columns
from clientele.operators.qualification import ORDER_AUDIT_REASONS, OrderAudit
from clientele.operators.quantiles import compute_quantile_cuts
from clientele.operators.scoring import get_cut_points, build_score_columns
from clientele.runtime import create_literal_df, materialize, resolve_output_folder
from clientele.schemas import STRING, struct
from clientele.sources.inputs import (
    read_segmentation_inputs,
    read_segment_rules,
    run_sql,
    scan_table,
)
from clientele.sources.tables import overwrite_table

_DAILY_ORDER_VOLUME = """
    WITH totals AS (
        SELECT order_day, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
               count_if(to_date(loaded_at) > order_day) AS n_late_rows, sum(amount) AS amount
        FROM (SELECT *, try_cast(order_date AS DATE) AS order_day FROM {member_orders}
              WHERE order_date RLIKE :iso_day AND order_date <= CAST(:as_of AS STRING))
        WHERE order_day IS NOT NULL
        GROUP BY order_day),
    spans AS (
        SELECT *, coalesce(date_sub(lead(order_day) OVER (ORDER BY order_day), 1), :as_of) AS until
        FROM totals)
    SELECT day AS order_day, if(gap = 0, n_rows, 0) AS n_rows, if(gap = 0, n_orders, 0) AS n_orders,
           if(gap = 0, n_late_rows, 0) AS n_late_rows,
           CAST(if(gap = 0, coalesce(amount, 0), 0) AS DECIMAL(28, 2)) AS amount
    FROM spans LATERAL VIEW posexplode(sequence(order_day, until)) AS gap, day"""


def daily_order_volume(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate daily order volume and late-arriving row counts to detect incomplete loads.

    Returns one row per day from the first order to ``as_of``, with zeros for days without orders.
    """
    return run_sql(
        spark,
        data_dir,
        _DAILY_ORDER_VOLUME,
        {"as_of": as_of, "iso_day": ISO_DATE_PATTERN},
    )


def order_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every order column in one pass: exact missing counts, approximate distinct counts."""
    return sketch_columns(scan_table(spark, data_dir, "member_orders"))


def order_qualification_audit(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output: str | None = None,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Summarize all order rows by the reason segmentation includes or excludes them.

    Rows that indicate an upstream issue (an invalid date or an unknown member) are written to
    ``faulty_orders`` with their reason.
    """
    audit = OrderAudit(read_segmentation_inputs(spark, data_dir), as_of, rules)
    overwrite_table(
        audit.faulty_rows(), f"{resolve_output_folder(spark, output)}/faulty_orders"
    )
    by_reason = audit.orders().groupBy("reason")
    totals = by_reason.agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct("member_id").alias("n_members"),
        sum_amounts("amount").alias("amount"),
    )
    reasons = create_literal_df(spark, zip(ORDER_AUDIT_REASONS), struct(reason=STRING))
    zero_filled = {name: zero_if_null(name) for name in totals.columns[1:]}
    return reasons.join(totals, "reason", "left").withColumns(zero_filled)


def repeated_order_impact(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Measure how much duplicate order rows inflate each member's revenue."""
    return compute_duplicate_order_impact(
        read_segmentation_inputs(spark, data_dir), as_of, rules
    )


def late_order_restatement(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Return members whose ``as_of`` score changes when orders loaded after that day are included.

    Late-arriving orders also shift the thresholds, so they can affect members with no late orders.
    """
    inputs = read_segmentation_inputs(spark, data_dir)
    segments = read_segment_rules(spark, data_dir)
    views = {
        "published": F.to_date("loaded_at") <= F.lit(as_of),
        "restated": F.lit(True),
    }
    members = materialize(compute_metrics_by_view(inputs, as_of, views, rules))
    cut_points = get_cut_points(
        compute_quantile_cuts(members, [f"{v}_{m}" for v in views for m in METRICS])
    )
    scores, categories = {}, {}
    for view in views:
        rfm_code = build_score_columns(cut_points, prefix=f"{view}_")["rfm_score"]
        scores[f"{view}_score"] = F.when(F.col(f"{view}_rows") > 0, rfm_code).otherwise(
            UNSCORED_RFM_CODE
        )
        segment = lookup_segment(F.col(f"{view}_score"), segments)
        categories[f"{view}_category"] = F.coalesce(segment, "tenure_label")
    late_rows = (F.col("restated_rows") - F.col("published_rows")).alias("late_rows")
    return (
        members.withColumns(scores)
        .filter(F.col("published_score") != F.col("restated_score"))
        .withColumns(categories)
        .select("member_id", *scores, *categories, late_rows)
    )


JOBS = (
    order_profile_approx,
    daily_order_volume,
    order_qualification_audit,
    repeated_order_impact,
    late_order_restatement,
)
