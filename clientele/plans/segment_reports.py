"""Reports on segment composition and how well segments predict purchases and churn."""

from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.config import AS_OF, METRICS, DEFAULT_PURCHASE_RULES, PurchaseRules
from clientele.functions.dates import account_age_days, tenure_bucket
from clientele.functions.values import sum_amounts, zero_if_null
from clientele.learning.clusters import cluster_rows
from clientele.operators.joins import lookup_join
from clientele.operators.metrics import compute_order_totals, compute_purchaser_metrics
from clientele.operators.qualification import (
    get_member_eligibility,
    filter_qualifying_orders,
)
from clientele.operators.scoring import score_purchasers, segment_members
from clientele.runtime import create_literal_df, materialize, resolve_output_folder
from clientele.schemas import DOUBLE, STRING, struct
from clientele.sources.inputs import (
    read_segmentation_inputs,
    read_segment_rules,
    scan_table,
)
from clientele.sources.tables import overwrite_table

BACKTEST_DAY = date(2021, 9, 22)


def _with_share(summary: DataFrame, value: str, name: str) -> DataFrame:
    """Add column ``name`` with each row's share of the ``value`` total (null if the total is 0)."""
    total = summary.select(F.sum(value).cast(DOUBLE)).scalar()
    return summary.withColumn(name, F.try_divide(F.col(value).cast(DOUBLE), total))


def segment_value_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Report each segment's size, orders, revenue and recency.

    A tenure label has separate rows for non-purchasers and purchasers whose RFM code has no rule.
    """
    inputs = read_segmentation_inputs(spark, data_dir)
    segments = read_segment_rules(spark, data_dir)
    summary = (
        segment_members(inputs, as_of, segments, rules)
        .groupBy("category", "is_purchaser")
        .agg(
            F.count("*").alias("n_members"),
            F.sum("frequency").alias("n_orders"),
            sum_amounts("revenue").alias("revenue"),
            F.avg(F.when(F.col("is_purchaser"), F.col("recency"))).alias(
                "mean_recency"
            ),
        )
    )
    shares = _with_share(summary, "revenue", "revenue_share")
    return shares.select(*summary.columns[:-1], "revenue_share", "mean_recency")


def segment_rule_coverage(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Report purchaser count and revenue for all 125 RFM codes, including those without a rule."""
    segments = read_segment_rules(spark, data_dir)
    codes = create_literal_df(
        spark,
        [
            (code, segments.get(code))
            for code in map("".join, product("12345", repeat=3))
        ],
        struct(rfm_score=STRING, category=STRING),
    )
    purchasers = compute_purchaser_metrics(
        read_segmentation_inputs(spark, data_dir), as_of, rules
    )
    totals_by_code = (
        score_purchasers(materialize(purchasers.select(*METRICS)))
        .groupBy("rfm_score")
        .agg(F.count("*").alias("n_members"), sum_amounts("revenue").alias("revenue"))
    )
    coverage = codes.join(totals_by_code, "rfm_score", "left").withColumns(
        {name: zero_if_null(name) for name in ("n_members", "revenue")}
    )
    return _with_share(coverage, "n_members", "member_share")


def non_purchaser_audience(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """List unscored members with a reason code so campaigns can exclude ineligible members."""
    inputs = read_segmentation_inputs(spark, data_dir)
    buyers = (
        filter_qualifying_orders(inputs.orders, as_of, rules)
        .select("member_id")
        .distinct()
    )
    return (
        get_member_eligibility(inputs, as_of, rules)
        .join(buyers.withColumn("has_orders", F.lit(True)), "member_id", "left")
        .filter(F.col("ineligible").isNotNull() | F.col("has_orders").isNull())
        .select(
            "member_id",
            account_age_days(as_of).alias("account_days"),
            tenure_bucket(account_age_days(as_of)).alias("tenure_label"),
            F.coalesce("ineligible", F.lit("no_orders")).alias("reason"),
        )
    )


def segment_purchase_backtest(
    spark: SparkSession,
    data_dir: str,
    segmented_on: date = BACKTEST_DAY,
    until: date = AS_OF,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Segment members as of a past date and measure each segment's subsequent purchases."""
    inputs = read_segmentation_inputs(spark, data_dir)
    segments = read_segment_rules(spark, data_dir)
    members = segment_members(
        inputs, segmented_on, segments, rules, ["signup_date", "ineligible"]
    )
    subsequent_orders = inputs.orders.filter(
        F.col("order_date") > segmented_on.isoformat()
    )
    order_totals = compute_order_totals(
        filter_qualifying_orders(subsequent_orders, until, rules), until
    )
    is_buyer = F.col("ineligible").isNull() & F.col("frequency").isNotNull()
    return (
        members.filter(F.col("signup_date") <= F.lit(segmented_on))
        .drop(*METRICS)
        .join(order_totals, "member_id", "left")
        .groupBy("category", F.col("is_purchaser").alias("was_purchaser"))
        .agg(
            F.count("*").alias("n_members"),
            F.count_if(is_buyer).alias("n_buyers"),
            zero_if_null(F.sum(F.when(is_buyer, F.col("frequency")))).alias("n_orders"),
            sum_amounts(F.when(is_buyer, F.col("revenue"))).alias("revenue"),
        )
        .withColumn("buy_rate", F.col("n_buyers") / F.col("n_members"))
    )


def churn_rate_by_segment(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Report each segment's observed churn rate and revenue from churned members."""
    inputs = read_segmentation_inputs(spark, data_dir)
    segments = read_segment_rules(spark, data_dir)
    members = segment_members(inputs, as_of, segments, rules, ["customer_id"])
    customers = scan_table(spark, data_dir, "churn_customers")
    churn_labels = customers.filter(F.col("churn").isin(0, 1)).select(
        "customer_id", "churn"
    )
    is_churned = F.col("churn") == 1
    return (
        lookup_join(
            members.select("customer_id", "category", "revenue"),
            churn_labels,
            "customer_id",
        )
        .groupBy("category")
        .agg(
            F.count("*").alias("n_members"),
            F.count("churn").alias("n_labelled"),
            F.count_if(is_churned).alias("n_churned"),
            F.try_divide(F.count_if(is_churned), F.count("churn")).alias("churn_rate"),
            sum_amounts(F.when(is_churned, F.col("revenue"))).alias("churned_revenue"),
        )
    )


def rfm_clusters(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    clusters: int = 7,
    output: str | None = None,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Cluster purchasers by RFM metrics to validate the manually defined segment rules.

    Cluster 1 has the highest revenue. ``cluster_sizes`` counts purchasers by cluster and category,
    which shows where the rules split a cluster across segments or leave it unmapped.
    """
    inputs = read_segmentation_inputs(spark, data_dir)
    segments = read_segment_rules(spark, data_dir)
    purchasers = segment_members(inputs, as_of, segments, rules).filter("is_purchaser")
    clustered = cluster_rows(
        purchasers.select("member_id", *METRICS, "category"), METRICS, clusters
    )
    sizes = clustered.groupBy("cluster", "category").agg(
        F.count("*").alias("n_purchasers")
    )
    overwrite_table(sizes, f"{resolve_output_folder(spark, output)}/cluster_sizes")
    return clustered


JOBS = (
    segment_value_summary,
    segment_rule_coverage,
    non_purchaser_audience,
    segment_purchase_backtest,
    churn_rate_by_segment,
    rfm_clusters,
)
