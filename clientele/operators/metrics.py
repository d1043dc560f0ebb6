"""Recency, frequency and revenue per member.

Orders are aggregated to one row per member before the join to members. Spark counts distinct
orders by first grouping on both member and order, so a hot key, such as a shared account with a
third of all rows, is spread across all tasks and reaches the join as a single row.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.config import METRICS, DEFAULT_PURCHASE_RULES, PurchaseRules
from clientele.functions.dates import account_age_days, days_between, tenure_bucket
from clientele.functions.values import sum_amounts, zero_if_null
from clientele.operators.joins import lookup_join
from clientele.operators.qualification import (
    SegmentationInputs,
    get_member_eligibility,
    filter_qualifying_orders,
)
from clientele.runtime import materialize
from clientele.schemas import MONEY


def compute_order_totals(orders: DataFrame, as_of: date) -> DataFrame:
    """Aggregate qualifying orders into recency, frequency and revenue per member ID.

    Frequency counts distinct orders, while revenue sums every row, including duplicates.
    """
    return orders.groupBy("member_id").agg(
        days_between(as_of, F.max("order_day")).alias("recency"),
        F.count_distinct("order_id").alias("frequency"),
        sum_amounts("amount").alias("revenue"),
    )


def compute_purchaser_metrics(
    inputs: SegmentationInputs,
    as_of: date,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Compute metrics for eligible members with at least one qualifying order."""
    totals = compute_order_totals(
        filter_qualifying_orders(inputs.orders, as_of, rules), as_of
    )
    return totals.join(inputs.eligible(as_of, rules), "member_id", "semi")


def compute_member_metrics(
    inputs: SegmentationInputs,
    as_of: date,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return every member with metrics, ``is_purchaser``, ``tenure_label`` and ``extra_cols``.

    Ineligible members are included as non-purchasers with all metrics set to 0.
    """
    totals = compute_order_totals(
        filter_qualifying_orders(inputs.orders, as_of, rules), as_of
    )
    return compute_member_metrics_from_totals(inputs, totals, as_of, rules, extra_cols)


def compute_member_metrics_from_totals(
    inputs: SegmentationInputs,
    totals: DataFrame,
    as_of: date,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute member metrics from ``compute_order_totals`` output, without reading the orders."""
    members = get_member_eligibility(inputs, as_of, rules).join(
        totals, "member_id", "left"
    )
    is_purchaser = F.col("ineligible").isNull() & F.col("frequency").isNotNull()
    return members.select(
        "member_id",
        *(
            zero_if_null(F.when(is_purchaser, F.col(metric))).alias(metric)
            for metric in METRICS
        ),
        is_purchaser.alias("is_purchaser"),
        tenure_bucket(account_age_days(as_of)).alias("tenure_label"),
        *extra_cols,
    )


def compute_single_status_metrics(
    inputs: SegmentationInputs,
    as_of: date,
    rules: PurchaseRules,
    group_keys: Sequence[str] = ("member_id",),
) -> DataFrame:
    """Compute legacy metrics: frequency counts rows, and revenue is null if all amounts are."""
    totals = (
        filter_qualifying_orders(inputs.orders, as_of, rules)
        .groupBy(*group_keys)
        .agg(
            days_between(as_of, F.max("order_day")).alias("recency"),
            F.count("*").alias("frequency"),
            F.sum("amount").cast(MONEY).alias("revenue"),
        )
    )
    eligible = inputs.eligible(as_of, rules)
    if list(group_keys) == ["member_id"]:
        return totals.join(eligible, "member_id", "semi")
    # With extra grouping keys, a shared account is still a hot key after aggregation.
    eligible_lookup = eligible.select("member_id", F.lit(True).alias("_eligible"))
    joined = lookup_join(materialize(totals), eligible_lookup, "member_id")
    return joined.filter("_eligible").drop("_eligible")


def compute_metrics_by_view(
    inputs: SegmentationInputs,
    as_of: date,
    views: Mapping[str, Column],
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Compute purchaser metrics for several named order filters (views) in a single scan.

    Each view ``v`` adds ``v_recency``, ``v_frequency`` and ``v_revenue`` (null for a member with
    no matching orders), plus ``v_rows``. Also includes ``signup_date`` and ``tenure_label``.
    """
    order_aggs, member_aggs = [], []
    for view, predicate in views.items():
        day_col = f"{view}_day"
        amount_col = f"{view}_amount"
        rows_col = f"{view}_rows"
        order_aggs += [
            F.max(F.when(predicate, F.col("order_day"))).alias(day_col),
            F.sum(F.when(predicate, zero_if_null("amount"))).alias(amount_col),
            F.count_if(predicate).alias(rows_col),
        ]
        member_aggs += [
            days_between(as_of, F.max(day_col)).alias(f"{view}_recency"),
            F.nullif(F.count(day_col), F.lit(0)).alias(f"{view}_frequency"),
            F.sum(amount_col).cast(MONEY).alias(f"{view}_revenue"),
            F.sum(rows_col).alias(rows_col),
        ]
    orders = filter_qualifying_orders(inputs.orders, as_of, rules)
    totals = orders.groupBy("member_id", "order_id").agg(*order_aggs)
    tenure_label = tenure_bucket(account_age_days(as_of)).alias("tenure_label")
    members = inputs.eligible(as_of, rules).select(
        "member_id", "signup_date", tenure_label
    )
    return totals.groupBy("member_id").agg(*member_aggs).join(members, "member_id")


def compute_metrics_by_day(
    inputs: SegmentationInputs,
    start_date: date,
    end_date: date,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Compute member metrics for every ``day`` of an inclusive range in one scan of the orders.

    Orders before the range are assigned to its first day, so a member has at most one
    increment per day. Running totals over the increments give each day's metrics.
    """
    days = F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("day")
    increments = _compute_daily_increments(
        filter_qualifying_orders(inputs.orders, end_date, rules), start_date
    )
    member_days = (
        get_member_eligibility(inputs, end_date, rules)
        .join(increments, "member_id", "left")
        .select("member_id", "signup_date", "ineligible", "increments", days)
        .withColumn("step", F.try_element_at("increments", "day"))
    )
    member_window = Window.partitionBy("member_id").orderBy("day")
    cumulative_window = member_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    day = F.col("day")
    totals = member_days.withColumns(
        {
            "recency": days_between(
                day, F.max("step.last_day").over(cumulative_window)
            ),
            "frequency": F.sum("step.new_orders").over(cumulative_window),
            "revenue": F.sum("step.amount").over(cumulative_window).cast(MONEY),
        }
    )
    is_eligible = F.col("ineligible").isNull() & (F.col("signup_date") <= day)
    is_purchaser = is_eligible & F.col("recency").isNotNull()
    return totals.select(
        "member_id",
        "day",
        *(
            zero_if_null(F.when(is_purchaser, F.col(metric))).alias(metric)
            for metric in METRICS
        ),
        is_purchaser.alias("is_purchaser"),
        tenure_bucket(account_age_days(day)).alias("tenure_label"),
    )


def _compute_daily_increments(orders: DataFrame, start_date: date) -> DataFrame:
    """Build a day-to-increment map per member. An order counts as new on its earliest day."""
    orders = orders.withColumn("day", F.greatest("order_day", F.lit(start_date)))
    grouping_sets = [["member_id", "order_id"], ["member_id", "day"]]
    aggregated = orders.groupingSets(grouping_sets, "member_id", "order_id", "day").agg(
        (F.grouping("day") == 1).alias("is_order"),
        F.greatest(F.min("order_day"), F.lit(start_date)).alias("counted_on"),
        F.max("order_day").alias("last_day"),
        F.sum("amount").alias("amount"),
    )
    is_daily_total = ~F.col("is_order")
    increment = F.struct(
        F.count_if("is_order").alias("new_orders"),
        F.max(F.when(is_daily_total, F.col("last_day"))).alias("last_day"),
        F.sum(F.when(is_daily_total, F.col("amount"))).alias("amount"),
    )
    daily_increments = aggregated.groupBy("member_id", "counted_on").agg(
        increment.alias("step")
    )
    increment_map = F.map_from_entries(F.collect_list(F.struct("counted_on", "step")))
    return daily_increments.groupBy("member_id").agg(increment_map.alias("increments"))


def compute_duplicate_order_impact(
    inputs: SegmentationInputs,
    as_of: date,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Return revenue before and after deduplication for purchasers with duplicate order rows.

    Deduplication keeps the last loaded version of each order, breaking ties by highest amount.
    """
    version = F.struct("loaded_at", zero_if_null("amount").alias("amount"))
    orders = (
        filter_qualifying_orders(inputs.orders, as_of, rules)
        .groupBy("member_id", "order_id")
        .agg(
            (F.count("*") - 1).alias("extra_rows"),
            F.sum("amount").alias("amount"),
            F.max(version)["amount"].alias("final_amount"),
        )
    )
    members = orders.groupBy("member_id").agg(
        F.count("*").alias("frequency"),
        F.sum("extra_rows").alias("extra_rows"),
        sum_amounts("amount").alias("revenue"),
        sum_amounts("final_amount").alias("revenue_once"),
    )
    affected = members.filter(F.col("extra_rows") > 0)
    return affected.join(inputs.eligible(as_of, rules), "member_id", "semi")
