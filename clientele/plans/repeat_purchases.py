"""Repeat purchase analysis: cohort retention and per-member lapse prediction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.config import AS_OF, METRICS, DEFAULT_PURCHASE_RULES, PurchaseRules
from clientele.functions.dates import format_year_month
from clientele.functions.values import sum_amounts, zero_if_null
from clientele.learning.classifiers import build_boosted_classifier
from clientele.learning.evaluation import compute_confusion_counts
from clientele.learning.holdout import Holdout, with_split
from clientele.learning.splits import is_held_out
from clientele.operators.metrics import compute_metrics_by_view
from clientele.operators.qualification import filter_qualifying_orders
from clientele.runtime import run_in_parallel, materialize, resolve_output_folder
from clientele.schemas import MONEY
from clientele.sources.inputs import read_segmentation_inputs
from clientele.sources.tables import overwrite_table

PREVIOUS_QUARTER_AS_OF = date(2021, 9, 22)


def purchase_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by month of first purchase.

    Orders are pre-aggregated to one row per member and month before any join or window.
    """
    inputs = read_segmentation_inputs(spark, data_dir)
    member_months = (
        filter_qualifying_orders(inputs.orders, as_of, rules)
        .groupBy("member_id", F.trunc("order_day", "month").alias("month"))
        .agg(
            F.count_distinct("order_id").alias("n_orders"),
            F.sum("amount").alias("amount"),
        )
        .join(inputs.eligible(as_of, rules), "member_id", "semi")
        .withColumn("cohort", F.min("month").over(Window.partitionBy("member_id")))
    )
    cohort_activity = materialize(
        member_months.groupBy("cohort", "month").agg(
            F.count("*").alias("n_buyers"),
            F.sum("n_orders").alias("n_orders"),
            sum_amounts("amount").alias("revenue"),
        )
    )
    months = F.sequence("cohort", F.lit(as_of), F.expr("INTERVAL 1 MONTH"))
    calendar = cohort_activity.filter("month = cohort").select(
        "cohort",
        F.col("n_buyers").alias("cohort_size"),
        F.posexplode(months).alias("months_since", "month"),
    )
    totals = {name: zero_if_null(name) for name in ("n_buyers", "n_orders", "revenue")}
    cumulative_window = Window.partitionBy("cohort").orderBy("month")
    return (
        calendar.join(cohort_activity, ["cohort", "month"], "left")
        .withColumns(totals)
        .select(
            format_year_month("cohort").alias("cohort_month"),
            "months_since",
            "cohort_size",
            *totals,
            (F.col("n_buyers") / F.col("cohort_size")).alias("retention"),
            F.sum("revenue")
            .over(cumulative_window)
            .cast(MONEY)
            .alias("cumulative_revenue"),
        )
    )


def purchase_lapse_run(
    spark: SparkSession,
    data_dir: str,
    trained_as_of: date = PREVIOUS_QUARTER_AS_OF,
    as_of: date = AS_OF,
    output: str | None = None,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Predict which current purchasers will stop buying, using only order history.

    The examples are the purchasers and their metrics at ``trained_as_of``, labelled 1 if they have
    made no purchase since. Metrics for both dates are computed in one scan of the orders. Writes
    the ``model``, its ``metrics`` and the ``lapse_predictions`` for current purchasers.
    """
    if trained_as_of >= as_of:
        raise ValueError("trained_as_of must lie before as_of")
    inputs = read_segmentation_inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    views = {"then": F.col("order_day") <= F.lit(trained_as_of), "now": F.lit(True)}
    members = materialize(compute_metrics_by_view(inputs, as_of, views, rules))
    examples = members.filter(F.col("signup_date") <= F.lit(trained_as_of)).filter(
        "then_rows > 0"
    )
    examples = examples.select(
        "member_id",
        (F.col("then_recency") - (as_of - trained_as_of).days).alias("recency"),
        F.col("then_frequency").alias("frequency"),
        F.col("then_revenue").alias("revenue"),
        (F.col("now_rows") == F.col("then_rows")).cast("int").alias("lapsed"),
    )
    model = Holdout(examples, "member_id", "lapsed", needs_test_rows=False).fit(
        build_boosted_classifier()
    )

    historical = with_split(examples, "lapsed", is_held_out("member_id"))
    current = members.select(
        "member_id", *(F.col(f"now_{m}").alias(m) for m in METRICS)
    )
    rows = historical.withColumn("as_of", F.lit(trained_as_of)).unionByName(
        current.withColumns({"as_of": F.lit(as_of), "split": F.lit("current")}),
        allowMissingColumns=True,
    )
    columns = (
        "member_id",
        "as_of",
        "split",
        *METRICS,
        "label",
        "probability",
        "prediction",
    )
    scored = materialize(model.predict(model.encoder.vectorize(rows)).select(*columns))
    is_current = F.col("split") == "current"
    run_in_parallel(
        spark,
        lambda: model.save(spark, f"{folder}/model"),
        lambda: overwrite_table(
            compute_confusion_counts(scored.filter(~is_current), ["split"]),
            f"{folder}/metrics",
        ),
        lambda: overwrite_table(
            scored.filter(is_current).drop("split", "label"),
            f"{folder}/lapse_predictions",
        ),
    )
    return scored


JOBS = (purchase_cohort_retention, purchase_lapse_run)
