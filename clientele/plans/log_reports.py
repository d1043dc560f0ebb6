"""Reports on segment membership and transitions, derived from the change log."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.config import LAST_LOGGED_DAY, DEFAULT_PURCHASE_RULES, PurchaseRules
from clientele.functions.dates import format_year_month
from clientele.functions.values import sum_amounts
from clientele.operators import timeline
from clientele.operators.forecast import forecast_segment_mix
from clientele.operators.qualification import filter_qualifying_orders
from clientele.runtime import resolve_output_folder
from clientele.sources.inputs import scan_table
from clientele.sources.tables import overwrite_table

FIRST_LOGGED_DAY = date(2021, 1, 1)
QUARTER_END = date(2021, 9, 30)


def _read_segment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "segment_log")


def segment_periods(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each member's segment history as validity periods (SCD Type 2)."""
    return overwrite_table(
        timeline.build_segment_periods(_read_segment_log(spark, data_dir)),
        f"{resolve_output_folder(spark, output)}/periods",
    )


def segment_state_as_of(
    spark: SparkSession, data_dir: str, day: date = QUARTER_END
) -> DataFrame:
    """Return each member's segment as of ``day`` and the date they entered it."""
    return timeline.get_state_as_of(_read_segment_log(spark, data_dir), day)


def segment_daily_headcount(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_LOGGED_DAY,
    last_day: date = LAST_LOGGED_DAY,
) -> DataFrame:
    """Compute daily member, entry and exit counts for each segment."""
    return timeline.compute_daily_headcount(
        _read_segment_log(spark, data_dir), first_day, last_day
    )


def segment_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count member transitions between segments by month."""
    return timeline.compute_monthly_transitions(_read_segment_log(spark, data_dir))


def segment_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long members stay in each segment before moving to another."""
    return timeline.compute_dwell_times(
        _read_segment_log(spark, data_dir), {"median_days": 50, "p90_days": 90}
    )


def segment_mix_forecast(
    spark: SparkSession,
    data_dir: str,
    day: date = LAST_LOGGED_DAY,
    step_days: int = 30,
    steps: int = 12,
) -> DataFrame:
    """Forecast segment sizes by reapplying the transition rates of the last ``step_days`` days."""
    transitions = timeline.count_transitions(
        _read_segment_log(spark, data_dir), day - timedelta(days=step_days), day
    )
    return forecast_segment_mix(transitions, steps)


def revenue_by_segment_at_order(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = DEFAULT_PURCHASE_RULES
) -> DataFrame:
    """Aggregate successful orders by month and by the member's segment at order time.

    A day's segments are only available the next morning, so orders use the previous day's segment.
    """
    orders = filter_qualifying_orders(
        scan_table(spark, data_dir, "member_orders"), None, rules
    )
    return (
        timeline.with_prior_day_segment(
            orders, _read_segment_log(spark, data_dir), "order_day"
        )
        .groupBy(F.trunc("order_day", "month").alias("order_month"), "category")
        .agg(
            F.count_distinct("order_id").alias("n_orders"),
            F.count_distinct("member_id").alias("n_members"),
            sum_amounts("amount").alias("revenue"),
        )
        .withColumn("order_month", format_year_month("order_month"))
    )


JOBS = (
    segment_periods,
    segment_state_as_of,
    segment_daily_headcount,
    segment_transition_matrix,
    segment_dwell_times,
    segment_mix_forecast,
    revenue_by_segment_at_order,
)
