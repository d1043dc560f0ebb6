"""Derive members' segment history from the change log.

Only log entries with a category and a valid date are used. A member has at most one per day,
which bounds the size of every per-member window and array.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions.dates import format_year_month, parse_iso_date
from clientele.functions.values import zero_if_null
from clientele.operators.history import entries
from clientele.operators.joins import lookup_join


def _member_day_window() -> Window:
    return Window.partitionBy("member_id").orderBy("day")


def _filter_valid_rows(log_df: DataFrame, end_date: date | None) -> DataFrame:
    if end_date is not None:
        log_df = log_df.filter(F.col("created_on") <= end_date.isoformat())
    return log_df.filter(
        F.col("category").isNotNull() & parse_iso_date("created_on").isNotNull()
    )


def get_dated_entries(log_df: DataFrame, end_date: date | None = None) -> DataFrame:
    """Return valid entries, through ``end_date`` if given, with ``created_on`` cast to ``day``."""
    day = F.col("created_on").try_cast("date").alias("day")
    return entries(_filter_valid_rows(log_df, end_date)).select(
        "member_id", "category", "rfm_score", day
    )


def get_segments_as_of(log_df: DataFrame, **as_of_dates: date) -> DataFrame:
    """Return each member's segment as of each named date, using a single shuffle.

    The segment is null for dates before the member's first entry.
    """
    day = F.col("created_on").try_cast("date")
    score = F.col("rfm_score")
    sort_key = F.struct(-F.unix_date(day), score.isNull(), score, "category")
    segment_exprs = [
        F.min(F.when(day <= F.lit(as_of), sort_key))["category"].alias(name)
        for name, as_of in as_of_dates.items()
    ]
    return (
        _filter_valid_rows(log_df, max(as_of_dates.values()))
        .groupBy("member_id")
        .agg(*segment_exprs)
    )


def _with_previous_category(
    log_df: DataFrame, end_date: date | None = None
) -> DataFrame:
    """Add each entry's previous category (``origin``) and a period-start flag (``arrives``)."""
    entries_df = get_dated_entries(log_df, end_date).withColumn(
        "origin", F.lag("category").over(_member_day_window())
    )
    return entries_df.withColumn(
        "arrives", ~F.col("category").eqNullSafe(F.col("origin"))
    )


def get_period_starts(log_df: DataFrame) -> DataFrame:
    """Return the entries that start a segment period; ``origin`` is null for a member's first."""
    return _with_previous_category(log_df).filter("arrives").drop("arrives")


def build_segment_periods(log_df: DataFrame) -> DataFrame:
    """Build one SCD Type 2 row per segment period, covering ``[valid_from, valid_to)``."""
    return get_period_starts(log_df).select(
        "member_id",
        F.row_number().over(_member_day_window()).alias("period_no"),
        "category",
        F.col("rfm_score").alias("entry_score"),
        F.col("day").alias("valid_from"),
        F.lead("day").over(_member_day_window()).alias("valid_to"),
    )


def get_state_as_of(log_df: DataFrame, as_of: date) -> DataFrame:
    """Return each member's segment on ``as_of``, with their membership and segment start dates."""
    return (
        _with_previous_category(log_df, as_of)
        .groupBy("member_id")
        .agg(
            F.max_by("category", "day").alias("category"),
            F.max_by("rfm_score", "day").alias("rfm_score"),
            F.max("day").alias("logged_on"),
            F.min("day").alias("member_since"),
            F.max(F.when(F.col("arrives"), F.col("day"))).alias("category_since"),
        )
    )


def compute_daily_headcount(
    log_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each segment's member count, inflow and outflow for every day in a date range.

    Member counts are running totals of each segment's daily transitions, so members are never
    exploded into days. Transitions outside the range are clamped to the day just before or after it.
    """
    day_before = F.lit(start_date - timedelta(days=1))
    day_after = F.lit(end_date + timedelta(days=1))
    stack_expr = F.expr(
        "stack(2, category, 1, 0, origin, 0, 1) AS (category, entered, left)"
    )
    deltas_df = get_period_starts(log_df).select(
        F.least(F.greatest("day", day_before), day_after).alias("as_of"), stack_expr
    )
    flow = F.struct(
        F.sum("entered").alias("entered"), F.sum("left").alias("left")
    ).alias("flow")
    flows_df = (
        deltas_df.dropna(subset="category").groupBy("category", "as_of").agg(flow)
    )
    flows_by_day = F.map_from_entries(F.collect_list(F.struct("as_of", "flow"))).alias(
        "flows"
    )
    daily_flow = F.try_element_at("flows", "as_of")
    calendar_df = (
        flows_df.groupBy("category")
        .agg(flows_by_day)
        .withColumn("as_of", F.explode(F.sequence(day_before, F.lit(end_date))))
        .withColumn("n_entered", zero_if_null(daily_flow["entered"]))
        .withColumn("n_left", zero_if_null(daily_flow["left"]))
    )
    running_window = Window.partitionBy("category").orderBy("as_of")
    member_count = (
        F.sum(F.col("n_entered") - F.col("n_left"))
        .over(running_window)
        .alias("n_members")
    )
    headcount_df = calendar_df.select(
        "as_of", "category", member_count, "n_entered", "n_left"
    )
    return headcount_df.filter(F.col("as_of") >= F.lit(start_date))


def compute_monthly_transitions(log_df: DataFrame) -> DataFrame:
    """Count segment transitions per month, with their share of the source segment's outflow."""
    transitions_df = (
        get_period_starts(log_df)
        .filter(F.col("origin").isNotNull())
        .groupBy(
            format_year_month("day").alias("move_month"),
            F.col("origin").alias("from_category"),
            F.col("category").alias("to_category"),
        )
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("member_id").alias("n_members"),
        )
    )
    total_outflow = F.sum("n_moves").over(
        Window.partitionBy("move_month", "from_category")
    )
    return transitions_df.withColumn("share", F.col("n_moves") / total_outflow)


def compute_dwell_times(log_df: DataFrame, percentiles: Mapping[str, int]) -> DataFrame:
    """Count each segment's closed and open periods, and summarize the closed periods' durations.

    ``percentiles`` maps output column names to exact percentiles. They are computed from a
    histogram of durations in days, which stays small regardless of the number of periods.
    """
    duration = F.datediff("valid_to", "valid_from").alias("days")
    histogram_df = (
        build_segment_periods(log_df)
        .groupBy("category", duration)
        .agg(F.count("*").alias("stays"))
    )
    days = F.col("days")
    closed_count = F.when(days.isNotNull(), F.col("stays")).otherwise(0)
    segment_window = Window.partitionBy("category")
    cumulative_df = histogram_df.withColumns(
        {
            "reached": F.sum(closed_count).over(segment_window.orderBy("days")),
            "total": F.sum(closed_count).over(segment_window),
        }
    )

    def build_percentile_expr(percentile: int) -> Column:
        rank_hundredths = (F.col("total") - 1) * percentile
        low = F.min(F.when(F.col("reached") * 100 > rank_hundredths, days))
        high = F.min(F.when((F.col("reached") - 1) * 100 >= rank_hundredths, days))
        return low + (high - low) * F.max(rank_hundredths % 100) / 100

    return cumulative_df.groupBy("category").agg(
        F.sum(closed_count).alias("n_closed"),
        F.sum(F.col("stays") - closed_count).alias("n_open"),
        F.try_divide(F.sum(days * closed_count), F.sum(closed_count)).alias(
            "mean_days"
        ),
        *(
            build_percentile_expr(percentile).alias(name)
            for name, percentile in percentiles.items()
        ),
    )


def count_transitions(log_df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count members by segment on ``start_date`` (``origin``, null if new) and on ``end_date``."""
    members_df = get_segments_as_of(log_df, origin=start_date, category=end_date)
    return members_df.groupBy("origin", "category").agg(F.count("*").alias("n_members"))


def with_prior_day_segment(
    facts_df: DataFrame, log_df: DataFrame, date_col: str
) -> DataFrame:
    """Add the member's ``category`` as of the day before ``date_col`` to each fact row.

    This as-of join collects each member's period starts into one sorted array to avoid row
    fan-out. Members with very many facts are split across tasks to limit skew.
    """
    timeline_desc = F.sort_array(F.collect_list(F.struct("day", "category")), asc=False)
    timelines_df = (
        get_period_starts(log_df)
        .groupBy("member_id")
        .agg(timeline_desc.alias("_timeline"))
    )
    prior_entries = F.filter("_timeline", lambda entry: entry["day"] < F.col(date_col))
    joined_df = lookup_join(facts_df, timelines_df, "member_id")
    return joined_df.withColumn("category", F.get(prior_entries, 0)["category"]).drop(
        "_timeline"
    )
