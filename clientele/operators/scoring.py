"""Compute RFM scores from member metrics and map them to named segments."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType

from clientele.config import (
    METRICS,
    DEFAULT_PURCHASE_RULES,
    QUINTILES,
    UNSCORED_RFM_CODE,
    PurchaseRules,
)
from clientele.functions.dates import date_range
from clientele.functions.scores import (
    CutPoints,
    recency_score,
    build_rfm_code,
    lookup_segment,
    value_score,
)
from clientele.operators.metrics import compute_member_metrics, compute_metrics_by_day
from clientele.operators.qualification import SegmentationInputs
from clientele.operators.quantiles import (
    QuantileCuts,
    compute_quantile_cuts,
    compute_quantile_cuts_by_group,
)
from clientele.runtime import create_literal_df, materialize
from clientele.schemas import DATE, INT, LONG, STRING, struct

CUT_TYPE = DecimalType(30, 4)
CUTS_SCHEMA = struct(metric=STRING, pct=INT, cut=CUT_TYPE, purchasers=LONG)


def get_cut_points(cuts: Mapping[str, QuantileCuts]) -> dict[str, CutPoints]:
    return {metric: metric_cuts.points for metric, metric_cuts in cuts.items()}


def build_cuts_table(
    spark: SparkSession, cuts: Mapping[str, QuantileCuts]
) -> DataFrame:
    """Build a DataFrame of the quintile cut points at full precision."""
    rows = [
        (metric, percentile, cut_point, metric_cuts.count)
        for metric, metric_cuts in cuts.items()
        for percentile, cut_point in zip(QUINTILES, metric_cuts.points, strict=True)
    ]
    return create_literal_df(spark, rows, CUTS_SCHEMA)


def collect_cut_points(cuts_df: DataFrame) -> dict[str, CutPoints]:
    """Collect each metric's cut points from the twelve-row output of ``build_cuts_table``."""
    cuts = {(row.metric, row.pct): row.cut for row in cuts_df.collect()}
    return {
        metric: [cuts[metric, percentile] for percentile in QUINTILES]
        for metric in METRICS
    }


def build_score_columns(
    cut_points: Mapping[str, CutPoints], prefix: str = ""
) -> dict[str, Column]:
    """Build the R, F and M scores and the RFM code from the metric columns with ``prefix``."""
    recency, frequency, revenue = (
        (F.col(prefix + m), cut_points[prefix + m]) for m in METRICS
    )
    scores = {
        "r_score": recency_score(*recency),
        "f_score": value_score(*frequency),
        "m_score": value_score(*revenue),
    }
    return scores | {"rfm_score": build_rfm_code(*scores.values())}


def score_purchasers(metrics_df: DataFrame) -> DataFrame:
    """Score each row against the exact quintiles of the input, which should be materialized."""
    return metrics_df.withColumns(
        build_score_columns(get_cut_points(compute_quantile_cuts(metrics_df, METRICS)))
    )


def assign_segments(
    members_df: DataFrame,
    cut_points: Mapping[str, CutPoints],
    segment_rules: Mapping[str, str],
    unmapped_label: str | None = None,
) -> DataFrame:
    """Add ``rfm_score`` and ``category`` to a DataFrame of member metrics.

    Non-purchasers score ``000`` and keep their tenure label. Purchasers whose code matches no
    rule fall back to ``unmapped_label`` if given, and otherwise to their tenure label.
    """
    is_purchaser = F.col("is_purchaser")
    rfm_code = F.when(
        is_purchaser, build_score_columns(cut_points)["rfm_score"]
    ).otherwise(UNSCORED_RFM_CODE)
    fallback_label = F.when(is_purchaser, F.lit(unmapped_label).cast(STRING))
    category = F.coalesce(
        lookup_segment(F.col("rfm_score"), segment_rules),
        fallback_label,
        "tenure_label",
    )
    return members_df.withColumn("rfm_score", rfm_code).withColumn("category", category)


def segment_members(
    inputs: SegmentationInputs,
    as_of: date,
    segment_rules: Mapping[str, str],
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
    passthrough_cols: Sequence[str] = (),
    unmapped_label: str | None = None,
) -> DataFrame:
    """Compute each member's metrics, RFM score and segment, scanning the orders once."""
    members_df = compute_member_metrics(inputs, as_of, rules, passthrough_cols)
    return segment_by_quintiles(members_df, segment_rules, unmapped_label)


def segment_by_quintiles(
    members_df: DataFrame,
    segment_rules: Mapping[str, str],
    unmapped_label: str | None = None,
) -> DataFrame:
    """Run ``assign_segments`` with the exact quintiles of the purchasers in ``members_df``."""
    members_df = materialize(members_df)
    cuts = compute_quantile_cuts(members_df.filter("is_purchaser"), METRICS)
    return assign_segments(
        members_df, get_cut_points(cuts), segment_rules, unmapped_label
    )


def segment_members_by_day(
    inputs: SegmentationInputs,
    start_date: date,
    end_date: date,
    segment_rules: Mapping[str, str],
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Segment members for each ``day`` in a date range, using that day's cut points."""
    days = date_range(start_date, end_date)
    members_df = materialize(
        compute_metrics_by_day(inputs, start_date, end_date, rules)
    )
    cuts = compute_quantile_cuts_by_group(
        members_df.filter("is_purchaser"), "day", days, METRICS
    )
    cut_cols = {metric: f"_{metric}_cuts" for metric in METRICS}
    daily_cuts_df = create_literal_df(
        members_df.sparkSession,
        [(day, *(cuts[day][metric].points for metric in METRICS)) for day in days],
        struct(day=DATE, **dict.fromkeys(cut_cols.values(), ArrayType(CUT_TYPE))),
    )
    cut_points = {
        m: [F.col(cut_cols[m])[i] for i in range(len(QUINTILES))] for m in METRICS
    }
    joined_df = members_df.join(F.broadcast(daily_cuts_df), "day")
    return assign_segments(joined_df, cut_points, segment_rules).drop(
        *cut_cols.values()
    )


def project_snapshot(
    segmented_df: DataFrame, snapshot_date: date | Column
) -> DataFrame:
    """Select the four published columns, with ``created_on`` set to the snapshot date."""
    created_on = F.lit(snapshot_date).cast(STRING).alias("created_on")
    return segmented_df.select("member_id", "category", "rfm_score", created_on)
