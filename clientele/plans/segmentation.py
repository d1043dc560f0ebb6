"""Score members by recency, frequency and monetary value (RFM), and assign segments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.config import (
    AS_OF,
    CONSUMER_PURCHASE_RULES,
    METRICS,
    DEFAULT_PURCHASE_RULES,
    SINGLE_STATUS_PURCHASE_RULES,
    PurchaseRules,
)
from clientele.functions.scores import lookup_segment
from clientele.operators.metrics import (
    compute_member_metrics,
    compute_purchaser_metrics,
    compute_single_status_metrics,
)
from clientele.operators.quantiles import (
    QuantileCuts,
    compute_approximate_cuts,
    compute_quantile_cuts,
)
from clientele.operators.scoring import (
    assign_segments,
    get_cut_points,
    build_cuts_table,
    project_snapshot,
    score_purchasers,
    segment_members,
)
from clientele.runtime import run_in_parallel, materialize, resolve_output_folder
from clientele.schemas import DOUBLE, INT, LONG, MONEY, STRING, struct
from clientele.sources.formats import CSV, JSON_LINES
from clientele.sources.inputs import read_segmentation_inputs, read_segment_rules
from clientele.sources.publishing import publish
from clientele.sources.tables import overwrite_table
from clientele.stores.quarantine import OrderQuarantine

RANK_ERROR = 0.001

# Schema of the metrics extract and the corresponding internal column names, in the same order.
METRICS_EXTRACT_SCHEMA = struct(
    member_id=STRING, total_payable_amount=MONEY, order_count=LONG, diff_in_date=INT
)
EXTRACT_COLUMNS = ("member_id", "revenue", "frequency", "recency")


def rfm_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output: str | None = None,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
    unmapped_label: str | None = None,
) -> DataFrame:
    """Assign every member an RFM score and a marketing segment as of the given date.

    Purchasers are scored against the exact quintiles of all purchasers. Order rows without a valid
    date are excluded, and those from unprocessed files are written to ``quarantined_orders``.
    """
    inputs = read_segmentation_inputs(spark, data_dir)
    segments = read_segment_rules(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    segmented, _ = run_in_parallel(
        spark,
        lambda: segment_members(
            inputs, as_of, segments, rules, unmapped_label=unmapped_label
        ),
        lambda: OrderQuarantine(spark, folder).catch_up(data_dir),
    )
    return project_snapshot(segmented, as_of)


def member_rfm_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Compute every member's recency, frequency, revenue and tenure label."""
    return compute_member_metrics(
        read_segmentation_inputs(spark, data_dir), as_of, rules
    )


def rfm_quintile_cuts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Compute the exact quintile thresholds for each metric across all purchasers."""
    purchasers = compute_purchaser_metrics(
        read_segmentation_inputs(spark, data_dir), as_of, rules
    )
    return _build_cuts_report(
        spark, compute_quantile_cuts(materialize(purchasers.select(*METRICS)), METRICS)
    )


def rfm_cuts_approx(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rank_error: float = RANK_ERROR,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Estimate the quintile thresholds within ``rank_error`` in one pass, without checkpointing."""
    purchasers = compute_purchaser_metrics(
        read_segmentation_inputs(spark, data_dir), as_of, rules
    )
    return _build_cuts_report(
        spark, compute_approximate_cuts(purchasers, METRICS, rank_error)
    )


def _build_cuts_report(spark: SparkSession, cuts: dict[str, QuantileCuts]) -> DataFrame:
    return build_cuts_table(spark, cuts).withColumn("cut", F.col("cut").cast(DOUBLE))


def rfm_segments_approx(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rank_error: float = RANK_ERROR,
    output: str | None = None,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Segment all members using approximate thresholds, which are written to ``cuts``.

    Scores can differ from ``rfm_segments`` only for members close to a threshold.
    """
    members = materialize(member_rfm_metrics(spark, data_dir, as_of, rules))
    cuts = compute_approximate_cuts(members.filter("is_purchaser"), METRICS, rank_error)
    overwrite_table(
        build_cuts_table(spark, cuts).coalesce(1),
        f"{resolve_output_folder(spark, output)}/cuts",
    )
    segmented = assign_segments(
        members, get_cut_points(cuts), read_segment_rules(spark, data_dir)
    )
    return segmented.select("member_id", *METRICS, "rfm_score", "category")


def rfm_scores_from_csv(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output: str | None = None,
    extract: str | None = None,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Score purchasers from a CSV extract of their metrics.

    If an ``extract`` path is given, the orders are not read. Otherwise, an extract is first
    computed from the orders and written to ``metrics_extract``.
    """
    if extract is None:
        purchasers = compute_purchaser_metrics(
            read_segmentation_inputs(spark, data_dir), as_of, rules
        )
        rows = purchasers.select(*EXTRACT_COLUMNS).toDF(*METRICS_EXTRACT_SCHEMA.names)
        rows = publish(
            rows, resolve_output_folder(spark, output), "metrics_extract", CSV
        )
    else:
        rows = CSV.read(spark, extract, METRICS_EXTRACT_SCHEMA)
    metrics = rows.toDF(*EXTRACT_COLUMNS)
    return score_purchasers(materialize(metrics.select("member_id", *METRICS)))


def single_status_member_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: PurchaseRules = SINGLE_STATUS_PURCHASE_RULES,
) -> DataFrame:
    """Compute the legacy metrics, which count every status-15 order row of any order type."""
    return compute_single_status_metrics(
        read_segmentation_inputs(spark, data_dir), as_of, rules
    )


def consumer_segmentation_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output: str | None = None,
    rules: PurchaseRules = CONSUMER_PURCHASE_RULES,
) -> DataFrame:
    """Segment each (member, consumer) pair and export the results to ``consumer_segments``.

    This is the legacy segmentation, written as JSON Lines. RFM codes without a rule get a null
    category.
    """
    keys = ("member_id", "consumer_id")
    pair_metrics = compute_single_status_metrics(
        read_segmentation_inputs(spark, data_dir), as_of, rules, keys
    )
    category = lookup_segment(F.col("rfm_score"), read_segment_rules(spark, data_dir))
    scored = score_purchasers(materialize(pair_metrics)).withColumn(
        "category", category
    )
    rows = scored.select(*keys, *METRICS, "rfm_score", "category")
    return publish(
        rows, resolve_output_folder(spark, output), "consumer_segments", JSON_LINES
    )


JOBS = (
    rfm_segments,
    member_rfm_metrics,
    rfm_quintile_cuts,
    rfm_cuts_approx,
    rfm_segments_approx,
    rfm_scores_from_csv,
    single_status_member_metrics,
    consumer_segmentation_run,
)
