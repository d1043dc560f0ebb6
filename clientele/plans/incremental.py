"""Incremental nightly segmentation from newly loaded orders and stored metrics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.config import AS_OF, DEFAULT_PURCHASE_RULES, PurchaseRules
from clientele.functions.dates import date_range
from clientele.operators.metrics import compute_member_metrics_from_totals
from clientele.operators.qualification import (
    ROW_KEY_COLUMNS,
    SegmentationInputs,
    filter_qualifying_orders,
    find_invalid_date_orders,
)
from clientele.operators.scoring import segment_by_quintiles
from clientele.runtime import resolve_output_folder
from clientele.schemas import BOOLEAN, INT, LONG, MONEY, STRING, struct
from clientele.sources.folders import pin_settings
from clientele.sources.inputs import read_segmentation_inputs, read_segment_rules
from clientele.sources.tables import DailyPartitionedTable
from clientele.stores.metrics import RunningMetrics
from clientele.stores.order_archive import METRIC_COLUMNS, OrderArchive
from clientele.stores.quarantine import OrderQuarantine

FIRST_RUN_DAY = date(2021, 12, 16)
SCORED_SNAPSHOT_SCHEMA = struct(
    member_id=STRING,
    created_on=STRING,
    recency=INT,
    frequency=LONG,
    revenue=MONEY,
    rfm_score=STRING,
    category=STRING,
    logged=BOOLEAN,
)


def incremental_segmentation_run(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_RUN_DAY,
    last_day: date = AS_OF,
    output: str | None = None,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Segment all members day by day over a date range, reading only each night's new orders.

    Order files not yet ingested into the output folder are read once and archived by load date.
    Each day's run then reads the load dates since the previous run, up to and including the day
    after its own. Completed days are skipped. Returns the stored snapshots for the range.
    """
    inputs = read_segmentation_inputs(spark, data_dir)
    segments = read_segment_rules(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    days = date_range(first_day, last_day)
    metrics_store = RunningMetrics(spark, output_dir)
    archive = OrderArchive(spark, output_dir, first_day)
    archive.catch_up(data_dir, METRIC_COLUMNS)
    for day in days:
        first_unprocessed_day = (
            metrics_store.as_of + timedelta(days=2)
            if metrics_store.merged_deliveries
            else date.min
        )
        new_orders = archive.read(first_unprocessed_day, day + timedelta(days=1))
        segment_next_day(
            inputs._replace(orders=new_orders), segments, day, output_dir, rules
        )
    return _get_snapshots_table(spark, output_dir).read(map(date.isoformat, days))


def segment_next_day(
    arrived: SegmentationInputs,
    segments: dict[str, str],
    as_of: date,
    folder: str,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> None:
    """Merge new orders into the metrics and write the day's ``snapshots`` and ``log`` partitions.

    ``arrived.orders`` must contain only new orders. Late-arriving rows count from this day onward
    and do not change earlier snapshots. Completed steps are skipped, so the call is safe to retry
    after a failure.
    """
    spark = arrived.orders.sparkSession
    day = as_of.isoformat()
    pin_settings(
        spark, f"{folder}/metrics", statuses=rules.statuses, types=rules.order_types
    )
    metrics_store = RunningMetrics(spark, folder)
    snapshots_table = _get_snapshots_table(spark, folder)
    if day not in snapshots_table.days:
        if as_of < metrics_store.as_of:
            raise ValueError(
                f"the metrics are as of {metrics_store.as_of}, later than {as_of}"
            )
        if as_of > metrics_store.as_of:
            delivery_no = len(metrics_store.merged_deliveries)
            invalid_date_orders = find_invalid_date_orders(
                arrived.orders.select(*ROW_KEY_COLUMNS)
            )
            OrderQuarantine(spark, folder).rows.append(invalid_date_orders, delivery_no)
            metrics_store.merge(
                delivery_no,
                filter_qualifying_orders(arrived.orders, None, rules),
                as_of,
            )
        totals = metrics_store.with_recency(metrics_store.metrics.read())
        members = segment_by_quintiles(
            compute_member_metrics_from_totals(arrived, totals, as_of, rules), segments
        )
        previous_categories = snapshots_table.read(
            snapshots_table.days[-1:]
        ).selectExpr("member_id", "category AS before")
        audit_columns = {
            "created_on": F.lit(day),
            "logged": ~F.col("category").eqNullSafe(F.col("before")),
        }
        snapshots_table.put_day(
            members.join(previous_categories, "member_id", "left").withColumns(
                audit_columns
            ),
            day,
        )
    log_table = DailyPartitionedTable(spark, f"{folder}/log")
    if day not in log_table.days:
        log_table.put_day(snapshots_table.read([day]).filter("logged"), day)


def _get_snapshots_table(spark: SparkSession, folder: str) -> DailyPartitionedTable:
    return DailyPartitionedTable(spark, f"{folder}/snapshots", SCORED_SNAPSHOT_SCHEMA)


JOBS = (incremental_segmentation_run,)
