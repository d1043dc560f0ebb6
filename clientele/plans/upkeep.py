"""Maintenance jobs for the segment state table, the change log and the running metrics."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.config import (
    AS_OF,
    LAST_LOGGED_DAY,
    LAST_SNAPSHOT_DAY,
    DEFAULT_PURCHASE_RULES,
    PurchaseRules,
)
from clientele.operators.history import (
    get_pending_changes,
    get_previous_per_member,
    reconcile_state_with_log,
    with_previous_values,
)
from clientele.operators.qualification import filter_qualifying_orders
from clientele.runtime import run_in_parallel, materialize, resolve_output_folder
from clientele.schemas import SNAPSHOT_SCHEMA, STRING, struct
from clientele.sources.folders import pin_settings
from clientele.sources.inputs import read_segmentation_inputs, scan_table
from clientele.sources.tables import DailyPartitionedTable, overwrite_table
from clientele.stores.history import SegmentHistory
from clientele.stores.metrics import RunningMetrics
from clientele.stores.order_archive import METRIC_COLUMNS, OrderArchive

DELIVERY_STARTS = (date(2021, 12, 1), date(2021, 12, 16))


def segment_history_refresh(
    spark: SparkSession,
    data_dir: str,
    day: date = LAST_SNAPSHOT_DAY,
    output: str | None = None,
) -> DataFrame:
    """Merge one day's snapshot into the state table, logging new members and category changes.

    If no state exists, it is initialized from the earlier rows of ``segment_snapshots``.
    Reapplying a day is a no-op, and a day older than the state is rejected.
    """
    snapshots_df = scan_table(spark, data_dir, "segment_snapshots")
    history = SegmentHistory(spark, resolve_output_folder(spark, output))
    history.adopt_state(snapshots_df, before=day)
    history.apply(snapshots_df.filter(F.col("created_on") == day.isoformat()), day)
    return history.state.read()


def segment_history_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the full change log and the final state from all stored snapshots in one batch."""
    output_dir = resolve_output_folder(spark, output)
    history_df = materialize(
        with_previous_values(scan_table(spark, data_dir, "segment_snapshots"))
    )
    change_log = DailyPartitionedTable(
        spark, f"{output_dir}/log", struct(SNAPSHOT_SCHEMA, previous_category=STRING)
    )
    run_in_parallel(
        spark,
        lambda: change_log.replace(history_df.filter("logged")),
        lambda: overwrite_table(
            history_df.filter("is_newest").select(*SNAPSHOT_SCHEMA.names),
            f"{output_dir}/state",
        ),
    )
    return change_log.read()


def segment_state_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the state table, which grows with daily loads, to the latest row per member."""
    history = SegmentHistory(spark, resolve_output_folder(spark, output))
    history.adopt_state(scan_table(spark, data_dir, "segment_snapshots"))
    history.compact()
    return history.state.read().select(*SNAPSHOT_SCHEMA.names)


def pending_segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each member's two latest state rows to find changes and first-seen members."""
    return get_pending_changes(scan_table(spark, data_dir, "segment_snapshots"))


def segment_previous_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's second-latest state row, for rolling back a bad load."""
    return get_previous_per_member(scan_table(spark, data_dir, "segment_snapshots"))


def state_log_reconciliation(
    spark: SparkSession, data_dir: str, until: date = LAST_LOGGED_DAY
) -> DataFrame:
    """Find members whose state and log differ, e.g. after a failure between loading and logging."""
    state_df, log_df = (
        scan_table(spark, data_dir, name).filter(
            F.col("created_on") <= until.isoformat()
        )
        for name in ("segment_snapshots", "segment_log")
    )
    return reconcile_state_with_log(state_df, log_df)


def member_metrics_upsert(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    delivery_starts: Sequence[date] = DELIVERY_STARTS,
    output: str | None = None,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Incrementally upsert each delivery (batch) of orders into the purchaser metrics table.

    Deliveries are numbered from 1, and a new one starts at each ``loaded_at`` date in
    ``delivery_starts``. A single scan partitions the orders by load date, so each delivery reads
    only its own dates. Already merged deliveries are skipped, and a rerun may use a later
    ``as_of``. For continuous ingestion, use ``order_metrics_stream`` or pass each delivery to
    ``RunningMetrics.merge``.
    """
    inputs = read_segmentation_inputs(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    pin_settings(spark, f"{output_dir}/metrics", starts=delivery_starts, rules=rules)
    metrics_store = RunningMetrics(spark, output_dir)
    start_dates = sorted(delivery_starts)
    archive = OrderArchive(
        spark, output_dir, daily_from=min(start_dates, default=date.max)
    )
    archive.catch_up(data_dir, METRIC_COLUMNS)
    end_dates = [*(start - timedelta(days=1) for start in start_dates), date.max]
    for delivery_no, load_date_range in enumerate(
        zip([date.min, *start_dates], end_dates), start=1
    ):
        metrics_store.merge(
            delivery_no,
            filter_qualifying_orders(archive.read(*load_date_range), None, rules),
            as_of,
        )
    metrics_store.advance(as_of)
    return metrics_store.metrics.read().join(
        inputs.eligible(as_of, rules), "member_id", "semi"
    )


JOBS = (
    segment_history_refresh,
    segment_history_replay,
    segment_state_compaction,
    pending_segment_changes,
    segment_previous_state,
    state_log_reconciliation,
    member_metrics_upsert,
)
