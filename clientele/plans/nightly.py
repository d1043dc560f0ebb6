"""Nightly segmentation job and backfill for missed days."""

import logging
from collections.abc import Callable, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.config import (
    AS_OF,
    PROFILE_UPDATE_FORMAT,
    DEFAULT_PURCHASE_RULES,
    THREE_OFFERS,
    UNTHROTTLED,
    MessageFormat,
    PurchaseRules,
    RetryPolicy,
    ThrottlePolicy,
)
from clientele.functions.dates import date_range, get_snapshot_date
from clientele.operators.outbox import Sender
from clientele.operators.qualification import SegmentationInputs
from clientele.operators.scoring import project_snapshot, segment_members_by_day
from clientele.plans.exports import export_snapshot
from clientele.plans.segmentation import rfm_segments
from clientele.runtime import run_in_parallel, resolve_output_folder
from clientele.schemas import BOOLEAN, SNAPSHOT_SCHEMA, struct
from clientele.sources.folders import Folder, pin_settings
from clientele.sources.inputs import (
    read_segmentation_inputs,
    read_segment_rules,
    scan_table_or_empty,
)
from clientele.sources.publishing import save_report
from clientele.sources.senders import DryRunSender, require_no_output_path
from clientele.sources.tables import DailyPartitionedTable
from clientele.stores.history import SegmentHistory
from clientele.stores.outbox import MarketingOutbox

logger = logging.getLogger(__name__)

RUN_DATE = AS_OF + timedelta(days=1)
BACKFILL_START_DAY = date(2021, 12, 1)
BACKFILL_END_DAY = date(2021, 12, 7)
DAYS_PER_PASS = 31


def daily_segmentation_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
    sender: Sender | None = None,
    on_complete: Callable[[date], None] | None = None,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
    style: MessageFormat = PROFILE_UPDATE_FORMAT,
    retries: RetryPolicy = THREE_OFFERS,
    set_aside: bool = False,
    throttle: ThrottlePolicy = UNTHROTTLED,
) -> DataFrame:
    """Segment all members as of yesterday, update the state and log, and send changes to marketing.

    The first run bootstraps the state and change log from ``segment_snapshots`` and
    ``segment_log``, if they exist. The job can be interrupted at any point: the next run, on the
    same or a later date, first resumes any days that were started or published but not completed.
    To keep updates in order, a day is delivered only after all batches from earlier days are
    finished. A batch that exhausts its retries therefore blocks later days until a run with
    ``set_aside`` dead-letters it. ``on_complete`` (e.g. a monitoring heartbeat) is called last, and
    only if no batches are pending.

    Returns the new state, with ``logged`` true for the day's changes. Omitting both ``output`` and
    ``sender`` performs a dry run.
    """
    if sender is None:
        require_no_output_path(output)
        sender = DryRunSender()
    day = get_snapshot_date(run_date)
    folder = resolve_output_folder(spark, output)
    history = SegmentHistory(spark, folder)
    outbox = MarketingOutbox(spark, folder)
    history.refuse_if_stale(day)
    run_markers = _RunMarkers(spark, folder)
    for unlogged_day in history.unlogged_days:
        run_markers.begin(unlogged_day)
    pending_days = run_markers.begin(day)

    for pending_day in pending_days:
        if history.applied_day < pending_day:
            _run_daily_segmentation(
                history, spark, data_dir, pending_day, folder, rules
            )
    for pending_day in pending_days:
        outbox.fill(history.log.read([pending_day.isoformat()]), pending_day, style)
        if n_rejected := outbox.deliver(
            pending_day, sender, None, retries, set_aside, throttle=throttle
        ):
            logger.warning(
                "%d batches of %s were refused and wait for a rerun",
                n_rejected,
                pending_day,
            )
            break
        run_markers.complete(pending_day)
    if on_complete and not n_rejected:
        on_complete(day)
    return history.state.read().select(*SNAPSHOT_SCHEMA.names, "logged")


class _RunMarkers:
    """Track each day's run status with ``begun`` and ``completed`` marker files."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder)

    def begin(self, day: date) -> list[date]:
        """Mark ``day`` as begun and return earlier pending days in order, followed by ``day``."""
        self._mark("begun", day)
        pending_days = self._days("begun") - self._days("completed")
        return [
            *sorted(pending_day for pending_day in pending_days if pending_day < day),
            day,
        ]

    def complete(self, day: date) -> None:
        self._mark("completed", day)

    def _mark(self, stage: str, day: date) -> None:
        if not self._folder.has(f"{stage}/{day}.json"):
            self._folder.create_json(f"{stage}/{day}.json", {stage: day.isoformat()})

    def _days(self, stage: str) -> set[date]:
        markers = (name for name in self._folder.names(stage) if name.endswith(".json"))
        return {date.fromisoformat(name.removesuffix(".json")) for name in markers}


def _run_daily_segmentation(
    history: SegmentHistory,
    spark: SparkSession,
    data_dir: str,
    day: date,
    folder: str,
    rules: PurchaseRules,
) -> None:
    """Export one day's segments, load the export into the state, log its changes and compact."""
    exported, _, _ = run_in_parallel(
        spark,
        lambda: export_snapshot(
            rfm_segments(spark, data_dir, day, folder, rules), day, folder
        ),
        lambda: history.adopt_state(
            scan_table_or_empty(spark, data_dir, "segment_snapshots"), day
        ),
        lambda: history.log.adopt(scan_table_or_empty(spark, data_dir, "segment_log")),
    )
    snapshot = history.load(exported, day)
    save_report(
        spark,
        folder,
        "state_load",
        day=day.isoformat(),
        rows=history.state.read().count(),
    )
    history.apply(snapshot, day)


def segment_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = BACKFILL_START_DAY,
    last_day: date = BACKFILL_END_DAY,
    output: str | None = None,
    days_per_pass: int = DAYS_PER_PASS,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Backfill the snapshots and the change log for a date range.

    Each scan of the orders covers up to ``days_per_pass`` days. A restart resumes after the last
    completed day. Changes are detected against the previous day's snapshot, if one exists.
    """
    inputs = read_segmentation_inputs(spark, data_dir)
    segments = read_segment_rules(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    pin_settings(spark, f"{folder}/snapshots", rules=rules, segments=segments)
    snapshots = DailyPartitionedTable(
        spark, f"{folder}/snapshots", struct(SNAPSHOT_SCHEMA, logged=BOOLEAN)
    )
    change_log = DailyPartitionedTable(spark, f"{folder}/backfilled_log")
    days = date_range(first_day, last_day)

    for day_range in _find_unfinished_ranges(days, set(snapshots.days), days_per_pass):
        rows = _snapshots_with_changes(inputs, segments, rules, day_range, snapshots)
        snapshots.put_days(rows, map(date.isoformat, day_range))
    partition_days = [day.isoformat() for day in days]
    if unlogged_days := sorted(set(partition_days) - set(change_log.days)):
        change_log.put_days(
            snapshots.read(unlogged_days).filter("logged"), unlogged_days
        )
    return snapshots.read(partition_days)


def _find_unfinished_ranges(
    days: list[date], finished: set[str], max_days: int
) -> list[list[date]]:
    """Group unfinished days into contiguous ranges of at most ``max_days`` days."""
    ranges: list[list[date]] = []
    for day in (day for day in days if day.isoformat() not in finished):
        if ranges and len(ranges[-1]) < max_days and (day - ranges[-1][-1]).days == 1:
            ranges[-1].append(day)
        else:
            ranges.append([day])
    return ranges


def _snapshots_with_changes(
    inputs: SegmentationInputs,
    segments: Mapping[str, str],
    rules: PurchaseRules,
    days: list[date],
    stored: DailyPartitionedTable,
) -> DataFrame:
    previous_day = (days[0] - timedelta(days=1)).isoformat()
    segmented = segment_members_by_day(inputs, days[0], days[-1], segments, rules)
    rows = project_snapshot(segmented, F.col("day")).unionByName(
        stored.read([previous_day]).drop("logged")
    )
    previous_category = F.lag("category").over(
        Window.partitionBy("member_id").orderBy("created_on")
    )
    changes = rows.withColumn(
        "logged", ~F.col("category").eqNullSafe(previous_category)
    )
    return changes.filter(F.col("created_on") > previous_day)


JOBS = (daily_segmentation_run, segment_backfill)
