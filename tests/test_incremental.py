"""Test stateful jobs: advancing the cutoff, and limiting each batch's I/O to the affected parts."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clientele.config import AS_OF
from clientele.plans import incremental, incremental_sql, upkeep, upkeep_sql
from clientele.plans.common_sql import parse_day_sql
from clientele.schemas import SNAPSHOT_SCHEMA
from clientele.sources import clustered
from clientele.sources.formats import FileFormat
from clientele.sources.tables import DailyPartitionedTable, Table
from clientele.stores.metrics import RunningMetrics
from clientele.streaming import streams_sql
from clientele.streaming.orders import live_segments_stream, order_metrics_stream
from clientele.streaming.outbox import OutboxFeed
from tests.support import assert_matches_sql, collect_sorted_rows, unreadable

STORED_ROWS = 4000
# Two new rows and a duplicate of the oldest stored row.
SMALL_BATCH_IDS = [STORED_ROWS, STORED_ROWS + 1, 0]


@pytest.mark.parametrize(
    "job, sql",
    [
        (order_metrics_stream, streams_sql.ORDER_METRICS),
        (live_segments_stream, streams_sql.LIVE_SEGMENTS),
        (upkeep.member_metrics_upsert, upkeep_sql.MERGED_MEMBER_METRICS),
    ],
    ids=["metrics stream", "live segments", "upsert"],
)
def test_advancing_cutoff_matches_full_recompute(spark, awkward_dir, output, job, sql):
    job(spark, awkward_dir, AS_OF - timedelta(20), output=output)
    with unreadable(Path(awkward_dir).glob("member_orders.parquet/*.parquet")):
        result_df = job(spark, awkward_dir, AS_OF, output=output)
    assert_matches_sql(result_df, sql, awkward_dir)
    with pytest.raises(ValueError, match="cannot go back"):
        job(spark, awkward_dir, AS_OF - timedelta(1), output=output)


def test_incremental_run_recovers_from_crashes_and_is_idempotent(
    spark, awkward_dir, output, stop_before_commit
):
    for crash_point in [("metrics", 2), ("snapshots", 3), ("log", 4)]:
        with stop_before_commit(*crash_point):
            incremental.incremental_segmentation_run(spark, awkward_dir, output=output)
    for _ in range(2):
        snapshots_df = incremental.incremental_segmentation_run(
            spark, awkward_dir, output=output
        )
    assert_matches_sql(snapshots_df, incremental_sql.NIGHTLY_SNAPSHOTS, awkward_dir)
    logged_df = snapshots_df.filter("logged").select(*SNAPSHOT_SCHEMA.names)
    assert collect_sorted_rows(
        DailyPartitionedTable(spark, f"{output}/log").read()
    ) == collect_sorted_rows(logged_df)
    invalid_date_sql = f"SELECT order_id FROM member_orders WHERE {parse_day_sql('order_date')} IS NULL"
    quarantine_df = Table(spark, f"{output}/quarantined_orders").read()
    assert assert_matches_sql(
        quarantine_df.select("order_id"), invalid_date_sql, awkward_dir
    )


def make_rows(ids_df):
    """Build rows usable as both orders and snapshots, with one per member and 100 per day."""
    day = F.date_add(F.lit(date(2021, 1, 1)), (F.col("id") / 100).cast("int"))
    columns = {
        "member_id": F.hex("id"),
        "order_id": F.col("id"),
        "amount": F.lit(1),
        "order_day": day,
    }
    return ids_df.withColumns(
        columns | {"category": F.lit("A"), "created_on": day.cast("string")}
    )


def merge_orders(spark, folder: str):
    return lambda batch_df, batch_id: RunningMetrics(spark, folder).merge(
        batch_id, batch_df, AS_OF
    )


def feed_outbox(spark, folder: str):
    return OutboxFeed(spark, folder).absorb


@pytest.mark.parametrize("intake", [merge_orders, feed_outbox])
def test_small_batches_avoid_full_state_scan_and_rewrite(
    spark, output, monkeypatch, intake
):
    monkeypatch.setattr(clustered, "ROWS_PER_PART", 100)
    process_batch = intake(spark, output)
    process_batch(make_rows(spark.range(STORED_ROWS)), 0)
    initial_files = set(Path(output).rglob("*.parquet"))

    read_paths, original_read = set(), FileFormat.read

    def spy_read(self, session, paths, schema):
        read_paths.update(map(Path, paths))
        return original_read(self, session, paths, schema)

    monkeypatch.setattr(FileFormat, "read", spy_read)
    batch_df = make_rows(
        spark.range(STORED_ROWS + 2).filter(F.col("id").isin(SMALL_BATCH_IDS))
    )
    for batch_id in range(1, 2 + clustered.LAYERS_PER_COMPACTION):
        process_batch(batch_df, batch_id)
    assert (
        0
        < sum(file.parent in read_paths for file in initial_files)
        <= 4
        < len(initial_files) / 10
    )
    new_files = [
        str(file)
        for file in Path(output).rglob("*.parquet")
        if file not in initial_files
    ]
    assert spark.read.schema("member_id string").parquet(*new_files).count() < 100
