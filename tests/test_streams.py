import json
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow.parquet as pq
import pytest

from clientele.config import SINGLE_STATUS_PURCHASE_RULES
from clientele.plans import upkeep_sql
from clientele.plans.common_sql import parse_day_sql
from clientele.schemas import SNAPSHOT_SCHEMA
from clientele.sources.tables import Table
from clientele.streaming import streams_sql
from clientele.streaming.orders import live_segments_stream, order_metrics_stream
from clientele.streaming.outbox import OutboxFeed, marketing_sync_stream
from clientele.streaming.pacing import TriggerConfig
from clientele.streaming.snapshots import (
    ChangeTracker,
    segment_change_stream,
    snapshot_file_stream,
)
from tests.csv_by_hand import expected_records
from tests.support import (
    add_file,
    assert_matches_sql,
    sort_rows,
    collect_sorted_rows,
    run_duckdb,
    get_sample_data_dir,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
HEADER = "member_id,category,rfm_score,created_on\n"


def test_order_metrics_recover_from_mid_batch_crash(
    spark, awkward_dir, output, stop_before_commit
):
    with stop_before_commit("metrics", version=2):
        order_metrics_stream(
            spark, awkward_dir, output=output, pacing=ONE_FILE_PER_BATCH
        )
    metrics_df = order_metrics_stream(
        spark, awkward_dir, output=output, pacing=ONE_FILE_PER_BATCH
    )
    assert_matches_sql(metrics_df, streams_sql.ORDER_METRICS, awkward_dir)
    with pytest.raises(ValueError, match="need a new output folder"):
        order_metrics_stream(
            spark, awkward_dir, output=output, rules=SINGLE_STATUS_PURCHASE_RULES
        )
    invalid_date_sql = (
        f"SELECT * FROM member_orders WHERE {parse_day_sql('order_date')} IS NULL"
    )
    quarantine_df = Table(
        spark, f"{output}/order_metrics_stream/quarantined_orders"
    ).read()
    assert assert_matches_sql(
        quarantine_df.drop("reason"), invalid_date_sql, awkward_dir
    )


def test_live_segments_recover_from_crash_after_metrics_update(
    spark, awkward_dir, output, stop_before_commit
):
    with stop_before_commit("segments", version=2):
        live_segments_stream(
            spark, awkward_dir, output=output, pacing=ONE_FILE_PER_BATCH
        )
    segments_df = live_segments_stream(
        spark, awkward_dir, output=output, pacing=ONE_FILE_PER_BATCH
    )
    assert_matches_sql(segments_df, streams_sql.LIVE_SEGMENTS, awkward_dir)
    assert Table(spark, f"{output}/live_segments_stream/cuts").version == 1


def test_change_log_is_independent_of_batch_boundaries(
    spark, awkward_dir, data_dir, output, stop_before_commit
):
    snapshots = pq.read_table(f"{awkward_dir}/segment_snapshots.parquet").sort_by(
        "created_on"
    )
    boundaries = [0, 30, 60, 60, 300, 340, 380, len(snapshots) - 20, len(snapshots)]
    for start, end in zip(boundaries, boundaries[1:]):
        add_file(data_dir, "segment_snapshots", snapshots[start:end])
    with stop_before_commit("state", version=4):
        segment_change_stream(spark, data_dir, output, ONE_FILE_PER_BATCH)
    change_log_df = segment_change_stream(spark, data_dir, output, ONE_FILE_PER_BATCH)
    assert_matches_sql(change_log_df, streams_sql.SEGMENT_CHANGES, awkward_dir)
    state_df = ChangeTracker(spark, f"{output}/segment_change_stream").state.read()
    assert_matches_sql(
        state_df.select(*SNAPSHOT_SCHEMA.names), upkeep_sql.COMPACTED_STATE, awkward_dir
    )


def test_same_day_rows_can_retract_a_change_but_late_rows_are_quarantined(
    spark, data_dir, output
):
    initial_row = ("m", "A", "111", "2021-12-19")
    changed_row = ("m", "B", "222", "2021-12-20")
    add_file(data_dir, "segment_snapshots", [initial_row, changed_row])
    assert collect_sorted_rows(segment_change_stream(spark, data_dir, output)) == [
        initial_row,
        changed_row,
    ]
    late_row = ("other", "A", "111", "2021-12-19")
    add_file(data_dir, "segment_snapshots", [("m", "A", "111", "2021-12-20"), late_row])
    assert collect_sorted_rows(segment_change_stream(spark, data_dir, output)) == [
        initial_row
    ]
    tracker = ChangeTracker(spark, f"{output}/segment_change_stream")
    assert collect_sorted_rows(tracker.late_rows.read()) == [late_row]


def test_each_change_is_batched_exactly_once_and_batches_are_immutable(
    spark, awkward_dir, output, stop_before_commit
):
    feed = OutboxFeed(spark, f"{output}/marketing_sync_stream")
    with stop_before_commit("messages", version=2):
        marketing_sync_stream(spark, awkward_dir, output, ONE_FILE_PER_BATCH)
    batches_before_crash = set(collect_sorted_rows(feed.batches.read()))
    messages = marketing_sync_stream(
        spark, awkward_dir, output, ONE_FILE_PER_BATCH
    ).collect()

    _, expected = run_duckdb(streams_sql.OUTBOX_MESSAGES, awkward_dir)
    assert sort_rows(row[:4] for row in messages) == sort_rows(
        row[:4] for row in expected
    )
    batches = collect_sorted_rows(feed.batches.read())
    assert batches_before_crash < set(batches)
    assert {batch_id: size for batch_id, size, _ in batches} == Counter(
        row.batch_id for row in messages
    )
    batch_sizes = [size for _, size, _ in batches]
    assert max(batch_sizes) == 10 and sum(size < 10 for size in batch_sizes) <= 3
    payload_by_batch = {
        batch_id: json.loads(payload) for batch_id, _, payload in batches
    }
    assert all(
        json.loads(row.message) in payload_by_batch[row.batch_id] for row in messages
    )


def is_iso_date(text: str | None) -> bool:
    try:
        return date.fromisoformat(text or "").isoformat() == text
    except ValueError:
        return False


@pytest.mark.parametrize("arrivals", [1, 3])
def test_keeps_latest_record_regardless_of_file_order(
    spark, data_dir, output, arrivals
):
    table = pq.read_table(
        f"{get_sample_data_dir('sf0.01')}/snapshot_files.parquet"
    ).to_pydict()
    files = list(zip(table["file_name"], table["content"]))
    random.Random(arrivals).shuffle(files)
    for batch_index in range(arrivals):
        add_file(data_dir, "snapshot_files", files[batch_index::arrivals])

    records = [
        (*row[1:], row[0])
        for row in expected_records(files)
        if row[1] and is_iso_date(row[4])
    ]
    records.sort(
        key=lambda r: (r[2] is None, r[2], r[1] is None, r[1], r[4]), reverse=True
    )
    latest_by_member = {
        record[0]: record for record in sorted(records, key=lambda record: record[3])
    }
    state_df = snapshot_file_stream(spark, data_dir, output, pacing=ONE_FILE_PER_BATCH)
    assert collect_sorted_rows(state_df) == sort_rows(latest_by_member.values())


def test_snapshot_stream_ingests_csv_files_from_directory(
    spark, tmp_path, output, stop_before_commit
):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    (landing_dir / "new.csv").write_text(
        f"{HEADER}m,A,111,2020-12-31\n,A,111,2020-12-31\nx,A,111,soon"
    )
    with stop_before_commit("state"):
        snapshot_file_stream(spark, "nowhere", output, files=str(landing_dir))
    (landing_dir / "old.csv").write_text(
        f"{HEADER}m,B,000,2020-10-31\nn,B,000,2020-10-31"
    )
    (landing_dir / "bad.csv").write_text(f"{HEADER}m,C")
    assert collect_sorted_rows(
        snapshot_file_stream(spark, "nowhere", output, files=str(landing_dir))
    ) == [
        ("m", "A", "111", "2020-12-31", "new.csv"),
        ("n", "B", "000", "2020-10-31", "old.csv"),
    ]
    rejected_files_df, rejected_records_df = (
        Table(spark, f"{output}/snapshot_file_stream/rejected_{kind}")
        .read()
        .select("reason")
        for kind in ("files", "records")
    )
    assert collect_sorted_rows(rejected_files_df.union(rejected_records_df)) == [
        ("field_count",),
        ("invalid_date",),
        ("no_member",),
    ]


def test_stream_reads_input_tables_from_catalog(spark, awkward_dir, tmp_path):
    spark.sql(f"CREATE DATABASE shop LOCATION '{tmp_path}/shop'")
    for table_name in ("members", "member_orders", "blocked_members"):
        spark.catalog.createTable(
            f"shop.{table_name}", f"{awkward_dir}/{table_name}.parquet"
        )
    segments_df = live_segments_stream(spark, "catalog:shop")
    assert_matches_sql(segments_df, streams_sql.LIVE_SEGMENTS, awkward_dir)


def test_polling_stream_picks_up_new_files_while_running(spark, data_dir, output):
    feed = OutboxFeed(spark, f"{output}/marketing_sync_stream")
    add_file(data_dir, "segment_log", [("a", "A", "111", "2021-12-19")])

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while feed.messages.last_turn < batch_id:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            marketing_sync_stream, spark, data_dir, output, TriggerConfig(None, 1)
        )
        try:
            wait_for_batch(0)
            add_file(
                data_dir,
                "segment_log",
                [(member_id, "A", "555", "2021-12-19") for member_id in "ab"],
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(future.result().select("member_id", "batch_id")) == [
        ("a", "0/0"),
        ("b", "1/0"),
    ]
