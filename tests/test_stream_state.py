"""Test that streams use the state store and each micro-batch accesses only its own keys."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clientele.config import STANDARD_SEGMENTS
from clientele.stores.order_archive import OrderArchive
from clientele.streaming import pacing, streams_sql
from clientele.streaming.orders import (
    live_segments_stream,
    order_ledger_run,
    order_metrics_stream,
)
from clientele.streaming.pacing import TriggerConfig
from clientele.streaming.snapshots import segment_change_stream, snapshot_file_stream
from clientele.streaming.state import STATE_SETTINGS
from tests.support import add_file, assert_matches_sql, collect_sorted_rows, unreadable

STORED = range(20_000)
ARRIVING = range(0, 20_000, 20)
LATEST_RECORDS_SQL = """
    SELECT fields[1] AS member_id, fields[2] AS category, fields[3] AS rfm_score,
           fields[4] AS created_on, file_name
    FROM (SELECT file_name, split(unnest(split(content, chr(10))[2:]), ',') AS fields
          FROM snapshot_files)
    QUALIFY created_on = max(created_on) OVER (PARTITION BY member_id)"""


@pytest.fixture
def progress(monkeypatch) -> list:
    """Return a list that accumulates Spark's progress report for each micro-batch."""
    reports, original_await = [], pacing._await

    def await_and_record_progress(query, wait):
        original_await(query, wait)
        reports.extend(query.recentProgress)

    monkeypatch.setattr(pacing, "_await", await_and_record_progress)
    return reports


def make_order(order_id: int, member_id: str, day: str) -> tuple:
    return (
        order_id,
        member_id,
        "c",
        0,
        15,
        Decimal(order_id % 97),
        day,
        datetime.fromisoformat(day),
    )


def shop(data_dir: str, member_ids: list[str]) -> None:
    add_file(
        data_dir,
        "members",
        [(m, "consumer", 0, date(2020, 1, 1), None) for m in member_ids],
    )
    add_file(data_dir, "blocked_members", [("nobody",)])
    add_file(data_dir, "segment_rules", STANDARD_SEGMENTS.items())


def write_daily_batch(data_dir: str, member_ids: range, day: str) -> None:
    snapshot = [(str(n), day if n % 3 else "Loyalist", "111", day) for n in member_ids]
    add_file(
        data_dir,
        "member_orders",
        [make_order(n + len(member_ids), str(n), day) for n in member_ids],
    )
    add_file(data_dir, "segment_snapshots", snapshot)
    add_file(
        data_dir,
        "snapshot_files",
        [(day, "\n".join(["header", *map(",".join, snapshot)]))],
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        (order_metrics_stream, streams_sql.ORDER_METRICS),
        (live_segments_stream, streams_sql.LIVE_SEGMENTS),
        (order_ledger_run, streams_sql.ORDER_LEDGER),
        (segment_change_stream, streams_sql.SEGMENT_CHANGES),
        (snapshot_file_stream, LATEST_RECORDS_SQL),
    ],
    ids=["metrics", "segments", "ledger", "changes", "files"],
)
def test_incremental_batch_does_not_rescan_stored_rows(
    spark, data_dir, output, progress, job, sql
):
    shop(data_dir, list(map(str, STORED)))
    write_daily_batch(data_dir, STORED, "2021-11-20")
    job(spark, data_dir, output=output)
    progress.clear()
    existing_files = [
        *Path(data_dir).glob("*/*.parquet"),
        *Path(output).rglob("*.parquet"),
    ]
    with unreadable(
        f
        for f in existing_files
        if not {"cuts", "segment_rules.parquet"} & set(f.parts)
    ):
        write_daily_batch(data_dir, ARRIVING, "2021-12-21")
        result_df = job(spark, data_dir, output=output)
    assert assert_matches_sql(result_df, sql, data_dir) >= len(STORED)

    state_operators = [op for report in progress for op in report.stateOperators]
    assert 0 < sum(op.numRowsUpdated for op in state_operators) <= 2 * len(ARRIVING)
    assert sum(
        op.customMetrics["rocksdbGetCount"] for op in state_operators
    ) <= 4 * len(ARRIVING)
    assert list(Path(output).rglob("*.changelog")) and not list(
        Path(output).rglob("scratch-*")
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_crash_before_cutoff_advances_does_not_double_count_pending_rows(
    spark, data_dir, output, stop_before_commit
):
    shop(data_dir, ["m"])
    add_file(
        data_dir,
        "member_orders",
        [make_order(5, "m", "2021-12-01"), make_order(7, "m", "2021-12-20")],
    )
    with stop_before_commit("metrics"):
        order_metrics_stream(spark, data_dir, date(2021, 12, 10), output)
    with stop_before_commit("supplements"):
        order_metrics_stream(spark, data_dir, output=output)
    assert collect_sorted_rows(
        order_metrics_stream(spark, data_dir, output=output)
    ) == [("m", 2, 2, 12)]


def test_restart_picks_up_member_table_changes(spark, data_dir, output):
    shop(data_dir, ["stays", "goes"])
    purchaser_ids = "stays", "goes", "comes"
    add_file(
        data_dir,
        "member_orders",
        [make_order(9, member_id, "2021-11-01") for member_id in purchaser_ids],
    )
    live_segments_stream(spark, data_dir, output=output)
    add_file(data_dir, "blocked_members", [("goes",)])
    add_file(data_dir, "members", [("comes", "consumer", 0, date(2021, 1, 1), None)])
    segments_df = live_segments_stream(spark, data_dir, output=output)
    assert assert_matches_sql(segments_df, streams_sql.LIVE_SEGMENTS, data_dir) == 2


def test_ledger_handles_crashes_and_out_of_order_rows(
    spark, awkward_dir, data_dir, output, stop_before_commit
):
    orders = pq.read_table(f"{awkward_dir}/member_orders.parquet")
    orders = orders.sort_by([("loaded_at", "descending")])
    for batch in (orders[:900], orders[900:]):
        add_file(data_dir, "member_orders", batch)
    for table_name, version in (("ledger", 1), ("order_archive", 3)):
        with stop_before_commit(table_name, version):
            order_ledger_run(spark, data_dir, output=output, pacing=TriggerConfig(1))
    ledger_df = order_ledger_run(
        spark, data_dir, output=output, pacing=TriggerConfig(1)
    )
    assert_matches_sql(ledger_df, streams_sql.ORDER_LEDGER, awkward_dir)
    archived_df = OrderArchive(spark, f"{output}/order_ledger_run").read()
    raw_orders_sql = "SELECT *, loaded_at::DATE AS load_day FROM member_orders"
    assert_matches_sql(archived_df, raw_orders_sql, data_dir)
