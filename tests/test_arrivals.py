"""Incremental runs read only new files and the requested load dates."""

import os
from contextlib import ExitStack
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from clientele.plans import incremental, incremental_sql, upkeep, upkeep_sql
from clientele.sources.arrivals import scan_new_files
from clientele.stores.order_archive import OrderArchive
from clientele.stores.quarantine import OrderQuarantine
from tests.support import (
    add_file,
    assert_matches_sql,
    collect_sorted_rows,
    count_scanned_rows,
    unreadable,
)

START_TIME = datetime(2021, 1, 1)


def make_undated_orders(order_ids: range) -> list[tuple]:
    """Build orders with no order date, loaded at ten per day from ``START_TIME``."""
    return [
        (n, "m", "c", 0, 15, None, "", START_TIME + timedelta(days=n / 10))
        for n in order_ids
    ]


def list_order_files(data_dir: str) -> list[Path]:
    return sorted(Path(data_dir, "member_orders.parquet").glob("*.parquet"))


def test_scans_only_new_files(spark, data_dir):
    manifest = None
    for order_ids, is_first_run in (
        (range(3000), True),
        (range(3000, 3010), False),
        ((), False),
    ):
        if order_ids:
            add_file(data_dir, "member_orders", make_undated_orders(order_ids))
        df, manifest, is_full_scan = scan_new_files(
            spark, data_dir, "member_orders", manifest
        )
        assert (
            count_scanned_rows(df) == df.count() == len(order_ids)
            and is_full_scan == is_first_run
        )


def test_quarantine_skips_processed_files(spark, data_dir, output):
    quarantine = OrderQuarantine(spark, output)
    add_file(data_dir, "member_orders", make_undated_orders(range(50)))
    quarantine.catch_up(data_dir)
    with unreadable(list_order_files(data_dir)):
        add_file(data_dir, "member_orders", make_undated_orders(range(3)))
        for _ in range(2):
            quarantine.catch_up(data_dir)
    assert quarantine.rows.read().count() == 53


@pytest.mark.parametrize("change", ["backdated", "rewritten"])
def test_out_of_order_files_do_not_drop_or_duplicate_rows(
    spark, data_dir, output, change
):
    stores = OrderQuarantine(spark, output), OrderArchive(spark, output)
    add_file(data_dir, "member_orders", make_undated_orders(range(5)))
    for store in stores:
        store.catch_up(data_dir)
    add_file(data_dir, "member_orders", make_undated_orders(range(5, 8)))
    file_index, mtime = {
        "backdated": (1, 1_600_000_000),
        "rewritten": (0, 1_750_000_000),
    }[change]
    os.utime(list_order_files(data_dir)[file_index], (mtime, mtime))
    for store in stores:
        store.catch_up(data_dir)
    for df in (stores[0].rows.read(), stores[1].read()):
        assert collect_sorted_rows(df.select("order_id")) == list(zip(range(8)))


def test_catalog_tables_are_read_incrementally_and_views_in_full(
    spark, data_dir, tmp_path
):
    add_file(data_dir, "member_orders", make_undated_orders(range(5)))
    for database in ("stock", "mapped"):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/{database}'")
    spark.catalog.createTable(
        "stock.member_orders", f"{data_dir}/member_orders.parquet"
    )
    spark.sql("CREATE VIEW mapped.member_orders AS SELECT * FROM stock.member_orders")
    for database, reread_count in (("stock", 0), ("mapped", 5)):
        first = scan_new_files(spark, f"catalog:{database}", "member_orders", None)
        second = scan_new_files(
            spark, f"catalog:{database}", "member_orders", first.manifest
        )
        assert (first.rows.count(), second.rows.count(), second.is_whole) == (
            5,
            reread_count,
            bool(reread_count),
        )


def test_archive_prunes_partitions_by_load_date(spark, data_dir, output):
    add_file(data_dir, "member_orders", make_undated_orders(range(700)))
    archive = OrderArchive(spark, output, daily_from=date(2021, 3, 5))
    archive.catch_up(data_dir)
    recent_df, backlog_df = (
        archive.read(day, day) for day in (date(2021, 3, 2), date(2021, 2, 28))
    )
    assert recent_df.count() == count_scanned_rows(recent_df) == 10
    assert backlog_df.count() == 10 and count_scanned_rows(backlog_df) <= 280
    assert archive.read().count() == 700 and archive.read(date(2022, 1, 1)).isEmpty()
    assert archive.read(date(2021, 1, 31), date(2021, 3, 1)).count() == 300


@pytest.mark.parametrize(
    "job, sql",
    [
        (incremental.incremental_segmentation_run, incremental_sql.NIGHTLY_SNAPSHOTS),
        (upkeep.member_metrics_upsert, upkeep_sql.MERGED_MEMBER_METRICS),
    ],
    ids=["nights", "deliveries"],
)
def test_source_is_scanned_once_and_each_step_reads_only_its_increment(
    spark, awkward_dir, monkeypatch, job, sql
):
    original_catch_up = OrderArchive.catch_up
    original_read = OrderArchive.read
    scan_counts = []

    def catch_up_and_make_source_unreadable(*args):
        original_catch_up(*args)
        stack.enter_context(unreadable(list_order_files(awkward_dir)))

    def instrumented_read(*args):
        scan_counts.append(count_scanned_rows(original_read(*args)))
        return original_read(*args)

    monkeypatch.setattr(OrderArchive, "catch_up", catch_up_and_make_source_unreadable)
    monkeypatch.setattr(OrderArchive, "read", instrumented_read)
    with ExitStack() as stack:
        result_df = job(spark, awkward_dir)
    assert_matches_sql(result_df, sql, awkward_dir)
    assert (
        sum(scan_counts)
        == spark.read.parquet(f"{awkward_dir}/member_orders.parquet").count()
    )
