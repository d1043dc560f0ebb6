"""Tests for daily load rollback and account erasure."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from clientele.plans.corrections import member_erasure_run, segment_load_rollback
from clientele.plans.corrections_sql import (
    ERASURE_COUNTS,
    ROLLBACK_DIFFERENCES,
    replayed_tables_sql,
)
from clientele.schemas import SNAPSHOT_SCHEMA
from clientele.sources.formats import CSV
from clientele.sources.publishing import last_report
from clientele.sources.tables import Table
from clientele.stores import erasure, rollback
from clientele.stores.rollback import RevertibleHistory
from tests.support import (
    add_file,
    assert_matches_sql,
    collect_sorted_rows,
    session_settings,
)

DAYS = "2021-12-19", "2021-12-20", "2021-12-21"


def build_replay_sql(table_name: str, condition: str) -> str:
    columns = ", ".join(SNAPSHOT_SCHEMA.names)
    return f"SELECT {columns} FROM {replayed_tables_sql(condition)} WHERE table_name = '{table_name}'"


def test_large_partition_is_split_across_tasks_regardless_of_session_config(
    spark, data_dir, output, monkeypatch
):
    monkeypatch.setattr(rollback, "SHUFFLE_BYTES_PER_TASK", 2**12, raising=False)
    for file_index in range(4):
        member_ids = [f"{file_index}-{i}" for i in range(1000)]
        rows = [
            (member_id, "A", "111", day) for member_id in member_ids for day in DAYS
        ]
        add_file(data_dir, "segment_snapshots", rows)
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    original_max_bytes = spark.conf.get(max_bytes_key, None)
    with session_settings(spark, {advisory_size_key: "1g"}):
        diff_df = segment_load_rollback(spark, data_dir, output=output)
        assert (
            spark.conf.get(advisory_size_key),
            spark.conf.get(max_bytes_key, None),
        ) == ("1g", original_max_bytes)
    assert_matches_sql(diff_df, ROLLBACK_DIFFERENCES, data_dir)
    (partition_path,) = RevertibleHistory(spark, output).snapshots.table.paths(DAYS[:1])
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in Path(partition_path).glob("*.parquet")
    ]
    assert sum(row_counts) == 4000 and max(row_counts) <= 2000


def test_rollback_produces_expected_changes(spark, data_dir, output):
    histories = {"blip": "ABA", "early": "ABB", "falls back": "AB", "only then": " B"}
    rows = [
        (member_id, category, "111", day)
        for member_id, categories in histories.items()
        for category, day in zip(categories, DAYS)
        if category != " "
    ]
    add_file(data_dir, "segment_snapshots", rows)
    diff_df = segment_load_rollback(spark, data_dir, output=output)
    assert collect_sorted_rows(diff_df.drop("category", "rfm_score")) == [
        ("log", "blip", DAYS[1], "removed"),
        ("log", "blip", DAYS[2], "removed"),
        ("log", "early", DAYS[1], "removed"),
        ("log", "early", DAYS[2], "added"),
        ("log", "falls back", DAYS[1], "removed"),
        ("log", "only then", DAYS[1], "removed"),
        ("state", "falls back", DAYS[0], "added"),
        ("state", "falls back", DAYS[1], "removed"),
        ("state", "only then", DAYS[1], "removed"),
    ]
    history = RevertibleHistory(spark, output)
    ((update,),) = (
        json.loads(batch.payload) for batch in history.outbox.batches().collect()
    )
    assert update["value"] == {
        "userId": "falls back",
        "attributes": {"RFM Category": "A"},
    }
    assert history.withdrawn_rows.read().count() == 4
    assert segment_load_rollback(spark, data_dir, date(2020, 1, 1), output).isEmpty()


def test_rollback_recovers_from_failure_at_each_step(
    spark, awkward_dir, output, stop_before_commit
):
    history = RevertibleHistory(spark, output)
    for step in ("differences", "log", "state", "state_csv"):
        with stop_before_commit(step):
            segment_load_rollback(spark, awkward_dir, output=output)
        assert_matches_sql(
            history.export.read(CSV), build_replay_sql("state", "true"), awkward_dir
        )
    for _ in range(2):
        diff_df = segment_load_rollback(spark, awkward_dir, output=output)
        assert_matches_sql(diff_df, ROLLBACK_DIFFERENCES, awkward_dir)
    assert history.log.table.version == history.state.table.version == 2

    segment_load_rollback(spark, awkward_dir, date(2021, 12, 23), output)
    date_filter = "created_on NOT IN ('2021-12-20', '2021-12-23')"
    snapshots_df = history.snapshots.read()
    assert_matches_sql(
        snapshots_df, f"FROM segment_snapshots WHERE {date_filter}", awkward_dir
    )
    assert_matches_sql(
        history.log.read(), build_replay_sql("log", date_filter), awkward_dir
    )
    for state_df in (history.state.read(), history.export.read(CSV)):
        assert_matches_sql(
            state_df, build_replay_sql("state", date_filter), awkward_dir
        )


def read_stored_member_ids(directory: str) -> set:
    files = map(pq.ParquetFile, Path(directory).rglob("*.parquet"))
    return {row.get("member_id") for file in files for row in file.read().to_pylist()}


def test_erasure_recovers_from_failures_and_removes_id_from_all_files(
    spark, awkward_dir, output, stop_before_commit, monkeypatch
):
    monkeypatch.setattr(erasure, "MOST_BROADCAST_BYTES", 0)
    for table in ("segment_snapshots", "erasure"):
        with stop_before_commit(table):
            member_erasure_run(spark, awkward_dir, output)
    assert_matches_sql(
        member_erasure_run(spark, awkward_dir, output), ERASURE_COUNTS, awkward_dir
    )
    assert "1" in read_stored_member_ids(
        output
    ) and "gone" not in read_stored_member_ids(output)
    assert all(last_report(spark, output, "erasure")["rows_erased"].values())

    rerun_df = member_erasure_run(spark, awkward_dir, output)
    assert rerun_df.filter("n_erased > 0").isEmpty()
    table_names = erasure.ORDERS, *erasure.HISTORIES
    assert [Table(spark, f"{output}/{name}").version for name in table_names] == [
        1,
        1,
        1,
    ]


def test_subsequent_erasure_reports_paths_to_purge(spark, awkward_dir, output):
    member_erasure_run(spark, awkward_dir, output)
    members_df = spark.read.parquet(f"{awkward_dir}/members.parquet").filter(
        "member_id != '1'"
    )
    store = erasure.ErasableTables(spark, output, sources={}.get)
    store.erase_deleted(members_df)
    assert all(
        table.read().filter("member_id = '1'").isEmpty()
        for table in store.tables.values()
    )
    stale_paths = [
        str(path)
        for path in Path(output).glob("*/data-*")
        if "1" in read_stored_member_ids(path)
    ]
    assert len(stale_paths) == 3 and sorted(stale_paths) == sorted(
        store.audit.newest()["to_purge"]
    )
