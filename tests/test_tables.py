from pathlib import Path

import pytest

from clientele.runtime import create_literal_df
from clientele.schemas import INT, SNAPSHOT_SCHEMA, STRING, struct
from clientele.sources.clustered import LAYERS_PER_COMPACTION, KeyedTable
from clientele.sources.folders import VersionLog
from clientele.sources.formats import CSV, JSON_LINES
from clientele.sources.tables import DailyPartitionedTable, TieredAppendTable, Table
from tests.support import sort_rows, collect_sorted_rows

EDGE_CASE_STRINGS = [
    "000",
    "",
    None,
    "null",
    " padded ",
    "\t",
    'a "b", c',
    '""',
    "\\N",
    "\\",
    "#x",
]
EDGE_CASE_STRINGS += [
    "two\nlines",
    "cr\r\nlf",
    "end\r",
    "é😀",
    "nul\x00byte",
    "\x00",
    "x" * 100_000,
]


def make_snapshot(spark, *member_dates):
    return create_literal_df(
        spark,
        [(member_id, "Champions", "111", day) for member_id, day in member_dates],
        SNAPSHOT_SCHEMA,
    )


def collect_member_dates(df):
    return collect_sorted_rows(df.select("member_id", "created_on"))


@pytest.mark.parametrize("file_format", [CSV, JSON_LINES], ids=lambda f: f.name)
def test_text_formats_round_trip_edge_case_strings(spark, output, file_format):
    rows = [(text, "x", text, text) for text in EDGE_CASE_STRINGS] * 2
    table = Table(spark, output, SNAPSHOT_SCHEMA, file_format)
    assert collect_sorted_rows(
        table.replace(create_literal_df(spark, rows, SNAPSHOT_SCHEMA)).read()
    ) == sort_rows(rows)


def test_read_fails_on_malformed_csv_record(spark, tmp_path):
    (tmp_path / "bad.csv").write_text(
        "member_id,category,rfm_score,created_on\na,b,000\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        CSV.read(spark, str(tmp_path / "bad.csv"), SNAPSHOT_SCHEMA).collect()


def test_table_can_be_overwritten_by_query_on_itself(spark, output):
    table = Table(spark, output).replace(spark.range(5), note="first")
    original_df = table.read()
    table.replace(original_df.filter("id < 2"))
    assert collect_sorted_rows(Table(spark, output).read()) == [(0,), (1,)]
    assert original_df.count() == 5 and table.notes == {"note": "first"}
    (unused_path,) = table.unused_paths()
    assert Path(unused_path).is_dir() and unused_path not in table.paths()


def test_failed_write_leaves_table_unchanged(spark, output, stop_before_commit):
    table = Table(spark, f"{output}/numbers").replace(spark.range(3))
    with pytest.raises(Exception, match="midway"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('midway')) AS id")
        )
    with stop_before_commit("numbers"):
        table.replace(spark.range(9))
    assert Table(spark, f"{output}/numbers").read().count() == 3


def test_reading_missing_table_requires_schema(spark, output):
    assert Table(spark, output, SNAPSHOT_SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, output).read()


def test_version_log_rejects_conflicting_commit(spark, output):
    for i in range(11):
        VersionLog(spark, output).add({"n": i})
    assert VersionLog(spark, output).newest() == {"n": 10, "version": 11}
    with pytest.raises(FileExistsError):
        VersionLog(spark, output).add({}, after=10)


def test_partition_overwrite_hides_bootstrapped_rows_for_that_day_only(spark, output):
    table = DailyPartitionedTable(spark, output)
    days = ("2021-01-01", "2021-01-02", "2021-01-03", "")
    table.adopt(make_snapshot(spark, *zip("abcd", days)))
    table.adopt(make_snapshot(spark, ("ignored", "2021-01-01")))
    table.put_day(make_snapshot(spark, ("x", "2021-01-02")), "2021-01-02")
    table.put_days(make_snapshot(spark), covers=["2021-01-03"])
    assert collect_member_dates(table.read()) == [
        ("a", "2021-01-01"),
        ("d", ""),
        ("x", "2021-01-02"),
    ]
    assert collect_member_dates(table.read(["2021-01-01", "2021-01-03"])) == [
        ("a", "2021-01-01")
    ]


def test_compaction_preserves_upserts(spark, output):
    schema = struct(key=STRING, value=INT)
    table = KeyedTable(spark, output, schema, "key")
    expected = {}
    for step in range(9):
        updates = {f"k{step % 4}": step, f"k{step + 3}": None}
        table.upsert(create_literal_df(spark, updates.items(), schema))
        expected |= updates
        assert dict(table.read().collect()) == expected
        assert len(table.table.parts) <= LAYERS_PER_COMPACTION + 1
    lookup_keys_df = create_literal_df(spark, [("k1", 0), ("other", 0)], schema)
    assert collect_sorted_rows(table.lookup(lookup_keys_df)) == [("k1", 5)]


def test_tiered_append_table_compacts_parts_and_overwrites_replayed_batch(
    spark, output
):
    table = TieredAppendTable(spark, output, fan_in=2)
    for batch_id in range(7):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    table.append(spark.range(60, 61), 6)
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3, 4, 5, 60]
    assert table.read(without_turn=6).count() == 6 and len(table.table.parts) == 3
    with pytest.raises(ValueError):
        table.append(spark.range(1), 5)
