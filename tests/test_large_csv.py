"""Test reading a CSV file in byte-range splits. All files, valid or malformed, are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from clientele.plans.exports import snapshot_large_file_load
from clientele.schemas import SNAPSHOT_SCHEMA
from clientele.sources.large_csv import LargeCsvFile
from clientele.sources.publishing import last_report
from clientele.stores.large_files import LargeFileLoads
from tests.csv_by_hand import expected_records
from tests.support import collect_sorted_rows, session_settings

HEADER = "member_id,category,rfm_score,created_on\n"
FIELDS = [
    "a",
    "",
    '""',
    '"x,y"',
    '"l\nb"',
    '"""q"""',
    'i"n',
    'o""',
    " ",
    "😀",
    "c\r",
    '"\r\n\n"',
]
# A quoted field whose lines look like valid records, and one longer than a split.
FIELDS += ['"\na,b,c,d\n"",b,c,d\n"', '"' + "long,\n" * 200 + '"']


@pytest.fixture(autouse=True)
def tiny_ranges(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": "997",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def opened(spark, tmp_path):
    def write_and_open(content: str) -> LargeCsvFile:
        (tmp_path / "export [1].csv").write_bytes(content.encode())
        return LargeCsvFile(spark, f"{tmp_path}/export [1].csv", SNAPSHOT_SCHEMA.names)

    return write_and_open


def generate_records(count: int) -> list[str]:
    rng = random.Random(count)
    weights = [20] * (len(FIELDS) - 1) + [1]
    line_endings = ["\n", "\r\n", "\n\r\n\n"]
    return [
        ",".join(rng.choices(FIELDS, weights, k=4)) + rng.choice(line_endings)
        for _ in range(count)
    ]


@pytest.mark.parametrize("last", ["", "a,b,c,d\r", 'a,b,c,"d\n"'])
def test_split_parsing_matches_sequential_reference_parser(opened, last):
    content = "".join(['﻿\r\n"two\nlines",header\n', *generate_records(400), last])
    csv_file = opened(content)
    assert csv_file.first_fault() is None
    expected = [
        (record_no, *row[1:])
        for record_no, row in enumerate(expected_records([("", content)]), start=1)
    ]
    assert (
        len(expected) >= 400
        and sorted(map(tuple, csv_file.records().collect())) == expected
    )
    assert csv_file.records().select(F.spark_partition_id()).distinct().count() > 8


@pytest.mark.parametrize(
    "record, reason",
    [
        ("x,y,z\n", "field_count"),
        ('a,"b\nb",c,d,e\n', "field_count"),
        ('a,b,c,"d"e\n', "unclosed_quote"),
        ('a,b,c,"never closed\n', "unclosed_quote"),
    ],
)
def test_reports_first_malformed_record(opened, record, reason):
    content = "".join(
        [HEADER, *generate_records(90), record, "a,b,c,d\n" * 300, "too,short\n"]
    )
    assert opened(content).first_fault() == (91, reason, record.partition("\n")[0])


@pytest.mark.parametrize(
    "content, fault",
    [
        ("", None),
        ("\n\r\nany header", None),
        ('"open\n', (0, "unclosed_quote", '"open')),
        (f"{HEADER}\r", (1, "field_count", "\r")),
    ],
)
def test_files_without_records(opened, content, fault):
    csv_file = opened(content)
    assert csv_file.first_fault() == fault and (fault or csv_file.records().isEmpty())


def test_file_load_is_atomic_and_idempotent(
    spark, tmp_path, output, stop_before_commit
):
    (tmp_path / "bad.csv").write_text(HEADER + "a,b,000,d\n" * 500 + "x,y,z")
    (tmp_path / "good.csv").write_text(f'{HEADER}a,"",000,d\na,"",000,d')
    with stop_before_commit("large_file_records"):
        snapshot_large_file_load(spark, str(tmp_path), output=output)
    loads = LargeFileLoads(spark, output)
    assert loads.records.read().isEmpty()
    for _ in range(2):
        assert collect_sorted_rows(
            snapshot_large_file_load(spark, str(tmp_path), output=output)
        ) == [
            ("bad.csv", 501, False, None, None, None, None),
            ("good.csv", 1, True, "a", None, "000", "d"),
            ("good.csv", 2, True, "a", None, "000", "d"),
        ]
    assert collect_sorted_rows(loads.rejections.read()) == [
        ("bad.csv", 501, "field_count", "x,y,z", f"{tmp_path}/bad.csv")
    ]
    assert last_report(spark, output, "large_file_load")["rows"] == 2
