"""Test atomic publishing: after any crash, readers see a complete export and the next run recovers."""

import shutil
from pathlib import Path

import pytest

from clientele.sources.folders import Folder, VersionLog
from clientele.sources.formats import PARQUET
from clientele.sources.publishing import AtomicExport, publish
from tests.support import collect_sorted_rows

OLD = [(n, n % 3) for n in range(3)]
NEW = [(n, n % 3) for n in range(3, 9)]


def publish_pages(spark, output: str, rows: list[tuple]):
    df = spark.range(rows[0][0], rows[-1][0] + 1).selectExpr("id", "id % 3 AS page")
    return publish(df, output, "pages", partition_by=["page"])


@pytest.mark.parametrize("steps_done", range(5))
def test_publish_recovers_from_crash_between_steps(
    spark, output, monkeypatch, steps_done
):
    publish_pages(spark, output, OLD)
    remaining_steps = iter(range(steps_done))

    def inject_failure(step):
        def wrapper(*args):
            next(remaining_steps)
            step(*args)

        return wrapper

    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(Folder, "rename", inject_failure(Folder.rename))
        patch.setattr(VersionLog, "add", inject_failure(VersionLog.add))
        publish_pages(spark, output, NEW)
    export = AtomicExport(spark, output, "pages")
    committed_rows = NEW if steps_done else OLD
    assert collect_sorted_rows(export.read(PARQUET)) == committed_rows
    export.finish()
    assert collect_sorted_rows(spark.read.parquet(f"{output}/pages")) == committed_rows


def test_publish_recovers_from_crash_during_non_atomic_rename(
    spark, output, monkeypatch
):
    original_rename = Folder.rename

    def rename_partially_then_fail(folder, src, dst):
        original_rename(folder, f"{src}/page=0", f"{dst}/page=0")
        shutil.copytree(Path(output, src, "page=1"), Path(output, dst, "page=1"))
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped for the test"
    ):
        patch.setattr(Folder, "rename", rename_partially_then_fail)
        publish_pages(spark, output, NEW)
    export = AtomicExport(spark, output, "pages")
    assert (
        collect_sorted_rows(export.read(PARQUET)) == NEW
        and not Path(output, "pages/_SUCCESS").exists()
    )
    export.finish()
    assert collect_sorted_rows(spark.read.parquet(f"{output}/pages")) == NEW
    assert Path(output, "pages/_SUCCESS").exists()
    assert collect_sorted_rows(publish_pages(spark, output, OLD)) == OLD


def test_read_fails_before_first_commit(spark, output):
    with pytest.raises(FileNotFoundError):
        AtomicExport(spark, output, "pages").read(PARQUET)
