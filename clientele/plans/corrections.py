"""Data correction jobs: roll back a bad daily snapshot and erase deleted accounts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clientele.config import PROFILE_UPDATE_FORMAT, MessageFormat
from clientele.runtime import resolve_output_folder
from clientele.sources.inputs import scan_table
from clientele.stores.erasure import ErasableTables
from clientele.stores.rollback import RevertibleHistory

ROLLBACK_DAY = date(2021, 12, 20)


def segment_load_rollback(
    spark: SparkSession,
    data_dir: str,
    day: date = ROLLBACK_DAY,
    output: str | None = None,
    style: MessageFormat = PROFILE_UPDATE_FORMAT,
) -> DataFrame:
    """Roll back one day's snapshot after later days were applied, and return the changed rows.

    The log and state are updated to match a replay without that day, so later log rows may also be
    added or removed. The day's rows are saved to ``withdrawn_rows``, the ``state_csv`` export is
    overwritten, and an outbox message is queued for each member whose current category changes.
    If no history exists, it is first initialised from ``segment_snapshots``. The job is idempotent.
    """
    history = RevertibleHistory(spark, resolve_output_folder(spark, output), style)
    if not history.exists:
        history.create(scan_table(spark, data_dir, "segment_snapshots"))
    return history.withdraw(day)


def member_erasure_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Erase accounts that appear in the snapshots or log but are missing from ``members``.

    The job operates on its own copies of the tables. The accounts' snapshot and log rows are
    deleted. Their orders are retained to preserve totals, with the member and consumer IDs cleared.
    Returns a summary of erased and remaining data per table and day.
    """
    read_source = partial(scan_table, spark, data_dir)
    tables = ErasableTables(
        spark, resolve_output_folder(spark, output), sources=read_source
    )
    return tables.erase_deleted(read_source("members"))


JOBS = (segment_load_rollback, member_erasure_run)
