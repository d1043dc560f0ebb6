"""Streaming jobs that maintain member state and the change log from incoming snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions.dates import parse_epoch_day, parse_iso_date
from clientele.functions.values import first_failed_check
from clientele.operators.history import PREVIOUS_COLUMNS, with_previous_values
from clientele.runtime import RollingCheckpoint, run_in_parallel, resolve_output_folder
from clientele.schemas import BOOLEAN, SNAPSHOT_SCHEMA, STRING, struct
from clientele.sources.clustered import KeyedTable
from clientele.sources.large_csv import MAX_BYTES_PER_TASK, validate_large_exports
from clientele.sources.snapshot_files import (
    parse_accepted_records,
    validate_files,
    rejected_files,
)
from clientele.sources.tables import TieredAppendTable, Table
from clientele.streaming.pacing import AVAILABLE_NOW, TriggerConfig, stream_table_writes
from clientele.streaming.state import lookup_latest_rows

REVISABLE_STATE = struct(
    SNAPSHOT_SCHEMA, **dict.fromkeys(PREVIOUS_COLUMNS.values(), STRING)
)
FILED_STATE = struct(SNAPSHOT_SCHEMA, file_name=STRING)
_LOG_DECISIONS = struct(SNAPSHOT_SCHEMA, logged=BOOLEAN)


class ChangeTracker:
    """Builds state and a change log from snapshot rows that arrive in date order, in any batching.

    The latest processed day is still *open*: further rows may arrive and revise its entries. The
    state therefore also stores each member's previous entry, so the latest can be re-evaluated
    against it. The log is append-only: a revised entry supersedes or retracts its earlier row.
    Rows for earlier days are quarantined in ``late_rows``.

    Each micro-batch is compared with its members' state from *before* that batch, which a direct
    aggregation of the input would overwrite. The state store is therefore populated from each
    batch's writes to the ``state`` table, and the next batch looks up its members there.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.state = KeyedTable(spark, f"{folder}/state", REVISABLE_STATE, "member_id")
        self.late_rows = TieredAppendTable(
            spark, f"{folder}/late_rows", SNAPSHOT_SCHEMA
        )
        key_columns = ("member_id", "created_on")
        cluster_key = parse_epoch_day("created_on")
        self._verdicts = KeyedTable(
            spark, f"{folder}/log", _LOG_DECISIONS, *key_columns, place=cluster_key
        )

    def log(self) -> DataFrame:
        return self._verdicts.read().filter("logged").drop("logged")

    def follow(self, snapshots: DataFrame, pacing: TriggerConfig) -> None:
        stored = lookup_latest_rows(
            snapshots, stream_table_writes(self.state.table), "member_id"
        )
        branches = {"rows": snapshots, "stored": stored}
        pacing.run_with_state(branches, self._absorb, self._folder, feeds_itself=True)

    def _absorb(self, batch_no: int, rows: DataFrame, stored: DataFrame) -> None:
        """Upsert the log, then the state. The state commit marks the batch as processed."""
        metadata = self.state.table.notes
        if metadata.get("batch_no", -1) >= batch_no or rows.isEmpty():
            return
        open_day = metadata.get("open_day")
        if open_day is not None:
            self.late_rows.append(rows.filter(F.col("created_on") < open_day), batch_no)
            rows = rows.filter(F.col("created_on") >= open_day)
        first_day, last_day = rows.agg(F.min("created_on"), F.max("created_on")).first()
        if first_day is None:
            return

        history = with_previous_values(
            rows.unionByName(_get_latest_and_previous_entries(stored))
        )
        with RollingCheckpoint() as checkpoint:
            updates = checkpoint.advance(
                history.filter(F.col("created_on") >= first_day)
            )
            self._verdicts.upsert(
                updates.filter(F.col("logged") | (F.col("created_on") == open_day))
            )
            self.state.upsert(
                updates.filter("is_newest"), batch_no=batch_no, open_day=last_day
            )


def _get_latest_and_previous_entries(state: DataFrame) -> DataFrame:
    """Return each member's latest and previous entries as separate rows."""
    latest = F.struct(*PREVIOUS_COLUMNS)
    previous = F.struct(
        *(F.col(prev_name).alias(name) for name, prev_name in PREVIOUS_COLUMNS.items())
    )
    entries = state.select("member_id", F.inline(F.array(latest, previous)))
    return entries.dropna(subset="created_on")


def segment_change_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Keep the change log and the current state up to date as daily snapshots arrive."""
    tracker = ChangeTracker(
        spark, f"{resolve_output_folder(spark, output)}/segment_change_stream"
    )
    tracker.follow(pacing.watch_table(spark, data_dir, "segment_snapshots"), pacing)
    return tracker.log()


class ExportIngestor:
    """Ingests CSV exports, storing each member's latest record and any rejected files and records.

    The result is independent of arrival order and duplicates, so replaying a batch is safe. Small
    files are validated in the stream. Large files are streamed by path only: one batch validates
    them in byte ranges and stages their records, and the next ingests those like any others.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.state = KeyedTable(spark, f"{folder}/state", FILED_STATE, "member_id")
        self.rejected_files = TieredAppendTable(spark, f"{folder}/rejected_files")
        self.rejected_records = TieredAppendTable(spark, f"{folder}/rejected_records")
        self._staged = Table(spark, f"{folder}/staged_records", FILED_STATE)

    def follow(
        self,
        small_files: DataFrame,
        large_files: DataFrame | None,
        pacing: TriggerConfig,
    ) -> None:
        """Ingest a stream of ``file_name, content`` and, optionally, one of ``file_name, path``."""
        branches = {"checked": validate_files(small_files)}
        valid_records = _filter_valid_records(
            parse_accepted_records(branches["checked"])
        )
        if large_files is not None:
            branches["large"] = large_files
            valid_records = valid_records.unionByName(stream_table_writes(self._staged))
        branches["newest"] = _get_latest_records(valid_records)
        pacing.run_with_state(
            branches, self._absorb, self._folder, feeds_itself=large_files is not None
        )

    def _absorb(
        self,
        batch_no: int,
        checked: DataFrame,
        newest: DataFrame,
        large: DataFrame | None = None,
    ) -> None:
        records = parse_accepted_records(checked)
        if large is not None and not large.isEmpty():
            validation_results, large_file_records = validate_large_exports(large)
            self._staged.replace(_filter_valid_records(large_file_records))
            checked, records = checked.unionByName(
                validation_results
            ), records.unionByName(large_file_records)
        invalid_records = _add_rejection_reason(records).dropna(subset="reason")
        run_in_parallel(
            checked.sparkSession,
            lambda: self.rejected_files.append(rejected_files(checked), batch_no),
            lambda: self.rejected_records.append(invalid_records, batch_no),
            lambda: self.state.upsert(newest),
        )


def snapshot_file_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
    large_file_bytes: int = MAX_BYTES_PER_TASK,
) -> DataFrame:
    """Validate exported snapshot CSV files as they arrive, and keep each member's latest record.

    Reads from the ``files`` folder if given, otherwise from the ``snapshot_files`` table. Files in
    the folder larger than ``large_file_bytes`` are validated across multiple tasks with the same
    result, and their content is not copied if they are rejected.
    """
    ingestor = ExportIngestor(
        spark, f"{resolve_output_folder(spark, output)}/snapshot_file_stream"
    )
    if files is None:
        ingestor.follow(
            pacing.watch_table(spark, data_dir, "snapshot_files"), None, pacing
        )
    else:
        file_stream = pacing.watch_files(spark, files, "*.csv", "path", "length")
        is_large = F.col("length") > large_file_bytes
        small_files = file_stream.filter(~is_large).select("file_name", "content")
        ingestor.follow(
            small_files,
            file_stream.filter(is_large).select("file_name", "path"),
            pacing,
        )
    return ingestor.state.read()


def _add_rejection_reason(records: DataFrame) -> DataFrame:
    checks = {
        "no_member": F.col("member_id").isNotNull(),
        "invalid_date": parse_iso_date("created_on").isNotNull(),
    }
    return records.withColumn("reason", first_failed_check(checks))


def _filter_valid_records(records: DataFrame) -> DataFrame:
    return _add_rejection_reason(records).filter(F.isnull("reason")).drop("reason")


def _get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each member.

    Ties are broken by score, category and file name, ascending with nulls last.
    """
    sort_keys = [(-parse_epoch_day("created_on")).alias("age"), F.col("created_on")]
    for name in ("rfm_score", "category", "file_name"):
        sort_keys += [F.isnull(name).alias(f"lacks_{name}"), F.col(name)]
    latest = records.groupBy("member_id").agg(F.min(F.struct(*sort_keys)).alias("best"))
    return latest.select("member_id", "best.*").select(*FILED_STATE.names)


JOBS = (segment_change_stream, snapshot_file_stream)
