"""Segment history that retains its snapshots so a bad daily load can be rolled back."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.config import PROFILE_UPDATE_FORMAT, MessageFormat
from clientele.operators.history import with_previous_values
from clientele.operators.outbox import (
    build_batch_payloads,
    assign_batch_numbers,
    with_messages,
)
from clientele.runtime import run_in_parallel, materialize, small_tasks
from clientele.schemas import SNAPSHOT_SCHEMA, STRING, struct
from clientele.sources.folders import VersionLog
from clientele.sources.formats import CSV
from clientele.sources.publishing import AtomicExport
from clientele.sources.tables import DailyPartitionedTable, Table
from clientele.stores.outbox import MarketingOutbox

# Each limit corresponds to about 500,000 snapshot rows, which need about 100 MB to sort or hash.
FILE_BYTES_PER_TASK = 4 * 2**20
SHUFFLE_BYTES_PER_TASK = 8 * 2**20
DIFFERENCES = struct(
    table_name=STRING,
    member_id=STRING,
    created_on=STRING,
    category=STRING,
    rfm_score=STRING,
    action=STRING,
)


class RevertibleHistory:
    """Manages the ``snapshots``, ``log`` and ``state`` tables and the ``state_csv`` export.

    A rollback first writes its planned changes to ``differences``. Every later step is derived from
    that diff and applied once, so a restart completes with the same diff and messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        style: MessageFormat = PROFILE_UPDATE_FORMAT,
    ):
        self.snapshots = DailyPartitionedTable(spark, f"{folder}/snapshots")
        self.log = DailyPartitionedTable(spark, f"{folder}/log")
        self.state = DailyPartitionedTable(spark, f"{folder}/state")
        self.export = AtomicExport(spark, folder, "state_csv")
        self.outbox = MarketingOutbox(spark, folder)
        self.withdrawn_rows = Table(spark, f"{folder}/withdrawn_rows", SNAPSHOT_SCHEMA)
        self._differences = Table(spark, f"{folder}/differences", DIFFERENCES)
        self._journal = VersionLog(spark, f"{folder}/withdrawals")
        self._style = style
        self._small_tasks = partial(
            small_tasks, spark, FILE_BYTES_PER_TASK, SHUFFLE_BYTES_PER_TASK
        )

    @property
    def exists(self) -> bool:
        return bool(self._journal.newest())

    def create(self, snapshots: DataFrame) -> None:
        """Store ``snapshots`` and replay them to build the log, state and export."""
        with self._small_tasks():
            history = materialize(with_previous_values(snapshots))
            run_in_parallel(
                snapshots.sparkSession,
                lambda: self.snapshots.replace(snapshots),
                lambda: self.log.replace(history.filter("logged")),
                lambda: self.state.replace(history.filter("is_newest")),
                lambda: self.export.replace(
                    history.filter("is_newest").select(*SNAPSHOT_SCHEMA.names), CSV
                ),
            )
        self._journal.add({"finished": []})

    def withdraw(self, day: date) -> DataFrame:
        """Roll back the log and state as if ``day`` had never been loaded, and return the diff.

        Any interrupted rollback is completed first.
        """
        with self._small_tasks():
            for started_day in self._differences.parts:
                self._finish(started_day)
            partition = day.isoformat()
            if partition not in self._differences.parts:
                self.withdrawn_rows.put(self.snapshots.read([partition]), partition)
                self._differences.put(self._compare_without(partition), partition)
                self._finish(partition)
        return self._differences.read([partition])

    def _compare_without(self, day: str) -> DataFrame:
        """Diff the stored log and state against a replay that excludes ``day``."""
        replayed = with_previous_values(
            self.snapshots.read().filter(F.col("created_on") != day)
        )
        target_tables = F.array(
            F.when(F.col("logged"), "log"), F.when(F.col("is_newest"), "state")
        )
        deltas = replayed.select(
            F.explode(F.array_compact(target_tables)), *SNAPSHOT_SCHEMA.names, F.lit(1)
        )
        for name, table in (("log", self.log), ("state", self.state)):
            deltas = deltas.union(
                table.read().select(F.lit(name), *SNAPSHOT_SCHEMA.names, F.lit(-1))
            )
        deltas = deltas.toDF("table_name", *SNAPSHOT_SCHEMA.names, "side")
        net_deltas = deltas.groupBy("table_name", *SNAPSHOT_SCHEMA.names).agg(
            F.sum("side").alias("side")
        )
        action = F.when(F.col("side") > 0, "added").when(F.col("side") < 0, "removed")
        return net_deltas.withColumn("action", action).dropna(subset="action")

    def _finish(self, day: str) -> None:
        completed_days = self._journal.newest()["finished"]
        if day in completed_days:
            return
        diff = self._differences.read([day])
        self.snapshots.put_day(self.snapshots.table.read([]), day)
        for name, target in (("log", self.log), ("state", self.state)):
            if target.table.notes.get("withdrawn") != day:
                table_diff = diff.filter(F.col("table_name") == name)
                removed, added = (
                    table_diff.filter(F.col("action") == a)
                    for a in ("removed", "added")
                )
                target.amend(removed, added, withdrawn=day)
        run_in_parallel(
            diff.sparkSession,
            # The mailing name sorts between this day and the next, where the corrections belong.
            lambda: self.outbox.put(f"{day}-withdrawn", self._corrections(diff)),
            lambda: self.export.replace(self.state.read(), CSV),
        )
        self._journal.add({"finished": [*completed_days, day]})

    def _corrections(self, diff: DataFrame) -> DataFrame:
        """Build correction batches for members still in the state whose category has changed."""
        state_diff = diff.filter(F.col("table_name") == "state")
        before, after = (
            state_diff.filter(F.col("action") == action).selectExpr(
                "member_id", f"category AS {name}"
            )
            for action, name in (("removed", "old_rfm"), ("added", "new_rfm"))
        )
        changed = before.join(after, "member_id").filter(
            "old_rfm IS DISTINCT FROM new_rfm"
        )
        batched = assign_batch_numbers(changed, ["member_id"], self._style.batch_size)
        return build_batch_payloads(with_messages(batched, self._style))
