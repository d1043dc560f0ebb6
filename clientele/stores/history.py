"""Storage for each member's current segment and the segment change log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators.history import get_latest_per_member, upsert_snapshot
from clientele.schemas import BOOLEAN, SNAPSHOT_SCHEMA, STRING, struct
from clientele.sources.tables import DailyPartitionedTable

STATE = struct(SNAPSHOT_SCHEMA, previous_category=STRING, logged=BOOLEAN)


class StaleSnapshot(ValueError):
    """The snapshot is older than the stored state."""


class UnloggedSnapshot(ValueError):
    """A loaded snapshot has not been logged, and compacting would lose its changes."""


class SegmentHistory:
    """The tables ``state`` and ``log`` under one folder, updated one day at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.state = DailyPartitionedTable(spark, f"{folder}/state", STATE)
        self.log = DailyPartitionedTable(spark, f"{folder}/log")

    def adopt_state(self, rows: DataFrame, before: date | None = None) -> None:
        """Initialize the state from ``rows``, unless it already exists.

        If ``before`` is given, only rows dated before that day are used.
        """
        if before is not None:
            rows = rows.filter(F.col("created_on") < before.isoformat())
        self.state.adopt(rows.to(STATE))

    @property
    def applied_day(self) -> date:
        """The last applied day, or ``date.min`` if none has been applied."""
        return date.fromisoformat(
            self.state.table.notes.get("applied_day", date.min.isoformat())
        )

    @property
    def unlogged_days(self) -> list[date]:
        """The days that were loaded into the state but have not been applied."""
        return [
            day
            for day in map(date.fromisoformat, self.state.days)
            if day > self.applied_day
        ]

    def refuse_if_stale(self, day: date) -> None:
        if self.applied_day > day:
            raise StaleSnapshot(
                f"the state is as of {self.applied_day}, later than {day}"
            )

    def load(self, snapshot: DataFrame, day: date) -> DataFrame:
        """Append a snapshot to the state without compacting it, and return its stored rows."""
        self.state.put_day(snapshot.to(STATE), day.isoformat())
        return self.state.read([day.isoformat()])

    def apply(self, snapshot: DataFrame, day: date) -> None:
        """Log a snapshot's changes, then compact the state to one row per member.

        The log is committed first, because compaction drops the rows needed for change detection.
        If a run fails between the commits, a retry overwrites the log partition with the same rows.
        """
        self.refuse_if_stale(day)
        if self.applied_day == day:
            return
        self._refuse_if_unlogged(before=day)
        state = self.state.read()
        iso_day = day.isoformat()
        if not state.filter(F.col("created_on") > iso_day).isEmpty():
            raise StaleSnapshot(f"the state holds rows dated later than {day}")
        upserted = upsert_snapshot(
            state.filter(F.col("created_on") < iso_day), snapshot
        )
        with self.state.table.replacing(
            upserted, "compacted", applied_day=iso_day
        ) as new_state:
            self.log.put_day(new_state.filter("logged"), iso_day)

    def compact(self) -> None:
        """Compact the state to the latest row per member. Raises if a loaded day is unlogged."""
        self._refuse_if_unlogged(before=date.max)
        self.state.table.replace(get_latest_per_member(self.state.read()), "compacted")

    def _refuse_if_unlogged(self, before: date) -> None:
        if days := [day.isoformat() for day in self.unlogged_days if day < before]:
            raise UnloggedSnapshot(f"log the changes of {', '.join(days)} first")
