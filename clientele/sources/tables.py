"""Versioned tables with atomic commits.

Every write goes to a new folder and is then committed by a numbered manifest that lists the
table's folders. An interrupted run therefore leaves the previous version readable, and a table
can be overwritten by a query that reads from it. Nothing is ever deleted: ``Table.unused_paths``
lists the folders a retention policy may remove. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clientele.functions.dates import parse_iso_date
from clientele.runtime import create_literal_df
from clientele.schemas import SNAPSHOT_SCHEMA
from clientele.sources.folders import VersionLog
from clientele.sources.formats import PARQUET, FileFormat

_PART = "part"


class Table:
    """A table made of named partitions (``parts``), such as one per day or per delivery.

    Extra keyword arguments to a write are stored as ``notes``: small metadata values, such as the
    last applied day, that are committed atomically with the data. If no ``schema`` is declared,
    the schema of the last write is used. ``sorted_by`` sorts the rows within each file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        file_format: FileFormat = PARQUET,
        sorted_by: Sequence[str] = (),
    ):
        self.spark, self.path = spark, path.rstrip("/")
        self._versions = VersionLog(spark, path)
        self._folder = self._versions.folder
        self._schema = schema
        self._format = file_format
        self._sorted_by = list(sorted_by)

    @property
    def version(self) -> int:
        """The number of committed writes, or 0 if the table does not exist yet."""
        return self._current()["version"]

    @property
    def parts(self) -> list[str]:
        return list(self._current()["parts"])

    @property
    def notes(self) -> dict[str, Any]:
        return dict(self._current()["notes"])

    def paths(self, parts: Iterable[str] | None = None) -> list[str]:
        """Return the data folders of the whole table, or of the given partitions."""
        folders = self._current()["parts"]
        selected = folders if parts is None else dict.fromkeys(parts)
        return [
            f"{self._folder.path}/{folders[part]}"
            for part in selected
            if folders.get(part)
        ]

    def unused_paths(self) -> list[str]:
        """Return the folders of superseded or uncommitted writes."""
        used = {
            path.partition("/")[0] for path in self._current()["parts"].values() if path
        }
        data_folders = [
            name for name in self._folder.names(".") if name.startswith("data-")
        ]
        return [
            f"{self._folder.path}/{name}" for name in data_folders if name not in used
        ]

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, ignoring any that do not exist."""
        if self._schema is None and not self.version:
            raise FileNotFoundError(f"there is no table in {self._folder.path}")
        schema = self._schema or StructType.fromJson(self._current()["schema"])
        if paths := self.paths(parts):
            return self._format.read(self.spark, paths, schema)
        return create_literal_df(self.spark, [], schema)

    def replace(self, df: DataFrame, part: str | Column = "all", **notes) -> "Table":
        """Overwrite the table with ``df``, as one named partition or partitioned by a column."""
        return self.put(df, part, instead_of=set(self.parts), **notes)

    @contextmanager
    def replacing(
        self, df: DataFrame, part: str = "all", **notes
    ) -> Iterator[DataFrame]:
        """Stage ``df`` and yield the staged rows. Commit the overwrite if the block succeeds."""
        base = self._current()
        manifest = self._stage({**base, "parts": {}}, df, part, notes)
        path = f"{self._folder.path}/{manifest['parts'][part]}"
        yield self._format.read(
            self.spark, path, StructType.fromJson(manifest["schema"])
        )
        self._versions.add(manifest, after=base["version"])

    def put(
        self,
        df: DataFrame,
        part: str | Column,
        covers: Iterable[str] = (),
        instead_of: Collection[str] = (),
        **notes,
    ) -> "Table":
        """Add or overwrite partitions, dropping the existing ones listed in ``instead_of``.

        Partitions in ``covers`` that receive no rows are truncated. All others are unchanged.
        """
        base = self._current()
        retained = {
            name: path for name, path in base["parts"].items() if name not in instead_of
        }
        manifest = self._stage(
            {**base, "parts": retained | dict.fromkeys(covers)}, df, part, notes
        )
        self._versions.add(manifest, after=base["version"])
        return self

    def _current(self) -> dict:
        return self._versions.newest() or {"version": 0, "parts": {}, "notes": {}}

    def _stage(
        self, base: dict, df: DataFrame, part: str | Column, notes: dict
    ) -> dict:
        """Write ``df`` to a new folder and return an uncommitted manifest that extends ``base``."""
        folder = f"data-{base['version'] + 1:06d}-{uuid.uuid4().hex[:8]}"
        rows = df.select(*self._schema.names) if self._schema else df
        return {
            "schema": rows.schema.jsonValue(),
            "parts": base["parts"] | self._write(rows, part, folder),
            "notes": base["notes"] | notes,
        }

    def _write(
        self, rows: DataFrame, part: str | Column, folder: str
    ) -> dict[str, str]:
        partition_by = [] if isinstance(part, str) else [_PART]
        if partition_by:
            rows = rows.withColumn(_PART, part)
        if self._sorted_by:
            rows = rows.sortWithinPartitions(*partition_by, *self._sorted_by)
        self._format.write(rows, f"{self._folder.path}/{folder}", partition_by)
        if not partition_by:
            return {part: folder}
        part_folders = [
            name for name in self._folder.names(folder) if name.startswith(f"{_PART}=")
        ]
        return {
            unquote(name.partition("=")[2]): f"{folder}/{name}" for name in part_folders
        }


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored rows."""
    return Table(df.sparkSession, path).replace(df).read()


class DailyPartitionedTable:
    """Snapshot rows partitioned by ``created_on``, so each day can be read or overwritten alone.

    Bulk-loaded rows and rows without a valid date are stored in mixed partitions. A daily partition
    takes precedence over that day's rows in the mixed partitions, so overwriting one day never
    rewrites the others.
    """

    UNDATED = "undated"

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = SNAPSHOT_SCHEMA
    ):
        self.table = Table(spark, path, schema)

    @property
    def days(self) -> list[str]:
        """The days that have their own partition, including empty ones."""
        return sorted(
            part for part in self.table.parts if re.fullmatch(r"\d{4}-\d\d-\d\d", part)
        )

    def adopt(self, rows: DataFrame) -> None:
        """Initialize the table with a copy of ``rows``, unless it already exists."""
        if not self.table.version:
            self.table.replace(rows, "adopted")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, rebalancing so each task does not write every day."""
        self.table.replace(rows.hint("rebalance", "created_on"), self._part())

    def put_day(self, rows: DataFrame, day: str) -> None:
        """Overwrite the partition for ``day`` with ``rows``, which must all have that date."""
        self.table.put(rows, day)

    def put_days(self, rows: DataFrame, covers: Iterable[str]) -> None:
        """Overwrite every day present in ``rows``, and truncate the other days in ``covers``."""
        self.table.put(rows, self._part(), covers)

    def amend(self, removed: DataFrame, added: DataFrame, **notes) -> None:
        """Delete and insert rows, rewriting only the affected partitions.

        The table must not have been initialized with ``adopt``.
        """
        columns = self.table.read([]).columns
        removed, added = removed.select(*columns), added.select(*columns)
        parts = [
            part
            for (part,) in removed.union(added)
            .select(self._part())
            .distinct()
            .collect()
        ]
        rows = self.table.read(parts).exceptAll(removed).union(added)
        self.table.put(
            rows.hint("rebalance", "created_on"), self._part(), covers=parts, **notes
        )

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read all rows, or only those for the given days."""
        daily_parts = self.days
        mixed = self.table.read(sorted(set(self.table.parts) - set(daily_parts)))
        if days is None:
            return mixed.filter(~F.col("created_on").isin(daily_parts)).unionByName(
                self.table.read(daily_parts)
            )
        days = set(days)
        fallback_rows = mixed.filter(
            F.col("created_on").isin(sorted(days - set(daily_parts)))
        )
        return fallback_rows.unionByName(
            self.table.read(day for day in daily_parts if day in days)
        )

    def _part(self) -> Column:
        has_valid_date = parse_iso_date("created_on").isNotNull()
        return F.when(has_valid_date, F.col("created_on")).otherwise(self.UNDATED)


class TieredAppendTable:
    """A table of batches appended in ``turn`` order. Retrying the last batch overwrites it.

    Once a tier has ``fan_in`` partitions, they are compacted into one partition of the next tier,
    so a stream can append for years and leave only a few dozen partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        sorted_by: Sequence[str] = (),
        fan_in: int = 16,
    ):
        self.table = Table(spark, path, schema, sorted_by=sorted_by)
        self._fan_in = fan_in

    @property
    def last_turn(self) -> int:
        """The number of the last batch written, or -1 if there is none."""
        return self.table.notes.get("last_turn", -1)

    def read(self, without_turn: int | None = None) -> DataFrame:
        """Read all rows, optionally excluding those from a failed attempt at the current batch."""
        return self.table.read(
            part for part in self.table.parts if part != f"0:{without_turn}"
        )

    def append(self, rows: DataFrame, turn: int, **notes) -> None:
        if turn < self.last_turn:
            raise ValueError(f"turn {turn} comes after turn {self.last_turn}")
        tier = 0
        while turn > self.last_turn and len(parts := self._tier(tier)) >= self._fan_in:
            tier += 1
            self.table.put(
                self.table.read(parts), f"{tier}:{self.last_turn}", instead_of=parts
            )
        self.table.put(rows, f"0:{turn}", last_turn=turn, **notes)

    def replace(self, rows: DataFrame, turn: int, **notes) -> None:
        """Overwrite the table with ``rows``, replacing all earlier batches."""
        self.table.replace(rows, f"0:{turn}", last_turn=turn, **notes)

    def _tier(self, tier: int) -> list[str]:
        return [part for part in self.table.parts if part.startswith(f"{tier}:")]
