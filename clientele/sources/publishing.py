"""Publish plain files at fixed paths for systems that cannot read this library's table format."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clientele.sources.folders import Folder, VersionLog
from clientele.sources.formats import PARQUET, FileFormat

_WRITTEN = "written"
_MOVING = "moving"
_PLACED = "placed"


class AtomicExport:
    """An export to ``folder/name`` that stays consistent if a write is interrupted at any point.

    New files are written to a staging folder, then committed by a log entry in
    ``folder/_exports/name/_versions``. Later entries track their move to the target path. The
    ``stage`` of the latest entry tells readers where to find the complete export:

    - ``written``: in the staging folder (``draft``). The previous export is being moved to
      ``_superseded``.
    - ``moving``: each file is in the staging folder, at the target path, or in both. Object stores
      rename a folder by copying one file at a time.
    - ``placed``: at the target path.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self._spark = spark
        self._home = Folder(spark, folder)
        self._name = name
        self._records = VersionLog(spark, f"{folder}/_exports/{name}")

    def replace(
        self, rows: DataFrame, file_format: FileFormat, partition_by: Sequence[str] = ()
    ) -> None:
        self.finish()
        staging = f"_drafts/{uuid.uuid4().hex[:12]}"
        file_format.write(rows, f"{self._home.path}/{staging}", partition_by)
        self._records.add(
            {"stage": _WRITTEN, "draft": staging, "schema": rows.schema.jsonValue()}
        )
        self.finish()

    def finish(self) -> None:
        """Move a committed export to the target path, resuming any interrupted move."""
        entry = self._records.newest()
        root = self._home
        name = self._name
        if entry.get("stage", _PLACED) == _PLACED:
            return
        if entry["stage"] == _WRITTEN:
            if root.has(name):
                root.rename(name, f"_superseded/{name}-{uuid.uuid4().hex[:12]}")
            self._records.add(entry | {"stage": _MOVING})
        if root.has(name):
            for file in self._left_in(entry["draft"]):
                root.rename(f"{entry['draft']}/{file}", f"{name}/{file}")
        else:
            root.rename(entry["draft"], name)
        self._records.add(entry | {"stage": _PLACED})

    def read(self, file_format: FileFormat) -> DataFrame:
        """Read the latest committed export without moving or writing any files."""
        entry = self._records.newest()
        root = self._home.path
        if not entry:
            raise FileNotFoundError(
                f"nothing has been published to {root}/{self._name}"
            )
        staging = f"{root}/{entry['draft']}"
        target = f"{root}/{self._name}"
        if entry["stage"] == _WRITTEN or not self._home.has(self._name):
            paths_by_base = {staging: [staging]}
        else:
            pending = self._left_in(entry["draft"]) if entry["stage"] == _MOVING else []
            paths_by_base = {
                target: [target],
                staging: [f"{staging}/{file}" for file in pending],
            }
        schema = StructType.fromJson(entry["schema"])
        dfs = (
            file_format.read(self._spark, paths, schema, basePath=base_path)
            for base_path, paths in paths_by_base.items()
            if paths
        )
        return reduce(DataFrame.unionByName, dfs).select(*schema.names)

    def _left_in(self, staging: str) -> list[str]:
        """List staged files not yet at the target path, with markers such as _SUCCESS last."""
        pending = set(self._home.files(staging)) - set(self._home.files(self._name))
        return sorted(pending, key=lambda file: file.startswith("_"))


def publish(
    rows: DataFrame,
    folder: str,
    name: str,
    file_format: FileFormat = PARQUET,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the ``AtomicExport`` at ``folder/name`` with ``rows`` and read it back."""
    export = AtomicExport(rows.sparkSession, folder, name)
    export.replace(rows, file_format, partition_by)
    return export.read(file_format)


def save_report(spark: SparkSession, folder: str, name: str, **metrics) -> None:
    """Append ``metrics`` to the versioned JSON log under ``folder/reports/name``."""
    VersionLog(spark, f"{folder}/reports/{name}").add(metrics)


def last_report(spark: SparkSession, folder: str, name: str) -> dict:
    return VersionLog(spark, f"{folder}/reports/{name}").newest()
