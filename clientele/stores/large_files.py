"""Atomic loading of snapshot exports that each arrive as one large CSV file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.runtime import create_literal_df
from clientele.schemas import LONG, SNAPSHOT_SCHEMA, STRING, struct
from clientele.sources.large_csv import LargeCsvFile
from clientele.sources.publishing import save_report
from clientele.sources.tables import Table

_RECORD_POSITION = struct(file_name=STRING, record_no=LONG)
RECORDS = struct(_RECORD_POSITION, SNAPSHOT_SCHEMA)
REJECTIONS = struct(_RECORD_POSITION, reason=STRING, first_line=STRING, path=STRING)


class LargeFileLoads:
    """The tables ``large_file_records`` and ``rejected_large_files``, partitioned by file."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.records = Table(spark, f"{folder}/large_file_records", RECORDS)
        self.rejections = Table(spark, f"{folder}/rejected_large_files", REJECTIONS)

    def load(self, path: str, name: str | None = None) -> None:
        """Validate a file and store either all its records or its first error, without moving it.

        Files are identified by ``name`` (the base name by default) and skipped if already
        processed. A single commit marks the file as processed and makes its records visible, so an
        interrupted run cannot cause a duplicate or partial load.
        """
        name = name or path.rpartition("/")[2]
        if name not in self.records.parts + self.rejections.parts:
            file = LargeCsvFile(self._spark, path, SNAPSHOT_SCHEMA.names)
            if error := file.first_fault():
                rejection = create_literal_df(
                    self._spark, [(name, *error, path)], REJECTIONS
                )
                self.rejections.put(rejection, name)
            else:
                self.records.put(
                    file.records().withColumn("file_name", F.lit(name)), name
                )
        status = {"file_name": name, "accepted": name in self.records.parts}
        row_count = self.records.read().count()
        save_report(
            self._spark, self._folder, "large_file_load", rows=row_count, **status
        )

    def outcome(self) -> DataFrame:
        """Return all ``accepted`` records and the position of each rejected file's first error."""
        loaded = self.records.read().withColumn("accepted", F.lit(True))
        rejected = self.rejections.read().select(
            *_RECORD_POSITION.names, F.lit(False).alias("accepted")
        )
        return rejected.unionByName(loaded, allowMissingColumns=True)
