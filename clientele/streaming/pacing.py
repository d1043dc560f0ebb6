"""Streaming file sources, trigger configuration and query execution."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from clientele.schemas import INPUT_SCHEMAS, require_columns
from clientele.sources.folders import escape_glob
from clientele.sources.inputs import (
    get_catalog_table_name,
    select_named_files,
    get_table_path,
)
from clientele.sources.tables import Table
from clientele.streaming.state import (
    make_branch_sink,
    union_branches,
    preferred_state_store,
)

_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class TriggerConfig:
    """Maximum number of files per micro-batch and the polling interval for new files.

    Without ``poll_seconds`` a stream processes the available data and stops; otherwise it polls.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None

    def watch_table(self, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
        """Stream an input table's Parquet files, oldest first, using its declared schema."""
        if full_name := get_catalog_table_name(data_dir, name):
            stream = self._reader(spark).table(full_name)
            require_columns(stream, INPUT_SCHEMAS[name], name)
            return stream.select(*INPUT_SCHEMAS[name].names)
        escaped_path = escape_glob(get_table_path(data_dir, name))
        # Unlike a plain path, a glob pattern can refer to either a single file or a folder.
        pattern = f"{escaped_path[:-1]}[{escaped_path[-1]}]"
        return self._reader(spark).schema(INPUT_SCHEMAS[name]).parquet(pattern)

    def watch_files(
        self, spark: SparkSession, folder: str, pattern: str, *more: str
    ) -> DataFrame:
        """Stream the files arriving under a folder, with the columns of ``select_named_files``."""
        reader = self._reader(spark).options(
            pathGlobFilter=pattern, recursiveFileLookup=True
        )
        return select_named_files(
            reader.load(folder, "binaryFile", _BINARY_FILE), folder, *more
        )

    def run(self, writer: DataStreamWriter, folder: str) -> None:
        """Run a streaming query, storing its checkpoint in ``folder`` alongside its output."""
        _await(self._start(writer, folder), StreamingQuery.awaitTermination)

    def run_batches(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        folder: str,
    ) -> None:
        """Pass each micro-batch and its number to ``process_batch``, which must be idempotent."""
        self.run(stream.writeStream.foreachBatch(process_batch), folder)

    def run_with_state(
        self,
        branches: Mapping[str, DataFrame],
        process_batch: Callable[..., None],
        folder: str,
        feeds_itself: bool = False,
    ) -> None:
        """Run several streams as one query, calling ``process_batch`` for each micro-batch.

        The callback receives the batch number and each branch's rows as a keyword argument. An
        aggregating branch emits the keys updated in that batch. With ``feeds_itself``, each batch
        sees the files that the previous one wrote to a table read with ``stream_table_writes``.
        """
        stream = union_branches(branches)
        writer = stream.writeStream.outputMode("update").foreachBatch(
            make_branch_sink(process_batch, folder)
        )
        # availableNow lists files only once, so a stream that reads its own output runs until idle.
        until_idle = feeds_itself and self.poll_seconds is None
        with preferred_state_store(stream.sparkSession):
            query = (TriggerConfig(poll_seconds=0) if until_idle else self)._start(
                writer, folder
            )
        wait = (
            StreamingQuery.processAllAvailable
            if until_idle
            else StreamingQuery.awaitTermination
        )
        _await(query, wait)

    def _start(self, writer: DataStreamWriter, folder: str) -> StreamingQuery:
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        return writer.option("checkpointLocation", f"{folder}/progress").start()

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        # By default Spark ignores files more than a week older than the latest one it has seen.
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader


AVAILABLE_NOW = TriggerConfig()


def stream_table_writes(table: Table) -> DataFrame:
    """Stream every row ever written to a Parquet table, including rows from uncommitted writes."""
    reader = AVAILABLE_NOW._reader(table.spark).option("recursiveFileLookup", True)
    return reader.schema(table.read([]).schema).parquet(
        f"{escape_glob(table.path)}/data-*"
    )


def _await(query: StreamingQuery, wait: Callable[[StreamingQuery], None]) -> None:
    try:
        wait(query)
    finally:
        query.stop()
