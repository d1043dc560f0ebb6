"""Spark session setup, checkpointing and execution helpers shared by all jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
TURNS_PER_CHECKPOINT = 10

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing call sites costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("clientele")
    builder = builder.config(map={**SESSION_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="clientele-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    return output or f"{get_shared_folder(spark)}/clientele-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class RollingCheckpoint:
    """Checkpoints the state of an iterative job, keeping at most two checkpoints on disk.

    Each ``advance`` call deletes the previous call's checkpoint, and the last one is deleted when
    the ``with`` block exits. No other files are deleted.
    """

    def __init__(self):
        self._latest: DataFrame | None = None

    def __enter__(self) -> "RollingCheckpoint":
        return self

    def __exit__(self, *_) -> None:
        self._replace(None)

    def advance(self, df: DataFrame) -> DataFrame:
        self._replace(materialize(df))
        return self._latest

    def advance_and_total(
        self, df: DataFrame, *aggregates: Column
    ) -> tuple[DataFrame, list]:
        """Call ``advance`` and also return the values of ``aggregates`` from the same pass."""
        # In Spark 4.1 an Observation object would make the session unserializable, along with
        # every MLlib model that has a training summary. A named observation avoids this.
        observed_df = df.observe("totals", *aggregates)
        checkpointed_df = self.advance(observed_df)
        metrics_row = (
            observed_df._jdf.queryExecution().observedMetrics().apply("totals")
        )
        return checkpointed_df, [metrics_row.get(i) for i in range(len(aggregates))]

    def _replace(self, new_df: DataFrame | None) -> None:
        previous_df, self._latest = self._latest, new_df
        if previous_df is not None:
            checkpoint_file = previous_df._jdf.logicalPlan().rdd().getCheckpointFile()
            _delete_checkpoint(previous_df.sparkSession, checkpoint_file.get())


class RollingCache:
    """Caches the state of an iterative job whose iterations are too short to checkpoint each one.

    Every state is cached and every tenth is also checkpointed, so losing an executor only requires
    recomputing its partitions for a few iterations. Only these checkpoints are deleted, the last
    one when the ``with`` block exits.
    """

    def __init__(self, spark: SparkSession):
        get_shared_folder(spark)
        self._spark, self._turns = spark, 0
        self._cached: RDD | None = None
        self._written: str | None = None

    def __enter__(self) -> "RollingCache":
        return self

    def __exit__(self, *_) -> None:
        self._keep_cached(None)
        self._keep_written(None)

    @contextmanager
    def advancing(self, state: RDD) -> Iterator[RDD]:
        """Cache ``state``, which the block must fully compute, then unpersist the previous one."""
        should_checkpoint = self._turns % TURNS_PER_CHECKPOINT == 0
        self._turns += 1
        state.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if should_checkpoint:
            state.checkpoint()
        try:
            yield state
        finally:
            self._keep_cached(state)
        if should_checkpoint:
            self._keep_written(state.getCheckpointFile())

    def _keep_cached(self, state: RDD | None) -> None:
        previous_state, self._cached = self._cached, state
        if previous_state is not None:
            previous_state.unpersist()

    def _keep_written(self, checkpoint_dir: str | None) -> None:
        previous_dir, self._written = self._written, checkpoint_dir
        if previous_dir is not None:
            _delete_checkpoint(self._spark, previous_dir)


def _delete_checkpoint(spark: SparkSession, checkpoint_dir: str) -> None:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(checkpoint_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def small_tasks(
    spark: SparkSession, file_bytes: int, shuffle_bytes: int
) -> Iterator[None]:
    """Temporarily cap the target partition size for file scans and shuffles.

    Spark sizes tasks by compressed bytes, a poor estimate of the memory needed to sort or hash the
    rows. Session settings that are already lower are kept, and all are restored on exit.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        "spark.sql.files.maxPartitionBytes": file_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": shuffle_bytes,
    }
    original_conf = {key: spark.conf.get(key, None) for key in limits}
    try:
        for key, max_bytes in limits.items():
            if (
                original_conf[key] is None
                or parse_bytes(original_conf[key]) > max_bytes
            ):
                spark.conf.set(key, max_bytes)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small local relation that has size statistics and needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def ensure_parallelism(
    df: DataFrame, key: str, max_parallelism: int | None = None
) -> DataFrame:
    """Repartition a compute-heavy scan by ``key`` if it has too few partitions.

    The target is one partition per core, capped at ``max_parallelism``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, max_parallelism or num_cores)
    return (
        df
        if df.rdd.getNumPartitions() >= num_partitions
        else df.repartition(num_partitions, key)
    )
