"""Helpers for stateful streams backed by Spark's keyed state store.

With RocksDB and changelog checkpointing, a micro-batch looks up only its own keys and uploads only
its changes. All state here is held by built-in aggregations, which partially aggregate hot keys
within each task before the shuffle.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.sources.folders import scratch_folder

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count costs an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = Lock()


@contextmanager
def preferred_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply ``STATE_SETTINGS`` to queries started in this block, keeping any values already set."""
    with _query_start_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def union_branches(branches: Mapping[str, DataFrame]) -> DataFrame:
    """Union several streams into one, so that they share offsets and advance together."""
    tagged_dfs = (
        df.select(F.lit(name).alias("branch"), F.struct("*").alias(name))
        for name, df in branches.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def make_branch_sink(
    process_batch: Callable[..., None], folder: str
) -> Callable[[DataFrame, int], None]:
    """Build a ``foreachBatch`` sink for the output of ``union_branches``.

    ``process_batch`` receives the batch number and each branch as a keyword argument. The state
    must be updated exactly once, so the batch is first materialized under ``folder``.
    """

    def sink(batch_df: DataFrame, batch_no: int) -> None:
        with scratch_folder(batch_df.sparkSession, folder) as staging_path:
            batch_df.write.partitionBy("branch").parquet(staging_path)
            staged_df = batch_df.sparkSession.read.schema(batch_df.schema).parquet(
                staging_path
            )
            branches = {
                name: staged_df.filter(F.col("branch") == name).select(f"{name}.*")
                for name in batch_df.columns[1:]
            }
            process_batch(batch_no, **branches)

    return sink


def lookup_latest_rows(keys_df: DataFrame, writes_df: DataFrame, key: str) -> DataFrame:
    """Return the latest ``writes_df`` row for each key in the current micro-batch of ``keys_df``.

    Both inputs are streams. The ``revision`` column of ``writes_df`` determines the latest row.
    """
    batch_time = F.current_timestamp()
    row = F.struct(*writes_df.drop(key, "revision").columns)
    lookups = keys_df.select(key, batch_time.alias("asked_at"))
    combined = writes_df.select(key, "revision", row.alias("row")).unionByName(
        lookups, True
    )
    state = combined.groupBy(key).agg(
        F.max_by("row", "revision").alias("row"), F.max("asked_at").alias("asked_at")
    )
    return state.filter(
        (F.col("asked_at") >= batch_time) & F.col("row").isNotNull()
    ).select(key, "row.*")
