"""Ranking and ordering without moving a whole table or large group into a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions.values import collection_literal
from clientele.operators.joins import lookup_join
from clientele.runtime import materialize

BROADCAST_GROUPS = 10_000
ROWS_PER_RANGE = 250_000


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark keeps only each task's top row per key before the shuffle, so hot keys are cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "row_no",
    row_count: int | None = None,
) -> DataFrame:
    """Add consecutive zero-based row numbers. ``order_by`` must not produce ties.

    Rows are range-partitioned, sorted and numbered within each partition. Per-partition counts then
    give each partition's offset. The checkpoint keeps both passes on the same partitions.

    Spark sizes range partitions by compressed bytes and caps their number at the session's shuffle
    partitions. Pass ``row_count`` so that larger inputs get more partitions instead of larger ones.
    """
    if row_count is None:
        sorted_df = df.orderBy(*order_by)
    else:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, math.ceil(row_count / ROWS_PER_RANGE))
        sorted_df = df.repartitionByRange(
            num_partitions, *order_by
        ).sortWithinPartitions(*order_by)
    helper_cols = {
        "_partition": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(helper_cols))
    partition_stats = sorted(
        indexed_df.groupBy("_partition").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    preceding_rows = 0
    for partition_id, first_serial, partition_size in partition_stats:
        offsets[partition_id] = preceding_rows - first_serial
        preceding_rows += partition_size
    row_number = (
        F.col("_serial")
        + collection_literal(offsets, "array<bigint>")[F.col("_partition")]
    )
    return indexed_df.withColumn(output_col, row_number).drop(*helper_cols)


def rank_within_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1, for groups of any size. ``group_col`` must not be null."""
    numbered_df = with_row_numbers(df, [group_col, *order_by], "_overall")
    offsets_df = materialize(
        numbered_df.groupBy(group_col).agg(F.min("_overall").alias("_start"))
    )
    if offsets_df.count() <= BROADCAST_GROUPS:
        joined_df = numbered_df.join(F.broadcast(offsets_df), group_col)
    else:
        joined_df = lookup_join(numbered_df, offsets_df, group_col)
    return joined_df.select(
        *df.columns, (F.col("_overall") - F.col("_start") + 1).alias(output_col)
    )


def paginate(df: DataFrame, key: str, page_size: int) -> DataFrame:
    """Sort by a unique key and add zero-based ``row_no`` and ``page_no`` columns."""
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    return with_row_numbers(df, [key]).withColumn(
        "page_no", F.expr(f"row_no div {page_size:d}")
    )


def preview(df: DataFrame, keys: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows in key order."""
    return df.orderBy(*keys).limit(num_rows)
