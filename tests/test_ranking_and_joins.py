from collections import Counter

import pytest
from pyspark.sql import functions as F

from clientele.operators.joins import lookup_join, prefilter_by_join_keys
from clientele.operators.ranking import with_row_numbers, preview, rank_within_group
from tests.support import get_physical_plan, collect_sorted_rows, session_settings

NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_rows_are_numbered_across_partitions_in_code_point_order(spark):
    ids_df = spark.range(1000).select(F.col("id").cast("string"))
    with session_settings(spark, NO_COALESCE_CONF):
        numbered_df = with_row_numbers(ids_df, ["id"])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert sorted(numbered_df.collect()) == list(
        zip(sorted(map(str, range(1000))), range(1000))
    )


def test_row_numbering_handles_empty_input(spark):
    assert with_row_numbers(spark.range(0), ["id"]).collect() == []


@pytest.mark.parametrize("broadcast_groups", [3, 2], ids=["few groups", "many groups"])
def test_ranks_restart_in_groups_that_span_partitions(
    spark, monkeypatch, broadcast_groups
):
    monkeypatch.setattr(
        "clientele.operators.ranking.BROADCAST_GROUPS", broadcast_groups
    )
    df = spark.range(300).withColumn("group", F.least(F.col("id") % 10, F.lit(2)))
    with session_settings(spark, NO_COALESCE_CONF):
        ranked_rows = rank_within_group(df, "group", [F.desc("id")], "rank").collect()
    for group in range(3):
        group_rows = sorted(
            (row for row in ranked_rows if row.group == group), reverse=True
        )
        assert [row.rank for row in group_rows] == list(range(1, len(group_rows) + 1))


def test_preview_returns_first_rows_by_key(spark):
    assert [row.id for row in preview(spark.range(99, 0, -1), ["id"]).collect()] == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_lookup_join_salts_hot_keys_and_matches_left_join(spark):
    join_key = F.when(F.col("id") % 4 < 2, 7).when(
        F.col("id") % 4 == 2, F.col("id") % 500
    )
    facts_df = spark.range(0, 6400, numPartitions=64).select(join_key.alias("key"))
    lookup_df = spark.range(400).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    with session_settings(spark, NO_COALESCE_CONF):
        joined_df = lookup_join(facts_df, lookup_df, "key", rows_per_slice=100)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            facts_df.join(lookup_df, "key", "left")
        )
        joined_rows = joined_df.select(
            "key", "value", F.spark_partition_id().alias("task")
        ).collect()
    for hot_key in (7, None):
        rows_per_partition = Counter(
            row.task for row in joined_rows if row.key == hot_key
        )
        assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_only_skewed_buckets_are_salted_when_all_are_large(spark):
    join_key = (
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 2000).alias("key")
    )
    facts_df = spark.range(60_000).select(join_key)
    lookup_df = spark.range(1500).selectExpr("id AS key", "id")
    joined_df = lookup_join(facts_df, lookup_df, "key", rows_per_slice=5)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", "left")
    )
    assert "_slice" in get_physical_plan(joined_df)
    unskewed_df = lookup_join(
        facts_df.filter("key != 7"), lookup_df, "key", rows_per_slice=5
    )
    assert "_slice" not in get_physical_plan(unskewed_df)


def test_prefilter_keeps_all_matches_and_is_skipped_for_large_batches(spark):
    stored_df = spark.range(100).select(F.nullif(F.col("id"), F.lit(0)).alias("key"))
    incoming_df = spark.range(3).select(
        F.nullif(F.col("id") * 60, F.lit(0)).alias("key")
    )
    assert collect_sorted_rows(
        prefilter_by_join_keys(stored_df, incoming_df, ["key"])
    ) == [(60,), (None,)]
    assert prefilter_by_join_keys(stored_df, incoming_df, ["key"], most=2) is stored_df
