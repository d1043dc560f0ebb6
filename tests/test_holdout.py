from pyspark.sql import functions as F

from clientele.learning import holdout
from clientele.learning.holdout import Holdout


def test_partition_size_stays_bounded_as_row_count_grows(spark, monkeypatch):
    monkeypatch.setattr(holdout, "MOST_ROWS_PER_TASK", 1000, raising=False)
    cores = spark.sparkContext.defaultParallelism
    for row_count in (2000 * cores, 5000 * cores):
        ids_df = spark.range(row_count, numPartitions=cores)
        holdout_df = Holdout(
            ids_df.selectExpr("id AS customer_id", "id % 2 AS churn", "id % 7 AS age")
        ).rows
        partition_sizes = dict(
            holdout_df.groupBy(F.spark_partition_id()).count().collect()
        )
        assert (
            sum(partition_sizes.values()) == row_count
            and max(partition_sizes.values()) <= 1200
        )
        assert len(partition_sizes) % cores == 0
