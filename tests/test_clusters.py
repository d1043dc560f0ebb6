from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientele.learning import clusters
from clientele.learning.clusters import cluster_rows
from clientele.plans.common_sql import segmented_members_sql
from clientele.plans.segment_reports import rfm_clusters
from clientele.runtime import create_literal_df
from clientele.schemas import INT, struct
from clientele.sources.tables import Table
from tests.support import assert_matches_sql, assert_same_rows, get_sample_data_dir

PAIRS = struct(flat=INT, value=INT)


def test_rfm_clustering_converges_to_seven_clusters(spark, output):
    data_dir = get_sample_data_dir("sf0.01")
    clustered_df = rfm_clusters(spark, data_dir, output=output)
    columns = ", ".join(clustered_df.columns[:5])
    sql = f"SELECT {columns} FROM {segmented_members_sql()} WHERE is_purchaser"
    assert_matches_sql(clustered_df.drop("cluster", "squared_distance"), sql, data_dir)

    rows = clustered_df.collect()
    log_rfm = np.log1p(np.array([row[1:4] for row in rows], float).clip(0))
    points = (log_rfm - log_rfm.mean(0)) / log_rfm.std(0)
    labels = np.array([row.cluster - 1 for row in rows])
    assert set(labels) == set(range(7))
    centroids = np.array([points[labels == i].mean(0) for i in range(7)])
    assert (np.diff(centroids[:, 2]) <= 0).all()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    actual = np.array([row.squared_distance for row in rows])
    np.testing.assert_allclose(
        actual, squared_distances[np.arange(len(rows)), labels], atol=1e-9
    )
    assert (
        0.999 * actual.mean() <= squared_distances.min(1).mean()
        and actual.mean() <= 0.9
    )

    cluster_sizes = Table(spark, f"{output}/cluster_sizes").read().collect()
    assert {row[:2]: row[2] for row in cluster_sizes} == Counter(
        (r.cluster, r.category) for r in rows
    )


def test_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    df = create_literal_df(spark, [(3, -5), (3, 0), (3, 9), (3, 9), (3, 2)], PAIRS)
    assert_same_rows(
        cluster_rows(df, PAIRS.names, 7).drop("flat").collect(),
        [(9, 1, 0.0), (9, 1, 0.0), (2, 2, 0.0), (0, 3, 0.0), (-5, 3, 0.0)],
    )
    assert cluster_rows(df.limit(1), PAIRS.names, 7).first().cluster == 1
    assert cluster_rows(df.limit(0), PAIRS.names, 7).isEmpty()
    with pytest.raises(ValueError):
        cluster_rows(df, PAIRS.names, 1)


def test_reinitializes_empty_cluster_centroids(spark):
    points_df = spark.range(30).select(
        F.array((F.col("id") % 3 * 10.0)).alias("_point")
    )
    _, means = clusters._refine_centroids(
        points_df, [[0.0], [500.0], [600.0]], wanted=3
    )
    assert sorted(means.values()) == [[0.0], [10.0], [20.0]]
