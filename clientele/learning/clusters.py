"""K-means clustering of rows by their metrics."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clientele.learning.features import fit_numeric_scaling
from clientele.learning.splits import SEED
from clientele.runtime import materialize

# Stop once reassigning points to their nearest centroids lowers the cost by at most this fraction.
CONVERGENCE_TOLERANCE = 0.0005

Point = Sequence[float]


def cluster_rows(
    df: DataFrame, metrics: Sequence[str], k: int, seed: int = SEED
) -> DataFrame:
    """Add each row's ``cluster`` and its ``squared_distance`` from the mean of that cluster.

    Metrics are clipped below at 0, transformed with ``ln(1 + value)`` and standardised. There are
    ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``. Clusters are
    numbered from 1 in descending order of the last metric. ``df`` should be materialized.
    """
    if k < 2:
        raise ValueError("clustering needs at least two clusters")
    points = materialize(df.withColumn("_point", _log_standardise(df, metrics)))
    # MLlib needs two distinct points. With fewer, every standardised point is at the origin.
    if points.filter(F.exists("_point", lambda value: value != 0)).isEmpty():
        return df.withColumns({"cluster": F.lit(1), "squared_distance": F.lit(0.0)})
    vectors = points.select(array_to_vector(F.col("_point")).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-3).fit(vectors)
    centroids, means = _refine_centroids(
        points, [centroid.tolist() for centroid in model.clusterCenters()], k
    )

    sorted_indices = sorted(means, key=lambda idx: -means[idx][-1])
    nearest_idx = F.col("_nearest.place")
    id_cases = (
        F.when(nearest_idx == old, new)
        for new, old in enumerate(sorted_indices, start=1)
    )
    distance_cases = (
        F.when(nearest_idx == old, _squared_distance(mean))
        for old, mean in means.items()
    )
    output_cols = {
        "cluster": F.coalesce(*id_cases),
        "squared_distance": F.coalesce(*distance_cases),
    }
    assigned_df = points.withColumn("_nearest", _nearest_centroid(centroids))
    return assigned_df.withColumns(output_cols).drop("_point", "_nearest")


def _log_standardise(df: DataFrame, metrics: Sequence[str]) -> Column:
    log_cols = {
        name: F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in metrics
    }
    scales = fit_numeric_scaling(df.withColumns(log_cols), metrics).collect()
    return F.array(*((log_cols[s.column_name] - s.mean) / s.divisor for s in scales))


def _refine_centroids(
    points: DataFrame, centroids: list[Point], wanted: int
) -> tuple[list[Point], dict[int, Point]]:
    """Return the converged centroids and the cluster means keyed by centroid index.

    MLlib stops when centroids barely move, and may leave a cluster empty. This runs further
    iterations of Lloyd's algorithm, reseeding each missing cluster at the worst-fitting point.
    """
    clusters = _compute_cluster_stats(points, centroids)
    while True:
        means = [cluster.mean for cluster in clusters]
        seed_candidates = [
            cluster.farthest for cluster in clusters if cluster.is_divisible
        ]
        needs_reseed = len(clusters) < wanted and seed_candidates
        next_centroids = [*means, max(seed_candidates).point] if needs_reseed else means
        next_clusters = _compute_cluster_stats(points, next_centroids)
        inertia = sum(cluster.scatter for cluster in clusters)
        if not needs_reseed and sum(c.cost for c in next_clusters) >= inertia * (
            1 - CONVERGENCE_TOLERANCE
        ):
            return centroids, {cluster.place: cluster.mean for cluster in clusters}
        centroids, clusters = next_centroids, next_clusters


def _compute_cluster_stats(points: DataFrame, centroids: list[Point]) -> list[Row]:
    """Assign points to their nearest centroids and collect per-cluster statistics.

    ``cost`` sums the squared distances to the given centroid, and ``scatter`` to the cluster mean.
    """
    point = F.col("_point")
    distance = F.col("_nearest.distance")
    coords = [point[dim] for dim in range(len(centroids[0]))]
    clusters = points.withColumn("_nearest", _nearest_centroid(centroids)).groupBy(
        "_nearest.place"
    )
    return sorted(
        clusters.agg(
            F.array(*map(F.avg, coords)).alias("mean"),
            F.sum(distance).alias("cost"),
            (F.count("*") * sum(map(F.var_pop, coords))).alias("scatter"),
            F.max(F.struct(distance, point.alias("point"))).alias("farthest"),
            (F.min(point) != F.max(point)).alias("is_divisible"),
        ).collect()
    )


def _nearest_centroid(centroids: list[Point]) -> Column:
    candidates = (
        F.struct(
            _squared_distance(centroid).alias("distance"), F.lit(idx).alias("place")
        )
        for idx, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))


def _squared_distance(centroid: Point) -> Column:
    diffs = [F.col("_point")[dim] - value for dim, value in enumerate(centroid)]
    return sum(diff * diff for diff in diffs)
