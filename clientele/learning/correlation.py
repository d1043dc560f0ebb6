"""Pairwise Pearson correlation of features, computed from sparse co-moments.

A row contributes only to pairs of its non-zero entries, one per source column regardless of
cardinality. Tasks pre-aggregate these products before the shuffle, and executors then generate the
pairs. The driver holds only per-feature statistics, never the full matrix.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.functions.values import collection_literal, zero_if_null
from clientele.runtime import materialize

ROUNDING_TOLERANCE = 1e-9
PAIRS_PER_TASK = 2_000_000


def compute_co_moments(df: DataFrame) -> DataFrame:
    """Sum the ``product`` of values for each co-occurring pair ``feature_a <= feature_b``.

    ``df`` must have an ``entries`` array of ``(feature_no, value)`` structs in ascending order.
    When both features are the same, ``total`` is the sum of that feature's values.
    """
    left_df = df.select("entries", F.posexplode("entries").alias("place", "a"))
    remaining_entries = F.slice("entries", F.col("place") + 1, F.size("entries"))
    pairs = left_df.select("a", F.explode(remaining_entries).alias("b"))
    group_keys = F.col("a.feature_no").alias("feature_a"), F.col("b.feature_no").alias(
        "feature_b"
    )
    return pairs.groupBy(*group_keys).agg(
        F.sum(F.col("a.value") * F.col("b.value")).alias("product"),
        F.sum("a.value").alias("total"),
    )


def compute_pairwise_correlations(
    df: DataFrame, num_features: int, non_constant: Sequence[int]
) -> DataFrame:
    """Return ``feature_a, feature_b, correlation`` for every pair ``a < b < num_features``.

    The correlation is null unless both features are in ``non_constant``. Values within rounding
    error of zero become 0. An empty input produces an empty result.
    """
    num_rows = df.count()
    moments = materialize(compute_co_moments(df))
    a = F.col("feature_a")
    b = F.col("feature_b")
    num_features = num_features if num_rows else 0
    diagonal = {row.feature_a: row for row in moments.filter(a == b).collect()}
    means = [None] * num_features
    stddevs = [None] * num_features
    for i in non_constant:
        means[i] = diagonal[i].total / num_rows
        stddevs[i] = max(diagonal[i].product / num_rows - means[i] ** 2, 0) ** 0.5
    mean = collection_literal(means, "array<double>")
    stddev = collection_literal(stddevs, "array<double>")

    # Alternate features from both ends of the range to balance the number of pairs per task.
    num_partitions = 1 + num_features * num_features // (2 * PAIRS_PER_TASK)
    left_feature = F.expr(
        f"int(if(id % 2 = 0, id div 2, {num_features - 2} - id div 2)) AS feature_a"
    )
    left_df = df.sparkSession.range(
        0, max(num_features - 1, 0), 1, num_partitions
    ).select(left_feature)
    pairs = left_df.withColumn(
        "feature_b", F.explode(F.sequence(a + 1, F.lit(num_features - 1)))
    )
    covariance = zero_if_null("product") / max(num_rows, 1) - mean[a] * mean[b]
    raw_correlation = F.try_divide(covariance, stddev[a] * stddev[b])
    correlation = (
        F.when(F.abs(raw_correlation) < ROUNDING_TOLERANCE, 0.0)
        .when(F.abs(raw_correlation) > 1, F.signum(raw_correlation))
        .otherwise(raw_correlation)
    )
    joined = pairs.join(moments, ["feature_a", "feature_b"], "left")
    return joined.select(a, b, correlation.alias("correlation"))


def select_uncorrelated_features(
    pairs: DataFrame, non_constant: Sequence[int], threshold: float
) -> list[int]:
    """Greedily select ``non_constant`` features, dropping any correlated with one already selected.

    Only pairs with an absolute correlation above ``threshold`` are fetched, one partition at a
    time. Sorting by ``feature_b`` ensures that ``feature_a`` has already been kept or dropped.
    """
    selected = set(non_constant)
    correlated = pairs.filter(F.abs("correlation") > threshold).select(
        "feature_a", "feature_b"
    )
    for feature_a, feature_b in correlated.orderBy("feature_b").toLocalIterator():
        if feature_a in selected:
            selected.discard(feature_b)
    return sorted(selected)
