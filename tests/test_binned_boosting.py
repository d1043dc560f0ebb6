from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from clientele.learning import bins, histograms
from clientele.learning.classifiers import build_boosted_classifier
from clientele.learning.holdout import Holdout
from clientele.learning.model import ChurnModel


def customers(spark, num_rows: int, towns: int = 20):
    """Generate synthetic customers whose churn label is a noisy function of their features."""
    features_df = spark.range(num_rows, numPartitions=4).selectExpr(
        "id AS customer_id",
        f"nullif(pmod(xxhash64(id, 1), {towns}), 3) AS town",
        "string(pmod(xxhash64(id, 2), 3)) AS plan",
        "nullif(pmod(xxhash64(id, 3), 9), 2) AS age",
        "pow(pmod(xxhash64(id, 4), 700), 2) AS balance",
    )
    risk_sql = "3 * int(town % 4 <=> 0) + age * int(plan) / 3 + balance / 1e5"
    churn_label = F.expr(f"int({risk_sql} + pmod(xxhash64(customer_id), 5) > 8)")
    return features_df.withColumns(
        {"churn": churn_label, "town": F.col("town").cast("string")}
    )


def predict_probabilities(model: ChurnModel, df) -> np.ndarray:
    scored_rows = model.predict(df).select("customer_id", "probability").collect()
    return np.array([row.probability for row in sorted(scored_rows)])


@pytest.fixture(scope="module")
def holdout(spark) -> Holdout:
    return Holdout(customers(spark, 6000))


@pytest.fixture
def always_binned(monkeypatch) -> None:
    monkeypatch.setattr(histograms, "LEAST_ROWS", 1)
    monkeypatch.setattr(histograms, "LEAST_ROWS_PER_TASK", 1)


@pytest.mark.parametrize(
    "towns", [2, 300], ids=["dense vectors", "more levels than a byte holds"]
)
def test_binned_boosting_matches_mllib_gbt(spark, always_binned, output, towns):
    holdout = Holdout(customers(spark, 6000, towns))
    estimator = GBTClassifier(
        maxDepth=4, stepSize=0.3, maxIter=5, minInstancesPerNode=10, seed=42
    )
    expected = holdout.fit(estimator)
    train_df = holdout.rows.filter("split = 'train'")
    holdout.fit(build_boosted_classifier(max_depth=4, trees=5)).save(spark, output)
    actual = ChurnModel.load(spark, output)
    np.testing.assert_allclose(
        predict_probabilities(actual, train_df),
        predict_probabilities(expected, train_df),
        atol=1e-9,
    )
    assert actual.settings == expected.settings
    assert actual.classifier.treeWeights == expected.classifier.treeWeights


def test_large_input_is_binned_and_each_tree_uses_all_training_rows(spark, monkeypatch):
    monkeypatch.setattr(
        GBTClassifier, "_fit", lambda *_: pytest.fail("fitted row by row")
    )
    holdout = Holdout(customers(spark, 150_000))
    trees = holdout.fit(build_boosted_classifier(trees=3)).classifier._java_obj.trees()
    row_counts = [tree.rootNode().impurityStats().count() for tree in trees]
    assert row_counts == [holdout.size("train")] * 3


def test_multi_pass_shuffle_aggregation_produces_same_trees(
    holdout, always_binned, monkeypatch
):
    expected = predict_probabilities(
        holdout.fit(build_boosted_classifier(max_depth=4, trees=2)), holdout.rows
    )
    monkeypatch.setattr(histograms, "MOST_CELLS_PER_PASS", 150)
    monkeypatch.setattr(histograms, "MOST_CELLS_FETCHED", 0)
    actual = predict_probabilities(
        holdout.fit(build_boosted_classifier(max_depth=4, trees=2)), holdout.rows
    )
    np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_fit_recovers_from_cache_eviction_and_cleans_up(
    spark, holdout, always_binned, monkeypatch
):
    monkeypatch.setattr("clientele.runtime.TURNS_PER_CHECKPOINT", 3)
    estimator = build_boosted_classifier(max_depth=1, trees=7)
    original_add = histograms.BinnedTreeTrainer.add
    expected = predict_probabilities(holdout.fit(estimator), holdout.rows)

    def unpersist_and_add(trainer, tree, rate):
        trainer._blocks._jrdd.unpersist(True)
        original_add(trainer, tree, rate)

    monkeypatch.setattr(histograms.BinnedTreeTrainer, "add", unpersist_and_add)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    initial_checkpoints = set(checkpoint_dir.iterdir())
    initial_rdd_ids = set(spark._jsc.getPersistentRDDs())
    np.testing.assert_array_equal(
        predict_probabilities(holdout.fit(estimator), holdout.rows), expected
    )
    assert (
        set(checkpoint_dir.iterdir()) <= initial_checkpoints
        and set(spark._jsc.getPersistentRDDs()) <= initial_rdd_ids
    )


def test_thresholds_produce_equal_frequency_bins_for_large_input(spark):
    ids_df = spark.range(200_000, numPartitions=3)
    df = Holdout(
        ids_df.selectExpr("id AS customer_id", "id % 2 AS churn", "id * id AS spent")
    ).rows
    df = df.withColumns({"fits": F.lit(True), "margin": F.lit(0.0)})
    bin_indices = np.concatenate(
        [block[1] for block in bins.Bins(df, 32).pack(df).collect()]
    )
    np.testing.assert_allclose(
        np.bincount(bin_indices[:, 0]), [200_000 / 32] * 32, rtol=0.02
    )


def test_task_count_scales_to_limit_rows_per_task(spark):
    for num_partitions in (24, 132, 1320):
        blocks = spark.sparkContext.parallelize(range(num_partitions), num_partitions)
        num_tasks = histograms._coalesce_partitions(
            blocks, num_partitions * 200_000, cores=12
        ).getNumPartitions()
        assert (
            num_tasks >= 12
            and num_partitions * 200_000 / num_tasks <= histograms.MOST_ROWS_PER_TASK
        )


def test_binned_row_uses_one_byte_per_source_column(holdout):
    df = holdout.rows.withColumns({"fits": F.lit(True), "margin": F.lit(0.0)})
    blocks = bins.Bins(df, 32).pack(df).collect()
    assert sum(bin_indices.nbytes for _, bin_indices, _, _ in blocks) == 4 * df.count()
