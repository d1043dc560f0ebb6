from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from clientele.learning.classifiers import build_boosted_classifier
from clientele.learning.holdout import Holdout
from clientele.runtime import create_literal_df
from clientele.schemas import BOOLEAN, DOUBLE, INT, struct


def make_examples(spark, features, labels, num_train_rows=None):
    train_mask = np.arange(len(labels)) < (num_train_rows or len(labels))
    rows = zip(
        np.asarray(features, dtype=float).tolist(),
        map(int, labels),
        map(bool, train_mask),
    )
    df = create_literal_df(
        spark, rows, struct(features=ArrayType(DOUBLE), label=INT, fits=BOOLEAN)
    )
    return df.withColumn("features", array_to_vector("features")).coalesce(3)


@pytest.fixture(scope="module")
def noisy() -> tuple[np.ndarray, np.ndarray]:
    """Return low-cardinality features (so every threshold is tried) and noisy derived labels."""
    rng = np.random.default_rng(1)
    features = rng.integers(-5, 6, (600, 3))
    return (
        features,
        features[:, 0] * features[:, 1] + rng.normal(0, 5, 600) > features[:, 2],
    )


def predict_probabilities(model, df) -> np.ndarray:
    return np.array([row.probability[1] for row in model.transform(df).collect()])


@pytest.fixture(scope="module")
def two_traits(spark) -> Holdout:
    """Return a customer holdout with two binary features, which limits tree depth to two."""
    churn_sql = "int(id div 4 % 10 < 1 + 3 * (id % 2) + 5 * (id div 2 % 2)) AS churn"
    columns = "id AS customer_id", churn_sql, "id % 2 AS a", "id div 2 % 2 AS b"
    return Holdout(spark.range(800, numPartitions=2).selectExpr(*columns))


@pytest.mark.parametrize("labels, majority", [([0, 1], 0), ([1, 1, 0], 1)])
def test_zero_learning_rate_predicts_majority_class(spark, labels, majority):
    df = make_examples(spark, [[label] for label in labels], labels)
    scored_df = build_boosted_classifier(learning_rate=0).fit(df).transform(df)
    assert {row.prediction for row in scored_df.collect()} == {majority}


def test_default_params_learn_rare_categories_in_large_input(spark):
    # Synthetic data: 100,000 customers with low churn, except 48 towns of 25 who all churn.
    is_rare = F.col("id") < 48 * 25
    hash_bucket = F.pmod(F.xxhash64("id"), F.lit(10_000))
    customers_df = spark.range(100_000, numPartitions=4).select(
        F.col("id").alias("customer_id"),
        (is_rare | (hash_bucket < 500)).cast("int").alias("churn"),
        F.when(is_rare, F.col("id") % 48).otherwise(-1).cast("string").alias("town"),
        (hash_bucket % 100).alias("age"),
    )
    holdout = Holdout(customers_df)
    scored_df = holdout.fit(build_boosted_classifier()).predict(holdout.test)
    predicted_churn_rates = dict(
        scored_df.groupBy(F.col("town") != "-1").avg("prediction").collect()
    )
    assert predicted_churn_rates[True] >= 0.99 and predicted_churn_rates[False] <= 0.001
