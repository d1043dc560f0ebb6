from pyspark.sql import functions as F

from clientele.learning.classifiers import build_boosted_classifier
from clientele.learning.holdout import Holdout
from clientele.learning.model import ChurnModel
from clientele.learning.selection import permutation_importance
from clientele.runtime import create_literal_df


def test_rescoring_only_changed_rows_matches_full_scoring_accuracy(spark, monkeypatch):
    customers_df = spark.range(600, numPartitions=2).selectExpr(
        "id AS customer_id",
        "int(id % 3 = 0 OR id % 11 < 3) AS churn",
        "string(nullif(id % 3, 0)) AS town",
        "nullif(id % 11, 5) AS age",
        "1 AS plan",
    )
    model = Holdout(customers_df).fit(build_boosted_classifier(2, trees=2))
    features = ("town", "age", "plan")
    rows = customers_df.orderBy(F.xxhash64("customer_id")).collect()
    pairs = [(row, rows[i - 1]) for i, row in enumerate(rows)]

    def compute_permuted_accuracy(feature: str) -> float:
        permuted_rows = [
            (row.asDict() | {feature: prev_row[feature]}).values()
            for row, prev_row in pairs
        ]
        scored_df = model.score(
            create_literal_df(spark, permuted_rows, customers_df.schema), key="churn"
        )
        return scored_df.filter("churn = prediction").count() / len(rows)

    expected = {feature: compute_permuted_accuracy(feature) for feature in features}
    scored_counts = []
    original_predict = ChurnModel.predict
    monkeypatch.setattr(
        ChurnModel,
        "predict",
        lambda self, df: scored_counts.append(df.count()) or original_predict(self, df),
    )
    importances = permutation_importance(
        model, customers_df, "customer_id", "churn"
    ).collect()
    assert {row.column_name: row.shuffled_accuracy for row in importances} == expected
    assert (
        {row.accuracy for row in importances}
        == {expected["plan"]}
        != {expected["town"]}
    )
    changed_count = sum(
        row[feature] != prev_row[feature]
        for row, prev_row in pairs
        for feature in features
    )
    assert sum(scored_counts) == len(rows) + changed_count
