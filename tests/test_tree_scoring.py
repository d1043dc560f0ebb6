import pytest
from pyspark.ml.linalg import DenseVector, SparseVector

from clientele.learning.classifiers import build_boosted_classifier
from clientele.learning.holdout import Holdout
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("towns, kind", [(20, DenseVector), (150, SparseVector)])
def test_tree_scoring_uses_dense_vectors_for_narrow_rows_with_same_probabilities(
    spark, towns, kind
):
    customers_df = spark.range(3000, numPartitions=2).selectExpr(
        "id AS customer_id",
        f"int(id % {towns} < 5 OR id % 7 = 0) AS churn",
        f"string(nullif(id % {towns}, 3)) AS town",
        "nullif(id % 7, 2) AS age",
    )
    model = Holdout(customers_df).fit(build_boosted_classifier(max_depth=3, trees=2))
    assert isinstance(model.encode(customers_df).first().features, kind)

    columns = "customer_id", "probability", "prediction"
    expected = collect_sorted_rows(
        model.predict(model.encoder.vectorize(customers_df)).select(*columns)
    )
    unseen_category_df = spark.sql("SELECT -1, 0, 'elsewhere', 1")
    scored_df = model.score(customers_df.union(unseen_category_df)).select(*columns)
    assert set(collect_sorted_rows(scored_df)) == {*expected, (-1, None, None)}
