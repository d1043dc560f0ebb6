import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from clientele.learning import histograms
from clientele.learning.classifiers import build_tree_classifier
from clientele.learning.holdout import Holdout
from clientele.learning.model import ChurnModel
from tests.support import collect_sorted_rows
from tests.test_binned_boosting import customers


def test_binned_tree_matches_unpruned_mllib_tree(spark, output, monkeypatch):
    balance_bucket = F.floor(F.sqrt("balance") / 100)
    holdout = Holdout(
        customers(spark, 4000, towns=5).withColumn("balance", balance_bucket)
    )
    expected = holdout.fit(build_tree_classifier())
    train_df = holdout.rows.filter("split = 'train'")

    monkeypatch.setattr(histograms, "LEAST_ROWS", 1)
    monkeypatch.setattr(histograms, "LEAST_ROWS_PER_TASK", 1)
    monkeypatch.setattr(
        DecisionTreeClassifier, "_fit", lambda *_: pytest.fail("not binned")
    )
    holdout.fit(build_tree_classifier()).save(spark, output)
    actual = ChurnModel.load(spark, output)

    actual_df, expected_df = (
        m.predict(train_df).select("customer_id", "prediction")
        for m in (actual, expected)
    )
    assert (
        collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
        and actual.settings == expected.settings
    )
    gains = [
        model.classifier._java_obj.rootNode().gain() for model in (actual, expected)
    ]
    assert gains[0] == pytest.approx(gains[1])
    churn_rates = dict(
        actual.predict(train_df).groupBy("probability").avg("label").collect()
    )
    assert 0.5 in churn_rates and list(churn_rates) == pytest.approx(
        list(churn_rates.values())
    )
