"""Tests for churn models, which are evaluated by their errors on held-out rows.

Fits with thousands of tree levels take minutes each and run with ``-m full_size``. The same jobs
are also tested with small parameter grids and few trees.
"""

from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from clientele.learning.classifiers import build_boosted_classifier
from clientele.learning.holdout import Holdout
from clientele.learning.model import ChurnModel
from clientele.learning.splits import is_validation_key, is_held_out
from clientele.plans import churn_data_sql, churn_scoring
from clientele.plans.churn_data import read_customers
from clientele.plans.common_sql import segmented_members_sql
from clientele.schemas import SchemaError
from clientele.sources.tables import Table
from clientele.streaming.churn import churn_scoring_stream
from clientele.streaming.pacing import TriggerConfig
from tests.support import (
    add_file,
    sort_rows,
    collect_sorted_rows,
    run_duckdb,
    get_sample_data_dir,
)

FULL_SIZE = pytest.mark.full_size


@pytest.fixture(scope="module")
def tables() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def matrix(tables) -> list[tuple]:
    """Return ``customer_id, split, label, features`` for each customer, computed by DuckDB."""
    return run_duckdb(churn_data_sql.FEATURE_MATRIX, tables)[1]


@pytest.fixture(scope="module")
def usable(matrix) -> list[tuple]:
    return [row for row in matrix if row[2] is not None and row[3] is not None]


@pytest.fixture(scope="module")
def majority_errors(usable) -> int:
    """Return the test error count of a baseline that always predicts no churn."""
    return sum(label for _, split, label, _ in usable if split == "test")


@pytest.fixture(scope="module")
def saved_model(spark, tables, tmp_path_factory) -> str:
    return churn_scoring.train_default_model(
        spark, tables, str(tmp_path_factory.mktemp("model"))
    )


def errors(rows, split: str) -> int:
    return sum(row.label != row.prediction for row in rows if row.split == split)


def assert_counts_consistent(row) -> None:
    assert (
        row.tn + row.fp + row.fn + row.tp == row.n_rows
        and row.fn + row.tp == row.n_churned
    )
    assert row.accuracy == (row.tn + row.tp) / row.n_rows


def test_held_out_rows_do_not_leak_into_training(spark, awkward_dir):
    customers_df = read_customers(spark, awkward_dir)
    held_out = is_held_out("customer_id")
    perturbed_df = customers_df.withColumns(
        {
            c: F.when(held_out, 1 - F.col(c)).otherwise(F.col(c))
            for c in ("churn", "tenure")
        }
    )
    baseline_model, perturbed_model = (
        Holdout(df).fit(build_boosted_classifier(trees=5))
        for df in (customers_df, perturbed_df)
    )
    assert collect_sorted_rows(
        baseline_model.score(customers_df)
    ) == collect_sorted_rows(perturbed_model.score(customers_df))


def test_training_requires_both_labels_and_test_rows(spark, awkward_dir):
    customers_df = read_customers(spark, awkward_dir)
    with pytest.raises(ValueError, match="both labels"):
        Holdout(customers_df.filter("churn = 0"))
    with pytest.raises(ValueError, match="no test rows"):
        Holdout(customers_df.filter(~is_held_out("customer_id")))


def test_early_stopping_requires_validation_rows(spark, awkward_dir):
    holdout = Holdout(
        read_customers(spark, awkward_dir).filter(~is_validation_key("customer_id"))
    )
    with pytest.raises(ValueError, match="no training row is held back"):
        holdout.divide_training(is_validation_key("customer_id"))
    with pytest.raises(ValueError, match="both labels"):
        holdout.divide_training(F.col("label") == 1)


def test_batch_scoring_rejects_unseen_levels_and_overwrites_on_rerun(
    spark, tables, output, matrix, saved_model
):
    for _ in range(2):
        rows = churn_scoring.churn_batch_scoring(
            spark, tables, saved_model, output
        ).collect()
    expected = [
        (key, features is None) for key, _, label, features in matrix if label is None
    ]
    assert sort_rows(row[:2] for row in rows) == sort_rows(expected)
    assert all(
        (row.probability is None) == (row.prediction is None) == row.refused
        for row in rows
    )
    quarantined_rows = Table(spark, f"{output}/refused_customers").read().collect()
    assert (
        {row[0] for row in quarantined_rows}
        == {row[0] for row in rows if row.refused}
        != set()
    )
    with pytest.raises(SchemaError, match="tenure is missing"):
        incomplete_df = read_customers(spark, tables).drop("tenure")
        churn_scoring.score_customers(incomplete_df, saved_model, output)


def test_streaming_scores_match_batch_scores(
    spark, tables, data_dir, output, saved_model
):
    customers = pq.read_table(f"{tables}/churn_customers.parquet")
    for batches in ([customers[:1000], customers[1000:1001]], [customers[1001:]], []):
        for batch in batches:
            add_file(data_dir, "churn_customers", batch)
        streamed_df = churn_scoring_stream(
            spark, data_dir, saved_model, output, TriggerConfig(1)
        )
    batch_df = ChurnModel.load(spark, saved_model).score(read_customers(spark, tables))
    assert collect_sorted_rows(streamed_df) == collect_sorted_rows(
        batch_df.drop("unseen")
    )


def test_retention_priorities(spark, tables, output, saved_model):
    ranked_df = churn_scoring.retention_priority_list(
        spark, tables, model=saved_model, output=output
    )
    scores_df = Table(spark, f"{output}/predictions").read().filter("NOT refused")
    probabilities = dict(scores_df.select("customer_id", "probability").collect())
    sql = f"SELECT member_id, customer_id, category, revenue FROM {segmented_members_sql()} WHERE is_purchaser"
    at_risk_rows = [
        (*row, probabilities[row[1]], probabilities[row[1]] * float(row[3]))
        for row in run_duckdb(sql, tables)[1]
        if row[1] in probabilities
    ]
    expected, category_counts = [], Counter()
    for row in sorted(at_risk_rows, key=lambda row: (-row[5], row[0])):
        category_counts[row[2]] += 1
        expected.append((*row, category_counts[row[2]]))
    assert collect_sorted_rows(ranked_df) == sort_rows(expected)
    assert set(Table(spark, f"{output}/retention_priorities").parts) == set(
        category_counts
    )
