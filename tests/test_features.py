import hashlib
import math
import time

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from clientele.learning.classifiers import build_logistic_classifier
from clientele.learning.evaluation import confusion_matrix
from clientele.learning.features import FeatureEncoder, find_unseen_levels
from clientele.learning.holdout import Holdout
from clientele.learning.splits import assign_fold, is_held_out
from clientele.operators import profiling
from clientele.plans import churn_data, order_quality
from clientele.runtime import create_literal_df
from clientele.schemas import (
    DATE,
    DOUBLE,
    INT,
    ORDERS_SCHEMA,
    STRING,
    SchemaError,
    struct,
)
from clientele.sources.tables import Table
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_duckdb,
    get_sample_data_dir,
)

NAN = float("nan")


def test_splits_depend_only_on_key(spark):
    df = spark.range(-50, 200).select(
        "id", is_held_out("id", 0.5, seed=7), assign_fold("id", 5)
    )
    for key, held_out, fold in df.collect():
        assert held_out == (hashlib.md5(f"7:{key}".encode()).hexdigest() < "8")
        assert fold == int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 5


def test_encoder_produces_expected_features(spark):
    schema = struct(id=INT, kind=STRING, n=INT, flat=DOUBLE, never=DOUBLE)
    train_rows = [
        (1, "b", 1, 0.1, None),
        (2, "a", 2, 0.1, NAN),
        (3, None, None, 0.1, math.inf),
    ]
    test_rows = [(4, "a", 3, 1.1, 5.0), (5, "c", None, NAN, None)]
    encoder = FeatureEncoder.fit(
        create_literal_df(spark, train_rows, schema).drop("id")
    )
    assert encoder.feature_names[:4] == [
        ("kind", "a"),
        ("kind", "b"),
        ("kind", None),
        ("n", None),
    ]
    encoded_df = encoder.transform(
        create_literal_df(spark, train_rows + test_rows, schema)
    )
    z_score = math.sqrt(1.5)
    assert_same_rows(
        encoded_df.select("id", "refused", "features").collect(),
        [
            (1, False, [0.0, 1.0, 0.0, -z_score, 0.0, 0.0]),
            (2, False, [1.0, 0.0, 0.0, z_score, 0.0, 0.0]),
            (3, False, [0.0, 0.0, 1.0, 0.0, 0.0, 0.0]),
            (4, False, [1.0, 0.0, 0.0, 3 * z_score, 1.0, 0.0]),
            (5, True, [0.0] * 6),
        ],
    )
    assert collect_sorted_rows(find_unseen_levels(encoded_df, "id")) == [
        (5, "kind", "c")
    ]


@pytest.mark.parametrize(
    "kind, values, expected",
    [(STRING, ["x", "y"], [[1, 0], [0, 1]]), (DOUBLE, [1.0, 3.0], [[-1], [1]])],
    ids=["text", "numbers"],
)
def test_encodes_single_column_with_special_characters_in_name(
    spark, kind, values, expected
):
    df = create_literal_df(spark, zip(values), struct(**{"a.b c": kind}))
    encoded_df = FeatureEncoder.fit(df).transform(df)
    assert [row.features for row in encoded_df.collect()] == expected
    vectors_df = FeatureEncoder.fit(df).vectorize(df)
    assert [row.features.toArray().tolist() for row in vectors_df.collect()] == expected


def test_classifier_trains_on_high_cardinality_sparse_vectors(spark):
    customers_df = spark.range(120_000).selectExpr(
        "id AS customer_id", "int(id % 2) AS churn", "string(id % 12000) AS postcode"
    )
    holdout = Holdout(customers_df)
    vector = holdout.train.first().features
    assert isinstance(vector, SparseVector) and vector.size == 12_000
    scored_df = holdout.fit(build_logistic_classifier()).predict(holdout.test)
    assert scored_df.filter("label != prediction").isEmpty()


def test_per_row_encoding_time_is_independent_of_cardinality(spark):
    def measure_encoding_seconds(num_levels: int) -> float:
        postcodes_df = spark.range(400_000).selectExpr(
            f"concat('é', id % {num_levels}) AS postcode"
        )
        encoded_df = FeatureEncoder.fit(postcodes_df).sparse_entries(postcodes_df)
        start_time = time.perf_counter()
        (total,) = encoded_df.agg(F.sum(F.col("entries")[0]["feature_no"])).first()
        assert total == 400_000 * (num_levels - 1) / 2
        return time.perf_counter() - start_time

    # A linear search over the levels would take twenty billion comparisons.
    assert measure_encoding_seconds(100_000) < 10 + measure_encoding_seconds(10)


def test_rejects_null_category_not_seen_in_training(spark):
    encoder = FeatureEncoder.fit(
        create_literal_df(spark, [("a",)], struct(kind=STRING))
    )
    assert (
        encoder.transform(create_literal_df(spark, [(None,)], struct(kind=STRING)))
        .first()
        .refused
    )


def test_encoder_rejects_invalid_input(spark):
    with pytest.raises(SchemaError, match="neither text nor numbers: day"):
        FeatureEncoder.fit(create_literal_df(spark, [], struct(day=DATE)))
    with pytest.raises(ValueError, match="levels"):
        FeatureEncoder.fit(
            spark.range(11).select(F.hex("id").alias("id")), most_levels=10
        )
    with pytest.raises(SchemaError, match="id is missing"):
        FeatureEncoder.fit(spark.range(3)).transform(spark.range(3).toDF("other"))


def test_saved_encoder_reproduces_stored_features(spark, awkward_dir, output):
    matrix_df = churn_data.churn_feature_matrix(spark, awkward_dir, output=output)
    encoder = FeatureEncoder.load(spark, f"{output}/encoder")
    reencoded_df = encoder.transform(
        churn_data.read_customers(spark, awkward_dir)
    ).filter("NOT refused")
    columns = "customer_id", "features"
    assert collect_sorted_rows(reencoded_df.select(*columns)) == collect_sorted_rows(
        matrix_df.select(*columns).dropna()
    )
    rejected_df = Table(spark, f"{output}/refused_rows").read().select("customer_id")
    assert (
        collect_sorted_rows(rejected_df)
        == collect_sorted_rows(
            matrix_df.filter("features IS NULL").select("customer_id")
        )
        != []
    )


def test_merges_categories_only_in_selected_columns(spark):
    df = create_literal_df(
        spark, [("Phone", "Phone"), ("phone", None)], struct(a=STRING, b=STRING)
    )
    merged_df = profiling.merge_categories(df, {"Phone": "Mobile"}, ["a"])
    assert collect_sorted_rows(merged_df) == [("Mobile", "Phone"), ("phone", None)]


def test_duplicate_detection_normalizes_missing_values_and_signed_zeros(spark):
    rows = [(1, NAN), (2, None), (3, 0.0), (4, -0.0), (5, 1.0)]
    groups_df = profiling.find_duplicate_groups(
        create_literal_df(spark, rows, struct(id=INT, x=DOUBLE)), "id"
    )
    assert collect_sorted_rows(groups_df.drop("x")) == [(1, 2, 2), (3, 4, 2)]
    assert collect_sorted_rows(profiling.summarize_duplicates(groups_df)) == [
        (True, 2, 2)
    ]
    assert collect_sorted_rows(profiling.summarize_duplicates(groups_df.limit(0))) == [
        (False, 0, 0)
    ]


def test_approx_distinct_counts_are_within_five_percent(spark):
    data_dir = get_sample_data_dir("sf0.1")
    profile_df = order_quality.order_profile_approx(spark, data_dir)
    profile = {row[0]: row[1:] for row in profile_df.collect()}
    assert set(profile) == set(ORDERS_SCHEMA.names)
    for column, (n_rows, n_missing, estimate) in profile.items():
        counts_sql = f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM member_orders"
        _, [(total_count, non_null_count, distinct_count)] = run_duckdb(
            counts_sql, data_dir
        )
        assert (n_rows, n_missing) == (total_count, total_count - non_null_count)
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def test_all_null_column_has_no_distinct_values(spark):
    df = create_literal_df(spark, [(None, ""), (None, " ")], struct(a=STRING, b=STRING))
    assert collect_sorted_rows(profiling.sketch_columns(df)) == [
        ("a", 2, 2, 0),
        ("b", 2, 0, 2),
    ]


def test_confusion_matrix_includes_zero_count_cells(spark):
    pairs = zip([0, 0, 0, 1, 1], [0, 0, 1, 1, 1])
    schema = struct(split=STRING, label=INT, prediction=INT)
    matrix_df = confusion_matrix(
        create_literal_df(spark, [("test", *pair) for pair in pairs], schema)
    )
    assert collect_sorted_rows(matrix_df) == [
        ("test", 0, 0, 2, 3, 5, 0.8),
        ("test", 0, 1, 1, 3, 5, 0.8),
        ("test", 1, 0, 0, 2, 5, 0.8),
        ("test", 1, 1, 2, 2, 5, 0.8),
    ]
