"""Outlier removal, feature selection and feature importance for the churn model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions.values import collection_literal
from clientele.learning import selection
from clientele.learning.classifiers import build_boosted_classifier
from clientele.learning.correlation import (
    compute_pairwise_correlations,
    select_uncorrelated_features,
)
from clientele.learning.holdout import Holdout, fit_encoder, with_split
from clientele.learning.splits import is_held_out
from clientele.plans.churn_data import KEY, LABEL, read_customers
from clientele.runtime import (
    run_in_parallel,
    create_literal_df,
    materialize,
    resolve_output_folder,
)
from clientele.schemas import CUSTOMERS_SCHEMA, DOUBLE, INT, STRING, struct
from clientele.sources.tables import overwrite_table

CONTINUOUS_COLUMNS = tuple(
    field.name for field in CUSTOMERS_SCHEMA if field.dataType == DOUBLE
)
_LIMITS_SCHEMA = struct(column_name=STRING, low=DOUBLE, high=DOUBLE)
_FEATURES_SCHEMA = struct(feature_no=INT, column_name=STRING, level=STRING)


def churn_outlier_removal(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = CONTINUOUS_COLUMNS,
    factor: float = 3.0,
    output: str | None = None,
) -> DataFrame:
    """Flag customers with outlier values and remove them from the training split only.

    Limits are computed once from the training rows and written to ``outlier_limits``. Removed rows
    are written to ``outliers``, and all other rows to ``screened_customers``.
    """
    customers = read_customers(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    columns = sorted(set(columns), key=customers.columns.index)
    split_df = with_split(customers, LABEL, is_held_out(KEY))
    is_train = F.col("split") == "train"
    limits = selection.compute_outlier_limits(
        split_df.filter(is_train), columns, factor
    )
    split_df = split_df.withColumn(
        "outlier_columns", selection.find_outlier_columns(limits)
    )
    split_df = split_df.withColumn(
        "removed", is_train & (F.size("outlier_columns") > 0)
    )

    limit_rows = [(name, *limits.get(name, (None, None))) for name in columns]
    outliers = split_df.filter("removed").select(*customers.columns, "outlier_columns")
    screened_customers = split_df.filter("NOT removed").select(*customers.columns)
    run_in_parallel(
        spark,
        lambda: overwrite_table(
            create_literal_df(spark, limit_rows, _LIMITS_SCHEMA).coalesce(1),
            f"{output_dir}/outlier_limits",
        ),
        lambda: overwrite_table(outliers, f"{output_dir}/outliers"),
        lambda: overwrite_table(screened_customers, f"{output_dir}/screened_customers"),
    )
    return split_df.select(KEY, "split", "outlier_columns", "removed")


def churn_correlated_features(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.7,
    output: str | None = None,
) -> DataFrame:
    """Compute pairwise correlations on the training split and drop constant or redundant features.

    The selected features are listed in ``kept_features``. Feature vectors restricted to that
    selection are written to ``reduced_features``.
    """
    customers = read_customers(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    held_out = is_held_out(KEY)
    encoder = fit_encoder(customers, KEY, LABEL, held_out)
    split_df = with_split(customers, LABEL, held_out)
    feature_names = encoder.feature_names
    train_df = encoder.sparse_entries(
        split_df.filter(F.col("split") == "train")
    ).select("entries")
    correlations = materialize(
        compute_pairwise_correlations(
            train_df, len(feature_names), encoder.varying_features
        )
    )
    selected_indices = set(
        select_uncorrelated_features(correlations, encoder.varying_features, threshold)
    )

    selection_mask = collection_literal(
        [i in selected_indices for i in range(len(feature_names))], "array<boolean>"
    )
    reduced_vector = F.when(
        ~F.col("refused"), F.filter("features", lambda _, i: selection_mask[i])
    )
    reduced_df = encoder.transform(split_df).select(
        KEY, "split", "label", reduced_vector.alias("features")
    )
    selected_features = create_literal_df(
        spark,
        [(i, *feature_names[i]) for i in sorted(selected_indices)],
        _FEATURES_SCHEMA,
    )
    run_in_parallel(
        spark,
        lambda: overwrite_table(
            selected_features.coalesce(1), f"{output_dir}/kept_features"
        ),
        lambda: overwrite_table(reduced_df, f"{output_dir}/reduced_features"),
    )
    name_lookup = collection_literal(feature_names, "array<array<string>>")
    feature_a = F.col("feature_a")
    feature_b = F.col("feature_b")
    return correlations.select(
        feature_a,
        feature_b,
        name_lookup[feature_a][0].alias("column_a"),
        name_lookup[feature_a][1].alias("level_a"),
        name_lookup[feature_b][0].alias("column_b"),
        name_lookup[feature_b][1].alias("level_b"),
        "correlation",
        selection_mask[feature_a].alias("a_kept"),
        selection_mask[feature_b].alias("b_kept"),
    )


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by permutation importance (drop in test accuracy) for a boosted-tree model."""
    customers = read_customers(spark, data_dir)
    test_df = customers.filter(F.col(LABEL).isin(0, 1) & is_held_out(KEY))
    model = Holdout(customers).fit(build_boosted_classifier())
    return selection.permutation_importance(model, test_df, KEY, LABEL)


JOBS = (churn_outlier_removal, churn_correlated_features, churn_feature_importance)
