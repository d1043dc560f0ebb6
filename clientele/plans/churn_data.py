"""Data preparation for the churn model: load, profile, clean, split and encode customer records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.config import SYNONYMS
from clientele.learning.features import (
    fit_numeric_scaling,
    fit_one_hot_levels,
    find_unseen_levels,
)
from clientele.learning.holdout import fit_encoder, with_split
from clientele.learning.splits import (
    SEED,
    TEST_FRACTION,
    binary_label,
    is_held_out,
    assign_split,
)
from clientele.operators import profiling
from clientele.operators.ranking import preview
from clientele.runtime import run_in_parallel, materialize, resolve_output_folder
from clientele.schemas import CUSTOMERS_SCHEMA
from clientele.sources.inputs import scan_files, scan_table
from clientele.sources.publishing import save_report
from clientele.sources.tables import overwrite_table
from clientele.sources.workbooks import read_workbooks

KEY, LABEL = "customer_id", "churn"


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "churn_customers")


def churn_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Ingest the second sheet of each workbook into a single typed customer table.

    Workbooks are read from the ``files`` directory if given, otherwise from ``churn_workbooks``.
    Invalid files and rows go to ``rejected_rows`` with a reason. A rerun overwrites both tables.
    """
    if files is None:
        workbooks_df = scan_table(spark, data_dir, "churn_workbooks")
    else:
        workbooks_df = scan_files(spark, files, "*.xlsx")
    parsed_df = materialize(
        read_workbooks(workbooks_df, CUSTOMERS_SCHEMA, KEY, sheet=1)
    )
    is_valid = F.col("reason").isNull()
    output_dir = resolve_output_folder(spark, output)
    rejected_df = parsed_df.filter(~is_valid).select(
        "file_name", "row_no", "reason", "cells"
    )
    customers_df, _ = run_in_parallel(
        spark,
        lambda: overwrite_table(
            parsed_df.filter(is_valid).drop("reason", "cells"),
            f"{output_dir}/workbook_customers",
        ),
        lambda: overwrite_table(rejected_df, f"{output_dir}/rejected_rows"),
    )
    return customers_df


def churn_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Preview the customers with the lowest IDs."""
    return preview(
        profiling.replace_nan_with_null(read_customers(spark, data_dir)), [KEY], rows
    )


def churn_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's role, missing value count and distinct count."""
    return profiling.profile_columns(read_customers(spark, data_dir).drop(KEY))


def churn_categorical_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values of every string column to help find synonyms and invalid values."""
    return profiling.count_categorical_levels(read_customers(spark, data_dir))


def churn_duplicate_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find duplicate customer records that differ only by ID, since they could bias a model.

    The ``duplicates`` report records whether any exist and how many. No rows are removed.
    """
    duplicates_df = profiling.find_duplicate_groups(
        read_customers(spark, data_dir), KEY
    )
    report_df = materialize(
        duplicates_df.select(f"first_{KEY}", f"last_{KEY}", "n_rows", LABEL)
    )
    summary = profiling.summarize_duplicates(report_df).first().asDict()
    save_report(spark, resolve_output_folder(spark, output), "duplicates", **summary)
    return report_df


def churn_merge_synonyms(
    spark: SparkSession,
    data_dir: str,
    synonyms: Mapping[str, str] = SYNONYMS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Merge synonyms in the given string columns (all by default) and replace NaN with null."""
    customers_df = profiling.replace_nan_with_null(read_customers(spark, data_dir))
    return profiling.merge_categories(customers_df, synonyms, columns)


def _build_split_column(test_share: float, seed: int) -> Column:
    return assign_split(binary_label(LABEL), is_held_out(KEY, test_share, seed))


def churn_holdout_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign the labelled customers to a deterministic, unstratified train/test split."""
    labelled_df = read_customers(spark, data_dir).filter(F.col(LABEL).isin(0, 1))
    return labelled_df.select(
        KEY, LABEL, _build_split_column(test_share, seed).alias("split")
    )


def churn_holdout_overlap(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Count, per label, the test rows that have a duplicate in the training set.

    A model can memorize these rows, so their share bounds how much leakage from duplicate
    customers inflates the test accuracy.
    """
    labelled_df = churn_merge_synonyms(spark, data_dir).filter(F.col(LABEL).isin(0, 1))
    is_test = is_held_out(KEY, test_share, seed)
    profiles_df = labelled_df.groupBy(*labelled_df.drop(KEY).columns).agg(
        F.count_if(is_test).alias("tested"), F.bool_or(~is_test).alias("trained_on")
    )
    overlap_df = profiles_df.groupBy(LABEL).agg(
        F.sum("tested").alias("test_rows"),
        F.sum(F.when(F.col("trained_on"), F.col("tested")).otherwise(0)).alias(
            "seen_in_training"
        ),
    )
    return overlap_df.withColumn("share", F.try_divide("seen_in_training", "test_rows"))


def churn_one_hot_levels(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Fit one-hot feature indices on the training set and report levels unseen in training."""
    customers_df = profiling.merge_categories(read_customers(spark, data_dir), SYNONYMS)
    categorical_cols, _ = profiling.infer_column_roles(customers_df)
    return fit_one_hot_levels(
        customers_df, categorical_cols, _build_split_column(test_share, seed) == "train"
    )


def churn_numeric_scaling(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Fit the imputation value and scale of every numeric feature on the training set."""
    train_df = read_customers(spark, data_dir).filter(
        _build_split_column(test_share, seed) == "train"
    )
    _, numeric_cols = profiling.infer_column_roles(train_df, ignore=[KEY, LABEL])
    return fit_numeric_scaling(train_df, numeric_cols)


def churn_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Write every customer's feature vector and save the fitted encoder.

    Customers with a level unseen in training get a null vector and are listed in ``refused_rows``.
    """
    customers_df = read_customers(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    is_test = is_held_out(KEY, test_share, seed)
    encoder = fit_encoder(customers_df, KEY, LABEL, is_test)
    encoded_df = with_split(encoder.transform(customers_df), LABEL, is_test)
    features = F.when(~F.col("refused"), F.col("features")).alias("features")
    features_df, _, _ = run_in_parallel(
        spark,
        lambda: overwrite_table(
            encoded_df.select(KEY, "split", "label", features), f"{output_dir}/features"
        ),
        lambda: overwrite_table(
            find_unseen_levels(encoded_df, KEY), f"{output_dir}/refused_rows"
        ),
        lambda: encoder.save(spark, f"{output_dir}/encoder"),
    )
    return features_df


JOBS = (
    churn_workbook_ingest,
    churn_preview,
    churn_column_profile,
    churn_categorical_levels,
    churn_duplicate_report,
    churn_merge_synonyms,
    churn_holdout_split,
    churn_holdout_overlap,
    churn_one_hot_levels,
    churn_numeric_scaling,
    churn_feature_matrix,
)
