"""Churn model reliability jobs: probability calibration and feature drift detection."""

from functools import reduce

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.learning.classifiers import build_boosted_classifier
from clientele.learning.drift import PSI_DRIFT_THRESHOLD, compute_population_stability
from clientele.learning.evaluation import compute_calibration, with_calibration_gap
from clientele.learning.holdout import Holdout, with_split
from clientele.learning.splits import is_validation_key, is_held_out
from clientele.plans.churn_data import KEY, LABEL, churn_merge_synonyms, read_customers
from clientele.runtime import run_in_parallel, resolve_output_folder
from clientele.sources.tables import overwrite_table

_PROBABILITY_COLUMNS = {"before": "raw_probability", "after": "probability"}


def churn_recalibration_run(
    spark: SparkSession,
    data_dir: str,
    classifier: Estimator | None = None,
    bands: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Calibrate a model's probabilities on a held-out split and rescore all customers.

    The classifier (boosted trees by default) is fitted on three quarters of the training rows and
    calibrated on the rest, the ``calibration`` split. The calibrated model is saved to ``model``
    and the scores to ``probabilities``. ``calibration_bands`` compares predicted and observed churn
    on the test set for each ``stage``: before and after calibration.
    """
    customers_df = read_customers(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    holdout = Holdout(customers_df, needs_test_rows=False)
    is_calibration = is_validation_key(KEY)
    holdout.divide_training(is_calibration)
    base_model = holdout.fit(classifier or build_boosted_classifier(), is_calibration)
    calibrated_model = base_model.calibrated_on(holdout.rows.filter(is_calibration))

    encoded_df = with_split(
        calibrated_model.encoder.vectorize(customers_df), LABEL, is_held_out(KEY)
    )
    split = F.when(
        (F.col("split") == "train") & is_calibration, "calibration"
    ).otherwise(F.col("split"))
    valid_df = encoded_df.filter(~F.col("refused")).select(
        KEY, split.alias("split"), "label", "features"
    )
    scored_df = calibrated_model.predict(valid_df).drop("features", "prediction")
    probabilities_df, _ = run_in_parallel(
        spark,
        lambda: overwrite_table(scored_df, f"{output_dir}/probabilities"),
        lambda: calibrated_model.save(spark, f"{output_dir}/model"),
    )

    def compute_stage_bands(stage: str) -> DataFrame:
        test_df = probabilities_df.filter(F.col("split") == "test")
        bands_df = compute_calibration(
            test_df.withColumn("probability", F.col(_PROBABILITY_COLUMNS[stage])), bands
        )
        return with_calibration_gap(bands_df).select(F.lit(stage).alias("stage"), "*")

    calibration_bands_df = reduce(
        DataFrame.unionByName, map(compute_stage_bands, _PROBABILITY_COLUMNS)
    )
    overwrite_table(calibration_bands_df, f"{output_dir}/calibration_bands")
    return probabilities_df


def churn_feature_drift(
    spark: SparkSession, data_dir: str, drifted_above: float = PSI_DRIFT_THRESHOLD
) -> DataFrame:
    """Measure each feature's drift (PSI) between the training and unlabelled customers."""
    customers_df = churn_merge_synonyms(spark, data_dir)
    split_df = with_split(customers_df, LABEL, is_held_out(KEY))
    train_df, scoring_df = (
        split_df.filter(F.col("split") == split).select(
            *customers_df.drop(KEY, LABEL).columns
        )
        for split in ("train", "unlabelled")
    )
    return compute_population_stability(train_df, scoring_df, drifted_above)


JOBS = (churn_recalibration_run, churn_feature_drift)
