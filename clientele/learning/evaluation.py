"""Evaluation metrics for binary classifiers. Label 1, churn, is the positive class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps each confusion matrix cell to its (actual, predicted) labels.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def compute_confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows, n_churned, tn, fp, fn, tp, accuracy`` for each group."""
    label = F.col("label")
    prediction = F.col("prediction")
    cells = [
        F.count_if((label == actual) & (prediction == predicted)).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    totals = F.count("*").alias("n_rows"), F.count_if(label == 1).alias("n_churned")
    counts = predictions.groupBy(*group_cols).agg(*totals, *cells)
    return counts.withColumn("accuracy", (F.col("tn") + F.col("tp")) / F.col("n_rows"))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return one row per ``split``, ``actual`` and ``predicted`` label, including zero counts."""
    class_counts = {0: F.col("n_rows") - F.col("n_churned"), 1: F.col("n_churned")}
    cells = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.col(name).alias("n_rows"),
            class_counts[actual].alias("actual_rows"),
            F.col("n_rows").alias("split_rows"),
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    counts = compute_confusion_counts(predictions, ["split"])
    return counts.select("split", F.inline(F.array(*cells)), "accuracy")


def compute_calibration(predictions: DataFrame, num_bands: int) -> DataFrame:
    """Compute predicted and observed churn rates per probability band, numbered from 0."""
    band = F.least(
        F.floor(F.col("probability") * num_bands), F.lit(num_bands - 1)
    ).cast("int")
    return predictions.groupBy(band.alias("band")).agg(
        F.count("*").alias("n_rows"),
        F.sum("label").alias("n_churned"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("churn_rate"),
    )


def with_calibration_gap(bands: DataFrame) -> DataFrame:
    """Add the overall expected calibration error (ECE) to every band as ``gap``."""
    weighted_error = F.abs(F.col("mean_probability") - F.col("churn_rate")) * F.col(
        "n_rows"
    )
    return bands.withColumn(
        "gap", bands.select(F.sum(weighted_error) / F.sum("n_rows")).scalar()
    )
