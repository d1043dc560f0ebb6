"""Split and encode labelled rows once, then train and evaluate any number of classifiers."""

import math
from collections import Counter
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.config import SYNONYMS
from clientele.functions.values import column
from clientele.learning.evaluation import compute_confusion_counts
from clientele.learning.features import FeatureEncoder, find_unseen_levels
from clientele.learning.model import ChurnModel
from clientele.learning.splits import (
    SEED,
    binary_label,
    assign_fold,
    is_held_out,
    assign_split,
)
from clientele.runtime import (
    run_in_parallel,
    create_literal_df,
    materialize,
    ensure_parallelism,
)
from clientele.schemas import INT, LONG, STRING, SchemaError, struct

# Training runs many short jobs, so a task needs enough rows to justify its launch overhead.
ROWS_PER_TASK = 10_000
# Estimators cache each partition as one block (about 700 bytes per row) and reread it per level.
MOST_ROWS_PER_TASK = 200_000
# Unpruned trees grow with the data and are held on the driver, so limit concurrent fits.
MAX_CONCURRENT_FOLDS = 2
_ADDED_COLUMNS = {
    "split",
    "label",
    "features",
    "unseen",
    "refused",
    "probability",
    "prediction",
}
_FOLD_RESULTS_SCHEMA = struct(
    classifier=STRING, fold=INT, n_refused=LONG, n_scored=LONG, n_correct=LONG
)


def fit_encoder(
    customers: DataFrame,
    key: str,
    label: str,
    held_out: Column,
    synonyms: Mapping[str, str] = SYNONYMS,
) -> FeatureEncoder:
    """Fit an encoder on the labelled rows not ``held_out``, excluding ``key`` and ``label``."""
    train_df = customers.filter(binary_label(label).isNotNull() & ~held_out).drop(
        key, label
    )
    if conflicting_cols := _ADDED_COLUMNS.intersection(
        map(str.lower, train_df.columns)
    ):
        raise SchemaError(
            f"rename these columns, which training adds itself: {sorted(conflicting_cols)}"
        )
    return FeatureEncoder.fit(train_df, synonyms)


def with_split(rows: DataFrame, label: str, held_out: Column) -> DataFrame:
    """Add ``split``, and ``label`` as 0, 1 or null."""
    label_col = binary_label(label)
    return rows.withColumns(
        {"split": assign_split(label_col, held_out), "label": label_col}
    )


def _dealt(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Repartition ``size`` rows, to a multiple of the core count if one task per core is too few."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if (waves := math.ceil(size / (cores * MOST_ROWS_PER_TASK))) > 1:
        return rows.repartition(waves * cores, column(key))
    return ensure_parallelism(rows, key, 1 + size // ROWS_PER_TASK)


class Holdout:
    """An encoded, materialized train/test split of labelled rows. Test rows never affect a fit.

    ``held_out`` marks the test rows and defaults to 20% of keys. ``rows`` holds the valid rows,
    and ``refusals`` holds the unseen levels of the rejected ones.
    """

    def __init__(
        self,
        customers: DataFrame,
        key: str = "customer_id",
        label: str = "churn",
        held_out: Column | None = None,
        synonyms: Mapping[str, str] = SYNONYMS,
        needs_test_rows: bool = True,
    ):
        held_out = is_held_out(key) if held_out is None else held_out
        labelled_df = customers.filter(column(label).isin(0, 1))
        self.encoder, n_rows = run_in_parallel(
            customers.sparkSession,
            lambda: fit_encoder(labelled_df, key, label, held_out, synonyms),
            labelled_df.count,
        )
        features_df = self.encoder.vectorize(_dealt(labelled_df, key, n_rows))
        output_cols = (
            key,
            "split",
            "label",
            "refused",
            "unseen",
            *self.encoder.levels,
            "features",
        )
        encoded_df = materialize(
            with_split(features_df, label, held_out).select(*map(column, output_cols))
        )
        self.rows = encoded_df.filter(~F.col("refused")).drop("refused", "unseen")
        self.refusals = find_unseen_levels(encoded_df, key)

        self._sizes = Counter()
        counts_df = encoded_df.groupBy("refused", "split", "label").count()
        for is_rejected, split, label_value, n in counts_df.collect():
            self._sizes["refused" if is_rejected else split, label_value] += n
        if not (self._sizes["train", 0] and self._sizes["train", 1]):
            raise ValueError("the training rows must hold both labels")
        if needs_test_rows and not self.size("test"):
            raise ValueError("there are no test rows")

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "train").select("features", "label")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "test")

    def size(self, kind: str) -> int:
        """Return the number of ``train``, ``test`` or ``refused`` rows."""
        return self._sizes[kind, 0] + self._sizes[kind, 1]

    @property
    def majority_errors(self) -> int:
        """The test error count when always predicting the training majority class (0 on a tie)."""
        majority_is_churn = self._sizes["train", 1] > self._sizes["train", 0]
        return self._sizes["test", 0 if majority_is_churn else 1]

    def divide_training(self, is_validation: Column) -> tuple[int, int]:
        """Count the training rows left for fitting and those marked by ``is_validation``.

        Raises if the validation set is empty or the remaining rows do not contain both labels.
        """
        train_df = self.rows.filter(F.col("split") == "train")
        group_key = F.when(is_validation, -1).otherwise(F.col("label"))
        counts = dict(train_df.groupBy(group_key).count().collect())
        if not {0, 1} <= counts.keys():
            raise ValueError(
                "the training rows that are not held back must hold both labels"
            )
        if -1 not in counts:
            raise ValueError("no training row is held back")
        return counts[0] + counts[1], counts[-1]

    def fit(
        self, classifier: Estimator, is_validation: Column | None = None
    ) -> ChurnModel:
        """Fit on the training rows, excluding any marked by ``is_validation``."""
        df = self.rows if is_validation is None else self.rows.filter(~is_validation)
        model = classifier.fit(
            df.filter(F.col("split") == "train").select("features", "label")
        )
        return ChurnModel(self.encoder, model, getattr(classifier, "recipe", None))

    def fit_all(self, classifiers: Mapping[str, Estimator]) -> dict[str, ChurnModel]:
        """Fit several classifiers concurrently."""
        fit_tasks = (
            partial(self.fit, classifier) for classifier in classifiers.values()
        )
        return dict(
            zip(classifiers, run_in_parallel(self.rows.sparkSession, *fit_tasks))
        )

    def compare(self, models: Mapping[str, ChurnModel]) -> DataFrame:
        """Return the confusion counts and accuracy of each ``classifier`` on each ``split``."""
        predictions = (
            model.predict(self.rows.select("split", "label", "features"))
            .drop("features")
            .withColumn("classifier", F.lit(name))
            for name, model in models.items()
        )
        return compute_confusion_counts(
            reduce(DataFrame.unionByName, predictions), ["classifier", "split"]
        )


def cross_validate(
    customers: DataFrame,
    classifiers: Mapping[str, Estimator],
    folds: int = 5,
    seed: int = SEED,
    key: str = "customer_id",
    label: str = "churn",
) -> DataFrame:
    """Return each classifier's accuracy per fold, fitting encoder and model on the other folds."""
    fold = assign_fold(key, folds, seed)

    def evaluate_fold(fold_index: int) -> list[tuple]:
        holdout = Holdout(
            customers, key, label, fold == fold_index, needs_test_rows=False
        )
        counts = holdout.size("refused"), holdout.size("test")
        is_correct = F.col("label") == F.col("prediction")
        return [
            (
                name,
                fold_index,
                *counts,
                model.predict(holdout.test).filter(is_correct).count(),
            )
            for name, model in holdout.fit_all(classifiers).items()
        ]

    spark = customers.sparkSession
    fold_tasks = (partial(evaluate_fold, fold_index) for fold_index in range(folds))
    fold_results = run_in_parallel(spark, *fold_tasks, at_once=MAX_CONCURRENT_FOLDS)
    results_df = create_literal_df(
        spark, [row for rows in fold_results for row in rows], _FOLD_RESULTS_SCHEMA
    )
    return results_df.withColumn("accuracy", F.try_divide("n_correct", "n_scored"))
