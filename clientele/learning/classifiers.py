"""Classifiers for the churn study. Any other binary ``pyspark.ml`` classifier works too."""

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.learning.boosting import Boosting, NewtonBoosting
from clientele.learning.histograms import BinnedTreeTrainer, should_use_binning
from clientele.learning.splits import SEED
from clientele.learning.tree_files import to_decision_tree_model, to_gbt_model
from clientele.runtime import RollingCache

# MLlib has no penalty on leaf values, so a minimum leaf size prevents overfitting to single rows.
MIN_ROWS_PER_BOOSTED_LEAF = 10


class L2LogisticRegression(Estimator):
    """Logistic regression minimising ``c`` times the summed log loss plus half the squared weights.

    MLlib averages the loss instead of summing it, so ``regParam`` depends on the row count.
    """

    def __init__(self, c: float = 1.0):
        super().__init__()
        self.c = c

    def _fit(self, dataset: DataFrame) -> Model:
        penalty = 1 / (self.c * dataset.count())
        solver = LogisticRegression(
            regParam=penalty, standardization=False, maxIter=1000, tol=1e-4
        )
        return solver.fit(dataset)


class GradientBoosting(Estimator):
    """A ``GBTClassifier`` wrapper that switches to histogram-based training on large datasets.

    MLlib rebuilds and caches an object per row for every tree. The binned trainer avoids this, and
    computes its thresholds from all rows, whereas MLlib uses a sample.
    """

    def __init__(self, learner: GBTClassifier):
        super().__init__()
        self._learner = learner

    def _fit(self, dataset: DataFrame) -> Model:
        learner = self._learner
        num_rows = dataset.count()
        spark = dataset.sparkSession
        if not should_use_binning(num_rows):
            return learner.fit(dataset)
        weights = [
            learner.getStepSize() if i else 1.0 for i in range(learner.getMaxIter())
        ]
        with RollingCache(spark) as cache:
            trainer = BinnedTreeTrainer(
                _init_training_columns(dataset),
                num_rows,
                learner.getMaxBins(),
                _pseudo_residuals,
                cache,
            )
            trees = []
            for weight in weights:
                tree = trainer.best_tree(*_get_tree_limits(learner))
                # The first tree fits the signed labels, which are half their pseudo-residuals.
                trees.append(tree if trees else tree._replace(value=tree.value / 2))
                trainer.add(trees[-1], weight)
        return learner._copyValues(to_gbt_model(spark, trees, weights))


class GiniTree(Estimator):
    """A decision tree wrapper that switches to histogram-based training on large datasets.

    In MLlib, every task reports statistics for every node. For an unpruned tree, task and node
    counts both grow with the row count, so the cost is quadratic. The binned trainer processes
    each small node in a single task.
    """

    def __init__(self, learner: DecisionTreeClassifier):
        super().__init__()
        self._learner = learner

    def _fit(self, dataset: DataFrame) -> Model:
        learner = self._learner
        num_rows = dataset.count()
        spark = dataset.sparkSession
        if not should_use_binning(num_rows):
            return learner.fit(dataset)
        with RollingCache(spark) as cache:
            trainer = BinnedTreeTrainer(
                _init_training_columns(dataset),
                num_rows,
                learner.getMaxBins(),
                _label_targets,
                cache,
            )
            tree = trainer.best_tree(*_get_tree_limits(learner))
        return learner._copyValues(to_decision_tree_model(spark, tree))


def _init_training_columns(dataset: DataFrame) -> DataFrame:
    return dataset.withColumns({"fits": F.lit(True), "margin": F.lit(0.0)})


def _get_tree_limits(
    learner: GBTClassifier | DecisionTreeClassifier,
) -> tuple[int, int, int]:
    return learner.getMaxDepth(), learner.getMinInstancesPerNode(), learner.getMaxBins()


def _label_targets(signs: np.ndarray, margins: np.ndarray) -> tuple[np.ndarray, None]:
    return signs > 0, None


def _pseudo_residuals(
    signs: np.ndarray, margins: np.ndarray
) -> tuple[np.ndarray, None]:
    """Return the negative gradient of the logistic loss. Margins are half the log odds."""
    return 4 * signs / (1 + np.exp(np.minimum(2 * signs * margins, 700))), None


def build_logistic_classifier(c: float = 1.0) -> Estimator:
    return L2LogisticRegression(c)


def build_tree_classifier(seed: int = SEED) -> Estimator:
    """Build an unpruned Gini tree that allows single-row leaves. 30 is MLlib's maximum depth."""
    return GiniTree(
        DecisionTreeClassifier(impurity="gini", maxDepth=30, maxBins=64, seed=seed)
    )


def build_majority_classifier() -> Estimator:
    """Build a single-leaf tree that predicts the majority training class, or 0 on a tie."""
    return DecisionTreeClassifier(maxDepth=0)


def build_boosted_classifier(
    max_depth: int = 6, learning_rate: float = 0.3, trees: int = 100
) -> Estimator:
    """Build a gradient-boosted tree classifier with logistic loss and no row subsampling.

    MLlib rejects a learning rate of 0, so that case falls back to the majority classifier.
    """
    if not learning_rate:
        return build_majority_classifier()
    learner = GBTClassifier(
        maxDepth=max_depth,
        stepSize=float(learning_rate),
        maxIter=trees,
        minInstancesPerNode=MIN_ROWS_PER_BOOSTED_LEAF,
        seed=SEED,
    )
    return GradientBoosting(learner)


def build_tuned_classifier() -> Estimator:
    """Build the second-order boosting classifier used in tuning, with the tuned hyperparameters."""
    return NewtonBoosting(Boosting(max_depth=16, learning_rate=0.4), trees=400)


def build_standard_classifiers() -> dict[str, Estimator]:
    return {
        "logistic": build_logistic_classifier(),
        "tree": build_tree_classifier(),
        "boosted": build_boosted_classifier(),
    }
