"""A fitted classifier bundled with the preprocessing used to train it."""

import uuid
from dataclasses import asdict, dataclass, replace

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions.values import column
from clientele.learning.features import FeatureEncoder
from clientele.sources.folders import VersionLog

# Wider feature vectors stay sparse, so that their cost does not grow with the number of levels.
MAX_DENSE_FEATURES = 128
_MLLIB_PARTS = ("classifier", "correction")
_TREE_MODELS = (DecisionTreeClassificationModel, GBTClassificationModel)


@dataclass(frozen=True)
class ChurnModel:
    """Scores raw customer rows in batch or streaming queries. Nothing is fitted while scoring.

    ``recipe`` holds the hyperparameters of a classifier whose own params are incomplete.
    ``correction`` calibrates the classifier's probabilities.
    """

    encoder: FeatureEncoder
    classifier: Model
    recipe: dict | None = None
    correction: IsotonicRegressionModel | None = None

    @property
    def settings(self) -> dict:
        """The classifier's effective hyperparameters, including defaults."""
        params = self.classifier.extractParamMap().items()
        return self.recipe or {
            p.name: v for p, v in params if isinstance(v, str | int | float)
        }

    def encode(self, customers: DataFrame) -> DataFrame:
        """Add ``features`` to raw rows in the vector format that is fastest for the classifier.

        A tree looks up one feature at every node, which requires a search in a sparse vector.
        """
        is_narrow = len(self.encoder.feature_names) <= MAX_DENSE_FEATURES
        if is_narrow and isinstance(self.classifier, _TREE_MODELS):
            encoded_df = self.encoder.transform(customers)
            return encoded_df.withColumn("features", array_to_vector("features"))
        return self.encoder.vectorize(customers)

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``probability`` (of label 1) and ``prediction`` to rows with a ``features`` vector.

        The probability is null if the classifier does not output one. A calibrated model predicts
        from the calibrated probability and also adds the uncalibrated ``raw_probability``.
        """
        scored_df = self.classifier.transform(encoded_df)
        input_cols = list(map(column, encoded_df.columns))
        probability = F.lit(None).cast("double")
        if "probability" in scored_df.columns:
            probability = vector_to_array("probability")[1]
        if self.correction is None:
            output_cols = probability.alias("probability"), F.col("prediction").cast(
                "int"
            )
            return scored_df.select(*input_cols, *output_cols)
        uncalibrated_df = scored_df.select(
            *input_cols, probability.alias("raw_probability")
        )
        prediction = (F.col("probability") > 0.5).cast("int")
        return self.correction.transform(uncalibrated_df).withColumn(
            "prediction", prediction
        )

    def calibrated_on(self, encoded_df: DataFrame) -> "ChurnModel":
        """Return a copy of this model calibrated on labelled rows not used in training.

        Isotonic regression fits the non-decreasing function with the least squared error against
        the labels. It interpolates linearly between observed probabilities and is constant beyond.
        """
        scored_df = replace(self, correction=None).predict(
            encoded_df.select("features", "label")
        )
        isotonic = IsotonicRegression(
            featuresCol="raw_probability", predictionCol="probability"
        )
        uncalibrated_df = scored_df.select(
            "label", F.col("probability").alias("raw_probability")
        )
        return replace(self, correction=isotonic.fit(uncalibrated_df))

    def score(self, customers: DataFrame, key: str = "customer_id") -> DataFrame:
        """Score raw rows, returning ``key, refused, probability, prediction, unseen``.

        A row with a level unseen in training is flagged as ``refused`` and gets no prediction.
        """
        scored_df = self.predict(self.encode(customers))
        is_valid = ~F.col("refused")
        output_cols = [
            F.when(is_valid, F.col(c)).alias(c) for c in ("probability", "prediction")
        ]
        return scored_df.select(column(key), "refused", *output_cols, "unseen")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``, retaining earlier versions."""
        record = {"settings": self.settings, "encoder": asdict(self.encoder)}
        for stage in _MLLIB_PARTS:
            if (model := getattr(self, stage)) is not None:
                record[stage] = f"{stage}-{uuid.uuid4().hex[:12]}"
                model.write().session(spark).save(f"{path}/{record[stage]}")
        VersionLog(spark, path).add(record)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        """Load the latest complete version under ``path``."""
        record = VersionLog(spark, path).newest()
        if not record:
            raise FileNotFoundError(f"there is no model in {path}")
        stages = {
            stage: DefaultParamsReader.loadParamsInstance(
                f"{path}/{record[stage]}", spark
            )
            for stage in _MLLIB_PARTS
            if stage in record
        }
        return cls(
            FeatureEncoder(**record["encoder"]), recipe=record["settings"], **stages
        )
