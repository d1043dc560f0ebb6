"""Streaming churn scoring for customer profiles."""

from pyspark.sql import DataFrame, SparkSession

from clientele.learning.model import ChurnModel
from clientele.plans.churn_scoring import train_default_model
from clientele.runtime import resolve_output_folder
from clientele.sources.folders import VersionLog
from clientele.streaming.pacing import AVAILABLE_NOW, TriggerConfig


def churn_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    output: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score customer profiles with a saved model as their files arrive.

    If no model is given, one is trained before the first run and reused on later runs. Scoring is
    stateless and needs no shuffle, and Spark's file sink appends each file's results exactly once.
    Rejected rows are written to ``predictions/refused=true`` with their ``unseen`` category levels.
    """
    folder = f"{resolve_output_folder(spark, output)}/churn_scoring_stream"
    if model is None:
        model = f"{folder}/model"
        if not VersionLog(spark, model).newest():
            train_default_model(spark, data_dir, folder)
    profiles = pacing.watch_table(spark, data_dir, "churn_customers")
    scored = ChurnModel.load(spark, model).score(profiles)
    writer = scored.writeStream.format("parquet").option(
        "path", f"{folder}/predictions"
    )
    pacing.run(writer.partitionBy("refused"), folder)
    predictions = spark.read.schema(scored.schema).parquet(f"{folder}/predictions")
    return predictions.select(*scored.columns).drop("unseen")


JOBS = (churn_scoring_stream,)
