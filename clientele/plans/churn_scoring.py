"""Batch scoring and retention ranking with a saved churn model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.config import AS_OF, DEFAULT_PURCHASE_RULES, PurchaseRules
from clientele.learning.classifiers import build_boosted_classifier
from clientele.learning.features import find_unseen_levels
from clientele.learning.model import ChurnModel
from clientele.learning.splits import binary_label
from clientele.operators.joins import lookup_join
from clientele.operators.ranking import rank_within_group
from clientele.operators.scoring import segment_members
from clientele.plans.churn_data import KEY, LABEL, read_customers
from clientele.plans.churn_models import train_and_save
from clientele.runtime import run_in_parallel, resolve_output_folder
from clientele.sources.inputs import read_segmentation_inputs, read_segment_rules
from clientele.sources.tables import Table, overwrite_table


def train_default_model(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Train boosted trees on the labelled customers and return the path of the saved model."""
    train_and_save(read_customers(spark, data_dir), build_boosted_classifier(), folder)
    return f"{folder}/model"


def score_customers(customers: DataFrame, model: str, folder: str) -> DataFrame:
    """Score raw customer rows with the model saved at ``model`` and write ``predictions``.

    Rows with a categorical level unseen in training are listed in ``refused_customers``.
    """
    spark = customers.sparkSession
    scored_df = ChurnModel.load(spark, model).score(customers, KEY)
    predictions_df, _ = run_in_parallel(
        spark,
        lambda: overwrite_table(scored_df.drop("unseen"), f"{folder}/predictions"),
        lambda: overwrite_table(
            find_unseen_levels(scored_df, KEY), f"{folder}/refused_customers"
        ),
    )
    return predictions_df


def churn_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score the unlabelled customers, training a default model if no saved model is given."""
    output_dir = resolve_output_folder(spark, output)
    unlabelled_df = read_customers(spark, data_dir).filter(binary_label(LABEL).isNull())
    return score_customers(
        unlabelled_df,
        model or train_default_model(spark, data_dir, output_dir),
        output_dir,
    )


def retention_priority_list(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    model: str | None = None,
    output: str | None = None,
    rules: PurchaseRules = DEFAULT_PURCHASE_RULES,
) -> DataFrame:
    """Rank each segment's purchasers by revenue at risk (revenue times churn probability).

    The output table is partitioned by segment so that each team reads only its own partition.
    """
    inputs = read_segmentation_inputs(spark, data_dir)
    segment_rules = read_segment_rules(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    members_df, predictions_df = run_in_parallel(
        spark,
        lambda: segment_members(inputs, as_of, segment_rules, rules, [KEY]),
        lambda: churn_batch_scoring(spark, data_dir, model, output_dir),
    )
    purchasers_df = members_df.filter(F.col("is_purchaser") & F.col(KEY).isNotNull())
    probabilities_df = predictions_df.filter(~F.col("refused")).select(
        KEY, "probability"
    )
    at_risk_df = (
        lookup_join(purchasers_df, probabilities_df, KEY)
        .filter(F.col("probability").isNotNull())
        .select("member_id", KEY, "category", "revenue", "probability")
        .withColumn("revenue_at_risk", F.col("probability") * F.col("revenue"))
    )
    ranked_df = rank_within_group(
        at_risk_df, "category", [F.desc("revenue_at_risk"), "member_id"], "risk_rank"
    )
    priorities_table = Table(
        spark, f"{output_dir}/retention_priorities", sorted_by=["risk_rank"]
    )
    return priorities_table.replace(ranked_df, F.col("category")).read()


JOBS = (churn_batch_scoring, retention_priority_list)
