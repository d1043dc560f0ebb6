"""Serialize trees in MLlib's persistence format so they can be loaded as native MLlib models."""

import json
import time
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.learning.histograms import Tree
from clientele.runtime import run_in_parallel, create_literal_df, get_shared_folder
from clientele.schemas import DOUBLE, INT, STRING, struct
from clientele.sources.folders import scratch_folder

# Send nodes to Spark in arrays of this size to avoid building one row per node on the driver.
NODES_PER_ROW = 10_000

_NODE_SQL_TEMPLATE = """named_struct(
    'id', id, {outcome},
    'gain', if(is_leaf, -1d, gain),
    'leftChild', if(is_leaf, -1, child), 'rightChild', if(is_leaf, -1, child + 1),
    'split', named_struct(
        'featureIndex', feature,
        'leftCategoriesOrThreshold', if(is_leaf, array(), array(threshold)),
        'numCategories', -1
    )
) AS nodeData"""
# Squared targets and row counts are not tracked; predictions and importances do not need them.
_REGRESSION_OUTCOME_SQL = """'prediction', value, 'impurity', double('NaN'),
    'impurityStats', array(weight, weight * value, double('NaN')), 'rawCount', -1L"""
_CLASSIFICATION_OUTCOME_SQL = """'prediction', double(value > 0.5), 'impurity', 2 * value * (1 - value),
    'impurityStats', array(rint(weight * (1 - value)), rint(weight * value)),
    'rawCount', bigint(weight)"""


def write_trees(
    spark: SparkSession, trees: Sequence[Tree], weights: Sequence[float], path: str
) -> None:
    """Write the trees to a new directory that ``GBTClassificationModel.load`` can read."""
    extra_metadata = {"numFeatures": trees[0].bins.width, "numTrees": len(trees)}
    model_rows = [
        (
            _build_metadata_json(
                spark,
                "classification.GBTClassificationModel",
                "variance",
                **extra_metadata,
            ),
        )
    ]
    tree_rows = [
        (
            tree_id,
            _build_metadata_json(
                spark, "regression.DecisionTreeRegressionModel", "variance"
            ),
            weight,
        )
        for tree_id, weight in enumerate(weights)
    ]
    model_metadata_df = create_literal_df(spark, model_rows, struct(value=STRING))
    tree_metadata_df = create_literal_df(
        spark, tree_rows, struct(_1=INT, _2=STRING, _3=DOUBLE)
    )
    run_in_parallel(
        spark,
        lambda: model_metadata_df.coalesce(1).write.text(f"{path}/metadata"),
        lambda: tree_metadata_df.coalesce(1).write.parquet(f"{path}/treesMetadata"),
        lambda: _build_nodes_df(spark, trees, _REGRESSION_OUTCOME_SQL).write.parquet(
            f"{path}/data"
        ),
    )


def to_gbt_model(
    spark: SparkSession, trees: Sequence[Tree], weights: Sequence[float]
) -> GBTClassificationModel:
    with scratch_folder(spark, get_shared_folder(spark)) as path:
        write_trees(spark, trees, weights, path)
        return GBTClassificationModel.read().session(spark).load(path)


def to_decision_tree_model(
    spark: SparkSession, tree: Tree
) -> DecisionTreeClassificationModel:
    """Convert a tree fitted on 0/1 labels to an MLlib model. Gini impurity is twice the variance."""
    extra_metadata = {"numFeatures": tree.bins.width, "numClasses": 2}
    metadata = _build_metadata_json(
        spark,
        "classification.DecisionTreeClassificationModel",
        "gini",
        **extra_metadata,
    )
    model_metadata_df = create_literal_df(spark, [(metadata,)], struct(value=STRING))
    nodes_df = _build_nodes_df(
        spark, [tree._replace(gain=2 * tree.gain)], _CLASSIFICATION_OUTCOME_SQL
    )
    with scratch_folder(spark, get_shared_folder(spark)) as path:
        model_metadata_df.coalesce(1).write.text(f"{path}/metadata")
        nodes_df.select("nodeData.*").write.parquet(f"{path}/data")
        return DecisionTreeClassificationModel.read().session(spark).load(path)


def _build_metadata_json(
    spark: SparkSession, kind: str, impurity: str, **extra_metadata
) -> str:
    return json.dumps(
        {
            "class": f"org.apache.spark.ml.{kind}",
            "timestamp": int(1000 * time.time()),
            "sparkVersion": spark.version,
            "uid": f"trees_{uuid.uuid4().hex[:12]}",
            "paramMap": {"impurity": impurity},
            "defaultParamMap": {},
            **extra_metadata,
        }
    )


def _build_nodes_df(
    spark: SparkSession, trees: Sequence[Tree], outcome_sql: str
) -> DataFrame:
    batches = [
        batch
        for tree_id, tree in enumerate(trees)
        for batch in _tree_to_batches(tree_id, tree)
    ]
    packed_df = spark.createDataFrame(pa.Table.from_batches(batches))
    nodes_df = packed_df.select(F.inline(F.arrays_zip(*packed_df.columns)))
    return nodes_df.selectExpr("treeID", _NODE_SQL_TEMPLATE.format(outcome=outcome_sql))


def _tree_to_batches(tree_id: int, tree: Tree) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(tree.cell), NODES_PER_ROW):
        node_ids = np.arange(
            start, min(start + NODES_PER_ROW, len(tree.cell)), dtype=np.int32
        )
        columns = {
            "treeID": np.full_like(node_ids, tree_id),
            "id": node_ids,
            "is_leaf": tree.left[node_ids] == node_ids,
            "child": tree.left[node_ids].astype(np.int32),
            "feature": tree.bins.feature[tree.cell[node_ids]].astype(np.int32),
            "threshold": tree.bins.threshold[tree.cell[node_ids]],
            "gain": tree.gain[node_ids],
            "value": tree.value[node_ids],
            "weight": tree.weight[node_ids],
        }
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(node_ids)], values)
                for name, values in columns.items()
            }
        )
