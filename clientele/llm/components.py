"""Distributed connected components for graphs of any size and topology."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.operators.joins import lookup_join
from clientele.runtime import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, root`` for every non-root node, given edges as pairs of node IDs.

    A component's root is its smallest node ID. Each iteration contracts the edges in each partition
    to stars, then applies pointer jumping. Edges are partitioned by their larger endpoint, which
    spreads a large star's hub across all tasks and avoids skew. Iteration stops when only disjoint
    stars remain; edges that fit in a single task are resolved in one pass.
    """
    schema = "node long, root long"
    forest_df = materialize(edges_df.toDF("node", "root"))
    while (num_edges := forest_df.count()) > edges_per_task:
        contracted_df = forest_df.mapInArrow(_contract_batches, schema)
        partitioned_df = contracted_df.repartition(
            math.ceil(num_edges / edges_per_task), "node"
        )
        stars_df = materialize(partitioned_df.mapInArrow(spanning_stars, schema))
        roots_df = materialize(
            stars_df.groupBy("node").agg(
                F.min("root").alias("above"), F.count("*").alias("roots")
            )
        )
        ancestors_df = materialize(
            lookup_join(
                stars_df, roots_df.select(F.col("node").alias("root"), "above"), "root"
            )
        )
        if (
            roots_df.filter("roots > 1").isEmpty()
            and ancestors_df.filter("above IS NOT NULL").isEmpty()
        ):
            return stars_df
        forest_df = ancestors_df.select(
            "node", F.coalesce("above", "root").alias("root")
        )
    return materialize(forest_df.repartition(1).mapInArrow(spanning_stars, schema))


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from spanning_stars([batch])


def spanning_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract the edges to stars, linking each non-root node to its component's smallest node."""
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    is_non_root = nodes[parent] != nodes
    yield pa.record_batch(
        [nodes[is_non_root], nodes[parent[is_non_root]]], ["node", "root"]
    )
