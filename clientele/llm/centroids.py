"""Exact k-means over quantized embeddings, rescanning only vectors that may have changed cluster.

Vectors stay in their input partitions, in blocks that hold their own heaps of distance bounds. Each
iteration sends the centroids to the executors and collects per-cluster sums, so vectors are never
shuffled and large clusters do not cause task skew.
"""

from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DecimalType

from clientele.functions.values import collection_literal, finite_or_null
from clientele.llm.documents import configure_arrow_batch_size
from clientele.llm.gap_heaps import Block, compute_centroid_drift
from clientele.runtime import RollingCheckpoint, create_literal_df, materialize
from clientele.schemas import BINARY, INT, LONG, struct

VECTORS_PER_BLOCK = 8192
ASSIGNMENTS_SCHEMA = struct(vec_id=LONG, cluster=INT, distance=LONG)
_EXACT_INTEGER_TYPE = DecimalType(38, 0)
_BLOCK_SCHEMA = struct(
    ids=ArrayType(LONG),
    state=BINARY,
    totals=ArrayType(_EXACT_INTEGER_TYPE),
    scanned=LONG,
)

Vector = Sequence[int]


class ClusteringResult(NamedTuple):
    """Cluster assignments, final centroids and the number of vectors scanned in each pass.

    ``assignments`` has the columns ``vec_id, cluster, distance``, where the distance is squared.
    """

    assignments: DataFrame
    centroids: list[list[int]]
    scanned: list[int]

    def with_inertia(self) -> DataFrame:
        """Add per-cluster and total inertia (sum of squared distances); null on 64-bit overflow."""
        distance = F.coalesce(
            F.col("distance").cast(_EXACT_INTEGER_TYPE), F.lit(Decimal(2**63))
        )
        totals = dict(
            self.assignments.groupBy("cluster").agg(F.sum(distance)).collect()
        )
        inertias = [
            int(totals.get(cluster, 0)) for cluster in range(len(self.centroids))
        ]
        inertia_array = collection_literal(
            list(map(_long_or_none, [*inertias, sum(inertias)])), "array<long>"
        )
        inertia_cols = {
            "cluster_inertia": inertia_array[F.col("cluster")],
            "inertia": inertia_array[len(inertias)],
        }
        return self.assignments.withColumns(inertia_cols)


def quantize(embeddings_df: DataFrame, dimensions: int, scale: float) -> DataFrame:
    """Return ``vec_id, vector``, quantizing each component ``x`` to the long ``floor(scale * x)``.

    Rows are dropped if ``embedding`` is null, has the wrong length, or has a null or non-finite
    component. Extra columns are ignored, regardless of name.
    """
    all_finite = F.forall("embedding", lambda x: finite_or_null(x).isNotNull())
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_df = embeddings_df.where((F.size("embedding") == dimensions) & all_finite)
    return valid_df.select(F.col("vec_id").cast(LONG), quantized.alias("vector"))


def sample_initial_centroids(
    vectors_df: DataFrame, k: int, seed: int = 1
) -> list[Vector]:
    """Return up to ``k`` vectors with the lowest SHA-256 of ``seed:vec_id``, in hash order.

    Null IDs sort last, and ties between duplicate IDs are broken by vector.
    """
    id_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sorted_df = vectors_df.withColumn("draw", id_hash).orderBy(
        F.asc_nulls_last("draw"), "vector"
    )
    return [row.vector for row in sorted_df.take(k)]


def cluster_vectors(
    vectors_df: DataFrame, initial_centroids: Sequence[Vector], num_iterations: int
) -> ClusteringResult:
    """Run Lloyd's algorithm for ``num_iterations``, followed by a final assignment step.

    Each vector is assigned to the nearest centroid, with ties going to the lowest index. Each
    centroid is updated to the floor of its cluster's mean, or left unchanged if the cluster is
    empty. All arithmetic is exact; distances that overflow 64 bits are returned as null. Rows with
    duplicate or null IDs are counted and returned like any other. The result is empty if there are
    no vectors or no initial centroids.
    """
    if not initial_centroids:
        return ClusteringResult(
            create_literal_df(vectors_df.sparkSession, [], ASSIGNMENTS_SCHEMA), [], []
        )
    configure_arrow_batch_size(vectors_df.sparkSession)
    centroids = np.array(initial_centroids, np.int64)
    drift = np.zeros(len(initial_centroids))
    scan_counts = []

    def checkpoint_blocks(blocks_df: DataFrame) -> DataFrame:
        blocks_df, (count,) = checkpoint.advance_and_total(blocks_df, F.sum("scanned"))
        scan_counts.append(count or 0)
        return blocks_df

    with RollingCheckpoint() as checkpoint:
        blocks_df = checkpoint_blocks(_assign_initial_clusters(vectors_df, centroids))
        for _ in range(num_iterations):
            previous_centroids, centroids = centroids, _compute_cluster_means(
                blocks_df, centroids
            )
            drift = drift + compute_centroid_drift(previous_centroids, centroids)
            blocks_df = checkpoint_blocks(
                _reassign_clusters(blocks_df, centroids, drift)
            )
        return ClusteringResult(
            materialize(_extract_assignments(blocks_df, centroids)),
            centroids.tolist(),
            scan_counts,
        )


def _assign_initial_clusters(vectors_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    block_size = VECTORS_PER_BLOCK

    def assign_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[start : start + block_size]
                for start in range(0, len(batch), block_size)
            ):
                matrix = (
                    rows["vector"]
                    .flatten()
                    .to_numpy()
                    .reshape(len(rows), centroids.shape[1])
                )
                yield _serialize_block(
                    rows["vec_id"], Block.assigned(matrix, centroids), len(rows)
                )

    return vectors_df.select("vec_id", "vector").mapInArrow(
        assign_partition, _BLOCK_SCHEMA
    )


def _reassign_clusters(
    blocks_df: DataFrame, centroids: np.ndarray, drift: np.ndarray
) -> DataFrame:
    def reassign_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, block in _deserialize_blocks(batches):
            yield _serialize_block(ids, block, scanned=block.follow(centroids, drift))

    return blocks_df.select("ids", "state").mapInArrow(
        reassign_partition, _BLOCK_SCHEMA
    )


def _extract_assignments(blocks_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    def emit_assignments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in _deserialize_blocks(batches):
            distances = list(
                map(_long_or_none, block.own_distances(centroids).tolist())
            )
            yield pa.record_batch(
                [ids, block.cluster, distances], to_arrow_schema(ASSIGNMENTS_SCHEMA)
            )

    return blocks_df.select("ids", "state").mapInArrow(
        emit_assignments, ASSIGNMENTS_SCHEMA
    )


def _compute_cluster_means(blocks_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    total_rows = (
        blocks_df.select(F.posexplode("totals"))
        .groupBy("pos")
        .agg(F.sum("col"))
        .collect()
    )
    totals = np.array([int(total) for _, total in sorted(total_rows)], object)
    means = centroids.copy()
    for cluster, (*sums, count) in enumerate(
        totals.reshape(-1, centroids.shape[1] + 1)
    ):
        if count:
            means[cluster] = [total // count for total in sums]
    return means


def _long_or_none(value: int) -> int | None:
    return value if value < 2**63 else None


def _deserialize_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, Block]]:
    for batch in batches:
        for ids, state in zip(batch["ids"], batch["state"]):
            yield ids.values, Block.from_bytes(state.as_py())


def _serialize_block(ids: pa.Array, block: Block, scanned: int) -> pa.RecordBatch:
    ids_column = pa.ListArray.from_arrays([0, len(ids)], ids)
    columns = [
        ids_column,
        [block.to_bytes()],
        [block.totals.ravel().tolist()],
        [scanned],
    ]
    return pa.record_batch(columns, to_arrow_schema(_BLOCK_SCHEMA))
