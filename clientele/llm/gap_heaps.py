"""Per-block state for k-means with heap-ordered bounds (Hamerly and Drake, 2015).

A vector's *gap* is the lower bound on its distance to any other centroid minus the upper bound on
its distance to its assigned centroid. It cannot change cluster while the gap is positive. In each
iteration, all gaps in a cluster shrink by the same *drift*. Gaps are therefore stored in a heap per
cluster, offset by the cumulative drift at the time they were computed, and need no updates. An
entry is popped only when the cumulative drift reaches its key.
"""

import heapq
import pickle
from dataclasses import dataclass

import numpy as np

# Safety margin that keeps floating-point bounds conservative. Assignments use exact integers.
_TOLERANCE = 1e-9


@dataclass
class Block:
    """Integer ``vectors``, their ``cluster`` assignments and a ``(key, row)`` heap per cluster.

    Each row of ``totals`` holds a cluster's component sums followed by its vector count.
    """

    vectors: np.ndarray
    cluster: np.ndarray
    heaps: list[list[tuple[float, int]]]
    totals: np.ndarray

    @classmethod
    def assigned(cls, vectors: np.ndarray, centroids: np.ndarray) -> "Block":
        k, n_vectors = len(centroids), len(vectors)
        min_dtype = np.min_scalar_type(min(int(vectors.min()), -int(vectors.max()) - 1))
        totals = np.zeros((k, vectors.shape[1] + 1), object)
        block = cls(
            vectors.astype(min_dtype),
            np.full(n_vectors, -1),
            [[] for _ in range(k)],
            totals,
        )
        block._scan(np.arange(n_vectors), centroids, np.zeros(k))
        return block

    @classmethod
    def from_bytes(cls, data: bytes) -> "Block":
        return cls(**pickle.loads(data))

    def to_bytes(self) -> bytes:
        return pickle.dumps(vars(self))

    def follow(self, centroids: np.ndarray, drift: np.ndarray) -> int:
        """Reassign vectors after a centroid update and return how many were rescanned."""
        stale_rows = []
        for heap, cluster_drift in zip(self.heaps, drift.tolist()):
            while heap and heap[0][0] <= cluster_drift:
                stale_rows.append(heapq.heappop(heap)[1])
        if stale_rows:
            self._scan(np.array(stale_rows), centroids, drift)
        return len(stale_rows)

    def own_distances(self, centroids: np.ndarray) -> np.ndarray:
        vectors, centroids = _to_overflow_safe_ints(self.vectors, centroids)
        return ((vectors - centroids[self.cluster]) ** 2).sum(axis=1)

    def _scan(self, rows: np.ndarray, centroids: np.ndarray, drift: np.ndarray) -> None:
        vectors, centroids = _to_overflow_safe_ints(self.vectors[rows], centroids)
        squared_norms = (vectors**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1)
        squared_distances = squared_norms - 2 * (vectors @ centroids.T)
        nearest = squared_distances.argmin(axis=1)
        previous = self.cluster[rows]

        sorted_distances = np.sqrt(np.sort(squared_distances.astype(float), axis=1))
        lower_bounds = sorted_distances[:, 1] if len(centroids) > 1 else np.inf
        keys = (lower_bounds + drift[nearest]) * (1 - _TOLERANCE) - sorted_distances[
            :, 0
        ]
        for cluster, entry in zip(nearest.tolist(), zip(keys.tolist(), rows.tolist())):
            heapq.heappush(self.heaps[cluster], entry)

        reassigned = nearest != previous
        contributions = np.hstack(
            [vectors[reassigned], np.ones_like(vectors[reassigned, :1])]
        )
        # On the first assignment, the extra last row absorbs the subtractions for cluster -1.
        delta = np.zeros(
            (len(centroids) + 1, contributions.shape[1]), contributions.dtype
        )
        np.add.at(delta, nearest[reassigned], contributions)
        np.subtract.at(delta, previous[reassigned], contributions)
        self.totals += delta[:-1].astype(object)
        self.cluster[rows] = nearest


def compute_centroid_drift(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Return the maximum possible gap decrease for each cluster.

    This is the distance its centroid moved plus the largest distance any other centroid moved.
    """
    old, new = _to_overflow_safe_ints(old, new)
    shifts = np.sqrt(((new - old) ** 2).sum(axis=1).astype(float))
    second_largest, largest = np.sort([0.0, *shifts])[-2:]
    return shifts + np.where(shifts == largest, second_largest, largest)


def _to_overflow_safe_ints(*arrays: np.ndarray) -> list[np.ndarray]:
    """Cast the arrays to int64, or to Python integers if a squared distance could overflow."""
    max_abs = max(max(-int(array.min()), int(array.max())) for array in arrays)
    fits_int64 = 4 * max_abs**2 * arrays[0].shape[1] < 2**63
    return [array.astype(np.int64 if fits_int64 else object) for array in arrays]
