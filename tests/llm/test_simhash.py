import numpy as np
import pytest
import xxhash
from clientele.llm.components import connected_components
from clientele.llm.simhash import (
    SimHashSettings,
    find_similarity_edges,
    mark_simhash_duplicates,
)
from clientele.runtime import create_literal_df
from clientele.schemas import LONG, struct
from tests.llm.corpus import make_documents, split_words
from tests.support import session_settings


def compute_fingerprint(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_components_brute_force(
    fingerprints: list[int], max_distance: int = 3
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component."""
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.arange(len(bits))
    while (
        (new_labels := np.where(adjacency, labels, len(bits)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels


@pytest.mark.parametrize("distance, bucket_size", [(3, 1024), (3, 60), (1, 8)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, distance, bucket_size
):
    rng = np.random.default_rng(distance)
    bit_flips = rng.random((2500, 64)) < np.linspace(0.5, 0, 64) ** 2 * 1.5
    skewed_hashes = np.packbits(bit_flips, bitorder="little").view(
        np.uint64
    ) ^ np.uint64(2**63 + 12345)
    fingerprints = np.unique(skewed_hashes.view(np.int64))
    expected = fingerprints[
        find_components_brute_force(fingerprints.view(np.uint64), distance)
    ]

    fingerprints_df = create_literal_df(
        spark, zip(fingerprints.tolist()), struct(fingerprint=LONG)
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
    ):
        edges_df = find_similarity_edges(
            fingerprints_df, SimHashSettings(distance=distance, bucket_size=bucket_size)
        )
        roots = dict(connected_components(edges_df).collect())
    assert [
        roots.get(fingerprint, fingerprint) for fingerprint in fingerprints.tolist()
    ] == expected.tolist()
    assert 0 < len(roots) < len(fingerprints) - 100


def test_handles_empty_corpus_and_rejects_invalid_settings(spark):
    assert mark_simhash_duplicates(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        SimHashSettings(distance=5, bucket_size=16)
