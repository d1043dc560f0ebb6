"""Near-duplicate detection with SimHash (Charikar, 2002), using pigeonhole blocking for candidates.

When split into ``distance + 1`` blocks, two fingerprints within that Hamming distance match on at
least one block. Fingerprints are therefore bucketed by each block and compared within each bucket.
An oversized bucket is split again in the same way, on the bits that still vary among its members.
No similar pair is missed, and the buckets a task compares stay bounded regardless of corpus size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.functions.values import collection_literal
from clientele.llm.components import connected_components, spanning_stars
from clientele.llm.documents import configure_arrow_batch_size, select_texts
from clientele.llm.words import split_batches
from clientele.operators.joins import lookup_join
from clientele.runtime import materialize

_SHINGLE_BATCH_SIZE = 2**15
_ALL_BITS = -1


@dataclass(frozen=True)
class SimHashSettings:
    """Words per shingle, the XXH64 seed, and the maximum Hamming distance between near-duplicates.

    ``bucket_size`` is the size above which a bucket is split again. It does not affect the result.
    """

    shingle_words: int = 3
    seed: int = 42
    distance: int = 3
    bucket_size: int = 1024

    def __post_init__(self):
        # Only a bucket of over 2^distance fingerprints is guaranteed a varying bit per block.
        if (
            self.shingle_words < 1
            or self.distance < 0
            or self.bucket_size < 2**self.distance
        ):
            raise ValueError(
                "a shingle needs a word, and a bucket room for 2^distance members"
            )


DEFAULT_SIMHASH_SETTINGS = SimHashSettings()


def mark_simhash_duplicates(
    docs: DataFrame, settings: SimHashSettings = DEFAULT_SIMHASH_SETTINGS
) -> DataFrame:
    """Flag near-duplicates, returning ``doc_id, fingerprint, component_id, kept`` for every row.

    ``component_id`` is the smallest id in a connected component of similar fingerprints, and that
    document is kept. A null or blank text has fingerprint 0 and is matched like any other. Long
    texts are not truncated. Duplicate input rows each produce an output row. A row with a null id
    can connect other rows, but never supplies the component id and is not kept. Other columns are
    ignored regardless of name, and empty input returns an empty result.
    """
    fingerprints = materialize(compute_fingerprints(docs, settings))
    agg_exprs = F.min("doc_id").alias("first_id"), F.count("*").alias("count")
    fingerprint_stats = materialize(fingerprints.groupBy("fingerprint").agg(*agg_exprs))
    roots = connected_components(
        find_similarity_edges(fingerprint_stats, settings)
    ).toDF("fingerprint", "root")
    with_roots = fingerprint_stats.join(roots, "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )

    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = lookup_join(with_roots, component_ids, "root").select(
        "fingerprint", "component_id"
    )
    labeled_docs = lookup_join(
        fingerprints, component_lookup, "fingerprint", key_counts=fingerprint_stats
    )
    is_kept = (F.col("doc_id") == F.col("component_id")).eqNullSafe(True)
    return labeled_docs.select(
        "doc_id", "fingerprint", "component_id", is_kept.alias("kept")
    )


def compute_fingerprints(
    docs: DataFrame, settings: SimHashSettings = DEFAULT_SIMHASH_SETTINGS
) -> DataFrame:
    """Return ``doc_id`` and a 64-bit ``fingerprint``, the bitwise majority of its shingle hashes."""
    configure_arrow_batch_size(docs.sparkSession)

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            encoded = batch["text"].cast(pa.binary()).to_pylist()
            bits = np.array([_compute_simhash(text, settings) for text in encoded])
            packed = np.packbits(bits, bitorder="little").view("<i8")
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": packed})

    return select_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def _compute_simhash(text: bytes, settings: SimHashSettings) -> np.ndarray:
    """Return the SimHash bits. Repeated shingles all count; a too-short text is one shingle."""
    words = text.lower().split()
    shingle_size = min(settings.shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(settings.seed))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = len(words) - shingle_size + 1 if words else 0
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        hash_batch = np.fromiter(
            hashes, "<u8", min(num_shingles - start, _SHINGLE_BATCH_SIZE)
        )
        bits = np.unpackbits(hash_batch.view(np.uint8), bitorder="little").reshape(
            -1, 64
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > num_shingles


def find_similarity_edges(
    fingerprints: DataFrame, settings: SimHashSettings = DEFAULT_SIMHASH_SETTINGS
) -> DataFrame:
    """Return fingerprint edges with the same connected components as the set of all similar pairs.

    ``fingerprints`` must be unique on ``fingerprint``, and should be materialized.
    """
    full_mask = F.lit(_ALL_BITS).cast("long")
    (initial_masks,) = (
        fingerprints.sparkSession.range(1).select(_blocks(full_mask, settings)).first()
    )
    initial_columns = {
        "bucket": F.lit(0),
        "blocks": collection_literal(initial_masks, "array<long>"),
    }
    members = _explode_block_buckets(fingerprints.withColumns(initial_columns))
    edge_dfs = []
    while True:
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats = members.groupBy("bucket").agg(
            F.count("*").alias("count"), varying_bits.alias("varying")
        )
        oversized = materialize(
            bucket_stats.filter(F.col("count") > settings.bucket_size)
        )
        if not oversized.count():
            return reduce(
                DataFrame.union,
                edge_dfs,
                _verify_candidates(members, settings.distance),
            )
        split_masks = oversized.select(
            "bucket", _blocks(F.col("varying"), settings).alias("blocks")
        )
        with_masks = materialize(
            lookup_join(
                members,
                split_masks,
                "bucket",
                key_counts=oversized,
                deal_by="fingerprint",
            )
        )
        edge_dfs.append(
            _verify_candidates(with_masks.filter(F.isnull("blocks")), settings.distance)
        )
        members = _explode_block_buckets(with_masks)


def _blocks(bits: Column, settings: SimHashSettings) -> Column:
    """Distribute the set bits round-robin across ``distance + 1`` block masks."""
    bit_masks = collection_literal((1 << np.arange(64)).tolist(), "array<long>")
    set_bits = F.filter(bit_masks, lambda bit: bit.bitwiseAND(bits) != 0)
    num_blocks = settings.distance + 1

    def build_mask(block_index: int) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % num_blocks == block_index)
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.array(*map(build_mask, range(num_blocks)))


def _explode_block_buckets(members: DataFrame) -> DataFrame:
    """Explode non-null ``blocks`` to one row per block, bucketed by the masked fingerprint."""
    exploded = members.select(
        "bucket", "fingerprint", F.explode("blocks").alias("block")
    )
    bucket = F.xxhash64(
        "bucket", "block", F.col("fingerprint").bitwiseAND(F.col("block"))
    )
    return exploded.select(bucket.alias("bucket"), "fingerprint")


def _verify_candidates(members: DataFrame, max_distance: int) -> DataFrame:
    """Compare fingerprints within each bucket, and return at most one edge per member."""

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_rows = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.hstack(
                [pending_rows, [column.to_numpy() for column in batch.columns]]
            )
            last_bucket_start = np.searchsorted(rows[0], rows[0, -1])
            pending_rows = rows[:, last_bucket_start:]
            yield from spanning_stars(
                _find_close_pairs(*rows[:, :last_bucket_start], max_distance)
            )
        yield from spanning_stars(_find_close_pairs(*pending_rows, max_distance))

    partitioned = members.select("bucket", "fingerprint").repartition("bucket")
    return partitioned.sortWithinPartitions("bucket").mapInArrow(
        find_edges, "node long, root long"
    )


def _find_close_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield same-bucket pairs within the Hamming distance limit. Rows must be sorted by bucket."""
    remaining_in_bucket = (
        np.searchsorted(buckets, buckets, "right") - np.arange(len(buckets)) - 1
    )
    rows = np.arange(len(buckets))
    for offset in range(1, remaining_in_bucket.max(initial=0) + 1):
        rows = rows[remaining_in_bucket[rows] >= offset]
        left = fingerprints[rows]
        right = fingerprints[rows + offset]
        is_close = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        if is_close.any():
            yield pa.record_batch({"node": left[is_close], "root": right[is_close]})
