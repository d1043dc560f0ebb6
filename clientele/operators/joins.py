"""Join optimizations: salting for skewed keys, and broadcast prefiltering when a side is small."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.runtime import create_literal_df
from clientele.schemas import LONG, struct

ROWS_PER_SLICE = 20_000
MAX_SLICES = 20_000
KEY_BUCKETS = 2**18
# Any bucket ranked beyond this limit holds under 0.1% of the rows and is joined without salting.
MAX_HOT_BUCKETS = 1000
# Each hash is 8 bytes, and the broadcast hash table takes at most about 100 MB.
MAX_BROADCAST_HASHES = 2_000_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_key: str,
    rows_per_slice: int = ROWS_PER_SLICE,
    key_counts: DataFrame | None = None,
    deal_by: str | None = None,
) -> DataFrame:
    """Left-join ``facts`` to a lookup table with one row per key, salting the hot keys.

    A first pass counts rows per hash bucket of the join key, which keeps the shuffle small at any
    key cardinality. An oversized bucket holds a hot key or the null keys. Its rows are salted by
    input partition ID, which also spreads exact duplicates, and its lookup rows are replicated
    for each salt value.

    Unless ``deal_by`` names a column to derive the salt from, ``facts`` must come from a scan or
    a checkpoint so that a retried task sees the same partition. Pass precomputed ``key_counts``
    (the join key and its ``count``) to skip the first pass over ``facts``.
    """
    bucket = F.pmod(F.xxhash64(join_key), F.lit(KEY_BUCKETS))
    if key_counts is None:
        key_counts = facts.select(join_key, F.lit(1).alias("count"))
    bucket_sizes = key_counts.groupBy(bucket).agg(F.sum("count").alias("count"))
    bucket_sizes = bucket_sizes.filter(F.col("count") > rows_per_slice)
    largest_buckets = dict(bucket_sizes.orderBy(F.desc("count")).take(MAX_HOT_BUCKETS))
    if len(largest_buckets) == MAX_HOT_BUCKETS:
        # At this scale every bucket is large, so treat the smallest one fetched as the baseline.
        rows_per_slice = 2 * min(largest_buckets.values())
    hot_buckets = [
        (bucket_id, min(math.ceil(row_count / rows_per_slice), MAX_SLICES))
        for bucket_id, row_count in largest_buckets.items()
        if row_count > rows_per_slice
    ]
    if not hot_buckets:
        return facts.join(lookup, join_key, "left")

    salt_counts = create_literal_df(
        facts.sparkSession, hot_buckets, struct(_bucket=LONG, _slices=LONG)
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(F.broadcast(salt_counts), bucket == F.col("_bucket"), "left")
        return joined.select(*df.columns, salt.alias("_slice"))

    num_salts = F.coalesce("_slices", F.lit(1))
    salted_facts = with_salt(
        facts,
        F.pmod(F.xxhash64(deal_by) if deal_by else F.spark_partition_id(), num_salts),
    )
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0).cast(LONG), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [join_key, "_slice"], "left").drop(
        "_slice"
    )


def prefilter_by_join_keys(
    existing: DataFrame,
    incoming: DataFrame,
    join_keys: Sequence[str],
    most: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Prefilter a large table to avoid shuffling all of it in a join with a small batch.

    If ``incoming`` has no more than ``most`` rows, its key hashes are broadcast and existing rows
    that cannot match are dropped during the scan. Otherwise, ``existing`` is returned unchanged.
    All matching rows are kept, including null keys. The caller must still perform the exact join.
    """
    if incoming.count() > most:
        return existing
    key_hashes = incoming.select(F.xxhash64(*join_keys).alias("_key_hash"))
    return existing.join(
        F.broadcast(key_hashes), F.xxhash64(*join_keys) == F.col("_key_hash"), "semi"
    )
