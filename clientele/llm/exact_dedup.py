"""Exact deduplication, using Patricia tries to choose one document per distinct text.

Each scan task first pre-aggregates its texts in a trie (a map-side combine), so a heavily
duplicated text is emitted at most a few times per task. The output is partitioned by length and
content hash, then merged in a second trie, which sees every copy and compares full byte strings.
The second trie's input is sorted, so every subtree it spills is final and no task needs its own
temporary files.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.documents import select_texts
from clientele.llm.patricia import Entry, PatriciaTrie
from clientele.operators.joins import lookup_join
from clientele.runtime import materialize

TRIE_BYTES = 16 * 2**20

EXACT_DUPLICATES_SQL = r"""
WITH normal AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normal WINDOW copies AS (PARTITION BY text)
"""


def group_exact_duplicates(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Return ``digest`` (SHA-256), ``keep_id`` and ``group_size`` for each distinct text.

    Texts are compared byte for byte after collapsing each run of whitespace to a single space. A
    trie spills when its size exceeds ``trie_bytes``, which does not affect the result.
    """
    entries = select_texts(docs).select(
        _normalize_text().alias("key"),
        F.col("doc_id").alias("owner"),
        F.lit(1).alias("copies"),
    )
    combined = entries.mapInArrow(
        partial(_combine_duplicates, trie_bytes=trie_bytes),
        "key binary, owner long, copies long",
    )
    partitioned = combined.repartition(F.octet_length("key"), F.xxhash64("key"))
    return partitioned.sortWithinPartitions("key").mapInArrow(
        partial(_finalize_groups, trie_bytes=trie_bytes),
        "digest binary, keep_id long, group_size long",
    )


def mark_exact_duplicates(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

    The smallest ``doc_id`` in each duplicate group is kept. Null text is treated as empty.
    Duplicate rows each count toward ``group_size`` and get the same result. Null IDs sort last, so
    one is kept only if every ID in its group is null. An empty corpus returns no rows. Texts are
    never truncated, and other columns are ignored regardless of name.
    """
    digest = F.unhex(F.sha2(_normalize_text(), 256))
    doc_digests = materialize(
        select_texts(docs).select("doc_id", digest.alias("digest"))
    )
    groups = materialize(group_exact_duplicates(docs, trie_bytes))
    return lookup_join(doc_digests, groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _normalize_text() -> Column:
    # The pattern skips single spaces, which saves one replacement per word.
    return F.regexp_replace("text", r"[\t-\r][\t-\r ]*| [\t-\r ]+", " ").cast("binary")


def _fold(batches: Iterable[pa.RecordBatch], trie_bytes: int) -> Iterator[list[Entry]]:
    """Aggregate entries in a trie, yielding each spill and finally the remaining entries."""
    trie = PatriciaTrie()
    for batch in batches:
        doc_ids = batch["owner"].to_pylist()
        counts = batch["copies"].to_pylist()
        for value, doc_id, count in zip(batch["key"], doc_ids, counts):
            trie.insert(key := value.as_py(), doc_id, count)
            if trie.size > trie_bytes:
                yield list(trie.spill(keep=key))
    yield list(trie.entries())


def _combine_duplicates(
    batches: Iterable[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    for entries in filter(None, _fold(batches, trie_bytes)):
        yield _to_record_batch(entries, ["key", "owner", "copies"])


def _finalize_groups(
    batches: Iterable[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    for entries in filter(None, _fold(batches, trie_bytes)):
        groups = [
            (hashlib.sha256(key).digest(), keep_id, count)
            for key, keep_id, count in entries
        ]
        yield _to_record_batch(groups, ["digest", "keep_id", "group_size"])


def _to_record_batch(entries: list[Entry], column_names: list[str]) -> pa.RecordBatch:
    types = pa.binary(), pa.int64(), pa.int64()
    return pa.record_batch(list(map(pa.array, zip(*entries), types)), column_names)
