"""Spelling variant detection: rare words that are one edit away from a much more frequent word.

Each word's edits are probed against Bloom filters of the vocabulary, which are sharded by word
length and broadcast. Only the edits that pass are shuffled, as three numbers each, to an exact join
with the vocabulary that removes the false positives.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.documents import configure_arrow_batch_size, select_texts
from clientele.llm.edit_filters import (
    FilterLayout,
    FilterWindow,
    CodePoints,
    compute_block_masks,
    compute_block_indices,
    generate_candidate_edits,
)
from clientele.llm.words import iter_row_slices
from clientele.operators.joins import lookup_join
from clientele.runtime import create_literal_df, materialize
from clientele.schemas import INT, LONG, struct

LATIN_LETTERS = "A-Za-zÀ-ÿ"
_LETTER_BATCH_SIZE = 2**17
_FILTER_HITS_SCHEMA = struct(word_no=LONG, place=INT, hash=LONG)


@dataclass(frozen=True)
class VariantSettings:
    """Minimum word length and count, and the minimum frequency ratio of canonical form to variant.

    ``broadcast_bytes`` limits the size of the filters broadcast at once, at four bytes per word. A
    larger vocabulary is probed in several passes, with the same result.
    """

    least_length: int = 7
    least_count: int = 2
    ratio: float = 10
    broadcast_bytes: int = 16 * 2**20

    def __post_init__(self):
        if self.least_length < 1 or self.ratio <= 1 or self.broadcast_bytes < 8:
            raise ValueError(
                "words need a letter, forms a ratio above 1, and a pass one block"
            )


DEFAULT_VARIANT_SETTINGS = VariantSettings()


def extract_words(
    docs: DataFrame, least_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id, word`` for every maximal run of at least ``least_length`` ``letters``.

    Only A to Z are lowercased. Null or empty texts produce no words, long texts are not truncated,
    and duplicate rows each count. Columns other than ``doc_id`` and ``text`` are always ignored.
    """
    matches = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{least_length},}}+"), 0)
    raw_word = F.col("run")
    is_ascii = F.length(raw_word) == F.octet_length(raw_word)
    ascii_lowercased = F.translate(
        raw_word, string.ascii_uppercase, string.ascii_lowercase
    )
    word = F.when(is_ascii, F.lower(raw_word)).otherwise(ascii_lowercased).alias("word")
    return (
        select_texts(docs)
        .select("doc_id", F.explode(matches).alias("run"))
        .select("doc_id", word)
    )


def group_variants(
    occurrences: DataFrame, settings: VariantSettings = DEFAULT_VARIANT_SETTINGS
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for each distinct word meeting the thresholds.

    ``occurrences`` has one row per occurrence of a ``word``. Other columns and null or empty words
    are ignored. ``n_near`` counts the neighbors one code point insertion, deletion or substitution
    away. The canonical ``form`` is the most frequent neighbor (ties go to the first in sort order),
    if it is at least ``ratio`` times as frequent as the word; otherwise ``form`` and ``form_n`` are
    null. ``root`` is found by following forms transitively. Words of any length are compared in
    full, and empty input returns an empty result.
    """
    configure_arrow_batch_size(occurrences.sparkSession)
    vocabulary = _build_vocabulary(occurrences, settings)
    pairs = find_single_edit_pairs(vocabulary, settings.broadcast_bytes)
    words = materialize(_with_canonical_forms(vocabulary, pairs, settings.ratio))
    with_roots = words.join(_resolve_roots(words), "word", "left")
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _build_vocabulary(occurrences: DataFrame, settings: VariantSettings) -> DataFrame:
    """Return ``word, n, length, hash, word_no``. Frequent words are pre-aggregated map-side."""

    def add_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, code_points in _iter_letter_batches(batches):
            yield batch.append_column(
                "hash", pa.array(code_points.word_hashes.view(np.int64))
            )

    words = occurrences.select(F.make_valid_utf8("word").alias("word"))
    counts = (
        words.filter(F.length("word") >= settings.least_length).groupBy("word").count()
    )
    frequent_words = counts.filter(F.col("count") >= settings.least_count).toDF(
        "word", "n"
    )
    derived_columns = {
        "length": F.length("word"),
        "word_no": F.monotonically_increasing_id(),
    }
    hashed_words = frequent_words.mapInArrow(
        add_hashes, "word string, n long, hash long"
    )
    return materialize(hashed_words.withColumns(derived_columns))


def find_single_edit_pairs(vocabulary: DataFrame, broadcast_bytes: int) -> DataFrame:
    """Return each word pair at edit distance one once, as ``word, n`` structs ``a`` and ``b``."""
    layout = FilterLayout(dict(vocabulary.groupBy("length").count().collect()))
    letters = vocabulary.select(F.explode(F.split("word", ""))).distinct().collect()
    alphabet = sorted(ord(letter) for (letter,) in letters)
    blocks_per_pass = broadcast_bytes // 8
    hit_dfs = (
        _probe_filters(
            vocabulary,
            alphabet,
            _build_filters(vocabulary, layout, start, start + blocks_per_pass),
        )
        for start in range(0, layout.blocks, blocks_per_pass)
    )
    empty_df = create_literal_df(vocabulary.sparkSession, [], _FILTER_HITS_SCHEMA)
    entry = F.struct("word", "n")
    a = F.col("a.word")
    b = F.col("b.word")
    a_without_char, b_without_char = (
        F.overlay(word, F.lit(""), F.col("place") + 1, 1) for word in (a, b)
    )
    return (
        reduce(DataFrame.union, hit_dfs, empty_df)
        .join(vocabulary.select("hash", entry.alias("b")), "hash")
        .join(vocabulary.select("word_no", entry.alias("a")), "word_no")
        .filter((a_without_char == b) | ((a_without_char == b_without_char) & (a != b)))
        .select("a", "b")
    )


def _build_filters(
    vocabulary: DataFrame, layout: FilterLayout, start: int, end: int
) -> FilterWindow:
    """Build Bloom filter blocks ``[start, end)`` on executors and collect them to the driver."""

    def compute_block_bits(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["hash"].to_numpy().view(np.uint64)
            block_indices = compute_block_indices(
                hashes, *layout.filters_of(batch["length"].to_numpy())
            )
            yield pa.record_batch(
                {
                    "block": block_indices,
                    "bits": compute_block_masks(hashes).view(np.int64),
                }
            )

    words = vocabulary.filter(
        F.col("length").between(*layout.lengths_within(start, end))
    )
    block_bits = (
        words.select("length", "hash")
        .mapInArrow(compute_block_bits, "block long, bits long")
        .filter(F.col("block").between(start, end - 1))
        .groupBy("block")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    blocks = np.zeros(min(end, layout.blocks) - start, np.uint64)
    blocks[block_bits["block"].to_numpy() - start] = (
        block_bits["bits"].to_numpy().view(np.uint64)
    )
    return FilterWindow(layout, start, blocks)


def _probe_filters(
    vocabulary: DataFrame, alphabet: list[int], window: FilterWindow
) -> DataFrame:
    """Return ``word_no, place, hash`` for every edit that passes a Bloom filter in ``window``."""
    layout, start, blocks = window
    min_length, max_length = layout.lengths_within(start, start + len(blocks))
    broadcast_blocks = vocabulary.sparkSession.sparkContext.broadcast(blocks)

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_window = FilterWindow(layout, start, broadcast_blocks.value)
        for batch, code_points in _iter_letter_batches(batches):
            edit_indices, hashes = map(
                np.concatenate,
                zip(*generate_candidate_edits(code_points, alphabet, local_window)),
            )
            word_ids = batch["word_no"].take(code_points.owner[edit_indices])
            positions = code_points.place[edit_indices]
            columns = [word_ids, positions.astype(np.int32), hashes.view(np.int64)]
            yield pa.record_batch(columns, _FILTER_HITS_SCHEMA.names)

    probe_words = vocabulary.filter(F.col("length").between(min_length, max_length + 1))
    hits = materialize(
        probe_words.select("word", "word_no").mapInArrow(probe, _FILTER_HITS_SCHEMA)
    )
    broadcast_blocks.unpersist()
    return hits


def _iter_letter_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, CodePoints]]:
    for batch in batches:
        for rows in iter_row_slices(batch["word"], _LETTER_BATCH_SIZE):
            yield batch[rows], CodePoints(batch["word"][rows])


def _with_canonical_forms(
    vocabulary: DataFrame, pairs: DataFrame, min_ratio: float
) -> DataFrame:
    def build_neighbor_struct(source: str, neighbor: str):
        rank = F.struct((-F.col(f"{neighbor}.n")).alias("rarity"), f"{neighbor}.word")
        return F.struct(f"{source}.word", rank.alias("rank"))

    neighbor_stats = (
        pairs.select(
            F.inline(
                F.array(
                    build_neighbor_struct("a", "b"), build_neighbor_struct("b", "a")
                )
            )
        )
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min("rank").alias("best"))
    )
    best_count = -F.col("best.rarity")
    has_canonical_form = best_count >= min_ratio * F.col("n")
    return vocabulary.join(neighbor_stats, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_canonical_form, F.col("best.word")).alias("form"),
        F.when(has_canonical_form, best_count).alias("form_n"),
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Return ``word, root`` for the words with a canonical form, using pointer jumping."""
    edges = words.dropna(subset="form").select("word", F.col("form").alias("root"))
    while True:
        next_hops = materialize(
            lookup_join(edges, edges.toDF("root", "further"), "root")
        )
        if next_hops.dropna(subset="further").isEmpty():
            return edges
        edges = next_hops.select("word", F.coalesce("further", "root").alias("root"))
