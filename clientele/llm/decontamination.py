"""Detect benchmark contamination in a corpus using spaced seeds (Ma, Tromp and Li, 2002).

Uses only built-in Spark functions. A mask such as ``1011101`` hashes the tokens at its 1 positions
and ignores the rest, so the hash tolerates substitutions at the 0 positions. Both sides are hashed
with every mask at every position and joined on the hash. Each hit is then verified by comparing the
surrounding tokens.

A small benchmark is broadcast, and hits are verified in the scan stage. For a large benchmark, only
a Bloom filter is broadcast, and the few corpus seeds that pass it are shuffled for the join. In
both cases most corpus seeds (there are several per word) are never shuffled.

A phrase shared by many items would cause a many-to-many join explosion. Hits on such a *hot* seed
are therefore joined a second time, on the seed plus one context token, which finds the items that
share an uncommon token with the hit. A passage common to many items is matched once for the whole
group.
"""

import functools
import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.functions.values import collection_literal
from clientele.llm.documents import join_findings, select_keyed_texts, sanitize_text
from clientele.llm.spans import indices, let, merge_spans
from clientele.operators.joins import lookup_join
from clientele.runtime import materialize

# A seed and its context tokens take about 300 bytes.
MAX_BROADCAST_SEEDS = 400_000
# A Bloom filter uses one 64-bit word per two seeds, and each broadcast word takes about 40 bytes.
SEEDS_PER_FILTER = 8_000_000
_BITS_PER_SEED = 4
_TEXT_PADDING, _ITEM_PADDING = 0, 1
# Chinese and Japanese have no spaces, so each of their characters is a token.
_TOKEN_PATTERN = r"[\x{3040}-\x{9FFF}]|[\p{L}\p{N}\p{M}&&[^\x{3040}-\x{9FFF}]]+"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Configuration for spaced-seed matching.

    An overlap is ``window`` aligned tokens with at most ``substitutions`` mismatches. The defaults
    cover any exact 13-gram match. A shorter item is treated as a single window with proportionally
    fewer substitutions. An item under ``shortest_item`` tokens is too short for the masks and must
    match in full. ``masks`` that could miss an overlap raise ``ValueError``.

    Very short items occur in clean text by chance, so an overlap under ``convicting`` tokens is
    reported but does not count as contamination. A passage shared by more than ``crowd`` items is
    reported only under the smallest ``item_id``.
    """

    masks: tuple[str, ...] = ("1011101", "10100111")
    window: int = 16
    substitutions: int = 3
    shortest_item: int = 8
    convicting: int = 5
    crowd: int = 32

    def __post_init__(self):
        if (
            not 0 < self.shortest_item <= self.window
            or not 0 <= self.substitutions < self.window
        ):
            raise ValueError("shortest_item and substitutions must fit in the window")
        for size in range(self.shortest_item, self.window + 1):
            seeds = [
                {start + offset for offset in _mask_offsets(mask)}
                for mask in self.masks
                for start in range(size - len(mask) + 1)
            ]
            for mismatches in itertools.combinations(
                range(size), size * self.substitutions // self.window
            ):
                if not any(seed.isdisjoint(mismatches) for seed in seeds):
                    raise ValueError(
                        f"the masks miss {size} tokens with changes at {mismatches}"
                    )

    @property
    def margin(self) -> int:
        """Maximum offset of a hit from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SpacedSeeds = SpacedSeeds(),
    most_broadcast: int = MAX_BROADCAST_SEEDS,
    seeds_per_filter: int = SEEDS_PER_FILTER,
) -> DataFrame:
    """Find the token spans in each document that overlap a benchmark item.

    Returns ``doc_id, text_key, item_id, start, end, n_items``. ``n_items`` is 1, or the group size
    if the item represents a group that shares a common passage. Every overlapping token is
    reported, as is every item that shares more than such a common passage with a document.

    ``benchmark`` must have ``item_id`` and ``text``. Tokens are lowercased runs of letters and
    digits, so matching ignores case, whitespace and punctuation. Null and empty texts never match.
    Null IDs are preserved, and duplicate rows are reported once. If either input is empty, the
    result is empty. Texts are never truncated, and other columns are ignored regardless of name.

    A benchmark with more than ``most_broadcast`` seeds is not broadcast, and requires one corpus
    scan per ``seeds_per_filter`` seeds. Neither limit affects the result.
    """
    items = benchmark.select("item_id", sanitize_text().alias("text"))
    items = _tokenize(items, config, _ITEM_PADDING)
    short_items = items.filter(F.col("n_tokens").between(1, config.shortest_item - 1))
    exact_masks = [
        "1" * size
        for (size,) in sorted(short_items.select("n_tokens").distinct().collect())
    ]
    index, refined_index = _build_seed_indexes(items, config, exact_masks)
    join_index = functools.partial(
        _hits, most_broadcast=most_broadcast, per_filter=seeds_per_filter
    )
    corpus = _explode_seeds(
        _tokenize(select_keyed_texts(docs), config, _TEXT_PADDING), config, exact_masks
    )
    hits = join_index(
        corpus.drop("n_tokens", "mask_no"), index, _context_tokens(config)
    )

    keys = ["doc_id", "text_key", "item_id", "n_items"]
    if refined_index is None:
        overlaps = hits.select(*keys, F.inline(_verify_overlap(config)))
    else:
        is_hot = F.col("size") == 0
        checked_hits = hits.withColumn(
            "spans", F.when(~is_hot, _verify_overlap(config))
        )
        # Verify hits in a single pass, keeping confirmed overlaps and hot seeds to join again.
        exploded_span = F.explode(
            F.when(is_hot, F.array(F.lit(None))).otherwise(F.col("spans"))
        )
        checked_hits = materialize(
            checked_hits.select("*", exploded_span.alias("span")).drop(
                "spans", "item_tokens"
            )
        )
        hot_hits = checked_hits.filter(is_hot).select(
            "doc_id", "text_key", "position", "seed", "tokens"
        )
        refined_hits = join_index(
            _refine_seeds(hot_hits, "tokens"), refined_index, F.col("tokens")
        )
        overlaps = checked_hits.filter(~is_hot).select(*keys, "span.*")
        overlaps = overlaps.union(
            refined_hits.select(*keys, F.inline(_verify_overlap(config)))
        )
    merged = merge_spans(materialize(overlaps).distinct(), keys)
    return merged.select(*keys[:-1], "start", "end", "n_items")


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and all benchmark ``overlaps`` for each row."""
    joined, overlaps_col = join_findings(
        docs, materialize(find_benchmark_overlaps(docs, benchmark, config))
    )
    contaminated = _is_contaminated(F.col(overlaps_col), config).alias("contaminated")
    return joined.select("doc_id", contaminated, F.col(overlaps_col).alias("overlaps"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that ``mark_contaminated`` would flag, preserving all input columns."""
    joined, overlaps_col = join_findings(
        docs, materialize(find_benchmark_overlaps(docs, benchmark, config))
    )
    return joined.filter(~_is_contaminated(F.col(overlaps_col), config)).drop(
        overlaps_col
    )


def _is_contaminated(overlaps: Column, config: SpacedSeeds) -> Column:
    return F.exists(
        overlaps, lambda overlap: overlap["end"] - overlap["start"] >= config.convicting
    )


def _tokenize(rows: DataFrame, config: SpacedSeeds, padding: int) -> DataFrame:
    """Replace ``text`` with its hashed ``tokens`` and add ``n_tokens``.

    Tokens are padded at both ends. The corpus and the benchmark use different ``padding`` values,
    so padding never counts as a match.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN_PATTERN), 0)
    left_pad, right_pad = (
        F.array_repeat(F.lit(padding).cast("long"), n)
        for n in (config.margin, config.window)
    )
    tokens = F.concat(
        left_pad, F.transform(words, lambda word: F.xxhash64(word)), right_pad
    )
    n_tokens = F.size("tokens") - config.margin - config.window
    return (
        rows.withColumn("tokens", tokens).drop("text").withColumn("n_tokens", n_tokens)
    )


def _explode_seeds(
    rows: DataFrame, config: SpacedSeeds, exact_masks: Sequence[str]
) -> DataFrame:
    """Emit one ``seed`` row per token ``position`` and ``mask_no``. Exact masks come first."""

    def hash_seed(mask: str) -> Column:
        selected_tokens = (
            F.col("tokens")[F.col("position") + (config.margin + o)]
            for o in _mask_offsets(mask)
        )
        return F.xxhash64(F.lit(int(mask, 2)), *selected_tokens)

    positions = rows.select(
        "*", F.explode(indices(F.col("n_tokens"))).alias("position")
    )
    exploded_seeds = F.posexplode(
        F.array(*map(hash_seed, [*exact_masks, *config.masks]))
    )
    return positions.select("*", exploded_seeds.alias("mask_no", "seed"))


def _build_seed_indexes(
    items: DataFrame, config: SpacedSeeds, exact_masks: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Build the primary and refined indexes from ``seed`` to the items' context tokens.

    The refined index is ``None`` if there are no hot seeds. In the primary index, each hot seed has
    a sentinel entry with ``size`` 0. It also has one entry per set of common context tokens that
    could form an overlap on its own, with the remaining tokens masked out.
    """
    size = F.least("n_tokens", F.lit(config.window)).alias("size")
    mask_size = F.get(
        collection_literal(list(map(len, exact_masks)), "array<int>"), F.col("mask_no")
    )
    is_exact = (F.col("position") == 0) & (mask_size == F.col("n_tokens"))
    is_spaced = mask_size.isNull() & (F.col("n_tokens") >= config.shortest_item)
    entries = materialize(
        _explode_seeds(items, config, exact_masks)
        .filter(is_exact | is_spaced)
        .select("seed", "item_id", size, _context_tokens(config).alias("item_tokens"))
        .distinct()
        .withColumn("n_items", F.lit(1).cast("long"))
    )
    if _find_hot_seeds(entries, config).isEmpty():
        return entries, None

    flagged_entries = materialize(
        lookup_join(entries, _find_hot_seeds(entries, config), "seed")
    )
    hot_entries = (
        flagged_entries.filter("crowded")
        .drop("crowded")
        .withColumn("first_seed", F.col("seed"))
    )
    refined_entries = materialize(
        _refine_seeds(hot_entries, "item_tokens").filter(
            F.col("token") != _ITEM_PADDING
        )
    )
    refined_entries = materialize(
        lookup_join(refined_entries, _find_hot_seeds(refined_entries, config), "seed")
    )
    common_tokens = refined_entries.filter("crowded").groupBy(
        "first_seed", "item_id", "size", "item_tokens"
    )
    masked_tokens = F.transform(
        "item_tokens",
        lambda token, i: F.when(F.array_contains("places", i), token).otherwise(
            _ITEM_PADDING
        ),
    )
    group_entries = (
        common_tokens.agg(F.collect_list("place").alias("places"))
        .filter(F.size("places") >= _min_matching_tokens(config))
        .groupBy(
            F.col("first_seed").alias("seed"),
            "size",
            masked_tokens.alias("item_tokens"),
        )
        .agg(F.min("item_id").alias("item_id"), F.count("*").alias("n_items"))
    )
    sentinels = hot_entries.select("seed", F.lit(0).alias("size")).distinct()
    base_index, refined_index = (
        df.filter("crowded IS NULL").select(*entries.columns)
        for df in (flagged_entries, refined_entries)
    )
    return materialize(
        base_index.unionByName(group_entries).unionByName(sentinels, True)
    ), materialize(refined_index)


def _find_hot_seeds(entries: DataFrame, config: SpacedSeeds) -> DataFrame:
    is_hot = (F.count("*") > config.crowd).alias("crowded")
    return entries.groupBy("seed").agg(is_hot).filter("crowded")


def _refine_seeds(rows: DataFrame, around: str) -> DataFrame:
    """Emit one row per context ``token``, rehashing ``seed`` with the token and its position."""
    exploded = rows.select("*", F.posexplode(around).alias("place", "token"))
    return exploded.withColumn("seed", F.xxhash64("seed", "place", "token"))


def _hits(
    corpus: DataFrame,
    index: DataFrame,
    around: Column,
    most_broadcast: int,
    per_filter: int,
) -> DataFrame:
    """Join ``corpus`` to ``index`` on ``seed``, setting ``tokens`` to the ``around`` context."""
    if (n_seeds := index.count()) <= most_broadcast:
        return corpus.join(F.broadcast(index), "seed").withColumn("tokens", around)
    filtered_shards = _apply_bloom_filters(corpus, index, n_seeds, per_filter)
    materialized_shards = (
        materialize(rows.withColumn("tokens", around)) for rows in filtered_shards
    )
    candidates = functools.reduce(DataFrame.unionByName, materialized_shards)
    return lookup_join(candidates, index, "seed").filter("size IS NOT NULL")


def _apply_bloom_filters(
    corpus: DataFrame, index: DataFrame, n_seeds: int, seeds_per_filter: int
) -> Iterator[DataFrame]:
    """For each shard of seeds, yield the corpus rows that pass a Bloom filter of ``index``.

    All bits of a seed fall in one 64-bit word, so a filter is a table of words and each probe is a
    single lookup.
    """
    n_filters = math.ceil(n_seeds / seeds_per_filter)
    shard = F.pmod(F.xxhash64("seed"), F.lit(n_filters))
    word_index = F.pmod(
        F.shiftright("seed", 6 * _BITS_PER_SEED),
        F.lit(math.ceil(n_seeds / n_filters / 2)),
    )
    bit_positions = (
        F.shiftright("seed", 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_SEED)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    bitmask = functools.reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    might_contain = (word_index == F.col("word")) & (
        F.col("bits").bitwiseAND(bitmask) == bitmask
    )
    for shard_id in range(n_filters):
        seeds_by_word = index.filter(shard == shard_id).groupBy(
            word_index.alias("word")
        )
        bloom_filter = F.broadcast(seeds_by_word.agg(F.bit_or(bitmask).alias("bits")))
        yield corpus.filter(shard == shard_id).join(bloom_filter, might_contain, "semi")


def _context_tokens(config: SpacedSeeds) -> Column:
    """Return the token slice covering every window that can contain a hit at ``position``."""
    return F.slice("tokens", F.col("position") + 1, config.margin + config.window)


def _min_matching_tokens(config: SpacedSeeds) -> Column:
    """Return the number of tokens that must match in a window of ``size`` tokens."""
    return F.col("size") - F.floor(
        F.col("size") * config.substitutions / config.window
    ).cast("int")


def _verify_overlap(config: SpacedSeeds) -> Column:
    """Return an array with the span covering a hit's overlaps, or an empty array if it has none."""
    size = F.col("size")
    min_matches = _min_matching_tokens(config)
    offsets = F.sequence(F.lit(0), F.lit(config.margin + config.window - 1))
    context_start = F.col("position") - config.margin

    def find_span(matches: Column) -> Column:
        def build_span(starts: Column) -> Column:
            first = matches[F.array_min(starts)]
            last = matches[F.array_max(starts) + min_matches - 1]
            span = F.struct(
                (context_start + first).alias("start"),
                (context_start + last + 1).alias("end"),
            )
            return F.when(F.size(starts) > 0, F.array(span)).otherwise(F.array())

        candidates = indices(F.size(matches) - min_matches + 1)
        return let(
            F.filter(
                candidates, lambda i: matches[i + min_matches - 1] - matches[i] < size
            ),
            build_span,
        )

    return let(
        F.filter(offsets, lambda i: F.col("tokens")[i] == F.col("item_tokens")[i]),
        find_span,
    )
