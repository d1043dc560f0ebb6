"""Train a hierarchical Pitman-Yor language model on a corpus and score that corpus (Teh, 2006).

Each context word has a Chinese restaurant process whose customers are the words that follow it.
Each table is in turn a customer of a parent restaurant shared by all contexts. Gibbs sweeps
resample the seating arrangements at both levels, and a token's probability is its predictive
probability averaged over the samples.

All training tokens are counted by exact spelling, with no pruning. The corpus is shuffled once, as
distinct bigrams. Each sweep then needs two small shuffles, between the blocks that resample bigrams
and the shards that store per-word totals. The parent distribution is held fixed within a sweep, as
is usual in distributed Gibbs sampling (Newman et al., 2009).
"""

import dataclasses
import functools
import math
from collections.abc import Callable

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from clientele.llm.documents import configure_arrow_batch_size, select_texts
from clientele.llm.pair_grid import CHUNK_BITS, Grid, send_pairs
from clientele.llm.parcels import MESSAGE_SCHEMA, messages_to_table, group_by_topic
from clientele.llm.seating import ParentCounts, PitmanYor, Sweep
from clientele.runtime import materialize

TEXT_BYTES_PER_BLOCK = 16 * 2**20
TOKENS_PER_CHUNK = 3_000_000
# Above this many blocks, a chunk has fewer than 100 distinct bigrams per block.
MAX_DIRECT_BLOCKS = 128**2
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def score_texts(
    docs: DataFrame,
    held_out: Column,
    model: PitmanYor = PitmanYor(),
    text_bytes_per_block: int = TEXT_BYTES_PER_BLOCK,
    chunk_tokens: int = TOKENS_PER_CHUNK,
    most_direct_blocks: int = MAX_DIRECT_BLOCKS,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false, then score every row.

    Tokens are a text's words, with A to Z lowercased, plus one end token. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score``
    (the text's log10 probability), ``base_score`` (the same under an add-one unigram model) and
    ``perplexity``. Each out-of-vocabulary word gets the probability of one extra vocabulary entry.

    Null or empty text yields only the end token. A null ``held_out`` is treated as true. Duplicate
    rows and rows with a null id are counted and scored normally. With no training rows, every token
    is out of vocabulary and all scores are 0. An empty corpus returns no rows. Long texts are not
    truncated, and other columns are ignored regardless of their names.

    The last three parameters only control partitioning and do not affect the scores.
    """
    configure_arrow_batch_size(docs.sparkSession)
    corpus = select_texts(docs, F.coalesce(~held_out, F.lit(False)).alias("trains"))
    total_bytes = corpus.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    grid_side = math.ceil(
        math.sqrt(max(total_bytes / text_bytes_per_block, parallelism))
    )
    grid = Grid(grid_side, relayed=grid_side**2 > most_direct_blocks)
    router = _MessageRouter(partitions=grid.side**2)
    sweep = Sweep(model, grid)
    try:
        # Sort so that a retried task produces the same chunks.
        sorted_corpus = corpus.sortWithinPartitions("doc_id", "text", "trains")
        emit_pairs = functools.partial(send_pairs, grid=grid, chunk_tokens=chunk_tokens)
        messages = router.keep(sorted_corpus.mapInArrow(emit_pairs, MESSAGE_SCHEMA))
        layouts = _filter_by_topic(messages, "layout")
        if grid.relayed:
            messages = router.keep(
                router.deliver(sweep.relay_pairs, _filter_by_topic(messages, "pairs"))
            )
        pairs = _filter_by_topic(messages, "pairs")
        static_messages = router.keep(
            router.deliver(sweep.open_shard, router.deliver(sweep.open_block, pairs))
        )
        repeated = _filter_by_topic(static_messages, "repeated")
        ledgers = _filter_by_topic(static_messages, "ledger")

        state = materialize(router.deliver(sweep.tally, ledgers))
        sweep = _advance_sweep(sweep, state)
        for _ in range(model.burn_in + model.samples):
            resampled = router.deliver(
                sweep.reseat, repeated, _filter_by_topic(state, "weights", "seatings")
            )
            state = materialize(router.deliver(sweep.tally, ledgers, resampled))
            sweep = _advance_sweep(sweep, state)

        seatings = _filter_by_topic(state, "seatings")
        table_counts = router.deliver(sweep.report_samples, repeated, seatings)
        totals = router.deliver(sweep.tally_samples, ledgers, table_counts)
        predictions = router.deliver(sweep.predict, pairs, totals.union(seatings))
        if grid.relayed:
            predictions = router.deliver(
                sweep.relay_scores, _filter_by_topic(messages, "layout"), predictions
            )
        scores = materialize(
            router.deliver(sweep.score_documents, layouts, predictions, _SCORES_SCHEMA)
        )
    finally:
        router.release()
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


class _MessageRouter:
    """Groups messages by address. Reused ones are cached after partitioning to avoid a reshuffle.

    Partitions that do not fit in memory are reread from shuffle files, so the cache uses no disk.
    """

    def __init__(self, partitions: int):
        self._partitions = partitions
        self._kept: list[DataFrame] = []

    def keep(self, messages: DataFrame) -> DataFrame:
        self._kept.append(self._dealt(messages).persist(StorageLevel.MEMORY_ONLY))
        self._kept[-1].count()
        return self._kept[-1]

    def deliver(
        self,
        handler: Callable,
        messages: DataFrame,
        other_messages: DataFrame | None = None,
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Call ``handler(address, messages_by_topic)`` for every address in either DataFrame."""

        def run_handler(key: tuple, *tables: pa.Table) -> pa.Table:
            result = handler(key[0].as_py(), group_by_topic(*tables))
            return result if isinstance(result, pa.Table) else messages_to_table(result)

        if other_messages is None:
            return self._grouped(messages).applyInArrow(
                lambda key, table: run_handler(key, table), schema
            )
        cogrouped = self._grouped(messages).cogroup(self._grouped(other_messages))
        return cogrouped.applyInArrow(
            lambda key, left, right: run_handler(key, left, right), schema
        )

    def release(self) -> None:
        for messages in reversed(self._kept):
            messages.unpersist()

    def _dealt(self, messages: DataFrame) -> DataFrame:
        """Partition addresses round-robin. They are few and large, so hashing would cause skew."""
        address_index = F.shiftright("to", CHUNK_BITS) + F.col("to") % 2**CHUNK_BITS
        partition_id = (address_index % self._partitions).cast("int")
        return messages.withColumn("slot", partition_id).repartitionById(
            self._partitions, "slot"
        )

    def _grouped(self, messages: DataFrame) -> GroupedData:
        return (
            messages if "slot" in messages.columns else self._dealt(messages)
        ).groupBy("to", "slot")


def _filter_by_topic(messages: DataFrame, *topics: str) -> DataFrame:
    return messages.filter(F.col("topic").isin(*topics))


def _advance_sweep(sweep: Sweep, state: DataFrame) -> Sweep:
    """Return the next sweep, summing the four parent counts that each shard reports as text."""
    shard_counts = F.split(F.col("content").cast("string"), " ").cast("array<long>")
    totals = (
        _filter_by_topic(state, "parent")
        .agg(*(F.sum(shard_counts[i]) for i in range(4)))
        .first()
    )
    parent_counts = ParentCounts(*(total or 0 for total in totals))
    return dataclasses.replace(sweep, parents=(*sweep.parents, parent_counts))
