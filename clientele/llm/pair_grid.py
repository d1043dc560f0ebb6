"""Partition and route a corpus's bigrams so that frequent words or pairs do not cause task skew.

Pairs are partitioned into a square grid of *blocks*: the context's hash selects the row, and the
hash of the dish (the next word, in Chinese restaurant process terms) selects the column. Even the
most frequent word is therefore spread over a whole row and column. Each word's totals are stored
in one *shard*, which exchanges messages only with that row or column. Documents are read in
*chunks*, and each chunk deduplicates its pairs before sending them.

The numbers of chunks and blocks both grow with the corpus, so in a large grid a chunk would send
a tiny message to every block. In that case it sends one message per row instead, to a *relay*
that merges messages from many chunks and forwards them to the row's blocks.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext

from clientele.llm.parcels import (
    Message,
    messages_to_table,
    encode_message,
    decode_payload,
)
from clientele.llm.words import lengths_to_offsets, split_batches, split_words

# Context of a text's first word, and the end-of-text token. Words never contain a space.
BOUNDARY_TOKEN = " "
CONTEXT, DISH = 0, 1
# A chunk's address stores its input partition ID above these low bits.
CHUNK_BITS = 32
_LOW_32_BITS_MASK = 2**32 - 1


@dataclass(frozen=True)
class Grid:
    """Address space: ``side**2`` each of blocks, context shards and dish shards, then the chunks.

    If the grid is ``relayed``, there is one relay per block, within the chunk address range.
    """

    side: int
    relayed: bool = False

    def role(self, address: int) -> int | None:
        """Return ``CONTEXT`` or ``DISH`` for a shard address, otherwise ``None``."""
        return {1: CONTEXT, 2: DISH}.get(address // self.side**2)

    def shards(self, words: pa.Array, role: int) -> np.ndarray:
        """Return each word's shard address, which modulo ``side`` is its row or column."""
        return (1 + role) * self.side**2 + hash_words(words) % self.side**2

    def chunk(self, partition_id: int, chunk_index: int) -> int:
        return 3 * self.side**2 + (partition_id << CHUNK_BITS) + chunk_index

    def first_stops(
        self, chunk: int, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Return the first-hop address (block or relay) for each of a chunk's pairs."""
        if not self.relayed:
            return rows * self.side + columns
        relay_index = ((chunk >> CHUNK_BITS) + (chunk & _LOW_32_BITS_MASK)) % self.side
        return (
            rows.astype(np.int64) * self.side
            + relay_index
            + self.chunk(0, 2 ** (CHUNK_BITS - 1))
        )


def hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.view(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh32_intdigest, word_bytes), np.int64, len(words))


def send_pairs(
    batches: Iterable[pa.RecordBatch], grid: Grid, chunk_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Convert ``doc_id, text, trains`` rows to ``pairs`` messages and one ``layout`` per chunk."""
    partition_id = TaskContext.get().partitionId()
    for chunk_index, chunk in enumerate(_iter_chunks(batches, chunk_tokens)):
        yield from messages_to_table(
            chunk.parcels(grid.chunk(partition_id, chunk_index), grid)
        ).to_batches()


def merge_vocabularies(
    vocabularies: list[pa.Array],
) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the deduplicated vocabulary and, for each input, its words' indices into it."""
    encoded = pa.concat_arrays(vocabularies).dictionary_encode()
    split_points = lengths_to_offsets(list(map(len, vocabularies)))[1:-1]
    return encoded.dictionary, np.split(encoded.indices.to_numpy(), split_points)


class Block:
    """The deduplicated pairs sent to a block, in an order that is independent of chunking.

    For each role, ``words`` lists the words by shard, ``shards`` holds each word's shard, and
    ``ends`` holds each pair's word index. ``customers`` counts each pair in the training texts,
    and ``asked`` maps each sender to the indices of the pairs it sent.
    """

    def __init__(self, payloads: dict[int, bytes], grid: Grid):
        decoded = [decode_payload(content) for content in payloads.values()]
        self.words, self.shards = [], []
        keys = np.zeros(sum(len(values["customers"]) for values in decoded), np.int64)
        for role, (vocab_key, ids_key) in enumerate(
            [("contexts", "context"), ("dishes", "dish")]
        ):
            words, id_maps = merge_vocabularies(
                [values.pop(vocab_key) for values in decoded]
            )
            shards = grid.shards(words, role)
            order = _argsort_by_group_and_word(words, shards)
            self.words.append(words.take(order))
            self.shards.append(shards[order])
            rank = _invert_permutation(order)
            local_ids = (
                np.cumsum(v[ids_key]) if role == CONTEXT else v[ids_key]
                for v in decoded
            )
            keys <<= 32
            keys |= np.concatenate(
                [rank[id_map][ids] for id_map, ids in zip(id_maps, local_ids)]
            )

        pairs, inverse = _unique_with_inverse(keys)
        self.ends = (pairs >> 32).astype(np.int32), (pairs & _LOW_32_BITS_MASK).astype(
            np.int32
        )
        counts = [values["customers"] for values in decoded]
        self.customers = np.bincount(inverse, np.concatenate(counts)).astype(np.int64)
        self.asked = dict(
            zip(
                payloads,
                np.split(inverse, lengths_to_offsets(list(map(len, counts)))[1:-1]),
            )
        )

    def by_block(self, sender: int, grid: Grid) -> tuple[np.ndarray, Iterator[Message]]:
        """Partition a relay's pairs by block. Return their send-order indices and the messages."""
        row, column = (
            shards[ids] % grid.side for shards, ids in zip(self.shards, self.ends)
        )
        return _dispatch_pairs(
            sender, row * grid.side + column, self.words, self.ends, self.customers
        )

    def by_shard(self, role: int) -> Iterator[tuple[int, slice]]:
        """Iterate over the shards that own words in ``words[role]``, each with its slice."""
        shards, starts = np.unique(self.shards[role], return_index=True)
        return zip(
            shards.tolist(), map(slice, starts, [*starts[1:], len(self.words[role])])
        )


class _Chunk:
    def __init__(self):
        self._doc_ids: list[int | None] = []
        self._vocabularies = [pa.array([BOUNDARY_TOKEN])]
        self._ids = []
        self._lengths = []
        self._trains = []
        self.tokens = 0

    def add(self, batch: pa.RecordBatch) -> None:
        words = split_words(pc.ascii_lower(batch["text"]))
        self._doc_ids += batch["doc_id"].to_pylist()
        self._trains.append(batch["trains"].to_numpy(zero_copy_only=False))
        self._vocabularies.append(words.vocabulary.cast(pa.string()))
        self._ids.append(words.ids)
        self._lengths.append(np.diff(words.bounds))
        self.tokens += len(words.ids) + len(batch)

    def parcels(self, address: int, grid: Grid) -> Iterator[Message]:
        words, grid_indices, tokens = self._numbered(grid)
        lengths = np.concatenate(self._lengths) + 1
        is_training = np.concatenate(self._trains)
        # The last text ends with the boundary token, which wraps around to precede the first text.
        pairs, inverse = _unique_with_inverse(
            np.roll(tokens, 1).astype(np.int64) << 32 | tokens
        )
        pair_counts = np.bincount(
            inverse[np.repeat(is_training, lengths)], minlength=len(pairs)
        )
        word_ids = (pairs >> 32).astype(np.int32), (pairs & _LOW_32_BITS_MASK).astype(
            np.int32
        )
        destinations = grid.first_stops(
            address, grid_indices[word_ids[CONTEXT]], grid_indices[word_ids[DISH]]
        )
        rank, messages = _dispatch_pairs(
            address, destinations, (words, words), word_ids, pair_counts
        )

        layout = {"doc_ids": self._doc_ids, "lengths": lengths, "trains": is_training}
        yield encode_message(address, address, "layout", pair=rank[inverse], **layout)
        yield from messages

    def _numbered(self, grid: Grid) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the sorted vocabulary, each word's row or column, and all tokens as word IDs."""
        words, (boundary, *id_maps) = merge_vocabularies(self._vocabularies)
        order = pc.sort_indices(words).to_numpy()
        rank = _invert_permutation(order)
        tokens = np.concatenate(
            [rank[id_map][ids] for id_map, ids in zip(id_maps, self._ids)]
        )
        tokens = np.insert(
            tokens, np.cumsum(np.concatenate(self._lengths)), rank[boundary[0]]
        )
        self._vocabularies, self._ids = [], []
        grid_indices = grid.shards(words, CONTEXT)[order] % grid.side
        return words.take(order), grid_indices.astype(np.int32), tokens


def _dispatch_pairs(
    sender: int,
    destinations: np.ndarray,
    words: Sequence,
    word_ids: Sequence,
    pair_counts: np.ndarray,
) -> tuple[np.ndarray, Iterator[Message]]:
    """Return send-order indices and one message per destination for context-sorted pairs."""
    offsets = destinations - destinations.min()
    order = np.argsort(offsets.astype(np.min_scalar_type(offsets.max())), kind="stable")

    def build_message(indices: np.ndarray) -> Message:
        (contexts, context), (dishes, dish) = (
            _unique_with_inverse(ids[indices]) for ids in word_ids
        )
        return encode_message(
            destinations[indices[0]],
            sender,
            "pairs",
            contexts=words[CONTEXT].take(contexts),
            dishes=words[DISH].take(dishes),
            context=np.diff(context, prepend=0),
            dish=dish,
            customers=pair_counts[indices],
        )

    return _invert_permutation(order), map(
        build_message, np.split(order, np.flatnonzero(np.diff(destinations[order])) + 1)
    )


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_tokens: int
) -> Iterator[_Chunk]:
    chunk = _Chunk()
    for batch in split_batches(batches):
        chunk.add(batch)
        if chunk.tokens >= chunk_tokens:
            yield chunk
            chunk = _Chunk()
    if chunk.tokens:
        yield chunk


def _argsort_by_group_and_word(words: pa.Array, groups: np.ndarray) -> np.ndarray:
    order = pc.sort_indices(words).to_numpy()
    return order[np.argsort(groups[order], kind="stable")]


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    return rank


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``np.unique`` with ``return_inverse``, in half the memory. Sorts ``keys`` in place."""
    order = np.argsort(keys)
    keys.sort()
    is_first = np.concatenate([[True], keys[1:] != keys[:-1]])
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return keys[is_first], inverse
