"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Documents longer than a sequence are first split into full windows. Remainders and shorter documents
are never split. Each task packs its own documents in pools of a few thousand sequences, which keeps
padding to a fraction of a percent without shuffling any tokens.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.best_fit import best_fit_decreasing
from clientele.llm.documents import configure_arrow_batch_size, select_texts
from clientele.llm.tokenizing import Vocabulary
from clientele.llm.words import lengths_to_offsets, release_memory, split_batches

ID_TYPE = np.dtype("<u4")
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_IDS_PER_BATCH = 2**20


@dataclass(frozen=True)
class PackingConfig:
    """``end_id`` is appended to each document. A task buffers about ``pool_tokens`` token ids."""

    window: int = 2048
    end_id: int = 1
    padding_id: int = 0
    pool_tokens: int = 2**24

    def __post_init__(self):
        if self.window < 1 or self.pool_tokens < 1:
            raise ValueError("window and pool_tokens must be at least 1")


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents, returning one ``sequence_id, ids, pieces`` row per sequence.

    ``ids`` holds ``window`` little-endian uint32 token ids, right-padded. Each piece has
    ``doc_id, start, length, doc_tokens, offset``, where ``start`` is relative to the document and
    ``offset`` to the sequence. Sequence ids are unique but not consecutive.

    Every row is packed, including duplicates and rows with a null id. Null or empty text yields only
    the end token. Pieces of equal length are placed in input order. An empty corpus returns no rows.
    A text longer than the window fills whole sequences first and is not truncated. Other columns
    are ignored regardless of their names.
    """
    configure_arrow_batch_size(docs.sparkSession)
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.read()}
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in vocab_broadcast.value:
            vocab_broadcast.value["encoder"] = vocabulary.encoder(
                vocab_broadcast.value["definition"]
            )
        encoder = vocab_broadcast.value["encoder"]
        pool = _DocumentPool(config)
        for batch in split_batches(batches):
            pool.add(batch["doc_id"], *encoder.encode(batch["text"]))
            release_memory()
            if pool.tokens >= config.pool_tokens:
                yield from pool.sequences()
                pool = _DocumentPool(config)
        if pool.tokens:
            yield from pool.sequences()

    piece_schema = ", ".join(f"{name}: long" for name in _PIECE_FIELDS)
    sequences = select_texts(docs).mapInArrow(
        pack_partition, f"ids binary, pieces array<struct<{piece_schema}>>"
    )
    return sequences.select(
        F.monotonically_increasing_id().alias("sequence_id"), "ids", "pieces"
    )


def build_piece_index(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its slice of the sequence's ``ids`` and their CRC-32."""
    byte_offset, byte_length = (
        F.col(name).cast("int") * ID_TYPE.itemsize for name in ("offset", "length")
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    pieces = pieces.withColumn("ids", F.substring("ids", byte_offset + 1, byte_length))
    placement_columns = "doc_tokens", "sequence_id", "offset"
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        *placement_columns,
        "ids",
    )


class _DocumentPool:
    """A buffer of tokenized documents that are packed together."""

    def __init__(self, config: PackingConfig):
        self._packing = config
        self._doc_ids: list[pa.Array] = []
        self._documents: list[np.ndarray] = []
        self.tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        ids_with_eos = np.insert(
            token_ids, np.cumsum(token_counts), self._packing.end_id
        )
        ids_with_eos = ids_with_eos.astype(np.min_scalar_type(ids_with_eos.max()))
        # Copy the ids, since a slice would keep the whole batch of texts in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._documents += np.split(ids_with_eos, np.cumsum(token_counts + 1)[:-1])
        self.tokens += len(ids_with_eos)

    def sequences(self) -> Iterator[pa.RecordBatch]:
        window = self._packing.window
        doc_lengths = np.array([len(document) for document in self._documents])
        first_piece = lengths_to_offsets(-(-doc_lengths // window))
        doc_index = np.repeat(np.arange(len(doc_lengths)), np.diff(first_piece))
        start = (np.arange(len(doc_index)) - first_piece[doc_index]) * window
        length = np.minimum(doc_lengths[doc_index] - start, window)
        sequence_index, offset = best_fit_decreasing(length, window)

        pieces = np.stack(
            [sequence_index, doc_index, start, length, doc_lengths[doc_index], offset]
        )
        pieces = pieces[:, np.lexsort((offset, sequence_index))]
        batch_index = pieces[0] // max(1, _IDS_PER_BATCH // window)
        doc_ids = pa.concat_arrays(self._doc_ids)
        for batch_pieces in np.split(
            pieces, np.flatnonzero(np.diff(batch_index)) + 1, axis=1
        ):
            yield self._fill(batch_pieces, doc_ids)

    def _fill(self, pieces: np.ndarray, doc_ids: pa.Array) -> pa.RecordBatch:
        rows = pieces[0] - pieces[0, 0]
        token_ids = np.full(
            (rows[-1] + 1, self._packing.window), self._packing.padding_id, ID_TYPE
        )
        for row, (doc_index, start, length, _, offset) in zip(
            rows, pieces[1:].T.tolist()
        ):
            token_ids[row, offset : offset + length] = self._documents[doc_index][
                start : start + length
            ]
        piece_structs = pa.StructArray.from_arrays(
            [doc_ids.take(pieces[1]), *pieces[2:]], _PIECE_FIELDS
        )
        piece_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows)), piece_structs
        )
        return pa.record_batch(
            [pa.array([row.tobytes() for row in token_ids]), piece_lists],
            ["ids", "pieces"],
        )
