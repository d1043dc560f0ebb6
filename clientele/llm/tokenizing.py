"""Encode batches of texts to token ids, using a vocabulary file from the ``tokenizers`` library.

All three encoders return the same ids as the tokenizer itself. Each gains speed over the previous
one by making stronger assumptions about the tokenizer.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from clientele.llm.words import (
    lengths_to_offsets,
    iter_row_slices,
    sum_segments,
    split_words,
)

# Latin, Greek and Cyrillic letters that need no normalization and lowercase to a single letter.
PLAIN_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-Ωά-ώЀ-џ]"
_PUNCTUATION = ".,;:!?"
_JOINED_BYTES = 2**13
_WORD_CACHE_SIZE = 1_000_000
# Delimits words that are encoded in one call, so that the ids can be split by word.
_SEPARATOR = " \x01 "


class TextEncoder:
    """Encodes whole texts with any tokenizer, adding no special tokens."""

    def __init__(self, definition: str):
        # A task has one core, so the library's thread pool would only cost time and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count of each text."""
        encoded = self._encode_each(texts)
        return encoded.flatten().to_numpy(), encoded.value_lengths().to_numpy()

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        ids_per_text = [_ids(self._tokenizer, text) for text in texts.to_pylist()]
        ids = np.concatenate([np.zeros(0, np.uint32), *ids_per_text])
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(list(map(len, ids_per_text))), ids
        )


class WordEncoder(TextEncoder):
    """Caches ids per distinct word. The tokenizer must drop whitespace and not look across it."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._words = pa.array([], pa.string())
        self._word_ids = self._encode_each(self._words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        encoded = self._recall(words.vocabulary.cast(pa.string())).take(words.ids)
        counts = sum_segments(encoded.value_lengths().to_numpy(), words.bounds)
        return encoded.flatten().to_numpy(), counts

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return token ids for each of the given distinct words, encoding only cache misses."""
        match_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        word_ids = pa.concat_arrays(
            [self._word_ids, *self._encode_words(uncached_words)]
        )
        self._words = pa.concat_arrays([self._words, uncached_words])[:_WORD_CACHE_SIZE]
        self._word_ids = word_ids[:_WORD_CACHE_SIZE]
        return word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> Iterator[pa.Array]:
        """Encode words in batches, falling back to ``_encode_each`` if one has the separator."""
        separator_ids = _ids(self._tokenizer, _SEPARATOR)
        for rows in iter_row_slices(words, _JOINED_BYTES):
            word_batch = words[rows].to_numpy(zero_copy_only=False)
            ids = _ids(self._tokenizer, _SEPARATOR.join(["", *word_batch, ""]))
            separator_positions = np.flatnonzero(np.isin(ids, separator_ids))
            if (
                len(separator_ids) == 1
                and len(separator_positions) == len(word_batch) + 1
            ):
                offsets = separator_positions - np.arange(len(separator_positions))
                yield pa.LargeListArray.from_arrays(
                    offsets, np.delete(ids, separator_positions)
                )
            else:
                yield self._encode_each(words[rows])


class UncasedWordEncoder(WordEncoder):
    """Encoder for byte-level BPE that lowercases, treats letter runs as words and marks word ends.

    "Word", "word" and "word," share one cache entry. A word of plain letters goes directly to the
    BPE merges, skipping the normalization and regex matching that dominate tokenization time.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        model = self._tokenizer.model
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._merges = Tokenizer(model)
        self._merges.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        tokens = map(model.id_to_token, range(self._merges.get_vocab_size()))
        self._ends_word = np.array(
            [token.endswith(model.end_of_word_suffix) for token in tokens]
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(
            words, f"^{PLAIN_LETTER}+[{_PUNCTUATION}]?$"
        )
        base_words = pc.if_else(is_plain, pc.ascii_rtrim(words, _PUNCTUATION), words)
        punctuation = pc.if_else(
            pc.equal(base_words, words), "", pc.utf8_slice_codeunits(words, -1)
        )
        base_words = pc.if_else(is_plain, pc.utf8_lower(base_words), base_words)
        parts = pa.concat_arrays([base_words, punctuation]).dictionary_encode()
        interleaved_indices = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        encoded = super()._recall(parts.dictionary).take(interleaved_indices)
        return pa.LargeListArray.from_arrays(encoded.offsets[::2], encoded.values)

    def _encode_words(self, words: pa.Array) -> Iterator[pa.Array]:
        is_plain = np.array(pc.match_substring_regex(words, f"^{PLAIN_LETTER}+$"), bool)
        non_plain_ids = super()._encode_words(words.filter(~is_plain))
        if encoded := [*non_plain_ids, *self._merge(words.filter(is_plain))]:
            yield pa.concat_arrays(encoded).take(
                np.argsort(np.argsort(is_plain, kind="stable"))
            )

    def _merge(self, words: pa.Array) -> Iterator[pa.Array]:
        """Yield BPE token ids for words that contain only plain lowercase letters."""
        for rows in iter_row_slices(words, _JOINED_BYTES):
            ids = _ids(
                self._merges, " ".join(words[rows].to_numpy(zero_copy_only=False))
            )
            end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
            yield pa.LargeListArray.from_arrays(np.append(0, end_offsets), ids)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and a compatible ``encoder`` class.

    A relative ``file`` path is resolved against ``$TOKENIZER_DIR``.
    """

    file: str
    encoder: type[TextEncoder] = TextEncoder

    def read(self) -> str:
        return Path(os.environ.get("TOKENIZER_DIR", ""), self.file).read_text(
            encoding="utf-8"
        )


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoded,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoded.ids, np.uint32)
