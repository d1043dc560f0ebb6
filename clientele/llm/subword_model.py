"""A text classifier over bags of character n-grams (Joulin et al., 2017), in NumPy.

Each n-gram of each word is hashed to a bucket, which has an embedding. A text is represented by the
mean of its n-gram embeddings, and a linear softmax layer maps that to two class probabilities. A
misspelled word shares most n-grams with the correct spelling, so it gets a similar embedding.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clientele.llm.words import (
    release_memory,
    iter_row_slices,
    sum_segments,
    split_words,
)

_WORD_BATCH_SIZE = 20_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SubwordSettings:
    """Model and training hyperparameters.

    A few words determine the label of a long text, so a plain mean would dilute them and the model
    would overfit the other words. Each bucket's step size therefore grows with its log frequency
    ratio between the classes, with word counts capped at ``uses_per_text`` per text. That ratio is
    smoothed with a pseudocount of ``prior_count``. Buckets below ``least_contrast`` would barely be
    updated, so they keep the zero vector; at 0, every observed n-gram is trained.

    Embeddings must be large to affect a long text, so an accidental n-gram match would dominate a
    short one. A bag of fewer than ``least_bag`` n-grams (about 200 words) is therefore padded with
    zero vectors.
    """

    shortest: int = 3
    longest: int = 6
    bucket_bits: int = 22
    dimensions: int = 16
    epochs: int = 200
    learning_rate: float = 0.1
    l2: float = 1e-5
    uses_per_text: int = 5
    prior_count: float = 20.0
    least_contrast: float = 1.0
    least_bag: int = 2000
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """A fitted model. ``embeddings`` has a row for each of ``buckets``; other buckets are zero."""

    settings: SubwordSettings
    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text. Texts with no words use only the bias."""
        # Both layers are linear, so embeddings can be projected before averaging.
        margins = np.zeros(1 << self.settings.bucket_bits, np.float32)
        margins[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        mean_margins = np.zeros(len(texts))
        for rows in iter_row_slices(texts):
            words = split_words(texts[rows])
            margin_sums, ngram_counts = np.zeros((2, len(words.vocabulary)))
            for vocab_slice, local_word_ids, bucket_ids in _iter_ngram_buckets(
                words.vocabulary, self.settings
            ):
                margin_sums[vocab_slice] += np.bincount(
                    local_word_ids, margins[bucket_ids], len(margin_sums[vocab_slice])
                )
                ngram_counts[vocab_slice] += np.bincount(
                    local_word_ids, minlength=len(ngram_counts[vocab_slice])
                )
            bag_sizes = sum_segments(ngram_counts[words.ids], words.bounds).clip(
                self.settings.least_bag
            )
            mean_margins[rows] = (
                sum_segments(margin_sums[words.ids], words.bounds) / bag_sizes
            )
        return _sigmoid(mean_margins + self.bias[1] - self.bias[0])


def fit_subword_model(
    texts: pa.Array, labels: np.ndarray, settings: SubwordSettings = SubwordSettings()
) -> SubwordModel:
    """Jointly fit the embeddings and softmax layer with Adam on class-balanced cross-entropy.

    If either class has no examples, return an untrained model that scores every text 0.5.
    """
    weights = np.random.default_rng(settings.seed).normal(size=(settings.dimensions, 2))
    bias = np.zeros(2)
    class_sizes = np.bincount(labels, minlength=2)
    if not class_sizes.all():
        empty_embeddings = np.zeros((0, settings.dimensions))
        return SubwordModel(
            settings, np.zeros(0, np.int64), empty_embeddings, weights, bias
        )

    bags = _BagOfWords(texts, labels, settings)
    scale = bags.contrast[:, None]
    vectors = np.zeros((len(bags.buckets), settings.dimensions))
    optimizer = _Adam([vectors, weights, bias], settings.learning_rate)
    signs = np.array([-1.0, 1.0])
    for _ in range(settings.epochs):
        embeddings = scale * vectors
        direction = weights @ signs
        predicted = _sigmoid(bags.means(embeddings @ direction) + bias @ signs)
        errors = (predicted - labels) / (2 * class_sizes[labels])
        bucket_gradients = bags.pulls(errors)
        optimizer.step(
            scale * np.outer(bucket_gradients, direction) + settings.l2 * vectors,
            np.outer(bucket_gradients @ embeddings, signs) + settings.l2 * weights,
            errors.sum() * signs,
        )
    return SubwordModel(
        settings, bags.buckets, (scale * vectors).astype(np.float32), weights, bias
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax probability from the difference between the logits."""
    return np.exp(-np.logaddexp(0, -margins))


def _iter_ngram_buckets(
    vocabulary: pa.Array, settings: SubwordSettings
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield vocabulary slices with each n-gram's slice-relative word index and hash bucket."""
    for start in range(0, len(vocabulary), _WORD_BATCH_SIZE):
        vocab_slice = slice(start, start + _WORD_BATCH_SIZE)
        normalized = pc.utf8_trim(
            pc.utf8_lower(vocabulary[vocab_slice]), string.punctuation
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(normalized)], normalized),
            pa.scalar("><", normalized.type),
        )
        code_points = np.frombuffer(
            f"<{joined[0]}>".encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        word_ids = np.repeat(
            np.arange(len(normalized)), pc.utf8_length(normalized).to_numpy() + 2
        )
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        for ngram_size in range(1, min(settings.longest, len(code_points)) + 1):
            hashes = (hashes[:-1] + code_points[ngram_size - 1 :]) * _MULTIPLIER
            if ngram_size >= settings.shortest:
                valid_starts = np.flatnonzero(
                    word_ids[: len(hashes)] == word_ids[ngram_size - 1 :]
                )
                bucket_ids = hashes[valid_starts] >> np.uint64(
                    64 - settings.bucket_bits
                )
                yield vocab_slice, word_ids[valid_starts], bucket_ids.view(np.int64)


class _BagOfWords:
    """The training texts as two sparse matrices: texts by words, and words by trained buckets."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, settings: SubwordSettings):
        vocabulary, text_ids, word_ids, counts = _count_words(texts)
        release_memory()
        capped_counts = np.minimum(counts, settings.uses_per_text)
        counts_by_class = [
            np.bincount(word_ids, capped_counts * (labels[text_ids] == label))
            for label in (0, 1)
        ]
        self.buckets, self.contrast = _select_informative_buckets(
            vocabulary, counts_by_class, settings
        )
        is_trained = np.zeros(1 << settings.bucket_bits, bool)
        is_trained[self.buckets] = True

        entries = [np.zeros((2, 0), np.int64)]
        ngram_counts = np.zeros(len(vocabulary), np.int32)
        for vocab_slice, local_word_ids, bucket_ids in _iter_ngram_buckets(
            vocabulary, settings
        ):
            ngram_counts[vocab_slice] += np.bincount(
                local_word_ids, minlength=len(ngram_counts[vocab_slice])
            )
            entries.append(
                np.stack([local_word_ids + vocab_slice.start, bucket_ids])[
                    :, is_trained[bucket_ids]
                ]
            )
        self._member, bucket_ids = np.hstack(entries)
        self._row = np.searchsorted(self.buckets, bucket_ids)

        self._texts = len(texts)
        self._words = len(vocabulary)
        bag_sizes = np.bincount(
            text_ids, counts * ngram_counts[word_ids], self._texts
        ).clip(settings.least_bag)
        has_trained_bucket = (np.bincount(self._member, minlength=self._words) > 0)[
            word_ids
        ]
        self._text = text_ids[has_trained_bucket]
        self._word = word_ids[has_trained_bucket]
        self._share = counts[has_trained_bucket] / bag_sizes[self._text]

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean over each text's n-grams, given one value per trained bucket."""
        word_sums = np.bincount(self._member, bucket_values[self._row], self._words)
        return np.bincount(self._text, self._share * word_sums[self._word], self._texts)

    def pulls(self, text_gradients: np.ndarray) -> np.ndarray:
        """Backpropagate per-text gradients to per-bucket gradients (the transpose of ``means``)."""
        word_gradients = np.bincount(
            self._word, self._share * text_gradients[self._text], self._words
        )
        return np.bincount(self._row, word_gradients[self._member], len(self.buckets))


def _select_informative_buckets(
    vocabulary: pa.Array,
    word_counts_by_class: list[np.ndarray],
    settings: SubwordSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted buckets to train and their squared log frequency ratios between classes."""
    counts = np.zeros((2, 1 << settings.bucket_bits), np.float32)
    for vocab_slice, local_word_ids, bucket_ids in _iter_ngram_buckets(
        vocabulary, settings
    ):
        for bucket_counts, word_counts in zip(counts, word_counts_by_class):
            np.add.at(
                bucket_counts,
                bucket_ids,
                word_counts[vocab_slice].astype(np.float32)[local_word_ids],
            )
    is_seen = counts.any(axis=0)
    totals = counts.sum(axis=1, keepdims=True) + 1
    counts *= totals.sum() / totals
    counts += settings.prior_count
    np.log(counts, out=counts)
    squared_log_ratios = np.square(counts[1] - counts[0])
    buckets = np.flatnonzero(
        is_seen & (squared_log_ratios >= settings.least_contrast**2)
    )
    return buckets, squared_log_ratios[buckets]


def _count_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and sparse term frequencies as text index, word id and count arrays."""
    vocabularies, entries, vocab_offset = [], [], 0
    for rows in iter_row_slices(texts):
        words = split_words(texts[rows])
        text_ids = np.repeat(np.arange(rows.start, rows.stop), np.diff(words.bounds))
        pairs, counts = np.unique(
            text_ids << 32 | (words.ids + vocab_offset), return_counts=True
        )
        entries.append(
            np.stack([pairs >> 32, pairs & 0xFFFFFFFF, counts]).astype(np.int32)
        )
        vocabularies.append(words.vocabulary)
        vocab_offset += len(words.vocabulary)
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    for entry in entries:
        entry[1] = merged.indices.to_numpy()[entry[1]]
    release_memory()
    return merged.dictionary, *np.hstack(entries)


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray], rate: float):
        self._state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._rate, self._steps = rate, 0

    def step(self, *gradients: np.ndarray) -> None:
        self._steps += 1
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
