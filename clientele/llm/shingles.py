"""Word-shingle sets and their Circulant MinHash signatures (Li and Li, 2022)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clientele.llm.words import split_words

SIGNATURE_PARITY_WORDS = 16
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Small enough for all of a batch's shifted hashes to fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 384


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words forms one shingle. A text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
        words.ids
    ]
    shingles = _hash_shingles(word_hashes, shingle_size)
    shingle_sets = []
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if end - start >= shingle_size:
            sorted_hashes = np.sort(shingles[start : end - shingle_size + 1])
            shingle_sets.append(
                sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
            )
        else:
            shingle_sets.append(
                _hash_shingles(word_hashes[start:end], max(end - start, 1))
            )
    return shingle_sets


def compute_circulant_minhash(shingles: np.ndarray, num_hashes: int) -> np.ndarray:
    """Compute the Circulant MinHash signature of a shingle set.

    An initial permutation scatters the set over the 32-bit integers. A second one, shifted
    circularly, replaces the usual permutation per hash: the ``k``-th signature value is the set's
    minimum under the second permutation shifted by ``k``.
    """
    permuted = _permute(shingles.astype(np.uint32), 0x85EBCA6B, 0xC2B2AE35)
    shifts = np.arange(1, num_hashes + 1, dtype=np.uint32)
    signature = np.full(num_hashes, 2**32 - 1, np.uint32)
    for start in range(0, len(permuted), _SHINGLE_BATCH_SIZE):
        shifted = permuted[start : start + _SHINGLE_BATCH_SIZE, None] - shifts
        np.minimum(
            signature,
            _permute(shifted, 0x7FEB352D, 0x846CA68B).min(axis=0),
            out=signature,
        )
    return signature


def compute_band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band for each signature, salted with the band index."""
    banded = signatures.reshape(
        len(signatures), num_bands, signatures.shape[1] // num_bands
    )
    hashes = np.arange(num_bands, dtype=np.uint64) * _MULTIPLIER
    for row in range(banded.shape[2]):
        hashes = _mix(hashes + banded[:, :, row])
    return hashes.view(np.int64)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Return the parity bitmap of a shingle set.

    The Hamming distance between two bitmaps is at most the size of the sets' symmetric difference.
    """
    counts = np.bincount(
        shingles % (64 * SIGNATURE_PARITY_WORDS), minlength=64 * SIGNATURE_PARITY_WORDS
    )
    return np.packbits(counts % 2).view(np.int64)


def _permute(
    values: np.ndarray, first_multiplier: int, second_multiplier: int
) -> np.ndarray:
    """Apply a permutation of the 32-bit integers in place. Both multipliers must be odd."""
    values ^= values >> 16
    values *= np.uint32(first_multiplier)
    values ^= values >> 15
    values *= np.uint32(second_multiplier)
    return values


def _mix(values: np.ndarray) -> np.ndarray:
    values *= _MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def _hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    shingle_hashes = np.zeros(max(len(word_hashes) - shingle_size + 1, 0), np.uint64)
    for offset in range(shingle_size):
        shingle_hashes += word_hashes[offset : offset + len(shingle_hashes)]
        _mix(shingle_hashes)
    return shingle_hashes.view(np.int64)
