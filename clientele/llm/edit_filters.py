"""Blocked Bloom filters, one per word length, for probing edits without building their strings.

A word's hash is the sum of one term per (character, position) pair, so the hash of an edit can be
derived incrementally from the original word's hash. All bits of a word fall in one 64-bit block, so
a probe reads a single integer (Putze, Sanders and Singler, 2007).
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clientele.llm.words import lengths_to_offsets

# With eight bits set per word, the false positive rate is about 1 in 1,500.
WORDS_PER_BLOCK = 2


class CodePoints:
    """Flattened code points of non-empty words. ``owner`` maps each to the index of its word."""

    def __init__(self, words: pa.Array):
        self.word_lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.bounds = lengths_to_offsets(self.word_lengths)
        self.codes = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
        )
        self.owner = np.repeat(np.arange(len(words)), self.word_lengths)
        self.place = np.arange(len(self.codes)) - self.bounds[self.owner]
        self.terms = _hash_terms(self.place, self.codes)
        self.word_hashes = np.add.reduceat(self.terms, self.bounds[:-1])


class FilterLayout:
    """Block offsets of each word length's filter when all filters are laid out contiguously."""

    def __init__(self, counts_by_length: Mapping[int, int]):
        self.lengths = np.array(sorted(counts_by_length), np.int64)
        counts = np.array(
            [counts_by_length[length] for length in self.lengths], np.int64
        )
        self.bounds = lengths_to_offsets(-(-counts // WORDS_PER_BLOCK))

    @property
    def blocks(self) -> int:
        return int(self.bounds[-1])

    def lengths_within(self, start: int, end: int) -> tuple[int, int]:
        """Return the minimum and maximum word lengths with a block in ``[start, end)``."""
        indices = (
            np.searchsorted(self.bounds, [start, min(end, self.blocks) - 1], "right")
            - 1
        )
        return tuple(self.lengths[indices].tolist())

    def filters_of(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start block and size of each length's filter, or -1 and 0 if it has none."""
        indices = np.searchsorted(self.lengths, lengths).clip(max=len(self.lengths) - 1)
        exists = self.lengths[indices] == lengths
        sizes = (np.diff(self.bounds)[indices] * exists).astype(np.uint64)
        return np.where(exists, self.bounds[indices], -1), sizes


class FilterWindow(NamedTuple):
    """A contiguous range of filter blocks that are broadcast together, starting at ``first``."""

    layout: FilterLayout
    first: int
    blocks: np.ndarray

    def may_hold(
        self, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the indices of hashes whose block is in this window and has all their bits set."""
        offsets = compute_block_indices(hashes, starts, sizes) - self.first
        probed_blocks = self.blocks.take(offsets, mode="clip")
        # Checking two bits first rejects most probes at a quarter of the cost.
        candidates = np.flatnonzero(
            (probed_blocks >> (hashes & 63)) & (probed_blocks >> (hashes >> 6 & 63)) & 1
        )
        masks = compute_block_masks(hashes[candidates])
        offsets = offsets[candidates]
        in_window = (offsets >= 0) & (offsets < len(self.blocks))
        return candidates[(probed_blocks[candidates] & masks == masks) & in_window]


def compute_block_indices(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    return starts + ((hashes >> 32) * sizes >> 32).view(np.int64)


def compute_block_masks(hashes: np.ndarray) -> np.ndarray:
    """Build a bitmask per hash: two bits chosen by its low bits and six by the remixed hash."""
    mixed, one = _mix_hash(hashes), np.uint64(1)
    bit_selectors = hashes, hashes >> 6, *(mixed >> shift for shift in range(0, 36, 6))
    return np.bitwise_or.reduce([one << (selector & 63) for selector in bit_selectors])


def generate_candidate_edits(
    chars: CodePoints, alphabet: Sequence[int], window: FilterWindow
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices into ``chars`` and the hashes of distinct edits that pass the filters.

    Each pair at edit distance 1 is generated in one direction only: by deletion from the longer
    word, or by substitution in the word with the smaller code point.
    """
    lengths = chars.word_lengths[chars.owner]
    is_repeat = (chars.codes == np.roll(chars.codes, 1)) & (chars.place > 0)
    deletion_hashes = _deletion_hashes(chars)[~is_repeat]
    hits = window.may_hold(
        deletion_hashes, *window.layout.filters_of(lengths[~is_repeat] - 1)
    )
    yield np.flatnonzero(~is_repeat)[hits], deletion_hashes[hits]

    order = np.argsort(chars.codes, kind="stable")
    codes = chars.codes[order]
    positions = chars.place[order]
    partial_hashes = (chars.word_hashes[chars.owner] - chars.terms)[order]
    starts, sizes = window.layout.filters_of(lengths[order])
    all_positions = np.arange(lengths.max())
    for code in alphabet:
        smaller = slice(np.searchsorted(codes, code))
        substitution_hashes = (
            partial_hashes[smaller]
            + _hash_terms(all_positions, code)[positions[smaller]]
        )
        hits = window.may_hold(substitution_hashes, starts[smaller], sizes[smaller])
        yield order[hits], substitution_hashes[hits]


def _deletion_hashes(chars: CodePoints) -> np.ndarray:
    """For each character, return the hash of its word with that character deleted.

    This is the sum of the preceding terms and the following terms shifted left by one position.
    """
    prefix_sums = np.cumsum(chars.terms) - chars.terms
    shifted_sums = np.cumsum(_hash_terms(chars.place - 1, chars.codes))
    first = chars.bounds[chars.owner]
    last = chars.bounds[chars.owner + 1] - 1
    return prefix_sums - prefix_sums[first] + shifted_sums[last] - shifted_sums


def _hash_terms(positions: np.ndarray, codes: np.ndarray | int) -> np.ndarray:
    return _mix_hash(((positions + 1 << 21) + codes).view(np.uint64))


def _mix_hash(values: np.ndarray) -> np.ndarray:
    # SplitMix64 finalizer.
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
