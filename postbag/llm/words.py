"""Tokenize batches of text into 64-bit hashes of words and word n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from postbag.llm.alphabet import GAP, normalize_code_points

# Two multipliers from the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)
_CODE_POINT_BITS = 21


class KeySet:
    """Sorted, distinct hashes with a low-bit prefilter that rejects most non-members."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self._mask = 2 ** (8 * len(self.keys)).bit_length() - 1
        self._taken = np.zeros(self._mask + 1, bool)
        self._taken[self.keys & self._mask] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the values found in the set and their indices in `keys`."""
        positions = np.flatnonzero(self._taken[values & self._mask])
        key_indices = np.searchsorted(self.keys, values[positions])
        is_match = self.keys.take(key_indices, mode="clip") == values[positions]
        return positions[is_match], key_indices[is_match]


@dataclass(frozen=True)
class Words:
    """Case-insensitive alphanumeric tokens from a batch of texts.

    `offsets` marks each text's range of tokens. `starts` and `ends` are character offsets within
    a text.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts, hashing each word as the sum of its (position, character) hashes."""
        code_points, text_offsets = normalize_code_points(texts, str.isalnum)
        in_word = code_points != GAP
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        lengths = ends - starts
        word_offsets = np.cumsum(lengths) - lengths
        packed_chars = np.arange(lengths.sum()) - np.repeat(word_offsets, lengths)
        packed_chars <<= _CODE_POINT_BITS
        packed_chars |= code_points[in_word]
        hashes = np.add.reduceat(_mix(packed_chars), word_offsets)
        offsets = np.searchsorted(starts, text_offsets)
        text_starts = np.repeat(text_offsets[:-1] + 1, np.diff(offsets))
        return cls(hashes, offsets, starts - text_starts, ends - text_starts)

    def find_grams(self, targets: KeySet, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word positions and key indices of the n-grams found in `targets`.

        N-grams that cross a text boundary are excluded.
        """
        positions, key_indices = targets.find(hash_ngrams(self.hashes, size))
        text_ends = self.offsets[np.searchsorted(self.offsets, positions, side="right")]
        in_bounds = positions + size <= text_ends
        return positions[in_bounds], key_indices[in_bounds]


def hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram starting at each word. The last `size - 1` wrap around and are invalid."""
    ngram_hashes = word_hashes.copy()
    for offset in range(1, size):
        ngram_hashes = _mix(ngram_hashes) + np.roll(word_hashes, -offset)
    return ngram_hashes


def _mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers in place."""
    unsigned = values.view(np.uint64)
    for multiplier in (_GOLDEN, _MIXER):
        unsigned *= multiplier
        unsigned ^= unsigned >> np.uint64(32)
    return values
