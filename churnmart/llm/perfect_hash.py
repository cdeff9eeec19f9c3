"""A minimal perfect hash function for 128-bit keys, using about six bits per key.

Implements the multi-level BBHash construction (Limasset et al.). Each level is a bit array with two
positions per remaining key. A key that hashes to a position without a collision sets that bit, and
colliding keys move on to the next level. A key's slot is its rank: the number of preceding set bits.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from churnmart.llm.arrays import lengths_to_offsets, mix64

_SLOTS_PER_KEY = 2
_MAX_LEVELS = 256


class PerfectHash(NamedTuple):
    """Each level's word offset, the bit arrays as 64-bit words, and the rank before each word."""

    levels: np.ndarray
    words: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        """Build a function that maps n distinct keys, given as 64-bit halves, to slots 0 to n - 1."""
        levels: list[np.ndarray] = []
        while len(high):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys are not distinct")
            n_words = -(-_SLOTS_PER_KEY * len(high) // 64)
            positions = _hash_to_slots(high, low, len(levels), n_words)
            is_unique = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            high = high[~is_unique[positions]]
            low = low[~is_unique[positions]]
        words = np.concatenate([np.empty(0, "<u8"), *levels])
        sizes = np.array([len(level) for level in levels], np.int64)
        return cls(
            lengths_to_offsets(sizes),
            words,
            lengths_to_offsets(np.bitwise_count(words)),
        )

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key gets -1 or, as a false positive, another key's slot."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, (start, end) in enumerate(zip(self.levels, self.levels[1:])):
            positions = _hash_to_slots(
                high[pending], low[pending], level, int(end - start)
            )
            word_indices = start + (positions >> 6)
            bit_masks = np.uint64(1) << (positions & 63).astype(np.uint64)
            found = self.words[word_indices] & bit_masks > 0
            rank = self.ranks[word_indices] + np.bitwise_count(
                self.words[word_indices] & (bit_masks - 1)
            )
            slots[pending[found]] = rank[found]
            pending = pending[~found]
        return slots


def _hash_to_slots(
    high: np.ndarray, low: np.ndarray, level: int, n_words: int
) -> np.ndarray:
    mixed = mix64(mix64(high, level) ^ low.view(np.uint64))
    return (mixed % np.uint64(64 * n_words)).view(np.int64)
