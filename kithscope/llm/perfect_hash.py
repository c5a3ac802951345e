"""A minimal perfect hash function using about three bits per key (BBHash, Limasset et al. 2017)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from kithscope.llm.arrays import lengths_to_offsets, splitmix64


def _bit_index(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (
        splitmix64(splitmix64(keys[:, 0], level) ^ keys[:, 1]) % np.uint64(64 * n_words)
    ).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct 128-bit keys, given as rows of two uint64, to slots 0 to n - 1 without storing the keys.

    Each level is a bitmap into which the keys are hashed. A key with no collision sets its bit, and colliding
    keys are rehashed at the next level. A key's slot is the rank of its bit: the number of set bits before it.
    """

    bitmap: np.ndarray
    level_words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        if len(np.unique(np.ascontiguousarray(keys).view("V16"))) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        levels: list[np.ndarray] = []
        while len(keys) or not levels:
            n_words = len(keys) * 3 // 128 + 1
            bits = _bit_index(keys, len(levels), n_words)
            is_singleton = np.bincount(bits, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            keys = keys[~is_singleton[bits]]
        return cls(
            np.concatenate(levels), np.array([len(level) for level in levels], "<i8")
        )

    @cached_property
    def _set_before_word(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.bitmap))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the build set gets -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, n_words in enumerate(self.level_words.tolist()):
            bits = _bit_index(keys[pending], level, n_words)
            word_indices = level_offset + (bits >> 6)
            prefix_bits = self.bitmap[word_indices] << (63 - (bits & 63)).astype(
                np.uint64
            )
            found = prefix_bits >> 63 == 1
            slots[pending[found]] = (
                self._set_before_word[word_indices[found]]
                + np.bitwise_count(prefix_bits[found])
                - 1
            )
            pending = pending[~found]
            level_offset = level_offset + n_words
        return slots
