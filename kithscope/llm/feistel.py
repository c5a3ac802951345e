"""A keyed permutation of 0 .. size - 1 that any task can evaluate at any index, without a lookup table or sort."""

import hashlib
from collections.abc import Callable

import numpy as np

from kithscope.llm.arrays import splitmix64

_ROUNDS = 8


class FeistelPermutation:
    """A balanced Feistel network over the smallest power of four that covers the range. Out-of-range results are
    permuted again until they fall in range (cycle-walking), which takes at most four iterations on average.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._mask = (1 << self._half_bits) - 1
        self._step_keys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, lambda blocks: self._network(blocks, self._step_keys))

    def inverse(self, values: np.ndarray) -> np.ndarray:
        return self._walk(
            values, lambda blocks: self._network(blocks, self._step_keys[::-1])
        )

    def _network(self, blocks: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        left = blocks >> self._half_bits
        right = blocks & self._mask
        for round_key in round_keys:
            left, right = right, left ^ (splitmix64(right ^ round_key) & self._mask)
        return right << self._half_bits | left

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        results = np.asarray(values).astype(np.uint64)
        if (results >= self._size).any():
            raise ValueError(f"only 0 to {self._size - 1} can be permuted")
        pending = np.arange(len(results))
        while len(pending):
            results[pending] = permute(results[pending])
            pending = pending[results[pending] >= self._size]
        return results.astype(np.int64)
