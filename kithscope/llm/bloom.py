"""A size-bounded Bloom filter that lets tasks drop most non-matching values before a join."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

# 16 MiB. Beyond this capacity the false positive rate rises, but there are still no false negatives.
MOST_WORDS = 1 << 21

_SPARK_SEED = 42
_BIT_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter in which a string's XXH64 hash selects one 64-bit word and four bits within it."""

    words: np.ndarray

    @classmethod
    def of(cls, materialized_df: DataFrame, column: str) -> "BloomFilter":
        """Build a filter from a string column. Only its bit words, aggregated on the executors, are collected."""
        words = np.zeros(
            min(MOST_WORDS, 1 << materialized_df.count().bit_length()), np.int64
        )
        mask = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(hash, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        hashed = materialized_df.select(xxhash64(column).alias("hash"))
        indices, values = (
            hashed.groupBy(expr(f"hash & {len(words) - 1}"))
            .agg(expr(f"bit_or({mask})"))
            .toArrow()
        )
        words[indices.to_numpy()] = values.to_numpy()
        return cls(words.view(np.uint64))

    def may_hold(self, values: Sequence[str]) -> np.ndarray:
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(str.encode, values), repeat(_SPARK_SEED)),
            np.uint64,
        )
        masks = np.bitwise_or.reduce(
            [np.uint64(1) << (hashes >> shift & 63) for shift in _BIT_SHIFTS]
        )
        return self.words[hashes & (len(self.words) - 1)] & masks == masks
