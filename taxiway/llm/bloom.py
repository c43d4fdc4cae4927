"""A Bloom filter built with Spark and applied in tasks to losslessly prefilter a join input."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
)

# The filter is sent to every task, so cap it at 32 MB. More keys only add false positives.
MAX_WORDS = 1 << 22

_MIN_WORDS = 1 << 16
# A key's high bits select a word, and the six bits at each of these offsets select a bit within it.
_BIT_INDEX_SHIFTS = (0, 6, 12)


@dataclass(frozen=True)
class BloomFilter:
    """A set of uniformly hashed 64-bit keys that allows false positives but no false negatives."""

    words: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, key: str, expected_keys: int, max_words: int = MAX_WORDS
    ) -> Self:
        """Build a filter from a ``long`` column with about ``expected_keys`` keys.

        Only the filter's words are collected to the driver.
        """
        size = min(max(expected_keys, _MIN_WORDS), max(max_words, 2))
        bloom = cls(np.zeros(1 << (size - 1).bit_length(), np.uint64))
        one = lit(1).cast("long")
        bit_indices = (
            shiftright(key, shift).bitwiseAND(63).cast("int")
            for shift in _BIT_INDEX_SHIFTS
        )
        bitmask = reduce(
            Column.bitwiseOR, (call_function("shiftleft", one, n) for n in bit_indices)
        )
        words_df = df.groupBy(shiftrightunsigned(key, bloom._shift)).agg(
            bit_or(bitmask)
        )
        word_indices, words = (
            column.to_numpy() for column in words_df.toArrow().columns
        )
        bloom.words[word_indices] = words.view(np.uint64)
        return bloom

    def sift(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned keys that might be in the filter."""
        words = self.words.take((keys >> self._shift).view(np.int64))
        candidates = np.flatnonzero(words)
        for shift in _BIT_INDEX_SHIFTS:
            candidates = candidates[
                words[candidates] >> (keys[candidates] >> shift & 63) & 1 > 0
            ]
        return candidates

    @property
    def _shift(self) -> int:
        return 65 - len(self.words).bit_length()
