"""Vectorized word splitting and hashing for batches of text, without a string object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from taxiway.llm.arrays import (
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, tab, LF, VT, FF and CR."""
    return (data == 32) | (data - 9 < 5)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, treating nulls as empty."""
    texts = texts.cast(pa.string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build an Arrow string array from bytes and offsets; the inverse of ``text_bytes``."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


class Words:
    """The words in a batch of texts, indexed from 0 across the batch.

    Words are delimited by ASCII whitespace or, with ``alphanumeric``, by any ASCII character other
    than a letter or digit. ``fold_case`` lowercases A to Z. A null text has no words.
    """

    def __init__(
        self, texts: pa.Array, *, fold_case: bool = False, alphanumeric: bool = False
    ):
        lines = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        data, self.text_offsets = text_bytes(lines)
        # Each text ends with a newline. Pad the buffer so that 8-byte loads stay in bounds.
        data = np.concatenate([data, np.full(8, 32, np.uint8)])
        if fold_case:
            data += (data - 65 < 26).view(np.uint8) * 32
        if alphanumeric:
            in_word = ((data | 32) - 97 < 26) | (data - 48 < 10) | (data > 127)
        else:
            in_word = ~is_space(data)
        word_bounds = np.flatnonzero(np.diff(in_word, prepend=False))
        self.data = data
        self.starts = word_bounds[0::2].copy()
        self.lengths = word_bounds[1::2] - self.starts
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return counts_to_group_ids(self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.hash_bytes(self.starts, self.lengths)

    def strings(self, selection: np.ndarray | slice = slice(None)) -> pa.StringArray:
        """Return the selected words as an Arrow string array."""
        starts = self.starts[selection]
        lengths = self.lengths[selection]
        return string_array(
            self.data[concat_ranges(starts, lengths)], counts_to_offsets(lengths)
        )

    def shingles(self, size: int) -> np.ndarray:
        """Hash the ``size``-word shingle starting at each word, truncated at the end of its text."""
        prefix_sums, inverse_powers = self._polynomial
        ends = np.arange(len(self)) + np.minimum(self.remaining, size)
        return mix64((prefix_sums[ends] - prefix_sums[:-1]) * inverse_powers)

    def hash_runs(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Hash each given run of words, matching the hash of a shingle of the same words."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[starts + sizes] - prefix_sums[starts]) * inverse_powers[starts]
        )

    def hash_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash each given byte range of ``data``, reading it in 8-byte blocks."""
        blocks = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_ranges = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_ranges] - 1) >> 3
        range_id = np.repeat(long_ranges, n_tail_blocks)
        offset = 8 * concat_ranges(1, n_tail_blocks)
        tail = (
            blocks[starts[range_id] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[range_id] - offset, 8)]
        )
        tail_hashes = mix64(mix64(tail) + offset.view(np.uint64))
        hashes[long_ranges] += np.add.reduceat(
            tail_hashes, counts_to_offsets(n_tail_blocks)[:-1]
        )
        return hashes + lengths.astype(np.uint64) * _HASH_BASE

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums of ``hash * base ** position``, and inverse powers to cancel the position."""
        powers, inverse_powers = (
            np.cumprod(np.full(len(self), base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        return prefix_sums, inverse_powers
