"""A compressed FM-index over the passages of one shard, with vectorized batch search.

The index follows Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000).
Matching statistics follow Ohlebusch, Gog and Kuegel, "Computing Matching Statistics and Maximal
Exact Matches on Compressed Full-Text Indexes" (2010).
"""

import numpy as np

from taxiway.llm.arrays import counts_to_offsets, find_runs

_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(64)], np.uint64)


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = counts_to_offsets(np.bitwise_count(self._words))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_index = positions >> 6
        rank_in_word = np.bitwise_count(
            self._words.take(word_index) & _LOW_BIT_MASKS.take(positions & 63)
        )
        return self._before.take(word_index) + rank_in_word


class WaveletTree:
    """A wavelet tree with one bit vector per level, using less than entropy + 1 bits per symbol.

    A symbol's path is its canonical Shannon code. Frequent symbols have shallow leaves on the left,
    so each level stores only the positions to the right of the leaves above it.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        leaves = np.argsort(-counts, kind="stable")
        depths = (
            np.ceil(np.log2(len(symbols) / counts[leaves])).astype(np.int64).clip(1)
        )
        height = int(depths[-1])
        codes = counts_to_offsets(1 << (height - depths))[:-1]
        leaf_starts = counts_to_offsets(counts[leaves])[:-1]
        symbol_to_leaf = np.argsort(leaves)
        self._depth = depths.astype(np.uint8)[symbol_to_leaf]
        self._code = codes[symbol_to_leaf]
        self._leaf_start = leaf_starts[symbol_to_leaf]
        self._levels: list[_WaveletLevel] = []
        paths = self._code[symbols]
        for depth in range(height):
            deeper_leaves = slice(np.searchsorted(depths, depth, "right"), None)
            level = _WaveletLevel(
                paths,
                codes[deeper_leaves],
                leaf_starts[deeper_leaves],
                height - depth - 1,
            )
            active_paths = paths[level.skipped :].copy()
            paths[level.descend(active_paths, np.arange(level.skipped, len(paths)))] = (
                active_paths
            )
            self._levels.append(level)

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each position in ``ends[:, i]``."""
        order = np.argsort(self._depth[symbols], kind="stable")
        symbols = symbols[order]
        positions = ends.take(order, axis=1)
        codes = self._code[symbols]
        finished_counts = np.searchsorted(
            self._depth[symbols], np.arange(len(self._levels)), "right"
        )
        for level, first_active in zip(
            self._levels, finished_counts[finished_counts < len(symbols)]
        ):
            positions[:, first_active:] = level.descend(
                codes[first_active:], positions[:, first_active:]
            )
        ranks = np.empty_like(positions)
        ranks[:, order] = positions - self._leaf_start[symbols]
        return ranks


class _WaveletLevel:
    """The internal nodes at one depth of a wavelet tree, concatenated into one bit vector."""

    def __init__(
        self,
        paths: np.ndarray,
        codes: np.ndarray,
        leaf_starts: np.ndarray,
        levels_below: int,
    ):
        self.skipped = int(leaf_starts[0])
        self._below = levels_below
        self._bits = BitVector(paths[self.skipped :] >> levels_below & 1 == 1)
        first_leaves, _ = find_runs(codes >> levels_below)
        children = codes[first_leaves] >> levels_below
        starts = leaf_starts[first_leaves]
        parent_starts = np.where(children & 1, np.roll(starts, 1), starts)
        self._first_child = children[0]
        self._shifts = starts - self._alike_before(children, parent_starts)

    def descend(self, codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position to the next level down, following the path given by its code."""
        children = codes >> self._below
        return self._shifts[children - self._first_child] + self._alike_before(
            children, positions
        )

    def _alike_before(self, children: np.ndarray, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions - self.skipped
        ones = self._bits.rank(bit_offsets)
        zeros = bit_offsets - ones
        return zeros + (children & 1) * (ones - zeros)


class FMIndex:
    """An FM-index of passages, given as concatenated ``symbols`` and per-passage ``lengths``.

    Symbols must be dense integer ids starting at 0. A passage flagged in ``has_duplicates``
    represents several identical passages. Matches never cross passage boundaries.
    """

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, has_duplicates: np.ndarray
    ):
        # Each passage ends with a unique terminator, and terminators sort before all symbols.
        num_passages = len(lengths)
        text = np.insert(
            symbols.astype(np.int64) + num_passages,
            np.cumsum(lengths),
            range(num_passages),
        )
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._last_column = WaveletTree(
            (text[suffix_array - 1] - num_passages + 1).clip(0)
        )
        self._first_row = num_passages + counts_to_offsets(np.bincount(symbols))
        self._copied = BitVector(np.repeat(has_duplicates, lengths + 1)[suffix_array])
        self._common = lcp.astype(np.min_scalar_type(lcp.max()))
        next_smaller = len(text) - _find_previous_smaller(self._common[::-1])[::-1]
        self._enclosing = np.stack(
            [_find_previous_smaller(self._common), next_smaller]
        ).astype(np.int32)

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each query position.

        A substring is repeated if it occurs at least twice in the index. Backward search runs on
        all query passages in lockstep. A match that cannot be extended falls back to its parent
        LCP interval and is retried, so the total work is linear.
        """
        statistics = np.zeros(len(symbols), np.int64)
        offsets = counts_to_offsets(lengths[lengths > 0])
        starts, positions = offsets[:-1], offsets[1:] - 1
        match_len = np.zeros(len(positions), np.int64)
        intervals = np.stack([match_len, match_len + len(self._common) - 1])
        while len(positions):
            symbol = symbols[positions]
            extended = self._first_row[symbol] + self._last_column.rank(
                symbol + 1, intervals
            )
            low, high = extended + self._copied.rank(extended)
            is_repeated = high - low > 1
            should_advance = is_repeated | (match_len == 0)
            boundary = np.where(
                self._common[intervals[0]] >= self._common[intervals[1]],
                intervals[0],
                intervals[1],
            )
            match_len = np.where(is_repeated, match_len + 1, self._common[boundary])
            intervals = np.where(
                is_repeated, extended, self._enclosing.take(boundary, axis=1)
            )
            statistics[positions] = match_len
            positions = positions - should_advance
            active = np.flatnonzero(positions >= starts)
            starts = starts[active]
            positions = positions[active]
            match_len = match_len[active]
            intervals = intervals.take(active, 1)
        return statistics


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the longest common prefix (LCP) array.

    Each LCP entry compares a suffix with the previous one in sorted order. The LCP array has an
    extra trailing 0 as a sentinel.
    """
    size = len(text)
    ranks = [text]
    num_distinct = 0
    while num_distinct < size:
        sort_keys = ranks[-1].astype(np.int64) * size + np.roll(
            ranks[-1], -(1 << len(ranks) - 1)
        )
        suffix_array = np.argsort(sort_keys)
        starts, lengths = find_runs(sort_keys[suffix_array])
        num_distinct = len(starts)
        ranks.append(np.empty(size, np.int32))
        ranks[-1][suffix_array] = np.repeat(starts, lengths)
    lcp = np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks[:-1]))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, np.pad(lcp, 1)


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Find the index of each element's previous smaller value by pointer jumping; 0 for value 0."""
    pending = np.flatnonzero(values)
    previous = np.zeros(len(values), np.int64)
    previous[pending] = pending - 1
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous
