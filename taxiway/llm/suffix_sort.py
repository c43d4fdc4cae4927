"""Depth-limited most-significant-digit (MSD) radix sort of suffixes."""

import numpy as np

from taxiway.llm.arrays import counts_to_group_ids, concat_ranges, find_runs

DIGIT_BYTES = 8


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` that begin at ``starts`` by their first ``depth`` bytes.

    Returns the sorted start offsets and the index at which each group of ties begins. Every suffix
    must be at least ``depth`` bytes long. The order within a group is arbitrary.

    All suffixes start in one group. Each pass reads the next digit of every suffix and splits the
    groups whose members differ in that digit. Groups of identical prefixes are never reordered.
    """
    padded = np.concatenate([data, np.zeros(DIGIT_BYTES, np.uint8)])
    digit_at = np.ndarray((len(data),), ">u8", padded, strides=(1,)).astype(np.uint64)
    suffixes = starts.copy()
    tied_with_next = np.ones(max(len(starts) - 1, 0), bool)
    for offset in range(0, depth, DIGIT_BYTES):
        digits = digit_at[offset:].take(suffixes)
        digits >>= 8 * max(offset + DIGIT_BYTES - depth, 0)
        splits = np.flatnonzero(tied_with_next & (digits[1:] != digits[:-1]))
        if len(splits):
            indices, group_ids = _expand_to_groups(splits, tied_with_next)
            by_digit = np.argsort(digits[indices])
            order = indices[by_digit[np.argsort(group_ids[by_digit], kind="stable")]]
            suffixes[indices], digits[indices] = suffixes[order], digits[order]
            tied_with_next &= digits[1:] == digits[:-1]
    return suffixes, _find_group_bounds(tied_with_next)[:-1][: len(starts)]


def _find_group_bounds(tied_with_next: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], ~tied_with_next, [True]]))


def _expand_to_groups(
    indices: np.ndarray, tied_with_next: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand sorted ``indices`` to their whole groups; return the member indices and group ids."""
    bounds = _find_group_bounds(tied_with_next)
    groups = np.searchsorted(bounds, indices, "right") - 1
    groups = groups[find_runs(groups)[0]]
    sizes = bounds[groups + 1] - bounds[groups]
    return concat_ranges(bounds[groups], sizes), counts_to_group_ids(sizes).astype(
        np.min_scalar_type(len(groups))
    )
