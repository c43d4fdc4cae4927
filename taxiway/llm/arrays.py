"""NumPy and Arrow helpers for the flat, ragged arrays that tasks work on."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is worked on in slices of about this size, which bounds memory and suits the CPU's caches.
SLICE_BYTES = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive groups starts, followed by where the last one ends."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """The number of its group for each member of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` with ``count`` values for each pair, end to end."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the stretches over which no column changes."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(begins))


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values)
    _, lengths = find_runs(values[order])
    found = np.empty(len(values), bool)
    found[order] = np.repeat(lengths > 1, lengths)
    return found


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each of ``size`` positions lies in any of the half-open intervals."""
    opened, closed = (
        np.bincount(edges, minlength=size + 1) for edges in (starts, ends)
    )
    return np.cumsum(opened - closed)[:size] > 0


def merge_intervals(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each group's half-open intervals in order, with those that overlap or touch made one."""
    order = np.lexsort((starts, groups))
    groups = groups[order]
    starts = starts[order]
    ends = ends[order]
    apart = counts_to_group_ids(find_runs(groups)[1]) * (int(ends.max(initial=0)) + 1)
    reach = np.maximum.accumulate(ends + apart)
    heads, sizes = find_runs(np.cumsum(starts + apart > np.roll(reach, 1)))
    return groups[heads], starts[heads], reach[heads + sizes - 1] - apart[heads]


def sort_within_groups(values: np.ndarray, counts: np.ndarray) -> None:
    """Sort each of consecutive groups in place."""
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        values[start:end].sort()


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """One list per consecutive group of values."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into slices that each weigh less than ``limit`` plus their last item."""
    starts, lengths = find_runs(counts_to_offsets(weights)[:-1] // limit)
    return map(slice, starts.tolist(), (starts + lengths).tolist())


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut texts into slices of about ``limit`` bytes. No text is split."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``limit`` bytes in the column ``text``."""
    for batch in batches:
        for part in slice_by_bytes(batch["text"], limit):
            yield batch[part]


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Like ``small_batches`` for rows sorted by ``key``, but no key spans two batches."""
    held: list[pa.RecordBatch] = []
    for batch in split_batches(batches, limit):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (held and held[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)
