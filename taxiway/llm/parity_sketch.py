"""Parity sketches of shingle sets, used to derive pigeonhole join keys and distance bounds.

Each shingle is XORed into one block of a sketch, selected by its hash. Shingles shared by two sets
cancel out, and every other shingle changes at most one block. The Hamming distance between two
sketches is therefore a lower bound on the size of the sets' symmetric difference. This has two uses:

- Candidate generation: each shingle XORs its full hash into its block. If there are more blocks
  than a similar pair can have differences, at least one block matches and serves as a join key.
- Candidate screening: each shingle flips a single bit of its block, and differing bits are counted.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa

from taxiway.llm.arrays import (
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
    sort_within_groups,
)
from taxiway.llm.words import Words

# Key layout from high to low bits: band, inverted block weight (shingle count), hash. This makes
# keys sort in priority order, with the fullest blocks of each band first.
BAND_SHIFT = 56
_WEIGHT_SHIFT = 52
_MAX_WEIGHT = 15

_BAND_GROWTH = Fraction(7, 5)
_MAX_SET_SIZE = 1 << 31
_SCREEN_BITS_PER_SHINGLE = 4


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, and the set sizes."""
    words = Words(texts, fold_case=True)
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    shingles = words.shingles(shingle_size)[concat_ranges(words.offsets[:-1], counts)]
    sort_within_groups(shingles, counts)
    set_ids = counts_to_group_ids(counts)
    distinct_idx, _ = find_runs(shingles, set_ids)
    return shingles[distinct_idx], np.bincount(
        set_ids[distinct_idx], minlength=len(counts)
    )


def compute_screening_bits(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return one row of parity bits per set, with the row width sized for the largest set."""
    width = 1 + int(sizes.max()) * _SCREEN_BITS_PER_SHINGLE // 64
    bits, _ = _xor_by_block(
        shingles, sizes, np.full(len(sizes), width), np.uint64(1) << (shingles & 63)
    )
    return bits.reshape(len(sizes), width)


class SizeBands:
    """Ranges of set sizes that share a sketch layout. Pairs are joined in the smaller set's band."""

    def __init__(self, threshold: Fraction):
        limits = [1]
        while limits[-1] < _MAX_SET_SIZE:
            limits.append(math.ceil(limits[-1] * max(_BAND_GROWTH, 1 / threshold)))
        self._limits = np.array(limits)
        self._largest_partner = np.array([limit // threshold for limit in limits])
        # Use one more block than a similar pair can differ in, so at least one block matches.
        self._needed = self._largest_partner - self._limits + 1

    def keys(
        self, shingles: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the join keys, each key's set index, and that set's surplus key count in the band.

        A sketch has more blocks than required and only the fullest become keys, because blocks with
        few shingles often collide across unrelated sets. The surplus allows prefix filtering: among
        its keys that also occur in another set, each set can drop that many from the end, and
        similar sets will still share a key.
        """
        first_band = np.searchsorted(self._largest_partner, sizes)
        band_counts = np.where(
            sizes > 0, np.searchsorted(self._limits, sizes) - first_band + 1, 0
        )
        set_ids = counts_to_group_ids(band_counts)
        bands = concat_ranges(first_band, band_counts)
        band_shingles = shingles[
            concat_ranges(counts_to_offsets(sizes)[set_ids], sizes[set_ids])
        ]
        min_keys = self._needed[bands]
        block_counts = min_keys + min_keys // 2 + 16
        parities, weights = _xor_by_block(
            band_shingles, sizes[set_ids], block_counts, band_shingles
        )

        keys = (
            mix64(parities ^ mix64(concat_ranges(1, block_counts)))
            >> 64 - _WEIGHT_SHIFT
        ).view(np.int64)
        keys |= (_MAX_WEIGHT - weights).clip(0) << _WEIGHT_SHIFT
        keys |= np.repeat(bands << BAND_SHIFT, block_counts)
        sort_within_groups(keys, block_counts)

        offsets = counts_to_offsets(block_counts)
        nonempty_counts = np.diff(counts_to_offsets(weights > 0)[offsets])
        key_counts = nonempty_counts.clip(min_keys, min_keys + min_keys // 8 + 12)
        surplus = np.repeat(key_counts - min_keys, key_counts)
        return (
            keys[concat_ranges(offsets[:-1], key_counts)],
            np.repeat(set_ids, key_counts),
            surplus,
        )


def _xor_by_block(
    shingles: np.ndarray,
    sizes: np.ndarray,
    block_counts: np.ndarray,
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XOR of ``values`` and the shingle count for each block of each set.

    A shingle's leading bits determine its block, so sorted sets are already in block order.
    """
    block_idx = (shingles >> 32) * np.repeat(block_counts, sizes).view(np.uint64) >> 32
    offsets = counts_to_offsets(block_counts)
    weights = np.bincount(
        np.repeat(offsets[:-1], sizes) + block_idx.view(np.int64), None, offsets[-1]
    )
    prefix_xor = np.zeros(len(values) + 1, np.uint64)
    np.bitwise_xor.accumulate(values, out=prefix_xor[1:])
    boundary_xor = prefix_xor[counts_to_offsets(weights)]
    return boundary_xor[1:] ^ boundary_xor[:-1], weights
