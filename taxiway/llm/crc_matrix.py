"""Vectorized CRC-32 over arrays of byte strings.

Distinct strings of equal length are stacked as the rows of a byte matrix, so one table lookup per
column updates all of their checksums at once.
"""

import math

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from taxiway.llm.arrays import find_runs
from taxiway.llm.words import text_bytes

# The reflected CRC-32 polynomial used by zlib.
_POLYNOMIAL = 0xEDB88320
_BITS = np.arange(32, dtype=np.uint32)
_MAX_COLUMNS = 256


def _build_crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = table >> 1 ^ (table & 1) * np.uint32(_POLYNOMIAL)
    return table


_CRC_TABLE = _build_crc_table()


def crc32(strings: pa.StringArray) -> np.ndarray:
    """Return the unsigned CRC-32 of each string's UTF-8 bytes, hashing duplicates only once."""
    encoded = strings.dictionary_encode()
    data, offsets = text_bytes(encoded.dictionary)
    lengths = np.diff(offsets)
    length_order = np.argsort(lengths)
    checksums = np.empty(len(lengths), np.uint32)
    for start, count in zip(*find_runs(lengths[length_order]), strict=True):
        indices = length_order[start : start + count]
        matrix = sliding_window_view(data, lengths[indices[0]])[offsets[indices]]
        checksums[indices] = _compute_row_checksums(matrix)
    return checksums[encoded.indices.to_numpy()]


def _compute_row_checksums(matrix: np.ndarray) -> np.ndarray:
    """Compute each row's CRC-32, splitting wide matrices into blocks to take O(sqrt(width)) steps.

    CRC is linear: the state after a block is the XOR of that block applied to a zero state and an
    all-zero block applied to each set bit of the previous state.
    """
    num_rows, num_cols = matrix.shape
    states = np.full(num_rows, 0xFFFFFFFF, np.uint32)
    if num_cols <= _MAX_COLUMNS:
        return ~_update_crc_states(states, matrix)
    block_size = math.isqrt(num_cols)
    head = matrix[:, : num_cols % block_size]
    blocks = matrix[:, num_cols % block_size :].reshape(-1, block_size)
    block_crcs = _update_crc_states(np.zeros(len(blocks), np.uint32), blocks).reshape(
        num_rows, -1
    )
    bit_transitions = _update_crc_states(
        np.uint32(1) << _BITS, np.zeros((32, block_size), np.uint8)
    )
    states = _update_crc_states(states, head)
    for block_crc in block_crcs.T:
        states = block_crc ^ np.bitwise_xor.reduce(
            bit_transitions * (states[:, None] >> _BITS & 1), axis=1
        )
    return ~states


def _update_crc_states(states: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    for column in matrix.T:
        states = _CRC_TABLE.take(states.astype(np.uint8) ^ column) ^ states >> 8
    return states
