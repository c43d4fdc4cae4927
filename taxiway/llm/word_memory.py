"""Per-worker cache of token ids by word, so that each word is encoded only once.

A worker sees millions of words, but each batch contains only a few of them. Lookups and inserts
therefore take time proportional to the batch size, regardless of how full the cache is.
"""

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from taxiway.llm.arrays import counts_to_offsets, concat_ranges, slice_by_bytes
from taxiway.llm.words import Words, string_array, text_bytes

# Approximate amount of text passed to the tokenizer per call.
_BYTES_PER_ENCODE_CALL = 1 << 15

# Maps words to their concatenated token ids and the token count of each word.
EncodeFn = Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]


class WordCache:
    """A linear-probing hash table that is cleared when it is half full or exceeds ``max_bytes``.

    Hashes are used only to select slots. A cache hit requires an exact match of the word's bytes.
    """

    def __init__(
        self, encode: EncodeFn, slots: int = 1 << 22, max_bytes: int = 1 << 26
    ):
        self._encode = encode
        self._slots = slots
        self._max_bytes = max_bytes
        self._forget(slots)

    def ids_of(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and counts for ``words``, calling ``encode`` on cache misses only."""
        dict_encoded = words.dictionary_encode()
        entries = self._learn(dict_encoded.dictionary)
        return self._ids.take(entries[dict_encoded.indices.to_numpy()])

    def _forget(self, slots: int) -> None:
        self._table = np.full(slots, -1, np.int32)
        self._words, self._ids = _RaggedBuffer("u1"), _RaggedBuffer("<u4")

    def _learn(self, words: pa.StringArray) -> np.ndarray:
        """Return the entry index of each word, inserting missing ones. Words must be distinct."""
        is_half_full = 2 * (len(self._words) + len(words)) >= len(self._table)
        if is_half_full or self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget(max(self._slots, 2 * len(words)))
        slots = self._probe(words)
        entries = self._table[slots]
        misses = np.flatnonzero(entries < 0)
        new_words = words.take(misses)
        # Encode everything before inserting, so a failed task cannot corrupt the shared cache.
        encoded = [
            self._encode(new_words[chunk])
            for chunk in slice_by_bytes(new_words, _BYTES_PER_ENCODE_CALL)
        ]
        entries[misses] = len(self._words) + np.arange(len(misses))
        data, offsets = text_bytes(new_words)
        self._words.extend(data, np.diff(offsets))
        for ids, counts in encoded:
            self._ids.extend(ids, counts)
        # If new words collide on a free slot, only one is indexed. The rest miss again next time.
        self._table[slots[misses]] = entries[misses]
        return entries

    def _probe(self, words: pa.StringArray) -> np.ndarray:
        """Return the slot holding each word, or the first free slot in its probe sequence."""
        hasher = Words(words)
        hashes = hasher.hash_bytes(
            hasher.text_offsets[:-1], np.diff(hasher.text_offsets)
        )
        slots = (hashes % len(self._table)).view(np.int64)
        pending = np.arange(len(words))
        while len(pending := pending[self._table[slots[pending]] >= 0]):
            data, lengths = self._words.take(self._table[slots[pending]])
            differs = pc.not_equal(
                string_array(data, counts_to_offsets(lengths)), words.take(pending)
            )
            pending = pending[differs.to_numpy(zero_copy_only=False)]
            slots[pending] = (slots[pending] + 1) % len(self._table)
        return slots


class _RaggedBuffer:
    """Variable-length numeric lists stored contiguously in a buffer that grows in place."""

    def __init__(self, dtype: str):
        self._dtype = dtype
        self._values = bytearray()
        self._offsets = array("q", [0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._values) + self._offsets.itemsize * len(self._offsets)

    def extend(self, values: np.ndarray, counts: np.ndarray) -> None:
        self._offsets.frombytes(
            (self._offsets[-1] + counts_to_offsets(counts)[1:]).tobytes()
        )
        self._values += values.astype(self._dtype, copy=False).tobytes()

    def take(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.frombuffer(self._offsets, np.int64)
        starts = offsets.take(indices)
        counts = offsets[1:].take(indices) - starts
        return (
            np.frombuffer(self._values, self._dtype).take(
                concat_ranges(starts, counts)
            ),
            counts,
        )
