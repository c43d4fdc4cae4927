"""Tokenize text inside Spark tasks using a vocabulary from the ``tokenizers`` library."""

import os
import string
from collections.abc import Callable
from dataclasses import asdict, dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from taxiway.llm.arrays import counts_to_offsets
from taxiway.llm.word_memory import WordCache
from taxiway.llm.words import is_space, string_array, text_bytes

# Approximate batch size at which encoding performs best.
BATCH_BYTES = 1 << 22

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_TWO_BYTE_SPACE_LEAD = 0xC2
_THREE_BYTE_SPACE_LEADS = (0xE1, 0xE2, 0xE3)

# Covers every kind of boundary between a word and the whitespace or punctuation that follows it.
_PROBE_TEXT = " It's 12 of the élèves' (a)  b.\nC,\r\n\n\td:\t  e \n 中 3\n"
_PROBE_TEXT += "it".join(string.punctuation)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition to send to executors, and the end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, file: str, end_id: int, folder: str | None = None) -> Self:
        """Read a tokenizer's JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], file)
        return cls(path.read_text(encoding="utf-8"), end_id)


def make_encoder_factory(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], "Encoder"]:
    """Return a function that gets the encoder shared by all tasks of a Python worker.

    The encoder is stored in the broadcast value, which a worker retains as long as its tasks use
    it, so the word cache persists across tasks.
    """
    vocabulary_broadcast = spark.sparkContext.broadcast(asdict(vocabulary))

    def get_encoder() -> Encoder:
        worker_state = vocabulary_broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(Vocabulary(**worker_state))
        return worker_state["encoder"]

    return get_encoder


class Encoder:
    """Tokenizer wrapper that caches ids per word while matching the output for whole texts.

    Texts are split where whitespace follows a word or punctuation follows a letter. Tokenizers
    whose tokens can span such a boundary are detected at load time and given whole texts instead.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = vocabulary.end_id
        self._added = list(self._tokenizer.get_added_tokens_decoder().values())
        delimiters = set(string.punctuation).difference(
            "'", *(token.content for token in self._added)
        )
        self._is_mark = np.isin(np.arange(256), list(map(ord, delimiters)))
        self._cuts_words = self._words_stand_alone()
        self._memory = WordCache(self._encode_pieces)

    @property
    def id_bits(self) -> int:
        """The number of bits needed to store the largest token id."""
        return max(self._end_id, *self._tokenizer.get_vocab().values(), 1).bit_length()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text.

        The end-of-document id is appended to every text. Nulls are treated as empty.
        """
        data, bounds = text_bytes(texts)
        splits = (
            self._word_cuts(data, bounds) if self._cuts_words else np.unique(bounds)
        )
        ids, counts = self._memory.ids_of(string_array(data, splits))
        offsets = counts_to_offsets(counts)[np.searchsorted(splits, bounds)]
        return np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            pieces.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pieces)
        )
        return np.array(encoding.ids, "<u4"), counts

    def _words_stand_alone(self) -> bool:
        if any(
            token.rstrip or token.content.split() != [token.content]
            for token in self._added
        ):
            return False
        data, bounds = text_bytes(pa.array([_PROBE_TEXT]))
        per_word_ids, _ = self._encode_pieces(
            string_array(data, self._word_cuts(data, bounds))
        )
        return (
            per_word_ids.tolist()
            == self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )

    def _word_cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return split offsets at text bounds and word ends. Omitting an ambiguous one is safe."""
        spaces = np.flatnonzero(is_space(data[1:]) & (data[:-1] > 32)) + 1
        after_space = data.take(spaces - 2, mode="clip") == _TWO_BYTE_SPACE_LEAD
        after_space |= np.isin(
            data.take(spaces - 3, mode="clip"), _THREE_BYTE_SPACE_LEADS
        )
        is_letter = (data | 32) - 97 < 26
        after_letter = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & (data[1:] > 32)) + 1
        )
        delimiters = after_letter[self._is_mark[data[after_letter]]]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[spaces[~after_space]] = is_split[delimiters] = is_split[bounds] = True
        return np.flatnonzero(is_split)


def pack_token_ids(ids: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Pack each consecutive group of ids into a binary value of little-endian uint32s."""
    data = ids.astype("<u4", copy=False).view(np.uint8)
    return string_array(data, 4 * counts_to_offsets(counts)).view(pa.binary())
