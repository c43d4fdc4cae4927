"""Test the word encoding cache against uncached encoding."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from taxiway.llm.word_memory import WordCache


def code_points(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    word_list = words.to_pylist()
    if "fail" in word_list:
        raise ValueError("cannot encode")
    return np.array(list(map(ord, "".join(word_list))), "<u4"), np.array(
        list(map(len, word_list)), int
    )


def assert_cache_lookup_matches(cache: WordCache, words: list[str]) -> None:
    ids, counts = cache.ids_of(pa.array(words, pa.string()))
    assert "".join(map(chr, ids)) == "".join(words)
    assert counts.tolist() == list(map(len, words))


@given(
    st.lists(
        st.lists(st.text("ab \n\0é", max_size=3) | st.text(max_size=20), max_size=20)
    ),
    st.sampled_from([1, 16, 64]),
    st.sampled_from([0, 300, 1 << 20]),
)
@settings(max_examples=200, deadline=None)
def test_collisions_and_eviction_do_not_change_ids(batches, slots, max_bytes):
    cache = WordCache(code_points, slots, max_bytes)
    for words in batches:
        assert_cache_lookup_matches(cache, words)


def test_cached_word_is_not_reencoded():
    encoded_words = []

    def spy_encode(words):
        encoded_words.extend(words.to_pylist())
        return code_points(words)

    cache = WordCache(spy_encode)
    for words in (
        ["one", "two", "one"],
        ["two", "x" * 100_000],
        ["x" * 100_000, "one"],
    ):
        assert_cache_lookup_matches(cache, words)
    assert encoded_words == ["one", "two", "x" * 100_000]


def test_failed_batch_does_not_corrupt_cache():
    cache = WordCache(code_points)
    assert_cache_lookup_matches(cache, ["before"])
    with pytest.raises(ValueError, match="cannot encode"):
        cache.ids_of(pa.array(["x" * 100_000, "fail"]))
    assert_cache_lookup_matches(cache, ["after", "x" * 100_000, "before"])
