"""Test the array helpers shared by all corpus operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from taxiway.llm.arrays import split_batches_by_key
from taxiway.llm.shared_keys import find_shared_keys
from taxiway.llm.words import Words
from tests.compare import collect_rows
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("abAZ09@[`{ \t\n\r\x00\x1c\x7fé漢", max_size=40), max_size=6
)


@given(TEXTS_STRATEGY, st.integers(0, 2))
def test_word_splitting_matches_regex_reference(texts, offset):
    sliced, texts = pa.array(texts, pa.string())[offset:], texts[offset:]
    for words, split in (
        (Words(sliced), brute_force.words),
        (
            Words(sliced, fold_case=True, alphanumeric=True),
            brute_force.alphanumeric_words,
        ),
    ):
        assert words.counts.tolist() == [len(split(text)) for text in texts]
        assert words.strings().to_pylist() == [
            word for text in texts for word in split(text)
        ]


@given(st.lists(st.text("aaaab\x00 ", max_size=60), max_size=6), st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, size):
    word_lists = [text.split() for text in texts]
    shingles = [
        tuple(words[start : start + size])
        for words in word_lists
        for start in range(len(words))
    ]
    hashes = Words(pa.array(texts, pa.string())).shingles(size).tolist()
    assert (
        len(set(shingles))
        == len(set(hashes))
        == len(set(zip(shingles, hashes, strict=True)))
    )


@given(
    st.lists(st.integers(-3, 6), max_size=30).map(sorted),
    st.integers(1, 8),
    st.integers(1, 9),
)
def test_rebatching_preserves_rows_and_keeps_each_key_in_one_batch(
    keys, batch_size, limit
):
    columns = {
        "key": pa.array(keys, "int64"),
        "text": pa.array(["ab"] * len(keys), "string"),
    }
    batches = split_batches_by_key(
        pa.table(columns).to_batches(batch_size), "key", limit
    )
    groups = [batch["key"].to_pylist() for batch in batches]
    assert [key for group in groups for key in group] == keys
    assert all(groups) and sum(len(set(group)) for group in groups) == len(set(keys))


def test_finds_exactly_the_duplicate_keys_despite_a_hot_key(spark):
    rng = np.random.default_rng(0)
    keys_by_doc = {
        doc_id: [7, *rng.integers(-2000, 2000, 5).tolist()] for doc_id in range(300)
    }
    documents_df = make_documents_df(
        spark,
        {doc_id: " ".join(map(str, keys)) for doc_id, keys in keys_by_doc.items()},
    )

    def extract_keys(batch):
        batch_keys = [
            int(key) for text in batch["text"].to_pylist() for key in text.split()
        ]
        return [np.array(batch_keys), np.repeat(batch["doc_id"].to_numpy(), 6)]

    counts = Counter(key for keys in keys_by_doc.values() for key in keys)
    shared_keys_df = find_shared_keys(
        documents_df, extract_keys, ["key", "doc_id"], expected=10**7
    )
    expected = [
        (key, doc_id)
        for doc_id, keys in keys_by_doc.items()
        for key in keys
        if counts[key] > 1
    ]
    assert sorted(collect_rows(shared_keys_df)) == sorted(expected)
