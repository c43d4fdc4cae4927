"""Tests for the FM-index and word-level substring deduplication."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from taxiway.llm.fm_index import FMIndex, WaveletTree
from taxiway.llm.substring_dedup import remove_repeated_substrings
from taxiway.sources.dataset import read_table_with_inferred_schema
from tests.compare import assert_rows_equal, get_final_plan, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)

PASSAGE_STRATEGY = st.lists(
    st.integers(0, 3) | st.integers(0, 40), min_size=1, max_size=30
)


def dense_rank_symbols(symbols: list[int]) -> np.ndarray:
    return np.unique(symbols, return_inverse=True)[1]


@given(st.lists(st.integers(0, 2) | st.integers(0, 99), min_size=1, max_size=200))
def test_wavelet_tree_rank_matches_prefix_counts(symbols):
    sequence = dense_rank_symbols(symbols)
    alphabet = np.arange(sequence.max() + 1)
    ends = np.arange(len(sequence) + 1)
    ranks = WaveletTree(sequence).rank(alphabet, np.tile(ends[:, None], len(alphabet)))
    assert ranks.tolist() == [
        np.bincount(sequence[:n], None, len(alphabet)).tolist() for n in ends
    ]


@given(st.lists(st.tuples(PASSAGE_STRATEGY, st.booleans()), min_size=1, max_size=5))
def test_matching_statistics_equal_longest_repeated_substring_lengths(passages):
    texts = ["".join(chr(65 + symbol) for symbol in passage) for passage, _ in passages]
    corpus_text = " ".join(
        f"{text} " * (1 + is_duplicated)
        for text, (_, is_duplicated) in zip(texts, passages)
    )

    def longest_repeated_prefix_length(suffix):
        sizes = range(len(suffix) + 1)
        return max(
            size
            for size in sizes
            if corpus_text.find(suffix[:size]) != corpus_text.rfind(suffix[:size])
        )

    symbols = dense_rank_symbols(
        [symbol for passage, _ in passages for symbol in passage]
    )
    lengths = np.array(list(map(len, texts)))
    index = FMIndex(
        symbols, lengths, np.array([is_duplicated for _, is_duplicated in passages])
    )
    expected = [
        longest_repeated_prefix_length(text[i:])
        for text in texts
        for i in range(len(text))
    ]
    assert index.matching_statistics(symbols, lengths).tolist() == expected


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("window", "crowd"), [(35, 4096), (35, 3), (2, 10)])
def test_deduplication_matches_brute_force(spark, window, crowd):
    rng = random.Random(window + crowd)
    base_text = random_text(rng, 300)
    long_text = random_text(rng, 30_000)
    passages = [random_text(rng, size) for size in (window - 1, window, window + 1, 90)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(rng, base_text, n_edits) for n_edits in range(20)),
        *(
            f"u{n} {random_text(rng, n)} a{n} {passages[n % 4]} z{n} {random_text(rng, 20)}"
            for n in range(60)
        ),
        "ab cd ef " * 12,
        "gh ij " * 60,
        "solo " * window,
        f"{long_text} {long_text[:400]}",
    ]
    deduplicated_df = remove_repeated_substrings(
        make_documents_df(spark, enumerate(texts)), window, crowd
    )
    rows = sorted(collect_rows(deduplicated_df))
    expected = brute_force.remove_repeated_ngrams(texts, window)
    assert [brute_force.words(text) for _, text, *_ in rows] == expected
    for text, expected_words, (_, _, n_words, n_removed, spans) in zip(
        texts, expected, rows, strict=True
    ):
        words = brute_force.words(text)
        assert (n_words, n_removed) == (len(words), len(words) - len(expected_words))
        for span in reversed(spans):
            del words[span["start"] : span["end"]]
        assert words == expected_words


def test_treats_duplicate_and_null_ids_as_separate_documents_and_preserves_whitespace(
    spark,
):
    rows = [
        (1, " keep\tthis a b c\n\nand this "),
        (1, "other text, same id"),
        (None, "x a b  c"),
        (None, None),
        (2, "sent in twice"),
        (2, "sent in twice"),
    ]
    conflicting_df = with_conflicting_columns(
        make_documents_df(spark, rows), "owner variant spans n_words removed"
    )
    assert_rows_equal(
        remove_repeated_substrings(conflicting_df, window=3).drop("removed"),
        [
            (1, " keep\tthis and this ", 7, 3),
            (1, "other text, same id", 4, 0),
            (None, "x ", 4, 3),
            (None, "", 0, 0),
            (2, "", 3, 3),
            (2, "", 3, 3),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_corpus_is_shuffled_once(spark, configure, sample_dir):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    deduplicated_df = remove_repeated_substrings(
        read_table_with_inferred_schema(spark, sample_dir, "documents")
    )
    assert get_final_plan(deduplicated_df).count("documents.parquet") == 1
