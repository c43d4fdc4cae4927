"""Tests for importance resampling against a plain Python reference. All texts are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from taxiway.llm import jobs
from taxiway.llm.crc_matrix import crc32
from taxiway.llm.importance import (
    Features,
    ImportanceModel,
    sample_by_importance,
    fit_importance_model,
    filter_sampled,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.brute_force import importance_resample
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_texts,
    table,
    with_conflicting_columns,
)

UNIT_WEIGHT_MODEL = ImportanceModel(Features(max_words=1, buckets=1), np.array([1]))


@given(st.lists(st.text(max_size=12)))
def test_matrix_crc32_matches_zlib(strings):
    actual = crc32(pa.array(strings * 2, pa.string()))
    assert actual.tolist() == [zlib.crc32(value.encode()) for value in strings * 2]


@pytest.mark.parametrize("length", [256, 257, 289, 1000, 3_000_001])
def test_matrix_crc32_matches_zlib_for_long_strings(length):
    strings = [
        random.Random(seed).randbytes(length).hex()[:length] for seed in range(3)
    ]
    assert crc32(pa.array(strings)).tolist() == [
        zlib.crc32(value.encode()) for value in strings
    ]


@pytest.mark.parametrize(("max_words", "buckets"), [(1, 10_000), (3, 97)])
def test_sampling_matches_brute_force(spark, as_if_large, max_words, buckets):
    rng = random.Random(max_words)
    generated = [random_text(rng, rng.randrange(10, 60)) for _ in range(200)]
    texts = dict(
        enumerate(
            [*generated, *EDGE_CASE_TEXTS, generated[0], random_text(rng, 300_000)], -5
        )
    )
    target = [random_text(rng, 40, vocabulary=50) for _ in range(10)] + EDGE_CASE_TEXTS
    corpus_df = with_conflicting_columns(
        make_documents_df(spark, texts), "weight score rank found text_hash contest"
    )
    model = fit_importance_model(
        corpus_df,
        table(spark, "benchmark", enumerate(target)),
        Features(max_words, buckets),
    )
    scored_df = sample_by_importance(corpus_df, model, 35, min_words=20, seed=2024)
    expected = importance_resample(texts, target, max_words, buckets, 35, 20)
    assert_rows_equal(scored_df.drop("n_words", "text_hash"), expected)

    sampled_df = filter_sampled(corpus_df, scored_df)
    assert sampled_df.columns == corpus_df.columns
    assert_rows_equal(
        sampled_df.select("doc_id"), [row[:1] for row in expected if row[-1]]
    )


def test_ties_break_by_smaller_id_and_duplicates_rank_consecutively(spark):
    ids = [None, 9, 4, 4, 6]
    baseline_df = sample_by_importance(
        make_documents_df(spark, [(n, "") for n in ids]), UNIT_WEIGHT_MODEL, 100
    )
    noise = dict(collect_rows(baseline_df.select("doc_id", "score")))
    tied_df = make_documents_df(spark, [(n, "a " * (20_000 - noise[n])) for n in ids])
    assert_rows_equal(
        sample_by_importance(tied_df, UNIT_WEIGHT_MODEL, 99).select(
            "doc_id", "score", "rank"
        ),
        [
            (4, 20_000, 1),
            (4, 20_000, 2),
            (6, 20_000, 3),
            (9, 20_000, 4),
            (None, 20_000, None),
        ],
    )


def test_documents_are_sampled_in_proportion_to_likelihood_ratio(spark):
    triple_weight_model = ImportanceModel(
        Features(max_words=1, buckets=1), np.array([1099])
    )
    corpus_df = make_documents_df(spark, {n: "word" * (n % 2) for n in range(40_000)})
    sampled_df = filter_sampled(
        corpus_df, sample_by_importance(corpus_df, triple_weight_model, 2.5)
    )
    counts = dict(collect_rows(sampled_df.groupBy("text").count()))
    assert sum(counts.values()) == 1000 and 700 < counts["word"] < 800


def test_empty_target_is_treated_as_uniform_distribution(spark):
    texts = {1: "a a a b", 2: None}
    corpus_df = make_documents_df(spark, texts)
    model = fit_importance_model(
        corpus_df, table(spark, "benchmark", []), Features(1, 16)
    )
    scored_df = sample_by_importance(corpus_df, model, 50, seed=2024).drop(
        "n_words", "text_hash"
    )
    assert_rows_equal(scored_df, importance_resample(texts, [], 1, 16, 50, 0))


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    target = list(read_texts(sample_dir, "benchmark").values())
    expected = importance_resample(read_texts(sample_dir), target, 1, 10_000, 10, 20)
    result_df = jobs.importance_resampling(spark, sample_dir)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert_rows_equal(result_df, expected)
