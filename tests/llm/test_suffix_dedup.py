"""Test substring deduplication against a brute-force set of seen windows. All texts are synthetic."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from taxiway.llm import jobs, suffix_dedup
from taxiway.llm.suffix_dedup import remove_later_repeats
from taxiway.llm.suffix_sort import sort_suffixes
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.brute_force import strip_later_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    read_texts,
    with_conflicting_columns,
)


def assert_matches_brute_force(spark, texts, window, **options):
    documents = list(enumerate(texts, -3))
    shuffled = random.Random(0).sample(documents, len(documents))
    expected = [
        (doc_id, deduplicated, size, size - len(deduplicated), spans)
        for (doc_id, text), (deduplicated, spans) in zip(
            documents, strip_later_repeats(texts, window)
        )
        for size in [len((text or "").encode())]
    ]
    corpus_df = with_conflicting_columns(
        make_documents_df(spark, shuffled), "text_hash start end spans owner kept"
    )
    assert_rows_equal(remove_later_repeats(corpus_df, window, **options), expected)


@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=200),
    st.integers(1, 30),
    st.integers(1, 3),
)
def test_sort_suffixes_orders_to_depth_and_groups_equal_prefixes(values, depth, copies):
    data = bytes(values * copies)
    starts = np.arange(max(len(data) - depth + 1, 0))
    suffixes, groups = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    prefixes = [data[offset : offset + depth] for offset in suffixes]
    assert sorted(suffixes) == list(starts) and prefixes == sorted(prefixes)
    assert list(groups) == [
        i for i in range(len(prefixes)) if not i or prefixes[i] != prefixes[i - 1]
    ]


def test_keeps_first_occurrence_and_repeats_shorter_than_window(spark):
    texts = {1: "abcde-abcd", 2: "xabcdey", 3: "bcde-", 4: "aaaaaaa", 5: "ab", 6: "cde"}
    deduplicated_df = remove_later_repeats(make_documents_df(spark, texts), window=5)
    assert_rows_equal(
        deduplicated_df.select("doc_id", col("kept").cast("string")),
        [(1, "abcde-abcd"), (2, "xy"), (3, ""), (4, "a"), (5, "ab"), (6, "cde")],
    )


@pytest.mark.parametrize("window", [1, 7, 100])
def test_duplicates_near_duplicates_and_edge_cases_match_brute_force(
    spark, as_if_large, window
):
    rng = random.Random(window)
    originals = [random_text(rng, rng.randrange(5, 120)) for _ in range(30)]
    variants = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(4))
        for _ in range(40)
    ]
    assert_matches_brute_force(
        spark, [*variants, *EDGE_CASE_TEXTS, *originals, *EDGE_CASE_TEXTS], window
    )


def test_skewed_duplicates_and_boilerplate_are_split_across_rounds(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(1)
    duplicate = random_text(rng, 60)
    boilerplate = random_text(rng, 18)
    texts = [duplicate] * 200 + [
        f"{random_text(rng, 15)} {boilerplate} {random_text(rng, 15)}"
        for _ in range(200)
    ]
    rng.shuffle(texts)
    max_bucket_sizes = []
    original_sort = suffix_dedup._BucketSortRound.sort

    def spy_sort(sort_round, segments_df):
        schema = f"{suffix_dedup._SEGMENT_SCHEMA}, route long, salted boolean"
        bucket_sizes_df = (
            segments_df.mapInArrow(sort_round._deal, schema).groupBy("route").count()
        )
        max_bucket_sizes.append(bucket_sizes_df.agg(F.max("count")).first()[0])
        return original_sort(sort_round, segments_df)

    monkeypatch.setattr(suffix_dedup._BucketSortRound, "sort", spy_sort)
    assert_matches_brute_force(spark, texts, 100, crowd=6)
    assert len(max_bucket_sizes) >= 3 and max(max_bucket_sizes) < 25


def test_handles_texts_longer_than_a_segment(spark):
    rng = random.Random(2)
    long_text = random_text(rng, 30_000)
    texts = [long_text[30_000:40_000], long_text + long_text[:70_000], "z" * 90_000]
    assert_matches_brute_force(spark, texts, 100)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "abcdef"),
        (7, "abcdef"),
        (7, "abcdef"),
        (8, "1uvwxyz"),
        (8, "2uvwxyz"),
    ]
    deduplicated_df = remove_later_repeats(make_documents_df(spark, rows), window=4)
    assert_rows_equal(
        deduplicated_df.select("doc_id", "n_removed"),
        [(None, 6), (7, 0), (7, 0), (8, 0), (8, 6)],
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    corpus_df = make_documents_df(
        spark, {1: "é-shared-é", 2: "©-shared-è", 3: "🙂", 4: "🙃"}
    )
    byte_level, char_level = (
        dict(
            collect_rows(
                remove_later_repeats(corpus_df, 3, whole_characters=enabled).select(
                    "doc_id", "kept"
                )
            )
        )
        for enabled in (False, True)
    )
    assert (byte_level[2], byte_level[4]) == (b"\xc2\xa8", b"\x83")
    assert (char_level[2].decode(), char_level[4].decode()) == ("©è", "🙃")


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(sorted(read_texts(sample_dir).items()))
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for (doc_id, text), (deduplicated, spans) in zip(
            texts.items(), strip_later_repeats(texts.values(), 100)
        )
        for size in [len(text.encode())]
    ]
    assert_rows_equal(jobs.suffix_dedup(spark, sample_dir), expected)
