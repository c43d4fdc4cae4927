"""Tests for parity sketches, and for the similarity join against an all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from taxiway.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_clusters,
)
from taxiway.llm.parity_sketch import BAND_SHIFT, SizeBands, compute_screening_bits
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)


def generate_near_duplicates(seed: int) -> dict[int, str | None]:
    """Generate a corpus of near-duplicate texts.

    It includes exact duplicates, variants above and below the similarity threshold, a chain
    of cumulative edits, and texts that share boilerplate.
    """
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "two words"]
    for size in (6, 9, 14, 25, 60, 150, 400):
        original = random_text(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randrange(2 + size // 20))
            for _ in range(16)
        ]
        texts += [
            original.upper(),
            *(f"{original} {random_text(rng, n)}" for n in (1, size // 6)),
        ]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 6))
    boilerplate = random_text(rng, 200)
    texts += [f"{boilerplate} {random_text(rng, 4 * i)}" for i in range(20)]
    rng.shuffle(texts)
    return dict(enumerate(texts, -5))


@given(
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)]),
    st.integers(1, 40) | st.integers(1, 2000),
    st.floats(0, 1),
    st.integers(0, 2**32),
)
@settings(max_examples=300)
def test_sets_at_threshold_share_join_key_and_pass_screening(
    threshold, overlap, left_fraction, seed
):
    num_different = overlap // threshold - overlap
    shingles = np.random.default_rng(seed).integers(
        0, 2**64, overlap + num_different, np.uint64
    )
    num_left_only = int(left_fraction * num_different)
    sets = [
        np.sort(shingles[: num_left_only + overlap]),
        np.sort(shingles[num_left_only:]),
    ]
    flat_shingles = np.concatenate(sets)
    sizes = np.array(list(map(len, sets)))

    keys, set_ids, surplus = SizeBands(threshold).keys(flat_shingles, sizes)
    is_shared = np.isin(keys, np.intersect1d(keys[set_ids == 0], keys[set_ids == 1]))
    key_counts = Counter()
    for set_id, band in set(zip(set_ids, keys >> BAND_SHIFT)):
        mask = (set_ids == set_id) & (keys >> BAND_SHIFT == band)
        key_counts.update(
            sorted(keys[mask & is_shared], reverse=True)[surplus[mask][0] :]
        )
    assert 2 in key_counts.values()

    left_bits, right_bits = compute_screening_bits(flat_shingles, sizes)
    assert np.bitwise_count(left_bits ^ right_bits).sum() <= num_different


@pytest.mark.parametrize(
    ("size", "threshold", "limit"), [(4, 0.85, 1 << 18), (5, 0.8, 900)]
)
def test_clusters_match_brute_force_with_and_without_hot_key_splitting(
    spark, size, threshold, limit
):
    texts = generate_near_duplicates(size)
    clusters_df = find_similarity_clusters(
        make_documents_df(spark, texts), size, threshold, limit
    )
    assert_rows_equal(
        clusters_df.drop("text_hash"),
        brute_force.near_duplicate_clusters(texts, size, threshold),
    )


def test_clusters_match_brute_force_when_many_variants_share_edits(spark):
    rng = random.Random(0)

    def make_variant():
        words = [f"w{i}" for i in range(rng.choice([44, 49, 50, 50]))]
        for i in rng.sample(range(0, 44, 4), rng.randrange(1, 7)):
            words[i] = rng.choice("xyz")
        return " ".join(words)

    texts = {doc_id: make_variant() for doc_id in range(400)}
    expected = brute_force.near_duplicate_clusters(texts, 2, 0.85)
    assert 20 < len({component for *_, component in expected}) < 300
    clusters_df = find_similarity_clusters(
        make_documents_df(spark, texts), 2, 0.85, slice_shingles=700
    )
    assert_rows_equal(clusters_df.drop("text_hash"), expected)


def test_finds_all_similar_pairs_between_representatives(spark):
    texts = generate_near_duplicates(1)
    pairs_df, membership_df = find_similar_pairs(
        make_documents_df(spark, texts), 3, 0.7, slice_shingles=1500
    )
    representatives = {}
    for doc_id, text in texts.items():
        representatives.setdefault(brute_force.shingle_set(text, 3) or doc_id, doc_id)
    expected = [
        (n, representatives[brute_force.shingle_set(text, 3) or n])
        for n, text in texts.items()
    ]
    assert_rows_equal(membership_df, expected)
    assert_rows_equal(
        pairs_df,
        brute_force.links({n: texts[n] for n in representatives.values()}, 3, 0.7),
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = random.Random(0)
    long_text = random_text(rng, 40_000)
    words = [f"w{i}" for i in range(20)]
    rows = [
        (1, " ".join(words[:17])),
        (2, " ".join(words)),
        (3, " ".join(words[4:])),
        *[(4, "sent in twice")] * 2,
        (5, "short"),
        (5, "the larger set"),
        (None, "no id"),
        (6, None),
        (7, None),
        (8, long_text),
        (9, f"another start {long_text}"),
    ]
    corpus_df = with_conflicting_columns(
        make_documents_df(spark, rows), "row first text_hash component_id label"
    )
    deduplicated_df = drop_near_duplicates(corpus_df, shingle_words=1, threshold=0.85)
    assert deduplicated_df.columns == corpus_df.columns
    expected = [(*rows[i], "mine") for i in (0, 2, 3, 6, 7, 8, 9, 10)]
    assert_rows_equal(deduplicated_df.select("doc_id", "text", "first"), expected)


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_similarity_clusters(make_documents_df(spark, {}), threshold=0)
