"""Tests for language profiles, Jensen-Shannon distances and rule-based quality filtering."""

import math
import random
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnull, median, when

from taxiway.llm import jobs, quality_rules
from taxiway.llm.quality_rules import (
    apply_quality_rules,
    jensen_shannon_distance,
    build_language_profiles,
)
from taxiway.sources.dataset import read_table_with_inferred_schema
from tests.compare import collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    table,
    with_conflicting_columns,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def distance(left: Counter, right: Counter) -> float:
    probabilities = [
        (left[key] / left.total(), right[key] / right.total()) for key in left | right
    ]
    terms = (
        p * math.log2(2 * p / sum(pair)) / 2
        for pair in probabilities
        for p in pair
        if p
    )
    return math.sqrt(sum(terms))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    return [random_text(rng, 200) for _ in range(30)]


@pytest.fixture(scope="module")
def references(spark, corpus):
    rows = [(doc_id, text, "en", None, None) for doc_id, text in enumerate(corpus)]
    rows += [(None, " ", "xx", None, 0), (1, corpus[0] * 20, None, None, 0)]
    return build_language_profiles(table(spark, "documents", rows), common_words=5)


def test_distance_is_zero_for_equal_and_one_for_disjoint_distributions():
    distances = jensen_shannon_distance(
        np.array([[2, 6, 0], [0, 0, 5]]), np.array([1, 3, 0])
    )
    assert distances.tolist() == pytest.approx([0, 1])


def test_profiles_and_distances_match_brute_force(spark, corpus, references):
    word_counts = Counter(word for text in corpus for word in text.split())
    common_words = dict(
        sorted(word_counts.items(), key=lambda entry: (-entry[1], entry[0]))[:5]
    )

    def count_char_classes(text):
        return Counter(
            {" ": "space", "\n": "line break"}.get(char, "lower") for char in text
        )

    def count_word_bins(text):
        return Counter(word if word in common_words else None for word in text.split())

    ((lang, n_words, char_counts, top_words),) = collect_rows(references.drop("usual"))
    assert (lang, n_words, dict(top_words)) == ("en", word_counts.total(), common_words)
    assert dict(char_counts) == count_char_classes("".join(corpus))
    result = apply_quality_rules(
        make_documents_df(spark, {1: corpus[0]}), references
    ).first()
    corpus_char_classes = count_char_classes("".join(corpus))
    corpus_word_bins = count_word_bins(" ".join(corpus))
    assert result.char_distance == pytest.approx(
        distance(count_char_classes(corpus[0]), corpus_char_classes)
    )
    assert result.word_distance == pytest.approx(
        distance(count_word_bins(corpus[0]), corpus_word_bins)
    )


def test_base_metrics_match_brute_force_on_edge_case_rows(spark, references):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(rng, 300_000),
        *(random_text(rng, 80, 5) for _ in range(20)),
    ]
    rows = [(i % 3 or None, text) for i, text in enumerate(texts)]
    conflicting_df = with_conflicting_columns(
        make_documents_df(spark, rows), "row reference measures kept N_WORDS"
    )
    actual = collect_rows(
        apply_quality_rules(conflicting_df, references).select(
            "text", "row", *BASE_METRIC_COLUMNS
        )
    )
    assert Counter(actual) == Counter(
        (t, "mine", *brute_force.base_quality_metrics(t)) for t in texts
    )


def test_sets_base_failed_and_kept_flags(spark, references):
    words = random_text(random.Random(2), 400).split()
    distinct_words = [f"w{i}" for i in range(75)]
    cases = [
        ("en", words, False, True),
        ("en", words[:50], False, True),
        ("en", words[:49], True, False),
        ("en", [word.upper() for word in words], False, False),
        ("en", [f"{word}###" for word in words], False, False),
        ("en", [f"{a}x{b} e" for a, b in zip(words, reversed(words))], False, False),
        ("xx", words, False, True),
        ("yy", [word.upper() for word in words], False, False),
        (None, words, False, True),
        (None, distinct_words + distinct_words[:25], False, False),
        (None, distinct_words[:74] + distinct_words[:25], True, False),
    ]
    rows = [
        (doc_id, " ".join(doc_words), lang, None, None)
        for doc_id, (lang, doc_words, *_) in enumerate(cases)
    ]
    result_df = apply_quality_rules(
        table(spark, "documents", rows), references
    ).orderBy("doc_id")
    actual = collect_rows(
        result_df.select("base_failed", "kept", isnull("word_distance"))
    )
    assert actual == [(base_failed, kept, False) for *_, base_failed, kept in cases]


def test_texts_without_profile_fall_back_to_nearest_or_own_profile(spark, corpus):
    # Synthetic test data: a second language, a third in another script, and corrupted copies.
    caesar_shift = {letter: 97 + (letter + 1) % 26 for letter in range(97, 123)}
    cyrillic_shift = {letter: letter + 975 for letter in range(97, 123)}
    profile_rows = [(0, text, "en", None, None) for text in corpus]
    profile_rows += [
        (0, text.translate(caesar_shift), "zz", None, None) for text in corpus
    ]
    text = random_text(random.Random(3), 400)
    corrupted_texts = [text.upper(), text.replace(" ", "### ")]
    cases = [
        ("zz", text.translate(caesar_shift), True),
        (None, text.translate(caesar_shift), True),
        (None, text, True),
        ("xx", text.translate(cyrillic_shift), True),
        *(
            (lang, corrupted, False)
            for lang, corrupted in zip((None, None, "vv", "ww"), corrupted_texts * 2)
        ),
    ]
    rows = [
        (doc_id, text, lang, None, None) for doc_id, (lang, text, _) in enumerate(cases)
    ]
    profiles_df = build_language_profiles(table(spark, "documents", profile_rows))
    result_df = apply_quality_rules(
        table(spark, "documents", rows), profiles_df
    ).orderBy("doc_id")
    actual = collect_rows(result_df.select("kept", "char_distance", "word_distance"))
    assert [kept for kept, *_ in actual] == [kept for *_, kept in cases]
    assert actual[1] == pytest.approx(actual[0])


def test_nearest_language_ties_are_broken_alphabetically(spark, corpus):
    profile_rows = [
        (0, text, lang, None, None) for text in corpus for lang in ("zz", "aa", "mm")
    ]
    documents_df = table(
        spark, "documents", [*profile_rows, (1, corpus[0], None, None, None)]
    )
    result_df = apply_quality_rules(
        documents_df, build_language_profiles(documents_df)
    ).filter("lang IS NULL")
    assert collect_rows(result_df.select("judged_as", "kept")) == [("aa", True)]


def test_rejects_spam_regardless_of_language_corpus_size(spark, corpus):
    # Synthetic spam built from the most frequent words.
    spam = " ".join(
        random.Random(4).choices(["e", "ii", "oo", "u", "t", "nn", "ss", "r"], k=80)
    )
    rows = [
        (int(text == spam), text, f"lang{size}", None, None)
        for size in (3, 6, 9, 10, 30)
        for text in [spam, *corpus[:size]]
    ]
    documents_df = table(spark, "documents", rows)
    result_df = apply_quality_rules(documents_df, build_language_profiles(documents_df))
    flags_df = result_df.select("doc_id", "base_failed", "kept").distinct()
    assert sorted(collect_rows(flags_df)) == [(0, False, True), (1, False, False)]


def test_thresholds_are_calibrated_to_median_distance_per_language(spark, corpus):
    # In the second language, each text overuses one of the most frequent words.
    overused_words = ["e", "ii", "oo", "u", "t"] * 6
    varied_texts = [
        " ".join(
            word if i % 3 else overused_word for i, word in enumerate(text.split())
        )
        for text, overused_word in zip(corpus, overused_words, strict=True)
    ]
    rows = [(0, text, "even", None, None) for text in corpus]
    documents_df = table(
        spark,
        "documents",
        rows + [(0, text, "varied", None, None) for text in varied_texts],
    )
    profiles_df = build_language_profiles(documents_df)

    def compute_language_stats(profiles):
        grouped = apply_quality_rules(documents_df, profiles).groupBy("lang")
        aggregations = median("word_distance"), F.max("word_limit") ** 2, F.min("kept")
        return np.array(
            [row[1:] for row in sorted(collect_rows(grouped.agg(*aggregations)))]
        ).T

    medians, calibrated, all_kept = compute_language_stats(profiles_df)
    _, uncalibrated, _ = compute_language_stats(profiles_df.drop("usual"))
    # Thirty texts give a shrinkage weight of 3/4, their length is offset from the midpoint of
    # the length bucket, and half of the adjustment is applied to the threshold.
    calibration_factor = 3 / 4 * (8.5 - math.log2(200)) / 2
    assert calibrated - uncalibrated == pytest.approx(
        calibration_factor * medians**2, rel=0.01
    )
    assert medians[1] > 2 * medians[0] and all_kept.all()


def test_large_near_duplicate_cluster_does_not_skew_common_words(spark):
    rng = random.Random(6)
    duplicated_text, *other_texts = (
        random_text(rng, 150, vocabulary=10**7) for _ in range(601)
    )
    documents_df = make_documents_df(
        spark,
        enumerate(
            other_texts
            + [apply_random_edits(rng, duplicated_text, i % 3) for i in range(300)]
        ),
    )
    profiles_df = build_language_profiles(documents_df)
    cluster_only_words = set(duplicated_text.split()) - set(
        " ".join(other_texts).split()
    )
    assert len(cluster_only_words) > 30 and cluster_only_words.isdisjoint(
        profiles_df.first().words
    )
    assert apply_quality_rules(documents_df, profiles_df).filter("NOT kept").isEmpty()


def test_raises_when_max_languages_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="not languages"):
        build_language_profiles(
            table(spark, "documents", [(0, "a", lang, None, None) for lang in "xyz"])
        )


def test_corpus_without_language_labels_uses_own_character_distribution(spark, corpus):
    # The uppercase copy is synthetic test data.
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([corpus[0].upper(), *corpus])
    ]
    unlabelled_df = table(spark, "documents", rows)
    result_df = apply_quality_rules(
        unlabelled_df, build_language_profiles(unlabelled_df)
    )
    assert collect_rows(result_df.filter("NOT kept").select("doc_id")) == [(0,)]


def test_keeps_high_quality_and_drops_low_quality_sample_documents(
    spark, large_sample_dir
):
    labels_df = read_table_with_inferred_schema(spark, large_sample_dir, "labels")
    result_df = jobs.quality_verdicts(spark, large_sample_dir).filter("NOT base_failed")
    keep_rates_df = (
        result_df.join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    keep_rates = dict(collect_rows(keep_rates_df))
    assert keep_rates[1] == 1 and keep_rates[0] < 0.02


def test_rejects_random_letters_and_wrong_language_labels(spark, large_sample_dir):
    def generate_noise(n_words):
        lengths = (rng.randint(2, 9) for _ in range(n_words))
        return " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=n)) for n in lengths
        )

    rng = random.Random(5)
    sample_df = read_table_with_inferred_schema(spark, large_sample_dir, "documents")
    profiles_df = build_language_profiles(sample_df)
    noise_df = make_documents_df(
        spark,
        {n_words: generate_noise(n_words) for n_words in (50, 100, 300, 600, 3000)},
    )
    assert (
        apply_quality_rules(noise_df, profiles_df)
        .filter("kept OR base_failed")
        .isEmpty()
    )
    mislabelled_df = sample_df.withColumn(
        "lang", when(col("lang") == "en", "fr").otherwise("en")
    )
    result_df = apply_quality_rules(mislabelled_df, profiles_df).filter(
        "NOT base_failed"
    )
    assert result_df.agg(avg(col("kept").cast("int"))).first()[0] < 0.02
