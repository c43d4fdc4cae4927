"""Tests for the FTRL update and for the quality classifier on held-out and edge-case rows."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from taxiway.llm import jobs
from taxiway.llm.quality_classifier import (
    FtrlOptimizer,
    FeatureHasher,
    train_quality_model,
)
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    document_rows,
    make_documents_df,
    random_text,
    read_texts,
    table,
    with_conflicting_columns,
    write_corpus,
)


def test_ftrl_update_matches_published_per_coordinate_algorithm():
    rng = random.Random(0)
    ftrl = FtrlOptimizer(alpha=0.3, beta=1.0, l1=0.2, l2=0.1)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6

    def compute_weight(i):
        if abs(z[i]) <= ftrl.l1:
            return 0.0
        denominator = (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        return -(z[i] - math.copysign(ftrl.l1, z[i])) / denominator

    for _ in range(200):
        features, label = {
            i: rng.random() for i in rng.sample(range(6), 3)
        }, rng.randrange(2)
        ftrl.learn(
            state, np.array(list(features)), np.array(list(features.values())), label
        )
        probability = 1 / (
            1 + math.exp(-sum(compute_weight(i) * x for i, x in features.items()))
        )
        for i, x in features.items():
            gradient = (probability - label) * x
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / ftrl.alpha
            z[i], n[i] = z[i] + gradient - sigma * compute_weight(i), n[i] + gradient**2
    assert state.tolist() == [pytest.approx(z), pytest.approx(n)]


def reference_ngram_features(
    text: str | None, max_ngram_size: int
) -> dict[tuple, float]:
    """Return the unhashed feature vector keyed by n-gram, with the empty tuple as the bias term."""

    def classify_byte(byte: bytes) -> bytes:
        char_classes = {
            b"0": byte.isdigit(),
            b"A": byte.isupper(),
            b"a": byte.islower() or byte[0] > 127,
        }
        return next((name for name, is_match in char_classes.items() if is_match), byte)

    words = re.findall(rb"[^ \t-\r]+", (text or "").encode())
    shapes = [
        (classify_byte(w[:1]), classify_byte(w[-1:]), w == prev)
        for prev, w in zip([None, *words], words)
    ]
    vector = {(): 1.0}
    for tokens in (words, shapes):
        for size in range(1, max_ngram_size + 1):
            ngram_counts = Counter(
                tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)
            )
            total = ngram_counts.total()
            vector |= {
                ngram: math.sqrt(count / total) for ngram, count in ngram_counts.items()
            }
    return vector


def test_feature_hashing_preserves_inner_products():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "Buy now now NOW! 24/7",
        "now Buy 24/7 (élan) élan",
        "24/7 Buy now now",
    ]
    texts += [random_text(rng, 40, 8) for _ in range(5)]
    vectors = FeatureHasher(bits=30, longest=3).vectors(pa.array(texts, pa.string()))
    hashed = [
        dict(zip(indices.tolist(), values.tolist())) for indices, values in vectors
    ]
    unhashed = [reference_ngram_features(text, 3) for text in texts]

    def compute_inner_products(vectors):
        pairs = combinations_with_replacement(vectors, 2)
        return [
            sum(left[key] * right[key] for key in left.keys() & right)
            for left, right in pairs
        ]

    assert compute_inner_products(hashed) == pytest.approx(
        compute_inner_products(unhashed), abs=1e-5
    )


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    labels = read_texts(sample_dir, "labels")
    scores = collect_rows(jobs.quality_scores(spark, sample_dir))
    assert sorted(doc_id for doc_id, *_ in scores) == sorted(read_texts(sample_dir))
    for doc_id, held_out, score, predicted in scores:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    is_correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97


def test_learns_word_order_without_leaking_held_out_labels(spark, tmp_path):
    rng = random.Random(0)
    true_labels = {doc_id: rng.randrange(2) for doc_id in range(300)}
    phrases = ["cheap buy now", "now buy cheap"]
    texts = {
        doc_id: f"{random_text(rng, 5)} {phrases[label]} {random_text(rng, 5)}"
        for doc_id, label in true_labels.items()
    }
    # Flip the held-out labels so that leaking them into training would degrade the model.
    labels = [
        (doc_id, label ^ (zlib.crc32(b"%d" % doc_id) % 5 == 0), 0)
        for doc_id, label in true_labels.items()
    ]
    data_dir = write_corpus(tmp_path, documents=document_rows(texts), labels=labels)
    assert all(
        true_labels[doc_id] == label
        for doc_id, label, _ in collect_rows(jobs.load_training_labels(spark, data_dir))
    )
    held_out_rows = collect_rows(
        jobs.quality_scores(spark, data_dir).filter("held_out")
    )
    assert (
        np.mean(
            [
                true_labels[doc_id] == (score > 0.5)
                for doc_id, _, score, _ in held_out_rows
            ]
        )
        >= 0.95
    )


def test_edge_case_scores_match_sigmoid_of_dot_product_regardless_of_partitioning(
    spark,
):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(0), 250_000)]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), (3, "word"), (None, "")]), "label"
    )
    label_rows = [(doc_id, doc_id % 2, None) for doc_id in range(12)]
    label_rows += [(3, 0, 0), (None, 1, 0), (4, None, 0), (4, 7, 0)]
    labels_df = with_conflicting_columns(
        table(spark, "labels", label_rows), "text shard"
    )
    hasher = FeatureHasher(12, 3)
    model = train_quality_model(documents_df, labels_df, hashing=hasher)
    clean_inputs = make_documents_df(spark, enumerate(texts)).repartition(5), table(
        spark, "labels", label_rows[:11]
    )
    assert np.array_equal(
        model.weights, train_quality_model(*clean_inputs, hashing=hasher).weights
    )
    scored_rows = collect_rows(documents_df.select("text", model.score(col("text"))))
    assert len(scored_rows) == len(texts) + 2
    for text, score in scored_rows:
        ((indices, values),) = hasher.vectors(pa.array([text], pa.string()))
        assert score == pytest.approx(
            1 / (1 + math.exp(-model.weights[indices] @ values)), abs=1e-5
        )


def test_scores_are_one_half_without_training_labels(spark):
    documents_df = make_documents_df(spark, {1: "some words", 2: None})
    model = train_quality_model(documents_df, table(spark, "labels", []))
    assert collect_rows(documents_df.select(model.score(col("text")))) == [
        (0.5,),
        (0.5,),
    ]
