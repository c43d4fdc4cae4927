"""Tests for the filter audit against running every filter order. All texts are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit

from taxiway.crosscheck import get_job_sql
from taxiway.llm import jobs
from taxiway.llm.filter_audit import audit_filters, compute_document_metrics
from taxiway.operators.frames import create_small_df
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.brute_force import run_filter_permutations, words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    write_corpus,
)


@pytest.mark.parametrize("names", ["A", "XYZ", "ABCDE"])
def test_audit_matches_brute_force_over_all_permutations(spark, as_if_large, names):
    rng = random.Random(names)
    rows = [
        (
            rng.choice(["en", "en", "fr", None]),
            {n for n in names if rng.random() < 0.3},
            flagged,
        )
        for flagged in [True, False, False] * 100
    ]
    rows.append(("clean", set(), False))
    df = create_small_df(
        spark,
        [(group, "".join(failed) or None, flagged) for group, failed, flagged in rows],
        "kinds string, failed string, part boolean",
    )
    fail_conditions = {name: col("failed").contains(name) for name in names}
    audit_df = audit_filters(df, fail_conditions, col("kinds"), {"marked": col("part")})
    assert_rows_equal(audit_df, run_filter_permutations(rows, names))


def test_removal_is_attributed_equally_to_failed_filters(spark):
    sizes_df = create_small_df(spark, [(1,), (2,), (3,), (4,)], "size int")
    fail_conditions = {"tiny": col("size") < 2, "small": col("size") < 4}
    assert_rows_equal(
        audit_filters(sizes_df, fail_conditions, lit("all"), separator=">").drop(
            "part"
        ),
        [
            ("tiny>small", 1, 3, 1, 0, 0, 1, "tiny"),
            ("tiny>small", 2, 1, 2, 1, 2, 5, "small"),
            ("small>tiny", 1, 1, 3, 0, 2, 5, "small"),
            ("small>tiny", 2, 1, 0, 1, 0, 1, "tiny"),
        ],
    )


def test_rejects_too_many_filters(spark):
    with pytest.raises(ValueError, match="filters"):
        audit_filters(spark.range(1), dict.fromkeys("ABCDEFGH", lit(True)), lit(""))


def test_metrics_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "50% | Off",
        random_text(random.Random(0), 200_000).title(),
    ]
    corpus_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "part words digest original"
    )
    expected = [
        (
            n,
            "en",
            len(words(text)),
            len(set(words(text))),
            len(text),
            num_capitals,
            "%" in text,
            n == 1,
        )
        for n, text in enumerate(text or "" for text in texts)
        for num_capitals in [sum("A" <= char <= "Z" for char in text)]
    ]
    assert_rows_equal(compute_document_metrics(corpus_df, col("lang")), expected)


def test_flags_duplicate_only_when_smaller_id_has_same_text(spark):
    rows = [
        (None, "a"),
        (3, "a"),
        (3, "a"),
        (4, "a"),
        (4, "b"),
        (5, "A"),
        (None, "c"),
        (6, "c"),
    ]
    metrics_df = compute_document_metrics(make_documents_df(spark, rows), col("lang"))
    assert_rows_equal(
        metrics_df.filter("is_copy").select("doc_id", "n_capitals"), [(4, 0)]
    )


def test_job_matches_sql_at_filter_thresholds(spark, as_if_large, tmp_path):
    vocabulary = [f"w{n:03d}" for n in range(200)]
    texts = [
        *(" ".join(vocabulary[:count]) for count in (199, 200)),
        *(" ".join((vocabulary[:count] * 3)[:200]) for count in (99, 100)),
        *(" ".join(vocabulary).replace("w", "W", count) + " " for count in (30, 31)),
        *(" ".join(vocabulary) + symbol for symbol in "#$%&*|<+"),
        *EDGE_CASE_TEXTS,
    ]
    langs = ["en", None, "", "de", "en"]
    rows = [(n, text, langs[n % 5], "web", 0) for n, text in enumerate(texts * 2)]
    labels = [(n % 30, [1, 0, None][n % 3], [1, None, 0, 0][n % 4]) for n in range(45)]
    data_dir = write_corpus(
        tmp_path, documents=rows + rows[:3], labels=[*labels, (None, 1, 1)]
    )
    job = jobs.filter_interactions
    assert_matches_sql(job(spark, data_dir), data_dir, get_job_sql(job))
