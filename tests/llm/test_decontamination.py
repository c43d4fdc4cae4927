"""Tests for benchmark decontamination against a brute-force n-gram search."""

import random
from fractions import Fraction

import pytest

from taxiway.llm import jobs
from taxiway.llm.decontamination import (
    MatchConfig,
    build_contamination_report,
    drop_contaminated,
    find_contaminated_passages,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    document_rows,
    make_documents_df,
    apply_random_edits,
    random_text,
    read_texts,
    table,
    with_conflicting_columns,
    write_corpus,
)


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = read_texts(sample_dir)
    benchmark = read_texts(sample_dir, "benchmark")
    expected = brute_force.contamination(texts, benchmark)
    assert any(contaminated for *_, contaminated in expected)
    assert_rows_equal(jobs.benchmark_contamination(spark, sample_dir), expected)


def test_short_repetitive_and_overlapping_items_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    shared_text = random_text(rng, 12)
    items = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, size, 8) for size in (1, 2, 3, 4, 9, 10, 11, 40)),
    ]
    items += [f"{shared_text} {random_text(rng, 5)}" for _ in range(3)] + ["ab cd " * 9]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 60, 8) for _ in range(20)),
        "cd ab " * 5,
        "ab ab cd " * 5,
    ]
    for item in filter(None, items):
        words = item.split()
        texts += [
            item,
            ",_".join(words).upper(),
            " ".join(words[:9]),
            " ".join(words[9:]),
        ]
    texts.append(f"{random_text(rng, 200_000)} {shared_text}")
    texts = dict(enumerate(texts))
    items = dict(enumerate(items))
    data_dir = write_corpus(
        tmp_path, documents=document_rows(texts), benchmark=list(items.items())
    )
    result_df = jobs.benchmark_contamination(spark, data_dir)
    assert_rows_equal(result_df, brute_force.contamination(texts, items))


@pytest.mark.parametrize(("containment", "filter_words"), [(0.6, 1 << 20), (0.8, 2)])
def test_partial_containment_matches_brute_force_for_any_filter_size(
    spark, containment, filter_words
):
    rng = random.Random(1)
    items = {
        item_id: random_text(rng, size, 30)
        for item_id, size in enumerate((2, 7, 14, 20, 25, 40))
    }
    texts = dict(
        enumerate(
            apply_random_edits(rng, f"{items[n % 6]} {random_text(rng, 9)}", 4)
            for n in range(30)
        )
    )

    def contains(window, probe):
        width = min(2, len(probe))
        window_shingles = brute_force.windows(window, width)
        probe_shingles = brute_force.windows(probe, width)
        tolerance = int(len(probe_shingles) * (1 - Fraction(str(containment))))
        neighborhoods = (
            window_shingles[max(i - tolerance, 0) : i + tolerance + 1]
            for i in range(len(probe_shingles))
        )
        return (
            sum(
                shingle not in nearby
                for shingle, nearby in zip(probe_shingles, neighborhoods)
            )
            <= tolerance
        )

    expected = {
        (doc_id, item_id, start + offset)
        for item_id, item in items.items()
        for probe in brute_force.ngrams_or_whole(item.split(), 14)
        for doc_id, text in texts.items()
        for start, window in enumerate(brute_force.windows(text.split(), len(probe)))
        if contains(window, probe)
        for offset in range(len(probe))
    }
    benchmark_df = table(spark, "benchmark", items.items())
    config = MatchConfig(14, 2, containment)
    passages_df = find_contaminated_passages(
        make_documents_df(spark, texts), benchmark_df, config, filter_words
    )
    actual = {
        (doc, item, i)
        for doc, _, item, start, end in collect_rows(passages_df)
        for i in range(start, end)
    }
    assert expected and actual == expected


def test_skewed_ngrams_match_brute_force(spark, as_if_large, tmp_path):
    rng = random.Random(2)
    boilerplate = (
        "Choose the one best answer to the following question from those below"
    )
    items = {item_id: f"{boilerplate}: {random_text(rng, 12)}" for item_id in range(40)}
    texts = {
        n: f"{random_text(rng, 20)} {boilerplate * (n % 3 == 0)} {random_text(rng, 20)}"
        for n in range(600)
    }
    texts |= {
        1000 + item_id: item.partition("question")[2] for item_id, item in items.items()
    }
    data_dir = write_corpus(
        tmp_path, documents=document_rows(texts), benchmark=list(items.items())
    )
    result_df = jobs.benchmark_contamination(spark, data_dir)
    assert_rows_equal(result_df, brute_force.contamination(texts, items))


def test_larger_benchmark_adds_no_scans_and_is_not_collected_to_driver(
    spark, monkeypatch
):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def spy_to_arrow(df):
        collected.append(to_arrow(df))
        return collected[-1]

    rng = random.Random(3)
    rows_read = spark.sparkContext.accumulator(0)
    collected = []
    items = [random_text(rng, 50) for _ in range(2000)]
    corpus_df = make_documents_df(spark, enumerate(items[::20]))
    corpus_df, to_arrow = (
        corpus_df.mapInArrow(count_rows, corpus_df.schema),
        type(corpus_df).toArrow,
    )
    monkeypatch.setattr(type(corpus_df), "toArrow", spy_to_arrow)
    monkeypatch.setattr(type(corpus_df), "collect", None)
    for size in (200, 2000):
        benchmark_df, rows_read.value = (
            table(spark, "benchmark", enumerate(items[:size])),
            0,
        )
        assert (
            find_contaminated_passages(
                corpus_df, benchmark_df, filter_words=256
            ).count()
            == size // 20
        )
        assert rows_read.value == 2 * 100
    assert 0 < max(arrow_table.num_rows for arrow_table in collected) <= 256
    assert {
        str(dtype) for arrow_table in collected for dtype in arrow_table.schema.types
    } == {"int64"}


def test_rows_with_duplicate_or_null_ids_are_matched_by_text(spark):
    benchmark_df = table(
        spark, "benchmark", [(1, "a b"), (1, "a b"), (None, "b c"), (2, None)]
    )
    benchmark_df = with_conflicting_columns(benchmark_df, "doc_id start")
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "clean"), (None, "A-B"), (None, None)]
    corpus_df = with_conflicting_columns(
        make_documents_df(spark, rows), "text_hash item_id n_hit start"
    )
    assert_rows_equal(
        build_contamination_report(
            corpus_df, find_contaminated_passages(corpus_df, benchmark_df)
        ),
        [
            *[(1, 4, 3, [None, 1])] * 2,
            (1, 1, 0, []),
            (None, 2, 2, [1]),
            (None, 0, 0, []),
        ],
    )
    clean_df = drop_contaminated(corpus_df, benchmark_df)
    assert clean_df.columns == corpus_df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), [(1, "clean"), (None, None)])


def test_empty_benchmark_drops_no_rows(spark):
    clean_df = drop_contaminated(
        make_documents_df(spark, {1: "a b"}), table(spark, "benchmark", [])
    )
    assert clean_df.count() == 1
