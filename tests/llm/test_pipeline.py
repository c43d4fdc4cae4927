"""End-to-end pipeline tests on a corpus with a synthetic case for each stage."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from taxiway.llm import jobs
from taxiway.sources.dataset import read_table_with_inferred_schema
from taxiway.sources.scratch import materialize
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.brute_force import pack_token_ids, token_ids
from tests.llm.corpora import (
    document_rows,
    random_text,
    with_conflicting_columns,
    write_corpus,
)

# Fake credential, used only in tests.
PASSWORD = "7f3a9c1e5b8d2046af"


def test_each_stage_applies_its_rule_to_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = {doc_id: random_text(rng, 150) for doc_id in range(60)} | {
        None: random_text(rng, 5000)
    }
    low_quality_texts = {
        doc_id: random_text(rng, 150).upper().replace(" ", "!! ")
        for doc_id in range(100, 120)
    }
    benchmark_text = random_text(rng, 20)
    secret_context = random_text(rng, 150)
    stage_cases = {
        200: clean_texts[1],
        201: f"{clean_texts[2]} with an ending",
        202: f"{random_text(rng, 100)} {benchmark_text}",
        203: f"{secret_context} password={PASSWORD}",
        204: None,
    }
    rows = [
        *(clean_texts | low_quality_texts | stage_cases).items(),
        (3, clean_texts[3]),
    ]
    labels = [
        (doc_id, int(doc_id in clean_texts), 0)
        for doc_id in [*range(40), *range(100, 112)]
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=document_rows(rows),
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    documents_df = with_conflicting_columns(
        read_table_with_inferred_schema(spark, data_dir, "documents"),
        "score row text_hash ids",
    )
    expected_columns = documents_df.columns
    expected_ids = {doc_id for doc_id, _ in rows}
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        cleaning_stages, [low_quality_texts, {200, 201}, {202}, ()], strict=True
    ):
        documents_df = materialize(stage(spark, documents_df, data_dir))
        expected_ids -= set(dropped_ids)
        assert documents_df.columns == expected_columns
        assert {
            doc_id for (doc_id,) in collect_rows(documents_df.select("doc_id"))
        } == expected_ids

    expected_texts = clean_texts | {
        203: f"{secret_context} password=[REDACTED]",
        204: None,
    }
    expected_rows = [
        (doc_id, text, text and len(text)) for doc_id, text in expected_texts.items()
    ]
    assert_rows_equal(documents_df.select("doc_id", "text", "n_chars"), expected_rows)
    total_tokens = sum(
        len(token_ids(jobs.PACKING_TOKENIZER, text)) for text in expected_texts.values()
    )
    totals_df = packing_stage(spark, documents_df, data_dir).agg(
        F.sum("n_tokens"), F.max("n_tokens")
    )
    assert collect_rows(totals_df) == [(total_tokens, 2048)]


def test_full_run_preserves_empty_and_very_long_texts(spark, tmp_path):
    rng = random.Random(1)
    long_text = random_text(rng, 120_000)
    other_text = random_text(rng, 60_000)
    benchmark_text = random_text(rng, 15)
    texts = {1: "", 2: None, 3: " \n", 4: f"{long_text} DB_PASS={PASSWORD}", 5: "short"}
    dropped_texts = {
        6: f"Another opening {long_text}",
        7: f"{other_text} {benchmark_text}",
    }
    data_dir = write_corpus(
        tmp_path,
        documents=document_rows(texts | dropped_texts),
        benchmark=[(1, benchmark_text), (2, "")],
    )
    chunks = []
    for _, _, doc_ids, starts, lengths, ids in collect_rows(
        corpus_pipeline.run_pipeline(spark, data_dir)
    ):
        for doc_id, start, length in zip(doc_ids, starts, lengths, strict=True):
            chunks.append((doc_id, start, ids[: 4 * length]))
            ids = ids[4 * length :]
    actual = dict.fromkeys(texts, b"")
    for doc_id, _, ids in sorted(chunks):
        actual[doc_id] += ids
    texts[4] = f"{long_text} DB_PASS=[REDACTED]"
    assert actual == {
        doc_id: pack_token_ids(token_ids(jobs.PACKING_TOKENIZER, text))
        for doc_id, text in texts.items()
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    sequences_df = corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path))
    assert "doc_ids" in sequences_df.columns and sequences_df.isEmpty()
