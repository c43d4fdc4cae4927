"""Tests comparing the packing plan with brute-force packing, and sequences with tokenizer output."""

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from taxiway.llm import jobs
from taxiway.llm.packing import (
    MAX_ROUTES,
    tokenize_and_chunk,
    pack_sequences,
    assign_chunk_positions,
    plan_slots,
)
from taxiway.llm.tokens import Vocabulary
from taxiway.operators.frames import create_small_df
from tests.compare import collect_rows
from tests.llm.brute_force import pack_token_ids, packed_lengths, token_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_texts,
    with_conflicting_columns,
)


def check_sequence_lengths(positions) -> list[int]:
    """Assert that each sequence's chunks are contiguous from 0 and return the sorted lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(positions):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@given(st.lists(st.integers(1, 30) | st.sampled_from([4, 10, 11, 15, 30]), max_size=80))
@settings(max_examples=300)
def test_plan_matches_brute_force_packing(lengths):
    slots = plan_slots(Counter(lengths), 30)
    positions = [
        (
            slot.first_sequence + i // slot.each,
            slot.offset + i % slot.each * length,
            length,
        )
        for slot in slots
        for length in [slot.length]
        for i in range(slot.sequences * slot.each)
    ]
    assert sorted(length for *_, length in positions) == sorted(lengths)
    assert check_sequence_lengths(positions) == sorted(
        map(sum, packed_lengths(lengths, 30))
    )


def test_plan_size_does_not_grow_with_corpus_size():
    rng = random.Random(0)
    counts = {length: rng.randrange(10**9) for length in range(1, 2049)}
    assert len(plan_slots(counts, 2048)) < 10 * 2048


@pytest.mark.usefixtures("as_if_large")
def test_skewed_length_is_assigned_across_blocks_regardless_of_partitioning(spark):
    lengths = [7] * 400 + list(range(1, 31)) * 5
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    chunks_df = create_small_df(spark, rows, "doc_id long, piece int, length long")
    chunks_df = with_conflicting_columns(chunks_df, "offset rank row number")
    single_partition_df, multi_partition_df = (
        assign_chunk_positions(chunks_df.repartition(count), 30) for count in (1, 5)
    )
    assert single_partition_df.columns == [
        *chunks_df.drop("offset").columns,
        "sequence_id",
        "offset",
    ]
    assigned_rows = sorted(collect_rows(single_partition_df))
    assert assigned_rows == sorted(collect_rows(multi_partition_df))
    positions = [
        (sequence_id, offset, length)
        for _, _, length, *_, sequence_id, offset in assigned_rows
    ]
    assert check_sequence_lengths(positions) == sorted(
        map(sum, packed_lengths(lengths, 30))
    )


def test_rejects_oversized_and_null_length_chunks(spark):
    chunks_df = create_small_df(
        spark, [(1, 0, 31), (2, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        assign_chunk_positions(chunks_df, 30)


def test_packs_every_token_of_edge_case_rows_exactly_once(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(random.Random(0), 20_000)]),
        (3, "word"),
        (None, "no id"),
    ]
    conflicting_df = with_conflicting_columns(
        make_documents_df(spark, rows), "ids length piece sequence_id"
    )
    actual_chunks = []
    for _, n_tokens, doc_ids, starts, lengths, ids in collect_rows(
        pack_sequences(conflicting_df, Vocabulary.load(jobs.PACKING_TOKENIZER, 0), 64)
    ):
        assert len(ids) == 4 * n_tokens == 4 * sum(lengths) <= 4 * 64
        for doc_id, start, length in zip(doc_ids, starts, lengths, strict=True):
            actual_chunks.append((doc_id, start, ids[: 4 * length]))
            ids = ids[4 * length :]
    tokenized_docs = [
        (doc_id, token_ids(jobs.PACKING_TOKENIZER, text)) for doc_id, text in rows
    ]
    assert Counter(actual_chunks) == Counter(
        (doc_id, start, pack_token_ids(ids[start : start + 64]))
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("routes", [1, 7, MAX_ROUTES])
def test_packs_token_ids_in_one_shuffle_for_any_route_count(spark, routes):
    rng = random.Random(routes)
    rows = [(doc_id, random_text(rng, rng.randrange(1, 60))) for doc_id in range(300)]
    # These duplicates share a pseudo-random key and a length, so only their row numbers
    # distinguish their routes.
    rows += [(5, "one text again and again")] * 200
    documents_df = make_documents_df(spark, rows)
    vocabulary = Vocabulary.load(jobs.PACKING_TOKENIZER, 0)
    assigned_df = assign_chunk_positions(
        tokenize_and_chunk(documents_df, vocabulary, 64), 64
    )
    expected = defaultdict(bytes)
    for sequence_id, _, ids in sorted(
        collect_rows(assigned_df.select("sequence_id", "offset", "ids"))
    ):
        expected[sequence_id] += ids
    packed_df = pack_sequences(documents_df, vocabulary, 64, routes).select(
        "sequence_id", "ids"
    )
    plan = packed_df._jdf.queryExecution().executedPlan().toString()
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    assert sorted(shuffle_keys) == ["length", "route"]
    assert sorted(collect_rows(packed_df)) == sorted(expected.items())


def test_handles_empty_input_and_rejects_too_many_routes(spark):
    empty_df = make_documents_df(spark, [])
    vocabulary = Vocabulary.load(jobs.PACKING_TOKENIZER, 0)
    assert collect_rows(pack_sequences(empty_df, vocabulary, 64)) == []
    with pytest.raises(ValueError, match="routes"):
        pack_sequences(empty_df, vocabulary, 64, MAX_ROUTES + 1)


def test_sample_chunks_match_tokenizer_and_pack_efficiently(spark, sample_dir):
    rows = sorted(collect_rows(jobs.sequence_packing(spark, sample_dir)))
    assert [row[:5] for row in rows] == [
        (doc_id, start // 2048, start, len(chunk), zlib.crc32(pack_token_ids(chunk)))
        for doc_id, text in sorted(read_texts(sample_dir).items())
        for ids in [token_ids(jobs.PACKING_TOKENIZER, text)]
        for start in range(0, len(ids), 2048)
        for chunk in [ids[start : start + 2048]]
    ]
    sequence_lengths = check_sequence_lengths(
        (sequence_id, offset, length) for *_, length, _, sequence_id, offset in rows
    )
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 0.995 * 2048 * len(
        sequence_lengths
    )
