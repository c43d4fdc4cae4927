"""Test token encoding, the plane file format, and token store round trips."""

import random
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from taxiway.llm import jobs
from taxiway.llm.plane_file import PlaneLayout, PlaneReader, PlaneWriter
from taxiway.llm.token_store import read_token_store, write_token_store
from taxiway.llm.tokens import Encoder, Vocabulary
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.brute_force import pack_token_ids, token_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_texts,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aZ9.,#=_<|'Σé漢🙂\u0301\u0338",
    *" \t\n\r\x1c\x85\xa0\u1680\u2003\u2028\u3000",
    *("'s", "<|endoftext|>"),
]


@cache
def encoder(file: str) -> Encoder:
    return Encoder(Vocabulary.load(file, end_id=0))


@pytest.mark.parametrize("file", [jobs.STORE_TOKENIZER, jobs.PACKING_TOKENIZER])
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
@settings(max_examples=200)
def test_per_word_encoding_matches_full_text_encoding(file, texts):
    ids, counts = encoder(file).encode(pa.array(texts, pa.string()))
    expected = [token_ids(file, text) for text in texts]
    assert counts.tolist() == list(map(len, expected))
    assert ids.tolist() == [token_id for tokens in expected for token_id in tokens]


def test_falls_back_to_full_text_encoding_when_tokens_span_spaces():
    tokenizer = Tokenizer(models.BPE({"e": 1, " ": 2, "e ": 3}, [("e", " ")]))
    ids, _ = Encoder(Vocabulary(tokenizer.to_str(), 0)).encode(pa.array(["e e"]))
    assert ids.tolist() == [3, 1, 0]


def write_file(path, layout: PlaneLayout, ids: np.ndarray) -> None:
    writer = PlaneWriter(pa.OSFile(str(path), "wb"), layout, level=3)
    writer.add(pa.array([5, 9]), ids[:30], np.array([1, 29]))
    writer.add(pa.array([None], "int64"), ids[30:], np.array([len(ids) - 30]))
    assert writer.close() == path.stat().st_size


@pytest.mark.parametrize(
    "layout", [PlaneLayout(13, 1, 17), PlaneLayout(50, 8, 3), PlaneLayout(4096, 8, 4)]
)
def test_plane_reader_reads_arbitrary_ranges(tmp_path, layout):
    ids = np.random.default_rng(0).integers(
        0, 1 << layout.plane_bits * layout.planes, 200, "u4"
    )
    write_file(tmp_path / "ids", layout, ids)
    reader = PlaneReader(pa.OSFile(str(tmp_path / "ids")))
    assert reader.doc_ids.to_pylist() == [5, 9, None]
    assert reader.offsets.tolist() == [0, 1, 30, 200]
    for start, stop in [(0, 200), (0, 1), (12, 14), (50, 100), (199, 200)]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()


def test_corruption_is_detected_and_other_chunks_stay_readable(tmp_path):
    write_file(tmp_path / "ids", PlaneLayout(100, 8, 2), np.arange(200, dtype="u4"))
    # Deliberately corrupt the file inside its first frame.
    corrupted = bytearray((tmp_path / "ids").read_bytes())
    corrupted[40] ^= 1
    reader = PlaneReader(pa.BufferReader(corrupted))
    assert reader.read(100, 200).tolist() == list(range(100, 200))
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(pa.BufferReader(corrupted[:-1]))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path, plane_bits):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 30_000),
        *(random_text(rng, 200) for _ in range(30)),
    ]
    ordered_rows = [
        *enumerate(texts, -3),
        (99, "twice"),
        (99, "twice"),
        (None, "no id"),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rng.sample(ordered_rows, len(ordered_rows))),
        "ids start part",
    )
    vocabulary = Vocabulary.load(jobs.STORE_TOKENIZER, 0)
    store_dir = tmp_path / "a store"
    manifest_df = write_token_store(
        documents_df,
        str(store_dir),
        vocabulary,
        plane_bits=plane_bits,
        chunk_ids=100,
        shard_ids=500,
    )
    # Simulate the partial output left by a task attempt on a lost executor.
    (store_dir / "shards/_temporary").mkdir()
    (store_dir / "shards/_temporary/part-00000-lost.parquet").write_bytes(b"unfinished")

    ids = [token_ids(jobs.STORE_TOKENIZER, text) for _, text in ordered_rows]
    starts = accumulate(map(len, ids), initial=0)
    assert manifest_df.count() > 8
    assert collect_rows(read_token_store(spark, str(store_dir)).orderBy("start")) == [
        (doc_id, start, len(tokens), pack_token_ids(tokens))
        for (doc_id, _), start, tokens in zip(ordered_rows, starts, ids)
    ]
    with pytest.raises(FileExistsError):
        write_token_store(documents_df, str(store_dir), vocabulary)


def test_store_round_trips_on_hadoop_only_file_system(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.tokens.link./scratch"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    texts = {doc_id: random_text(random.Random(doc_id), 100) for doc_id in range(20)}
    vocabulary = Vocabulary.load(jobs.STORE_TOKENIZER, 0)
    store_dir = "viewfs://tokens/scratch/store"
    write_token_store(
        make_documents_df(spark, texts), store_dir, vocabulary, shard_ids=500
    )
    ids = [token_ids(jobs.STORE_TOKENIZER, text) for text in texts.values()]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, start, len(tokens), pack_token_ids(tokens))
        for doc_id, start, tokens in zip(texts, starts, ids)
    ]
    assert_rows_equal(read_token_store(spark, store_dir), expected)
    assert_rows_equal(
        read_token_store(spark, store_dir, between=(7, 11)), expected[7:12]
    )


def test_reading_incomplete_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_store(spark, str(tmp_path))


def test_export_matches_tokenizer_on_sample_data(spark, sample_dir):
    texts = sorted(read_texts(sample_dir).items())
    ids = [token_ids(jobs.STORE_TOKENIZER, text) for _, text in texts]
    assert_rows_equal(
        jobs.token_export(spark, sample_dir),
        [
            (doc_id, start, len(tokens), zlib.crc32(pack_token_ids(tokens)))
            for (doc_id, _), start, tokens in zip(
                texts, accumulate(map(len, ids), initial=0), ids
            )
        ],
    )
