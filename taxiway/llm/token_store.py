"""Write a corpus as binary files of token ids in document order, and read it back.

A *shard* is a few megabytes in the ``plane_file`` format: whole documents stored as compressed
planes, plus a chunk index. Shards are stored as the rows of an uncompressed Parquet table, so Spark
handles writing, committing and reading them on any storage it supports. The ``manifest`` records
each shard's token offset. It is written last, so a store without one is incomplete.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, col, lit, xxhash64

from taxiway.llm.arrays import slice_by_weight, split_batches
from taxiway.llm.plane_file import PlaneLayout, PlaneReader, PlaneWriter
from taxiway.llm.settings import use_small_arrow_batches
from taxiway.llm.tokens import (
    BATCH_BYTES,
    Vocabulary,
    pack_token_ids,
    make_encoder_factory,
)
from taxiway.operators.ordered import OrderedGroups
from taxiway.sources import folders

SHARDS_DIR = "shards"
MANIFEST_DIR = "manifest"

# ``part`` is the partition that wrote the shard; ``skip`` is the shard's token offset within it.
_SHARD_SCHEMA = (
    "part long, skip long, first_doc_id long, last_doc_id long, n_documents long, n_tokens long,"
    " n_bytes long"
)
_IDS_PER_BATCH = 1 << 20

# Rows are large and already compressed, so Parquet must check its buffer size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 1 << 24,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def write_token_store(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    *,
    plane_bits: int = 8,
    chunk_ids: int = 1 << 16,
    shard_ids: int = 1 << 20,
    level: int = 3,
) -> DataFrame:
    """Tokenize documents into a new store in ascending ``doc_id`` order and return the manifest.

    The manifest has one row per shard: its position, document range, size and ``start``, its global
    token offset. ``plane_bits`` is 8 for byte planes or 1 for bit planes. A shard is closed once it
    holds ``shard_ids`` token ids. ``folder`` must be empty.

    Null or empty text is encoded as just the end-of-document id, and texts are never truncated.
    Every row is written: null ids sort last, and ties on id are broken by text hash. Empty input
    gives an empty manifest. Other columns are ignored.
    """
    spark = documents.sparkSession
    if plane_bits not in (1, 8):
        raise ValueError("a plane holds 1 or 8 bits of each id")
    if folders.list_children(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    use_small_arrow_batches(spark)
    get_encoder = make_encoder_factory(spark, vocabulary)

    def encode_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_iter = split_batches(batches, min(BATCH_BYTES, shard_ids))
        token_offset = 0
        for first_batch in batch_iter:
            encoder = get_encoder()
            sink = pa.BufferOutputStream()
            layout = PlaneLayout(
                chunk_ids, plane_bits, -(-encoder.id_bits // plane_bits)
            )
            writer = PlaneWriter(sink, layout, level)
            for batch in itertools.chain([first_batch], batch_iter):
                writer.add(batch["doc_id"], *encoder.encode(batch["text"]))
                if writer.n_ids >= shard_ids:
                    break
            yield _finalize_shard(writer, sink, token_offset)
            token_offset += writer.n_ids

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = documents.select(col("doc_id").cast("long"), "text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = sorted_texts.mapInArrow(encode_shards, f"{_SHARD_SCHEMA}, data binary")
    folders.write_output(shards, f"{folder}/{SHARDS_DIR}", **_LARGE_ROW_WRITE_OPTIONS)

    metadata = _read_shards(spark, folder).drop("data")
    ordered = OrderedGroups.of(
        metadata.withColumn("store", lit(0)), "store", ["part", "skip"]
    )
    end_offsets = ordered.with_running_sum(end=col("n_tokens")).rows
    start = (col("end") - col("n_tokens")).alias("start")
    folders.write_new(
        end_offsets.select(*metadata.columns, start), f"{folder}/{MANIFEST_DIR}"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a completed store, with one row per shard."""
    if not folders.is_complete(spark, f"{folder}/{MANIFEST_DIR}"):
        raise FileNotFoundError(f"{folder} holds no finished token store")
    return spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
        f"{folder}/{MANIFEST_DIR}"
    )


def read_token_store(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for every document in a store.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit
    integers. Shards are read in parallel without a shuffle. ``between`` filters to an inclusive
    ``doc_id`` range, in which case only the overlapping shards are read.
    """

    def decode_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, start in zip(
                batch["data"], batch["start"].to_pylist(), strict=True
            ):
                yield from _read_documents(
                    PlaneReader(pa.BufferReader(data.as_buffer())), start
                )

    # One row per partition that wrote to the store.
    part_offsets = (
        read_manifest(spark, folder).filter(col("skip") == 0).select("part", "start")
    )
    shards = _read_shards(spark, folder)
    if between:
        min_id, max_id = between
        shards = shards.filter(
            (col("last_doc_id") >= min_id) & (col("first_doc_id") <= max_id)
        )
    documents = (
        shards.join(broadcast(part_offsets), "part")
        .select("data", (col("start") + col("skip")).alias("start"))
        .mapInArrow(decode_shards, "doc_id long, start long, n_tokens long, ids binary")
    )
    return documents.filter(col("doc_id").between(*between)) if between else documents


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    use_small_arrow_batches(spark)
    return spark.read.schema(f"{_SHARD_SCHEMA}, data binary").parquet(
        f"{folder}/{SHARDS_DIR}"
    )


def _finalize_shard(
    writer: PlaneWriter, sink: pa.BufferOutputStream, offset: int
) -> pa.RecordBatch:
    metadata = {
        "part": TaskContext.get().partitionId(),
        "skip": offset,
        "first_doc_id": min(writer.doc_ids, default=None),
        "last_doc_id": max(writer.doc_ids, default=None),
        "n_documents": len(writer.counts),
        "n_tokens": writer.n_ids,
        "n_bytes": writer.close(),
    }
    columns = {
        column: pa.array([value], pa.int64()) for column, value in metadata.items()
    }
    return pa.record_batch({**columns, "data": [sink.getvalue().to_pybytes()]})


def _read_documents(reader: PlaneReader, shard_start: int) -> Iterator[pa.RecordBatch]:
    counts = np.diff(reader.offsets)
    for doc_slice in slice_by_weight(counts, _IDS_PER_BATCH):
        ids = reader.read(
            reader.offsets[doc_slice.start], reader.offsets[doc_slice.stop]
        )
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[doc_slice],
                "start": shard_start + reader.offsets[doc_slice],
                "n_tokens": counts[doc_slice],
                "ids": pack_token_ids(ids, counts[doc_slice]),
            }
        )
