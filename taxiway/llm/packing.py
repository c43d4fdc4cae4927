"""Bin-pack documents into fixed-capacity training sequences, splitting as few as possible.

At most two chunks longer than a third of the capacity fit in a sequence, so those are paired by
greedy matching. The remaining chunks are placed using best-fit decreasing.

Chunks of equal length are interchangeable, so the packing plan only needs a histogram of lengths.
The plan describes ranges of identical sequences, and its size depends only on the capacity. Spark
ranks the chunks within each length and joins them to the plan to get their positions. The result
matches packing the whole corpus on a single machine, regardless of partitioning.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from taxiway.functions.numbers import integer_divide
from taxiway.llm.arrays import counts_to_group_ids, concat_ranges, split_batches
from taxiway.llm.settings import use_small_arrow_batches
from taxiway.llm.tokens import (
    BATCH_BYTES,
    Vocabulary,
    pack_token_ids,
    make_encoder_factory,
)
from taxiway.operators.frames import create_small_df
from taxiway.operators.ordered import OrderedGroups
from taxiway.sources.scratch import Staged, materialize

# Capped because a few rows per route (shuffle bucket) are broadcast to every executor.
MAX_ROUTES = 1 << 16

_ROUTES_PER_PARTITION = 16
_ROUTES_PER_CELL = 1 << 12


def tokenize_and_chunk(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each full text and split it into chunks of ``capacity`` tokens plus a remainder.

    Returns ``doc_id``, ``piece`` (the zero-based chunk index), ``start`` (the token offset in the
    document), ``length``, and ``ids`` as little-endian uint32 values. A null or empty text yields
    only the end-of-document token. Every row is treated as a document, even if its ID is null or
    duplicated. Empty input produces no chunks. Other columns are ignored.
    """
    use_small_arrow_batches(documents.sparkSession)
    get_encoder = make_encoder_factory(documents.sparkSession, vocabulary)

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            token_ids, token_counts = get_encoder().encode(batch["text"])
            chunk_counts = -(-token_counts // capacity)
            row_idx = counts_to_group_ids(chunk_counts)
            chunk_idx = concat_ranges(0, chunk_counts)
            lengths = np.minimum(token_counts[row_idx] - chunk_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": lengths,
                    "ids": pack_token_ids(token_ids, lengths),
                }
            )

    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def assign_chunk_positions(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add each chunk's zero-based ``sequence_id`` and its ``offset`` within that sequence.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Any existing
    ``sequence_id`` or ``offset`` column is replaced, and other columns are passed through. Chunks
    in a sequence are contiguous. Chunks of equal length are placed in order of a hash of ``doc_id``
    and ``piece``, which shuffles the corpus deterministically.
    """
    numbered = _assign_chunk_numbers(chunks.drop("sequence_id", "offset"))
    positions = _compute_placements(numbered, capacity).rows.select(
        "number", "sequence_id", "offset"
    )
    return numbered.join(positions, "number").select("row.*", "sequence_id", "offset")


def pack_sequences(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    num_routes: int | None = None,
) -> DataFrame:
    """Pack a corpus into unpadded sequences, chunking documents with ``tokenize_and_chunk``.

    Returns ``sequence_id``, ``n_tokens``, the ``doc_ids``, ``starts`` and ``lengths`` of the
    sequence's chunks in order, and their concatenated ``ids``. Chunk positions match those from
    ``assign_chunk_positions``. Empty input produces no sequences.

    Token IDs are shuffled only once, keyed by route: a bucket of consecutive sequences.
    ``num_routes`` defaults to a few per shuffle partition and does not affect the result.
    """
    if num_routes is None:
        num_partitions = int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_routes = min(_ROUTES_PER_PARTITION * num_partitions, MAX_ROUTES)
    if not 1 <= num_routes <= MAX_ROUTES:
        raise ValueError(f"there must be from 1 to {MAX_ROUTES} routes")
    numbered = _assign_chunk_numbers(
        tokenize_and_chunk(documents, vocabulary, capacity)
    )
    staged = _compute_placements(numbered, capacity)
    sequences_per_route = lit((staged.metrics["last_sequence"] or 0) // num_routes + 1)
    route = integer_divide(col("sequence_id"), sequences_per_route)
    placements = staged.rows.withColumn("route", route)
    positions = placements.select("route", "number", "sequence_id", "offset")
    # Union and aggregate, because a join would shuffle by chunk number. Both groupBy keys include
    # the route, so the two aggregations share one shuffle.
    placed_chunks = (
        _assign_routes(numbered, placements, num_routes)
        .unionByName(positions, allowMissingColumns=True)
        .repartition("route")
        .groupBy("route", "number")
        .agg(
            *(
                F.first(c, ignorenulls=True).alias(c)
                for c in ("sequence_id", "offset", "row")
            )
        )
    )
    chunk = struct("offset", "row.doc_id", "row.start", "row.length", "row.ids")
    sequences = placed_chunks.groupBy("route", "sequence_id").agg(
        F.sum("row.length").alias("n_tokens"),
        sort_array(collect_list(chunk)).alias("pieces"),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.start").alias("starts"),
        col("pieces.length").alias("lengths"),
        aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
    )


def _assign_chunk_numbers(chunks: DataFrame) -> DataFrame:
    """Wrap each chunk in a ``row`` struct alongside its unique number, hash and length.

    The result is materialized so that task retries cannot change the numbers.
    """
    return materialize(
        chunks.select(
            monotonically_increasing_id().alias("number"),
            xxhash64("doc_id", "piece").alias("draw"),
            "length",
            struct(*chunks).alias("row"),
        )
    )


def _compute_placements(numbered: DataFrame, capacity: int) -> Staged:
    """Return chunk keys with ``sequence_id``, ``offset`` and their allocation's ``first_rank``."""
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(numbered.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )
    slots = create_small_df(
        numbered.sparkSession,
        plan_slots(length_counts, capacity),
        ", ".join(f"{name} long" for name in SlotAllocation._fields),
    )
    keys = numbered.drop("row")
    ranked = OrderedGroups.of(keys, "length", ["draw", "number"])
    slot_idx = col("rank") - 1 - col("first_rank")
    placements = (
        ranked.with_running_sum(rank=lit(1))
        .rows.join(broadcast(slots), "length")
        .filter((slot_idx >= 0) & (slot_idx < col("sequences") * col("each")))
        .select(
            *keys.columns,
            "first_rank",
            (col("first_sequence") + integer_divide(slot_idx, col("each"))).alias(
                "sequence_id"
            ),
            (col("offset") + slot_idx % col("each") * col("length")).alias("offset"),
        )
    )
    return Staged(placements, last_sequence=F.max("sequence_id"))


def _assign_routes(
    numbered: DataFrame, placements: DataFrame, num_routes: int
) -> DataFrame:
    """Return each chunk's ``route``, ``number`` and ``row`` without shuffling the chunk data.

    Chunks fill slots in hash (``draw``) order, so those sharing a slot allocation and a route form
    one contiguous hash range. A route boundary only splits the allocations of a single sequence.
    The number of ranges is therefore bounded by the plan size and ``num_routes``, regardless of
    corpus size, so they can be broadcast. With many routes, the range join is binned by the hash's
    leading bits (``cell``) to reduce the number of comparisons.
    """
    sort_key = struct("draw", "number")
    shift = 63 - (num_routes // _ROUTES_PER_CELL).bit_length()
    cells = sequence(shiftright("first.draw", shift), shiftright("last.draw", shift))
    hash_ranges = (
        placements.groupBy("length", "first_rank", "route")
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
        .select("length", explode(cells).alias("cell"), "first", "last", "route")
    )
    return (
        numbered.withColumn("cell", shiftright("draw", shift))
        .join(broadcast(hash_ranges), ["length", "cell"])
        .filter(sort_key.between(col("first"), col("last")))
        .select("route", "number", "row")
    )


class SlotAllocation(NamedTuple):
    """Slots for chunks of one length over a range of sequences, ``each`` adjacent per sequence."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


def plan_slots(length_counts: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Allocate slots for all chunks, given the number of chunks of each length."""
    plan = _PackingPlan(length_counts, capacity)
    plan.match([length for length in sorted(length_counts) if 3 * length > capacity])
    for length in sorted(length_counts, reverse=True):
        plan.best_fit(length)
    return plan.slots


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


class _PackingPlan:
    def __init__(self, length_counts: Mapping[int, int], capacity: int):
        self.slots: list[SlotAllocation] = []
        self._counts = length_counts
        self._left = Counter(length_counts)
        self._capacity = capacity
        self._opened = 0
        self._gaps: list[_SequenceRange] = []

    def match(self, lengths: list[int]) -> None:
        """Greedily pair the longest remaining chunk with the longest other chunk that fits.

        ``lengths`` must be sorted in ascending order.
        """
        while lengths := [length for length in lengths if self._left[length]]:
            longest = lengths[-1]
            candidates = lengths if self._left[longest] > 1 else lengths[:-1]
            num_fitting = bisect_right(candidates, self._capacity - longest)
            pair = Counter([longest, *candidates[:num_fitting][-1:]])
            sequences = self._open(
                min(self._left[length] // n for length, n in pair.items())
            )
            for length, per_sequence in pair.items():
                sequences = self._put(sequences, length, per_sequence)
            insort(self._gaps, sequences)

    def best_fit(self, length: int) -> None:
        """Place the remaining chunks of one length in the smallest gaps that fit them.

        A gap remains the best fit until no more chunks fit in it, so it can be filled in bulk.
        """
        while remaining := self._left[length]:
            gap_idx = bisect_left(self._gaps, (length,))
            if gap_idx < len(self._gaps):
                free_space, first, count = self._gaps.pop(gap_idx)
            else:
                free_space, first, count = self._open(
                    -(-remaining // (self._capacity // length))
                )
            per_sequence = min(free_space // length, remaining)
            used = min(count, remaining // per_sequence)
            insort(
                self._gaps,
                self._put(
                    _SequenceRange(free_space, first, used), length, per_sequence
                ),
            )
            if used < count:
                insort(
                    self._gaps, _SequenceRange(free_space, first + used, count - used)
                )

    def _open(self, count: int) -> _SequenceRange:
        self._opened += count
        return _SequenceRange(self._capacity, self._opened - count, count)

    def _put(
        self, target: _SequenceRange, length: int, per_sequence: int
    ) -> _SequenceRange:
        rank = self._counts[length] - self._left[length]
        offset = self._capacity - target.room
        self.slots.append(
            SlotAllocation(
                length, rank, target.first, target.count, per_sequence, offset
            )
        )
        self._left[length] -= target.count * per_sequence
        return target._replace(room=target.room - length * per_sequence)
