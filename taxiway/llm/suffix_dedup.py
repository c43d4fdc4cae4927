"""Exact substring deduplication: remove long byte sequences that occur earlier in a corpus.

Suffixes are sorted by their first ``window`` bytes only, so each group of ties holds the
occurrences of one window, and all but the first are removed (Lee et al. 2022). Shuffling one suffix
per byte would multiply the corpus size by the window size, so suffixes are bucketed in runs:

1. A window's *anchor* is its minimizer, the lowest hash among its k-grams, so equal windows have
   equal anchors. Consecutive windows with the same anchor are shuffled together as a *passage*.
2. A passage with a unique anchor would be alone in its bucket, so it is dropped before the shuffle.
3. Each bucket is radix sorted. A bucket too large for one task is salted into sub-buckets, and only
   the first occurrences within each sub-bucket go on to the next round.
4. The next round uses longer k-grams, which separates distinct windows that only share a common
   phrase. From the third round on the anchor covers the whole window, so each round shrinks the
   rest of a bucket by a factor of the sub-bucket size.

Hashes are used only for bucketing. Duplicates are identified by comparing the actual bytes.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from taxiway.llm.arrays import (
    slice_by_weight,
    to_list_array,
    merge_intervals,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
    split_batches,
    split_batches_by_key,
)
from taxiway.llm.identity import (
    document_join_condition,
    split_by_duplicate_id,
    text_hash,
)
from taxiway.llm.settings import use_small_arrow_batches
from taxiway.llm.shared_keys import find_shared_keys
from taxiway.llm.suffix_sort import sort_suffixes
from taxiway.llm.words import string_array, text_bytes
from taxiway.operators.frames import union_all
from taxiway.operators.joins import skew_join
from taxiway.sources.scratch import Staged

# Chunk sizes for hashing windows and sorting buckets, chosen to fit the CPU caches.
SEGMENT_WINDOWS = 1 << 15
SHARD_BYTES = 1 << 17
WINDOWS_PER_PASSAGE = 512

_POSITION_COLUMNS = ("doc_id", "text_hash", "start")
_SEGMENT_SCHEMA = "doc_id long, text_hash long, start long, text binary"


def remove_later_repeats(
    documents: DataFrame,
    window: int = 100,
    *,
    whole_characters: bool = False,
    crowd: int = 4096,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Texts are compared as UTF-8 without normalization, and matches never cross document boundaries.

    Returns one row per input row: ``doc_id``, the ``kept`` bytes, ``n_bytes``, ``n_removed`` and
    the maximal ``removed`` spans as half-open byte ranges. A span may start or end inside a
    character; ``whole_characters`` preserves such characters so that ``kept`` is valid UTF-8.
    Buckets with more than ``crowd`` passages are salted, which does not affect the result.

    Null text is treated as empty, and texts shorter than the window are unchanged. Null ids sort
    last, and ties on id are broken by text hash. Rows with the same id and text count as one
    document, and each receives its result. Texts are never truncated, and empty input gives empty
    output. Other columns are ignored.
    """
    if window < 1 or crowd < 4:
        raise ValueError("the window must hold a byte, and a bucket four passages")
    use_small_arrow_batches(documents.sparkSession)
    texts = documents.select(col("doc_id").cast("long"), col("text").cast("binary"))
    spans = (
        _find_repeated_spans(texts, window, crowd)
        .groupBy("doc_id", "text_hash")
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )

    def remove_batch_spans(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _remove_spans(batch, whole_characters) for batch in split_batches(batches)
        )

    return (
        texts.join(spans, document_join_condition(texts, spans), "left")
        .select(texts["doc_id"], "text", "spans")
        .mapInArrow(
            remove_batch_spans,
            "doc_id long, kept binary, n_bytes long, n_removed long,"
            " removed array<struct<start: long, end: long>>",
        )
    )


def _find_repeated_spans(texts: DataFrame, window: int, crowd: int) -> DataFrame:
    """Return the possibly overlapping spans of all windows that are not a first occurrence."""
    unique_id_df, duplicate_id_df = split_by_duplicate_id(texts)
    deduplicated = unique_id_df.union(duplicate_id_df.distinct())
    segments = deduplicated.select(
        "doc_id", text_hash(deduplicated), lit(0).cast("long").alias("start"), "text"
    )
    total_bytes = F.sum(octet_length("text"))
    pending_bytes = texts.agg(total_bytes).first()[0] or 0
    span_dfs = []
    for round_number in itertools.count():
        sort_round = _BucketSortRound(round_number, window, crowd)
        keyed = segments.withColumn("owner", xxhash64(*_POSITION_COLUMNS))
        with _find_shared_anchors(sort_round, keyed, pending_bytes) as anchors:
            result = Staged(
                sort_round.sort(keyed.join(anchors, "owner")), size=total_bytes
            )
        span_dfs.append(result.rows.filter(isnull("text")).drop("text"))
        segments = result.rows.filter(isnotnull("text")).drop("end")
        if not (pending_bytes := result.metrics["size"]):
            return union_all(span_dfs)


class _Passages(NamedTuple):
    """Runs of windows that share an anchor. ``first`` is a byte offset into the whole batch."""

    row: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    holds_anchor_twice: np.ndarray


@dataclass(frozen=True)
class _BucketSortRound:
    """One round of partitioning text segments into buckets and sorting each bucket."""

    number: int
    window: int
    crowd: int

    @property
    def choices(self) -> int:
        """The number of candidate k-grams from which a window's anchor is selected."""
        return 1 + {0: self.window * 2 // 3, 1: self.window // 6}.get(self.number, 0)

    def sort(self, segments: DataFrame) -> DataFrame:
        """Return duplicate spans, with null ``text``, and the segments that need another round."""
        return (
            segments.mapInArrow(
                self._deal, f"{_SEGMENT_SCHEMA}, route long, salted boolean"
            )
            .repartition("route")
            .sortWithinPartitions("route")
            .mapInArrow(self._sort_buckets, f"{_SEGMENT_SCHEMA}, end long")
        )

    def anchors(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Return each passage's anchor and owner, twice if it may contain its own duplicate."""
        owners = batch["owner"].to_numpy()
        chunks = [np.empty((2, 0), np.int64)]
        for passages in self._passages(*_flatten_bytes(batch["text"])):
            entries = np.stack([passages.anchor, owners[passages.row]])
            chunks.append(np.repeat(entries, 1 + passages.holds_anchor_twice, axis=1))
        return list(np.concatenate(chunks, axis=1))

    def _deal(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the passages with a shared anchor, each with its partition key.

        Splitting and salting are deterministic, so task retries produce the same output.
        """
        for batch in split_batches(batches):
            data, offsets = _flatten_bytes(batch["text"])
            buckets = batch["buckets"].flatten()
            shared, indices = np.unique(
                buckets.field("anchor").to_numpy(), return_index=True
            )
            parts_per_anchor = buckets.field("parts").to_numpy()[indices]
            for passages in self._passages(data, offsets):
                bucket = np.searchsorted(shared, passages.anchor).clip(
                    max=len(shared) - 1
                )
                is_shared = shared[bucket] == passages.anchor
                row, start, n_windows, anchor, _ = (
                    column[is_shared] for column in passages
                )
                text_offset = start - offsets[row]
                n_parts = parts_per_anchor[bucket[is_shared]]
                salt = (
                    mix64(batch["owner"].to_numpy()[row] + text_offset).view(np.int64)
                    % n_parts
                )
                yield pa.record_batch(
                    {
                        **_get_corpus_positions(batch, row, text_offset),
                        "text": _extract_excerpts(
                            data, start, n_windows + self.window - 1
                        ),
                        "route": mix64(anchor + salt).view(np.int64),
                        "salted": n_parts > 1,
                    }
                )

    def _sort_buckets(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for buckets in split_batches_by_key(batches, "route", SHARD_BYTES):
            # Sort into corpus order so that a window's first occurrence has the lowest offset.
            shard = buckets.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
            data, offsets = _flatten_bytes(shard["text"])
            counts = np.diff(offsets) - self.window + 1
            rows = counts_to_group_ids(counts)
            starts = concat_ranges(offsets[:-1], counts)
            suffixes, group_starts = sort_suffixes(data, starts, self.window)
            is_first = np.zeros(len(data), bool)
            is_first[np.minimum.reduceat(suffixes, group_starts)] = True

            run_starts, run_lengths = find_runs(is_first[starts], rows)
            is_salted = shard["salted"].to_numpy(zero_copy_only=False)
            should_emit = ~is_first[starts[run_starts]] | is_salted[rows[run_starts]]
            row = rows[run_starts[should_emit]]
            start = starts[run_starts[should_emit]]
            size = run_lengths[should_emit] + self.window - 1
            positions = _get_corpus_positions(shard, row, start - offsets[row])
            pending_indices = pa.array(np.arange(len(row)), mask=~is_first[start])
            text = _extract_excerpts(data, start, size * is_first[start]).take(
                pending_indices
            )
            yield pa.record_batch(
                {**positions, "text": text, "end": positions["start"] + size}
            )

    def _passages(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[_Passages]:
        """Group all windows into passages, in chunks of bounded size regardless of text length."""
        n_windows = (np.diff(offsets) - self.window + 1).clip(0)
        rows, starts, counts = _split_ranges(offsets[:-1], n_windows, SEGMENT_WINDOWS)
        for chunk in slice_by_weight(
            np.diff(starts, append=len(data)), SEGMENT_WINDOWS
        ):
            base = starts[chunk.start]
            local_starts = starts[chunk] - base
            local_ends = starts[chunk] + counts[chunk] - base
            hashes = self._hashes(data[base : base + local_ends[-1] + self.window - 1])
            anchor_pos = self._lowest(hashes)
            moves = np.flatnonzero(anchor_pos[1:] != anchor_pos[:-1])
            changes = (
                moves[hashes[anchor_pos[moves]] != hashes[anchor_pos[moves + 1]]] + 1
            )
            bounds = np.sort(np.concatenate([local_starts, local_ends, changes]))
            segment = np.searchsorted(local_starts, bounds[:-1], "right") - 1
            lengths = np.diff(bounds) * (bounds[:-1] < local_ends[segment])
            run, start, size = _split_ranges(bounds[:-1], lengths, WINDOWS_PER_PASSAGE)
            anchors = hashes[anchor_pos[start]].view(np.int64)
            anchor_repeats = anchor_pos[start] != anchor_pos[start + size - 1]
            yield _Passages(
                rows[chunk][segment[run]], base + start, size, anchors, anchor_repeats
            )

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute the polynomial rolling hash of the k-gram at each byte offset."""
        kgram_size, (powers, inverse_powers) = (
            self.window - self.choices + 1,
            self._powers,
        )
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(data, powers[1 : len(prefix_sums)], out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        hashes = prefix_sums[kgram_size:] - prefix_sums[:-kgram_size]
        hashes *= inverse_powers[: len(hashes)]
        return hashes

    def _lowest(self, hashes: np.ndarray) -> np.ndarray:
        """Return each window's anchor position: the leftmost hash with the lowest upper 32 bits."""
        minima, width = hashes.astype("<u8"), 1
        minima.view("<u4")[::2] = np.arange(len(hashes), dtype=np.uint32)
        while width < self.choices:
            step = min(width, self.choices - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima.astype(np.uint32)

    @cached_property
    def _powers(self) -> tuple[np.ndarray, np.ndarray]:
        """Powers of the hash base and of its modular inverse.

        Each round uses a different base so that collisions do not persist across rounds.
        """
        base = int(mix64(np.array([self.number + 1]))[0]) | 1
        factors = np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64)
        return tuple(
            np.cumprod(factors.repeat(2 * SEGMENT_WINDOWS + self.window, 1), axis=1)
        )


def _find_shared_anchors(
    sort_round: _BucketSortRound, segments: DataFrame, n_bytes: int
) -> Staged:
    """Return each ``owner``'s non-unique anchors, with the number of sub-buckets for each."""
    expected_keys = n_bytes * 2 / (sort_round.choices + 1)
    texts = segments.select("owner", "text")
    with Staged(
        find_shared_keys(texts, sort_round.anchors, ["anchor", "owner"], expected_keys)
    ) as shared:
        skewed_anchors = (
            shared.groupBy("anchor")
            .agg(ceil(count("*") / sort_round.crowd).alias("parts"))
            .filter(col("parts") > 1)
        )
        bucket = struct("anchor", coalesce("parts", lit(1)).alias("parts"))
        return Staged(
            skew_join(shared, skewed_anchors, "anchor", "left")
            .repartition("owner")
            .groupBy("owner")
            .agg(collect_set(bucket).alias("buckets"))
        )


def _split_ranges(
    starts: np.ndarray, counts: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of up to ``max_size``; return their range ids, starts and sizes."""
    n_chunks = -(-counts // max_size)
    range_id = counts_to_group_ids(n_chunks)
    offset = concat_ranges(0, n_chunks) * max_size
    return (
        range_id,
        starts[range_id] + offset,
        np.minimum(counts[range_id] - offset, max_size),
    )


def _flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return text_bytes(texts.cast(pa.binary()).view(pa.string()))


def _extract_excerpts(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.BinaryArray:
    return string_array(
        data[concat_ranges(starts, sizes)], counts_to_offsets(sizes)
    ).view(pa.binary())


def _get_corpus_positions(
    batch: pa.RecordBatch, row: np.ndarray, text_offset: np.ndarray
) -> dict:
    """Return the corpus position of the byte at ``text_offset`` in each given row's text."""
    return {
        "doc_id": batch["doc_id"].take(row),
        "text_hash": batch["text_hash"].take(row),
        "start": batch["start"].to_numpy()[row] + text_offset,
    }


def _remove_spans(batch: pa.RecordBatch, whole_characters: bool) -> pa.RecordBatch:
    data, offsets = _flatten_bytes(batch["text"])
    spans = batch["spans"].flatten()
    row, start, end = merge_intervals(
        counts_to_group_ids(batch["spans"].value_lengths().fill_null(0).to_numpy()),
        spans.field("start").to_numpy(),
        spans.field("end").to_numpy(),
    )
    start, end = start + offsets[row], end + offsets[row]
    if whole_characters:
        is_continuation = np.append(data >> 6 == 2, False)
        for _ in range(3):
            start, end = start + is_continuation[start], end - is_continuation[end]
        row, start, end = (column[start < end] for column in (row, start, end))
    lengths = np.diff(
        np.column_stack([start, end]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    n_removed = np.bincount(row, end - start, len(batch)).astype(np.int64)
    removed_spans = pa.StructArray.from_arrays(
        [start - offsets[row], end - offsets[row]], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "kept": string_array(
                kept_bytes, counts_to_offsets(np.diff(offsets) - n_removed)
            ).view(pa.binary()),
            "n_bytes": np.diff(offsets),
            "n_removed": n_removed,
            "removed": to_list_array(
                np.bincount(row, minlength=len(batch)), removed_spans
            ),
        }
    )
