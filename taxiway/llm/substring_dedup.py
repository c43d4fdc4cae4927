"""Exact substring deduplication: remove long word sequences that occur more than once in a corpus.

Duplicates are found by backward search in one FM-index per shard. Searching every document in every
shard would be quadratic, so text is first split into passages and partitioned such that identical
windows always land in the same shard:

1. A window's *anchor* (its minimizer) is the minimum hash of its short shingles, so identical
   windows have the same anchor. Windows whose anchor is unique in the corpus cannot be duplicates.
2. Consecutive windows with the same shared anchor form a *passage*, partitioned by that anchor.
   If an anchor is too hot for one shard, each window is its own passage, partitioned by content.
3. Identical passages are shuffled once, flagged as ``copied``. Each shard indexes its passages,
   queries the index with them, and emits the intervals whose matching statistic is at least the
   window size.
4. The intervals are joined back to every occurrence of their passage.

Words are compared as strings within a shard; passages are equal if two 64-bit hashes both match.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    isnotnull,
    octet_length,
    struct,
    when,
    xxhash64,
)

from taxiway.llm.arrays import (
    interval_mask,
    to_list_array,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
    split_batches,
    split_batches_by_key,
)
from taxiway.llm.fm_index import FMIndex
from taxiway.llm.settings import use_small_arrow_batches
from taxiway.llm.shared_keys import find_shared_keys
from taxiway.llm.words import Words, string_array
from taxiway.operators.joins import skew_join
from taxiway.sources.scratch import Staged, materialize

SHARD_BYTES = 1 << 20
WINDOWS_PER_PASSAGE = 64
BYTES_PER_WORD = 5

_PASSAGE_KEY = ["route", "digest"]


def remove_repeated_substrings(
    documents: DataFrame, window: int = 35, hot_anchor_threshold: int = 4096
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs elsewhere.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``
    and the ``removed`` spans as half-open word ranges. Words are split on ASCII whitespace and
    compared without normalisation. All occurrences are removed, even within a single document,
    along with each word's trailing whitespace. Anchors that occur more than
    ``hot_anchor_threshold`` times are split across shards, which does not affect the result.

    Null text is treated as empty, and text shorter than the window is unchanged. Every row is a
    separate document, even if its id is null or duplicated, so duplicate rows match each other and
    their words are removed. Text is never truncated, and empty input yields empty output. Other
    columns are ignored.
    """
    use_small_arrow_batches(documents.sparkSession)
    processor = _WindowProcessor(window)
    owner = coalesce("doc_id", xxhash64("text")).alias("owner")
    texts = documents.select(owner, "doc_id", "text")
    anchors = _find_shared_anchors(
        texts.select("owner", "text"), processor, hot_anchor_threshold
    )

    # The three joins below read the same columns, so that they reuse one shuffle of the corpus.
    def join_texts(df: DataFrame, how: str) -> DataFrame:
        return texts.join(df, "owner", how).withColumn("variant", F.hash("text"))

    occurrences = join_texts(anchors, "inner").mapInArrow(
        processor.passages,
        "route long, digest long, owner long, variant int, first long, size long",
    )
    distinct_passages = (
        occurrences.groupBy(*_PASSAGE_KEY)
        .agg(
            F.min(struct("owner", "variant", "first", "size")).alias("place"),
            (count("*") > 1).alias("copied"),
        )
        .select(*_PASSAGE_KEY, "copied", "place.*")
    )
    intervals = (
        join_texts(_group_spans_by_document(distinct_passages), "inner")
        .withColumn("spans", _filter_own_spans())
        .mapInArrow(
            _extract_excerpts, "route long, digest long, copied boolean, text string"
        )
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(processor.repeats, "route long, digest long, skip long, size long")
    )
    spans = (
        occurrences.drop("size")
        .join(intervals, _PASSAGE_KEY)
        .select("owner", "variant", (col("first") + col("skip")).alias("first"), "size")
    )
    return (
        join_texts(_group_spans_by_document(spans), "left")
        .withColumn("spans", _filter_own_spans())
        .mapInArrow(
            _remove_spans,
            f"doc_id {dict(texts.dtypes)['doc_id']}, text string, n_words long, n_removed long,"
            " removed array<struct<start: long, end: long>>",
        )
    )


@dataclass(frozen=True)
class _WindowProcessor:
    """Executor-side steps that depend on the window size."""

    window: int

    @property
    def choices(self) -> int:
        """The number of shingles per window, each about a third of the window's length."""
        return self.window - self.window // 3

    def anchors(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Return every shingle hash that is the minimum of some window, with its document key."""
        words = Words(batch["text"])
        shingles, window_minima = self._lowest_shingles(words)
        max_covering_minimum = _sliding_min_or_max(
            np.maximum, window_minima[::-1], self.choices
        )[::-1]
        anchor_positions = np.flatnonzero(shingles == max_covering_minimum)
        return [
            shingles[anchor_positions],
            batch["owner"].to_numpy()[words.owners[anchor_positions]],
        ]

    def passages(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the location and partition key of each passage that has a shared anchor."""
        for batch in split_batches(batches):
            words = Words(batch["text"])
            window_starts = np.flatnonzero(words.remaining >= self.window)
            window_minima = self._lowest_shingles(words)[1][window_starts].view(
                np.int64
            )
            run_starts, run_lengths = find_runs(
                window_minima, words.owners[window_starts]
            )
            is_shared, is_hot = (
                np.isin(window_minima[run_starts], batch[name].flatten().to_numpy())
                for name in ("anchors", "crowded")
            )
            step = np.where(is_hot, 1, WINDOWS_PER_PASSAGE)
            passage_counts = np.where(is_shared, -(-run_lengths // step), 0)
            run = counts_to_group_ids(passage_counts)
            offset = concat_ranges(0, passage_counts) * step[run]
            first_word = window_starts[run_starts[run]] + offset
            size = np.minimum(step[run], run_lengths[run] - offset) + self.window - 1
            anchor = window_minima[run_starts[run]]
            digest = words.hash_runs(first_word, size).view(np.int64)
            row = words.owners[first_word]
            yield pa.record_batch(
                {
                    "route": np.where(
                        is_hot[run], mix64(anchor ^ digest).view(np.int64), anchor
                    ),
                    "digest": digest,
                    "owner": batch["owner"].take(row),
                    "variant": batch["variant"].take(row),
                    "first": first_word - words.offsets[row],
                    "size": size,
                }
            )

    def repeats(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Index each shard of passages and yield the intervals that occur in it more than once."""
        for shard in split_batches_by_key(batches, "route", SHARD_BYTES):
            words = Words(shard["text"])
            symbols = (
                words.strings().dictionary_encode().indices.to_numpy().astype(np.int64)
            )
            index = FMIndex(
                symbols, words.counts, shard["copied"].to_numpy(zero_copy_only=False)
            )
            match_lengths = index.matching_statistics(symbols, words.counts)
            starts = np.flatnonzero(match_lengths >= self.window)
            row, offset, size = _find_marked_runs(
                words, interval_mask(len(words), starts, starts + match_lengths[starts])
            )
            key_columns = {name: shard[name].take(row) for name in _PASSAGE_KEY}
            yield pa.record_batch({**key_columns, "skip": offset, "size": size})

    def _lowest_shingles(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hash and window anchor starting at each word, or 0 where none starts."""
        shingles = words.shingles(self.window - self.choices + 1)
        window_minima = _sliding_min_or_max(np.minimum, shingles, self.choices)
        return shingles, window_minima * (words.remaining >= self.window)


def _find_shared_anchors(
    texts: DataFrame, processor: _WindowProcessor, hot_anchor_threshold: int
) -> DataFrame:
    """Return each ``owner``'s non-unique ``anchors``, with the hot ones also listed in ``crowded``."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    expected_anchors = total_bytes / BYTES_PER_WORD * 2 / (processor.choices + 1)
    with Staged(
        find_shared_keys(
            texts, processor.anchors, ["anchor", "owner"], expected_anchors
        )
    ) as shared_anchors:
        hot_anchors = (
            shared_anchors.groupBy("anchor")
            .count()
            .filter(col("count") > hot_anchor_threshold)
        )
        return materialize(
            skew_join(shared_anchors, hot_anchors, "anchor", "left")
            .repartition("owner")
            .groupBy("owner")
            .agg(
                collect_set("anchor").alias("anchors"),
                collect_set(when(isnotnull("count"), col("anchor"))).alias("crowded"),
            )
        )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's spans into one row; the span count is bounded by document length."""
    span = struct(*(name for name in spans.columns if name != "owner"))
    return (
        spans.repartition("owner")
        .groupBy("owner")
        .agg(collect_list(span).alias("spans"))
    )


def _filter_own_spans() -> Column:
    """Filter out spans that belong to a different text with the same id."""
    return F.filter("spans", lambda span: span["variant"] == col("variant"))


def _sliding_min_or_max(op: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of the ``width`` values starting at each position."""
    result, current_width = values.copy(), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        result[:-step] = op(result[:-step], result[step:])
        current_width += step
    return result


def _find_marked_runs(
    words: Words, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, word offset within the row and length of each run of marked words."""
    starts, sizes = find_runs(mask, words.owners)
    starts, sizes = starts[mask[starts]], sizes[mask[starts]]
    row = words.owners[starts]
    return row, starts - words.offsets[row], sizes


def _get_span_bounds(
    batch: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) word index of each span in a batch."""
    spans = batch["spans"].flatten()
    row = counts_to_group_ids(batch["spans"].value_lengths().fill_null(0).to_numpy())
    first_word = words.offsets[row] + spans.field("first").to_numpy()
    return first_word, first_word + spans.field("size").to_numpy()


def _extract_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"])
        first_word, end_word = _get_span_bounds(batch, words)
        byte_ends = words.starts[end_word - 1] + words.lengths[end_word - 1]
        data, spans = words.data.tobytes(), batch["spans"].flatten()
        excerpts = [
            data[start:end]
            for start, end in zip(words.starts[first_word].tolist(), byte_ends.tolist())
        ]
        passage_columns = {
            name: spans.field(name) for name in [*_PASSAGE_KEY, "copied"]
        }
        yield pa.record_batch(
            {
                **passage_columns,
                "text": pa.array(excerpts, pa.binary()).view(pa.string()),
            }
        )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"])
        row, offset, size = _find_marked_runs(
            words, interval_mask(len(words), *_get_span_bounds(batch, words))
        )
        first_word = words.offsets[row] + offset
        text_ends = words.text_offsets[1:] - 1
        next_word_starts = np.append(words.starts, len(words.data))[first_word + size]
        span_bytes = (
            np.minimum(next_word_starts, text_ends[row]) - words.starts[first_word]
        )
        keep_mask = np.ones(len(words.data), bool)
        keep_mask[concat_ranges(words.starts[first_word], span_bytes)] = False
        keep_mask[text_ends] = False
        removed_bytes, removed_words, span_counts = (
            np.bincount(row, weights, len(batch)).astype(np.int64)
            for weights in (span_bytes, size, None)
        )
        output_offsets = counts_to_offsets(
            np.diff(words.text_offsets) - 1 - removed_bytes
        )
        removed_spans = pa.StructArray.from_arrays(
            [offset, offset + size], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": string_array(words.data[keep_mask], output_offsets),
                "n_words": words.counts,
                "n_removed": removed_words,
                "removed": to_list_array(span_counts, removed_spans),
            }
        )
