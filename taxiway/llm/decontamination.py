"""Detect benchmark passages in a corpus with a prefix-filtered set similarity join.

Each sliding window of a benchmark item is a *probe*: a set of shingles with their positions. A
document span that meets the containment threshold must contain one of the probe's rarest shingles,
so only those are joined with the corpus (Chaudhuri et al. 2006; Xiao et al. 2008). Frequencies are
computed over the whole corpus, which keeps common phrases out of the join. A joined shingle gives
the probe's candidate position, with a tolerance of the number of shingles allowed to be missing. If
the probe fits inside the document there, exact containment is computed over a window of its size.

Probes, frequencies and the prefix index are DataFrames, so the benchmark can be of any size. The
corpus is always scanned twice: once to count and once to join. Each scan uses a size-bounded Bloom
filter to drop shingles that cannot match, and document text is never shuffled. Shingles are
compared by their 64-bit hashes.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    arrow_udf,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from taxiway.llm.arrays import (
    slice_by_weight,
    to_list_array,
    counts_to_group_ids,
    concat_ranges,
    split_batches,
    slice_by_bytes,
)
from taxiway.llm.bloom import MAX_WORDS, BloomFilter
from taxiway.llm.identity import document_join_condition, text_hash
from taxiway.llm.settings import use_small_arrow_batches
from taxiway.llm.words import Words
from taxiway.operators.joins import skew_join
from taxiway.sources.scratch import Staged, materialize

_SHINGLES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class MatchConfig:
    """Settings that define when a document matches a benchmark passage.

    Text is split into words on ASCII punctuation, control characters and whitespace, and A-Z is
    lowercased. A window is ``window_words`` consecutive words of an item, or the whole item if it
    is shorter. It matches a document span of the same length that contains at least the fraction
    ``containment`` of its shingles, each offset by no more positions than the number of shingles
    allowed to be missing. A containment of 1 requires the same words in the same order.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if not 0 < self.containment <= 1:
            raise ValueError("containment must lie in (0, 1]")


def find_contaminated_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    filter_words: int = MAX_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``item_id``, ``start`` and ``end`` of each leaked passage.

    A passage is a half-open span of document words covered by windows of one benchmark item.
    ``filter_words`` limits the size of the Bloom filters and does not affect the result.

    Null and blank texts in either table have no words. Duplicate rows count once. Rows with null or
    duplicate ids are distinguished by their text. Texts are never truncated. The result is empty if
    either table is empty. Other columns are ignored.
    """
    use_small_arrow_batches(documents.sparkSession)
    items = benchmark.select("item_id", "text").distinct()
    windows = Staged(
        items.mapInArrow(
            partial(_generate_item_windows, matching),
            f"{_column_ddl(items, 'item_id')}, probe long, width long, slack long,"
            " shingles array<long>",
        ),
        count=count("*"),
        widths=collect_set("width"),
    )
    scanner = _CorpusScanner(matching, sorted(windows.metrics["widths"]))
    texts = documents.select("doc_id", text_hash(documents), "text")
    with windows, Staged(windows.rows.drop("item_id").distinct()) as probes:
        tokens = probes.select(
            "probe", "slack", posexplode("shingles").alias("place", "token")
        )
        token_bloom = BloomFilter.of(
            tokens, "token", 2 * windows.metrics["count"], filter_words
        )
        prefixes = _select_prefix_tokens(
            tokens, scanner.frequencies(texts, token_bloom)
        )
        index = Staged(prefixes.join(probes, "probe"), count=count("*"))
        with index as entries:
            prefix_bloom = BloomFilter.of(
                entries, "token", index.metrics["count"], filter_words
            )
            matches = _verify_candidates(
                skew_join(scanner.occurrences(texts, prefix_bloom), entries, "token")
            )
            probe_items = windows.rows.select("probe", "item_id").distinct()
            return materialize(
                _merge_windows(skew_join(matches.distinct(), probe_items, "probe"))
            )


def build_contamination_report(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and sorted ``item_ids`` for each document row.

    ``n_hit`` is the number of words covered by any of the document's ``passages``. A null
    ``item_id`` is kept as a null element of ``item_ids``.
    """

    def add_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        new_words = end - greatest(acc["end"], span["start"])
        return struct(end.alias("end"), (acc["words"] + new_words).alias("words"))

    initial = struct(*(lit(0).cast("long").alias(name) for name in ("end", "words")))
    spans = sort_array(collect_set(struct("start", "end")))
    hits = passages.groupBy("doc_id", "text_hash").agg(
        aggregate(spans, initial, add_span)["words"].alias("n_hit"),
        sort_array(collect_set(struct("item_id")))["item_id"].alias("item_ids"),
    )
    sizes = documents.select(
        "doc_id", text_hash(documents), _count_words("text").alias("n_words")
    )
    join_condition = sizes["doc_id"].eqNullSafe(hits["doc_id"]) & (
        sizes["text_hash"] == hits["text_hash"]
    )
    return sizes.join(hits, join_condition, "left").select(
        sizes["doc_id"],
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents matched by ``find_contaminated_passages``, preserving all columns."""
    passages = find_contaminated_passages(documents, benchmark, matching)
    contaminated_keys = materialize(passages.select("doc_id", "text_hash").distinct())
    return documents.join(
        contaminated_keys, document_join_condition(documents, contaminated_keys), "anti"
    )


@dataclass(frozen=True)
class _CorpusScanner:
    """Runs the two corpus scans. An item shorter than a shingle uses its length as the width."""

    matching: MatchConfig
    widths: Sequence[int]

    def frequencies(self, texts: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
        """Return the corpus frequency of each ``token`` that passes the Bloom filter."""

        def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                words = _words(batch["text"])
                for shingles in map(words.shingles, self.widths):
                    tokens, counts = np.unique(
                        shingles[bloom_filter.sift(shingles)], return_counts=True
                    )
                    yield pa.record_batch({"token": tokens.view(np.int64), "n": counts})

        partial_counts = texts.select("text").mapInArrow(
            count_tokens, "token long, n long"
        )
        return partial_counts.groupBy("token").agg(F.sum("n").alias("frequency"))

    def occurrences(self, texts: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
        """Return each ``token`` that passes the Bloom filter, with its word offset ``at``.

        ``context`` holds the shingles of all windows containing the token, starting at word offset
        ``first``.
        """

        def find_occurrences(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                words = _words(batch["text"])
                for width in self.widths:
                    yield from self._with_contexts(batch, words, width, bloom_filter)

        return texts.mapInArrow(
            find_occurrences,
            f"{_column_ddl(texts, 'doc_id')}, text_hash long, token long, at long, first long,"
            " context array<long>",
        )

    def _with_contexts(
        self, batch: pa.RecordBatch, words: Words, width: int, bloom_filter: BloomFilter
    ) -> Iterator[pa.RecordBatch]:
        radius = (
            self.matching.window_words - width
            if width == self.matching.shingle_words
            else 0
        )
        shingles = words.shingles(width)
        hits = bloom_filter.sift(shingles)
        hits = hits[words.remaining[hits] >= width]
        for chunk in slice_by_weight(
            np.full(len(hits), 2 * radius + 1), _SHINGLES_PER_BATCH
        ):
            positions = hits[chunk]
            row_ids = words.owners[hits[chunk]]
            starts = np.maximum(positions - radius, words.offsets[row_ids])
            sizes = (
                np.minimum(positions + radius, words.offsets[row_ids + 1] - width)
                - starts
                + 1
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_ids),
                    "text_hash": batch["text_hash"].take(row_ids),
                    "token": shingles[positions].view(np.int64),
                    "at": positions - words.offsets[row_ids],
                    "first": starts - words.offsets[row_ids],
                    "context": to_list_array(
                        sizes, shingles[concat_ranges(starts, sizes)].view(np.int64)
                    ),
                }
            )


def _generate_item_windows(
    matching: MatchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each window's shingles and its ``slack``, the number allowed to be missing."""
    numerator, denominator = (
        Fraction(str(matching.containment)).limit_denominator().as_integer_ratio()
    )
    for batch in split_batches(batches):
        words = _words(batch["text"])
        shingles = words.shingles(min(matching.shingle_words, matching.window_words))
        window_counts = np.maximum(
            words.counts - matching.window_words + 1, words.counts > 0
        )
        row_ids = counts_to_group_ids(window_counts)
        window_starts = concat_ranges(words.offsets[:-1], window_counts)
        lengths = np.minimum(words.counts, matching.window_words)[row_ids]
        for chunk in slice_by_weight(lengths, _SHINGLES_PER_BATCH):
            starts = window_starts[chunk]
            widths = np.minimum(lengths[chunk], matching.shingle_words)
            sizes = lengths[chunk] - widths + 1
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(row_ids[chunk]),
                    "probe": words.hash_runs(starts, lengths[chunk]).view(np.int64),
                    "width": widths,
                    "slack": sizes * (denominator - numerator) // denominator,
                    "shingles": to_list_array(
                        sizes, shingles[concat_ranges(starts, sizes)].view(np.int64)
                    ),
                }
            )


def _select_prefix_tokens(tokens: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each probe's ``slack + 1`` rarest tokens, then drop those absent from the corpus."""
    rarest_first = Window.partitionBy("probe").orderBy(
        asc_nulls_first("frequency"), "token", "place"
    )
    return (
        skew_join(tokens, frequencies, "token", "left")
        .withColumn("rank", row_number().over(rarest_first))
        .filter((col("rank") <= col("slack") + 1) & isnotnull("frequency"))
        .select("token", "probe", "place")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the candidate windows that pass the position, length and containment checks.

    The position filter requires a window to start within ``slack`` of the offset implied by the
    joined token. The length filter requires it to fit inside the token's context, which is clipped
    to the document boundaries.
    """
    slack = col("slack")
    size = F.size("shingles")
    offset = col("skip")
    aligned_offset = col("at") - col("place") - col("first")
    min_offset = greatest(aligned_offset - slack, lit(0))
    max_offset = least(aligned_offset + slack, F.size("context") - size)

    def is_missing(shingle: Column, position: Column) -> Column:
        low = greatest(position - slack, lit(0))
        high = least(position + slack, size - 1)
        return ~array_contains(
            F.slice("context", offset + low + 1, high - low + 1), shingle
        )

    start = col("first") + offset
    return (
        candidates.withColumn(
            "skip",
            explode(when(min_offset <= max_offset, sequence(min_offset, max_offset))),
        )
        .filter(F.size(F.filter("shingles", is_missing)) <= slack)
        .withColumns({"start": start, "end": start + size + col("width") - 1})
        .select("doc_id", "text_hash", "probe", "start", "end")
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    """Merge overlapping windows per document and item. Relies on their lengths being equal."""
    key_cols = ["doc_id", "text_hash", "item_id"]
    window_spec = Window.partitionBy(*key_cols).orderBy("start")
    is_new_passage = when(col("start") < lag("end").over(window_spec), 0).otherwise(1)
    return (
        windows.withColumn("opens", is_new_passage)
        .withColumn("passage", F.sum("opens").over(window_spec))
        .groupBy(*key_cols, "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("passage")
    )


def _column_ddl(df: DataFrame, column: str) -> str:
    return f"{column} {dict(df.dtypes)[column]}"


def _words(texts: pa.Array) -> Words:
    return Words(texts, fold_case=True, alphanumeric=True)


def _count_words(text_col: str) -> Column:
    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [_words(texts[chunk]).counts for chunk in slice_by_bytes(texts)]
            )
        )

    return count_words(text_col)
