"""Select documents similar to a target dataset by importance resampling (Xie et al. 2023).

Word n-grams are hashed into buckets, and the corpus and target are each modeled as a distribution
over those buckets. A document's weight is its log-likelihood ratio under the two distributions.
Adding Gumbel noise and taking the top-k scores samples without replacement, in proportion to the
likelihood ratio.

Log values are stored as fixed-point integers (thousandths), so sums are order-independent. The
corpus is scanned twice and never shuffled, and only one count per bucket is collected to the
driver.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    conv,
    count_if,
    floor,
    isnotnull,
    isnull,
    left,
    lit,
    ln,
    sha2,
    when,
)

from taxiway.llm.arrays import (
    SLICE_BYTES,
    slice_by_weight,
    find_runs,
    split_batches,
    slice_by_bytes,
)
from taxiway.llm.crc_matrix import crc32
from taxiway.llm.identity import document_join_condition, text_hash
from taxiway.llm.settings import use_small_arrow_batches
from taxiway.llm.words import Words
from taxiway.operators.ordered import OrderedGroups
from taxiway.sources.scratch import Staged, materialize

LOG_SCALE = 1000

# Capped because every task holds one value per bucket in memory.
MAX_BUCKETS = 1 << 22


@dataclass(frozen=True)
class Features:
    """Hashed n-gram features of 1 to ``max_words`` words, space-joined and bucketed by CRC-32.

    Text is split into words on ASCII punctuation, control characters and whitespace, and A-Z is
    lowercased. Every occurrence of an n-gram is counted, and a null text has no words.
    """

    max_words: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"features need a word, and from 1 to {MAX_BUCKETS} buckets"
            )

    def count(self, texts: DataFrame) -> list[int]:
        """Return the feature count per bucket over the whole ``text`` column."""
        use_small_arrow_batches(texts.sparkSession)
        partial_counts = texts.select("text").mapInArrow(
            self._count_in_task, "bucket long, n long"
        )
        bucket_ids, totals = partial_counts.groupBy("bucket").sum("n").toArrow().columns
        counts = np.zeros(self.buckets, np.int64)
        counts[bucket_ids.to_numpy()] = totals.to_numpy()
        return counts.tolist()

    def of_words(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row index and bucket of each n-gram, in chunks of bounded size."""
        for chunk in slice_by_weight(words.lengths, SLICE_BYTES):
            for ngram_size in range(1, self.max_words + 1):
                starts = chunk.start + np.flatnonzero(
                    words.remaining[chunk] >= ngram_size
                )
                ngrams = words.strings(starts)
                for offset in range(1, ngram_size):
                    next_words = words.strings(starts + offset)
                    ngrams = pc.binary_join_element_wise(ngrams, next_words, " ")
                yield words.owners[starts], crc32(ngrams) % self.buckets

    def _count_in_task(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(self.buckets, np.int64)
        for batch in split_batches(batches):
            for _, buckets in self.of_words(_words(batch["text"])):
                np.add.at(counts, buckets, 1)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios (``gains``), summed over a document's features to get its weight."""

    features: Features
    gains: np.ndarray

    def weigh(self, text: Column) -> Column:
        """Return a struct of ``n_words``, ``n_features`` and ``weight``, all zero for null text."""

        @arrow_udf("n_words long, n_features long, weight long")
        def importance_weights(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._weigh(texts[chunk]) for chunk in slice_by_bytes(texts)]
            )

        return importance_weights(text)

    def _weigh(self, texts: pa.Array) -> pa.StructArray:
        words = _words(texts)
        counts, weights = np.zeros((2, len(texts)), np.int64)
        for row_ids, buckets in self.features.of_words(words):
            run_starts, run_lengths = find_runs(row_ids)
            counts[row_ids[run_starts]] += run_lengths
            weights[row_ids[run_starts]] += np.add.reduceat(
                self.gains[buckets], run_starts
            )
        return pa.StructArray.from_arrays(
            [words.counts, counts, weights], ["n_words", "n_features", "weight"]
        )


def fit_importance_model(
    documents: DataFrame, target: DataFrame, features: Features = Features()
) -> ImportanceModel:
    """Fit per-bucket log ratios from the ``text`` columns of ``documents`` and ``target``.

    Each gain is the log ratio of a bucket's target probability to its source probability, with
    add-one smoothing, in thousandths rounded down. Duplicate rows are each counted, and an empty
    table gives a uniform distribution.
    """
    source_counts = features.count(documents)
    target_counts = features.count(target)
    source_total, target_total = (
        float(sum(counts) + features.buckets)
        for counts in (source_counts, target_counts)
    )
    log_ratios = [
        math.floor(
            LOG_SCALE * math.log((t + 1) * source_total / ((s + 1) * target_total))
        )
        for s, t in zip(source_counts, target_counts, strict=True)
    ]
    return ImportanceModel(features, np.array(log_ratios, np.int64))


def sample_by_importance(
    documents: DataFrame,
    model: ImportanceModel,
    percent: float,
    *,
    min_words: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Score every row and rank the top ``percent`` of those with at least ``min_words`` words.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` (1-based; null if not
    sampled), ``n_words`` and ``text_hash``. The sample size is rounded down. The noise in a score
    depends only on ``seed`` and the id. Ties are broken by ascending id, then by text hash.

    A null or empty text has no features and a weight of 0. A null id is treated as an empty string
    for the noise and sorts last in ties. Rows are not deduplicated, so duplicates get consecutive
    ranks. Texts are never truncated, and empty input gives empty output. Other columns are ignored.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie from 0 to 100")
    use_small_arrow_batches(documents.sparkSession)
    is_eligible = col("n_words") >= min_words
    scored = Staged(
        documents.select(
            "doc_id", text_hash(documents), model.weigh(col("text")).alias("found")
        )
        .select("doc_id", "text_hash", "found.*")
        .withColumn("score", col("weight") + _gumbel_noise(col("doc_id"), seed)),
        eligible=count_if(is_eligible),
    )
    sample_size = math.floor(Fraction(str(percent)) * scored.metrics["eligible"] / 100)
    candidates = scored.rows.filter(is_eligible).withColumns(
        {"contest": lit(0), "shortfall": -col("score"), "nameless": isnull("doc_id")}
    )
    ranked_df = (
        OrderedGroups.of(
            candidates, "contest", ["shortfall", "nameless", "doc_id", "text_hash"]
        )
        .with_running_sum(rank=lit(1))
        .rows.unionByName(scored.rows.filter(~is_eligible), allowMissingColumns=True)
    )
    rank = when(col("rank") <= sample_size, col("rank")).alias("rank")
    return ranked_df.select(
        "doc_id", "n_features", "weight", "score", rank, "n_words", "text_hash"
    )


def filter_sampled(documents: DataFrame, ranked_df: DataFrame) -> DataFrame:
    """Keep the documents that have a non-null rank, preserving all columns.

    Rows with the same id and text are kept or dropped together.
    """
    sampled_keys = materialize(
        ranked_df.filter(isnotnull("rank")).select("doc_id", "text_hash").distinct()
    )
    return documents.join(
        sampled_keys, document_join_condition(documents, sampled_keys), "semi"
    )


def _words(texts: pa.Array) -> Words:
    return Words(texts, fold_case=True, alphanumeric=True)


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (conv(left(digest, lit(8)), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-LOG_SCALE * ln(-ln(uniform)))
