"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
Shards of the examples are trained in parallel, and their states are averaged after each epoch.

Features also include n-grams of *word shapes*, which encode the character class of a word's first
and last bytes and whether it repeats the previous word. These generalize to words and languages
not seen in training.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    isnotnull,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from taxiway.llm.arrays import mix64, find_runs, slice_by_bytes
from taxiway.llm.settings import use_small_arrow_batches
from taxiway.llm.words import Words
from taxiway.sources.scratch import Staged

SHARD_BYTES = 1 << 23

# Maps each byte to its character class for word shapes. Punctuation maps to itself.
_BYTE_SHAPE_TABLE = np.arange(256, dtype=np.uint64)
_BYTE_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")
_BYTE_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPE_TABLE[ord("a") : ord("z") + 1] = _BYTE_SHAPE_TABLE[128:] = ord("a")


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes n-grams of up to ``longest`` words into sparse vectors of ``2 ** bits`` features."""

    bits: int = 20
    longest: int = 2

    @property
    def bias(self) -> int:
        """The index of the bias feature, which follows all hashed features."""
        return 1 << self.bits

    def features(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(rows, indices, values)`` arrays for each n-gram type, sorted by row in ``texts``.

        Each value is the square root of the n-gram's relative frequency within its type, so each
        type has unit L2 norm.
        """
        words = Words(texts)
        is_repeat = np.zeros(len(words), np.uint64)
        is_repeat[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
            words.remaining[:-1] > 1
        )
        first = words.data[words.starts]
        last = words.data[words.starts + words.lengths - 1]
        for tokens in (
            words.hashes,
            mix64(
                _BYTE_SHAPE_TABLE[first] << 16
                | _BYTE_SHAPE_TABLE[last] << 8
                | is_repeat
            ),
        ):
            ngrams = tokens
            for n in range(1, self.longest + 1):
                if n > 1:
                    ngrams = mix64(ngrams[:-1]) + tokens[n - 1 :]
                indices = (ngrams >> 64 - self.bits).view(np.int64)
                keys = words.owners[: len(ngrams)] << self.bits | indices
                keys = np.sort(keys[words.remaining[: len(ngrams)] >= n])
                starts, counts = find_runs(keys)
                rows = keys[starts] >> self.bits
                indices = keys[starts] & self.bias - 1
                yield rows, indices, np.sqrt(counts / (words.counts - n + 1)[rows])

    def vectors(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature indices and their values, including the bias."""
        for batch in slice_by_bytes(texts):
            batch_rows = np.arange(batch.stop - batch.start)
            bias_entries = (
                batch_rows,
                np.full(len(batch_rows), self.bias),
                np.ones(len(batch_rows)),
            )
            rows, indices, values = map(
                np.concatenate, zip(bias_entries, *self.features(texts[batch]))
            )
            keys, inverse = np.unique(rows << 32 | indices, return_inverse=True)
            split_points = np.searchsorted(keys, batch_rows[1:] << 32)
            sums = np.bincount(inverse, values).astype(np.float32)
            yield from zip(
                np.split(keys.astype(np.int32), split_points),
                np.split(sums, split_points),
            )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL with per-feature learning rates ``alpha / (beta + sqrt(n))`` and L1 and L2 penalties."""

    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from accumulated gradients ``z`` and squared gradients ``n``."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the ``z`` and ``n`` rows of ``state`` in place for one example."""
        z, n = state[0][indices], state[1][indices]
        weights = self.weights(z, n)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        state[1][indices] = new_n = n + gradient * gradient
        state[0][indices] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class QualityModel:
    """Trained weights. Their size is fixed by ``hashing``, so they can be sent with each task."""

    hashing: FeatureHasher
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Predict the probability of label 1 from the full text.

        Null and empty texts are scored using only the bias.
        """

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            margins = np.full(len(texts), self.weights[self.hashing.bias], np.float64)
            for batch in slice_by_bytes(texts):
                for rows, indices, values in self.hashing.features(texts[batch]):
                    products = self.weights[indices] * values
                    margins[batch] += np.bincount(
                        rows, products, batch.stop - batch.start
                    )
            return pa.array(_sigmoid(margins))

        return quality_score(text)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    epochs: int = 2,
    passes: int = 2,
    hashing: FeatureHasher = FeatureHasher(),
    ftrl: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Train a model to predict ``labels.quality`` from full document texts, joined on ``doc_id``.

    Samples up to ``max_examples`` labels by lowest ID hash. In each epoch, every shard makes
    ``passes`` passes over its examples. The model does not depend on the input partitioning.

    Labels other than 0 and 1 and rows with a null ID are ignored. Rows are deduplicated by ID,
    keeping the maximum label and text. A null text is treated as empty. If there are no examples,
    every score is 0.5. Other columns are ignored.
    """
    use_small_arrow_batches(documents.sparkSession)
    sampled_labels = (
        labels.filter(isnotnull("doc_id") & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("label"))
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    examples = Staged(
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text")),
        size=F.sum(octet_length("text")),
    )
    num_shards = max(math.ceil((examples.metrics["size"] or 0) / SHARD_BYTES), 1)
    state = np.zeros((2, hashing.bias + 1), np.float32)
    with examples as examples_df:
        sharded = examples_df.withColumn("shard", pmod("draw", lit(num_shards)))
        for _ in range(epochs):
            train = partial(_train_shard, hashing, ftrl, passes, state)
            deltas = (
                sharded.groupBy("shard")
                .applyInArrow(
                    lambda shard: train(shard), "index long, z float, n float"
                )
                .groupBy("index")
                .agg(F.sum("z"), F.sum("n"))
                .toArrow()
            )
            indices, *delta_sums = (column.to_numpy() for column in deltas.columns)
            state[:, indices] += np.stack(delta_sums) / num_shards
    return QualityModel(hashing, ftrl.weights(*state))


def _train_shard(
    hashing: FeatureHasher,
    ftrl: FtrlOptimizer,
    passes: int,
    start: np.ndarray,
    shard: pa.Table,
) -> pa.Table:
    """Train on one shard from the initial state ``start`` and return the sparse state deltas."""
    shard = shard.sort_by("draw")
    vectors = list(hashing.vectors(shard["text"].combine_chunks()))
    state = start.copy()
    for _ in range(passes):
        for (indices, values), label in zip(
            vectors, shard["label"].to_pylist(), strict=True
        ):
            ftrl.learn(state, indices, values, label)
    changed_indices = np.flatnonzero((state != start).any(axis=0))
    delta_z, delta_n = state[:, changed_indices] - start[:, changed_indices]
    return pa.table({"index": changed_indices, "z": delta_z, "n": delta_n})


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
