"""Exact Jaccard similarity join of documents on their word shingles, using parity sketches.

1. Documents with identical shingle sets are deduplicated, with the lowest id as representative.
2. Each set generates pigeonhole keys from its sketch for every size band that may contain a match
   (see ``parity_sketch``). Similar sets always share a key.
3. Documents that share a key are grouped by its *hub*, their lowest id. Near duplicates share many
   keys but few hubs, so each text is shuffled only a few times, regardless of its length.
4. Within a hub, candidate pairs are filtered by Hamming distance and then verified on their sets.

A hub too large for one task is split into slices. For clustering, pairs are first matched within
each slice, which connects a group of near duplicates in linear time. The members of oversized hubs
are then regrouped by their rarest shingles, and only those outside a new hub's largest cluster are
compared with the others, one *tile* (a pair of slices) per task.

Shingles are compared by 64-bit hashes. No key, hub or candidate is ever dropped for its size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from taxiway.functions.numbers import integer_divide
from taxiway.llm.arrays import (
    counts_to_offsets,
    find_runs,
    split_batches,
    split_batches_by_key,
)
from taxiway.llm.identity import (
    document_join_condition,
    split_by_duplicate_id,
    text_hash,
)
from taxiway.llm.parity_sketch import (
    BAND_SHIFT,
    SizeBands,
    compute_screening_bits,
    build_shingle_sets,
)
from taxiway.llm.settings import use_small_arrow_batches
from taxiway.llm.shared_keys import find_shared_keys
from taxiway.operators.components import connected_components
from taxiway.operators.frames import last_per_key
from taxiway.operators.joins import skew_join
from taxiway.sources.scratch import Staged, materialize

SLICE_SHINGLES = 1 << 18
# Fixed cost added to each member's shingle count, so the pair count is bounded for tiny sets too.
_MEMBER_WEIGHT = 256


def find_similarity_clusters(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``text_hash`` for every document.

    Two documents match when the exact Jaccard similarity of their shingle sets is at least
    ``threshold``; ``component_id`` is the lowest id in the connected component. A shingle set holds
    the distinct n-grams of ``shingle_words`` words, split on ASCII whitespace, with A to Z
    lowercased. A shorter text is a single shingle. ``slice_shingles`` limits the work per task and
    does not affect the result.

    A null or blank text has an empty set and matches nothing. Rows with a null id are dropped.
    Rows that share an id are deduplicated, keeping the largest set and then the highest text hash.
    Texts are never truncated, and empty input gives empty output. Other columns are ignored.
    """
    join = _SimilarityJoin(
        documents,
        _JaccardMeasure(shingle_words, Fraction(str(threshold))),
        slice_shingles,
    )
    nodes = join.sets.withColumnRenamed("representative", "label")
    for components in join.components():
        nodes = _relabel(nodes, components)
    join.release()
    return nodes.select(
        "doc_id", "n_shingles", col("label").alias("component_id"), "text_hash"
    )


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    slice_shingles: int = SLICE_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's representative.

    Pairs are ``(left_id, right_id, similarity)`` with the lower id on the left, and membership is
    ``(doc_id, representative)``. Matching rules are the same as in ``find_similarity_clusters``.
    Prefer that function for large groups of near duplicates, whose pair count grows quadratically.
    """
    join = _SimilarityJoin(
        documents,
        _JaccardMeasure(shingle_words, Fraction(str(threshold))),
        slice_shingles,
    )
    pairs = materialize(join.all_links())
    join.release()
    return pairs, join.sets.select("doc_id", "representative")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one full row, that with the lowest id, per cluster from ``find_similarity_clusters``.

    Rows with a null id belong to no cluster and are all kept.
    """
    clusters = find_similarity_clusters(documents, shingle_words, threshold)
    is_canonical = col("doc_id") == col("component_id")
    key_cols = ["doc_id", "text_hash"]
    unique_id_rows, duplicate_id_rows = split_by_duplicate_id(
        documents.filter(isnotnull("doc_id"))
    )
    ids_to_drop = materialize(clusters.filter(~is_canonical).select("doc_id"))
    retained = unique_id_rows.join(
        ids_to_drop, unique_id_rows["doc_id"] == ids_to_drop["doc_id"], "anti"
    )

    # Only rows that share an id need to be shuffled to pick the one to keep.
    rows = duplicate_id_rows.select(
        "doc_id", text_hash(duplicate_id_rows), struct("*").alias("row")
    )
    is_first = row_number().over(Window.partitionBy(*key_cols).orderBy(*key_cols)) == 1
    deduped = (
        rows.withColumn("first", is_first)
        .filter("first")
        .join(clusters.filter(is_canonical), key_cols, "semi")
    )
    return retained.union(deduped.select("row.*")).union(
        documents.filter(isnull("doc_id"))
    )


@dataclass(frozen=True)
class _JaccardMeasure:
    """Similarity parameters and the executor-side steps that depend on them."""

    shingle_words: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.threshold.denominator > 10**6:
            raise ValueError(
                "the threshold must lie in (0, 1] and have at most six decimals"
            )

    def describe(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the size and a 128-bit fingerprint of each document's shingle set."""
        for batch in split_batches(batches):
            shingles, sizes = build_shingle_sets(batch["text"], self.shingle_words)
            bounds = pairwise(counts_to_offsets(sizes).tolist())
            fingerprints = [
                xxhash.xxh3_128_digest(shingles[a:b].tobytes()) for a, b in bounds
            ]
            id_columns = {name: batch[name] for name in ("doc_id", "text_hash")}
            yield pa.record_batch(
                {**id_columns, "n_shingles": sizes, "fingerprint": fingerprints}
            )

    def draw_keys(self, bands: SizeBands, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Return pigeonhole keys, each with its document's id and spare key count in the band."""
        keys, row_indices, spare_counts = bands.keys(
            *build_shingle_sets(batch["text"], self.shingle_words)
        )
        return [keys, batch["doc_id"].to_numpy()[row_indices], spare_counts]

    def draw_shingles(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Return all shingles, each with its document id."""
        shingles, sizes = build_shingle_sets(batch["text"], self.shingle_words)
        return [shingles, np.repeat(batch["doc_id"].to_numpy(), sizes)]

    def verify(
        self, every_link: bool, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Verify the candidate pairs in each tile and yield edges between their labels."""
        for batch in split_batches_by_key(batches, "tile"):
            shingles, sizes = build_shingle_sets(batch["text"], self.shingle_words)
            offsets, labels = counts_to_offsets(sizes), batch["label"].to_numpy()
            tile_starts, _ = find_runs(batch["tile"].to_numpy())
            edges = [
                edge
                for start, end in pairwise([*tile_starts.tolist(), len(batch)])
                for edge in self._links(
                    shingles[offsets[start] : offsets[end]],
                    sizes[start:end],
                    labels[start:end],
                    every_link,
                )
            ]
            if edges:
                yield pa.record_batch(
                    list(zip(*edges)), ["left_id", "right_id", "similarity"]
                )

    def _links(
        self,
        shingles: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        every_link: bool,
    ) -> Iterator[tuple[int, int, float]]:
        """Yield all edges in one tile if ``every_link`` is set, otherwise a spanning forest."""
        numerator, denominator = self.threshold.as_integer_ratio()
        sets = np.split(shingles, np.cumsum(sizes)[:-1])
        sketches = compute_screening_bits(shingles, sizes)
        cluster_ids = labels.copy()
        for i in range(1, len(sets)):
            candidates = np.flatnonzero(cluster_ids[:i] != cluster_ids[i])
            distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
                1, np.int64
            )
            size_sums = sizes[candidates] + sizes[i]
            for j in candidates[
                distances * (denominator + numerator)
                <= size_sums * (denominator - numerator)
            ].tolist():
                if cluster_ids[j] == cluster_ids[i]:
                    continue
                intersection = len(np.intersect1d(sets[j], sets[i], assume_unique=True))
                union = len(sets[j]) + len(sets[i]) - intersection
                if denominator * intersection >= numerator * union:
                    yield int(labels[j]), int(labels[i]), intersection / union
                    if not every_link:
                        cluster_ids[cluster_ids == cluster_ids[i]] = cluster_ids[j]


class _SimilarityJoin:
    """Materialized stages of one join: the distinct sets, hub membership and candidate texts."""

    def __init__(
        self, documents: DataFrame, measure: _JaccardMeasure, slice_shingles: int
    ):
        use_small_arrow_batches(documents.sparkSession)
        self._measure = measure
        self._slice_shingles = slice_shingles
        texts = documents.select(col("doc_id").cast("long"), "text").dropna(
            subset="doc_id"
        )
        self.sets, total_shingles = self._distinct_sets(texts)
        self._members = self._hub_members(texts, total_shingles)
        candidates = self.sets.join(self._members.rows, "doc_id", "semi")
        self._texts = Staged(
            texts.join(
                candidates, document_join_condition(texts, candidates), "semi"
            ).distinct()
        )

    def components(self) -> list[DataFrame]:
        """Return ``(node, component)`` mappings that, applied in order, give each set's cluster."""
        members = self._members.rows.withColumn("label", col("doc_id"))
        sliced = Staged(self._sliced(members, "hub"), most=F.max("slices"))
        # Replicate the hub document to every slice, which connects them if it is a near duplicate.
        hub_slices = when(
            col("doc_id") == col("hub"), sequence(lit(0), col("slices") - 1)
        )
        assigned = sliced.rows.withColumn(
            "seat", explode(hub_slices.otherwise(array("slice")))
        )
        mappings = [self._connect(assigned.withColumn("tile", xxhash64("hub", "seat")))]
        if (sliced.metrics["most"] or 0) > 1:
            large_hub_members = sliced.rows.filter("slices > 1").select(
                "doc_id", "n_shingles", "label"
            )
            with self._regrouped(
                _relabel(large_hub_members.distinct(), mappings[0])
            ) as regrouped:
                mappings.append(
                    self._connect(self._tiles(_flag_most_frequent_label(regrouped)))
                )
        sliced.discard()
        return mappings

    def all_links(self) -> DataFrame:
        """Return every pair of similar sets exactly once."""
        members = self._members.rows.withColumns(
            {"label": col("doc_id"), "main": lit(False)}
        )
        return self._verify(self._tiles(members), every_link=True).distinct()

    def release(self) -> None:
        """Discard all staged data except ``sets``."""
        self._members.discard()
        self._texts.discard()

    def _distinct_sets(self, texts: DataFrame) -> tuple[DataFrame, int]:
        """Return each document's set size and representative, and the total shingle count."""
        fingerprinted = texts.select("doc_id", text_hash(texts), "text").mapInArrow(
            self._measure.describe,
            "doc_id long, text_hash long, n_shingles long, fingerprint binary",
        )
        with Staged(
            last_per_key(fingerprinted, ["doc_id"], ["n_shingles", "text_hash"])
        ) as sets:
            min_id = F.min("doc_id").alias("lowest")
            min_ids = sets.filter("n_shingles > 0").groupBy("fingerprint").agg(min_id)
            representative = coalesce("lowest", "doc_id").alias("representative")
            staged = Staged(
                skew_join(sets, min_ids, "fingerprint", "left").select(
                    "doc_id", "text_hash", "n_shingles", representative
                ),
                shingles=F.sum("n_shingles"),
            )
        return staged.rows, staged.metrics["shingles"] or 0

    def _hub_members(self, texts: DataFrame, total_shingles: int) -> Staged:
        """Return ``(hub, doc_id, n_shingles)`` for sets that share a pigeonhole key."""
        threshold = self._measure.threshold
        key_fn = partial(self._measure.draw_keys, SizeBands(threshold))
        expected_keys = total_shingles * float(
            2 * (1 - threshold) / threshold + Fraction(1, 10)
        )
        keys = sort_array(collect_set("key"))
        prefix_keys = F.slice(
            keys, 1, greatest(F.size(keys) - F.min("spare"), lit(0)).cast("int")
        )
        representatives = self.sets.filter("doc_id = representative").select(
            "doc_id", "n_shingles"
        )
        with Staged(
            find_shared_keys(texts, key_fn, ["key", "doc_id", "spare"], expected_keys)
            .repartition("doc_id")
            .join(representatives, "doc_id")
            .groupBy("doc_id", "n_shingles", shiftright("key", BAND_SHIFT))
            .agg(prefix_keys.alias("keys"))
            .select("doc_id", "n_shingles", explode("keys").alias("key"))
        ) as postings:
            hubs = postings.groupBy("key").agg(
                F.min("doc_id").alias("hub"), count("*").alias("n")
            )
            members = skew_join(postings, hubs.filter("n > 1"), "key")
            return Staged(members.select("hub", "doc_id", "n_shingles").distinct())

    def _regrouped(self, large_hub_members: DataFrame) -> Staged:
        """Regroup oversized hubs into smaller ones that cover every similar pair across clusters.

        Pigeonhole keys cannot separate edited copies of one text, or pages that share one long
        passage, so this uses prefix filtering instead. A similar pair is grouped by its rarest
        shared shingle, and both sets must have enough more frequent shingles after that one to
        reach the required overlap.
        """
        numerator, denominator = self._measure.threshold.as_integer_ratio()
        size = col("n_shingles")
        max_overlap = col("commoner") + 1
        members = Staged(large_hub_members, shingles=F.sum(size))
        texts = self._texts.rows.join(members.rows, "doc_id", "semi")
        key_fn = self._measure.draw_shingles
        expected_keys = members.metrics["shingles"]
        with members, Staged(
            find_shared_keys(texts, key_fn, ["key", "doc_id"], expected_keys)
        ) as shared:
            by_frequency_desc = sort_array(
                collect_list(struct("count", "key")), asc=False
            )
            rarest_shingles = Staged(
                skew_join(shared, shared.groupBy("key").count(), "key")
                .repartition("doc_id")
                .groupBy("doc_id")
                .agg(by_frequency_desc["key"].alias("keys"))
                .join(members.rows, "doc_id")
                .withColumn(
                    "skipped",
                    integer_divide(numerator * size - 1, denominator).cast("int"),
                )
                .select(
                    "*", posexplode(F.slice("keys", col("skipped") + 1, F.size("keys")))
                )
                .selectExpr(
                    *large_hub_members.columns,
                    "col AS key",
                    "skipped + pos AS commoner"
                )
            )
        # Shingles share a hub if they have the same lowest doc_id and a similar document frequency.
        hub = xxhash64(F.min("doc_id"), floor(log2(count("*"))))
        has_multiple_labels = F.min("label") < F.max("label")
        with rarest_shingles as postings:
            hubs = postings.groupBy("key").agg(
                when(has_multiple_labels, hub).alias("hub"),
                F.min(size).alias("smallest"),
            )
            return Staged(
                skew_join(postings, hubs.dropna(), "key")
                .filter(
                    (denominator + numerator) * max_overlap
                    >= numerator * (size + col("smallest"))
                )
                .select("hub", *large_hub_members.columns)
                .distinct()
            )

    def _sliced(self, members: DataFrame, *group_cols: str) -> DataFrame:
        """Add each group's slice count (``slices``) and each member's slice index (``slice``)."""
        slices_by_weight = ceil(
            F.sum(col("n_shingles") + _MEMBER_WEIGHT) / self._slice_shingles
        )
        counts = members.groupBy(*group_cols).agg(
            least(slices_by_weight, count("*")).alias("slices")
        )
        slice_index = pmod(xxhash64("hub", "doc_id"), col("slices"))
        return skew_join(members, counts, group_cols).withColumn("slice", slice_index)

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Assign members to tiles so every pair in a hub shares one, unless both are ``main``."""
        sliced = self._sliced(members, "hub", "main")
        slice_counts = sliced.groupBy("hub").agg(
            F.max(when(~col("main"), col("slices"))).alias("outer"),
            F.max(when(col("main"), col("slices")).otherwise(0)).alias("inner"),
        )
        # Slices outside the main cluster are numbered first, and only they pair with every slice.
        slice_index = col("slice") + when(col("main"), col("outer")).otherwise(0)
        n_partners = col("outer") + when(col("main"), 0).otherwise(col("inner"))
        tile = xxhash64(
            "hub", least(slice_index, "partner"), greatest(slice_index, "partner")
        )
        return (
            skew_join(sliced, slice_counts.dropna(), "hub")
            .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
            .withColumn("tile", tile)
        )

    def _verify(self, tile_members: DataFrame, every_link: bool) -> DataFrame:
        return (
            skew_join(
                tile_members.select("tile", "label", "doc_id"),
                self._texts.rows,
                "doc_id",
            )
            .repartition("tile")
            .sortWithinPartitions("tile", "label", "doc_id")
            .mapInArrow(
                partial(self._measure.verify, every_link),
                "left_id long, right_id long, similarity double",
            )
        )

    def _connect(self, tile_members: DataFrame) -> DataFrame:
        return connected_components(
            self._verify(tile_members, every_link=False).drop("similarity")
        )


def _flag_most_frequent_label(members: DataFrame) -> DataFrame:
    """Add a ``main`` flag marking members that have the most frequent label in their hub."""
    label_counts = members.groupBy("hub", "label").count()
    top_labels = label_counts.groupBy("hub").agg(
        F.max(struct("count", "label"))["label"].alias("largest")
    )
    return skew_join(members, top_labels, "hub").withColumn(
        "main", expr("label = largest")
    )


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_join(
        df, components.withColumnRenamed("node", "label"), "label", "left"
    )
    return joined.withColumn("label", coalesce("component", "label")).drop("component")
