"""Quality rules that compare a document's character and word distributions with its language's.

A profile is built for each language from the corpus itself: the frequencies of character classes
and of the most common words. Documents are scored by base-2 Jensen-Shannon distance to the profile.
Markup, all-caps text, tables, gibberish and text in another language all have large distances.

The acceptable distance depends on the language and the text length, so each profile also stores
the median distances of the language's own texts, and the thresholds are calibrated from those.
"""

import string
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    length,
    lit,
    map_from_entries,
    median,
    sort_array,
    sqrt,
    struct,
    when,
)

from taxiway.llm.arrays import (
    interval_mask,
    mix64,
    counts_to_group_ids,
    duplicate_mask,
    find_runs,
    split_batches,
    slice_by_bytes,
)
from taxiway.llm.settings import use_small_arrow_batches
from taxiway.llm.words import Words, is_space
from taxiway.operators.leaders import top_n_per_group
from taxiway.sources.scratch import materialize

# Profiles are sent to every task. This cap exceeds the number of real languages and is about 100 MB.
MAX_LANGUAGES = 10_000

# Fallback language code for a corpus in which no document has a language.
UNDETERMINED_LANGUAGE = "und"

SYMBOLS = b"#*$%&|<>"

# Character classes, defined by the first byte of the UTF-8 encoding.
CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\v\f",
    "line break": b"\n\r",
    "punctuation": b".,;:!?'\"()-",
    "symbol": SYMBOLS + b"+/=@[\\]^_`{}~",
    "control": bytes([*range(9), *range(14, 32), 127]),
    "accented": bytes(range(0xC2, 0xCE)),
    "other alphabet": bytes(range(0xCE, 0xE2)),
    "typographic": b"\xe2",
    "ideographic": bytes(range(0xE3, 0xF0)),
    "supplementary": bytes(range(0xF0, 0xF5)),
}

_BYTE_VALUES = np.arange(256, dtype=np.uint8)
_BYTE_CLASS_MASK = np.stack(
    [np.isin(_BYTE_VALUES, list(members)) for members in CHARACTER_CLASSES.values()],
    axis=1,
)
_IS_LETTER_CLASS = np.isin(
    list(CHARACTER_CLASSES), ["lower", "accented", "other alphabet", "ideographic"]
)
_IS_WORD_CHAR_START = ~is_space(_BYTE_VALUES) & (_BYTE_VALUES >> 6 != 2)

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_DISTANCE_COLUMNS = ("char_distance", "word_distance")
_LIMIT_COLUMNS = ("char_limit", "word_limit")
_ROWS_PER_FLUSH = 1 << 20

# Number of top-ranked words that get their own bin. The rest share bins, two per doubling of rank,
# because a short text is too small a sample to estimate the frequency of a single rare word.
_SINGLE_WORDS = 8

# Weights of the smoothing priors for each language, as pseudo-counts of characters and texts.
_PRIOR_CHARACTERS = 10_000
_PRIOR_TEXTS = 10
_LENGTH_BANDS = 32


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept. Margins are summed as squared distances.

    The distance limit is the median distance for the text's language and length, plus a margin.
    For characters the margin is ``char_margin``. For words it is the ``word_tolerance`` fraction of
    the gap between the median and the distance of a text with no common words. Sampling noise adds
    about ``noise`` divided by the word count, once for the text and once for the profile, so
    languages with little data get looser limits.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    char_margin: float = 0.25
    word_tolerance: float = 0.5
    noise: float = 3.0


def build_language_profiles(
    documents: DataFrame, common_words: int = 1000
) -> DataFrame:
    """Build a profile for each ``lang`` with at least one word, scanning the documents twice.

    Returns ``lang``, ``n_words`` and two count maps: ``characters`` by class, and ``words`` for the
    most common words that occur at least twice, with ties broken by code point order. ``usual``
    holds the median distances of the language's texts in each power-of-two length band.

    Rows with a null language or text are ignored. Duplicate rows are all counted, but a word is
    excluded from the common words if a third of its count comes from copies of a single passage.
    """
    texts = documents.select("lang", "text").dropna()
    histograms = materialize(_build_histograms(texts, common_words))
    uncalibrated = _LanguageProfileSet.of(histograms)
    schema = "lang string, n_words long, char_distance double, word_distance double"
    distances = texts.mapInArrow(uncalibrated.distances, schema)
    # Rounding leaves about 1,000 distinct values at most, which bounds the median's memory per group.
    medians = (median(F.round(name, 3)).alias(name) for name in _DISTANCE_COLUMNS)
    baselines = (
        distances.filter(col("n_words") > 0)
        .groupBy("lang", (length(F.bin("n_words")) - 1).alias("band"))
        .agg(F.count("*").alias("texts"), *medians)
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("band", "texts", *_DISTANCE_COLUMNS))).alias(
                "usual"
            )
        )
    )
    return materialize(histograms.join(baselines, "lang"))


def apply_quality_rules(
    documents: DataFrame,
    profiles: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics, distances and pass/fail flags, overwriting columns of the same names.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    the ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words in trigrams that occur more than once in the text.
    ``base_failed`` flags texts that are too short or too repetitive for histogram comparison.
    ``kept`` flags the remaining texts whose ``char_distance`` and ``word_distance`` are within
    ``char_limit`` and ``word_limit``.

    Languages missing from ``profiles`` are profiled from the input documents. A text with a null
    ``lang`` is scored against the nearest language, with ties broken by name, and ``judged_as``
    records the language used. If no language is available, all documents share one pooled profile.

    A null text is treated as empty and fails. Both distances are null exactly when a text has no
    words. Every row is scored in full, regardless of its id or length, so the output has exactly
    the same rows as the input.
    """
    use_small_arrow_batches(documents.sparkSession)
    profile_set = _LanguageProfileSet.of(profiles)
    unprofiled = documents.select("lang", "text").dropna(subset="lang")
    unprofiled = unprofiled.filter(~col("lang").isin(*profile_set.by_name))
    if not unprofiled.select("lang").isEmpty():
        profile_set = _LanguageProfileSet.of(
            profiles.unionByName(build_language_profiles(unprofiled))
        )
    if not profile_set.by_name:
        pooled = documents.select("text", lit(UNDETERMINED_LANGUAGE).alias("lang"))
        profile_set = _LanguageProfileSet.of(build_language_profiles(pooled))
    scored = documents.select(struct("*").alias("row")).select(
        "row",
        profile_set.measure(col("row.text"), col("row.lang"), thresholds).alias(
            "measures"
        ),
    )
    new_cols = {
        name: col("measures")[name] for name in scored.schema["measures"].dataType.names
    }
    base_failed = (new_cols["n_words"] < thresholds.min_words) | (
        100 * new_cols["n_repeat_words"]
        > thresholds.max_repeat_percent * new_cols["n_words"]
    )
    chars_pass, words_pass = (
        new_cols[dist] <= new_cols[limit]
        for dist, limit in zip(_DISTANCE_COLUMNS, _LIMIT_COLUMNS)
    )
    is_kept = ~base_failed & coalesce(chars_pass & words_pass, lit(False))
    new_cols |= {"base_failed": base_failed, "kept": is_kept}
    passthrough_cols = [
        col("row")[name].alias(name) for name in documents.drop(*new_cols).columns
    ]
    return scored.select(
        *passthrough_cols, *(value.alias(name) for name, value in new_cols.items())
    )


def jensen_shannon_distance(
    histograms: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) from each row of counts to the reference counts."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    p = histograms / histograms.sum(axis=1, keepdims=True)
    q = reference / reference.sum()
    divergence = entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2
    return np.sqrt(divergence.clip(0, 1))


class _LanguageProfile:
    """In-memory profile used by tasks. Distance and limit arrays have two rows: characters, words."""

    def __init__(self, profile: dict, pooled_counts: np.ndarray):
        self.n_words = profile["n_words"]
        class_counts = _get_class_counts(profile)
        self._characters = (
            class_counts
            + _PRIOR_CHARACTERS
            * _match_script_distribution(
                class_counts, pooled_counts / pooled_counts.sum()
            )
        )

        ranked_words = sorted(profile["words"], key=lambda entry: (-entry[1], entry[0]))
        ranks = np.arange(len(ranked_words))
        log_bins = _SINGLE_WORDS + 2 * np.log2(np.maximum(ranks / _SINGLE_WORDS, 1))
        bins = 1 + np.minimum(ranks, log_bins).astype(np.uint8)
        self._words = np.bincount(bins, [count for _, count in ranked_words], 1)
        self._words[0] = self.n_words - self._words.sum()
        hashes = Words(pa.array([word for word, _ in ranked_words], pa.string())).hashes
        order = np.argsort(hashes)
        self._hashes = np.append(hashes[order], ~np.uint64(0))
        self._bins = np.append(bins[order], np.uint8(0))
        # Squared distance of a text that contains none of the common words.
        self.alien = (
            jensen_shannon_distance(np.eye(1, len(self._words)), self._words)[0] ** 2
        )

        self._usual = np.zeros((len(_DISTANCE_COLUMNS), _LENGTH_BANDS))
        for band in profile.get("usual", ()):
            weight = band["texts"] / (band["texts"] + _PRIOR_TEXTS)
            self._usual[:, band["band"]] = [
                weight * band[name] ** 2 for name in _DISTANCE_COLUMNS
            ]

    def distances(
        self, words: Words, class_counts: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Compute distances for the texts selected by ``mask``. Bin 0 holds all uncommon words."""
        hashes = words.hashes[np.repeat(mask, words.counts)]
        positions = np.searchsorted(self._hashes, hashes)
        bins = self._bins[positions] * (self._hashes[positions] == hashes)
        n_bins = len(self._words)
        flat_indices = counts_to_group_ids(words.counts[mask]) * n_bins + bins
        histograms = np.bincount(flat_indices, minlength=mask.sum() * n_bins).reshape(
            -1, n_bins
        )
        char_distances = jensen_shannon_distance(class_counts[mask], self._characters)
        return np.stack(
            [char_distances, jensen_shannon_distance(histograms, self._words)]
        )

    def limits(self, n_words: np.ndarray, thresholds: QualityThresholds) -> np.ndarray:
        """Compute distance limits by text length, capping medians in case a band is mostly junk."""
        band_centres = np.arange(_LENGTH_BANDS) + 0.5
        char_limit_sq, word_limit_sq = (
            np.interp(np.log2(n_words), band_centres, row) for row in self._usual
        )
        char_limit_sq = (
            np.minimum(char_limit_sq, thresholds.char_margin**2)
            + thresholds.char_margin**2
        )
        word_limit_sq = np.minimum(word_limit_sq, self.alien / 2)
        word_limit_sq += thresholds.word_tolerance * (self.alien - word_limit_sq)
        sampling_noise = thresholds.noise * (1 / n_words + 1 / self.n_words)
        return np.sqrt(np.stack([char_limit_sq, word_limit_sq]) + sampling_noise)


@dataclass(frozen=True)
class _LanguageProfileSet:
    """All language profiles, sorted by language name."""

    by_name: Mapping[str, _LanguageProfile]

    @classmethod
    def of(cls, profiles: DataFrame) -> Self:
        """Collect the profiles to the driver after checking their count against ``MAX_LANGUAGES``."""
        if profiles.count() > MAX_LANGUAGES:
            raise ValueError(
                f"lang has over {MAX_LANGUAGES} values, so they are not languages"
            )
        rows = profiles.toArrow().sort_by("lang").to_struct_array()
        pooled_counts = sum(_get_class_counts(row.as_py()) for row in rows)
        return cls(
            {
                row["lang"].as_py(): _LanguageProfile(row.as_py(), pooled_counts)
                for row in rows
            }
        )

    def distances(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with the language, word count and distances of each text."""
        for batch in split_batches(batches):
            words = Words(batch["text"])
            scores = self._compare(
                words, _count_bytes(words), batch["lang"], QualityThresholds()
            )
            distances = {name: scores[name] for name in _DISTANCE_COLUMNS}
            yield pa.record_batch(
                {"lang": batch["lang"], "n_words": words.counts, **distances}
            )

    def measure(
        self, text: Column, lang: Column, thresholds: QualityThresholds
    ) -> Column:
        """Return a struct column with all the metrics that the quality rules use."""
        count_fields = (f"{name} long" for name in _COUNT_COLUMNS)
        score_fields = (
            f"{name} double" for name in (*_DISTANCE_COLUMNS, *_LIMIT_COLUMNS)
        )

        def compute_metrics(texts: pa.Array, langs: pa.Array) -> pa.StructArray:
            words = Words(texts)
            byte_counts = _count_bytes(words)
            metrics = dict(
                zip(
                    _COUNT_COLUMNS,
                    _compute_base_counts(words, byte_counts),
                    strict=True,
                )
            )
            metrics |= self._compare(words, byte_counts, langs, thresholds)
            return pa.record_batch(metrics).to_struct_array()

        @arrow_udf(", ".join([*count_fields, *score_fields, "judged_as string"]))
        def quality_measures(texts: pa.Array, langs: pa.Array) -> pa.Array:
            results = [
                compute_metrics(texts[chunk], langs[chunk])
                for chunk in slice_by_bytes(texts)
            ]
            return pa.concat_arrays(results)

        return quality_measures(text, lang)

    def _compare(
        self,
        words: Words,
        byte_counts: np.ndarray,
        langs: pa.Array,
        thresholds: QualityThresholds,
    ) -> dict[str, pa.Array]:
        """Score each text against its language's profile, or the best match if ``lang`` is null."""
        names = np.array(langs.to_pylist(), object)
        class_counts = byte_counts @ _BYTE_CLASS_MASK
        is_null_lang = langs.is_null().to_numpy(zero_copy_only=False)
        best_scores = np.full(
            (len(_DISTANCE_COLUMNS) + len(_LIMIT_COLUMNS), len(names)), np.nan
        )
        best_lang = np.full(len(names), None)
        best_cost = np.full(len(names), np.inf)
        for name in (
            self.by_name if is_null_lang.any() else self.by_name.keys() & set(names)
        ):
            profile = self.by_name[name]
            mask = (words.counts > 0) & (is_null_lang | (names == name))
            distances = profile.distances(words, class_counts, mask)
            scores = np.vstack(
                [distances, profile.limits(words.counts[mask], thresholds)]
            )
            # Correct for bias toward profiles with few common words, which are close to any text.
            cost = (
                (distances**2).sum(axis=0)
                - profile.alien
                + thresholds.noise / profile.n_words
            )
            is_better = cost < best_cost[mask]
            rows = np.flatnonzero(mask)[is_better]
            best_scores[:, rows], best_cost[rows] = (
                scores[:, is_better],
                cost[is_better],
            )
            best_lang[rows] = name
        columns = (pa.array(values, mask=np.isnan(values)) for values in best_scores)
        scores = dict(zip((*_DISTANCE_COLUMNS, *_LIMIT_COLUMNS), columns, strict=True))
        return scores | {"judged_as": pa.array(best_lang, pa.string())}


def _get_class_counts(profile: dict) -> np.ndarray:
    counts = dict(profile["characters"])
    return np.array([counts.get(name, 0) for name in CHARACTER_CLASSES], float)


def _match_script_distribution(
    class_counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Redistribute the prior's letter probability across scripts to match ``class_counts``."""
    letter_counts = class_counts * _IS_LETTER_CLASS
    if not letter_counts.any():
        return prior
    return (
        prior * ~_IS_LETTER_CLASS
        + prior[_IS_LETTER_CLASS].sum() * letter_counts / letter_counts.sum()
    )


def _build_histograms(documents: DataFrame, common_words: int) -> DataFrame:
    use_small_arrow_batches(documents.sparkSession)
    # Each occurrence of a word adds +1 or -1 to "tilt", based on a hash of the following words.
    # Different contexts cancel out apart from noise, while copies of one passage accumulate.
    n, abs_sign_sum = col("n"), F.abs("tilt")
    is_boilerplate = (3 * abs_sign_sum > n) & (abs_sign_sum > 4 * sqrt(n))
    schema = "lang string, kind string, feature string, n long, tilt long"
    counts = (
        documents.mapInArrow(_count_features, schema)
        .groupBy("lang", "kind", "feature")
        .agg(F.sum("n").alias("n"), F.sum("tilt").alias("tilt"))
        .filter((col("kind") != "words") | ((n > 1) & ~is_boilerplate))
    )
    max_features = max(common_words, len(CHARACTER_CLASSES))

    def collect_histogram(kind: str, size: int) -> Column:
        entry = when(
            (col("kind") == kind) & (col("rank") <= size), struct("feature", "n")
        )
        return map_from_entries(sort_array(collect_list(entry))).alias(kind)

    return (
        top_n_per_group(counts, ["lang", "kind"], [desc("n"), "feature"], max_features)
        .groupBy("lang")
        .agg(
            F.sum(when(col("kind") == "total", col("n"))).alias("n_words"),
            collect_histogram("characters", len(CHARACTER_CLASSES)),
            collect_histogram("words", common_words),
        )
        .filter(col("n_words") > 0)
    )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield feature counts by language, pre-aggregated within the task using a bounded buffer."""

    def aggregate(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by(
            ["lang", "kind", "feature"], use_threads=False
        )
        sums = groups.aggregate([("n", "sum"), ("tilt", "sum")])
        return sums.rename_columns({"n_sum": "n", "tilt_sum": "tilt"}).to_batches(
            1 << 16
        )

    buffer: list[pa.Table] = []
    for batch in split_batches(batches):
        buffer += _count_batch_features(batch)
        if sum(map(len, buffer)) > _ROWS_PER_FLUSH:
            yield from aggregate(buffer)
            buffer = []
    if buffer:
        yield from aggregate(buffer)


def _count_batch_features(batch: pa.RecordBatch) -> list[pa.Table]:
    def build_table(
        kind: str,
        row_ids: np.ndarray,
        features: pa.Array,
        counts: np.ndarray,
        sign_sums: np.ndarray | int,
    ) -> pa.Table:
        key_cols = {
            "lang": batch["lang"].take(row_ids),
            "kind": pa.repeat(kind, len(row_ids)),
        }
        value_cols = {"n": counts, "tilt": np.zeros_like(counts) + sign_sums}
        return pa.table({**key_cols, "feature": features, **value_cols})

    words = Words(batch["text"])
    all_rows = np.arange(len(batch))
    lang_ids = batch["lang"].dictionary_encode().indices.to_numpy()
    keys = words.hashes + mix64(lang_ids)[words.owners]
    order = np.argsort(keys)
    starts, counts = find_runs(keys[order])
    signs = 1 - 2 * (words.shingles(4) >> 63).view(np.int64)
    sign_sums = np.add.reduceat(signs[order], starts)
    class_counts = _count_bytes(words) @ _BYTE_CLASS_MASK
    class_names = pa.array(CHARACTER_CLASSES)
    row_ids, class_ids = np.nonzero(class_counts)
    return [
        build_table(
            "words",
            words.owners[order[starts]],
            words.strings(order[starts]),
            counts,
            sign_sums,
        ),
        build_table(
            "characters",
            row_ids,
            class_names.take(class_ids),
            class_counts[row_ids, class_ids],
            0,
        ),
        build_table("total", all_rows, pa.repeat("", len(all_rows)), words.counts, 0),
    ]


def _compute_base_counts(words: Words, byte_counts: np.ndarray) -> list[np.ndarray]:
    return [
        words.counts,
        byte_counts[:, _IS_WORD_CHAR_START].sum(axis=1),
        byte_counts[:, list(SYMBOLS)].sum(axis=1),
        _count_duplicate_lines(words),
        _count_repeated_ngram_words(words),
    ]


def _count_bytes(words: Words) -> np.ndarray:
    """Return a histogram of byte values for each text."""
    bounds = pairwise(words.text_offsets.tolist())
    return np.stack(
        [
            np.bincount(words.data[start : end - 1], minlength=256)
            for start, end in bounds
        ]
    )


def _count_duplicate_lines(words: Words) -> np.ndarray:
    line_offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    first_word_indices = np.searchsorted(words.starts, line_offsets)
    nonblank_lines = np.flatnonzero(np.diff(first_word_indices))
    row_ids = words.owners[first_word_indices[nonblank_lines]]
    keys = words.hash_bytes(
        line_offsets[nonblank_lines], np.diff(line_offsets)[nonblank_lines]
    ) + mix64(row_ids)
    _, first_occurrences = np.unique(keys, return_index=True)
    return np.bincount(
        np.delete(row_ids, first_occurrences), minlength=len(words.counts)
    )


def _count_repeated_ngram_words(words: Words, size: int = 3) -> np.ndarray:
    keys = words.shingles(size) + words.owners.view(np.uint64)
    ngram_starts = np.flatnonzero(duplicate_mask(keys) & (words.remaining >= size))
    is_repeated = interval_mask(len(words), ngram_starts, ngram_starts + size)
    return np.bincount(words.owners[is_repeated], minlength=len(words.counts))
