"""Brute-force reference implementations of the operators, in plain Python."""

import hashlib
import math
import os
import re
import struct
import zlib
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import combinations, groupby, permutations
from pathlib import Path

from tokenizers import Tokenizer

Texts = dict[int, str | None]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def windows(items: list[str], size: int) -> list[tuple[str, ...]]:
    return [tuple(items[i : i + size]) for i in range(len(items) - size + 1)]


def ngrams_or_whole(items: list[str], size: int) -> list[tuple[str, ...]]:
    return windows(items, min(size, len(items))) if items else []


def remove_repeated_ngrams(texts: list[str | None], size: int) -> list[list[str]]:
    """Return each text's words, excluding those in any n-gram that repeats in the corpus."""
    tokenized = [words(text) for text in texts]
    counts = Counter(ngram for tokens in tokenized for ngram in windows(tokens, size))
    return [
        [word for i, word in enumerate(tokens) if i not in covered]
        for tokens in tokenized
        for covered in [_covered_positions(tokens, size, counts)]
    ]


def _covered_positions(items: list[str], size: int, counts: Counter) -> set[int]:
    starts = [i for i, ngram in enumerate(windows(items, size)) if counts[ngram] > 1]
    return {start + offset for start in starts for offset in range(size)}


def base_quality_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, their code points, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(_covered_positions(tokens, 3, Counter(windows(tokens, 3)))),
    )


def contamination(texts: Texts, benchmark: Texts, size: int = 10) -> list[tuple]:
    """Compute each document's n-gram overlap with the benchmark.

    Each row holds the document ID, word count, matched word count, matched item count,
    digest of the matched item IDs, and whether the document is contaminated.
    """
    item_ids_by_ngram: dict[tuple, set[str]] = {}
    for item_id, text in benchmark.items():
        for ngram in ngrams_or_whole(alphanumeric_words(text), size):
            item_ids_by_ngram.setdefault(ngram, set()).add(str(item_id))
    lengths = set(map(len, item_ids_by_ngram))
    rows = []
    for doc_id, text in texts.items():
        tokens = alphanumeric_words(text)
        positions = set()
        item_ids = set()
        for length in lengths:
            for start, ngram in enumerate(windows(tokens, length)):
                if ngram in item_ids_by_ngram:
                    positions |= set(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        digest = sha256(",".join(sorted(item_ids)))
        rows.append(
            (
                doc_id,
                len(tokens),
                len(positions),
                len(item_ids),
                digest,
                bool(positions),
            )
        )
    return rows


def shingle_set(text: str | None, size: int) -> frozenset:
    return frozenset(ngrams_or_whole(words(lowercase_ascii(text)), size))


def links(texts: Texts, size: int, threshold: float) -> list[tuple[int, int, float]]:
    """Return (lower ID, higher ID, Jaccard similarity) for each pair that meets the threshold."""
    shingle_sets = {
        doc_id: shingle_set(text, size) for doc_id, text in sorted(texts.items())
    }
    return [
        (left_id, right_id, overlap / len(a | b))
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(a & b)) and overlap >= Fraction(str(threshold)) * len(a | b)
    ]


def near_duplicate_clusters(
    texts: Texts, size: int, threshold: float
) -> list[tuple[int, int, int]]:
    """Return each document's ID, shingle count and the lowest ID in its connected component."""
    labels = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id, _ in links(texts, size, threshold):
        low, high = sorted((labels[left_id], labels[right_id]))
        if low != high:
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingle_set(texts[doc_id], size)), labels[doc_id])
        for doc_id in texts
    ]


@cache
def tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))


def token_ids(file: str, text: str | None) -> list[int]:
    return [*tokenizer(file).encode(text or "", add_special_tokens=False).ids, 0]


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def packed_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bin-pack lengths: pair those over a third of capacity, then best-fit decreasing the rest."""
    descending = sorted(lengths, reverse=True)
    large = [length for length in descending if 3 * length > capacity]
    small = descending[len(large) :]
    bins = []
    while large:
        bins.append([large.pop(0)])
        if match := next(
            (other for other in large if bins[-1][0] + other <= capacity), None
        ):
            large.remove(match)
            bins[-1].append(match)
    for length in small:
        candidate_bins = [
            contents for contents in bins if sum(contents) + length <= capacity
        ]
        if candidate_bins:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


def strip_later_repeats(
    texts: list[str | None], size: int
) -> list[tuple[bytes, list[dict]]]:
    """Deduplicate byte substrings across texts given in corpus order.

    Return the remaining bytes and the removed spans for each text.
    """
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        mask = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if data[i : i + size] in seen:
                mask[i : i + size] = b"\1" * size
            seen.add(data[i : i + size])
        runs = [
            list(run)
            for masked, run in groupby(range(len(data)), mask.__getitem__)
            if masked
        ]
        remaining = bytes(
            byte for byte, masked in zip(data, mask, strict=True) if not masked
        )
        results.append(
            (remaining, [{"start": run[0], "end": run[-1] + 1} for run in runs])
        )
    return results


def feature_buckets(text: str | None, max_words: int, num_buckets: int) -> list[int]:
    tokens = alphanumeric_words(text)
    ngrams = (
        ngram for size in range(1, max_words + 1) for ngram in windows(tokens, size)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % num_buckets for ngram in ngrams]


def importance_resample(
    texts: Texts,
    target: list,
    max_words: int,
    num_buckets: int,
    percent: int,
    min_words: int,
) -> list[tuple]:
    """Return each document's ID, feature count, weight, score and rank, using seed 2024."""
    features = {
        doc_id: feature_buckets(text, max_words, num_buckets)
        for doc_id, text in texts.items()
    }
    source_counts = Counter(
        bucket for buckets in features.values() for bucket in buckets
    )
    target_counts = Counter(
        b for text in target for b in feature_buckets(text, max_words, num_buckets)
    )
    totals = (source_counts.total() + num_buckets), (
        target_counts.total() + num_buckets
    )
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * totals[0]
                / ((source_counts[b] + 1) * totals[1])
            )
        )
        for b in range(num_buckets)
    ]
    weights = {
        doc_id: sum(log_ratios[b] for b in buckets)
        for doc_id, buckets in features.items()
    }
    scores = {}
    for doc_id, weight in weights.items():
        uniform = (int(sha256(f"2024:{doc_id}")[:8], 16) + 0.5) / 2**32
        scores[doc_id] = weight + math.floor(-1000 * math.log(-math.log(uniform)))
    eligible = [
        n for n, text in texts.items() if len(alphanumeric_words(text)) >= min_words
    ]
    sampled = sorted(eligible, key=lambda n: (-scores[n], n))[
        : percent * len(eligible) // 100
    ]
    ranks = {doc_id: rank for rank, doc_id in enumerate(sampled, 1)}
    return [(n, len(features[n]), weights[n], scores[n], ranks.get(n)) for n in texts]


def run_filter_permutations(
    rows: list[tuple[object, set[str], bool]], names: str
) -> list[tuple]:
    """Apply the filters in every order to each group of (group, failed filters, flag) rows."""
    steps, total_removed = [], Counter()
    for group in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == group]
        for order in permutations(names):
            remaining = group_rows
            for step, name in enumerate(order, 1):
                removed = [row for row in remaining if name in row[1]]
                remaining = [row for row in remaining if name not in row[1]]
                redundant = sum(name in row[1] for row in group_rows) - len(removed)
                exclusive = sum(row[1] == {name} for row in group_rows)
                flagged = sum(r[2] for r in removed)
                counts = (len(remaining), len(removed), redundant, exclusive, flagged)
                steps.append((group, "".join(order), step, *counts, name))
                total_removed[group, name] += len(removed)
    return [(*step[:-1], total_removed[step[0], step[-1]], step[-1]) for step in steps]
