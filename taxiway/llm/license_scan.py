"""Detect license text in documents using conditional compression.

The text around a trigger keyword is a candidate block. The more of a template a block contains, the
better it compresses with that template as its Zstandard dictionary, so the size reduction ranks all
templates at compression speed. Templates are then aligned with the block word by word in rank
order. A match is confirmed if it has few differences and none of them indicates another license. A
template is skipped only when the words not covered by better matches prove it cannot be selected.

Templates are ranked once per block and aligned with it at most once, regardless of how many notices
it contains. SPDX tags have a formal grammar and are parsed instead.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrow_udf,
    col,
    lit,
    sort_array,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from taxiway.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TRIGGER_KEYWORDS,
    FAMILIES,
    GRANT_WORDS,
    RESTRICTION_WORDS,
    LICENSE_NAME_WORDS,
    TEMPLATES,
    UNKNOWN,
    Template,
)
from taxiway.llm.settings import use_small_arrow_batches
from taxiway.llm.spdx import parse_license_tags

_FINDINGS_SCHEMA = (
    "array<struct<start: long, end: long, license: string, family: string, form: string,"
    " reduction: double, differences: array<struct<expected: string, found: string>>,"
    " exception: string, optional: boolean>>"
)

_WORD_RE = re.compile(
    r"(?i:[al]?gpl(?=v?\d)|non-commercial|no-deriv\w+|share-alike)|[^\W_]+(?:(?<=\d)\.\d+)*"
)
_VERSION_PREFIX_RE = re.compile(r"\A(?:version|v)(?=\d|\Z)")
_CANONICAL_SPELLINGS = {"a": "the", "noderivs": "noderivatives"}
_COPYRIGHT_LINE_RE = re.compile(r"(?i:copyright|©|\(c\)).*\n?\W*\Z")

_BLOCK_CACHE_SIZE = 1024

# This level searches for the best matches; greedier levels rank similar templates less reliably.
_COMPRESSION_LEVEL = 14


@dataclass(frozen=True)
class ScanRules:
    """Templates, trigger keywords and match tolerance for a license scan.

    Blocks extend ``reach`` characters on either side of a keyword in ``cues``. ``max_difference``
    is the fraction of a template's words that may differ. Case, punctuation, whitespace, "a" versus
    "the", the spelling of "licence" and version formatting never count as differences.
    """

    templates: Sequence[Template] = TEMPLATES
    cues: Sequence[str] = TRIGGER_KEYWORDS
    reach: int = 300
    max_difference: float = 0.2


def scan_licenses(documents: DataFrame, rules: ScanRules = ScanRules()) -> DataFrame:
    """Add ``license_findings``, the sorted ``licenses`` and two license family columns.

    ``license_family`` is the strictest family across all findings. ``required_family`` is the
    strictest that remains after choosing the most permissive option wherever a tag offers a choice.

    Each finding has its span in code points, its template's license, family and form, the
    ``reduction`` relative to what the template achieves on itself, and the differing words. When
    matches overlap, the one that accounts for the most words is selected, with ties going to the
    longer template and then the one listed first. A grant with altered terms is reported as
    ``LicenseRef-Modified-<license>`` with an unknown family. "All rights reserved" is ignored next
    to a grant, or when it ends a copyright line next to any license. An SPDX tag produces one
    finding per identifier, whether or not it is recognized.

    With no findings, as for a null or empty text, the arrays are empty and the families are null.
    Each row is scanned independently and in full, regardless of its id or length, so the output has
    exactly the input's rows. Other columns pass through unless they share a new column's name.
    """
    use_small_arrow_batches(documents.sparkSession)
    findings_type = DataType.fromDDL(_FINDINGS_SCHEMA)
    arrow_type = to_arrow_type(findings_type)

    @arrow_udf(findings_type)
    def find_licenses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(rules)
        for texts in batches:
            keyword_mask = pc.match_substring_regex(
                texts, scanner.cue.pattern, ignore_case=True
            )
            batch_findings = [
                scanner.scan(texts[i].as_py()) if has_keyword else []
                for i, has_keyword in enumerate(keyword_mask.to_pylist())
            ]
            yield pa.array(batch_findings, arrow_type)

    def strictest_family(findings_col: Column) -> Column:
        families = array_intersect(lit(list(FAMILIES)), findings_col["family"])
        return try_element_at(families, lit(-1))

    findings = col("license_findings")
    return documents.withColumn("license_findings", find_licenses("text")).withColumns(
        {
            "licenses": sort_array(array_distinct(findings["license"])),
            "license_family": strictest_family(findings),
            "required_family": strictest_family(
                F.filter(findings, lambda x: ~x["optional"])
            ),
        }
    )


class Alignment(NamedTuple):
    """A span of a block's words, with its differences as ``(expected, found)`` pairs."""

    start: int
    end: int
    differences: list[tuple[str | None, str | None]]


def find_alignments(
    expected: Sequence[str], block: Sequence[str], max_edits: int
) -> list[Alignment]:
    """Return the spans of ``block`` within ``max_edits`` word edits of ``expected``, closest first.

    A span that overlaps a closer match is dropped. Ties in edit distance go to the later span.
    """
    word_ids = {word: i for i, word in enumerate(expected)}
    block_word_ids = np.array([word_ids.get(word, -1) for word in block])
    positions = np.arange(len(block) + 1)
    costs = [np.zeros_like(positions)]
    for word in expected:
        cost = costs[-1] + 1
        cost[1:] = np.minimum(
            cost[1:], costs[-1][:-1] + (block_word_ids != word_ids[word])
        )
        costs.append(np.minimum.accumulate(cost - positions) + positions)
        if costs[-1].min() > max_edits:
            return []
    ends = np.flatnonzero(costs[-1] <= max_edits)[::-1]
    alignments = []
    covered = np.zeros(len(block), bool)
    for end in ends[np.argsort(costs[-1][ends], kind="stable")].tolist():
        if not covered[end - 1 : end].any():
            alignment = _backtrack_alignment(costs, expected, block, end)
            if not covered[alignment.start : end].any():
                covered[alignment.start : end] = True
                alignments.append(alignment)
    return alignments


def _backtrack_alignment(
    costs: list[np.ndarray], expected: Sequence[str], block: Sequence[str], end: int
) -> Alignment:
    row, column, differences = len(expected), end, []
    while row:
        expected_word = expected[row - 1]
        found_word = block[column - 1] if column else None
        if column and costs[row][column] == costs[row - 1][column - 1] + (
            expected_word != found_word
        ):
            row, column = row - 1, column - 1
        elif costs[row][column] == costs[row - 1][column] + 1:
            row, found_word = row - 1, None
        else:
            column, expected_word = column - 1, None
        if expected_word != found_word:
            differences.append((expected_word, found_word))
    return Alignment(column, end, differences[::-1])


class _Finding(NamedTuple):
    start: int
    end: int
    license: str
    family: str
    form: str
    reduction: float | None = None
    differences: Sequence[tuple[str | None, str | None]] = ()
    exception: str | None = None
    optional: bool = False


class _CompiledTemplate:
    """A template preprocessed for dictionary compression and word alignment."""

    def __init__(
        self,
        template: Template,
        baseline_compressor: zstandard.ZstdCompressor,
        max_difference: float,
    ):
        self.template = template
        self.words = list(_words(template.text).values())
        encoded = _encode_words(self.words)
        dictionary = zstandard.ZstdCompressionDict(
            encoded, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
        self._compressor = zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL, dict_data=dictionary
        )
        self._own_saving = max(
            len(baseline_compressor.compress(encoded))
            - len(self._compressor.compress(encoded)),
            1,
        )
        self._most_edits = int(max_difference * len(self.words))
        self._decisive = LICENSE_NAME_WORDS | {
            word for word in self.words if word[0].isdigit()
        }
        if template.form != "grant":
            self._decisive |= RESTRICTION_WORDS
        self._vocabulary, self._pairs = set(self.words), set(pairwise(self.words))
        self._required = self._decisive & self._vocabulary

    def reduction(self, block: bytes, baseline_size: int) -> float:
        """Return the bytes saved on a block as a fraction of those saved on the template itself."""
        return min(
            (baseline_size - len(self._compressor.compress(block))) / self._own_saving,
            1.0,
        )

    def may_be_among(self, words: set, bigrams: set) -> bool:
        """Prefilter with no false negatives: an edit removes at most one word and two bigrams."""
        return (
            self._required <= words
            and len(self._vocabulary - words) <= self._most_edits
            and len(self._pairs - bigrams) <= 2 * self._most_edits
        )

    def confirmed(self, block: Sequence[str]) -> Iterator[tuple[int, Alignment]]:
        """Yield ``(score, alignment)`` for matches whose differences indicate no other license."""
        for alignment in find_alignments(self.words, block, self._most_edits):
            if alignment.start < alignment.end and all(
                map(self._decisive.isdisjoint, alignment.differences)
            ):
                yield len(self.words) - 3 * len(alignment.differences), alignment

    def verdict(self, alignment: Alignment) -> tuple[str, str, str]:
        """Return the license, family and form for a confirmed alignment."""
        identifier, family, form, _ = self.template
        for expected_word, found_word in (
            alignment.differences if form == "grant" else ()
        ):
            if expected_word in GRANT_WORDS or not RESTRICTION_WORDS.isdisjoint(
                (expected_word, found_word)
            ):
                return f"LicenseRef-Modified-{identifier}", UNKNOWN, form
        return identifier, family, form


class _Match(NamedTuple):
    merit: int
    wording: _CompiledTemplate
    stretch: Alignment


class _Scanner:
    def __init__(self, rules: ScanRules):
        self._rules = rules
        self._plain = zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL)
        templates = [
            _CompiledTemplate(t, self._plain, rules.max_difference)
            for t in rules.templates
        ]
        longest_first = sorted(templates, key=lambda template: -len(template.words))
        self._precedence = {
            template: rank for rank, template in enumerate(longest_first)
        }
        self.cue = re.compile("|".join(map(re.escape, rules.cues)), re.IGNORECASE)
        # Overlap between blocks when a long run of trigger keywords has to be split.
        self._overlap = 2 * max(len(template.text) for template in rules.templates)
        self._in_block = lru_cache(_BLOCK_CACHE_SIZE)(self._search)

    def scan(self, text: str) -> list[_Finding]:
        """Return all findings in a text, ordered by position."""
        findings = [
            _Finding(form="tag", **tag._asdict()) for tag in parse_license_tags(text)
        ]
        for start, end in self._blocks(text):
            for finding in self._in_block(text[start:end]):
                findings.append(
                    finding._replace(
                        start=start + finding.start, end=start + finding.end
                    )
                )
        deduped: list[_Finding] = []
        for finding in sorted(
            findings, key=lambda finding: (finding.start, -finding.end)
        ):
            if not deduped or finding.start >= deduped[-1].end or finding.form == "tag":
                deduped.append(finding)
        return [
            finding
            for i, finding in enumerate(deduped)
            if not self._is_overridden(text, deduped, i)
        ]

    def _is_overridden(self, text: str, findings: list[_Finding], index: int) -> bool:
        """Check whether a finding is an "All rights reserved" overridden by an adjacent license."""
        finding = findings[index]
        max_distance = self._rules.reach
        if finding.license != ALL_RIGHTS_RESERVED:
            return False
        return any(
            other.license != ALL_RIGHTS_RESERVED
            and max(other.start - finding.end, finding.start - other.end)
            <= max_distance
            and (
                other.form == "grant"
                or _COPYRIGHT_LINE_RE.search(
                    text, max(finding.start - max_distance, 0), finding.start
                )
            )
            for other in findings[max(index - 1, 0) : index + 2]
        )

    def _blocks(self, text: str) -> list[tuple[int, int]]:
        blocks: list[tuple[int, int]] = []
        for match in self.cue.finditer(text):
            start = max(match.start() - self._rules.reach, 0)
            end = match.end() + self._rules.reach
            if blocks and start <= blocks[-1][1]:
                is_full = end - blocks[-1][0] > 4 * (self._overlap + self._rules.reach)
                start = (
                    min(start, blocks[-1][1] - self._overlap)
                    if is_full
                    else blocks.pop()[0]
                )
            blocks.append((start, end))
        return blocks

    def _search(self, text: str) -> list[_Finding]:
        """Return the findings in one block, exiting early if its words rule out every template."""
        words_by_span = _words(text)
        spans = list(words_by_span)
        words = list(words_by_span.values())
        ngram_sets = set(words), set(pairwise(words))
        if not any(template.may_be_among(*ngram_sets) for template in self._precedence):
            return []
        block = _encode_words(words)
        baseline_size = len(self._plain.compress(block))
        reductions = {t: t.reduction(block, baseline_size) for t in self._precedence}
        ranked = sorted(reductions, key=reductions.get, reverse=True)
        return [
            _Finding(
                spans[alignment.start][0],
                spans[alignment.end - 1][1],
                *template.verdict(alignment),
                reductions[template],
                alignment.differences,
            )
            for _, template, alignment in self._winners(
                words,
                [template for template in ranked if template.may_be_among(*ngram_sets)],
            )
        ]

    def _winners(
        self, words: list[str], ranked: list[_CompiledTemplate]
    ) -> list[_Match]:
        """Select the best non-overlapping matches, trying each viable template in rank order."""
        matches: list[_Match] = []
        selected: list[_Match] = []

        def is_viable(template: _CompiledTemplate) -> bool:
            remaining: list[str | None] = list(words)
            for score, _, (start, end, _) in selected:
                if score > len(template.words):
                    remaining[start:end] = [None] * (end - start)
            return template.may_be_among(set(remaining), set(pairwise(remaining)))

        while candidate := next(filter(is_viable, ranked), None):
            ranked.remove(candidate)
            matches += [
                _Match(score, candidate, alignment)
                for score, alignment in candidate.confirmed(words)
            ]
            matches.sort(
                key=lambda match: (-match.merit, self._precedence[match.wording])
            )
            selected, covered = [], np.zeros(len(words), bool)
            for match in matches:
                if not covered[match.stretch.start : match.stretch.end].any():
                    covered[match.stretch.start : match.stretch.end] = True
                    selected.append(match)
        return selected


def _words(text: str) -> dict[tuple[int, int], str]:
    """Tokenize a text into non-empty normalized words, keyed by character span."""
    return {
        match.span(): word
        for match in _WORD_RE.finditer(text)
        if (word := _normalize_word(match[0]))
    }


def _normalize_word(word: str) -> str:
    word = (
        _VERSION_PREFIX_RE.sub("", word.lower())
        .replace("licenc", "licens")
        .replace("-", "")
    )
    return _CANONICAL_SPELLINGS.get(word, word.removesuffix(".0"))


def _encode_words(words: Sequence[str]) -> bytes:
    """Encode words with padding, as Zstandard finds no match starting in the last eight bytes."""
    return f" {' '.join(words)} ".encode() + bytes(8)
