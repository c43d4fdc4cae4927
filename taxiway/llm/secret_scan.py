"""Detect credentials in documents, using a random forest to filter out false positives.

A high-recall regex extracts candidates: values that follow keywords like "password" in code,
config, commands and prose, passwords in URLs, private keys, and long random-looking tokens. The
forest scores each candidate on its length, character class transitions, fraction of dictionary
words, the document's path and the surrounding words.

Everything is a native Spark expression. The fitted trees are encoded as array literals that an
expression traverses, so scanning and redaction need neither Python workers nor a corpus shuffle.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    isnotnull,
    left,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from taxiway.functions.columns import first_match
from taxiway.sources.scratch import Staged

REDACTED = "[REDACTED]"

# Credential prefixes used by well-known providers.
_PROVIDER_PREFIX = "(?:AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|eyJ|-----BEGIN )"

# Words that are common in placeholders and identifiers, but not in generated secrets.
_DICTIONARY = (
    """account admin api app auth base change client code config data default demo docs
dummy encoded environ env example factory fake file final get handler here http insert java json key
linux main name none not null page parse pass placeholder read real redacted replace report request
required response sample secret self server service settings string test timeout todo token
undefined user value word your""".split()
)

# Stop words that indicate a quoted value is prose.
_PROSE_WORDS = (
    """a an and are be been can cannot for has in is it must no not of or please
that the this to was with you your""".split()
)

# A value that looks like code: a path, a template, a multi-word variable name, or a call.
_CODE = r"\A(?:[$<{%/~]|(?:[a-z]{2,}+(?:[A-Z][a-z]++)*+|[A-Z]{2,}+)(?:[._(\[/-]\D*+|:/.*)\z)"

# A value that looks like an amount, a date or a score, with an optional unit.
_QUANTITY = r"\A\d[\d.,/:%-]*+[a-zA-Z]*+\W?\z"

# Word boundaries within an identifier: any non-letter, or a case change as in "apiKey".
_WORD_START = r"(?:(?<!\p{L})|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z]))"
_WORD_END = r"(?:(?!\p{L})|(?<=[a-z])(?=[A-Z]))"

# Keywords for passwords and other secrets. Short ones need a word boundary, because they are also
# suffixes of ordinary words like "hockey".
_FOREIGN_NAME = "(?i:contrase[nñ]a|senha|mot de passe|passwort|kennwort)"
_PASSWORD_NAME = (
    "(?:(?i:pass(?:words?|wd|phrase|code)|pwd)"
    f"|{_WORD_START}(?:(?i:(?:db|require|ssh)?pass|pw)|{_FOREIGN_NAME}))"
)
_KEY_NAME = rf"{_WORD_START}(?i:(?:access|api|app|auth|private|secret)?key|auth)"
_SECRET_NAME = rf"(?:{_PASSWORD_NAME}|{_KEY_NAME}|(?i:secret|token|credentials?|bearer)){_WORD_END}"

# Context words that suggest a false positive. Metadata words describe a secret, as in "token_type".
_METADATA_WORDS = (
    "count|dir|expir[a-z]*|field|file|format|hash|header|id|label|len|length|limit|method|mode|name"
    "|path|policy|rate|size|timeout|ttl|type|uri|url|version"
)
_DIGEST_WORDS = (
    r"commit|sha\d|md5|checksum|digest|hash|revision|etag|uuid|public|cache|\bid\b|_id"
)
_SAMPLE_WORDS = "example|sample|dummy|fake|placeholder|mock"

# Whole directory names and file name components that indicate a file's purpose.
_SAMPLE_PATHS = (
    r"(?:\A|/)(?:(?:test|example|sample|fixture|mock|doc)s?/|test_[^/]*\.\w+\z)"
    r"|[._]test\.\w+\z|\.(?:example|sample)\z"
)
_CONFIG_PATHS = r"(?:\A|/)(?:\.env|configs?|settings|credentials|deploy)(?:[./]|\z)"

# Prefixes that precede a value. Each run is matched with no length limit and no backtracking.
_TOKEN_START = r"(?<![\w+/-])"
_NAME = rf"(?:[\w-]*+[+/])*+(?=[\w-]*?{_SECRET_NAME})[\w-]++"
_TYPE_ANNOTATION = (
    r"&?(?i:string|str|bytes|SecretStr|(?:Optional|Final)\[\w++\])(?: \| None|\?)?"
)
_OPERATOR = r"(?:\?=|<-|[=:：][=>]*+(?:\*\*(?=[ \t]))?)"
_EQUALS = (
    rf"""["'`*\\\]]*+[ \t]*+(?::?[ \t]*+{_TYPE_ANNOTATION}[ \t]*+(?==))?{_OPERATOR}"""
)
_OPENING_QUOTE = r"""(?:\(?[bru\\]?["'])"""
_ASSIGNMENT = rf"(?:(?=[\w+/-]++{_EQUALS}){_NAME}|{_FOREIGN_NAME}){_EQUALS}"
_NEXT_LINE = r"""(?:[|>]-?)?\s++(?!["']?[\w.-]++["']?(?::|[ \t]++=|=[^=\s]))"""
_ASSIGNMENT_PREFIX = (
    rf"{_ASSIGNMENT}[ \t]*+(?:(?=(?:[|>]-?)?[\r\n]){_NEXT_LINE})?+{_OPENING_QUOTE}?+"
)
_TAG_PREFIX = rf"(?<=<)(?=[\w-]++>){_NAME}>(?=[^\s<>]++</)"
_OPTION_PREFIX = rf"(?:(?=--){_NAME}|sshpass[ \t]++-p)[ \t]++(?!-){_OPENING_QUOTE}?+"

# The name is a string literal, as in name="DbPassword" value="..." or define("DB_PASSWORD", "..."),
# or a function name, as in setPassword("...").
_VALUE_FIELD = rf"""["']?+,?+\s++["']?+(?i:value){_EQUALS}"""
_FIELD_PREFIX = (
    rf"(?=[\w+/-]++{_VALUE_FIELD}){_NAME}{_VALUE_FIELD}[ \t]*+{_OPENING_QUOTE}?+"
)
_ARGUMENT = r"""(?:["'],[ \t]*+|\()["'](?![^\s"']*+["'][ \t]*+[=:])"""
_CALL_PREFIX = rf"(?=[\w-]++{_ARGUMENT}){_NAME}{_ARGUMENT}"

# Prose, SQL and commands have no assignment operator. To distinguish a value from an ordinary word,
# it must be quoted or contain a digit after a letter.
_QUOTE_OR_DIGIT_HINT = r"""(?:["']|(?=[^\s\p{L}]*+[^\s\d]++\d))"""
_PASSWORD_KEYWORD = (
    r"(?:[\w-]++(?<=(?i:password|passwd|passphrase|_pass|requirepass))|IDENTIFIED BY)"
)
_STATEMENT_PREFIX = rf"{_PASSWORD_KEYWORD}(?:[ \t]++(?:is|was|to):?+)?+[ \t]++(?![-=:]){_QUOTE_OR_DIGIT_HINT}"
_USER_OPTION_PREFIX = rf"""(?<!\S)-(?:-user|u)[ \t]*+["']?+[\w.@-]++(?::|[ \t]++-p[ \t]*+){_QUOTE_OR_DIGIT_HINT}"""
_AUTH_HEADER_PREFIX = (
    rf"(?i:(?:proxy-)?authorization){_EQUALS}[ \t]*+{_OPENING_QUOTE}?+(?:Basic|Bearer) "
)

# Every name above contains one of these stems, so a cheap lookahead rejects most words before any
# prefix pattern is tried.
_STEMS = (
    "auth bearer contras credential kennwort key mot pass pw secret senha token".split()
)
_STEM_START = "".join(
    f"[{''.join(s[i] + s[i].upper() for s in _STEMS)}]" for i in (0, 1)
)
_PREFIX_LOOKAHEAD = (
    rf"(?=-|IDENTIFIED|[\w+/-]*?(?={_STEM_START})(?i:{'|'.join(_STEMS)}))"
)

_PREFIX_PATTERNS = (
    _ASSIGNMENT_PREFIX,
    _TAG_PREFIX,
    _OPTION_PREFIX,
    _FIELD_PREFIX,
    _CALL_PREFIX,
    _STATEMENT_PREFIX,
    _USER_OPTION_PREFIX,
    _AUTH_HEADER_PREFIX,
)
_NAMED_PREFIX = (
    rf"(?:{'|'.join(_PREFIX_PATTERNS)})(?!{_ASSIGNMENT}[ \t]*+\S|{_FIELD_PREFIX})"
)

# A URL password may contain "/" unless it starts like a port, and ends at the last "@" before the host.
_URL_PASSWORD = (
    r"""(?!\d++/)[^\s@/]++(?:/[^\s@:"'<>]*+)?+(?:@[^\s@/"',;?]*+(?=@))*+(?=@)"""
)
_URL_PREFIX = rf"://[^\s:/@]*+:(?={_URL_PASSWORD})"
_SECRET_PREFIX = f"{_TOKEN_START}{_PREFIX_LOOKAHEAD}{_NAMED_PREFIX}|{_URL_PREFIX}"

# A quoted value of any length ends at its closing quote, unless that would hide a nested candidate.
# An unquoted value includes commas, semicolons and parentheses, except those that are trailing or
# precede the next field, a chained call or a provider token. It also ends before the next URL
# parameter or a closing tag.
_NESTED_CANDIDATE = rf"{_SECRET_PREFIX}|[^\w+/-][\w+/-]{{16}}"
_QUOTED_VALUE = "|".join(
    rf"(?<={quote})(?:(?!{_NESTED_CANDIDATE})[^{quote}\r\n])++(?={quote})"
    for quote in "\"'"
)
_ESCAPED_QUOTED_VALUE = r'(?<=\\")[^\s"\\]++(?=\\")'
_FIELD = r"(?:[A-Za-z_.-]{2,}+\d*+|(?<=;)[A-Z][a-z]++ [A-Z]\w*+)[=:]"
_NEXT_TOKEN = rf"{_FIELD}|(?<=\))\.\w++\(|{_PROVIDER_PREFIX}"
_UNQUOTED_VALUE = rf"""(?:(?:[,;()]++(?!{_NEXT_TOKEN}))?+(?!&\w++=|</)[^\s"',;()])++"""

# PEM header fields, then Base64 lines, which source code may quote, concatenate and escape.
_KEY_LABEL = "[A-Z0-9 ]*?PRIVATE KEY(?: BLOCK)?-----"
_KEY_SEPARATOR = r"""(?:[\s"',]|\\[nr]|\+\s)"""
_PRIVATE_KEY = (
    rf"-----BEGIN {_KEY_LABEL}(?:{_KEY_SEPARATOR}++[A-Z][\w-]*+: (?:(?!-----)[^\r\n\\])*+)*+"
    rf"(?:{_KEY_SEPARATOR}*+[\w+/=]{{16,}}+)++"
    rf"(?:(?:{_KEY_SEPARATOR}++[\w+/=]++){{0,2}}+{_KEY_SEPARATOR}*+-----END {_KEY_LABEL})?"
)
_JWT = r"eyJ[\w-]++\.[\w-]++\.[\w-]++"
_GENERATED_TOKEN = (
    rf"(?={_PROVIDER_PREFIX}|[\w+/-]*?(?:\d|[a-z][A-Z]))[\w+/-]++={{0,2}}"
)

# Group 1 captures the prefix, and the rest of the match is the candidate itself.
# The empty group 2 matches only in a URL, so that no other value ends at an "@".
_CANDIDATE = (
    rf"({_SECRET_PREFIX}())(?:{_PRIVATE_KEY}|\2{_URL_PASSWORD}|{_ESCAPED_QUOTED_VALUE}|{_QUOTED_VALUE}|{_UNQUOTED_VALUE})"
    rf"|{_TOKEN_START}(?:{_PRIVATE_KEY}|(?=[\w+/-]{{16}})(?:{_JWT}|{_GENERATED_TOKEN}))"
)

_CONTEXT_CHARS = 48
_LEAF = -1


@dataclass(frozen=True)
class Forest:
    """Decision trees flattened into parallel arrays with one entry per node.

    A node's left child is the next entry, and ``high_branches`` holds the index of its right child.
    ``limits`` holds the split threshold, or the prediction for a leaf (whose feature is ``_LEAF``).
    """

    features: np.ndarray
    limits: np.ndarray
    high_branches: np.ndarray
    roots: np.ndarray
    depth: int

    @classmethod
    def of(cls, model: RandomForestClassificationModel) -> Self:
        """Build a forest from a fitted MLlib model."""
        return cls.from_description(model.toDebugString, model.getMaxDepth())

    @classmethod
    def from_description(cls, description: str, depth: int) -> Self:
        """Parse MLlib's debug string, which lists the nodes of each tree in preorder."""
        nodes: list[tuple[int, float, int]] = []

        def parse_tree(matches: Iterator[re.Match]) -> int:
            match, index = next(matches), len(nodes)
            nodes.append((_LEAF, float(match[2] or match[3]), index))
            if match[1]:
                parse_tree(matches)
                nodes[index] = (int(match[1]), float(match[2]), parse_tree(matches))
            return index

        node_pattern = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
        roots = [
            parse_tree(node_pattern.finditer(tree))
            for tree in re.split(r"Tree \d+", description)[1:]
        ]
        features, thresholds, right_children = zip(*nodes, strict=True)
        index_arrays = (
            np.array(indices, np.int32) for indices in (right_children, roots)
        )
        return cls(
            np.array(features, np.int32), np.array(thresholds), *index_arrays, depth
        )

    def score(self, features: Column) -> Column:
        """Return the fraction of trees that classify a feature array as a secret."""
        split_feature, threshold, right_child = self._literals

        def predict_tree(values: Column, root: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                child = when(
                    values[split_feature[node]] <= threshold[node], node + 1
                ).otherwise(right_child[node])
                return when(split_feature[node] == _LEAF, node).otherwise(child)

            return threshold[aggregate(array_repeat(lit(0), self.depth), root, descend)]

        def count_votes(values: Column) -> Column:
            roots = lit(self.roots)
            return aggregate(
                roots, lit(0.0), lambda acc, root: acc + predict_tree(values, root)
            )

        return _let(features, count_votes) / len(self.roots)

    @cached_property
    def _literals(self) -> tuple[Column, ...]:
        """The node arrays as single literals, which have no per-row cost even before optimisation."""
        return tuple(map(lit, (self.features, self.limits, self.high_branches)))


def train_forest(
    findings: DataFrame,
    num_trees: int = 25,
    max_depth: int = 10,
    max_examples: int = 100_000,
) -> Forest:
    """Train the forest on labelled findings with ``path``, ``excerpt`` and ``is_secret`` columns.

    Every candidate in an excerpt inherits the excerpt's label. At most ``max_examples`` distinct
    findings are sampled, by lowest hash. Findings without a label or a candidate are ignored; if
    none remain, the forest classifies every candidate as a secret.
    """
    sample = (
        findings.select(
            "path", "excerpt", col("is_secret").cast("double").alias("label")
        )
        .dropna(subset="label")
        .distinct()
        .orderBy(xxhash64("path", "excerpt", "label"))
        .limit(max_examples)
    )
    features = explode(extract_candidate_features(col("excerpt"), col("path"))).alias(
        "features"
    )
    examples = Staged(sample.select("label", features), count=count("*"))
    with examples as training_df:
        if not examples.metrics["count"]:
            return Forest.from_description("Tree 0\nPredict: 1.0", 0)
        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=0
        )
        return Forest.of(
            classifier.fit(
                training_df.withColumn("features", array_to_vector("features"))
            )
        )


def find_secrets(
    documents: DataFrame,
    forest: Forest,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate, with its document, code point span, ``kind`` and prediction.

    The columns are ``doc_id``, ``start``, ``end``, ``kind``, ``score``, ``is_secret`` (the score is
    at least ``threshold``), and ``value_sha256`` for grouping equal values without exposing them.
    ``path_col`` names the column that holds the document's source path.

    Null or empty text has no candidates, and a null path is treated as empty. Each row is scanned
    independently and in full, regardless of its id and length, so empty input yields no findings
    and duplicate rows yield duplicate findings. Other columns are ignored.
    """
    candidates = documents.select(
        "doc_id",
        xxhash64("text", path_col).alias("content"),
        col(path_col).alias("path"),
        posexplode(_extract_candidates(col("text"))).alias("position", "found"),
    ).filter(isnotnull("found.value"))
    candidate = col("found")
    scored = candidates.select(
        "doc_id",
        "content",
        "position",
        F.length(candidate["gap"]).alias("gap"),
        F.length(candidate["value"]).alias("length"),
        _classify_candidate(candidate).alias("kind"),
        forest.score(_build_features(candidate, col("path"))).alias("score"),
        sha2(candidate["value"], 256).alias("value_sha256"),
    )
    # Collapse duplicate rows into counts first, so each window partition is bounded by one text.
    running_window = Window.partitionBy("doc_id", "content").orderBy("position")
    return (
        scored.groupBy(scored.columns)
        .count()
        .withColumn("end", F.sum(col("gap") + col("length")).over(running_window))
        .withColumn("copy", explode(sequence(lit(1), "count")))
        .select(
            "doc_id",
            (col("end") - col("length")).alias("start"),
            "end",
            "kind",
            "score",
            (col("score") >= threshold).alias("is_secret"),
            "value_sha256",
        )
    )


def redact_secrets(
    documents: DataFrame,
    forest: Forest,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each secret that ``find_secrets`` flags in ``text`` with ``REDACTED``.

    Null and empty text are unchanged. Each row is redacted independently and in full, regardless of
    its id and length, so duplicate rows are preserved and empty input yields empty output. Other
    columns pass through unchanged, whatever their names.
    """

    def redact_candidate(candidate: Column) -> Column:
        score = forest.score(_build_features(candidate, col(path_col)))
        replacement = when(
            isnotnull(candidate["value"]) & (score >= threshold), REDACTED
        )
        return concat_ws(
            "", candidate["gap"], coalesce(replacement, candidate["value"])
        )

    redacted = array_join(
        transform(_extract_candidates(col("text")), redact_candidate), ""
    )
    return documents.withColumn("text", coalesce(redacted, "text"))


def extract_candidate_features(text: Column, path: Column) -> Column:
    """Return a feature array for each candidate in a text, or null if there are no candidates."""
    candidates = F.filter(
        _extract_candidates(text), lambda segment: isnotnull(segment["value"])
    )
    return transform(candidates, lambda candidate: _build_features(candidate, path))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _extract_candidates(text: Column) -> Column:
    """Split a text into ``(gap, value, before, lead, after)`` segments; null if it has no candidate.

    Concatenating the gaps and values reproduces the text. The last segment holds the trailing gap
    and a null value. Each gap ends with ``before`` followed by the matched prefix, which ``lead``
    holds with runs of spaces and tabs collapsed to one space.
    """

    def build_segments(matches: Column) -> Column:
        def zip_with_gaps(gaps: Column) -> Column:
            def build_segment(prefix: Column, index: Column) -> Column:
                next_gap = coalesce(get(gaps, index + 1), lit(""))
                return struct(
                    concat(gaps[index], prefix).alias("gap"),
                    substr(get(matches, index), F.length(prefix) + 1).alias("value"),
                    right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
                    regexp_replace(prefix, r"[ \t]+", " ").alias("lead"),
                    left(next_gap, lit(_CONTEXT_CHARS)).alias("after"),
                )

            prefixes = regexp_extract_all(text, lit(_CANDIDATE), 1)
            return transform(array_append(prefixes, ""), build_segment)

        return when(size(matches) > 0, _let(_gaps(text), zip_with_gaps))

    return _let(regexp_extract_all(text, lit(_CANDIDATE), 0), build_segments)


def _gaps(text: Column) -> Column:
    """Return the text before, between and after the candidates.

    ``split`` recompiles its pattern for every row, so candidates are first replaced with a short
    delimiter. A text cannot contain its own digest, so the delimiter never occurs elsewhere.
    """
    digest = concat(lit("#"), sha2(text, 256))
    return _let(
        digest,
        lambda delimiter: split(regexp_replace(text, _CANDIDATE, delimiter), delimiter),
    )


def _build_features(candidate: Column, path: Column) -> Column:
    value = candidate["value"]
    prefix = candidate["lead"]
    after = candidate["after"]
    length = F.length(value)
    before = right(concat(candidate["before"], prefix), lit(_CONTEXT_CHARS))
    path = lower(coalesce(path, lit("")))

    def match_fraction(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def preceded_by(words: str) -> list[Column]:
        """Flag whether ``words`` matches the word before the candidate, and either of the last two."""
        return [
            before.rlike(rf"(?:{words})\W*+{between}\z")
            for between in ("", r"\w*+\W*+")
        ]

    char_class_runs = regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"))
    dictionary_pattern = "|".join(sorted(_DICTIONARY, key=len, reverse=True))
    value_features = [
        length,
        (char_class_runs - 1) / length,
        regexp_count(value, lit(r"(.)(?=\1)")) / length,
        *(
            match_fraction(f"[{char_class}]")
            for char_class in ("0-9", "A-Z", "a-f0-9", "^a-zA-Z0-9", " ")
        ),
        match_fraction(f"(?i){dictionary_pattern}"),
        value.rlike(f"(?i){_SAMPLE_WORDS}"),
        value.rlike(rf"\A{_PROVIDER_PREFIX}"),
        value.rlike(rf"(?i)(?:\A| )(?:{'|'.join(_PROSE_WORDS)}) "),
        value.rlike(_CODE),
        value.rlike(_QUANTITY),
    ]
    syntax_features = [
        prefix != "",
        prefix.rlike(_PASSWORD_NAME + _WORD_END),
        prefix.rlike(rf"{_WORD_START}(?i:{_METADATA_WORDS})\W*+\z"),
        prefix.rlike(r"""["']\z"""),
        prefix.rlike(r"\A--|\w[=:>]\z"),
        prefix.rlike(r"""(?:["'], ?|\w\()["']\z"""),
        after.rlike(r"""\A["']?[ \t]*+(?:[\r\n]|\z)"""),
        after.startswith("@"),
    ]
    context_features = [
        path.rlike(_SAMPLE_PATHS),
        path.rlike(_CONFIG_PATHS),
        *preceded_by(_SECRET_NAME),
        *preceded_by(f"(?i){_DIGEST_WORDS}"),
        *preceded_by(f"(?i){_SAMPLE_WORDS}"),
        after.rlike(rf"(?i)\A\W*(?:{_SAMPLE_WORDS})"),
    ]
    return array(
        *(
            feature.cast("double")
            for feature in (*value_features, *syntax_features, *context_features)
        )
    )


def _classify_candidate(candidate: Column) -> Column:
    cases = [
        (candidate["value"].startswith("-----BEGIN "), "private key"),
        (candidate["value"].rlike(rf"\A{_PROVIDER_PREFIX}"), "issued token"),
        (candidate["lead"].startswith("://"), "url password"),
        (candidate["lead"] != "", "assigned value"),
    ]
    return first_match(cases, "generated string")
