"""Format conversations for fine-tuning using only native Spark expressions.

    <s>[SYS]Be brief.[/SYS][INST]Hello.[NEXT]Anyone there?[/INST][REPLY]Yes.</s>

Consecutive turns with the same role are merged into one message, separated by ``[NEXT]``. Roles
other than system, user and assistant are written as ``[ROLE]name[SAYS]text[/ROLE]``. Control tokens
in the text are escaped by inserting a backslash after their first character, even if backslashes
are already there. The text is otherwise unchanged, so it cannot inject a turn and always
round-trips.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    equal_null,
    flatten,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from taxiway.functions.columns import map_value
from taxiway.functions.numbers import integer_divide
from taxiway.operators.joins import skew_join
from taxiway.operators.ordered import OrderedGroups
from taxiway.sources.scratch import Staged

BOS_TOKEN = "<s>"
NEXT_TURN_TOKEN = "[NEXT]"
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE = "[ROLE]"
SAYS = "[SAYS]"
END_ROLE = "[/ROLE]"
LOSS_ROLE = "assistant"

_OPENING_TOKENS = {role: opener for role, (opener, _) in ROLE_DELIMITERS.items()}
_CLOSING_TOKENS = {role: closer for role, (_, closer) in ROLE_DELIMITERS.items()}
_CONTROL_TOKENS = (
    BOS_TOKEN,
    NEXT_TURN_TOKEN,
    ROLE,
    SAYS,
    END_ROLE,
    *_OPENING_TOKENS.values(),
    *_CLOSING_TOKENS.values(),
)
_TURN_SORT_FIELDS = ("unnumbered", "turn", "role", "text")
_ADJACENT_ROLE_FIELDS = ("role_before", "role_after")


def format_conversations(turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_messages``, the formatted ``text``, and ``loss_spans``: the
    half-open code point offsets of each assistant text. Each conversation produces one row, unless
    it exceeds ``turns_per_part`` turns, in which case it is split into parts numbered from 0 and
    formatted by separate tasks. Concatenating the parts in order gives exactly the text of the
    full conversation. Span offsets are relative to their part, and a message is counted in the
    part where it begins.

    A null text or role is treated as empty, and text is never truncated. Rows with a null turn
    number sort last, with ties broken by role and text. Duplicate rows are kept as repeated turns.
    Rows with a null ``conv_id`` are dropped, empty input gives empty output, and other columns are
    ignored.
    """
    normalized_df = turns.filter(isnotnull("conv_id")).select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    turn = when(isnotnull("role"), struct(*_TURN_SORT_FIELDS))
    grouped_df = (
        _assign_parts(normalized_df, turns_per_part)
        .groupBy("conv_id", "part")
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            *(F.max(name).alias(name) for name in _ADJACENT_ROLE_FIELDS),
        )
        .filter(size("turns") > 0)
    )
    merged_df = grouped_df.select(
        "conv_id",
        "part",
        _merge_turns(col("turns")).alias("messages"),
        equal_null("role_before", element_at("turns.role", 1)).alias("continued"),
        equal_null("role_after", element_at("turns.role", -1)).alias("unfinished"),
    )

    def to_segments(message: Column, position: Column) -> Column:
        is_first = position == 0
        is_last = position == size("messages") - 1
        return _build_segments(
            message, is_first & col("continued"), is_last & col("unfinished")
        )

    segmented_df = merged_df.withColumn(
        "segments", flatten(transform("messages", to_segments))
    )
    prefix = when(col("part") == 0, BOS_TOKEN).otherwise("")
    return segmented_df.select(
        "conv_id",
        "part",
        (size("messages") - col("continued").cast("int")).alias("n_messages"),
        concat(prefix, array_join("segments.text", "")).alias("text"),
        _compute_loss_spans(col("segments"), length(prefix)).alias("loss_spans"),
    )


def parse_turns(formatted_text: Column) -> Column:
    """Parse formatted text into its original ``(role, text)`` turns, undoing merging and escaping.

    If a part is parsed on its own, turns that continue the previous part's message get a null role.
    """

    def parse_message(message: Column) -> Column:
        custom_role = substr(substring_index(message, SAYS, 1), lit(len(ROLE) + 1))
        opener = regexp_extract(
            message, rf"\A(?:{_alternation_pattern(*_OPENING_TOKENS.values())})", 0
        )
        role = map_value(
            opener,
            {token: role for role, token in _OPENING_TOKENS.items()},
            unescape(custom_role),
        )
        role = when(~message.startswith(NEXT_TURN_TOKEN), role)
        body = split(
            message,
            _alternation_pattern(*_OPENING_TOKENS.values(), SAYS, NEXT_TURN_TOKEN),
            2,
        )[1]
        texts = transform(split(body, _alternation_pattern(NEXT_TURN_TOKEN)), unescape)
        roles = array_repeat(
            role, regexp_count(body, lit(_alternation_pattern(NEXT_TURN_TOKEN))) + 1
        )
        return zip_with(
            roles, texts, lambda a, b: struct(a.alias("role"), b.alias("text"))
        )

    body = substr(
        formatted_text,
        when(formatted_text.startswith(BOS_TOKEN), len(BOS_TOKEN) + 1).otherwise(1),
    )
    messages = array_remove(
        split(body, _alternation_pattern(*_CLOSING_TOKENS.values(), END_ROLE)), ""
    )
    return flatten(transform(messages, parse_message))


def extract_loss_text(formatted_text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            substr(formatted_text, span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(loss_spans, extract_span), "")


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation by parsing its formatted parts.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline, and
    ``loss_sha256`` hashes the text in the loss spans. They verify that formatting is lossless. A
    digest cannot be computed from partial results, so each conversation is collected into one row.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    loss_text = extract_loss_text(col("text"), col("loss_spans"))
    part = struct("part", "text", loss_text.alias("learned"))
    conversations = (
        formatted_df.withColumns({"formatted_chars": length("text"), "part": part})
        .repartition("conv_id")
        .groupBy("conv_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("formatted_chars", "n_messages")),
            sort_array(collect_list("part")).alias("parts"),
        )
        .withColumns(
            {name: array_join(f"parts.{name}", "") for name in ("text", "learned")}
        )
        .withColumn("turns", parse_turns(col("text")))
    )
    return conversations.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(transform("turns", serialize_turn), ""), 256).alias(
            "turns_sha256"
        ),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_messages",
    )


def escape_control_tokens(text: Column) -> Column:
    """Escape each control token by inserting a backslash after its first character."""
    return regexp_replace(text, _control_start_pattern(r"\\*+"), r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape_control_tokens``."""
    return regexp_replace(text, "(" + _control_start_pattern(r"\\++") + r")\\", "$1")


def _control_start_pattern(backslash_pattern: str) -> str:
    """Build a regex for a control token's first character when ``backslash_pattern`` follows it."""
    return "|".join(
        f"{re.escape(first_char)}(?={backslash_pattern}(?:{_alternation_pattern(*suffixes)}))"
        for first_char in sorted({token[0] for token in _CONTROL_TOKENS})
        if (
            suffixes := [
                token[1:] for token in _CONTROL_TOKENS if token[0] == first_char
            ]
        )
    )


def _alternation_pattern(*strings: str) -> str:
    return "|".join(map(re.escape, strings))


def _assign_parts(df: DataFrame, part_size: int) -> DataFrame:
    """Assign turns to parts so that no single task has to sort an entire long conversation.

    A turn at a part boundary also emits a marker row that carries only its role to the adjacent
    part.
    """
    defaults = {"part": lit(0).cast("long")} | dict.fromkeys(
        _ADJACENT_ROLE_FIELDS, lit(None).cast("string")
    )
    counts = df.groupBy("conv_id").count()
    long_convs = Staged(
        counts.filter(col("count") > part_size).select("conv_id"), found=count("*")
    )
    if not long_convs.metrics["found"]:
        return df.withColumns(defaults)
    ordered = OrderedGroups.of(
        skew_join(df, long_convs.rows, "conv_id", "semi"), "conv_id", _TURN_SORT_FIELDS
    )
    ranked_df = ordered.with_running_sum(rank=lit(1)).rows
    rank, role = col("rank"), col("role")
    part = integer_divide(rank - 1, part_size)
    end_markers = ranked_df.filter(rank % part_size == 0).select(
        "conv_id", (part + 1).alias("part"), role.alias("role_before")
    )
    start_markers = ranked_df.filter(((rank - 1) % part_size == 0) & (part > 0)).select(
        "conv_id", (part - 1).alias("part"), role.alias("role_after")
    )
    parts_df = skew_join(df, long_convs.rows, "conv_id", "anti").withColumns(defaults)
    for other_df in (
        ranked_df.select(*df.columns, part.alias("part")),
        end_markers,
        start_markers,
    ):
        parts_df = parts_df.unionByName(other_df, allowMissingColumns=True)
    return parts_df


def _merge_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into ``(role, texts)`` messages."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        is_same_role = last["role"] == turn["role"]
        texts = array_append(
            when(is_same_role, last["texts"]).otherwise(array()), turn["text"]
        )
        preceding = when(
            is_same_role, F.slice(messages, 1, size(messages) - 1)
        ).otherwise(messages)
        return array_append(
            preceding, struct(turn["role"].alias("role"), texts.alias("texts"))
        )

    empty_messages = array().cast("array<struct<role: string, texts: array<string>>>")
    return aggregate(turns, empty_messages, append_turn)


def _build_segments(
    message: Column, is_continued: Column, is_unfinished: Column
) -> Column:
    """Split a message into ``(text, learned)`` segments, with control tokens around its texts.

    A message continued from the previous part starts with ``[NEXT]`` instead of an opening token.
    An unfinished message omits its closing token, which a later part emits.
    """
    role = message["role"]
    opener = map_value(
        role, _OPENING_TOKENS, concat(lit(ROLE), escape_control_tokens(role), lit(SAYS))
    )

    def make_segment(text: Column, in_loss: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(in_loss).alias("learned"))

    def build_turn_segments(text: Column, position: Column) -> Column:
        delimiter = when((position == 0) & ~is_continued, opener).otherwise(
            NEXT_TURN_TOKEN
        )
        return array(
            make_segment(delimiter),
            make_segment(escape_control_tokens(text), role == LOSS_ROLE),
        )

    closer = make_segment(
        when(is_unfinished, "").otherwise(map_value(role, _CLOSING_TOKENS, END_ROLE))
    )
    return array_append(
        flatten(transform(message["texts"], build_turn_segments)), closer
    )


def _compute_loss_spans(segments: Column, offset: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        end = (acc["end"] + length(segment["text"])).alias("end")
        extended_spans = array_append(
            acc["spans"], struct(acc["end"].alias("start"), end)
        )
        spans = when(segment["learned"], extended_spans).otherwise(acc["spans"])
        return struct(end, spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial = struct(offset.alias("end"), empty_spans.alias("spans"))
    return aggregate(segments, initial, accumulate_spans)["spans"]
