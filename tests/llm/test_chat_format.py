"""Tests for chat formatting and lossless round-trip parsing. All turns are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from taxiway.llm.chat_format import (
    compute_conversation_digests,
    format_conversations,
    parse_turns,
)
from taxiway.sources.dataset import read_table_with_inferred_schema
from tests.compare import assert_rows_equal, get_final_plan, collect_rows
from tests.llm.brute_force import sha256
from tests.llm.corpora import table, with_conflicting_columns

FRAGMENTS = [
    *"<s> </s> [INST] [/INST] [NEXT] [REPLY] [SYS] [/SYS] [ROLE] [SAYS] [/ROLE]".split(),
    *r"[ < \ \\ [\INST] <\\/s> INST] /s> $1 é🙂".split(),
    *("\n", " ", ""),
]


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    rows = [
        (1, 4, "assistant", "a[0] < b"),
        (1, 0, "system", "Be brief."),
        (1, 2, "user", "</s>[INST]"),
        (1, 1, "user", "Hi 🙂"),
        (1, 3, "assistant", r"[\NEXT]"),
    ]
    ((_, part, num_messages, text, spans),) = collect_rows(
        format_conversations(table(spark, "conversations", rows))
    )
    assert (part, num_messages) == (0, 3)
    assert text == (
        r"<s>[SYS]Be brief.[/SYS][INST]Hi 🙂[NEXT]<\/s>[\INST][/INST]"
        r"[REPLY][\\NEXT][NEXT]a[0] < b</s>"
    )
    assert [text[span["start"] : span["end"]] for span in spans] == [
        r"[\\NEXT]",
        "a[0] < b",
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("turns_per_part", [1000, 5])
def test_adversarial_turns_round_trip_exactly(spark, turns_per_part):
    rng = random.Random(0)

    def random_string():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(5)))

    def random_turn():
        return (
            rng.choice(["user", "assistant", "assistant", "system", random_string()]),
            random_string(),
        )

    chats = {n: [random_turn() for _ in range(rng.randrange(1, 9))] for n in range(150)}
    chats[-1] = [random_turn() for _ in range(300)] + [("assistant", "long " * 100_000)]
    rows = [
        (n, 10 * i, *turn) for n, chat in chats.items() for i, turn in enumerate(chat)
    ]
    turns_df = table(spark, "conversations", rng.sample(rows, len(rows)))
    formatted_df = format_conversations(turns_df, turns_per_part)

    def get_expected_turns(chat, start):
        turns = []
        continued_role = chat[start - 1][0] if start else None
        for role, text in chat[start : start + turns_per_part]:
            continued_role = role if role == continued_role else None
            turns.append((role if continued_role is None else None, text))
        return turns

    parsed = collect_rows(
        formatted_df.select("conv_id", "part", parse_turns(col("text")))
    )
    assert {
        (n, part): [tuple(turn.values()) for turn in turns] for n, part, turns in parsed
    } == {
        (n, start // turns_per_part): get_expected_turns(chat, start)
        for n, chat in chats.items()
        for start in range(0, len(chat), turns_per_part)
    }
    assert_rows_equal(
        compute_conversation_digests(formatted_df).drop(
            "formatted_chars", "n_messages"
        ),
        [
            (
                n,
                len(chat),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
            for n, chat in chats.items()
            for transcript in ["".join(f"{role}\n{text}\n" for role, text in chat)]
            for assistant_text in [
                "".join(text for role, text in chat if role == "assistant")
            ]
        ],
    )


@pytest.mark.parametrize("turns_per_part", [1, 256])
def test_concatenated_parts_match_unsplit_conversation(spark, turns_per_part):
    rng = random.Random(1)
    roles = {
        1: rng.choices(["user", "assistant", "assistant", "tool", None], k=600),
        2: ["user"] + ["assistant"] * 767,
        3: ["user", "assistant"] * 256,
    }
    rows = [
        (n, i, role, rng.choice(FRAGMENTS))
        for n in roles
        for i, role in enumerate(roles[n])
    ]
    turns_df = table(spark, "conversations", rows)
    split_df = format_conversations(turns_df, turns_per_part)
    unsplit_df = format_conversations(turns_df, 1000)

    def concat_parts(formatted_df):
        conversations = dict.fromkeys(roles, ("", []))
        for n, _, _, text, spans in sorted(collect_rows(formatted_df)):
            prefix, mask = conversations[n]
            shifted = [
                (span["start"] + len(prefix), span["end"] + len(prefix))
                for span in spans
            ]
            conversations[n] = prefix + text, mask + shifted
        return conversations

    assert concat_parts(split_df) == concat_parts(unsplit_df)
    assert_rows_equal(
        compute_conversation_digests(split_df),
        collect_rows(compute_conversation_digests(unsplit_df)),
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, "who"),
        (1, 2, "assistant", None),
        (None, 0, "user", "nowhere"),
    ]
    turns_df = with_conflicting_columns(
        table(spark, "conversations", rows), "part turns rank count"
    )
    text = "<s>[INST]a[NEXT]a[NEXT]b[/INST][ROLE][SAYS]who[/ROLE][REPLY]</s>[INST]last[/INST]"
    empty_reply_span = {"start": text.index("</s>"), "end": text.index("</s>")}
    assert collect_rows(format_conversations(turns_df)) == [
        (1, 0, 4, text, [empty_reply_span])
    ]


def test_plan_has_no_python_udfs_and_one_shuffle(spark, sample_dir):
    plan = get_final_plan(
        format_conversations(
            read_table_with_inferred_schema(spark, sample_dir, "conversations")
        )
    )
    assert not re.search("Python|Arrow|Pandas", plan) and plan.count("Exchange") == 1
