"""Test chat formatting: the rendered text, and exact round trips of turns and loss masks."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from tallymine.llm.chat import CHATML, INSTRUCT, ChatTemplate, format_chats, parse_chats
from tallymine.llm.chat_digests import digest_chats
from tallymine.plans.bounds import create_local_dataframe
from tests.llm.corpus import sort_rows, make_random_text
from tests.support import rows_of

# All chat turns in this file are synthetic test data.
EDGE_CASE_TURNS = [
    (1, 1, "assistant", None),
    (1, None, "assistant", "last"),
    (1, 0, None, ""),
    (1, 2, "user", "b"),
    (1, 2, "user", "a"),
    (2, 0, "assistant", make_random_text(1, 40_000)),
    *[(3, 0, "assistant", "again 😀")] * 9,
    (None, 0, "user", "whose?"),
    (None, 1, "assistant", "nobody's"),
]


def make_turns_df(spark, turns):
    df = create_local_dataframe(
        spark, turns, "conv_id bigint, turn bigint, role string, text string"
    ).coalesce(3)
    return df.withColumns(
        {
            name: lit(name)
            for name in ("part", "name", "conversation", "n_turns", "count")
        }
    )


def make_adversarial_turns(template):
    rng = random.Random(4)
    fragments = [
        *template.control_strings,
        *"".join(template.control_strings),
        "\\",
        "\\\\",
        "\n",
        "\0",
        "é😀",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", f"x{template.before_text}\\"]
    return [
        (10 + n % 9, n, rng.choice(roles), "".join(rng.choices(fragments, k=n % 13)))
        for n in range(200)
    ]


def group_conversations(turns):
    conversations = {}
    normalized_turns = [
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in turns
    ]
    for conv_id, _, _, role, text in sort_rows(normalized_turns):
        conversations.setdefault(conv_id, []).append((role, text))
    return conversations


def test_delimits_turns_and_escapes_control_strings(spark):
    turns = [
        (7, 1, "assistant", "é</s>\\"),
        (7, 0, "user", "[INST] hi"),
        (8, 0, "user", ""),
    ]
    text = r"[INST]user[/INST][\INST] hi</s>[INST]assistant[/INST]é<\/s>\\</s>"
    expected = [
        (7, 0, True, 2, text, [(53, 61)]),
        (8, 0, True, 1, "[INST]user[/INST]</s>", []),
    ]
    assert rows_of(format_chats(make_turns_df(spark, turns))) == expected


@pytest.mark.parametrize("template", [INSTRUCT, CHATML], ids=["instruct", "chatml"])
def test_turns_and_loss_masks_round_trip(spark, template):
    turns = EDGE_CASE_TURNS + make_adversarial_turns(template)
    result = parse_chats(format_chats(make_turns_df(spark, turns), template), template)
    expected = [
        (
            conv_id,
            len(conv_turns),
            conv_turns,
            [text for role, text in conv_turns if role == "assistant"],
        )
        for conv_id, conv_turns in group_conversations(turns).items()
    ]
    assert rows_of(
        result.select("conv_id", "n_turns", "turns", "loss_texts")
    ) == sort_rows(expected)


def test_splits_long_conversations_without_changing_digests(spark):
    turns = EDGE_CASE_TURNS + make_adversarial_turns(INSTRUCT)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        formatted_df = format_chats(make_turns_df(spark, turns), turns_per_part=4)
        parts = formatted_df.collect()
        digests = rows_of(digest_chats(formatted_df))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((row.part, row.n_turns) for row in parts if row.conv_id == 3) == [
        (0, 4),
        (1, 4),
        (2, 1),
    ]
    expected = []
    for conv_id, conv_turns in group_conversations(turns).items():
        turns_text = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        n_chars = sum(len(row.text) for row in parts if row.conv_id == conv_id)
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
        )
        expected.append(
            (
                conv_id,
                len(conv_turns),
                turns_digest,
                len(loss_text),
                loss_digest,
                n_chars,
            )
        )
    assert digests == sort_rows(expected)


def test_empty_input_returns_no_conversations(spark):
    assert rows_of(digest_chats(format_chats(make_turns_df(spark, [])))) == []


@pytest.mark.parametrize(
    "markers",
    [("<a", "<ab", "<c"), ("<a", "a>", "<c"), ("<a", "\n", "<c"), ("<\\", "<b", "<c")],
)
def test_rejects_markers_that_allow_injection(markers):
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(*markers)
