"""Tests for chat window token budgets and lossless round trips. All conversations are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import get_executed_plan, prose, with_conflicting_columns
from tillhouse.llm.chat import WindowBudget, format_chats
from tillhouse.llm.queries import compute_chat_digests
from tillhouse.operators.frames import create_small_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<turn>",
    "<text>",
    "</turn>\n",
    "<",
    "\\",
    "/",
    "turn>",
    "text>",
    "$1",
    "\n",
    "😀",
    " a",
    "\0",
]


def compute_expected_digests(turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_windows_retain_system_turn_and_mask_repeated_assistant_turns(spark):
    turns = [("system", "S"), ("user", "uu"), ("assistant", "aa")]
    turns += [("user", "vvv"), ("assistant", "bb"), ("user", "w" * 9)]
    turns_df = create_small_df(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)], TURNS_SCHEMA
    )
    windows = (
        format_chats(turns_df, WindowBudget(7, history_tokens=3), F.length("text"))
        .orderBy("first_turn")
        .collect()
    )
    formatted_turns = [f"<turn>{role}<text>{text}</turn>\n" for role, text in turns]
    expected_indices = [(0, 1, 2), (0, 2, 3), (0, 3, 4), (0, 5)]
    assert [window.text for window in windows] == [
        "".join(formatted_turns[i] for i in indices) for indices in expected_indices
    ]
    metadata = [
        (window.first_turn, window.n_repeated, window.tokens, window.over_budget)
        for window in windows
    ]
    assert metadata == [
        (1, 0, 5, False),
        (4, 2, 6, False),
        (5, 2, 6, False),
        (6, 1, 10, True),
    ]
    loss_texts = [
        [window.text[start : start + length] for start, length in window.loss_spans]
        for window in windows
    ]
    assert loss_texts == [["aa"], [], ["bb"], []]


@pytest.mark.parametrize(
    "budget",
    [
        WindowBudget(),
        WindowBudget(60, 2, 30, block_turns=5),
        WindowBudget(1, 0, 0, block_turns=1),
    ],
)
def test_conversations_round_trip_losslessly(spark, like_a_cluster, budget):
    rng = random.Random(0)

    def generate_turn():
        role = rng.choice(["user", "assistant", "assistant", "system", "<text>\n"])
        return role, "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 15)))

    chats = {
        conv_id: [generate_turn() for _ in range(conv_id % 13 + 1)]
        for conv_id in range(80)
    }
    chats[None] = [("system", "Be brief."), *(generate_turn() for _ in range(600))]
    rows = [
        (conv_id, 3 * i - 9, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    result = compute_chat_digests(
        create_small_df(spark, rows, TURNS_SCHEMA).repartition(3), budget
    )
    expected = {
        conv_id: compute_expected_digests(turns) for conv_id, turns in chats.items()
    }
    assert {row.conv_id: row[1:5] for row in result.collect()} == expected


def test_system_turn_and_history_are_preserved_across_blocks(spark):
    rows = [(1, i, "assistant" if i else "system", f"{i:03}") for i in range(100)]
    windows_df = format_chats(
        create_small_df(spark, rows, TURNS_SCHEMA), WindowBudget(40, 2, block_turns=7)
    )
    for window in windows_df.orderBy("first_turn").collect()[1:]:
        assert window.tokens <= 40 and window.n_repeated == 3
        assert window.text.startswith(
            f"<turn>system<text>000</turn>\n<turn>assistant<text>{window.first_turn - 3:03}"
        )


def test_handles_nulls_ties_duplicates_and_long_turns(spark):
    long_text = prose(0, 200_000) + "<" + "\\" * 50_000
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(1, 3, "assistant", long_text)] * 2
    (result,) = compute_chat_digests(
        with_conflicting_columns(create_small_df(spark, rows, TURNS_SCHEMA))
    ).collect()
    expected_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        *[("assistant", long_text)] * 2,
        ("user", "last"),
    ]
    assert result[1:5] == compute_expected_digests(expected_turns)


def test_handles_empty_input_and_plans_one_shuffle_without_python_udfs(spark, sample):
    assert compute_chat_digests(create_small_df(spark, [], TURNS_SCHEMA)).isEmpty()
    plan = get_executed_plan(
        format_chats(spark.read.parquet(f"{sample}/conversations.parquet"))
    )
    assert plan.count("Exchange") == 1 and not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow")
    )
