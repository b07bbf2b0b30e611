"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from footfall.llm.chat import format_conversations, read_loss_texts, read_turns
from footfall.session import create_small_dataframe
from tests.inspecting import get_query_plan

COLUMNS = {"conv_id": "long", "turn": "long", "role": "string", "text": "string"}


@pytest.fixture
def turns(spark):
    conflicting_columns = dict.fromkeys(
        ["segment", "turns", "pieces", "formatted"], F.lit("mine")
    )
    return (
        lambda rows: create_small_dataframe(spark, rows, COLUMNS)
        .withColumns(conflicting_columns)
        .repartition(3)
    )


def parse_conversations(formatted_df):
    """Map each conversation ID to its (role, text) pairs and the texts in its loss spans."""
    loss_texts_col = read_loss_texts("formatted", "loss_spans")
    conversations = {}
    rows = formatted_df.select(
        "conv_id", "segment", read_turns("formatted"), loss_texts_col
    ).collect()
    for conv_id, _, segment_turns, segment_loss_texts in sorted(rows):
        all_turns, all_loss_texts = conversations.setdefault(conv_id, ([], []))
        all_turns += map(tuple, segment_turns)
        all_loss_texts += segment_loss_texts
    return conversations


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant(turns):
    rows = [
        (1, 2, "assistant", "### é</turn>"),
        (1, 0, "user", "Hi."),
        (1, 1, "user", "Hello?"),
    ]
    (row,) = format_conversations(turns(rows)).collect()
    assert row.formatted == (
        "### user: Hi.</part>Hello?</turn>\n### assistant: #\\#\\# é<\\/turn></turn>\n"
    )
    assert row.n_messages == 2
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "#\\#\\# é<\\/turn>"
    ]


def test_text_and_role_cannot_inject_delimiters(turns):
    fragments = [
        "#",
        "### ",
        "\\",
        "<",
        "/turn>",
        "</turn>\n",
        "</part>",
        ": ",
        "😀",
        "$1",
        "%",
        "+",
    ]
    rng = random.Random(6)

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    rows = [
        (n // 9, n, rng.choice(["user", "assistant", generate_text()]), generate_text())
        for n in range(2_700)
    ]
    for conv_id, (actual, loss_texts) in parse_conversations(
        format_conversations(turns(rows))
    ).items():
        expected = [
            (role, text) for _, _, role, text in rows[9 * conv_id : 9 * conv_id + 9]
        ]
        assert actual == expected
        assert loss_texts == [text for role, text in expected if role == "assistant"]


def test_splits_long_conversation_into_segments(turns):
    rows = [
        (1, n, ("user", "assistant")[n // 3 % 2], f"line {n}")
        for n in range(-100, 5_000)
    ]
    formatted_df = format_conversations(turns(rows))
    assert formatted_df.count() == 6
    assert parse_conversations(formatted_df)[1][0] == [row[2:] for row in rows]


def test_handles_nulls_ties_duplicates_and_long_texts(turns):
    long_text = "#\\" * 300_000
    rows = [(1, None, "user", "last"), (1, 5, "user", "b"), *[(1, 5, "user", "a")] * 2]
    rows += [
        (1, 0, None, None),
        (None, 0, "user", "lost"),
        (2, 0, "assistant", long_text),
    ]
    assert parse_conversations(format_conversations(turns(rows))) == {
        1: (
            [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
            [],
        ),
        2: ([("assistant", long_text)], [long_text]),
    }
    assert format_conversations(turns([])).collect() == []


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, shop_data):
    conversations_df = spark.read.parquet(f"{shop_data}/conversations.parquet")
    plan = get_query_plan(format_conversations(conversations_df), "simple")
    assert plan.count("Exchange") == 1
    assert "Python" not in plan
