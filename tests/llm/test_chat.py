"""Tests for chat layouts and templating. All chat turns are synthetic."""

from __future__ import annotations

import json
import random

from pyspark.sql.functions import lit

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows
from tidemark.llm.chat_layouts import (
    TURNS_SCHEMA,
    Layout,
    Turn,
    normalize_turns,
    aggregate_turns,
)
from tidemark.llm.chat_template import format_chats, extract_loss_text, parse_turns
from tidemark.operators.staging import create_control_table

EXPECTED_TURNS = [("user", "q"), ("assistant", "a")]
SHAREGPT_TURNS = [
    {"from": "human", "value": "q"},
    {"from": "gpt", "value": "a", "weight": 1},
]
CONTENT_PARTS = [{"type": "text", "text": "q"}, {"type": "text", "text": "r"}]
CASES = [
    (
        {"prompt": "q", "completion": "a", "meta": {"tags": ["x"]}},
        "prompt",
        EXPECTED_TURNS,
    ),
    (
        {"completion": "a", "prompt": "q", "system": "s"},
        "prompt",
        [("system", "s"), *EXPECTED_TURNS],
    ),
    (
        {"instruction": "q", "input": "", "output": "a", "system": None},
        "instruction",
        EXPECTED_TURNS,
    ),
    (
        {"question": "q", "context": "c", "answer": 4},
        "question",
        [("user", "q\n\nc"), ("assistant", "4")],
    ),
    ({"conversations": SHAREGPT_TURNS}, "speakers", EXPECTED_TURNS),
    (
        {"messages": [{"role": "tool", "content": None}, {"content": "x"}]},
        "messages",
        [("tool", ""), ("", "x")],
    ),
    (
        {"messages": [{"role": "user", "content": CONTENT_PARTS}]},
        "message_parts",
        [("user", "qr")],
    ),
    (
        {"contents": [{"role": "model", "parts": CONTENT_PARTS}]},
        "contents",
        [("assistant", "qr")],
    ),
    (
        {"thread": {"posts": [{"author": {"role": "user"}, "body": "q"}]}},
        "thread",
        EXPECTED_TURNS[:1],
    ),
    ({"prompt": "q"}, None, None),
    ({"prompt": "q", "completion": "a", "conversations": SHAREGPT_TURNS}, None, None),
    ({"messages": []}, None, None),
    ([1], None, None),
]


def records(spark, texts):
    return with_conflicting_columns(
        create_control_table(spark, enumerate(texts), "n int, record string")
    )


def test_detects_layout_from_schema_fingerprint(spark):
    input_df = records(spark, [*(json.dumps(case[0]) for case in CASES), "{cut", None])
    normalized = normalize_turns(input_df.withColumn("parsed", lit("mine")))
    assert normalized.columns == [*input_df.columns, "parsed", "layout", "turns"]
    expected = [*(case[1:] for case in CASES), (None, None), (None, None)]
    assert [
        row[1:] for row in collect_sorted_rows(normalized, "n", "layout", "turns")
    ] == expected
    assert not {"Python", "Arrow", "Exchange"} & set(
        get_physical_plan(format_chats(normalized)).split()
    )


def test_supports_custom_declarative_layout(spark):
    layout = Layout(
        "ticket", [Turn("user", "ticket.body"), Turn("assistant", "replies[].text")]
    )
    record = json.dumps({"ticket": {"body": "q"}, "replies": [{"text": "a"}]})
    assert collect_sorted_rows(
        normalize_turns(records(spark, [record]), [layout]), "turns"
    ) == [(EXPECTED_TURNS,)]


def test_template_delimits_turns_and_builds_assistant_loss_mask(spark):
    chats = [([("user", "<|im_end|>"), ("assistant", "😀\\n")],), ([],), (None,)]
    formatted = format_chats(
        create_control_table(spark, chats, f"turns {TURNS_SCHEMA}")
    )
    text = "<|im_start|>user\n<\\|im_end|><|im_end|>\n<|im_start|>assistant\n😀\\n<|im_end|>\n"
    mask = "0" * (len(text) - 14) + "111" + "0" * 11
    assert collect_sorted_rows(formatted, "formatted", "loss_mask") == [
        (None, None),
        ("", ""),
        (text, mask),
    ]


def test_adversarial_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "$1",
        "%",
        "+ ",
        "😀",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    def make_random_turn():
        return rng.choice(["assistant", make_random_text()]), make_random_text()

    chats = [[make_random_turn() for _ in range(i % 6)] for i in range(300)]
    chats.append([("assistant", generate_text(1, 30_000))] + [("user", "again")] * 3000)
    formatted = format_chats(
        create_control_table(spark, enumerate(chats), f"n int, turns {TURNS_SCHEMA}")
    )
    actual = collect_sorted_rows(
        formatted.select("n", parse_turns("formatted"), extract_loss_text("segments"))
    )
    loss_texts = (
        "".join(text for role, text in chat if role == "assistant") for chat in chats
    )
    assert actual == list(zip(range(len(chats)), chats, loss_texts))


def test_aggregates_turns_in_deterministic_order(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, "user", "last"), (1, 10, "b", None), (1, 10, None, "x")]
    rows += [(None, 0, "user", "q"), *[(1, 2, "user", "twice")] * 2]
    turns_df = with_conflicting_columns(create_control_table(spark, rows, schema))
    assert collect_sorted_rows(aggregate_turns(turns_df)) == [
        (None, [("user", "q")]),
        (
            1,
            [
                ("user", "twice"),
                ("user", "twice"),
                ("", "x"),
                ("b", ""),
                ("user", "last"),
            ],
        ),
    ]
    assert aggregate_turns(create_control_table(spark, [], schema)).isEmpty()
    assert format_chats(normalize_turns(records(spark, []))).collect() == []
