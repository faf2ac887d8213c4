"""Tests for chat formatting and parsing. All conversations are synthetic."""

import random
from itertools import batched

from tablewright.llm.chat import (
    TURN_START,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from tests.comparison import rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, generate_text

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    *"<|\\\n%é",
    "<|",
    "<\\|",
    "%0A",
    "$1",
    "<|im_end|>\n",
    "<|im_start|>",
]


def collect_conversations(formatted_df):
    columns = (
        parse_turns("formatted"),
        extract_loss_texts("formatted", "loss_spans"),
        "formatted",
    )
    return {
        row[0]: row[1:] for row in formatted_df.select("conv_id", *columns).collect()
    }


def test_applies_chat_template_and_computes_loss_spans(spark):
    turns = [(7, 1, "assistant", "Ja <|im_end|>"), (7, 0, "user", "Grüß 😀")]
    (row,) = format_conversations(create_df(spark, TURNS_SCHEMA, turns)).collect()
    assert row.formatted == (
        "<|im_start|>user\nGrüß 😀<|im_end|>\n<|im_start|>assistant\nJa <\\|im_end|><|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "Ja <\\|im_end|>"
    ]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(0)

    def generate_adversarial_text():
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, 6)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(5)
        ]
        for conv_id in range(300)
    }
    conversations[300] = [
        ("assistant", text or "") for text in [*EDGE_CASE_TEXTS, generate_text(40_000)]
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id in conversations
        for i, turn in enumerate(conversations[conv_id])
    ]
    actual = collect_conversations(
        format_conversations(
            create_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows)))
        )
    )
    for conv_id, turns in conversations.items():
        parsed, loss_texts, formatted = actual[conv_id]
        assert parsed == turns and formatted.count(TURN_START) == len(turns)
        assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_handles_nulls_tied_turn_numbers_and_duplicates(spark):
    rows = [
        (None, 0, None, None),
        *[(None, 1, *turn) for turn in ("by", "bx", "az", "az")],
    ]
    turns = create_df(spark, TURNS_SCHEMA, rows).selectExpr(
        "*", "1 AS part", "1 AS turns", "1 AS formatted"
    )
    parsed, loss_texts, _ = collect_conversations(
        format_conversations(turns, loss_roles=["b", ""])
    )[None]
    assert parsed == [("", ""), ("a", "z"), ("a", "z"), ("b", "x"), ("b", "y")]
    assert loss_texts == ["", "x", "y"]


def test_long_conversation_is_split_into_parts_without_losing_turns(spark):
    rows = [(1, turn, "assistant", f"turn {turn}") for turn in [*range(-20, 100), None]]
    parts = format_conversations(create_df(spark, TURNS_SCHEMA, rows), part_turns=16)
    null_part, *numbered_parts = rows_of(
        parts.select("part", extract_loss_texts("formatted", "loss_spans"))
    )
    assert [len(texts) for _, texts in numbered_parts] == [4, *[16] * 7, 4]
    assert [text for _, texts in [*numbered_parts, null_part] for text in texts] == [
        r[3] for r in rows
    ]


def test_null_and_duplicate_turn_numbers_are_split_into_bounded_pages(
    spark, as_if_large
):
    texts = {
        (None, 3): [f"tie {i:03}" for i in range(70)],
        (1, None): ["a", *["b"] * 40, "c"],
        (1, 20): ["same"] * 17,
        (2, 0): ["just fits"] * 16,
    }
    rows = [(*key, "assistant", text) for key in texts for text in texts[key]]
    turns = create_df(spark, TURNS_SCHEMA, random.Random(0).sample(rows, len(rows)))
    pages = format_conversations(turns, part_turns=16)
    actual = pages.select(
        "conv_id", "part", "page", extract_loss_texts("formatted", "loss_spans")
    ).collect()
    expected = {
        (conv_id, None if turn is None else turn // 16, page): list(batch)
        for conv_id, turn in texts
        for page, batch in enumerate(batched(texts[conv_id, turn], 16))
    }
    assert (
        len(actual) == len(expected) and {row[:3]: row[3] for row in actual} == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(create_df(spark, TURNS_SCHEMA, [])).collect() == []
