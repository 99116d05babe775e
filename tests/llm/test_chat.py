"""Tests for chat normalization and formatting. All conversations are synthetic."""

import json
import random

import pytest

from axlework.execution import create_local_df
from axlework.llm.chat_layouts import (
    LAYOUTS,
    UNSEGMENTED,
    ChatLayout,
    Turn,
    normalize_turns,
    summarize_layouts,
    group_turns,
)
from axlework.llm.chat_templates import ChatTemplate, format_chats
from tests.llm.support import EDGE_CASE_TEXTS, get_executed_plan
from tests.support import by, collect_tuples

SAMPLE_TURNS = [("user", "Q"), ("assistant", "A")]


def make_records_df(spark, records):
    texts = [
        record if record is None or isinstance(record, str) else json.dumps(record)
        for record in records
    ]
    df = create_local_df(
        spark, enumerate(texts), "conv_id long, record string"
    ).repartition(2)
    return df.selectExpr("*", "'mine' as layout", "'mine' as turns", "'mine' as text")


def messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def turns_to_tuples(turns):
    return turns and [tuple(turn) for turn in turns]


def test_detects_each_layout_and_normalizes_turns(spark):
    cases = [
        (messages(SAMPLE_TURNS), "messages", SAMPLE_TURNS),
        (
            {
                "system": "S",
                **messages(
                    [
                        ("user", [{"type": "text", "text": "Q"}, {"text": "R"}]),
                        ("tool", 7),
                    ]
                ),
            },
            "messages",
            [("system", "S"), ("user", "Q\n\nR"), ("tool", "7")],
        ),
        (
            messages([("user", None), (None, "A")]),
            "messages",
            [("user", ""), ("", "A")],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"value": "A", "from": "gpt"},
                ]
            },
            "speakers",
            SAMPLE_TURNS,
        ),
        (
            {
                "contents": [
                    {"role": "user", "parts": [{"text": "Q"}]},
                    {"role": "model", "parts": [{"text": "A"}]},
                ]
            },
            "parts",
            SAMPLE_TURNS,
        ),
        ({"instruction": "Q", "input": "", "output": "A"}, "instruction", SAMPLE_TURNS),
        (
            {"instruction": "Q", "input": "I", "output": ""},
            "instruction",
            [("user", "Q\n\nI"), ("assistant", "")],
        ),
        ({"prompt": "Q", "completion": "A", "messages": None}, "prompt", SAMPLE_TURNS),
        (
            {
                "dialogue": {
                    "exchanges": [{"question": "Q", "answer": "A"}, {"question": "Q"}]
                }
            },
            "exchanges",
            [*SAMPLE_TURNS, ("user", "Q")],
        ),
    ]
    unrecognized_records = [
        None,
        "",
        "{broken",
        "7",
        "[]",
        "null",
        {},
        {"messages": []},
        {"prompt": "Q"},
        {"prompt": {"a": 1}},
    ]
    cases += [(record, None, None) for record in unrecognized_records]
    actual = by(
        normalize_turns(make_records_df(spark, [case[0] for case in cases])), "conv_id"
    )
    assert [
        (actual[n].layout, turns_to_tuples(actual[n].turns)) for n in range(len(cases))
    ] == [case[1:] for case in cases]


def test_fingerprint_ignores_values_field_order_and_unmapped_fields(spark):
    records = [
        {"prompt": "a", "completion": "b"},
        {"meta": {"id": 1}, "completion": "c", "prompt": "d"},
        {"ask": [1]},
    ]
    summary = {
        row.layout: row
        for row in summarize_layouts(
            normalize_turns(make_records_df(spark, records))
        ).collect()
    }
    assert {layout: row.records for layout, row in summary.items()} == {
        "prompt": 2,
        None: 1,
    }
    assert tuple(summary[None].example) == (2, ["ask[]"])


def test_supports_custom_layout_and_rejects_ambiguous_layouts(spark):
    records_df = make_records_df(spark, [{"ticket": {"body": "Q"}, "reply": "A"}])
    ticket_layout = ChatLayout(
        "ticket", [Turn(["ticket.body"], "user"), Turn(["reply"], "assistant")]
    )
    assert (
        turns_to_tuples(
            normalize_turns(records_df, [*LAYOUTS, ticket_layout]).first().turns
        )
        == SAMPLE_TURNS
    )
    with pytest.raises(ValueError):
        normalize_turns(records_df, [ticket_layout, ticket_layout])


def test_template_delimits_turns_and_limits_loss_spans_to_assistant_text(spark):
    row = format_chats(
        make_records_df(spark, [messages([("user", "é🙂"), ("assistant", "</s>\\")])])
    ).first()
    assert (
        row.text
        == "<|im_start|>user\né🙂<|im_end|>\n<|im_start|>assistant\n<\\/s>\\\\<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["<\\/s>\\\\"]


def test_round_trips_adversarial_edge_case_and_long_conversations(spark):
    rng, template = random.Random(0), ChatTemplate()
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<\\",
        "|im_end|>",
        "$1",
        *"<\\\n\ufeff",
    ]
    roles = ["user", "assistant", "assistant", "", "a role\n<|im_end|>%+"]

    def make_adversarial_turn():
        return rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [make_adversarial_turn() for _ in range(n_turns)]
        for n_turns in [*range(1, 40), 3000]
    ]
    chats += [[("assistant", text or "") for text in EDGE_CASE_TEXTS]] * 2
    formatted_df = format_chats(
        make_records_df(spark, list(map(messages, chats))), template
    )
    parsed_columns = template.read_turns("text"), template.trained_texts(
        "text", "loss_spans"
    )
    parsed_df = formatted_df.select("conv_id", "text", *parsed_columns)
    rows = parsed_df.collect()
    assert len(rows) == len(chats)
    for conv_id, text, turns, trained_texts in rows:
        assert turns_to_tuples(turns) == chats[conv_id]
        assert trained_texts == [
            content for role, content in chats[conv_id] if role == "assistant"
        ]
        assert text.count("<|im_start|>") == text.count("<|im_end|>") == len(turns)
        assert not any(special_token in text for special_token in template.reserved)


def test_group_turns_orders_rows_with_nulls_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "b", "x"),
        (1, 1, "a", None),
        (1, 0, None, "y"),
        (1, 0, None, "y"),
    ]
    df = create_local_df(
        spark,
        [*rows, (None, 0, "user", "z")],
        "conv_id long, turn long, role string, text string",
    )
    actual = {
        row.conv_id: turns_to_tuples(row.turns) for row in group_turns(df).collect()
    }
    assert actual == {
        1: [("", "y"), ("", "y"), ("a", ""), ("b", "x"), ("user", "last")],
        None: [("user", "z")],
    }


@pytest.mark.parametrize("hot_id", [7, None])
def test_splits_long_conversation_into_full_segments_losslessly(
    spark, both_plans, hot_id
):
    rng = random.Random(1)
    schema = "conv_id long, turn long, role string, text string, segment string"
    turns = [
        (
            rng.choice([None, *range(30)]),
            rng.choice(["user", "assistant"]),
            f"</s>{n % 9}",
        )
        for n in range(150)
    ]
    turns += [(4, "user", "again")] * 45
    df = create_local_df(
        spark,
        [*((hot_id, *turn, "mine") for turn in turns), (1, 0, "user", "Q", "mine")],
        schema,
    )
    sorted_turns = [
        turn[1:]
        for turn in sorted(
            turns, key=lambda turn: (turn[0] is None, turn[0] or 0, *turn[1:])
        )
    ]

    def render_segments(turns_per_segment):
        chats_df = group_turns(df, turns_per_segment).withColumn(
            "text", ChatTemplate().render("turns").text
        )
        return sorted(
            chats_df.collect(), key=lambda row: (row.conv_id != 1, row.segment)
        )

    (short_chat, *segments), (_, full_chat) = render_segments(20), render_segments(
        len(turns)
    )
    assert (
        short_chat.segment,
        full_chat.segment,
        turns_to_tuples(short_chat.turns),
    ) == (UNSEGMENTED, UNSEGMENTED, [("user", "Q")])
    expected = [(hot_id, n + 1, sorted_turns[20 * n : 20 * (n + 1)]) for n in range(10)]
    assert [
        (row.conv_id, row.segment, turns_to_tuples(row.turns)) for row in segments
    ] == expected
    assert "".join(row.text for row in segments) == full_chat.text
    assert collect_tuples(group_turns(df.limit(0))) == []


def test_format_chats_plan_has_no_python_udf_or_shuffle(spark):
    formatted_df = format_chats(
        spark.range(5).selectExpr("id as conv_id", "string(id) as record")
    )
    assert not any(
        keyword in get_executed_plan(formatted_df)
        for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )
    assert collect_tuples(format_chats(make_records_df(spark, []))) == []
