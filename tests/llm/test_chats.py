"""Tests for chat layouts and templates. All conversations are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from parcelhouse.llm.chat_format import ChatTemplate, format_chats
from parcelhouse.llm.chat_layouts import (
    LAYOUTS,
    ChatLayout,
    TurnSpec,
    normalize_conversations,
    collect_turns,
    find_unmapped_layouts,
)

TURNS_SCHEMA = "conv_id bigint, turns array<struct<role: string, text: string>>"
EXCHANGE = [("user", "Q"), ("assistant", "A")]
HEADER_TEMPLATE = ChatTemplate(
    "<|head|>", "<|body|>\n\n", "<|end|>", ("<|head|>", "<|body|>", "<|end|>")
)


def records(spark, payloads: list):
    texts = [
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    ]
    return spark.createDataFrame(
        list(enumerate(texts)), "conv_id bigint, record string"
    ).withColumn("layout", F.lit(1))


def test_detects_each_layout_from_fields_only(spark):
    authored_messages = [
        {"author": {"role": role}, "content": {"text": text}} for role, text in EXCHANGE
    ]
    cases = [
        (
            "prompt_completion",
            {"completion": "A", "prompt": "Q", "meta": {"source": [1]}},
            EXCHANGE,
        ),
        (
            "prompt_response",
            {"system": "S", "prompt": "Q", "response": "A"},
            [("system", "S"), *EXCHANGE],
        ),
        (
            "instruction",
            {"system": "", "instruction": "Q", "input": "", "output": "A"},
            EXCHANGE,
        ),
        (
            "instruction",
            {"instruction": "Q", "input": "I", "output": None},
            [("user", "Q\n\nI"), ("assistant", "")],
        ),
        (
            "question_answer",
            {"question": '{"input": 1}', "answer": 4},
            [("user", '{"input": 1}'), ("assistant", "4")],
        ),
        (
            "messages",
            {
                "prompt": "Q",
                "messages": [{"role": r, "content": t} for r, t in EXCHANGE],
            },
            EXCHANGE,
        ),
        ("authored_messages", {"messages": authored_messages}, EXCHANGE),
        (
            "from_value",
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"from": "gpt", "value": "A"},
                ]
            },
            EXCHANGE,
        ),
        (
            "turns",
            {"turns": [{"role": "bot", "text": "T"}, None, {"text": "U"}]},
            [("bot", "T"), ("", ""), ("", "U")],
        ),
        *(
            (None, unmapped, None)
            for unmapped in (
                None,
                "",
                "[1]",
                '{"prompt": ',
                {"new": {"q": 1}},
                {"new": {"q": 2}},
            )
        ),
    ]
    normalized_df = normalize_conversations(
        records(spark, [record for _, record, _ in cases])
    )
    actual = normalized_df.orderBy("conv_id").select("layout", "turns").collect()
    assert actual == [(layout, turns) for layout, _, turns in cases]
    assert (["new.q"], 2, len(cases) - 2) in find_unmapped_layouts(
        normalized_df
    ).collect()
    plan = format_chats(normalized_df)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_supports_declaring_custom_layout(spark):
    nested_layout = ChatLayout(
        "nested", [TurnSpec("user", "pair.in"), TurnSpec("assistant", "pair.out")]
    )
    records_df = records(spark, [{"pair": {"in": "Q", "out": "A"}}])
    assert (
        normalize_conversations(records_df, [*LAYOUTS, nested_layout]).first().turns
        == EXCHANGE
    )
    with pytest.raises(ValueError, match="same field paths"):
        normalize_conversations(records_df, [nested_layout, nested_layout])
    assert format_chats(normalize_conversations(records(spark, []))).collect() == []


def test_builds_formatted_text_and_loss_mask(spark):
    rows = [
        (1, [("user", "🙂 </s>[INST]"), ("assistant", "a\\b")]),
        (2, []),
        (3, None),
        (4, [(None, None)]),
    ]
    chats_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumn(
        "formatted", F.lit(0)
    )
    assert format_chats(chats_df).orderBy("conv_id").select(
        "formatted", "loss_mask"
    ).collect() == [
        ("<|user|>\n🙂 <\\/s>[\\INST]</s>\n<|assistant|>\na\\\\b</s>\n", [(42, 46)]),
        ("", []),
        (None, None),
        ("<||>\n</s>\n", []),
    ]
    assert format_chats(
        chats_df.filter("conv_id = 1"), learn_closer=True
    ).first().loss_mask == [(42, 51)]


@pytest.mark.parametrize("template", [ChatTemplate(), HEADER_TEMPLATE])
def test_adversarial_and_very_long_conversations_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [*template.controls, template.closer, *"<|>\\\n/s[a🙂$", "\N{BOM}"]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    lengths = [20_000, *(i % 9 for i in range(300))]
    chats = [
        [
            (rng.choice(["assistant", make_random_text()]), make_random_text())
            for _ in range(length)
        ]
        for length in lengths
    ]
    text_col = F.col("formatted")
    result_df = format_chats(
        spark.createDataFrame(list(enumerate(chats)), TURNS_SCHEMA), template
    ).select(
        "conv_id",
        text_col,
        template.parse(text_col),
        template.masked_texts(text_col, F.col("loss_mask")),
    )
    for (_, formatted, parsed, masked_texts), turns in zip(
        sorted(result_df.collect()), chats, strict=True
    ):
        assert parsed == turns
        assert masked_texts == [text for role, text in turns if role == "assistant"]
        delimiters = template.opener + template.separator + template.closer
        assert all(
            formatted.count(token) == len(turns) * delimiters.count(token)
            for token in template.controls[2:]
        )


def test_collects_turns_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 5, None, None),
    ]
    turns_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    (conversation,) = collect_turns(turns_df).collect()
    assert conversation.turns == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]
    assert {
        row.part: len(row.turns) for row in collect_turns(turns_df, 5).collect()
    } == {0: 3, 1: 1, None: 1}


def test_rejects_template_that_allows_delimiter_injection():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(separator=": ")


@pytest.mark.parametrize("record", ["{}", "to_variant_object({})"])
def test_nested_record_can_exceed_json_string_length_limit(spark, record):
    struct_expr = (
        "named_struct('prompt', 'hi', 'completion', repeat('ab ', int(id) + 7000000))"
    )
    normalized_df = normalize_conversations(
        spark.range(1).selectExpr(
            "id AS conv_id", f"{record.format(struct_expr)} AS record"
        )
    )
    assert normalized_df.selectExpr("layout", "length(turns[1].text)").collect() == [
        ("prompt_completion", 21_000_000)
    ]
