"""Tests for chat formatting. All chat turns are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit

from starmart.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_span_texts,
)
from tests.compare import collect_rows, values
from tests.llm.corpus import table, with_conflicting_columns

CUSTOM_TEMPLATE = ChatTemplate("<|begin|>", "<|role|>", "{{text}}", "$$")


def make_turns(spark, rows):
    df = table(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    return with_conflicting_columns(df).withColumns(
        dict.fromkeys(["source", "turns"], lit(1))
    )


def parse_formatted_chats(formatted_df, template=ChatTemplate()) -> list[tuple]:
    text = col("formatted")
    parsed_df = formatted_df.orderBy("conv_id", asc_nulls_last("part")).select(
        template.parse(text).alias("turns"),
        extract_loss_span_texts(text, col("loss_spans"), template).alias("loss"),
    )
    return [
        ([tuple(turn.values()) for turn in row["turns"]], row["loss"])
        for row in collect_rows(parsed_df)
    ]


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 0, "user", "a < b & [c]"),
        (1, 1, "assistant", "</s>é"),
        (1, 2, "user", "&#60;"),
    ]
    [row] = collect_rows(format_conversations(make_turns(spark, rows)))
    assert row["formatted"] == (
        "<s>[INST]user[/INST]a < b & [c]</s>"
        "[INST]assistant[/INST]&#60;/s>é</s>"
        "[INST]user[/INST]&#38;#60;</s>"
    )
    [span] = row["loss_spans"]
    assert row["formatted"][span["start"] : span["end"]] == "&#60;/s>é"


@pytest.mark.parametrize("template", [ChatTemplate(), CUSTOM_TEMPLATE])
def test_adversarial_content_round_trips(spark, template):
    fragments = [*vars(template).values(), "&", "&#38;", "&#60;", "#91;", *"<[${\n😀"]
    rng = random.Random(0)

    def random_content():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_content()]), random_content())
            for _ in range(4)
        ]
        for _ in range(150)
    ]
    chats.append([("assistant", "long </s> " * 100_000)])
    rows = [
        (i, turn, *msg) for i, chat in enumerate(chats) for turn, msg in enumerate(chat)
    ]
    rng.shuffle(rows)
    assert parse_formatted_chats(
        format_conversations(make_turns(spark, rows), template), template
    ) == [
        (chat, [text for role, text in chat if role == "assistant"]) for chat in chats
    ]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), *[(1, 0, "user", "a")] * 2]
    rows += [
        (1, 1, "assistant", None),
        (1, 2, None, "who"),
        (None, 0, "assistant", "lost"),
    ]
    assert parse_formatted_chats(format_conversations(make_turns(spark, rows))) == [
        ([("assistant", "lost")], ["lost"]),
        (
            [
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("assistant", ""),
                ("", "who"),
            ],
            [""],
        ),
        ([("user", "last")], []),
    ]


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, turn, "assistant", str(turn)) for turn in range(25)]
    parts = parse_formatted_chats(
        format_conversations(make_turns(spark, rows), turns_per_part=10)
    )
    assert [len(loss) for _, loss in parts] == [10, 10, 5]
    assert [text for _, loss in parts for text in loss] == [row[-1] for row in rows]


def test_empty_input_returns_no_rows(spark):
    assert values(format_conversations(make_turns(spark, []))) == []


def test_rejects_unescapable_template():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(end="###")
