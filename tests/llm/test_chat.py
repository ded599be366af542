"""Tests for formatting and parsing conversations, using synthetic turns."""

import hashlib
import html
import random
import re

import pytest

from aulario.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
)
from aulario.storage import materialize
from tests.llm.corpus import with_extra_columns
from tests.support import (
    collect_dicts,
    evaluate_column_function,
    create_df,
    collect_tuples,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TAGGED_TEMPLATE = ChatTemplate(
    "<|im_start|>", "<|im_sep|>", "<|im_end|>\n", ("<|im_end|>",)
)


@pytest.mark.parametrize("template", [ChatTemplate(), TAGGED_TEMPLATE])
def test_adversarial_turns_round_trip_through_independent_parser(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        "<",
        "[",
        "/s>",
        "INST]",
        "&",
        "#60;",
        "&#60;",
        "&#38;",
        "\n",
        "$1\\",
        "𝒳",
        " ",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    def unescape(content):
        escaped_chars = {"&", *(control[0] for control in template.controls)}
        return re.sub(
            "|".join(f"&#{ord(char)};" for char in escaped_chars),
            lambda match: html.unescape(match[0]),
            content,
        )

    conversations = {
        n: [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(4)
        ]
        for n in range(150)
    }
    rows = [
        (conv_id, position, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    formatted = collect_dicts(
        format_conversations(
            create_df(spark, TURNS_SCHEMA, rows[::-1]).repartition(3), template
        )
    )
    assert len(formatted) == len(conversations)
    for row in formatted:
        turns = row["formatted"].split(template.end)[:-1]
        escaped_turns = [
            turn.removeprefix(template.start).split(template.separator)
            for turn in turns
        ]
        assert [tuple(map(unescape, turn)) for turn in escaped_turns] == conversations[
            row["conv_id"]
        ]
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == conversations[
            row["conv_id"]
        ]
        assert not any(
            control in part
            for turn in escaped_turns
            for part in turn
            for control in template.controls
        )
        loss_texts = [
            row["formatted"].encode()[span["start"] :][: span["length"]].decode()
            for span in row["loss_spans"]
        ]
        assert loss_texts == [
            text for role, text in escaped_turns if role == "assistant"
        ]


def test_escapes_only_what_round_trip_requires(spark):
    cases = {
        "a < b & [c]": "a < b & [c]",
        "a < b </s>": "a < b &#60;/s>",
        "a < &#60;": "a &#60; &#38;#60;",
    }
    formatted_df = format_conversations(
        create_df(
            spark, TURNS_SCHEMA, [(n, 1, "user", text) for n, text in enumerate(cases)]
        )
    )
    expected = {
        text: f"<s>[INST]user[/INST]{escaped}</s>" for text, escaped in cases.items()
    }
    assert (
        dict(collect_tuples(formatted_df.selectExpr("turns[0].text", "formatted")))
        == expected
    )


def test_parser_returns_null_for_malformed_input(spark):
    turn = "<s>[INST]user[/INST]hi</s>"
    malformed = [turn + "x", "x" + turn, turn[:-1], turn.replace("hi", "[INST]"), None]
    assert (
        evaluate_column_function(spark, ChatTemplate().parse, malformed) == [None] * 5
    )


def test_handles_nulls_ties_duplicates_long_texts_and_column_collisions(spark):
    long_text = "<[ </s>" * 100_000
    rows = [(None, None, None, None), (None, 1, "user", "b"), (None, 1, "user", "a")]
    rows += [(None, 0, "assistant", long_text)] * 2
    turns_df = with_extra_columns(
        create_df(spark, TURNS_SCHEMA, rows), "written", "formatted", "part", "turns"
    )
    (row,) = collect_dicts(format_conversations(turns_df))
    expected = [
        ("assistant", long_text),
        ("assistant", long_text),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
    ]
    assert (
        row["conv_id"] is None
        and [tuple(turn.values()) for turn in row["turns"]] == expected
    )
    digests_df = compute_conversation_digests(format_conversations(turns_df))
    assert collect_tuples(digests_df.select("n_turns", "loss_chars")) == [
        (5, 2 * len(long_text))
    ]
    assert format_conversations(create_df(spark, TURNS_SCHEMA, [])).collect() == []


def test_large_conversation_is_split_into_bounded_parts_without_data_loss(spark):
    rows = [
        (1, i // 2, ("user", "assistant")[i // 2 % 2], f"ñ{i // 2}</s>")
        for i in range(60_000)
    ]
    parts_df = materialize(
        format_conversations(
            create_df(spark, TURNS_SCHEMA, rows).repartition(4), part_bytes=100_000
        )
    )
    assert (
        max(
            len(text.encode())
            for (text,) in collect_tuples(parts_df.select("formatted"))
        )
        < 100_100
    )
    turns_text = "".join(f"{role}\n{text}\n" for *_, role, text in rows)
    loss_text = "".join(text for *_, role, text in rows if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
    ]
    assert collect_tuples(
        compute_conversation_digests(parts_df).select(
            "n_turns", "turns_sha256", "loss_sha256"
        )
    ) == [(60_000, *digests)]
