"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridburn.llm.chat import digest_conversations, format_conversations
from gridburn.llm.chat_template import ChatTemplate, Turn
from gridburn.llm.jobs import formatted_conversations
from tests.llm.support import (
    data_folder,
    create_df,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate(
        "^^", {"user": ("<<", "##"), "assistant": ("<|", "##")}, ("[[", "::", "##")
    ),
]


def adversarial_text(template):
    tokens = sorted(template.controls)
    fragments = [
        *tokens,
        *(token[:-1] for token in tokens),
        *(token[1:] for token in tokens),
        "&#60;",
        "&#38;",
        "&",
        "\n",
        "é",
    ]
    return st.lists(st.sampled_from(fragments), max_size=6).map("".join)


def expected_digests(rows):
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (n is None, n, role or "", text or "")
            for key, n, role, text in rows
            if key == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), hashes[0], len(assistant_text), hashes[1]


@pytest.mark.parametrize("template", TEMPLATES)
@settings(deadline=None, max_examples=300)
@given(data=st.data())
def test_turns_round_trip_with_control_tokens_escaped(template, data):
    roles = st.sampled_from(["system", "user", "assistant"]) | adversarial_text(
        template
    )
    turns = data.draw(
        st.lists(st.builds(Turn, roles, adversarial_text(template)), max_size=4)
    )
    rendered = [template.render(turn) for turn in turns]
    assert template.parse(template.begin + "".join(map("".join, rendered))) == turns
    assert not any(
        token in turn.body for turn in rendered for token in template.controls
    )


def test_escapes_only_conflicting_sequences():
    expected_bodies = {
        "a < b && [c]": "a < b && [c]",
        "</s>[INST] ok [/INST]": "&#60;/s>&#91;INST] ok &#91;/INST]",
        "&#60; is <": "&#38;#60; is <",
    }
    assert {
        text: ChatTemplate().render(Turn("user", text)).body for text in expected_bodies
    } == expected_bodies


@pytest.mark.parametrize(
    "broken",
    [
        "",
        "[INST]a[/INST]",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>[INST]a[/INST]b",
        "<s></s>",
    ],
)
def test_parse_rejects_malformed_text(broken):
    with pytest.raises(ValueError):
        ChatTemplate().parse(broken)


def test_loss_mask_covers_only_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "Hi 😀"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello"),
        (1, 3, "tool", "42"),
    ]
    (row,) = format_conversations(create_df(spark, rows, TURNS_SCHEMA)).collect()
    assert (
        row.text
        == "<s><<SYS>>Be brief.<</SYS>>[INST]Hello[/INST][REPLY]Hi 😀</s>[ROLE]tool[TEXT]42[/ROLE]"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Hi 😀"]


def test_edge_cases_and_large_conversation_round_trip(spark):
    rows = [
        (1, 0, None, None),
        (1, None, "user", "last"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a</s>"),
    ]
    rows += [
        (None, 0, "assistant", ""),
        *[(2, -70, "user", "again")] * 2,
        (2, 5, "assistant", "long " * 200_000),
    ]
    rows += [
        (3, turn, ("user", "assistant")[turn % 2], f"[INST] {turn}" * 9)
        for turn in range(5000)
    ]
    turns = with_clashing_columns(
        create_df(spark, rows, TURNS_SCHEMA), "section", "part"
    )
    formatted = format_conversations(turns, part_chars=3000)
    assert (
        formatted.where("conv_id = 3").selectExpr("max(length(text))").first()[0] < 3200
    )
    assert_same_rows(
        digest_conversations(formatted).drop("formatted_chars"), expected_digests(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        digest_conversations(
            format_conversations(create_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )


def test_job_output_round_trips_to_source_table(spark):
    folder = data_folder("sf0.01")
    expected = expected_digests(
        read_table_rows(folder, "conversations", "conv_id", "turn", "role", "text")
    )
    assert_same_rows(
        digest_conversations(formatted_conversations(spark, folder)).drop(
            "formatted_chars"
        ),
        expected,
    )
