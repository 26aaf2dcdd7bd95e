"""Test chat formatting with exact round trips on synthetic conversations."""

from hashlib import sha256
from itertools import groupby
from random import Random

import pytest

from plantilla.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
    format_turns,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, with_conflicting_columns
from tests.plan_checks import assert_distributed

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digests(rows):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    sorted_rows = sorted(
        (str(c), t is None, t, r or "", x or "", c) for c, t, r, x in rows
    )
    for conv_id, turns in groupby(sorted_rows, lambda row: row[-1]):
        turns = [row[3:5] for row in turns]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), hash_text(full_text), len(assistant_text), hash_text(
            assistant_text
        )


def test_texts_and_roles_containing_markup_round_trip(spark):
    rng = Random(0)
    fragments = [
        "\\",
        "0",
        "1",
        "4",
        "#",
        "### ",
        "</turn>",
        "</tur",
        "n>",
        "\n",
        ": ",
        ":",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=6)) for _ in range(400)),
    ]
    roles = ["user", "assistant", "assistant", None, "a: b\\4", "### </turn>\n:"]
    rows = [(n % 40, n // 40, rng.choice(roles), text) for n, text in enumerate(texts)]
    rows += [
        *rows[:5],
        (1, None, "user", "last"),
        (2, 0, "user", "tie"),
        (None, 0, "user", "x"),
    ]

    turns = with_conflicting_columns(
        make_df(spark, rows, TURN_SCHEMA), "segments", "previous", "_slice", "fault"
    )
    digests = compute_conversation_digests(format_conversations(turns))
    assert_distributed(digests)
    assert_same_rows(
        [row[:5] for row in digests.collect()], list(expected_digests(rows))
    )


def test_template_controls_markup_and_loss_mask(spark):
    template = ChatTemplate("<s>", "\n", "</s>", reserved=["<pad>"], learn_closing=True)
    turns = make_df(
        spark, [(1, 1, "assistant", "ok<pad>"), (1, 0, "user", "hi")], TURN_SCHEMA
    )
    example = format_conversations(turns, template).first()
    assert example.text == "<s>user\nhi</s><s>assistant\nok\\3</s>"
    assert [text for text, loss in example.segments if loss] == ["ok\\3", "</s>"]
    with pytest.raises(ValueError, match="overlaps"):
        ChatTemplate(closing="\n\n")


def test_reports_first_validation_error_per_conversation(spark):
    roles_by_error = {
        None: "system user assistant tool assistant user assistant",
        "role out of order": "user assistant system narrator",
        "unknown role": "user narrator assistant",
        "unfinished": "user assistant user",
    }
    rows = [
        (conv_id, turn, role, "")
        for conv_id, roles in enumerate(roles_by_error.values())
        for turn, role in enumerate(roles.split())
    ]
    rows += [(4, 0, "user", "")] * 2 + [(5, None, "user", ""), (6, 0, "assistant", "")]
    actual = (
        format_conversations(make_df(spark, rows, TURN_SCHEMA))
        .orderBy("conv_id")
        .collect()
    )
    expected = [
        *roles_by_error,
        "repeated turn",
        "unnumbered turn",
        "role out of order",
    ]
    assert [row.fault for row in actual] == expected


@pytest.mark.usefixtures("many_partitions")
def test_validation_state_propagates_across_slices_of_large_conversation(spark):
    rows = [
        (1, n, ("user", "assistant")[n % 2], "") for n in range(3_000) if n != 2_001
    ]
    turns = format_turns(
        make_df(spark, [*rows, (None, 0, "user", "")], TURN_SCHEMA)
    ).collect()
    assert len(turns) == len(rows) + 1
    assert [(row.turn, row.fault) for row in turns if row.fault] == [
        (2_002, "role out of order")
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_conversation_digests(
            format_conversations(make_df(spark, [], TURN_SCHEMA))
        ).collect()
        == []
    )
