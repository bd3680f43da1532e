"""Tests for conversation validation, formatting and lossless round-trip parsing. All turns are synthetic."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import lit

from firnline.llm.chat import (
    CHATML,
    HEADINGS,
    START,
    ChatTemplate,
    format_turns,
    render,
)
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support.compare import assert_rows_equal
from tests.support.tables import frame

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    *"\\#:\n012😀",
    "### ",
    "</turn>",
    "</",
    "turn>",
    ":\n",
    "<|im_end|>",
    "<|im_start|>",
]


def test_renders_conversation_with_loss_spans_on_assistant_turns(spark):
    turns = frame(
        spark, TURNS_SCHEMA, [(1, 1, "assistant", "ok </turn>"), (1, 0, "user", "😀?")]
    )
    (row,) = render(format_turns(turns)).collect()
    assert row.text == "### user:\n😀?</turn>\n### assistant:\nok \\1</turn>\n"
    assert [row.text[start:end] for start, end in row.loss_spans] == ["ok \\1"]
    assert row.n_out_of_order == 0


def test_flags_each_invalid_role_transition_and_continues(spark):
    transitions = {
        START: ["user"],
        "user": ["assistant"],
        "assistant": ["user", "tool"],
        "tool": [],
    }
    template = ChatTemplate(transitions=transitions)
    rows = [
        (1, 0, "assistant", "a"),
        (1, 1, "tool", "b"),
        (1, 2, "user", "c"),
        (1, None, "assistant", None),
    ]
    rows += [
        (None, 0, "user", "y"),
        (None, 0, "user", "y"),
        (None, 5, "assistant", "z"),
        (None, 5, None, "z"),
    ]
    turns = frame(spark, TURNS_SCHEMA, rows).withColumns(
        {"position": lit("x"), "state": lit("user")}
    )
    assert_rows_equal(
        format_turns(turns, template).select("conv_id", "position", "role", "in_order"),
        [
            (1, 1, "assistant", False),
            (1, 2, "tool", True),
            (1, 3, "user", False),
            (1, 4, "assistant", True),
        ]
        + [
            (None, 1, "user", True),
            (None, 2, "user", False),
            (None, 3, "", False),
            (None, 4, "assistant", False),
        ],
    )


@pytest.mark.parametrize("template", [HEADINGS, CHATML])
def test_round_trips_injected_delimiters_and_long_conversation(
    spark, as_on_a_cluster, template
):
    rng = Random(1)

    def make_fuzz_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    rows = [
        (0, turn, ["user", "assistant"][turn % 2], make_fuzz_text())
        for turn in range(900)
    ]
    rows += [
        (1, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, "long " * 100_000])
    ]
    rows += [
        (2 + turn // 5, turn, make_fuzz_text(), make_fuzz_text()) for turn in range(500)
    ]
    parts = sorted(
        render(
            format_turns(frame(spark, TURNS_SCHEMA, rows), template), part_chars=2000
        ).collect()
    )

    parsed_turns, loss_texts = [], []
    for conv_id, conv_parts in groupby(parts, lambda part: part.conv_id):
        for part in conv_parts:
            parsed_turns += [(conv_id, *turn) for turn in template.parse(part.text)]
            loss_texts += [part.text[start:end] for start, end in part.loss_spans]
    assert parsed_turns == [
        (conv_id, role, text or "") for conv_id, _, role, text in rows
    ]
    suffix = template.turn_end * template.learn_turn_end
    answers = [text + suffix for _, role, text in parsed_turns if role == "assistant"]
    assert "".join(map(template.unescape, loss_texts)) == "".join(answers)
    long_conv_parts = [part for part in parts if part.conv_id == 0]
    assert len(long_conv_parts) > 10 and all(
        len(part.text) < 2200 and part.n_out_of_order == 0 for part in long_conv_parts
    )


def test_handles_empty_input_and_rejects_truncated_text_and_unsafe_templates(spark):
    assert render(format_turns(frame(spark, TURNS_SCHEMA, []))).isEmpty()
    with pytest.raises(ValueError, match="No complete turn"):
        list(HEADINGS.parse("### user:\ncut off"))
    with pytest.raises(ValueError, match="end as it starts"):
        ChatTemplate(turn_end="##")
