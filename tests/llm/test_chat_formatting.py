"""Tests for chat formatting. All conversations are synthetic."""

import dataclasses
import hashlib
import itertools
import random
import re

import pytest

from clientele.llm.chat_formatting import format_conversations
from clientele.llm.chat_template import HEADED_TURNS
from clientele.runtime import create_literal_df
from clientele.schemas import LONG, STRING, struct
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def conversations(spark, rows):
    schema = struct(conv_id=LONG, turn=LONG, role=STRING, text=STRING)
    return add_conflicting_columns(create_literal_df(spark, rows, schema))


def escaped(text: str) -> str:
    return text.replace("\\", "\\0").replace("###", "\\1").replace("</turn>", "\\2")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_turn_as_prefix_escaped_text_and_suffix(spark):
    turns = conversations(
        spark, [(1, 1, "assistant", "a\\b"), (1, 0, "user", "### User: </turn>")]
    )
    (row,) = format_conversations(turns).conversations().collect()
    assert row.text == "### User: \\1 User: \\2</turn>\n### Assistant: a\\0b</turn>\n"
    assert [segment.text for segment in row.segments if segment.loss] == ["a\\0b"]

    with_suffix_loss = format_conversations(
        turns, dataclasses.replace(HEADED_TURNS, suffix_loss=True)
    )
    (row,) = with_suffix_loss.turns.filter("turn = 1").collect()
    assert [segment.text for segment in row.segments if segment.loss] == [
        "a\\0b",
        "</turn>\n",
    ]


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_role_state_machine_matches_reference_regex(spark, turns_per_part):
    sequences = [
        "".join(seq)
        for size in range(1, 6)
        for seq in itertools.product(ROLES, repeat=size)
    ]
    rows = [
        (n, turn, ROLES[role], "x")
        for n, seq in enumerate(sequences)
        for turn, role in enumerate(seq, -3)
    ]
    formatted = format_conversations(
        conversations(spark, rows), turns_per_part=turns_per_part
    )
    expected = [
        (n, bool(re.fullmatch("s?(ua)*u?", seq)), bool(re.fullmatch("s?(ua)+", seq)))
        for n, seq in enumerate(sequences)
    ]
    assert_same_rows(formatted.verdicts.collect(), expected)


@pytest.mark.parametrize(
    "change",
    [{"control_strings": ("###",)}, {"escape": "#"}, {"final_states": ("nowhere",)}],
)
def test_rejects_invalid_template(change):
    with pytest.raises(ValueError):
        dataclasses.replace(HEADED_TURNS, **change)
