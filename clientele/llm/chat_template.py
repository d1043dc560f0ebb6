"""Declarative chat templates that define turn delimiters, valid role order and loss masking."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as a role prefix, the escaped text and ``suffix``.

    ``transitions`` maps each state to its allowed roles and their target states. The first entry is
    the initial state, and a conversation is complete if it ends in one of ``final_states``. A role
    missing from ``prefixes`` is URL-encoded and placed between the two parts of ``other_prefix``.

    Text from ``loss_roles`` contributes to the loss, as does its suffix if ``suffix_loss`` is set.
    Within the text, ``escape`` and each of ``control_strings`` are replaced by ``escape`` plus a
    digit, which prevents delimiter injection and is fully reversible.
    """

    prefixes: Mapping[str, str]
    other_prefix: tuple[str, str]
    suffix: str
    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]
    loss_roles: tuple[str, ...]
    control_strings: tuple[str, ...]
    escape: str = "\\"
    suffix_loss: bool = False

    def __post_init__(self):
        targets = {
            state
            for role_targets in self.transitions.values()
            for state in role_targets.values()
        }
        if not targets.union(self.final_states) <= set(self.transitions):
            raise ValueError("every state needs an entry in transitions")
        if (
            len(self.escape) != 1
            or self.escape.isdigit()
            or len(self.control_strings) > 9
        ):
            raise ValueError(
                "escape is one character, no digit, for at most nine control strings"
            )
        if any(
            not s or self.escape in s or s[0].isdigit() for s in self.control_strings
        ):
            raise ValueError(
                "a control string may not hold the escape or start with a digit"
            )
        delimiters = [*self.prefixes.values(), self.other_prefix[0], self.suffix]
        if not all(
            any(s in delimiter for s in self.control_strings)
            for delimiter in delimiters
        ):
            raise ValueError("every prefix and the suffix must hold a control string")

    def escaped(self, text: Column) -> Column:
        for literal, escape_sequence in self._codes():
            text = F.replace(text, F.lit(literal), F.lit(escape_sequence))
        return text

    def unescaped(self, text: Column) -> Column:
        for literal, escape_sequence in reversed(self._codes()):
            text = F.replace(text, F.lit(escape_sequence), F.lit(literal))
        return text

    def _codes(self) -> list[tuple[str, str]]:
        literals = self.escape, *self.control_strings
        return [
            (literal, f"{self.escape}{digit}") for digit, literal in enumerate(literals)
        ]


HEADED_TURNS = ChatTemplate(
    prefixes={
        "system": "### System: ",
        "user": "### User: ",
        "assistant": "### Assistant: ",
    },
    other_prefix=("### Role ", ": "),
    suffix="</turn>\n",
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final_states=("answered",),
    loss_roles=("assistant",),
    control_strings=("###", "</turn>"),
)
