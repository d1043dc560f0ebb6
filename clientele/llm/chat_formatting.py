"""Format conversations as loss-masked text segments and validate role order with a state machine.

Uses only built-in Spark functions. A turn's formatting depends on its role, not on the state, so it
needs no shuffle. To validate role order, the state machine runs over each chunk of a conversation
from every possible state, producing a small transition table per chunk. Composing these tables
validates a conversation of any length without collecting all of its turns in one task.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.chat_template import HEADED_TURNS, ChatTemplate
from clientele.llm.documents import sanitize_text

TURNS_PER_PART = 1024
_REJECTED_STATE = -1


class FormattedConversations(NamedTuple):
    """Formatted turns and per-conversation validation results.

    ``turns`` has ``conv_id, turn, role, segments``; ``verdicts`` has ``conv_id, valid, complete``.
    """

    turns: DataFrame
    verdicts: DataFrame

    def conversations(self) -> DataFrame:
        """Return one row per conversation with its validation flags, ``segments`` and ``text``."""
        turn = F.struct(F.isnull("turn"), "turn", "role", "segments")
        sorted_turns = F.sort_array(
            F.collect_list(F.when(F.isnotnull("segments"), turn))
        )
        combined_df = self.turns.unionByName(self.verdicts, allowMissingColumns=True)
        conversations_df = combined_df.groupBy("conv_id").agg(
            F.max("valid").alias("valid"),
            F.max("complete").alias("complete"),
            F.flatten(sorted_turns["segments"]).alias("segments"),
        )
        return conversations_df.withColumn("text", F.array_join("segments.text", ""))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = HEADED_TURNS,
    turns_per_part: int = TURNS_PER_PART,
) -> FormattedConversations:
    """Format rows of ``conv_id, turn, role, text`` and validate each conversation's role order.

    Each turn produces three ``text, loss`` segments: prefix, escaped text and suffix. A
    conversation is ``valid`` if the template allows its role order, and ``complete`` if it also
    ends in a final state. Invalid conversations are still formatted.

    A null text or role is treated as an empty string. Rows sharing a turn number, including exact
    duplicates, are kept and ordered by role and escaped text. Null turn numbers sort last. Rows
    with a null ``conv_id`` form one conversation. Long texts are not split or truncated. Extra
    columns are ignored, regardless of name. Empty input produces empty output.
    """
    role = F.coalesce("role", F.lit("")).alias("role")
    cleaned_df = turns_df.select(
        "conv_id", F.col("turn").cast("long"), role, sanitize_text().alias("text")
    )
    chunk_id = F.expr(f"turn div {turns_per_part:d}").alias("part")
    roles = F.sort_array(F.collect_list(F.struct("turn", "role")))["role"].alias(
        "roles"
    )
    return FormattedConversations(
        cleaned_df.withColumn("segments", _build_segments(template)).drop("text"),
        _validate_role_order(
            cleaned_df.groupBy("conv_id", chunk_id).agg(roles), template
        ),
    )


def parse_turns(
    formatted_text: Column, template: ChatTemplate = HEADED_TURNS
) -> Column:
    """Parse a formatted conversation into an array of ``role, text`` structs, one per turn."""
    opening, closing = map(re.escape, template.other_prefix)

    def parse_turn(turn: Column) -> Column:
        def build_turn_struct(role: Column, prefix_length: Column) -> Column:
            text = template.unescaped(F.substr(turn, prefix_length + 1))
            return F.struct(role.alias("role"), text.alias("text"))

        encoded_role = F.regexp_extract(turn, f"^{opening}(.*?){closing}", 1)
        result = build_turn_struct(
            F.url_decode(encoded_role),
            F.length(encoded_role) + len("".join(template.other_prefix)),
        )
        for role, prefix in template.prefixes.items():
            known_role_turn = build_turn_struct(F.lit(role), F.lit(len(prefix)))
            result = F.when(turn.startswith(prefix), known_role_turn).otherwise(result)
        return result

    return F.transform(
        F.array_remove(F.split(formatted_text, re.escape(template.suffix)), ""),
        parse_turn,
    )


def extract_loss_text(
    segments: Column, template: ChatTemplate = HEADED_TURNS
) -> Column:
    """Concatenate and unescape the text of all segments that contribute to the loss."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return template.unescaped(F.array_join(loss_segments["text"], ""))


def _build_segments(template: ChatTemplate) -> Column:
    opening, closing = map(F.lit, template.other_prefix)
    prefix = F.concat(opening, F.url_encode("role"), closing)
    for role, role_prefix in template.prefixes.items():
        prefix = F.when(F.col("role") == role, role_prefix).otherwise(prefix)
    is_loss_role = F.col("role").isin(*template.loss_roles)
    segments = (
        (prefix, F.lit(False)),
        (template.escaped(F.col("text")), is_loss_role),
        (F.lit(template.suffix), is_loss_role & template.suffix_loss),
    )
    return F.array(
        *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )


def _validate_role_order(chunks_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute each conversation's ``valid`` and ``complete`` flags from its chunks' ``roles``."""
    state_ids = {name: state_id for state_id, name in enumerate(template.transitions)}

    def apply_transition(state: Column, role: Column) -> Column:
        next_state = F.lit(_REJECTED_STATE)
        for source, role_targets in template.transitions.items():
            for allowed_role, target in role_targets.items():
                is_match = (state == state_ids[source]) & (role == allowed_role)
                next_state = F.when(is_match, state_ids[target]).otherwise(next_state)
        return next_state

    def apply_chunk(state: Column, chunk: Column) -> Column:
        return F.coalesce(F.get(chunk["leads_to"], state), F.lit(_REJECTED_STATE))

    start_states = F.lit(list(state_ids.values()))
    transition_table = F.transform(
        start_states, lambda start: F.aggregate("roles", start, apply_transition)
    )
    transitions_df = chunks_df.select(
        "conv_id", "part", transition_table.alias("leads_to")
    )
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct(F.isnull("part"), "part", "leads_to"))
    )
    end_states_df = transitions_df.groupBy("conv_id").agg(
        F.aggregate(sorted_chunks, F.lit(0), apply_chunk).alias("state")
    )
    return end_states_df.select(
        "conv_id",
        (F.col("state") != _REJECTED_STATE).alias("valid"),
        F.col("state")
        .isin([state_ids[name] for name in template.final_states])
        .alias("complete"),
    )
