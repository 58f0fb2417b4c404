"""Format conversations for training using a declarative chat template.

Turns are rows with `conv_id`, `turn`, `role` and `text`. They are sorted by `turn`, nulls last, with
ties broken by role and escaped text. Duplicate rows are preserved. A null role or text is treated as
an empty string, rows with a null `conv_id` form one conversation, other columns are ignored, and
empty input produces no conversations.

Neither `with_turn_segments` nor `validate_turn_order` needs a whole conversation in one partition.
`format_chats` does, because it returns one training example per row.

This module uses only built-in Spark expressions.
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.columns import first_match
from forkline.llm.corpus import text_or_empty

START, REJECTED = "start", "rejected"
TURNS_PER_BLOCK = 4_096
_CODES = string.digits + string.ascii_letters


@dataclass(frozen=True)
class Role:
    """The delimiters around a role's text, and whether the text contributes to the training loss."""

    opener: str
    closer: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Role delimiters and a finite-state machine that defines the valid turn order.

    `transitions` maps each state, beginning with `START`, to its allowed roles and their next states.
    An unknown role uses the delimiters of `other_role`, with its name and `name_end` before the text.
    Delimiters and `reserved` strings inside a text are replaced with `escape` plus one character.
    """

    roles: Mapping[str, Role]
    transitions: Mapping[str, Mapping[str, str]]
    accepting: Sequence[str]
    other_role: Role = Role("[ROLE]", "[/ROLE]")
    name_end: str = "[TEXT]"
    reserved: Sequence[str] = ()
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        if len({role.opener for role in self.all_roles}) < len(self.all_roles):
            raise ValueError("every role needs an opener of its own")
        if len(self.controls) >= len(_CODES):
            raise ValueError(
                f"a template may have at most {len(_CODES) - 1} control strings"
            )
        for control, other in product(self.controls, repeat=2):
            has_overlap = any(
                other.startswith(control[i:]) for i in range(1, len(control))
            )
            if (
                control[:1] in _CODES
                or self.escape in control
                or has_overlap
                or (control != other and control in other)
            ):
                raise ValueError(
                    f"the control string {control!r} cannot be told apart from text or from {other!r}"
                )

    @property
    def all_roles(self) -> list[Role]:
        return [*self.roles.values(), self.other_role]

    @property
    def controls(self) -> list[str]:
        delimiters = [
            delimiter
            for role in self.all_roles
            for delimiter in (role.opener, role.closer)
        ]
        return list(dict.fromkeys([*delimiters, self.name_end, *self.reserved]))

    @property
    def escapes(self) -> list[tuple[str, str]]:
        return [
            (raw, self.escape + code)
            for raw, code in zip([self.escape, *self.controls], _CODES)
        ]


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>"),
        "user": Role("[INST]", "[/INST]"),
        "assistant": Role("<s>", "</s>", loss=True),
    },
    transitions={
        START: {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    accepting=["answered"],
    reserved=["<unk>", "<|endoftext|>"],
)


def format_chats(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Return each conversation's `segments`, their concatenation as `formatted`, `final_state` and `valid`.

    Conversations with an invalid turn order are also formatted; filter on `valid` to exclude them.
    """
    sortable_turn = F.struct(F.col("turn").isNull(), "turn", "role", "segments")
    # Wrapping the ID in a struct makes the join null-safe and lets it avoid reshuffling the aggregated texts.
    join_key = F.struct("conv_id").alias("key")
    grouped_turns = (
        with_turn_segments(turns, template)
        .groupBy(join_key)
        .agg(F.collect_list(sortable_turn).alias("turns"))
    )
    chats = grouped_turns.select(
        "key", F.flatten(F.sort_array("turns").segments).alias("segments")
    )
    return chats.join(
        validate_turn_order(turns, template).select(join_key, "*"), "key"
    ).select(
        "conv_id",
        "segments",
        F.array_join("segments.text", "").alias("formatted"),
        "final_state",
        "valid",
    )


def with_turn_segments(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Build each turn's `segments`: opener, escaped text and closer, each with a `text` and a `loss` flag."""
    role = text_or_empty("role")
    fallback_role = template.other_role

    def get_role_field(field: str, default: Column | str | bool) -> Column:
        return first_match(
            (
                (role == name, getattr(spec, field))
                for name, spec in template.roles.items()
            ),
            default,
        )

    def build_segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    fallback_opener = F.concat(
        F.lit(fallback_role.opener), escape(role, template), F.lit(template.name_end)
    )
    segments = F.array(
        build_segment(get_role_field("opener", fallback_opener), F.lit(False)),
        build_segment(
            escape(text_or_empty(), template),
            get_role_field("loss", fallback_role.loss),
        ),
        build_segment(get_role_field("closer", fallback_role.closer), F.lit(False)),
    )
    return turns.select(
        "conv_id", "turn", role.alias("role"), segments.alias("segments")
    )


def validate_turn_order(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Run the state machine over each conversation's roles and return its `final_state` and `valid` flag.

    Each block of consecutive turn numbers is evaluated from every state, then the results are composed in order.
    """
    states = F.array(*map(F.lit, template.transitions))

    def apply_transition(state: Column, role: Column) -> Column:
        cases = (
            ((state == source) & (role == name), target)
            for source, targets in template.transitions.items()
            for name, target in targets.items()
        )
        return first_match(cases, REJECTED)

    def collect_sorted(sort_col: str, value: Column) -> Column:
        return F.sort_array(
            F.collect_list(
                F.struct(F.col(sort_col).isNull(), sort_col, value.alias("value"))
            )
        ).value

    def apply_block(state: Column, end_states: Column) -> Column:
        return F.coalesce(
            F.try_element_at(F.map_from_arrays(states, end_states), state),
            F.lit(REJECTED),
        )

    block_end_states = F.transform(
        states, lambda state: F.aggregate("roles", state, apply_transition)
    )
    return (
        turns.groupBy(
            "conv_id", F.floor(F.col("turn") / TURNS_PER_BLOCK).alias("block")
        )
        .agg(collect_sorted("turn", text_or_empty("role")).alias("roles"))
        .withColumn("outcomes", block_end_states)
        .groupBy("conv_id")
        .agg(collect_sorted("block", F.col("outcomes")).alias("blocks"))
        .select(
            "conv_id",
            F.aggregate("blocks", F.lit(START), apply_block).alias("final_state"),
        )
        .withColumn("valid", F.col("final_state").isin(*template.accepting))
    )


def parse_chat(
    formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Parse a formatted conversation into turns, each with its original `role` and `text`."""

    def strip_opener(role: Role, raw_turn: Column) -> Column:
        return F.substr(raw_turn, F.lit(len(role.opener) + 1))

    def split_role_and_text(raw_turn: Column) -> Column:
        roles = template.roles.items()
        cases = (
            (
                raw_turn.startswith(role.opener),
                F.array(F.lit(name), strip_opener(role, raw_turn)),
            )
            for name, role in roles
        )
        return first_match(
            cases,
            F.split(
                strip_opener(template.other_role, raw_turn),
                re.escape(template.name_end),
            ),
        )

    def build_turn(parts: Column) -> Column:
        return F.struct(
            unescape(parts[0], template).alias("role"),
            unescape(parts[1], template).alias("text"),
        )

    raw_turns = F.split(
        formatted, "|".join(re.escape(role.closer) for role in template.all_roles)
    )
    return F.transform(
        F.transform(F.array_remove(raw_turns, ""), split_role_and_text), build_turn
    )


def extract_loss_text(
    segments: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Concatenate and unescape the text of all segments whose `loss` flag is set."""
    return unescape(
        F.array_join(F.filter(segments, lambda segment: segment.loss).text, ""),
        template,
    )


def escape(text: Column, template: ChatTemplate) -> Column:
    """Replace every control string in `text` with its escape sequence."""
    for raw, escaped in template.escapes:
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def unescape(text: Column, template: ChatTemplate) -> Column:
    """Restore the strings replaced by `escape`."""
    for raw, escaped in reversed(template.escapes):
        text = F.replace(text, F.lit(escaped), F.lit(raw))
    return text
