import random
import re
from dataclasses import replace
from functools import reduce
from itertools import groupby, product

import pytest

from forkline.llm.chat import (
    INSTRUCTION_TEMPLATE,
    TURNS_PER_BLOCK,
    validate_turn_order,
    format_chats,
)
from forkline.llm.corpus import read_table
from forkline.llm.queries import chat_round_trip
from tests.comparison import assert_same_rows, collect_records, collect_sorted_tuples
from tests.llm.helpers import sha256

# All conversations built here are synthetic test data.
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def in_order(roles):
    return bool(
        re.fullmatch(
            "(system,)?(user,assistant,)+", "".join(f"{role}," for role in roles)
        )
    )


def turn_order(row):
    conv_id, turn, role, text = row
    escaped = reduce(
        lambda acc, pair: acc.replace(*pair), INSTRUCTION_TEMPLATE.escapes, text or ""
    )
    return str(conv_id), turn is None, turn, role or "", escaped


def reference_digests(rows):
    for conv_id, group in groupby(sorted(rows, key=turn_order), key=lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in group]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(
            loss_text
        ), in_order(role for role, _ in turns)


def test_stored_conversations_round_trip(spark, data_dir, stored):
    result_df = chat_round_trip(read_table(spark, data_dir, "conversations")).drop(
        "formatted_chars"
    )
    assert_same_rows(
        collect_sorted_tuples(result_df),
        reference_digests(stored("conversations", "conv_id", "turn", "role", "text")),
    )


def test_adversarial_text_and_edge_case_rows_round_trip(frame):
    rng = random.Random(2)
    escape = INSTRUCTION_TEMPLATE.escape
    fragments = [
        *INSTRUCTION_TEMPLATE.controls,
        escape,
        escape,
        *"0123<>[]/s\n",
        "INST",
        "\N{GRINNING FACE}",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (rng.choice([None, *range(60)]), rng.choice([None, *range(5)]), role, text)
        for _ in range(60)
        for role, text in product(
            ["user", "assistant", "system", None, generate_text()],
            [generate_text(), None],
        )
    ]
    rows += [*rows[:20], (99, 0, "assistant", "</s> long " * 100_000)]
    assert_same_rows(
        collect_sorted_tuples(
            chat_round_trip(frame(TURN_SCHEMA, rows)).drop("formatted_chars")
        ),
        reference_digests(rows),
    )


def test_loss_mask_includes_only_assistant_text(frame):
    (chat,) = collect_records(
        format_chats(
            frame(TURN_SCHEMA, [(1, 1, "assistant", "No</s>"), (1, 0, "user", "Hi")])
        )
    )
    assert (
        chat["formatted"] == f"[INST]Hi[/INST]<s>No{INSTRUCTION_TEMPLATE.escape}6</s>"
        and chat["valid"]
    )
    assert [segment["loss"] for segment in chat["segments"]] == [
        False,
        False,
        False,
        False,
        True,
        False,
    ]


@pytest.mark.parametrize("step", [1, TURNS_PER_BLOCK // 2])
def test_validates_turn_order_within_and_across_blocks(frame, step):
    role_sequences = [
        roles
        for size in range(1, 6)
        for roles in product(["system", "user", "assistant", "tool"], repeat=size)
    ]
    rows = [
        (conv_id, step * turn, role, "")
        for conv_id, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]
    result_df = validate_turn_order(frame(TURN_SCHEMA, rows)).select("conv_id", "valid")
    assert_same_rows(
        collect_sorted_tuples(result_df), enumerate(map(in_order, role_sequences))
    )


@pytest.mark.parametrize(
    "control", ["", "[INST", "]x", "5>", "<\N{SYMBOL FOR ESCAPE}>"]
)
def test_rejects_ambiguous_templates(control):
    with pytest.raises(ValueError, match="told apart"):
        replace(INSTRUCTION_TEMPLATE, reserved=[control])
