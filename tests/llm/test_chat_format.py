"""Tests for chat formatting and role repair. All chat turns are synthetic."""

import random
import re
from itertools import groupby, product

import pytest

from fleetwright.llm import queries
from fleetwright.llm.chat_format import ChatTemplate, format_conversations
from fleetwright.llm.role_repair import RepairCosts, RoleRepairer, get_closing_turns
from fleetwright.llm.tables import CONVERSATIONS
from tests.llm.support import create_df, with_clashing_columns
from tests.support import group_records, collect_records

ROLES = ("system", "user", "assistant")
BRACKET_TEMPLATE = ChatTemplate("[{role}:", "]", "+")


def is_valid_role_sequence(roles) -> bool:
    return bool(re.fullmatch("s?(ua)+", "".join(role[0] for role in roles)))


def brute_force_min_cost(input_roles, costs: RepairCosts) -> float:
    """Return the minimum repair cost by enumerating every combination of role labels and merges."""
    total_costs = []
    for labels, merges in product(
        product(ROLES, repeat=len(input_roles)),
        product((False, True), repeat=len(input_roles) - 1),
    ):
        turns = [label for label, merged in zip(labels, (False, *merges)) if not merged]
        if "system" in turns[1:] or any(
            merged and a != b for merged, a, b in zip(merges, labels, labels[1:])
        ):
            continue
        padded_roles = [
            "assistant",
            *(turn for turn in turns if turn != "system"),
            "user",
        ]
        n_inserted = (
            len(padded_roles) - len(list(groupby(padded_roles)))
            if len(padded_roles) > 2
            else 2
        )
        n_relabelled = sum(label != role for label, role in zip(labels, input_roles))
        total_costs.append(
            sum(merges) * costs.merge
            + n_inserted * costs.insert
            + n_relabelled * costs.relabel
        )
    return min(total_costs)


@pytest.mark.parametrize(
    "costs",
    [
        RepairCosts(),
        RepairCosts(merge=5, insert=1, relabel=3),
        RepairCosts(merge=4, insert=4, relabel=1),
    ],
)
def test_repair_is_valid_and_optimal_for_all_short_sequences(costs):
    repairer = RoleRepairer(costs)
    for input_roles in (
        roles
        for length in range(1, 5)
        for roles in product((*ROLES, None), repeat=length)
    ):
        edits = repairer.repair(input_roles)
        closing_turns = get_closing_turns(edits[-1].role)
        assert is_valid_role_sequence(
            [
                *(
                    role
                    for edit in edits
                    if not edit.merged
                    for role in (*edit.inserted, edit.role)
                ),
                *closing_turns,
            ]
        )
        assert sum(edit.cost(costs) for edit in edits) + len(
            closing_turns
        ) * costs.insert == brute_force_min_cost(input_roles, costs)


def test_renders_edge_case_conversations(spark):
    long_text = "very long " * 50_000
    rows = [
        *[(1, 0, "system", "S"), (1, 1, " Human ", "Q"), (1, 2, "gpt", "é😀")] * 2,
        *[(2, 0, "user", "a"), (2, 1, "user", "b"), (2, 2, "assistant", None)],
        *[(3, 0, "assistant", long_text)],
        *[
            (4, 0, "user", "a"),
            (4, 1, None, "b"),
            (4, 2, "narrator", "c"),
            (4, 3, "assistant", "d"),
        ],
        *[(5, 1, "user", "z"), (5, 1, "user", "y"), (5, None, "system", "")],
        *[(None, 0, "user", "lost"), (None, 1, "assistant", "found")],
    ]
    turns_df = with_clashing_columns(
        create_df(spark, rows, CONVERSATIONS.schema), "part", "conversation"
    )
    actual = {
        row["conv_id"]: row
        for row in collect_records(format_conversations(turns_df, BRACKET_TEMPLATE))
    }
    assert {conv_id: row["text"] for conv_id, row in actual.items()} == {
        1: "[system:S][user:Q][assistant:é😀]",
        2: "[user:a+b][assistant:]",
        3: f"[user:][assistant:{long_text}]",
        4: "[user:a][assistant:b][user:c][assistant:d]",
        5: "[system:][user:y+z][assistant:]",
        None: "[user:lost][assistant:found]",
    }
    assert [
        actual[1]["text"][span["start"] : span["end"]]
        for span in actual[1]["assistant_spans"]
    ] == ["é😀"]
    metric_columns = (
        "n_turns",
        "n_merged",
        "n_relabelled",
        "n_inserted",
        "repair_cost",
    )
    assert [
        [actual[conv_id][name] for name in metric_columns] for conv_id in (1, 4, 5)
    ] == [
        [3, 0, 0, 0, 0],
        [4, 0, 2, 0, 6],
        [3, 1, 0, 1, 3],
    ]


def test_splitting_conversation_preserves_repair_cost(spark):
    rng = random.Random(0)
    turn_keys = product((None, 1, 2, 3), range(150))
    rows = [
        (conv_id, turn // 2, rng.choice((*ROLES, None)), f"<{turn}>")
        for conv_id, turn in turn_keys
    ]
    turns_df = create_df(spark, [*rows, (4, 0, "user", "<0>")], CONVERSATIONS.schema)
    unsplit_by_id = group_records(
        format_conversations(turns_df, BRACKET_TEMPLATE), "conv_id"
    )
    split_by_id = group_records(
        format_conversations(turns_df, BRACKET_TEMPLATE, turns_per_part=7), "conv_id"
    )
    assert split_by_id.keys() == unsplit_by_id.keys()
    for key, parts in split_by_id.items():
        parts.sort(key=lambda row: row["part"])
        text = "".join(row["text"] for row in parts)
        assert [row["part"] for row in parts] == list(range(len(parts)))
        assert max(row["n_turns"] for row in parts) <= 7
        assert (
            sum(row["repair_cost"] for row in parts)
            == unsplit_by_id[key][0]["repair_cost"]
        )
        assert re.fullmatch(r"(\[\w+:[^][]*\])+", text) and is_valid_role_sequence(
            re.findall(r"\[(\w+):", text)
        )
        assert re.findall(r"<\d+>", text) == re.findall(
            r"<\d+>", unsplit_by_id[key][0]["text"]
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(
            format_conversations(create_df(spark, [], CONVERSATIONS.schema))
        )
        == []
    )


def test_rendered_chats_include_all_turns_with_valid_roles(spark, sample_dir):
    rendered = group_records(queries.rendered_chats(spark, sample_dir), "conv_id")
    input_turns = group_records(CONVERSATIONS.read(spark, sample_dir), "conv_id")
    assert rendered.keys() == input_turns.keys()
    for key, [row] in rendered.items():
        assert is_valid_role_sequence(row["roles"]) and all(
            turn["text"] in row["text"] for turn in input_turns[key]
        )
