"""Render conversations for training after applying a minimum-cost role repair (see ``role_repair``)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fleetwright.llm.batches import limit_arrow_batches
from fleetwright.llm.role_repair import (
    ASSISTANT,
    START,
    RepairCosts,
    RepairAction,
    RoleRepairer,
    get_closing_turns,
)
from fleetwright.operators.common.hot_keys import split_hot_keys
from fleetwright.sources.scratch import materialize

TURNS_PER_PART = 2048

_RENDERED_PART_TYPE = pa.struct(
    {
        "text": pa.string(),
        "roles": pa.list_(pa.string()),
        "assistant_spans": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64()})
        ),
        "n_turns": pa.int64(),
        "n_merged": pa.int64(),
        "n_relabelled": pa.int64(),
        "n_inserted": pa.int64(),
        "repair_cost": pa.float64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn prefix, turn suffix and separator for merged texts. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``part``, the rendered ``text``, the ``roles`` of the turns that start in the part, the
    ``assistant_spans`` to train on (zero-based code point offsets, end exclusive), the input turn count, the
    count of each repair type and the total ``repair_cost``.

    Each conversation produces one row, part 0. A conversation with more than ``turns_per_part`` rows is split
    into multiple parts across tasks. Its repair is still globally optimal, and concatenating the parts' texts
    gives the full rendering.

    Turns are deduplicated and ordered by ``turn``, ``role`` and ``text``, nulls first. Null text is treated as
    empty, and text is never truncated. Null or unknown roles are relabelled. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    limit_arrow_batches(turns.sparkSession)
    repairer = RoleRepairer(costs)
    role = F.make_valid_utf8("role").alias("role")
    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    # Wrap the id in a struct to make it a null-safe key.
    keyed_df = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.struct("turn", role, text).alias("turn"),
    )
    short_df, long_df = split_hot_keys(keyed_df, "conversation", turns_per_part)
    unsplit_df = short_df.groupBy("conversation").agg(_collect_sorted_turns())
    unsplit_df = unsplit_df.withColumns(
        {"part": F.lit(0), "entry": F.lit(START), "end": F.lit(None).cast("string")}
    )
    parts_df = unsplit_df.unionByName(
        _split_long_conversations(long_df, repairer, turns_per_part)
    )

    @F.arrow_udf(from_arrow_type(_RENDERED_PART_TYPE))
    def render_parts(*columns: pa.Array) -> pa.Array:
        inputs = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            [_render_part(*part, repairer, template) for part in inputs],
            _RENDERED_PART_TYPE,
        )

    result_df = parts_df.select(
        "conversation.conv_id",
        "part",
        render_parts("turns", "entry", "end").alias("rendered"),
    )
    return result_df.select("conv_id", "part", "rendered.*")


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_set("turn")).alias("turns")


def _split_long_conversations(
    df: DataFrame, repairer: RoleRepairer, turns_per_part: int
) -> DataFrame:
    """Split long conversations into parts, each with an ``entry`` state and an ``end`` state (null for the last).

    Each part is reduced to a matrix of minimum state-to-state costs, so only the matrices are gathered in one task.
    """

    @F.arrow_udf("array<array<double>>")
    def compute_transfer_costs(roles: pa.Array) -> pa.Array:
        return pa.array(
            map(repairer.transfer_costs, roles.to_pylist()),
            pa.list_(pa.list_(pa.float64())),
        )

    @F.arrow_udf("array<struct<entry string, end string>>")
    def find_boundary_states(part_costs: pa.Array) -> pa.Array:
        states = [
            list(pairwise([*repairer.border_states(costs)[:-1], None]))
            for costs in part_costs.to_pylist()
        ]
        return pa.array(
            states, pa.list_(pa.struct({"entry": pa.string(), "end": pa.string()}))
        )

    bucket_id = F.expr(f"monotonically_increasing_id() div {int(turns_per_part)}")
    bucketed_df = materialize(
        df.distinct().orderBy("conversation", "turn").withColumn("place", bucket_id),
        "long-chats",
    )
    parts_df = bucketed_df.groupBy("conversation", "place").agg(_collect_sorted_turns())
    boundaries_df = (
        parts_df.select(
            "conversation",
            F.struct(
                "place", compute_transfer_costs("turns.role").alias("costs")
            ).alias("part"),
        )
        .groupBy("conversation")
        .agg(F.sort_array(F.collect_list("part")).alias("parts"))
        .select(
            "conversation",
            F.col("parts.place").alias("place"),
            find_boundary_states("parts.costs").alias("border"),
        )
    )
    exploded_df = boundaries_df.select(
        "conversation",
        F.posexplode(F.arrays_zip("place", "border")).alias("part", "at"),
    )
    part_states_df = exploded_df.select(
        "conversation", "part", "at.place", "at.border.*"
    )
    return parts_df.join(part_states_df, ["conversation", "place"]).drop("place")


def _render_part(
    turns: Sequence[dict],
    entry: str,
    end: str | None,
    repairer: RoleRepairer,
    template: ChatTemplate,
) -> dict:
    actions = repairer.repair([turn["role"] for turn in turns], entry, end)
    writer = _TurnWriter(template, turn_is_open=entry != START)
    for action, turn in zip(actions, turns):
        writer.write_move(action, turn["text"])
    closing_roles = () if end else get_closing_turns(actions[-1].role)
    for role in closing_roles:
        writer.open_turn(role)
    return {
        "text": "".join(writer.pieces) + ("" if end else template.closing),
        "roles": writer.roles,
        "assistant_spans": writer.assistant_spans,
        "n_turns": len(turns),
        "n_merged": sum(action.merged for action in actions),
        "n_relabelled": sum(action.relabelled for action in actions),
        "n_inserted": sum(len(action.inserted) for action in actions)
        + len(closing_roles),
        "repair_cost": sum(action.cost(repairer.costs) for action in actions)
        + len(closing_roles) * repairer.costs.insert,
    }


class _TurnWriter:
    """Renders turns incrementally. A turn is closed only when the next one opens, so merges can span parts."""

    def __init__(self, template: ChatTemplate, turn_is_open: bool):
        self.template = template
        self.turn_is_open = turn_is_open
        self.pieces: list[str] = []
        self.roles: list[str] = []
        self.assistant_spans: list[tuple[int, int]] = []
        self.length = 0

    def write_move(self, action: RepairAction, text: str) -> None:
        if action.merged:
            self._write(self.template.joiner)
        else:
            for role in (*action.inserted, action.role):
                self.open_turn(role)
        if action.role == ASSISTANT and text:
            self.assistant_spans.append((self.length, self.length + len(text)))
        self._write(text)

    def open_turn(self, role: str) -> None:
        self._write(
            (self.template.closing if self.turn_is_open else "")
            + self.template.opening.format(role=role)
        )
        self.roles.append(role)
        self.turn_is_open = True

    def _write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)
