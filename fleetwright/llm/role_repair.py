"""Minimum-cost repair of a role sequence, using dynamic programming over a state machine.

A valid conversation has at most one system turn, followed by alternating user and assistant turns, and
ends with the assistant. The state is the role of the last output turn. Each input turn is assigned a
role and is either merged into the current turn or appended as a new one, after any empty filler turns
needed to make the transition valid. No text is ever dropped.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = STATES = ("start", "system", "user", "assistant")

# Transition table: the roles that may follow each state. The first entry leads towards the accepting state.
ALLOWED_NEXT_ROLES = {
    START: (USER, SYSTEM),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}

# Alternative role names used by chat datasets.
ROLE_ALIASES = {
    "developer": SYSTEM,
    "human": USER,
    "prompter": USER,
    "bot": ASSISTANT,
    "gpt": ASSISTANT,
    "model": ASSISTANT,
}


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each repair operation. Relabelling costs the most by default because it misattributes text."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 3.0

    def __post_init__(self):
        if not all(
            0 <= cost < math.inf for cost in (self.merge, self.insert, self.relabel)
        ):
            raise ValueError("costs must be finite and not negative")


class RepairAction(NamedTuple):
    """The edits applied to one input turn."""

    inserted: tuple[str, ...]
    role: str
    merged: bool
    relabelled: bool

    def cost(self, costs: RepairCosts) -> float:
        return (
            len(self.inserted) * costs.insert
            + self.merged * costs.merge
            + self.relabelled * costs.relabel
        )


class RoleRepairer:
    """Finds minimum-cost repairs, breaking ties deterministically."""

    def __init__(self, costs: RepairCosts):
        self.costs = costs
        self.moves = {
            (state, input_role): [
                (action.cost(costs), action)
                for action in _get_candidate_actions(state, input_role)
            ]
            for state in STATES
            for input_role in (SYSTEM, USER, ASSISTANT, None)
        }

    def repair(
        self,
        roles: Sequence[str | None],
        start_state: str = START,
        end_state: str | None = None,
    ) -> list[RepairAction]:
        """Return one action per turn on the minimum-cost path from ``start_state`` to ``end_state``.

        If ``end_state`` is None, use the state with the lowest total cost, including closing turns.
        """
        state_costs, backpointers = self._table(roles, start_state)
        state = end_state or self._cheapest_to_close(state_costs)
        actions = []
        for turn_pointers in reversed(backpointers):
            state, action = turn_pointers[state]
            actions.append(action)
        return actions[::-1]

    def transfer_costs(self, roles: Sequence[str | None]) -> list[list[float]]:
        """Return the matrix of minimum repair costs for these turns, indexed by start and end state."""
        costs_by_start = (self._table(roles, start_state)[0] for start_state in STATES)
        return [
            [state_costs.get(end_state, math.inf) for end_state in STATES]
            for state_costs in costs_by_start
        ]

    def border_states(
        self, cost_matrices: Sequence[Sequence[Sequence[float]]]
    ) -> list[str]:
        """Return the states before, between and after a conversation's chunks on its minimum-cost path."""
        state_costs, backpointers = {START: 0.0}, []
        for matrix in cost_matrices:
            best = {
                end_state: min(
                    (total + matrix[STATES.index(start_state)][column], start_state)
                    for start_state, total in state_costs.items()
                )
                for column, end_state in enumerate(STATES)
            }
            state_costs = {end_state: total for end_state, (total, _) in best.items()}
            backpointers.append(best)
        states = [self._cheapest_to_close(state_costs)]
        for best in reversed(backpointers):
            states.append(best[states[-1]][1])
        return states[::-1]

    def _table(
        self, roles: Sequence[str | None], start_state: str
    ) -> tuple[dict[str, float], list[dict]]:
        """Return the minimum cost per end state, and a (previous state, action) backpointer per turn and state."""
        state_costs, backpointers = {start_state: 0.0}, []
        for input_role in map(known_role, roles):
            next_costs, turn_pointers = {}, {}
            for state, total in state_costs.items():
                for cost, action in self.moves[state, input_role]:
                    if total + cost < next_costs.get(action.role, math.inf):
                        next_costs[action.role], turn_pointers[action.role] = (
                            total + cost,
                            (state, action),
                        )
            state_costs = next_costs
            backpointers.append(turn_pointers)
        return state_costs, backpointers

    def _cheapest_to_close(self, state_costs: dict[str, float]) -> str:
        return min(
            state_costs,
            key=lambda state: state_costs[state]
            + len(get_closing_turns(state)) * self.costs.insert,
        )


def known_role(name: str | None) -> str | None:
    """Return the canonical role for a name, ignoring case and surrounding whitespace, or None if unknown."""
    name = (name or "").strip().lower()
    return name if name in (SYSTEM, USER, ASSISTANT) else ROLE_ALIASES.get(name)


def get_closing_turns(state: str) -> tuple[str, ...]:
    """Return the roles of the empty turns needed to give a conversation a valid ending."""
    return (
        () if state == ASSISTANT else (*_find_filler_turns(state, ASSISTANT), ASSISTANT)
    )


def _find_filler_turns(state: str, role: str) -> tuple[str, ...] | None:
    """Return the shortest sequence of empty turns that ``role`` may follow, or None if it is unreachable."""
    filler_turns: tuple[str, ...] = ()
    while role not in ALLOWED_NEXT_ROLES[state]:
        state = ALLOWED_NEXT_ROLES[state][0]
        if state in filler_turns:
            return None
        filler_turns += (state,)
    return filler_turns


def _get_candidate_actions(state: str, input_role: str | None) -> list[RepairAction]:
    actions = []
    for role in sorted((USER, ASSISTANT, SYSTEM), key=lambda role: role != input_role):
        if role == state:
            actions.append(
                RepairAction((), role, merged=True, relabelled=role != input_role)
            )
        if (filler_turns := _find_filler_turns(state, role)) is not None:
            actions.append(
                RepairAction(
                    filler_turns, role, merged=False, relabelled=role != input_role
                )
            )
    return actions
