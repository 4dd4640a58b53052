"""Find minimum-cost plans for any linked shifts using branch and bound, vectorized over an Arrow batch of days.

This handles skeletons whose search space is too large for ``enumeration``. Each array has one entry per
branch, which avoids a per-day Python loop. Fractions are stored as integer numerators over a common
denominator, ``scale``, so comparisons are exact.

The solver branches on the number of riders on duty in an interval rather than on individual shifts.
Shifts are contiguous, so integer on-duty counts imply integer capacities, and interchangeable shifts
(such as one full day versus two half days) add no branches.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

BRANCH_BATCH_SIZE = 4096

# Above this demand the numerators could overflow int64, so the solver falls back to Python integers.
MAX_NATIVE_DEMAND = 2**28

# Serialize this module with the UDF so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Branches(NamedTuple):
    """A batch of subproblems ``constraints @ x >= floor``, each with its current simplex vertex.

    A vertex is defined by as many active constraints as there are shifts. ``tight`` holds their lower
    bounds and ``inverse / scale`` is the inverse of their matrix (the basis).
    """

    day: np.ndarray
    floor: np.ndarray
    tight: np.ndarray
    inverse: np.ndarray
    scale: np.ndarray

    def take(self, selector: np.ndarray | slice) -> Branches:
        return Branches(*(field[selector] for field in self))

    def corner(self) -> np.ndarray:
        """Return the fractional capacities at the current vertex, multiplied by ``scale``."""
        return (self.inverse @ self.tight[:, :, None])[:, :, 0]


def build_solver_udf(
    supply: np.ndarray, cost: np.ndarray, duty: np.ndarray, exact: bool
) -> Callable[[Column], Column]:
    """Build a UDF that maps an array of a day's demands and limits to its capacities. Null input returns null."""

    @F.arrow_udf("array<bigint>")
    def solve_capacities(batch: pa.Array) -> pa.Array:
        inputs = batch.flatten().to_numpy().reshape(-1, len(supply) + len(cost))
        unique_inputs, inverse_indices = np.unique(inputs, axis=0, return_inverse=True)
        if unique_inputs.max(initial=0) > MAX_NATIVE_DEMAND:
            unique_inputs = unique_inputs.astype(object)
        plans = solve_branch_and_bound(
            supply, cost, duty, *np.hsplit(unique_inputs, [len(supply)]), exact
        )
        end_offsets = np.cumsum(batch.is_valid().to_numpy(zero_copy_only=False)) * len(
            cost
        )
        capacities = plans[inverse_indices].astype(np.int64).ravel()
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets), capacities, mask=batch.is_null()
        )

    return solve_capacities


def solve_branch_and_bound(
    supply: np.ndarray,
    cost: np.ndarray,
    duty: np.ndarray,
    demand: np.ndarray,
    limit: np.ndarray,
    exact: bool,
) -> np.ndarray:
    """Return capacities for each row of ``demand`` and ``limit``. Branching is skipped if ``exact`` is false."""
    num_days, num_shifts = limit.shape
    identity = np.eye(num_shifts, dtype=np.int64)
    constraints = np.vstack([duty, -duty, identity, -identity, supply])
    objectives = np.vstack([cost, np.ones_like(cost), identity])
    max_on_duty = limit @ duty.T
    lower_bounds = np.hstack([0 * max_on_duty, -max_on_duty, 0 * limit, -limit, demand])
    scale = np.ones((num_days, 1), np.int64)
    stack = [
        Branches(
            np.arange(num_days),
            lower_bounds,
            0 * limit,
            np.tile(identity, (num_days, 1, 1)),
            scale,
        )
    ]
    best_scores = limit @ objectives.T
    while stack:
        branches = _solve_lp_relaxation(stack.pop(), constraints, objectives)
        vertices = branches.corner()
        integer_plans = _trim_surplus_riders(
            -(-vertices // branches.scale), supply, cost, demand[branches.day]
        )
        day_indices = branches.day
        scores = integer_plans @ objectives.T
        while (
            is_better := _is_lexicographically_less(scores, best_scores[day_indices])
        ).any():
            day_indices = day_indices[is_better]
            scores = scores[is_better]
            best_scores[day_indices] = scores
        if exact:
            can_improve = _is_lexicographically_less(
                vertices @ objectives.T, best_scores[branches.day] * branches.scale
            )
            children = _split_branches(branches.take(can_improve), duty, cost)
            batch_starts = range(0, len(children.day), BRANCH_BATCH_SIZE)
            stack += [
                children.take(slice(start, start + BRANCH_BATCH_SIZE))
                for start in batch_starts
            ]
    return best_scores[:, -num_shifts:]


def _solve_lp_relaxation(
    branches: Branches, constraints: np.ndarray, objectives: np.ndarray
) -> Branches:
    """Solve each branch's LP relaxation with the dual simplex method and drop infeasible branches."""
    norms = np.linalg.norm(constraints, axis=1)
    solved = [branches.take(slice(0))]
    while len(branches.day):
        violations = branches.floor * branches.scale - branches.corner() @ constraints.T
        has_violation = (violations > 0).any(axis=1)
        most_violated = (violations / norms).argmax(axis=1)
        pivot_row = (constraints[most_violated, None] @ branches.inverse)[:, 0]
        can_pivot = has_violation & (pivot_row > 0).any(axis=1)
        solved.append(branches.take(~has_violation))
        branches = _pivot(
            branches.take(can_pivot),
            most_violated[can_pivot],
            pivot_row[can_pivot],
            objectives,
        )
    return _concatenate(solved)


def _pivot(
    branches: Branches,
    entering: np.ndarray,
    pivot_row: np.ndarray,
    objectives: np.ndarray,
) -> Branches:
    """Pivot ``entering`` into the basis, choosing the leaving constraint by a lexicographic minimum ratio test."""
    rows = np.arange(len(entering))
    is_candidate = pivot_row > 0
    for objective in objectives:
        ratios = np.where(
            is_candidate,
            (objective @ branches.inverse) / np.maximum(pivot_row, 1),
            np.inf,
        )
        is_candidate = ratios == ratios.min(axis=1, keepdims=True)
        if is_candidate.sum() == len(rows):
            break
    leaving = is_candidate.argmax(axis=1)
    edge = branches.inverse[rows, :, leaving]
    scale = pivot_row[rows, leaving, None]
    inverse = (
        branches.inverse * scale[:, None] - edge[:, :, None] * pivot_row[:, None]
    ) // branches.scale[:, None]
    inverse[rows, :, leaving] = edge
    branches.tight[rows, leaving] = branches.floor[rows, entering]
    return branches._replace(inverse=inverse, scale=scale)


def _trim_surplus_riders(
    plans: np.ndarray, supply: np.ndarray, cost: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Remove surplus riders while keeping the plans feasible, starting with the most expensive shift."""
    slack = plans @ supply.T - demand
    for shift in np.argsort(-cost, kind="stable"):
        is_covered = supply[:, shift] > 0
        surplus = np.minimum(
            plans[:, shift],
            (slack[:, is_covered] // supply[is_covered, shift]).min(axis=1),
        )
        plans[:, shift] -= surplus
        slack -= surplus[:, None] * supply[:, shift]
    return plans


def _split_branches(branches: Branches, duty: np.ndarray, cost: np.ndarray) -> Branches:
    """Split each branch in two on the interval whose on-duty count has the highest cost-weighted fractionality."""
    rows = np.arange(len(branches.day))
    on_duty = branches.corner() @ duty.T
    remainder = on_duty % branches.scale
    interval = (
        np.minimum(remainder, branches.scale - remainder) * (duty @ cost)
    ).argmax(axis=1)
    rounded_down = (on_duty // branches.scale)[rows, interval]
    up_branches = branches.take(rows)
    down_branches = branches.take(rows)
    up_branches.floor[rows, interval] = rounded_down + 1
    down_branches.floor[rows, len(duty) + interval] = -rounded_down
    return _concatenate([up_branches, down_branches])


def _concatenate(batches: Sequence[Branches]) -> Branches:
    return Branches(*map(np.concatenate, zip(*batches)))


def _is_lexicographically_less(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Check whether each row of ``left`` is lexicographically less than the same row of ``right``."""
    difference = left - right
    return difference[np.arange(len(difference)), (difference != 0).argmax(axis=1)] < 0
