"""Find the minimum-cost plan for a small group of linked shifts using built-in Spark expressions.

Rounding up the optimal solution of the LP relaxation adds less than one rider per shift, so the integer
optimum lies within that margin of the LP cost. Fourier-Motzkin elimination expresses the LP cost, and
each shift's capacity range under a budget, as formulas of the day's demands and limits. Spark then
enumerates only those capacities. The number of candidates depends only on the skeleton, not on how
many riders a warehouse needs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwright.functions.arithmetic import sum_columns, weighted_sum

MOST_SHIFTS = 3
MAX_CANDIDATE_CAPACITIES = 20

# The optimum is usually close to the LP relaxation cost, so try smaller margins first.
MARGIN_SHARES = (0.2, 0.45, 1.0)

RANKED_PLAN_TYPE = "struct<cost: bigint, headcount: bigint, capacities: array<bigint>>"

# Each inequality has the form ``coefficients @ (demands, limits, budget, capacities) >= 0`` and is
# keyed by the indices of the original constraints it was derived from.
Inequalities = dict[frozenset[int], np.ndarray]


def has_small_search_space(supply: np.ndarray, cost: np.ndarray) -> bool:
    """Check whether enumeration is practical: few shifts, and no near-zero-cost exchange of riders between them."""
    num_shifts = len(cost)
    if num_shifts > MOST_SHIFTS:
        return False
    for active_constraints in combinations(
        np.vstack([supply, np.eye(num_shifts)]), num_shifts - 1
    ):
        if np.linalg.matrix_rank(active_constraints) == num_shifts - 1:
            edge_direction = np.linalg.svd(active_constraints).Vh[-1]
            cost_per_rider = abs(cost @ edge_direction) / abs(edge_direction).max()
            if cost_per_rider * MAX_CANDIDATE_CAPACITIES < cost.sum():
                return False
    return True


def solve_by_enumeration(
    supply: np.ndarray,
    cost: np.ndarray,
    demand: Sequence[Column],
    limit: Sequence[Column],
) -> Column:
    """Return the optimal capacities as an array. Assumes the day is feasible."""
    num_inputs = len(demand) + len(limit)
    bounds = _derive_bounds(supply, cost)

    def find_best_completion(prefix: list[Column]) -> Column:
        """Return the best plan extending ``prefix``: the demands, limits, budget and capacities fixed so far."""
        lower_bound = _compute_lower_bound(bounds[len(prefix)], prefix)
        if len(prefix) == num_inputs + len(cost):
            return _let(
                lower_bound,
                lambda last: _build_ranked_plan(
                    cost, [*prefix[num_inputs + 1 :], last]
                ),
            )

        def find_best_in_range(span: Column) -> Column:
            plans = F.transform(
                F.sequence(span[0], span[1]),
                lambda value: find_best_completion([*prefix, value]),
            )
            return F.when(span[0] <= span[1], F.array_min(plans))

        return _let(
            F.array(lower_bound, _compute_upper_bound(bounds[len(prefix)], prefix)),
            find_best_in_range,
        )

    def solve_day(input_array: Column) -> Column:
        inputs = [input_array[index] for index in range(num_inputs)]
        margins = F.lit([int(share * cost.sum()) for share in MARGIN_SHARES])

        def search_margins(lp_cost: Column) -> Column:
            def try_margin(acc: Column, margin: Column) -> Column:
                budget = lp_cost + margin
                best = _let(
                    find_best_completion([*inputs, budget]),
                    lambda plan: F.when(plan.cost <= budget, plan),
                )
                return F.coalesce(acc, best)

            return F.aggregate(margins, F.lit(None).cast(RANKED_PLAN_TYPE), try_margin)

        return _let(_compute_lower_bound(bounds[num_inputs], inputs), search_margins)

    return _let(F.array(*demand, *limit), solve_day)["capacities"]


def _derive_bounds(supply: np.ndarray, cost: np.ndarray) -> dict[int, list[np.ndarray]]:
    """Map the index of the budget and of each capacity to inequalities bounding it by earlier variables only."""
    num_rows, num_shifts = supply.shape
    identity = np.eye(num_rows + 2 * num_shifts + 1, dtype=np.int64)
    demand, limit, budget, capacity = np.split(
        identity, [num_rows, num_rows + num_shifts, num_rows + num_shifts + 1]
    )
    constraints = np.vstack(
        [
            supply @ capacity - demand,
            capacity,
            limit - capacity,
            budget - cost @ capacity,
        ]
    )
    system = {frozenset([row_index]): row for row_index, row in enumerate(constraints)}
    bounds = {}
    for var_index in reversed(range(num_rows + num_shifts, len(identity))):
        bounds[var_index] = [
            row[: var_index + 1] for row in system.values() if row[var_index]
        ]
        system = _eliminate_variable(system, var_index)
    return bounds


def _eliminate_variable(system: Inequalities, var_index: int) -> Inequalities:
    """Eliminate a variable by combining each lower bound with each upper bound, then drop redundant inequalities."""
    reduced = {sources: row for sources, row in system.items() if row[var_index] == 0}
    for (sources, row), (other_sources, other_row) in combinations(system.items(), 2):
        if row[var_index] * other_row[var_index] < 0:
            combined = row * abs(other_row[var_index]) + other_row * abs(row[var_index])
            reduced[sources | other_sources] = combined // max(
                np.gcd.reduce(combined), 1
            )
    return {
        sources: row
        for sources, row in reduced.items()
        if not any(other < sources for other in reduced)
    }


def _compute_lower_bound(
    inequalities: Sequence[np.ndarray], prefix: Sequence[Column]
) -> Column:
    lower_bounds = [
        weighted_sum(-row[:-1], prefix) / int(row[-1])
        for row in inequalities
        if row[-1] > 0
    ]
    return F.ceil(F.greatest(*lower_bounds))


def _compute_upper_bound(
    inequalities: Sequence[np.ndarray], prefix: Sequence[Column]
) -> Column:
    upper_bounds = [
        weighted_sum(row[:-1], prefix) / int(-row[-1])
        for row in inequalities
        if row[-1] < 0
    ]
    return F.floor(F.least(*upper_bounds))


def _build_ranked_plan(cost: np.ndarray, capacities: Sequence[Column]) -> Column:
    """Build a plan struct that sorts by cost, then headcount, then capacities."""
    return F.struct(
        weighted_sum(cost, capacities).alias("cost"),
        sum_columns(capacities).alias("headcount"),
        F.array(*capacities).alias("capacities"),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]
