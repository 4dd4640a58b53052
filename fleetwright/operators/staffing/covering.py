"""Solve the integer covering problem for shift planning as a column expression on each day's row.

Minimize ``cost @ x`` over capacities ``0 <= x <= limit`` subject to ``supply @ x >= demand``. Ties are
broken by lowest headcount, then by the lexicographically smallest capacities in skeleton order. The
solution is therefore unique and deterministic across task retries and repartitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwright.functions.arithmetic import ceil_div
from fleetwright.operators.staffing import branching, enumeration
from fleetwright.shifts import Skeleton


@dataclass(frozen=True)
class CoveringProblem:
    """The covering problem for one group of linked shifts. Only ``demand`` and ``limit`` vary by day."""

    shifts: Skeleton
    supply: np.ndarray
    cost: np.ndarray
    demand: Sequence[Column]
    limit: Sequence[Column]


def build_duty_matrix(shifts: Skeleton) -> np.ndarray:
    """Build a matrix with one row per time interval and a 1 for each shift that covers it."""
    return np.array(
        [
            [int(interval.start in shift.hours) for shift in shifts]
            for interval in shifts.stretches()
        ]
    )


def solve(
    skeleton: Skeleton,
    problems: Sequence[CoveringProblem],
    is_feasible: Column,
    exact: bool = True,
) -> Column:
    """Return the capacities of all groups as one array in skeleton order, or null for infeasible days.

    If ``exact`` is false, the cost may exceed the optimum by up to one rider per shift.
    """
    plan = F.concat(
        *(_solve_group(problem, is_feasible, exact) for problem in problems)
    )
    shift_indices = [
        skeleton.shifts.index(shift) for problem in problems for shift in problem.shifts
    ]
    if shift_indices != sorted(shift_indices):
        indexed_capacities = F.arrays_zip(
            F.lit(shift_indices).alias("position"), plan.alias("capacity")
        )
        plan = F.sort_array(indexed_capacities)["capacity"]
    return F.when(is_feasible, plan)


def _solve_group(problem: CoveringProblem, is_feasible: Column, exact: bool) -> Column:
    """Dispatch to the simplest solver that can solve the group exactly."""
    # Supply is always a multiple of each row's GCD, so dividing by it tightens all bounds.
    divisors = np.gcd.reduce(problem.supply, axis=1)
    supply = problem.supply // divisors[:, None]
    demand = [
        ceil_div(amount, int(divisor))
        for amount, divisor in zip(problem.demand, divisors)
    ]
    if len(problem.shifts) == 1:
        return F.array(*demand)
    if enumeration.has_small_search_space(supply, problem.cost):
        return enumeration.solve_by_enumeration(
            supply, problem.cost, demand, problem.limit
        )
    solver_udf = branching.build_solver_udf(
        supply, problem.cost, build_duty_matrix(problem.shifts), exact
    )
    # Spark evaluates a UDF on every row regardless of enclosing conditions, so pass null for infeasible days.
    return solver_udf(F.when(is_feasible, F.array(*demand, *problem.limit)))
