"""Allocate riders to shifts so that each shift's total demand is met.

A shift's *supply* is the rider-hours worked during it, including those from overlapping shifts. Supply
must cover the shift's demand, and no shift's capacity may exceed its peak. The solver minimizes the sum
of supplies, the *objective*. Individual hours may still be understaffed; see ``hourly`` for the stricter
constraint. Only duplicate input rows can make a day infeasible, in which case its capacities are null.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.arithmetic import all_of, ceil_div, sum_columns, weighted_sum
from fleetwright.operators.staffing.covering import CoveringProblem, solve
from fleetwright.operators.staffing.demand import unpivot_shifts, aggregate_shift_totals
from fleetwright.shifts import Shift, Skeleton


def allocate(load: DataFrame, skeleton: Skeleton, exact: bool = True) -> DataFrame:
    """Return each day's shift totals with one capacity column per shift, ``headcount`` and ``objective``.

    If ``exact`` is false, the objective may exceed the optimum by up to the cost of one rider per shift.
    """
    return allocate_totals(aggregate_shift_totals(load, skeleton), skeleton, exact)


def allocate_totals(
    totals: DataFrame, skeleton: Skeleton, exact: bool = True
) -> DataFrame:
    """Allocate riders as in ``allocate``, but from pre-aggregated daily totals. Requires no shuffle."""
    daily_plans = totals.withColumn("plan", solve_min_cost_capacities(skeleton, exact))
    capacities = [F.col("plan")[index] for index in range(len(skeleton))]
    return daily_plans.withColumns(
        {
            **dict(zip(skeleton.capacity_columns, capacities)),
            "headcount": sum_columns(capacities),
            "objective": weighted_sum(skeleton.weights, capacities),
        }
    ).drop("plan")


def solve_min_cost_capacities(skeleton: Skeleton, exact: bool = True) -> Column:
    """Return the capacities in skeleton order for a row of shift totals, or null if it is infeasible."""
    problems = [
        CoveringProblem(
            shifts=group,
            supply=np.array(
                [[shift.shared_hours(other) for other in group] for shift in group]
            ),
            cost=np.array(group.weights),
            demand=[F.col(shift.demand_column) for shift in group],
            limit=[F.col(shift.peak_column) for shift in group],
        )
        for group in skeleton.linked_groups()
    ]
    is_feasible = all_of(_is_feasible(shift, skeleton) for shift in skeleton)
    return solve(skeleton, problems, is_feasible, exact)


def audit_plan(plan: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Compare an allocation's supply with demand and report feasibility, with one row per day and shift."""
    capacities = [F.col(name) for name in skeleton.capacity_columns]

    def build_metrics(shift: Shift) -> dict[str, Column]:
        demand = F.col(shift.demand_column)
        supply = _compute_shift_supply(shift, skeleton, capacities)
        return {
            "end_hour": F.lit(shift.end),
            "demand": demand,
            "supply": supply,
            "slack": supply - demand,
            "utilization": F.try_divide(demand, supply),
            "reachable": _is_feasible(shift, skeleton),
        }

    return unpivot_shifts(plan, skeleton, build_metrics)


def allocate_disjoint_shifts(load: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Allocate disjoint shifts, one row per day and shift. Capacities above the peak are flagged, not capped."""
    skeleton.require_disjoint()

    def build_metrics(shift: Shift) -> dict[str, Column]:
        demand = F.col(shift.demand_column)
        capacity = ceil_div(demand, shift.length)
        supply = capacity * shift.length
        return {
            "demand": demand,
            "capacity": capacity,
            "slack": supply - demand,
            "utilization": F.try_divide(demand, supply),
            "within_bound": capacity <= F.col(shift.peak_column),
        }

    return unpivot_shifts(
        aggregate_shift_totals(load, skeleton), skeleton, build_metrics
    )


def _compute_shift_supply(
    shift: Shift, skeleton: Skeleton, capacities: Sequence[Column]
) -> Column:
    return weighted_sum([shift.shared_hours(other) for other in skeleton], capacities)


def _is_feasible(shift: Shift, skeleton: Skeleton) -> Column:
    """Check whether the shift's demand is met when every shift is staffed at its peak."""
    peaks = [F.col(other.peak_column) for other in skeleton]
    return _compute_shift_supply(shift, skeleton, peaks) >= F.col(shift.demand_column)
