"""Staff shifts so that no hour has a shortfall. All functions take one row of hourly needs per day."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.arithmetic import sum_columns, weighted_sum
from fleetwright.operators.forecast.riders import DAY_KEY
from fleetwright.operators.staffing.coverage import compute_baseline_capacity
from fleetwright.operators.staffing.covering import (
    CoveringProblem,
    build_duty_matrix,
    solve,
)
from fleetwright.operators.staffing.demand import (
    get_peak_need,
    slice_shift_needs,
    unpivot_shifts,
)
from fleetwright.shifts import Shift, Skeleton


def staff_to_peaks(needs: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Staff each disjoint shift to its peak hourly need and report the extra riders over the baseline plan."""
    skeleton.require_disjoint()

    def build_measures(shift: Shift) -> dict[str, Column]:
        peak = get_peak_need(shift)
        baseline = compute_baseline_capacity(shift)
        return {
            "capacity": peak,
            "peak_hour": (
                F.array_position(slice_shift_needs(shift), peak) + (shift.start - 1)
            ).cast("int"),
            "total_rule_capacity": baseline,
            "extra_riders": peak - baseline,
        }

    return unpivot_shifts(needs, skeleton, build_measures)


def staff_fewest_riders(needs: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Return one row per day with a capacity column per shift and the minimum ``headcount``.

    A greedy pass through the day assigns each hour's shortfall to the covering shift that ends last,
    since the added riders can only help later hours. Each capacity thus depends only on the earlier ones.
    """
    staffed_shifts = get_outermost_shifts(skeleton)
    plan = needs.withColumns(
        {shift.capacity_column: F.lit(0).cast("long") for shift in skeleton}
    )
    for i, shift in enumerate(staffed_shifts):
        shortfalls = [
            F.col("needs")[hour]
            - sum_columns(
                F.col(earlier.capacity_column)
                for earlier in staffed_shifts[:i]
                if hour in earlier.hours
            )
            for hour in get_hours_not_covered_later(shift, staffed_shifts[i + 1 :])
        ]
        plan = plan.withColumn(shift.capacity_column, F.greatest(F.lit(0), *shortfalls))
    headcount = sum_columns(map(F.col, skeleton.capacity_columns))
    return plan.select(
        *DAY_KEY, *skeleton.capacity_columns, headcount.alias("headcount")
    )


def staff_fewest_paid_hours(needs: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Add one capacity column per shift and the minimum ``paid_hours``."""
    capacities = [F.col("plan")[i] for i in range(len(skeleton))]
    paid_hours = weighted_sum([shift.length for shift in skeleton], capacities)
    return (
        needs.withColumn("plan", _minimize_paid_hours(skeleton))
        .withColumns(
            {
                **dict(zip(skeleton.capacity_columns, capacities)),
                "paid_hours": paid_hours,
            }
        )
        .drop("plan")
    )


def _minimize_paid_hours(skeleton: Skeleton) -> Column:
    """Return the capacities, in skeleton order, that cover every shift hour with the fewest rider-hours."""
    problems = [
        CoveringProblem(
            shifts=group,
            supply=build_duty_matrix(group),
            cost=np.array([shift.length for shift in group]),
            demand=[get_peak_need(segment) for segment in group.stretches()],
            limit=[get_peak_need(shift) for shift in group],
        )
        for group in skeleton.linked_groups()
    ]
    return solve(skeleton, problems, F.lit(True))


def get_outermost_shifts(shifts: Iterable[Shift]) -> list[Shift]:
    """Return the shifts not contained in any other, sorted so that both start and end hours increase."""
    shifts = sorted(shifts)
    return [
        shift
        for shift in shifts
        if not any(
            other != shift and other.shared_hours(shift) == shift.length
            for other in shifts
        )
    ]


def get_hours_not_covered_later(
    shift: Shift, later_shifts: Sequence[Shift]
) -> list[int]:
    """Return the hours of ``shift`` that none of ``later_shifts`` covers."""
    return [
        hour
        for hour in shift.hours
        if not any(hour in other.hours for other in later_shifts)
    ]
