"""Minimize a warehouse's rider count when shifts can cross midnight."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.arithmetic import sum_columns
from fleetwright.functions.rules import first_match
from fleetwright.operators.staffing.demand import unpivot_shifts
from fleetwright.operators.staffing.hourly import (
    get_hours_not_covered_later,
    get_outermost_shifts,
)
from fleetwright.shifts import HOURS_PER_DAY, LAST_HOUR, InvalidSkeleton, Shift


def staff_across_midnight(needs: DataFrame, shifts: Sequence[Shift]) -> DataFrame:
    """Return one row per warehouse, ``shift_date`` and shift, with ``capacity`` and the warehouse's total.

    Shifts start on every date with needs and on the day before each. This uses the same greedy algorithm
    as ``hourly.staff_fewest_riders``, but overnight shifts make each date depend on the previous one, so
    a warehouse's dates are folded in order with ``F.aggregate``. The array holds one small entry per
    calendar date, regardless of the number of forecast rows.
    """
    _validate_shifts(shifts)
    prev_day_shifts = _offset_shifts(shifts, -1)
    next_day_shifts = _offset_shifts(shifts, 1)
    staffed_shifts = get_outermost_shifts([*prev_day_shifts, *shifts, *next_day_shifts])
    sorted_shifts = sorted(shifts)
    allocation_order = [*sorted(prev_day_shifts), *sorted_shifts]

    def compute_capacity(
        shift: Shift, two_day_needs: Column, capacities: Column
    ) -> Column:
        """Return the shift's capacity, given the ``capacities`` of the previous day and the current day so far."""
        earlier_shifts = allocation_order[: allocation_order.index(shift)]
        shortfalls = [
            two_day_needs[hour]
            - sum_columns(
                capacities[i]
                for i, other in enumerate(earlier_shifts)
                if hour in other.hours
            )
            for hour in get_hours_not_covered_later(
                shift, [other for other in staffed_shifts if other > shift]
            )
        ]
        return F.greatest(F.lit(0), *shortfalls)

    def append_day_plan(plans: Column, day: Column) -> Column:
        def append_shift_capacity(capacities: Column, shift_index: Column) -> Column:
            rules = [
                (shift_index == i, compute_capacity(shift, day["two_days"], capacities))
                for i, shift in enumerate(sorted_shifts)
                if shift in staffed_shifts
            ]
            return F.concat(capacities, F.array(first_match(rules, 0)))

        two_day_capacities = F.aggregate(
            F.lit(list(range(len(shifts)))),
            F.element_at(plans, -1),
            append_shift_capacity,
        )
        return F.concat(
            plans, F.array(F.slice(two_day_capacities, len(shifts) + 1, len(shifts)))
        )

    initial_plans = F.array(F.array_repeat(F.lit(0), len(shifts))).cast(
        "array<array<bigint>>"
    )
    warehouse_total = F.aggregate(
        F.flatten("plans"), F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    daily_plans = (
        _build_shift_dates(needs)
        .groupBy("warehouse")
        .agg(
            F.sort_array(F.collect_list(F.struct("shift_date", "two_days"))).alias(
                "days"
            )
        )
        .select(
            "warehouse",
            "days.shift_date",
            F.aggregate("days", initial_plans, append_day_plan).alias("plans"),
        )
        .withColumn("total_rider_shifts", warehouse_total)
        .withColumn("plan", F.slice("plans", 2, F.size("shift_date")))
        .select(
            "warehouse",
            "total_rider_shifts",
            F.inline(F.arrays_zip("shift_date", "plan")),
        )
    )
    return unpivot_shifts(
        daily_plans,
        shifts,
        lambda shift: {
            "capacity": F.col("plan")[sorted_shifts.index(shift)],
            "total_rider_shifts": F.col("total_rider_shifts"),
        },
        keep=["warehouse", "shift_date"],
    )


def _build_shift_dates(needs: DataFrame) -> DataFrame:
    """Return each shift start date with ``two_days``, the hourly needs of that date and the next.

    The first date after a gap has no needs of its own, so capacities carried across the gap are unused.
    """
    zero_needs = F.array_repeat(F.lit(0).cast("long"), HOURS_PER_DAY)

    def get_needs_at_offset(day_offset: int) -> Column:
        return F.coalesce(
            F.first(
                F.when(F.col("ahead") == day_offset, F.col("needs")), ignorenulls=True
            ),
            zero_needs,
        )

    return (
        needs.repartition("warehouse")
        .withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy("warehouse", F.date_sub("forecast_date", "ahead").alias("shift_date"))
        .agg(F.concat(get_needs_at_offset(0), get_needs_at_offset(1)).alias("two_days"))
    )


def _offset_shifts(shifts: Sequence[Shift], days: int) -> list[Shift]:
    return [
        Shift(shift.start + days * HOURS_PER_DAY, shift.end + days * HOURS_PER_DAY)
        for shift in shifts
    ]


def _validate_shifts(shifts: Sequence[Shift]) -> None:
    if not shifts or len({shift.start for shift in shifts}) < len(shifts):
        raise InvalidSkeleton("give one or more shifts, each with its own start hour")
    for shift in shifts:
        if not (0 <= shift.start <= LAST_HOUR and 1 <= shift.length <= HOURS_PER_DAY):
            raise InvalidSkeleton(
                f"shift {shift} must start within the day and last 1 to 24 hours"
            )
