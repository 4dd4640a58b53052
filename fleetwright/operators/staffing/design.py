"""Select or design the best shift skeleton for each warehouse, given one row of hourly needs per day."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.functions.arithmetic import sum_columns
from fleetwright.operators.staffing.demand import get_peak_need, sum_needs
from fleetwright.operators.staffing.hourly import staff_fewest_paid_hours
from fleetwright.operators.staffing.skeletons import NamedSkeleton, for_each_skeleton
from fleetwright.shifts import HOURS_PER_DAY, InvalidSkeleton, Shift
from fleetwright.sources.scratch import materialize


def compute_skeleton_costs(
    needs: DataFrame, validated_skeletons: DataFrame
) -> DataFrame:
    """Return minimum paid hours covering all shift hours, and uncovered need, per warehouse and accepted skeleton."""
    all_hours = range(HOURS_PER_DAY)
    daily = materialize(
        needs.select("warehouse", "needs", sum_needs(all_hours).alias("total_need")),
        "hourly-needs",
    )

    def compute_daily_costs(candidate: NamedSkeleton) -> DataFrame:
        uncovered_need = sum_needs(
            hour for hour in all_hours if hour not in candidate.skeleton.hours
        )
        daily_plans = staff_fewest_paid_hours(daily, candidate.skeleton)
        cost_columns = (
            "paid_hours",
            uncovered_need.alias("uncovered_need"),
            "total_need",
        )
        return daily_plans.select(
            "warehouse", F.lit(candidate.name).alias("skeleton"), *cost_columns
        )

    return (
        for_each_skeleton(validated_skeletons, compute_daily_costs)
        .groupBy("warehouse", "skeleton")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("paid_hours", "uncovered_need", "total_need")
            )
        )
    )


def choose_skeletons(costs: DataFrame, max_uncovered_percent: int = 10) -> DataFrame:
    """Mark as ``chosen`` each warehouse's cheapest skeleton with uncovered need within ``max_uncovered_percent``."""
    is_eligible = (
        F.col("uncovered_need") * 100 <= F.col("total_need") * max_uncovered_percent
    )
    best = F.min(F.when(is_eligible, F.struct("paid_hours", "skeleton"))).over(
        Window.partitionBy("warehouse")
    )
    is_chosen = best["skeleton"].eqNullSafe(F.col("skeleton"))
    return costs.select(
        "warehouse",
        "skeleton",
        "paid_hours",
        "uncovered_need",
        is_chosen.alias("chosen"),
    )


def search_handovers(
    needs: DataFrame, opening_hours: Shift, allowed_lengths: range
) -> DataFrame:
    """Find each warehouse's lowest-cost split of the opening hours into three consecutive shifts.

    Each shift is staffed for its peak hour on each date. ``even_paid_hours`` is the cost of the
    most even split, for comparison. Ties are broken by the earliest handover times.
    """
    splits = (
        (
            Shift(opening_hours.start, second - 1),
            Shift(second, third - 1),
            Shift(third, opening_hours.end),
        )
        for second, third in combinations(opening_hours.hours[1:], 2)
    )
    valid_splits = [
        split
        for split in splits
        if all(shift.length in allowed_lengths for shift in split)
    ]
    if not valid_splits:
        raise InvalidSkeleton(
            f"no three shifts of the allowed lengths fill {opening_hours}"
        )
    most_even_split = min(
        valid_splits, key=lambda split: sum(shift.length**2 for shift in split)
    )

    def compute_paid_hours(split: Sequence[Shift]) -> Column:
        return sum_columns(F.col(shift.peak_column) * shift.length for shift in split)

    def build_sort_key(split: Sequence[Shift]) -> Column:
        return F.struct(
            compute_paid_hours(split), F.lit(split[1].start), F.lit(split[2].start)
        )

    shifts = sorted({shift for split in valid_splits for shift in split})
    peak_totals = needs.groupBy("warehouse").agg(
        *(F.sum(get_peak_need(s)).alias(s.peak_column) for s in shifts)
    )
    best_split = F.array_min(F.array(*map(build_sort_key, valid_splits)))
    return peak_totals.select(
        "warehouse",
        best_split.cast(
            "struct<paid_hours: bigint, second_start: int, third_start: int>"
        ).alias("best"),
        compute_paid_hours(most_even_split).alias("even_paid_hours"),
    ).select(
        "warehouse",
        "best.second_start",
        "best.third_start",
        "best.paid_hours",
        "even_paid_hours",
    )
