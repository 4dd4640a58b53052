"""Evaluate the effect of safety buffers on the baseline plan. Hourly needs come from the unbuffered ``load``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.arithmetic import all_of, ceil_div, sum_if, sum_columns
from fleetwright.operators.forecast.riders import (
    DAY_KEY,
    SLOT_KEY,
    riders_with_buffer,
    workload,
)
from fleetwright.operators.staffing.coverage import compute_hourly_shortfalls
from fleetwright.operators.staffing.demand import (
    get_peak_need,
    in_shift,
    aggregate_needs_array,
)
from fleetwright.shifts import Skeleton


def evaluate_buffer_scenarios(
    load: DataFrame, skeleton: Skeleton, percents: Iterable[int]
) -> DataFrame:
    """Return the scheduled rider shifts, understaffed hours and remaining shortfall per warehouse and buffer."""
    plans = _aggregate_buffered_plans(skeleton, map(F.lit, percents))
    daily = (
        load.withColumn("workload", workload())
        .groupBy(*DAY_KEY)
        .agg(aggregate_needs_array(skeleton.hours), plans)
    )
    shortfalls = compute_hourly_shortfalls(skeleton)
    return (
        daily.select("warehouse", "needs", F.inline("plans"))
        .groupBy("warehouse", "buffer_percent")
        .agg(
            F.sum(sum_columns(map(F.col, skeleton.capacity_columns))).alias(
                "rider_shifts"
            ),
            F.sum(
                sum_columns((shortfall > 0).cast("int") for shortfall in shortfalls)
            ).alias("short_hours"),
            F.sum(sum_columns(shortfalls)).alias("shortfall"),
        )
    )


def find_max_safe_buffer_percent(load: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Find each day's highest ``buffer_percent`` (1-100) with no understaffed shift hour, or null if none exists.

    Capacities never decrease as the buffer gets stronger, which allows a coarse-to-fine search: one pass
    tries every tenth percent, and a second tries the ten values starting at the best of those. The load is
    read once and aggregated to distinct workloads per hour, and both passes reuse one shuffle of the result.
    """
    workload_counts = load.groupBy(*SLOT_KEY, workload().alias("workload")).agg(
        F.sum("copies").alias("copies")
    )
    workloads = workload_counts.repartition(*DAY_KEY)
    coarse_plans = _aggregate_buffered_plans(
        skeleton, [F.lit(percent) for percent in range(91, 0, -10)]
    )
    coarse_results = (
        workloads.withColumn("riders", F.ceil("workload"))
        .groupBy(*DAY_KEY)
        .agg(aggregate_needs_array(skeleton.hours), coarse_plans)
        .withColumns({shift.peak_column: get_peak_need(shift) for shift in skeleton})
        .withColumn("safe_percent", _find_first_safe_plan(skeleton)["buffer_percent"])
        .drop("needs", "plans")
    )
    fine_plans = _aggregate_buffered_plans(
        skeleton, [F.col("safe_percent") + step for step in reversed(range(10))]
    )
    fine_results = (
        workloads.join(coarse_results, list(DAY_KEY))
        .groupBy(coarse_results.columns)
        .agg(fine_plans)
    )
    best_plans = fine_results.select(
        *DAY_KEY, _find_first_safe_plan(skeleton).alias("best")
    ).select(*DAY_KEY, "best.*")
    rider_shifts = sum_columns(map(F.col, skeleton.capacity_columns))
    return best_plans.select(
        *DAY_KEY, "buffer_percent", rider_shifts.alias("rider_shifts")
    )


def _aggregate_buffered_plans(skeleton: Skeleton, percents: Iterable[Column]) -> Column:
    """Return an aggregate expression for ``plans``, an array of the baseline capacities under each buffer."""
    skeleton.require_disjoint()

    def build_plan(percent: Column) -> Column:
        riders = riders_with_buffer(percent / 100, F.col("workload")) * F.col("copies")
        capacities = (
            ceil_div(sum_if(in_shift(shift), riders), shift.length).alias(
                shift.capacity_column
            )
            for shift in skeleton
        )
        return F.struct(percent.alias("buffer_percent"), *capacities)

    return F.array(*map(build_plan, percents)).alias("plans")


def _find_first_safe_plan(skeleton: Skeleton) -> Column:
    """Return the first element of ``plans`` in which every shift's capacity covers its peak need."""

    def is_safe(plan: Column) -> Column:
        return all_of(
            plan[shift.capacity_column] >= F.col(shift.peak_column)
            for shift in skeleton
        )

    return F.get(F.filter("plans", is_safe), 0)
