"""Queries that validate shift skeletons and allocate riders based on total demand per shift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwright.operators.forecast.repairs import repair_inputs
from fleetwright.operators.forecast.riders import DAY_KEY, compute_rider_load
from fleetwright.operators.staffing import demand, skeletons
from fleetwright.operators.staffing.allocation import (
    allocate,
    allocate_disjoint_shifts,
    audit_plan,
)
from fleetwright.operators.staffing.roster import build_weekly_roster
from fleetwright.operators.staffing.views import diff_capacities, build_shift_view
from fleetwright.queries.defaults import BACK_TO_BACK, RELAY
from fleetwright.shifts import Skeleton
from fleetwright.sources.tables import SHIFT_SKELETONS_TABLE, read_planning_inputs

UNEQUAL_THIRDS = Skeleton([(0, 5), (6, 15), (16, 23)])
FULL_AND_HALF_DAYS = Skeleton([(8, 20), (8, 13), (14, 20)])
FIVE_OVERLAPPING_SHIFTS = Skeleton([(6, 13), (9, 14), (11, 18), (15, 22), (18, 23)])
STAGGERED = Skeleton((start, start + 3) for start in range(6, 21, 2))


def skeleton_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse user-entered shifts into hours and capacity column names, flagging errors that invalidate a skeleton."""
    return skeletons.validate_skeletons(SHIFT_SKELETONS_TABLE.read(spark, data_dir))


def shift_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid skeleton's pairwise shift overlaps and the groups of shifts that must be planned together."""
    return skeletons.compute_shift_overlap(skeleton_validation(spark, data_dir))


def shift_demand(
    spark: SparkSession, data_dir: str, skeleton: Skeleton = RELAY
) -> DataFrame:
    """Return total and peak rider demand per warehouse, day and shift."""
    return demand.shift_demand(
        compute_rider_load(*read_planning_inputs(spark, data_dir)), skeleton
    )


def allocate_disjoint(
    spark: SparkSession,
    data_dir: str,
    skeleton: Skeleton = UNEQUAL_THIRDS,
    buffer: float = 0.9,
) -> DataFrame:
    """Allocate riders to back-to-back shifts with a safety buffer and report their utilization."""
    return allocate_disjoint_shifts(
        compute_rider_load(*read_planning_inputs(spark, data_dir), buffer), skeleton
    )


def allocate_fewest_riders(
    spark: SparkSession, data_dir: str, skeleton: Skeleton = FULL_AND_HALF_DAYS
) -> DataFrame:
    """Return the minimum-cost plan for each warehouse day, breaking ties by lowest headcount."""
    plan = allocate(
        compute_rider_load(*read_planning_inputs(spark, data_dir)), skeleton
    )
    return plan.select(*DAY_KEY, *skeleton.capacity_columns, "headcount", "objective")


def allocation_check(
    spark: SparkSession, data_dir: str, skeleton: Skeleton = FULL_AND_HALF_DAYS
) -> DataFrame:
    """Compare supply with demand per shift in the minimum-cost plans and flag shifts that make a day infeasible."""
    return audit_plan(
        allocate(compute_rider_load(*read_planning_inputs(spark, data_dir)), skeleton),
        skeleton,
    )


def allocate_many_shifts(
    spark: SparkSession, data_dir: str, skeleton: Skeleton = FIVE_OVERLAPPING_SHIFTS
) -> DataFrame:
    """Compute the exact minimum-cost plan for heavily overlapping shifts, at any level of rider demand."""
    plan = allocate(
        compute_rider_load(*read_planning_inputs(spark, data_dir)), skeleton
    )
    return build_shift_view(plan, skeleton, "objective")


def allocate_near_optimal(
    spark: SparkSession, data_dir: str, skeleton: Skeleton = STAGGERED
) -> DataFrame:
    """Compute a fast approximate plan for many staggered shifts, within one rider per shift of the minimum cost."""
    plan = allocate(
        compute_rider_load(*read_planning_inputs(spark, data_dir)),
        skeleton,
        exact=False,
    )
    return build_shift_view(plan, skeleton, "objective")


def rider_roster(
    spark: SparkSession,
    data_dir: str,
    skeleton: Skeleton = RELAY,
    working_days: int = 6,
) -> DataFrame:
    """Build a weekly roster covering each warehouse's minimum-cost plan with the fewest riders, allowing for days off."""
    return build_weekly_roster(
        allocate(compute_rider_load(*read_planning_inputs(spark, data_dir)), skeleton),
        skeleton,
        working_days,
    )


def input_repair_impact(
    spark: SparkSession, data_dir: str, skeleton: Skeleton = BACK_TO_BACK
) -> DataFrame:
    """Return the shifts whose capacity changes after deduplicating the inputs and normalizing warehouse names."""
    raw_inputs = read_planning_inputs(spark, data_dir)
    old_plan, new_plan = (
        allocate_disjoint_shifts(compute_rider_load(*inputs), skeleton)
        for inputs in (raw_inputs, repair_inputs(*raw_inputs))
    )
    return diff_capacities(old_plan, new_plan)
