"""Hourly staffing queries: coverage analysis and allocations that eliminate hourly shortfalls."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetwright.operators.forecast.riders import (
    compute_rider_load,
    get_warehouse_cities,
)
from fleetwright.operators.staffing import buffers, coverage, design, hourly
from fleetwright.operators.staffing.demand import (
    compute_hourly_needs,
    aggregate_shift_totals,
)
from fleetwright.operators.staffing.fleet import allocate_pooled_fleet
from fleetwright.operators.staffing.overnight import staff_across_midnight
from fleetwright.operators.staffing.skeletons import validate_skeletons
from fleetwright.operators.staffing.transfers import transfer_idle_riders
from fleetwright.operators.staffing.views import build_shift_view
from fleetwright.operators.staffing.waiting import compute_queue_waits
from fleetwright.queries.defaults import ALL_DAY, BACK_TO_BACK
from fleetwright.shifts import HOURS_PER_DAY, Shift, Skeleton
from fleetwright.sources.tables import (
    SHIFT_SKELETONS_TABLE,
    UTILIZATION_TABLE,
    read_planning_inputs,
)

SIX_OVERLAPPING_SHIFTS = Skeleton(
    [(6, 11), (8, 15), (10, 17), (12, 19), (16, 23), (18, 21)]
)
DAY_AND_NIGHT = (
    Shift(6, 13),
    Shift(12, 19),
    Shift(18, HOURS_PER_DAY + 1),
    Shift(23, HOURS_PER_DAY + 7),
)
OPENING_HOURS = Shift(6, 23)
SHIFT_LENGTHS = range(4, 10)
BUFFER_PERCENTS = (100, 95, 90, 80, 70)


def hourly_coverage(
    spark: SparkSession, data_dir: str, skeleton: Skeleton = BACK_TO_BACK
) -> DataFrame:
    """Compute the hourly shortfall and idle riders for a plan sized to each shift's total demand."""
    return coverage.compute_hourly_coverage(
        _load_hourly_needs(spark, data_dir), skeleton
    )


def undersupply_spells(
    spark: SparkSession, data_dir: str, skeleton: Skeleton = ALL_DAY
) -> DataFrame:
    """Find intervals of consecutive hours in which a warehouse is understaffed."""
    return coverage.find_undersupply_intervals(
        hourly_coverage(spark, data_dir, skeleton)
    )


def order_wait_simulation(
    spark: SparkSession, data_dir: str, skeleton: Skeleton = ALL_DAY
) -> DataFrame:
    """Simulate queueing of unmet demand and return each day's on-time workload and wait times."""
    return compute_queue_waits(hourly_coverage(spark, data_dir, skeleton))


def rider_transfers(
    spark: SparkSession, data_dir: str, skeleton: Skeleton = BACK_TO_BACK
) -> DataFrame:
    """Compute hourly transfers of idle riders to understaffed warehouses in the same city."""
    cities = get_warehouse_cities(UTILIZATION_TABLE.read(spark, data_dir))
    return transfer_idle_riders(
        _load_hourly_needs(spark, data_dir, skeleton.hours), cities, skeleton
    )


def city_capacity_rollup(
    spark: SparkSession, data_dir: str, skeleton: Skeleton = BACK_TO_BACK
) -> DataFrame:
    """Aggregate planned riders and utilization by city, by date and for the whole network."""
    forecast, utilization = read_planning_inputs(spark, data_dir)
    shift_totals = aggregate_shift_totals(
        compute_rider_load(forecast, utilization), skeleton
    )
    return coverage.compute_city_rollup(
        shift_totals, get_warehouse_cities(utilization), skeleton
    )


def buffer_scenarios(
    spark: SparkSession,
    data_dir: str,
    skeleton: Skeleton = BACK_TO_BACK,
    percents: Sequence[int] = BUFFER_PERCENTS,
) -> DataFrame:
    """Compute scheduled riders and remaining shortfall per warehouse for each safety buffer."""
    return buffers.evaluate_buffer_scenarios(
        compute_rider_load(*read_planning_inputs(spark, data_dir)), skeleton, percents
    )


def safe_buffer_search(
    spark: SparkSession, data_dir: str, skeleton: Skeleton = BACK_TO_BACK
) -> DataFrame:
    """Find the highest buffer percent (smallest margin) with no hourly shortfall, per warehouse and date."""
    return buffers.find_max_safe_buffer_percent(
        compute_rider_load(*read_planning_inputs(spark, data_dir)), skeleton
    )


def allocate_hourly_disjoint(
    spark: SparkSession, data_dir: str, skeleton: Skeleton = BACK_TO_BACK
) -> DataFrame:
    """Staff back-to-back shifts for peak demand and report the extra riders versus staffing to shift totals."""
    return hourly.staff_to_peaks(
        _load_hourly_needs(spark, data_dir, skeleton.hours), skeleton
    )


def allocate_hourly_overlap(
    spark: SparkSession, data_dir: str, skeleton: Skeleton = SIX_OVERLAPPING_SHIFTS
) -> DataFrame:
    """Minimize headcount across overlapping shifts while meeting demand in every working hour."""
    plan = hourly.staff_fewest_riders(
        _load_hourly_needs(spark, data_dir, skeleton.hours), skeleton
    )
    return build_shift_view(plan, skeleton, "headcount")


def allocate_fewest_paid_hours(
    spark: SparkSession, data_dir: str, skeleton: Skeleton = SIX_OVERLAPPING_SHIFTS
) -> DataFrame:
    """Minimize paid hours while meeting demand in every working hour, for riders paid by the hour."""
    plan = hourly.staff_fewest_paid_hours(
        _load_hourly_needs(spark, data_dir, skeleton.hours), skeleton
    )
    return build_shift_view(plan, skeleton, "paid_hours", with_end_hour=True)


def allocate_overnight(
    spark: SparkSession, data_dir: str, shifts: Sequence[Shift] = DAY_AND_NIGHT
) -> DataFrame:
    """Minimize headcount for 24-hour service with shifts that cross midnight."""
    return staff_across_midnight(_load_hourly_needs(spark, data_dir), shifts)


def fleet_limited_allocation(
    spark: SparkSession,
    data_dir: str,
    skeleton: Skeleton = BACK_TO_BACK,
    fleet_percent: int = 90,
) -> DataFrame:
    """Allocate each city's reduced fleet across its warehouses to minimize total shortfall."""
    cities = get_warehouse_cities(UTILIZATION_TABLE.read(spark, data_dir))
    return allocate_pooled_fleet(
        _load_hourly_needs(spark, data_dir, skeleton.hours),
        cities,
        skeleton,
        fleet_percent,
    )


def skeleton_choice(
    spark: SparkSession, data_dir: str, uncovered_percent: int = 10
) -> DataFrame:
    """Compute each valid skeleton's cost per warehouse and choose the cheapest that meets the coverage threshold."""
    costs = design.compute_skeleton_costs(
        _load_hourly_needs(spark, data_dir),
        validate_skeletons(SHIFT_SKELETONS_TABLE.read(spark, data_dir)),
    )
    return design.choose_skeletons(costs, uncovered_percent)


def shift_design_search(
    spark: SparkSession,
    data_dir: str,
    opening_hours: Shift = OPENING_HOURS,
    lengths: range = SHIFT_LENGTHS,
) -> DataFrame:
    """Find the two handover hours that cover each warehouse's demand with the fewest paid hours."""
    return design.search_handovers(
        _load_hourly_needs(spark, data_dir, opening_hours.hours), opening_hours, lengths
    )


def _load_hourly_needs(
    spark: SparkSession, data_dir: str, hours: Collection[int] = range(HOURS_PER_DAY)
) -> DataFrame:
    return compute_hourly_needs(
        compute_rider_load(*read_planning_inputs(spark, data_dir)), hours
    )
