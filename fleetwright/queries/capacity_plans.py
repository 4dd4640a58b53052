"""Queries that run the planning jobs on a data directory. Each saves its outputs and returns the main one."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetwright.operators.forecast.revisions import apply_revisions
from fleetwright.operators.forecast.riders import DAY_KEY
from fleetwright.plans import capacity
from fleetwright.plans.revisions import StoredPlan
from fleetwright.plans.sheets import plan_from_sheets
from fleetwright.queries.defaults import ALL_DAY, BACK_TO_BACK, RELAY
from fleetwright.shifts import Skeleton
from fleetwright.sources import tables
from fleetwright.sources.scratch import make_scratch_path

OVERLAPPING_MIDDAY_SHIFTS = Skeleton([(8, 15), (12, 19)])
FIRST_RUN_END_DATE = date(2024, 1, 17)


def capacity_plan_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skeleton: Skeleton = RELAY,
) -> DataFrame:
    """Run the full planning job and save the minimum-cost shift allocation as a summary and hourly details."""
    input_paths = tables.ORDER_FORECAST_TABLE.path(
        data_dir
    ), tables.UTILIZATION_TABLE.path(data_dir)
    return capacity.plan_capacity(
        spark, *input_paths, output_dir or make_scratch_path(spark, "plan"), skeleton
    ).summary


def capacity_plan_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skeleton: Skeleton = BACK_TO_BACK,
) -> DataFrame:
    """Save each warehouse's hourly orders and riders with its shift capacities, partitioned by date."""
    inputs = tables.read_planning_inputs(spark, data_dir)
    return capacity.refresh_details(
        *inputs, output_dir or make_scratch_path(spark, "plan"), skeleton
    )


def capacity_details_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skeleton: Skeleton = BACK_TO_BACK,
) -> DataFrame:
    """Export the hourly details as CSV files for planners, with one directory per date."""
    output_dir = output_dir or make_scratch_path(spark, "plan")
    return capacity.export_details(
        capacity_plan_details(spark, data_dir, output_dir, skeleton), output_dir
    )


def capacity_plan_from_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skeleton: Skeleton = OVERLAPPING_MIDDAY_SHIFTS,
) -> DataFrame:
    """Run the planning job directly on the uploaded sheets."""
    sheets = tables.INPUT_SHEETS_TABLE.read(spark, data_dir)
    return plan_from_sheets(
        sheets, output_dir or make_scratch_path(spark, "plan"), skeleton
    ).summary


def capacity_plan_all_skeletons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the planning job for every valid skeleton that planners entered."""
    saved = capacity.plan_every_skeleton(
        *tables.read_planning_inputs(spark, data_dir),
        tables.SHIFT_SKELETONS_TABLE.read(spark, data_dir),
        output_dir or make_scratch_path(spark, "plan"),
    )
    return saved.plans.select("skeleton", *DAY_KEY, "shift_no", "capacity", "objective")


def capacity_plan_by_city(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan all warehouses in one run, using the skeleton assigned to each warehouse's city."""
    saved = capacity.plan_by_city(
        *tables.read_planning_inputs(spark, data_dir),
        tables.SHIFT_SKELETONS_TABLE.read(spark, data_dir),
        tables.CITY_SKELETONS_TABLE.read(spark, data_dir),
        output_dir or make_scratch_path(spark, "plan"),
    )
    return saved.plan.select(
        *DAY_KEY, "shift_no", "city", "skeleton", "capacity", "objective"
    )


def capacity_plan_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skeleton: Skeleton = ALL_DAY,
    stop_after: date = FIRST_RUN_END_DATE,
) -> DataFrame:
    """Plan and save the dates through ``stop_after``, then resume the job for the remaining dates."""
    job_args = (
        *tables.read_planning_inputs(spark, data_dir),
        output_dir or make_scratch_path(spark, "plan"),
        skeleton,
    )
    capacity.plan_remaining_dates(*job_args, through=stop_after)
    return capacity.plan_remaining_dates(*job_args).drop("objective")


def replan_after_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skeleton: Skeleton = BACK_TO_BACK,
) -> DataFrame:
    """Save a plan, update it with the forecast revisions, and return the shifts whose capacity changed."""
    forecast, utilization = tables.read_planning_inputs(spark, data_dir)
    revisions = tables.REVISIONS_TABLE.read(spark, data_dir)
    stored_plan = StoredPlan(
        utilization, output_dir or make_scratch_path(spark, "plan"), skeleton
    )
    stored_plan.plan(forecast)
    return stored_plan.replan(apply_revisions(forecast, revisions), revisions)
