"""Capacity planning jobs that build and save shift plans from forecast and productivity data."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.text import sanitize_folder_name
from fleetwright.operators.common.joins import lookup_join
from fleetwright.operators.forecast.riders import (
    DAY_KEY,
    compute_rider_load,
    filter_valid_forecast,
)
from fleetwright.operators.staffing import network
from fleetwright.operators.staffing.allocation import allocate, audit_plan
from fleetwright.operators.staffing.demand import (
    aggregate_needs_array,
    aggregate_shift_totals,
)
from fleetwright.operators.staffing.hourly import staff_fewest_paid_hours
from fleetwright.operators.staffing.skeletons import validate_skeletons
from fleetwright.operators.staffing.views import build_detail_view, build_summary_view
from fleetwright.shifts import ShiftLike, Skeleton
from fleetwright.sources import files
from fleetwright.sources.job_folder import ensure_job_folder
from fleetwright.sources.outputs import overwrite_csv, overwrite_parquet
from fleetwright.sources.partitioned_table import PartitionedTable, ResumableTable
from fleetwright.sources.planning_inputs import read_forecast, read_utilization
from fleetwright.sources.scratch import materialize

logger = logging.getLogger(__name__)

DATES_PER_BATCH = 14

# Approximate row limit of spreadsheet applications.
MAX_SPREADSHEET_ROWS = 1_000_000


class SavedPlan(NamedTuple):
    """The saved outputs of a planning run."""

    summary: DataFrame
    details: DataFrame
    infeasible: DataFrame
    rejected_rows: DataFrame

    def day_report(self) -> DataFrame:
        """Return the summary with each day's ``total_orders``, ``rider_hours`` and count of ``rejected_rows``."""
        day_keys = ["EW", "Date"]
        details_by_day = self.details.withColumnRenamed("Warehouse", "EW").groupBy(
            day_keys
        )
        totals = details_by_day.agg(
            F.sum("ForecastedOrders").alias("total_orders"),
            F.sum("Riders").alias("rider_hours"),
        )
        rejected_counts = (
            self.rejected_rows.groupBy(*DAY_KEY)
            .count()
            .toDF(*day_keys, "rejected_rows")
        )
        return (
            totals.join(rejected_counts, day_keys, "left")
            .fillna({"rejected_rows": 0})
            .join(self.summary, day_keys)
        )


class SavedSkeletonPlans(NamedTuple):
    """The plans for all accepted skeletons and the invalid shifts of the rejected ones."""

    plans: DataFrame
    rejected_skeletons: DataFrame


class SavedCityPlan(NamedTuple):
    """The network-wide plan and the warehouses excluded from it."""

    plan: DataFrame
    unplanned_warehouses: DataFrame


def plan_capacity(
    spark: SparkSession,
    forecast_path: str,
    utilization_path: str,
    output_dir: str,
    shifts: Iterable[ShiftLike],
    buffer: float = 1.0,
    every_hour: bool = False,
) -> SavedPlan:
    """Compute the minimum-cost shift capacities for every warehouse day and overwrite four outputs.

    ``summary`` has one row per day. ``details`` has the hourly rows, partitioned by date. ``infeasible``
    lists the shifts that leave a day without a plan, and ``rejected_rows`` the input rows that can't be
    planned. Invalid shifts, an invalid buffer and missing input columns raise an error before anything
    is written.

    With ``every_hour``, each shift hour must also be fully covered, and the objective is paid hours.
    """
    skeleton = Skeleton(shifts)
    forecast, invalid_forecast = read_forecast(spark, forecast_path)
    utilization, invalid_utilization = read_utilization(spark, utilization_path)
    rejected = invalid_forecast.withColumn("input", F.lit("forecast")).unionByName(
        invalid_utilization.withColumn("input", F.lit("utilization")),
        allowMissingColumns=True,
    )
    allocate_fn = _cover_every_hour if every_hour else allocate
    plan = materialize(
        allocate_fn(compute_rider_load(forecast, utilization, buffer), skeleton),
        "day-plans",
    )
    summary = build_summary_view(plan, skeleton).orderBy("Date", "EW")
    details = build_detail_view(forecast, utilization, plan, skeleton, buffer)
    infeasible = audit_plan(plan.filter(F.col("objective").isNull()), skeleton).filter(
        ~F.col("reachable")
    )
    return SavedPlan(
        overwrite_parquet(summary, output_dir, "summary"),
        overwrite_parquet(details, output_dir, "details", partition_by="Date"),
        overwrite_parquet(
            infeasible.select(*DAY_KEY, "start_hour", "end_hour", "demand"),
            output_dir,
            "infeasible",
        ),
        overwrite_parquet(
            rejected.select("input", *DAY_KEY, "unfit_column", "cells"),
            output_dir,
            "rejected_rows",
        ),
    )


def export_details(
    details: DataFrame, output_dir: str, rows_per_file: int = MAX_SPREADSHEET_ROWS
) -> DataFrame:
    """Overwrite the ``details_csv`` partitions for the dates in the saved ``details`` and return the full export.

    The export is partitioned by date, read back as ``export_name``. A warehouse's rows are contiguous and
    sorted by hour. They stay in one file unless they exceed ``rows_per_file``, in which case they span several.
    """
    day_keys = ["Date", "Warehouse"]
    oversized_days = materialize(
        details.groupBy(day_keys).count().filter(F.col("count") > rows_per_file),
        "long-days",
    )
    export_df = lookup_join(details, oversized_days, day_keys, "left").select(
        *details.columns,
        F.col("Date").cast("string").alias("export_name"),
        F.when(
            F.col("count").isNotNull(), F.struct("Hour", F.spark_partition_id())
        ).alias("_piece"),
    )
    partitioned_df = export_df.repartitionByRange(
        "export_name", "Warehouse", "_piece"
    ).drop("_piece")
    sorted_df = partitioned_df.sortWithinPartitions("export_name", "Warehouse", "Hour")
    return overwrite_csv(
        sorted_df, output_dir, "details_csv", partition_by="export_name"
    )


def refresh_details(
    forecast: DataFrame,
    utilization: DataFrame,
    output_dir: str,
    skeleton: Skeleton,
    buffer: float = 1.0,
) -> DataFrame:
    """Overwrite the ``details`` partitions for dates with plannable ``forecast`` rows and return the full table."""
    plan = materialize(
        allocate(compute_rider_load(forecast, utilization, buffer), skeleton),
        "day-plans",
    )
    details = build_detail_view(forecast, utilization, plan, skeleton, buffer)
    table = PartitionedTable(
        forecast.sparkSession,
        files.join_path(output_dir, "details"),
        details.schema,
        "Date",
    )
    table.replace_partitions(details)
    return table.read()


def plan_remaining_dates(
    forecast: DataFrame,
    utilization: DataFrame,
    output_dir: str,
    skeleton: Skeleton,
    buffer: float = 1.0,
    through: date = date.max,
    dates_per_step: int = DATES_PER_BATCH,
) -> DataFrame:
    """Plan the unprocessed dates up to and including ``through``, in order, and return the saved summary.

    ``daily_summary`` is partitioned by date. An interruption loses at most the current batch. Resuming
    with different shifts or a different buffer raises an error.
    """

    def build_summary(df: DataFrame) -> DataFrame:
        return build_summary_view(
            allocate(compute_rider_load(df, utilization, buffer), skeleton), skeleton
        )

    spark = forecast.sparkSession
    schema = build_summary(forecast).schema
    path = ensure_job_folder(
        spark, output_dir, "daily_summary", shifts=skeleton, buffer=float(buffer)
    )
    table = ResumableTable(spark, path, schema, "Date")
    dates = {
        day
        for (day,) in filter_valid_forecast(forecast)
        .select("forecast_date")
        .distinct()
        .collect()
    }
    remaining_dates = sorted(
        day for day in dates - table.finished_dates() if day <= through
    )
    for batch in batched(remaining_dates, dates_per_step):
        table.save_dates(
            build_summary(forecast.filter(F.col("forecast_date").isin(*batch))), batch
        )
        logger.info("saved the dates from %s to %s in %s", batch[0], batch[-1], path)
    return table.read()


def plan_every_skeleton(
    forecast: DataFrame,
    utilization: DataFrame,
    raw_skeletons: DataFrame,
    output_dir: str,
    buffer: float = 1.0,
) -> SavedSkeletonPlans:
    """Write each accepted skeleton's plan to its own partition of ``plans`` and list the rejected shifts.

    Skeleton names are free text and may not be valid folder names, so the original is kept in ``skeleton_name``.
    """
    validated_skeletons = validate_skeletons(raw_skeletons)
    plans = network.allocate_per_skeleton(
        compute_rider_load(forecast, utilization, buffer), validated_skeletons
    )
    output_df = plans.withColumns(
        {
            "skeleton": sanitize_folder_name(F.col("skeleton")),
            "skeleton_name": F.col("skeleton"),
        }
    )
    saved_plans = overwrite_parquet(
        output_df, output_dir, "plans", partition_by="skeleton"
    )
    rejected = validated_skeletons.filter(F.col("problem").isNotNull()).select(
        "skeleton", "shift_no", "problem"
    )
    return SavedSkeletonPlans(
        saved_plans.withColumn("skeleton", F.col("skeleton_name")).select(
            plans.columns
        ),
        overwrite_parquet(rejected, output_dir, "rejected_skeletons"),
    )


def plan_by_city(
    forecast: DataFrame,
    utilization: DataFrame,
    raw_skeletons: DataFrame,
    city_skeletons: DataFrame,
    output_dir: str,
    buffer: float = 1.0,
) -> SavedCityPlan:
    """Plan each warehouse under its city's skeleton, and list those with demand but no valid skeleton."""
    referenced_skeletons = raw_skeletons.join(city_skeletons, "skeleton", "left_semi")
    validated_skeletons = materialize(
        validate_skeletons(referenced_skeletons), "skeletons"
    )
    assignments = network.assign_skeletons(
        utilization, city_skeletons, validated_skeletons
    )
    plan, unplanned = network.allocate_as_assigned(
        compute_rider_load(forecast, utilization, buffer),
        validated_skeletons,
        assignments,
    )
    return SavedCityPlan(
        overwrite_parquet(plan, output_dir, "city_plan"),
        overwrite_parquet(unplanned, output_dir, "unplanned_warehouses"),
    )


def _cover_every_hour(load: DataFrame, skeleton: Skeleton) -> DataFrame:
    daily_needs = aggregate_shift_totals(
        load, skeleton, aggregate_needs_array(skeleton.hours)
    )
    return staff_fewest_paid_hours(daily_needs, skeleton).withColumnRenamed(
        "paid_hours", "objective"
    )
