"""Reporting views of a plan. The summary and detail views use planner-facing column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.operators.common.joins import lookup_join
from fleetwright.operators.forecast.riders import (
    DAY_KEY,
    get_productivity_targets,
    riders_with_buffer,
    filter_valid_forecast,
)
from fleetwright.operators.staffing.demand import in_shift, unpivot_shifts
from fleetwright.shifts import Shift, Skeleton


def build_shift_view(
    plan: DataFrame, skeleton: Skeleton, daily_metric: str, with_end_hour: bool = False
) -> DataFrame:
    """Return one row per day and shift, with its ``capacity`` and the column named by ``daily_metric``.

    Set ``with_end_hour`` to distinguish shifts that share a start hour.
    """

    def build_measures(shift: Shift) -> dict[str, Column]:
        extra_columns = {"end_hour": F.lit(shift.end)} if with_end_hour else {}
        return {
            **extra_columns,
            "capacity": F.col(shift.capacity_column),
            daily_metric: F.col(daily_metric),
        }

    return unpivot_shifts(plan, skeleton, build_measures)


def diff_capacities(old_plan: DataFrame, new_plan: DataFrame) -> DataFrame:
    """Return the shifts whose ``capacity`` differs between two plans; it is null where a plan lacks the day."""
    join_keys = [*DAY_KEY, "start_hour"]
    old_plan = old_plan.select(*join_keys, F.col("capacity").alias("old_capacity"))
    new_plan = new_plan.select(*join_keys, F.col("capacity").alias("new_capacity"))
    return old_plan.join(new_plan, join_keys, "full").filter(
        ~F.col("old_capacity").eqNullSafe(F.col("new_capacity"))
    )


def build_summary_view(plan: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Return one row per warehouse (``EW``) and ``Date``, with one capacity column per shift."""
    return plan.select(
        F.col("warehouse").alias("EW"),
        F.col("forecast_date").alias("Date"),
        *skeleton.capacity_columns,
        "objective",
    )


def build_detail_view(
    forecast: DataFrame,
    utilization: DataFrame,
    plan: DataFrame,
    skeleton: Skeleton,
    buffer: float = 1.0,
) -> DataFrame:
    """Return orders and riders per forecast-productivity pair, with the capacities of the shifts covering its hour.

    A shift hour without a pair gets a row with null orders and riders. The plan's ``hours_seen`` bitmask
    identifies those hours, which avoids a full outer join. Productivity is joined to the plan first, so the
    much larger forecast is joined only once. Rows are sorted by date, warehouse and hour.
    """
    capacities = plan.select(*DAY_KEY, *skeleton.capacity_columns, "hours_seen")
    targets = lookup_join(
        capacities, get_productivity_targets(utilization), ["warehouse"]
    )
    forecast_hours = lookup_join(
        filter_valid_forecast(forecast), targets, DAY_KEY
    ).withColumn("riders", riders_with_buffer(buffer))
    missing_hours = capacities.withColumn(
        "forecast_hour", F.explode(F.lit(skeleton.hours))
    ).filter(F.bit_get("hours_seen", "forecast_hour") == 0)
    details = forecast_hours.unionByName(
        missing_hours, allowMissingColumns=True
    ).select(
        F.col("forecast_hour").alias("Hour"),
        F.col("forecast_date").alias("Date"),
        F.col("warehouse").alias("Warehouse"),
        F.col("forecasted_orders").alias("ForecastedOrders"),
        F.col("riders").alias("Riders"),
        *(
            F.when(in_shift(shift), F.col(shift.capacity_column)).alias(
                shift.capacity_column
            )
            for shift in skeleton
        ),
    )
    # Salt the sort key so that a skewed hour can span several range partitions.
    salted_details = details.withColumn("_origin", F.spark_partition_id())
    return salted_details.orderBy("Date", "Warehouse", "Hour", "_origin").drop(
        "_origin"
    )
