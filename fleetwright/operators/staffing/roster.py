"""Convert shift capacities into each warehouse's weekly crew size and rider assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.functions.arithmetic import ceil_div
from fleetwright.operators.staffing.views import build_shift_view
from fleetwright.shifts import Skeleton


def build_weekly_roster(
    plan: DataFrame, skeleton: Skeleton, working_days: int
) -> DataFrame:
    """Return one row per planned day and shift, with the weekly ``crew`` size and the assigned rider range.

    A rider works at most one shift per date and ``working_days`` from Monday to Sunday. The crew must
    therefore cover both the busiest date and the week's total shifts at that many days each. This lower
    bound is sufficient because shifts are assigned round-robin. Riders are numbered from 1; a shift's range
    runs from ``first_rider`` to ``last_rider``, wrapping around to 1 after the crew's last rider.

    A day without a feasible plan has null capacities and riders. Its week is marked as not ``fully_planned``,
    because the crew then only covers the other days.
    """
    if not 1 <= working_days <= 7:
        raise ValueError(f"a rider works 1 to 7 days a week, not {working_days}")
    capacity = F.col("capacity")
    crew_size = F.col("crew")
    cumulative_capacity = F.col("dealt")
    week_window = Window.partitionBy("warehouse", "week_start")
    running_window = week_window.orderBy(
        "forecast_date", "start_hour", "end_hour"
    ).rowsBetween(Window.unboundedPreceding, 0)
    return (
        build_shift_view(plan, skeleton, "headcount", with_end_hour=True)
        .withColumn(
            "week_start", F.date_sub("forecast_date", F.weekday("forecast_date"))
        )
        .withColumns(
            {
                "crew": F.greatest(
                    F.max("headcount").over(week_window),
                    ceil_div(F.sum(capacity).over(week_window), working_days),
                ),
                "fully_planned": F.bool_and(capacity.isNotNull()).over(week_window),
                "dealt": F.sum(capacity).over(running_window),
            }
        )
        .select(
            "warehouse",
            "week_start",
            "crew",
            "fully_planned",
            "forecast_date",
            "start_hour",
            "end_hour",
            "capacity",
            F.when(
                capacity > 0, (cumulative_capacity - capacity) % crew_size + 1
            ).alias("first_rider"),
            F.when(capacity > 0, (cumulative_capacity - 1) % crew_size + 1).alias(
                "last_rider"
            ),
        )
    )
