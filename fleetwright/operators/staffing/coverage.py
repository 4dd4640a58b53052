"""Compare the *baseline plan* with hourly needs.

The baseline plan sets the capacity of each shift in a disjoint skeleton to its total need divided by its
length, rounded up. This meets every shift's total demand but can leave individual hours understaffed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.functions.arithmetic import ceil_div, excess, sum_if, sum_columns
from fleetwright.functions.rules import first_match
from fleetwright.operators.common.joins import lookup_join
from fleetwright.operators.forecast.riders import DAY_KEY, SLOT_KEY
from fleetwright.operators.staffing.demand import in_shift, sum_needs
from fleetwright.shifts import HOURS_PER_DAY, Shift, Skeleton


def compute_baseline_capacity(shift: Shift) -> Column:
    """Return the shift's baseline capacity for a row of hourly needs."""
    return ceil_div(sum_needs(shift.hours), shift.length)


def compute_hourly_shortfalls(skeleton: Skeleton) -> list[Column]:
    """Return the rider shortfall of each shift hour for a row of hourly needs and capacities."""
    needs = F.col("needs")
    return [
        excess(needs[hour], F.col(shift.capacity_column))
        for shift in skeleton
        for hour in shift.hours
    ]


def compute_hourly_coverage(
    needs: DataFrame, skeleton: Skeleton, *extra_columns: str
) -> DataFrame:
    """Return all 24 hours of each day with need, supply, shortfall, idle riders and any ``extra_columns``."""
    skeleton.require_disjoint()
    daily_plans = needs.withColumns(
        {shift.capacity_column: compute_baseline_capacity(shift) for shift in skeleton}
    )
    on_duty = first_match(
        (in_shift(shift), F.col(shift.capacity_column)) for shift in skeleton
    )
    hourly_needs = daily_plans.select(
        "*", F.posexplode("needs").alias("forecast_hour", "need")
    )
    need = F.col("need")
    supply = F.coalesce(on_duty, F.lit(0))
    return hourly_needs.select(
        *SLOT_KEY,
        *extra_columns,
        on_duty.isNotNull().alias("in_shift"),
        need,
        supply.alias("supply"),
        excess(need, supply).alias("shortfall"),
        excess(supply, need).alias("idle"),
    )


def find_undersupply_intervals(coverage: DataFrame) -> DataFrame:
    """Group each warehouse's consecutive understaffed hours into intervals, which may span shifts and midnight.

    Each window partition has one row per understaffed hour, so its size is bounded by the planning horizon.
    """
    epoch_hour = F.unix_date("forecast_date") * HOURS_PER_DAY + F.col("forecast_hour")
    understaffed = coverage.filter(F.col("shortfall") > 0).select(
        "warehouse", epoch_hour.alias("hour"), "shortfall"
    )
    interval_id = F.col("hour") - F.row_number().over(
        Window.partitionBy("warehouse").orderBy("hour")
    )
    return (
        understaffed.withColumn("spell", interval_id)
        .groupBy("warehouse", "spell")
        .agg(
            F.date_from_unix_date(
                F.floor(F.min("hour") / HOURS_PER_DAY).cast("int")
            ).alias("start_date"),
            F.pmod(F.min("hour"), F.lit(HOURS_PER_DAY)).alias("start_hour"),
            F.count("*").alias("short_hours"),
            F.sum("shortfall").alias("shortfall"),
            F.max("shortfall").alias("peak_shortfall"),
        )
        .drop("spell")
    )


def backtest(
    expected_needs: DataFrame, actual_needs: DataFrame, skeleton: Skeleton
) -> DataFrame:
    """Evaluate the plan built from ``expected_needs`` and a hindsight plan against ``actual_needs``, per warehouse.

    Only days present in both inputs are compared.
    """
    skeleton.require_disjoint()
    capacities = F.struct(
        *(
            compute_baseline_capacity(shift).alias(shift.capacity_column)
            for shift in skeleton
        )
    )
    matched_days = actual_needs.join(
        expected_needs.select(*DAY_KEY, capacities.alias("made")), list(DAY_KEY)
    )
    plan_versions = F.posexplode(F.array("made", capacities)).alias("version", "plan")
    plans = matched_days.select("warehouse", "needs", plan_versions).select(
        "*", "plan.*"
    )
    metrics = {
        "rider_shifts": sum_columns(map(F.col, skeleton.capacity_columns)),
        "shortfall": sum_columns(compute_hourly_shortfalls(skeleton)),
    }
    is_hindsight = F.col("version") == 1
    return (
        plans.withColumns(metrics)
        .groupBy("warehouse")
        .agg(
            F.count_if(is_hindsight).alias("days"),
            *(sum_if(~is_hindsight, F.col(name)).alias(name) for name in metrics),
            *(
                sum_if(is_hindsight, F.col(name)).alias(f"hindsight_{name}")
                for name in metrics
            ),
        )
    )


def compute_city_rollup(
    totals: DataFrame, cities: DataFrame, skeleton: Skeleton
) -> DataFrame:
    """Aggregate the baseline plan's rider shifts and utilization by city and date, by city, by date and overall."""
    skeleton.require_disjoint()
    capacities = {
        shift: ceil_div(F.col(shift.demand_column), shift.length) for shift in skeleton
    }
    daily_metrics = lookup_join(totals, cities, ["warehouse"]).withColumns(
        {
            "rider_shifts": sum_columns(capacities.values()),
            "supply": sum_columns(
                capacity * shift.length for shift, capacity in capacities.items()
            ),
            "demand": sum_columns(F.col(shift.demand_column) for shift in skeleton),
        }
    )
    level = F.get(
        F.lit(["city_date", "city", "date", "all"]), F.grouping_id().cast("int")
    )
    return (
        daily_metrics.cube("city", "forecast_date")
        .agg(
            level.alias("level"),
            F.count_distinct("warehouse").alias("warehouses"),
            F.sum("rider_shifts").alias("rider_shifts"),
            F.sum("demand").alias("demand"),
            F.try_divide(F.sum("demand"), F.sum("supply")).alias("utilization"),
        )
        .select(
            "level",
            "city",
            "forecast_date",
            "warehouses",
            "rider_shifts",
            "demand",
            "utilization",
        )
    )
