"""Validate and repair the planning inputs.

Planning expects one forecast row per hour and warehouse names that match across both inputs.
Violations raise no error; they silently drop or double-count demand. These checks identify them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.arithmetic import sum_if
from fleetwright.functions.rules import is_false_or_null, first_match
from fleetwright.operators.forecast.riders import (
    DAY_KEY,
    has_valid_productivity,
    aggregate_by_hour,
)
from fleetwright.shifts import HOURS_PER_DAY, LAST_HOUR
from fleetwright.sources.scratch import materialize


def planning_grid(forecast: DataFrame) -> DataFrame:
    """Count missing hours, duplicate hours and invalid rows for every warehouse and forecast date combination.

    The forecast is scanned once. Dates are attached to each warehouse as one array, bounded by the date range.
    """
    keyed_rows = forecast.dropna(subset=list(DAY_KEY))
    hour = F.col("forecast_hour")
    daily = keyed_rows.groupBy(*DAY_KEY).agg(
        F.count("*").alias("row_count"),
        aggregate_by_hour(F.count, hour).alias("per_hour"),
        F.count_if(
            is_false_or_null(
                hour.between(0, LAST_HOUR) & (F.col("forecasted_orders") >= 0)
            )
        ).alias("bad_rows"),
    )
    issue_counts = daily.select(
        *DAY_KEY,
        "row_count",
        F.size(F.filter("per_hour", lambda count: count == 0))
        .cast("long")
        .alias("missing_hours"),
        F.size(F.filter("per_hour", lambda count: count > 1))
        .cast("long")
        .alias("repeated_hours"),
        "bad_rows",
    )
    issue_counts = materialize(issue_counts, "forecast-faults")
    dates = (
        issue_counts.select("forecast_date")
        .distinct()
        .agg(F.collect_list("forecast_date"))
        .scalar()
    )
    grid = issue_counts.select("warehouse").distinct().withColumn("dates", dates)
    return (
        grid.select("warehouse", F.explode("dates").alias("forecast_date"))
        .join(issue_counts, list(DAY_KEY), "left")
        .fillna(
            {
                "row_count": 0,
                "missing_hours": HOURS_PER_DAY,
                "repeated_hours": 0,
                "bad_rows": 0,
            }
        )
        .withColumn(
            "complete", F.greatest("missing_hours", "repeated_hours", "bad_rows") == 0
        )
    )


def densify(forecast: DataFrame) -> DataFrame:
    """Return one row per hour of each warehouse day, summing duplicates and filling missing hours with 0."""
    orders = F.col("forecasted_orders")
    valid_orders = F.when(orders >= 0, orders)
    daily = (
        forecast.dropna(subset=list(DAY_KEY))
        .groupBy(*DAY_KEY)
        .agg(aggregate_by_hour(F.sum, valid_orders).alias("per_hour"))
    )
    return daily.select(
        *DAY_KEY, F.posexplode("per_hour").alias("forecast_hour", "stated")
    ).select(
        *DAY_KEY,
        "forecast_hour",
        F.coalesce("stated", F.lit(0)).alias("forecasted_orders"),
        F.col("stated").isNull().alias("was_missing"),
    )


def find_join_mismatches(forecast: DataFrame, utilization: DataFrame) -> DataFrame:
    """Return the warehouses that the join would drop or duplicate, with the ``problem`` and affected orders."""
    combined = forecast.select(
        "warehouse", "forecasted_orders", F.lit(True).alias("in_forecast")
    ).unionByName(
        utilization.select(
            "warehouse", "potenial_utilization", F.lit(False).alias("in_forecast")
        ),
        allowMissingColumns=True,
    )
    orders = F.col("forecasted_orders")
    warehouse_stats = combined.groupBy("warehouse").agg(
        F.count_if("in_forecast").alias("forecast_rows"),
        F.count_if(~F.col("in_forecast")).alias("utilization_rows"),
        F.count_if(has_valid_productivity()).alias("usable_rows"),
        sum_if(orders > 0, orders).alias("affected_orders"),
    )
    problem = first_match(
        [
            (F.col("warehouse").isNull(), "no_name"),
            (F.col("forecast_rows") == 0, "no_forecast"),
            (F.col("utilization_rows") == 0, "no_utilization"),
            (F.col("usable_rows") == 0, "bad_productivity"),
            (F.col("usable_rows") > 1, "repeated_utilization"),
        ]
    )
    return warehouse_stats.select(
        "warehouse",
        problem.alias("problem"),
        "forecast_rows",
        "utilization_rows",
        "affected_orders",
    ).filter(F.col("problem").isNotNull())
