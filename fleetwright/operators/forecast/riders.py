"""From forecast orders to the riders that they need.

Every sound forecast row is paired with every usable productivity row of its warehouse. Repeats on
either side count again, so a day pasted twice doubles its demand; ``checks`` reports such input.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.operators.common.joins import lookup_join
from fleetwright.shifts import HOURS_PER_DAY, LAST_HOUR

DAY_KEY = ("warehouse", "forecast_date")
SLOT_KEY = (*DAY_KEY, "forecast_hour")


def has_valid_slot() -> Column:
    """Whether a row names a warehouse, a date and an hour of the day."""
    return (
        F.col("warehouse").isNotNull()
        & F.col("forecast_date").isNotNull()
        & F.col("forecast_hour").between(0, LAST_HOUR)
    )


def aggregate_by_hour(aggregate: Callable[[Column], Column], value: Column) -> Column:
    """Aggregate: an array with the ``aggregate`` of ``value`` over the rows of each hour from 0 to 23.

    Grouping by day into such arrays shuffles a fraction of the rows that grouping by hour would.
    """
    hour_of_row = F.col("forecast_hour")
    return F.array(
        *(
            aggregate(F.when(hour_of_row == hour, value))
            for hour in range(HOURS_PER_DAY)
        )
    )


def has_valid_productivity() -> Column:
    """Whether the productivity is finite and positive. NaN sorts above infinity and fails too."""
    productivity = F.col("potenial_utilization")
    return (productivity > 0) & (productivity < math.inf)


def filter_valid_forecast(forecast: DataFrame) -> DataFrame:
    """The forecast rows that can be planned."""
    return forecast.filter(has_valid_slot() & (F.col("forecasted_orders") >= 0))


def get_productivity_targets(utilization: DataFrame) -> DataFrame:
    """The usable rows, as ``warehouse, city, productivity``."""
    usable = utilization.filter(
        F.col("warehouse").isNotNull() & has_valid_productivity()
    )
    return usable.select(
        "warehouse", "city", F.col("potenial_utilization").alias("productivity")
    )


def count_productivity_targets(
    utilization: DataFrame, by_city: bool = False
) -> DataFrame:
    """Each warehouse's different productivities, with the number of ``copies`` of each."""
    keys = ["warehouse", "productivity", *(["city"] if by_city else [])]
    return (
        get_productivity_targets(utilization)
        .groupBy(keys)
        .agg(F.count("*").alias("copies"))
    )


def get_warehouse_cities(utilization: DataFrame) -> DataFrame:
    """One city per plannable warehouse: the least that its usable rows name, null if they name none."""
    return (
        get_productivity_targets(utilization)
        .groupBy("warehouse")
        .agg(F.min("city").alias("city"))
    )


def workload() -> Column:
    """The riders that one pair needs before any buffer or rounding."""
    return F.col("forecasted_orders") / F.col("productivity")


def riders_with_buffer(buffer: float | Column, load: Column | None = None) -> Column:
    """The riders that one pair needs if they work at ``buffer`` times their productivity.

    A buffer of 0.9 keeps a tenth in reserve. The order of the two divisions matters, because the
    ceiling turns the last bit of a double into a whole rider. ``load`` stands in for the ``workload``.
    """
    if not isinstance(buffer, Column) and not 0 < buffer < math.inf:
        raise ValueError(f"the buffer must be a positive number, not {buffer}")
    return F.ceil((workload() if load is None else load) / buffer)


def build_rider_pairs(
    forecast: DataFrame, utilization: DataFrame, buffer: float = 1.0
) -> DataFrame:
    """One row per pair: the forecast's columns with ``city``, ``productivity`` and ``riders``."""
    pairs = lookup_join(
        filter_valid_forecast(forecast),
        get_productivity_targets(utilization),
        ["warehouse"],
    )
    return pairs.withColumn("riders", riders_with_buffer(buffer))


def compute_rider_load(
    forecast: DataFrame,
    utilization: DataFrame,
    buffer: float = 1.0,
    by_city: bool = False,
) -> DataFrame:
    """The pairs as staffing sums them up: each row stands for ``copies`` pairs that need ``riders`` each.

    Equal productivity rows are counted before the join, so that they don't multiply the forecast.
    """
    load = lookup_join(
        filter_valid_forecast(forecast),
        count_productivity_targets(utilization, by_city),
        ["warehouse"],
    )
    return load.withColumn("riders", riders_with_buffer(buffer))
