"""Aggregate rider load to one row per warehouse and day.

This is the only large shuffle in planning. Rows are fixed-width and partially aggregated on the map
side, so a day's aggregated size is constant even if it has billions of forecast rows.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.arithmetic import sum_if, sum_columns
from fleetwright.operators.forecast.riders import DAY_KEY
from fleetwright.shifts import HOURS_PER_DAY, Shift


def in_shift(shift: Shift) -> Column:
    """Check whether the row's forecast hour falls within the shift."""
    return F.col("forecast_hour").between(shift.start, shift.end)


def total_riders() -> Column:
    """Return the total riders across all pairs represented by a load row."""
    return F.col("riders") * F.col("copies")


def aggregate_hours_bitmask() -> Column:
    """Aggregate the hours that have rows into a bitmask, avoiding a second shuffle for distinct hours."""
    return F.expr("bit_or(shiftleft(1, forecast_hour))")


def aggregate_shift_totals(
    load: DataFrame, shifts: Iterable[Shift], *extra_aggregates: Column
) -> DataFrame:
    """Return each shift's demand (total riders) and peak (max riders of any pair), plus ``hours_seen``, per day."""
    aggregates = [aggregate_hours_bitmask().alias("hours_seen"), *extra_aggregates]
    riders = total_riders()
    for shift in shifts:
        is_in_shift = in_shift(shift)
        aggregates.append(sum_if(is_in_shift, riders).alias(shift.demand_column))
        aggregates.append(
            F.max(F.when(is_in_shift, F.col("riders")).otherwise(0)).alias(
                shift.peak_column
            )
        )
    return load.groupBy(*DAY_KEY).agg(*aggregates)


def shift_demand(load: DataFrame, shifts: Collection[Shift]) -> DataFrame:
    """Return one row per day and shift with its demand, peak and number of hours with data."""

    def build_metrics(shift: Shift) -> dict[str, Column]:
        shift_mask = sum(1 << hour for hour in shift.hours)
        return {
            "end_hour": F.lit(shift.end),
            "demand": F.col(shift.demand_column),
            "peak": F.col(shift.peak_column),
            "hours_present": F.bit_count(
                F.col("hours_seen").bitwiseAND(shift_mask)
            ).cast("long"),
        }

    return unpivot_shifts(aggregate_shift_totals(load, shifts), shifts, build_metrics)


def aggregate_needs_array(hours: Collection[int] = range(HOURS_PER_DAY)) -> Column:
    """Aggregate riders into ``needs``, an array of totals for hours 0-23. Entries outside ``hours`` are 0."""
    forecast_hour = F.col("forecast_hour")
    riders = total_riders()
    sums = (
        sum_if(forecast_hour == hour, riders) if hour in hours else F.lit(0)
        for hour in range(HOURS_PER_DAY)
    )
    return F.array(*sums).alias("needs")


def compute_hourly_needs(
    load: DataFrame, hours: Collection[int] = range(HOURS_PER_DAY)
) -> DataFrame:
    """Return one row per day with its hourly ``needs`` array."""
    return load.groupBy(*DAY_KEY).agg(aggregate_needs_array(hours))


def sum_needs(hours: Iterable[int]) -> Column:
    """Sum ``needs`` over the given hours."""
    needs = F.col("needs")
    return sum_columns(needs[hour] for hour in hours)


def slice_shift_needs(shift: Shift) -> Column:
    """Return the slice of ``needs`` covered by the shift."""
    return F.slice("needs", shift.start + 1, shift.length)


def get_peak_need(shift: Shift) -> Column:
    """Return the maximum hourly need within the shift."""
    return F.array_max(slice_shift_needs(shift))


def unpivot_shifts(
    daily: DataFrame,
    shifts: Iterable[Shift],
    build_metrics: Callable[[Shift], Mapping[str, Column]],
    keep: Sequence[str] = DAY_KEY,
) -> DataFrame:
    """Unpivot to one row per day and shift with the ``keep`` columns, ``start_hour`` and the shift's metrics."""
    shift_structs = (
        F.struct(
            F.lit(shift.start).alias("start_hour"),
            *(value.alias(name) for name, value in build_metrics(shift).items()),
        )
        for shift in shifts
    )
    return daily.select(*keep, F.inline(F.array(*shift_structs)))
