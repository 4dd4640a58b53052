"""Workload metrics for last-mile stations (nodes): productivity, shift capacity and backlog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions import statuses
from fleetwright.functions.arithmetic import ceil_div, sum_if
from fleetwright.functions.clock import clock_offset_seconds, to_local_time
from fleetwright.functions.rules import is_false_or_null
from fleetwright.operators.staffing.demand import unpivot_shifts
from fleetwright.shifts import Shift, Skeleton

STATION_KEYS = ("venture", "node")


def compute_courier_productivity(snapshot: DataFrame) -> DataFrame:
    """Compute each station's deliveries per active courier hour (a clock hour with at least one delivery)."""
    return (
        _filter_deliveries(snapshot)
        .filter(F.col("courier_name").isNotNull())
        .groupBy(*STATION_KEYS)
        .agg(
            F.count_distinct("package_id").alias("deliveries"),
            F.count_distinct("courier_name").alias("couriers"),
            F.count_distinct("courier_name", "local_date", "local_hour").alias(
                "active_hours"
            ),
        )
        .withColumn("productivity", F.col("deliveries") / F.col("active_hours"))
    )


def compute_station_capacity(
    snapshot: DataFrame, skeleton: Skeleton, productivity: float
) -> DataFrame:
    """Compute capacity for each station's disjoint shifts, using actual deliveries in place of a forecast."""
    skeleton.require_disjoint()
    day_keys = [*STATION_KEYS, "local_date"]
    hourly_df = (
        _filter_deliveries(snapshot)
        .groupBy(*day_keys, "local_hour")
        .agg(F.count_distinct("package_id").alias("orders"))
    )
    orders = F.col("orders")

    def build_shift_totals(shift: Shift) -> Column:
        in_shift = F.col("local_hour").between(shift.start, shift.end)
        deliveries = sum_if(in_shift, orders)
        demand = sum_if(in_shift, F.ceil(orders / productivity))
        return F.struct(deliveries.alias("deliveries"), demand.alias("riders")).alias(
            shift.demand_column
        )

    def build_shift_metrics(shift: Shift) -> dict[str, Column]:
        demand = F.col(shift.demand_column)
        return {
            "deliveries": demand["deliveries"],
            "demand": demand["riders"],
            "capacity": ceil_div(demand["riders"], shift.length),
        }

    return unpivot_shifts(
        hourly_df.groupBy(*day_keys).agg(*map(build_shift_totals, skeleton)),
        skeleton,
        build_shift_metrics,
        keep=day_keys,
    )


def compute_daily_backlog(
    packages: DataFrame, start_date: date, end_date: date, overdue_days: int = 7
) -> DataFrame:
    """Count the packages still open at the end of each local date, per planned station.

    ``packages`` must have local and terminal times. Finished packages with no terminal time are excluded.
    Each row is exploded into only the days it was open, which avoids a join with a calendar table.
    """
    status = F.col("lvl1_current_status")
    created_at = F.col("created_date")
    terminal_time = F.col("terminal_status")
    has_finished = statuses.is_reportable(status) | (
        F.lower(status) == statuses.CANCELLED
    )
    open_intervals_df = packages.filter(created_at.isNotNull()).select(
        "venture",
        F.col("lm_node_name").alias("node"),
        "package_id",
        created_at,
        F.greatest(created_at.cast("date"), F.lit(start_date)).alias("first"),
        F.when(
            terminal_time.isNotNull() | is_false_or_null(has_finished),
            F.least(F.date_sub(terminal_time.cast("date"), 1), F.lit(end_date)),
        ).alias("last"),
    )
    open_days = F.when(
        F.col("first") <= F.col("last"),
        F.sequence(F.unix_date("first"), F.unix_date("last")),
    )
    return (
        open_intervals_df.withColumn("day", F.explode(open_days))
        .groupBy(
            *STATION_KEYS,
            F.date_from_unix_date("day").alias("local_date"),
            "package_id",
        )
        .agg(F.min(created_at).alias("created_date"))
        .groupBy(*STATION_KEYS, "local_date")
        .agg(
            F.count("*").alias("open_packages"),
            F.count_if(
                F.datediff("local_date", created_at.cast("date")) >= overdue_days
            ).alias("overdue_packages"),
            F.min(created_at).alias("oldest_created"),
        )
    )


def _filter_deliveries(snapshot: DataFrame) -> DataFrame:
    """Return the rows with a station and a local delivery time, regardless of status."""
    delivered_at = to_local_time(
        F.col("lvl1_delivered_updated_ts"), clock_offset_seconds(F.col("venture"))
    )
    deliveries_df = snapshot.filter(
        F.col("lvl1_delivered_updated_ts").isNotNull()
    ).select(
        "venture",
        F.col("current_lm_node_name").alias("node"),
        "courier_name",
        "package_id",
        delivered_at.cast("date").alias("local_date"),
        F.hour(delivered_at).alias("local_hour"),
    )
    return deliveries_df.dropna(subset=["node", "local_date"])
