"""Detect stalls and compute transit times for tracked units, each in two steps.

The first step aggregates events into a few rows per unit. It also works on streaming input and is
unaffected by out-of-order or duplicate events. The second derives the result from all of a unit's
aggregated rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.functions import statuses
from fleetwright.functions.arithmetic import floor_div
from fleetwright.functions.clock import (
    to_ordinal_seconds,
    seconds_between,
    timestamp_ntz_literal,
)
from fleetwright.operators.common.joins import lookup_join


def aggregate_activity_periods(
    events: DataFrame, cutoff: datetime, stall_threshold: timedelta
) -> DataFrame:
    """Return the first, last and earliest final-status event times per unit and ``period``.

    Each period is ``stall_threshold`` long, so no stall fits inside one and these times are sufficient.
    """
    event_time = F.col("create_at")
    period = floor_div(
        to_ordinal_seconds(event_time), int(stall_threshold.total_seconds())
    )
    return (
        events.filter(
            F.col("unit_code").isNotNull()
            & (event_time < timestamp_ntz_literal(cutoff))
        )
        .groupBy("unit_code", period.alias("period"))
        .agg(
            F.min(event_time).alias("first_at"),
            F.max(event_time).alias("last_at"),
            F.min(F.when(F.col("action").isin(*statuses.FINAL), event_time)).alias(
                "finished_at"
            ),
        )
    )


def detect_stalls(
    periods: DataFrame, cutoff: datetime, stall_threshold: timedelta
) -> DataFrame:
    """Return event gaps longer than ``stall_threshold`` while a unit is unfinished. Open gaps run to ``cutoff``."""
    unit_window = Window.partitionBy("unit_code")
    gaps = periods.select(
        "unit_code",
        F.col("last_at").alias("silent_since"),
        F.lead("first_at").over(unit_window.orderBy("period")).alias("resumed_at"),
        F.min("finished_at").over(unit_window.orderBy("period")).alias("finished_at"),
    )
    gap_duration = F.coalesce("resumed_at", timestamp_ntz_literal(cutoff)) - F.col(
        "silent_since"
    )
    return gaps.filter(
        F.col("finished_at").isNull() & (gap_duration > stall_threshold)
    ).drop("finished_at")


def extract_transit_milestones(events: DataFrame) -> DataFrame:
    """Return one ``milestone`` row for each unit's first shipment and for each of its distinct delivery times.

    All delivery times are kept because a late-arriving shipping event can make an earlier delivery valid.
    """
    action = F.col("action")
    event_time = F.col("create_at")
    milestone = F.when(action == statuses.SHIPPED, action).otherwise(
        event_time.cast("string")
    )
    return (
        events.dropna(subset=["unit_code", "create_at"])
        .filter(action.isin(statuses.SHIPPED, statuses.DELIVERED))
        .groupBy("unit_code", milestone.alias("milestone"))
        .agg(F.min(event_time).alias("reached_at"))
    )


def transit_times(milestones: DataFrame) -> DataFrame:
    """Return each shipped unit's first shipment time, first delivery at or after it, and elapsed seconds."""
    is_shipment = F.col("milestone") == statuses.SHIPPED
    shipped_at = F.col("shipped_at")
    reached_at = F.col("reached_at")
    shipments = milestones.filter(is_shipment).select(
        "unit_code", reached_at.alias("shipped_at")
    )
    return (
        lookup_join(milestones, shipments, ["unit_code"])
        .groupBy("unit_code", shipped_at)
        .agg(
            F.min(F.when(~is_shipment & (reached_at >= shipped_at), reached_at)).alias(
                "delivered_at"
            )
        )
        .withColumn(
            "transit_seconds", seconds_between(shipped_at, F.col("delivered_at"))
        )
    )
