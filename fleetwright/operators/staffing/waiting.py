"""Compute a plan's wait times when unserved work is queued for the next hour.

No loop over the hours is needed. The backlog is the running total of need minus supply, less its
running minimum, and FIFO order matches the nth unit of work to arrive with the nth unit served.
Each window partition holds a few rows per clock hour of one warehouse.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.functions.arithmetic import sum_if
from fleetwright.operators.common.queues import match_fifo_queues
from fleetwright.operators.forecast.riders import DAY_KEY
from fleetwright.shifts import HOURS_PER_DAY
from fleetwright.sources.scratch import materialize

# Sorting uses a few hundred bytes of task memory per warehouse hour.
HOURS_PER_TASK = 2**18


def compute_queue_waits(coverage: DataFrame) -> DataFrame:
    """Return each warehouse day's ``need`` in rider-hours, split into ``on_time``, ``late`` and ``unserved``.

    ``wait_hours`` and ``longest_wait`` measure the late work in clock hours, and ``backlog`` is the total
    queue length at midnight. The queue carries over across dates. A date without a plan serves nothing.
    """
    day_start_hour = F.unix_date("forecast_date").cast("long") * HOURS_PER_DAY
    hourly_coverage = _repartition_by_warehouse(
        coverage.select(
            *DAY_KEY,
            (day_start_hour + F.col("forecast_hour")).alias("hour"),
            "need",
            "supply",
        )
    )
    running_window = (
        Window.partitionBy("warehouse")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    need = F.col("need")
    balance = F.col("balance")
    backlog = F.col("backlog")
    queue_state = hourly_coverage.withColumns(
        {
            "arrived": F.sum(need).over(running_window),
            "balance": F.sum(need - F.col("supply")).over(running_window),
        }
    ).withColumn(
        "backlog", balance - F.least(F.min(balance).over(running_window), F.lit(0))
    )

    arrival = F.struct("hour", "forecast_date")
    stacked_offsets = F.stack(
        F.lit(2),
        "arrived",
        arrival,
        F.lit(None),
        F.col("arrived") - backlog,
        F.lit(None),
        "hour",
    )
    boundaries = queue_state.select(
        "*", stacked_offsets.alias("position", "joined", "served_at")
    )
    segments = match_fifo_queues(boundaries, ["warehouse"], "joined", "served_at")

    units, wait = F.col("units"), F.col("wait")
    # Attribute each segment to its arrival date, and each hour's backlog to that hour's date.
    segment_columns = "joined.forecast_date", units, F.lit(None)
    backlog_columns = (
        "forecast_date",
        F.lit(0).cast("long"),
        F.struct("hour", "backlog"),
    )
    return (
        segments.withColumn("wait", F.col("served_at") - F.col("joined.hour"))
        .select(
            "warehouse",
            "wait",
            F.stack(F.lit(2), *segment_columns, *backlog_columns).alias(
                "forecast_date", "units", "state"
            ),
        )
        .filter((units > 0) | F.col("state").isNotNull())
        .groupBy(*DAY_KEY)
        .agg(
            F.sum(units).alias("need"),
            sum_if(wait == 0, units).alias("on_time"),
            sum_if(wait > 0, units).alias("late"),
            sum_if(wait.isNull(), units).alias("unserved"),
            sum_if(wait > 0, units * wait).alias("wait_hours"),
            F.max(F.when((units > 0) & (wait > 0), wait).otherwise(0)).alias(
                "longest_wait"
            ),
            F.max_by("state.backlog", "state.hour").alias("backlog"),
        )
    )


def _repartition_by_warehouse(df: DataFrame) -> DataFrame:
    """Repartition by warehouse, targeting at most roughly ``HOURS_PER_TASK`` rows per partition.

    Adaptive query execution would size partitions by compressed bytes, a fraction of the memory the sorts use.
    """
    df = materialize(df, "queue-hours")
    num_partitions = max(
        math.ceil(df.count() / HOURS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, "warehouse")
