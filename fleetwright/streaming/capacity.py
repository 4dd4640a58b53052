"""Streaming jobs for capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwright.functions.arithmetic import floor_div
from fleetwright.functions.rules import first_match
from fleetwright.operators.common.joins import lookup_join, stream_lookup_join
from fleetwright.operators.forecast.revisions import get_latest_revisions
from fleetwright.operators.forecast.riders import (
    DAY_KEY,
    SLOT_KEY,
    count_productivity_targets,
    compute_rider_load,
    riders_with_buffer,
    filter_valid_forecast,
)
from fleetwright.operators.staffing.allocation import allocate_disjoint_shifts
from fleetwright.operators.staffing.demand import (
    total_riders,
    aggregate_hours_bitmask,
    in_shift,
)
from fleetwright.shifts import Skeleton
from fleetwright.sources import files
from fleetwright.sources.job_folder import ensure_job_folder
from fleetwright.sources.keyed_table import KeyedTable
from fleetwright.streaming.runner import StreamJob

SHORTFALLS_SCHEMA = """
    warehouse string, forecast_date date, forecast_hour int, revision_id bigint, need bigint, supply bigint
"""


def build_shift_capacity_job(
    forecast_df: DataFrame,
    utilization_df: DataFrame,
    output_dir: str,
    skeleton: Skeleton,
) -> StreamJob:
    """Build a job that maintains demand and capacity for disjoint shifts from the ``forecast_df`` stream."""
    skeleton.require_disjoint()
    valid_df = filter_valid_forecast(forecast_df).filter(
        F.col("forecast_hour").isin(skeleton.hours)
    )
    load_df = stream_lookup_join(
        valid_df, count_productivity_targets(utilization_df), ["warehouse"]
    ).withColumn("riders", riders_with_buffer(1.0))
    shift_length = first_match(
        (F.col("start_hour") == shift.start, shift.length) for shift in skeleton
    )
    shifts_df = (
        _with_start_hour(load_df, skeleton)
        .groupBy(*DAY_KEY, "start_hour")
        .agg(
            F.sum(total_riders()).alias("demand"),
            F.bit_count(aggregate_hours_bitmask()).cast("long").alias("hours_present"),
        )
        .withColumn(
            "capacity", floor_div(F.col("demand") + shift_length - 1, shift_length)
        )
    )
    job_dir = ensure_job_folder(
        forecast_df.sparkSession, output_dir, "shift_capacity", shifts=skeleton
    )
    result_table = KeyedTable(
        forecast_df.sparkSession,
        files.join_path(job_dir, "result"),
        shifts_df.schema,
        [*DAY_KEY, "start_hour"],
    )
    return StreamJob(shifts_df, result_table, job_dir)


def build_revision_shortfalls_job(
    revisions_df: DataFrame,
    forecast_df: DataFrame,
    utilization_df: DataFrame,
    output_dir: str,
    skeleton: Skeleton,
) -> StreamJob:
    """Build a job that alerts on shift hours whose latest revision needs more riders than the baseline plan has.

    The baseline plan is computed from ``forecast_df`` on the first run and reused afterwards. An alert is
    deleted when a newer revision resolves the shortfall.
    """
    spark = revisions_df.sparkSession
    plan_df = allocate_disjoint_shifts(
        compute_rider_load(forecast_df, utilization_df), skeleton
    ).select(*DAY_KEY, "start_hour", "capacity")
    job_dir = ensure_job_folder(
        spark, output_dir, "revision_shortfalls", shifts=skeleton
    )
    plan_table = KeyedTable(
        spark, files.join_path(job_dir, "standing_plan"), plan_df.schema, DAY_KEY
    )
    plan_table.initialize(plan_df)
    alerts_table = KeyedTable(
        spark,
        files.join_path(job_dir, "result"),
        StructType.fromDDL(SHORTFALLS_SCHEMA),
        SLOT_KEY,
    )

    def update_alerts(latest_revisions_df: DataFrame, batch_name: str) -> None:
        demand_df = (
            compute_rider_load(latest_revisions_df, utilization_df)
            .groupBy(*SLOT_KEY, "revision_id")
            .agg(F.sum(total_riders()).alias("need"))
        )
        joined_df = lookup_join(
            _with_start_hour(demand_df, skeleton),
            plan_table.read(),
            [*DAY_KEY, "start_hour"],
            "left",
        )
        shortfalls_df = joined_df.withColumn("supply", F.zeroifnull("capacity")).filter(
            F.col("need") > F.col("supply")
        )
        alerts_table.upsert(shortfalls_df, batch_name, clear=latest_revisions_df)

    shift_revisions_df = revisions_df.filter(
        F.col("forecast_hour").isin(skeleton.hours)
    )
    return StreamJob(
        get_latest_revisions(shift_revisions_df), alerts_table, job_dir, update_alerts
    )


def _with_start_hour(df: DataFrame, skeleton: Skeleton) -> DataFrame:
    return df.withColumn(
        "start_hour", first_match((in_shift(shift), shift.start) for shift in skeleton)
    )
