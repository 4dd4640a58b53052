"""Run the streaming jobs on a data directory.

Each job streams its source table's files, processes all available data and returns the stored result.
Rerunning with the same ``output_dir`` processes only the files added since the previous run.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetwright.queries.defaults import BACK_TO_BACK, WEEK
from fleetwright.shifts import Skeleton
from fleetwright.sources import tables
from fleetwright.sources.scratch import make_scratch_path
from fleetwright.streaming import capacity, tracking
from fleetwright.weeks import ReportingWeek

HORIZON = datetime(2024, 1, 22, 4)
STALL_THRESHOLD = timedelta(hours=72)


def stream_shift_capacity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skeleton: Skeleton = BACK_TO_BACK,
) -> DataFrame:
    """Incrementally update shift capacities from the forecast stream."""
    return capacity.build_shift_capacity_job(
        tables.ORDER_FORECAST_TABLE.stream(spark, data_dir),
        tables.UTILIZATION_TABLE.read(spark, data_dir),
        output_dir or make_scratch_path(spark, "stream"),
        skeleton,
    ).catch_up()


def stream_revision_shortfalls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skeleton: Skeleton = BACK_TO_BACK,
) -> DataFrame:
    """Detect hours in which a revised forecast requires more riders than the existing plan provides."""
    return capacity.build_revision_shortfalls_job(
        tables.REVISIONS_TABLE.stream(spark, data_dir),
        *tables.read_planning_inputs(spark, data_dir),
        output_dir or make_scratch_path(spark, "stream"),
        skeleton,
    ).catch_up()


def stream_terminal_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    week: ReportingWeek = WEEK,
) -> DataFrame:
    """Incrementally extract the week's closed, scrapped, damaged and lost packages from the event stream."""
    return tracking.build_closed_packages_job(
        tables.STATUS_HISTORY_TABLE.stream(spark, data_dir),
        tables.SNAPSHOTS_TABLE.read(spark, data_dir),
        tables.LEGACY_STATUS_HISTORY_TABLE.read(spark, data_dir),
        output_dir or make_scratch_path(spark, "stream"),
        week,
    ).catch_up()


def stream_hourly_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count deliveries and failures per country and local hour from a stream that may contain duplicate events."""
    history = tables.STATUS_HISTORY_TABLE.stream(spark, data_dir)
    return tracking.build_hourly_outcomes_job(
        history, output_dir or make_scratch_path(spark, "stream")
    ).catch_up()


def stream_stalled_packages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: datetime = HORIZON,
    silence: timedelta = STALL_THRESHOLD,
) -> DataFrame:
    """Detect gaps in an open package's tracking events, using ``silence`` as the inactivity threshold."""
    history = tables.STATUS_HISTORY_TABLE.stream(spark, data_dir)
    output_dir = output_dir or make_scratch_path(spark, "stream")
    return tracking.build_stalled_packages_job(
        history, output_dir, horizon, silence
    ).catch_up()


def stream_transit_times(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each package's shipping and delivery events, regardless of arrival order."""
    history = tables.STATUS_HISTORY_TABLE.stream(spark, data_dir)
    return tracking.build_transit_times_job(
        history, output_dir or make_scratch_path(spark, "stream")
    ).catch_up()
