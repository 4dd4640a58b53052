"""Queries for delivery performance and last-mile station workload."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fleetwright.operators.packages import journeys, reports, stations
from fleetwright.operators.packages.extract import build_dated_extract
from fleetwright.operators.packages.terminal import with_terminal_time
from fleetwright.plans.weekly import read_events
from fleetwright.queries.defaults import ALL_DAY, BACKFILL_DATES, WEEK
from fleetwright.queries.inputs import (
    read_week_events,
    read_week_history,
    read_week_snapshot,
)
from fleetwright.shifts import Skeleton
from fleetwright.sources.tables import STATUS_HISTORY_TABLE, SNAPSHOTS_TABLE
from fleetwright.weeks import ReportingWeek

PROMISED_DAYS = (1, 2, 3, 5, 7, 10, 14)


def success_rate_rollup(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK
) -> DataFrame:
    """Compute the week's delivery success rate by country, provider and shipping category, with subtotals."""
    return reports.compute_success_rollup(_load_extract(spark, data_dir, week))


def success_rate_trend(
    spark: SparkSession, data_dir: str, as_of_dates: Sequence[date] = BACKFILL_DATES
) -> DataFrame:
    """Compute the weekly success rate trend for each station."""
    weeks = sorted({ReportingWeek.as_of(as_of_date) for as_of_date in as_of_dates})
    extracts = [_load_extract(spark, data_dir, week) for week in weeks]
    return reports.compute_success_trend(reduce(DataFrame.unionByName, extracts))


def station_excess_failures(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK
) -> DataFrame:
    """Compare each station's failures for the week with the count expected from its volume and package mix."""
    return reports.compute_excess_failures(_load_extract(spark, data_dir, week))


def courier_failure_ranking(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK, places: int = 3
) -> DataFrame:
    """Return the couriers with the most undelivered packages at each station for the week."""
    return reports.rank_couriers_by_failures(
        _load_extract(spark, data_dir, week), places
    )


def lead_time_percentiles(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK
) -> DataFrame:
    """Compute the week's exact order-to-delivery time percentiles by country, provider and destination city."""
    return reports.compute_lead_time_percentiles(_load_extract(spark, data_dir, week))


def approx_lead_time_quantiles(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK
) -> DataFrame:
    """Estimate typical and tail lead times for all packages delivered to date, per carrier and overall."""
    return reports.estimate_lead_times(read_week_snapshot(spark, data_dir, week))


def delivery_promise_rates(
    spark: SparkSession,
    data_dir: str,
    week: ReportingWeek = WEEK,
    promised_days: Sequence[int] = PROMISED_DAYS,
) -> DataFrame:
    """Compute on-time rates by country, provider and promised lead time, including undelivered packages."""
    return reports.compute_on_time_rates(
        read_week_snapshot(spark, data_dir, week), week.end, promised_days
    )


def approx_failure_heavy_sellers(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK, share: float = 0.004
) -> DataFrame:
    """Find sellers that each account for more than ``share`` of all failed deliveries."""
    return reports.find_high_failure_sellers(
        read_week_snapshot(spark, data_dir, week), share
    )


def approx_active_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct packages each country handles per day and per trailing week."""
    return journeys.estimate_active_units(STATUS_HISTORY_TABLE.read(spark, data_dir))


def status_transitions(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK
) -> DataFrame:
    """Compute the count and mean duration of each tracking status transition."""
    return journeys.compute_status_transitions(read_week_history(spark, data_dir, week))


def delivery_attempts(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK
) -> DataFrame:
    """Count total and delivered packages by country, provider and number of delivery attempts."""
    return journeys.count_delivery_attempts(
        read_week_snapshot(spark, data_dir, week),
        read_week_history(spark, data_dir, week),
    )


def open_backlog_daily(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK, days: int = 21
) -> DataFrame:
    """Count open packages, and those over a week old, per station and day through the end of the week."""
    packages = with_terminal_time(
        read_week_snapshot(spark, data_dir, week),
        read_week_events(spark, data_dir, week),
    )
    return stations.compute_daily_backlog(
        packages, week.end - timedelta(days=days), week.end - timedelta(days=1)
    )


def courier_productivity(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK
) -> DataFrame:
    """Compute deliveries per active rider-hour at each station, to calibrate the planning productivity target."""
    return stations.compute_courier_productivity(
        read_week_snapshot(spark, data_dir, week)
    )


def node_capacity_plan(
    spark: SparkSession,
    data_dir: str,
    week: ReportingWeek = WEEK,
    skeleton: Skeleton = ALL_DAY,
    productivity: float = 2.5,
) -> DataFrame:
    """Compute shift capacity for last-mile stations from their actual delivery volumes."""
    return stations.compute_station_capacity(
        read_week_snapshot(spark, data_dir, week), skeleton, productivity
    )


def _load_extract(spark: SparkSession, data_dir: str, week: ReportingWeek) -> DataFrame:
    return build_dated_extract(
        SNAPSHOTS_TABLE.read(spark, data_dir), read_events(spark, data_dir), week
    )
