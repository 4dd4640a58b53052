"""Readers for the package table partitions of a single reporting week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwright.operators.packages.histories import filter_by_dump
from fleetwright.operators.packages.snapshots import get_snapshot
from fleetwright.plans.weekly import read_events
from fleetwright.sources.tables import STATUS_HISTORY_TABLE, SNAPSHOTS_TABLE
from fleetwright.weeks import ReportingWeek


def read_week_snapshot(
    spark: SparkSession, data_dir: str, week: ReportingWeek
) -> DataFrame:
    """Read the package snapshot as of the end of the week."""
    return get_snapshot(SNAPSHOTS_TABLE.read(spark, data_dir), week.snapshot_ds)


def read_week_history(
    spark: SparkSession, data_dir: str, week: ReportingWeek
) -> DataFrame:
    """Read the week's raw status history dump from the current tracking system."""
    return filter_by_dump(STATUS_HISTORY_TABLE.read(spark, data_dir), week.dump)


def read_week_events(
    spark: SparkSession, data_dir: str, week: ReportingWeek
) -> DataFrame:
    """Read the week's dump from the current and legacy tracking systems, with a common schema."""
    return filter_by_dump(read_events(spark, data_dir), week.dump)
