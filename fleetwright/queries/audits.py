"""Queries that audit the package sources and build persistent tables from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetwright.operators.packages import audits, extract
from fleetwright.operators.packages.histories import normalize_current_events
from fleetwright.operators.packages.snapshots import count_status_changes
from fleetwright.plans.package_tables import apply_new_snapshots, merge_new_dumps
from fleetwright.plans.weekly import read_events
from fleetwright.queries.defaults import WEEK
from fleetwright.queries.inputs import (
    read_week_events,
    read_week_history,
    read_week_snapshot,
)
from fleetwright.sources.scratch import make_scratch_path
from fleetwright.sources.tables import (
    STATUS_HISTORY_TABLE,
    LEGACY_STATUS_HISTORY_TABLE,
    SNAPSHOTS_TABLE,
    TRADE_LINES_TABLE,
)
from fleetwright.weeks import ReportingWeek

RUN_DATES = tuple(date(2024, 1, day) for day in (10, 21, 22, 24, 31))


def source_readiness(
    spark: SparkSession, data_dir: str, as_of_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Return the date and hour partition a weekly run needs from each source and whether it has arrived."""
    sources = (
        SNAPSHOTS_TABLE,
        TRADE_LINES_TABLE,
        STATUS_HISTORY_TABLE,
        LEGACY_STATUS_HISTORY_TABLE,
    )
    return audits.check_source_readiness(
        {table.name: table.read(spark, data_dir) for table in sources}, as_of_dates
    )


def extract_funnel(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK
) -> DataFrame:
    """Count the snapshot rows included in the weekly extract and those dropped by each filter."""
    return extract.compute_extract_funnel(
        SNAPSHOTS_TABLE.read(spark, data_dir), read_events(spark, data_dir), week
    )


def extract_restatements(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK
) -> DataFrame:
    """Return the changes to the previous week's extract when it is recomputed from this week's sources."""
    snapshots = SNAPSHOTS_TABLE.read(spark, data_dir)
    events = read_events(spark, data_dir)
    return extract.find_restatements(snapshots, events, week.previous, known_after=week)


def snapshot_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data quality issues in each daily snapshot that silently distort the weekly extract."""
    return audits.audit_snapshot_quality(SNAPSHOTS_TABLE.read(spark, data_dir))


def history_migration_audit(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK
) -> DataFrame:
    """Report missing events and timestamp differences for packages present in both tracking systems."""
    return audits.find_migration_gaps(read_week_events(spark, data_dir, week))


def history_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and voided events per dump to show how much a reported week can still change."""
    return audits.count_late_events(read_events(spark, data_dir))


def snapshot_history_mismatch(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK
) -> DataFrame:
    """Return the packages whose snapshot status does not match their latest tracking event."""
    events = normalize_current_events(read_week_history(spark, data_dir, week))
    return audits.find_status_mismatches(
        read_week_snapshot(spark, data_dir, week), events
    )


def snapshot_status_changes(
    spark: SparkSession, data_dir: str, week: ReportingWeek = WEEK
) -> DataFrame:
    """Count package status transitions between the previous week's snapshot and this week's."""
    return count_status_changes(
        SNAPSHOTS_TABLE.read(spark, data_dir),
        week.previous.snapshot_ds,
        week.snapshot_ds,
    )


def history_dump_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dumps_per_step: int = 2,
) -> DataFrame:
    """Merge the overlapping dumps from both tracking systems into a stored, deduplicated event log."""
    output_dir = output_dir or make_scratch_path(spark, "event-log")
    return merge_new_dumps(
        read_events(spark, data_dir), output_dir, dumps_per_step
    ).events


def package_state_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the daily snapshots into one row per package with its current status and that status's start date."""
    return apply_new_snapshots(
        SNAPSHOTS_TABLE.read(spark, data_dir),
        output_dir or make_scratch_path(spark, "package-state"),
    )
