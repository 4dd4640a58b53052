"""Weekly jobs: extract packages that reached a terminal status last week, export them, and backfill past weeks."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetwright.operators.packages.extract import build_dated_extract, weekly_extract
from fleetwright.operators.packages.histories import union_tracking_events
from fleetwright.sources import files, tables
from fleetwright.sources.outputs import (
    overwrite_catalog_table,
    overwrite_csv,
    overwrite_parquet,
)
from fleetwright.sources.partitioned_table import ResumableTable
from fleetwright.weeks import ReportingWeek


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union all dumps from both tracking systems."""
    return union_tracking_events(
        tables.STATUS_HISTORY_TABLE.read(spark, data_dir),
        tables.LEGACY_STATUS_HISTORY_TABLE.read(spark, data_dir),
    )


def extract_week(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: date,
    catalog_table: str | None = None,
) -> DataFrame:
    """Overwrite the output table with the extract for the last full week before ``as_of`` and return the saved rows.

    Writes to ``catalog_table`` if given, otherwise to ``weekly_extract`` in the output directory.
    """
    snapshots = tables.SNAPSHOTS_TABLE.read(spark, data_dir)
    events = read_events(spark, data_dir)
    extract = weekly_extract(snapshots, events, ReportingWeek.as_of(as_of))
    if catalog_table:
        return overwrite_catalog_table(extract, catalog_table)
    return overwrite_parquet(extract, output_dir, "weekly_extract")


def export_extract(saved_extract: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``weekly_extract_csv`` export and return the rows read back from it."""
    return overwrite_csv(saved_extract, output_dir, "weekly_extract_csv")


def backfill_weeks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of_dates: Iterable[date],
    redo: bool = False,
) -> DataFrame:
    """Build the extract for each as-of date from that week's source partitions and return all saved weeks.

    ``weekly_extracts`` is partitioned by week. Completed weeks are skipped unless ``redo`` is set, so an
    interrupted backfill resumes where it stopped. Other partitions are never modified.
    """
    snapshots = tables.SNAPSHOTS_TABLE.read(spark, data_dir)
    events = read_events(spark, data_dir)
    weeks = sorted({ReportingWeek.as_of(day) for day in as_of_dates})
    if not weeks:
        raise ValueError("a backfill needs at least one as-of date")
    extracts = {week: build_dated_extract(snapshots, events, week) for week in weeks}
    path = files.join_path(output_dir, "weekly_extracts")
    table = ResumableTable(spark, path, extracts[weeks[0]].schema, "week_start")
    completed_weeks = set() if redo else table.finished_dates()
    for week, extract in extracts.items():
        if week.start not in completed_weeks:
            table.save_dates(extract, [week.start])
    return table.read()
